"""Toxicity scores by compression distance.

Two zstandard dictionaries are learned, one from toxic and one from ordinary text. A window of
text that the toxic one compresses better than the ordinary one speaks for toxicity; a
document's gains over its windows, held against labelled documents, become its score.

Raw letters make this weak: a five-letter insult is about as short as the reference to it that
would replace it. So every word is first written as a fixed code of twelve bytes. Words that
both kinds of text use stand at the same place in both dictionaries and cancel out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelscope.llm.tables import store
from barrelscope.session import ship_library

CODE_BYTES = 12
WINDOW_WORDS = 16
LEVEL = 3
# Words in this share of a class's documents enter both dictionaries, unless they are words of toxic text.
WORD_SHARE = 0.03
# Words of toxic text are so many times more common in toxic than in ordinary documents, and in at
# least 3 toxic ones; chance alone would deal their documents like that with less than this probability.
TOXIC_RATIO = 4.5
CHANCE = 1e-4
FOLDS = 3
# Gains are counted in steps of about one word, up to this many.
LEVELS = 12
# A-Z become a-z; ASCII signs and digits separate words.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@dataclass(frozen=True)
class Model:
    """Dictionary contents, and the score for each step of compression gain."""

    ordinary: bytes
    toxic: bytes
    scores: tuple[float, ...]


class _Codes(dict):
    """Word to code; forgets all when it has grown large."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > 200_000:
            self.clear()
        self[word] = code = xxhash.xxh3_128_digest(word)[:CODE_BYTES]
        return code


def gain_meter(ordinary: bytes, toxic: bytes) -> Callable[[str | None], int]:
    """A function from a text to its step of compression gain, 0 to ``LEVELS``."""
    params = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_content_size=False, write_dict_id=False)
    sizes = []
    for content in (ordinary, toxic):
        learned = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        learned.precompute_compress(compression_params=params)
        sizes.append(zstandard.ZstdCompressor(compression_params=params, dict_data=learned).compress)
    by_ordinary, by_toxic = sizes
    codes, width = _Codes(), CODE_BYTES * WINDOW_WORDS

    def gain(text: str | None) -> int:
        coded = b"".join(map(codes.__getitem__, (text or "").encode().translate(WORDS).split()))
        windows = (coded[i:i + width] for i in range(0, len(coded), width))
        total = sum(g for w in windows if (g := len(by_ordinary(w)) - len(by_toxic(w))) >= CODE_BYTES // 2)
        return min(LEVELS, round(total / (CODE_BYTES - 2)))

    return gain


def _labelled(docs: DataFrame, labels: DataFrame, rows_per_class: int) -> DataFrame:
    """(doc_id, text, toxic) of at most ``rows_per_class`` labelled documents of each class, picked by a hash of the id."""
    one = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [one.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for c in (0, 1)]
    # Two classes of rows_per_class pairs of numbers: the size is bounded by the parameter.
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")


def _fold() -> Column:
    """0, 1 or 2 for each labelled document; dictionaries without a fold's documents calibrate on them."""
    return F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(FOLDS)).cast("int")


def _by_chance(toxic: Column, ordinary: Column, share: float) -> Column:
    """Hoeffding's bound on the probability that of a word's documents so many or more are toxic, if a ``share`` of all are."""
    found = toxic + ordinary
    part = lambda n, of: F.when(n > 0, n * F.log(n / found / of)).otherwise(0.0)
    return F.when(toxic > share * found, F.exp(-part(toxic, share) - part(ordinary, 1 - share))).otherwise(1.0)


def learn(docs: DataFrame, labels: DataFrame, rows_per_class: int = 5000) -> Model:
    """Dictionaries and scores from the documents that ``labels`` (doc_id, toxic 0/1) marks.

    ``rows_per_class`` bounds the labelled documents used of each class. Where either class has
    none, every text gets the share of toxic labels as its score (0 without labels).
    """
    ship_library(docs.sparkSession)
    rows = _labelled(docs, labels, rows_per_class).select("text", F.col("toxic").cast("int").alias("toxic"), _fold().alias("fold"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for text, *group in zip(*(c.to_pylist() for c in batch.columns)):
                seen.update((w, *group) for w in {*(text or "").encode().translate(WORDS).split(), b""})
            columns = zip(*((*k, n) for k, n in seen.items())) if seen else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int32(), pa.int32(), pa.int64()))],
                                             ["word", "toxic", "fold", "docs"])

    words = rows.mapInArrow(count_words, "word binary, toxic int, fold int, docs long")
    number = lambda c, fold: F.sum(F.when((F.col("toxic") == c) & (F.col("fold") != fold), F.col("docs")).otherwise(0))
    # Counts without each fold, and last those of all documents.
    counts = store(words.groupBy("word").agg(*(F.array(*(number(c, k) for k in range(FOLDS + 1))).alias(n) for c, n in enumerate(("ordinary", "toxic")))), "toxic-words")
    total = counts.where(F.length("word") == 0).first()
    if not total or not total.ordinary[-1] or not total.toxic[-1]:
        return Model(b"", b"", (float(bool(total and total.toxic[-1])),) * (LEVELS + 1))
    uses = [_use(F.col("toxic")[k], F.col("ordinary")[k], total.toxic[k], total.ordinary[k]) for k in range(FOLDS + 1)]
    # Every use takes several of the labelled documents, whose number is bounded, so what comes back is too.
    found = counts.where(F.length("word") > 0).select("word", F.array(*uses).alias("uses")).where(F.exists("uses", lambda u: u > 0)).orderBy("word").collect()
    *without, whole = [_dictionaries([(bytes(r.word), r.uses[k]) for r in found]) for k in range(FOLDS + 1)]
    if whole[0] == whole[1]:
        return Model(b"", b"", (total.toxic[-1] / (total.toxic[-1] + total.ordinary[-1]),) * (LEVELS + 1))
    return Model(*whole, _calibrate(rows, without))


def _use(toxic: Column, ordinary: Column, n_toxic: int, n_ordinary: int) -> Column:
    """2 for a word of toxic text, 1 for another common one, else 0, from the documents of each class that hold it."""
    ratio = (toxic + 0.5) / (n_toxic + 1) / ((ordinary + 0.5) / (n_ordinary + 1))
    telling = (toxic >= 3) & (ratio > TOXIC_RATIO) & (_by_chance(toxic, ordinary, n_toxic / max(1, n_toxic + n_ordinary)) < CHANCE)
    common = (ordinary >= max(3, WORD_SHARE * n_ordinary)) | (toxic >= max(3, WORD_SHARE * n_toxic))
    return F.when(telling, 2).when(common, 1).otherwise(0)


def _dictionaries(uses: list[tuple[bytes, int]]) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary from words and their ``_use``."""
    shared, toxic = ([xxhash.xxh3_128_digest(w)[:CODE_BYTES] for w, u in uses if u == use] for use in (1, 2))
    # Codes of no word fill the ordinary dictionary up to the same length.
    filler = [xxhash.xxh3_128_digest(b" %d" % i)[:CODE_BYTES] for i in range(len(toxic))]
    return b"".join(shared + filler), b"".join(shared + toxic)


def _calibrate(rows: DataFrame, without: list[tuple[bytes, bytes]]) -> tuple[float, ...]:
    """The share of toxic documents at each step of gain, made to rise with it.

    ``without`` has the dictionaries learned without each fold of ``rows``.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = [gain_meter(*pair) for pair in without]
        for batch in batches:
            text, toxic, fold = batch.columns
            yield pa.RecordBatch.from_arrays([pa.array([gains[k](t) for t, k in zip(text.to_pylist(), fold.to_pylist())], pa.int32()), toxic], ["gain", "toxic"])

    found = rows.mapInArrow(measure, "gain int, toxic int").groupBy("gain").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("docs")).collect()
    by = {r.gain: (r.toxic, r.docs) for r in found}
    pools: list[list[float]] = []  # adjacent steps whose shares fall are pooled
    for step in range(LEVELS + 1):
        hits, docs = by.get(step, (0, 0))
        pools.append([hits + 0.5 * (step > 0), docs + 0.5 + 0.5 * (step == 0), 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return tuple(hits / docs for hits, docs, steps in pools for _ in range(int(steps)))


def _scorer(model: Model) -> Callable[[str | None], float]:
    if not model.toxic:
        return lambda text: model.scores[0]
    gain = gain_meter(model.ordinary, model.toxic)
    return lambda text: model.scores[gain(text)]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) per row of ``docs``, 0 to 1; a null text counts as empty."""
    ship_library(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = _scorer(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([rate(t.as_py()) for t in batch.column(1)], pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    ship_library(docs.sparkSession)
    at = docs.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = _scorer(model)
        for batch in batches:
            yield batch.filter(pa.array([rate(t.as_py()) < threshold for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(scan, docs.schema)
