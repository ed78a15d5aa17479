"""Document probabilities from a lattice of word pieces.

A word's probability is the sum over all its segmentations into pieces of a given vocabulary,
found by forward recursion in log space. The vocabulary's own scores weigh the pieces at
first; expected counts over the training words, each distinct one once, then adapt the weights
to the spelling of new words. Words of the training texts are one more edge of the lattice,
from a word's start to its end, so that frequent words cost what they should.

Words have weights of their own in each kind of document, such as each language.
A document's kind is never looked at when it is scored: its probability is the sum over all kinds.
Its words are drawn from an urn: every word drawn goes back with one more like it, so words that
recur in the document grow cheaper.

Each distinct word is scored once. The commonest ones, up to a set number, are sent to all
tasks; a document's other words meet theirs in a join. Both ways give the same scores.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelscope.llm.tables import store
from barrelscope.session import ship_library

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
START = "▁"
# Counted as a token after each text; no word contains a line end.
END = b"\n"
HEAD_WORDS = 100_000
PRIOR_COUNT = 1000.0
# Words in the urn before the first one is drawn: the more, the less a document's own words count.
URN = 3000.0
# Kinds of documents with word weights of their own; documents of rarer kinds share one more.
KINDS = 63
# Weight of all documents' counts within those of one kind.
SHARED = 0.02
LOG10 = math.log(10)
LOG10_URN = math.log10(URN)


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then the end."""
    return [*(text or "").encode("utf-8", "replace").translate(LOWER).split(), END]


class Lattice:
    """Log weights of pieces that begin a word, of those that go on, and of stopping."""

    def __init__(self, first: dict[str, float], later: dict[str, float], stop: float, byte: float) -> None:
        self.first, self.later, self.stop, self.byte = self._with_prefixes(first), self._with_prefixes(later), stop, byte

    @staticmethod
    def _with_prefixes(pieces: dict[str, float]) -> dict[str, float | None]:
        """Also None for each beginning of a piece that is none itself, so that a search can end early."""
        return {p[:n]: None for p in pieces for n in range(1, len(p))} | pieces

    def edges(self, word: str) -> list[list[tuple[int, str | None, float]]]:
        """For each end position from 1: (start, piece, log weight); a character that no piece has counts by its bytes."""
        ends: list[list] = [[] for _ in word]
        pieces = self.first
        for start in range(len(word)):
            for end in range(start, len(word)):
                piece = word[start:end + 1]
                weight = pieces.get(piece, 0)
                if weight == 0:
                    break
                if weight is not None:
                    ends[end].append((start, piece, weight))
            pieces = self.later
            if start and self.later.get(word[start]) is None:
                ends[start].append((start, None, self.byte * len(word[start].encode("utf-8", "replace"))))
        return ends

    @staticmethod
    def forward(edges: list[list[tuple[int, str | None, float]]]) -> list[float]:
        """Log of the summed weight of all segmentations up to each position."""
        reached, exp, log = [0.0], math.exp, math.log
        for found in edges:
            if len(found) == 1:
                reached.append(reached[found[0][0]] + found[0][2])
                continue
            paths = [reached[i] + w for i, _, w in found]
            top = max(paths, default=-math.inf)
            reached.append(top + log(sum([exp(p - top) for p in paths])) if top > -math.inf else top)
        return reached

    def log_probability(self, word: str) -> float:
        return self.forward(self.edges(START + word))[-1] + self.stop

    def expected(self, word: str, times: int, counts: dict[tuple[bool, str], float]) -> None:
        """Add the expected number of uses of each piece in ``times`` occurrences of ``word``."""
        edges, exp = self.edges(START + word), math.exp
        reached = self.forward(edges)
        whole = reached[-1]
        left = [-math.inf] * len(edges) + [0.0]
        for end in range(len(edges), 0, -1):
            rest = left[end]
            if rest == -math.inf:
                continue
            for start, piece, weight in edges[end - 1]:
                path = weight + rest
                if piece is not None:
                    counts[start > 0, piece] += times * exp(min(0.0, reached[start] + path - whole))
                other = left[start]
                left[start] = path if other == -math.inf else max(other, path) + math.log1p(exp(-abs(other - path)))


def vocabulary_lattice(model: bytes, counts: dict[tuple[bool, str], float] | None = None, words: float = 0.0) -> Lattice:
    """Weights from the scores in a SentencePiece file, adapted by expected ``counts`` in ``words`` words.

    Scores are log probabilities or, in a merge vocabulary, negative ranks, which then weigh
    like the ranks of words in a text: by their inverse.
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
    ranks = min(scores.values()) < -100
    weights = {p: 1 / (10 - s) if ranks else math.exp(s) for p, s in scores.items()}
    parts = []
    for later in (False, True):
        own = {p: w for p, w in weights.items() if p.startswith(START) != later}
        least = min(own.values())
        if later:
            own |= {"": sum(own.values()) / 4, "byte": 256 * least}  # the word stops; some byte
        total = sum(own.values())
        found = {p: (counts or {}).get((later, p), 0.0) for p in own}
        found[""] = words if later else 0.0
        mass = sum(found.values()) + PRIOR_COUNT
        parts.append({p: math.log((found[p] + PRIOR_COUNT * w / total) / mass) for p, w in own.items()})
    first, later = parts
    return Lattice(first, later, later.pop(""), later.pop("byte") - math.log(256))


def _columns(rows: list[tuple], **types: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))


def word_counts(docs: DataFrame, training: Column, kind: Column, kinds: int) -> DataFrame:
    """(word, count, by_kind) of every distinct token of ``docs``; only rows where ``training`` holds add to the counts.

    ``kind`` is a number below ``kinds``, the place of its count in the array ``by_kind``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2500):
                seen = defaultdict(Counter)
                for text, learn, of in zip(*(c.to_pylist() for c in batch.slice(start, 2500).columns)):
                    own = tokens(text)
                    seen[of].update(own if learn else dict.fromkeys(own, 0))
                for of, found in seen.items():
                    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64()),
                                                      pa.array([of] * len(found), pa.int32())], ["word", "count", "kind"])

    found = docs.select("text", training, kind).mapInArrow(scan, "word binary, count long, kind int")
    each = [F.sum(F.when(F.col("kind") == k, F.col("count")).otherwise(0)) for k in range(kinds)]
    return found.groupBy("word").agg(F.sum("count").alias("count"), F.array(*each).alias("by_kind"))


def _adapted(counts: DataFrame, model: bytes) -> Lattice:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, found = vocabulary_lattice(model), defaultdict(float)
        for batch in batches:
            for word in batch.column(0).to_pylist():
                lattice.expected(word.decode("utf-8", "replace"), 1, found)
        yield _columns([(*k, v) for k, v in found.items()], later=pa.bool_(), piece=pa.string(), uses=pa.float64())

    words = counts.where((F.col("count") > 0) & (F.col("word") != F.lit(END))).select("word")
    uses = words.mapInArrow(scan, "later boolean, piece string, uses double").groupBy("later", "piece").agg(F.sum("uses").alias("uses"))
    found = {(r.later, r.piece): r.uses for r in uses.collect()}  # at most two rows per piece of the vocabulary
    return vocabulary_lattice(model, found, words.count())


def _word_scores(counts: DataFrame, lattice: Lattice, total: int, distinct: int, words: np.ndarray, unseen: float) -> DataFrame:
    """(word, count, base, scores) with log10 probabilities; ``scores`` are those of the word among words in each kind of document.

    ``words`` has the number of training words of each kind. Known words together have the same
    share of a text in all kinds; each kind deals it by its own counts.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, count, by_kind = batch.columns
            spelled = np.array([0.0 if w == END else lattice.log_probability(w.decode("utf-8", "replace")) for w in word.to_pylist()]) + math.log(unseen)
            found = count.to_numpy().astype(float)
            overall = (found / max(words.sum(), 1))[:, None]
            own = np.where(words, by_kind.flatten().to_numpy().reshape(-1, len(words)) / np.maximum(words, 1), overall)
            with np.errstate(divide="ignore"):
                scores = np.logaddexp(np.log((1 - unseen) * ((1 - SHARED) * own + SHARED * overall)), spelled[:, None]) / LOG10
            ends = pa.array(np.arange(len(scores) + 1, dtype=np.int32) * len(words))
            yield pa.RecordBatch.from_arrays([word, count, pa.array(np.log10((found + 1) / (total + distinct + 1))),
                                              pa.ListArray.from_arrays(ends, pa.array(scores.ravel()))], ["word", "count", "base", "scores"])

    return counts.select("word", "count", "by_kind").mapInArrow(scan, "word binary, count long, base double, scores array<double>")


def _commonest(scores: DataFrame, size: int) -> DataFrame:
    """At most ``size`` of the commonest words, and nearly as many if there are enough.

    Counts of words by the size of their count, each size dealt into 32 by hash, tell from which
    on all fit in. So every task sends its own share of them only.
    """
    level = 32 * F.floor(16 * F.log2(F.col("count") + 1)) + F.pmod(F.xxhash64("word"), F.lit(32))
    words = scores.where(F.col("word") != F.lit(END)).withColumn("level", level)
    least, found = None, 0
    for row in words.groupBy("level").count().orderBy(F.desc("level")).collect():  # at most 32 * 16 * 63 rows
        found += row["count"]
        if found > size:
            break
        least = row.level
    return words.where(F.col("level") >= least if least is not None else F.lit(False)).drop("level")


def again(score: float, times: int) -> float:
    """Log10 of what a word of log10 probability ``score`` adds to the urn's odds by its draws after the first."""
    own = URN * 10 ** score
    return (math.lgamma(own + times) - math.lgamma(own + 1)) / LOG10


def _again(score: Column, times: Column) -> Column:
    """``again`` as an expression, for words that few documents have."""
    more = F.aggregate(F.sequence(F.lit(1).cast("long"), times - 1), F.lit(0.0), lambda sum_, n: sum_ + F.log10(URN * F.pow(F.lit(10.0), score) + n))
    return F.when(times > 1, more).otherwise(0.0)


def document_scores(docs: DataFrame, training: Column, model: bytes, kind: str = "lang") -> DataFrame:
    """(doc_id, training, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``.

    ``training`` marks the rows to learn from, ``model`` is a SentencePiece file, ``kind`` the column
    with the documents' kinds, if ``docs`` has it; only learning uses it. ``score`` is the
    log10 probability of the text, ``base_score`` that of a plain word model with one added to
    each count. Null and empty texts consist of their end alone. Without training rows the
    vocabulary's own scores are all there is.
    """
    ship_library(docs.sparkSession)
    of = F.col(kind).cast("string") if kind in docs.columns else F.lit(None).cast("string")
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training"), of.alias("kind"))
    kinds = [r.kind for r in docs.where("training and kind is not null").groupBy("kind").count().orderBy(F.desc("count"), "kind").limit(KINDS).collect()]
    number = reduce(lambda so_far, k: so_far.when(F.col("kind") == kinds[k], k + 1), range(1, len(kinds)), F.when(F.col("kind") == kinds[0], 1)).otherwise(0) if kinds else F.lit(0)
    counts = store(word_counts(docs, F.col("training"), number.alias("kind"), len(kinds) + 1), "word-counts")
    count = F.col("count")
    total, distinct, single, *by_kind = (v or 0 for v in counts.agg(
        F.sum("count"), F.count_if(count > 0), F.count_if(count == 1), *[F.sum(F.col("by_kind")[k]) for k in range(len(kinds) + 1)]).first())
    texts = np.array((counts.where(F.col("word") == F.lit(END)).first() or {"by_kind": [0] * len(by_kind)})["by_kind"], float)
    ends = int(texts.sum())
    words = total - ends
    unseen = min((single + 1) / (words + 1), 0.5) if words else 1.0  # probability that a word is new, after Good and Turing
    scores = store(_word_scores(counts, _adapted(counts, model), total, distinct, np.array(by_kind, float) - texts, unseen), "word-scores")
    head = _commonest(scores, HEAD_WORDS).toArrow()  # HEAD_WORDS rows at most
    table = docs.sparkSession.sparkContext.broadcast((
        {word: i for i, word in enumerate(head["word"].to_pylist())}, (head["count"].to_numpy() > 0).astype(np.int64), head["base"].to_numpy(),
        np.array(head["scores"].to_pylist(), float).reshape(-1, len(by_kind)), np.log10((texts + 1 / len(texts)) / (ends + 1))))
    end, end_base = (ends + 1) / (total + 2), math.log10((ends + 1) / (total + distinct + 1))

    def of_length(n: int) -> float:
        """What the number of words adds: that so many came before the end, and the size of the urn at each draw."""
        urn = n * math.log(URN) - math.lgamma(URN + n) + math.lgamma(URN)
        return (urn + n * math.log(1 - end) + math.log(end)) / LOG10

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, known, bases, by_kind, shares = table.value  # by_kind: a row of scores for each word
        find, row = places.get, TaskContext.get().partitionId() << 36
        for batch in batches:
            for start in range(0, batch.num_rows, 2500):
                rows = []
                for doc_id, text, learn in zip(*(c.slice(start, 2500).to_pylist() for c in batch.columns)):
                    own = tokens(text)
                    row += 1
                    at, drawn = [], []
                    for word, times in Counter(own[:-1]).items():
                        if (place := find(word)) is None:
                            rows.append((row, None, None, times, None, None, None, word))
                        else:
                            at.append(place)
                            drawn.append(times)
                    times, at = np.array(drawn, np.int64), np.array(at, np.int64)
                    each = by_kind[at]
                    score = shares + each.sum(axis=0)
                    for i in np.flatnonzero(times > 1):
                        score += [again(s, drawn[i]) for s in each[i].tolist()]
                    score -= (times - 1).sum() * LOG10_URN
                    rows.append((row, doc_id, learn, len(own), int(times @ known[at]) + (ends > 0), float(times @ bases[at]) + end_base,
                                 (score + of_length(len(own) - 1)).tolist(), None))
                yield _columns(rows, row=pa.int64(), doc_id=pa.int64(), training=pa.bool_(), times=pa.int64(), n_known=pa.int64(),
                               base=pa.float64(), scores=pa.list_(pa.float64()), word=pa.binary())

    parts = store(docs.select("doc_id", "text", "training").mapInArrow(
        scan, "row long, doc_id long, training boolean, times long, n_known long, base double, scores array<double>, word binary"), "scores")
    # One sum for each kind: only whole documents can be summed over kinds.
    names = [f"k{k}" for k in range(len(by_kind))]
    times, score = F.col("times"), [F.col("scores")[k] for k in range(len(by_kind))]
    whole = parts.where("word is null").select("row", "doc_id", "training", times.alias("n_tokens"), "n_known", "base", *[s.alias(n) for s, n in zip(score, names)])
    rest = parts.where("word is not null").select("row", "times", "word").join(scores, "word").select(
        "row", F.lit(None).cast("long"), F.lit(None).cast("boolean"), F.lit(0).cast("long"), times * (F.col("count") > 0).cast("long"),
        times * F.col("base"), *[s + _again(s, times) - (times - 1) * LOG10_URN for s in score])
    sums = whole.union(rest).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("training").alias("training"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.sum("base").alias("base_score"), *[F.sum(n).alias(n) for n in names]).withColumn("top", F.array_max(F.array(*names)))
    return sums.select("doc_id", "training", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score",
                       (F.col("top") + F.log10(reduce(Column.__add__, [F.pow(F.lit(10.0), F.col(n) - F.col("top")) for n in names]))).alias("score"))
