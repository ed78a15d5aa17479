"""Repeated passages, found by hashing whole lines and the clauses of each line.

The normalised digests of all units are grouped over all documents, and every occurrence but the
earliest one, by doc_id and then by place, counts as repeated. Repeated lines go whatever their
length. A pasted passage seldom fills whole lines, so lines are also cut into clauses at their
punctuation: neighbouring repeated clauses form spans, and those of enough words go too, while
shorter ones stay, as short clauses recur by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelscope.llm.tables import doc_key, store
from barrelscope.session import ship_library

ENDS = re.compile(r"[.!?,;:]+(?=\s)|\n")
WORD = re.compile(r"\S+")
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32())])
# A word repeated so often in a row is a unit of its own, however often it is repeated.
RUN = 10
# A unit: its first clause's place, how many clauses it has if it is a whole line (else 0), start, end, words, digest.
Unit = tuple[int, int, int, int, int, int]


def _digest(words: list[str], seed: int) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(words).encode("utf-8", "replace"), seed) - (1 << 63)


def _without_runs(text: str, start: int, words: list[str]) -> Iterator[tuple[int, int, int, list[str]]]:
    """(start, end, number of words, words) of a clause's parts: runs of one word, which stand for themselves once, and the rest."""
    ends = [start + m.end() for m in WORD.finditer(text)]
    at = rest = 0
    while at < len(words):
        upto = at + 1
        while upto < len(words) and words[upto] == words[at]:
            upto += 1
        if upto - at >= RUN:
            for a, b, unit in ((rest, at, words[rest:at]), (at, upto, words[at:at + 1] * RUN)):
                if a < b:
                    yield ends[a - 1] if a else start, ends[b - 1], b - a, unit
            rest = upto
        at = upto
    if rest < len(words):
        yield ends[rest - 1] if rest else start, start + len(text), len(words) - rest, words[rest:]


def units(text: str | None) -> Iterator[Unit]:
    """Each clause and each line of ``text``, in characters; blanks and case don't change a digest."""
    text, start, place, line = text or "", 0, 0, []
    for end in [*(m.end() for m in ENDS.finditer(text)), len(text)]:
        words = text[start:end].lower().split()
        if words:
            parts = [(start, end, len(words), words)]
            if len(words) >= RUN and 2 * len(set(words)) <= len(words):
                parts = list(_without_runs(text[start:end], start, words))
            for a, b, n, unit in parts:
                yield place, 0, a, b, n, _digest(unit, 0)
                line.append((place, a, words if a == start else []))
                place += 1
        if line and (end == len(text) or text[end - 1] == "\n"):
            whole = [w for _, _, own in line for w in own]
            yield line[0][0], len(line), line[0][1], end, len(whole), _digest(whole, 1)
            line = []
        start = end


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, types = ["_id", "_text", "place", "clauses", "start", "end", "words", "digest"], [pa.int64()] * 2 + [pa.int32()] * 5 + [pa.int64()]
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = [(i, t, *u) for i, t, text in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns)) for u in units(text)]
            columns = zip(*rows) if rows else [()] * 8
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _merged(repeated: list[dict], min_words: int) -> list[dict]:
    """Spans of the ``repeated`` units of a document, which come by place: whole lines, and runs of clauses of enough words."""
    clauses = [u for u in repeated if not u["clauses"]]
    runs, spans = [], [u for u in repeated if u["clauses"]]
    for u in clauses:
        if runs and runs[-1]["place"] + 1 == u["place"]:
            runs[-1] = u | {"start": runs[-1]["start"], "words": runs[-1]["words"] + u["words"]}
        else:
            runs.append(u)
    found = []
    # The clauses of a repeated line are repeated too, so a line lies within a run or outside of all that stay.
    for u in sorted([*spans, *(r for r in runs if r["words"] >= min_words)], key=lambda u: (u["start"], -u["end"])):
        if found and u["end"] <= found[-1]["end"]:
            continue
        if found and u["start"] == found[-1]["end"]:
            found[-1] = {"start": found[-1]["start"], "end": u["end"], "words": found[-1]["words"] + u["words"]}
        else:
            found.append({k: u[k] for k in ("start", "end", "words")})
    return found


def repeated_spans(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """(_id, _text, spans): what each document repeats of earlier ones or of itself.

    ``_id`` and ``_text`` are the keys of ``tables.doc_key``; ``spans`` holds start, end (in
    characters of the original text, end exclusive) and the number of words, in order. Whole lines
    count whatever their length, parts of lines from ``min_words`` in a row. Documents that repeat
    neither are left out. Rows equal in id and text are one document.
    """
    ship_library(docs.sparkSession)
    schema = "_id long, _text long, place int, clauses int, start int, end int, words int, digest long"
    found = store(docs.select(*doc_key(), "text").mapInArrow(_units, schema), "clauses")
    at = F.struct("_id", "_text", "place")
    # Stored, so that the join below reads plain rows on both sides and Spark can split a digest that most documents share.
    firsts = store(found.groupBy("digest").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first != last").select("digest", "first"), "clauses")
    later = found.join(firsts, "digest").where(at != F.col("first"))
    grouped = later.groupBy("_id", "_text").agg(F.sort_array(F.collect_set(F.struct("place", "clauses", "start", "end", "words"))).alias("units"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                spans = pa.array([_merged(u.as_py(), min_words) for u in part.column(2)], pa.list_(SPAN))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), spans], ["_id", "_text", "spans"])

    return grouped.mapInArrow(merge, "_id long, _text long, spans array<struct<start:int,end:int,words:int>>").where(F.size("spans") > 0)


def cut(text: str | None, spans: list[dict] | None) -> str | None:
    """``text`` without ``spans``."""
    if text is None or not spans:
        return text
    starts, ends = [s["start"] for s in spans], [s["end"] for s in spans]
    return "".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` without the ``spans`` found by ``repeated_spans``; other rows and columns stay."""
    ship_library(docs.sparkSession)
    names = docs.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.column(0).flatten()))
            columns["text"] = pa.array([cut(t.as_py(), s.as_py()) for t, s in zip(columns["text"], batch.column(1))], pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    rows = docs.select(*doc_key(), F.struct("*").alias("_row")).join(spans, ["_id", "_text"], "left")
    return rows.select("_row", "spans").mapInArrow(scan, docs.schema)
