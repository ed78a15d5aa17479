"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Documents are taken in batches, those with the largest ids first. The hashes of lines already
met lie in sorted runs; a batch anti-joins its own hashes with the runs, and what is left, the
lines that it is the first to hold, becomes a run of its own together with the document that
keeps the line. When a level has ``FANOUT`` runs they are merged to one run of the next level,
so a batch never meets more than a few runs per level. Native functions only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelscope.llm.tables import doc_key, store

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FANOUT = 3
HASH = ["h1", "h2"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


class Runs:
    """(h1, h2, keeper) of every line met so far, in levels of sorted runs."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    def rows(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.union, runs) if runs else None

    def _add(self, rows: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(store(rows.sortWithinPartitions(*HASH), "line-runs"))
        if len(self.levels[level]) == FANOUT:
            merged, self.levels[level] = reduce(DataFrame.union, self.levels[level]), []
            self._add(merged.repartition(*HASH), level + 1)

    def take(self, batch: DataFrame) -> None:
        """Add the lines of ``batch`` (h1, h2, keeper; each line once) that no run holds."""
        met = self.rows()
        self._add(batch if met is None else batch.join(met.hint("merge"), HASH, "left_anti"), 0)


def _dropped(docs: DataFrame, min_chars: int, min_docs: int, batches: int) -> DataFrame:
    """(_id, _text, places): the places of the lines that each document loses."""
    key = F.translate(F.btrim("line", F.lit(BLANKS)), UPPER, LOWER)
    long_lines = docs.select(*doc_key(), F.posexplode(_lines(F.col("text"))).alias("place", "line")) \
        .select("_id", "_text", "place", key.alias("key")).where(F.length("key") >= min_chars)
    lines = store(long_lines.select("_id", "_text", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")), "lines")
    cuts = lines.agg(F.percentile_approx("_id", [i / batches for i in range(1, batches)])).first()[0] or []
    common = lines.groupBy(*HASH).agg(F.countDistinct("_id").alias("docs")).where(F.col("docs") >= min_docs).select(*HASH)
    batch = reduce(lambda so_far, cut: so_far + (F.col("_id") <= cut).cast("int"), cuts, F.lit(0))
    # Grouped before the join, so that a line that most documents share never meets in one task.
    met = store(lines.groupBy(batch.alias("batch"), *HASH).agg(F.max("_id").alias("keeper")).join(common, HASH), "lines")
    runs = Runs()
    for number in range(batches):
        runs.take(met.where(F.col("batch") == number).select(*HASH, "keeper"))
    lost = lines.join(runs.rows(), HASH).where("_id != keeper")
    return lost.groupBy("_id", "_text").agg(F.collect_list("place").alias("places"))


def shared_lines_removed(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """(row, n_lines, n_dropped, kept) per row of ``docs``; ``row`` is the row itself as a struct.

    Lines are equal if they are so without blanks at their ends and with A-Z in lower case. One
    of at least ``min_chars`` characters that at least ``min_docs`` documents hold stays only in
    that with the largest doc_id, wherever it stands there. ``kept`` is what stays, joined by
    line ends. A null or empty text is one empty line. Documents without an id count as one
    document that comes before all others; repeated rows lose the same lines.
    """
    rows = docs.select(*doc_key(), F.struct("*").alias("row"))
    text, lines = F.coalesce("row.text", F.lit("")), _lines(F.col("row.text"))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "places")
    joined = rows.join(_dropped(docs, min_chars, min_docs, batches), ["_id", "_text"], "left")
    return joined.select(
        "row", F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.array_distinct("places")), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), text).otherwise(
            F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")).alias("kept"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with the remaining lines as text; a null text stays null."""
    done = shared_lines_removed(docs, min_chars, min_docs)
    kept = F.when(F.col("row.text").isNotNull(), F.col("kept"))
    return done.select(*[kept.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
