"""Near-duplicates by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits: each is the majority of that bit over the hashes of the text's word
shingles. Two fingerprints that differ in few bits differ in even fewer within one of their
segments, so the search enumerates the small ball around each segment, fetches the
fingerprints that have one of these values there, and verifies the distance over all bits.
Equal fingerprints are one node, so copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelscope.llm.components import components
from barrelscope.llm.tables import NO_ID, doc_key, keep_rows, store
from barrelscope.session import ship_library

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of ``text``; zero if it has no words.

    Words are runs without ASCII white space, A-Z in lower case. A text with fewer words than a
    shingle is one shingle.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):  # the bits of a very long text never lie in memory at once
        ones += np.unpackbits(hashes[start:start + 4096, None].byteswap().view(np.uint8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(_id, _text, bits) per row of ``docs``: its key and its fingerprint as a signed long."""
    ship_library(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(2)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits.view(np.int64))], ["_id", "_text", "bits"])

    return docs.select(*doc_key(), "text").mapInArrow(scan, "_id long, _text long, bits long")


def _segments(n: int) -> list[tuple[int, int]]:
    """(shift, mask) of ``n`` nearly equal parts of 64 bits."""
    edges = [64 * i // n for i in range(n + 1)]
    return [(lo, (1 << (hi - lo)) - 1) for lo, hi in zip(edges, edges[1:])]


def _part(shift: int, mask: int) -> Column:
    return F.shiftrightunsigned("bits", shift).bitwiseAND(F.lit(mask))


def _entry(segment: int, value: Column) -> Column:
    return F.struct(F.lit(segment).alias("segment"), value.alias("value"))


def _ball(segment: int, value: Column, flips: list[int]) -> Column:
    return F.transform(F.array(*map(F.lit, flips)), lambda flip: _entry(segment, value.bitwiseXOR(flip.cast("long"))))


def near_links(bits: DataFrame, max_distance: int, segments: int = 2) -> DataFrame:
    """(a, b), a < b: all pairs in the distinct fingerprints ``bits`` at most ``max_distance`` bits apart.

    With r = max_distance, s = segments, a pair within r bits is within r // s bits in one of the
    first r % s + 1 segments or within r // s - 1 bits in one of the others; a segment's ball
    has that radius.
    """
    table, probes = [], []
    for k, (shift, mask) in enumerate(_segments(segments)):
        radius = max_distance // segments - (k > max_distance % segments)
        if radius < 0:
            continue
        width = mask.bit_length()
        ball = [sum(1 << i for i in flips) for n in range(radius + 1) for flips in combinations(range(width), n)]
        table.append(_entry(k, _part(shift, mask)))
        probes.append(_ball(k, _part(shift, mask), ball))
    kept = bits.select(F.col("bits").alias("a"), F.inline(F.array(*table)))
    asked = bits.select(F.col("bits").alias("b"), F.inline(F.concat(*probes)))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    # A ball is symmetrical, so it is enough that the greater of the two asks for the lesser. Spark takes the balls
    # for as small as the fingerprints they come from and would broadcast them all.
    found = kept.join(asked.hint("merge"), ["segment", "value"]).where(near).select("a", "b")
    return found.distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id that links of at most ``max_distance`` bits reach,
    the document's own included. Texts without words share the fingerprint zero and are linked
    like any others. Rows with a null doc_id take part; where no document of a group has an id,
    its component_id is null. Repeated rows come back as often as they are in ``docs``.
    """
    rows = _grouped(docs, shingle_words, max_distance)
    return rows.select(_real("_id").alias("doc_id"), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                       "component_id")


def _real(name: str) -> Column:
    return F.when(F.col(name) != NO_ID, F.col(name))


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """(_id, _text, bits, component, component_id) per row; component: the group's least fingerprint."""
    rows = store(fingerprints(docs, shingle_words), "simhash")
    nodes = store(rows.groupBy("bits").agg(F.min(_real("_id")).alias("first_id")), "simhash")
    joined = components(near_links(nodes.select("bits"), max_distance), "simhash").withColumnRenamed("node", "bits")
    labelled = nodes.join(joined, "bits", "left").select("bits", "first_id", F.coalesce("component", "bits").alias("component"))
    firsts = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = store(labelled.join(firsts, "component").select("bits", "component", "component_id"), "simhash")
    return rows.join(groups, "bits")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the least doc_id.

    Where several rows have that id, the one with the least text hash stays; groups without
    any id keep one row too.
    """
    rows = _grouped(docs, shingle_words, max_distance)
    best = F.struct(F.col("_id").eqNullSafe(F.lit(NO_ID)).alias("no_id"), "_id", "_text")
    return keep_rows(docs, rows.groupBy("component").agg(F.min(best).alias("best")).select("best._id", "best._text"))
