"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by their counts. For every sample, each word draws gamma
variates that depend on the word alone, and the word whose draw is least for its weight is
taken. Two documents take the same word at the same weight level with a probability equal to
their generalised Jaccard similarity, the sum of the smaller over the sum of the larger counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelscope.session import ship_library

SAMPLES = 64
# Draws come from a table by 16 bits of each word's hash, mixed anew for every sample.
_RANDOM = np.random.default_rng(2010)
GAMMA = _RANDOM.gamma(2, 1, 1 << 16).astype(np.float32)
LOG_GAMMA = np.log(_RANDOM.gamma(2, 1, 1 << 16)).astype(np.float32)
SHIFT = _RANDOM.random(1 << 16).astype(np.float32)
MIX = _RANDOM.integers(1, 1 << 63, SAMPLES, np.uint64) * 2 + 1
LEVEL_MIX = np.uint64(0x9E3779B97F4A7C15)
# Words looked at together: the draws of a very long text never lie in memory at once.
BLOCK = 4096


def signature(text: str) -> np.ndarray:
    """``SAMPLES`` numbers of 16 bits; all zero for a text without words."""
    counts = Counter(text.split())
    if not counts:
        return np.zeros(SAMPLES, np.uint16)
    words = np.fromiter((xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace")) for w in counts), np.uint64, len(counts))
    weights = np.log(np.fromiter(counts.values(), np.float32, len(counts)))
    least, taken = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    for start in range(0, len(words), BLOCK):
        mixed = words[start:start + BLOCK, None] * MIX
        at = (mixed >> np.uint64(48)).astype(np.intp)
        gamma, shift = GAMMA[at], SHIFT[at]
        level = np.floor(weights[start:start + BLOCK, None] / gamma + shift)
        draw = LOG_GAMMA[at] - gamma * (level - shift + 1)
        best = draw.argmin(axis=0)
        every = np.arange(SAMPLES)
        low = draw[best, every]
        code = (mixed[best, every] ^ (level[best, every].astype(np.int64).astype(np.uint64) + np.uint64(1)) * LEVEL_MIX) * LEVEL_MIX
        taken = np.where(low < least, code, taken)
        least = np.minimum(low, least)
    return (taken >> np.uint64(48)).astype(np.uint16)


def fingerprints(docs: DataFrame, columns: Sequence[str] = ("text",)) -> DataFrame:
    """``docs`` with the texts in ``columns`` replaced by their fingerprints: ``SAMPLES`` times four hex digits.

    Null texts count as empty, and texts without words are alike. All rows and other columns stay
    as they are, repeated ones too; column names must be distinct.
    """
    ship_library(docs.sparkSession)
    places = {docs.columns.index(c): c for c in columns}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, name in places.items():
                found = [signature(t.as_py() or "").astype(">u2").tobytes().hex() for t in batch.column(at)]
                batch = batch.set_column(at, name, pa.array(found, pa.string()))
            yield batch

    return docs.mapInArrow(scan, docs.schema)


def likeness(a: Column, b: Column) -> Column:
    """The share of samples in which two fingerprints agree: an estimate of generalised Jaccard similarity."""
    sample = lambda f, i: F.substring(f, 4 * i + 1, F.lit(4))
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: sample(a, i) == sample(b, i))) / SAMPLES
