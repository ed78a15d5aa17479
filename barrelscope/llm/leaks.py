"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A whole document is a poor partner for a short test item: their sets of shingles differ in
size a thousandfold, and so hardly ever share a MinHash. So items are partitioned by size, and
each partition searches windows of documents that are at most twice its largest item. An item
within a document lies whole within one of these overlapping windows, where at least a sixth
of all shingles are its own; one equal value among the ``HASHES`` smallest ones makes it a
candidate. The shortest items search windows of a single shingle instead. Exact containment of
the item's shingles in the document decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelscope.session import ship_library

HASHES = 48
# Shingles in a block; a window is two blocks or a power of two times that.
BLOCK = 16
# Characters of benchmark text that one pass over the documents searches for.
PASS_CHARS = 8_000_000
# The partition of items of at most half a block: their windows are single shingles, and fewer hashes do.
SINGLE, SINGLE_HASHES = -1, 12
SIGNS = bytes(32 if c < 48 or 57 < c < 65 or 90 < c < 97 or 122 < c < 128 else c for c in range(256))
FACTORS = np.random.default_rng(8).integers(1, 1 << 63, (HASHES + 1, 8), np.uint64) * 2 + 1


class _Hashes(dict):
    """Word to 64-bit hash; forgets all when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def words(text: str | None) -> list[bytes]:
    """Words in lower case; ASCII signs and white space separate them."""
    return (text or "").lower().encode("utf-8", "replace").translate(SIGNS).split()


def _shingle_hashes(found: list[bytes], hashes: _Hashes, size: int) -> np.ndarray:
    each = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    n = len(found) - size + 1
    return sum((each[i:i + n] * FACTORS[HASHES, i] for i in range(1, size)), each[:n] * FACTORS[HASHES, 0])


def _shingles(found: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(found[i:] for i in range(size))))


class Index:
    """The MinHashes of benchmark items, by partition of their size."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, containment: float) -> None:
        self.size, self.containment, self.hashes = shingle_words, containment, _Hashes()
        self.sets: list[tuple[int, set]] = []
        self.found: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        self.widths: set[int] = set()
        for item_id, text in items:
            if len(w := words(text)) < shingle_words:
                continue
            own = _shingles(w, shingle_words)
            width = ((len(own) - 1) // BLOCK).bit_length() if len(own) > BLOCK // 2 else SINGLE
            self.widths.add(width)
            hashed = _shingle_hashes(w, self.hashes, shingle_words)
            for k in range(HASHES):
                self.found[width, k, int((hashed * FACTORS[k, 0]).min())].append(len(self.sets))
            self.sets.append((item_id, own))
        self.marks = {(width, k): np.zeros(1 << 16, bool) for width in self.widths for k in range(HASHES)}
        for width, k, low in self.found:
            self.marks[width, k][low & 0xFFFF] = True

    def search(self, texts: list[str | None]) -> list[list[tuple[int, float]]]:
        """For each text, the (item_id, containment) of every item it holds."""
        out: list[list[tuple[int, float]]] = [[] for _ in texts]
        split, blocks, owners = [], [], []
        reach = 2 << max(0, *self.widths, 0)
        for i, text in enumerate(texts):
            split.append(w := words(text))
            if len(w) < self.size or not self.sets:
                continue
            hashed = _shingle_hashes(w, self.hashes, self.size)
            n = -(-len(hashed) // BLOCK)
            n += min(reach - 1, 4 * n)  # a window never mixes two documents: the last ones are filled up with a shingle of their own
            blocks.append(np.concatenate([hashed, np.full(n * BLOCK - len(hashed), hashed[0])]))
            owners.append(np.full(n, i))
        if not blocks:
            return out
        lanes, owner = np.ascontiguousarray(np.concatenate(blocks).reshape(-1, BLOCK).T), np.concatenate(owners)
        candidates = set()

        def fetch(width: int, k: int, low: np.ndarray, of: np.ndarray) -> None:
            for at in np.flatnonzero(self.marks[width, k][low & np.uint64(0xFFFF)]):
                candidates.update((int(of[at]), item) for item in self.found.get((width, k, int(low[at])), ()))

        for k in range(HASHES):
            hashed = lanes * FACTORS[k, 0]
            if SINGLE in self.widths and k < SINGLE_HASHES:
                fetch(SINGLE, k, hashed.ravel(), np.tile(owner, BLOCK))
            low = hashed.min(axis=0)
            for width in range(max(self.widths) + 1):
                step = 1 << width
                low = np.minimum(low, np.append(low[step:], np.full(min(step, len(low)), low[-1])))
                if width in self.widths:
                    fetch(width, k, low, owner)
        sets: dict[int, set] = {}
        for i, item in sorted(candidates):
            if i not in sets:
                sets = {i: _shingles(split[i], self.size)}
            item_id, own = self.sets[item]
            if (share := len(own & sets[i]) / len(own)) >= self.containment:
                out[i].append((item_id, share))
        return out


def _passes(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``PASS_CHARS`` characters, so that no more is ever sent to the executors at once."""
    items = items.where("text is not null").select(F.col("item_id").cast("long"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = chars // PASS_CHARS + 1
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()]


def _by_slices(batch: pa.RecordBatch, column: int, search: Callable) -> Iterator[tuple[pa.RecordBatch, list]]:
    for start in range(0, batch.num_rows, 500):
        part = batch.slice(start, 500)
        yield part, search(part.column(column).to_pylist())


def leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment): each benchmark item that a document holds, from ``containment`` up.

    ``containment`` is the share of the item's distinct ``shingle_words``-word shingles that
    occur in the document. Items of fewer words than a shingle are never found: they say too
    little to identify a text. Null and empty texts hold nothing; repeated documents and items
    give repeated rows.
    """
    ship_library(docs.sparkSession)
    schema = "doc_id long, item_id long, containment double"

    def scan_for(wanted: list[tuple[int, str]]) -> Callable:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Index(wanted, shingle_words, containment)
            for batch in batches:
                for part, hits in _by_slices(batch, 1, index.search):
                    rows = [(d, *h) for d, own in zip(part.column(0).to_pylist(), hits) for h in own]
                    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                                     ["doc_id", "item_id", "containment"])
        return scan

    found = None
    for wanted in _passes(items):
        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan_for(wanted), schema)
        found = part if found is None else found.union(part)
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """``docs`` without the rows in which ``leaks`` finds an item."""
    ship_library(docs.sparkSession)
    at = docs.columns.index("text")

    def scan_for(wanted: list[tuple[int, str]]) -> Callable:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Index(wanted, shingle_words, containment)
            for batch in batches:
                for part, hits in _by_slices(batch, at, index.search):
                    yield part.filter(pa.array([not h for h in hits], pa.bool_()))
        return scan

    for wanted in _passes(items):
        docs = docs.mapInArrow(scan_for(wanted), docs.schema)
    return docs
