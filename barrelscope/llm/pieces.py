"""SentencePiece encoding and decoding with a given merge vocabulary, by suffix-array matching.

The words of a batch are joined to one text and indexed by a suffix array. Every piece of the
vocabulary is binary-searched for its range of occurrences; the occurrences, laid out by
position, are the edges from which words are built: starting from single characters, the edge
of the best-ranked piece that joins two neighbours is taken, the leftmost first, until none is
left. That is the order in which SentencePiece applies a merge vocabulary, so the ids are the
same. Pieces never reach over the start of a word, so each distinct word is matched once.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelscope.session import ship_library

SPACE = "▁"
# A word with the blanks before it; line ends are in no piece, so they part words too.
SEGMENTS = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
# Characters indexed at once, and of documents held at once.
INDEX_CHARS, SLICE_CHARS = 600_000, 4_000_000
CACHED_WORDS = 250_000
# Words of up to this many characters are merged together, longer ones one by one.
SHORT = 48
NONE = np.int32(2**31 - 1)


class Pieces:
    """A merge vocabulary, ready to encode and decode texts."""

    def __init__(self, model: bytes) -> None:
        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = model.get_piece_size()
        plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        plain.sort(key=lambda i: (-model.get_score(i), i))
        texts = [model.id_to_piece(i) for i in plain]
        self.ids = np.array(plain, np.int32)
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.longest = max(map(len, texts))
        self.width = -(-self.longest // 4) * 4
        self.alphabet = np.array(sorted({ord(c) for t in texts for c in t}), np.uint32)
        self.bits = int(len(self.alphabet) + 1).bit_length()
        self.lengths = np.array([len(t) for t in texts])
        self.low, self.high = (np.array([self._packed(t, fill) for t in texts], np.int64).T for fill in (0, (1 << self.bits) - 1))
        self.surface = [b""] * n
        for i, t in zip(plain, texts):
            self.surface[i] = t.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.surface[i] = bytes([b])
        self.known: dict[str, bytes] = {}

    def _packed(self, piece: str, fill: int) -> list[int]:
        codes = [int(c) for c in self._codes(piece)] + [fill] * (self.width - len(piece))
        return [sum(c << self.bits * (3 - j) for j, c in enumerate(codes[i:i + 4])) for i in range(0, self.width, 4)]

    def _codes(self, text: str) -> np.ndarray:
        """Each character's place in the alphabet of the vocabulary, from 1; 0: not in it."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == points, at + 1, 0).astype(np.int64)

    def edges(self, text: str) -> np.ndarray:
        """Rank of the piece of each length at each position of ``text``, ``NONE`` where there is none."""
        codes = np.append(self._codes(text), np.zeros(self.width + 4, np.int64))
        n = len(text)
        packed = codes[:-3] << 3 * self.bits | codes[1:-2] << 2 * self.bits | codes[2:-1] << self.bits | codes[3:]
        rank = np.unique(packed, return_inverse=True)[1].astype(np.int64)
        reach = 4
        while reach < self.width:  # prefix doubling, as far as the longest piece needs
            rank = np.unique(rank * (len(rank) + 1) + np.append(rank[reach:], np.zeros(reach, np.int64)), return_inverse=True)[1].astype(np.int64)
            reach *= 2
        suffixes = np.argsort(rank[:n], kind="stable")
        first, last = self._place(packed, suffixes, self.low), self._place(packed, suffixes, self.high)
        counts = last - first
        piece = np.repeat(np.arange(len(counts)), counts)
        at = suffixes[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)]
        table = np.full((n, self.longest + 1), NONE, np.int32)
        table[at, self.lengths[piece]] = piece
        return table

    def _place(self, packed: np.ndarray, suffixes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """How many suffixes come before each of ``keys``, by binary search for all of them at once."""
        lo, hi = np.zeros(keys.shape[1], np.int64), np.full(keys.shape[1], len(suffixes))
        while (open_ := lo < hi).any():
            mid = (lo + hi) // 2
            at = suffixes[np.minimum(mid, len(suffixes) - 1)]
            less, same = np.zeros(len(at), bool), np.ones(len(at), bool)
            for j, key in enumerate(keys):
                there = packed[np.minimum(at + 4 * j, len(packed) - 1)]
                less |= same & (there < key)
                same &= there == key
            lo, hi = np.where(open_ & less, mid + 1, lo), np.where(open_ & ~less, mid, hi)
        return lo

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` and remember their ids."""
        text = "".join(words)
        table = self.edges(text)
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes) - sizes
        merged = np.ones(len(text), np.int64)  # length of the symbol at each position; 0: inside another
        short = np.repeat(sizes <= SHORT, sizes)
        self._merge_together(table, merged, np.flatnonzero(short), np.repeat(np.arange(len(words)), sizes)[short])
        for w in np.flatnonzero(sizes > SHORT):
            self._merge_one(table, merged, int(starts[w]), int(starts[w] + sizes[w]))
        at = np.flatnonzero(merged)
        ranks = table[at, merged[at]]
        ids = np.where(ranks == NONE, -1, self.ids[np.minimum(ranks, len(self.ids) - 1)]).astype(np.int32)
        bounds = np.searchsorted(at, np.append(starts, len(text)))
        raw, strange = ids.tobytes(), set(np.searchsorted(bounds, np.flatnonzero(ids < 0), "right") - 1)
        for w, word in enumerate(words):
            a, b = bounds[w], bounds[w + 1]
            if w in strange:
                self.known[word] = b"".join(
                    ids[i:i + 1].tobytes() if ids[i] >= 0 else self.bytes[list(text[at[i]].encode("utf-8", "replace"))].tobytes() for i in range(a, b))
            else:
                self.known[word] = raw[4 * a:4 * b]

    def _merge_together(self, table: np.ndarray, merged: np.ndarray, at: np.ndarray, word: np.ndarray) -> None:
        """One merge in every word at a time, until no word has any left."""
        while len(at) > 1:
            both = merged[at[:-1]] + merged[at[1:]]
            rank = np.where((word[:-1] == word[1:]) & (both <= self.longest), table[at[:-1], np.minimum(both, self.longest)], NONE)
            rank = np.append(rank, NONE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank, first)
            size = np.diff(np.append(first, len(at)))
            hit = np.flatnonzero((rank == np.repeat(best, size)) & (rank != NONE))
            hit = hit[np.append(True, word[hit[1:]] != word[hit[:-1]])] if len(hit) else hit
            merged[at[hit]] = both[hit]
            merged[at[hit + 1]] = 0
            left = np.repeat(best != NONE, size)
            left[hit + 1] = False
            at, word = at[left], word[left]

    def _merge_one(self, table: np.ndarray, merged: np.ndarray, start: int, end: int) -> None:
        """The same merges in one long word, with a heap."""
        after, before = {i: i + 1 for i in range(start, end)}, {i: i - 1 for i in range(start, end)}
        size = dict.fromkeys(range(start, end), 1)
        heap: list[tuple[int, int, int]] = []

        def offer(a: int) -> None:
            b = after[a]
            if b < end and (both := size[a] + size[b]) <= self.longest and (rank := int(table[a, both])) != NONE:
                heapq.heappush(heap, (rank, a, both))

        for i in range(start, end):
            offer(i)
        while heap:
            _, a, both = heapq.heappop(heap)
            b = after.get(a, end)
            if a not in size or b >= end or size[a] + size[b] != both:
                continue
            size[a] = both
            del size[b]
            after[a] = after.pop(b)
            if after[a] < end:
                before[after[a]] = a
            offer(a)
            if before[a] >= start:
                offer(before[a])
        merged[start:end] = 0
        for a, n in size.items():
            merged[a] = n

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as 32-bit integers; none for null and empty texts."""
        split = [SEGMENTS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        fresh, chars = [], 0
        for word in {w for own in split for w in own if w not in self.known}:
            fresh.append(word)
            chars += len(word)
            if chars > INDEX_CHARS:
                self._learn(fresh)
                fresh, chars = [], 0
        if fresh:
            self._learn(fresh)
        return [b"".join(map(self.known.__getitem__, own)) for own in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the blank that encoding puts before it."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Parts of ``batch`` with about ``SLICE_CHARS`` characters each."""
    start, texts, chars = 0, [], 0
    for i, value in enumerate(batch.column(column)):
        texts.append(value.as_py())
        chars += len(texts[-1] or "")
        if chars > SLICE_CHARS or i + 1 == batch.num_rows:
            yield batch.slice(start, len(texts)), texts
            start, texts, chars = i + 1, [], 0


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, n_pieces, exact) per row of ``docs``.

    ``model`` is a SentencePiece file with a merge vocabulary and byte fallback; ``exact`` tells
    whether decoding gives the text back, which only fails where a text has the sign that
    stands for a blank in the vocabulary. Null and empty texts have no ids.
    """
    ship_library(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            for part, texts in _slices(batch, 1):
                coded = pieces.encode(texts)
                sizes = np.array([len(c) // 4 for c in coded], np.int64)
                ids = np.frombuffer(b"".join(coded), np.int32)
                exact = [pieces.decode(np.frombuffer(c, np.int32).tolist()) == (t or "") for c, t in zip(coded, texts)]
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(sizes), pa.array(exact)], ["doc_id", "ids", "n_pieces", "exact"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, ids array<int>, n_pieces long, exact boolean")


def decode(coded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) from rows with ``doc_id`` and ``ids``; null ids give a null text."""
    ship_library(coded.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            texts = [None if i is None else pieces.decode(i) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return coded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(scan, "doc_id long, text string")
