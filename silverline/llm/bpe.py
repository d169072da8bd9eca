"""Byte-pair encoding tables and exact merging of many words at once.

A vocabulary file of the ``tokenizers`` library gives the ids and the ranked
merges. :class:`MergeTable` turns words (as an Arrow string array) into ids
exactly as the ranked merges define them: the lowest-ranked neighbouring pair is
merged first, the leftmost one on ties. Words of the same length are merged
together as one numpy block; very long words go through a heap, so that their
cost stays near-linear.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Longest word, in bytes, that is merged within a block.
BLOCK_BYTES = 64
#: Words merged at once, so that a block stays in the processor's cache.
BLOCK_ROWS = 16384
NO_RANK = np.int32(2**31 - 1)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in vocabulary files.

    Printable bytes stand for themselves; the others take code points from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def string_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and the offsets of its values (no copy)."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    return np.frombuffer(data or b"", np.uint8), ends


class MergeTable:
    """Ids and ranked merges of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        suffix = model.get("end_of_word_suffix") or ""
        self.size = max([*self.ids.values(), *self.special.values()]) + 1
        symbols = byte_symbols()
        self.inner = np.array([self.ids[s] for s in symbols], np.int32)
        self.final = np.array([self.ids[s + suffix] for s in symbols], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([self.ids[a] * self.size + self.ids[b] for a, b in pairs], np.int64)
        made = np.array([self.ids[a + b] for a, b in pairs], np.int32)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made[order]
        self.made_by_rank = made

    def token_strings(self) -> list[str | None]:
        """Each id's token as the vocabulary file writes it; None for unused ids."""
        out: list[str | None] = [None] * self.size
        for token, i in [*self.ids.items(), *self.special.items()]:
            out[i] = token
        return out

    def split_special(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Cut texts at special tokens, which are found before anything else.

        Returns the segments, the row that each came from, and each segment's
        special id or -1. Segments of special tokens are empty strings.
        """
        rows = np.arange(len(texts))
        split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        marked = pc.match_substring_regex(texts, split.pattern).to_numpy(zero_copy_only=False)
        if not marked.any():
            return texts, rows, np.full(len(texts), -1)
        segments = [split.split(t) if m else [t] for t, m in zip(texts.to_pylist(), marked)]
        owners = np.repeat(rows, [len(s) for s in segments])
        flat = [piece for s in segments for piece in s]
        special = np.array([self.special.get(piece, -1) if marked[row] else -1 for piece, row in zip(flat, owners)])
        plain = ["" if i >= 0 else piece for piece, i in zip(flat, special)]
        return pa.array(plain, pa.large_string()), owners, special

    @staticmethod
    def join_special(ids: np.ndarray, counts: np.ndarray, owners: np.ndarray, special: np.ndarray,
                     rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Put special ids back between the segments' ids, and count by row again."""
        at = np.flatnonzero(special >= 0)
        ids = np.insert(ids, (np.cumsum(counts) - counts)[at], special[at]) if len(at) else ids
        counts = counts + (special >= 0)
        return ids, np.bincount(owners, counts, rows).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each neighbouring pair, or NO_RANK."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and the number of ids of each word."""
        data, ends = string_bytes(words)
        return self.encode_bytes(data, ends[:-1], np.diff(ends))

    def encode_bytes(self, data: np.ndarray, starts: np.ndarray,
                     sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode`, for words given as slices of one byte array."""
        counts = np.zeros(len(sizes), np.int64)
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        order = np.argsort(sizes, kind="stable")
        lengths, firsts = np.unique(sizes[order], return_index=True)
        for length, first, last in zip(lengths, firsts, [*firsts[1:], len(order)]):
            if length == 0:
                continue
            if length > BLOCK_BYTES:
                for row in order[first:last]:
                    ids = self._merge_long(self._symbols(data, starts[[row]], length)[0])
                    counts[row] = len(ids)
                    parts.append((np.array([row]), np.array([len(ids)]), ids))
                continue
            for at in range(first, last, BLOCK_ROWS):
                rows = order[at:min(at + BLOCK_ROWS, last)]
                parts += self._merge_block(rows, self._symbols(data, starts[rows], length))
        if not parts:
            return np.zeros(0, np.int32), counts
        rows, sizes_, flat = (np.concatenate(x) for x in zip(*parts))
        counts[rows] = sizes_
        into = np.cumsum(counts) - counts
        out = np.empty(counts.sum(), np.int32)
        out[spans(into[rows], sizes_)] = flat
        return out, counts

    def _symbols(self, data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        raw = data[starts[:, None] + np.arange(length)]
        ids = self.inner[raw]
        ids[:, -1] = self.final[raw[:, -1]]
        return ids

    def _merge_block(self, rows: np.ndarray, ids: np.ndarray) -> list:
        """Merge words of equal length; returns (rows, sizes, ids) parts."""
        done = []
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            width = ids.shape[1]
            best = ranks.argmin(axis=1) if width > 1 else np.zeros(len(rows), np.int64)
            each = np.arange(len(rows))
            rank = ranks[each, best] if width > 1 else np.full(len(rows), NO_RANK)
            over = rank == NO_RANK
            if over.any():
                done.append((rows[over], np.full(over.sum(), width), ids[over].ravel()))
                live = ~over
                rows, ids, ranks, best, rank = rows[live], ids[live], ranks[live], best[live], rank[live]
                each = each[: len(rows)]
            if not len(rows):
                break
            columns = np.arange(width)
            ids[each, best] = self.made_by_rank[rank]
            ids = ids[columns != best[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[columns[:-1] != best[:, None]].reshape(len(rows), width - 2)
            if width == 2:
                continue
            for at in (best - 1, best):
                ok = (at >= 0) & (at < width - 2)
                r, c = each[ok], at[ok]
                ranks[r, c] = self.pair_ranks(ids[r, c], ids[r, c + 1])
        return done

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long word with a heap of candidate pairs."""
        symbols, size = ids.tolist(), len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        rank_of = self._rank_dict()
        pairs = zip(symbols, symbols[1:])
        heap = [(rank_of[p], i, *p) for i, p in enumerate(pairs) if p in rank_of]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= size or symbols[j] != right:
                continue
            symbols[i], symbols[j] = int(self.made_by_rank[rank]), -1
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < size and (symbols[a], symbols[b]) in rank_of:
                    heapq.heappush(heap, (rank_of[symbols[a], symbols[b]], a, symbols[a], symbols[b]))
        return np.array([s for s in symbols if s >= 0], np.int32)

    def _rank_dict(self) -> dict[tuple[int, int], int]:
        if not hasattr(self, "_by_pair"):
            left, right = np.divmod(self.keys, self.size)
            self._by_pair = dict(zip(zip(left.tolist(), right.tolist()), self.ranks.tolist()))
        return self._by_pair


@lru_cache(maxsize=2)
def merge_table(path: str) -> MergeTable:
    """The merge table of a vocabulary file, read once per process."""
    return MergeTable(path)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the slices that begin at ``starts`` with the given sizes."""
    sizes = np.asarray(sizes, np.int64)
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def gather(flat: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the slices ``picks`` of ``flat``, which holds slices of ``sizes`` in order."""
    starts = np.cumsum(sizes) - sizes
    return flat[spans(starts[picks], sizes[picks])], sizes[picks]
