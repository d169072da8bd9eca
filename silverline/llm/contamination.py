"""Find benchmark passages, also reworded ones, in documents.

Documents are cut into overlapping passages, weighted by TF-IDF over the
benchmark's words, and mapped into the space of the leading singular vectors. A
randomised decomposition finds those vectors in one pass over the corpus: each
task adds up its passages' part of the sketch. Passages whose direction is near a
benchmark item's, or that hold most of it, are then compared with it word by word. A longest common
subsequence of most of the item is a copy; a shorter one counts as a rewording if
the item's answer, its last sentence, is there too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.arrow_text import map_batches, map_text, text_slices
from silverline.session import table_path

#: A passage is two neighbouring blocks of this many words.
BLOCK_WORDS = 48
#: Longer items are searched in pieces of up to this many words, most of which fits a passage wherever it begins.
PIECE_WORDS = 64
#: Words in more than this share of the blocks are common: they only count if an item needs them.
COMMON_SHARE = 0.01
#: The rarest words of an item, up to this part of its distinct words, always count.
ALWAYS_SHARE = 0.5
RANK = 256
MIN_COSINE = 0.3
#: Passages near a piece of an item are compared with the item if they have this part of the piece's distinct words.
MIN_SHARED = 0.4
#: Passages times benchmark words that are looked at together.
COMPARED_BITS = 1 << 24
#: Pieces of items that are held as full vectors, or compared with passages, at once.
PIECES_AT_ONCE = 256
#: Shares of an item's words, in order, that make a copy; or a rewording that has the answer as well.
COPY_SHARE = 0.8
REWORDED_SHARE = 0.6
#: A stretch of text is compared with an item if it is this much longer than the item.
SLACK = 1.25
SLICE_BYTES = 1 << 23
PUNCTUATION = ".,;:!?\"'()[]{}<>*-_|#$%&"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case words without outer punctuation, each text's words as their numbers, words per text."""
    lists = pc.ascii_split_whitespace(texts)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    words = lists.flatten().dictionary_encode()
    plain = pc.utf8_lower(pc.utf8_trim(words.dictionary, PUNCTUATION))
    return plain, words.indices.to_numpy(), sizes


class Items:
    """The benchmark's items: their ids, words (as numbers in one list of distinct words) and answers."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.ids = [i for i, _ in rows]
        plain, words, sizes = split_words(pa.array([t for _, t in rows], pa.large_string()))
        self.terms = pc.unique(plain.filter(pc.not_equal(plain, "")))
        numbers = self.number(plain)[words]
        self.words = [part[part >= 0] for part in np.split(numbers, np.cumsum(sizes)[:-1])] if rows else []
        self.answers = []
        for (_, text), own in zip(rows, self.words):
            last = [s for s in re.split(r"(?<=[.!?])\s+", text) if s.strip()][-1:]
            count = len([w for s in last for w in s.split() if w.strip(PUNCTUATION)])
            self.answers.append(own[len(own) - count:])
        self.pieces, self.owner = [], []
        for item, own in enumerate(self.words):
            parts = np.array_split(own, -(-len(own) // PIECE_WORDS)) if len(own) else []
            self.pieces += parts
            self.owner += [item] * len(parts)

    def number(self, words: pa.Array) -> np.ndarray:
        """Each word's number, or -1 for words that no item has."""
        return pc.index_in(words, self.terms).fill_null(-1).to_numpy(zero_copy_only=False)

    def vectors(self, weights: np.ndarray) -> Iterator[np.ndarray]:
        """TF-IDF vectors of the items' pieces, ``PIECES_AT_ONCE`` at a time."""
        for at in range(0, len(self.pieces), PIECES_AT_ONCE):
            pieces = self.pieces[at:at + PIECES_AT_ONCE]
            out = np.zeros((len(pieces), len(weights)), np.float32)
            for row, words in zip(out, pieces):
                np.add.at(row, words, weights[words])
            yield out


def unit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length 1 (0 stays 0), and their lengths."""
    length = np.maximum(np.linalg.norm(rows, axis=1), 1e-9)
    return rows / length[:, None], length


class Passages:
    """The documents of a slice as blocks of benchmark words."""

    def __init__(self, texts: pa.Array, items: Items):
        plain, words, sizes = split_words(texts)
        self.words = items.number(plain)[words]
        self.text_starts = np.cumsum(sizes) - sizes
        per_text = np.maximum(-(-sizes // BLOCK_WORDS), 1)
        self.text = np.repeat(np.arange(len(sizes)), per_text)
        first = np.cumsum(per_text) - per_text
        self.starts = self.text_starts[self.text] + BLOCK_WORDS * (np.arange(len(self.text)) - first[self.text])
        self.ends = (self.text_starts + sizes)[self.text]
        self.count = len(self.text)
        self.at = np.flatnonzero(self.words >= 0)
        text_of = np.searchsorted(self.text_starts + sizes, self.at, "right")
        self.block = first[text_of] + (self.at - self.text_starts[text_of]) // BLOCK_WORDS
        self.follows = np.append(self.text[1:] == self.text[:-1], False)  # the next block is of the same text

    def mapped(self, weights: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, ...]:
        """Passages with words that count: block numbers, mapped vectors, lengths before mapping; and those words and their blocks."""
        terms = self.words[self.at]
        use = weights[terms] > 0
        terms, blocks = terms[use], self.block[use]
        has, firsts = np.unique(blocks, return_index=True)
        sums = np.zeros((self.count + 1, basis.shape[1]), np.float32)
        for at in range(0, len(has), 4096):  # in parts, to bound the memory
            low, high = firsts[at], firsts[at + 4096] if at + 4096 < len(has) else len(terms)
            part = basis[terms[low:high]] * weights[terms[low:high], None]
            sums[has[at:at + 4096]] = np.add.reduceat(part, firsts[at:at + 4096] - low)
        both = sums[:-1] + sums[1:] * self.follows[:, None]
        squares = np.append(np.bincount(blocks, weights[terms] ** 2, self.count), 0)
        length = np.sqrt(squares[:-1] + squares[1:] * self.follows)
        rows = np.flatnonzero(length)
        return rows, both[rows], length[rows], terms, blocks

    def held_words(self, blocks: np.ndarray, pieces: np.ndarray, terms: int) -> np.ndarray:
        """How many of a piece's distinct words each passage has; ``pieces`` has a row of them each, filled up with ``terms``."""
        if not len(blocks):
            return np.zeros(0, np.int64)
        first, last = blocks.min(), blocks.max() + 2
        low, high = np.searchsorted(self.block, [first, last])
        has = np.zeros((last - first, terms + 1), bool)
        has[self.block[low:high] - first, self.words[self.at[low:high]]] = True
        has[:-1] |= has[1:] & self.follows[first:last - 1, None]
        return has[(blocks - first)[:, None], pieces].sum(1)


# ---------------------------------------------------------------- decomposition

def term_weights(docs: DataFrame, items: Items) -> np.ndarray:
    """Inverse document frequencies over all blocks of the corpus; 0 for common words that no item needs.

    A passage that is copied often makes its own words common, so every item
    keeps its rarest words, however common they are.
    """
    terms = len(items.terms)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(terms + 1, np.int64)
        for part in text_slices(batches, limit=SLICE_BYTES):
            found = Passages(part["text"], items)
            pairs = np.unique(found.block * terms + found.words[found.at])
            counts[:-1] += np.bincount(pairs % terms, minlength=terms)
            counts[-1] += found.count
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms + 1)), pa.array(counts)], ["term", "n"])

    counts = np.zeros(terms + 1)
    for row in map_batches(docs.select("text"), work, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row.term] = row.n  # one row per word of the benchmark
    counted = counts[:-1] <= COMMON_SHARE * counts[-1]
    for words in map(np.unique, items.pieces):
        counted[words[np.argsort(counts[words], kind="stable")][:int(np.ceil(ALWAYS_SHARE * len(words)))]] = True
    share = (counts[:-1] + 1) / (counts[-1] + 1)
    return np.where(counted, -np.log(np.minimum(share, 0.5)), 0).astype(np.float32)


def singular_vectors(docs: DataFrame, items: Items, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix (words x rank).

    The matrix meets random mixtures of the items, so that the directions in
    which the benchmark could be copied are seen well. With A the passages and S
    the mixtures, tasks add up A'(A S); the eigenvectors of A'A follow from that
    sketch alone.
    """
    random = np.random.default_rng(0)
    start = np.zeros((len(weights), min(len(items.pieces), rank)))
    for vectors in items.vectors(weights):
        own, _ = unit(vectors)
        start += own.T @ random.standard_normal((len(own), start.shape[1]))
    start, _ = np.linalg.qr(start)
    start = start.astype(np.float32)
    shape = start.shape

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(shape, np.float32)
        for part in text_slices(batches, limit=SLICE_BYTES):
            found = Passages(part["text"], items)
            rows, mapped, lengths, terms, blocks = found.mapped(weights, start)
            if not len(rows):
                continue
            full = np.zeros((found.count + 1, shape[1]), np.float32)
            full[rows] = mapped / lengths[:, None]
            # A word counts in the passage that begins with its block and in the one before.
            before = np.where(np.append(False, found.follows[:-1])[blocks], blocks - 1, found.count)
            order = np.argsort(terms, kind="stable")
            for at in range(0, len(order), 1 << 16):
                take = order[at:at + (1 << 16)]
                seen, firsts = np.unique(terms[take], return_index=True)
                sums = np.add.reduceat(full[blocks[take]] + full[before[take]], firsts)
                sketch[seen] += sums * weights[seen, None]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(shape[0])), pa.array(list(sketch), pa.list_(pa.float32()))], ["term", "row"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for term, row in zip(batch["term"].to_pylist(), batch["row"].flatten().to_numpy().reshape(batch.num_rows, -1)):
                sums[term] = sums[term] + row if term in sums else row.astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(list(sums.values()), pa.list_(pa.float64()))],
                                         ["term", "row"])

    parts = map_batches(docs.select("text"), work, "term long, row array<float>").repartition("term")
    sums = map_batches(parts, add, "term long, row array<double>").toArrow()  # one row per word of the benchmark
    sketch = np.zeros(shape)
    if sums.num_rows:
        sketch[sums["term"].to_numpy()] = sums["row"].combine_chunks().flatten().to_numpy().reshape(sums.num_rows, -1)
    core = start.T.astype(np.float64) @ sketch
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    keep = values > 1e-6 * max(values.max(initial=0), 1e-9)
    left, _, _ = np.linalg.svd(sketch @ (vectors[:, keep] / np.sqrt(values[keep])), full_matrices=False)
    return left.astype(np.float32)


# ---------------------------------------------------------------- comparison

def common_length(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence; the item's positions are bits of one integer."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(item)) - 1
    row = every
    for word in text.tolist():
        if word in places:
            hit = row & places[word]
            row = (row + hit | row - hit) & every
    return len(item) - row.bit_count()


def matched(items: Items, item: int, text: np.ndarray) -> tuple[float, bool]:
    """The largest share of an item's words found in order in a stretch of text, and whether its answer is there."""
    words, answer = items.words[item], items.answers[item]
    size = int(SLACK * len(words)) + 1
    best, known = (0.0, False), np.isin(text, words)
    seen = np.append(0, np.cumsum(known))
    for start in range(0, max(len(text) - size, 0) + max(size // 8, 1), max(size // 8, 1)):
        end = min(start + size, len(text))
        if seen[end] - seen[min(start, end)] < REWORDED_SHARE * len(words):
            continue
        part = text[start:end]
        share = common_length(words, part) / len(words)
        if share > best[0]:
            best = share, len(answer) > 0 and common_length(answer, part) >= COPY_SHARE * len(answer)
    return best


def leaked_items(docs: DataFrame, benchmark: DataFrame, rank: int = RANK, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The benchmark items that each document contains: doc_id, item_id, share, has_answer.

    ``share`` is the part of the item's words that the document has in order.
    The benchmark must fit in memory, as evaluation sets do; its null and empty
    texts match nothing. Null documents contain nothing. A repeated row gives repeated results.
    """
    items = Items([tuple(r) for r in benchmark.select("item_id", "text").filter("trim(text) <> ''").collect()])
    schema = "doc_id long, item_id long, share double, has_answer boolean"
    if not len(items.terms):
        return docs.sparkSession.createDataFrame([], schema)
    weights = term_weights(docs, items)
    basis = singular_vectors(docs, items, weights, rank)
    directions, sizes = unit(np.concatenate([v @ basis for v in items.vectors(weights)]))

    owner, terms = np.array(items.owner), len(items.terms)
    distinct = [np.unique(p) for p in items.pieces]
    piece_sizes = np.array([len(p) for p in distinct])
    pieces = np.full((len(piece_sizes), piece_sizes.max()), terms, np.int32)
    pieces[np.arange(pieces.shape[1]) < piece_sizes[:, None]] = np.concatenate(distinct)

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found = Passages(part["text"], items)
        rows, mapped, *_ = found.mapped(weights, basis)
        mapped, lengths = unit(mapped)
        best: dict[tuple[int, int], tuple[float, bool]] = {}
        step = max(1, COMPARED_BITS // terms)
        for at, low in product(range(0, len(rows), step), range(0, len(pieces), PIECES_AT_ONCE)):
            some = slice(low, low + PIECES_AT_ONCE)
            # Other words turn a long passage away from an item that it holds; so its part along the item counts.
            longer = np.maximum(lengths[at:at + step, None] / sizes[some], 1)
            near, piece = np.nonzero(mapped[at:at + step] @ directions[some].T * longer >= min_cosine)
            blocks, piece = rows[at + near], low + piece
            alike = found.held_words(blocks, pieces[piece], terms) >= MIN_SHARED * piece_sizes[piece]
            for block, item in np.unique(np.stack([blocks[alike], owner[piece[alike]]], axis=1), axis=0):
                if best.get((int(found.text[block]), int(item))) == (1.0, True):
                    continue  # nothing can match better
                size = len(items.words[item])
                begin = max(found.starts[block] - int(SLACK * size), found.text_starts[found.text[block]])
                text = found.words[begin:min(found.starts[block] + 2 * BLOCK_WORDS + int(SLACK * size), found.ends[block])]
                share, answer = matched(items, item, text)
                if share >= COPY_SHARE or share >= REWORDED_SHARE and answer:
                    key = int(found.text[block]), int(item)
                    best[key] = max(best.get(key, (0.0, False)), (share, answer))
        return pa.RecordBatch.from_arrays(
            [part["doc_id"].take(pa.array([t for t, _ in best], pa.int64())),
             pa.array([items.ids[i] for _, i in best], pa.int64()), pa.array([s for s, _ in best.values()], pa.float64()),
             pa.array([a for _, a in best.values()], pa.bool_())], ["doc_id", "item_id", "share", "has_answer"])

    return map_text(docs.select("doc_id", "text"), work, schema, limit=SLICE_BYTES)


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    docs, benchmark = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "benchmark"))
    return leaked_items(docs, benchmark)
