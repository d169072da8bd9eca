"""Store the token ids of a corpus as entropy-coded files, and read them back in parallel.

Ids are coded with a static range asymmetric numeral system. One frequency table,
counted over the whole corpus, serves all files. Documents are cut into blocks
that are coded independently, each by a few interleaved states that share one
stream, so a reader can start at any block. The files are Parquet tables of such
blocks: Spark commits them whole, and a lost executor cannot leave half a file.
Each row names its documents, holds the checkpoints where the blocks begin, and a
checksum per document that readers verify.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from silverline.llm.arrow_text import map_batches, text_slices
from silverline.llm.bpe import byte_symbols, gather, merge_table
from silverline.llm.word_codec import VOCABULARY, WordCodec, vocabulary_path
from silverline.session import run_folder, table_path

END_ID = 2
BLOCK_TOKENS = 4096
LANES = 4
#: Frequencies add up to 2 ** SCALE_BITS; a state never falls below 2 ** 31.
SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
SCALE = np.uint64(SCALE_BITS)
#: A worker remembers at most this many chunks.
MEMORY = 1 << 19
SLICE_BYTES = 1 << 22


# ---------------------------------------------------------------- ids

class LibraryCodec(WordCodec):
    """Encodes texts with the tokenizers library's merges, once for each distinct chunk of a slice.

    The first chunks that a worker meets, the frequent ones among them, are
    remembered for later slices.
    """

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        self.merge = Tokenizer.from_file(vocabulary).model.tokenize
        self.symbols = dict(enumerate(byte_symbols()))
        self.known: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        where = np.fromiter(map(self.known.get, chunks, repeat(-1)), np.int64, len(chunks))
        new = np.flatnonzero(where < 0)
        fresh = [chunks[i] for i in new]
        found, counts = super()._encode_chunks(fresh)
        where[new] = len(self.sizes) + np.arange(len(new))
        ids, sizes = np.append(self.ids, found), np.append(self.sizes, counts)
        if len(sizes) <= MEMORY:
            self.known.update(zip(fresh, where[new].tolist()))
            self.ids, self.sizes = ids, sizes
        return gather(ids, sizes, where)

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [[token.id for token in self.merge(word.encode().decode("latin-1").translate(self.symbols))]
                 for word in words.to_pylist()]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> LibraryCodec:
    return LibraryCodec(vocabulary)


def ended(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append the end id to every document."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


# ---------------------------------------------------------------- the code

class RangeCode:
    """The numeral system over one frequency table; many blocks are coded side by side."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.below = np.cumsum(self.frequencies) - self.frequencies
        self.symbols = np.repeat(np.arange(len(frequencies), dtype=np.int32), frequencies)

    @staticmethod
    def blocks(counts: np.ndarray) -> np.ndarray:
        """The tokens in each block, documents in order; every document has at least one token."""
        per_document = -(-counts // BLOCK_TOKENS)
        sizes = np.full(per_document.sum(), BLOCK_TOKENS)
        sizes[np.cumsum(per_document) - 1] = counts - BLOCK_TOKENS * (per_document - 1)
        return sizes

    @staticmethod
    def _order(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Blocks by falling number of steps, and how many take part in each step."""
        steps = -(-sizes // LANES)
        order = np.argsort(-steps, kind="stable")
        return order, np.searchsorted(-steps[order], -np.arange(steps.max(initial=0)), "left")

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The final states of each block, the stream of all blocks, and the words of each block."""
        order, alive = self._order(sizes)
        starts, ends = (np.cumsum(sizes) - sizes)[order], np.cumsum(sizes)[order]
        states = np.full((len(sizes), LANES), LOWEST)
        words, owners = [], []
        for step in range(len(alive) - 1, -1, -1):
            n = alive[step]
            at = starts[:n, None] + LANES * step + np.arange(LANES)
            live = at < ends[:n, None]
            symbols = ids[np.where(live, at, 0)]
            frequency, x = self.frequencies[symbols], states[:n]
            full = live & (x >= frequency << np.uint64(63 - SCALE_BITS))
            row, _ = np.nonzero(full)
            words.append((x[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
            owners.append(order[row])
            x = np.where(full, x >> WORD, x)
            turns = x // frequency
            states[:n] = np.where(live, (turns << SCALE) + (x - turns * frequency) + self.below[symbols], x)
        out = np.empty_like(states)
        out[order] = states
        if not words:
            return out, np.zeros(0, np.uint32), np.zeros(len(sizes), np.int64)
        owner = np.concatenate(owners[::-1])
        stream = np.concatenate(words[::-1])[np.argsort(owner, kind="stable")]  # as the reader needs them
        return out, stream, np.bincount(owner, minlength=len(sizes))

    def decode(self, states: np.ndarray, stream: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids of all blocks, one after the other."""
        order, alive = self._order(sizes)
        starts, ends = (np.cumsum(sizes) - sizes)[order], np.cumsum(sizes)[order]
        states, next_word = states[order], (np.cumsum(words) - words)[order]
        stream = np.append(stream, np.uint32(0)).astype(np.uint64)
        ids = np.empty(sizes.sum(), np.int32)
        for step, n in enumerate(alive):
            at = starts[:n, None] + LANES * step + np.arange(LANES)
            live = at < ends[:n, None]
            x = states[:n]
            slot = x & np.uint64((1 << SCALE_BITS) - 1)
            symbols = self.symbols[slot]
            ids[at[live]] = symbols[live]
            x = np.where(live, self.frequencies[symbols] * (x >> SCALE) + slot - self.below[symbols], x)
            low = live & (x < LOWEST)
            reads = np.cumsum(low, axis=1)
            word = stream[np.where(low, next_word[:n, None] + reads - 1, len(stream) - 1)]
            states[:n] = np.where(low, x << WORD | word, x)
            next_word[:n] += reads[:, -1]
        return ids


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Integer frequencies that add up to the scale, at least 1 for every id that occurs."""
    total = max(counts.sum(), 1)
    scaled = np.where(counts > 0, np.maximum(counts * (1 << SCALE_BITS) // total, 1), 0)
    scaled[scaled.argmax()] += (1 << SCALE_BITS) - scaled.sum()
    return scaled


# ---------------------------------------------------------------- files

def encode_in_order(docs: DataFrame, vocabulary: str, end_id: int, folder: str) -> DataFrame:
    """Encode all documents once, in ascending doc_id order, and store their plain ids.

    Each row holds a slice of the corpus: part (ascending), start (ids before it in
    its part), doc_ids, n_tokens, checksums and ids, the latter in as few bytes as the
    vocabulary allows.
    """
    kind = "<u2" if max(merge_table(vocabulary).size, end_id + 1) <= 1 << 16 else "<u4"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for part in text_slices(batches, limit=SLICE_BYTES):
            ids, counts = ended(*encoder(vocabulary).encode(part["text"]), end_id)
            raw, ends = ids.astype("<u4"), np.cumsum(counts)
            sums = [zlib.crc32(raw[b - n:b]) for b, n in zip(ends, counts)]
            row = {"part": TaskContext.get().partitionId(), "start": before, "doc_ids": part["doc_id"].to_pylist(),
                   "n_tokens": counts, "checksums": sums, "ids": ids.astype(kind).tobytes()}
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row.values()], list(row))
            before += int(counts.sum())

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, work, "part long, start long, doc_ids array<long>, n_tokens array<long>, checksums array<long>, ids binary") \
        .write.parquet(folder)
    return docs.sparkSession.read.parquet(folder).withColumn("width", F.lit(int(kind[-1])))


def plain_ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for width, ids in zip(batch["width"].to_pylist(), batch["ids"]):
        yield np.frombuffer(ids.as_buffer(), f"<u{width}").astype(np.int64)


def count_ids(slices: DataFrame) -> np.ndarray:
    """How often each id occurs in the corpus, ends of documents included."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for ids in plain_ids(batch):
                more = np.bincount(ids, minlength=len(counts))
                more[:len(counts)] += counts
                counts = more
        has = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(has), pa.array(counts[has])], ["id", "n"])

    sums = map_batches(slices.select("ids", "width"), work, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in sums), default=0) + 1, np.int64)
    for row in sums:  # one row per id of the vocabulary
        counts[row.id] = row.n
    return counts


def write_tokens(docs: DataFrame, vocabulary: str, folder: str, end_id: int = END_ID) -> None:
    """Encode all documents and write their ids in ascending doc_id order.

    ``folder`` gets two tables, ``frequencies`` and ``blocks``. A null text is an
    empty document, which has the end id alone; rows without a doc_id come first.
    """
    spark = docs.sparkSession
    slices = encode_in_order(docs, vocabulary, end_id, f"{run_folder(spark, 'token_ids')}/ids")
    frequencies = scaled_frequencies(count_ids(slices))
    spark.createDataFrame([(frequencies.tolist(),)], "frequencies array<long>").write.parquet(f"{folder}/frequencies")
    kept = ["part", "start", "doc_ids", "n_tokens", "checksums"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = RangeCode(frequencies)
        for batch in batches:
            for row, ids in enumerate(plain_ids(batch)):
                states, stream, words = code.encode(ids, code.blocks(batch["n_tokens"][row].values.to_numpy()))
                made = {"states": states.astype("<u8").tobytes(), "checkpoints": np.cumsum(words) - words,
                        "stream": stream.astype("<u4").tobytes()}
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(row, 1) for c in kept), *(pa.array([v]) for v in made.values())],
                                                 [*kept, *made])

    map_batches(slices, work, "part long, start long, doc_ids array<long>, n_tokens array<long>, checksums array<long>, "
                              "states binary, checkpoints array<long>, stream binary") \
        .write.option("compression", "none").parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files: doc_id, start (ids of all documents before it) and ids (little-endian 32-bit integers).

    Raises an error if a document does not match its checksum.
    """
    frequencies = np.array(spark.read.parquet(f"{folder}/frequencies").first().frequencies)
    blocks = spark.read.parquet(f"{folder}/blocks")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = RangeCode(frequencies)
        for batch in batches:
            for row in range(batch.num_rows):
                take = {name: batch[name][row] for name in batch.schema.names}
                counts, checkpoints = (take[c].values.to_numpy() for c in ("n_tokens", "checkpoints"))
                stream = np.frombuffer(take["stream"].as_py(), "<u4")
                states = np.frombuffer(take["states"].as_py(), "<u8").reshape(-1, LANES)
                words = np.diff(np.append(checkpoints, len(stream)))
                raw = code.decode(states, stream, words, code.blocks(counts)).astype("<u4")
                ends = np.cumsum(counts)
                ids = [raw[b - n:b].tobytes() for b, n in zip(ends, counts)]
                if [zlib.crc32(i) for i in ids] != take["checksums"].as_py():
                    raise ValueError("token file is damaged: a document does not match its checksum")
                starts = take["start"].as_py() + ends - counts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), take["part"].as_py())), take["doc_ids"].values, pa.array(starts),
                     pa.array(ids, pa.binary())], ["part", "doc_id", "start", "ids"])

    # One row per file: what all files before it hold.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return map_batches(blocks, work, "part long, doc_id long, start long, ids binary").join(F.broadcast(offsets), "part") \
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of all documents to files, and describe each document as read back from them."""
    folder = run_folder(spark, "token_files")
    write_tokens(spark.read.parquet(table_path(sf_dir, "documents")), vocabulary_path(VOCABULARY), folder)
    return read_tokens(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
