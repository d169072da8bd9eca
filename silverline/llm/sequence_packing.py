"""Pack tokenized documents into as few training sequences of fixed length as possible.

Pieces are dealt to groups that each fit a task. A group is packed by best fit,
longest pieces first, and dual-feasible functions give a number of sequences that no
packing can go below. The full sequences of a group that meets its bound are final.
If all groups together need more sequences than the bound for the whole corpus, all
other pieces are exchanged between groups and packed again, in ever larger groups, until
the bound is met or nothing is gained.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.arrow_text import map_batches, map_text
from silverline.llm.bpe import spans
from silverline.llm.line_dedup import whole_groups
from silverline.llm.token_files import encoder, ended
from silverline.llm.word_codec import VOCABULARY, vocabulary_path
from silverline.session import run_folder, table_path

CAPACITY = 2048
END_ID = 0
#: Pieces in a group at first; groups double with each round, up to 16 times that.
GROUP_PIECES = 1 << 15
MOST_ROUNDS = 8
SLICE_BYTES = 1 << 22


# ---------------------------------------------------------------- packing one group

def fewest_bins(counts: np.ndarray) -> int:
    """A number of bins that any packing needs, for ``counts[n]`` items of size n and bins of size len(counts) - 1.

    Each bound maps sizes so that what fits into a bin still sums to at most one bin.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    total = np.cumsum(sizes * counts)
    number = np.cumsum(counts)
    best = -(-int(total[-1]) // capacity)
    # Small items count nothing, those that leave room for small items only count as full.
    small = np.arange(1, capacity // 2 + 1)
    large = number[-1] - number[capacity - small]
    middle = total[capacity - small] - total[small - 1]
    best = max(best, int((large - (-middle // capacity)).max(initial=0)))
    for parts in range(1, 33):  # sizes are rounded down to multiples of 1 / parts, but for exact fractions
        exact = sizes * (parts + 1) % capacity == 0
        value = np.where(exact, sizes * parts, sizes * (parts + 1) // capacity * capacity)
        best = max(best, -(-int((value * counts).sum()) // (parts * capacity)))
    return best


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place items, largest first, where the least room is left: bin and offset of each item; room left in each bin.

    Items of equal size are placed together, so the cost depends little on their number.
    """
    order = np.argsort(-sizes, kind="stable")
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    has = np.zeros(capacity + 1, bool)
    opened = 0
    ends = np.flatnonzero(np.append(np.diff(sizes[order]) != 0, True)) + 1
    for begin, end in zip(np.append(0, ends), ends if len(sizes) else []):
        size = int(sizes[order[begin]])
        while begin < end:
            left = size + int(has[size:].argmax())
            fresh = not has[left]
            left = capacity if fresh else left
            each = left // size
            need = -(-(end - begin) // each)
            if fresh:
                use = list(range(opened, opened + need))
                opened += need
            else:
                use, room[left] = room[left][:need], room[left][need:]
                has[left] = bool(room[left])
            items = order[begin:min(end, begin + each * len(use))]
            bins[items] = np.repeat(use, each)[:len(items)]
            offsets[items] = capacity - left + size * (np.arange(len(items)) % each)
            over = left - size * (len(items) - each * (len(use) - 1))
            for rest, found in ((left - size * each, use[:-1]), (over, use[-1:])):
                if rest and found:
                    room[rest] += found
                    has[rest] = True
            begin += len(items)
    free = np.full(opened, capacity) - np.bincount(bins, sizes, opened).astype(np.int64)
    return bins, offsets, free


# ---------------------------------------------------------------- packing all

def _packed(pieces: DataFrame, turn: int, groups: int, capacity: int) -> DataFrame:
    """Pack each group of pieces by itself; ``final`` marks full sequences of groups that meet their bound."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group", 1):
            keys = table["group"].to_numpy()
            for begin, end in zip(cuts := np.flatnonzero(np.diff(keys, prepend=-1)), np.append(cuts[1:], len(keys))):
                part = table.slice(begin, end - begin)
                bins, offsets, free = best_fit(part["length"].to_numpy(), capacity)
                certified = len(free) == fewest_bins(np.bincount(part["length"].to_numpy(), minlength=capacity + 1))
                names = (turn << 56) + (int(keys[begin]) << 32) + bins
                yield from pa.table({"row": part["row"], "length": part["length"], "sequence_id": names, "offset": offsets,
                                     "final": (free[bins] == 0) & certified}).to_batches()

    group = F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(groups)).alias("group")
    dealt = pieces.select("row", "length", group).repartition(groups, "group").sortWithinPartitions("group")
    return map_batches(dealt, work, "row long, length long, sequence_id long, offset long, final boolean")


def packed(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, whose ``length`` is from 1 to ``capacity``.

    All other columns are kept. Every sequence is filled from offset 0 without gaps.
    """
    spark = pieces.sparkSession
    folder = run_folder(spark, "packing")
    pieces.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row per length
        counts[row["length"]] = row["count"]
    bound, sequences = fewest_bins(counts), 0
    waiting, final, best, least = pieces.select("row", "length"), None, None, None
    for turn in range(MOST_ROUNDS):
        groups = max(1, -(-waiting.count() // (group_pieces << min(turn, 4))))
        _packed(waiting, turn, groups, capacity).write.parquet(f"{folder}/round{turn}")
        now = spark.read.parquet(f"{folder}/round{turn}")
        used = {r.final: r.n for r in now.filter("offset = 0").groupBy("final").agg(F.count("*").alias("n")).collect()}
        if least is None or sum(used.values()) < least:
            settled = now.filter("final")
            final = settled if final is None else final.union(settled)
            sequences += used.get(True, 0)
            best, least = now.filter("not final"), used.get(False, 0)
            waiting = best.select("row", "length")
        if groups == 1 or not least or sequences + least <= bound:
            break
    places = final.union(best).select("row", "sequence_id", "offset")
    return pieces.join(places, "row").drop("row")


# ---------------------------------------------------------------- documents

def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The tokens of all documents, cut where they exceed a sequence: doc_id, piece, start, length, ids_crc32.

    Each document ends with ``end_id``; a null text has that alone.
    """
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = ended(*encoder(vocabulary).encode(part["text"]), end_id)
        per_text = -(-counts // capacity)
        owner = np.repeat(np.arange(len(counts)), per_text)
        piece = spans(np.zeros(len(counts), np.int64), per_text)
        start = piece * capacity
        length = np.minimum(counts[owner] - start, capacity)
        raw, at = ids.astype("<u4"), (np.cumsum(counts) - counts)[owner] + start
        sums = [zlib.crc32(raw[a:a + n]) for a, n in zip(at, length)]
        return pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start),
                                           pa.array(length), pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_text(docs.select("doc_id", "text"), work, "doc_id long, piece int, start long, length long, ids_crc32 long", limit=SLICE_BYTES)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed(token_pieces(spark.read.parquet(table_path(sf_dir, "documents")), vocabulary_path(VOCABULARY)))
