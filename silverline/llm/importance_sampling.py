"""Draw the documents that look most like a target corpus, with chance in proportion to their weight.

Texts are described by runs of one to three words, hashed to a fixed number of
buckets. Each bucket gains as much as it is more frequent in the target than in the
corpus, and a document weighs the sum of its gains. Adding random noise of the right
shape to the weights makes the highest scores a weighted sample without replacement.

Scores are ranked by a radix sort from the least significant digit of the key
(score, then id). Each pass is a stable counting sort: rows lie in blocks, the counts
per digit and block give every group of rows its first place in the next order, and
its rows follow there as they were. No pass sorts more than a block at once, and no
task sees all rows, however many share a score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.llm.arrow_text import map_batches, map_text, text_slices
from silverline.llm.bpe import string_bytes
from silverline.session import checkpoint_root, run_folder, table_path

BUCKETS = 10000
MIN_WORDS = 20
PERCENT = 5
SEED = 42
SLICE_BYTES = 1 << 21
#: Rows are sorted by this many bits a pass, in blocks of this many rows.
DIGIT_BITS = 16
BLOCK_ROWS = 1 << 16


# ---------------------------------------------------------------- features

def _word_bytes() -> np.ndarray:
    """What each byte becomes: capitals turn small, and all that is no letter or digit is a space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    for low, high in ((0, 48), (58, 65), (91, 97), (123, 128)):
        table[low:high] = 32
    return table


@lru_cache(maxsize=1)
def _zero_bytes(most: int = 64) -> np.ndarray:
    """For up to ``most`` zero bytes: how appending them changes a checksum, by each byte of the checksum."""
    single = np.array([zlib.crc32(bytes([i])) ^ zlib.crc32(b"\0") for i in range(256)], np.uint32)
    now = (np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]).ravel()
    tables = [now]
    for _ in range(most):
        now = now >> np.uint32(8) ^ single[now & np.uint32(255)]
        tables.append(now)
    return np.stack(tables)


def _appended(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Checksums after as many zero bytes as ``sizes`` says."""
    tables, sizes = _zero_bytes(), sizes.copy()
    most = len(tables) - 1
    while len(far := np.flatnonzero(sizes > most)):
        sums = sums.copy()
        sums[far] = _appended(sums[far], np.full(len(far), most))
        sizes[far] -= most
    flat, base = tables.ravel(), sizes * 1024
    found = flat[base + (sums & np.uint32(255))]
    for part in range(1, 4):
        found = found ^ flat[base + part * 256 + (sums >> np.uint32(8 * part) & np.uint32(255))]
    return found


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all features and the text that each belongs to; and the number of words of each text.

    The checksum of a run of words follows from those of its words, so only distinct
    words are read byte by byte.
    """
    data, ends = string_bytes(texts)
    plain = _word_bytes()[data[ends[0]:ends[-1]]]
    offsets = (ends - ends[0]).astype(np.int64)
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(plain.tobytes())])
    lists = pc.ascii_split_whitespace(plain)
    owners = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten()
    real = pc.not_equal(words, "")
    words, owners = words.filter(real).dictionary_encode(), owners[real.to_numpy(zero_copy_only=False)]
    distinct = words.dictionary.cast(pa.large_binary()).to_pylist()
    first, later = (np.array([zlib.crc32(lead + w) for w in distinct], np.uint32) for lead in (b"", b" "))
    sizes = np.array([len(w) + 1 for w in distinct], np.int64)
    picks = words.indices.to_numpy()
    sums, found, whose = first[picks], [first[picks]], [owners]
    for length in (1, 2):  # runs of two and three words
        sums = _appended(sums[:-1], sizes[picks[length:]]) ^ later[picks[length:]]
        inside = owners[length:] == owners[:-length]
        found.append(sums[inside])
        whose.append(owners[length:][inside])
    return (np.concatenate(found) % np.uint32(buckets)).astype(np.int64), np.concatenate(whose), np.bincount(owners, minlength=len(texts))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in text_slices(batches, limit=SLICE_BYTES):
            total += np.bincount(feature_buckets(part["text"], buckets)[0], minlength=buckets)
        has = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(has), pa.array(total[has])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in map_batches(docs.select("text"), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down."""
    ratio = (target + 1) * float(corpus.sum() + len(corpus)) / ((corpus + 1) * float(target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


# ---------------------------------------------------------------- ranks

def _digits(value: Column) -> list[Column]:
    """The digits of a whole number, least significant first, so that they sort as it does."""
    digits = [F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)) for shift in range(0, 64, DIGIT_BITS)]
    half = 1 << DIGIT_BITS - 1
    return [*digits[:-1], (digits[-1] + half) % (2 * half)]  # negative numbers come first


def counting_pass(rows: DataFrame, digit: str) -> DataFrame:
    """Sort rows by one digit, keeping the order of ``place`` where it is equal; places are numbered anew."""
    rows = rows.withColumn("block", F.floor(F.col("place") / BLOCK_ROWS))
    counts = rows.groupBy("block", digit).agg(F.count("*").alias("n"))
    earlier = (Window.unboundedPreceding, -1)
    # One row per digit.
    lower = counts.groupBy(digit).agg(F.sum("n").alias("n")).select(
        digit, F.coalesce(F.sum("n").over(Window.orderBy(digit).rowsBetween(*earlier)), F.lit(0)).alias("lower"))
    same = F.coalesce(F.sum("n").over(Window.partitionBy(digit).orderBy("block").rowsBetween(*earlier)), F.lit(0))
    first = counts.withColumn("same", same).join(F.broadcast(lower), digit).select("block", digit, (F.col("lower") + F.col("same")).alias("first"))
    among = F.row_number().over(Window.partitionBy("block", digit).orderBy("place"))
    return rows.withColumn("among", among).join(first, ["block", digit]) \
        .withColumn("place", F.col("first") + F.col("among") - 1).drop("block", "among", "first")


def ranked(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """Add each row's ``place`` (from 0) in ascending order of whole-number keys, the first one counting most."""
    checkpoint_root(rows.sparkSession)
    digits = [d for key in reversed(keys) for d in _digits(key)]
    names = [f"digit{i}" for i in range(len(digits))]
    found = rows.withColumns(dict(zip(names, digits))).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    spread = found.agg(*[(F.min(n) < F.max(n)).alias(n) for n in names]).first()
    varied = [n for n in names if spread[n]]
    for name in varied or names[:1]:
        found = counting_pass(found, name).checkpoint()
    return found.select(*rows.columns, "place")


def highest(rows: DataFrame, value: str, count: int) -> DataFrame:
    """All rows that may be among the ``count`` highest: those whose leading bits reach far enough."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    shift = max(int(high - low).bit_length() - DIGIT_BITS, 0)
    lead = F.shiftright(F.lit(high) - F.col(value), shift)
    sizes = rows.groupBy(lead.alias("lead")).agg(F.count("*").alias("n"))  # bounded by the bits of a digit
    enough = sizes.withColumn("so_far", F.sum("n").over(Window.orderBy("lead"))).filter(F.col("so_far") >= count)
    return rows.filter(lead <= enough.agg(F.min("lead")).first()[0])


# ---------------------------------------------------------------- the operator

def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
              buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Score all documents and rank the drawn ones: doc_id, n_features, weight, score, rank.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn; the others have no rank. Features are counted over all of ``docs`` and
    ``target``. A null or empty text has no features and weighs 0. Rows without a
    doc_id have no score and are not drawn; rows that repeat one are documents of their own.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(part: pa.RecordBatch) -> pa.RecordBatch:
        found, owners, n_words = feature_buckets(part["text"], buckets)
        size = len(part["text"])
        weights = np.bincount(owners, gains[found], size).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(np.bincount(owners, minlength=size)), pa.array(weights), pa.array(n_words >= min_words)],
            ["doc_id", "n_features", "weight", "enough"])

    weighed = map_text(docs.select("doc_id", "text"), weigh, "doc_id long, n_features long, weight long, enough boolean", limit=SLICE_BYTES)
    draw = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), F.lit(8)), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    path = f"{run_folder(spark, 'resampling')}/scores"
    weighed.withColumn("score", F.col("weight") + noise).write.parquet(path)
    scores = spark.read.parquet(path)
    able = F.col("enough") & F.col("doc_id").isNotNull()
    count = percent * scores.filter(able).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not count:
        return scores.select(*columns, F.lit(None).cast("long").alias("rank"))
    near = highest(scores.filter(able), "score", count)
    top = near.agg(F.max("score")).first()[0]
    placed = ranked(near.select(columns), [F.lit(top) - F.col("score"), F.col("doc_id")])
    rank = F.when(F.col("place") < count, F.col("place") + 1).alias("rank")
    least = near.agg(F.min("score")).first()[0]
    rest = scores.filter(~able | (F.col("score") < least))
    return placed.select(*columns, rank).union(rest.select(*columns, F.lit(None).cast("long")))


def resample_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a twentieth of the documents in the likeness of the benchmark texts."""
    docs, benchmark = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "benchmark"))
    return resampled(docs, benchmark)
