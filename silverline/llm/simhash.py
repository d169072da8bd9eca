"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within the distance are found by a generalised pigeonhole: the 64
bits are dealt into partitions, correlated bits together, and each partition gets
a threshold of its own. Two fingerprints within the distance must agree up to the
threshold in at least one partition, so only those that do are compared. A small
dynamic programme sets the thresholds for the least expected number of
comparisons.

Crowded partitions, where many different fingerprints agree, would need all
their pairs. There, each fingerprint is listed under itself and under every
fingerprint one bit away: two share an entry exactly if they differ in at most
two bits, and no entry can have more than 65 members.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.arrow_text import map_batches, map_text
from silverline.operators.components import connected_components
from silverline.session import run_folder, table_path

SHINGLE_WORDS = 3
MAX_BITS = 2
BITS = 64
#: Comparing all pairs costs more than listing neighbours once a partition value has this many fingerprints.
CROWD = 64
LANES = np.uint64(0x0101010101010101)


# ---------------------------------------------------------------- fingerprints

def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all shingles of a lower-cased text; a shorter text is one shingle, none if empty."""
    found = text.split()
    count = max(len(found) - words + 1, min(len(found), 1))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    return np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64) if count else np.zeros(0, np.uint64)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One fingerprint per run of hashes: the bits set in over half of the run; zero for an empty run."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    sizes = counts[full]
    # Eight bits at a time are added up in the eight bytes of an integer, so at most 255 hashes at once.
    parts = -(-sizes // 255)
    owner = np.repeat(np.arange(len(full)), parts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = (np.cumsum(sizes) - sizes)[owner] + 255 * within
    firsts = np.cumsum(parts) - parts
    for bit in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(bit) & LANES, starts)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), firsts)
        high = (2 * sums > sizes[:, None]).astype(np.uint8)
        out[full] |= np.ascontiguousarray(high).view(np.uint64).ravel() << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the SimHash fingerprint (a 64-bit integer, here signed) of every row."""

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.ascii_lower(rows["text"]).cast(pa.large_binary())
        hashes = [shingle_hashes(t.as_buffer().to_pybytes(), shingle_words) for t in texts]
        bits = majority_bits(np.concatenate(hashes), np.array([len(h) for h in hashes]))
        return pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "code"])

    return map_text(docs.select("doc_id", "text"), work, "doc_id long, code long")


# ---------------------------------------------------------------- partitions

def bit_statistics(codes: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have each pair of bits set (64 x 64)."""

    def work(batches):
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            raw = np.ascontiguousarray(batch["code"].to_numpy())
            bits = np.unpackbits(raw.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            total += bits.T @ bits
            rows += len(raw)
        values = np.append(total.ravel(), rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["cell", "n"])

    sums = map_batches(codes.select("code"), work, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    values = np.zeros(BITS * BITS + 1)
    for row in sums.collect():  # one row per pair of bits
        values[row.cell] = row.n
    return int(values[-1]), values[:-1].reshape(BITS, BITS)


def group_bits(rows: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into partitions of about equal size, each bit to those it correlates with."""
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group = [left.pop(0)]
        while len(group) < size:
            best = max(left, key=lambda bit: related[bit, group].sum())
            left.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def set_thresholds(rows: int, together: np.ndarray, groups: list[list[int]], max_bits: int) -> tuple[float, list[int]]:
    """The thresholds with the least expected work, and that work.

    A partition with threshold t costs its probes and the pairs expected to agree
    up to t bits. -1 leaves a partition out. The thresholds plus one must add up to
    ``max_bits`` + 1, so that no pair within the distance is lost.
    """
    share = np.diag(together) / max(rows, 1)
    costs = []
    for group in groups:
        chance = np.zeros(max_bits + 1)  # of differing in 0, 1, ... bits
        chance[0] = 1
        for bit in group:
            differ = 2 * share[bit] * (1 - share[bit])
            chance = chance * (1 - differ) + np.append(0, chance[:-1]) * differ
        probes = np.cumsum([len(list(combinations(group, t))) for t in range(max_bits + 1)])
        costs.append([0.0, *(rows * probes + rows * rows * np.cumsum(chance))])
    best = {0: (0.0, [])}
    for cost in costs:
        best = {used: min((best[used - step][0] + cost[step], best[used - step][1] + [step - 1])
                          for step in range(used + 1) if used - step in best)
                for used in range(max_bits + 2)}
    return best[max_bits + 1]


def plan_partitions(rows: int, together: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """The bit mask and threshold of each partition that is probed."""
    plans = []
    for parts in range(1, max_bits + 3):
        groups = group_bits(rows, together, parts)
        cost, thresholds = set_thresholds(rows, together, groups, max_bits)
        plans.append((cost, [(sum(1 << b for b in g), t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans)[1]


# ---------------------------------------------------------------- links

def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def flips(mask: int, most: int) -> list[int]:
    """All ways to flip up to ``most`` bits of a mask."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    return [signed(sum(c)) for n in range(most + 1) for c in combinations(bits, n)]


def fingerprint_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints wherever they differ in at most ``max_bits`` bits.

    ``codes`` has the columns code (distinct) and id. In crowded partitions not
    every close pair has a link of its own, but close fingerprints are always
    connected. Distances of up to two bits are supported.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("fingerprints can be linked at 0, 1 or 2 bits")
    plan = plan_partitions(*bit_statistics(codes), max_bits)

    def entries(column: str, flipped: bool) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("part"), (F.col("code").bitwiseAND(F.lit(signed(mask))).bitwiseXOR(F.lit(flip))).alias("value"))
                for i, (mask, most) in enumerate(plan) for flip in flips(mask, most if flipped else 0)]
        return codes.select("id", "code", F.explode(F.array(*keys)).alias("key")) \
                    .select("key.*", F.struct("id", "code").alias(column))

    sizes = entries("x", False).groupBy("part", "value").agg(F.count("*").alias("n"))
    index = entries("x", False).join(sizes, ["part", "value"]).filter(F.col("n") <= CROWD)
    probes = entries("y", True)
    near = F.bit_count(F.col("x.code").bitwiseXOR(F.col("y.code"))) <= max_bits
    pairs = index.join(probes, ["part", "value"]).filter(near & (F.col("x.id") != F.col("y.id"))) \
                 .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    crowded = probes.join(sizes.filter(F.col("n") > CROWD), ["part", "value"]).select("y.*").distinct()
    return pairs.union(neighbour_links(crowded, max_bits))


def neighbour_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Link fingerprints that share an entry among those at most one bit away from each."""
    around = flips((1 << BITS) - 1, 1) if max_bits else [0]
    listed = codes.select("id", "code", F.explode(F.array(*map(F.lit, around))).alias("flip"))
    # At a distance of one bit, an entry's own fingerprint must be one of the two.
    own = F.min(F.when(F.col("flip") == 0, F.col("id")))
    hub = own if max_bits == 1 else F.min("id")
    shared = listed.groupBy(F.col("code").bitwiseXOR(F.col("flip")).alias("entry")) \
                   .agg(hub.alias("a"), F.collect_list("id").alias("ids")).filter("a is not null and size(ids) > 1")
    return shared.select("a", F.explode("ids").alias("b")).filter("a <> b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Columns: doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id of the group. Texts without words (null ones too) have
    fingerprint zero and link like any other. Rows without a doc_id keep their
    fingerprint, have no component, and link nothing. Repeated rows stay.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(folder)
    found = spark.read.parquet(folder)
    codes = found.filter("doc_id is not null").groupBy("code").agg(F.min("doc_id").alias("id"))
    codes = codes.checkpoint()
    groups = connected_components(fingerprint_links(codes, max_bits))
    labelled = codes.join(groups, codes["id"] == groups["node"], "left") \
                    .select("code", F.coalesce("component", "id").alias("component_id"))
    component: Column = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return found.join(labelled, "code", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), component.alias("component_id"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(table_path(sf_dir, "documents")))
