"""Sorts, top-k and row numbering.

A limit after an ordering is planned as a per-partition top-k followed by a
merge of those small lists, so only ``k`` rows per task travel. Numbering the
rows of a whole table is done without a single-task window (see
``with_position``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.session import checkpoint_root


def sort_rows(df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Global sort; pass ``F.desc(...)`` columns for descending order."""
    return df.orderBy(*by)


def arg_max(df: DataFrame, label: str, measure: str) -> DataFrame:
    """The row with the greatest non-null measure; ties go to the smallest label."""
    return (df.filter(F.col(measure).isNotNull())
              .orderBy(F.desc(measure), F.asc(label))
              .limit(1)
              .select(label, measure))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, numbered 1 to k in ``rank``."""
    top = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one window is bounded.
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_rows(df: DataFrame, n: int, by: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in an explicit order (all rows when there are fewer)."""
    return df.orderBy(*by).limit(n)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows 1..n in a total order without gathering them in one task.

    The rows are range-partitioned and sorted; each row's index inside its
    partition comes from ``monotonically_increasing_id`` (its low 33 bits), and
    each partition's offset from a running sum over per-partition counts. That
    side table has one row per partition, so broadcasting it is bounded by the
    partition count, not by the data. The tagged rows are checkpointed to the
    shared checkpoint folder first, so the counts and the rows are taken from
    the same partitions even if a stage is recomputed.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
                 .checkpoint(eager=True))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), "_pid", "left")
    pos = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + F.lit(1)).cast("int")
    return numbered.withColumn(name, pos).drop("_pid", "_local", "_offset")


def share_scores(df: DataFrame, scores: dict[str, str], key: str, parts: int) -> DataFrame:
    """Add whole-number scores from 1 to ``parts``: ``parts`` times the share of rows whose value is not higher, rounded up.

    ``scores`` maps new columns to the columns that they judge, which have no NULL;
    ``key`` names a row. Equal values have equal scores. A score rises at each of
    ``parts - 1`` values, which are found by their positions in the sorted column.
    """
    rows = df.count()
    wanted = [rows * part // parts + 1 for part in range(1, parts)]
    for name, column in scores.items():
        placed = with_position(df.select(column, key), [F.col(column), F.col(key)])  # the key spreads frequent values
        limits = placed.filter(F.col("position").isin(wanted)).select("position", column).collect() if rows else []
        values = dict(map(tuple, limits))
        df = df.withColumn(name, sum((F.when(F.col(column) >= F.lit(values[p]), 1).otherwise(0) for p in wanted if p in values), F.lit(1)))
    return df
