"""Snapshot comparison and domain completion joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_records(new: DataFrame, old: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the newer snapshot whose composite key is absent from the older one."""
    return new.join(old.select(*keys), list(keys), "left_anti")


def metric_changes(new: DataFrame, old: DataFrame, keys: Sequence[str],
                   metrics: dict[str, tuple[str, int | None]]) -> DataFrame:
    """For keys in both snapshots, new minus old per metric.

    ``metrics`` maps a metric column to ``(output name, rounding places or None)``.
    Unchanged keys stay, with 0.
    """
    n = new.alias("n")
    o = old.alias("o")
    cols = [F.col(f"n.{k}").alias(k) for k in keys]
    for m, (name, places) in metrics.items():
        d = F.col(f"n.{m}") - F.col(f"o.{m}")
        cols.append((F.round(d, places) if places is not None else d).alias(name))
    cond = [F.col(f"n.{k}") == F.col(f"o.{k}") for k in keys]
    return n.join(o, cond, "inner").select(*cols)


def complete_domain(df: DataFrame, key: str, values: Sequence, position: str = "position") -> DataFrame:
    """Exactly one row per listed key value, in list order, with NULL measures where absent.

    The listed values form a small literal table; each value's aggregate row is
    joined to it on the key. ``position`` (1-based) records the list order.
    """
    spark = df.sparkSession
    domain = spark.createDataFrame([(v, i + 1) for i, v in enumerate(values)],
                                   f"{key} {df.schema[key].dataType.simpleString()}, {position} int")
    return domain.join(df, key, "left").orderBy(position)
