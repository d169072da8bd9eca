"""Grouped reports.

Every aggregate here is decomposable (count, sum, min, max, max_by, sketches),
so Spark combines it map-side before the shuffle and a hot key never sends
its raw rows to one task. Windows run only over already aggregated rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions import day_order, round_ratio_half_up, weekday_of_order


def daily_counts_with_status(df: DataFrame, day: str, key: str, status: str, position: str,
                             count_name: str = "photo_count", status_name: str = "rover_status",
                             default: str = "unknown") -> DataFrame:
    """Records per day and key, with the status of the day's last record.

    The status comes from the record with the greatest ``position`` of the
    whole day, not of the key, and is ``default`` when missing.
    """
    per_key = df.groupBy(day, key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.max(F.struct(F.col(position), F.col(status).alias("s"))).alias("_last"))
    last_of_day = F.max("_last").over(Window.partitionBy(day))
    return (per_key.withColumn(status_name, F.coalesce(last_of_day.getField("s"), F.lit(default)))
                   .drop("_last"))


def exact_mean(measure: str, decimals: int) -> Column:
    """Mean of a fixed-point measure with ``decimals`` places, from the exact integer sum.

    Averaging doubles depends on the order partial sums are combined, so the
    last bits can change between runs; summing the scaled integers cannot.
    """
    scale = 10 ** decimals
    units = F.round(F.col(measure) * F.lit(scale)).cast("long")
    return F.sum(units).cast("double") / F.count(measure) / F.lit(float(scale))


def weekday_stats(df: DataFrame, date: str, measures: Sequence[str],
                  stats: Sequence[str] = ("mean", "max", "min"),
                  by: Sequence[str] = (), decimals: int | None = None) -> DataFrame:
    """Mean, max and min of each measure per weekday, in columns ``{measure}_{stat}``.

    Adds ``day_of_week`` (English name) and ``day_order`` (1 = Monday). With
    ``decimals``, measures are fixed-point values and means are exact (see
    ``exact_mean``).
    """
    mean = (lambda m: exact_mean(m, decimals)) if decimals is not None else F.avg
    funcs = {"mean": mean, "max": F.max, "min": F.min}
    aggs = [funcs[s](m).alias(f"{m}_{s}") for m in measures for s in stats]
    return (df.withColumn("day_order", day_order(date))
              .groupBy(*by, "day_order").agg(*aggs)
              .withColumn("day_of_week", weekday_of_order("day_order")))


def ratio_of_means(a_mean: Column | str, b_mean: Column | str) -> Column:
    """Ratio of two means (not a mean of ratios); NULL when the divisor is 0 or NULL."""
    a = F.col(a_mean) if isinstance(a_mean, str) else a_mean
    b = F.col(b_mean) if isinstance(b_mean, str) else b_mean
    return F.when(b != 0, a / b)


def sentinel_count(df: DataFrame, checks: Mapping[str, tuple[str, str]],
                   total: str = "total_rows") -> DataFrame:
    """Count all rows and, per output name, rows whose column equals a missing-value code."""
    aggs = [F.count(F.lit(1)).alias(total)]
    aggs += [F.count_if(F.col(c) == F.lit(v)).alias(name) for name, (c, v) in checks.items()]
    return df.agg(*aggs)


def success_rate(df: DataFrame, cohort: Column | None, outcome: str,
                 names: tuple[str, str, str] = ("launches", "successes", "success_rate")) -> DataFrame:
    """Cohort size, successes and 100 * successes / size in one pass.

    A NULL outcome counts in the size but not as a success. An empty cohort
    gives a NULL rate.
    """
    src = df.filter(cohort) if cohort is not None else df
    total, ok, rate = names
    return (src.agg(F.count(F.lit(1)).alias(total), F.count_if(F.col(outcome)).alias(ok))
               .withColumn(rate, F.try_divide(F.col(ok).cast("double") * 100.0, F.col(total))))


def success_rate_by(df: DataFrame, cohort: str, outcome: str) -> DataFrame:
    """Success rate per cohort value, one row per value present."""
    return (df.groupBy(cohort)
              .agg(F.count(F.lit(1)).alias("launches"), F.count_if(F.col(outcome)).alias("successes"))
              .withColumn("success_rate", F.col("successes").cast("double") * 100.0 / F.col("launches")))


def weighted_total(df: DataFrame, keys: Sequence[str], weight: str, value: str,
                   output: str = "total_income") -> DataFrame:
    """Sum of ``weight * value`` per group, widened to 64 bits before multiplying.

    A row with a NULL factor adds nothing; a group of only such rows gets NULL.
    Overflow beyond 64 bits raises rather than wrapping.
    """
    prod = F.col(weight).cast("long") * F.col(value).cast("long")
    return df.groupBy(*keys).agg(F.sum(prod).alias(output))


def rounded_total(df: DataFrame, keys: Sequence[str], column: str, scale: int = 2,
                  output: str = "total", out_type: str = "decimal(20,2)") -> DataFrame:
    """Exact sum per group rounded half away from zero; an all-NULL group gives NULL."""
    return df.groupBy(*keys).agg(F.round(F.sum(column), scale).cast(out_type).alias(output))


def daily_average(df: DataFrame, keys: Sequence[str], measure: str, counted: str,
                  avg_name: str = "average_speed", count_name: str = "vehicle_count") -> DataFrame:
    """Exact mean of an integer measure rounded to 2 places, and a count of non-null ``counted``."""
    return (df.groupBy(*keys)
              .agg(F.sum(F.col(measure).cast("decimal(38,0)")).alias("_sum"),
                   F.count(measure).alias("_n"),
                   F.count(counted).alias(count_name))
              .withColumn(avg_name, round_ratio_half_up("_sum", "_n", 2))
              .select(*keys, avg_name, count_name))


def hourly_counts(df: DataFrame, key: str, hour: str, counted: str,
                  output: str = "vehicle_count") -> DataFrame:
    """Count of non-null ``counted`` per key and hour of day, pooled over dates."""
    return df.groupBy(key, hour).agg(F.count(counted).alias(output))


def counts_by_key_period(df: DataFrame, key: str, period: Sequence[str], id_col: str,
                         output: str = "photo_count") -> DataFrame:
    """``count(id)`` per key and period columns."""
    return df.groupBy(key, *period).agg(F.count(id_col).alias(output))


def rate_per_elapsed_period(counts: DataFrame, key: str, index: str, count_col: str,
                            output: str = "avg_photos_per_sol") -> DataFrame:
    """Count per key divided by the key's highest index, rounded to 2 places.

    Takes per-(key, index) counts, so it is an exact roll-up of
    ``counts_by_key_period``. A highest index of 0 gives NULL.
    """
    return (counts.groupBy(key)
                  .agg(F.sum(count_col).alias("_n"), F.max(index).alias("_top"))
                  .select(key, round_ratio_half_up("_n", "_top", 2).alias(output)))


def period_totals(counts: DataFrame, period: Sequence[str], count_col: str,
                  output: str = "total_photos") -> DataFrame:
    """Totals per period from per-(key, period) counts: an exact roll-up."""
    return counts.groupBy(*period).agg(F.sum(count_col).cast("long").alias(output))


def stage_row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named stage with its row count, in the given order."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("stage"), "row_count", F.lit(i).alias("_i"))
             for i, (name, df) in enumerate(stages.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_i").drop("_i")
