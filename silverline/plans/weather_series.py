"""Regular hourly series of the stations' readings, and a forecast of their daily temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.functions import utc_date
from silverline.operators.aggregates import exact_mean
from silverline.plans.weather import CLEAN_OBSERVATIONS_SQL, MEASURED, MEASURES, clean_observations, read_for_cleaning

#: Gaps of at most this many hours are filled.
LONGEST_GAP = 24
FIRST_FORECAST = "2023-12-01"
#: Days before a date whose readings give its forecast.
TREND_DAYS = 35


def hourly_series(clean: DataFrame, longest_gap: int = LONGEST_GAP) -> DataFrame:
    """Mean temperature and dew point per station and hour, short gaps filled on a straight line.

    ``readings`` counts the readings of an hour and is 0 for filled ones. Two hours
    with readings that are more than ``longest_gap`` hours apart have no rows
    between them.
    """
    hour = F.floor(F.unix_seconds("observed") / 3600).alias("hour")
    hours = clean.filter("observed is not null").groupBy("station", hour).agg(
        F.count("*").alias("readings"), *[exact_mean(m, 1).alias(m) for m in MEASURES])
    # One row per hour is left of each station, however many readings it sent.
    in_order = Window.partitionBy("station").orderBy("hour")
    following = F.lead(F.struct("hour", *MEASURES)).over(in_order)
    paired = hours.withColumn("next", following).withColumn("gap", F.col("next.hour") - F.col("hour"))
    steps = F.when(F.col("gap").between(2, longest_gap), F.sequence(F.lit(0), F.col("gap") - 1)).otherwise(F.array(F.lit(0).cast("long")))
    every = paired.withColumn("step", F.explode(steps))
    own = F.col("step") == 0
    line = [F.when(own, F.col(m)).otherwise(F.col(m) + (F.col(f"next.{m}") - F.col(m)) * F.col("step") / F.col("gap")).alias(m)
            for m in MEASURES]
    return every.select("station", F.timestamp_seconds((F.col("hour") + F.col("step")) * 3600).alias("hour"),
                        F.when(own, F.col("readings")).otherwise(0).alias("readings"), *line)


def weather_hourly_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each station's readings as an hourly series, gaps of up to a day filled."""
    return hourly_series(clean_observations(read_for_cleaning(spark, sf_dir), MEASURED))


HOURLY_SERIES_SQL = f"""
WITH h AS (
  SELECT station, date_trunc('hour', observed) AS hour, count(*) AS readings,
         CAST(sum(CAST(round(tmp * 10) AS BIGINT)) AS DOUBLE) / count(*) / 10.0 AS tmp,
         CAST(sum(CAST(round(dew * 10) AS BIGINT)) AS DOUBLE) / count(*) / 10.0 AS dew
  FROM ({CLEAN_OBSERVATIONS_SQL}) c WHERE observed IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, lead(tmp) OVER w AS tmp2, lead(dew) OVER w AS dew2, date_diff('hour', hour, lead(hour) OVER w) AS gap
      FROM h WINDOW w AS (PARTITION BY station ORDER BY hour)),
f AS (SELECT *, unnest(range(1, gap)) AS k FROM n WHERE gap BETWEEN 2 AND 24)
SELECT station, hour, readings, tmp, dew FROM h
UNION ALL
SELECT station, hour + to_hours(CAST(k AS INTEGER)), 0, tmp + (tmp2 - tmp) * k / gap, dew + (dew2 - dew) * k / gap FROM f
"""


def temperature_forecast(clean: DataFrame, first: str = FIRST_FORECAST, trend_days: int = TREND_DAYS) -> DataFrame:
    """Each station's mean temperature per day from ``first`` on, beside its forecast of the day before.

    The forecast continues the straight line that fits the station's readings of the
    ``trend_days`` days before best. With readings on a single one of these days it
    is their mean, and with none the mean of the last day that has any.
    """
    day = F.date_diff(utc_date("observed"), F.lit(first).cast("date")).alias("x")
    tenths = F.round(F.col("tmp") * 10).cast("long")
    days = clean.filter("observed is not null").groupBy("station", day).agg(
        F.count("*").alias("n"), F.sum(tenths).alias("s"), exact_mean("tmp", 1).alias("tmp_mean"))
    by_day = Window.partitionBy("station").orderBy("x")
    recent = by_day.rangeBetween(-trend_days, -1)
    # Whole numbers, so the sums don't depend on the order of the rows.
    n, x, s = (F.col(c) for c in "nxs")
    sums = {"w": n, "wx": n * x, "wy": s, "wxx": n * x * x, "wxy": s * x}
    fitted = days.select("station", "x", "tmp_mean", F.lag("tmp_mean").over(by_day).alias("last"),
                         *[F.sum(v).over(recent).cast("double").alias(k) for k, v in sums.items()])
    spread = F.col("w") * F.col("wxx") - F.col("wx") * F.col("wx")
    slope = F.when(spread > 0, (F.col("w") * F.col("wxy") - F.col("wx") * F.col("wy")) / spread).otherwise(0.0)
    line = (F.col("wy") / F.col("w") + slope * (x - F.col("wx") / F.col("w"))) / 10.0
    return fitted.filter("x >= 0").select("station", F.date_add(F.lit(first).cast("date"), x).alias("date"), "tmp_mean",
                                          F.coalesce(line, F.col("last")).alias("tmp_forecast"))


def weather_temperature_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each station's mean temperature one day ahead, beside what was measured."""
    return temperature_forecast(clean_observations(read_for_cleaning(spark, sf_dir)))
