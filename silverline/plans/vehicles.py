"""Roadside vehicle observations: bronze, silver and gold tables.

Silver drops repeated rows (map-side first), implausible speeds and NULL
speeds, labels vehicle types and derives date and hour from the text. The gold
tables are decomposable aggregates; the peak hour is a grouped ``max`` over
(count, -hour), not a window, so a busy city is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.functions import date_and_hour
from silverline.operators.aggregates import daily_average, hourly_counts
from silverline.operators.cleaning import categorize, dedup_rows, filter_range
from silverline.session import run_folder, table_path
from silverline.sources.files import table_overwrite, write_and_read_back

# Brand -> vehicle category; other brands and NULL are "unknown".
VEHICLE_TYPES = {
    "personal": ["Corvan", "Tessa"],
    "public": ["Metrix", "Busola"],
    "cargo": ["Haulon", "Trekka"],
}
MIN_SPEED, MAX_SPEED = 0, 200


def read_sightings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "vehicle_sightings"))


def to_silver(bronze: DataFrame) -> DataFrame:
    """In order: de-duplicate, keep speeds 0..200, categorise, add date and hour."""
    kept = filter_range(dedup_rows(bronze), "speed", MIN_SPEED, MAX_SPEED)
    typed = categorize(kept, "brand", VEHICLE_TYPES, "unknown", "vehicle_type")
    date, hour = date_and_hour("observed", "yyyy-MM-dd HH:mm:ss")
    return typed.withColumns({"date": date, "hour": hour})


def daily_city_speed(silver: DataFrame) -> DataFrame:
    """Per city and date: exact mean speed to 2 places, and branded vehicles seen."""
    return daily_average(silver, ["city", "date"], "speed", "brand")


def hourly_city_counts(silver: DataFrame) -> DataFrame:
    """Per city and hour of day over all dates: branded vehicles seen."""
    return hourly_counts(silver, "city", "hour", "brand")


def peak_hours(hourly: DataFrame) -> DataFrame:
    """Each city's busiest hour (smallest hour on ties) and its count."""
    best = (hourly.filter(F.col("hour").isNotNull())
                  .groupBy("city")
                  .agg(F.max(F.struct(F.col("vehicle_count"), (-F.col("hour")).alias("neg"))).alias("b")))
    return best.select("city", (-F.col("b.neg")).cast("int").alias("peak_hour"),
                       F.col("b.vehicle_count").alias("vehicle_count"))


def speed_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city: observations, and approximate median and 90th-percentile speed."""
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return silver.groupBy("city").agg(F.count(F.lit(1)).alias("observations"), q.alias("q")).select(
        "city", "observations", F.col("q")[0].cast("long").alias("p50_speed"),
        F.col("q")[1].cast("long").alias("p90_speed"))


def build_silver(spark: SparkSession, sf_dir: str, root: str) -> DataFrame:
    """Overwrite bronze with the raw rows, then overwrite silver; returns the stored silver."""
    table_overwrite(read_sightings(spark, sf_dir), f"{root}/bronze")
    bronze = spark.read.parquet(f"{root}/bronze")
    return write_and_read_back(to_silver(bronze), f"{root}/silver")


def vehicle_medallion(raw: DataFrame, root: str) -> dict[str, str]:
    """Build the bronze, silver and two gold tables under ``root``; returns their paths."""
    spark = raw.sparkSession
    paths = {"bronze": f"{root}/bronze", "silver": f"{root}/silver",
             "daily_city_speed": f"{root}/gold/daily_city_speed",
             "hourly_city_counts": f"{root}/gold/hourly_city_counts"}
    table_overwrite(raw, paths["bronze"])
    silver = write_and_read_back(to_silver(spark.read.parquet(paths["bronze"])), paths["silver"])
    table_overwrite(daily_city_speed(silver).orderBy("city", "date"), paths["daily_city_speed"])
    table_overwrite(hourly_city_counts(silver).orderBy("city", "hour"), paths["hourly_city_counts"])
    return paths


def vehicle_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned, categorised observations with date and hour."""
    return build_silver(spark, sf_dir, run_folder(spark, "vehicles"))


def vehicle_daily_city_speed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold: average speed and branded vehicle count per city and date."""
    root = run_folder(spark, "vehicles")
    silver = build_silver(spark, sf_dir, root)
    return write_and_read_back(daily_city_speed(silver), f"{root}/gold/daily_city_speed")


def vehicle_hourly_city_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold: branded vehicles per city and hour of day."""
    root = run_folder(spark, "vehicles")
    silver = build_silver(spark, sf_dir, root)
    return write_and_read_back(hourly_city_counts(silver), f"{root}/gold/hourly_city_counts")


def vehicle_peak_hour_per_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each city's peak traffic hour from the hourly counts."""
    return peak_hours(hourly_city_counts(to_silver(read_sightings(spark, sf_dir))))


def approx_speed_quantiles_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile speed per city."""
    return speed_quantiles(to_silver(read_sightings(spark, sf_dir)))


# Check SQL (DuckDB, tables as views under their names).
VEHICLE_SILVER_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_sightings),
k AS (SELECT * FROM d WHERE speed BETWEEN 0 AND 200),
t AS (SELECT *, CASE WHEN regexp_full_match(observed, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                     THEN try_strptime(observed, '%Y-%m-%d %H:%M:%S') END AS ts FROM k)
SELECT observed, brand, model, speed, city,
       CASE WHEN brand IN ('Corvan', 'Tessa') THEN 'personal' WHEN brand IN ('Metrix', 'Busola') THEN 'public'
            WHEN brand IN ('Haulon', 'Trekka') THEN 'cargo' ELSE 'unknown' END AS vehicle_type,
       CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour
FROM t
"""

DAILY_CITY_SPEED_SQL = f"""
SELECT city, date,
       CAST((200 * sum(speed) + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0 AS average_speed,
       count(brand) AS vehicle_count
FROM ({VEHICLE_SILVER_SQL}) s GROUP BY city, date
"""

HOURLY_CITY_COUNTS_SQL = f"""
SELECT city, hour, count(brand) AS vehicle_count FROM ({VEHICLE_SILVER_SQL}) s GROUP BY city, hour
"""

PEAK_HOUR_SQL = f"""
SELECT city, hour AS peak_hour, vehicle_count FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY vehicle_count DESC, hour) AS rn
  FROM ({HOURLY_CITY_COUNTS_SQL}) h WHERE hour IS NOT NULL) r
WHERE rn = 1
"""


def type_mix_by_hour(silver: DataFrame) -> DataFrame:
    """Per city, hour and vehicle type: rows and their percentage of the city-hour's rows.

    One aggregation; the city-hour total is a window over the aggregated rows,
    which hold at most one row per vehicle type.
    """
    per_type = silver.groupBy("city", "hour", "vehicle_type").agg(F.count(F.lit(1)).alias("vehicles"))
    total = F.sum("vehicles").over(Window.partitionBy("city", "hour"))
    return per_type.withColumn("share_percent", F.col("vehicles").cast("double") * 100.0 / total)


def vehicle_type_mix_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each vehicle category per city and hour of day, to plan lanes by category."""
    return type_mix_by_hour(to_silver(read_sightings(spark, sf_dir)))


TYPE_MIX_SQL = f"""
WITH s AS ({VEHICLE_SILVER_SQL}),
t AS (SELECT city, hour, vehicle_type, count(*) AS vehicles FROM s GROUP BY 1, 2, 3),
a AS (SELECT city, hour, count(*) AS n FROM s GROUP BY 1, 2)
SELECT t.city, t.hour, t.vehicle_type, t.vehicles, CAST(t.vehicles AS DOUBLE) * 100.0 / a.n AS share_percent
FROM t JOIN a ON t.city = a.city AND t.hour IS NOT DISTINCT FROM a.hour
"""


SPEED_LIMIT = 90


def speeding_by_city(silver: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Per city and date: observations, those above ``limit`` km/h, and their percentage."""
    return silver.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.col("speed") > limit).alias("speeding")).withColumn(
        "speeding_percent", F.col("speeding").cast("double") * 100.0 / F.col("observations"))


def vehicle_speeding_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of observations above the speed limit per city and day, to target enforcement."""
    return speeding_by_city(to_silver(read_sightings(spark, sf_dir)))


SPEEDING_SQL = f"""
SELECT city, date, count(*) AS observations, count_if(speed > 90) AS speeding,
       CAST(count_if(speed > 90) AS DOUBLE) * 100.0 / count(*) AS speeding_percent
FROM ({VEHICLE_SILVER_SQL}) s GROUP BY city, date
"""
