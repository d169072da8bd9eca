"""Hourly station observations: cleaning and weekday reports.

Cleaning is a chain of per-row expressions plus one de-duplication, which
Spark performs map-side first and then by a hash shuffle on the whole row, so
a large group of repeated rows collapses before it is shuffled. The weekday
reports are decomposable aggregates (mean as sum and count, max, min).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions import (
    parse_utc_timestamp,
    rescale,
    strip_suffix,
    to_number_or_null,
    utc_date,
    weekday_of_order,
)
from silverline.operators.aggregates import exact_mean, ratio_of_means, sentinel_count, stage_row_counts, weekday_stats
from silverline.operators.cleaning import dedup_rows, drop_nulls, sentinel_to_null
from silverline.session import run_folder, spread, table_path
from silverline.sources.files import csv_export, csv_scan_archive, write_and_read_back

RAW_COLUMNS = ["station", "observed", "source", "latitude", "longitude", "elevation", "station_name",
               "report_type", "call_sign", "quality_control", "wnd", "cig", "vis", "tmp", "dew", "slp"]
MISSING = 9999
MEASURES = ["tmp", "dew"]
#: What reports of the measures over time take from a reading.
MEASURED = ["station", "observed", *MEASURES]
WEEKDAY_COLUMNS = ["day_of_week", "day_order", "tmp_mean", "tmp_max", "tmp_min",
                   "dew_mean", "dew_max", "dew_min", "temp_dew_ratio"]


def read_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "weather_readings"))


def read_for_cleaning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All readings, spread over the cores first: cleaning parses every column of every row."""
    return spread(read_readings(spark, sf_dir), "station", "observed")


def clean_observations(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Parse time and measures, null the missing-value code, drop incomplete and
    repeated rows, then convert tenths to degrees.

    Repeated rows are judged after the flags are stripped, so rows differing
    only in a measure's quality flag collapse. ``columns`` names those that are
    needed, the measures among them; the result has the same rows, and less is
    shuffled to find the repeated ones.
    """
    parsed = raw.withColumns({
        "observed": parse_utc_timestamp("observed", "yyyy-MM-dd'T'HH:mm:ss"),
        "tmp": to_number_or_null(strip_suffix("tmp", 2)),
        "dew": to_number_or_null(strip_suffix("dew", 2)),
    })
    valid = drop_nulls(sentinel_to_null(parsed, MEASURES, float(MISSING)), MEASURES)
    unique = dedup_rows(valid, columns)
    scaled = unique.withColumns({m: rescale(m, 10.0) for m in MEASURES})
    return scaled.withColumn("temp_dew_diff", F.col("tmp") - F.col("dew"))


def weekday_report(clean: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean, max and min of tmp and dew per weekday with the ratio of the means.

    Every weekday appears (per ``by`` group when given), with NULL measures
    where there were no readings.
    """
    by = by or []
    dated = clean.filter(F.col("observed").isNotNull()).withColumn("_date", utc_date("observed"))
    # Measures are whole tenths of a degree, so means are computed exactly.
    stats = weekday_stats(dated, "_date", MEASURES, by=by, decimals=1).drop("day_of_week")
    # Each group's few weekday rows become one map, and that becomes all seven weekdays.
    measures = [f"{m}_{s}" for m in MEASURES for s in ("mean", "max", "min")]
    days = F.map_from_entries(F.collect_list(F.struct(F.col("day_order").cast("int"), F.struct(*measures))))
    week = stats.groupBy(*by).agg(days.alias("_days"))
    out = week.select(*by, "_days", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("day_order")) \
              .select(*by, "day_order", *[F.try_element_at("_days", F.col("day_order"))[m].alias(m) for m in measures])
    return out.select(*by, weekday_of_order("day_order").alias("day_of_week"), F.col("day_order").cast("int"),
                      "tmp_mean", "tmp_max", "tmp_min", "dew_mean", "dew_max", "dew_min",
                      ratio_of_means("tmp_mean", "dew_mean").alias("temp_dew_ratio"))


def weather_report(raw: DataFrame) -> DataFrame:
    """Clean raw readings and report them by weekday (all stations)."""
    return weekday_report(clean_observations(raw))


def weather_clean_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned hourly readings in degrees, with the temperature minus dew point."""
    return clean_observations(read_for_cleaning(spark, sf_dir))


def weather_weekday_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekday temperature and dew-point report over all stations, exported as CSV."""
    root = run_folder(spark, "weather_report")
    report = write_and_read_back(weather_report(read_for_cleaning(spark, sf_dir)), f"{root}/weekday_report")
    csv_export(report, f"{root}/export/weekday_report", order_by=["day_order"], single_file=True)
    return report


def weather_station_weekday_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The weekday report per station, seven rows for every station."""
    return weekday_report(clean_observations(read_for_cleaning(spark, sf_dir), MEASURED), by=["station"])


def weather_sentinel_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All raw rows, and rows whose slp, tmp or dew holds the missing-value code."""
    return sentinel_count(read_readings(spark, sf_dir), {
        "slp_missing_rows": ("slp", "99999,9"),
        "tmp_missing_rows": ("tmp", "+9999,9"),
        "dew_missing_rows": ("dew", "+9999,9"),
    })


def weather_stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows before and after cleaning."""
    raw = read_for_cleaning(spark, sf_dir)
    return stage_row_counts({"raw": raw, "clean": clean_observations(raw)})


def archive_scan(spark: SparkSession, base: str, years=None, stations=None) -> DataFrame:
    """Read a ``{base}/{year}/{station}.csv`` archive with inferred column types."""
    return csv_scan_archive(spark, base, years, stations, infer_types=True)


# Check SQL (DuckDB, tables as views under their names).
SENTINEL_COUNT_SQL = """
SELECT count(*) AS total_rows, count_if(slp = '99999,9') AS slp_missing_rows,
       count_if(tmp = '+9999,9') AS tmp_missing_rows, count_if(dew = '+9999,9') AS dew_missing_rows
FROM weather_readings
"""

CLEAN_OBSERVATIONS_SQL = """
WITH stripped AS (
  SELECT *, CASE WHEN length(tmp) > 2 THEN left(tmp, length(tmp) - 2) ELSE '' END AS t_text,
            CASE WHEN length(dew) > 2 THEN left(dew, length(dew) - 2) ELSE '' END AS d_text
  FROM weather_readings),
numbers AS (
  SELECT *, try_cast(t_text AS DOUBLE) AS t_num, try_cast(d_text AS DOUBLE) AS d_num FROM stripped),
parsed AS (
  SELECT station,
         CASE WHEN regexp_full_match(observed, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')
              THEN try_strptime(observed, '%Y-%m-%dT%H:%M:%S') END AS observed,
         source, latitude, longitude, elevation, station_name, report_type, call_sign,
         quality_control, wnd, cig, vis,
         CASE WHEN isnan(t_num) OR isinf(t_num) OR t_num = 9999 THEN NULL ELSE t_num END AS tmp,
         CASE WHEN isnan(d_num) OR isinf(d_num) OR d_num = 9999 THEN NULL ELSE d_num END AS dew,
         slp
  FROM numbers),
uniq AS (SELECT DISTINCT * FROM parsed WHERE tmp IS NOT NULL AND dew IS NOT NULL)
SELECT station, observed, source, latitude, longitude, elevation, station_name, report_type, call_sign,
       quality_control, wnd, cig, vis, tmp / 10.0 AS tmp, dew / 10.0 AS dew, slp,
       tmp / 10.0 - dew / 10.0 AS temp_dew_diff
FROM uniq
"""

STAGE_COUNTS_SQL = f"""
SELECT 'raw' AS stage, count(*) AS row_count FROM weather_readings
UNION ALL
SELECT 'clean' AS stage, count(*) AS row_count FROM ({CLEAN_OBSERVATIONS_SQL}) c
"""

WEEKDAY_REPORT_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_OBSERVATIONS_SQL}) x WHERE observed IS NOT NULL),
s AS (SELECT isodow(observed) AS day_order,
             CAST(sum(CAST(round(tmp * 10) AS BIGINT)) AS DOUBLE) / count(tmp) / 10.0 AS tmp_mean,
             max(tmp) AS tmp_max, min(tmp) AS tmp_min,
             CAST(sum(CAST(round(dew * 10) AS BIGINT)) AS DOUBLE) / count(dew) / 10.0 AS dew_mean,
             max(dew) AS dew_max, min(dew) AS dew_min
      FROM c GROUP BY 1),
d AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                            (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) v(day_order, day_of_week))
SELECT d.day_of_week, CAST(d.day_order AS INTEGER) AS day_order, tmp_mean, tmp_max, tmp_min,
       dew_mean, dew_max, dew_min, CASE WHEN dew_mean <> 0 THEN tmp_mean / dew_mean END AS temp_dew_ratio
FROM d LEFT JOIN s ON d.day_order = s.day_order
"""


def station_coverage(raw: DataFrame) -> DataFrame:
    """Per station and year of observation (NULL when the time does not parse): raw rows,
    rows kept by cleaning, and the kept percentage."""
    year = F.year(utc_date(parse_utc_timestamp("observed", "yyyy-MM-dd'T'HH:mm:ss")))
    raw_counts = raw.groupBy("station", year.alias("year")).agg(F.count(F.lit(1)).alias("raw_rows"))
    clean = clean_observations(raw)
    clean_counts = clean.groupBy(F.col("station").alias("c_station"),
                                 F.year(utc_date("observed")).alias("c_year")).agg(
        F.count(F.lit(1)).alias("clean_rows"))
    joined = raw_counts.join(clean_counts, (F.col("station") == F.col("c_station")) &
                             F.col("year").eqNullSafe(F.col("c_year")), "left")
    kept = F.coalesce(F.col("clean_rows"), F.lit(0))
    return joined.select("station", F.col("year").cast("int"), "raw_rows", kept.alias("clean_rows"),
                         (kept.cast("double") * 100.0 / F.col("raw_rows")).alias("kept_percent"))


def weather_station_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each station's yearly readings that survive cleaning."""
    return station_coverage(read_for_cleaning(spark, sf_dir))


STATION_COVERAGE_SQL = f"""
WITH r AS (
  SELECT station,
         CAST(year(CASE WHEN regexp_full_match(observed, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}')
                        THEN try_strptime(observed, '%Y-%m-%dT%H:%M:%S') END) AS INTEGER) AS year,
         count(*) AS raw_rows
  FROM weather_readings GROUP BY 1, 2),
c AS (SELECT station, CAST(year(observed) AS INTEGER) AS year, count(*) AS clean_rows
      FROM ({CLEAN_OBSERVATIONS_SQL}) x GROUP BY 1, 2)
SELECT r.station, r.year, r.raw_rows, coalesce(c.clean_rows, 0) AS clean_rows,
       CAST(coalesce(c.clean_rows, 0) AS DOUBLE) * 100.0 / r.raw_rows AS kept_percent
FROM r LEFT JOIN c ON r.station = c.station AND r.year IS NOT DISTINCT FROM c.year
"""

STATION_WEEKDAY_REPORT_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_OBSERVATIONS_SQL}) x WHERE observed IS NOT NULL),
s AS (SELECT station, isodow(observed) AS day_order,
             CAST(sum(CAST(round(tmp * 10) AS BIGINT)) AS DOUBLE) / count(tmp) / 10.0 AS tmp_mean,
             max(tmp) AS tmp_max, min(tmp) AS tmp_min,
             CAST(sum(CAST(round(dew * 10) AS BIGINT)) AS DOUBLE) / count(dew) / 10.0 AS dew_mean,
             max(dew) AS dew_max, min(dew) AS dew_min
      FROM c GROUP BY 1, 2),
d AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                            (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) v(day_order, day_of_week)),
g AS (SELECT station, unnest(range(1, 8)) AS day_order FROM (SELECT DISTINCT station FROM c) x)
SELECT g.station, d.day_of_week, CAST(d.day_order AS INTEGER) AS day_order, tmp_mean, tmp_max, tmp_min,
       dew_mean, dew_max, dew_min, CASE WHEN dew_mean <> 0 THEN tmp_mean / dew_mean END AS temp_dew_ratio
FROM g JOIN d ON g.day_order = d.day_order LEFT JOIN s ON s.station = g.station AND s.day_order = d.day_order
"""


def hourly_profile(clean: DataFrame) -> DataFrame:
    """Per station and UTC hour of day, over all dates: mean temperature and dew point."""
    hour = F.floor(F.pmod(F.unix_seconds("observed"), F.lit(86400)) / 3600).cast("int")
    return clean.filter(F.col("observed").isNotNull()).groupBy("station", hour.alias("hour")).agg(
        *[exact_mean(m, 1).alias(f"{m}_mean") for m in MEASURES])


def weather_station_hourly_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each station's daily cycle of temperature and dew point."""
    return hourly_profile(clean_observations(read_for_cleaning(spark, sf_dir)))


HOURLY_PROFILE_SQL = f"""
SELECT station, CAST(hour(observed) AS INTEGER) AS hour,
       CAST(sum(CAST(round(tmp * 10) AS BIGINT)) AS DOUBLE) / count(*) / 10.0 AS tmp_mean,
       CAST(sum(CAST(round(dew * 10) AS BIGINT)) AS DOUBLE) / count(*) / 10.0 AS dew_mean
FROM ({CLEAN_OBSERVATIONS_SQL}) c WHERE observed IS NOT NULL GROUP BY 1, 2
"""
