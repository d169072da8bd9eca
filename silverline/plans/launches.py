"""Launch records: landed JSON arrays and crewed-launch success rates.

The rates are one aggregate pass each (count and conditional count
together), never two scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from silverline.functions import is_non_empty
from silverline.operators.aggregates import success_rate, success_rate_by
from silverline.session import table_path
from silverline.sources.files import json_array_scan

# Fields read from each launch object of a landed file.
LAUNCH_FIELDS = StructType([
    StructField("flight_number", LongType()), StructField("name", StringType()),
    StructField("date_utc", StringType()), StructField("details", StringType()),
    StructField("rocket", StringType()), StructField("success", BooleanType()),
    StructField("crew", ArrayType(StringType()))])


def read_launches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "launches"))


def with_crew_flag(launches: DataFrame) -> DataFrame:
    """Add ``with_crew``: true for a non-empty crew list; NULL and empty lists are false."""
    return launches.withColumn("with_crew", is_non_empty("crew"))


def launch_rows(raw: DataFrame) -> DataFrame:
    """Typed launch rows: ISO-8601 ``date_utc`` with a Z zone as a UTC timestamp
    (unparsable text such as TBD gives NULL) and the crew flag."""
    iso = F.col("date_utc").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?Z$")
    with_seconds = F.regexp_replace("date_utc", r"(T\d{2}:\d{2})Z$", "$1:00Z")
    ts = F.when(iso, with_seconds.try_cast("timestamp"))
    return with_crew_flag(raw).select("flight_number", "name", ts.alias("date_utc"), "details",
                                      "rocket", "success", "with_crew")


def scan_launch_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed launch files (each one top-level JSON array) into typed rows."""
    return launch_rows(json_array_scan(spark, path, LAUNCH_FIELDS))


def launch_report(spark: SparkSession, path: str) -> DataFrame:
    """Success rate of crewed launches, read from landed JSON-array launch files."""
    rows = scan_launch_files(spark, path)
    return success_rate(rows, F.col("with_crew"), "success",
                        ("crewed_launches", "successful_launches", "success_rate"))


def crewed_success(launches: DataFrame) -> DataFrame:
    """Crewed launches, their successes, and the success rate as a percentage."""
    return success_rate(with_crew_flag(launches), F.col("with_crew"), "success",
                        ("crewed_launches", "successful_launches", "success_rate"))


def crewed_launch_success_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Success rate of launches that carried a crew."""
    return crewed_success(read_launches(spark, sf_dir))


def launch_success_by_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Success rates of launches with and without crew."""
    return success_rate_by(with_crew_flag(read_launches(spark, sf_dir)), "with_crew", "success")


# Check SQL (DuckDB, tables as views under their names).
CREWED_SUCCESS_SQL = """
SELECT count_if(coalesce(len(crew) > 0, false)) AS crewed_launches,
       count_if(coalesce(len(crew) > 0, false) AND success) AS successful_launches,
       CASE WHEN count_if(coalesce(len(crew) > 0, false)) = 0 THEN NULL
            ELSE CAST(count_if(coalesce(len(crew) > 0, false) AND success) AS DOUBLE) * 100.0
                 / count_if(coalesce(len(crew) > 0, false)) END AS success_rate
FROM launches
"""

SUCCESS_BY_COHORT_SQL = """
SELECT coalesce(len(crew) > 0, false) AS with_crew, count(*) AS launches,
       count_if(success) AS successes,
       CAST(count_if(success) AS DOUBLE) * 100.0 / count(*) AS success_rate
FROM launches GROUP BY 1
"""

LAUNCH_ROWS_SQL = """
SELECT flight_number, name,
       CAST(try_strptime(date_utc, '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP) AS date_utc,
       details, rocket, success, coalesce(len(crew) > 0, false) AS with_crew
FROM launches
"""


def rocket_success(launches: DataFrame) -> DataFrame:
    """Per rocket: launches, successes and success rate, and the same for crewed launches."""
    crewed = F.col("with_crew")
    return with_crew_flag(launches).groupBy("rocket").agg(
        F.count(F.lit(1)).alias("launches"), F.count_if(F.col("success")).alias("successes"),
        F.count_if(crewed).alias("crewed_launches"),
        F.count_if(crewed & F.col("success")).alias("crewed_successes")).withColumns({
            "success_rate": F.col("successes").cast("double") * 100.0 / F.col("launches"),
            "crewed_success_rate": F.try_divide(F.col("crewed_successes").cast("double") * 100.0,
                                                F.col("crewed_launches"))})


def launch_rocket_success(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Success rate per rocket, with crewed launches counted separately."""
    return rocket_success(read_launches(spark, sf_dir))


ROCKET_SUCCESS_SQL = """
SELECT rocket, count(*) AS launches, count_if(success) AS successes,
       count_if(coalesce(len(crew) > 0, false)) AS crewed_launches,
       count_if(coalesce(len(crew) > 0, false) AND success) AS crewed_successes,
       CAST(count_if(success) AS DOUBLE) * 100.0 / count(*) AS success_rate,
       CASE WHEN count_if(coalesce(len(crew) > 0, false)) = 0 THEN NULL
            ELSE CAST(count_if(coalesce(len(crew) > 0, false) AND success) AS DOUBLE) * 100.0
                 / count_if(coalesce(len(crew) > 0, false)) END AS crewed_success_rate
FROM launches GROUP BY rocket
"""
