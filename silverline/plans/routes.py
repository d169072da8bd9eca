"""Route monitoring: keyed upserts with a change feed, time travel and history.

Same storage as the traffic table: accepted batches are applied in one pass
and kept as a change log partitioned by version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, LongType, StringType, StructField, StructType

from silverline.operators.changes import (
    VersionedTable,
    accepted_rows,
    changes_per_version,
    changes_since,
    conform_schema,
    snapshot_as_of,
    states_per_version,
    validate_batches,
    version_history,
)
from silverline.session import run_folder, table_path
from silverline.sources.files import write_and_read_back

KEYS = ["route_id", "vehicle_type"]
VALUES = ["route_version", "count_vehicles", "timetables_id", "sum_delay", "mean_delay"]
REQUIRED = ["batch", *KEYS, *VALUES]
# The route table's schema: every column is required.
ROUTE_TABLE = StructType([
    StructField("route_id", LongType(), False), StructField("vehicle_type", StringType(), False),
    StructField("route_version", IntegerType(), False), StructField("count_vehicles", IntegerType(), False),
    StructField("timetables_id", LongType(), False), StructField("sum_delay", FloatType(), False),
    StructField("mean_delay", FloatType(), False)])


def read_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "route_batches"))


def load_routes(spark: SparkSession, batches: DataFrame, root: str) -> VersionedTable:
    """Validate the batches, apply the accepted ones, and return the versioned table."""
    conform_schema(batches.drop("batch"), ROUTE_TABLE)
    table = VersionedTable(spark, f"{root}/routes", KEYS, VALUES, ROUTE_TABLE)
    report = write_and_read_back(validate_batches(batches, "batch", KEYS, REQUIRED), f"{root}/batch_outcomes")
    accepted = [r["batch"] for r in report.filter("accepted").select("batch").collect()]
    table.load(accepted_rows(batches, report, "batch"), "batch", accepted)
    return table


def route_current_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The route table after upserting every accepted batch."""
    table = load_routes(spark, read_batches(spark, sf_dir), run_folder(spark, "routes"))
    if table.latest_version() is None:
        return spark.createDataFrame([], ROUTE_TABLE)
    return table.current().select(*KEYS, *VALUES)


def route_change_feed(spark: SparkSession, sf_dir: str, starting_version: int = 0) -> DataFrame:
    """Change rows of every accepted batch from ``starting_version`` on."""
    table = load_routes(spark, read_batches(spark, sf_dir), run_folder(spark, "routes"))
    return changes_since(table.log(), starting_version).select(
        *KEYS, *VALUES, "_change_type", F.col("_commit_version").cast("long"), "_commit_timestamp")


def route_snapshot_as_of(spark: SparkSession, sf_dir: str, version: int = 4) -> DataFrame:
    """The route table as it stood at ``version``."""
    table = load_routes(spark, read_batches(spark, sf_dir), run_folder(spark, "routes"))
    return snapshot_as_of(table.log(), KEYS, version, VALUES)


def route_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table's versions, newest first, with operation and inserted and updated rows."""
    table = load_routes(spark, read_batches(spark, sf_dir), run_folder(spark, "routes"))
    return version_history(table.log()).select("version", "operation", "inserted_rows", "updated_rows")


# Check SQL (DuckDB, tables as views under their names).
ACCEPTED_ROWS_SQL = """
WITH sizes AS (
  SELECT batch, count_if(batch IS NULL OR route_id IS NULL OR route_version IS NULL OR count_vehicles IS NULL
                         OR vehicle_type IS NULL OR timetables_id IS NULL OR sum_delay IS NULL
                         OR mean_delay IS NULL) AS null_rows
  FROM route_batches GROUP BY batch),
rep AS (SELECT DISTINCT batch FROM route_batches GROUP BY batch, route_id, vehicle_type HAVING count(*) > 1),
ok AS (SELECT batch FROM sizes WHERE null_rows = 0 AND batch NOT IN (SELECT batch FROM rep))
SELECT r.* FROM route_batches r JOIN ok USING (batch)
"""

STATE_AS_OF_SQL = f"""
SELECT route_id, vehicle_type, route_version, count_vehicles, timetables_id, sum_delay, mean_delay FROM (
  SELECT *, row_number() OVER (PARTITION BY route_id, vehicle_type ORDER BY batch DESC) AS rn
  FROM ({ACCEPTED_ROWS_SQL}) a WHERE batch <= {{version}}) r
WHERE rn = 1
"""

CURRENT_STATE_SQL = STATE_AS_OF_SQL.replace("{version}", "2147483647")
SNAPSHOT_AS_OF_SQL = STATE_AS_OF_SQL.replace("{version}", "4")

VERSION_HISTORY_SQL = f"""
WITH a AS ({ACCEPTED_ROWS_SQL}),
f AS (SELECT route_id, vehicle_type, min(batch) AS first_batch FROM a GROUP BY 1, 2)
SELECT CAST(a.batch AS INTEGER) AS version,
       CASE WHEN a.batch = (SELECT min(batch) FROM a) THEN 'write' ELSE 'merge' END AS operation,
       count_if(a.batch = f.first_batch) AS inserted_rows,
       count_if(a.batch > f.first_batch) AS updated_rows
FROM a JOIN f USING (route_id, vehicle_type)
GROUP BY a.batch
"""


def delay_trend(table: VersionedTable, versions: list[int]) -> DataFrame:
    """For every accepted version after the first and every key that existed before it:
    the change in vehicle count and in mean delay (0 for keys the version did not touch)."""
    posts = table.log().filter(F.col("_change_type") != "update_preimage")
    per = changes_per_version(posts, "_commit_version", KEYS, VALUES, versions[1:])
    delay = F.col("after.mean_delay").cast("double") - F.col("before.mean_delay").cast("double")
    return per.select(F.col("_commit_version").cast("int").alias("version"), *KEYS,
                      (F.col("after.count_vehicles") - F.col("before.count_vehicles")).alias(
                          "count_vehicles_change"),
                      F.round(delay, 2).alias("mean_delay_change"))


def route_delay_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each route's vehicle count and mean delay moved with every accepted batch."""
    table = load_routes(spark, read_batches(spark, sf_dir), run_folder(spark, "routes"))
    return delay_trend(table, table.versions())


DELAY_TREND_SQL = f"""
WITH a AS ({ACCEPTED_ROWS_SQL}),
vers AS (SELECT DISTINCT batch AS v FROM a),
f AS (SELECT route_id, vehicle_type, min(batch) AS first_batch FROM a GROUP BY 1, 2),
pairs AS (SELECT f.route_id, f.vehicle_type, vers.v FROM f JOIN vers ON vers.v > f.first_batch),
aft AS (SELECT p.route_id, p.vehicle_type, p.v, a.count_vehicles, a.mean_delay,
               row_number() OVER (PARTITION BY p.route_id, p.vehicle_type, p.v ORDER BY a.batch DESC) AS rn
        FROM pairs p JOIN a ON a.route_id = p.route_id AND a.vehicle_type = p.vehicle_type AND a.batch <= p.v),
bef AS (SELECT p.route_id, p.vehicle_type, p.v, a.count_vehicles, a.mean_delay,
               row_number() OVER (PARTITION BY p.route_id, p.vehicle_type, p.v ORDER BY a.batch DESC) AS rn
        FROM pairs p JOIN a ON a.route_id = p.route_id AND a.vehicle_type = p.vehicle_type AND a.batch < p.v)
SELECT CAST(aft.v AS INTEGER) AS version, aft.route_id, aft.vehicle_type,
       aft.count_vehicles - bef.count_vehicles AS count_vehicles_change,
       round(CAST(aft.mean_delay AS DOUBLE) - CAST(bef.mean_delay AS DOUBLE), 2) AS mean_delay_change
FROM aft JOIN bef ON aft.route_id = bef.route_id AND aft.vehicle_type = bef.vehicle_type AND aft.v = bef.v
WHERE aft.rn = 1 AND bef.rn = 1
"""


LATE_MINUTES = 10.0


def late_vehicle_types(table: VersionedTable, versions: list[int], minutes: float = LATE_MINUTES) -> DataFrame:
    """Per accepted version and vehicle type in the table as it stood then: routes whose mean
    delay exceeds ``minutes`` (NaN does not)."""
    late = F.when((F.col("mean_delay") > minutes) & ~F.isnan("mean_delay"), 1).otherwise(0)
    # A version changes a type's count by its new rows less those they replace.
    change = F.when(F.col("_change_type") == "update_preimage", -late).otherwise(late)
    added = table.log().groupBy("_commit_version", "vehicle_type").agg(F.sum(change).alias("added"))
    so_far = Window.partitionBy("vehicle_type").orderBy("_commit_version")
    running = added.withColumn("late_routes", F.sum("added").over(so_far))
    states = states_per_version(running, "_commit_version", ["vehicle_type"], ["late_routes"], versions)
    return states.select(F.col("_commit_version").cast("int").alias("version"), "vehicle_type", "late_routes")


def route_late_vehicle_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many routes of each vehicle type ran late after every accepted batch."""
    table = load_routes(spark, read_batches(spark, sf_dir), run_folder(spark, "routes"))
    return late_vehicle_types(table, table.versions())


LATE_VEHICLE_TYPES_SQL = f"""
WITH a AS ({ACCEPTED_ROWS_SQL}),
vers AS (SELECT DISTINCT batch AS v FROM a),
state AS (SELECT vers.v, a.vehicle_type, a.mean_delay,
                 row_number() OVER (PARTITION BY vers.v, a.route_id, a.vehicle_type ORDER BY a.batch DESC) AS rn
          FROM vers JOIN a ON a.batch <= vers.v)
SELECT CAST(v AS INTEGER) AS version, vehicle_type,
       count_if(mean_delay > 10 AND NOT isnan(mean_delay)) AS late_routes
FROM state WHERE rn = 1 GROUP BY 1, 2
"""
