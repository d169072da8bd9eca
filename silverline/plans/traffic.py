"""Web traffic snapshots: validated loads, keyed upserts, versions and comparisons.

Batches are validated together (two aggregates), and the accepted ones are
applied as one pass over the keys (see ``replay_changes``), which gives the
same change log as merging them one after another. The table is stored as a
change log partitioned by version, so every accepted batch stays readable as
a version, plus the latest state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, LongType, StringType, StructField, StructType

from silverline.operators.changes import (
    INSERT,
    VersionedTable,
    accepted_rows,
    changes_per_version,
    conform_schema,
    snapshot_as_of,
    states_per_version,
    validate_batches,
    version_history,
)
from silverline.session import run_folder, table_path
from silverline.sources.files import write_and_read_back

KEYS = ["site_id", "traffic_source"]
VALUES = ["visits", "avg_duration"]
# The traffic table's schema: every column is required.
TRAFFIC_TABLE = StructType([
    StructField("site_id", LongType(), False), StructField("traffic_source", StringType(), False),
    StructField("visits", IntegerType(), False), StructField("avg_duration", FloatType(), False)])
BATCH_COLUMNS = ["batch", "loaded_at"]


def read_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "site_traffic"))


class TrafficLoad:
    """One load of all traffic batches: outcomes, change log and current table."""

    def __init__(self, spark: SparkSession, batches: DataFrame, root: str):
        self.spark = spark
        self.root = root
        table_columns = batches.drop(*BATCH_COLUMNS)
        conform_schema(table_columns, TRAFFIC_TABLE)
        self.table = VersionedTable(spark, f"{root}/traffic", KEYS, VALUES, TRAFFIC_TABLE)
        report = validate_batches(batches, "batch", KEYS, [f.name for f in TRAFFIC_TABLE.fields])
        self.outcomes = write_and_read_back(report.select(
            F.col("batch").cast("int"), "row_count", "null_rows", "repeated_keys", "accepted"),
            f"{root}/batch_outcomes")
        ok = accepted_rows(batches, self.outcomes, "batch")
        load_times = ok.groupBy("batch").agg(F.max("loaded_at").alias("_at"))
        timed = ok.join(load_times, "batch")
        self.versions = sorted(r["batch"] for r in self.outcomes.filter("accepted").select("batch").collect())
        self.table.load(timed, "batch", self.versions, at=F.col("_at"))

    def log(self) -> DataFrame:
        return self.table.log()


def traffic_validated_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each batch, load the accepted ones, and return every batch's outcome."""
    load = TrafficLoad(spark, read_batches(spark, sf_dir), run_folder(spark, "traffic"))
    return load.outcomes


def traffic_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The traffic table after upserting every accepted batch."""
    load = TrafficLoad(spark, read_batches(spark, sf_dir), run_folder(spark, "traffic"))
    if not load.versions:
        return spark.createDataFrame([], TRAFFIC_TABLE)
    return load.table.current().select(*KEYS, *VALUES)


def traffic_batch_withdrawal(spark: SparkSession, sf_dir: str, batch: int = 5) -> DataFrame:
    """Take one faulty batch back after all were loaded: the rows restored and those removed.

    The corrected table is stored as a new version; earlier ones stay readable.
    """
    load = TrafficLoad(spark, read_batches(spark, sf_dir), run_folder(spark, "traffic"))
    return load.table.withdraw(batch).select(*KEYS, "action", *VALUES)


def traffic_snapshot_as_of(spark: SparkSession, sf_dir: str, version: int = 5) -> DataFrame:
    """The traffic table as it stood after batch ``version``."""
    load = TrafficLoad(spark, read_batches(spark, sf_dir), run_folder(spark, "traffic"))
    return snapshot_as_of(load.log(), KEYS, version, VALUES)


def traffic_new_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per accepted batch after the first, the keys it added, with their values."""
    load = TrafficLoad(spark, read_batches(spark, sf_dir), run_folder(spark, "traffic"))
    first = load.versions[0] if load.versions else 0
    return (load.log().filter((F.col("_change_type") == INSERT) & (F.col("_commit_version") > first))
                .select(F.col("_commit_version").cast("int").alias("batch"), *KEYS, *VALUES))


def traffic_metric_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per accepted batch after the first, the change in visits and average duration of every
    key that existed before it (0 for keys the batch did not touch)."""
    load = TrafficLoad(spark, read_batches(spark, sf_dir), run_folder(spark, "traffic"))
    posts = load.log().filter(F.col("_change_type") != "update_preimage")
    per = changes_per_version(posts, "_commit_version", KEYS, VALUES, load.versions[1:])
    return per.select(
        F.col("_commit_version").cast("int").alias("batch"), *KEYS,
        (F.col("after.visits") - F.col("before.visits")).alias("visit_change"),
        F.round(F.col("after.avg_duration").cast("double") - F.col("before.avg_duration").cast("double"),
                1).alias("avg_duration_change"))


def traffic_source_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per accepted version, each traffic source's visits and share of all visits in the table
    as it stood after that version."""
    load = TrafficLoad(spark, read_batches(spark, sf_dir), run_folder(spark, "traffic"))
    # What a version adds to a source: its new values less those they replace.
    visits = F.col("visits").cast("long")
    added = load.log().groupBy("_commit_version", "traffic_source").agg(
        F.sum(F.when(F.col("_change_type") == "update_preimage", -visits).otherwise(visits)).alias("added"))
    so_far = Window.partitionBy("traffic_source").orderBy("_commit_version")
    running = added.withColumn("visits", F.sum("added").over(so_far))
    per_source = states_per_version(running, "_commit_version", ["traffic_source"], ["visits"], load.versions)
    total = F.sum("visits").over(Window.partitionBy("_commit_version"))
    return per_source.select(F.col("_commit_version").cast("int").alias("version"), "traffic_source",
                             "visits", (F.col("visits").cast("double") * 100.0 / total).alias("share_percent"))


def traffic_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table's versions, newest first, with load time and inserted and updated rows."""
    load = TrafficLoad(spark, read_batches(spark, sf_dir), run_folder(spark, "traffic"))
    return version_history(load.log()).select(
        "version", "operation", F.col("committed_at").alias("loaded_at"), "inserted_rows", "updated_rows")


# Check SQL (DuckDB, tables as views under their names).
VALIDATED_LOAD_SQL = """
WITH sizes AS (
  SELECT batch, count(*) AS row_count,
         count_if(site_id IS NULL OR traffic_source IS NULL OR visits IS NULL OR avg_duration IS NULL)
           AS null_rows
  FROM site_traffic GROUP BY batch),
rep AS (
  SELECT batch, count(*) AS repeated_keys FROM (
    SELECT batch, site_id, traffic_source FROM site_traffic GROUP BY 1, 2, 3 HAVING count(*) > 1) d
  GROUP BY batch)
SELECT CAST(s.batch AS INTEGER) AS batch, row_count, null_rows,
       CAST(coalesce(repeated_keys, 0) AS BIGINT) AS repeated_keys,
       null_rows = 0 AND coalesce(repeated_keys, 0) = 0 AS accepted
FROM sizes s LEFT JOIN rep r USING (batch)
"""

ACCEPTED_ROWS_SQL = f"""
SELECT t.* FROM site_traffic t JOIN ({VALIDATED_LOAD_SQL}) v ON t.batch = v.batch AND v.accepted
"""

SNAPSHOT_SQL = f"""
SELECT site_id, traffic_source, visits, avg_duration FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, traffic_source ORDER BY batch DESC) AS rn
  FROM ({ACCEPTED_ROWS_SQL}) a WHERE batch <= {{version}}) r
WHERE rn = 1
"""

UPSERT_SQL = SNAPSHOT_SQL.replace("{version}", "2147483647")
SNAPSHOT_AS_OF_SQL = SNAPSHOT_SQL.replace("{version}", "5")

BATCH_WITHDRAWAL_SQL = f"""
WITH a AS ({ACCEPTED_ROWS_SQL}),
k AS (SELECT site_id, traffic_source, max(batch) AS newest,
             max(batch) FILTER (batch < 5) AS earlier FROM a GROUP BY 1, 2)
SELECT site_id, traffic_source, CASE WHEN earlier IS NULL THEN 'remove' ELSE 'restore' END AS action,
       a.visits, a.avg_duration
FROM k JOIN a USING (site_id, traffic_source)
WHERE newest = 5 AND a.batch = coalesce(earlier, newest)
"""

NEW_KEYS_SQL = f"""
WITH a AS ({ACCEPTED_ROWS_SQL}),
f AS (SELECT site_id, traffic_source, min(batch) AS first_batch FROM a GROUP BY 1, 2)
SELECT CAST(a.batch AS INTEGER) AS batch, a.site_id, a.traffic_source, a.visits, a.avg_duration
FROM a JOIN f USING (site_id, traffic_source)
WHERE a.batch = f.first_batch AND a.batch > (SELECT min(batch) FROM a)
"""

METRIC_CHANGES_SQL = f"""
WITH a AS ({ACCEPTED_ROWS_SQL}),
vers AS (SELECT DISTINCT batch AS v FROM a),
f AS (SELECT site_id, traffic_source, min(batch) AS first_batch FROM a GROUP BY 1, 2),
pairs AS (SELECT f.site_id, f.traffic_source, vers.v FROM f JOIN vers ON vers.v > f.first_batch),
aft AS (SELECT p.site_id, p.traffic_source, p.v, a.visits, a.avg_duration,
               row_number() OVER (PARTITION BY p.site_id, p.traffic_source, p.v ORDER BY a.batch DESC) AS rn
        FROM pairs p JOIN a ON a.site_id = p.site_id AND a.traffic_source = p.traffic_source AND a.batch <= p.v),
bef AS (SELECT p.site_id, p.traffic_source, p.v, a.visits, a.avg_duration,
               row_number() OVER (PARTITION BY p.site_id, p.traffic_source, p.v ORDER BY a.batch DESC) AS rn
        FROM pairs p JOIN a ON a.site_id = p.site_id AND a.traffic_source = p.traffic_source AND a.batch < p.v)
SELECT CAST(aft.v AS INTEGER) AS batch, aft.site_id, aft.traffic_source,
       aft.visits - bef.visits AS visit_change,
       round(CAST(aft.avg_duration AS DOUBLE) - CAST(bef.avg_duration AS DOUBLE), 1) AS avg_duration_change
FROM aft JOIN bef ON aft.site_id = bef.site_id AND aft.traffic_source = bef.traffic_source AND aft.v = bef.v
WHERE aft.rn = 1 AND bef.rn = 1
"""

VERSION_HISTORY_SQL = f"""
WITH a AS ({ACCEPTED_ROWS_SQL}),
f AS (SELECT site_id, traffic_source, min(batch) AS first_batch FROM a GROUP BY 1, 2)
SELECT CAST(a.batch AS INTEGER) AS version,
       CASE WHEN a.batch = (SELECT min(batch) FROM a) THEN 'write' ELSE 'merge' END AS operation,
       max(a.loaded_at) AS loaded_at,
       count_if(a.batch = f.first_batch) AS inserted_rows,
       count_if(a.batch > f.first_batch) AS updated_rows
FROM a JOIN f USING (site_id, traffic_source)
GROUP BY a.batch
"""

SOURCE_SHARE_SQL = f"""
WITH a AS ({ACCEPTED_ROWS_SQL}),
vers AS (SELECT DISTINCT batch AS v FROM a),
f AS (SELECT site_id, traffic_source, min(batch) AS first_batch FROM a GROUP BY 1, 2),
pairs AS (SELECT f.site_id, f.traffic_source, vers.v FROM f JOIN vers ON vers.v >= f.first_batch),
st AS (SELECT p.site_id, p.traffic_source, p.v, a.visits,
              row_number() OVER (PARTITION BY p.site_id, p.traffic_source, p.v ORDER BY a.batch DESC) AS rn
       FROM pairs p JOIN a ON a.site_id = p.site_id AND a.traffic_source = p.traffic_source AND a.batch <= p.v),
s AS (SELECT v, traffic_source, sum(CAST(visits AS BIGINT)) AS visits FROM st WHERE rn = 1 GROUP BY 1, 2)
SELECT CAST(v AS INTEGER) AS version, traffic_source, CAST(visits AS BIGINT) AS visits,
       CAST(visits AS DOUBLE) * 100.0 / sum(visits) OVER (PARTITION BY v) AS share_percent
FROM s
"""
