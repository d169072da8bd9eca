"""Rover photo archive: the message log and its bronze / silver / gold layers.

Flow (replies are published by ``photo_replies``): one keyed JSON message per
photo record -> bronze (flat typed columns, every message, schema grows with new fields) ->
silver (six typed columns, incomplete rows and sols above 250 removed, copies
kept) -> gold (photo counts per camera, sol and earth date; per-camera rate;
per-sol totals). Each layer runs incrementally with its own checkpoint.

Scale notes: decoding and refining are narrow, per-row expressions. The gold
counts are decomposable aggregates, so the hot camera and the big sol 0 are
combined map-side. The per-sol totals and per-camera rates are exact roll-ups
of the camera gold table, so only one stateful aggregate is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from silverline.functions import field_path, is_json_object, json_decode, parse_utc_timestamp
from silverline.operators.aggregates import (
    counts_by_key_period,
    period_totals,
    rate_per_elapsed_period,
    stage_row_counts,
)
from silverline.operators.cleaning import unpack_struct
from silverline.operators.ordering import top_k
from silverline.session import run_folder, scan_partitions, spread, stream_path, table_path
from silverline.sources.files import csv_export, write_and_read_back
from silverline.sources.messages import message_stream
from silverline.streaming.streams import (
    stream_aggregate,
    stream_append,
    table_change_stream,
)

TOPIC = "rover-photos"
MAX_SOL = 250

CAMERA = StructType([
    StructField("id", IntegerType()), StructField("name", StringType()),
    StructField("rover_id", IntegerType()), StructField("full_name", StringType())])
ROVER = StructType([
    StructField("id", IntegerType()), StructField("name", StringType()),
    StructField("landing_date", StringType()), StructField("launch_date", StringType()),
    StructField("status", StringType())])
# One photo record as the API sends it; newer messages add sample_type.
PHOTO_RECORD = StructType([
    StructField("id", LongType()), StructField("sol", IntegerType()),
    StructField("camera", CAMERA), StructField("img_src", StringType()),
    StructField("earth_date", StringType()), StructField("rover", ROVER),
    StructField("sample_type", StringType())])
REPLY_RECORD = StructType([f for f in PHOTO_RECORD.fields if f.name != "sample_type"])

MESSAGE_LOG = StructType([
    StructField("msg_offset", LongType()), StructField("msg_key", BinaryType()),
    StructField("msg_value", BinaryType()), StructField("topic", StringType()),
    StructField("msg_partition", IntegerType()), StructField("published_at", TimestampType())])

# Nested record field -> bronze column.
BRONZE_FIELDS = {
    "id": "id", "sol": "sol", "camera.id": "camera_id", "camera.name": "camera_name",
    "camera.full_name": "camera_full_name", "img_src": "img_src", "earth_date": "earth_date",
    "rover.id": "rover_id", "rover.name": "rover_name", "rover.landing_date": "landing_date",
    "rover.launch_date": "launch_date", "rover.status": "status", "sample_type": "sample_type",
}
BRONZE = StructType([
    StructField("id", LongType()), StructField("sol", IntegerType()),
    StructField("camera_id", IntegerType()), StructField("camera_name", StringType()),
    StructField("camera_full_name", StringType()), StructField("img_src", StringType()),
    StructField("earth_date", StringType()), StructField("rover_id", IntegerType()),
    StructField("rover_name", StringType()), StructField("landing_date", StringType()),
    StructField("launch_date", StringType()), StructField("status", StringType()),
    StructField("sample_type", StringType())])
SILVER_COLUMNS = ["id", "sol", "camera_name", "img_src", "earth_date", "rover_name"]
SILVER = StructType([
    StructField("id", LongType()), StructField("sol", IntegerType()),
    StructField("camera_name", StringType()), StructField("img_src", StringType()),
    StructField("earth_date", TimestampType()), StructField("rover_name", StringType())])


# -- transforms shared by batch and streaming --------------------------------

def decode_messages(messages: DataFrame, record: StructType = PHOTO_RECORD) -> DataFrame:
    """Bronze rows: each message's JSON value flattened to typed columns (key dropped).

    Only the fields of ``record`` are decoded, so a deployment that adds a
    field to the record schema adds a column to bronze from then on.
    """
    rec = json_decode("msg_value", record)
    top = set(record.fieldNames())
    flat = F.struct(*[field_path(rec, p).alias(c) for p, c in BRONZE_FIELDS.items()
                      if p.split(".")[0] in top])
    return unpack_struct(messages, flat)


def refine(bronze: DataFrame) -> DataFrame:
    """Silver rows, in order: keep six columns, drop rows with a NULL among them,
    parse earth_date as a UTC midnight (bad text gives NULL and the row stays),
    keep sol <= 250. Copies are kept."""
    kept = bronze.select(*SILVER_COLUMNS).na.drop(how="any", subset=SILVER_COLUMNS)
    typed = kept.withColumn("earth_date", parse_utc_timestamp(
        F.concat(F.col("earth_date"), F.lit("T00:00:00")), "yyyy-MM-dd'T'HH:mm:ss"))
    return typed.filter(F.col("sol") <= MAX_SOL)


def camera_sol_date_counts(silver: DataFrame) -> DataFrame:
    """Gold: photos per camera, sol and earth date (NULL dates form their own groups)."""
    return counts_by_key_period(silver, "camera_name", ["sol", "earth_date"], "id")


def camera_rates(camera_sol: DataFrame) -> DataFrame:
    """Gold: per camera, photo count over the highest sol, rounded to 2 places."""
    return rate_per_elapsed_period(camera_sol, "camera_name", "sol", "photo_count")


def sol_totals(camera_sol: DataFrame) -> DataFrame:
    """Gold: photos per sol and earth date, summed over cameras."""
    return period_totals(camera_sol, ["sol", "earth_date"], "photo_count")


def read_message_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The landed photo message log as a batch table."""
    return spark.read.schema(MESSAGE_LOG).parquet(table_path(sf_dir, "photo_messages"))


def read_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The message log spread over the cores first, for jobs that parse every message."""
    return spread(read_message_log(spark, sf_dir), "msg_offset")


def batch_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver computed in one batch from the message log (same rules as the stream)."""
    return refine(decode_messages(read_messages(spark, sf_dir)))


# -- the incremental layers ----------------------------------------------------

class PhotoLayers:
    """Folders of one deployment of the bronze, silver and gold layers.

    ``files_per_trigger`` bounds each micro-batch, so a large backlog is
    drained in several bounded batches rather than one.
    """

    def __init__(self, root: str, files_per_trigger: int | None = 1000):
        self.root = root
        self.files_per_trigger = files_per_trigger
        self.bronze = f"{root}/bronze"
        self.silver = f"{root}/silver"
        self.gold_camera_sol = f"{root}/gold/camera_sol"
        self.gold_camera_rate = f"{root}/gold/camera_rate"
        self.gold_sol_totals = f"{root}/gold/sol_totals"
        self.export_camera_sol = f"{root}/export/camera_sol"
        self.export_sol_totals = f"{root}/export/sol_totals"
        self.checkpoints = f"{root}/_checkpoints"

    def run_bronze(self, spark: SparkSession, source: str, transport: str = "files",
                   file_glob: str | None = None, decode_partitions: int | None = None,
                   record: StructType = PHOTO_RECORD) -> None:
        """Decode every message that arrived since the last run and append it to bronze.

        ``decode_partitions`` spreads each micro-batch over that many tasks
        before decoding, for sources that arrive as a few large files.
        ``record`` is the record schema of this deployment: when it gains a
        field, bronze files written from then on carry the new column, and
        readers (which merge the file schemas) see NULL in it for older rows.
        """
        schema = MESSAGE_LOG if transport == "files" else None
        stream = message_stream(spark, source, transport, topic=TOPIC, schema=schema, file_glob=file_glob,
                                max_files_per_trigger=self.files_per_trigger if transport == "files" else None)
        if decode_partitions:
            stream = stream.repartition(decode_partitions)
        stream_append(decode_messages(stream, record), self.bronze, f"{self.checkpoints}/bronze")

    def run_silver(self, spark: SparkSession) -> None:
        """Refine the bronze rows appended since the last run into silver."""
        bronze = table_change_stream(spark, self.bronze, BRONZE, self.files_per_trigger)
        stream_append(refine(bronze), self.silver, f"{self.checkpoints}/silver")

    def run_gold(self, spark: SparkSession, state_partitions: int | None = None) -> None:
        """Update the running camera counts and replace the three gold tables and exports.

        ``state_partitions`` fixes the state's partitions for the life of the
        checkpoint; by default they follow ``spark.sql.shuffle.partitions``.
        """
        layers = self

        def replace_gold(counts: DataFrame, epoch: int) -> None:
            stored = write_and_read_back(counts, layers.gold_camera_sol)
            write_and_read_back(camera_rates(stored), layers.gold_camera_rate)
            totals = write_and_read_back(sol_totals(stored), layers.gold_sol_totals)
            csv_export(stored, layers.export_camera_sol)
            csv_export(totals, layers.export_sol_totals)

        silver = table_change_stream(spark, self.silver, SILVER, self.files_per_trigger)
        stream_aggregate(silver, camera_sol_date_counts, replace_gold,
                         f"{self.checkpoints}/gold", state_partitions=state_partitions)

    def run_all(self, spark: SparkSession, source: str, transport: str = "files",
                file_glob: str | None = None, decode_partitions: int | None = None) -> None:
        """Run bronze, silver and gold in order, each after the previous one ends."""
        self.run_bronze(spark, source, transport, file_glob, decode_partitions)
        self.run_silver(spark)
        self.run_gold(spark)

    def table(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.option("mergeSchema", "true").parquet(path)


def _layers_from_log(spark: SparkSession, sf_dir: str, job: str) -> tuple[PhotoLayers, DataFrame]:
    layers = PhotoLayers(run_folder(spark, job))
    layers.run_all(spark, stream_path(sf_dir, "photo_messages"), decode_partitions=scan_partitions(spark))
    return layers, read_message_log(spark, sf_dir)


# -- jobs over the message log -------------------------------------------------

def photo_camera_sol_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch count of silver photos per camera and sol, straight from the message log."""
    silver = batch_silver(spark, sf_dir)
    return silver.groupBy("camera_name", "sol").agg(F.count(F.lit(1)).alias("photo_count"))


def photo_bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the message log into the append-only bronze table; return the stored rows."""
    layers = PhotoLayers(run_folder(spark, "photo_bronze"))
    layers.run_bronze(spark, stream_path(sf_dir, "photo_messages"), decode_partitions=scan_partitions(spark))
    return layers.table(spark, layers.bronze).select(*BRONZE.fieldNames())


def photo_silver_refine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run bronze, then refine it incrementally into silver; return the silver rows."""
    layers = PhotoLayers(run_folder(spark, "photo_silver"))
    layers.run_bronze(spark, stream_path(sf_dir, "photo_messages"), decode_partitions=scan_partitions(spark))
    layers.run_silver(spark)
    return layers.table(spark, layers.silver).select(*SILVER.fieldNames())


def photo_gold_camera_sol(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the layers; return the camera gold table (also exported as CSV)."""
    layers, _ = _layers_from_log(spark, sf_dir, "photo_gold")
    return layers.table(spark, layers.gold_camera_sol).select(
        "camera_name", "sol", "earth_date", F.col("photo_count").cast("long"))


def photo_gold_camera_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the layers; return photos per elapsed sol for every camera."""
    layers, _ = _layers_from_log(spark, sf_dir, "photo_gold")
    return layers.table(spark, layers.gold_camera_rate).select("camera_name", "avg_photos_per_sol")


def photo_gold_sol_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the layers; return photos per sol and earth date (also exported as CSV)."""
    layers, _ = _layers_from_log(spark, sf_dir, "photo_gold")
    return layers.table(spark, layers.gold_sol_totals).select("sol", "earth_date", "total_photos")


def photo_stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows at each layer after one complete run: messages, bronze, silver and both gold tables."""
    layers, messages = _layers_from_log(spark, sf_dir, "photo_stages")
    return stage_row_counts({
        "messages": messages,
        "bronze": layers.table(spark, layers.bronze),
        "silver": layers.table(spark, layers.silver),
        "gold_camera_sol": layers.table(spark, layers.gold_camera_sol),
        "gold_sol_totals": layers.table(spark, layers.gold_sol_totals),
    })


def photo_most_active_sols(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty sols and earth dates with the most photos, ranked."""
    totals = sol_totals(camera_sol_date_counts(batch_silver(spark, sf_dir)))
    order = [F.desc("total_photos"), F.asc("sol"), F.asc_nulls_last("earth_date")]
    return top_k(totals, order, 20).select("rank", "sol", "earth_date", "total_photos")


def approx_distinct_photos_per_camera(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per camera: silver rows, and an estimate (HyperLogLog++, 1% error) of distinct photo ids."""
    silver = batch_silver(spark, sf_dir)
    return silver.groupBy("camera_name").agg(
        F.count(F.lit(1)).alias("photos"),
        F.approx_count_distinct("id", 0.01).cast("double").alias("distinct_photos_estimate"))


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is NULL or does not parse as one JSON object, with the reason."""
    reason = (F.when(F.col("msg_value").isNull(), "null_value")
               .when(~is_json_object("msg_value"), "malformed_json"))
    return (messages.select("msg_offset", F.col("msg_key").cast("string").alias("msg_key"),
                            "published_at", reason.alias("reason"))
                    .filter(F.col("reason").isNotNull()))


def photo_undecodable_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the messages that bronze cannot decode to a quarantine table and return it."""
    bad = undecodable_messages(read_messages(spark, sf_dir))
    return write_and_read_back(bad, f"{run_folder(spark, 'photo_quarantine')}/undecodable")


def republished_messages(messages: DataFrame) -> DataFrame:
    """Keys sent more than once: copies, distinct payloads, first and last publish time.

    Payloads are told apart by digest, so they are not shuffled themselves. The
    distinct count is planned as an aggregate on (key, digest) first, so a key
    with very many copies is spread over tasks.
    """
    return (messages.filter(F.col("msg_key").isNotNull())
                    .groupBy("msg_key")
                    .agg(F.count(F.lit(1)).alias("copies"),
                         F.count_distinct(F.unhex(F.sha2("msg_value", 256))).alias("distinct_values"),
                         F.min("published_at").alias("first_published"),
                         F.max("published_at").alias("last_published"))
                    .filter(F.col("copies") >= 2)
                    .select(F.col("msg_key").cast("string").alias("msg_key"), "copies",
                            "distinct_values", "first_published", "last_published"))


def photo_republished_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report photo message keys that were published more than once."""
    return republished_messages(read_message_log(spark, sf_dir))


# Check SQL (DuckDB, tables as views under their names).
BRONZE_SQL = """
WITH m AS (
  SELECT CASE WHEN msg_value IS NOT NULL AND json_valid(decode(msg_value))
              AND json_type(decode(msg_value)) = 'OBJECT' THEN decode(msg_value) END AS v
  FROM photo_messages)
SELECT TRY_CAST(json_extract(v, '$.id') AS BIGINT) AS id,
       TRY_CAST(json_extract(v, '$.sol') AS INTEGER) AS sol,
       TRY_CAST(json_extract(v, '$.camera.id') AS INTEGER) AS camera_id,
       json_extract_string(v, '$.camera.name') AS camera_name,
       json_extract_string(v, '$.camera.full_name') AS camera_full_name,
       json_extract_string(v, '$.img_src') AS img_src,
       json_extract_string(v, '$.earth_date') AS earth_date,
       TRY_CAST(json_extract(v, '$.rover.id') AS INTEGER) AS rover_id,
       json_extract_string(v, '$.rover.name') AS rover_name,
       json_extract_string(v, '$.rover.landing_date') AS landing_date,
       json_extract_string(v, '$.rover.launch_date') AS launch_date,
       json_extract_string(v, '$.rover.status') AS status,
       json_extract_string(v, '$.sample_type') AS sample_type
FROM m
"""

SILVER_SQL = f"""
SELECT id, sol, camera_name, img_src,
       CASE WHEN regexp_full_match(earth_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
            THEN try_strptime(earth_date, '%Y-%m-%d') END AS earth_date,
       rover_name
FROM ({BRONZE_SQL}) b
WHERE id IS NOT NULL AND sol IS NOT NULL AND camera_name IS NOT NULL AND img_src IS NOT NULL
  AND earth_date IS NOT NULL AND rover_name IS NOT NULL AND sol <= 250
"""

CAMERA_SOL_COUNTS_SQL = f"""
SELECT camera_name, sol, count(*) AS photo_count FROM ({SILVER_SQL}) s GROUP BY camera_name, sol
"""

GOLD_CAMERA_SOL_SQL = f"""
SELECT camera_name, sol, earth_date, count(id) AS photo_count FROM ({SILVER_SQL}) s
GROUP BY camera_name, sol, earth_date
"""

GOLD_SOL_TOTALS_SQL = f"""
SELECT sol, earth_date, count(id) AS total_photos FROM ({SILVER_SQL}) s GROUP BY sol, earth_date
"""

GOLD_CAMERA_RATE_SQL = f"""
SELECT camera_name,
       CASE WHEN max(sol) = 0 THEN NULL
            ELSE CAST((200 * count(id) + max(sol)) // (2 * max(sol)) AS DOUBLE) / 100.0 END
         AS avg_photos_per_sol
FROM ({SILVER_SQL}) s GROUP BY camera_name
"""

MOST_ACTIVE_SOLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_photos DESC, sol, earth_date NULLS LAST) AS INTEGER) AS rank,
       sol, earth_date, total_photos
FROM ({GOLD_SOL_TOTALS_SQL}) g
ORDER BY total_photos DESC, sol, earth_date NULLS LAST LIMIT 20
"""

STAGE_COUNTS_SQL = f"""
SELECT 'messages' AS stage, count(*) AS row_count FROM photo_messages
UNION ALL SELECT 'bronze', count(*) FROM ({BRONZE_SQL}) b
UNION ALL SELECT 'silver', count(*) FROM ({SILVER_SQL}) s
UNION ALL SELECT 'gold_camera_sol', count(*) FROM ({GOLD_CAMERA_SOL_SQL}) g
UNION ALL SELECT 'gold_sol_totals', count(*) FROM ({GOLD_SOL_TOTALS_SQL}) t
"""

UNDECODABLE_SQL = """
SELECT msg_offset, decode(msg_key) AS msg_key, published_at,
       CASE WHEN msg_value IS NULL THEN 'null_value' ELSE 'malformed_json' END AS reason
FROM photo_messages
WHERE msg_value IS NULL OR NOT json_valid(decode(msg_value)) OR json_type(decode(msg_value)) <> 'OBJECT'
"""

REPUBLISHED_SQL = """
SELECT decode(msg_key) AS msg_key, count(*) AS copies, count(DISTINCT msg_value) AS distinct_values,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM photo_messages WHERE msg_key IS NOT NULL
GROUP BY msg_key HAVING count(*) >= 2
"""


def camera_first_seen(silver: DataFrame) -> DataFrame:
    """Per camera name as sent: silver rows, first and last sol, and first and last parsed earth date."""
    return silver.groupBy("camera_name").agg(
        F.count(F.lit(1)).alias("photos"),
        F.min("sol").alias("first_sol"), F.max("sol").alias("last_sol"),
        F.min("earth_date").alias("first_earth_date"), F.max("earth_date").alias("last_earth_date"))


def photo_camera_first_seen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each camera name first and last appears in silver, to catch renamed or miscased cameras."""
    return camera_first_seen(batch_silver(spark, sf_dir))


CAMERA_FIRST_SEEN_SQL = f"""
SELECT camera_name, count(*) AS photos, min(sol) AS first_sol, max(sol) AS last_sol,
       min(earth_date) AS first_earth_date, max(earth_date) AS last_earth_date
FROM ({SILVER_SQL}) s GROUP BY camera_name
"""


def sol_gaps(silver: DataFrame) -> DataFrame:
    """Per rover name, every sol between its first and last sol in silver that has no photo."""
    present = silver.select("rover_name", "sol").distinct()
    span = present.groupBy("rover_name").agg(F.min("sol").alias("lo"), F.max("sol").alias("hi"))
    sols = span.select("rover_name", F.explode(F.sequence("lo", "hi")).alias("sol"))
    return sols.join(present, ["rover_name", "sol"], "left_anti")


def photo_sol_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sols without photos inside each rover's active range, to plan re-fetches by sol."""
    return sol_gaps(batch_silver(spark, sf_dir))


SOL_GAPS_SQL = f"""
WITH p AS (SELECT DISTINCT rover_name, sol FROM ({SILVER_SQL}) s),
span AS (SELECT rover_name, min(sol) AS lo, max(sol) AS hi FROM p GROUP BY 1),
sols AS (SELECT rover_name, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS sol FROM span)
SELECT rover_name, sol FROM sols
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.rover_name = sols.rover_name AND p.sol = sols.sol)
"""
