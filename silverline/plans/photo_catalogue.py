"""A catalogue with one current record per photo, kept up to date from the message stream.

Each run first appends what has arrived, and then merges all of it into the
catalogue at once, which leaves one row per photo. The later message of a photo
wins by its offset, whatever order messages arrive in, so a stopped run can simply
be repeated. The catalogue starts with the columns that every message has; one that
only later messages carry is added when it first arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from silverline.functions import field_path, json_decode
from silverline.operators.changes import evolve_schema
from silverline.operators.cleaning import unpack_struct
from silverline.operators.definition import add_columns, define_table, read_parquet_if_there
from silverline.plans.photos import BRONZE, BRONZE_FIELDS, MESSAGE_LOG, PHOTO_RECORD, TOPIC
from silverline.session import run_folder, scan_partitions, stream_path
from silverline.sources.messages import message_stream
from silverline.streaming.streams import stream_tables

ADDED_LATER = "sample_type"
TIMES = [StructField("msg_offset", LongType()), StructField("first_published_at", TimestampType()),
         StructField("published_at", TimestampType())]
ARRIVAL = StructType([*BRONZE.fields, *TIMES])
CATALOGUE = StructType([*[f for f in BRONZE.fields if f.name != ADDED_LATER], *TIMES])


def photo_records(messages: DataFrame) -> DataFrame:
    """Decoded photo messages that have an id."""
    record = json_decode("msg_value", PHOTO_RECORD)
    flat = F.struct(*[field_path(record, path).alias(name) for path, name in BRONZE_FIELDS.items()])
    times = messages.withColumn("first_published_at", F.col("published_at"))
    return unpack_struct(times, flat, keep=[f.name for f in TIMES]).filter(F.col("id").isNotNull())


def newest_records(records: DataFrame) -> DataFrame:
    """One row per photo: all fields of its latest message, and when it was first published."""
    latest = F.struct(*[c for c in records.columns if c not in ("id", "first_published_at")])
    found = records.groupBy("id").agg(F.max_by(latest, "msg_offset").alias("latest"),
                                      F.min("first_published_at").alias("first_published_at"))
    return found.select("id", "latest.*", "first_published_at")


class PhotoCatalogue:
    """The stored catalogue under ``root``.

    ``arrivals`` holds the decoded micro-batches, ``state/v=N`` the catalogue after the
    merge that began with micro-batch N, and ``merged`` lists the finished merges: the
    last micro-batch and the N of each. The list is written last, so a merge that
    stopped midway is not read and gets replaced.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.columns = define_table(spark, root, CATALOGUE)

    def _merged(self) -> Row | None:
        """The last finished merge. Those listed without ``state`` are stored under their last micro-batch."""
        done = read_parquet_if_there(self.spark, f"{self.root}/merged", "epoch long, state long")
        return done.agg(F.max(F.struct("epoch", F.coalesce("state", "epoch").alias("state")))).first()[0]

    def current(self) -> DataFrame:
        """The catalogue as of the last finished merge; photos stored before a column was added have NULL there."""
        last = self._merged()
        if last is None:
            return self.spark.createDataFrame([], self.columns)
        return self.spark.read.schema(self.columns).parquet(f"{self.root}/state/v={last.state}")

    def refresh(self, messages: DataFrame) -> None:
        """Take in the messages of a stream that arrived since the last run."""
        arrivals = f"{self.root}/arrivals"
        stream_tables(photo_records(messages), lambda batch: {arrivals: batch},
                      f"{self.root}/_checkpoints/arrivals")
        last = self._merged()
        begin = 0 if last is None else last.epoch + 1
        new = read_parquet_if_there(self.spark, arrivals, StructType([*ARRIVAL.fields, StructField("epoch", LongType())]))
        new = new.filter(F.col("epoch") >= begin)
        if new.isEmpty():
            return
        # Noted while the merge reads the rows, so that they are not read once more for it.
        seen = Observation()
        noted = new.observe(seen, F.max("epoch").alias("epoch"), F.count(ADDED_LATER).alias("added"))
        merged = newest_records(evolve_schema(self.current(), noted.drop("epoch")))
        merged.write.mode("overwrite").parquet(f"{self.root}/state/v={begin}")
        if seen.get["added"]:
            self.columns = add_columns(self.spark, self.root, [ARRIVAL[ADDED_LATER]])
        done = self.spark.createDataFrame([(seen.get["epoch"], begin)], "epoch long, state long")
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/merged")


def photo_catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The catalogue after taking in every photo message."""
    stream = message_stream(spark, stream_path(sf_dir, "photo_messages"), topic=TOPIC, schema=MESSAGE_LOG,
                            max_files_per_trigger=1000)
    partitions = scan_partitions(spark)
    catalogue = PhotoCatalogue(spark, run_folder(spark, "photo_catalogue"))
    catalogue.refresh(stream.repartition(partitions) if partitions else stream)
    found = evolve_schema(spark.createDataFrame([], ARRIVAL), catalogue.current())
    return found.select(*BRONZE.names, "first_published_at", "published_at")


CATALOGUE_SQL = """
WITH m AS (
  SELECT msg_offset, published_at,
         CASE WHEN json_valid(decode(msg_value)) AND json_type(decode(msg_value)) = 'OBJECT'
              THEN decode(msg_value) END AS v
  FROM photo_messages),
i AS (SELECT *, TRY_CAST(json_extract(v, '$.id') AS BIGINT) AS id FROM m),
r AS (SELECT *, min(published_at) OVER (PARTITION BY id) AS first_published_at,
             row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) AS newest
      FROM i WHERE id IS NOT NULL)
SELECT id, TRY_CAST(json_extract(v, '$.sol') AS INTEGER) AS sol,
       TRY_CAST(json_extract(v, '$.camera.id') AS INTEGER) AS camera_id,
       json_extract_string(v, '$.camera.name') AS camera_name,
       json_extract_string(v, '$.camera.full_name') AS camera_full_name,
       json_extract_string(v, '$.img_src') AS img_src, json_extract_string(v, '$.earth_date') AS earth_date,
       TRY_CAST(json_extract(v, '$.rover.id') AS INTEGER) AS rover_id,
       json_extract_string(v, '$.rover.name') AS rover_name,
       json_extract_string(v, '$.rover.landing_date') AS landing_date,
       json_extract_string(v, '$.rover.launch_date') AS launch_date,
       json_extract_string(v, '$.rover.status') AS status,
       json_extract_string(v, '$.sample_type') AS sample_type, first_published_at, published_at
FROM r WHERE newest = 1
"""
