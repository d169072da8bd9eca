"""Keyed message logs: publishing and subscribing.

The transport is a parameter. ``kafka`` hands options to Spark's Kafka
connector (its jar must be on the classpath). ``files`` uses a folder of
Parquet files with the same columns, which is also how a landed message log is
replayed. Both give the columns ``msg_key``, ``msg_value`` (binary), ``topic``
and ``published_at``; the Kafka source adds ``msg_partition`` and
``msg_offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silverline.functions import json_encode


def message_stream(spark: SparkSession, source: str, transport: str = "files",
                   topic: str | None = None, starting: str = "earliest",
                   schema: StructType | None = None, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None,
                   options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one topic as a streaming DataFrame.

    For ``kafka``, ``source`` is the bootstrap server list and ``starting`` is
    ``earliest`` or ``latest``. For ``files``, ``source`` is the message folder,
    always read from its earliest file; ``file_glob`` picks files inside it,
    and the schema is taken from the existing files' footers when not given.
    """
    if transport == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(
            F.col("offset").alias("msg_offset"), F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"), "topic",
            F.col("partition").alias("msg_partition"),
            F.col("timestamp").alias("published_at"))
    if transport != "files":
        raise ValueError(f"unknown transport {transport!r}")
    reader = spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if schema is None:
        schema = reader.parquet(source).schema
    stream = spark.readStream.schema(schema)
    if file_glob:
        stream = stream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        stream = stream.option(k, v)
    df = stream.parquet(source)
    if topic is not None and "topic" in df.columns:
        df = df.filter(F.col("topic") == topic)
    return df


def to_messages(df: DataFrame, key: str | None, value_columns: list | None = None,
                topic: str = "messages", key_prefix: str = "") -> DataFrame:
    """One keyed JSON message per row.

    The key is the ``key`` column as text with an optional prefix (NULL stays
    NULL); the value is the row's columns (or a prepared struct) as JSON text
    with NULL fields written as null.
    """
    value = json_encode(value_columns if value_columns is not None else df.columns)
    key_col = (F.concat(F.lit(key_prefix), F.col(key).cast("string")) if key else F.lit(None).cast("string"))
    return df.select(key_col.alias("msg_key"), value.alias("msg_value"), F.lit(topic).alias("topic"))


def publish_messages(messages: DataFrame, target: str, transport: str = "files",
                     options: dict[str, str] | None = None, mode: str = "append") -> None:
    """Append messages (``msg_key``, ``msg_value`` text or bytes, ``topic``) to a topic or folder.

    The write runs on the executors. A retried task may publish a record again,
    which downstream layers must tolerate (the bronze layer keeps copies).
    """
    out = messages.select(
        F.col("msg_key").cast("binary").alias("msg_key"),
        F.col("msg_value").cast("binary").alias("msg_value"),
        "topic",
        F.current_timestamp().alias("published_at"))
    if transport == "kafka":
        w = (out.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), "topic")
             .write.format("kafka").option("kafka.bootstrap.servers", target))
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
        return
    if transport != "files":
        raise ValueError(f"unknown transport {transport!r}")
    out.write.mode(mode).parquet(target)
