"""Session construction and the shared working folder for written tables.

Jobs that write tables, checkpoints or exports put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``). On a cluster that setting
must name shared storage (HDFS, S3, ...). Only a local-mode session that has no
checkpoint folder gets a private temporary one, so that tests and single-node
runs work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "silverline", master: str | None = None,
                  shuffle_partitions: int | None = None, rocksdb_state: bool = False,
                  **conf: str) -> SparkSession:
    """Build a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    skew-join handling splits hot keys, and every timestamp is read in UTC.
    ``rocksdb_state`` keeps streaming state in RocksDB instead of executor
    memory, for aggregates with many groups; it must be chosen before a
    checkpoint's first run.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE_STORE
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="silverline-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/silverline/{job}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out to the number of partitions that ``spark.silverline.scan.partitions`` names.

    That helps jobs that parse every row of a table stored as a few large row
    groups, which few tasks would read. Without the setting nothing is shuffled.
    """
    partitions = scan_partitions(df.sparkSession)
    return df.repartition(partitions, *keys) if partitions else df


def scan_partitions(spark: SparkSession) -> int | None:
    """The partitions that rows are dealt to before they are parsed, if set."""
    value = spark.conf.get("spark.silverline.scan.partitions", None)
    return int(value) if value else None


def table_path(sf_dir: str, table: str) -> str:
    """Location of an input table inside an input folder."""
    return f"{sf_dir.rstrip('/')}/{table}.parquet"


def stream_path(sf_dir: str, table: str) -> str:
    """Where a stream finds an input table, stored as one file or as a folder of files.

    Streams don't accept the plain path of a single file, but they accept a pattern that fits it.
    """
    return f"{sf_dir.rstrip('/')}/{{{table}}}.parquet"
