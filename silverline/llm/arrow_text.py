"""Helpers for operators that work on Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

import contextlib
import ctypes
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from silverline.session import run_folder

#: Text bytes that are worked on at once; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 24
#: Spark hands Python batches of 64 MB unless told otherwise; with their copies that is much for a worker.
BATCH_SETTING, BATCH_DEFAULT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", 1 << 23


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``limit`` bytes of text; nulls become ''."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        text = batch.column(at).cast(pa.large_string()).fill_null("")
        batch = batch.set_column(at, column, text)
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        first = 0
        while first < len(text):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def importing(spark: SparkSession) -> SparkSession:
    """Prepare this session's Python workers: smaller batches, and the package where the driver found it.

    That serves sessions whose workers share the driver's disk; a cluster gets
    the package with ``--py-files`` or has it installed.
    """
    if spark.conf.get(BATCH_SETTING) == BATCH_DEFAULT:
        spark.conf.set(BATCH_SETTING, f"{BATCH_BYTES}b")
    folder = str(Path(__file__).resolve().parents[2])
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if folder not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, folder]))
    return spark


def map_batches(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Apply ``task`` to the Arrow batches of each partition."""
    importing(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return df.mapInArrow(run, schema)


def release_memory() -> None:
    """Give freed memory back to the system; workers live on and would keep it from the next stage."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError, OSError):  # only glibc has it
        ctypes.CDLL(None).malloc_trim(0)


def map_text(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table | None],
             schema: str, column: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``work`` to bounded slices of rows; the text column has no nulls there."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, column, limit):
            made = work(part)
            if isinstance(made, pa.Table):
                yield from made.to_batches()
            elif made is not None:
                yield made

    return map_batches(df, task, schema)


def free_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def share_file(spark: SparkSession, data: bytes, name: str) -> str:
    """Write ``data`` to the shared checkpoint folder and hand it to every executor.

    Returns the name for :func:`shared_file`. Executors that start later fetch
    the file as well.
    """
    unique = f"{uuid.uuid4().hex}-{name}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{run_folder(spark, 'shared')}/{unique}")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()
    spark.sparkContext.addFile(path.toString())
    return unique


def shared_file(name: str) -> str:
    """This process's local copy of a shared file, ready to be memory-mapped."""
    return SparkFiles.get(name)
