"""Stored table definitions: a table's columns, and which of them every row must fill.

A definition lies beside its table's data, so that every later write can be
checked against it, whichever job makes it. Columns are only ever added; each
definition is kept under its number of columns, and the widest one holds.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def read_parquet_if_there(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A Parquet table with the given columns; no rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored_definition(spark: SparkSession, root: str) -> StructType | None:
    """The definition of the table under ``root``; None when it has none yet."""
    try:
        kept = spark.read.text(f"{root}/_definition").collect()  # one row per number of columns
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return StructType.fromJson(json.loads(max(kept, key=lambda r: r["columns"])["value"])) if kept else None


def define_table(spark: SparkSession, root: str, schema: StructType) -> StructType:
    """Define the table under ``root`` unless it is defined; returns the definition that holds.

    Columns that are not nullable in ``schema`` are required.
    """
    known = stored_definition(spark, root)
    return known if known is not None else _store(spark, root, schema)


def add_columns(spark: SparkSession, root: str, columns: list[StructField]) -> StructType:
    """Add the columns that the table lacks. Rows stored before have NULL there, so none is required."""
    known = stored_definition(spark, root)
    if known is None:
        raise ValueError("the table is not defined yet")
    new = [StructField(f.name, f.dataType) for f in columns if f.name not in known.names]
    return _store(spark, root, StructType([*known.fields, *new])) if new else known


def required_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]


def _store(spark: SparkSession, root: str, schema: StructType) -> StructType:
    row = spark.range(0, 1, 1, 1).select(F.lit(schema.json()).alias("value"))
    row.write.mode("overwrite").text(f"{root}/_definition/columns={len(schema.fields)}")
    return schema
