"""File and table readers and writers.

Readers take a declared schema wherever the layout is known, so no job pays
for schema inference on large inputs. Writers go through Spark's distributed
writers; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Schema = StructType | str


def lookup_table(spark: SparkSession, rows, schema: Schema | None = None) -> DataFrame:
    """A table from local rows or a pandas frame, for small, fixed lookups only."""
    return spark.createDataFrame(rows, schema=schema)


def csv_scan_typed(spark: SparkSession, path: str | Sequence[str], schema: Schema,
                   multiline: bool = False) -> DataFrame:
    """CSV with a header and declared column types; empty or unparsable fields become NULL."""
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("mode", "PERMISSIVE")
            .option("escape", '"')
            .option("multiLine", str(multiline).lower())
            .csv(path))


def csv_scan_untyped(spark: SparkSession, path: str | Sequence[str],
                     multiline: bool = True) -> DataFrame:
    """CSV with column names from the header and every column read as text.

    Quoted values may hold commas, doubled quotes and line breaks. Files need
    no extension. Empty fields become NULL.
    """
    return (spark.read
            .option("header", "true")
            .option("inferSchema", "false")
            .option("escape", '"')
            .option("multiLine", str(multiline).lower())
            .csv(path))


def csv_scan_archive(spark: SparkSession, base: str, years: Iterable[int] | None = None,
                     stations: Iterable[str] | None = None, infer_types: bool = True,
                     schema: Schema | None = None) -> DataFrame:
    """Read a ``{base}/{year}/{station}.csv`` archive as one table.

    Only the listed years and stations are read; ``None`` means all of them.
    Types are inferred unless a schema is given (inference costs an extra pass
    over the files, so large archives should pass a schema). ``year`` and
    ``station`` come from the path.
    """
    year_glob = "*" if years is None else "{" + ",".join(str(y) for y in years) + "}"
    station_glob = "*" if stations is None else "{" + ",".join(stations) + "}"
    reader = spark.read.option("header", "true").option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer_types).lower())
    df = reader.csv(f"{base.rstrip('/')}/{year_glob}/{station_glob}.csv")
    parts = F.split(F.col("_metadata.file_path"), "/")
    return (df.withColumn("year", F.element_at(parts, -2).try_cast("int"))
              .withColumn("station_file", F.regexp_replace(F.element_at(parts, -1), r"\.csv$", "")))


def json_array_scan(spark: SparkSession, path: str | Sequence[str], schema: Schema) -> DataFrame:
    """One row per element of the top-level JSON array held by each file.

    Each file is parsed whole (multi-line JSON is not splittable), so landing
    many moderate files keeps the read parallel.
    """
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def table_scan(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Current rows of a table given by path (contains '/') or by catalog name."""
    if "/" in target or ":" in target:
        return spark.read.format(fmt).option("mergeSchema", "true").load(target)
    return spark.table(target)


def table_append(df: DataFrame, target: str, fmt: str = "parquet",
                 partition_by: Sequence[str] | None = None) -> None:
    """Append rows to a table by path or catalog name."""
    _write(df, target, "append", fmt, partition_by)


def table_overwrite(df: DataFrame, target: str, fmt: str = "parquet",
                    partition_by: Sequence[str] | None = None) -> None:
    """Replace a table's rows by path or catalog name. Never overwrite a path being read."""
    _write(df, target, "overwrite", fmt, partition_by)


def _write(df: DataFrame, target: str, mode: str, fmt: str,
           partition_by: Sequence[str] | None) -> None:
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if "/" in target or ":" in target:
        writer.save(target)
    else:
        writer.saveAsTable(target)


def table_define(spark: SparkSession, name: str, schema: StructType | None = None,
                 mode: str = "create_if_absent", location: str | None = None,
                 properties: dict[str, str] | None = None) -> None:
    """Create-or-replace, create-if-absent or drop a catalog table stored as Parquet.

    ``mode`` is ``replace``, ``create_if_absent`` or ``drop``. Replace is a
    drop followed by a create.
    """
    if mode in ("drop", "replace"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        if mode == "drop":
            return
    if schema is None:
        raise ValueError("a schema is needed to create a table")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    ddl = f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet"
    if location:
        ddl += f" LOCATION '{location}'"
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        ddl += f" TBLPROPERTIES ({props})"
    spark.sql(ddl)


def csv_export(df: DataFrame, path: str, order_by: Sequence[str] | None = None,
               single_file: bool = False) -> None:
    """Write a report as CSV with a header and no index column.

    ``single_file`` gathers the rows into one file and is meant for small
    reports only; large exports stay one file per partition.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite").option("header", "true").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path))


def write_and_read_back(df: DataFrame, path: str, mode: str = "overwrite",
                        partition_by: Sequence[str] | None = None) -> DataFrame:
    """Store a result as a Parquet table and return the stored rows.

    Reading back cuts the lineage, so later steps start from the stored table.
    """
    _write(df, path, mode, "parquet", partition_by)
    return df.sparkSession.read.parquet(path)
