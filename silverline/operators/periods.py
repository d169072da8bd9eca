"""A keyed table kept as periods of validity, which new batches close and open."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from silverline.operators.definition import define_table, read_parquet_if_there

LOADS = "version int"


def validity_periods(rows: DataFrame, keys: Sequence[str], value_columns: Sequence[str]) -> DataFrame:
    """Merge each key's successive rows with equal values into one period, from ``valid_from`` to ``valid_to``.

    ``rows`` has a ``valid_from`` that is unique within a key. NULL equals NULL and
    NaN equals NaN. The last period of a key has no end.
    """
    in_order = Window.partitionBy(*keys).orderBy("valid_from")
    values = F.struct(*value_columns)
    changed = rows.withColumn("_new", ~values.eqNullSafe(F.lag(values).over(in_order))).filter("_new")
    return changed.select(*keys, *value_columns, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


class PeriodTable:
    """Periods of validity, kept between loads.

    ``{root}/closed/load=N`` holds the periods that the load up to version N has
    ended; they are never written again. ``{root}/open/load=N`` holds the periods
    that were open after it, one row per key. ``{root}/_loads`` lists the finished
    loads and is written last, so what a stopped load has left behind is never read.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], value_columns: Sequence[str], definition: StructType):
        self.spark, self.root, self.keys, self.values = spark, root, list(keys), list(value_columns)
        known = define_table(spark, root, definition)
        versions = [StructField(c, IntegerType()) for c in ("valid_from", "valid_to", "load")]
        self.schema = StructType([*(StructField(c, known[c].dataType) for c in [*keys, *value_columns]), *versions])

    def loads(self) -> list[int]:
        """The last version of each finished load, ascending."""
        return sorted(r.version for r in read_parquet_if_there(self.spark, f"{self.root}/_loads", LOADS).collect())

    def _read(self, part: str, loads: Sequence[int]) -> DataFrame:
        rows = read_parquet_if_there(self.spark, f"{self.root}/{part}", self.schema)
        return rows.filter(F.col("load").isin(list(loads))).drop("load")

    def load(self, batches: DataFrame, batch: str, numbers: Sequence[int]) -> None:
        """Apply the batches ``numbers`` in ascending order; each is the version of its own number.

        Batches arrive in that order, so those up to the last loaded version are
        there already and change nothing.
        """
        loads = self.loads()
        new = sorted(n for n in numbers if not loads or n > loads[-1])
        if not new:
            return
        arriving = batches.filter(F.col(batch).isin(new)).select(*self.keys, *self.values, F.col(batch).cast("int").alias("valid_from"))
        is_open = self._read("open", loads[-1:]).drop("valid_to")
        periods = validity_periods(arriving.unionByName(is_open), self.keys, self.values)
        staged = f"{self.root}/staged/load={new[-1]}"
        periods.write.mode("overwrite").parquet(staged)
        periods = self.spark.read.parquet(staged)
        periods.filter("valid_to is not null").write.mode("overwrite").parquet(f"{self.root}/closed/load={new[-1]}")
        periods.filter("valid_to is null").write.mode("overwrite").parquet(f"{self.root}/open/load={new[-1]}")
        self.spark.createDataFrame([Row(version=new[-1])], LOADS).coalesce(1).write.mode("append").parquet(f"{self.root}/_loads")

    def periods(self) -> DataFrame:
        """All periods: keys, values, valid_from, and valid_to, which is NULL for what holds now."""
        loads = self.loads()
        return self._read("closed", loads).unionByName(self._read("open", loads[-1:]))

    def as_of(self, version: int) -> DataFrame:
        """The keys and values that held at ``version``."""
        held = (F.col("valid_from") <= version) & (F.col("valid_to").isNull() | (F.col("valid_to") > version))
        return self.periods().filter(held).select(*self.keys, *self.values)
