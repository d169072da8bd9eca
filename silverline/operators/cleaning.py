"""Projection, filtering and cleaning operators (DataFrame -> DataFrame).

They take column names as arguments and use only built-in expressions, so the
same code runs in batch and streaming jobs, filters reach the Parquet scan,
and nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from silverline.functions import joined_text


def unpack_struct(df: DataFrame, struct: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Columns ``keep`` plus every field of ``struct``, evaluating ``struct`` exactly once.

    The struct is unpacked by a generator (``inline`` of a one-element array),
    which the optimizer does not push later filters through. Without it, a
    filter on a decoded field would copy an expensive expression such as a
    JSON parse below the projection and evaluate it twice. The struct itself
    is computed in a projection first, where code generation shares common
    subexpressions, and the generator only unpacks the finished column. A NULL
    struct gives one row of NULL fields.
    """
    built = df.select(*keep, struct.alias("_unpack"))
    return built.select(*keep, F.inline(F.array(F.col("_unpack"))))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns in place; text that does not convert becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def filter_flag(df: DataFrame, column: str) -> DataFrame:
    """Rows where a boolean column is true; false and NULL are dropped."""
    return df.filter(F.col(column))


def filter_range(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Rows with ``low <= column <= high``; either bound may be omitted. NULL is dropped."""
    cond = F.col(column).isNotNull()
    if low is not None:
        cond = cond & (F.col(column) >= F.lit(low))
    if high is not None:
        cond = cond & (F.col(column) <= F.lit(high))
    return df.filter(cond)


def filter_dates(df: DataFrame, column: str, dates: Sequence) -> DataFrame:
    """Rows whose DATE column is one of ``dates`` (pushed to the scan as an IN filter)."""
    return df.filter(F.col(column).isin([F.lit(str(d)).cast("date") for d in dates]))


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL (or NaN) in any listed column; default all columns."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def sentinel_to_null(df: DataFrame, columns: Sequence[str], value) -> DataFrame:
    """Turn a missing-value code into NULL in the listed columns."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(value)) for c in columns})


def dedup_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Reduce rows that are equal in every column to one.

    Spark de-duplicates map-side first, so a large group of copies collapses
    before the shuffle. ``columns`` names those to return, by default all. The
    others still tell rows apart, but the texts among them are compared as a
    single one, so that less is shuffled.
    """
    if columns is None:
        return df.dropDuplicates()
    others = [f for f in df.schema if f.name not in columns]
    texts = [f.name for f in others if f.dataType == StringType()]
    rest = [f.name for f in others if f.name not in texts]
    return df.select(*columns, *rest, joined_text(texts).alias("_texts")).dropDuplicates().select(*columns)


def bucketize(df: DataFrame, column: str, low, high, labels: Sequence[str] = ("Small", "Medium", "Large"),
              output: str = "category") -> DataFrame:
    """Label below ``low``, from ``low`` to ``high`` with both ends inclusive, and otherwise.

    NULL falls through to the last label.
    """
    c = F.col(column)
    return df.withColumn(output, F.when(c < F.lit(low), labels[0])
                                   .when(c.between(F.lit(low), F.lit(high)), labels[1])
                                   .otherwise(labels[2]))


def categorize(df: DataFrame, column: str, groups: Mapping[str, Sequence[str]],
               default: str = "unknown", output: str = "category") -> DataFrame:
    """Map sets of values to labels; the first matching group wins, anything else is ``default``."""
    expr: Column | None = None
    for label, values in groups.items():
        cond = F.col(column).isin(list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(output, expr)


def rate_lookup(currency: Column | str, rates: Mapping[str, Decimal | str | float]) -> Column:
    """Exact decimal rate of a currency code from a fixed table; unlisted codes give NULL.

    A fixed table is compiled into the expression, so no join or broadcast is needed.
    """
    cur = F.col(currency) if isinstance(currency, str) else currency
    expr: Column | None = None
    for code, rate in rates.items():
        r = F.lit(Decimal(str(rate))).cast("decimal(10,6)")
        expr = F.when(cur == F.lit(code), r) if expr is None else expr.when(cur == F.lit(code), r)
    return expr if expr is not None else F.lit(None).cast("decimal(10,6)")


def convert_currency(df: DataFrame, amount: str, currency: str,
                     rates: Mapping[str, Decimal | str | float] | DataFrame,
                     output: str = "amount_usd", scale: int = 2,
                     out_type: str = "decimal(18,2)") -> DataFrame:
    """Add ``amount * rate`` computed exactly in decimal and rounded half away from zero.

    ``rates`` is a fixed mapping (compiled into the expression) or a rate table
    with columns ``currency`` and ``rate``, joined on the code. An unlisted
    currency or a NULL amount keeps its row and gives NULL.
    """
    if isinstance(rates, Mapping):
        value = F.col(amount) * rate_lookup(currency, rates)
        return df.withColumn(output, F.round(value, scale).cast(out_type))
    table = rates.select(F.col("currency").alias("_rate_currency"),
                         F.col("rate").cast("decimal(10,6)").alias("_rate"))
    joined = df.join(table, df[currency] == table["_rate_currency"], "left")
    return (joined.withColumn(output, F.round(F.col(amount) * F.col("_rate"), scale).cast(out_type))
                  .drop("_rate_currency", "_rate"))
