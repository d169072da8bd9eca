"""Data-quality rules and a one-pass validation report.

All rules of a report are evaluated in a single aggregate over the data, then
turned into one row per rule, so validating N rules costs one scan, not N.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "expect_column_values_to_not_be_null"
MATCH_REGEX = "expect_column_values_to_match_regex"


@dataclass(frozen=True)
class Rule:
    """One expectation on a column.

    ``fails`` tells for a row whether it offends (never NULL); ``counted`` counts
    the rows the percentage is taken over.
    """

    column: str
    expectation_type: str
    fails: Column
    counted: Column


def expect_not_null(column: str) -> Rule:
    """NULLs are unexpected; the percentage is over all rows."""
    return Rule(column, NOT_NULL, F.col(column).isNull(), F.count(F.lit(1)))


def expect_regex(column: str, pattern: str, python_dollar: bool = True) -> Rule:
    """Non-null values that do not match are unexpected; NULLs are ignored.

    The percentage is over non-null values. With ``python_dollar`` a ``$``
    also matches before one final ``\\n`` only (Java would also accept other
    line terminators there).
    """
    java = f"(?d){pattern}" if python_dollar else pattern
    c = F.col(column)
    return Rule(column, MATCH_REGEX, F.coalesce(~c.rlike(java), F.lit(False)), F.count(c))


def quality_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule, in order: ``column``, ``status``, ``expectation_type``,
    ``unexpected_count``, ``element_count``, ``unexpected_percent`` and ``percent``.

    ``status`` is PASSED only when nothing is unexpected; ``percent`` is 100
    minus ``unexpected_percent``; ``element_count`` counts all rows.
    """
    aggs = [F.count(F.lit(1)).alias("element_count")]
    for i, r in enumerate(rules):
        aggs += [F.count_if(r.fails).alias(f"u{i}"), r.counted.alias(f"n{i}")]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(i).alias("rule_order"), F.lit(r.column).alias("column"),
                        F.lit(r.expectation_type).alias("expectation_type"),
                        F.col(f"u{i}").alias("unexpected_count"), F.col(f"n{i}").alias("_base"))
               for i, r in enumerate(rules)]
    rows = one.select("element_count", F.inline(F.array(*entries)))
    pct = F.try_divide(F.col("unexpected_count").cast("double") * 100.0, F.col("_base"))
    pct = F.coalesce(pct, F.lit(0.0))
    return (rows.select(
        "rule_order", "column",
        F.when(F.col("unexpected_count") == 0, "PASSED").otherwise("FAILED").alias("status"),
        "expectation_type", F.col("unexpected_count").cast("long").alias("unexpected_count"),
        F.col("element_count").cast("long").alias("element_count"),
        pct.alias("unexpected_percent"), (F.lit(100.0) - pct).alias("percent"))
        .orderBy("rule_order").drop("rule_order"))


def load_checked(df: DataFrame, rules: Sequence[Rule], root: str) -> tuple[DataFrame, DataFrame]:
    """Store the rows that pass every rule in a clean table, the others in a quarantine table.

    One pass over the data replaces both tables together, so no row is in both or
    in neither. Returns the stored tables; the quarantine has one more column,
    ``failures``: per failed rule its column and the value as text.
    """
    failure = "struct<column: string, failed_value: string>"
    tests = [F.when(r.fails, F.struct(F.lit(r.column), F.col(r.column).cast("string")).cast(failure)) for r in rules]
    judged = df.withColumn("failures", F.filter(F.array(*tests), lambda x: x.isNotNull())) \
               .withColumn("passed", F.size("failures") == 0)
    judged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("passed").parquet(root)
    stored = df.sparkSession.read.schema(judged.schema).parquet(root)
    return stored.filter("passed").select(df.columns), stored.filter("not passed").drop("passed")
