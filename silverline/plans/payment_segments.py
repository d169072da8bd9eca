"""Scores of paying users by recency, frequency and value, for offers and follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators.ordering import share_scores
from silverline.plans.payments import USD_CONVERSION_SQL, read_payments, to_usd
from silverline.session import run_folder
from silverline.sources.files import write_and_read_back

SCORES = {"recency_score": "last_payment", "frequency_score": "payments", "value_score": "total_usd"}


def user_totals(converted: DataFrame) -> DataFrame:
    """Per user: the last payment's date, the number of transactions and their USD total.

    Rows with the same transaction_id are copies and count once. Amounts without a
    USD value add nothing.
    """
    return converted.dropDuplicates(["transaction_id"]).groupBy("user_id").agg(
        F.max("txn_date").alias("last_payment"), F.count("*").alias("payments"),
        F.coalesce(F.sum("amount_usd"), F.lit(0)).cast("decimal(20,2)").alias("total_usd"))


def payments_user_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every paying user with scores from 1 to 5 for recency, frequency and value."""
    users = write_and_read_back(user_totals(to_usd(read_payments(spark, sf_dir))), f"{run_folder(spark, 'segments')}/users")
    return share_scores(users, SCORES, "user_id", 5)


# Check SQL (DuckDB, tables as views under their names).
USER_SEGMENTS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM ({USD_CONVERSION_SQL}) c),
u AS (SELECT user_id, max(txn_date) AS last_payment, count(*) AS payments,
             CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(20,2)) AS total_usd
      FROM t GROUP BY user_id)
SELECT user_id, last_payment, payments, total_usd,
       CAST((5 * count(*) OVER (ORDER BY last_payment) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST((5 * count(*) OVER (ORDER BY payments) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST((5 * count(*) OVER (ORDER BY total_usd) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM u
"""
