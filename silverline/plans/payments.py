"""Card payments: currency conversion, quarantine and spend reports.

Rates are a fixed table compiled into the expression, so conversion needs no
join at all. Amounts are multiplied, summed and rounded in decimal, so results
are exact. The user who holds a tenth of the rows is combined map-side by the
partial sum.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from silverline.operators.cleaning import convert_currency, filter_dates
from silverline.operators.aggregates import rounded_total
from silverline.session import run_folder, table_path
from silverline.sources.files import csv_scan_typed, write_and_read_back

# Fixed conversion rates, USD per unit of each currency.
USD_RATES = {"USD": Decimal("1.0"), "EUR": Decimal("1.1"), "GBP": Decimal("1.3"),
             "UAH": Decimal("0.027"), "JPY": Decimal("0.007")}
REPORT_DATES = ["2024-12-30", "2024-12-31"]

PAYMENTS = StructType([
    StructField("transaction_id", LongType()), StructField("user_id", LongType()),
    StructField("amount", DecimalType(12, 2)), StructField("currency", StringType()),
    StructField("txn_date", DateType())])


def read_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payments with their declared schema."""
    return spark.read.schema(PAYMENTS).parquet(table_path(sf_dir, "payments"))


def to_usd(payments: DataFrame) -> DataFrame:
    """Add ``amount_usd`` at the fixed rates; unknown currencies and NULL amounts give NULL."""
    return convert_currency(payments, "amount", "currency", USD_RATES)


def unconvertible(payments: DataFrame) -> DataFrame:
    """Payments with a NULL amount or a currency without a rate, with the reason."""
    reason = (F.when(F.col("amount").isNull(), "null_amount")
               .when(~F.coalesce(F.col("currency").isin(list(USD_RATES)), F.lit(False)),
                     "unknown_currency"))
    return payments.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def spend_per_user(converted: DataFrame, dates: list[str]) -> DataFrame:
    """Total USD per user over the given dates, rounded half away from zero to cents."""
    on_dates = filter_dates(converted, "txn_date", dates)
    return rounded_total(on_dates, ["user_id"], "amount_usd", 2, "total_amount_usd", "decimal(20,2)")


def spend_report(spark: SparkSession, path: str, dates: list[str], report_table: str,
                 rates=None) -> DataFrame:
    """USD spend per user on ``dates`` from landed transaction CSV files, stored and read back."""
    converted = convert_currency(read_payment_csv(spark, path), "amount", "currency", rates or USD_RATES)
    return write_and_read_back(spend_per_user(converted, dates), report_table)


def payments_usd_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every payment with its USD value."""
    return to_usd(read_payments(spark, sf_dir))


def usd_spend_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """USD spend per user on the last two days of 2024, stored as a report table and read back."""
    report = spend_per_user(to_usd(read_payments(spark, sf_dir)), REPORT_DATES)
    return write_and_read_back(report, f"{run_folder(spark, 'usd_spend')}/report")


def payments_unconvertible(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write payments that cannot be converted to a quarantine table and return it."""
    bad = unconvertible(read_payments(spark, sf_dir))
    return write_and_read_back(bad, f"{run_folder(spark, 'payments_quarantine')}/unconvertible")


def approx_daily_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day: payments, and an estimate (HyperLogLog++, 1% error) of distinct users."""
    return read_payments(spark, sf_dir).groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("user_id", 0.01).cast("double").alias("active_users_estimate"))


def read_payment_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed transaction CSV files with a header, read with the declared types."""
    return csv_scan_typed(spark, path, PAYMENTS)


# Check SQL (DuckDB, tables as views under their names).
USD_CONVERSION_SQL = """
SELECT transaction_id, user_id, amount, currency, txn_date,
       CAST(round(amount * CASE currency WHEN 'USD' THEN 1.0 WHEN 'EUR' THEN 1.1 WHEN 'GBP' THEN 1.3
                                         WHEN 'UAH' THEN 0.027 WHEN 'JPY' THEN 0.007 END, 2)
            AS DECIMAL(18,2)) AS amount_usd
FROM payments
"""

USD_SPEND_SQL = f"""
SELECT user_id, CAST(round(sum(amount_usd), 2) AS DECIMAL(20,2)) AS total_amount_usd
FROM ({USD_CONVERSION_SQL}) c
WHERE txn_date IN (DATE '2024-12-30', DATE '2024-12-31')
GROUP BY user_id
"""

UNCONVERTIBLE_SQL = """
SELECT transaction_id, user_id, amount, currency, txn_date,
       CASE WHEN amount IS NULL THEN 'null_amount' ELSE 'unknown_currency' END AS reason
FROM payments
WHERE amount IS NULL OR currency IS NULL OR currency NOT IN ('USD', 'EUR', 'GBP', 'UAH', 'JPY')
"""

PAYMENTS_ROUND_TRIP_SQL = "SELECT transaction_id, user_id, amount, currency, txn_date FROM payments"


def refunds_per_user(converted: DataFrame) -> DataFrame:
    """Per user with at least one refund (negative amount): refunds, refunded USD and net USD."""
    refund = F.col("amount") < 0
    per_user = converted.groupBy("user_id").agg(
        F.count_if(refund).alias("refunds"),
        F.round(F.sum(F.when(refund, F.col("amount_usd"))), 2).cast("decimal(20,2)").alias("refunded_usd"),
        F.round(F.sum("amount_usd"), 2).cast("decimal(20,2)").alias("net_usd"))
    return per_user.filter(F.col("refunds") > 0)


def payments_refunds_by_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users with refunds, their refunded USD and their net USD over all days."""
    return refunds_per_user(to_usd(read_payments(spark, sf_dir)))


REFUNDS_SQL = f"""
SELECT user_id, count_if(amount < 0) AS refunds,
       CAST(round(sum(CASE WHEN amount < 0 THEN amount_usd END), 2) AS DECIMAL(20,2)) AS refunded_usd,
       CAST(round(sum(amount_usd), 2) AS DECIMAL(20,2)) AS net_usd
FROM ({USD_CONVERSION_SQL}) c
GROUP BY user_id HAVING count_if(amount < 0) > 0
"""


def currency_mix(payments_df: DataFrame) -> DataFrame:
    """Per day and currency code as sent (NULL is its own code): payments and their share of the day.

    The day total is a window over the aggregated rows, one per code.
    """
    per_code = payments_df.groupBy("txn_date", "currency").agg(F.count(F.lit(1)).alias("payments"))
    total = F.sum("payments").over(Window.partitionBy("txn_date"))
    return per_code.withColumn("share_percent", F.col("payments").cast("double") * 100.0 / total)


def payments_currency_mix_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each day's mix of currency codes, to watch for unexpected or miscased codes."""
    return currency_mix(read_payments(spark, sf_dir))


CURRENCY_MIX_SQL = """
SELECT txn_date, currency, count(*) AS payments,
       CAST(count(*) AS DOUBLE) * 100.0 / sum(count(*)) OVER (PARTITION BY txn_date) AS share_percent
FROM payments GROUP BY txn_date, currency
"""
