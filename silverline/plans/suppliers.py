"""Supplier contact data: delivered CSV files, a validation report, checked loads and an anonymised export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from silverline.operators.quality import expect_not_null, expect_regex, load_checked, quality_report
from silverline.session import run_folder, table_path
from silverline.sources.files import csv_export, csv_scan_typed, csv_scan_untyped, write_and_read_back

SUPPLIERS = StructType([
    StructField("supplier_id", LongType()), StructField("supplier_name", StringType()),
    StructField("contact_email", StringType()), StructField("contact_phone", StringType()),
    StructField("address", StringType())])
# Accepted e-mail shape.
EMAIL_PATTERN = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+$"



def supplier_rules() -> list:
    """The supplier rules, in report order."""
    return [
        expect_not_null("supplier_name"),
        expect_regex("contact_email", EMAIL_PATTERN),
        expect_not_null("address"),
    ]


def read_supplier_csv(spark: SparkSession, path: str) -> DataFrame:
    """A delivered supplier CSV with a header, read with the declared schema."""
    return csv_scan_typed(spark, path, SUPPLIERS, multiline=True)


def read_supplier_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A delivered CSV with a header, every column as text (the file needs no extension)."""
    return csv_scan_untyped(spark, path, multiline=True)


def supplier_report(suppliers: DataFrame) -> DataFrame:
    """The three supplier rules evaluated in one pass, one row per rule."""
    return quality_report(suppliers, supplier_rules())


def audit_supplier_file(spark: SparkSession, path: str, report_table: str) -> DataFrame:
    """Validate a delivered supplier CSV, overwrite the report table and read it back."""
    return write_and_read_back(supplier_report(read_supplier_csv(spark, path)), report_table)


# Check SQL (DuckDB, tables as views under their names). A final line break is
# dropped before matching, which is what the rule's $ allows.
QUALITY_REPORT_SQL = """
WITH t AS (
  SELECT count(*) AS n,
         count_if(supplier_name IS NULL) AS name_nulls,
         count(contact_email) AS emails,
         count_if(contact_email IS NOT NULL AND NOT regexp_matches(
             CASE WHEN suffix(contact_email, chr(10)) THEN left(contact_email, length(contact_email) - 1)
                  ELSE contact_email END,
             '^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\\.[a-zA-Z0-9-.]+$')) AS bad_emails,
         count_if(address IS NULL) AS address_nulls
  FROM supplier_contacts),
r AS (
  SELECT 1 AS o, 'supplier_name' AS "column", 'expect_column_values_to_not_be_null' AS expectation_type,
         name_nulls AS u, n AS base, n FROM t
  UNION ALL SELECT 2, 'contact_email', 'expect_column_values_to_match_regex', bad_emails, emails, n FROM t
  UNION ALL SELECT 3, 'address', 'expect_column_values_to_not_be_null', address_nulls, n, n FROM t)
SELECT "column", CASE WHEN u = 0 THEN 'PASSED' ELSE 'FAILED' END AS status, expectation_type,
       CAST(u AS BIGINT) AS unexpected_count, CAST(n AS BIGINT) AS element_count,
       coalesce(CAST(u AS DOUBLE) * 100.0 / nullif(base, 0), 0.0) AS unexpected_percent,
       100.0 - coalesce(CAST(u AS DOUBLE) * 100.0 / nullif(base, 0), 0.0) AS percent
FROM r
"""

UNTYPED_SCAN_SQL = """
SELECT CAST(supplier_id AS VARCHAR) AS supplier_id, supplier_name, contact_email, contact_phone, address
FROM supplier_contacts
"""


def email_domains(suppliers: DataFrame) -> DataFrame:
    """Per lower-cased domain of the valid contact e-mails: the number of suppliers."""
    email = F.regexp_replace("contact_email", "\\n$", "")
    valid = suppliers.filter(F.col("contact_email").isNotNull() &
                             F.col("contact_email").rlike(f"(?d){EMAIL_PATTERN}"))
    domain = F.lower(F.substring_index(email, "@", -1))
    return valid.groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).alias("suppliers"))


def supplier_email_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many suppliers share each e-mail domain, to spot shared or disposable domains."""
    return email_domains(spark.read.parquet(table_path(sf_dir, "supplier_contacts")))


EMAIL_DOMAINS_SQL = """
WITH e AS (
  SELECT CASE WHEN suffix(contact_email, chr(10)) THEN left(contact_email, length(contact_email) - 1)
              ELSE contact_email END AS email
  FROM supplier_contacts WHERE contact_email IS NOT NULL)
SELECT lower(split_part(email, '@', -1)) AS domain, count(*) AS suppliers
FROM e WHERE regexp_matches(email, '^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\\.[a-zA-Z0-9-.]+$')
GROUP BY 1
"""


def supplier_clean_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the suppliers that pass every rule; list each failed value of the others for correction."""
    suppliers = spark.read.parquet(table_path(sf_dir, "supplier_contacts"))
    _, quarantine = load_checked(suppliers, supplier_rules(), f"{run_folder(spark, 'suppliers')}/checked")
    return quarantine.select("supplier_id", F.inline("failures"))


CLEAN_LOAD_SQL = """
WITH e AS (
  SELECT supplier_id, contact_email,
         CASE WHEN suffix(contact_email, chr(10)) THEN left(contact_email, length(contact_email) - 1)
              ELSE contact_email END AS email
  FROM supplier_contacts)
SELECT supplier_id, 'supplier_name' AS "column", CAST(NULL AS VARCHAR) AS failed_value
FROM supplier_contacts WHERE supplier_name IS NULL
UNION ALL SELECT supplier_id, 'address', NULL FROM supplier_contacts WHERE address IS NULL
UNION ALL SELECT supplier_id, 'contact_email', contact_email FROM e
WHERE NOT regexp_matches(email, '^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\\.[a-zA-Z0-9-.]+$')
"""


PERSONAL_COLUMNS = ["supplier_name", "contact_email", "contact_phone", "address"]
SECRET_SETTING = "spark.silverline.export.secret"
#: For trial runs; anyone who knows the secret can test guesses against the export.
TRIAL_SECRET = "salt-1"


def anonymised(df: DataFrame, columns: list[str], secret: str) -> DataFrame:
    """Replace the values of ``columns`` by the SHA-256 of the secret followed by the value; NULL stays.

    Equal values have equal digests in all columns. The secret is a row of data, not
    a literal, so that it shows in no plan and no event log.
    """
    key = df.sparkSession.createDataFrame([(secret,)], "k string").scalar()
    return df.withColumns({c: F.sha2(F.concat(key, F.col(c)), 256) for c in columns})


def supplier_anonymised_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export suppliers as CSV without readable names or contact details, and read the export back.

    The secret is taken from the setting ``spark.silverline.export.secret``.
    """
    suppliers = spark.read.parquet(table_path(sf_dir, "supplier_contacts")).select(SUPPLIERS.fieldNames())
    folder = f"{run_folder(spark, 'supplier_export')}/suppliers"
    csv_export(anonymised(suppliers, PERSONAL_COLUMNS, spark.conf.get(SECRET_SETTING, TRIAL_SECRET)), folder)
    return csv_scan_typed(spark, folder, SUPPLIERS)


ANONYMISED_SQL = "SELECT supplier_id, " + ", ".join(
    f"sha256('{TRIAL_SECRET}' || {c}) AS {c}" for c in PERSONAL_COLUMNS) + " FROM supplier_contacts"
