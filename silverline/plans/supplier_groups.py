"""Suppliers that were probably entered more than once, grouped for review before a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators.components import connected_components
from silverline.plans.suppliers import EMAIL_PATTERN
from silverline.session import run_folder, table_path
from silverline.sources.files import write_and_read_back


def duplicate_groups(suppliers: DataFrame) -> DataFrame:
    """Suppliers that share a name, a valid e-mail address or a phone number, directly or through others.

    Names are compared in lower case without white space, addresses in lower case
    without white space around them, phone numbers by their digits. Columns:
    supplier_id, group_id (the least supplier_id of the group) and group_size.
    """
    name = F.regexp_replace(F.lower("supplier_name"), r"[ \t\r\n]", "")
    email = F.regexp_replace(F.lower("contact_email"), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    phone = F.regexp_replace("contact_phone", "[^0-9]", "")
    values = F.create_map(F.lit("name"), name, F.lit("email"), F.when(email.rlike(EMAIL_PATTERN), email), F.lit("phone"), phone)
    traits = suppliers.select("supplier_id", F.explode(values).alias("kind", "value")).filter("value <> ''")
    # Everyone with a value is linked to the first of them, so a value that many share adds few links.
    first = traits.groupBy("kind", "value").agg(F.min("supplier_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    groups = connected_components(traits.join(first, ["kind", "value"]).select("supplier_id", "first"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("supplier_id"), F.col("component").alias("group_id"), "group_size")


def supplier_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the groups of probable duplicates to a review table and read it back."""
    suppliers = spark.read.parquet(table_path(sf_dir, "supplier_contacts"))
    return write_and_read_back(duplicate_groups(suppliers), f"{run_folder(spark, 'supplier_groups')}/review")
