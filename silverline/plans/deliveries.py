"""Load newly delivered batches into lasting tables, run after run.

Each table is defined with its required columns before its first load, and keeps
one version per loaded batch, so a run can tell which of the given batches it has
already. A run applies its new batches in one pass and names their versions last:
one that stopped midway can be repeated without loss or double loading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators.changes import (
    ConstraintViolation,
    VersionedTable,
    conform_schema,
    validate_batches,
    version_history,
)
from silverline.plans import routes, traffic
from silverline.session import run_folder
from silverline.sources.files import lookup_table

OUTCOMES = ("run int, table_name string, batch int, outcome string, inserted_rows bigint, updated_rows bigint, "
            "table_rows bigint")


def load_delivery(table: VersionedTable, name: str, delivery: DataFrame, run: int) -> DataFrame:
    """Merge the batches of a delivery that the table lacks, in ascending order; one log row per batch.

    A batch is rejected when its columns are not the table's by name, when a
    required column holds NULL, or when a key occurs twice in it. It is judged again
    whenever it is given.
    """
    schema = table.definition
    try:
        conform_schema(delivery.drop(*traffic.BATCH_COLUMNS), schema)
        report = validate_batches(delivery, "batch", table.keys, schema.fieldNames())
    except ConstraintViolation:
        report = delivery.select("batch").distinct().withColumn("accepted", F.lit(False))
    judged = report.select("batch", "accepted").orderBy("batch").collect()  # one row per batch
    known = table.loaded_batches()
    size = table.current().count() if known else 0
    table.load(delivery, "batch", [r.batch for r in judged if r.accepted and r.batch not in known])
    loaded = {b: v for b, v in table.loaded_batches().items() if b not in known}
    done = {r.version: r for r in version_history(table.log(list(loaded.values()))).collect()} if loaded else {}
    log = []
    for batch, _ in judged:
        inserted = updated = 0
        outcome = "skipped" if batch in known else "loaded" if batch in loaded else "rejected"
        if outcome == "loaded":
            counts = done[loaded[batch]]
            inserted, updated = counts.inserted_rows, counts.updated_rows
            size += inserted
        log.append((run, name, batch, outcome, inserted, updated, size))
    return lookup_table(table.spark, log, OUTCOMES)


def incremental_batch_load(spark: SparkSession, sf_dir: str, first_run_batches: int = 5) -> DataFrame:
    """Three runs over the traffic and route batches: the early ones, then all of them twice."""
    root = run_folder(spark, "deliveries")
    tables = [
        ("traffic", VersionedTable(spark, f"{root}/traffic", traffic.KEYS, traffic.VALUES, traffic.TRAFFIC_TABLE),
         traffic.read_batches(spark, sf_dir)),
        ("routes", VersionedTable(spark, f"{root}/routes", routes.KEYS, routes.VALUES, routes.ROUTE_TABLE),
         routes.read_batches(spark, sf_dir)),
    ]
    log = None
    for run in (1, 2, 3):
        for name, table, batches in tables:
            given = batches.filter(F.col("batch") <= first_run_batches) if run == 1 else batches
            part = load_delivery(table, name, given, run)
            log = part if log is None else log.union(part)
    return log
