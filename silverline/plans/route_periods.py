"""The route table's history as periods of validity: which values held when, and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline.operators.changes import accepted_rows, conform_schema, validate_batches
from silverline.operators.periods import PeriodTable
from silverline.plans.routes import ACCEPTED_ROWS_SQL, KEYS, REQUIRED, ROUTE_TABLE, VALUES, read_batches
from silverline.session import run_folder
from silverline.sources.files import write_and_read_back


def load_route_periods(spark: SparkSession, batches: DataFrame, root: str) -> PeriodTable:
    """Validate the batches and apply the accepted ones that are new to the stored periods."""
    conform_schema(batches.drop("batch"), ROUTE_TABLE)
    table = PeriodTable(spark, f"{root}/route_periods", KEYS, VALUES, ROUTE_TABLE)
    report = write_and_read_back(validate_batches(batches, "batch", KEYS, REQUIRED), f"{root}/batch_outcomes")
    accepted = [r.batch for r in report.filter("accepted").select("batch").collect()]
    table.load(accepted_rows(batches, report, "batch"), "batch", accepted)
    return table


def route_validity_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each route's values with the version that brought them and the one that replaced them."""
    table = load_route_periods(spark, read_batches(spark, sf_dir), run_folder(spark, "route_periods"))
    return table.periods().select(*KEYS, *VALUES, "valid_from", "valid_to")


# Check SQL (DuckDB, tables as views under their names).
VALIDITY_PERIODS_SQL = f"""
WITH a AS (SELECT *, {{'a': route_version, 'b': count_vehicles, 'c': timetables_id, 'd': sum_delay, 'e': mean_delay}} AS v
           FROM ({ACCEPTED_ROWS_SQL}) x),
p AS (SELECT *, lag(v) OVER w AS before, row_number() OVER w AS n FROM a
      WINDOW w AS (PARTITION BY route_id, vehicle_type ORDER BY batch)),
s AS (SELECT * FROM p WHERE n = 1 OR v IS DISTINCT FROM before)
SELECT route_id, vehicle_type, route_version, count_vehicles, timetables_id, sum_delay, mean_delay,
       CAST(batch AS INTEGER) AS valid_from,
       CAST(lead(batch) OVER (PARTITION BY route_id, vehicle_type ORDER BY batch) AS INTEGER) AS valid_to
FROM s
"""
