"""Deliveries loaded run after run against the one-pass loads of the same batches."""

from __future__ import annotations

from silverline.operators.changes import VersionedTable
from silverline.plans import deliveries, traffic
from tests.conftest import rows_of


def test_runs_load_each_accepted_batch_once(spark, sf_tiny):
    log = [r.asDict() for r in deliveries.incremental_batch_load(spark, sf_tiny).collect()]
    accepted = {(n, r["batch"]) for n, job in (("traffic", traffic.traffic_validated_load),)
                for r in job(spark, sf_tiny).filter("accepted").collect()}
    loaded = [(r["table_name"], r["batch"]) for r in log if r["outcome"] == "loaded"]
    assert len(loaded) == len(set(loaded)) and {x for x in loaded if x[0] == "traffic"} == accepted
    assert {r["outcome"] for r in log if r["run"] == 3} == {"skipped", "rejected"}
    assert all(r["batch"] <= 5 for r in log if r["run"] == 1)
    last = [r["table_rows"] for r in log if r["table_name"] == "traffic"][-1]
    assert last == traffic.traffic_upsert(spark, sf_tiny).count()


def test_stopped_run_is_repeated_and_odd_columns_are_rejected(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), traffic.KEYS, traffic.VALUES, traffic.TRAFFIC_TABLE)
    rows = [(1, 1, "ad", 5, 1.0), (1, 2, "ad", 6, 1.0), (2, 2, "ad", 7, 1.0), (2, 3, "ad", 8, 1.0)]
    batches = spark.createDataFrame(rows, "batch int, site_id long, traffic_source string, visits int, avg_duration float")
    first = deliveries.load_delivery(table, "traffic", batches, 1)
    assert [(r.outcome, r.inserted_rows, r.updated_rows, r.table_rows) for r in first.collect()] == \
        [("loaded", 2, 0, 2), ("loaded", 1, 1, 3)]
    before = rows_of(table.current().collect())
    again = deliveries.load_delivery(table, "traffic", batches, 2)
    assert [r.outcome for r in again.collect()] == ["skipped", "skipped"]
    odd = batches.filter("batch = 2").selectExpr("3 batch", "site_id", "traffic_source", "visits", "1 other")
    assert deliveries.load_delivery(table, "traffic", odd, 3).first().outcome == "rejected"
    assert rows_of(table.current().collect()) == before
