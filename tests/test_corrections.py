"""Jobs that follow up, correct or set aside data: hand-worked cases, stops and restarts."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from silverline.operators.quality import load_checked
from silverline.plans import photo_catalogue, suppliers, traffic
from tests.conftest import rows_of

START = dt.datetime(2026, 3, 1, 12)


def readings_of(spark, rates, patient="1", step=3600):
    rows = [(patient, r, START + dt.timedelta(seconds=step * i)) for i, r in enumerate(rates) if r]
    return spark.createDataFrame(rows, "patient_id string, heart_rate int, measured_at timestamp")


def plain_episodes(rates, step=3600):
    """Runs outside 60 to 100 in a list of hourly heart rates."""
    found, run = [], []
    at = [START + dt.timedelta(seconds=step * i) for i in range(len(rates))]
    for i, rate in enumerate([*rates, None]):
        if rate is not None and not 60 <= rate <= 100:
            run.append(i)
        elif run:
            values = [rates[j] for j in run]
            found.append((at[run[0]], at[run[-1]], at[i] if rate is not None else None, len(run), min(values), max(values)))
            run = []
    return found


def test_withdrawal_gives_the_table_without_the_batch(spark, sf_tiny):
    changes = {(r.site_id, r.traffic_source): r for r in traffic.traffic_batch_withdrawal(spark, sf_tiny).collect()}
    table = {(r.site_id, r.traffic_source): (r.visits, r.avg_duration) for r in traffic.traffic_upsert(spark, sf_tiny).collect()}
    for key, change in changes.items():
        if change.action == "remove":
            assert table.pop(key) == (change.visits, change.avg_duration)
        else:
            table[key] = (change.visits, change.avg_duration)
    accepted = {r.batch for r in traffic.traffic_validated_load(spark, sf_tiny).filter("accepted").collect()} - {5}
    want = {}
    for row in traffic.read_batches(spark, sf_tiny).orderBy("batch").collect():
        if row.batch in accepted:
            want[row.site_id, row.traffic_source] = (row.visits, row.avg_duration)
    assert changes and table == want


def test_rejected_batch_has_nothing_to_withdraw(spark, sf_tiny):
    assert traffic.traffic_batch_withdrawal(spark, sf_tiny, 4).count() == 0


def test_each_supplier_is_clean_or_in_quarantine(spark, sf_small, tmp_path):
    rows = spark.read.parquet(f"{sf_small}/supplier_contacts.parquet")
    clean, quarantine = load_checked(rows, suppliers.supplier_rules(), str(tmp_path / "s"))
    assert rows_of(clean.union(quarantine.drop("failures")).collect()) == rows_of(rows.collect())
    failed = {r.column: r["count"] for r in quarantine.select(F.inline("failures")).groupBy("column").count().collect()}
    assert failed == {r.column: r.unexpected_count for r in suppliers.supplier_report(rows).collect() if r.unexpected_count}
    assert clean.count() and all(r.unexpected_count == 0 for r in suppliers.supplier_report(clean).collect())
    # A later delivery without faults empties the quarantine.
    _, quarantine = load_checked(spark.createDataFrame(clean.limit(3).collect(), rows.schema),
                                 suppliers.supplier_rules(), str(tmp_path / "s"))
    assert quarantine.count() == 0


def test_export_digests_match_and_the_secret_stays_hidden(spark):
    rows = [(1, "Ann", "ann@x.org", None, ""), (2, "ann@x.org", "Zoë\n", " Ann", "Ann")]  # made up for the test
    df = spark.createDataFrame(rows, suppliers.SUPPLIERS)
    out = suppliers.anonymised(df, suppliers.PERSONAL_COLUMNS, "hidden-pepper")
    want = [(r[0], *(None if v is None else hashlib.sha256(("hidden-pepper" + v).encode()).hexdigest() for v in r[1:])) for r in rows]
    assert rows_of(out.collect()) == rows_of(want)
    plan = out._jdf.queryExecution()
    assert "pepper" not in plan.toString() + plan.stringWithStats() + plan.executedPlan().treeString()


def reply(request, minute, cameras, day="2022-01-01", status=200):
    photos = [{"id": i, "camera": {"name": c} if c else None, "rover": {"status": "active"}} for i, c in enumerate(cameras)]
    return (request, "spirit", day, status, START + dt.timedelta(minutes=minute), json.dumps({"photos": photos}))


def message(offset, photo, sol, **more):
    value = json.dumps({"id": photo, "sol": sol, **more}).encode() if photo != "bad" else b"{"
    return (offset, b"1", value, "rover-photos", 0, START + dt.timedelta(minutes=offset))


def test_catalogue_keeps_the_latest_record_and_grows_a_column(spark, tmp_path):
    source = str(tmp_path / "in")
    catalogue = photo_catalogue.PhotoCatalogue(spark, str(tmp_path / "t"))

    def deliver(*messages):
        spark.createDataFrame(list(messages), photo_catalogue.MESSAGE_LOG).write.mode("append").parquet(source)

    def refresh(table):
        table.refresh(spark.readStream.schema(photo_catalogue.MESSAGE_LOG).parquet(source))
        return {r.id: r.asDict() for r in table.current().collect()}

    deliver(message(5, 1, 10, img_src="x"), message(2, 1, 9), message(3, 2, 7), message(4, None, 7), message(6, "bad", 0))
    found = refresh(catalogue)
    assert {i: (r["sol"], r["img_src"]) for i, r in found.items()} == {1: (10, "x"), 2: (7, None)}
    assert "sample_type" not in found[1]
    assert refresh(catalogue) == found
    deliver(message(9, 2, 8, sample_type="full"), message(1, 1, 3), message(8, 3, 1))
    # A run that stops before it names its merge is repeated by the next one.
    want = refresh(catalogue)
    max((tmp_path / "t" / "merged").glob("part-*"), key=lambda p: p.stat().st_mtime_ns).unlink()
    again = refresh(photo_catalogue.PhotoCatalogue(spark, str(tmp_path / "t")))
    assert again == want
    assert {i: (r["sol"], r["sample_type"]) for i, r in want.items()} == {1: (10, None), 2: (8, "full"), 3: (1, None)}
    assert want[1]["first_published_at"] == START + dt.timedelta(minutes=1)


def test_catalogue_reduces_arrivals_once(spark, tmp_path, monkeypatch):
    source = str(tmp_path / "in")
    table = photo_catalogue.PhotoCatalogue(spark, str(tmp_path / "t"))
    reduced = []
    newest = photo_catalogue.newest_records
    monkeypatch.setattr(photo_catalogue, "newest_records", lambda records: reduced.append(records) or newest(records))
    # Made-up messages: copies of one photo, within an arrival and across two.
    for times, sols in enumerate(((4, 6, 5), (2, 9)), 1):
        sent = [message(sol, 1, sol) for sol in sols] * 2
        spark.createDataFrame(sent, photo_catalogue.MESSAGE_LOG).write.mode("append").parquet(source)
        table.refresh(spark.readStream.schema(photo_catalogue.MESSAGE_LOG).parquet(source))
        found = [(r.id, r.sol, r.first_published_at) for r in table.current().collect()]
        assert found == [(1, max(sols), START + dt.timedelta(minutes=min(sols)))]
        assert len(reduced) == times


def test_catalogue_goes_on_from_merges_listed_without_their_folder(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "t")
    table = photo_catalogue.PhotoCatalogue(spark, root)
    # A made-up catalogue after micro-batches 0 to 3, and a later micro-batch whose merge was stopped.
    old = [(photo, 1, photo, START, START) for photo in (1, 2)]
    stored = spark.createDataFrame(old, "id long, sol int, msg_offset long, first_published_at timestamp, published_at timestamp")
    stored.write.parquet(f"{root}/state/v=3")
    spark.range(3, 4).toDF("epoch").write.parquet(f"{root}/merged")
    assert sorted((r.id, r.sol) for r in table.current().collect()) == [(1, 1), (2, 1)]
    stored.filter("id = 2").withColumns({"sol": F.lit(8), "msg_offset": F.lit(9).cast("long")}).write.parquet(f"{root}/arrivals/epoch=5")
    os.makedirs(source)
    for _ in range(2):
        table.refresh(spark.readStream.schema(photo_catalogue.MESSAGE_LOG).parquet(source))
        assert sorted((r.id, r.sol) for r in table.current().collect()) == [(1, 1), (2, 8)]
    merges = spark.read.schema("epoch long, state long").parquet(f"{root}/merged").sort("epoch")
    assert [tuple(r) for r in merges.collect()] == [(3, None), (5, 4)]
