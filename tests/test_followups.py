"""Duplicate groups, erasure, periods of validity, scores, hourly series and forecasts: laws and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from silverline.operators.ordering import share_scores
from silverline.operators.periods import PeriodTable
from silverline.plans import route_periods, routes, supplier_groups, suppliers, weather, weather_series
from tests.conftest import rows_of

START = dt.datetime(2026, 3, 1)


# -- suppliers entered more than once

def grouped(rows):
    """Groups by repeated comparison of everyone with everyone."""
    clean = {i: {("n", "".join(n.lower().split())) if n else None,
                 ("e", e.lower().strip()) if e and "@" in e else None,
                 ("p", "".join(c for c in p if c in "0123456789")) if p else None} - {None, ("n", ""), ("p", "")}
             for i, n, e, p, _ in rows}
    group = {i: i for i in clean}
    for _ in clean:
        for a in clean:
            for b in clean:
                if clean[a] & clean[b]:
                    group[a] = group[b] = min(group[a], group[b])
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    return [(i, g, sizes[g]) for i, g in group.items() if sizes[g] > 1]


def test_duplicate_groups_match_pairwise_comparison(spark):
    pick = random.Random(3)
    # Made-up suppliers for the test.
    rows = [(i, pick.choice([None, "", " \t", f"Acme {pick.randint(0, 30)}", f"ACME{pick.randint(0, 30)}\n"]),
             pick.choice([None, "broken", f" A{pick.randint(0, 30)}@x.org", f"a{pick.randint(0, 30)}@X.org "]),
             pick.choice([None, "none", f"+1 ({pick.randint(0, 40)})", f"1{pick.randint(0, 40)}"]), None) for i in range(60)]
    found = supplier_groups.duplicate_groups(spark.createDataFrame(rows, suppliers.SUPPLIERS))
    assert rows_of(found.collect()) == rows_of(grouped(rows))


def test_no_links_give_no_groups(spark):
    rows = [(1, "A", None, None, None), (2, "B", None, "", None)]
    assert supplier_groups.duplicate_groups(spark.createDataFrame(rows, suppliers.SUPPLIERS)).count() == 0


# -- erasure


def stored_text(root):
    return b"".join(f.read_bytes() for part in ("rows", "kept") for f in (root / part).rglob("*.parquet"))


# -- periods of validity

def test_periods_are_the_snapshots_and_loads_can_be_repeated(spark, sf_tiny, tmp_path):
    batches = routes.read_batches(spark, sf_tiny)
    root = str(tmp_path / "r")
    route_periods.load_route_periods(spark, batches.filter("batch <= 3"), root)
    table = route_periods.load_route_periods(spark, batches, root)
    before = rows_of(table.periods().collect())
    assert rows_of(route_periods.load_route_periods(spark, batches, root).periods().collect()) == before
    assert rows_of(route_periods.route_validity_periods(spark, sf_tiny).collect()) == before
    for version in (1, 4):
        assert rows_of(table.as_of(version).collect()) == rows_of(routes.route_snapshot_as_of(spark, sf_tiny, version).collect())


def test_equal_values_continue_a_period(spark, tmp_path):
    nan = float("nan")
    rows = [(1, 1, nan), (2, 1, nan), (3, 1, 2.0), (5, 1, nan), (3, 2, None), (4, 2, None)]
    schema = "batch int, k int, v double"
    df = spark.createDataFrame(rows, schema)
    table = PeriodTable(spark, str(tmp_path / "p"), ["k"], ["v"], df.drop("batch").schema)
    assert table.periods().count() == 0
    table.load(df.filter("batch < 4"), "batch", [1, 2, 3])
    # What a stopped load leaves behind is not read.
    df.selectExpr("k", "v", "batch as valid_from", "batch as valid_to").write.parquet(str(tmp_path / "p/closed/load=4"))
    table.load(df, "batch", [1, 2, 3, 4, 5])
    assert rows_of(table.periods().collect()) == rows_of([(1, nan, 1, 3), (1, 2.0, 3, 5), (1, nan, 5, None), (2, None, 3, None)])


# -- scores

@pytest.mark.parametrize("values", [[7], [1, 1, 1], list(range(11)), [3] * 9 + [1, 2, 9, 9], []])
def test_scores_are_rounded_up_shares(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id long, v int")
    found = {r.id: r.score for r in share_scores(df, {"score": "v"}, "id", 5).collect()}
    assert found == {i: -(-5 * sum(w <= v for w in values) // len(values)) for i, v in enumerate(values)}


# -- weather

def readings(spark, rows):
    return spark.createDataFrame(rows, "station string, observed timestamp, tmp double, dew double")


def test_short_gaps_are_filled_on_a_line(spark):
    def at(hours, minutes=0):
        return START + dt.timedelta(hours=hours, minutes=minutes)
    rows = [("a", at(0, 5), 1.0, 0.0), ("a", at(0, 50), 2.0, 1.0), ("a", at(3), 4.5, 0.5), ("a", at(4), 0.0, 0.0),
            ("a", at(29), 9.0, 9.0), ("b", at(1), 7.0, 7.0), ("b", None, 5.0, 5.0)]
    found = weather_series.hourly_series(readings(spark, rows)).collect()
    assert rows_of(found) == rows_of([
        ("a", at(0), 2, 1.5, 0.5), ("a", at(1), 0, 2.5, 0.5), ("a", at(2), 0, 3.5, 0.5), ("a", at(3), 1, 4.5, 0.5),
        ("a", at(4), 1, 0.0, 0.0), ("a", at(29), 1, 9.0, 9.0), ("b", at(1), 1, 7.0, 7.0)])


def test_forecast_continues_a_line_and_falls_back(spark):
    def on(day, tmp, station="a"):
        return (station, dt.datetime(2023, 12, 1) + dt.timedelta(days=day), tmp, 0.0)
    rows = [on(-4, 1.0), on(-3, 2.0), on(-1, 4.0), on(0, 9.0), on(60, 3.0), on(61, 8.0), on(5, 1.0, "new")]
    found = {(r.station, r.date): r.tmp_forecast for r in weather_series.temperature_forecast(readings(spark, rows)).collect()}
    day = dt.date(2023, 12, 1)
    want = {("a", day): 5.0, ("a", day + dt.timedelta(60)): 9.0, ("a", day + dt.timedelta(61)): 3.0, ("new", day + dt.timedelta(5)): None}
    assert {k: v and round(v, 9) for k, v in found.items()} == want


def test_forecast_beats_the_last_day_and_ignores_what_follows(spark, sf_small):
    clean = weather.clean_observations(weather.read_readings(spark, sf_small)).select("station", "observed", "tmp", "dew").cache()
    found = {(r.station, r.date): r for r in weather_series.temperature_forecast(clean, "2023-11-30").collect()}
    day = dt.timedelta(days=1)
    pairs = [(r, found[s, d - day].tmp_mean) for (s, d), r in found.items() if r.tmp_forecast is not None and (s, d - day) in found]
    off = sum(abs(r.tmp_forecast - r.tmp_mean) for r, _ in pairs)
    assert len(pairs) >= 20 and off <= 0.8 * sum(abs(last - r.tmp_mean) for r, last in pairs)
    cut = dt.date(2023, 12, 15)
    changed = clean.withColumn("tmp", F.when(F.col("observed") >= F.lit(cut), F.col("tmp") + 50).otherwise(F.col("tmp")))
    for r in weather_series.temperature_forecast(changed, "2023-11-30").collect():
        if r.date <= cut:
            assert r.tmp_forecast == found[r.station, r.date].tmp_forecast
