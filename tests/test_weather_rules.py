"""Weather cleaning rules on hand-built readings, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from silverline.plans import weather, weather_series

COLUMNS = weather.RAW_COLUMNS


def _row(observed, tmp, dew, slp="10132,1", station="00000000001"):
    values = {c: "x" for c in COLUMNS}
    values.update(station=station, observed=observed, tmp=tmp, dew=dew, slp=slp)
    return tuple(values[c] for c in COLUMNS)


# Made-up station readings for the test.
ROWS = [
    _row("2024-01-01T06:00:00", "+0123,1", "-0032,1"),   # kept
    _row("2024-01-01T06:00:00", "+0123,5", "-0032,1"),   # differs only in the tmp flag: collapses
    _row("2024-01-01T06:00:00", "+0123,1", "-0032,1"),   # exact copy: collapses
    _row("2024-01-02T06:00:00", "+9999,9", "-0032,1"),   # missing tmp: dropped
    _row("2024-01-02T07:00:00", "+0100,1", "+9999,9"),   # missing dew: dropped
    _row("2024-01-03T06:00:00", "bad,1", "+0010,1"),     # junk: dropped
    _row("2024-01-03T07:00:00", "nan,1", "+0010,1"),     # nan: dropped
    _row("2024-01-03T08:00:00", "+12", "+0010,1"),       # too short: dropped
    _row("not-a-date", "+0050,1", "+0010,1"),            # unparsable time: kept with NULL
    _row("2024-01-07T23:00:00", "-0005,1", "+0005,1", slp="99999,9"),  # a Sunday
]


def test_cleaning_rules(spark):
    raw = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in COLUMNS))
    clean = weather.clean_observations(raw).collect()
    got = sorted((r.observed is None, r.tmp, r.dew, r.temp_dew_diff, r.slp) for r in clean)
    assert got == sorted([(False, 12.3, -3.2, 12.3 - -3.2, "10132,1"),
                          (True, 5.0, 1.0, 5.0 - 1.0, "10132,1"),
                          (False, -0.5, 0.5, -0.5 - 0.5, "99999,9")])
    counts = weather.sentinel_count(raw, {"slp_missing_rows": ("slp", "99999,9"),
                                          "tmp_missing_rows": ("tmp", "+9999,9"),
                                          "dew_missing_rows": ("dew", "+9999,9")}).first()
    assert tuple(counts) == (10, 1, 1, 1)


def test_weekday_report_has_every_day(spark):
    raw = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in COLUMNS))
    report = {r.day_of_week: r for r in weather.weather_report(raw).collect()}
    assert list(report) and len(report) == 7
    assert report["Monday"].tmp_mean == 12.3 and report["Sunday"].tmp_min == -0.5
    assert report["Tuesday"].tmp_mean is None and report["Tuesday"].temp_dew_ratio is None
    assert report["Monday"].temp_dew_ratio == 12.3 / -3.2
    station = weather.weekday_report(weather.clean_observations(raw), by=["station"])
    assert station.count() == 7 and station.filter(F.col("tmp_mean").isNotNull()).count() == 2
    assert dt.date(2024, 1, 7).isoweekday() == 7


@pytest.mark.parametrize("job", [weather_series.weather_hourly_series, weather.weather_station_weekday_report])
def test_reports_shuffle_only_what_they_need(spark, sf_tiny, capsys, job):
    job(spark, sf_tiny).explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("station_name" in line for line in exchanges)


def test_readings_that_differ_in_any_column_count(spark):
    # Made-up readings: copies of one, and others that differ from it in a single column, once by a missing value.
    first = _row("2024-01-01T06:00:00", "+0100,1", "+0050,1")
    others = [tuple(v if c == other else x for c, x in zip(COLUMNS, first)) for other in ("source", "wnd", "vis") for v in ("y", "", None)]
    raw = spark.createDataFrame([first, first, *others, *others, _row("not-a-date", "+0100,1", "+0050,1")], ", ".join(f"{c} string" for c in COLUMNS))
    narrow = weather.clean_observations(raw, weather.MEASURED)
    assert narrow.count() == weather.clean_observations(raw).count() == 11
    report = [weather.weekday_report(clean, by=["station"]).sort("day_order").collect()
              for clean in (narrow, weather.clean_observations(raw))]
    assert report[0] == report[1] and report[0][0].tmp_mean == 10.0
    assert [(r.readings, r.tmp, r.dew) for r in weather_series.hourly_series(narrow).collect()] == [(10, 10.0, 5.0)]
