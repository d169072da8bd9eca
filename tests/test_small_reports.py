"""Reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from silverline.plans import launches, payments, photos, routes, suppliers, traffic, vehicles, weather

DAY, NEXT = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def found(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_refunds_leave_out_users_without_any(spark):
    rows = [(1, Decimal("-5.00"), 5.5 * -1), (1, Decimal("20.00"), 20.0), (1, Decimal("-1.00"), None), (2, Decimal("3.00"), 3.0),
            (3, Decimal("-2.00"), None), (4, None, None)]
    df = spark.createDataFrame(rows, "user_id long, amount decimal(12,2), amount_usd double")
    assert found(payments.refunds_per_user(df)) == {(1, 2, Decimal("-5.50"), Decimal("14.50")), (3, 1, None, None)}


def test_currency_codes_are_shares_of_their_day(spark):
    rows = [(DAY, "EUR"), (DAY, "EUR"), (DAY, "eur"), (DAY, None), (NEXT, "EUR")]
    assert found(payments.currency_mix(spark.createDataFrame(rows, "txn_date date, currency string"))) == {
        (DAY, "EUR", 2, 50.0), (DAY, "eur", 1, 25.0), (DAY, None, 1, 25.0), (NEXT, "EUR", 1, 100.0)}


def test_vehicle_types_and_speeding(spark):
    rows = [("A", 8, "truck", DAY, 91), ("A", 8, "truck", DAY, 90), ("A", 8, None, DAY, 120), ("A", 8, "car", NEXT, 10),
            ("A", None, "car", None, 95), ("B", 8, "car", DAY, 0)]
    silver = spark.createDataFrame(rows, "city string, hour int, vehicle_type string, date date, speed long")
    assert found(vehicles.type_mix_by_hour(silver)) == {
        ("A", 8, "truck", 2, 50.0), ("A", 8, None, 1, 25.0), ("A", 8, "car", 1, 25.0), ("A", None, "car", 1, 100.0), ("B", 8, "car", 1, 100.0)}
    assert found(vehicles.speeding_by_city(silver)) == {
        ("A", DAY, 3, 2, 200 / 3), ("A", NEXT, 1, 0, 0.0), ("A", None, 1, 1, 100.0), ("B", DAY, 1, 0, 0.0)}


def test_rockets_without_crewed_launches_have_no_crewed_rate(spark):
    rows = [("r", True, ["x"]), ("r", False, ["x", "y"]), ("r", True, []), ("r", None, None), ("s", True, None)]
    df = spark.createDataFrame(rows, "rocket string, success boolean, crew array<string>")
    assert found(launches.rocket_success(df)) == {("r", 4, 2, 2, 1, 50.0, 50.0), ("s", 1, 1, 0, 0, 100.0, None)}


def test_domains_of_valid_addresses_only(spark):
    rows = [("a@X.org",), ("b.c+d@x.ORG\n",), ("e@x.org ",), ("no address",), ("f@y",), (None,), ("g@y.co.uk",)]
    assert found(suppliers.email_domains(spark.createDataFrame(rows, "contact_email string"))) == {("x.org", 2), ("y.co.uk", 1)}


def test_station_coverage_and_hourly_profile(spark):
    rows = [("s", "2025-12-31T23:00:00", "+0100,1", "+0050,1"), ("s", "2025-12-30T23:59:59", "+0111,1", "-0050,1"),
            ("s", "2025-12-31T23:00:00", "+9999,9", "+0050,1"), ("s", "2026-01-01T00:00:00", "+0020,1", "+0010,1"),
            ("s", "some day", "+0100,1", "+0050,1"), ("t", "2026-01-01T00:00:00", "+9999,9", "+9999,9")]
    raw = spark.createDataFrame(rows, "station string, observed string, tmp string, dew string")
    coverage = {(r.station, r.year): (r.raw_rows, r.clean_rows, r.kept_percent) for r in weather.station_coverage(raw).collect()}
    assert coverage == {("s", 2025): (3, 2, 200 / 3), ("s", 2026): (1, 1, 100.0), ("s", None): (1, 1, 100.0), ("t", 2026): (1, 0, 0.0)}
    assert found(weather.hourly_profile(weather.clean_observations(raw))) == {("s", 23, 10.55, 0.0), ("s", 0, 2.0, 1.0)}


def test_cameras_and_missing_sols(spark):
    rows = [("R", "MAST", 3, NEXT), ("R", "mast", 6, DAY), ("R", "MAST", 1, None), ("R", "MAST", 3, DAY), ("S", "MAST", 9, DAY)]
    silver = spark.createDataFrame(rows, "rover_name string, camera_name string, sol int, earth_date date")
    assert found(photos.camera_first_seen(silver)) == {("MAST", 4, 1, 9, DAY, NEXT), ("mast", 1, 6, 6, DAY, DAY)}
    assert found(photos.sol_gaps(silver)) == {("R", 2), ("R", 4), ("R", 5)}


def test_shares_follow_the_table_after_each_batch(spark, tmp_path):
    rows = [(1, 1, "ads", 30, 1.0), (1, 2, "mail", 10, 1.0), (2, 1, "ads", 10, 1.0), (3, 2, "ads", 20, 1.0)]
    df = spark.createDataFrame([(*r, NOON) for r in rows],
                               "batch int, site_id long, traffic_source string, visits int, avg_duration float, loaded_at timestamp")
    df.write.parquet(f"{tmp_path}/site_traffic.parquet")
    shares = found(traffic.traffic_source_share(spark, str(tmp_path)))
    first = min(version for version, *_ in shares)
    assert {(v - first, *rest) for v, *rest in shares} == {
        (0, "ads", 30, 75.0), (0, "mail", 10, 25.0), (1, "ads", 10, 50.0), (1, "mail", 10, 50.0), (2, "ads", 30, 75.0), (2, "mail", 10, 25.0)}


def test_route_delays_after_each_batch(spark, tmp_path):
    rows = [(1, 1, 5, "bus", 2.0), (1, 2, 4, "tram", 50.0), (2, 1, 7, "bus", 60.5), (2, 3, 1, "bus", 70.0), (3, 2, 4, "tram", 1.0)]
    df = spark.createDataFrame([(b, r, 1, n, kind, 9, mean * n, mean) for b, r, n, kind, mean in rows],
                               "batch int, route_id long, route_version int, count_vehicles int, vehicle_type string, "
                               "timetables_id long, sum_delay float, mean_delay float")
    table = routes.load_routes(spark, df, f"{tmp_path}/routes")
    first, second, third = table.versions()
    trend = {(r.version, r.route_id): (r.count_vehicles_change, r.mean_delay_change) for r in routes.delay_trend(table, table.versions()).collect()}
    assert trend == {(second, 1): (2, 58.5), (second, 2): (0, 0.0), (third, 1): (0, 0.0), (third, 2): (0, -49.0), (third, 3): (0, 0.0)}
    late = found(routes.late_vehicle_types(table, table.versions(), minutes=40))
    assert late == {(first, "bus", 0), (first, "tram", 1), (second, "bus", 2), (second, "tram", 1), (third, "bus", 2), (third, "tram", 0)}
