"""Payment and vehicle rules on hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from silverline.plans import payments, vehicles

D = dt.date(2024, 12, 30)


def test_payment_rules(spark):
    # Made-up card payments for the test.
    rows = [(1, 7, Decimal("10.00"), "EUR", D), (2, 7, Decimal("-5.00"), "USD", D),
            (3, 7, None, "CHF", D), (4, 8, Decimal("3.00"), "eur", D), (5, 8, Decimal("1.00"), None, D),
            (6, 9, Decimal("2.50"), "JPY", dt.date(2024, 12, 1)), (1, 7, Decimal("10.00"), "EUR", D)]
    df = spark.createDataFrame(rows, payments.PAYMENTS)
    usd = {(r.transaction_id, r.amount_usd) for r in payments.to_usd(df).collect()}
    assert usd == {(1, Decimal("11.00")), (2, Decimal("-5.00")), (3, None), (4, None), (5, None),
                   (6, Decimal("0.02"))}
    reasons = sorted((r.transaction_id, r.reason) for r in payments.unconvertible(df).collect())
    # A NULL amount wins over an unknown currency; lower-case and NULL codes have no rate.
    assert reasons == [(3, "null_amount"), (4, "unknown_currency"), (5, "unknown_currency")]
    spend = dict(payments.spend_per_user(payments.to_usd(df), payments.REPORT_DATES).collect())
    # The repeated payment counts twice; a user with only unconvertible rows gets NULL.
    assert spend == {7: Decimal("17.00"), 8: None}
    refunds = payments.refunds_per_user(payments.to_usd(df)).collect()
    assert [(r.user_id, r.refunds, r.refunded_usd) for r in refunds] == [(7, 1, Decimal("-5.00"))]


def test_vehicle_rules(spark):
    # Made-up roadside observations for the test.
    rows = [("2025-03-01 08:15:00", "Tessa", "m", 0, "A"), ("2025-03-01 08:15:00", "Tessa", "m", 0, "A"),
            ("2025-03-01 08:20:00", "Nimbo", "m", 200, "A"), ("2025-03-01 08:25:00", None, "m", 100, "A"),
            ("2025-03-01 09:00:00", "Haulon", "m", 201, "A"), ("2025-03-01 09:05:00", "Busola", "m", -1, "A"),
            ("2025-03-01 09:10:00", "busola", "m", None, "A"), ("03/01/2025 09:10", "Metrix", "m", 50, "B")]
    df = spark.createDataFrame(rows, "observed string, brand string, model string, speed long, city string")
    silver = vehicles.to_silver(df)
    got = sorted((r.brand or "", r.speed, r.vehicle_type, r.hour) for r in silver.collect())
    assert got == [("", 100, "unknown", 8), ("Metrix", 50, "public", None), ("Nimbo", 200, "unknown", 8),
                   ("Tessa", 0, "personal", 8)]
    daily = {(r.city, r.date): (r.average_speed, r.vehicle_count)
             for r in vehicles.daily_city_speed(silver).collect()}
    assert daily == {("A", dt.date(2025, 3, 1)): (100.0, 2), ("B", None): (50.0, 1)}
    peaks = {r.city: (r.peak_hour, r.vehicle_count) for r in vehicles.peak_hours(
        vehicles.hourly_city_counts(silver)).collect()}
    assert peaks == {"A": (8, 2)}
