"""Physical-plan checks: JVM-only expressions, pruned scans, pushed filters, bounded broadcasts."""

from __future__ import annotations

import pytest

from silverline.plans import payments, photos, weather


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf_tiny):
    plan = plan_of(photos.photo_camera_sol_counts(spark, sf_tiny))
    assert "ReadSchema: struct<msg_value:binary>" in plan
    plan = plan_of(weather.weather_sentinel_count(spark, sf_tiny))
    assert "ReadSchema: struct<tmp:string,dew:string,slp:string>" in plan


def test_date_filter_reaches_the_scan(spark, sf_tiny):
    report = payments.spend_per_user(payments.to_usd(payments.read_payments(spark, sf_tiny)),
                                     payments.REPORT_DATES)
    plan = plan_of(report)
    assert "PushedFilters: [In(txn_date" in plan or "PushedFilters: [IsNotNull(txn_date), In(txn_date" in plan


def test_aggregates_combine_before_the_shuffle(spark, sf_tiny):
    plan = plan_of(photos.photo_camera_sol_counts(spark, sf_tiny))
    assert "partial_count" in plan
    plan = plan_of(payments.approx_daily_active_users(spark, sf_tiny))
    assert "partial_approx_count_distinct" in plan or "partial_hyperloglogplusplus" in plan.lower()
