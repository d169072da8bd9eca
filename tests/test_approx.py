"""Approximate jobs against exact brute-force answers on the same rows."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from silverline.plans import payments, photos, vehicles


@pytest.fixture(params=["sf0.01", "odd"])
def sf_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_daily_active_users_within_five_percent(spark, sf_dir):
    est = {r.txn_date: (r.transactions, r.active_users_estimate)
           for r in payments.approx_daily_active_users(spark, sf_dir).collect()}
    exact = {r.txn_date: (r.n, r.d) for r in payments.read_payments(spark, sf_dir).groupBy("txn_date")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("d")).collect()}
    assert est.keys() == exact.keys()
    for day, (n, d) in exact.items():
        assert est[day][0] == n and abs(est[day][1] - d) <= 0.05 * d


def test_distinct_photos_within_five_percent(spark, sf_dir):
    est = {r.camera_name: (r.photos, r.distinct_photos_estimate)
           for r in photos.approx_distinct_photos_per_camera(spark, sf_dir).collect()}
    silver = photos.batch_silver(spark, sf_dir)
    exact = {r.camera_name: (r.n, r.d) for r in silver.groupBy("camera_name")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("d")).collect()}
    assert est.keys() == exact.keys()
    for cam, (n, d) in exact.items():
        assert est[cam][0] == n and abs(est[cam][1] - d) <= 0.05 * d


def _rank_ok(values, chosen, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == chosen]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_speed_quantiles_rank(spark, sf_dir):
    silver = vehicles.to_silver(vehicles.read_sightings(spark, sf_dir))
    groups = {r.city: r.v for r in silver.groupBy("city").agg(F.collect_list("speed").alias("v")).collect()}
    for r in vehicles.speed_quantiles(silver).collect():
        assert r.observations == len(groups[r.city])
        assert _rank_ok(groups[r.city], r.p50_speed, 0.5) and _rank_ok(groups[r.city], r.p90_speed, 0.9)
