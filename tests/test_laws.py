"""Laws for jobs whose output has open values (commit times, generated ids, JSON layout)."""

from __future__ import annotations

from pyspark.sql import functions as F

from silverline.plans import photos, routes


def test_route_change_feed_matches_history_and_snapshots(spark, sf_small):
    feed = routes.route_change_feed(spark, sf_small).cache()
    hist = {r.version: (r.inserted_rows, r.updated_rows) for r in routes.route_version_history(spark, sf_small).collect()}
    counts = {r._commit_version: (r.ins, r.upd) for r in feed.groupBy("_commit_version").agg(
        F.count_if(F.col("_change_type") == "insert").alias("ins"),
        F.count_if(F.col("_change_type") == "update_postimage").alias("upd")).collect()}
    assert counts == hist
    assert feed.filter("_change_type = 'update_preimage'").count() == \
        feed.filter("_change_type = 'update_postimage'").count()
    versions = sorted(hist)
    cols = [*routes.KEYS, *routes.VALUES]
    for previous, version in zip(versions, versions[1:]):
        pre = feed.filter((F.col("_commit_version") == version) & (F.col("_change_type") == "update_preimage"))
        state = routes.route_snapshot_as_of(spark, sf_small, previous)
        assert pre.select(*cols).subtract(state.select(*cols)).count() == 0
    assert routes.route_snapshot_as_of(spark, sf_small, versions[-1]).count() == \
        routes.route_current_state(spark, sf_small).count()
