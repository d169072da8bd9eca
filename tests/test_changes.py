"""Keyed upserts, change feeds, snapshots and history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from silverline.operators import changes as CH

KEYS = ["site", "src"]
SCHEMA = "site int, src string, visits int, dur double"


def test_upsert_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a", 10, 1.0), (2, "a", 5, 2.0), (None, "a", 7, 7.0)], SCHEMA)
    source = spark.createDataFrame([(1, "a", 11, None), (3, "b", 1, 1.0), (None, "a", 8, 8.0)], SCHEMA)
    out = CH.upsert(target, source, KEYS, ["visits", "dur"]).collect()
    got = sorted((r.site or -1, r.src, r.visits, r.dur) for r in out)
    # The update to NULL is kept; NULL keys never match, so both NULL-key rows stay.
    assert got == [(-1, "a", 7, 7.0), (-1, "a", 8, 8.0), (1, "a", 11, None), (2, "a", 5, 2.0), (3, "b", 1, 1.0)]


def test_upsert_rejects_two_source_rows_for_one_key(spark):
    target = spark.createDataFrame([(1, "a", 10, 1.0)], SCHEMA)
    source = spark.createDataFrame([(1, "a", 11, 1.0), (1, "a", 12, 1.0)], SCHEMA)
    with pytest.raises(CH.ConstraintViolation):
        CH.upsert(target, source, KEYS, ["visits", "dur"])


def test_upsert_twice_equals_once(spark):
    target = spark.createDataFrame([(1, "a", 10, 1.0)], SCHEMA)
    source = spark.createDataFrame([(1, "a", 11, 2.0), (2, "b", 3, 3.0)], SCHEMA)
    once = CH.upsert(target, source, KEYS, ["visits", "dur"])
    twice = CH.upsert(once, source, KEYS, ["visits", "dur"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_require_not_null_and_conform_schema(spark):
    df = spark.createDataFrame([(1, "a", None, 1.0)], SCHEMA)
    with pytest.raises(CH.ConstraintViolation):
        CH.require_not_null(df, ["site", "visits"])
    from pyspark.sql.types import StructType
    target = StructType.fromDDL("site int, src string, visits int")
    with pytest.raises(CH.ConstraintViolation):
        CH.conform_schema(df, target)
    assert CH.conform_schema(df.drop("dur"), target).columns == ["site", "src", "visits"]


def test_change_feed_pairs_even_when_unchanged(spark):
    target = spark.createDataFrame([(1, "a", 10, 1.0)], SCHEMA)
    source = spark.createDataFrame([(1, "a", 10, 1.0), (2, "b", 3, 3.0)], SCHEMA)
    feed = CH.change_feed(target, source, KEYS, ["visits", "dur"], 2, "2024-01-01 00:00:00")
    kinds = sorted((r.site, r._change_type, r._commit_version) for r in feed.collect())
    assert kinds == [(1, "update_postimage", 2), (1, "update_preimage", 2), (2, "insert", 2)]


def _batches(spark):
    rows = [(1, 1, "a", 10, 1.0), (1, 2, "a", 5, 2.0),
            (2, 1, "a", 12, 1.5), (2, 3, "b", 1, 1.0),
            (3, 2, "a", 6, 2.5), (3, 3, "b", 1, 1.0), (3, 4, "c", 9, 9.0)]
    return spark.createDataFrame(rows, "batch int, " + SCHEMA)


def test_replay_equals_sequential_merges(spark, tmp_path):
    batches = _batches(spark)
    replayed = CH.VersionedTable(spark, str(tmp_path / "replay"), KEYS, ["visits", "dur"])
    replayed.load(batches, "batch", [1, 2, 3], at=F.lit("2024-01-01").cast("timestamp"))
    merged = CH.VersionedTable(spark, str(tmp_path / "merge"), KEYS, ["visits", "dur"])
    for v in (1, 2, 3):
        merged.merge(batches.filter(F.col("batch") == v).drop("batch"), v, "2024-01-01 00:00:00")
    cols = [*KEYS, "visits", "dur", "_change_type", "_commit_version"]
    assert sorted(replayed.log().select(*cols).collect()) == sorted(merged.log().select(*cols).collect())
    for v in (1, 2, 3):
        assert sorted(replayed.as_of(v).collect()) == sorted(merged.as_of(v).collect())
    assert sorted(merged.current().collect()) == sorted(replayed.current().collect())


def test_snapshot_and_history(spark, tmp_path):
    table = CH.VersionedTable(spark, str(tmp_path / "t"), KEYS, ["visits", "dur"])
    table.load(_batches(spark), "batch", [1, 2, 3])
    assert table.as_of(1).count() == 2 and table.as_of(2).count() == 3 and table.as_of(0).count() == 0
    hist = [(r.version, r.operation, r.inserted_rows, r.updated_rows) for r in table.history().collect()]
    assert hist == [(3, "merge", 1, 2), (2, "merge", 1, 1), (1, "write", 2, 0)]
    assert table.changes(3).filter("_change_type = 'update_preimage'").count() == 2


def test_validate_batches(spark):
    rows = [(1, 1, "a", 1), (1, 1, "a", 2), (2, 1, "a", None), (3, 1, "a", 1)]
    df = spark.createDataFrame(rows, "batch int, site int, src string, visits int")
    out = {r.batch: (r.row_count, r.null_rows, r.repeated_keys, r.accepted)
           for r in CH.validate_batches(df, "batch", KEYS, ["site", "src", "visits"]).collect()}
    assert out == {1: (2, 0, 1, False), 2: (1, 1, 0, False), 3: (1, 0, 0, True)}


def test_changes_per_version_with_a_single_version(spark):
    rows = spark.createDataFrame([(1, 1, "a", 10, 1.0)], "batch int, " + SCHEMA)
    assert CH.changes_per_version(rows, "batch", KEYS, ["visits", "dur"], []).count() == 0
    two = spark.createDataFrame([(1, 1, "a", 10, 1.0), (3, 1, "a", 12, 1.0), (1, 2, "b", 1, 1.0)],
                                "batch int, " + SCHEMA)
    out = {(r.batch, r.site): (r.after.visits, r.before.visits)
           for r in CH.changes_per_version(two, "batch", KEYS, ["visits", "dur"], [2, 3]).collect()}
    assert out == {(2, 1): (10, 10), (3, 1): (12, 10), (2, 2): (1, 1), (3, 2): (1, 1)}


def test_states_per_version_matches_snapshots(spark, tmp_path):
    table = CH.VersionedTable(spark, str(tmp_path / "t"), KEYS, ["visits", "dur"])
    table.load(_batches(spark), "batch", [1, 2, 3])
    posts = table.log().filter(F.col("_change_type") != "update_preimage")
    states = CH.states_per_version(posts, "_commit_version", KEYS, ["visits", "dur"], [1, 2, 3])
    for v in (1, 2, 3):
        got = states.filter(F.col("_commit_version") == v).drop("_commit_version")
        assert sorted(got.collect()) == sorted(table.as_of(v).collect())


def stop_last_load(root):
    """Leave the table as a load does that is stopped before it names its versions; returns the lost names."""
    names = max((root / "_versions").glob("part-*"), key=lambda p: p.stat().st_mtime_ns)
    names.unlink()


def test_stopped_load_is_not_read_and_can_be_repeated(spark, tmp_path):
    table = CH.VersionedTable(spark, str(tmp_path / "t"), KEYS, ["visits", "dur"])
    at = F.lit("2024-01-01").cast("timestamp")
    table.load(_batches(spark), "batch", [1], at)
    first = sorted(table.log().collect())
    table.load(_batches(spark), "batch", [2, 3], at)
    want = [sorted(f.collect()) for f in (table.log(), table.current(), table.history())]
    stop_last_load(tmp_path / "t")
    again = CH.VersionedTable(spark, str(tmp_path / "t"), KEYS, ["visits", "dur"])
    assert again.versions() == [1] and sorted(again.log().collect()) == first
    assert sorted(again.current().collect()) == sorted(again.as_of(1).collect())
    again.load(_batches(spark), "batch", [2, 3], at)
    assert [sorted(f.collect()) for f in (again.log(), again.current(), again.history())] == want


def test_withdrawn_batches_leave_the_table_as_if_never_delivered(spark, tmp_path):
    table = CH.VersionedTable(spark, str(tmp_path / "t"), KEYS, ["visits", "dur"])
    table.load(_batches(spark), "batch", [1, 2, 3])
    found = {(r.site, r.src): (r.action, r.visits) for r in table.withdraw(3).collect()}
    assert found == {(2, "a"): ("restore", 5), (3, "b"): ("restore", 1), (4, "c"): ("remove", 9)}
    without = CH.VersionedTable(spark, str(tmp_path / "w"), KEYS, ["visits", "dur"])
    without.load(_batches(spark), "batch", [1, 2])
    assert sorted(table.current().collect()) == sorted(without.current().collect()) == sorted(table.as_of(4).collect())
    assert table.as_of(3).count() == 4
    assert table.withdraw(3).count() == 0 and table.versions() == [1, 2, 3, 4]
    # Batch 1 set only one key that no later batch has.
    assert [(r.site, r.action) for r in table.withdraw(1).collect()] == [(2, "remove")]
    assert {r.site for r in table.current().collect()} == {1, 3}
    # A batch whose number is taken by now gets the next free version.
    table.load(spark.createDataFrame([(4, 9, "z", 1, 1.0)], "batch int, " + SCHEMA), "batch", [4])
    assert table.loaded_batches()[4] == 6 and table.current().count() == 3


def test_definition_refuses_missing_values(spark, tmp_path):
    from pyspark.sql.types import StructType

    required = StructType.fromDDL("site int not null, src string not null, visits int not null, dur double")
    table = CH.VersionedTable(spark, str(tmp_path / "t"), KEYS, ["visits", "dur"], required)
    bad = spark.createDataFrame([(1, 1, "a", None, 1.0)], "batch int, " + SCHEMA)
    with pytest.raises(Exception, match="NULL in a required column"):
        table.load(bad, "batch", [1])
    again = CH.VersionedTable(spark, str(tmp_path / "t"), KEYS, ["visits", "dur"])
    assert again.definition == required and again.versions() == []
    with pytest.raises(CH.ConstraintViolation):
        again.merge(spark.createDataFrame([(1, None, 2, 1.0)], SCHEMA), 1)
