"""Rules that must hold on odd input: strict JSON, guards, repeated merges and loads, k-means limits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from silverline import functions as S
from silverline.operators import changes, ml
from silverline.plans import launches
from silverline.session import spread


def test_only_exactly_one_standard_object_counts(spark):
    # Made-up texts for the test.
    good = ['{"id":1}', ' {"id":1}\n', "{}"]
    bad = ['{"id":1} xyz', '{"id":1}{"id":2}', "{'id':1}", '{"id":1},{"id":2}', '{"id":1}}', '{"id":1}],[', "[1]", "5", "", None,
           '{"id":NaN}', '{"id":1']
    df = spark.createDataFrame([(t, t in good) for t in good + bad], "t string, want boolean")
    assert df.filter(S.is_json_object("t") != F.col("want")).count() == 0
    assert df.filter(~F.col("want") & S.json_decode("t", "id INT").isNotNull()).count() == 0


def test_text_fields_come_from_json_strings(spark):
    df = spark.createDataFrame([('{"s":5,"p":7,"c":{"n":[true,"x"]},"g":"NaN"}',)], "t string")
    row = df.select(S.json_decode("t", "s STRING, p STRING, c STRUCT<n: ARRAY<STRING>>, g FLOAT", ["p"]).alias("r")).first().r
    assert (row.s, row.p, row.c.n, row.g) == (None, "7", [None, "x"], None)


def test_whole_numbers_only(spark):
    df = spark.createDataFrame([("12",), ("+07",), ("-3",), ("12d",), ("12f",), ("1e3",), ("1.5",)], "t string")
    assert [r.v for r in df.select(S.to_number_or_null("t").alias("v")).collect()] == [12, 7, -3, None, None, None, None]


def test_launch_times_are_iso_with_z(spark):
    texts = ["2022-01-02T22:30:00.123456Z", "2022-01-02T22:30Z", "2022-01-02T22:30:00+05:00", "TBD", "2022-01-02"]
    raw = spark.createDataFrame([(i, "n", t, None, None, None, None) for i, t in enumerate(texts)], launches.LAUNCH_FIELDS)
    seconds = [r.s for r in launches.launch_rows(raw).orderBy("flight_number").select(F.unix_seconds("date_utc").alias("s")).collect()]
    want = int(dt.datetime(2022, 1, 2, 22, 30, tzinfo=dt.timezone.utc).timestamp())
    assert seconds == [want, want, None, None, None]


def test_guard_fails_on_the_first_null(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    assert changes.guard_not_null(df.limit(1), ["k", "v"]).count() == 1
    with pytest.raises(Exception, match="NULL in a required column"):
        changes.guard_not_null(df, ["v"]).select("k").collect()


def test_repeating_a_merge_changes_nothing(spark, tmp_path):
    table = changes.VersionedTable(spark, str(tmp_path / "t"), ["k"], ["v"])
    table.merge(spark.createDataFrame([(1, 1), (2, 2)], "k int, v int"), 1, "2024-01-01")
    batch = spark.createDataFrame([(2, 3), (3, 3)], "k int, v int")
    seen = []
    for _ in range(2):
        table.merge(batch, 2, "2024-01-02")
        seen.append([sorted(map(tuple, f.collect())) for f in (table.log(), table.current(), table.history())])
    assert seen[0] == seen[1]
    assert [(r.inserted_rows, r.updated_rows) for r in table.history().collect()] == [(1, 1), (2, 0)]


def test_kmeans_reports_limits_and_empty_clusters(spark):
    df = spark.createDataFrame([([float(i), float(i * i % 7)],) for i in range(40)], "x array<double>")
    with pytest.raises(RuntimeError, match="after 0 steps"):
        ml.kmeans_cluster(df, "x", 3, refine_steps=0)
    with pytest.raises(ValueError, match="clusters that have rows"):
        ml.kmeans_cluster(spark.createDataFrame([([1.0],), ([1.0],)], "x array<double>"), "x", 3)


def test_rows_are_dealt_out_only_when_asked(spark):
    df = spark.range(10)
    assert spread(df) is df
    spark.conf.set("spark.silverline.scan.partitions", "7")
    try:
        assert spread(df, "id").rdd.getNumPartitions() == 7
    finally:
        spark.conf.unset("spark.silverline.scan.partitions")
