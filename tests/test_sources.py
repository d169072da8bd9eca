"""Readers, writers and message logs, by round trips through a temporary folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import StructType

from silverline.operators.changes import evolve_schema
from silverline.operators.cleaning import cast_columns, filter_flag
from silverline.plans import places
from silverline.sources import files, messages


def test_table_define_append_overwrite_scan(spark, tmp_path):
    schema = StructType.fromDDL("site_id int, visits int")
    location = str(tmp_path / "traffic_tbl")
    files.table_define(spark, "traffic_tbl", schema, "replace", location=location,
                       properties={"layer": "silver"})
    files.table_define(spark, "traffic_tbl", schema, "create_if_absent", location=location)
    files.table_append(spark.createDataFrame([(1, 10)], schema), "traffic_tbl")
    files.table_append(spark.createDataFrame([(2, 20)], schema), "traffic_tbl")
    assert sorted(files.table_scan(spark, "traffic_tbl").collect()) == [(1, 10), (2, 20)]
    path = str(tmp_path / "by_path")
    files.table_overwrite(spark.createDataFrame([(3, 30)], schema), path)
    files.table_overwrite(spark.createDataFrame([(4, 40)], schema), path)
    assert files.table_scan(spark, path).collect() == [(4, 40)]
    files.table_define(spark, "traffic_tbl", mode="drop")
    assert not spark.catalog.tableExists("traffic_tbl")


def test_csv_export_round_trip_keeps_text(spark, tmp_path):
    # Made-up contact rows for the test, with commas, quotes, a line break and edge spaces.
    rows = [(1, 'a, "b"', " padded "), (2, "line\nbreak", None)]
    df = spark.createDataFrame(rows, "id long, name string, note string")
    files.csv_export(df, str(tmp_path / "out"), order_by=["id"], single_file=True)
    back = files.csv_scan_typed(spark, str(tmp_path / "out"), "id long, name string, note string",
                                multiline=True)
    assert sorted(back.collect()) == sorted(rows, key=lambda r: r[0])
    assert len([f for f in os.listdir(tmp_path / "out") if f.endswith(".csv")]) == 1


def test_csv_archive_picks_years_and_stations(spark, tmp_path):
    for year, station, temp in [(2022, "s1", 1.5), (2022, "s2", 2.5), (2023, "s1", 3.5)]:
        folder = tmp_path / "arch" / str(year)
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{station}.csv").write_text(f"station,temp\n{station},{temp}\n")
    all_rows = files.csv_scan_archive(spark, str(tmp_path / "arch"))
    assert dict(all_rows.dtypes)["temp"] == "double" and all_rows.count() == 3
    picked = files.csv_scan_archive(spark, str(tmp_path / "arch"), years=[2022], stations=["s1"])
    assert [(r.station, r.temp, r.year) for r in picked.collect()] == [("s1", 1.5, 2022)]


def test_json_array_scan(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"n": 1, "s": "x"}, {"n": 2}]')
    (tmp_path / "b.json").write_text('[]')
    out = files.json_array_scan(spark, str(tmp_path), "n long, s string")
    assert sorted((r.n, r.s) for r in out.collect()) == [(1, "x"), (2, None)]


def test_evolve_cast_and_flag(spark):
    old = spark.createDataFrame([(1, "a")], "id int, name string")
    new = spark.createDataFrame([(2, "b", "raw")], "id int, name string, sample_type string")
    merged = evolve_schema(old, new)
    assert sorted((r.id, r.sample_type) for r in merged.collect()) == [(1, None), (2, "raw")]
    typed = cast_columns(spark.createDataFrame([("12", "x")], "a string, b string"), {"a": "int", "b": "int"})
    assert typed.first() == (12, None)
    flags = spark.createDataFrame([(True,), (False,), (None,)], "ok boolean")
    assert filter_flag(flags, "ok").count() == 1


def test_region_income_batch_job(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "income")
    places.main(["--input", sf_tiny, "--output", out])
    expected = places.region_total_income(spark, sf_tiny)
    assert sorted(spark.read.parquet(out).collect(), key=str) == sorted(expected.collect(), key=str)


def test_unknown_transport_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        messages.message_stream(spark, str(tmp_path), transport="pigeon")
    with pytest.raises(ValueError):
        messages.publish_messages(spark.createDataFrame([("k", "v", "t")], "msg_key string, msg_value string, topic string"),
                                  str(tmp_path), transport="pigeon")


def test_command_line_runner(spark, sf_tiny, tmp_path):
    from silverline.__main__ import main
    from silverline.plans import photos

    out = str(tmp_path / "counts")
    main(["photos.photo_camera_sol_counts", "--input", sf_tiny, "--output", out])
    expected = photos.photo_camera_sol_counts(spark, sf_tiny)
    assert sorted(spark.read.parquet(out).collect()) == sorted(expected.collect())
    with pytest.raises(SystemExit):
        main(["photos.no_such_job", "--input", sf_tiny, "--output", out])
