"""Incremental layers: arrivals, restarts, and the laws between layers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from silverline.plans import photos
from tests.conftest import rows_of


def _split_log(spark, sf_dir, folder):
    """Stage the photo message log as two arrivals in a message folder."""
    log = photos.read_messages(spark, sf_dir)
    cut = log.approxQuantile("msg_offset", [0.5], 0.0)[0]
    first = os.path.join(folder, "first")
    second = os.path.join(folder, "second")
    log.filter(F.col("msg_offset") < cut).write.parquet(first)
    log.filter(F.col("msg_offset") >= cut).write.parquet(second)
    return first, second


def test_layers_in_two_arrivals_equal_batch(spark, sf_tiny, tmp_path):
    incoming = tmp_path / "incoming"
    first, second = _split_log(spark, sf_tiny, str(tmp_path / "staged"))
    layers = photos.PhotoLayers(str(tmp_path / "layers"))
    os.makedirs(incoming)
    os.rename(first, incoming / "a")
    layers.run_all(spark, str(incoming / "*"))
    bronze_after_first = layers.table(spark, layers.bronze).count()
    os.rename(second, incoming / "b")
    layers.run_all(spark, str(incoming / "*"))
    bronze = layers.table(spark, layers.bronze)
    expected = photos.decode_messages(photos.read_messages(spark, sf_tiny))
    assert 0 < bronze_after_first < bronze.count()
    assert rows_of(bronze.collect()) == rows_of(expected.collect())
    gold = layers.table(spark, layers.gold_camera_sol)
    batch_gold = photos.camera_sol_date_counts(photos.batch_silver(spark, sf_tiny))
    assert rows_of(gold.collect()) == rows_of(batch_gold.collect())
    # A run with no new messages adds nothing.
    layers.run_all(spark, str(incoming / "*"))
    assert layers.table(spark, layers.bronze).count() == bronze.count()
    assert rows_of(layers.table(spark, layers.gold_camera_sol).collect()) == rows_of(gold.collect())


def test_gold_laws(spark, sf_tiny):
    gold = photos.photo_gold_camera_sol(spark, sf_tiny)
    totals = photos.photo_gold_sol_totals(spark, sf_tiny)
    summed = gold.groupBy("sol", "earth_date").agg(F.sum("photo_count").alias("total_photos"))
    assert rows_of(summed.collect()) == rows_of(totals.collect())
    per_sol = gold.groupBy("camera_name", "sol").agg(F.sum("photo_count").alias("photo_count"))
    assert rows_of(per_sol.collect()) == rows_of(photos.photo_camera_sol_counts(spark, sf_tiny).collect())


def test_backlog_drained_in_bounded_batches(spark, sf_tiny, tmp_path):
    first, second = _split_log(spark, sf_tiny, str(tmp_path / "staged"))
    layers = photos.PhotoLayers(str(tmp_path / "layers"), files_per_trigger=1)
    layers.run_all(spark, str(tmp_path / "staged" / "*"))
    commits = tmp_path / "layers" / "_checkpoints" / "bronze" / "commits"
    batches = len([f for f in os.listdir(commits) if not f.startswith(".")])
    assert batches > 1
    gold = layers.table(spark, layers.gold_camera_sol)
    batch_gold = photos.camera_sol_date_counts(photos.batch_silver(spark, sf_tiny))
    assert rows_of(gold.collect()) == rows_of(batch_gold.collect())


def test_bronze_gains_a_new_field_and_keeps_old_rows(spark, sf_tiny, tmp_path):
    first, second = _split_log(spark, sf_tiny, str(tmp_path / "staged"))
    incoming = tmp_path / "incoming"
    os.makedirs(incoming)
    layers = photos.PhotoLayers(str(tmp_path / "layers"))
    older = photos.StructType([f for f in photos.PHOTO_RECORD.fields if f.name != "sample_type"])
    os.rename(first, incoming / "a")
    layers.run_bronze(spark, str(incoming / "*"), record=older)
    assert "sample_type" not in layers.table(spark, layers.bronze).columns
    os.rename(second, incoming / "b")
    layers.run_bronze(spark, str(incoming / "*"))
    bronze = layers.table(spark, layers.bronze)
    expected = photos.decode_messages(photos.read_messages(spark, sf_tiny))
    assert bronze.count() == expected.count()
    # Only rows of the later run can carry sample_type; rows of the first run hold NULL.
    later = photos.decode_messages(spark.read.parquet(str(incoming / "b")))
    tagged_later = later.filter(F.col("sample_type").isNotNull()).count()
    assert tagged_later > 0
    assert bronze.filter(F.col("sample_type").isNotNull()).count() == tagged_later
    layers.run_silver(spark)
    assert layers.table(spark, layers.silver).count() == photos.batch_silver(spark, sf_tiny).count()
