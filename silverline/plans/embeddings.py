"""Embedding vectors: k-means clusters and a 2-D principal-component map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators.ml import complete_vectors, kmeans_cluster, pca_project
from silverline.session import spread, table_path

K = 3
SEED = 42


def read_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings with a complete vector of the most common length."""
    raw = spread(spark.read.parquet(table_path(sf_dir, "embeddings")).select("vec_id", "embedding"), "vec_id")
    return complete_vectors(raw, "embedding")


def embedding_kmeans_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three seeded k-means clusters on unscaled features."""
    return kmeans_cluster(read_vectors(spark, sf_dir), "embedding", K, SEED).select(
        "vec_id", F.col("cluster").cast("int"))


def embedding_pca_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores on the first two principal components, centred and unscaled."""
    return pca_project(read_vectors(spark, sf_dir), "embedding", 2).select("vec_id", "pca1", "pca2")


def embedding_cluster_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's cluster and 2-D coordinates; both models see the same rows."""
    clustered = kmeans_cluster(read_vectors(spark, sf_dir), "embedding", K, SEED)
    return pca_project(clustered, "embedding", 2).select("vec_id", "cluster", "pca1", "pca2")
