"""k-means and PCA laws on the embedding vectors and on small made-up vectors."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.clustering import KMeans

from silverline.operators.ml import complete_vectors, kmeans_cluster, pca_project
from silverline.plans.embeddings import embedding_cluster_map, read_vectors


def test_complete_vectors_keeps_most_common_length(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, None]), (3, None), (4, [1.0]), (5, [3.0, 4.0])]
    df = spark.createDataFrame(rows, "id long, v array<double>")
    assert sorted(r.id for r in complete_vectors(df, "v").collect()) == [1, 5]


def test_kmeans_is_a_fixed_point(spark, data_root):
    vectors = read_vectors(spark, os.path.join(data_root, "sf0.01"))
    out = kmeans_cluster(vectors, "embedding", 3, 42).select("embedding", "cluster").collect()
    x = np.array([r.embedding for r in out], dtype=float)
    c = np.array([r.cluster for r in out])
    assert set(c) == {0, 1, 2}
    centres = np.array([x[c == k].mean(axis=0) for k in range(3)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), c]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12)


def test_kmeans_settles_in_few_passes(spark):
    x = np.random.default_rng(8).normal(size=(4000, 16))  # without clusters, centres wander for many steps
    df = spark.createDataFrame([(row.tolist(),) for row in x], "v array<double>")
    out = kmeans_cluster(df, "v", 3, 1, max_iter=20, refine_steps=12).toPandas()
    x, c = np.array(out.v.tolist()), out.cluster.to_numpy()
    far = np.array([((x - x[c == k].mean(axis=0)) ** 2).sum(axis=1) for k in range(3)])
    assert (far.argmin(axis=0) == c).all()


def test_kmeans_steps_do_not_unpack_the_vectors_again(spark, monkeypatch):
    stored, fit = [], KMeans.fit

    def noted(self, data):
        stored.append(data.storageLevel.useMemory or data.storageLevel.useDisk)
        return fit(self, data)

    monkeypatch.setattr(KMeans, "fit", noted)
    df = spark.createDataFrame([([float(i), 0.0],) for i in (0, 1, 10, 11, 20, 21)], "v array<double>")
    assert kmeans_cluster(df, "v", 3, 1).select("cluster").distinct().count() == 3
    assert stored == [False]  # MLlib keeps its own unpacked vectors only then


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 5)) * [5, 3, 1, 0.5, 0.1] + 10
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "id long, v array<double>")
    got = np.array([(r.pca1, r.pca2) for r in pca_project(df, "v", 2).orderBy("id").collect()])
    centred = x - x.mean(axis=0)
    _, _, vt = np.linalg.svd(centred, full_matrices=False)
    want = centred @ vt[:2].T
    for j in range(2):
        assert np.allclose(np.abs(got[:, j]), np.abs(want[:, j]), atol=1e-6)
    assert np.allclose(got.mean(axis=0), 0, atol=1e-9)
    assert abs(np.corrcoef(got.T)[0, 1]) < 1e-6


def test_cluster_map_rows(spark, data_root):
    out = embedding_cluster_map(spark, os.path.join(data_root, "sf0.001"))
    assert out.columns == ["vec_id", "cluster", "pca1", "pca2"]
    assert out.count() == out.select("vec_id").distinct().count()
