"""Clustering and dimensionality reduction with MLlib.

Features arrive as ``ARRAY<FLOAT|DOUBLE>`` columns and are turned into ML
vectors inside the JVM (``array_to_vector``). Both models are fitted by
distributed passes; only centres, a bounded number of rows between clusters or a
d x d covariance reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows near a border between clusters that one pass hands over: a share of all rows, and the numbers in them.
BORDER_SHARE = 1 / 8
BORDER_NUMBERS = 2_000_000


def complete_vectors(df: DataFrame, column: str) -> DataFrame:
    """Rows whose array is non-null, has no NULL element and has the most common length.

    The length histogram is an aggregate with one row per distinct length; the
    chosen length (most rows, then the longer one) is a single number.
    """
    ok = df.filter(F.col(column).isNotNull() &
                   ~F.exists(column, lambda x: x.isNull()))
    top = (ok.groupBy(F.size(column).alias("n")).count()
             .orderBy(F.desc("count"), F.desc("n")).first())
    if top is None:
        return ok.limit(0)
    return ok.filter(F.size(column) == F.lit(top["n"]))


def _vector(column: str) -> Column:
    return array_to_vector(F.transform(column, lambda x: x.cast("double")))


def _sq_distance(column: str, centre: list[float]) -> Column:
    c = F.array(*[F.lit(float(v)) for v in centre])
    return F.aggregate(F.zip_with(F.col(column), c, lambda a, b: (a.cast("double") - b) * (a.cast("double") - b)),
                       F.lit(0.0), lambda acc, x: acc + x)


def _nearest(column: str, centres: list[list[float]]) -> Column:
    dists = F.array(*[F.struct(_sq_distance(column, c).alias("d"), F.lit(i).alias("i"))
                      for i, c in enumerate(centres)])
    return F.array_min(dists).getField("i")


def _settled_centres(vectors: DataFrame, centres: np.ndarray, passes: int) -> np.ndarray:
    """Move the centres to the means of their clusters until no row changes its cluster.

    While the centres stay within some radius, only rows near a border between
    clusters can change. Each pass adds up all other rows by cluster and hands
    over a bounded number of border rows, with which many steps need no new pass.
    """
    k, width = centres.shape
    share = min(BORDER_SHARE, BORDER_NUMBERS / max(vectors.count() * width, 1))

    def distances(rows: np.ndarray, to: np.ndarray) -> np.ndarray:
        return np.sqrt([((rows - c) ** 2).sum(axis=1) for c in to])

    def summed(rows: np.ndarray, own: np.ndarray) -> np.ndarray:
        return np.array([rows[own == i].sum(axis=0) for i in range(k)])

    for _ in range(passes):
        start = centres

        def weigh(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
                far = distances(rows, start)
                nearest, second = np.partition(far, 1, axis=0)[:2]
                free = (second - nearest) / 2  # no row changes while all centres move less than this
                border, inner = np.split(np.argsort(free), [int(np.ceil(share * len(rows)))])
                own = far.argmin(axis=0)[inner]
                total = np.concatenate([rows[border], summed(rows[inner], own)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(np.full(len(border), -1), np.arange(k)), pa.int32()),
                    pa.array(np.append(np.ones(len(border), np.int64), np.bincount(own, minlength=k))),
                    pa.array(np.append(np.full(len(border), np.inf), np.full(k, free[inner].min(initial=np.inf)))),
                    pa.ListArray.from_arrays(np.arange(len(total) + 1, dtype=np.int32) * width, total.ravel()),
                ], ["cluster", "n", "free", "total"])

        found = vectors.mapInArrow(weigh, "cluster int, n long, free double, total array<double>").toArrow().combine_chunks()
        cluster, n, free = (found[c].to_numpy() for c in ("cluster", "n", "free"))
        total = found["total"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        border, inner = total[cluster < 0], cluster >= 0
        sums, sizes = summed(total[inner], cluster[inner]), np.bincount(cluster[inner], n[inner], k)
        before = None
        while np.sqrt(((centres - start) ** 2).sum(axis=1)).max() < free.min() or before is None:
            own = distances(border, centres).argmin(axis=0)
            if before is not None and (own == before).all():
                return centres
            rows = sizes + np.bincount(own, minlength=k)
            if not rows.all():
                raise ValueError(f"k-means found only {np.count_nonzero(rows)} clusters that have rows, not {k}")
            before, centres = own, (sums + summed(border, own)) / rows[:, None]
    raise RuntimeError(f"rows still change their cluster after {passes} steps")


def kmeans_cluster(df: DataFrame, features: str, k: int = 3, seed: int = 1, max_iter: int = 300,
                   output: str = "cluster", refine_steps: int = 1000) -> DataFrame:
    """Add ``output`` (0..k-1) from seeded k-means on unscaled features.

    MLlib fits the model; further steps then move the centres until no row
    changes its cluster, so that every row is nearest to the mean of its own
    cluster. Raises an error when a cluster is empty or when ``refine_steps``
    passes over the rows are not enough. Cluster numbers are arbitrary.
    """
    data = df.select(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # MLlib keeps the vectors in memory only if its input is not stored; else every step unpacks them again.
        vectors = data.select(_vector(features).alias("_features"))
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_features").fit(vectors)
        centres = np.array(model.clusterCenters())
        if len(centres) < k:
            raise ValueError(f"k-means found only {len(centres)} clusters that have rows, not {k}")
        centres = _settled_centres(data, centres, refine_steps)
        return df.withColumn(output, _nearest(features, centres.tolist()).cast("int"))
    finally:
        data.unpersist()


def pca_project(df: DataFrame, features: str, k: int = 2, prefix: str = "pca") -> DataFrame:
    """Add ``{prefix}1..k``: scores on the first k principal components, centred and unscaled.

    The features are centred by their column means (no scaling) before the
    projection, so each score column has mean 0. Component signs are arbitrary.
    """
    data = df.withColumn("_features", _vector(features))
    centred = StandardScaler(withMean=True, withStd=False, inputCol="_features",
                             outputCol="_centred").fit(data).transform(data)
    proj = PCA(k=k, inputCol="_centred", outputCol="_pca").fit(centred).transform(centred)
    arr = vector_to_array("_pca")
    return proj.select(*df.columns, *[arr[i].alias(f"{prefix}{i + 1}") for i in range(k)])
