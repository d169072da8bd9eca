"""Connected components of an undirected graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.session import checkpoint_root


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node that it reaches: columns node, component.

    ``links`` has two columns of comparable nodes; repeated links, self-links and
    either direction are fine. Alternating star steps hang the neighbours of each
    node on its smallest neighbour until nothing changes, in a number of steps
    that grows with the logarithm of the graph. A node's neighbours are only
    aggregated and joined, never collected, and each step's links are written to
    the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct().checkpoint()
    state = _state(links)
    while state[0]:
        # Every larger neighbour of a node is linked to the node's smallest neighbour or itself.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then every node and its smaller neighbours are linked to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.union(least).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
