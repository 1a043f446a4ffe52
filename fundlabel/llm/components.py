"""Distributed connected components that never require a whole component to fit in one task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.runtime import materialize

MIN_SALTS = 256
LINKS_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for an edge list of two integer columns, where root is the component's smallest node.

    Root nodes are omitted. Null edges, duplicate edges and self-loops are ignored. Follows Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): large-star and small-star steps alternate until every
    component is a star, which takes a polylogarithmic number of iterations. Each one ends in a reliable checkpoint.
    """
    src, dst = (F.col(name) for name in edges.columns)
    edges = materialize(
        edges.filter(src != dst).select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
        )
    )
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // LINKS_PER_TASK,
    )
    while not _is_star_forest(edges := edges.coalesce(n_partitions)):
        edges = materialize(
            _small_star(_large_star(edges).coalesce(n_partitions))
            .coalesce(n_partitions)
            .distinct()
            .coalesce(n_partitions)
        )
    return edges.withColumnRenamed("parent", "root")


def salted_left_join(
    df: DataFrame, table: DataFrame, key: str, salt: Column
) -> DataFrame:
    """Left join to a table with unique keys, using ``salt`` to spread skewed join keys across partitions."""
    n_salts = max(
        MIN_SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt), n_salts))
    salted_lookup = salted_df.select(key, "_salt").distinct().join(table, key)
    return salted_df.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a local (2, n) edge array to one edge per non-root node, preserving its connected components."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    return np.stack([nodes[children], nodes[parents[children]]])


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest neighbour, if the neighbour is smaller."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_left_join(edges, grandparents, "parent", F.col("node"))
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = salted_left_join(edges, _min_parents(edges), "node", F.col("parent"))
    return joined.select(child.alias("node"), F.col("least").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return degrees.filter("is_child = 1 AND links > 1").isEmpty()
