"""Near-duplicate detection for embeddings: group same-label vectors whose cosine similarity reaches a threshold.

Exact duplicates are first collapsed into one weighted point. ``embedding_links`` then links the distinct vectors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.llm.components import connected_components, salted_left_join
from fundlabel.llm.embedding_links import LinkSettings, link_points
from fundlabel.runtime import materialize


def find_near_duplicate_vectors(
    table: DataFrame,
    settings: LinkSettings = LinkSettings(),
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Return one row per input row with its key, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` is the number of other rows it is directly linked to. ``component_id`` is the smallest key in its
    connected component, and ``kept`` marks the row with that key. Pairs below the threshold are never linked. If
    ``label`` is None, all rows are compared.

    A row has no links if its label or vector is null, or if the vector is empty, all zeros or contains a null or
    non-finite value. Shorter vectors are zero-padded. Duplicate rows are preserved and linked like any other exact
    duplicates. A null key becomes the ``component_id`` only if the component has no non-null key. Other columns are
    ignored, and empty input produces empty output.
    """
    group = F.lit(0) if label is None else F.col(label)
    vector = F.col(vector_col)
    # Identify exact duplicates by a 128-bit content hash.
    content_hash = F.struct(
        *(
            F.xxhash64(F.lit(half), group, vector).alias(f"half_{half}")
            for half in range(2)
        )
    )
    hashed_df = table.select(
        key_col,
        F.when(group.isNotNull() & _is_finite_nonzero(vector), content_hash),
        F.xxhash64(group),
        vector,
    )
    hashed_df = hashed_df.toDF("key", "content", "group", "vector")
    valid_df = hashed_df.filter(F.col("content").isNotNull())

    distinct_df = valid_df.groupBy("content", "group", "vector").agg(
        F.count("*").alias("weight"), F.min("key").alias("least")
    )
    points_df = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )
    links_df = materialize(
        link_points(points_df.select("node", "group", "weight", "vector"), settings)
    )
    summary_df = _summarize_linked_points(points_df.drop("group", "vector"), links_df)

    joined_df = salted_left_join(
        hashed_df.select("key", "content"), summary_df, "content", F.col("key")
    )
    component_id = F.coalesce("component_id", "key")
    return joined_df.select(
        F.col("key").alias(key_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark sorts NaN above infinity.
    magnitude = F.greatest(
        F.array_max(vector).cast("double"), -F.array_min(vector).cast("double")
    )
    return (
        (magnitude > 0)
        & (magnitude < float("inf"))
        & ~F.exists(vector, lambda value: value.isNull())
    )


def _summarize_linked_points(points_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return (content, n_links, component_id) for points that have a link or an exact duplicate."""
    link_counts_df = links_df.groupBy("node").agg(F.sum("n").alias("n"))
    roots_df = connected_components(links_df.select("node", "other"))
    linked_df = (
        points_df.join(link_counts_df, "node", "left")
        .join(roots_df, "node", "left")
        .selectExpr(
            "content",
            "node",
            "least",
            "coalesce(root, node) AS root",
            "coalesce(n, 0) + weight - 1 AS n_links",
        )
    )
    linked_df = materialize(linked_df.filter("n_links > 0"))
    component_ids_df = linked_df.groupBy("root").agg(
        F.min("least").alias("component_id")
    )
    return salted_left_join(linked_df, component_ids_df, "root", F.col("node")).select(
        "content", "n_links", "component_id"
    )
