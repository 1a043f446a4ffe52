"""Broadcast and salted joins for lookup tables of unknown size and potentially skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.runtime import create_local_df

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 500_000
MAX_SKEWED_KEYS = 20_000

SALT_COL = "_lane"


def materialize_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Return the table materialized in memory if it is small enough to broadcast, otherwise None."""
    head = table.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return None
    return table.sparkSession.createDataFrame(head, table.schema)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Run an inner, left or semi join, broadcasting the lookup table if it is small and salting otherwise.

    Spark cannot tell in advance that an aggregate of a huge table is tiny, and would shuffle ``df`` first.
    """
    small_df = materialize_if_small(lookup_df, max_rows)
    return (
        salted_join(df, lookup_df, join_keys, how)
        if small_df is None
        else df.join(F.broadcast(small_df), list(join_keys), how)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    rows_per_lane: int = ROWS_PER_SALT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left or semi join, salting skewed keys to spread their rows across tasks.

    Pass precomputed ``counts`` (a ``count`` of rows per join key) to avoid an extra scan of ``df``.
    """
    df, lookup_df = salt_skewed_keys(
        df, lookup_df, join_keys, F.spark_partition_id(), rows_per_lane, counts
    )
    return df.join(lookup_df, [*join_keys, SALT_COL], how).drop(SALT_COL)


def salt_skewed_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt: Column,
    rows_per_lane: int,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COL`` to both sides, so that joining on the keys and salt splits up skewed keys.

    Rows with a skewed key are distributed by ``salt`` over as many buckets as the key needs, and its lookup rows
    are replicated to each bucket. Other keys use a single bucket. The list of skewed keys is capped so that it can
    be broadcast; a key excluded by the cap accounts for less than ``1 / MAX_SKEWED_KEYS`` of the rows.
    """
    counts = df.groupBy(*join_keys).count() if counts is None else counts
    bucket_counts_df = counts.select(
        *join_keys, F.ceil(F.col("count") / rows_per_lane).alias("_lanes")
    )
    skewed_keys = (
        bucket_counts_df.filter(F.col("_lanes") > 1)
        .orderBy(F.desc("_lanes"))
        .head(MAX_SKEWED_KEYS)
    )
    if not skewed_keys:
        return df.withColumn(SALT_COL, F.lit(0)), lookup_df.withColumn(
            SALT_COL, F.lit(0)
        )
    skewed_keys_df = create_local_df(
        df.sparkSession, skewed_keys, bucket_counts_df.schema
    )
    n_buckets = F.coalesce("_lanes", F.lit(1))

    def with_salt(side_df: DataFrame, bucket: Column) -> DataFrame:
        return (
            side_df.join(F.broadcast(skewed_keys_df), list(join_keys), "left")
            .withColumn(SALT_COL, bucket)
            .drop("_lanes")
        )

    all_buckets = F.explode(F.sequence(F.lit(0).cast("bigint"), n_buckets - 1))
    return with_salt(df, F.pmod(salt, n_buckets)), with_salt(lookup_df, all_buckets)
