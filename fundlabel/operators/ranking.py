"""Ranking within groups and consecutive row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlabel.operators.joins import join_lookup
from fundlabel.runtime import materialize


def rank_within_group(
    group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return the 1-based row number within each group. Intended for small groups, such as a target's labels."""
    return F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))


def top_k_per_group(
    table: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of every group with their ``rank_no``.

    Spark applies the limit in every task before the shuffle, so a large group is never sent to one partition in full.
    """
    return table.withColumn("rank_no", rank_within_group(group_cols, order_by)).filter(
        F.col("rank_no") <= k
    )


def number_rows(
    table: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers within each group, or across the whole table, for groups of any size.

    Rows are range-partitioned, sorted and numbered within each partition. The window that computes each
    partition's starting offset runs only over the per-partition row counts.
    """
    sort_keys = [*group_cols, *order_by]
    partitioned = materialize(
        table.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_span": F.struct(*group_cols, F.spark_partition_id().alias("_range")),
                "_slot": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy("_span").agg(
        F.count("*").alias("size"), F.min("_slot").alias("first_slot")
    )
    cumulative_window = Window.partitionBy(
        *(F.col("_span")[name] for name in group_cols)
    ).orderBy("_span._range")
    offset = F.sum("size").over(cumulative_window) - F.col("size") - F.col("first_slot")
    with_offsets = join_lookup(
        partitioned, partition_stats.select("_span", offset.alias("_shift")), ["_span"]
    )
    return with_offsets.withColumn(
        output_col, F.col("_slot") + F.col("_shift") + start
    ).drop("_span", "_slot", "_shift")
