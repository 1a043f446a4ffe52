from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fundlabel.operators.joins import (
    SALT_COL,
    salt_skewed_keys,
    join_lookup,
    materialize_if_small,
    salted_join,
)
from fundlabel.operators.ranking import number_rows
from fundlabel.operators.records import exclude_rows
from tests.support import collect_sorted_tuples


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 9 > 0 THEN id % 50 END AS key"
    return spark.range(2_000, numPartitions=10).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(30).selectExpr("id AS key", "id * 10 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(rows, lookup, how):
    joined_df = salted_join(rows, lookup, ["key"], how, rows_per_lane=100)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        rows.join(lookup, "key", how)
    )


@pytest.mark.parametrize("max_rows", [29, 30])
def test_lookup_join_matches_plain_join_at_and_above_size_limit(rows, lookup, max_rows):
    assert (materialize_if_small(lookup, max_rows) is None) == (max_rows < 30)
    joined_df = join_lookup(rows, lookup, ["key"], "left", max_rows)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        rows.join(lookup, "key", "left")
    )


def test_only_skewed_keys_are_salted_and_replicated(rows, lookup):
    salted_df, replicated_df = salt_skewed_keys(
        rows, lookup, ["key"], F.xxhash64("id"), rows_per_lane=200
    )
    assert (
        max(Counter(collect_sorted_tuples(salted_df, "key", SALT_COL)).values()) < 260
    )
    assert Counter(key for (key,) in collect_sorted_tuples(replicated_df, "key")) == {
        0: 5
    } | dict.fromkeys(range(1, 30), 1)


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_number_rows_matches_window_row_number_across_range_partitions(
    rows, many_ranges, groups
):
    expected_df = rows.withColumn(
        "number",
        F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("id"))) + 9,
    )
    numbered_df = number_rows(rows, "number", [F.desc("id")], groups, start=10)
    assert numbered_df.columns == expected_df.columns
    assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(expected_df)


def test_number_rows_handles_empty_input(rows):
    assert number_rows(rows.filter("id < 0"), "number", ["id"]).count() == 0


def test_exclude_rows_drops_matching_keys(spark):
    excluded_df = spark.createDataFrame([(1,), (1,), (None,)], "id bigint")
    assert collect_sorted_tuples(exclude_rows(spark.range(3), excluded_df, "id")) == [
        (0,),
        (2,),
    ]
