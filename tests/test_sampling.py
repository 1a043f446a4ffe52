import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlabel.operators.sampling import (
    RandomOrder,
    split_holdouts,
    with_data_split,
    with_folds,
)
from fundlabel.queries.files import split_holdout_files
from fundlabel.queries.records import split_train_test
from tests.support import collect_dicts, read_stored_rows, collect_sorted_tuples


def ids(spark, n_rows: int):
    return spark.range(n_rows).select((F.col("id") * 7 - 50).alias("row_id"))


@pytest.mark.parametrize(
    ("n_rows", "n_test"),
    [(0, 0), (1, 1), (30, 3), (31, 4), (70, 7), (3_000_001, 300_001)],
)
def test_split_size_is_exact_and_rounded_up(spark, n_rows, n_test):
    assert (
        with_data_split(ids(spark, n_rows)).where("data_split = 'test'").count()
        == n_test
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = ids(spark, 5_000)
    split = collect_sorted_tuples(with_data_split(df))
    assert (
        collect_sorted_tuples(
            with_data_split(df.repartition(3).sortWithinPartitions(F.desc("row_id")))
        )
        == split
    )
    assert collect_sorted_tuples(with_data_split(df, seed=41)) != split


def test_larger_sample_contains_smaller_sample(spark):
    df = ids(spark, 20_000)
    order = RandomOrder(df, seed=1)
    assert df.where(order.first(777) & ~order.first(778)).count() == 0


def test_rejects_out_of_range_split_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        with_data_split(ids(spark, 5), 1.5)


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(4, [4, 0, 0]), (15, [10, 5, 0]), (50, [10, 10, 30])]
)
def test_holdouts_are_disjoint_and_filled_in_order(spark, n_rows, sizes):
    subsets = [
        collect_sorted_tuples(subset_df)
        for subset_df in split_holdouts(ids(spark, n_rows), 10).values()
    ]
    assert list(map(len, subsets)) == sizes
    assert len(set().union(*subsets)) == n_rows


def test_split_is_uniform_over_ids_and_labels(spark, data_dir):
    split_pdf = split_train_test(spark, data_dir).toPandas().sort_values("row_id")
    is_test = split_pdf.data_split == "test"
    assert is_test.sum() == math.ceil(len(split_pdf) / 10)
    label_groups = [
        group
        for target in ("sector", "territory")
        for _, group in is_test.groupby(split_pdf[target])
    ]
    for group in [*np.array_split(is_test.to_numpy(), 10), *label_groups]:
        assert len(group) < 100 or abs(group.mean() - 0.1) <= 1.5 / math.sqrt(
            len(group)
        )


def test_holdout_files_contain_each_record_once(spark, data_dir):
    rows_by_id = {
        row["row_id"]: row
        for row in collect_dicts(split_holdout_files(spark, data_dir))
    }
    records = read_stored_rows(data_dir, "fund_records")
    sizes = Counter(row.pop("subset") for row in rows_by_id.values())
    assert sizes == {"eval": 1_000, "pred": 1_000, "train": len(records) - 2_000}
    for record in records:
        assert rows_by_id[record["row_id"]] == {
            name: None if value == "" else value for name, value in record.items()
        }


@pytest.mark.parametrize("n_rows", [3, 5_003])
def test_folds_are_balanced_and_independent_of_partitioning(spark, n_rows):
    assignments = collect_sorted_tuples(with_folds(ids(spark, n_rows), 5))
    sizes = [Counter(fold for _, fold in assignments)[fold] for fold in range(1, 6)]
    assert sum(sizes) == n_rows and max(sizes) - min(sizes) == 1
    assert (
        collect_sorted_tuples(with_folds(ids(spark, n_rows).repartition(3), 5))
        == assignments
    )
