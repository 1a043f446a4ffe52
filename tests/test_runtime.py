from types import SimpleNamespace

import pytest

from fundlabel.runtime import (
    run_in_parallel,
    materialize,
    new_work_dir,
    get_shared_dir,
    ensure_min_partitions,
)
from fundlabel.schema import MissingColumnsError, conform_columns, require_columns
from tests.support import collect_sorted_tuples


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_work_dir(spark, "job")
    second_dir = new_work_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_materialized_df_is_not_recomputed(spark):
    df = materialize(
        spark.range(5).selectExpr(
            "java_method('java.util.UUID', 'randomUUID') AS value"
        )
    )
    assert collect_sorted_tuples(df) == collect_sorted_tuples(df)


def test_ensure_min_partitions_is_noop_with_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_min_partitions(df) is df


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [lambda: 1, lambda: 1 / 0])


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="description, sector"):
        require_columns(spark.range(1), ["id", "description", "sector"])


def test_conform_columns_adds_missing_casts_existing_and_drops_extra(spark):
    conformed_df = conform_columns(
        spark.range(1).selectExpr("7 AS kept", "8 AS extra"),
        {"new": "int", "kept": "string"},
    )
    assert conformed_df.dtypes == [("new", "int"), ("kept", "string")]
    assert collect_sorted_tuples(conformed_df) == [(None, "7")]
