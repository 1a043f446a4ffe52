import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from fundlabel.storage.token_counts import TokenCountStore
from fundlabel.storage.versions import PARTS_PER_COMPACTION, VersionedTable
from tests.support import collect_sorted_tuples
from tests.toy_records import make_toy_entries, make_toy_records


def test_every_version_stays_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    table.append(spark.range(2))
    table.append(spark.range(2, 3))
    table.replace(table.read().filter("id > 0"))
    snapshots = [
        [value for (value,) in collect_sorted_tuples(table.read(version))]
        for version in table.versions()
    ]
    assert snapshots == [[0, 1], [0, 1, 2], [1, 2]]
    assert all(version.time_stamp for version in table.versions())


def test_compaction_preserves_rows_and_metadata(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    part = table.write_part(spark.range(1))
    for version_number in range(1, 10):
        table.publish(table.current().replaced_by(part))
        assert table.current().number == version_number
    table.append(spark.range(1, 3), batch_id=7)
    compacted = table.compact()
    assert (len(compacted.parts), compacted.notes) == (1, {"batch_id": 7})
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,)]


def test_auto_compaction_bounds_part_count_without_rewriting_large_part(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    (large_part,) = table.append(spark.range(100_000)).parts
    for i in range(30):
        latest_version = table.append(
            spark.range(100_000 + i, 100_001 + i, numPartitions=1)
        )
        assert (
            latest_version.parts[0] == large_part
            and len(latest_version.parts) <= PARTS_PER_COMPACTION
        )
    assert table.read().agg(F.count("*"), F.count_distinct("id")).first() == (
        100_030,
        100_030,
    )
    assert table.read(table.version(12)).count() == 100_011


def test_failed_or_uncommitted_write_is_not_visible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    first_version = table.append(spark.range(2))
    table.write_part(spark.range(50))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).select(
                F.when(F.col("id") < 8, 1).otherwise(F.raise_error("stop")).alias("id")
            )
        )
    assert table.versions() == [first_version]
    assert table.read().count() == 2


def test_rejects_conflicting_concurrent_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    stale_version = table.extend(table.current(), table.write_part(spark.range(1)))
    table.append(spark.range(2))
    with pytest.raises(FileExistsError):
        table.publish(stale_version)
    assert table.read().count() == 2


def test_token_count_merge_deduplicates_entries(spark, tmp_path):
    store = TokenCountStore(spark, str(tmp_path))
    store.start(make_toy_records(spark))
    merged = store.merge_entries(make_toy_entries(spark, [1, 2, 1]))
    assert store.merge_entries(make_toy_entries(spark, [2, 1])) == merged
    store.merge_entries(make_toy_entries(spark, [2, 3]))
    steel_counts_df = store.read().filter("token = 'steel' AND label IN ('S11', 'FRA')")
    assert collect_sorted_tuples(steel_counts_df, "label", "n", "n_added") == [
        ("FRA", 3, 3),
        ("S11", 27, 3),
    ]
