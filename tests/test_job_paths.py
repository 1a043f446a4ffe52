"""Tests for jobs that persist state to a given path and resume from it on the next run."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from fundlabel.queries import stores, streams
from fundlabel.runtime import create_local_df
from fundlabel.sources.tables import table_path
from fundlabel.storage.versions import VersionedTable
from fundlabel.streaming import monitors
from fundlabel.streaming.runner import run_available_now, read_parquet_stream
from tests.support import collect_sorted_tuples
from tests.toy_records import make_toy_entries, make_toy_records


@pytest.fixture(scope="module")
def months(spark, tmp_path_factory) -> list[str]:
    """Create data directories for January and February. Entry 2 is submitted in both months."""
    month_dirs = [str(tmp_path_factory.mktemp("month")) for _ in range(2)]
    for month, month_dir in enumerate(month_dirs, 1):
        submitted_at = F.lit(datetime(2025, month, 15)).cast("timestamp_ntz")
        entries_df = make_toy_entries(spark, [month, month + 1]).withColumn(
            "submitted_at", submitted_at
        )
        tables = {
            "fund_records": make_toy_records(spark),
            "eval_records": make_toy_records(spark),
            "form_entries": entries_df,
        }
        for name, df in tables.items():
            df.coalesce(1).write.parquet(table_path(month_dir, name))
    return month_dirs


def test_snapshots_resume_from_stored_table(spark, months, tmp_path):
    for month_dir in [*months, months[0]]:
        versions_df = stores.snapshot_training_table(spark, month_dir, str(tmp_path))
    actual = collect_sorted_tuples(
        versions_df, "version_no", "entry_month", "n_rows", "is_current"
    )
    assert actual == [
        (1, None, 75, False),
        (2, "2025-01", 77, False),
        (3, "2025-02", 78, True),
    ]


def test_live_stream_resumes_after_replay_and_second_replay_is_rejected(
    spark, months, tmp_path
):
    streams.stream_top_tokens(spark, months[0], str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        streams.stream_top_tokens(spark, months[0], str(tmp_path))
    batch_df = create_local_df(
        spark, [("ESP", "madrid")], "territory string, description string"
    )
    batch_df.write.parquet(f"{tmp_path}/inbox/live")
    table = VersionedTable(spark, f"{tmp_path}/result", monitors.TOP_TOKENS_SCHEMA)
    stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox", batch_df.schema)
    run_available_now(
        monitors.track_top_tokens(stream_df, f"{tmp_path}/checkpoint", table)
    )
    assert collect_sorted_tuples(table.read().filter("rank_no = 1")) == [
        ("ESP", 1, "madrid", 37),
        ("PRT", 1, "lisboa", 37),
    ]
