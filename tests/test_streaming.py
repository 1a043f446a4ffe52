"""Tests for streaming jobs, including recovery from a crash between the sink write and the checkpoint commit."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from fundlabel.queries.files import (
    read_upload_csv,
    read_workbooks,
    validate_source_files,
)
from fundlabel.queries.streams import (
    stream_append_entries,
    stream_retrain,
    stream_upload_intake,
)
from fundlabel.runtime import create_local_df
from fundlabel.sources.tables import SCHEMAS, table_path
from fundlabel.storage.versions import VersionedTable
from fundlabel.streaming import monitors
from fundlabel.streaming.intake import UploadIntake
from fundlabel.streaming.runner import (
    run_available_now,
    read_parquet_stream,
    replay_table,
)
from fundlabel.streaming.sinks import (
    ROCKSDB_PROVIDER,
    STATE_STORE_PROVIDER_KEY,
    append_idempotent,
)
from tests.raw_files import LABELLED_HEADER, csv_bytes, make_files_df
from tests.support import collect_dicts, read_stored_rows, collect_sorted_tuples
from tests.toy_records import make_toy_records


def run_with_crash_and_restart(
    spark, folder, table: VersionedTable, batches, job
) -> None:
    """Run the job on each batch, simulating a crash and restart right after the first batch is published."""

    def run_stream() -> None:
        run_available_now(
            job(
                read_parquet_stream(spark, f"{folder}/inbox", batches[0].schema),
                f"{folder}/checkpoint",
            )
        )

    def publish_and_crash(version):
        del table.publish
        table.publish(version)
        raise RuntimeError("crash made up for the test")

    for batch_index, batch_df in enumerate(batches):
        batch_df.write.parquet(f"{folder}/inbox/{batch_index}")
        if batch_index == 0:
            table.publish = publish_and_crash
            with pytest.raises(StreamingQueryException, match="made up for the test"):
                run_stream()
        run_stream()


def test_replayed_batch_is_appended_once(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table", "id bigint")
    batches = [spark.range(2), spark.range(1, 3)]
    run_with_crash_and_restart(
        spark,
        tmp_path,
        table,
        batches,
        lambda *args: append_idempotent(*args, table, lambda df: df),
    )
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (1,), (2,)]


def test_token_can_leave_and_reenter_top_k(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table", monitors.TOP_TOKENS_SCHEMA)
    texts = ["aa aa bb bb bb cc", "dd dd dd dd", "aa aa aa"]
    batches = [
        create_local_df(spark, [("PRT", text)], "territory string, description string")
        for text in texts
    ]
    run_with_crash_and_restart(
        spark,
        tmp_path,
        table,
        batches,
        partial(monitors.track_top_tokens, table=table, k=2),
    )
    assert collect_sorted_tuples(table.read()) == [
        ("PRT", 1, "aa", 5),
        ("PRT", 2, "dd", 4),
    ]
    assert ROCKSDB_PROVIDER in (tmp_path / "checkpoint" / "offsets" / "2").read_text()
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def make_scored_batches(spark) -> list:
    """Return two batches of one model's sector predictions. The second has a late-arriving row for the first day."""
    schema = "scored_at timestamp_ntz, sector string, sector_pred string, sector_confidence double"
    day_1 = datetime(2025, 1, 1, 9)
    day_2 = datetime(2025, 1, 2, 9)
    batches = [
        [(day_1, "a", "a", 0.9), (day_1, "b", "a", 0.4)],
        [(day_2, "b", "b", 0.8), (day_1, "a", "a", 0.7)],
    ]
    constant_cols = {
        "model_name": F.lit("knn"),
        "territory": F.lit("x"),
        "territory_pred": F.lit("x"),
    }
    return [
        create_local_df(spark, rows, schema).withColumns(
            constant_cols | {"territory_confidence": F.lit(1.0)}
        )
        for rows in batches
    ]


def test_model_quality_counts_replayed_batch_once(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table", monitors.MODEL_METRICS_SCHEMA)
    job = partial(monitors.track_model_quality, table=table)
    run_with_crash_and_restart(spark, tmp_path, table, make_scored_batches(spark), job)
    metrics = table.read().filter("target_name = 'sector'").first()
    assert (
        metrics.n_rows,
        metrics.accuracy,
        metrics.weighted_precision,
    ) == pytest.approx((4, 3 / 4, (2 / 3 + 1) / 2))


def test_daily_quality_counts_replayed_batch_once_and_includes_late_data(
    spark, tmp_path
):
    table = VersionedTable(spark, f"{tmp_path}/table", monitors.DAILY_QUALITY_SCHEMA)
    job = partial(monitors.track_daily_quality, table=table)
    run_with_crash_and_restart(spark, tmp_path, table, make_scored_batches(spark), job)
    daily_metrics = collect_sorted_tuples(
        table.read().filter("target_name = 'sector'"),
        "scored_on",
        "n_scored",
        "n_unsure",
        "accuracy",
    )
    assert daily_metrics == [
        (date(2025, 1, 1), 3, 1, 2 / 3),
        (date(2025, 1, 2), 1, 0, 1),
    ]


def test_retrain_on_empty_stream_reports_model_trained_on_initial_table(
    spark, tmp_path
):
    empty_entries_df = create_local_df(spark, [], SCHEMAS["form_entries"])
    tables = {
        "fund_records": make_toy_records(spark),
        "eval_records": make_toy_records(spark),
        "form_entries": empty_entries_df,
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(tmp_path), name))
    territories_df = stream_retrain(spark, str(tmp_path)).filter(
        "target_name = 'territory'"
    )
    assert collect_sorted_tuples(territories_df, "label", "n_rows", "n_eval") == [
        ("ESP", 36, 36),
        ("PRT", 38, 38),
    ]


def test_intake_stores_records_and_rejections_separately(spark, tmp_path):
    uploads = {
        1: csv_bytes([LABELLED_HEADER, ["bond", "S11", "PRT"]]),
        2: csv_bytes([LABELLED_HEADER]),
        3: csv_bytes([LABELLED_HEADER[:2], ["a", "b"], ["c", "d"]]),
        4: b"",
    }
    intake = UploadIntake(spark, f"{tmp_path}/uploads")
    replay_table(
        make_files_df(spark, uploads, "retrain"), intake.take_in, str(tmp_path)
    )
    assert collect_sorted_tuples(
        intake.records(), "file_id", "record_no", "description"
    ) == [(1, 1, "bond")]
    rejections = collect_sorted_tuples(intake.rejections(), "file_id", "reason")
    assert rejections == [(3, "missing columns: TerritorioCon"), (4, "no header")]


def test_streamed_uploads_match_batch_read_of_accepted_files(spark, data_dir):
    accepted_df = validate_source_files(spark, data_dir).filter(
        "channel = 'retrain' AND status = 'accepted'"
    )
    records_df = (
        read_upload_csv(spark, data_dir)
        .drop("charset")
        .unionByName(read_workbooks(spark, data_dir))
    )
    assert collect_sorted_tuples(
        stream_upload_intake(spark, data_dir)
    ) == collect_sorted_tuples(records_df.join(accepted_df, "file_id", "left_semi"))


def test_streamed_entries_are_appended_exactly_once_and_unchanged(spark, data_dir):
    appended_rows = collect_dicts(stream_append_entries(spark, data_dir))
    entries_by_id = {
        entry["entry_id"]: entry for entry in read_stored_rows(data_dir, "form_entries")
    }
    row_ids = {row.pop("row_id") for row in appended_rows}
    assert len(row_ids) == len(appended_rows) == len(entries_by_id)
    assert min(row_ids) > max(
        record["row_id"] for record in read_stored_rows(data_dir, "fund_records")
    )
    assert {row["entry_id"]: row for row in appended_rows} == {
        entry_id: {name: entry.get(name) for name in appended_rows[0]}
        for entry_id, entry in entries_by_id.items()
    }
