"""End-to-end tests for order execution, upload scoring and retraining on small synthetic files."""

import csv
from pathlib import Path

import pytest

from fundlabel.models.bundle import ModelBundle
from fundlabel.plans.orders import read_dataset, run_order
from fundlabel.plans.scoring import score_uploads
from fundlabel.queries import labels
from fundlabel.schema import prediction_columns
from fundlabel.sources.files import RECORDS_PER_CHUNK
from tests.raw_files import (
    LABELLED_HEADER,
    csv_bytes,
    make_files_df,
    sheet_xml,
    workbook_bytes,
)
from tests.support import collect_sorted_tuples
from tests.toy_records import LABELLED_ROWS, EDGE_CASE_ROWS, make_toy_records

N_RECORDS = len(LABELLED_ROWS + EDGE_CASE_ROWS)
FILE_ROWS = [
    LABELLED_HEADER,
    *([text, sector, territory] for text, _, sector, territory in LABELLED_ROWS),
]


class SimulatedCrashError(Exception):
    pass


def stop(*_, **__):
    raise SimulatedCrashError


def read_csv_output(folder: Path) -> list[list[str]]:
    (part_file,) = folder.glob("part-*")
    with part_file.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file))


@pytest.fixture(scope="module")
def bundle(spark):
    return ModelBundle.fit(make_toy_records(spark), "decision_tree")


def test_run_order_accepts_directories_and_single_files(spark, tmp_path):
    data_dir = tmp_path / "data"
    models_dir = str(tmp_path / "models")
    data_dir.mkdir()
    (data_dir / "train.xlsx").write_bytes(
        workbook_bytes(["", "", sheet_xml(FILE_ROWS)])
    )
    (data_dir / "broken.xlsx").write_bytes(b"damaged on purpose")
    (data_dir / "eval.csv").write_bytes(
        csv_bytes([*FILE_ROWS[:4], ["bank lisboa", "S15", "PRT"]], ",")
    )
    (data_dir / "new.csv").write_bytes(
        csv_bytes([["Remark", "DescricaoInstrumento"], ["mine", "steel madrid"]], ",")
    )

    run_order(spark, str(data_dir), models_dir, model_name="Logistic")
    eval_log_df = run_order(spark, str(data_dir), models_dir, "EVAL", "CSV", "logistic")
    log_rows = collect_sorted_tuples(
        eval_log_df, "line_no", "model_name", "accuracy_sector", "accuracy_territory"
    )
    assert log_rows == [(1, "logistic", 0.75, 1)]
    output_dir = tmp_path / "predictions"
    predictions_df = run_order(
        spark,
        str(data_dir / "new.csv"),
        models_dir,
        "pred",
        "csv",
        "logistic",
        str(output_dir),
    )
    assert collect_sorted_tuples(predictions_df, "sector_pred", "territory_pred") == [
        ("S11", "ESP")
    ]
    header, row = read_csv_output(*(output_dir / "predictions").glob("file_id=*"))
    assert header == ["Remark", "DescricaoInstrumento", *prediction_columns()]
    assert row[:4] == ["mine", "steel madrid", "S11", "ESP"]


def test_read_dataset_loads_valid_files_and_reports_skipped_files(
    spark, tmp_path, caplog
):
    data_dir = tmp_path / "data"
    skipped_files = [*(f"bad{i}.csv" for i in range(25)), "_march.csv", "empty.csv"]
    data_dir.mkdir()
    for name in ["a.csv", *skipped_files]:
        content = (
            b'"damaged on purpose'
            if "bad" in name
            else b"" if "empty" in name else csv_bytes(FILE_ROWS, ",")
        )
        (data_dir / name).write_bytes(content)
    assert read_dataset(
        spark, str(data_dir), "csv", str(tmp_path / "rejected")
    ).count() == len(LABELLED_ROWS)
    rejected_rows = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "rejected")), "file_name", "reason"
    )
    assert [name for name, reason in rejected_rows if reason] == sorted(skipped_files)
    assert "27 files were skipped" in caplog.text


@pytest.mark.parametrize(
    "choice", [{"order": "app"}, {"file_format": "ods"}, {"model_name": "forest"}]
)
def test_run_order_rejects_unknown_option_values(spark, choice):
    with pytest.raises(ValueError, match="Unknown"):
        run_order(spark, "data", "models", **choice)


def test_score_uploads_preserves_input_columns_per_file(spark, bundle, tmp_path):
    rows = [
        ["Observações", "DescricaoInstrumento", ""],
        ['a, "b"\nc', "steel madrid", "1"],
        ["", "bank lisboa"],
    ]
    uploads = {
        1: csv_bytes(rows, charset="iso-8859-1"),
        2: csv_bytes([["DescricaoInstrumento"]]),
        3: b"Descricao\nx",
    }
    scored_df = score_uploads(
        bundle, make_files_df(spark, uploads, "predict"), str(tmp_path)
    )
    assert collect_sorted_tuples(scored_df, "file_id", "record_no", "sector_pred") == [
        (1, 1, "S11"),
        (1, 2, "S122"),
    ]
    assert read_csv_output(tmp_path / "predictions" / "file_id=1") == [
        [*rows[0], *prediction_columns()],
        [*rows[1], "S11", "ESP", "1.0", "1.0"],
        [*rows[2], "", "S122", "PRT", "1.0", "1.0"],
    ]
    assert read_csv_output(tmp_path / "predictions" / "file_id=2") == [
        ["DescricaoInstrumento", *prediction_columns()]
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert collect_sorted_tuples(rejected_df, "file_id", "reason") == [
        (3, "missing columns: DescricaoInstrumento")
    ]


def test_score_uploads_preserves_all_rows_in_order_across_chunks(
    spark, bundle, tmp_path
):
    row_ids = [str(i) for i in range(3 * RECORDS_PER_CHUNK)]
    upload = csv_bytes(
        [["n", "DescricaoInstrumento"], *([row_id, "steel"] for row_id in row_ids)]
    )
    score_uploads(bundle, make_files_df(spark, {1: upload}, "predict"), str(tmp_path))
    assert [
        row[0] for row in read_csv_output(tmp_path / "predictions" / "file_id=1")
    ] == ["n", *row_ids]
