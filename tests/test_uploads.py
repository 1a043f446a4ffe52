"""Tests for upload folders with CSV files too large for one task. All files are synthetic, some deliberately corrupt."""

import csv

import pytest
from fundlabel.sources.files import (
    extract_accepted_records,
    decode_files,
    build_file_report,
    list_files,
)
from fundlabel.sources.uploads import decode_uploads
from tests.raw_files import LABELLED_HEADER, csv_bytes, sheet_xml, workbook_bytes
from tests.support import collect_dicts

TASK_BYTES = 2_000
SMALL_FILE_ROWS = [["bank lisboa", "S122", "PRT"]] * 2
LARGE_FILE_ROWS = [[f'steel madrid;\n"{i}"', "S11", "ESP"] for i in range(300)]
FILES = {
    "small.csv": csv_bytes([LABELLED_HEADER, *SMALL_FILE_ROWS]),
    "at the limit.csv": csv_bytes([LABELLED_HEADER, *SMALL_FILE_ROWS]).ljust(
        TASK_BYTES, b"\n"
    ),
    "over the limit.csv": csv_bytes([LABELLED_HEADER, *SMALL_FILE_ROWS]).ljust(
        TASK_BYTES + 1, b"\n"
    ),
    "large.CSV": csv_bytes([LABELLED_HEADER, *LARGE_FILE_ROWS])
    + "aço madrid;S11;ESP".encode("iso-8859-1"),
    "cut.csv": csv_bytes([LABELLED_HEADER, *LARGE_FILE_ROWS]) + b'"cut',
    "book.xlsx": workbook_bytes([sheet_xml([LABELLED_HEADER, *SMALL_FILE_ROWS])]),
    "empty.csv": b"",
    "_hidden.csv": csv_bytes([LABELLED_HEADER, *LARGE_FILE_ROWS]),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("uploads")
    for name, content in FILES.items():
        (folder / name).write_bytes(content)
    return folder


@pytest.fixture(scope="module")
def chunks(spark, folder):
    """Decode the uploads with a binaryFile size limit that prevents reading any large file whole."""
    spark_conf = {
        "spark.sql.sources.binaryFile.maxLength": 4 * TASK_BYTES,
        "spark.sql.files.maxPartitionBytes": 3_000,
    }
    assert len(FILES["cut.csv"]) > 4 * TASK_BYTES
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    try:
        return decode_uploads(spark, str(folder), "retrain", TASK_BYTES)
    finally:
        for key in spark_conf:
            spark.conf.unset(key)


def test_file_size_does_not_affect_validation_results_or_records(spark, folder, chunks):
    def collect_report_and_records(decoded_df):
        report_df = build_file_report(decoded_df).drop("file_id").orderBy("file_name")
        records_df = (
            extract_accepted_records(decoded_df, ["file_name"])
            .drop("file_id")
            .orderBy("file_name", "record_no")
        )
        return collect_dicts(report_df), collect_dicts(records_df)

    report, records = collect_report_and_records(chunks)
    assert (report, records) == collect_report_and_records(
        decode_files(list_files(spark, str(folder), "retrain"))
    )
    assert [row["file_name"] for row in report] == sorted(FILES)
    assert "aço madrid" in [row["description"] for row in records]


def test_single_large_workbook_is_not_parsed_as_csv(spark, folder):
    (report,) = collect_dicts(
        build_file_report(
            decode_uploads(spark, str(folder / "book.xlsx"), "retrain", 10)
        )
    )
    assert (report["status"], report["n_records"]) == ("accepted", len(SMALL_FILE_ROWS))
