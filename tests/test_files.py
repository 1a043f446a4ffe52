import csv
import io
from collections import Counter

import pandas as pd
import pytest

from fundlabel.queries import files as queries
from fundlabel.schema import FILE_HEADERS
from fundlabel.sources.files import (
    RECORDS_PER_CHUNK,
    extract_accepted_records,
    decode_files,
    extract_records,
    build_file_report,
    list_files,
    preview_files,
    get_rejected_files,
)
from tests.raw_files import (
    LABELLED_HEADER,
    csv_bytes,
    make_files_df,
    sheet_xml,
    workbook_bytes,
)
from tests.support import collect_dicts, read_stored_rows, collect_sorted_tuples

RECORD = ["Ações", "S11", "NA"]


@pytest.fixture(scope="module")
def chunks(spark):
    # Synthetic uploads; files 5-9 are deliberately malformed.
    uploads = {
        1: csv_bytes([LABELLED_HEADER, RECORD], charset="iso-8859-1"),
        2: csv_bytes(
            [
                ["", *LABELLED_HEADER[::-1], "TerritorioCon"],
                ["0", *RECORD[::-1], "second"],
                ["1", "_Z"],
            ]
        ),
        3: workbook_bytes(
            [sheet_xml([LABELLED_HEADER, [*RECORD, "beyond the header"]])]
        ),
        4: csv_bytes([LABELLED_HEADER]),
        5: csv_bytes([LABELLED_HEADER, RECORD], separator=","),
        6: csv_bytes([["DescricaoInstrumento", "TerritorioCon "], ["x", "y"]]),
        7: csv_bytes([LABELLED_HEADER, *[RECORD] * 20]) + b'"open',
        8: b"PK not a workbook",
        9: b"",
    }
    return decode_files(make_files_df(spark, uploads, "retrain"))


def test_report_has_one_status_per_file(chunks):
    assert collect_sorted_tuples(
        build_file_report(chunks), "file_id", "status", "missing_headers", "n_records"
    ) == [
        (1, "accepted", None, 1),
        (2, "accepted", None, 2),
        (3, "accepted", None, 1),
        (4, "accepted", None, 0),
        (5, "missing_columns", ",".join(LABELLED_HEADER), 1),
        (6, "missing_columns", "SetorInstitucionalCon,TerritorioCon", 1),
        (7, "unreadable", None, None),
        (8, "unreadable", None, None),
        (9, "unreadable", None, None),
    ]


def test_rejected_files_include_reason(chunks):
    reasons = collect_sorted_tuples(get_rejected_files(chunks), "file_id", "reason")
    assert {file_id: reason.split(":")[0] for file_id, reason in reasons} == {
        5: "missing columns",
        6: "missing columns",
        7: "unclosed quote",
        8: "broken workbook",
        9: "no header",
    }


def test_columns_resolve_to_first_exact_header_match(chunks):
    columns = [
        "file_id",
        "record_no",
        "charset",
        "description",
        "sector",
        "territory",
        "maturity",
    ]
    assert collect_sorted_tuples(
        extract_accepted_records(chunks, ["charset"]), *columns
    ) == [
        (1, 1, "iso-8859-1", *RECORD, None),
        (2, 1, "utf-8", *RECORD, None),
        (2, 2, "utf-8", None, None, "_Z", None),
        (3, 1, None, *RECORD, None),
    ]


def test_record_numbers_are_consecutive_across_chunks(spark):
    n_records = 2 * RECORDS_PER_CHUNK + 3
    content = csv_bytes(
        [["DescricaoInstrumento"], *([number] for number in range(1, n_records + 1))]
    )
    chunks_df = decode_files(make_files_df(spark, {1: content}, "predict"))
    expected = [(number, str(number)) for number in range(1, n_records + 1)]
    assert (
        collect_sorted_tuples(extract_records(chunks_df), "record_no", "description")
        == expected
    )
    assert (
        collect_sorted_tuples(preview_files(chunks_df), "record_no", "description")
        == expected[:10]
    )
    assert collect_sorted_tuples(build_file_report(chunks_df), "n_records") == [
        (n_records,)
    ]


def test_reads_directory_recursively_with_optional_format_filter(spark, tmp_path):
    (tmp_path / "march").mkdir()
    (tmp_path / "a.csv").write_bytes(csv_bytes([LABELLED_HEADER, RECORD], ","))
    (tmp_path / "latin.csv").write_bytes(
        csv_bytes([LABELLED_HEADER, RECORD], ",", "iso-8859-1")
    )
    (tmp_path / "march" / "B.XLSX").write_bytes(
        workbook_bytes(["", "", sheet_xml([LABELLED_HEADER, RECORD])])
    )
    (tmp_path / "notes.txt").write_text("no data")

    def read_accepted(file_format: str | None) -> list[tuple]:
        chunks_df = decode_files(
            list_files(spark, str(tmp_path), "dataset", file_format)
        )
        return collect_sorted_tuples(
            extract_accepted_records(chunks_df, ["file_name"]),
            "file_name",
            "description",
        )

    assert read_accepted(None) == [("B.XLSX", "Ações"), ("a.csv", "Ações")]
    assert read_accepted("csv") == [("a.csv", "Ações")]


def test_reports_hidden_and_empty_files_skipped_by_spark(spark, tmp_path):
    input_dir = tmp_path / "first quarter"
    for name in (
        "a é%20.csv",
        "_march.csv",
        "deep/er/.april.CSV",
        "_old/b.csv",
        "_SUCCESS",
        "empty é.csv",
    ):
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(
            b"" if "empty" in name else csv_bytes([LABELLED_HEADER, RECORD], ",")
        )

    def get_errors_by_file(path) -> dict[str, str | None]:
        report_df = build_file_report(
            decode_files(list_files(spark, str(path), "dataset"))
        )
        assert report_df.count() == report_df.select("file_name").distinct().count()
        return {
            name: error and error.split(":")[0]
            for name, error in collect_sorted_tuples(report_df, "file_name", "flaw")
        }

    hidden_errors = dict.fromkeys(["_march.csv", ".april.CSV", "b.csv"], "hidden")
    assert get_errors_by_file(input_dir) == {
        "a é%20.csv": None,
        "empty é.csv": "no header",
        **hidden_errors,
    }
    assert get_errors_by_file(input_dir / "_march.csv") == {"_march.csv": "hidden"}


def test_source_csv_records_match_pandas(spark, data_dir):
    report = {
        row["file_id"]: row
        for row in collect_dicts(queries.validate_source_files(spark, data_dir))
    }
    expected = {}
    for file in read_stored_rows(data_dir, "source_files"):
        if (
            file["file_format"] == "csv"
            and report[file["file_id"]]["status"] != "unreadable"
        ):
            content = file["file_bytes"]
            charset = (
                "utf-8-sig"
                if content.decode(errors="ignore").encode() == content
                else "iso-8859-1"
            )
            separator = "," if file["channel"] == "dataset" else ";"
            pandas_df = pd.read_csv(
                io.BytesIO(content),
                sep=separator,
                encoding=charset,
                dtype=str,
                na_filter=False,
            )
            for number, record in enumerate(pandas_df.to_dict("records"), start=1):
                expected[file["file_id"], number] = [
                    record.get(header) or None for header in FILE_HEADERS.values()
                ]
    actual = collect_dicts(queries.read_dataset_csv(spark, data_dir)) + collect_dicts(
        queries.read_upload_csv(spark, data_dir)
    )
    assert len(actual) == len(expected)
    assert {
        (row["file_id"], row["record_no"]): [row[name] for name in FILE_HEADERS]
        for row in actual
    } == expected


def test_source_workbook_and_preview_row_counts_match_report(spark, data_dir):
    report = collect_dicts(queries.validate_source_files(spark, data_dir))
    formats = {
        file["file_id"]: file["file_format"]
        for file in read_stored_rows(data_dir, "source_files")
    }
    assert sorted(row["file_id"] for row in report) == sorted(formats)
    non_empty_files = [row for row in report if row["n_records"]]
    assert Counter(
        row["file_id"] for row in collect_dicts(queries.read_workbooks(spark, data_dir))
    ) == {
        row["file_id"]: row["n_records"]
        for row in non_empty_files
        if formats[row["file_id"]] == "xlsx"
    }
    assert Counter(
        row["file_id"]
        for row in collect_dicts(queries.preview_uploads(spark, data_dir))
    ) == {
        row["file_id"]: min(row["n_records"], 10)
        for row in non_empty_files
        if row["status"] == "accepted" and row["channel"] != "dataset"
    }
