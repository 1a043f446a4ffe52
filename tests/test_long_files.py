"""Tests for files that exceed a task's buffer limit. All files are synthetic, and one is deliberately corrupt."""

import pyarrow as pa
import pytest

from fundlabel.sources import files
from fundlabel.sources.files import (
    CHANNELS,
    RECORDS_PER_CHUNK,
    decode_files,
    list_files,
)
from tests.raw_files import LABELLED_HEADER, csv_bytes, sheet_xml, workbook_bytes
from tests.support import collect_dicts

RECORDS = [
    [f"steel madrid {i}", "S11", "ESP"] for i in range(2 * RECORDS_PER_CHUNK + 1)
]


@pytest.mark.parametrize("held_bytes", [0, 60 * RECORDS_PER_CHUNK])
def test_two_pass_decoding_matches_single_pass(spark, tmp_path, held_bytes):
    contents = {
        "bare.csv": csv_bytes([LABELLED_HEADER]),
        "cut.csv": csv_bytes([LABELLED_HEADER, *RECORDS]) + b'"cut',
        "latin.csv": csv_bytes([LABELLED_HEADER, *RECORDS])
        + "aço;S11;ESP".encode("iso-8859-1"),
        "wide.xlsx": workbook_bytes(
            [sheet_xml([LABELLED_HEADER, *RECORDS, ["bank", "S122", "PRT", "remark"]])]
        ),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files_df = list_files(spark, str(tmp_path), "retrain")
    sort_cols = ["file_name", "first_record_no"]

    chunks = collect_dicts(
        decode_files(files_df, held_bytes=held_bytes).orderBy(*sort_cols)
    )
    assert chunks == collect_dicts(decode_files(files_df).orderBy(*sort_cols))
    assert {
        chunk["file_name"]: (chunk["n_records"], chunk["header"]) for chunk in chunks
    } == {
        "bare.csv": (0, LABELLED_HEADER),
        "cut.csv": (None, None),
        "latin.csv": (len(RECORDS) + 1, LABELLED_HEADER),
        "wide.xlsx": (len(RECORDS) + 1, [*LABELLED_HEADER, None]),
    }


def test_decoding_memory_does_not_grow_with_file_size(monkeypatch):
    allocated_bytes = []
    original_pieces = files._pieces

    def spy_pieces(rows):
        for batch in original_pieces(rows):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield batch

    def measure_peak_bytes(repeats: int, max_buffer_bytes: int) -> int:
        allocated_bytes.clear()
        content = csv_bytes([LABELLED_HEADER, *RECORDS * repeats])
        baseline_bytes = pa.total_allocated_bytes()
        chunks = files._decode_file_chunks(
            content, "csv", CHANNELS["retrain"], max_buffer_bytes
        )
        assert sum(len(chunk["records"]) for chunk in chunks) == repeats * len(RECORDS)
        return max(allocated_bytes) - baseline_bytes

    monkeypatch.setattr(files, "_pieces", spy_pieces)
    assert measure_peak_bytes(16, 2**19) < 2**21 < measure_peak_bytes(16, 2**30)
