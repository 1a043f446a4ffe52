"""Compare split CSV reads with whole-file reads. All files are synthetic, and many are deliberately malformed."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from fundlabel.sources import csv_splits
from fundlabel.sources.csv_splits import SplitLimits, decode_csv_files
from fundlabel.sources.files import (
    CHANNELS,
    decode_files,
    extract_records,
    build_file_report,
    list_files,
)
from tests.raw_files import LABELLED_HEADER, csv_bytes
from tests.support import collect_dicts, collect_sorted_tuples

CSV_FRAGMENTS = [
    "a",
    "é",
    "01",
    " ",
    "\\",
    "\x00",
    ",",
    ";",
    '"',
    '"',
    '""',
    "\n",
    "\n",
    "\r\n",
    "\r",
    "\N{BYTE ORDER MARK}",
]
SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def split_bytes(spark):
    def set_split_size(size: int) -> None:
        spark.conf.set(SPLIT_SIZE_KEY, size)
        spark.conf.set("spark.sql.files.maxPartitionNum", 8)

    yield set_split_size
    spark.conf.unset(SPLIT_SIZE_KEY)
    spark.conf.unset("spark.sql.files.maxPartitionNum")


def random_csv_bytes(rng: random.Random, separator: str) -> bytes:
    def random_text(max_fragments: int) -> str:
        return "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, max_fragments)))

    header = [*LABELLED_HEADER, random_text(12), *[""] * rng.choice([0, 8])]
    rows = [
        [random_text(rng.choice([4, 60])) for _ in range(rng.randint(1, 4))]
        for _ in range(rng.randint(0, 6))
    ]
    prefix = rng.choice([b"", b"", b"\xef\xbb\xbf", b"\n\r\n" * 20])
    suffix = rng.choice([b""] * 5 + [b"\r"] + [b"\xe9"] * prefix.isascii())
    return (
        prefix
        + csv_bytes([header, *rows], separator)
        + random_text(40).encode()
        + suffix
    )


def collect_results_by_file(chunks_df) -> dict:
    """Return each file's validation result followed by its numbered records, keyed by file name."""
    results = defaultdict(list)
    for chunk in sorted(
        collect_dicts(chunks_df), key=lambda chunk: chunk["first_record_no"]
    ):
        validation_result = [
            chunk[name] for name in ("status", "missing_headers", "header", "n_records")
        ]
        results[chunk["file_name"]] += [validation_result] * (
            chunk["first_record_no"] == 1
        )
        results[chunk["file_name"]] += enumerate(
            chunk["records"], chunk["first_record_no"]
        )
    return results


@pytest.mark.parametrize(
    ("channel", "size", "piece_lines"), [("dataset", 23, 100), ("retrain", 150, 2)]
)
def test_split_reads_match_whole_file_reads(
    spark, tmp_path, split_bytes, channel, size, piece_lines
):
    rng = random.Random(size)
    header = csv_bytes([LABELLED_HEADER], CHANNELS[channel].separator)
    files = {
        f"{number}.csv": random_csv_bytes(rng, CHANNELS[channel].separator)
        for number in range(size)
    }
    files |= {
        "empty.csv": b"",
        "mark.csv": b"\xef\xbb\xbf",
        "blank.csv": b"\n\r\n",
        "_hidden.csv": header,
    }
    files |= {
        "a b+%41é.CSV": header.strip(),
        "other.csv": b"x\n1\n",
        "notes.txt": header,
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected = collect_results_by_file(
        decode_files(list_files(spark, str(tmp_path), channel, "csv"))
    )
    assert (
        0.2 * size
        < sum(result[0][0] == "accepted" for result in expected.values())
        < size
    )
    split_bytes(size)
    assert (
        collect_results_by_file(
            decode_csv_files(
                spark, str(tmp_path), CHANNELS[channel], SplitLimits(piece_lines)
            )
        )
        == expected
    )


def test_file_is_read_in_parallel_and_rejected_if_last_line_is_malformed(
    spark, tmp_path, split_bytes, monkeypatch
):
    rows = [[f'line {number}\n"next",\nlast', "01", "NA"] for number in range(20_000)]
    suffixes = {"whole": b"", "cut": b'"cut', "wide": b"a,b,c,d", "latin": b"\xe9"}
    suffixes["huge"] = b'"' + b"x\n" * 99_999 + b'"'
    for name, suffix in suffixes.items():
        (tmp_path / f"{name}.csv").write_bytes(
            csv_bytes([LABELLED_HEADER, *rows], ",") + suffix
        )
    file_id = decode_csv_files(spark, str(tmp_path / "whole.csv")).first().file_id

    split_bytes(100_000)
    scan_dfs = []
    original_scan = csv_splits._scan_splits
    monkeypatch.setattr(
        csv_splits,
        "_scan_splits",
        lambda *args: scan_dfs.append(original_scan(*args)) or scan_dfs[0],
    )
    chunks_df = decode_csv_files(
        spark, str(tmp_path), limits=SplitLimits(record_bytes=150_000)
    )
    assert scan_dfs[0].groupBy("file").count().agg(F.min("count")).first()[0] >= 7
    assert collect_sorted_tuples(build_file_report(chunks_df), "file_name", "flaw") == [
        ("cut.csv", "unclosed quote"),
        ("huge.csv", "record of more than 150000 bytes"),
        ("latin.csv", "not valid UTF-8"),
        ("whole.csv", None),
        ("wide.csv", "record longer than the header"),
    ]
    records = collect_sorted_tuples(
        extract_records(chunks_df),
        "record_no",
        "file_id",
        "description",
        "sector",
        "territory",
    )
    assert records == [
        (number, file_id, *row) for number, row in enumerate(rows, start=1)
    ]


def test_parser_yields_one_batch_per_input_row():
    input_columns = {
        "file": [7] * 3,
        "charset": ["utf-8"] * 3,
        "first_no": [0, 2, 3],
        "data": [b"a,b\n1,\n", None, b'"x,y"\n'],
    }
    parsed_batches = csv_splits._parse_record_batches(
        iter([pa.record_batch(input_columns)]), ","
    )
    assert [batch["records"].to_pylist() for batch in parsed_batches] == [
        [[["a", "b"], ["1", None]]],
        [None],
        [[["x,y"]]],
    ]
