"""Tests for CSV and workbook decoding. All malformed files in this module are synthetic."""

from contextlib import suppress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlabel.sources.decoding import (
    UnreadableFileError,
    csv_rows,
    detect_charset,
    workbook_rows,
)
from tests.raw_files import csv_bytes, sheet_xml, workbook_bytes


def parse(text: str) -> list[list]:
    return list(csv_rows(text.encode(), "utf-8", ";"))


@settings(database=None)
@given(
    st.lists(st.lists(st.text('aç;,"\\\r\n \x00'), min_size=3, max_size=3), max_size=6)
)
def test_csv_round_trip(rows):
    assert list(csv_rows(csv_bytes(rows), "utf-8", ";")) == [
        [value or None for value in row] for row in rows
    ]


@pytest.mark.parametrize(
    ("text", "rows"),
    [
        ('\ufeff"a";b\r\n\r\n\n01;NA', [["a", "b"], ["01", "NA"]]),
        ('a;b\n""\n;\n \n', [["a", "b"], [None], [None, None], [" "]]),
        ('a;b\n5" disk;"x"y\n', [["a", "b"], ['5" disk', "xy"]]),
        ("a;b\nx\ry;z\n", [["a", "b"], ["x\ry", "z"]]),
        ("", []),
    ],
)
def test_csv_corner_cases(text, rows):
    assert parse(text) == rows


def test_csv_fields_have_no_size_limit():
    assert parse("a\n" + "x" * 500_000)[1] == ["x" * 500_000]


@pytest.mark.parametrize(
    ("text", "flaw"),
    [
        ('a;b\n"x', "unclosed"),
        ('a;b\n"', "unclosed"),
        ('a;b\nx;"y""\n', "unclosed"),
        ("a;b\nx;y;\n", "longer"),
    ],
)
def test_rejects_malformed_csv(text, flaw):
    with pytest.raises(UnreadableFileError, match=flaw):
        parse(text)


def test_single_invalid_utf8_byte_triggers_charset_fallback():
    assert detect_charset("Ações".encode(), "iso-8859-1") == "utf-8"
    assert detect_charset("Ações".encode() + b"\xe7", "iso-8859-1") == "iso-8859-1"
    with pytest.raises(UnreadableFileError):
        detect_charset(b"\xe7", None)


def test_sheets_are_indexed_in_tab_order():
    workbook = workbook_bytes(
        [sheet_xml([[name]]) for name in ("first", "second", "third")]
    )
    assert [list(workbook_rows(workbook, index)) for index in (0, 2)] == [
        [["first"]],
        [["third"]],
    ]
    with pytest.raises(UnreadableFileError, match="no sheet number 4"):
        list(workbook_rows(workbook, 3))


def test_parses_all_cell_types():
    shared_strings = "<si><t> a </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows = (
        '<row r="2"><c r="A2"/><c r="B2" t="s"><v>2</v></c></row>'
        '<row r="5"><c r="A5" t="s"><v>0</v></c><c r="C5" t="s"><v>1</v></c><c><v>8</v></c>'
        '<c r="AA5" t="str"><f>A1</f><v>NA</v></c></row>'
    )
    assert list(workbook_rows(workbook_bytes([rows], shared_strings), 0)) == [
        [" a ", None, "rich", "8", *[None] * 22, "NA"]
    ]


@pytest.mark.parametrize(
    "rows", ["<row>", '<row><c t="s"><v>9</v></c></row>', '<row><c r="ZZZZZZ1"/></row>']
)
def test_rejects_malformed_sheets(rows):
    with pytest.raises(UnreadableFileError, match="broken workbook"):
        list(workbook_rows(workbook_bytes([rows]), 0))


def test_corrupt_workbook_raises_only_unreadable_file_error():
    workbook = workbook_bytes([sheet_xml([["a", "b"]] * 3)])
    for position in range(len(workbook)):
        for byte in (b"", b"\x01", b"\x0c", b"\x0e", b"\xff"):
            with suppress(UnreadableFileError):
                list(
                    workbook_rows(
                        workbook[:position] + byte + workbook[position + 1 :], 0
                    )
                )
