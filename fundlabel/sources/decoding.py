"""Parse the bytes of a single CSV file or workbook into rows of strings. Runs on executors.

Spark's CSV source cannot read from a binary column, use a different header and character set per file, or
reject a file as a whole, and Spark has no workbook source.
"""

import csv
import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain
from xml.etree import ElementTree

MAX_SHEET_COLUMNS = 16_384

NO_HEADER = "no header"
NOT_UTF8 = "not valid UTF-8"
UNCLOSED_QUOTE = "unclosed quote"
RECORD_TOO_MANY_FIELDS = "record longer than the header"

# Lone surrogates never occur in decoded text, so they are safe to use as sentinels.
_EOF_SENTINEL = "\ud800"
_BARE_CR_SENTINEL = "\ud801"

_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnreadableFileError(Exception):
    """Raised when an entire file must be rejected. The message is the reason reported to the sender."""


def detect_charset(content: bytes, fallback_charset: str | None) -> str:
    """Return ``utf-8`` if the content is valid UTF-8, otherwise the fallback. Raise if there is no fallback."""
    try:
        content.decode("utf-8")
    except UnicodeDecodeError:
        if fallback_charset is None:
            raise UnreadableFileError(NOT_UTF8) from None
        return fallback_charset
    return "utf-8"


def csv_rows(
    content: bytes, charset: str, separator: str
) -> Iterator[list[str | None]]:
    """Yield the header and then the records of a CSV file. Empty lines are skipped and empty values become None."""
    text = content.decode(charset, errors="replace").removeprefix("\N{BYTE ORDER MARK}")
    n_columns = None
    for row in parse_csv_records(text, separator):
        n_columns = n_columns or len(row)
        if len(row) > n_columns:
            raise UnreadableFileError(RECORD_TOO_MANY_FIELDS)
        yield row


def parse_csv_records(text: str, separator: str) -> Iterator[list[str | None]]:
    """Parse a block of complete CSV records and yield the field values of each."""
    # Only LF and CRLF end a line. Mask bare CRs, which the csv module would also treat as line breaks.
    text, n_bare_crs = re.subn(r"\r(?!\n)", _BARE_CR_SENTINEL, text)
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 2))
    # The sentinel line parses as two fields unless it falls inside an unclosed quote.
    lines = chain(io.StringIO(text, newline=""), [separator + _EOF_SENTINEL])
    for row in filter(None, csv.reader(lines, delimiter=separator)):
        if row[-1] == _EOF_SENTINEL:
            return
        if row[-1].endswith(_EOF_SENTINEL):
            raise UnreadableFileError(UNCLOSED_QUOTE)
        if n_bare_crs:
            row = [value.replace(_BARE_CR_SENTINEL, "\r") for value in row]
        yield [value or None for value in row]


def workbook_rows(content: bytes, sheet_index: int) -> Iterator[list[str | None]]:
    """Yield the non-empty rows of a sheet (zero-based index in tab order). Numbers are returned as stored text."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_path, shared_string_paths = _locate_parts(archive, sheet_index)
            shared_strings = [
                _extract_text(item)
                for path in shared_string_paths
                for item in _iter_elements(archive, path, "si")
            ]
            for row in _iter_elements(archive, sheet_path, "row"):
                if values := _parse_row_values(row, shared_strings):
                    yield [
                        values.get(column_index)
                        for column_index in range(max(values) + 1)
                    ]
    except _WORKBOOK_ERRORS as error:
        raise UnreadableFileError(f"broken workbook: {error}") from error


def _locate_parts(archive: zipfile.ZipFile, sheet_index: int) -> tuple[str, list[str]]:
    """Return the archive paths of the requested sheet and of the shared string tables."""
    paths_by_rel_id, shared_string_paths = {}, []
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        path = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        paths_by_rel_id[rel.attrib["Id"]] = path
        if rel.get("Type", "").endswith("/sharedStrings"):
            shared_string_paths.append(path)
    sheet_rel_ids = [
        rel_id
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
        for name, rel_id in sheet.items()
        if name.endswith("}id")
    ]
    if sheet_index >= len(sheet_rel_ids):
        raise UnreadableFileError(f"no sheet number {sheet_index + 1}")
    return paths_by_rel_id[sheet_rel_ids[sheet_index]], shared_string_paths


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _extract_text(element: ElementTree.Element | None) -> str:
    """Return the plain or rich text of a string element, excluding phonetic hints."""
    if element is None:
        return ""
    namespace = _get_namespace(element)
    return "".join(
        run.findtext(f"{namespace}t", "")
        for run in [element, *element.findall(f"{namespace}r")]
    )


def _parse_row_values(row: ElementTree.Element, shared: list[str]) -> dict[int, str]:
    """Return a row's non-empty values, keyed by zero-based column index."""
    values = {}
    column_index = -1
    namespace = _get_namespace(row)
    for cell in row.findall(f"{namespace}c"):
        cell_ref, cell_type = cell.get("r"), cell.get("t")
        column_index = _parse_column_index(cell_ref) if cell_ref else column_index + 1
        value = (
            _extract_text(cell.find(f"{namespace}is"))
            if cell_type == "inlineStr"
            else cell.findtext(f"{namespace}v")
        )
        if value and cell_type == "s":
            value = shared[int(value)]
        if value:
            values[column_index] = value
    return values


def _get_namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _parse_column_index(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_number <= MAX_SHEET_COLUMNS:
        raise ValueError(f"no such cell: {cell_ref}")
    return column_number - 1
