"""Builders for synthetic CSV files and XLSX workbooks."""

import csv
import io
import zipfile
from xml.sax.saxutils import escape

from fundlabel.runtime import create_local_df

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
LABELLED_HEADER = ["DescricaoInstrumento", "SetorInstitucionalCon", "TerritorioCon"]


def csv_bytes(rows: list[list], separator: str = ";", charset: str = "utf-8") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(rows)
    return buffer.getvalue().encode(charset)


def sheet_xml(rows: list[list[str]]) -> str:
    def cell_xml(value: str) -> str:
        return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    return "".join(f"<row>{''.join(map(cell_xml, row))}</row>" for row in rows)


def workbook_bytes(sheets: list[str], shared_strings: str = "") -> bytes:
    """Build an XLSX workbook whose sheet files are numbered in reverse tab order."""
    sheet_ids = range(len(sheets), 0, -1)
    tabs = "".join(
        f'<sheet name="tab{n}" sheetId="{n}" r:id="link{n}"/>' for n in sheet_ids
    )
    rels = "".join(
        f'<Relationship Id="link{n}" Type="{RELATIONSHIPS_NS}/worksheet" Target="sheets/{n}.xml"/>'
        for n in sheet_ids
    )
    rels += f'<Relationship Id="text" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="/xl/text.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        workbook = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{tabs}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels}</Relationships>"
        )
        archive.writestr(
            "xl/text.xml", f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
        )
        for n, rows in zip(sheet_ids, sheets):
            sheet = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
            archive.writestr(f"xl/sheets/{n}.xml", sheet)
    return buffer.getvalue()


def make_files_df(spark, contents: dict[int, bytes], channel: str):
    """Build a files DataFrame from contents keyed by file ID. Contents with a ZIP signature are marked as XLSX."""
    formats = {
        file_id: "xlsx" if content.startswith(b"PK") else "csv"
        for file_id, content in contents.items()
    }
    rows = [
        (i, f"file{i}.{formats[i]}", channel, formats[i], content)
        for i, content in contents.items()
    ]
    schema = "file_id bigint, file_name string, channel string, file_format string, file_bytes binary"
    return create_local_df(spark, rows, schema)
