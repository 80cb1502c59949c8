"""Tests for unusual but valid workbook XML and pre-load validation. All workbooks are synthetic."""

import io
import re
import zipfile
from collections import Counter
from xml.etree import ElementTree

from tallylake.finance import queries
from tests.support import input_rows, landed, rows, table, workbook

SPREADSHEETML_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"

# Maps each cell XML variant to its expected parsed value.
CELL_XML_CASES = {
    "<c><v >1250</v ></c >": "1250",
    "<c\n t = 'n'><v>1<!-- </row> -->2<?note </row>?>5</v></c>": "125",
    '<c t="inlineStr"><is><t xml:space="preserve" >Total</t></is></c>': "Total",
    f'<c t="inlineStr"><is>\n <t xmlns="{SPREADSHEETML_NAMESPACE}">Total</t>\n</is></c>': "Total",
    '<c t="inlineStr"><is><t><![CDATA[<t> & </row>]]></t></is></c>': "<t> & </row>",
    '<c t="inlineStr"><is><t> \t\n&#13;"\'é😀 </t></is></c>': " \t\n\r\"'é😀 ",
    '<c t="inlineStr"><is><r><t> </t></r><r><rPr><b/></rPr><t>null</t></r></is></c>': " null",
    '<c t="str"><f>A1</f><v>  </v></c>': "  ",
    '<c xmlns:r="urn:other" xmlns:t="urn:other" t:t="b" r:r="ZZ9"><v>7</v><r:v>8</r:v></c>': "7",
    '<c t="&#115;"><v> 0 </v></c>': " shared ",
}


def rewritten(workbook_bytes, transform):
    source = zipfile.ZipFile(io.BytesIO(workbook_bytes))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in source.namelist():
            archive.writestr(*transform(name, source.read(name).decode()))
    return buffer.getvalue()


def files(spark, workbooks):
    return table(
        spark,
        "landing_files",
        [landed(name, None, workbook=content) for name, content in workbooks.items()],
    )


def build_rows_xml(*sheet_rows):
    def build_cell_xml(text):
        return (
            text
            if text.startswith("<")
            else f'<c t="inlineStr"><is><t>{text}</t></is></c>'
        )

    return "".join(
        f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in sheet_rows
    )


def test_sample_workbook_cell_counts_match_reference_parser(spark, small_data):
    expected = {}
    for file in input_rows(spark, small_data, "rate_workbooks"):
        if not zipfile.is_zipfile(io.BytesIO(file["workbook"] or b"")):
            expected[file["file_id"]] = (None, None, None)
            continue
        archive, cell_counts = zipfile.ZipFile(io.BytesIO(file["workbook"])), Counter()
        for sheet_path in (
            name
            for name in archive.namelist()
            if re.fullmatch(r"xl/worksheets/\w+\.xml", name)
        ):
            for cell in ElementTree.fromstring(archive.read(sheet_path)).iterfind(
                ".//{*}c"
            ):
                cell_text = cell.findtext("{*}v") or cell.findtext(".//{*}t")
                cell_counts["error" if cell.get("t") == "e" else "value"] += bool(
                    cell_text
                )
                cell_counts["pending"] += (
                    cell.find("{*}f") is not None and cell.find("{*}v") is None
                )
        expected[file["file_id"]] = (
            cell_counts["value"],
            cell_counts["error"],
            cell_counts["pending"],
        )
    by_file = (
        queries.workbook_validation(spark, small_data)
        .filter("file_id IS NOT NULL")
        .groupBy("file_id")
    )
    assert {
        row[0]: row[1:]
        for row in rows(by_file.sum("value_cells", "error_cells", "uncalculated_cells"))
    } == expected
