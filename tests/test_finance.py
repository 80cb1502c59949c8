import datetime as dt
import io
import random
import re
import zipfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from html import unescape

import pyarrow as pa
import pytest

from tallylake.finance import profitability, queries, subscriptions
from tests.support import day, input_rows, rows, sheet, table, workbook


def test_invalid_profitability_rows_are_quarantined_once(spark, lake):
    cells = sheet(
        "book",
        profitability.SHEET,
        ["ODIN_ID", "Txn Count", "Month"],
        ["k", "2.5", None],
        ["k", "n/a", "TBD"],
    )
    customers = table(
        spark, "dim_customer", [("k", "K", "First"), ("k", "K", "Second")]
    )
    enriched_df = profitability.with_parent_name(
        profitability.parse_profitability_rows(table(spark, "sheet_cells", cells)),
        customers,
    )
    stored = profitability.TABLE.store(lake, enriched_df)
    assert rows(stored, "parent_name", "txn_count", "interchange") == [
        ("First", 2, 0),
        ("Second", 2, 0),
    ]
    assert rows(
        lake.read(profitability.TABLE.quarantine),
        "row_no",
        "cells.net_txn_count",
        "reason",
    ) == [(3, "n/a", "bad_net_txn_count,bad_report_date")]


def test_subscription_sheets_keep_zeros_and_drop_totals(spark, lake):
    cells = sheet(
        "book",
        subscriptions.SHEET,
        ["Account", "ERP_ID", "Product", "1/1/2024", "2/1/2024"],
        ["Acme", "E1", "Pro", "10", None],
        ["Bolt", None, "Lite", "0", "#REF!"],
        ["Total", None, "All", "10", "5"],
        [None, "E3", "Pro", "1", "1"],
        ["Core", "E4", None, "1", "1"],
    )
    stored = subscriptions.TABLE.store(
        lake, subscriptions.subscription_rows(table(spark, "sheet_cells", cells))
    )
    assert rows(stored, "customer_key", "revenue_date", "mrr", "product_id") == [
        ("Bolt", day("2024-01-31"), 0, "ProductA-Lite"),
        ("E1", day("2024-01-31"), 10, "ProductA-Pro"),
    ]
    assert rows(
        lake.read(subscriptions.TABLE.quarantine), "row_no", "col_no", "value"
    ) == [(3, 5, "#REF!")]


def inline_string_cell(text):
    return f'<c t="inlineStr"><is><t>{text}</t></is></c>'


@pytest.fixture(scope="module")
def sample_cells(spark, small_data):
    """Extract the sample workbooks' cells using regular expressions instead of an XML parser."""
    cells = {}
    for file in input_rows(spark, small_data, "landing_files"):
        if not file["workbook"] or not zipfile.is_zipfile(io.BytesIO(file["workbook"])):
            continue
        archive = zipfile.ZipFile(io.BytesIO(file["workbook"]))
        parts = {
            name.removeprefix("xl/"): archive.read(name).decode()
            for name in archive.namelist()
        }
        shared_strings = re.findall(
            r"<t[^>]*>(.*?)</t>", parts["sharedStrings.xml"], re.S
        )
        targets = dict(
            re.findall(
                r'Id="(\w+)"[^>]*Target="([^"]+)"', parts["_rels/workbook.xml.rels"]
            )
        )
        for name, rel_id in re.findall(
            r'<sheet name="([^"]+)"[^>]*r:id="(\w+)"', parts["workbook.xml"]
        ):
            for letters, row_no, attrs, inner_xml in re.findall(
                r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', parts[targets[rel_id]], re.S
            ):
                col_no = sum(
                    (ord(letter) - 64) * 26**power
                    for power, letter in enumerate(reversed(letters))
                )
                value = re.sub(r"<[^>]+>", "", inner_xml)
                cell_type = (
                    "boolean"
                    if 't="b"' in attrs
                    else "text" if "t=" in attrs else "number"
                )
                if 't="s"' in attrs:
                    value = shared_strings[int(value)]
                elif cell_type == "boolean":
                    value = "true" if value == "1" else "false"
                cells[file["path"], name, int(row_no), col_no] = (
                    cell_type,
                    unescape(value),
                    's="1"' in attrs,
                )
    return cells


def sample_rows(sample_cells, sheet_name):
    """Return (header cell, cell) pairs for each data row of the named sheets, keyed by path and row number."""
    cells_by_row = defaultdict(list)
    for (path, tab, row_no, col_no), cell in sample_cells.items():
        if tab == sheet_name and row_no > 1 and (path, tab, 1, col_no) in sample_cells:
            cells_by_row[path, row_no].append(
                (sample_cells[path, tab, 1, col_no], cell)
            )
    return cells_by_row


def parse_cell_date(cell, patterns=("%Y-%m-%d", "%m/%d/%Y", "%b %Y", "%B %Y")):
    _, value, is_date = cell
    if is_date:
        return day("1899-12-30") + dt.timedelta(days=int(value))
    for pattern in patterns:
        try:
            return dt.datetime.strptime(value, pattern).date()
        except ValueError:
            continue
    return None


def round_to_cents(text):
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
