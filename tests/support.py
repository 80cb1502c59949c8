"""Test helpers for building small inputs and comparing results."""

import base64
import datetime as dt
import io
import json
import os
import uuid
import zipfile
from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from unittest import mock

import duckdb
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from tallylake.session import create_small_df
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.tables import SCHEMAS, read_table


def day(text):
    return dt.date.fromisoformat(text)


def instant(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def money(amount):
    return None if amount is None else Decimal(str(amount))


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Dates, timestamps and decimals may be passed as strings."""
    struct_type = StructType.fromDDL(schema)
    parsers = {"date": day, "timestamp": instant, "decimal": money}

    def coerce_row(row):
        values = (
            [row.get(name) for name in struct_type.names]
            if isinstance(row, dict)
            else row
        )
        return tuple(
            (
                parsers[field.dataType.typeName()](value)
                if field.dataType.typeName() in parsers
                and isinstance(value, (str, int, float))
                else value
            )
            for field, value in zip(struct_type, values, strict=True)
        )

    return create_small_df(spark, [coerce_row(row) for row in rows], schema)


def table(spark, name, rows):
    """Create a DataFrame with the named input table's schema. Columns omitted from a dict are null."""
    return make_df(spark, SCHEMAS[name], rows)


def raw_transaction(
    record_id, key, ingested_at="2025-01-01", load_type="daily", **fields
):
    metadata = {
        "load_type": load_type,
        "source_file": f"{load_type}/{ingested_at}.json",
        "ingestion_ts": ingested_at,
    }
    return {"record_id": record_id, "id": key, "merchant_id": "m", **metadata, **fields}


def landed(path, content, modified_at="2025-01-01", **overrides):
    text = (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )
    return {
        "path": path,
        "blob_type": "blockBlob",
        "modified_at": modified_at,
        "size_bytes": 1,
        "content": text,
        **overrides,
    }


def write_files(root, files):
    for path, content in files.items():
        os.makedirs((root / path).parent, exist_ok=True)
        (root / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


def principal(*claims):
    """Return a fake base64-encoded principal with the given claims."""
    return base64.b64encode(json.dumps({"claims": list(claims)}).encode()).decode()


WRITER_PRINCIPAL = principal({"typ": "role", "val": "DataIngest.Write"})


def make_upload_request(
    request_id, received_at, filename, records=None, area="transaction"
):
    body = {
        "filename": filename,
        "upload_type": "daily",
        "table": area,
        "records": records,
    }
    return request_id, received_at, WRITER_PRINCIPAL, json.dumps(body)


def sheet(workbook_name, sheet_name, *sheet_rows):
    """Flatten worksheet rows into one tuple per cell."""
    return [
        (workbook_name, sheet_name, row_no, col_no, value)
        for row_no, row in enumerate(sheet_rows, 1)
        for col_no, value in enumerate(row, 1)
    ]


def workbook(sheets, shared_strings=(), number_formats=()):
    """Build an XLSX file as bytes from each sheet's row XML, shared string XML and number formats."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_relationships(*relationships):
        elements = "".join(
            f'<Relationship Id="{rel_id}" Type="{rel_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{elements}</Relationships>'

    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="t{n}"/>' for n, name in enumerate(sheets)
    )
    formats_xml = "".join(
        f'<numFmt numFmtId="{164 + n}" formatCode="{code}"/>'
        for n, code in enumerate(number_formats)
    )
    styles_xml = "".join(
        f'<xf numFmtId="{format_id}"/>'
        for format_id in (0, 14, *range(164, 164 + len(number_formats)))
    )
    parts = {
        "_rels/.rels": build_relationships(("b", "officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {xmlns} xmlns:r="{rel_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("s", "sharedStrings", "strings.xml"),
            ("f", "styles", "styles.xml"),
            *[(f"t{n}", "worksheet", f"/xl/tabs/{n}.xml") for n in range(len(sheets))],
        ),
        "xl/strings.xml": f"<sst {xmlns}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        "xl/styles.xml": f"<styleSheet {xmlns}><numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>",
        **{
            f"xl/tabs/{n}.xml": f"<worksheet {xmlns}><sheetData>{xml}</sheetData></worksheet>"
            for n, xml in enumerate(sheets.values())
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return tuple(value) if isinstance(value, list) else value


def _arrow_to_tuples(arrow_table):
    return [
        tuple(map(_to_comparable, row))
        for row in zip(*[column.to_pylist() for column in arrow_table.columns])
    ]


def rows(df, *columns):
    """Collect a DataFrame as tuples, sorted with nulls last."""
    collected = _arrow_to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])


def collect_by_key(df, key, *columns):
    """Return a dict mapping each key to a column value, or to a tuple if multiple columns are given."""
    return {
        row[0]: row[1] if len(columns) == 1 else row[1:]
        for row in _arrow_to_tuples(df.select(key, *columns).toArrow())
    }


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path}{'/*.parquet' if os.path.isdir(path) else ''}'"
        )
    return connection


def assert_matches_sql(df, query, data_dir):
    expected_table = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert df.columns == expected_table.column_names
    actual = Counter(_arrow_to_tuples(df.toArrow()))
    expected = Counter(_arrow_to_tuples(expected_table))
    assert (
        actual == expected
    ), f"Surplus: {list(actual - expected)[:3]}; missing: {list(expected - actual)[:3]}"


def input_rows(spark, data_dir, name):
    return read_table(spark, data_dir, name).toArrow().to_pylist()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before(method_name, table_name, after_calls=0):
    """Patch a `Lakehouse` method to raise `SimulatedCrash` for one table after `after_calls` successful calls."""
    original = getattr(Lakehouse, method_name)
    calls = []

    def inject_failure(self, first_arg, *args, **kwargs):
        if table_name in [getattr(arg, "table", arg) for arg in (first_arg, *args)]:
            calls.append(first_arg)
            if len(calls) > after_calls:
                raise SimulatedCrash(table_name)
        return original(self, first_arg, *args, **kwargs)

    setattr(Lakehouse, method_name, inject_failure)
    try:
        yield
    finally:
        setattr(Lakehouse, method_name, original)


@contextmanager
def settings(spark, overrides):
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def written_plans():
    """Capture the physical plan string of each write in the block, keyed by output path or table name."""
    plans = {}

    def capture_plan(write_method):
        def wrapper(writer, target, *args, **kwargs):
            plans[target] = writer._df._jdf.queryExecution().executedPlan().toString()
            return write_method(writer, target, *args, **kwargs)

        return wrapper

    patched_methods = {
        name: capture_plan(getattr(DataFrameWriter, name))
        for name in ("parquet", "saveAsTable")
    }
    with mock.patch.multiple(DataFrameWriter, **patched_methods):
        yield plans


@contextmanager
def stage_sizes(spark):
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    task_counts += [
        stage_info.numTasks
        for stage_info in map(tracker.getStageInfo, stage_ids)
        if stage_info
    ]
