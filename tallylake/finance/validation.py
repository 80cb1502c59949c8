"""Validate finance workbooks before the reporting model loads them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.finance import profitability, rates, subscriptions
from tallylake.session import materialize
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.workbooks import VALUE_TYPES, as_sheet_cells, inspect_workbooks

FINDINGS_TABLE = "quality.workbook_findings"
QUARANTINE_TABLE = "quarantine.unreadable_workbooks"

# Required row 1 headers per sheet. Each inner list holds accepted aliases; the first is reported if none is present.
REQUIRED_HEADERS = {
    subscriptions.SHEET: [*subscriptions.HEADERS.values()],
    profitability.SHEET: [
        ["Account ID"],
        *(
            profitability.TEXT_COLUMN_HEADERS
            | profitability.NUMERIC_COLUMN_HEADERS
            | profitability.DATE_COLUMN_HEADERS
        ).values(),
    ],
    rates.SHEET: [rates.HEADERS["month"]],
}


def validate_workbooks(lake: Lakehouse, files_df: DataFrame) -> DataFrame:
    """Write and return one finding per file and worksheet, and quarantine unreadable files with a `reason`.

    `path` must be unique per file. The `verdict` is the first that applies: `unreadable`, with null
    sheet and counts; `other_sheet` if no job loads the sheet; `bad_headers` if there are
    `missing_headers` or conflicting rate headers; `bad_cells` if cells contain errors or uncalculated
    formulas; otherwise `ok`. A wide-format rate sheet (with date headers) needs no month column.
    """
    cell_type = F.col("cell_type")
    sheet = F.col("sheet")
    cells_df = materialize(
        inspect_workbooks(files_df).withColumn(
            "value", F.when(F.col("row_no") == 1, F.col("value"))
        )
    )
    known_headers = sorted(
        {
            name
            for required in REQUIRED_HEADERS.values()
            for aliases in required
            for name in aliases
        }
    )
    sheet_stats_df = cells_df.groupBy("path", "sheet").agg(
        F.count_if(cell_type.isin(*VALUE_TYPES)).alias("value_cells"),
        F.count_if(cell_type == "error").alias("error_cells"),
        F.count_if(cell_type == "uncalculated").alias("uncalculated_cells"),
        F.collect_set(
            F.when(
                (cell_type == "text") & F.col("value").isin(known_headers),
                F.col("value"),
            )
        ).alias("headers"),
    )
    rate_headers_df = as_sheet_cells(
        cells_df.filter((sheet == rates.SHEET) & cell_type.isin(*VALUE_TYPES))
    )
    layouts_df = rates.sheet_layouts(rate_headers_df).withColumnRenamed(
        "workbook", "path"
    )
    joined_df = sheet_stats_df.join(
        layouts_df.withColumn("sheet", F.lit(rates.SHEET)), ["path", "sheet"], "left"
    )
    verdict = (
        F.when(sheet.isNull(), "unreadable")
        .when(~sheet.isin(*REQUIRED_HEADERS), "other_sheet")
        .when(
            (F.size("missing_headers") > 0) | F.col("fault").isNotNull(), "bad_headers"
        )
        .when(F.col("error_cells") + F.col("uncalculated_cells") > 0, "bad_cells")
        .otherwise("ok")
    )
    detail_cols = (
        "value_cells",
        "error_cells",
        "uncalculated_cells",
        "missing_headers",
    )
    findings_df = (
        joined_df.withColumn("missing_headers", _missing_headers())
        .withColumn("verdict", verdict)
        .select(
            "path",
            "sheet",
            "verdict",
            *[
                F.when(sheet.isNotNull(), F.col(name)).alias(name)
                for name in detail_cols
            ]
        )
    )
    unreadable_df = cells_df.filter(F.col("problem").isNotNull()).select(
        "path", F.col("problem").alias("reason")
    )
    lake.publish(
        lake.draft(FINDINGS_TABLE, findings_df),
        lake.draft(QUARANTINE_TABLE, unreadable_df),
    )
    return lake.read(FINDINGS_TABLE)


def _missing_headers() -> Column:
    needs_headers = ~F.col("is_wide").eqNullSafe(True)
    missing = [
        F.when(
            (F.col("sheet") == sheet)
            & needs_headers
            & ~F.arrays_overlap("headers", F.lit(aliases)),
            aliases[0],
        )
        for sheet, required in REQUIRED_HEADERS.items()
        for aliases in required
    ]
    return F.array_sort(F.array_compact(F.array(*missing)))
