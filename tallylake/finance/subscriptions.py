"""Parse and reconcile the subscription worksheets, which have a row per account and product and a column per month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.finance.loads import SheetTable
from tallylake.functions.money import TOTAL, coalesce_zero, parse_plain_number, total
from tallylake.functions.text import customer_key, product_id
from tallylake.operators.sheets import (
    header_cells,
    promote_headers,
    sheet_named,
    unpivot_date_columns,
)

SHEET = "Summary Subscriptions"

# The sheet header for each column, and the account name that marks the total row.
HEADERS = {"customer_name": ["Account"], "erp_id": ["ERP_ID"], "product": ["Product"]}
TOTAL_ROW_LABEL = "Total"

# Constant values applied to every row of these sheets.
CONSTANT_COLUMNS = {
    "brand": "Brand A",
    "currency": "USD",
    "revenue_type": "Subscription",
    "source": "Excel",
}
PRODUCT_FAMILY = "ProductA"

TABLE = SheetTable(
    "finance.subscriptions",
    columns=(
        *(
            "workbook",
            "row_no",
            "col_no",
            "customer_name",
            "product",
            "customer_key",
            "revenue_date",
            "mrr",
        ),
        *(*CONSTANT_COLUMNS, "product_id", "unique_id"),
    ),
    rejected_columns=(
        "workbook",
        "row_no",
        "col_no",
        "customer_name",
        "product",
        "revenue_date",
        "value",
    ),
)


def is_detail_row() -> Column:
    """Return a predicate that matches subscription rows, excluding totals, notes and blank rows."""
    return (F.col("customer_name") != TOTAL_ROW_LABEL) & F.col("product").isNotNull()


def subscription_rows(
    cells_df: DataFrame, sheet: str = SHEET, amount: Column | None = None
) -> DataFrame:
    """Unpivot each non-empty month cell into a month-end MRR row. Zeros and duplicates are kept.

    `amount` is the expression that parses a cell; by default, `value` is parsed as a plain number.
    Cells for which it evaluates to null are rejected.
    """
    detail_df = promote_headers(
        sheet_named(cells_df, sheet), HEADERS, keep_dated=True
    ).filter(is_detail_row())
    key = customer_key("erp_id", "customer_name")
    typed_df = unpivot_date_columns(detail_df).withColumns(
        {
            "customer_key": key,
            "revenue_date": F.last_day("header_date"),
            "mrr": parse_plain_number(F.col("value")) if amount is None else amount,
            **{name: F.lit(value) for name, value in CONSTANT_COLUMNS.items()},
            "product_id": product_id(PRODUCT_FAMILY, F.col("product")),
            "unique_id": key,
        }
    )
    is_rejected = F.col("mrr").isNull()
    return typed_df.select(
        *TABLE.columns,
        F.when(is_rejected, F.col("value")).alias("value"),
        F.when(is_rejected, "not_a_number").alias("reason"),
    )


def reconcile_totals(cells_df: DataFrame, sheet: str = SHEET) -> DataFrame:
    """Compare the sum of the detail rows with the sheet's last Total row, for each month column."""
    sheet_df = sheet_named(cells_df, sheet)
    wide_df = promote_headers(sheet_df, HEADERS, keep_dated=True)
    unpivoted_df = unpivot_date_columns(wide_df, keep_undated_rows=True).withColumn(
        "number", parse_plain_number(F.col("value"))
    )
    total_row_no = F.when(F.col("customer_name") == TOTAL_ROW_LABEL, F.col("row_no"))
    totals_df = unpivoted_df.groupBy("workbook", "col_no").agg(
        total(F.when(is_detail_row(), F.col("number"))).alias("detail_total"),
        F.count_if(is_detail_row() & F.col("number").isNull()).alias("bad_cells"),
        F.max(total_row_no).alias("total_row"),
        F.max_by("number", total_row_no).alias("stated"),
    )
    month_headers_df = header_cells(sheet_df).filter(F.col("header_date").isNotNull())
    last_total_row_no = F.max("total_row").over(Window.partitionBy("workbook"))
    joined_df = month_headers_df.join(
        totals_df, ["workbook", "col_no"], "full"
    ).withColumn(
        "stated_total",
        F.when(F.col("total_row") == last_total_row_no, F.col("stated")).cast(TOTAL),
    )
    return joined_df.filter(F.col("header_date").isNotNull()).select(
        "workbook",
        "col_no",
        F.last_day("header_date").alias("revenue_month"),
        coalesce_zero("detail_total").alias("detail_total"),
        coalesce_zero("bad_cells", "bigint").alias("bad_cells"),
        "stated_total",
        (F.col("stated_total") - coalesce_zero("detail_total"))
        .cast(TOTAL)
        .alias("difference"),
    )
