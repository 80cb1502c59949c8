"""Parse and aggregate the profitability worksheets: volume, commission and fees per business and month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.finance.loads import SheetTable
from tallylake.functions.dates import (
    DATE_FORMATS,
    month_index,
    month_start,
    parse_sheet_date,
    year_quarter,
)
from tallylake.functions.money import (
    MONEY,
    TOTAL,
    ratio_or_zero,
    coalesce_zero,
    parse_plain_number,
    total,
)
from tallylake.functions.text import product_id
from tallylake.operators.calendar import value_at_period_offset
from tallylake.operators.joins import join_expand
from tallylake.operators.sheets import promote_headers, sheet_named
from tallylake.operators.versions import drop_null_keys

SHEET = "Updated Variance by MID"

# Accepted sheet headers for each column, in order of preference.
TEXT_COLUMN_HEADERS = {
    "business": ["Account Name"],
    "business_key": ["ODIN_ID", "BusinessKey"],
    "payment_type": ["Payment Type"],
}
NUMERIC_COLUMN_HEADERS = {
    "gross_txn_volume": ["Gross Txn Volume"],
    "net_txn_count": ["Txn Count"],
    "gross_commission": ["Gross Commission"],
    "interchange": ["Interchange"],
    "other_fees": ["Other Fees"],
    "net_commission": ["Net Commission"],
}
DATE_COLUMN_HEADERS = {"report_date": ["Month"]}

# Constant values applied to every row of these sheets.
CONSTANT_COLUMNS = {
    "payment_method": "DEBIT",
    "transaction_type": "SALE",
    "currency": "USD",
}
BUSINESS_UNIT = "Business Unit A"
PRODUCT = "ProductA"

TABLE = SheetTable(
    "finance.profitability",
    columns=(
        *(
            "workbook",
            "row_no",
            *TEXT_COLUMN_HEADERS,
            *NUMERIC_COLUMN_HEADERS,
            "report_date",
            "business_group",
        ),
        *(
            "payment_method",
            "transaction_type",
            "txn_count",
            "currency",
            "parent_name",
            "product_id",
        ),
    ),
    rejected_columns=("workbook", "row_no", "cells"),
)


def parse_profitability_rows(cells_df: DataFrame, sheet: str = SHEET) -> DataFrame:
    """Return one typed row per non-empty sheet row. Missing numbers default to 0 and missing dates stay null.

    A row with an unparseable number or date gets a `reason` listing the invalid columns, and keeps
    its raw values in `cells`.
    """
    raw_df = promote_headers(
        sheet_named(cells_df, sheet),
        TEXT_COLUMN_HEADERS | NUMERIC_COLUMN_HEADERS | DATE_COLUMN_HEADERS,
    )
    parsed_cols = {
        name: parse_plain_number(F.col(name)) for name in NUMERIC_COLUMN_HEADERS
    }
    parsed_cols["report_date"] = parse_sheet_date(F.col("report_date"), DATE_FORMATS)
    typed_df = raw_df.select(
        "workbook",
        "row_no",
        *TEXT_COLUMN_HEADERS,
        F.struct(*TEXT_COLUMN_HEADERS, *parsed_cols).alias("cells"),
        *_alias_columns(parsed_cols),
    )
    parse_errors = [
        F.when(F.col(name).isNull() & F.col(f"cells.{name}").isNotNull(), f"bad_{name}")
        for name in parsed_cols
    ]
    validated_df = typed_df.withColumn(
        "reason", F.nullif(F.concat_ws(",", *parse_errors), F.lit(""))
    )
    return validated_df.withColumns(
        {
            **{name: coalesce_zero(name, MONEY) for name in NUMERIC_COLUMN_HEADERS},
            **{name: F.lit(value) for name, value in CONSTANT_COLUMNS.items()},
            "cells": F.when(F.col("reason").isNotNull(), F.col("cells")),
            "business_group": F.col("business"),
            "txn_count": F.bround(coalesce_zero("net_txn_count", MONEY), 0).cast(
                "bigint"
            ),
            "product_id": product_id(BUSINESS_UNIT, F.lit(PRODUCT)),
        }
    )


def with_parent_name(df: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Add `parent_name`. Accepted rows fan out to every customer row with the same key; rejected rows never match."""
    parents_df = dim_customer.withColumn(
        "_match", F.struct("business_key", F.lit(True).alias("accepted"))
    )
    keyed_df = df.withColumn(
        "_match", F.struct("business_key", F.col("reason").isNull().alias("accepted"))
    )
    return join_expand(keyed_df, parents_df, "_match", ["parent_name"]).drop("_match")


def aggregate_by_parent(profitability_df: DataFrame) -> DataFrame:
    """Compute totals and net margin per quarter and parent, plus a rollup row per quarter (`is_total`)."""
    amount_cols = ("gross_txn_volume", "gross_commission", "net_commission")
    agg_exprs = [
        F.sum("txn_count").alias("txn_count"),
        *[total(name).alias(name) for name in amount_cols],
    ]
    quarter = year_quarter("report_date").alias("year_quarter")
    per_business_df = profitability_df.groupBy(
        quarter, "parent_name", "business_key"
    ).agg(*agg_exprs)
    grouping_sets = [["year_quarter", "parent_name"], ["year_quarter"]]
    rollup_df = per_business_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        (F.grouping("parent_name") == 1).alias("is_total"),
        F.count_distinct("business_key").alias("businesses"),
        *agg_exprs,
    )
    margin = ratio_or_zero(F.col("net_commission"), F.col("gross_txn_volume")).alias(
        "net_margin"
    )
    return rollup_df.select(
        "year_quarter",
        "is_total",
        "parent_name",
        "businesses",
        "txn_count",
        *amount_cols,
        margin,
    )


def variance(df: DataFrame) -> DataFrame:
    """Decompose each business's month-over-month change in net commission into volume and rate effects.

    The volume effect is the change in volume multiplied by the previous month's commission rate;
    the rate effect is the remainder.
    """
    amount_cols = ("gross_txn_volume", "net_commission")
    accepted_df = drop_null_keys(
        df.filter(F.col("reason").isNull()), ["business_key", "report_date"]
    )
    monthly_df = accepted_df.groupBy(
        "business_key", month_start("report_date").alias("report_month")
    ).agg(*[total(name).alias(name) for name in amount_cols])
    lagged_df = monthly_df.withColumn("month", month_index("report_month")).withColumns(
        {
            f"earlier_{name}": value_at_period_offset(
                name, ["business_key"], "month", -1
            )
            for name in amount_cols
        }
    )
    prev_volume = F.col("earlier_gross_txn_volume")
    prev_commission = F.col("earlier_net_commission")
    volume_effect = _prorate_amount(
        F.col("gross_txn_volume") - prev_volume, prev_commission, prev_volume
    )
    variance_df = lagged_df.withColumns(
        {
            "variance": (F.col("net_commission") - prev_commission).cast(TOTAL),
            "volume_effect": F.when(prev_volume > 0, volume_effect),
        }
    )
    rate_effect = (
        (F.col("variance") - F.col("volume_effect")).cast(TOTAL).alias("rate_effect")
    )
    return variance_df.select(
        *monthly_df.columns, "variance", "volume_effect", rate_effect
    )


def _prorate_amount(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return `amount * numerator / denominator` for a positive denominator, rounded half away from zero to cents.

    Uses integer cents to avoid the double rounding that decimal division would introduce.
    """
    amount, numerator, denominator = (
        (value * 100).cast("decimal(38,0)")
        for value in (amount, numerator, denominator)
    )
    product = amount * numerator
    biased_dividend = F.abs(product) * 2 + denominator
    cents = (biased_dividend - biased_dividend % (denominator * 2)) / (denominator * 2)
    return (F.when(product < 0, -cents).otherwise(cents) / 100).cast(TOTAL)


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
