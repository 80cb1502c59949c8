"""Validation of raw records before they are merged."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.areas import TRANSACTION, Area
from tallylake.functions.dates import parse_date
from tallylake.functions.money import parse_amount
from tallylake.quality.counts import check_count
from tallylake.session import run_concurrently
from tallylake.sources.lakehouse import Lakehouse

REQUIRED_FIELDS = ("id", "merchant_id", "activity_date", "settlement_amount")


def find_raw_key_violations(raw_tables: Mapping[Area, DataFrame]) -> DataFrame:
    """Return the null and duplicate keys of each area; `distinct_versions` is 1 for exact duplicates.

    Rows are pre-aggregated per version, so a hot key shuffles only its distinct versions.
    """

    def classify_keys(area: Area, raw_df: DataFrame) -> DataFrame:
        version_counts = raw_df.groupBy(
            F.col(area.raw_key).alias("key_value"), *area.fields
        ).count()
        key_counts = version_counts.groupBy("key_value").agg(
            F.sum("count").alias("row_count"), F.count("*").alias("distinct_versions")
        )
        violation = F.when(F.col("key_value").isNull(), "null_key").when(
            F.col("row_count") > 1, "repeated_key"
        )
        return key_counts.select(
            F.lit(area.name).alias("area"),
            "key_value",
            violation.alias("violation"),
            *key_counts.columns[1:],
        )

    classified_keys = reduce(
        DataFrame.unionByName,
        [classify_keys(area, raw_df) for area, raw_df in raw_tables.items()],
    )
    return classified_keys.filter(F.col("violation").isNotNull())


def get_failed_checks(
    area: Area = TRANSACTION, required_fields: Sequence[str] = REQUIRED_FIELDS
) -> Column:
    """Return a sorted array of the names of the checks a raw row fails; empty for a valid row.

    `missing_<field>` means a required field is null; `bad_<field>` means a value cannot be parsed.
    """
    parsers = dict.fromkeys(area.dates, parse_date) | dict.fromkeys(
        area.amounts, parse_amount
    )
    checks = {f"missing_{name}": F.col(name).isNull() for name in required_fields} | {
        f"bad_{name}": F.col(name).isNotNull() & parse(F.col(name)).isNull()
        for name, parse in parsers.items()
    }
    return F.array_remove(
        F.array(*[F.when(checks[name], name).otherwise("") for name in sorted(checks)]),
        "",
    )


def quarantine(
    lake: Lakehouse,
    raw_df: DataFrame,
    area: Area = TRANSACTION,
    required_fields: Sequence[str] = REQUIRED_FIELDS,
) -> DataFrame:
    """Split raw rows into a valid table and a quarantine table, and return the quarantined rows.

    Rejected rows are stored unchanged, with their `reasons`. Neither table is replaced unless their
    row counts sum to the input count.
    """
    valid_table = f"bronze.{area.name}_valid"
    quarantine_table = f"quarantine.{area.name}_raw"
    checked_df = raw_df.withColumn("reasons", get_failed_checks(area, required_fields))
    target_table = F.when(F.size("reasons") == 0, valid_table).otherwise(
        quarantine_table
    )
    staged_tables = lake.draft_split(
        checked_df,
        target_table,
        {valid_table: raw_df.columns, quarantine_table: checked_df.columns},
    ).values()
    input_count, *output_counts = run_concurrently(
        lake.spark, raw_df.count, *[staged.rows.count for staged in staged_tables]
    )
    check_count("valid and quarantined rows", sum(output_counts), input_count)
    lake.publish(*staged_tables)
    return lake.read(quarantine_table)
