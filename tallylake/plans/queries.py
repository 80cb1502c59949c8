"""Multi-stage jobs that read from a data directory and write to a scratch lakehouse."""

import datetime as dt
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.areas import ENTITY, MERCHANT_FEE, TRANSACTION, AddedField, Area
from tallylake.functions.dates import start_of_day
from tallylake.ingest.exports import filter_loadable_files
from tallylake.operations.run_log import RUN_LOG, RunLog, daily_run_report
from tallylake.operators.shaping import repartition_to_cores
from tallylake.payments import silver, warehouse
from tallylake.payments.inputs import merchants, pending, posted
from tallylake.plans import (
    audit,
    daily_load,
    dashboards,
    evolution,
    full_refresh,
    layers,
    partial_refresh,
    recovery,
    reporting_model,
    upload_load,
)
from tallylake.session import materialize
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.landing import read_landing
from tallylake.sources.tables import AS_OF, read_table, table_path

# Fields added to transaction exports since the initial silver schema, and the field alias that some senders use.
ADDED_FIELDS = (
    AddedField("channel"),
    AddedField("is_test", "boolean"),
    AddedField("terminal_id", path=("terminal", "id")),
    AddedField("tags", "array<string>"),
)
FIELD_ALIASES = {"settlement_amount": ["settlementAmount"]}


def full_refresh_files_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the landed JSON files to the report feed."""
    return full_refresh.refresh_all(
        Lakehouse.scratch(spark), table_path(data_dir, "landing_files"), AS_OF
    )


def _load_uploads_to_silver(
    spark: SparkSession, data_dir: str, area: Area
) -> DataFrame:
    silver_dfs = upload_load.load_uploads(
        Lakehouse.scratch(spark), read_table(spark, data_dir, "upload_requests"), [area]
    )
    return silver_dfs[area].select(area.key, *area.fields, "blob_path", "request_id")


def uploads_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed transactions from the upload log's envelopes, with each row's source upload."""
    return _load_uploads_to_silver(spark, data_dir, TRANSACTION)


def uploaded_fees_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed merchant fees from the upload log's envelopes, with each row's source upload."""
    return _load_uploads_to_silver(spark, data_dir, MERCHANT_FEE)


def uploaded_entities_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load merchant master data from the upload log's envelopes, with each row's source upload."""
    return _load_uploads_to_silver(spark, data_dir, ENTITY)


def uploads_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the upload log in two runs, a month apart, and return the report feed."""
    lake = Lakehouse.scratch(spark)
    requests = read_table(spark, data_dir, "upload_requests")
    cutoff = start_of_day(dt.date(2025, 6, 1))
    upload_load.uploads_to_report(
        lake, requests.filter(F.col("received_at") < cutoff), cutoff
    )
    return upload_load.uploads_to_report(
        lake, requests.filter(F.col("received_at") >= cutoff), AS_OF
    )


def daily_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly summary after three scheduled loads on top of the posted transactions.

    The second load is interrupted between the merge and the summary refresh, then retried.
    """
    return (
        _lake_after_three_loads(spark, data_dir)
        .read(warehouse.SUMMARY_MONTHLY)
        .drop("last_updated", *silver.MONTH_PARTITION_COLUMNS)
    )


def job_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the logged attempts, counts and durations in seconds for the three loads of `daily_incremental_run`."""
    return daily_run_report(_lake_after_three_loads(spark, data_dir).read(RUN_LOG))


def nightly_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and monthly summary rows inserted, updated or deleted by each of four nightly loads.

    The third load is interrupted between the merge and the summary refresh, then retried.
    """
    cutoffs = [start_of_day(dt.date(2025, 6, day)) for day in (28, 29, 30)]
    return layers.change_feed(_lake_after_loads(spark, data_dir, cutoffs))


def layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each layer with a full rebuild, by month, after two scheduled loads (one interrupted and retried)."""
    lake = _lake_after_loads(spark, data_dir, [start_of_day(dt.date(2025, 6, 24))])
    return audit.audit_layers(lake, TRANSACTION, merchants(spark, data_dir))


def _lake_after_three_loads(spark: SparkSession, data_dir: str) -> Lakehouse:
    return _lake_after_loads(
        spark,
        data_dir,
        [start_of_day(dt.date(2025, 3, 1)), start_of_day(dt.date(2025, 6, 1))],
    )


def _lake_after_loads(
    spark: SparkSession, data_dir: str, cutoffs: list[dt.datetime]
) -> Lakehouse:
    """Seed a lakehouse with the posted transactions, load up to each cutoff, then load the remaining rows.

    The load for the last cutoff is interrupted and retried.
    """
    lake = Lakehouse.scratch(spark)
    raw_df = pending(spark, data_dir)
    merchants_df = materialize(merchants(spark, data_dir))
    with RunLog(lake, "migration") as log:
        silver.upsert_typed_rows(lake, TRANSACTION, posted(spark, data_dir))
        layers.rebuild(lake, TRANSACTION, merchants_df, AS_OF, log)
    for cutoff in [*cutoffs, None]:
        if cutoff == cutoffs[-1]:
            with suppress(InterruptedError), RunLog(lake, "daily_load", cutoff) as log:
                daily_load.merge_new_rows(lake, raw_df, cutoff, log)
                raise InterruptedError
        daily_load.run_daily_load(lake, raw_df, merchants_df, cutoff, AS_OF)
    return lake


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver transactions up to April 2025, add and backfill new columns, then load the remaining files."""
    lake = Lakehouse.scratch(spark)
    files = filter_loadable_files(
        _read_landing_files(spark, data_dir), [TRANSACTION.name]
    )
    cutoff = start_of_day(dt.date(2025, 4, 1))
    recovery.load_silver(
        lake, files.filter(F.col("modified_at") < cutoff), cutoff, [TRANSACTION]
    )
    evolution.evolve_schema(lake, TRANSACTION, ADDED_FIELDS, FIELD_ALIASES)
    recovery.load_silver(lake, files, AS_OF, [TRANSACTION])
    added_columns = [field.name for field in ADDED_FIELDS]
    return silver.read(lake, TRANSACTION).select(
        TRANSACTION.key, *TRANSACTION.fields, *added_columns, "source_file"
    )


def rebuild_from_retained_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which records a rebuild from the files retained by the lifecycle policy would recover, change or lose."""
    current_lake = Lakehouse.scratch(spark)
    rebuilt_lake = Lakehouse.scratch(spark)
    return recovery.run_recovery_drill(
        current_lake, rebuilt_lake, _read_landing_files(spark, data_dir), AS_OF
    )


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(
        read_landing(spark, table_path(data_dir, "landing_files")), "path"
    )


def daily_load_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report feed after two scheduled loads of the landed files: a week before `AS_OF`, and at `AS_OF`."""
    lake = Lakehouse.scratch(spark)
    files = read_landing(spark, table_path(data_dir, "landing_files"))
    cutoff = AS_OF - dt.timedelta(days=7)
    daily_load.load_new_files(lake, files.filter(F.col("modified_at") < cutoff), cutoff)
    return daily_load.load_new_files(lake, files, AS_OF).drop("created_at")


def incremental_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stored daily summary with the last week's loads, and return the rows for the affected dates."""
    lake = Lakehouse.scratch(spark)
    raw_df = pending(spark, data_dir)
    in_last_week = F.col("ingestion_ts") >= AS_OF - dt.timedelta(days=7)
    silver.upsert_typed_rows(
        lake,
        TRANSACTION,
        silver.merged_transactions(
            posted(spark, data_dir), raw_df.filter(~in_last_week)
        ),
    )
    partial_refresh.rebuild_daily_totals(lake)
    affected_dates = partial_refresh.merge_and_refresh_days(
        lake, raw_df.filter(in_last_week)
    )
    return (
        lake.read(partial_refresh.DAILY_TOTALS)
        .filter(partial_refresh.activity_date_in(affected_dates))
        .drop(*silver.MONTH_PARTITION_COLUMNS)
    )


def report_feed_window_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending loads, refresh only the feed's last seven months, and return the stored feed."""
    lake = Lakehouse.scratch(spark)
    posted_df = posted(spark, data_dir)
    window_start = dt.date(2024, 12, 1)
    partial_refresh.refresh_feed_window(
        lake, posted_df, warehouse.FEED_START, AS_OF.date()
    )
    merged_df = silver.merged_transactions(posted_df, pending(spark, data_dir))
    return partial_refresh.refresh_feed_window(
        lake, merged_df, window_start, AS_OF.date()
    ).select(
        "merchant_id",
        "activity_date",
        "year_month",
        "transaction_count",
        "settlement_total",
        (F.col("activity_date") >= window_start).alias("refreshed"),
    )


def reporting_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the five tables of the reporting model, and return summary statistics for each."""
    input_dfs = [
        read_table(spark, data_dir, name) for name in ("sheet_cells", "dim_customer")
    ]
    return reporting_model.refresh_model(
        Lakehouse.scratch(spark),
        posted(spark, data_dir),
        merchants(spark, data_dir),
        *input_dfs,
        AS_OF
    )


def sheets_to_converted_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute USD commission per month and parent company from the profitability and FX rate worksheets."""
    input_dfs = [
        read_table(spark, data_dir, name) for name in ("sheet_cells", "dim_customer")
    ]
    return reporting_model.build_commission_by_parent(
        Lakehouse.scratch(spark), *input_dfs
    )


def sheets_to_subscription_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's monthly ARR, first and last month, and top-ten flag from the subscription worksheets."""
    return reporting_model.build_subscription_measures(
        Lakehouse.scratch(spark), read_table(spark, data_dir, "sheet_cells")
    )


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly extracts for the overview, analysis and drill-down dashboards."""
    revenue_dfs = [
        read_table(spark, data_dir, name)
        for name in (
            "subscription_facts",
            "commission_facts",
            "fx_rates",
            "dim_customer",
        )
    ]
    return dashboards.write_extracts(
        Lakehouse.scratch(spark),
        posted(spark, data_dir),
        merchants(spark, data_dir),
        *revenue_dfs
    )
