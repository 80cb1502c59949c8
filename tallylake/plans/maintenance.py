"""Lakehouse table maintenance, to run between loads. It does not change any data visible to readers."""

from tallylake.areas import MERCHANT_FEE, TRANSACTION
from tallylake.ingest import bronze, uploads
from tallylake.ingest.compaction import compact_loads
from tallylake.payments import silver
from tallylake.plans import layers, partial_refresh
from tallylake.plans.upload_load import get_upload_area
from tallylake.sources.lakehouse import Lakehouse
from tallylake.streaming import loads, monitors


def compact_all(lake: Lakehouse) -> dict[str, int]:
    """Compact each day's bronze loads, and compact each merged table's changes into its base table.

    Returns the number of days or merges compacted for each of these tables that exists.
    """
    compacted_counts = {
        name: compact_loads(lake, name).filter("rewritten").count()
        for name in bronze.TABLES
        if lake.exists(name)
    }
    areas = [
        TRANSACTION,
        MERCHANT_FEE,
        get_upload_area(TRANSACTION),
        get_upload_area(MERCHANT_FEE),
        loads.LIVE_AREA,
        loads.UPLOAD_AREA,
    ]
    merged_tables = [
        *(silver.table(lake, area) for area in areas),
        *layers.tables(lake),
    ]
    merged_tables += [
        partial_refresh.daily_totals_table(lake),
        loads.get_live_summary_table(lake),
        monitors.get_pickup_table(lake),
    ]
    if lake.exists(uploads.ENVELOPES_TABLE):
        merged_tables.append(uploads.get_or_create_envelope_table(lake))
    return compacted_counts | {
        table.name: table.fold()
        for table in merged_tables
        if lake.exists(table.changes)
    }
