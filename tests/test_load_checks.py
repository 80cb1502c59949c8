"""Tests for validation of new records in the scheduled file load."""

from tallylake.plans import daily_load
from tests.support import instant, landed, rows, table, written_plans


def test_validation_parses_each_new_record_once(spark, lake):
    valid_record = {
        "id": "t",
        "merchant_id": "m",
        "activity_date": "2024-01-05",
        "settlement_amount": 1,
    }
    files = [
        landed(
            "daily/transaction/a.json",
            [valid_record, valid_record | {"id": "u", "network_fee": "$1"}],
        )
    ]
    with written_plans() as plans:
        daily_load.load_new_files(
            lake, table(spark, "landing_files", files), instant("2025-01-02")
        )
    assert [
        plan.count("parseJson")
        for target, plan in plans.items()
        if "transaction_findings" in target
    ] == [1]
    assert rows(lake.read(daily_load.FINDINGS_TABLE), "id", "reasons") == [
        ("u", ("bad_network_fee",))
    ]
