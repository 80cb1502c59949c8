"""Tests for silver schema evolution and recovery drills, with hand-computed expected results."""

import pytest

from tallylake.areas import TRANSACTION, AddedField
from tallylake.functions.money import MONEY
from tallylake.operations import retention
from tallylake.payments import silver
from tallylake.plans import daily_load
from tallylake.plans.evolution import evolve_schema
from tallylake.plans.queries import ADDED_FIELDS, FIELD_ALIASES
from tallylake.plans.recovery import load_silver, run_recovery_drill
from tallylake.sources.lakehouse import Lakehouse
from tests.support import (
    SimulatedCrash,
    collect_by_key,
    day,
    instant,
    landed,
    money,
    rows,
    stopped_before,
    table,
)


def test_backfill_is_idempotent_and_later_loads_use_new_schema(spark, lake):
    new_fields = {
        "channel": " web",
        "is_test": False,
        "terminal": {"id": "T1"},
        "tags": ["a", 1, None, "a"],
    }
    historical_records = [
        {"id": "rich", "settlementAmount": "1.005", **new_fields},
        {"id": "null", "settlement_amount": None, "settlementAmount": 2, "tags": []},
        {"id": "unreadable", "settlement_amount": "n/a", "settlementAmount": 3},
        {
            "id": "retyped",
            "channel": 7,
            "is_test": "true",
            "terminal": {"id": 7},
            "tags": "a",
        },
        {"id": "superseded", **new_fields},
        {"id": "superseded", "settlement_amount": 4},
    ]
    files = [landed("daily/transaction/a.json", historical_records)]
    load_silver(lake, table(spark, "landing_files", files), areas=[TRANSACTION])
    silver_table = silver.table(lake, TRANSACTION)
    original_rows = rows(silver_table.read())
    with stopped_before("attach", silver_table.changes), pytest.raises(SimulatedCrash):
        evolve_schema(lake, TRANSACTION, ADDED_FIELDS, FIELD_ALIASES)
    assert rows(silver_table.read()) == original_rows
    assert [
        evolve_schema(lake, TRANSACTION, ADDED_FIELDS, FIELD_ALIASES) for _ in range(2)
    ] == [2, 0]

    files.append(
        landed(
            "initial/transaction/b.json",
            [{"id": "rich"}, {"id": "late", **new_fields}],
            "2025-06-01",
        )
    )
    load_silver(lake, table(spark, "landing_files", files), areas=[TRANSACTION])
    new_values = (" web", False, "T1", ("a", "a"))
    nulls = (None,) * 4
    assert collect_by_key(
        silver_table.read(),
        "transaction_id",
        "settlement_amount",
        *[field.name for field in ADDED_FIELDS]
    ) == {
        "rich": (money("1.01"), *new_values),
        "null": (2, None, None, None, ()),
        "unreadable": (None, *nulls),
        "retyped": (None, *nulls),
        "superseded": (4, *nulls),
        "late": (None, *new_values),
    }
    for invalid_field in (
        AddedField("channel", "date"),
        AddedField("Merchant_ID"),
        AddedField("x", "int"),
        AddedField("a b"),
    ):
        with pytest.raises(ValueError, match="can't be added"):
            evolve_schema(lake, TRANSACTION, [invalid_field])


def test_schema_changes_accumulate_and_restated_amounts_propagate_to_feed_on_next_load(
    spark, lake
):
    record = {
        "id": "t",
        "merchant_id": "m",
        "activity_date": "2024-01-05",
        "settlementAmount": 5,
        "url": "x",
    }
    record |= {"from": "2024-1-4", "card token": {"limit": "1e1"}}
    files_df = table(
        spark, "landing_files", [landed("daily/transaction/a.json", record)]
    )
    assert rows(daily_load.load_new_files(lake, files_df), "settlement_total") == [
        (None,)
    ]
    evolve_schema(lake, TRANSACTION, [AddedField("url")], FIELD_ALIASES)
    evolve_schema(
        lake,
        TRANSACTION,
        [
            AddedField("from", "date"),
            AddedField("limit", MONEY, ("card token", "limit")),
        ],
    )
    assert rows(daily_load.load_new_files(lake, files_df), "settlement_total") == [
        (5.0,)
    ]
    assert rows(silver.read(lake, TRANSACTION), "url", "from", "limit") == [
        ("x", day("2024-01-04"), 10)
    ]


def test_recovery_drill_classifies_recovered_changed_and_lost_records(spark, lake):
    def make_transactions(**amounts):
        return [
            {"id": key, "settlement_amount": amount} for key, amount in amounts.items()
        ]

    files = [
        landed(
            "initial/transaction/archived.json",
            make_transactions(reverts=1, same="2.0"),
            "2025-01-01",
        ),
        landed(
            "corrections/transaction/expired.json",
            make_transactions(reverts=9, same=2, lost=3),
            "2025-01-01",
        ),
        landed(
            "daily/merchant_fee/kept.json", {"fee_id": 1, "fee_amount": 4}, "2025-01-01"
        ),
        landed("corrections/entity/fresh.json", {"entity_id": "m"}, "2025-01-30"),
    ]
    policy = retention.build_policy_document(
        {"initial/": {"tierToArchive": 10}, "corrections/": {"delete": 10}}
    )
    archived, expired, retained, recent = (file["path"] for file in files)
    drill_args = (
        lake,
        Lakehouse.scratch(spark),
        table(spark, "landing_files", files),
        instant("2025-02-01"),
        policy,
    )
    assert rows(run_recovery_drill(*drill_args)) == [
        ("entity", "m", "recovered", recent, recent, False, None, None),
        ("merchant_fee", "1", "recovered", retained, retained, False, 4, 4),
        ("transaction", "lost", "lost", expired, None, False, 3, None),
        ("transaction", "reverts", "changed", expired, archived, True, 9, 1),
        ("transaction", "same", "recovered", expired, archived, True, 2, 2),
    ]
    with pytest.raises(ValueError, match="new lakehouse"):
        run_recovery_drill(*drill_args)
