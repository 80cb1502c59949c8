"""Dry-run evaluation of a storage lifecycle policy against the landed files. No files are modified."""

import datetime as dt
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.areas import LOAD_TYPES
from tallylake.functions.dates import (
    SECONDS_PER_DAY,
    add_seconds,
    run_timestamp,
    seconds_between,
    utc_midnight,
)
from tallylake.sources.lakehouse import Lakehouse

RETENTION_PLAN_TABLE = "operations.retention_plan"

# Maps lifecycle policy action names to plan actions, in descending order of precedence.
ACTIONS = {
    "delete": "delete",
    "tierToArchive": "archive",
    "tierToCold": "cold",
    "tierToCool": "cool",
}

# Default retention thresholds per folder: days since modification after which each action applies.
RETENTION_DAYS = {
    "daily/": {"tierToCool": 30, "delete": 180},
    "initial/": {"tierToArchive": 60, "delete": 365},
    "corrections/": {"delete": 14},
}

Policy = Mapping | str


@dataclass(frozen=True)
class LifecycleRule:
    """An action applied to files that match the filters and are more than `after_days` days old."""

    action: str
    after_days: int
    blob_types: tuple[str, ...]
    prefixes: tuple[str, ...]

    def covers(self) -> Column:
        matches_prefix = reduce(
            or_, [F.col("path").startswith(prefix) for prefix in self.prefixes or ("",)]
        )
        return F.col("blob_type").isin(*self.blob_types) & matches_prefix


def build_policy_document(
    retention_days: Mapping[str, Mapping[str, int]] = RETENTION_DAYS,
) -> dict:
    """Build a blob lifecycle policy document with one block blob rule per folder."""

    def build_definition(prefix: str) -> dict:
        actions = {
            action: {"daysAfterModificationGreaterThan": days}
            for action, days in retention_days[prefix].items()
        }
        return {
            "filters": {"blobTypes": ["blockBlob"], "prefixMatch": [prefix]},
            "actions": {"baseBlob": actions},
        }

    return {
        "rules": [
            {
                "enabled": True,
                "name": prefix.strip("/"),
                "definition": build_definition(prefix),
            }
            for prefix in retention_days
        ]
    }


def parse_policy(policy: Policy | None = None) -> list[LifecycleRule]:
    """Parse a lifecycle policy (JSON string or mapping) into its enabled rules, highest-precedence action first."""
    document = (
        json.loads(policy)
        if isinstance(policy, str)
        else policy or build_policy_document()
    )
    rules = []
    for entry in document["rules"]:
        if not entry.get("enabled", True):
            continue
        filters = entry["definition"].get("filters", {})
        scope = tuple(filters.get("blobTypes", ["blockBlob"])), tuple(
            filters.get("prefixMatch", [])
        )
        for action, condition in (
            entry["definition"]["actions"].get("baseBlob", {}).items()
        ):
            if action not in ACTIONS or set(condition) != {
                "daysAfterModificationGreaterThan"
            }:
                raise ValueError(
                    f"Only actions by days since modification can be planned, not {action}: {condition}"
                )
            rules.append(
                LifecycleRule(
                    ACTIONS[action],
                    condition["daysAfterModificationGreaterThan"],
                    *scope,
                )
            )
    return sorted(rules, key=lambda rule: list(ACTIONS.values()).index(rule.action))


def with_retention_action(
    files: DataFrame, as_of: Column, policy: Policy | None
) -> DataFrame:
    """Add each file's `age_days` and the `action` that is due for it."""
    files_with_age = files.withColumn(
        "age_days",
        F.floor(seconds_between("modified_at", as_of) / SECONDS_PER_DAY).cast("int"),
    )
    due_actions = [
        F.when(rule.covers() & (F.col("age_days") > rule.after_days), rule.action)
        for rule in parse_policy(policy)
    ]
    return files_with_age.withColumn("action", F.coalesce(*due_actions, F.lit("keep")))


def plan(
    files: DataFrame, as_of: dt.datetime | None = None, policy: Policy | None = None
) -> DataFrame:
    """Return each file's age in whole days and its `action`: keep, cool, cold, archive or delete."""
    return with_retention_action(files, F.lit(run_timestamp(as_of)), policy).select(
        "path", "size_bytes", "age_days", "action"
    )


def forecast_storage(
    files: DataFrame, dates: Sequence[dt.date], policy: Policy | None = None
) -> DataFrame:
    """Forecast the file count and bytes per folder and action at the start of each date, assuming no new files."""
    folder = F.coalesce(
        *[
            F.when(F.col("path").startswith(f"{load_type}/"), load_type)
            for load_type in LOAD_TYPES
        ],
        F.lit("other"),
    )
    files_by_date = files.withColumn("folder", folder).withColumn(
        "as_of", F.explode(F.lit(list(dates)))
    )
    return (
        with_retention_action(files_by_date, utc_midnight("as_of"), policy)
        .groupBy("as_of", "folder", "action")
        .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
    )


def find_unloaded_files_at_risk(
    files: DataFrame,
    runs: DataFrame,
    as_of: dt.datetime | None = None,
    within_days: int = 30,
    policy: Policy | None = None,
) -> DataFrame:
    """Return files due for deletion within `within_days` that have no successful load since they were last modified."""
    as_of = run_timestamp(as_of)
    delete_thresholds = [
        F.when(rule.covers(), rule.after_days)
        for rule in parse_policy(policy)
        if rule.action == "delete"
    ]
    delete_after_days = F.array_min(
        F.array(*delete_thresholds, F.lit(None).cast("int"))
    )
    expiring_files = files.withColumn(
        "delete_at",
        add_seconds("modified_at", (delete_after_days + 1) * SECONDS_PER_DAY),
    ).filter(F.col("delete_at") <= as_of + dt.timedelta(days=within_days))
    load_attempts = runs.groupBy("path").agg(
        F.count("*").alias("attempts"),
        F.max(F.when(F.col("status") == "succeeded", F.col("started_at"))).alias(
            "loaded_at"
        ),
    )
    return (
        expiring_files.join(load_attempts, "path", "left")
        .filter(
            F.col("loaded_at").isNull() | (F.col("loaded_at") < F.col("modified_at"))
        )
        .select(
            "path",
            "size_bytes",
            "delete_at",
            (F.col("delete_at") <= as_of).alias("overdue"),
            "attempts",
        )
        .fillna(0, ["attempts"])
    )


def find_superseded_files(lake: Lakehouse) -> DataFrame:
    """Return the data files under the lakehouse root that no table references, as candidates for expiry.

    The result includes files from in-progress writes, so only expire files that are old enough.
    """
    reader = lake.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    candidate_files = reader.load(lake.root).select(
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.col("_metadata.file_path").alias("uri"),
    )
    for table in lake.tables():
        candidate_files = candidate_files.join(
            lake.read(table)
            .select(F.col("_metadata.file_path").alias("uri"))
            .distinct(),
            "uri",
            "left_anti",
        )
    return candidate_files.drop("uri")
