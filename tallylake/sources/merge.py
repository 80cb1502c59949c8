"""Incremental table updates: detecting new rows and upserting them."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.operators.versions import assert_unique_key, latest_per_key, upsert
from tallylake.session import Transform, materialized, estimate_scan_bytes, unchanged
from tallylake.sources.lakehouse import (
    Buckets,
    StagedWrite,
    Lakehouse,
    build_partition_filter,
    get_partitions,
)

# Number of equally sized merges that are compacted into one.
TIER_SIZE_RATIO = 4

# Below this threshold, file overhead dominates a merge's size, making it a poor measure of data volume.
_SMALL_MERGE_BYTES = 2**17

# Minimum bucket count and key count limit for using point lookups.
_LOOKUP_BUCKETS, _LOOKUP_KEYS = 16, 4096

# Maximum keys per bucket for a shuffled hash join, which avoids sorting the base but cannot spill to disk.
_MAX_HASHED_KEYS = 2**19

_COMPACTED_THROUGH = "folded_through"


@contextmanager
def unseen_rows(
    lake: Lakehouse,
    rows: DataFrame,
    log_table: str,
    keys: Sequence[str],
    arrival_column: str,
) -> Iterator[DataFrame | None]:
    """Yield the rows whose `keys` are not in the partitioned `log_table`, or None if it contains them all.

    New keys are identified from the key and arrival columns alone. Full rows are then read only from the
    earliest new arrival time onward, and joined with the small set of new keys instead of the entire log.
    """
    if not lake.partitions(log_table):
        yield rows
        return
    unseen_keys_df = rows.select(*dict.fromkeys([*keys, arrival_column])).join(
        lake.read(log_table), list(keys), "left_anti"
    )
    with materialized(unseen_keys_df, lake.spark) as new_keys_df:
        earliest_arrival = new_keys_df.select(
            F.unix_micros(F.min(arrival_column))
        ).first()[0]
        recent_df = rows.filter(
            F.col(arrival_column) >= F.timestamp_micros(F.lit(earliest_arrival))
        )
        yield (
            None
            if earliest_arrival is None
            else recent_df.join(new_keys_df, list(keys), "left_semi")
        )


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per key. Upserts are atomic and write only the incoming rows.

    `name` is a view over two physical tables that excludes their `hidden` columns. `<name>_base` is
    partitioned by `partition_by` and bucketed by the key, so neither merges nor reads shuffle it.
    `<name>_changes` has one partition per merge, so each merge is published in a single statement. The view
    filters out rows superseded by a later merge. Merges are compacted as they accumulate.
    """

    lake: Lakehouse
    name: str
    keys: tuple[str, ...]
    partition_by: tuple[str, ...]
    hidden: tuple[str, ...] = ()

    @property
    def base(self) -> str:
        return f"{self.name}_base"

    @property
    def changes(self) -> str:
        return f"{self.name}_changes"

    @property
    def deltas(self) -> str:
        """The table where downstream consumers can store each merge's `signed_changes`, partitioned by `merge_no`."""
        return f"{self.name}_deltas"

    def ensure(self, schema: StructType | str) -> None:
        """Create the tables and the view if they don't exist."""
        if self.lake.exists(self.name):
            return
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.lake.ensure(self.base, schema, self.partition_by, Buckets(self.keys, 1))
        changes_schema = (
            StructType([*schema]).add("deleted", "boolean").add("merge_no", "long")
        )
        self.lake.ensure(self.changes, changes_schema, ["merge_no"])
        self.show(schema.names)

    def add_columns(self, columns: StructType) -> None:
        """Add columns, initially null, without rewriting files. The view exposes them only after `show`."""
        for table in (self.changes, self.base):
            self.lake.add_columns(table, columns)

    def show(self, columns: Sequence[str]) -> None:
        """Define the view with the given columns in a single statement."""
        self.lake.define_view(
            self.name,
            self._query([name for name in columns if name not in self.hidden]),
        )

    def read(self) -> DataFrame:
        try:
            return self.lake.read(self.name)
        except AnalysisException:
            # As a side effect, the existence check completes an interrupted rebucketing of the base.
            self.lake.exists(self.base)
            return self.lake.read(self.name)

    def state(self, scan_transform: Transform = unchanged) -> DataFrame:
        """Return the current rows with all columns, including those not exposed by the view.

        `scan_transform` can derive columns at scan time, so their source columns need not pass through the joins.
        """
        return self._current(
            scan_transform(self.lake.read(self.base)),
            scan_transform(self.lake.read(self.changes)),
        )

    def last_merge(self) -> int:
        """Return the latest merge number, compacted or not, or 0 if the table has never had any rows."""
        if merge_numbers := self._merges():
            return merge_numbers[-1]
        return int(
            self.lake.bookmark(self.changes, _COMPACTED_THROUGH)
            or bool(self.lake.partitions(self.base))
        )

    def draft(
        self,
        rows: DataFrame,
        version: Sequence[str] = (),
        last_step: Transform = unchanged,
        check_key: bool = True,
    ) -> StagedWrite:
        """Stage an upsert of `rows` and validate that their key is unique and non-null.

        A matched row is fully replaced, or removed if the incoming row is marked `deleted`. If `version`
        columns are given, only a newer version replaces it. The initial load is written to the base
        table. `last_step` is applied to all of `rows` in the write tasks. `check_key` can be disabled
        if the rows were just grouped by the key.
        """
        last_merge = self.last_merge()
        # Drop stale deltas left by an unpublished merge with the same number, so they aren't attributed to this one.
        self.lake.detach(
            self.deltas,
            ["merge_no"],
            {(str(last_merge + 1),)} & set(self.lake.partitions(self.deltas)),
        )
        if not last_merge:
            staged = self.draft_whole(
                rows, lambda rows: _drop_tombstones(last_step(rows))
            )
        elif version:
            with materialized(last_step(rows), self.lake.spark) as rows:
                stored_versions_df = self.matching(rows).select(
                    *self.keys, F.struct(*version).alias("_stored")
                )
                is_newer = F.col("_stored").isNull() | (
                    F.struct(*version) > F.col("_stored")
                )
                staged = self._draft_changes(
                    rows.join(stored_versions_df, list(self.keys), "left")
                    .filter(is_newer)
                    .drop("_stored")
                )
        else:
            staged = self._draft_changes(last_step(rows))
        if check_key:
            assert_unique_key(staged.rows, self.keys, self.name)
        return staged

    def draft_whole(
        self,
        rows: DataFrame,
        last_step: Transform = unchanged,
        size: int | None = None,
        rebalance: bool = True,
    ) -> StagedWrite:
        """Stage a full overwrite, deriving the bucket count from `size` bytes or else the estimated input size.

        `rebalance` can be disabled for rows scanned from a base table with the same key and partitioning.
        """
        buckets = Buckets.for_size(
            self.lake.spark,
            self.keys,
            estimate_scan_bytes(rows) if size is None else size,
        )

        def prepare_for_write(rows: DataFrame) -> DataFrame:
            return self._padded(last_step(rows), self.base)

        return self.lake.draft(
            self.base,
            rows,
            self.partition_by,
            None,
            rebalance,
            buckets,
            prepare_for_write,
        )

    def publish(self, staged: StagedWrite, settle: bool = False) -> None:
        """Publish a staged write and compact accumulated merges.

        With `settle`, a merge at least as large as the base is compacted now, so a later small merge avoids that cost.
        """
        if staged.table == self.base:
            self.lake.publish(staged)
            self._drop_changes()
            return
        self.lake.attach(staged, {"merge_no": self.last_merge() + 1})
        size = estimate_scan_bytes(staged.rows) if settle else 0
        if size > _SMALL_MERGE_BYTES and self._rivals_base(size):
            self.fold()
        else:
            self._fold_tiers()

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the current `state` for the keys in `rows`, which should be cheap to evaluate twice.

        The base and changes are filtered to these keys first, so only their versions are compared.
        With fewer keys than buckets, an IN predicate is used to enable bucket pruning.
        """
        keys_df = rows.select(*self.keys)
        bucket_count = self.lake.bucket_count(self.base)
        base_df = self.lake.read(self.base)
        changes_df = self.lake.read(self.changes)
        base_lookup_df = keys_df
        if bucket_count > 1:
            key_count = keys_df.count()
            if (
                len(self.keys) == 1
                and bucket_count >= _LOOKUP_BUCKETS
                and key_count < min(bucket_count, _LOOKUP_KEYS)
            ):
                return self.state().filter(
                    F.col(self.keys[0]).isin([key for (key,) in keys_df.collect()])
                )
            if key_count <= bucket_count * _MAX_HASHED_KEYS:
                base_lookup_df = keys_df.hint("shuffle_hash")
        matched_base_df = base_df.join(
            base_lookup_df, list(self.keys), "left_semi"
        ).select(*base_df.columns)
        # Co-partition the changes with the base's buckets; otherwise Spark may shuffle the base to match them.
        matched_changes_df = changes_df.join(
            keys_df, list(self.keys), "left_semi"
        ).repartition(bucket_count, *self.keys)
        return self._current(matched_base_df, matched_changes_df)

    def replaced_by(self, staged: StagedWrite) -> DataFrame:
        """Return the current rows that a staged upsert will supersede once published."""
        return (
            self.state().limit(0)
            if staged.table == self.base
            else self.matching(staged.rows)
        )

    def signed_changes(self, staged: StagedWrite) -> DataFrame:
        """Return the changelog of a staged upsert, with `sign` -1 for retracted rows and 1 for added rows."""
        retracted_df = self.replaced_by(staged).withColumn("sign", F.lit(-1))
        return retracted_df.unionByName(
            _drop_tombstones(staged.rows).withColumn("sign", F.lit(1))
        )

    def after(self, staged: StagedWrite) -> DataFrame:
        """Return the `state` that will result from publishing the staged write."""
        if staged.table == self.base:
            return staged.rows
        return _drop_tombstones(
            upsert(
                self.state().withColumn("deleted", F.lit(False)), staged.rows, self.keys
            )
        )

    def is_folded(self) -> bool:
        """Return whether all changes have been compacted into the base."""
        return not self._merges()

    def size(self) -> int:
        """Return the combined size of the base and changes tables in bytes."""
        return self._bytes(self.base, self.partition_by[0]) + self._bytes(
            self.changes, "merge_no"
        )

    def fold(self) -> int:
        """Compact the changes into the affected base partitions and return the number of merges compacted.

        Reads stay consistent: while partitions are swapped, the changes still supersede all base rows
        with the same keys. A base that has outgrown its buckets is fully rewritten with more buckets.
        """
        merge_numbers = self._merges()
        if not merge_numbers:
            return 0
        buckets = Buckets(self.keys, self.lake.bucket_count(self.base))
        size = self.size()
        if Buckets.for_size(self.lake.spark, self.keys, size).count > buckets.count:
            self.publish(self.draft_whole(self.state(), size=size))
        else:
            changes_df = self.lake.read(self.changes)
            superseded_df = self.lake.read(self.base).join(
                changes_df.select(*self.keys), list(self.keys), "left_semi"
            )
            affected_partitions = get_partitions(
                superseded_df.unionByName(
                    _drop_tombstones(changes_df).drop("merge_no")
                ),
                self.partition_by,
            )
            compacted_df = self.state().filter(
                build_partition_filter(self.partition_by, affected_partitions)
            )
            self.publish(
                self.lake.draft(
                    self.base,
                    compacted_df,
                    self.partition_by,
                    affected_partitions,
                    buckets=buckets,
                )
            )
        return len(merge_numbers)

    def _fold_tiers(self) -> None:
        """Run size-tiered compaction, keeping merge count and write amplification logarithmic in the change volume."""
        merge_numbers = self._merges()
        if len(merge_numbers) < TIER_SIZE_RATIO:
            return
        changes_df = self.lake.read(self.changes)
        sizes = [
            estimate_scan_bytes(changes_df.filter(F.col("merge_no") == merge_no))
            for merge_no in merge_numbers
        ]
        if self._rivals_base(sum(sizes)):
            self.fold()
        elif tier := merge_numbers[find_compaction_start(sizes) :]:
            compacted_df = latest_per_key(
                changes_df.filter(F.col("merge_no") >= tier[0]), self.keys, ["merge_no"]
            )
            # Write the compacted rows to the latest merge first, so it supersedes the others before they are dropped.
            self.lake.append(
                self.changes, compacted_df.drop("merge_no"), merge_no=tier[-1]
            )
            self.lake.detach(
                self.changes, ["merge_no"], [(str(merge_no),) for merge_no in tier[:-1]]
            )

    def _rivals_base(self, size: int) -> bool:
        """Return whether `size` reaches the base's size, so a full compaction would write at most twice `size`."""
        return size >= self._bytes(self.base, self.partition_by[0])

    def _drop_changes(self) -> None:
        if merge_numbers := self._merges():
            self.lake.set_bookmark(self.changes, _COMPACTED_THROUGH, merge_numbers[-1])
            self.lake.detach(
                self.changes,
                ["merge_no"],
                [(str(merge_no),) for merge_no in merge_numbers],
            )

    def _merges(self) -> list[int]:
        return sorted(
            int(merge_no) for (merge_no,) in self.lake.partitions(self.changes)
        )

    def _bytes(self, table: str, partition_column: str) -> int:
        # Spark only lists a partitioned table's files, and therefore knows its size, when given a partition filter.
        return estimate_scan_bytes(
            self.lake.read(table).filter(F.col(partition_column).isNotNull())
        )

    def _draft_changes(self, rows: DataFrame) -> StagedWrite:
        return self.lake.draft(
            self.changes, self._padded(rows, self.changes).drop("merge_no")
        )

    def _padded(self, rows: DataFrame, table: str) -> DataFrame:
        existing_columns = set(rows.columns)
        missing_fields = [
            column
            for column in self.lake.read(table).schema
            if column.name not in existing_columns
        ]
        return rows.select(
            "*",
            *[
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in missing_fields
            ],
        )

    def _current(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply changes to the base as the view does. The oldest merge, usually the largest, supersedes no other merge."""
        keys = list(self.keys)
        merge_no = F.col("merge_no")
        later_merges_df = (
            changes_df.filter(merge_no > min(self._merges(), default=0))
            .groupBy(*keys)
            .agg(F.max(merge_no))
        )
        later_merges_df = later_merges_df.toDF(
            *[f"_later_{key}" for key in keys], "_later"
        )
        is_superseded = [
            merge_no < F.col("_later"),
            *[F.col(key) == F.col(f"_later_{key}") for key in keys],
        ]
        unchanged_df = base_df.join(changes_df.select(*keys), keys, "left_anti")
        latest_df = changes_df.join(later_merges_df, is_superseded, "left_anti")
        return unchanged_df.select(*base_df.columns).union(
            _drop_tombstones(latest_df).select(*base_df.columns)
        )

    def _query(self, column_names: Sequence[str]) -> str:
        columns = ", ".join(f"`{name}`" for name in column_names)
        keys = ", ".join(self.keys)
        base_table = self.lake.name(self.base)
        changes_table = self.lake.name(self.changes)
        join_condition = " AND ".join(
            f"stored.{key} = later.{key}" for key in self.keys
        )
        return f"""
            SELECT {columns} FROM {base_table} LEFT ANTI JOIN (SELECT {keys} FROM {changes_table}) USING ({keys})
            UNION ALL
            SELECT {columns} FROM {changes_table} AS stored
            LEFT ANTI JOIN (SELECT {keys}, max(merge_no) AS merge_no FROM {changes_table} GROUP BY {keys}) AS later
            ON {join_condition} AND stored.merge_no < later.merge_no
            WHERE deleted IS NOT TRUE"""


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the oldest merge that later ones would grow `TIER_SIZE_RATIO` times, or `len(sizes)` if none."""
    return next(
        (
            index
            for index, size in enumerate(sizes[:-1])
            if sum(sizes[index:]) >= TIER_SIZE_RATIO * size
        ),
        len(sizes),
    )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return (
        rows.filter("deleted IS NOT TRUE").drop("deleted")
        if "deleted" in rows.columns
        else rows
    )
