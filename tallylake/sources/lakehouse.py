"""Parquet tables in Spark's catalog whose data files are immutable.

Every write is staged in a new directory. The table or partition location is updated only after the
write completes and passes any validation. A job that fails mid-write therefore leaves the previous
table readable, and a job can overwrite a table that it reads. New partitions are added atomically, but
existing ones are replaced one at a time, so tables whose rows move between partitions use `merge.MergedTable`.
Superseded files are never deleted here; `operations.retention.find_superseded_files` lists them.

Each table is assumed to have a single writer at a time.
"""

import datetime as dt
import math
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallylake.session import (
    NO_SUCCESS_MARKER_OPTIONS,
    Transform,
    run_concurrently,
    new_scratch_dir,
    unchanged,
)
from tallylake.sources import folders

Partition = tuple[str, ...]

_PARTITION_TYPES = {int: LongType(), str: StringType(), dt.date: DateType()}
_SUCCESSOR = "__next"

# At level 1, Zstandard is about as fast as Snappy and produces smaller files.
_DRAFT_OPTIONS = NO_SUCCESS_MARKER_OPTIONS | {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# In a join, one task sorts each bucket, which takes about 10x its on-disk size in memory and should not spill.
# Small tables use smaller buckets to increase parallelism.
_BUCKET_BYTES = 2**25
_SMALL_BUCKET_BYTES = 2**24
_MOST_BUCKETS = 2**16


@dataclass(frozen=True)
class Buckets:
    """A hash bucketing spec, which lets Spark join and group by `keys` without a shuffle."""

    keys: tuple[str, ...]
    count: int

    @classmethod
    def for_size(
        cls, spark: SparkSession, keys: tuple[str, ...], size: int
    ) -> "Buckets":
        """Choose a power-of-two bucket count for `size` bytes, so it changes only when the table doubles in size."""
        target_count = max(
            size / _BUCKET_BYTES,
            min(size / _SMALL_BUCKET_BYTES, spark.sparkContext.defaultParallelism),
            1,
        )
        return cls(keys, min(2 ** math.ceil(math.log2(target_count)), _MOST_BUCKETS))

    @property
    def number(self) -> Column:
        """The bucket ID that Spark assigns to a row."""
        return F.pmod(F.hash(*self.keys), F.lit(self.count))


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written for a table but not yet published.

    `locations` maps each written partition to its directory. `supersedes` lists the partitions to
    overwrite, including those with no staged rows; None means the entire table.
    """

    spark: SparkSession
    table: str
    folder: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    locations: Mapping[Partition, str] = field(default_factory=dict)
    supersedes: tuple[Partition, ...] | None = None
    buckets: Buckets | None = None

    @cached_property
    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder)

    @property
    def touched(self) -> list[Partition]:
        """The partitions that are added, replaced or dropped when this write is published."""
        return sorted({*self.locations, *(self.supersedes or ())})


class Lakehouse:
    """Manages the tables under one root directory, named `<namespace>.<table>`.

    `prefix` is prepended to every namespace so that multiple lakehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in the cluster's shared scratch directory for a one-off run."""
        return cls(
            spark, new_scratch_dir(spark), prefix=f"run_{uuid.uuid4().hex[:12]}_"
        )

    def name(self, table: str) -> str:
        """Return the table's name in the catalog."""
        return f"{self.prefix}{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(
            self.name(table)
        ) or self._promote_successor(table)

    def read(self, table: str) -> DataFrame:
        try:
            return self.spark.table(self.name(table))
        except AnalysisException:
            if not self._promote_successor(table):
                raise
            return self.read(table)

    def partitions(self, table: str) -> list[Partition]:
        """Return a table's partition values as strings, or an empty list if the table doesn't exist."""
        if not self.exists(table):
            return []
        return [
            _parse_partition(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        ]

    def tables(self) -> list[str]:
        """List the tables in all namespaces under the root, excluding views."""
        namespaces = (
            folders.children(self.spark, self.root)
            if folders.exists(self.spark, self.root)
            else []
        )
        return [
            f"{namespace}.{row.tableName}"
            for namespace in sorted(namespaces)
            if namespace.isidentifier()
            and self.spark.catalog.databaseExists(self.name(namespace))
            for row in self.spark.sql(
                f"SHOW TABLES IN {self.name(namespace)}"
            ).collect()
            if not row.isTemporary and not self._is_view(f"{namespace}.{row.tableName}")
        ]

    def next_load_id(self, table: str) -> int:
        """Return the next load ID for a table whose last partition column is `load_id`."""
        return (
            max((int(values[-1]) for values in self.partitions(table)), default=0) + 1
        )

    def ensure(
        self,
        table: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        buckets: Buckets | None = None,
    ) -> None:
        """Create an empty table and its namespace if they don't exist."""
        if not self.exists(table):
            location = self._new_folder(table)
            folders.create(self.spark, location)
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._create(table, table_schema, location, partition_by, buckets)

    def define_view(self, view: str, query: str) -> None:
        """Create a view or update its query, preserving its bookmarks."""
        self.spark.sql(
            f"{'ALTER' if self.exists(view) else 'CREATE'} VIEW {self.name(view)} AS {query}"
        )

    def add_columns(self, table: str, columns: StructType) -> None:
        """Add missing columns to a table without rewriting its files. They are null for existing rows."""
        self._own_layout(table)
        existing_columns = self.read(table).columns
        if missing_fields := [
            column for column in columns if column.name not in existing_columns
        ]:
            self._alter(
                table,
                f"ADD COLUMNS ({StructType(missing_fields).toNullable().toDDL()})",
            )

    def bucket_count(self, table: str) -> int:
        """Return a table's bucket count, or 0 if it isn't bucketed."""
        return int(self.bookmark(table, "buckets") or 0)

    def draft(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        supersedes: Collection[Partition] | None = None,
        rebalance: bool = True,
        buckets: Buckets | None = None,
        last_step: Transform = unchanged,
    ) -> StagedWrite:
        """Stage rows for a table without publishing them.

        Rebalancing produces a few large files per partition and bucket, and splits skewed ones across
        tasks. `last_step` is applied after rebalancing, in the write tasks.
        """
        staging_dir = self._new_folder(table)
        if buckets:
            if rebalance:
                with_bucket_id = rows.withColumn("_bucket", buckets.number)
                rows = with_bucket_id.hint("rebalance", *partition_by, "_bucket").drop(
                    "_bucket"
                )
            rows = last_step(rows)
            self._write_buckets(table, rows, staging_dir, partition_by, buckets)
        else:
            rows = last_step(
                rows.hint("rebalance", *partition_by)
                if partition_by and rebalance
                else rows
            )
            rows.write.options(**_get_staging_options(rows)).partitionBy(
                *partition_by
            ).parquet(staging_dir)
        locations = (
            self._find_partitions(staging_dir, partition_by) if partition_by else {}
        )
        overwrite_scope = None if supersedes is None else tuple(supersedes)
        if overwrite_scope is not None and not locations.keys() <= set(overwrite_scope):
            raise ValueError(
                f"Rows for {table} lie outside the partitions that they replace."
            )
        return StagedWrite(
            self.spark,
            table,
            staging_dir,
            rows.schema,
            tuple(partition_by),
            locations,
            overwrite_scope,
            buckets,
        )

    def draft_split(
        self, rows: DataFrame, route: Column, columns: Mapping[str, Sequence[str]]
    ) -> dict[str, StagedWrite]:
        """Stage writes for multiple tables in a single pass over `rows`.

        `route` evaluates to each row's target table, and `columns` maps each table to its
        columns. This avoids parsing the input a second time to get the rejected rows.
        """
        staging_dir = self._new_folder(next(iter(columns)))
        rows.withColumn("route", route).write.options(
            **NO_SUCCESS_MARKER_OPTIONS
        ).partitionBy("route").parquet(staging_dir)
        staged_writes = {}
        for table, column_names in columns.items():
            folders.create(self.spark, f"{staging_dir}/route={table}")
            staged_writes[table] = StagedWrite(
                self.spark,
                table,
                f"{staging_dir}/route={table}",
                rows.select(*column_names).schema,
            )
        return staged_writes

    def publish(self, *staged_writes: StagedWrite) -> None:
        """Publish staged writes to their tables, creating any tables that don't exist.

        A full overwrite can change the schema, partitioning or bucketing; a partition overwrite cannot.
        """
        for staged in staged_writes:
            if not self._fits(
                staged.table, staged.schema, staged.partition_by, staged.buckets
            ):
                if staged.supersedes is not None:
                    raise ValueError(
                        f"The new rows don't have the layout of {staged.table}."
                    )
                self._succeed(staged)
            elif staged.partition_by:
                self.ensure(
                    staged.table, staged.schema, staged.partition_by, staged.buckets
                )
                self._switch_partitions(staged)
            elif self.exists(staged.table):
                self._alter(staged.table, f"SET LOCATION {_quote(staged.folder)}")
            else:
                self._create(
                    staged.table, staged.schema, staged.folder, buckets=staged.buckets
                )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        supersedes: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Overwrite a table, or only the partitions in `supersedes`, and return the updated table."""
        self.publish(self.draft(table, rows, partition_by, supersedes))
        return self.read(table)

    def attach(self, staged: StagedWrite, partition: Mapping[str, object]) -> None:
        """Register a staged write as a single partition, replacing any previous attempt at that partition.

        Partitioning by load makes the append idempotent.
        """
        partition_fields = [
            StructField(key, _PARTITION_TYPES[type(value)])
            for key, value in partition.items()
        ]
        schema = StructType([*staged.schema, *partition_fields])
        if not self._fits(staged.table, schema, list(partition), staged.buckets):
            raise ValueError(f"The new rows don't have the layout of {staged.table}.")
        self.ensure(staged.table, schema, list(partition))
        self._point(
            staged.table,
            list(partition),
            {tuple(map(str, partition.values())): staged.folder},
        )

    def append(self, table: str, rows: DataFrame, **partition: object) -> None:
        """Stage rows and `attach` them to a table as a single partition."""
        self.attach(self.draft(table, rows), partition)

    def extend(self, table: str, rows: DataFrame, partition_by: Sequence[str]) -> None:
        """Append rows, adding new partitions atomically and replacing any from a previous attempt."""
        staged = self.draft(table, rows, partition_by)
        self.publish(replace(staged, supersedes=tuple(staged.locations)))

    def detach(
        self, table: str, partition_by: Sequence[str], partitions: Collection[Partition]
    ) -> None:
        """Drop partitions from a table without deleting their files."""
        if partitions:
            self._own_layout(table)
            self._alter(
                table,
                "DROP IF EXISTS "
                + ", ".join(
                    _format_partition_spec(partition_by, values)
                    for values in partitions
                ),
            )

    def bookmark(self, table: str, name: str) -> str | None:
        """Return a progress marker stored in the table properties, such as the last merged load."""
        return self._bookmarks(table).get(name) if self.exists(table) else None

    def set_bookmark(self, table: str, name: str, value: object) -> None:
        property_sql = f"{_quote(f'tallylake.{name}')} = {_quote(str(value))}"
        object_type = "VIEW" if self._is_view(table) else "TABLE"
        self.spark.sql(
            f"ALTER {object_type} {self.name(table)} SET TBLPROPERTIES ({property_sql})"
        )

    def _is_view(self, table: str) -> bool:
        return self.spark.catalog.getTable(self.name(table)).tableType == "VIEW"

    def _succeed(self, staged: StagedWrite) -> None:
        """Recreate a table with a new layout, dropping the old table only once its replacement is complete."""
        successor = replace(staged, table=staged.table + _SUCCESSOR)
        if self.exists(successor.table):
            self._own_layout(successor.table)
            self.spark.sql(f"DROP TABLE {self.name(successor.table)}")
        self.publish(successor)
        self.spark.sql(f"DROP TABLE {self.name(staged.table)}")
        self._promote_successor(staged.table)

    def _promote_successor(self, table: str) -> bool:
        successor_exists = self.spark.catalog.tableExists(self.name(table + _SUCCESSOR))
        if successor_exists:
            self._alter(table + _SUCCESSOR, f"RENAME TO {self.name(table)}")
        return successor_exists

    def _new_folder(self, table: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}/{uuid.uuid4().hex}"

    def _alter(self, table: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} {clause}")

    def _write_buckets(
        self,
        table: str,
        rows: DataFrame,
        location: str,
        partition_by: Sequence[str],
        buckets: Buckets,
    ) -> None:
        """Write via a temporary external table, since bucketing requires `saveAsTable`. Dropping it keeps the files."""
        self._ensure_namespace(table)
        temp_table = self.name(f"{table}__{uuid.uuid4().hex}")
        writer = rows.write.options(
            **_get_staging_options(rows, buckets.keys)
        ).partitionBy(*partition_by)
        writer.bucketBy(buckets.count, *buckets.keys).sortBy(*buckets.keys).saveAsTable(
            temp_table, "parquet", path=location
        )
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _ensure_namespace(self, table: str) -> None:
        namespace = table.split(".")[0]
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name(namespace)} LOCATION {_quote(f'{self.root}/{namespace}')}"
        )

    def _create(
        self,
        table: str,
        schema: StructType,
        location: str,
        partition_by: Sequence[str] = (),
        buckets: Buckets | None = None,
    ) -> None:
        columns_ddl = (
            StructType([StructField(column.name, column.dataType) for column in schema])
            .toNullable()
            .toDDL()
        )
        layout = (
            f"PARTITIONED BY {_format_partition_columns(partition_by)}"
            if partition_by
            else ""
        )
        properties = f"'tallylake.partition_by' = {_quote(_format_partition_columns(partition_by))}"
        if buckets:
            layout += f" CLUSTERED BY {_format_partition_columns(buckets.keys)} INTO {buckets.count} BUCKETS"
            properties += f", 'tallylake.buckets' = '{buckets.count}'"
        self._ensure_namespace(table)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns_ddl}) USING parquet {layout} "
            f"LOCATION {_quote(location)} TBLPROPERTIES ({properties})"
        )

    def _bookmarks(self, table: str) -> dict[str, str]:
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        return {
            key.removeprefix("tallylake."): value
            for key, value in properties
            if key.startswith("tallylake.")
        }

    def _own_layout(self, table: str) -> tuple[str, int]:
        """Return the partitioning and bucket count. Reject tables created elsewhere, as Spark might delete their files."""
        properties = self._bookmarks(table)
        if "partition_by" not in properties:
            raise ValueError(
                f"{self.name(table)} was not created by this library; choose another prefix."
            )
        return properties["partition_by"], int(properties.get("buckets", 0))

    def _fits(
        self,
        table: str,
        schema: StructType,
        partition_by: Sequence[str],
        buckets: Buckets | None,
    ) -> bool:
        if not self.exists(table):
            return True
        column_types = {
            column.name: column.dataType.simpleString() for column in schema
        }
        layout = (
            _format_partition_columns(partition_by),
            buckets.count if buckets else 0,
        )
        return self._own_layout(table) == layout and column_types == dict(
            self.read(table).dtypes
        )

    def _find_partitions(
        self, location: str, partition_by: Sequence[str]
    ) -> dict[Partition, str]:
        paths = [""]
        for column in partition_by:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in folders.children(self.spark, location + path)
                if name.startswith(f"{column}=")
            ]
        return {_parse_partition(path[1:]): location + path for path in paths}

    def _switch_partitions(self, staged: StagedWrite) -> None:
        overwrite_scope = (
            self.partitions(staged.table)
            if staged.supersedes is None
            else staged.supersedes
        )
        self._point(staged.table, staged.partition_by, staged.locations)
        self.detach(
            staged.table,
            staged.partition_by,
            [values for values in overwrite_scope if values not in staged.locations],
        )

    def _point(
        self,
        table: str,
        partition_by: Sequence[str],
        locations: Mapping[Partition, str],
    ) -> None:
        existing_partitions = set(self.partitions(table))
        add_clauses, relocate_clauses = [], []
        for values, location in locations.items():
            if values in existing_partitions:
                relocate_clauses.append(
                    f"{_format_partition_spec(partition_by, values)} SET LOCATION {_quote(location)}"
                )
            else:
                add_clauses.append(
                    f"{_format_partition_spec(partition_by, values)} LOCATION {_quote(location)}"
                )
        if add_clauses:
            self._alter(table, "ADD " + " ".join(add_clauses))
        run_concurrently(
            self.spark,
            *[partial(self._alter, table, clause) for clause in relocate_clauses],
        )


def get_partitions(rows: DataFrame, partition_by: Sequence[str]) -> list[Partition]:
    """Return the distinct partition values in `rows` as strings."""
    string_columns = [F.col(name).cast("string") for name in partition_by]
    return [tuple(row) for row in rows.select(*string_columns).distinct().collect()]


def build_partition_filter(
    partition_by: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build a predicate that prunes a table to the given partitions."""
    if len(partition_by) == 1:
        return F.col(partition_by[0]).isin([value for (value,) in partitions])
    return F.concat_ws("/", *partition_by).isin(
        ["/".join(values) for values in partitions]
    )


def _get_staging_options(rows: DataFrame, keys: Sequence[str] = ()) -> dict[str, str]:
    """Return write options that disable dictionary encoding for key and fractional columns due to high cardinality."""
    plain_encoded = [
        *keys,
        *(
            column.name
            for column in rows.schema
            if isinstance(column.dataType, FractionalType)
        ),
    ]
    return _DRAFT_OPTIONS | {
        f"parquet.enable.dictionary#{name}": "false" for name in plain_encoded
    }


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_partition_columns(partition_by: Sequence[str]) -> str:
    return f"({', '.join(partition_by)})"


def _format_partition_spec(partition_by: Sequence[str], values: Partition) -> str:
    return (
        "PARTITION ("
        + ", ".join(
            f"{key} = {_quote(value)}" for key, value in zip(partition_by, values)
        )
        + ")"
    )


def _parse_partition(path: str) -> Partition:
    return tuple(unquote(part.split("=", 1)[1]) for part in path.split("/"))
