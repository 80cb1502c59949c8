"""A streaming source that detects overwritten files, which Spark's built-in file source never reprocesses.

An offset maps each modification day to a checksum of the path, modification time and size of that
day's files under the root. A micro-batch lists all files from the days whose checksum changed,
regardless of name or age. This keeps offsets small and avoids per-file state, but a file version may
be emitted more than once, so consumers must deduplicate against their own record of loaded files.
"""

import hashlib
import itertools
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallylake.sources import folders, storage

# Pickle this module by value so Spark's Python workers don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "location": pa.string(),
    }
)
_DAY_NS = 86_400 * 10**9
_MAX_TASKS = 64


def stream_file_versions(spark: SparkSession, root: str) -> DataFrame:
    """Stream `path` (relative), `modified_at`, `size_bytes` and `location` for the files under `root`.

    The root directory does not have to exist.
    """
    spark.dataSource.register(FileVersions)
    reader = spark.readStream.format(FileVersions.name()).schema(
        from_arrow_schema(_LISTING_SCHEMA)
    )
    return reader.option("root", folders.qualify_path(spark, root).rstrip("/")).load()


class FileVersions(DataSource):
    @classmethod
    def name(cls) -> str:
        return "tallylake_file_versions"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FileVersionsReader(self.options["root"])


@dataclass
class _FilePartition(InputPartition):
    """An input partition covering the files directly in `folders` that were modified on one of `days`."""

    days: frozenset[str]
    folders: list[str]


class _FileVersionsReader(DataSourceStreamReader):
    def __init__(self, root: str):
        self.root = root
        self.system, self.top = storage.resolve_filesystem(root)
        self.offset: dict | None = None
        self.days_by_folder: dict[str, set[str]] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        checksums, self.days_by_folder = Counter(), {}
        for folder, files in self._walk():
            days = self.days_by_folder[folder] = set()
            for file in files:
                digest = hashlib.blake2b(
                    repr(self._describe(file)).encode(), digest_size=12
                ).digest()
                days.add(day := _get_modified_day(file))
                checksums[day] ^= int.from_bytes(digest)
        self.offset = {
            day: f"{checksum:x}" for day, checksum in sorted(checksums.items())
        }
        return self.offset

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Plan partitions from the listing that produced `end`; relist only for a batch replayed after a restart."""
        if end != self.offset:
            self.latestOffset()
        changed_days = frozenset(
            day for day, checksum in end.items() if start.get(day) != checksum
        )
        scan_dirs = sorted(
            folder
            for folder, days in self.days_by_folder.items()
            if days & changed_days
        )
        return [
            _FilePartition(changed_days, scan_dirs[i::_MAX_TASKS])
            for i in range(min(len(scan_dirs), _MAX_TASKS) or 1)
        ]

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        entries = itertools.chain.from_iterable(map(self._list, partition.folders))
        versions = (
            self._describe(entry)
            for entry in entries
            if entry.is_file and _get_modified_day(entry) in partition.days
        )
        return (
            pa.record_batch(list(map(list, zip(*rows))), _LISTING_SCHEMA)
            for rows in itertools.batched(versions, 10_000)
        )

    def _walk(self) -> Iterator[tuple[str, list[fs.FileInfo]]]:
        """Yield the root and each subdirectory with its files, holding one listing in memory at a time."""
        pending_dirs = [self.top]
        while pending_dirs:
            entries = self._list(folder := pending_dirs.pop())
            pending_dirs += [
                entry.path
                for entry in entries
                if not entry.is_file and entry.type == fs.FileType.Directory
            ]
            yield folder, [entry for entry in entries if entry.is_file]

    def _list(self, folder: str) -> list[fs.FileInfo]:
        return self.system.get_file_info(fs.FileSelector(folder, allow_not_found=True))

    def _describe(self, file: fs.FileInfo) -> tuple[str, int, int, str]:
        path = file.path.removeprefix(self.top).lstrip("/")
        return path, file.mtime_ns // 1000, file.size, f"{self.root}/{path}"


def _get_modified_day(file: fs.FileInfo) -> str:
    return str(file.mtime_ns // _DAY_NS)
