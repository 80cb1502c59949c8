"""Direct file access from Spark tasks using Arrow file systems.

Spark's readers load files in full, track them only by path, and skip names that start with a
dot or an underscore. Reading a byte range, streaming a large file or detecting an overwrite requires
direct access, which Arrow provides for local and mounted disks, HDFS, S3, GCS and Azure storage.
"""

import itertools
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each supported Hadoop URI scheme to its Arrow equivalent.
_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

ENTRY = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)


def is_reachable(path: str) -> bool:
    """Return whether a qualified path has a scheme that tasks can access directly."""
    return path.partition(":")[0] in _SCHEMES


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to its Arrow file system and the path within it."""
    scheme, _, remainder = path.partition(":")
    if not is_reachable(path):
        raise ValueError(
            f"Tasks can't open {path}; its scheme must be one of {', '.join(_SCHEMES)}."
        )
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    authority, _, relative_path = remainder.removeprefix("//").partition("/")
    filesystem, base_path = fs.FileSystem.from_uri(f"{_SCHEMES[scheme]}://{authority}/")
    return filesystem, f"{base_path.rstrip('/')}/{relative_path}"


def list_entries(
    batches: Iterator[pa.RecordBatch], root: str, share: int
) -> Iterator[pa.RecordBatch]:
    """Walk each input `path`, emitting an `ENTRY` row per file and per subdirectory deferred after `share` entries."""
    filesystem, base_path = resolve_filesystem(root)

    def iter_entries() -> Iterator[tuple]:
        pending_dirs = [path for batch in batches for path in batch["path"].to_pylist()]
        input_dir_count = len(pending_dirs)
        entry_count = 0
        for index, directory in enumerate(pending_dirs):
            if index >= input_dir_count and entry_count >= share:
                yield directory, True, None, None
                continue
            for entry in filesystem.get_file_info(
                fs.FileSelector(
                    f"{base_path.rstrip('/')}/{directory}", allow_not_found=True
                )
            ):
                entry_count += 1
                if entry.is_file:
                    yield directory + entry.base_name, False, entry.mtime_ns // 1000, entry.size
                elif entry.type == fs.FileType.Directory:
                    pending_dirs.append(f"{directory}{entry.base_name}/")

    return (
        pa.record_batch(list(map(list, zip(*rows))), ENTRY)
        for rows in itertools.batched(iter_entries(), 10_000)
    )


def read_file_contents(root: str, paths: pa.Array) -> pa.Array:
    """Read the bytes of each file in `paths`, relative to `root`. Null paths produce null values."""
    filesystem, base_path = resolve_filesystem(root)

    def read_file(path: str) -> bytes:
        with filesystem.open_input_file(f"{base_path.rstrip('/')}/{path}") as file:
            return file.read()

    return pa.array(
        [None if path is None else read_file(path) for path in paths.to_pylist()],
        pa.binary(),
    )


def publish_texts(
    batches: Iterator[pa.RecordBatch], staging: str, target: str
) -> Iterator[pa.RecordBatch]:
    """Write each row's `content` to `staging`, then move it to `name` in `target`, skipping existing files.

    Readers never see a partial file, and a retried task writes only the missing files.
    """
    (filesystem, staging), (_, target) = resolve_filesystem(
        staging
    ), resolve_filesystem(target)
    for batch in batches:
        for name, content in zip(batch["name"].to_pylist(), batch["content"]):
            if not filesystem.get_file_info(f"{target}/{name}").is_file:
                temp_path = f"{staging}/{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.as_buffer())
                filesystem.move(temp_path, f"{target}/{name}")
        yield batch.select(["name"])
