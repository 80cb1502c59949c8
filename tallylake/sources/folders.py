"""Directory operations for any Hadoop-compatible file system."""

import datetime as dt
import re

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_matching_files(
    spark: SparkSession, root: str, pattern: str
) -> list[tuple[str, dt.datetime, int]]:
    """Return the path, modification time and size of each file under `root` that matches a glob pattern."""
    filesystem, glob_path = _resolve_hadoop_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root) + f"/{pattern}"
    )
    return [
        (
            file.getPath().toString(),
            dt.datetime.fromtimestamp(file.getModificationTime() / 1000, dt.UTC),
            file.getLen(),
        )
        for file in filesystem.globStatus(glob_path) or ()
        if file.isFile()
    ]


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob pattern to an anchored regex, using the same glob semantics as Spark's file readers."""
    return rf"(?s)^(?:{spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(pattern).pattern()})\z"


def move_if_absent(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file to `target`, unless a previous attempt already created it."""
    filesystem, target_path = _resolve_hadoop_path(spark, target)
    if not filesystem.exists(target_path) and not filesystem.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def create(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)


def children(spark: SparkSession, path: str) -> list[str]:
    """List the names of the entries in a directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return [entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)]
