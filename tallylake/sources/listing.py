"""Distributed recursive file listing that never collects file names to the driver."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallylake.session import WriteMetrics, materialize, create_small_df
from tallylake.sources import storage


@dataclass(frozen=True)
class FileListing:
    """Each file's relative `path`, `modified_at` and `size_bytes`, plus the file count and total size."""

    files: DataFrame
    count: int
    size: int


def list_files(spark: SparkSession, root: str, share: int = 10_000) -> FileListing:
    """List all files under a qualified root, materializing the result in the shared scratch directory.

    Once a task has listed `share` entries, it defers the subdirectories it has discovered to the next pass.
    """
    walk = partial(storage.list_entries, root=root, share=share)
    schema = from_arrow_schema(storage.ENTRY)
    pending_dirs_df = create_small_df(spark, [("",)], "path string")
    file_dfs = []
    file_count = 0
    total_bytes = 0
    is_folder = F.col("is_folder")
    while True:
        metrics = WriteMetrics(
            folders=F.count_if(is_folder),
            files=F.count_if(~is_folder),
            size=F.sum("size_bytes"),
        )
        entries_df = materialize(metrics(pending_dirs_df.mapInArrow(walk, schema)))
        file_dfs.append(entries_df.where(~is_folder).drop("is_folder"))
        file_count = file_count + metrics["files"]
        total_bytes = total_bytes + metrics["size"]
        if not metrics["folders"]:
            return FileListing(
                reduce(DataFrame.union, file_dfs), file_count, total_bytes
            )
        task_count = min(metrics["folders"], spark.sparkContext.defaultParallelism)
        pending_dirs_df = (
            entries_df.where(is_folder).select("path").repartition(task_count)
        )
