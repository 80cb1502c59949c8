"""Spark session setup and scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.sources import folders

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and partitioned writes are expensive per byte, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Tables have few enough monthly partitions to list on the driver, and no query plan uses catalog file statistics.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.hive.gatherFastStats": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Output directories are only read after the write returns, so no _SUCCESS marker is needed.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

Transform = Callable[[DataFrame], DataFrame]

# Spark's default estimate for a source of unknown size exceeds this threshold.
_UNKNOWN_SIZE_BYTES = 2**56


def build_session(
    master: str | None = None,
    conf_overrides: dict[str, str] | None = None,
    metastore: bool = False,
) -> SparkSession:
    """Build a session with the recommended config; `metastore` persists tables across applications."""
    builder = SparkSession.builder.appName("tallylake").config(
        map=DEFAULT_SPARK_CONF | (conf_overrides or {})
    )
    if master:
        builder = builder.master(master)
    if metastore:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallylake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tallylake-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory and read them back, so they are computed only once.

    This truncates the lineage of iterative jobs and gives the optimizer the actual size of the result.
    """
    return _write_and_read(rows, new_scratch_dir(rows.sparkSession), rows.sparkSession)


class IterationCheckpointer:
    """Checkpoints each iteration like `materialize`, deleting the previous checkpoint once the next is written."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        previous_dir = self._latest
        self._latest = new_scratch_dir(spark)
        checkpoint_df = _write_and_read(rows, self._latest, spark)
        if previous_dir:
            folders.remove(spark, previous_dir)
        return checkpoint_df


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block and delete the copy on exit.

    Pass `spark` to read the copy with a different session from the one that owns `rows`.
    """
    spark = spark or rows.sparkSession
    scratch_dir = new_scratch_dir(spark)
    try:
        yield _write_and_read(rows, scratch_dir, spark)
    finally:
        folders.remove(spark, scratch_dir)


class WriteMetrics:
    """Collects aggregate metrics during a write, avoiding an extra job and a second scan.

    Apply it as the last transform before a single write, then read the metrics. Null aggregates, as
    on empty input, are reported as 0. Spark counts each write task once, even if it is retried.
    """

    def __init__(self, **aggregates: Column):
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation = Observation()

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self._observation, *self._aggregates)

    def __getitem__(self, name: str) -> Any:
        return self.figures[name]

    @cached_property
    def figures(self) -> dict[str, Any]:
        return {name: value or 0 for name, value in self._observation.get.items()}

    def compute(self, rows: DataFrame) -> dict[str, Any]:
        """Compute the metrics in a separate job, for a DataFrame that is not being written."""
        return {
            name: value or 0
            for name, value in rows.agg(*self._aggregates).first().asDict().items()
        }


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def estimate_scan_bytes(rows: DataFrame) -> int:
    """Sum the known input sizes of `rows` from optimizer statistics, without running a job."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame through Arrow to avoid launching Python tasks."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        # Each step gets its own copy of the job's local properties; sharing them across threads corrupts them.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _write_and_read(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
