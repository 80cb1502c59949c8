"""Log micro-batch row counts and durations for any stream to the run log used by the scheduled jobs."""

import datetime as dt
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import listener

from tallylake.operations.run_log import TARGET_S, RunLog, Stage
from tallylake.sources.lakehouse import Lakehouse

# Maximum time to wait for the termination events of stopped queries.
_TIMEOUT_S = 60


class BatchLogger(listener.StreamingQueryListener):
    """Listener that logs each micro-batch as a run of `job`, labelled with the query id.

    Only queries started while it is registered are logged. A query failure is logged as a failed
    run. The error message is omitted because it may contain record data.
    """

    def __init__(self, lake: Lakehouse, job: str):
        self.lake, self.job = lake, job
        self._running: set[str] = set()
        self._change = threading.Condition()

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        with self._change:
            self._running.add(str(event.runId))

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        if str(progress.runId) in self._running and "addBatch" in progress.durationMs:
            state_rows = sum(state.numRowsTotal for state in progress.stateOperators)
            counts = {"batch_id": progress.batchId, "state_rows": state_rows}
            started_at = dt.datetime.fromisoformat(progress.timestamp)
            duration_s = progress.batchDuration / 1000
            self._log(
                progress.id,
                Stage(
                    "run",
                    started_at,
                    "succeeded",
                    progress.numInputRows,
                    duration_s,
                    counts=counts,
                ),
            )

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        try:
            if str(event.runId) in self._running and event.exception:
                self._log(
                    event.id,
                    Stage(
                        "run",
                        dt.datetime.now(dt.UTC),
                        duration_s=0.0,
                        note="the stream failed",
                    ),
                )
        finally:
            with self._change:
                self._running.discard(str(event.runId))
                self._change.notify_all()

    def wait_for_stopped_streams(self) -> None:
        """Wait for the termination events of stopped queries.

        Spark delivers events asynchronously but in order, so all of a query's batches are logged by then.
        """
        active_run_ids = {query.runId for query in self.lake.spark.streams.active}
        with self._change:
            self._change.wait_for(lambda: self._running <= active_run_ids, _TIMEOUT_S)

    def _log(self, query_id: object, run: Stage) -> None:
        log = RunLog(self.lake, self.job, label=str(query_id))
        log.run = run
        log.save()


@contextmanager
def logged_batches(lake: Lakehouse, job: str) -> Iterator[None]:
    """Log the micro-batches of queries that start and run in the lakehouse's session within this context."""
    logger = BatchLogger(lake, job)
    lake.spark.streams.addListener(logger)
    try:
        yield
    finally:
        logger.wait_for_stopped_streams()
        lake.spark.streams.removeListener(logger)


def build_stream_report(log_df: DataFrame) -> DataFrame:
    """Summarize batches, failures, input rows and duration for each job logged by `logged_batches`.

    `over_target` flags jobs in which a batch missed the target duration. `input_rows` counts rows
    read from the sources, so a job that scans a batch twice counts them twice.
    """
    is_batch = F.map_contains_key("counts", "batch_id")
    job_metrics = (
        log_df.filter(F.col("stage") == "run")
        .groupBy("job")
        .agg(
            F.count_if(is_batch).alias("batches"),
            F.count_if(F.col("note") == "the stream failed").alias("failures"),
            F.coalesce(F.sum(F.when(is_batch, F.col("row_count"))), F.lit(0)).alias(
                "input_rows"
            ),
            F.sum("duration_s").alias("duration_s"),
            (F.max("duration_s") >= TARGET_S).alias("over_target"),
        )
    )
    return job_metrics.filter(F.col("batches") + F.col("failures") > 0)
