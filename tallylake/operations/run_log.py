"""Job run log that records the status, row count and duration of each stage."""

import datetime as dt
import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import run_timestamp
from tallylake.session import create_small_df
from tallylake.sources.journal import Journal
from tallylake.sources.lakehouse import Lakehouse

RUN_LOG = "operations.run_log"

_SCHEMA = (
    "job string, stage string, started_at timestamp, status string, row_count bigint, duration_s double, note string, "
    "counts map<string, bigint>, amount decimal(28,2), cut_off timestamp, label string"
)

# Target duration of a refresh, in seconds.
TARGET_S = 600

logger = logging.getLogger("tallylake")

# Serialize writes: stages of a run and streams of an application log from multiple threads.
_WRITING = threading.RLock()


def journal(lake: Lakehouse) -> Journal:
    """Return the `RUN_LOG` journal, which has one entry per run."""
    return Journal(lake, RUN_LOG, "run_id")


@dataclass
class Stage:
    """Log record for one stage. The job sets `row_count` and, optionally, `note`, `counts` and `amount`.

    The job calls `save` before any step that a restart would skip, so the metrics survive if it is killed.
    """

    name: str
    started_at: dt.datetime
    status: str = "failed"
    row_count: int | None = None
    duration_s: float | None = None
    note: str | None = None
    counts: dict[str, int] = field(default_factory=dict)
    amount: Decimal | None = None
    save: Callable[[], None] = lambda: None

    @property
    def seconds(self) -> float:
        """The stage's duration, or its elapsed time if it is still running."""
        elapsed_s = max((run_timestamp() - self.started_at).total_seconds(), 0.0)
        return elapsed_s if self.duration_s is None else self.duration_s


class RunLog:
    """Record the stages of one run in `RUN_LOG` under its `run_id`, with an optional `cut_off` and `label`.

    The overall run is logged as the stage `run`, with the row count of its first stage. Like any stage,
    it is marked as failed until it completes, so a killed run remains in the log with its saved metrics.
    """

    def __init__(
        self,
        lake: Lakehouse,
        job: str,
        cut_off: dt.datetime | None = None,
        label: str | None = None,
    ):
        self.lake = lake
        self.job = job
        self.cut_off = cut_off and run_timestamp(cut_off)
        self.label = label
        self.run = Stage("run", run_timestamp(), note="did not end")
        self.run_id: int | None = None
        self.stages: list[Stage] = []

    def __enter__(self) -> "RunLog":
        self.save()
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        self.run.status, self.run.note = (
            ("failed", exc_type.__name__) if exc_type else ("succeeded", None)
        )
        self.save()

    def save(self) -> None:
        """Persist the current state of the run, overwriting its previous entry."""
        with _WRITING:
            self.run_id = self.run_id or journal(self.lake).last_number() + 1
            if self.stages:
                self.run.row_count = self.stages[0].row_count
            entries_df = create_small_df(
                self.lake.spark,
                list(map(self._entry, [*self.stages, self.run])),
                _SCHEMA,
            )
            journal(self.lake).put(self.run_id, entries_df.coalesce(1))

    @contextmanager
    def stage(self, name: str) -> Iterator[Stage]:
        stage = Stage(name, run_timestamp(), save=self.save)
        self.stages.append(stage)
        try:
            yield stage
            stage.status = "succeeded"
        finally:
            stage.duration_s = stage.seconds
            logger.info(
                "%s: %s %s, %s rows in %.1f s",
                self.job,
                name,
                stage.status,
                stage.row_count,
                stage.duration_s,
            )

    def _entry(self, stage: Stage) -> tuple:
        outcome = (
            stage.status,
            stage.row_count,
            stage.seconds,
            stage.note,
            dict(stage.counts),
            stage.amount,
        )
        return (
            self.job,
            stage.name,
            stage.started_at,
            *outcome,
            self.cut_off,
            self.label,
        )


def daily_run_report(log_df: DataFrame, job: str = "daily_load") -> DataFrame:
    """Return the attempts, row counts and durations of each scheduled load run, using only `RUN_LOG`.

    An attempt is a retry if the previous one failed and had the same cut-off. Input and merge counts
    come from the first attempt that recorded them, and table sizes from the last.
    """
    log_df = log_df.filter(F.col("job") == job)
    stage = F.col("stage")
    succeeded = F.col("status") == "succeeded"
    window = Window.partitionBy("job").orderBy("run_id")
    is_retry = ~F.lag(succeeded, 1, True).over(window) & F.lag("cut_off").over(
        window
    ).eqNullSafe(F.col("cut_off"))
    attempts_df = log_df.filter(stage == "run").withColumn("is_first", ~is_retry)
    attempts_df = attempts_df.select(
        "run_id", F.count_if("is_first").over(window).cast("int").alias("run_no")
    )

    def get_count(name: str, agg_func=F.min_by) -> Column:
        count = F.try_element_at("counts", F.lit(name))
        return F.coalesce(
            agg_func(count, F.when(count.isNotNull(), F.col("run_id"))), F.lit(0)
        ).alias(name)

    def sum_duration(*stages: str) -> Column:
        return F.coalesce(
            F.sum(F.when(stage.isin(*stages), F.col("duration_s"))), F.lit(0.0)
        )

    runs_df = (
        log_df.join(attempts_df, "run_id")
        .groupBy("run_no", "cut_off")
        .agg(
            F.max_by("status", F.when(stage == "run", F.col("run_id"))).alias("status"),
            F.count_if(stage == "run").alias("attempts"),
            F.count_if((stage == "run") & ~succeeded).alias("failed_attempts"),
            *[
                get_count(name)
                for name in ("raw_rows", "null_key_rows", "inserted", "updated")
            ],
            *[
                get_count(name, F.max_by)
                for name in ("silver_rows", "daily_rows", "monthly_rows")
            ],
            sum_duration("check", "merge").alias("merge_s"),
            sum_duration("summaries").alias("summary_s"),
        )
    )
    return runs_df.withColumn(
        "over_target", F.col("merge_s") + F.col("summary_s") >= TARGET_S
    )
