"""Helpers for starting streaming queries that write their micro-batches to a lakehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallylake.sources.lakehouse import Lakehouse


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its id.

    `every` is the trigger interval. If omitted, the query processes all available input and stops.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def maintain_table(
    lake: Lakehouse,
    table_name: str,
    aggregates: DataFrame,
    checkpoint: str,
    every: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    follow_up: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """On each batch, apply `transform` to a streaming aggregate by calendar period and overwrite `table_name`.

    `follow_up` runs once at startup and after every table update. The number of state partitions is
    fixed to the session's shuffle partition count when the query first starts. Each partition writes
    files on every batch and the state stays small, so use a session with few shuffle partitions.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        lake.publish(lake.draft(table_name, transform(batch_df)))
        follow_up()

    lake.ensure(
        table_name, transform(lake.spark.createDataFrame([], aggregates.schema)).schema
    )
    follow_up()
    return start(aggregates, process_batch, checkpoint, every, "complete")
