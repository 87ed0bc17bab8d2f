"""Helpers for idempotent micro-batch processing, so that replaying a batch after a restart has no effect."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fundloom.session import intermediate_scope


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger if `every` is given (e.g. '1 minute'), otherwise an available-now trigger."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: Callable[[DataFrame, str], None],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and a unique label that is stable across replays."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with intermediate_scope(batch_df.sparkSession):
            handler(batch_df, f"{batch_id:08d}-{query_id}")

    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, every).foreachBatch(handle_batch).start()
