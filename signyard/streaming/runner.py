"""Helpers for starting ``foreachBatch`` streaming queries."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from signyard.sources.keyed import KeyedTable
from signyard.sources.workspace import scratch_scope

# Maximum number of queued files read by a bounded micro-batch.
FILES_PER_BATCH = 16


class QueuedStream(NamedTuple):
    """The producer and consumer queries of a file queue, managed as a single stream."""

    intake: StreamingQuery
    work: StreamingQuery

    def processAllAvailable(self) -> None:
        for query in self:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Wait for the consumer to terminate. If either query fails, stop the other and raise."""
        try:
            while not self.work.awaitTermination(1):
                if error := self.intake.exception():
                    raise error
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self:
            query.stop()


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass new or updated rows to ``process_batch``, resuming from the checkpoint in ``out_dir``.

    With a trigger ``interval`` such as '1 minute', the stream runs until stopped. Without one, it
    processes the available data and terminates. The last micro-batch is replayed after a crash, so
    ``process_batch`` must be idempotent.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_with_cleanup)
        .option("checkpointLocation", f"{out_dir}/stream_checkpoint")
        .trigger(**_build_trigger_options(interval))
        .start()
    )


def start_bounded_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    max_rows: int,
    interval: str | None = None,
) -> QueuedStream:
    """Like ``start_stream``, but cap micro-batches at ``max_rows`` regardless of input file size.

    A file source only reads whole files, so the file sink first copies the input, exactly once,
    into a queue of small files. Each micro-batch then reads a limited number of those files.
    """
    queue_dir = f"{out_dir}/queue"
    max_files = min(FILES_PER_BATCH, max_rows)
    producer = (
        stream_df.writeStream.option("maxRecordsPerFile", max_rows // max_files)
        .option("checkpointLocation", f"{out_dir}/queue_checkpoint")
        .trigger(**_build_trigger_options(interval))
        .start(queue_dir, "parquet")
    )
    try:
        if interval is None:
            producer.awaitTermination()
        reader = stream_df.sparkSession.readStream.option(
            "maxFilesPerTrigger", max_files
        )
        queued_df = reader.schema(stream_df.schema).parquet(queue_dir)
        return QueuedStream(
            producer, start_stream(queued_df, process_batch, out_dir, interval)
        )
    except BaseException:
        producer.stop()
        raise


def start_aggregate_upserts(
    aggregate_df: DataFrame, keys: list[str], out_dir: str, interval: str | None = None
) -> tuple[StreamingQuery, KeyedTable]:
    """Upsert a streaming aggregate into a table, writing only the rows that change.

    There is no watermark, so late rows are never dropped, at the cost of retaining state for
    every key seen.
    """
    schema = ", ".join(f"{name} {dtype}" for name, dtype in aggregate_df.dtypes)
    table = KeyedTable(aggregate_df.sparkSession, f"{out_dir}/current", schema, keys)
    return (
        start_stream(aggregate_df, lambda df, _: table.upsert(df), out_dir, interval),
        table,
    )


def _build_trigger_options(interval: str | None) -> dict:
    return {"processingTime": interval} if interval else {"availableNow": True}
