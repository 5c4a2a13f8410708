"""Row deduplication that handles any number of duplicates from a faulty producer."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame) -> DataFrame:
    """Return distinct rows, partially deduplicating streaming input before the shuffle.

    Spark does this automatically in batch queries, but in streaming queries it sends all
    duplicates of a row to one task.
    """
    return (deduplicate_locally(df) if df.isStreaming else df).distinct()


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle or any state."""
    return df.mapInArrow(_distinct_per_batch, df.schema)


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
