"""Batch rows into runs and restore file-level row numbers for large files decoded in parts.

Parts are decoded without knowing their row offset. A row's ``number`` is therefore either relative
to the start of its part (``is_relative``) or given explicitly by the file. Both are 1-based.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signyard.sources.workspace import materialize

# Spark reads stored rows in batches of thousands, so a run must be limited to tens of kilobytes.
ROWS_PER_RUN = 250
PART_KEYS = ["file_id", "part_no"]


def build_run_schema(cell_type: str = "string") -> str:
    """Return the DDL schema of a run: consecutive rows of a part, or an ``unreadable`` error."""
    return (
        "file_id long, part_no long, run_no long, unreadable string, read_as string, "
        "last_number long, ends_relative boolean, "
        f"rows array<struct<number: long, is_relative: boolean, cells: array<{cell_type}>>>"
    )


def split_into_runs(rows: Iterable[tuple[int, bool, list]]) -> Iterator[dict]:
    """Batch a part's rows into runs, yielding a dict of column values for each."""
    for run_no, run in enumerate(batched(rows, ROWS_PER_RUN)):
        number, is_relative, _ = run[-1]
        yield {
            "run_no": run_no,
            "last_number": number,
            "ends_relative": is_relative,
            "rows": run,
        }


def with_running_counter(
    parts: DataFrame, increment: Column, reset: Column | None = None
) -> DataFrame:
    """Add a per-file running total, starting at 0, as of ``before`` and ``after`` each part.

    Each part sets the total to ``reset``, or adds ``increment`` if ``reset`` is null. This prefix
    scan processes only one small row per part, each representing megabytes of the file.
    """
    window = Window.partitionBy("file_id").orderBy("part_no")
    reset = F.lit(None).cast("long") if reset is None else reset
    offset = F.last(reset - F.col("added"), ignorenulls=True).over(window)
    return (
        parts.withColumn("added", F.sum(increment).over(window))
        .withColumn("after", F.col("added") + F.zeroifnull(offset))
        .withColumn("before", F.lag("after", 1, 0).over(window))
        .drop("added")
    )


def number_runs(runs: DataFrame) -> DataFrame:
    """Assign materialized runs a 1-based ``chunk_no`` and their ``rows`` a 0-based ``row_no``."""
    last_run = F.max(F.struct("run_no", "last_number", "ends_relative")).alias("last")
    part_ends = (
        runs.filter("run_no IS NOT NULL")
        .groupBy(*PART_KEYS)
        .agg(last_run)
        .select(*PART_KEYS, "last.*")
    )
    absolute_number = F.when(~F.col("ends_relative"), F.col("last_number"))
    part_ends = with_running_counter(
        part_ends, F.col("last_number"), absolute_number
    ).withColumnRenamed("before", "rows_before")
    offsets = with_running_counter(part_ends, F.col("run_no") + 1).select(
        *PART_KEYS, "rows_before", "before"
    )
    row_no = "r.number + if(r.is_relative, rows_before, 0) - 1"
    return runs.join(materialize(offsets), PART_KEYS, "left").selectExpr(
        *("file_id", "unreadable", "read_as", "int(before + run_no + 1) AS chunk_no"),
        f"transform(rows, r -> ({row_no} AS row_no, r.cells AS cells)) AS rows",
    )
