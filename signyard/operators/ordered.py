"""Cumulative aggregates and row numbers that scale to arbitrarily large groups.

A window partitioned by sheet or run sorts the whole group in one task. This module instead splits
each group into blocks of adjacent positions, scans each block independently, and combines the
result with the aggregate of the preceding blocks. That prefix is computed recursively from one
summary row per block, so the final window over the group stays small even for sparse positions.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signyard.sources.workspace import materialize

# Low-order position bits dropped at each level: a block spans 16,384 positions, and a region
# spans about four million blocks.
LEVEL_BITS = {"_block": 14, "_region": 36}


def running(
    df: DataFrame,
    group_cols: Sequence[str],
    position: Column,
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums (``totals``) and last non-null values (``latest``) to each row.

    ``position`` must be an integer that is unique within a group; negate it to scan backwards.
    ``group_cols`` must not contain nulls. Sums are over integers and start at 0. If ``inclusive``
    is false, only preceding rows are aggregated. The input is read twice.
    """
    totals, latest = totals or {}, latest or {}
    position = position.cast("long")
    levels = {name: F.shiftright(position, bits) for name, bits in LEVEL_BITS.items()}
    # Filter nulls up front: the joins below would filter only some scans, preventing shuffle reuse.
    keys_not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in [*group_cols, *levels]
    )
    keyed_df = df.withColumns({"_position": position, **levels, **totals, **latest})

    def prefix_scan(
        level_df: DataFrame, order_cols: Sequence[str], inclusive: bool
    ) -> DataFrame:
        order_col, *coarser_levels = order_cols
        partition_cols = [*group_cols, *coarser_levels]
        local_aggs = _cumulative_columns(
            partition_cols, order_col, inclusive, totals, latest
        )
        if not coarser_levels:
            return level_df.withColumns(local_aggs)
        summaries = level_df.groupBy(*partition_cols).agg(
            *(F.sum(name).alias(name) for name in totals),
            *(
                F.expr(f"max_by({name}, nvl2({name}, {order_col}, NULL)) AS {name}")
                for name in latest
            ),
        )
        prefix = F.struct(*local_aggs).alias("_earlier")
        prefixes = prefix_scan(summaries, coarser_levels, inclusive=False).select(
            *partition_cols, prefix
        )
        combined = {
            name: local_aggs[name] + F.col(f"_earlier.{name}") for name in totals
        }
        combined |= {
            name: F.coalesce(local_aggs[name], f"_earlier.{name}") for name in latest
        }
        return (
            level_df.join(prefixes, partition_cols, "left")
            .withColumns(combined)
            .drop("_earlier")
        )

    result_df = prefix_scan(
        keyed_df.filter(keys_not_null), ["_position", *levels], inclusive
    )
    return result_df.drop("_position", *levels)


def _cumulative_columns(
    partition_cols: Sequence[str],
    order_col: str,
    inclusive: bool,
    totals: Iterable[str],
    latest: Iterable[str],
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    frame = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    sums = {name: F.coalesce(F.sum(name).over(frame), F.lit(0)) for name in totals}
    return sums | {name: F.last(name, ignorenulls=True).over(frame) for name in latest}


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers per group, ordered by a unique integer column."""
    return running(df, group_cols, F.col(position_col), totals={output_col: F.lit(1)})


def with_position(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add an increasing, non-consecutive integer position for ``running``, given any total order.

    Positions come from a range-partitioned sort and are materialized before use, because
    recomputing the sort could produce different partition boundaries.
    """
    return materialize(
        df.orderBy(*order_cols).withColumn(output_col, F.monotonically_increasing_id())
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add consecutive 1-based row numbers per group, given any total order."""
    positioned_df = with_position(df, [*group_cols, *order_cols], "_place")
    return with_row_number(positioned_df, group_cols, "_place", output_col).drop(
        "_place"
    )
