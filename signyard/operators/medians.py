"""Exact medians of groups too large for one task.

Spark's built-in ``median`` collects all distinct values of a group in one task. This module instead
summarizes each group as a histogram with a bounded number of buckets (bands). If the median's
bucket holds several distinct values, further passes subdivide it to isolate the middle values.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signyard.operators.groups import salted_lookup
from signyard.sources.workspace import materialize

# Initial buckets have a relative width of 1/4096, enough to separate nearly all real-world prices.
NUM_BANDS = 4096


def exact_medians(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str = "1L",
) -> DataFrame:
    """Return a double column's median and ``value_count`` for each group with a non-null value.

    Each row counts ``weight`` times. Medians are computed eagerly and read from a scratch table.
    """
    values = df.filter(F.isnotnull(value_col)).selectExpr(
        *by, f"{value_col} AS value", f"{weight} AS weight"
    )
    bucket = F.signum("value") * F.floor(F.log1p(F.abs("value")) * NUM_BANDS)
    pending, resolved = values, []
    while True:
        bounds = materialize(_find_median_bounds(pending, by, bucket))
        resolved.append(bounds.filter("low >= high"))
        unresolved = bounds.filter("low < high").drop("value_count")
        if unresolved.isEmpty():
            break
        # Later passes only process unresolved groups, with one row per distinct value.
        weights = pending.groupBy(*by, "value").agg(F.sum("weight").alias("weight"))
        pending = materialize(
            salted_lookup(weights, unresolved, by, ["value"], "inner", pending)
        )
        bucket = F.expr(
            f"CASE WHEN value < low THEN -1 WHEN value > high THEN {NUM_BANDS + 1} "
            f"ELSE floor((value - low) / (high - low) * {NUM_BANDS}) END"
        )
    medians = reduce(DataFrame.union, resolved)
    return medians.selectExpr(*by, f"low / 2 + high / 2 AS {output_col}", "value_count")


def _find_median_bounds(
    values: DataFrame, by: Sequence[str], bucket: Column
) -> DataFrame:
    """Return the ``low`` and ``high`` bounds of the bucket containing each group's median.

    If the median falls between two buckets, the bounds are the two adjacent values, with ``low``
    the greater. The median is therefore known exactly unless ``low`` is less than ``high``.
    """
    histogram = values.groupBy(*by, bucket.alias("band")).agg(
        F.sum("weight").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    window = Window.partitionBy(*by).orderBy("band")
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = {
        "through": F.sum("size").over(running),
        "value_count": F.sum("size").over(unbounded),
    }
    return (
        histogram.withColumns(sums)
        .filter("value_count BETWEEN 2 * (through - size) AND 2 * through")
        .groupBy(*by, "value_count")
        .agg(F.max("low").alias("low"), F.min("high").alias("high"))
    )
