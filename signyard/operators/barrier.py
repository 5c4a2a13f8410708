"""Optimizer barrier that prevents expensive expressions from being evaluated repeatedly per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that the optimizer cannot inline into downstream filters and lambdas.

    A plain projection may be inlined, so that, for example, the same JSON is parsed again for
    every reference. A single-element generator is never inlined.
    """
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))
