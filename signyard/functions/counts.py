"""Count aggregations for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def conditional_counts(**conditions: str) -> list[Column]:
    """Return one ``count_if`` aggregate per SQL condition, aliased to its keyword; never null."""
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
