"""Fuzzy string matching by edit distance without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edit_distance_join(
    df: DataFrame, reference_df: DataFrame, max_edits: int
) -> DataFrame:
    """Match ``df.text`` to ``reference_df.known`` within ``max_edits`` and add ``distance``.

    Each reference string is split into ``max_edits + 1`` segments, so any match must contain one
    segment unchanged, shifted by at most ``max_edits`` characters (Li et al., "Pass-Join", 2011).
    Each input string generates a fixed number of probe segments, and only pairs that share a
    segment are compared.
    """
    num_segments = max_edits + 1
    explode_segments = f"explode(sequence(0, {max_edits})) AS piece_no"
    start = f"size * piece_no DIV {num_segments}"
    length = f"size * (piece_no + 1) DIV {num_segments} - {start}"
    explode_offsets = f"explode(sequence(-{max_edits}, {max_edits}))"

    segment_index = reference_df.selectExpr(
        "known", "length(known) AS size", explode_segments
    ).withColumn("piece", F.expr(f"substr(known, {start} + 1, {length})"))
    probes = (
        df.selectExpr("text", f"{explode_offsets} AS growth")
        .selectExpr("text", "length(text) + growth AS size", explode_segments)
        .selectExpr("*", f"{explode_offsets} AS shift")
        .filter(f"size >= 0 AND {start} + shift >= 0")
        .withColumn("piece", F.expr(f"substr(text, {start} + shift + 1, {length})"))
    )
    return (
        probes.join(segment_index, ["size", "piece_no", "piece"])
        .select(
            "text", "known", F.levenshtein("text", "known", max_edits).alias("distance")
        )
        .filter("distance >= 0")
        .distinct()
    )
