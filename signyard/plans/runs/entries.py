"""Group raw log lines into multiline entries, attaching each traceback to its header line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.functions.text import SPACE, strip, strip_end
from signyard.operators.groups import salted_lookup, top_n_per_group
from signyard.operators.ordered import with_row_number, running
from signyard.sources.workspace import materialize

# Matches a log entry header: '10:42:07.318 | INFO    | source - message'.
HEADER_PATTERN = (
    rf"(?s)\A([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{3}}){SPACE}+\|{SPACE}+([A-Z]+)"
    rf"{SPACE}+\|{SPACE}+(.*?){SPACE}-{SPACE}(.*)"
)
BLOCK_LINES = 1 << 14
NOISY_PROGRESS_MARKER = "Step 2 Progress"
ENTRY_COLUMNS = ("line_no", "log_time", "level", "source", "message", "details")


def _clean_lines(lines: DataFrame, text: Column) -> DataFrame:
    """Drop blank and duplicate lines, and add an ``is_header`` flag."""
    deduplicated = (
        lines.select("run_id", "line_no", text.alias("line"))
        .filter("line <> ''")
        .distinct()
    )
    return deduplicated.withColumn("is_header", F.col("line").rlike(HEADER_PATTERN))


def _group_log_entries(lines: DataFrame) -> DataFrame:
    """Return one row per log entry. Each line before a run's first header is a separate entry.

    Details are pre-aggregated per block, so a very large entry is shuffled to its final task as
    only a few strings.
    """

    def concat_details(df: DataFrame, *extra_keys: Column | str) -> DataFrame:
        sorted_expr = (
            "sort_array(collect_list((line_no, details)) FILTER (WHERE details <> ''))"
        )
        return df.groupBy("run_id", "first_line", *extra_keys).agg(
            F.min("line_no").alias("line_no"),
            *(F.max(name).alias(name) for name in ("is_header", "opening")),
            F.expr(rf"array_join({sorted_expr}.details, '\n') AS details"),
        )

    header_line_no = F.expr("if(is_header, line_no, NULL)")
    forward_filled = running(
        lines, ["run_id"], F.col("line_no"), latest={"opened_at": header_line_no}
    )
    entry_parts = forward_filled.selectExpr(
        *("run_id", "line_no", "is_header"),
        "coalesce(opened_at, line_no) AS first_line",
        "if(line_no = first_line, line, NULL) AS opening",
        "if(line_no > first_line, line, NULL) AS details",
    )
    entries = concat_details(
        concat_details(entry_parts, F.expr(f"line_no DIV {BLOCK_LINES}"))
    )
    opening_line = F.col("opening")
    header_defaults = {
        "log_time": "",
        "level": "RAW",
        "source": "System",
        "message": opening_line,
    }
    entry_parts = (
        F.when(
            F.col("is_header"),
            strip(F.regexp_extract(opening_line, HEADER_PATTERN, group)),
        )
        .otherwise(default)
        .alias(name)
        for group, (name, default) in enumerate(header_defaults.items(), start=1)
    )
    return entries.select("run_id", "line_no", *entry_parts, "details")


def all_entries(lines: DataFrame) -> DataFrame:
    """Return each run's log entries, numbered by ``entry_no``, preserving detail indentation."""
    entries = materialize(_group_log_entries(_clean_lines(lines, strip_end("line"))))
    numbered = with_row_number(entries, ["run_id"], "line_no", "entry_no")
    return numbered.select("run_id", "entry_no", *ENTRY_COLUMNS)


def last_entries(lines: DataFrame, count: int = 50) -> DataFrame:
    """Return each run's latest entries, ranked by ``recency``, excluding geocoder progress lines.

    Lines belonging to earlier entries are filtered out before aggregation.
    """
    cleaned = _clean_lines(
        lines.filter(~F.col("line").contains(NOISY_PROGRESS_MARKER)), strip("line")
    )
    headers = cleaned.filter("is_header").selectExpr("run_id", "line_no AS earliest")
    cutoffs = top_n_per_group(headers, ["run_id"], [F.desc("earliest")], count, "place")
    cutoffs = cutoffs.filter(F.col("place") == count).drop("place")
    lines_with_cutoff = salted_lookup(
        cleaned, cutoffs, ["run_id"], ["line_no"], keys_like=lines
    )
    entries = _group_log_entries(
        materialize(lines_with_cutoff.filter("earliest IS NULL OR line_no >= earliest"))
    )
    latest = top_n_per_group(entries, ["run_id"], [F.desc("line_no")], count, "recency")
    return latest.select("run_id", "recency", *ENTRY_COLUMNS)
