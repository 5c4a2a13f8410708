"""Parallel byte-range reader for CSV files of any size, with support for quoted line breaks.

A line feed either ends a record or is part of a quoted cell, depending on all the preceding bytes.
Each range is therefore first scanned under both possible initial quote states. A prefix scan over
these summaries then resolves each range's actual state and first record boundary, and the splits
between those boundaries are parsed. File contents are never shuffled.
"""

import codecs
import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signyard.sources import decoding
from signyard.sources.folders import flat_map_jobs
from signyard.sources.pieces import open_file
from signyard.sources.runs import (
    PART_KEYS,
    with_running_counter,
    split_into_runs,
    build_run_schema,
)
from signyard.sources.workspace import materialize

# An opening quote must be at the start of a cell. Elsewhere in unquoted text, quotes are literal.
_CELL_PATTERN = rb'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,\n]*+'
_RECORD_PATTERN = re.compile(rb"%b(?:,%b)*+\n" % (_CELL_PATTERN, _CELL_PATTERN))
_RECORDS_PATTERN = re.compile(rb"(?:%b[,\n])*+" % _CELL_PATTERN)
_RANGE_SCAN_SCHEMA = """
    file_id long, path string, size long, part_no long, is_utf8 boolean, is_cp1252 boolean,
    begins_at long, opens boolean, opens_after_mark boolean, resumes_at long, stays_open boolean
"""


def csv_runs(files: DataFrame, uri: str, range_bytes: int) -> DataFrame:
    """Parse files into runs of rows, given their ``size`` and ``path`` on ``uri``'s file system."""
    part_no_sql = f"explode(sequence(0, (size - 1) DIV {range_bytes})) AS part_no"
    ranges_df = files.selectExpr("file_id", "path", "size", part_no_sql)
    scanned_df = flat_map_jobs(
        ranges_df, partial(_scan_range, uri, range_bytes), _RANGE_SCAN_SCHEMA
    )
    parts_df = materialize(_align_ranges_to_records(scanned_df))
    runs_df = flat_map_jobs(
        parts_df.filter("unreadable IS NULL"),
        partial(_parse_range, uri),
        build_run_schema(),
    )
    unreadable_df = parts_df.filter("unreadable IS NOT NULL AND part_no = 0").select(
        *PART_KEYS, "unreadable"
    )
    return runs_df.unionByName(unreadable_df, allowMissingColumns=True)


def _scan_range(uri: str, range_bytes: int, span: dict) -> Iterator[dict]:
    """Summarize the lines that start in a range, for both possible initial quote states."""
    start_offset, lines = _read_lines_in_range(
        uri, span["path"], span["part_no"] * range_bytes, range_bytes
    )
    terminated_lines = lines + b"\n"
    bom_length = (
        len(codecs.BOM_UTF8)
        if start_offset == 0 and lines.startswith(codecs.BOM_UTF8)
        else 0
    )
    ends_in_quotes = not _RECORDS_PATTERN.fullmatch(terminated_lines)
    continuation = _RECORD_PATTERN.match(b'"' + terminated_lines)
    yield span | {
        "is_utf8": decoding.is_encoded_in(lines, "utf-8"),
        "is_cp1252": decoding.is_encoded_in(lines, "cp1252"),
        "begins_at": start_offset if lines else None,
        "opens": ends_in_quotes,
        "opens_after_mark": (
            not _RECORDS_PATTERN.fullmatch(terminated_lines, bom_length)
            if bom_length
            else ends_in_quotes
        ),
        "resumes_at": continuation
        and start_offset + min(continuation.end() - 1, len(lines)),
        "stays_open": not (
            continuation
            and _RECORDS_PATTERN.fullmatch(terminated_lines, continuation.end() - 1)
        ),
    }


def _read_lines_in_range(
    uri: str, path: str, start: int, length: int
) -> tuple[int, bytes]:
    """Read the complete lines that start within a byte range; return their offset and bytes."""
    with open_file(uri, path) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline(length + 1)
        first_line_offset = stream.tell()
        lines = stream.read(start + length - first_line_offset)
        return first_line_offset, (
            lines + stream.readline() if lines[-1:] not in (b"", b"\n") else lines
        )


def _align_ranges_to_records(scanned_df: DataFrame) -> DataFrame:
    """Align ranges to record boundaries and add each file's encoding and read error, if any."""
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("part_no")
    is_utf8, is_cp1252 = (
        F.every(name).over(file_window) for name in ("is_utf8", "is_cp1252")
    )
    ranges_df = scanned_df.withColumn(
        "read_as", F.when(is_utf8, "utf-8").when(is_cp1252, "cp1252")
    )
    ranges_df = ranges_df.withColumn(
        "opens", F.expr("if(read_as = 'utf-8', opens_after_mark, opens)")
    )
    # An odd counter means a quote is open. Each range resets, preserves or toggles that state.
    opens_quote = F.col("opens").cast("long")
    quote_state_df = with_running_counter(
        ranges_df,
        opens_quote,
        reset=F.when(F.col("opens") == F.col("stays_open"), opens_quote),
    )
    has_unclosed_quote = F.max_by("after", "part_no").over(file_window) % 2 == 1
    read_error = F.when(F.isnull("read_as"), decoding.ENCODING_ERROR).when(
        has_unclosed_quote, decoding.UNCLOSED_QUOTE_ERROR
    )
    return (
        quote_state_df.withColumn("unreadable", read_error)
        .withColumn("start", F.expr("if(before % 2 = 1, resumes_at, begins_at)"))
        .filter("start IS NOT NULL")
        .withColumn("end", F.coalesce(F.lead("start").over(ordered_window), "size"))
        .select(*PART_KEYS, "path", "start", "end", "read_as", "unreadable")
    )


def _parse_range(uri: str, part: dict) -> Iterator[dict]:
    with open_file(uri, part["path"]) as stream:
        stream.seek(part["start"])
        content = stream.read(part["end"] - part["start"])
    codec = part["read_as"] if part["start"] else decoding.CODECS[part["read_as"]]
    records = enumerate(decoding.parse_csv_records(content, codec), start=1)
    for run in split_into_runs((row_no, True, cells) for row_no, cells in records):
        yield part | run
