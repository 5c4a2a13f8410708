"""Read and write UTF-8 CSV with a header row, for user exports and data exchange between jobs."""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signyard.session import get_parallelism
from signyard.sources.folders import Folder, resolve_file_system, with_contents
from signyard.sources.vendor_files import open_parts

# Standard CSV: quotes are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap their size.
ROWS_PER_FILE = 1 << 18
# Characters that some file systems forbid in names, plus the escape character itself.
_INVALID_PATH_CHARS = re.compile(r'[\x00-\x1f/\\:*?"<>|%]')
_MAX_NAME_BYTES = 255


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV to a new path. Empty strings and nulls are written identically."""
    rows.write.options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``. A schema mismatch fails the job."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(path, multiLine=True, mode="FAILFAST", enforceSchema=False)


def build_output_folder_name(prefix: str, filename: str) -> str:
    """Return ``<prefix>_<stem>`` for a filename, percent-encoding invalid path characters.

    Names that exceed the length limit continue in subfolders prefixed with ``%+``.
    """
    stem = re.sub(r"(?s)(?<=.)\.[^.]*\Z", "", filename)
    remainder = _INVALID_PATH_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", f"{prefix}_{stem}"
    )
    folders = []
    while len(remainder.encode()) > _MAX_NAME_BYTES:
        folders.append(remainder.encode()[:_MAX_NAME_BYTES].decode(errors="ignore"))
        remainder = "%+" + remainder.removeprefix(folders[-1])
    return "/".join([*folders, remainder])


def write_csv_per_file(
    files: DataFrame, records: DataFrame, path: str, prefix: str
) -> DataFrame:
    """Write each source file's records as CSV with its own header, in a single job.

    Both ``files`` and ``records`` have ``file_id``, ``original_filename`` and ``header``;
    ``records`` also has ``row_no`` and ``cells``. This allows a different schema per file, which
    Spark's CSV writer does not support. Output goes to ``<prefix>_<stem>/<file_id>/part-<n>.csv``.
    Files without records get only a header; large files are split into parts written in parallel.

    The write is lazy and runs when the result is evaluated, so save the result exactly once. It has
    one row per file, with the ordered ``parts`` paths relative to ``path``.
    """
    uri = Folder(files.sparkSession, path).uri()
    metadata_cols = ["file_id", "original_filename", "header"]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(uri)
        rows = (row for batch in batches for row in _serialize_batch(batch).to_pylist())
        written_parts = []
        for (file_id, part_no), part_rows in groupby(
            rows, itemgetter("file_id", "part")
        ):
            first_row = next(part_rows)
            folder = build_output_folder_name(prefix, first_row["original_filename"])
            part_path = f"{folder}/{file_id}/part-{part_no:05d}.csv"
            _write_lines_atomically(
                file_system,
                f"{root}/{part_path}",
                first_row["header"],
                chain([first_row], part_rows),
            )
            written_parts.append(
                (file_id, first_row["original_filename"], part_no, part_path)
            )
        if written_parts:
            yield pa.record_batch(
                list(zip(*written_parts)), [*metadata_cols[:2], "part", "name"]
            )

    # The first part gets its metadata from the file's header row, so its records can omit it.
    needs_metadata = ~F.col("row_no").between(1, ROWS_PER_FILE - 1)
    metadata_exprs = (
        F.when(needs_metadata, F.col(name)).alias(name) for name in metadata_cols[1:]
    )
    lines_df = records.select("file_id", *metadata_exprs, "row_no", "cells")
    lines_df = lines_df.unionByName(
        files.selectExpr(*metadata_cols, "0L AS row_no", "NULL AS cells")
    )
    # Cost scales with files opened, so fix the partition count to stop AQE coalescing by size.
    partitioned_df = lines_df.withColumn(
        "part", F.expr(f"row_no DIV {ROWS_PER_FILE}")
    ).repartition(get_parallelism(files.sparkSession), "file_id", "part")
    return (
        partitioned_df.sortWithinPartitions("file_id", "part", "row_no")
        .mapInArrow(
            write_partition,
            "file_id long, original_filename string, part long, name string",
        )
        .groupBy("file_id", "original_filename")
        .agg(F.expr("sort_array(collect_list((part, name))).name AS parts"))
    )


def open_csv_per_file(manifest_df: DataFrame, path: str) -> DataFrame:
    """Open each file's ``parts`` under ``path`` as a single logical file."""
    uri = Folder(manifest_df.sparkSession, path).uri()
    parts_df = manifest_df.select(
        "*", F.posexplode("parts").alias("part_no", "path")
    ).drop("parts")
    resolved_df = parts_df.withColumn(
        "path", F.concat(F.lit(f"{resolve_file_system(uri)[1]}/"), "path")
    )
    return open_parts(
        with_contents(resolved_df, uri).drop("path"), ROWS_PER_FILE, ["utf-8"]
    )


def _write_lines_atomically(
    file_system: fs.FileSystem, path: str, header: str, rows: Iterable[dict]
) -> None:
    """Write to a temporary file and rename it when complete, so task retries are idempotent."""
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path := f"{folder}/.{uuid.uuid4().hex}", None, 1 << 16
    ) as stream:
        for line in chain([header], filter(None, map(itemgetter("line"), rows))):
            stream.write(f"{line}\n".encode())
    file_system.move(temp_path, path)


def _serialize_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    return (
        rows.select(["file_id", "original_filename", "part"])
        .append_column("header", _format_csv_lines(rows["header"]))
        .append_column("line", _format_csv_lines(rows["cells"]))
    )


def _format_csv_lines(records: pa.ListArray) -> pa.Array:
    """Format CSV lines with vectorized Arrow functions; Spark would interpret a lambda per cell."""
    cells = records.values.cast(pa.string()).fill_null("")
    quoted_cells = pc.binary_join_element_wise(
        '"', pc.replace_substring(cells, '"', '""'), '"', ""
    )
    cells = pc.if_else(pc.match_substring_regex(cells, '[",\r\n]'), quoted_cells, cells)
    lines = pc.binary_join(pa.ListArray.from_arrays(records.offsets, cells), ",")
    # Quote a record with a single empty cell to distinguish it from a blank line.
    return pc.if_else(
        records.is_valid(), pc.if_else(pc.equal(lines, ""), '""', lines), None
    )
