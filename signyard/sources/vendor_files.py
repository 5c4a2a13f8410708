"""Read vendor files of any layout, encoding and format in a single scan.

``open_files`` decodes binary file contents into chunks, each holding a file's metadata columns,
its headers and a batch of its records. The layout is resolved once per chunk and applied in place,
avoiding a join on the file ID that one huge file could skew. A file that fits in one byte range is
decoded by a single task; larger files are decoded in parallel with the same result.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import batched, chain, islice, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from signyard.functions.text import WHITE_SPACE
from signyard.operators.groups import salted_lookup
from signyard.session import get_parallelism
from signyard.sources import decoding
from signyard.sources.csv_ranges import csv_runs
from signyard.sources.decoding import (
    CODECS,
    WORKBOOK_SUFFIXES,
    Rows,
    UnreadableFileError,
    decode,
)
from signyard.sources.folders import ROWS_PER_BATCH, Folder, resolve_file_system
from signyard.sources.runs import ROWS_PER_RUN, number_runs
from signyard.sources.workbook_parts import workbook_runs
from signyard.sources.workspace import materialize, create_scratch_folder

# Cell values treated as null.
MISSING_TOKENS = frozenset(
    [
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    ]
)
# Bytes of CSV or XML that a task decodes at once, and the typical compression of workbook XML.
RANGE_BYTES = 4 << 20
TYPICAL_COMPRESSION_RATIO = 8
# Files with fewer rows than this are buffered in memory during validation.
MAX_BUFFERED_ROWS = 20_000

_RECORD_TYPE = pa.struct([("row_no", pa.int64()), ("cells", pa.list_(pa.string()))])
_CHUNK_SCHEMA = pa.schema(
    [
        ("unreadable", pa.string()),
        ("read_as", pa.string()),
        ("headers", pa.list_(pa.string())),
        ("record_count", pa.int64()),
        ("filled_cells", pa.int64()),
        ("chunk_no", pa.int32()),
        ("records", pa.list_(_RECORD_TYPE)),
    ]
)


def is_workbook(filename: str = "original_filename") -> Column:
    """Return whether the file name has a workbook extension."""
    suffix = F.concat(F.lit("."), F.regexp_extract(filename, r"\.([^.]*)\z", 1))
    return F.lower(suffix).isin(*WORKBOOK_SUFFIXES)


def is_large(size: Column) -> Column:
    """Return whether a file of ``size`` bytes is large enough to split across tasks."""
    return (
        size.cast("long")
        * F.when(is_workbook(), TYPICAL_COMPRESSION_RATIO).otherwise(1)
    ) > RANGE_BYTES


def filter_files_by_name(files: DataFrame, name: str | None) -> DataFrame:
    """Filter files by name, raising if none match. Return all files if ``name`` is None."""
    if name is None:
        return files
    matching_files = files.where(F.col("original_filename") == name)
    if matching_files.isEmpty():
        raise FileNotFoundError(f"No vendor file is named {name!r}")
    return matching_files


def open_files(files: DataFrame, with_records: bool = True) -> DataFrame:
    """Decode ``content`` based on ``original_filename``, passing other columns through.

    Every file produces at least chunk 0, where ``unreadable`` holds the error if decoding failed.
    All-null records are dropped but still count towards ``row_no``. If ``with_records`` is false,
    the result has exactly one row per file.
    """
    needs_split = is_large(F.octet_length("content"))
    if files.where(needs_split).isEmpty():
        return open_small_files(files, with_records)
    uri = Folder(
        files.sparkSession, create_scratch_folder(files.sparkSession, "contents")
    ).uri()
    large_file_chunks = open_large_files(
        materialize(_stage_contents(files.where(needs_split), uri)), uri, with_records
    )
    return open_small_files(files.where(~needs_split), with_records).unionByName(
        large_file_chunks
    )


def open_large_files(
    files: DataFrame, uri: str, with_records: bool = True
) -> DataFrame:
    """Decode each file across multiple tasks. Requires non-empty input with ``size`` and ``path``."""
    readers = [
        (csv_runs, files.where(~is_workbook())),
        (workbook_runs, files.where(is_workbook())),
    ]
    runs = (
        reader(subset, uri, RANGE_BYTES)
        for reader, subset in readers
        if not subset.isEmpty()
    )
    numbered_runs = number_runs(materialize(reduce(DataFrame.unionByName, runs)))

    def nullify_missing_cells(row: Column) -> Column:
        cells = F.transform(
            row["cells"], lambda c: F.when(~c.isin(*sorted(MISSING_TOKENS)), c)
        )
        return row.withField("cells", cells)

    is_record = "r.row_no <> 0 AND exists(r.cells, cell -> cell IS NOT NULL)"
    chunks = numbered_runs.withColumn(
        "records", F.transform("rows", nullify_missing_cells)
    )
    chunks = chunks.withColumn("records", F.expr(f"filter(records, r -> {is_record})"))
    files_with_stats = materialize(
        files.drop("path", "size").join(_aggregate_file_stats(files, chunks), "file_id")
    )
    empty_records = F.array().cast(chunks.schema["records"].dataType)
    header_chunks = files_with_stats.withColumns(
        {"chunk_no": F.lit(0), "records": empty_records}
    )
    if not with_records:
        return header_chunks
    record_chunks = chunks.select("file_id", "chunk_no", "records")
    readable_files = files_with_stats.where("unreadable IS NULL")
    return header_chunks.unionByName(
        salted_lookup(record_chunks, readable_files, ["file_id"], ["chunk_no"], "inner")
    )


def open_small_files(files: DataFrame, with_records: bool = True) -> DataFrame:
    """Like ``open_files``, but decode each file in a single task."""
    parallelism = get_parallelism(files.sparkSession)
    if files.rdd.getNumPartitions() <= parallelism:
        # Decoding costs far more than shuffling the bytes, so rebalance a few uneven partitions.
        files = files.repartition(parallelism, "file_id")
    return open_files_without_shuffle(files, with_records)


def open_files_without_shuffle(
    files: DataFrame, with_records: bool = True
) -> DataFrame:
    """Like ``open_files``, but decode each file in its current partition to avoid a shuffle."""
    return _opened(files, with_records, list(CODECS))


def open_parts(
    parts: DataFrame, rows_per_part: int, encodings: Sequence[str]
) -> DataFrame:
    """Decode CSV parts in parallel. Each has its own header row and a 0-based ``part_no``.

    A file's parts share its ``file_id``, and ``row_no`` and ``chunk_no`` increase across them.
    """
    repartitioned = parts.repartition(
        get_parallelism(parts.sparkSession), "file_id", "part_no"
    )
    row_offset = f"part_no * {rows_per_part}L"
    renumbered_columns = {
        "chunk_no": F.expr(f"chunk_no + {row_offset}"),
        "records": F.expr(
            f"transform(records, r -> (r.row_no + {row_offset} AS row_no, r.cells))"
        ),
    }
    return (
        _opened(repartitioned, True, encodings, as_csv=True)
        .withColumns(renumbered_columns)
        .drop("part_no")
    )


def _stage_contents(files: DataFrame, uri: str) -> DataFrame:
    """Stage each ``content`` value as a file in a shared folder so tasks can read byte ranges."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = resolve_file_system(uri)
        for batch in batches:
            paths = [f"{folder}/{uuid.uuid4().hex}" for _ in range(len(batch))]
            for path, content in zip(paths, batch["content"]):
                with file_system.open_output_stream(path) as out:
                    out.write(content.as_buffer())
            yield batch.drop_columns("content").append_column("path", paths)

    files_with_size = files.withColumn("size", F.octet_length("content").cast("long"))
    return files_with_size.mapInArrow(
        write_batches,
        files_with_size.drop("content").withColumn("path", F.lit("")).schema,
    )


def _aggregate_file_stats(files: DataFrame, chunks: DataFrame) -> DataFrame:
    """Aggregate each large file's chunks, if any, into the same stats as ``_compute_file_stats``."""
    header = "try_element_at(filter(rows, r -> r.row_no = 0 AND size(r.cells) > 0), -1).cells"
    non_null_count = (
        "aggregate(records, 0L, (n, r) -> n + size(array_compact(r.cells)))"
    )
    stats = (
        chunks.withColumn("header", F.expr(header))
        .groupBy("file_id")
        .agg(
            F.expr("max(unreadable) AS damage"),
            F.expr("max(read_as) AS read_as"),
            F.expr("max_by(header, nvl2(header, chunk_no, NULL)) AS headers"),
            F.expr("sum(array_size(records)) AS record_count"),
            F.expr(f"sum({non_null_count}) AS filled_cells"),
            F.expr("max(array_max(transform(rows, r -> size(r.cells)))) AS widest"),
        )
    )
    stats = files.select("file_id").join(stats, "file_id", "left")
    has_extra_cells = F.expr("read_as <> 'xlsx' AND widest > size(headers)")
    layout_error = F.when(F.isnull("headers"), decoding.MISSING_HEADER_ERROR).when(
        has_extra_cells, decoding.TOO_MANY_CELLS_ERROR
    )
    trimmed_headers = F.transform(
        "headers", lambda header: F.btrim(header, F.lit(WHITE_SPACE))
    )
    validated = stats.withColumns(
        {"unreadable": F.coalesce("damage", layout_error), "headers": trimmed_headers}
    )
    stat_names = ("read_as", "headers", "record_count", "filled_cells")
    stats_if_readable = (
        F.when(F.isnull("unreadable"), F.col(name)).alias(name) for name in stat_names
    )
    return validated.select("file_id", "unreadable", *stats_if_readable)


def _opened(
    files: DataFrame, with_records: bool, encodings: Sequence[str], as_csv: bool = False
) -> DataFrame:
    passthrough_fields = [
        field for field in files.schema.fields if field.name != "content"
    ]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = repeat(".csv") if as_csv else batch["original_filename"].to_pylist()
            decoders = (
                partial(decode, name, content.as_py(), encodings)
                for name, content in zip(names, batch["content"])
            )
            indexed_chunks = (
                (index, chunk)
                for index, decoder in enumerate(decoders)
                for chunk in _iter_chunks(decoder, with_records)
            )
            for group in batched(indexed_chunks, ROWS_PER_BATCH):
                indexes, chunks = map(list, zip(*group))
                passthrough = batch.drop_columns("content").take(indexes)
                decoded = pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)
                yield pa.record_batch(
                    passthrough.columns + decoded.columns,
                    passthrough.schema.names + _CHUNK_SCHEMA.names,
                )

    return files.mapInArrow(
        decode_batches,
        StructType(passthrough_fields + from_arrow_schema(_CHUNK_SCHEMA).fields),
    )


def _iter_chunks(
    decoder: Callable[[], tuple[str, Rows]], with_records: bool
) -> Iterator[dict]:
    """Validate the whole file before yielding its chunks. Files too long to buffer are read twice."""
    try:
        read_as, rows = decoder()
        buffered_rows = list(islice(rows, MAX_BUFFERED_ROWS))
        stats = {"read_as": read_as, **_compute_file_stats(chain(buffered_rows, rows))}
    except UnreadableFileError as error:
        yield {"unreadable": str(error), "chunk_no": 0}
        return
    runs = [()]
    if with_records and stats["record_count"]:
        all_rows = (
            buffered_rows if len(buffered_rows) < MAX_BUFFERED_ROWS else decoder()[1]
        )
        runs = batched(_iter_records(all_rows), ROWS_PER_RUN)
    for chunk_no, run in enumerate(runs):
        yield {**stats, "chunk_no": chunk_no, "records": run}


def _compute_file_stats(rows: Rows) -> dict:
    headers, record_count, filled_cells = None, 0, 0
    for row_no, cells in rows:
        if row_no == 0:
            headers = [cell.strip(WHITE_SPACE) for cell in cells]
        elif non_null_count := len(cells) - sum(
            map(MISSING_TOKENS.__contains__, cells)
        ):
            record_count += 1
            filled_cells += non_null_count
    if headers is None:
        raise UnreadableFileError(decoding.MISSING_HEADER_ERROR)
    return {
        "headers": headers,
        "record_count": record_count,
        "filled_cells": filled_cells,
    }


def _iter_records(rows: Rows) -> Iterator[tuple[int, list[str | None]]]:
    for row_no, cells in rows:
        if row_no != 0 and not MISSING_TOKENS.issuperset(cells):
            yield row_no, [None if cell in MISSING_TOKENS else cell for cell in cells]


def get_readable_headers(files: DataFrame) -> DataFrame:
    """Return one row per readable file, with its ``headers``."""
    return open_files(files, with_records=False).where("unreadable IS NULL")


def get_unreadable_files(chunks: DataFrame) -> DataFrame:
    """Return the files that could not be read, with the error for each."""
    return chunks.where("unreadable IS NOT NULL").selectExpr(
        "file_id", "original_filename", "unreadable AS problem"
    )


def audit_files(chunks: DataFrame) -> DataFrame:
    """Summarize each file's read status, format, headers, and record and non-null cell counts."""
    return chunks.where("chunk_no = 0").selectExpr(
        "file_id",
        "unreadable IS NULL AS readable",
        "read_as",
        "headers",
        "record_count AS records",
        "filled_cells",
    )


def filled_cells(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per non-null cell, with its position and header."""
    return (
        chunks.select("file_id", "read_as", "headers", F.inline("records"))
        .select("*", F.posexplode("cells").alias("index", "value"))
        .where("value IS NOT NULL")
        .selectExpr(
            "file_id",
            "row_no",
            "index + 1 AS col_no",
            "coalesce(get(headers, index), '') AS header",
            "value",
            "read_as",
        )
    )


def has_column(*names: str) -> Column:
    """Return whether a chunk's ``column_names`` contains any of ``names``."""
    return _find_column_index(names) >= 0


def extract_named_cells(
    chunks: DataFrame,
    column_mapping: Mapping[str, Sequence[str]],
    keep: Sequence[Column | str],
    leading_cells: Column | None = None,
) -> DataFrame:
    """Return one row per record with ``keep``, ``row_no``, ``cells`` and the mapped columns.

    ``leading_cells`` are prepended to each record's cells. Chunks must have ``column_names``
    aligned with the combined cells. Each output in ``column_mapping`` comes from the first of its
    source columns present in the file, or is null if none is present.
    """
    indexed_chunks = chunks.select(
        *keep,
        "records",
        (F.array() if leading_cells is None else leading_cells).alias("_leading"),
        *(
            _find_column_index(names).alias(output)
            for output, names in column_mapping.items()
        ),
    )
    passthrough_columns = [
        name
        for name in indexed_chunks.columns
        if name not in ("records", "_leading", *column_mapping)
    ]
    cell_exprs = (f"get(cells, {output}) AS {output}" for output in column_mapping)
    return (
        indexed_chunks.select("*", F.inline("records"))
        .withColumn("cells", F.concat("_leading", "cells"))
        .selectExpr(*passthrough_columns, "row_no", "cells", *cell_exprs)
    )


def _find_column_index(names: Sequence[str]) -> Column:
    """Return the 0-based column index of the first of ``names`` present in the file, or -1."""
    positions = ", ".join(
        f"nullif(array_position(column_names, '{name}'), 0)" for name in names
    )
    return F.expr(f"CAST(coalesce({positions}, 0) - 1 AS INT)")
