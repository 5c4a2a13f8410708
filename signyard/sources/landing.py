"""List and read vendor files in a landing folder."""

import re
from collections.abc import Iterator
from functools import partial, reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.functions.documents import parse_object_lenient
from signyard.sources.folders import (
    Folder,
    resolve_file_system,
    flat_map_jobs,
    with_contents,
)
from signyard.sources.vendor_files import (
    filter_files_by_name,
    is_large,
    open_files_without_shuffle,
    open_large_files,
)
from signyard.sources.workspace import materialize

UNKNOWN_VENDOR_ID = 0
# Marker and checksum files written alongside Spark and Hadoop output.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_PUBLISHED|_FOLLOWED|\..*\.crc")
_ENTRY_SCHEMA = "path string, is_file boolean, size long, uploaded_at timestamp"


def read_landing(
    spark: SparkSession, path: str, filename: str | None = None
) -> DataFrame:
    """Read a folder recursively as a ``vendor_files`` table, optionally filtered by ``filename``.

    A file's mapping spec is the latest sibling ``.json`` file whose ``source_file`` refers to it.
    The vendor ID comes from ``vendor_id=<n>`` partition folders. Spark's built-in file source is
    not used because it silently skips empty files and names starting with ``_`` or ``.``.
    """
    uri = Folder(spark, path).uri()
    return with_contents(list_landed_files(spark, uri, filename), uri).drop(
        "path", "size"
    )


def open_landing(
    spark: SparkSession,
    path: str,
    filename: str | None = None,
    with_records: bool = True,
) -> DataFrame:
    """Decode a landing folder into chunks. Large files are read by byte range, never in full."""
    uri = Folder(spark, path).uri()
    return open_landed_files(list_landed_files(spark, uri, filename), uri, with_records)


def open_landed_files(
    files: DataFrame, uri: str, with_records: bool = True
) -> DataFrame:
    """Decode files from ``list_landed_files`` into chunks, shuffling only metadata, not content."""
    large_files = files.filter(is_large(F.col("size")))
    small_files = files.filter(~is_large(F.col("size")))
    chunks = open_files_without_shuffle(
        with_contents(small_files, uri).drop("path", "size"), with_records
    )
    if large_files.isEmpty():
        return chunks
    return chunks.unionByName(
        open_large_files(materialize(large_files), uri, with_records)
    )


def list_landed_files(
    spark: SparkSession, uri: str, filename: str | None = None
) -> DataFrame:
    """List the same files as ``read_landing``, with ``path`` and ``size`` instead of content."""
    all_files = list_files(spark, uri)
    is_spec = F.lower("path").endswith(".json")

    spec_json = F.col("content").cast("string")
    source_file = parse_object_lenient(spec_json, "source_file string")["source_file"]
    source_path = F.concat(F.regexp_extract("path", "(?s).*/", 0), source_file)
    specs = (
        with_contents(all_files.filter(is_spec), uri)
        .groupBy(source_path.alias("source_path"))
        .agg(F.max_by(spec_json, F.struct("uploaded_at", "path")).alias("mapping_spec"))
    )
    vendor_id = F.regexp_extract("path", "/vendor_id=([0-9]+)/", 1).try_cast("long")
    files = all_files.filter(~is_spec).join(
        specs, F.col("path") == F.col("source_path"), "left"
    )
    files = files.select(
        # A non-negative ID that is stable across runs.
        F.shiftrightunsigned(F.xxhash64("path"), 1).alias("file_id"),
        F.coalesce(vendor_id, F.lit(UNKNOWN_VENDOR_ID)).alias("vendor_id"),
        F.substring_index("path", "/", -1).alias("original_filename"),
        *("uploaded_at", "mapping_spec", "path", "size"),
    )
    return filter_files_by_name(files, filename)


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """Recursively list the ``path``, ``size`` and modification time of every file in a folder.

    Tasks list each directory level in parallel, so file names are never collected to the driver.
    """
    file_system, root = resolve_file_system(uri)
    if file_system.get_file_info(root).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"There is nothing at {uri}")
    folders = spark.range(1).select(F.lit(root).alias("path"))
    levels = []
    while not levels or not folders.isEmpty():
        levels.append(
            materialize(
                flat_map_jobs(folders, partial(_list_entries, uri), _ENTRY_SCHEMA)
            )
        )
        folders = levels[-1].filter("NOT is_file").select("path")
    return reduce(DataFrame.union, levels).filter("is_file").drop("is_file")


def _list_entries(uri: str, folder: dict) -> Iterator[dict]:
    file_system, _ = resolve_file_system(uri)
    entries = [file_system.get_file_info(folder["path"])]
    if not entries[0].is_file:
        entries = file_system.get_file_info(fs.FileSelector(folder["path"]))
    for entry in entries:
        is_data_file = entry.is_file and not _METADATA_FILE_PATTERN.fullmatch(
            entry.base_name
        )
        if is_data_file or entry.type == fs.FileType.Directory:
            metadata = {"size": entry.size, "uploaded_at": entry.mtime}
            yield {"path": entry.path, "is_file": is_data_file, **metadata}
