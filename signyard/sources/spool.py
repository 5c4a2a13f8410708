"""Spool records to files that Spark can read while the writing tasks are still running.

Spark exposes a task's output only after the task finishes. Paid API responses, new profiles and
log lines must be durable and visible immediately, so each task appends them to its own JSON Lines
files in a shared folder.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import suppress
from io import BufferedReader

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from signyard.sources.folders import Folder, resolve_file_system
from signyard.sources.tables import create_empty_df

# Object stores cannot append, so the current file is rewritten in full and must stay small.
APPENDABLE = ("local", "hdfs")
APPENDED_FILE_BYTES = 64 << 20
REWRITTEN_FILE_BYTES = 256 << 10


class SpoolWriter:
    """A per-task writer. It opens files lazily, so it can be created on the driver or an executor."""

    def __init__(self, folder_uri: str):
        self._uri = folder_uri
        self._path = None

    def append(self, *records: dict) -> None:
        """Append records, which are persisted and readable by the time this returns."""
        if not records:
            return
        if self._path is None or self._size >= self._limit:
            self._begin_file()
        lines = "".join(f"{json.dumps(record)}\n" for record in records).encode()
        self._size += len(lines)
        if self._held is None:
            stream = self._files.open_append_stream(self._path)
        else:
            stream = self._files.open_output_stream(self._path)
            lines = self._held = self._held + lines
        with stream as out:
            out.write(lines)

    def earlier(self) -> Iterator[dict]:
        """Yield the records already in the folder, skipping incomplete ones."""
        file_system, folder = resolve_file_system(self._uri)
        for file_info in file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        ):
            with file_system.open_input_stream(file_info.path) as stream:
                for line in BufferedReader(stream):
                    with suppress(ValueError):
                        yield json.loads(line)

    def _begin_file(self) -> None:
        self._files, folder = resolve_file_system(self._uri)
        self._files.create_dir(folder)
        self._path, self._size = f"{folder}/{uuid.uuid4().hex}.json", 0
        if self._files.type_name in APPENDABLE:
            self._limit, self._held = APPENDED_FILE_BYTES, None
        else:
            self._limit, self._held = REWRITTEN_FILE_BYTES, b""


def read_spool(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the records spooled under a folder, dropping partially written or truncated ones."""
    if not Folder(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.json(path, schema, mode="DROPMALFORMED", recursiveFileLookup=True)
