"""Folder utilities for any file system that Spark supports."""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from signyard.session import get_parallelism

# Rows per Arrow batch returned to Spark. Kept small because rows read from files can be large.
ROWS_PER_BATCH = 128


class Folder:
    """A thin wrapper around a Hadoop path, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_directory(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the folder is missing."""
        entries = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return sorted(entry.getPath().getName() for entry in entries)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path.suffix(f"/{name}"))

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder. Fails if it already exists."""
        self._files.create(self._path.suffix(f"/{name}"), False).close()

    def write_json(self, name: str, settings: dict) -> None:
        """Create a small JSON file in the folder. Fails if it already exists."""
        with closing(
            self._files.create(self._path.suffix(f"/{name}"), False)
        ) as stream:
            stream.write(json.dumps(settings).encode())

    def read_json(self, name: str) -> dict:
        with closing(self._files.open(self._path.suffix(f"/{name}"))) as stream:
            return json.loads(stream.readAllBytes())


class ScratchFolder(Folder):
    """A temporary folder created and owned by this process, deleted on exit by default."""

    def __init__(self, spark: SparkSession, path: str, outlives_process: bool = False):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._files.mkdirs(self._path)
        if not outlives_process:
            self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)


@contextmanager
def kept_on_failure(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a folder that is kept on failure so that a restarted job can resume from it.

    On success, the folder is deleted only if this call created it.
    """
    is_new = not Folder(spark, path).exists()
    scratch_folder = (
        ScratchFolder(spark, path, outlives_process=True) if is_new else None
    )
    yield path
    if scratch_folder:
        scratch_folder.remove()


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``Folder.uri`` to a PyArrow file system and path, which also work on executors."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def flat_map_jobs(
    jobs_df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over small rows that each describe a unit of work on a file.

    The input is repartitioned across all tasks because row size does not reflect processing cost.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = (
            row for batch in batches for job in batch.to_pylist() for row in func(job)
        )
        for rows in batched(output_rows, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return jobs_df.repartition(get_parallelism(jobs_df.sparkSession)).mapInArrow(
        process_partition, schema
    )


def with_contents(files_df: DataFrame, uri: str) -> DataFrame:
    """Add a binary ``content`` column, read from each row's ``path`` on ``uri``'s file system."""

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = resolve_file_system(uri)
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                with file_system.open_input_file(path) as file:
                    yield batch.slice(index, 1).append_column("content", [file.read()])

    schema = StructType([*files_df.schema.fields, StructField("content", BinaryType())])
    return files_df.repartition(
        get_parallelism(files_df.sparkSession), "path"
    ).mapInArrow(read_contents, schema)
