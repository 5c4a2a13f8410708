"""Versioned outputs that are published atomically.

Each write goes to a new numbered folder under the output path and is committed by creating a
marker file. A rerun therefore replaces an output without deleting anything, a failed job leaves
the previous version intact, and a job can read the version it is about to replace. Each output
supports one writer at a time; ``superseded`` lists the folders an operator can delete.
"""

import logging
from collections.abc import Container, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.sources.folders import Folder, kept_on_failure
from signyard.sources.tables import create_empty_df

PUBLISHED_MARKER = "_PUBLISHED"
# Added to a folder when the next write starts. A cached listing is valid until its last folder has it.
FOLLOWED_MARKER = "_FOLLOWED"

log = logging.getLogger(__name__)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet to a new path and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class NumberedFolders:
    """Base class for outputs stored as ``<number>-<label>`` folders under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._folder = Folder(spark, self.path)
        self._listed: list[str] = []
        self._published: set[str] = set()

    def saved_replies(self) -> AbstractContextManager[str]:
        """Provide a folder to cache service responses for the next write, retained on failure."""
        _, latest_path = next(self._newest_first(), (None, "start"))
        return kept_on_failure(
            self.spark, f"{self.path}/replies-after-{latest_path.rpartition('/')[2]}"
        )

    def _names(self) -> list[str]:
        if not self._listed or self._folder.holds(
            f"{self._listed[-1]}/{FOLLOWED_MARKER}"
        ):
            self._listed = self._folder.names("[0-9]" * 8 + "-*")
        return self._listed

    def _newest_first(
        self, labels: Container[str] | None = None
    ) -> Iterator[tuple[str, str]]:
        """Yield the label and path of each published folder, optionally filtered by ``labels``."""
        for name in reversed(self._names()):
            if labels is not None and name[9:] not in labels:
                continue
            if name in self._published or self._folder.holds(
                f"{name}/{PUBLISHED_MARKER}"
            ):
                self._published.add(name)
                yield name[9:], f"{self.path}/{name}"

    def _older_than(self, path: str | None) -> list[str]:
        folders = (f"{self.path}/{name}" for name in self._names())
        return [folder for folder in folders if path and folder < path]

    @contextmanager
    def _draft(self, label: str) -> Iterator[str]:
        last_name = self._listed[-1] if self._names() else None
        if last_name and not self._folder.holds(f"{last_name}/{FOLLOWED_MARKER}"):
            self._folder.mark(f"{last_name}/{FOLLOWED_MARKER}")
        name = f"{int(last_name[:8]) + 1 if last_name else 1:08d}-{label}"
        yield f"{self.path}/{name}"
        self._folder.mark(f"{name}/{PUBLISHED_MARKER}")
        if name not in self._listed[-1:]:
            self._listed.append(name)
        log.info("Published %s/%s", self.path, name)


class Published(NumberedFolders):
    """A versioned output whose readers see only the latest committed version."""

    def current(self) -> str | None:
        """Return the folder of the latest committed version, or None if absent or cleared."""
        label, path = next(self._newest_first(), (None, None))
        return None if label == "cleared" else path

    def superseded(self) -> list[str]:
        """Return the obsolete folders that new readers will not open."""
        standalone_paths = (
            path for label, path in self._newest_first() if label != "addition"
        )
        return self._older_than(next(standalone_paths, None))

    def clear(self) -> None:
        """Publish a tombstone so that the output has no current version."""
        with self._draft("cleared"):
            pass

    @contextmanager
    def replacement(self, builds_on_earlier: bool = False) -> Iterator[str]:
        """Yield an output folder that becomes the current version if the block succeeds.

        With ``builds_on_earlier``, it references earlier versions' files, so none are superseded.
        """
        with self._draft("addition" if builds_on_earlier else "edition") as folder:
            yield folder

    def replace(self, rows: DataFrame) -> DataFrame:
        """Publish rows as a new version and read them back."""
        with self.replacement() as folder:
            return save_table(rows, folder)

    def read(self, part: str = "") -> DataFrame:
        """Read the current version, or the Parquet table named ``part`` within it."""
        folder = self.current()
        if folder is None:
            raise FileNotFoundError(f"Nothing is published at {self.path}")
        return self.spark.read.parquet(f"{folder}/{part}")


class Journal(NumberedFolders):
    """An incremental output of labelled parts. Reusing a label replaces that part."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = schema

    def append(self, rows: DataFrame, label: str) -> DataFrame:
        """Publish rows as one part and read them back."""
        with self._draft(label) as folder:
            return save_table(rows, folder)

    def labels(self) -> set[str]:
        """Return the labels of all published parts."""
        return {label for label, _ in self._newest_first()}

    def read(self, labels: DataFrame | None = None) -> DataFrame:
        """Read all parts, or scan only those listed in the single-column ``labels`` DataFrame.

        Return an empty DataFrame if no matching part exists yet.
        """
        return self.labelled(labels).drop("label")

    def labelled(self, labels: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but add a ``label`` column identifying each row's part."""
        requested_labels = (
            None
            if labels is None
            else {label for (label,) in labels.distinct().collect()}
        )
        paths_by_label: dict[str, str] = {}
        for label, path in self._newest_first(requested_labels):
            paths_by_label.setdefault(label, path)
        if not paths_by_label:
            return create_empty_df(self.spark, f"{self.schema}, label string")
        label = F.regexp_extract("_metadata.file_path", r"/\d{8}-([^/]*)/[^/]*$", 1)
        df = self.spark.read.schema(self.schema).parquet(*paths_by_label.values())
        return df.withColumn("label", label)
