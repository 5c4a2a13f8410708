"""A table with one row per key, stored as versioned Parquet folders hash-partitioned by key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signyard.sources.folders import Folder
from signyard.sources.published import NumberedFolders
from signyard.sources.tables import create_empty_df, estimate_source_sizes

# Approximate maximum partition size of a full snapshot. The partition count is a power of two.
PARTITION_BYTES = 64 << 20
MIN_PARTITIONS = 8
PARTITION_COLUMN = "key_hash"
# Spark's default size estimate for a source without statistics far exceeds this threshold.
_UNKNOWN_SIZE = 1 << 60


class KeyedTable(NumberedFolders):
    """A merge-on-read table: upserts write only changed rows, and key lookups prune partitions.

    Deltas are written alongside the latest full snapshot. Once ``compact_after`` deltas accumulate,
    they are compacted into one, or into a new snapshot if they total at least an eighth of its size.
    Upserts are idempotent, so replaying a micro-batch is safe. Folders are named
    ``<number>-<partitions>-<kind>``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self._opened: dict[str, DataFrame] = {}

    def exists(self) -> bool:
        return next(self._newest_first(), None) is not None

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` unless it already exists."""
        if not self.exists():
            self.replace(rows)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Publish ``rows`` as a new full snapshot and return the written rows."""
        estimated_bytes = sum(
            size for size in estimate_source_sizes(rows) if size < _UNKNOWN_SIZE
        )
        return self._publish(
            rows, "full", 1 << (estimated_bytes // PARTITION_BYTES).bit_length()
        )

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert whole rows and return the written rows. Keys must be unique and non-null."""
        snapshot, _ = self._live_folders()
        written_df = self._publish(rows, "changes", max(snapshot.values(), default=1))
        snapshot, deltas = self._live_folders()
        if len(deltas) >= self.compact_after:
            if 8 * self._size(deltas) >= self._size(snapshot):
                self.replace(self.read())
            else:
                self._publish(
                    self._newest(self._scans(deltas)), "merged", max(deltas.values())
                )
        return written_df

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to ``keys`` with partition pruning."""
        snapshot, deltas = self._live_folders()
        partition_ids = None
        if keys is not None:
            partition_expr = self._partition_of(
                max((snapshot | deltas).values(), default=1)
            )
            partition_ids = [
                partition
                for (partition,) in keys.select(partition_expr).distinct().collect()
            ]
        [df] = self._scans(snapshot, partition_ids) or [
            create_empty_df(self.spark, self.schema)
        ]
        if delta_dfs := self._scans(deltas, partition_ids):
            unchanged_df = df.join(
                reduce(DataFrame.union, delta_dfs), self.keys, "left_anti"
            )
            df = self._newest(delta_dfs).unionByName(unchanged_df)
        return df if keys is None else df.join(keys, self.keys, "left_semi")

    def superseded(self) -> list[str]:
        """Return the obsolete folders that new readers will no longer open."""
        snapshot, deltas = self._live_folders()
        older_folders = self._older_than(max(snapshot | deltas, default=None))
        return [folder for folder in older_folders if folder not in snapshot | deltas]

    def _partition_of(self, num_partitions: int) -> Column:
        table_schema = StructType.fromDDL(self.schema)
        key_hash = F.xxhash64(
            *(F.col(key).cast(table_schema[key].dataType) for key in self.keys)
        )
        return F.pmod(key_hash, F.lit(num_partitions)).cast("int")

    def _publish(self, rows: DataFrame, kind: str, num_partitions: int) -> DataFrame:
        num_partitions = max(num_partitions, MIN_PARTITIONS)
        partitioned_df = rows.withColumn(
            PARTITION_COLUMN, self._partition_of(num_partitions)
        )
        with self._draft(f"{num_partitions}-{kind}") as folder:
            partitioned_df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
                PARTITION_COLUMN
            ).parquet(folder)
        return (
            rows.sparkSession.read.schema(partitioned_df.schema)
            .parquet(folder)
            .drop(PARTITION_COLUMN)
        )

    def _scans(
        self, folders: dict[str, int], partition_ids: list[int] | None = None
    ) -> list[DataFrame]:
        """Return one DataFrame per folder. Folders are immutable, so file listings are cached."""
        scans = []
        for folder, num_partitions in folders.items():
            if folder not in self._opened:
                reader = self.spark.read.schema(
                    f"{self.schema}, {PARTITION_COLUMN} int"
                )
                self._opened[folder] = reader.parquet(folder)
            df = self._opened[folder]
            if partition_ids is not None and num_partitions > 1:
                partition_ids_sql = ", ".join(
                    map(
                        str,
                        {
                            -1,
                            *(
                                partition % num_partitions
                                for partition in partition_ids
                            ),
                        },
                    )
                )
                df = df.filter(f"{PARTITION_COLUMN} IN ({partition_ids_sql})")
            scans.append(df.drop(PARTITION_COLUMN))
        return scans

    def _newest(self, dfs_newest_first: list[DataFrame]) -> DataFrame:
        if len(dfs_newest_first) == 1:
            return dfs_newest_first[0]
        ranked_dfs = (
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(dfs_newest_first)
        )
        latest_row = F.min_by(F.struct(*dfs_newest_first[0].columns), "_age").alias(
            "row"
        )
        return (
            reduce(DataFrame.union, ranked_dfs)
            .groupBy(*self.keys)
            .agg(latest_row)
            .select("row.*")
        )

    def _size(self, folders: dict[str, int]) -> int:
        return sum(Folder(self.spark, folder).size() for folder in folders)

    def _live_folders(self) -> tuple[dict[str, int], dict[str, int]]:
        """Return the latest snapshot, if any, and its live deltas, each as {path: partition count}."""
        snapshot, deltas, is_compacted = {}, {}, False
        for label, path in self._newest_first():
            num_partitions, _, kind = label.rpartition("-")
            if kind == "full":
                snapshot[path] = int(num_partitions or 1)
                break
            if not is_compacted:
                deltas[path] = int(num_partitions or 1)
                is_compacted = kind == "merged"
        self._opened = {
            path: df for path, df in self._opened.items() if path in snapshot | deltas
        }
        return snapshot, deltas
