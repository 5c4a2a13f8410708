"""Store a tokenized corpus as wavelet-matrix shards that support reads, counts and searches.

A store is a directory of shard files plus a ``manifest`` table. Positions are token offsets from
the start of the corpus. Executors open the files with PyArrow, so the directory can be on any
shared file system that PyArrow supports.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.llm.batches import (
    SLICE_SIZE,
    to_binary_array,
    to_list_array,
    limit_arrow_batch_size,
    get_string_buffers,
    chunk_by_size,
    sanitize_text,
)
from signyard.llm.library_encoder import LibraryEncoder
from signyard.llm.memo import WordCache
from signyard.llm.vocabulary import read_tokenizer_file
from signyard.llm.wavelet import Shard, ShardWriter
from signyard.operators.ordered import running
from signyard.session import get_parallelism
from signyard.sources.folders import Folder, resolve_file_system
from signyard.sources.workspace import materialize

SHARD_TOKENS = 1 << 24
_BATCH_TEXT_BYTES = 1 << 18


def write_shards(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenStore":
    """Tokenize full texts, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    A shard is flushed after the document that brings it to ``shard_tokens``, or when its task ends.
    Null or empty text produces only ``end_id``. Null ids sort last, and rows with duplicate ids are
    all written, ordered by text. Other columns are ignored, and empty input produces no shards.

    ``path`` must be new. Task retries are idempotent, and the manifest is written last, so any
    store that can be opened is complete.
    """
    spark = docs.sparkSession
    if (folder := Folder(spark, path)).names("*"):
        raise FileExistsError(path)
    if not 0 <= end_id < 2**31:
        raise ValueError(f"Not a token id: {end_id}")
    cache = WordCache(LibraryEncoder(read_tokenizer_file(tokenizer)))
    uri = folder.uri()
    # Broadcast the cache and buffers so that each worker reuses them across tasks.
    worker_state = spark.sparkContext.broadcast((cache, ShardWriter()))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, writer = worker_state.value
        writer.clear()
        shard_ids = count(TaskContext.get().partitionId() << 32)
        for doc_id, token_ids in _tokenize_batches(batches, cache, end_id):
            writer.add(doc_id, token_ids)
            if writer.n_tokens >= shard_tokens:
                yield _save_shard(writer, uri, next(shard_ids))
        if writer.n_documents:
            yield _save_shard(writer, uri, next(shard_ids))

    limit_arrow_batch_size(spark)
    sorted_docs = _range_partition_by_id(
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    shards = sorted_docs.mapInArrow(
        write_partition, "place long, file string, n_documents long, n_tokens long"
    )
    prefix_sums = {"start": F.col("n_tokens")}
    manifest = running(
        materialize(shards), [], F.col("place"), prefix_sums, inclusive=False
    )
    manifest.drop("place").write.parquet(f"{path}/manifest")
    return TokenStore(spark, path)


class TokenStore:
    """Query a directory of token shards. Each shard is read by one task and is never shuffled."""

    def __init__(self, spark: SparkSession, path: str):
        self._uri = Folder(spark, path).uri()
        self.manifest = spark.read.parquet(f"{path}/manifest")

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's ``start``, ``n_tokens`` and ``token_ids``, including the end id.

        If ``packed``, the ids are one binary value of little-endian unsigned 32-bit integers.
        """

        def read_shard(shard: Shard, start: int) -> Iterator[list]:
            ids = shard.tokens()
            lengths = np.diff(shard.offsets)
            for first, last in chunk_by_size(lengths, SLICE_SIZE):
                chunk = ids[shard.offsets[first] : shard.offsets[last]]
                sizes = lengths[first:last]
                chunk = chunk.astype("<i4")
                tokens = (
                    to_binary_array(chunk, 4 * sizes)
                    if packed
                    else to_list_array(chunk, sizes)
                )
                yield [
                    shard.doc_ids[first:last],
                    start + shard.offsets[first:last],
                    sizes,
                    tokens,
                ]

        ids_type = "binary" if packed else "array<int>"
        return self._scan(
            read_shard, f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
        )

    def tokens_at(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each corpus ``position`` in the range ``[start, end)``."""

        def read_shard(shard: Shard, offset: int) -> Iterator[list]:
            stop = min(end - offset, shard.n_tokens)
            for chunk_start in range(max(start - offset, 0), stop, 1 << 16):
                positions = np.arange(chunk_start, min(chunk_start + (1 << 16), stop))
                yield [offset + positions, shard.access(positions)]

        overlap_filter = f"start < {end:d} AND start + n_tokens > {start:d}"
        return self._scan(read_shard, "position long, token_id long", overlap_filter)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id`` without reading the documents."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def read_shard(shard: Shard, _: int) -> Iterator[list]:
            yield [
                unique_ids,
                np.array([shard.count(token) for token in unique_ids], np.int64),
            ]

        shard_counts = self._scan(read_shard, "token_id long, occurrences long")
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and in-document ``offset`` of each occurrence."""

        def read_shard(shard: Shard, start: int) -> Iterator[list]:
            for positions in shard.occurrences(token_id):
                doc_idx = np.searchsorted(shard.offsets, positions, "right") - 1
                yield [
                    start + positions,
                    shard.doc_ids.take(doc_idx),
                    positions - shard.offsets[doc_idx],
                ]

        return self._scan(read_shard, "position long, doc_id long, offset long")

    def _scan(
        self,
        read_shard: Callable[[Shard, int], Iterable[list]],
        schema: str,
        predicate: str = "true",
    ) -> DataFrame:
        uri = self._uri
        names = [column.split()[0] for column in schema.split(",")]

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, folder = resolve_file_system(uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_file(f"{folder}/{entry['file']}") as source:
                    for columns in read_shard(Shard(source), entry["start"]):
                        yield pa.record_batch(columns, names=names)

        shards = self.manifest.filter(predicate).select("file", "start")
        partitioned = shards.repartition(get_parallelism(shards.sparkSession), "file")
        return partitioned.mapInArrow(scan_partition, schema)


def _range_partition_by_id(df: DataFrame) -> DataFrame:
    """Range-partition and sort by id. Spark's global sort would rescan all text to find bounds."""
    n_tasks = get_parallelism(df.sparkSession)
    bounds = df.approxQuantile(
        "doc_id", [i / n_tasks for i in range(1, n_tasks)], 0.1 / n_tasks
    )
    splits = [-math.inf, *sorted(set(bounds) or {0.0}), math.inf]
    keyed = df.withColumn(
        "key", F.coalesce(F.col("doc_id").cast("double"), F.lit(math.inf))
    )
    bucketed = Bucketizer(splits=splits, inputCol="key", outputCol="task").transform(
        keyed
    )
    partitioned = bucketed.repartitionById(len(splits) - 1, F.col("task").cast("int"))
    return partitioned.sortWithinPartitions(F.asc_nulls_last("doc_id"), "text").select(
        df.columns
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], cache: WordCache, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for start, end in chunk_by_size(
            np.diff(get_string_buffers(batch["text"])[1]), _BATCH_TEXT_BYTES
        ):
            encoded = cache.encode(batch["text"][start:end])
            ids_per_doc = np.split(
                encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[1:]
            )
            for doc_id, token_ids in zip(
                batch["doc_id"][start:end].to_pylist(), ids_per_doc
            ):
                yield doc_id, np.append(token_ids, end_id)


def _save_shard(writer: ShardWriter, uri: str, shard_id: int) -> pa.RecordBatch:
    """Write a shard to a temporary file, rename it once complete, and return its manifest entry."""
    name = f"shard-{shard_id >> 32:06d}-{shard_id & 0xFFFFFFFF:05d}.wavelet"
    stats = {"n_documents": writer.n_documents, "n_tokens": writer.n_tokens}
    fs, folder = resolve_file_system(uri)
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path := f"{folder}/.{name}.{uuid.uuid4().hex}"
    ) as out:
        writer.write(out)
    fs.move(temp_path, f"{folder}/{name}")
    return pa.RecordBatch.from_pylist([{"place": shard_id, "file": name, **stats}])
