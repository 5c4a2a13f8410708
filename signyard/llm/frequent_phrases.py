"""Count all frequent phrases per language exactly, using the two-pass SON algorithm over shards.

A globally frequent phrase must reach a proportional share of the minimum support in at least one
shard (Savasere, Omiecinski and Navathe, "An efficient algorithm for mining association rules in
large databases", 1995). The first pass mines each shard at that local threshold and unions the
locally frequent phrases. The second pass counts these candidates across all shards.

With many shards, the local threshold drops to 1 and every phrase is locally frequent. Three
optimizations keep this tractable. The first pass identifies phrases by four-byte fingerprints,
whose collisions can only add candidates. The union prunes phrases that cannot reach the minimum
support even if they were just below the local threshold in every shard that did not report them.
Finally, each shard receives only the candidates it may contain, so candidates are never broadcast.
The second pass counts the actual words rather than fingerprints.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.llm.batches import (
    to_binary_array,
    to_list_array,
    limit_arrow_batch_size,
    get_string_buffers,
    spans,
    sanitize_text,
)
from signyard.llm.joins import skew_safe_join
from signyard.llm.language import UNDETERMINED
from signyard.llm.words import combine_hashes, hash_strings, split_words
from signyard.sources.published import save_table
from signyard.sources.workspace import materialize, create_scratch_folder, scratch_scope

# Phrases never span any of these characters.
DELIMITERS = b".,;:!?\n\v\f\r"
# Bytes of text a task buffers at once. Also the text volume per cell (hash bucket) of the union.
SHARD_BYTES = 12 << 20

_DELIMITER = DELIMITERS[:1]
_DELIMITER_TRANSLATION = bytes.maketrans(DELIMITERS, _DELIMITER * len(DELIMITERS))
_REPORT_SCHEMA = (
    "lang string, cell long, shard long, support long, prints binary, counts binary"
)
_COUNT_REQUEST_SCHEMA = "shard long, cell long, wanted binary"
_COUNTS_SCHEMA = "cell long, lines string, lang string"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HALF_KEY_BITS = np.uint64(32)


def count_frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Count each ``phrase`` of up to ``max_words`` seen at least ``min_count`` times in a ``lang``.

    ASCII letters are lowercased, words are split on spaces and tabs, and overlapping occurrences
    are counted. The empty phrase holds each language's total word count, even below ``min_count``.

    A null language becomes ``und``. Null and empty texts contribute nothing, and duplicate rows are
    counted each time. A text longer than ``shard_bytes`` is not split and needs about 20 times its
    size in memory. Other columns are ignored, and empty input returns an empty result.
    """
    if min(min_count, max_words, shard_bytes) < 1:
        raise ValueError(
            "The count, the phrase length and the shard size must be positive"
        )
    spark = docs.sparkSession
    miner = _Miner(min_count, max_words, shard_bytes)
    limit_arrow_batch_size(spark)
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNDETERMINED)
    )
    texts = docs.select(
        lang.alias("lang"), sanitize_text().cast("binary").alias("text")
    )
    output_path = f"{create_scratch_folder(spark, 'phrases')}/frequent"
    with scratch_scope(), _shuffle_cleanup_enabled(spark):
        packed = texts.mapInArrow(miner.pack, "lang string, size long, packed binary")
        shards = materialize(
            packed.withColumn("shard", F.monotonically_increasing_id())
        )
        lang_sizes = shards.groupBy("lang").agg(F.sum("size").alias("lang_size"))
        shards = skew_safe_join(shards, lang_sizes, "lang", ["shard"])
        totals = _compute_exact_counts(
            shards, materialize(_candidates(shards, miner)), miner
        )
        return save_table(
            totals.filter(f"count >= {min_count} OR phrase = ''"), output_path
        )


def _candidates(shards: DataFrame, miner: "_Miner") -> DataFrame:
    """Run the first pass, returning the candidate phrases to count for each shard and cell."""
    reports_by_cell = shards.mapInArrow(miner.mine, _REPORT_SCHEMA).groupBy(
        "lang", "cell"
    )
    return reports_by_cell.applyInArrow(
        lambda reports: miner.unite(reports), _COUNT_REQUEST_SCHEMA
    )


def _compute_exact_counts(
    shards: DataFrame, orders: DataFrame, miner: "_Miner"
) -> DataFrame:
    """Run the second pass, counting the candidates requested in ``orders``.

    Counts are serialized as lines of text, which halves the shuffle size compared with rows.
    """
    cogrouped = shards.groupBy("shard").cogroup(orders.groupBy("shard"))
    return (
        cogrouped.applyInArrow(
            lambda shard, requests: miner.count(shard, requests), _COUNTS_SCHEMA
        )
        .repartition("lang", "cell")
        .selectExpr("lang", "cell", r"explode(split(lines, '\n')) AS line")
        .groupBy("lang", "cell", F.expr("substr(line, instr(line, ' ') + 1) AS phrase"))
        .agg(F.expr("sum(bigint(substring_index(line, ' ', 1))) AS count"))
        .drop("cell")
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a pass's shuffle files once its result is stored, before the next pass."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class _Shard:
    """Texts of one language as dictionary-encoded words, with a delimiter after each segment."""

    def __init__(self, row: dict):
        text = pa.decompress(row["packed"], row["size"], "zstd", asbytes=True)
        normalized = (
            text.lower()
            .translate(_DELIMITER_TRANSLATION)
            .replace(_DELIMITER, b" " + _DELIMITER + b" ")
        )
        encoded = split_words(pa.array([normalized], pa.string()))[
            0
        ].dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.is_word = self.codes != self.codes[-1]

    def phrases(
        self, max_words: int, cells: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start positions and packed (cell, fingerprint) keys per phrase length, from 1."""
        word_hashes = hash_strings(self.vocabulary).take(self.codes)
        phrase_hashes = word_hashes
        is_phrase = self.is_word
        for offset in range(max_words):
            if offset:
                phrase_hashes = combine_hashes(phrase_hashes[:-1], word_hashes[offset:])
                is_phrase = is_phrase[:-1] & self.is_word[offset:]
            starts = np.flatnonzero(is_phrase)
            keys = phrase_hashes.take(starts)
            cell_ids = (
                (keys >> _HALF_KEY_BITS) * np.uint64(cells) >> _HALF_KEY_BITS
            ) + np.uint64(offset * cells)
            yield starts, cell_ids << _HALF_KEY_BITS | keys.astype(np.uint32)

    def tallies(
        self, starts: np.ndarray, cells: np.ndarray, length: int
    ) -> tuple[pa.Array, ...]:
        """Count the phrases at ``starts``, returning cell ids and their "count phrase" lines."""
        word_columns = {
            str(offset): self.codes.take(starts + offset) for offset in range(length)
        }
        grouped = pa.table({"cell": cells, **word_columns}).group_by(
            ["cell", *word_columns], use_threads=False
        )
        sort_keys = [(name, "ascending") for name in ("cell", *word_columns)]
        counts = grouped.aggregate([([], "count_all")]).sort_by(sort_keys)
        decoded = (self.vocabulary.take(counts[name]) for name in word_columns)
        lines = pc.binary_join_element_wise(
            counts["count_all"].cast(pa.string()), *decoded, " "
        )
        cells, sizes = np.unique(counts["cell"], return_counts=True)
        return pa.array(cells), pc.binary_join(
            to_list_array(lines.combine_chunks(), sizes), "\n"
        )


@dataclass(frozen=True)
class _Miner:
    """Executor-side mining steps. Each language and phrase length has its own set of cells."""

    min_count: int
    max_words: int
    shard_bytes: int

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer texts by language, flushing the largest buffer when the total hits the limit."""
        buffers = defaultdict(bytearray)
        buffered_bytes = 0

        def flush_shard(lang: str) -> pa.RecordBatch:
            text = buffers.pop(lang)
            compressed = pa.Codec("zstd", compression_level=3).compress(
                text, asbytes=True
            )
            return pa.record_batch(
                {"lang": [lang], "size": [len(text)], "packed": [compressed]}
            )

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                buffers[lang] += text + _DELIMITER
                buffered_bytes += len(text) + 1
                if buffered_bytes >= self.shard_bytes:
                    yield flush_shard(max(buffers, key=lambda name: len(buffers[name])))
                    buffered_bytes = sum(map(len, buffers.values()))
        yield from map(flush_shard, list(buffers))

    def mine(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit the fingerprints and counts of each shard's locally frequent phrases, by cell."""
        for batch in batches:
            for index in range(len(batch)):
                yield from self._reports(batch.slice(index, 1).to_pylist()[0])

    def unite(self, reports: pa.Table) -> pa.Table:
        """Merge a cell's reports into a candidate set and build a count request for each shard."""
        data, offsets = get_string_buffers(reports["prints"].combine_chunks())
        fingerprints, offsets = data.view(np.uint32), offsets // 4
        counts = get_string_buffers(reports["counts"].combine_chunks())[0].view(
            self._count_type()
        )
        max_unreported = reports["support"].to_numpy() - 1
        distinct, inverse = np.unique(fingerprints, return_inverse=True)
        upper_bounds = max_unreported.sum() + np.bincount(
            inverse, counts - np.repeat(max_unreported, np.diff(offsets))
        )
        is_candidate = upper_bounds >= self.min_count
        # A shard that reported all of its phrases only needs a bitmap over those fingerprints.
        requests = (
            (
                distinct[is_candidate]
                if unreported
                else np.packbits(is_candidate[inverse[start:end]])
            )
            for unreported, (start, end) in zip(max_unreported, pairwise(offsets))
        )
        serialized = pa.array((request.tobytes() for request in requests), pa.binary())
        return reports.select(["shard", "cell"]).append_column("wanted", serialized)

    def count(self, shards: pa.Table, orders: pa.Table) -> pa.Table:
        """Count one shard's candidates exactly, reporting its word count as the empty phrase."""
        [row] = shards.to_pylist()
        shard = _Shard(row)
        orders = orders.sort_by("cell")
        match_candidates = (
            _match_fingerprints if self._support(row) > 1 else _match_bitmaps
        )
        results = [([0], [f"{shard.is_word.sum()} "])]
        for length, (starts, keys) in enumerate(
            shard.phrases(self.max_words, self._cells(row)), 1
        ):
            is_candidate = match_candidates(keys, orders)
            results.append(
                shard.tallies(
                    starts[is_candidate], _keys_to_cells(keys[is_candidate]), length
                )
            )
        counts = pa.concat_tables(
            pa.table(list(result), ["cell", "lines"]) for result in results
        )
        return counts.append_column("lang", pa.repeat(row["lang"], len(counts)))

    def _reports(self, row: dict) -> Iterator[pa.RecordBatch]:
        support = self._support(row)
        n_cells = self._cells(row)
        for length_index, (_, keys) in enumerate(
            _Shard(row).phrases(self.max_words, n_cells)
        ):
            keys, counts = np.unique(keys, return_counts=True)
            keys = keys[counts >= support]
            counts = counts[counts >= support]
            sizes = np.bincount(
                _keys_to_cells(keys) - length_index * n_cells, minlength=n_cells
            )
            # A shard that may omit phrases must report to every cell to keep upper bounds valid.
            target_cells = np.flatnonzero((sizes > 0) | (support > 1))
            capped = np.minimum(counts, self.min_count).astype(self._count_type())
            yield pa.record_batch(
                {
                    "lang": pa.repeat(row["lang"], len(target_cells)),
                    "cell": target_cells + length_index * n_cells,
                    "shard": np.full(len(target_cells), row["shard"]),
                    "support": np.full(len(target_cells), support),
                    "prints": to_binary_array(
                        keys.astype(np.uint32), 4 * sizes[target_cells]
                    ),
                    "counts": to_binary_array(
                        capped, capped.itemsize * sizes[target_cells]
                    ),
                }
            )

    def _support(self, row: dict) -> int:
        """Return the shard's local support threshold, proportional to its size and rounded up."""
        return -(-self.min_count * row["size"] // row["lang_size"])

    def _cells(self, row: dict) -> int:
        return -(-row["lang_size"] // self.shard_bytes)

    def _count_type(self) -> np.dtype:
        """Return the dtype for counts capped at ``min_count``; higher values add no information."""
        return np.min_scalar_type(self.min_count)


def _match_fingerprints(keys: np.ndarray, orders: pa.Table) -> np.ndarray:
    """Return a mask of candidate keys, given each cell's list of candidate fingerprints."""
    data, offsets = get_string_buffers(orders["wanted"].combine_chunks())
    cells = np.repeat(
        orders["cell"].to_numpy().astype(np.uint64), np.diff(offsets) // 4
    )
    return np.isin(keys, cells << _HALF_KEY_BITS | data.view(np.uint32))


def _match_bitmaps(keys: np.ndarray, orders: pa.Table) -> np.ndarray:
    """Return a mask of candidate keys, given each cell's bitmap over the reported fingerprints."""
    data, offsets = get_string_buffers(orders["wanted"].combine_chunks())
    distinct, inverse = np.unique(keys, return_inverse=True)
    cells, sizes = np.unique(_keys_to_cells(distinct), return_counts=True)
    bit_offsets = 8 * offsets[np.searchsorted(orders["cell"].to_numpy(), cells)]
    return np.unpackbits(data).view(bool)[spans(bit_offsets, sizes)][inverse]


def _keys_to_cells(keys: np.ndarray) -> np.ndarray:
    return (keys >> _HALF_KEY_BITS).astype(np.int64)
