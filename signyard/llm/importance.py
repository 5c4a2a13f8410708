"""Select documents similar to a target corpus using importance resampling.

Both corpora are modelled as bags of hashed word n-grams, and a document's weight is its
log-likelihood ratio under the two models. Adding Gumbel noise and taking the top scores samples
documents without replacement in proportion to the likelihood ratio (Xie et al., "Data selection for
language models via importance resampling", 2023). Log values are stored as integer millinats, so
sums are exact and independent of partitioning.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.llm.batches import (
    SLICE_SIZE,
    limit_arrow_batch_size,
    sizes_to_offsets,
    chunk_by_size,
    sanitize_text,
    with_computed_columns,
)
from signyard.operators.ordered import with_rank
from signyard.sources.workspace import materialize

MILLINATS_PER_NAT = 1000
# A word, in lower-cased UTF-8, is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile(rb"([0-9a-z\x80-\xff]+)")
# Separator for concatenated texts. It is not a word character, so words cannot span two texts.
_SENTINEL = b"\x00"


@dataclass(frozen=True)
class HashedNgrams:
    """N-grams of 1 to ``max_words`` words, joined by spaces and hashed into buckets with CRC-32."""

    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if min(self.max_words, self.buckets) < 1:
            raise ValueError(f"Impossible features: {self}")

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and buckets of all unigrams, then all bigrams, and so on."""
        contents = texts.cast(pa.large_binary()).to_pylist()
        text_starts = sizes_to_offsets(_lengths(contents) + len(_SENTINEL))
        gaps_and_words = _WORD_PATTERN.split(_SENTINEL.join(contents).lower())
        words = gaps_and_words[1::2]
        word_starts = np.cumsum(_lengths(gaps_and_words))[:-1:2]
        text_idx = np.searchsorted(text_starts, word_starts, "right") - 1

        checksums = list(map(zlib.crc32, words))
        for shift in range(min(self.max_words, len(words))):
            if shift:
                prefix_checksums = map(zlib.crc32, repeat(b" "), checksums)
                checksums = list(map(zlib.crc32, words[shift:], prefix_checksums))
            same_text = text_idx[: len(checksums)] == text_idx[shift:]
            yield text_idx[shift:][same_text], np.array(checksums)[
                same_text
            ] % self.buckets

    def histogram(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ``count`` of each non-empty ``bucket`` across all texts in a partition."""
        counts = np.zeros(self.buckets, np.int64)
        for texts in (batch["text"] for batch in batches):
            for start, end in chunk_by_size(
                pc.binary_length(texts).to_numpy(), SLICE_SIZE
            ):
                for _, buckets in self.of(texts[start:end]):
                    counts += np.bincount(buckets, minlength=self.buckets)
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["bucket", "count"]
        )


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios of the target corpus to the source corpus, in millinats."""

    features: HashedNgrams
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> np.ndarray:
        """Return each text's word count, feature count and log importance weight."""
        totals = np.zeros((3, len(texts)), np.int64)
        for shift, (text_idx, buckets) in enumerate(self.features.of(texts)):
            counts = np.bincount(text_idx, minlength=len(texts))
            log_weights = np.bincount(text_idx, self.gains[buckets], len(texts)).astype(
                np.int64
            )
            totals += counts * (shift == 0), counts, log_weights
        return totals


def fit(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit a model from add-one smoothed feature counts of the ``text`` column in both corpora.

    Each task emits one partial histogram, and the driver collects one histogram per corpus. Null
    and empty texts have no features, duplicate rows are all counted, and an empty DataFrame yields
    the uniform distribution.
    """

    def compute_smoothed_counts(df: DataFrame) -> np.ndarray:
        limit_arrow_batch_size(df.sparkSession)
        texts = df.select(sanitize_text().alias("text"))
        partial_counts = texts.mapInArrow(features.histogram, "bucket long, count long")
        buckets, counts = (
            partial_counts.groupBy("bucket").sum("count").toArrow().columns
        )
        return (
            np.bincount(buckets.to_numpy(), counts.to_numpy(), features.buckets) + 1.0
        )

    source_counts = compute_smoothed_counts(docs)
    target_counts = compute_smoothed_counts(target)
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return ImportanceModel(
        features, np.floor(MILLINATS_PER_NAT * np.log(ratios)).astype(np.int64)
    )


def score(docs: DataFrame, model: ImportanceModel, seed: int = 0) -> DataFrame:
    """Add ``n_words``, ``n_features``, the log ``weight`` and ``score`` (weight plus Gumbel noise).

    The noise is derived from a hash of the seed and ``doc_id``, so it is deterministic; a null id
    is hashed as an empty string. Null and empty texts have weight 0. Long texts are not truncated
    and use about 25 times their size in memory. Preserves all rows, overwrites existing columns
    with the same names and requires no shuffle.
    """
    schema = "n_words long, n_features long, weight long"
    weighted = with_computed_columns(docs, sanitize_text(), model.weigh, schema)
    return weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed))


def draw(scored: DataFrame, percent: int = 10, min_words: int = 20) -> DataFrame:
    """Return each row's id and scoring columns, with a 1-based ``rank`` if sampled, else null.

    Samples ``percent`` percent (rounded down) of the rows with at least ``min_words`` words,
    ordered by score descending, then id ascending with nulls first. Duplicate rows get consecutive
    ranks, so the cutoff may fall between them. Other columns are dropped, and empty input produces
    empty output.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"Cannot draw {percent}% of the documents")
    scores = materialize(
        scored.select("doc_id", "n_features", "weight", "score", "n_words")
    )
    is_eligible = F.col("n_words") >= min_words
    sample_size = scores.filter(is_eligible).count() * percent // 100
    # The unique tiebreaker lets the sort split a large group of duplicates across partitions.
    order = [F.desc("score"), "doc_id", "row"]
    eligible = scores.withColumn("row", F.monotonically_increasing_id()).filter(
        is_eligible
    )
    ranked = with_rank(eligible, [], order, "rank").unionByName(
        scores.filter(~is_eligible), True
    )
    rank = F.when(F.col("rank") <= sample_size, F.col("rank")).alias("rank")
    return ranked.select("doc_id", "n_features", "weight", "score", rank, "n_words")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    features: HashedNgrams = HashedNgrams(),
    seed: int = 0,
) -> DataFrame:
    """Return the full documents sampled by ``draw``, with the columns added by ``score``.

    Filters on the score and id of the last sampled row to avoid shuffling text. All duplicates of
    that cutoff row are kept.
    """
    scored = materialize(score(docs, fit(docs, target, features), seed))
    sort_key = F.struct((-F.col("score")).alias("lack"), "doc_id")
    [last] = draw(scored, percent, min_words).select(F.max_by(sort_key, "rank")).first()
    if last is None:
        return scored.filter(F.lit(False))
    cutoff = F.struct(
        F.lit(last.lack).alias("lack"), F.lit(last.doc_id).alias("doc_id")
    )
    return scored.filter((F.col("n_words") >= min_words) & (sort_key <= cutoff))


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-MILLINATS_PER_NAT * F.ln(-F.ln(uniform)))


def _lengths(strings: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings))
