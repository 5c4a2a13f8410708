"""Language identification using a recurrent network that labels every byte of a text.

Texts are split into windows, which a bidirectional network processes in batches. The per-byte
probabilities are then averaged over the document. The network can only predict languages it was
trained on, so a byte bigram model is used to detect out-of-distribution text.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.llm.batches import (
    get_string_buffers,
    sizes_to_offsets,
    sizes_to_parent_indices,
    sanitize_text,
    with_computed_columns,
)
from signyard.llm.gru import PAD, ByteTagger
from signyard.llm.joins import skew_safe_join
from signyard.operators.groups import top_n_per_group

UNDETERMINED = "und"
WINDOW_BYTES = 64
_LETTER_PATTERN = r"\pL"
_BATCH_WINDOWS = 1024
_TRAINING_WINDOWS = 96
# Pseudocount that gives byte bigrams unseen in training a nonzero probability.
_BIGRAM_SMOOTHING = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its language labels and a table of byte bigram surprisal in bits."""

    languages: tuple[str, ...]
    network: ByteTagger
    pair_bits: np.ndarray

    def predict(self, texts: pa.Array) -> Sequence:
        """Return each text's most likely language and its mean probability over all bytes."""
        pooled = np.zeros((len(texts), len(self.languages) + 1))
        for text_idx, _, probabilities in self._read(texts):
            np.add.at(
                pooled[:, 1:], text_idx, probabilities.sum(axis=0).T.astype(np.float64)
            )
        pooled[
            ~pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        ] = 0
        scores = pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 1e-9)
        names = pa.array([UNDETERMINED, *self.languages])
        return names.take(pooled.argmax(axis=1)), scores.round(4)

    def surprise(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean bigram surprisal in bits, or 0 if it has fewer than two bytes."""
        content, offsets = get_string_buffers(texts)
        bigrams = _pairs(content)
        total_bits = np.zeros(len(texts))
        for i, (start, end) in enumerate(pairwise(offsets.tolist())):
            total_bits[i] = self.pair_bits.take(bigrams[start : max(end - 1, 0)]).sum(
                dtype=float
            )
        return (total_bits / np.maximum(np.diff(offsets) - 1, 1)).round(3)

    def stretches(self, texts: pa.Array) -> list[list[dict]]:
        """Return each text's spans of consecutive bytes with the same predicted language."""
        spans = [[] for _ in texts]
        batch_labels = [
            p.argmax(axis=1).T[windows.T != PAD] for _, windows, p in self._read(texts)
        ]
        if not batch_labels:
            return spans
        labels = np.concatenate(batch_labels)
        offsets = get_string_buffers(texts)[1]
        bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
        text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        for i, start, end in zip(text_idx, bounds, bounds[1:]):
            span = {"start": start - offsets[i], "end": end - offsets[i]}
            spans[i].append(span | {"lang": self.languages[labels[start]]})
        return spans

    def _read(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run batched inference, yielding the windows' text indices, bytes and probabilities."""
        content, offsets = get_string_buffers(texts)
        counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_idx = sizes_to_parent_indices(counts)
        window_idx = np.arange(len(text_idx)) - sizes_to_offsets(counts)[text_idx]
        starts = offsets[text_idx] + WINDOW_BYTES * window_idx
        for batch_start in range(
            0, len(text_idx) if self.languages else 0, _BATCH_WINDOWS
        ):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            windows = _extract_windows(
                content, starts[batch], offsets[text_idx[batch] + 1]
            )
            yield text_idx[batch], windows, self.network.probabilities(windows)


def train(
    docs: DataFrame,
    max_per_language: int = 500,
    max_documents: int = 20_000,
    windows_per_document: int = 32,
    units: int | None = None,
    steps: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model to ``text`` and ``lang`` using a bounded, deterministic sample.

    The sample has at most ``max_per_language`` documents per language and ``max_documents`` in
    total. Each contributes ``windows_per_document`` windows at random offsets throughout its text.
    Rows with a null language or no letters are skipped, and empty input produces a model with no
    languages. By default, the network's ``units`` and training ``steps`` scale with the square root
    of the language count, starting at 8 and 150 for up to four languages.
    """
    text = sanitize_text()
    examples = docs.filter(
        F.col("lang").isNotNull() & text.rlike(_LETTER_PATTERN)
    ).select(
        "lang",
        F.xxhash64(F.lit(seed), text).alias("lot"),
        text.cast("binary").alias("text"),
    )
    # Downsample by hash before the shuffle, so each language's task gets about twice its quota.
    rate = (2 * max_per_language + 20) / F.approx_count_distinct("lot")
    rates = examples.groupBy("lang").agg(rate.alias("rate"))
    candidates = skew_safe_join(examples, rates, "lang", ["lot"]).filter(
        "lot / pow(2, 64) + 0.5 <= rate"
    )
    start = f"pmod(hash(lot, n), greatest(length(text) - {WINDOW_BYTES // 4}, 1)) + 1"
    window = f"substr(text, {start}, {WINDOW_BYTES})"
    windows = (
        f"transform(sequence(1, {windows_per_document}), n -> {window}) AS windows"
    )
    windowed = candidates.selectExpr("lang", "lot", windows).distinct()
    ranked = top_n_per_group(windowed, ["lang"], ["lot"], max_per_language, "turn")
    sample = (
        ranked.orderBy("turn", "lang").limit(max_documents).toArrow().sort_by("lang")
    )

    languages, sizes = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_counts=True
    )
    content, offsets = get_string_buffers(sample["windows"].combine_chunks().flatten())
    rng, sizes = np.random.default_rng(seed), sizes * windows_per_document

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=_TRAINING_WINDOWS)
        window_idx = sizes_to_offsets(sizes)[labels] + rng.integers(sizes[labels])
        return (
            _extract_windows(content, offsets[window_idx], offsets[window_idx + 1]),
            labels,
        )

    scale = max(math.ceil(math.sqrt(len(languages)) / 2), 1)
    network = ByteTagger(len(languages), units or 8 * scale, rng)
    if len(languages) > 1:
        network.train(sample_batch, steps or 150 * scale)
    return LanguageModel(
        tuple(languages), network, _compute_bigram_surprisal(content, offsets)
    )


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` (0 to 1) and ``surprise``, using only the ``text`` column.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Long texts are not truncated, and ties go to the first language in code point
    order. Preserves all rows, including duplicates, and empty input produces empty output.
    Overwrites existing columns with the same names and requires no shuffle.
    """
    schema = "lang_pred string, score double, surprise double"
    return with_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: [*model.predict(texts), model.surprise(texts)],
        schema,
    )


def label_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``stretches``: single-language spans as UTF-8 byte offsets, empty for null text."""
    schema = "stretches array<struct<start: long, end: long, lang: string>>"
    return with_computed_columns(
        docs, sanitize_text(), lambda texts: [model.stretches(texts)], schema
    )


def is_accepted(
    model: LanguageModel, min_score: float = 0.4, max_surprisal: float = 6.0
) -> Column:
    """Return a predicate for whether a scored row is in one of the model's languages.

    If the model has no languages, any text containing a letter is accepted.

    The default of six bits per byte equals a uniform distribution over 64 characters. Text in a
    known language has about half that surprisal, while other scripts and encoded data exceed it.
    """
    if not model.languages:
        return sanitize_text().rlike(_LETTER_PATTERN)
    meets_thresholds = (F.col("score") >= min_score) & (
        F.col("surprise") <= max_surprisal
    )
    return (F.col("lang_pred") != UNDETERMINED) & meets_thresholds


def _pairs(content: np.ndarray) -> np.ndarray:
    """Return a view of the overlapping byte bigrams as 16-bit integers."""
    return np.ndarray(max(len(content) - 1, 0), ">u2", content, strides=1)


def _compute_bigram_surprisal(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    window_bigrams = np.delete(_pairs(content), offsets[1:-1] - 1)
    counts = np.bincount(window_bigrams, minlength=1 << 16) + _BIGRAM_SMOOTHING
    transitions = counts.reshape(256, 256)
    return (
        np.log2(transitions.sum(axis=1, keepdims=True) / transitions)
        .astype(np.float32)
        .ravel()
    )


def _extract_windows(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, content.take(positions, mode="clip"), np.int16(PAD)
    )
