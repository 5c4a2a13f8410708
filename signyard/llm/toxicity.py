"""Multi-label toxicity classification with a chain of logistic regressions.

Categories are predicted in order. Each model uses a text's words and the probabilities of the
preceding categories (Read et al., "Classifier chains for multi-label classification", 2011).
Training uses out-of-fold probabilities so that later models weight them according to their
accuracy on unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    sanitize_text,
    with_computed_columns,
)
from signyard.llm.words import hash_strings, hash_ngrams, split_words
from signyard.operators.groups import top_n_per_group
from signyard.sources.workspace import materialize

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿‘’“”„…"
STEM_LENGTHS = (5, 7)
# Longer texts are scored in equal-sized windows of at most this many words.
WINDOW_WORDS = 400
# Minimum likelihood-ratio statistic for a feature to be selected for a category.
MIN_EVIDENCE = 12.0
_L1, _L2, _STEPS = 0.01, 0.03, 300


@dataclass(frozen=True)
class Features:
    """Sparse binary feature matrix for ``count`` texts, stored as unique (text, feature) pairs."""

    texts: np.ndarray
    features: np.ndarray
    count: int

    def among(self, selected: np.ndarray) -> "Features":
        """Keep only the ``selected`` features, reindexed by their position in that array."""
        indices = pd.Index(selected).get_indexer(self.features)
        return Features(self.texts[indices >= 0], indices[indices >= 0], self.count)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, weights[self.features], self.count)


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's weights for its features (``cues``), intercept and earlier probabilities."""

    cues: np.ndarray
    cue_weights: np.ndarray
    chain_weights: np.ndarray

    def probabilities(
        self, found: Features, earlier: np.ndarray, n_windows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each text's probability. Given per-text ``n_windows``, ``found`` is per window."""
        feature_scores = found.among(self.cues).sums(self.cue_weights)
        if n_windows is not None:
            feature_scores = _pooled(feature_scores, n_windows)
        return _sigmoid(feature_scores + earlier @ self.chain_weights)


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category classifiers in prediction order."""

    links: dict[str, CategoryClassifier]

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        selected = np.concatenate([model.cues for model in self.links.values()])
        words, counts = split_words(texts)
        n_windows, window_sizes = _compute_window_sizes(counts)
        features = _hash_features(words, window_sizes, selected)
        probs = np.ones((len(texts), 1))
        for model in self.links.values():
            probs = np.column_stack(
                [probs, model.probabilities(features, probs, n_windows)]
            )
        return list(probs.T[1:].round(6))


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 6000,
    max_features: int = 6_000_000,
    folds: int = 4,
    seed: int = 0,
) -> ClassifierChain:
    """Fit a classifier chain to ``labels``, which has ``doc_id`` and a 0/1 column per category.

    Training uses a deterministic sample of at most ``max_examples`` full documents and
    ``max_features`` total features. Each category's positives get a sampling quota, and sample
    weights correct the resulting bias. Near-duplicates count once. Null labels are ignored for
    their category, conflicting labels resolve to 1, and a category with no positives is never
    predicted.
    """
    sample = _sample_training_data(
        docs, labels, categories, max_examples, max_features, seed
    )
    hashes = sample["features"].combine_chunks()
    sizes = hashes.value_lengths().to_numpy()
    features = Features(
        sizes_to_parent_indices(sizes).astype(np.int32),
        hashes.flatten().to_numpy(),
        len(sizes),
    )
    targets = (
        sample["targets"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    columns = targets.reshape(len(sample), len(categories)).T
    return fit_chain(
        features, dict(zip(categories, columns)), sample["weight"].to_numpy(), folds
    )


def fit_chain(
    found: Features, targets: dict[str, np.ndarray], weights: np.ndarray, folds: int
) -> ClassifierChain:
    """Fit each classifier on its predecessors' out-of-fold probabilities. NaN means unlabeled."""
    codes, hashes = pd.factorize(found.features)
    is_shared = np.bincount(codes)[codes] > 1
    encoded = Features(
        found.texts[is_shared], codes[is_shared].astype(np.int32), found.count
    )
    fold_ids = np.arange(found.count) % folds
    probs = np.ones((found.count, 1))
    models = {}
    for category, target in targets.items():
        sample_weights = weights * ~np.isnan(target)
        model = _fit_link(encoded, probs, target == 1, sample_weights)
        models[category] = CategoryClassifier(
            hashes[model.cues], model.cue_weights, model.chain_weights
        )
        oof_probs = np.zeros(found.count)
        for fold in range(folds if len(models) < len(targets) else 0):
            fold_model = _fit_link(
                encoded, probs, target == 1, sample_weights * (fold_ids != fold)
            )
            oof_probs[fold_ids == fold] = fold_model.probabilities(encoded, probs)[
                fold_ids == fold
            ]
        probs = np.column_stack([probs, oof_probs])
    return ClassifierChain(models)


def classify(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add a ``<category>_score`` probability and a boolean ``<category>`` flag for each category.

    The full text is scored in windows so that length alone does not raise the score. Null or empty
    text is scored as having no features, and the threshold is inclusive. All rows are preserved,
    including duplicates, and empty input produces empty output. Existing columns with the same
    names are replaced. No shuffle is required.
    """
    schema = ", ".join(f"`{category}_score` double" for category in chain.links)
    flags = {
        category: F.col(f"`{category}_score`") >= threshold for category in chain.links
    }
    return with_computed_columns(
        docs, sanitize_text(), chain.predict, schema
    ).withColumns(flags)


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    max_features: int,
    seed: int,
) -> pa.Table:
    sampled = _sample_labels(labels, categories, max_examples, seed)
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    featurized = with_computed_columns(
        texts, F.col("text"), _featurize_texts, "features array<int>, likeness long"
    )
    deduped = top_n_per_group(
        featurized.drop("text"), ["likeness", "targets"], ["lot"], 1, "copy"
    )
    deduped = materialize(deduped.withColumn("lot", F.xxhash64("lot", "likeness")))
    sizes = (
        deduped.select("lot", F.size("features"))
        .orderBy("lot")
        .limit(max_examples)
        .toArrow()
    )
    n_examples = np.searchsorted(np.cumsum(sizes[1].to_numpy()), max_features, "right")
    in_budget = (
        F.col("lot") <= sizes["lot"][n_examples - 1].as_py()
        if n_examples
        else F.lit(False)
    )
    return deduped.where(in_budget).toArrow().sort_by("lot")


def _sample_labels(
    labels: DataFrame, categories: Sequence[str], limit: int, seed: int
) -> DataFrame:
    """Sample in seeded hash order from all labeled documents and each category's positives."""
    targets = F.array(
        *(F.max(F.col(name).cast("double")) for name in categories)
    ).alias("targets")
    merged = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(targets)
    merged = materialize(merged.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id")))
    strata = [F.lit(True), *(F.col("targets")[i] == 1 for i in range(len(categories)))]
    quota = limit // len(strata)
    sizes = merged.agg(*map(F.count_if, strata)).first()
    rates = (
        F.when(stratum, min(quota / max(size, 1), 1.0))
        for stratum, size in zip(strata, sizes)
    )
    sampled = reduce(
        DataFrame.union, (merged.where(s).orderBy("lot").limit(quota) for s in strata)
    )
    return sampled.distinct().withColumn("weight", 1 / F.greatest(*rates))


def _featurize_texts(texts: pa.Array) -> Sequence:
    """Return each text's features and its shingle MinHash, which near-duplicates usually share."""
    words, counts = split_words(texts)
    hashed = _hash_features(words, counts)
    shingles, _, n_shingles = hash_ngrams(hash_strings(words), counts, 5)
    minhash = hash_strings(texts)
    minhash[n_shingles > 0] = np.minimum.reduceat(
        shingles, sizes_to_offsets(n_shingles)[:-1][n_shingles > 0]
    )
    sizes = np.bincount(hashed.texts, minlength=len(texts))
    return to_list_array(hashed.features, sizes), minhash.view(np.int64)


def _compute_window_sizes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of windows per text and words per window, given each text's word count."""
    n_windows = np.maximum(-(-counts // WINDOW_WORDS), 1)
    text_idx = sizes_to_parent_indices(n_windows)
    window_idx = np.arange(len(text_idx)) - sizes_to_offsets(n_windows)[text_idx]
    return n_windows, (counts[text_idx] + window_idx) // n_windows[text_idx]


def _pooled(logits: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    """Pool each text's positive window logits by log-sum-exp, correcting for multiple comparisons.

    The correction uses the geometric mean of the total and active (feature-matching) window counts.
    Scattered weak features therefore never add up, but one dense passage can flag a very long text.
    """
    starts = sizes_to_offsets(n_windows)[:-1]
    n_active = np.add.reduceat(logits > 0, starts, dtype=int)
    total = np.logaddexp.reduceat(np.where(logits > 0, logits, -np.inf), starts)
    return np.maximum(total - np.log(np.maximum(n_active, 1) * n_windows) / 2, 0)


def _hash_features(
    words: pa.Array, counts: np.ndarray, only: np.ndarray | None = None
) -> Features:
    """Hash each word's normalized form, its stems and its raw two-character suffix."""
    encoded = words.dictionary_encode()
    normalized = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), PUNCTUATION)
    stems = [pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS]
    forms = [normalized, *stems, pc.utf8_slice_codeunits(encoded.dictionary, -2)]
    hashes = (np.column_stack(list(map(hash_strings, forms))) >> np.uint64(33)).astype(
        np.int32
    )
    word_idx = encoded.indices.to_numpy()
    text_idx = sizes_to_parent_indices(counts)
    if only is not None:
        is_relevant = (
            pd.Index(hashes.ravel())
            .isin(only)
            .reshape(hashes.shape)
            .any(axis=1)[word_idx]
        )
        word_idx = word_idx[is_relevant]
        text_idx = text_idx[is_relevant]
    pairs = pd.unique((text_idx[:, None] << 32 | hashes[word_idx]).ravel())
    return Features(pairs >> 32, pairs.astype(np.int32), len(counts))


def _fit_link(
    found: Features, earlier: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> CategoryClassifier:
    """Fit an elastic-net logistic regression with non-negative text feature weights."""
    positive = target & (weights > 0)
    negative = ~target & (weights > 0)
    chain_weights = np.zeros(earlier.shape[1])
    if not (positive.any() and negative.any()):
        chain_weights[0] = 20 if positive.any() else -20
        return CategoryClassifier(np.empty(0, int), np.empty(0), chain_weights)

    selected, scales = _select_features(found, positive, negative)
    matrix = found.among(selected)
    weights = weights / weights[weights > 0].mean()
    params = np.zeros(len(selected) + len(chain_weights))
    coefs, chain_weights = np.split(params, [len(selected)])
    chain_weights[0] = np.log(weights[positive].sum() / weights[negative].sum())
    grad_avg = np.zeros_like(params)
    grad_sq_avg = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        scores = matrix.sums(coefs * scales) + earlier @ chain_weights
        errors = weights * (_sigmoid(scores) - target)
        coef_grad = (
            np.bincount(matrix.features, errors[matrix.texts], len(selected)) * scales
        )
        grad = np.concatenate([coef_grad + _L1, errors @ earlier]) + _L2 * params
        grad_avg += 0.1 * (grad - grad_avg)
        grad_sq_avg += 0.05 * (grad**2 - grad_sq_avg)
        params -= 0.5 * (1 - step / _STEPS) * grad_avg / (np.sqrt(grad_sq_avg) + 1e-8)
        np.maximum(coefs, 0, out=coefs)
    return CategoryClassifier(
        selected[coefs > 0], (coefs * scales)[coefs > 0], chain_weights
    )


def _select_features(
    found: Features, positive: np.ndarray, negative: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select features that are significantly overrepresented in positive examples.

    Each is scaled by how specific it is to positives, so regularization penalizes high-precision
    features less (based on Wang and Manning, "Baselines and bigrams", 2012).
    """
    n_features = found.features.max(initial=0) + 1
    prior = positive.sum() / (positive | negative).sum()
    n_pos, n_neg = (
        np.bincount(found.features[class_mask[found.texts]], minlength=n_features)
        for class_mask in (positive, negative)
    )
    precision = (n_pos + prior) / (n_pos + n_neg + 1)
    evidence = 2 * (
        n_pos * np.log(precision / prior)
        + n_neg * np.log((1 - precision) / (1 - prior))
    )
    selected = np.flatnonzero((precision > prior) & (evidence >= MIN_EVIDENCE))
    scales = ((precision[selected] - prior) / (1 - prior)) ** 2
    return selected, scales


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)
