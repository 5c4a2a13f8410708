"""Document-level quality rules, and host-level filtering by rule failure rate."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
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
from signyard.llm.joins import skew_safe_join
from signyard.llm.words import (
    combine_hashes,
    flatten_where,
    hash_strings,
    hash_ngrams,
    split_words,
)
from signyard.sources.workspace import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Minimum and maximum strength of the prior, as a pseudo-count of documents per host.
PRIOR_STRENGTH = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents and hosts.

    Failing either of the first two rules rejects a document. All four document rules count toward
    its host's failure rate. A host is rejected if that rate exceeds both ``max_host_failure_rate``
    and the corpus-wide rate plus ``host_margin``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_dup_lines_per_100_words: int = 3
    max_host_failure_rate: float = 0.5
    host_margin: float = 0.1


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules, computed on the full text; all 0 for null text.

    Words are split on ASCII whitespace, and ``word_chars`` is their total length in code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by any 5-gram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    return with_computed_columns(docs, sanitize_text(), _compute_metrics, schema)


def extract_domain(url: Column) -> Column:
    """Return a URL's lowercase host without a ``www.`` or ``m.`` prefix, or null if it has none."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www\d*|m)\.", ""
    )


def evaluate_quality(
    doc_metrics: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add ``base_failed``, ``rule_failed``, the host results and ``kept`` to rows with metrics.

    A document is kept if it passes both base rules and its host is not rejected. Rows with a null
    host are unrelated, so they get a null ``host_failure_rate`` and are evaluated individually.
    Duplicate rows are counted separately, existing columns with the output names are overwritten,
    and empty input produces empty output. The input is scanned twice, so materialize it first.
    """
    host_results = evaluate_hosts(doc_metrics, host, rules)
    host_results = host_results.selectExpr(
        "host AS _host", "host_failure_rate", "host_rejected"
    )
    flagged = _with_rule_flags(doc_metrics, host, rules).drop(
        "host_failure_rate", "host_rejected"
    )
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    result_columns = {
        "host_rejected": host_rejected,
        "kept": ~F.col("base_failed") & ~host_rejected,
    }
    return (
        skew_safe_join(flagged, host_results, "_host", ["doc_id"])
        .withColumns(result_columns)
        .drop("_host")
    )


def evaluate_hosts(
    doc_metrics: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each host's document count, failure count, smoothed failure rate and rejection flag.

    The rate is the posterior mean under a beta prior fitted to all hosts. This prevents a few bad
    pages from rejecting a small host, while a large number of failures still outweighs the prior.
    """
    flagged = _with_rule_flags(doc_metrics, host, rules).where("_host IS NOT NULL")
    host_counts = materialize(
        flagged.groupBy(F.col("_host").alias("host")).agg(
            F.count("*").alias("n_documents"),
            F.count_if("rule_failed").alias("n_failed"),
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_documents") + alpha + beta)
    threshold = max(
        rules.max_host_failure_rate, alpha / (alpha + beta) + rules.host_margin
    )
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > threshold}
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate beta-binomial ``(alpha, beta)`` from per-host counts by the method of moments.

    Variance in host failure rates beyond sampling noise gives the correlation between documents
    from the same host. A higher correlation yields a weaker prior.
    """
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sq_rates = host_counts.selectExpr(
        "count(*)",
        "sum(n_documents)",
        "sum(n_failed)",
        "sum(pow(n_documents, 2))",
        "sum(pow(n_failed, 2) / n_documents)",
    ).first()
    min_strength, strength = PRIOR_STRENGTH
    mean = n_failed / n_docs if n_hosts else 0.0
    if 0 < mean < 1 and 1 < n_hosts < n_docs:
        chi_squared = (weighted_sq_rates - n_docs * mean**2) / (mean * (1 - mean))
        correlation = (chi_squared - (n_hosts - 1)) / (
            n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), strength)
    return mean * strength, (1 - mean) * strength


def _with_rule_flags(
    doc_metrics: DataFrame, host: Column | str, rules: QualityRules
) -> DataFrame:
    def exceeds_rate(metric: str, per_100_words: int) -> Column:
        return 100 * F.col(metric) > per_100_words * F.col("n_words")

    base_failed = (F.col("n_words") < rules.min_words) | exceeds_rate(
        "n_repeat_words", rules.max_repeat_percent
    )
    symbols_failed = exceeds_rate("n_symbols", rules.max_symbols_per_100_words)
    dup_lines_failed = exceeds_rate("n_dup_lines", rules.max_dup_lines_per_100_words)
    host = F.col(host) if isinstance(host, str) else host
    return doc_metrics.withColumns(
        {
            "_host": host,
            "base_failed": base_failed,
            "rule_failed": base_failed | symbols_failed | dup_lines_failed,
        }
    )


def _compute_metrics(texts: pa.Array) -> list[np.ndarray]:
    words, counts = split_words(texts)
    word_chars = np.diff(
        sizes_to_offsets(pc.utf8_length(words).to_numpy())[sizes_to_offsets(counts)]
    )
    content, offsets = get_string_buffers(texts)
    is_symbol = np.zeros(len(content), bool)
    for symbol in SYMBOLS:
        is_symbol |= content == symbol
    symbol_counts = _count_per_segment(is_symbol, offsets)
    return [
        counts,
        word_chars,
        symbol_counts,
        _count_duplicate_lines(texts),
        _count_repeated_words(words, counts),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, counts = flatten_where(
        pc.split_pattern(texts, "\n"),
        lambda line: pc.not_equal(pc.ascii_trim_whitespace(line), ""),
    )
    keys = (
        sizes_to_parent_indices(counts) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    return _count_per_segment(pd.Index(keys).duplicated(), sizes_to_offsets(counts))


def _count_repeated_words(words: pa.Array, counts: np.ndarray) -> np.ndarray:
    hashes, ngram_starts, ngram_counts = hash_ngrams(
        hash_strings(words), counts, REPEAT_WINDOW
    )
    keys = combine_hashes(hashes, sizes_to_parent_indices(ngram_counts).view(np.uint64))
    sorted_keys = np.sort(keys)
    repeated_starts = ngram_starts[
        pd.Index(keys).isin(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    ]
    is_covered = np.zeros(len(words), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeated_starts + shift] = True
    return _count_per_segment(is_covered, sizes_to_offsets(counts))


def _count_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
