"""Quality metrics match their definitions, and rejecting a host requires sufficient evidence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from signyard.llm import quality, queries
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_words,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows, sample_dir, values


def test_metrics_for_edge_case_texts(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n\n\t\n\t": (0, 0, 0, 0, 0),
        "é 😀 <b>|\x0b#": (3, 8, 4, 0, 0),
        "a\na\n\n\na \na\r\na": (5, 5, 0, 2, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e x a b c d e y A b c d e": (17, 17, 0, 0, 10),
        "a b c d e": (5, 5, 0, 0, 0),
        "ab c\n" * 500_000: (1_000_000, 1_500_000, 0, 499_999, 1_000_000),
    }
    metrics = quality.with_quality_metrics(
        with_conflicting_columns(documents(spark, expected), "n_words")
    )
    assert values(metrics, "text", *quality.METRIC_COLUMNS) == expected


def test_host_rejection_requires_enough_failures(spark):
    # host -> (total documents, documents that are too short)
    hosts = {"farm": (60, 50), "unlucky": (3, 2), None: (9, 8)}
    hosts |= {f"host{i}": (60, 3 + i % 5) for i in range(40)}
    rows = [
        {"source": host, "text": " ".join(generate_words(1, 2 if i < n_failed else 20))}
        for host, (n_documents, n_failed) in hosts.items()
        for i in range(n_documents)
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "kept", "host", "host_rejected", "_host"
    )
    results = collect_rows(quality.evaluate_quality(quality.with_quality_metrics(docs)))
    assert len(results) == len(rows)
    assert all(
        row["kept"] == (row["n_words"] == 20 and row["source"] != "farm")
        for row in results
    )
    rates = {row["source"]: row["host_failure_rate"] for row in results}
    assert (
        rates[None] is None and 0.1 < rates["unlucky"] < 0.5 < rates["farm"] < 50 / 60
    )


def test_keeps_valid_documents_when_host_failure_rate_matches_corpus(spark):
    docs = documents(
        spark, [" ".join(generate_words(1, 20)), None, "", "short"], source="only"
    )
    actual = values(
        quality.evaluate_quality(quality.with_quality_metrics(docs)), "doc_id", "kept"
    )
    assert actual == {0: True, 1: False, 2: False, 3: False}


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 80, 5000)
    failures = rng.binomial(counts, rng.beta(2, 10, 5000))
    rows = (
        {"n_documents": n, "n_failed": k}
        for n, k in zip(counts.tolist(), failures.tolist())
    )
    hosts = make_df(spark, "n_documents long, n_failed long", rows)
    assert quality.fit_beta_prior(hosts) == pytest.approx((2, 10), rel=0.1)


def test_host_rates_match_numerically_integrated_posterior(spark):
    hosts = {
        "tiny": (2, 2),
        "bad": (40, 36),
        **{f"h{n}": (30 + n, n % 5) for n in range(12)},
    }
    rows = [
        {
            "source": host,
            "text": "short" if i < n_failed else " ".join(generate_words(i, 12)),
        }
        for host, (n_documents, n_failed) in hosts.items()
        for i in range(n_documents)
    ]
    host_results = quality.evaluate_hosts(
        quality.with_quality_metrics(make_df(spark, DOCUMENTS_SCHEMA, rows))
    )
    alpha, beta = quality.fit_beta_prior(host_results)
    rates = 1 / (1 + np.exp(np.linspace(-30, 200, 20_000)))
    expected = {}
    for host, (n_documents, n_failed) in hosts.items():
        posterior = rates ** (alpha + n_failed) * (1 - rates) ** (
            beta + n_documents - n_failed
        )
        mean = np.average(rates, weights=posterior)
        expected[host] = pytest.approx(mean, rel=1e-4), mean > 0.5
    assert (
        values(host_results, "host", "host_failure_rate", "host_rejected") == expected
    )


def test_extracts_domain_from_url(spark):
    expected = {
        "https://WWW.Example.org/a?b": "example.org",
        "http://m.a.example": "a.example",
    }
    expected |= {"not a url": None, None: None}
    urls = documents(spark, expected).withColumn(
        "domain", quality.extract_domain(F.col("text"))
    )
    assert values(urls, "text", "domain") == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.evaluate_quality(
            quality.with_quality_metrics(documents(spark, []))
        ).collect()
        == []
    )


def test_sample_metrics_match_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    result = queries.judge_quality(spark, data_dir)
    metrics = result.select("doc_id", *quality.METRIC_COLUMNS, "base_failed")
    assert_same_rows(metrics, run_reference_sql("document_rule_counts", data_dir))
    assert result.filter("kept = base_failed").isEmpty()
