"""Source mixing meets per-source size targets and matches reference Pareto sampling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from signyard.llm import mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_rows, sample_dir, values

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, size long, appeal double"


def make_weights_df(spark, weights):
    rows = ({"source": source, "weight": weight} for source, weight in weights.items())
    return make_df(spark, "source string, weight double", rows)


def test_size_is_full_text_word_count(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000]
    sized_docs = mixing.with_size(
        with_conflicting_columns(documents(spark, texts), "size")
    )
    assert values(sized_docs, "doc_id", "size") == dict(
        enumerate(len(split_words(t)) for t in texts)
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    names = ["B", "a", "é", "～", "😀", None]
    docs = make_df(
        spark, SIZED_DOCUMENTS_SCHEMA, ({"source": name} for name in names * 2)
    )
    weights = values(mixing.assign_cyclic_weights(docs, (5, 2, 1)), "source", "weight")
    assert weights == dict(zip(names, [5, 2, 1, 5, 2, 1]))


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Of 1,950 words, "a" is capped at 200. "b" would then get 1,166.67, so it is capped at 600.
    rows = [("a", 100, 5.0), ("b", 300, 2.0), ("c", 900, 1.0), ("d", 0, 5.0)]
    sources = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    targets = values(mixing.with_source_targets(sources, 1.5, 2), "source", "target")
    assert targets == pytest.approx({"a": 200, "b": 600, "c": 1150, "d": 0})


def test_samples_in_pareto_order_up_to_target(spark):
    rng = random.Random(1)
    rows = [
        {
            "doc_id": doc_id,
            "source": None,
            "size": rng.randint(1, 50),
            "appeal": 1.0 + 2 * (doc_id % 2),
        }
        for doc_id in range(3000)
    ]
    docs = make_df(spark, SIZED_DOCUMENTS_SCHEMA, rows).repartition(5)
    mixed = mixing.mix(
        docs, make_weights_df(spark, {None: 1}), 1.4, importance=F.col("appeal"), seed=3
    )
    mixed_rows = collect_rows(
        mixed.withColumn("hash", F.xxhash64(F.lit(3), "doc_id", "size"))
    )

    remaining_size = 0.4 * sum(row["size"] for row in rows)
    probability_scale = remaining_size / sum(
        row["size"] * row["appeal"] for row in rows
    )

    def odds_ratio(row):
        uniform = row["hash"] % 2**64 / 2**64
        inclusion_prob = probability_scale * row["appeal"]
        return uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))

    for row in sorted(mixed_rows, key=odds_ratio):
        assert row["copies"] == 1 + (row["size"] <= 2 * remaining_size)
        remaining_size -= row["size"]
    sampled_counts = Counter(row["appeal"] for row in mixed_rows if row["copies"] == 2)
    assert sampled_counts[3.0] / sampled_counts[1.0] == pytest.approx(3, rel=0.2)


def test_copy_counts_for_edge_case_rows(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", 5),
        (2, "a", 0),
        (3, "a", None),
        (4, "b", 25),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    docs = with_conflicting_columns(
        docs, "target", "copies", "weight", "rank", "_plan", "_lot"
    )
    mixed = mixing.mix(docs, make_weights_df(spark, {"a": 1}), scale=1.5)
    assert sorted(row["copies"] for row in collect_rows(mixed)) == [0, 0, 0, 2, 2, 2]
    copy_counts = Counter(
        row["doc_id"] for row in collect_rows(mixing.explode_copies(mixed))
    )
    assert copy_counts == {1: 4, None: 2}


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.apply_standard_mix(mixing.with_size(documents(spark, []))).collect()
        == []
    )


def test_sample_sources_approximate_targets_without_python_udfs(spark, capsys):
    result = queries.mix_sources(spark, sample_dir("sf0.01"))
    result.explain()
    assert "Python" not in capsys.readouterr().out
    rows = result.toPandas()
    sources = rows.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources["target"].sum() == pytest.approx(1.5 * rows["size"].sum())
    assert ((sources["taken"] - sources["target"]).abs() <= sources["size"] / 2).all()
    assert (rows["taken"] <= 2 * rows["size"]).all()
