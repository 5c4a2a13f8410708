"""Test importance weights and resampling against a per-document reference implementation."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signyard.llm import importance, queries
from signyard.llm.importance import HashedNgrams
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    split_normalized_words,
    documents,
    items,
    generate_words,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows, sample_dir


def hash_ngrams(text, features):
    words = split_normalized_words(text)
    return [
        zlib.crc32(" ".join(words[start : start + size]).encode()) % features.buckets
        for size in range(1, features.max_words + 1)
        for start in range(len(words) - size + 1)
    ]


def reference_sample(rows, targets, features, percent, min_words, seed):
    raw_counts = Counter(
        bucket for row in rows for bucket in hash_ngrams(row["text"], features)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams(text, features)
    )
    raw_total = raw_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    scored_rows = []
    for row in rows:
        buckets = hash_ngrams(row["text"], features)
        ratios = (
            (target_counts[b] + 1) * raw_total / ((raw_counts[b] + 1) * target_total)
            for b in buckets
        )
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        doc_key = "" if row["doc_id"] is None else row["doc_id"]
        doc_hash = int(hashlib.sha256(f"{seed}:{doc_key}".encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((doc_hash + 0.5) / 2**32)))
        stats = {
            "n_features": len(buckets),
            "weight": weight,
            "score": weight + gumbel_noise,
            "rank": None,
        }
        n_words = len(split_normalized_words(row["text"]))
        scored_rows.append({"doc_id": row["doc_id"], **stats, "n_words": n_words})
    eligible = [row for row in scored_rows if row["n_words"] >= min_words]
    eligible.sort(
        key=lambda row: (-row["score"], row["doc_id"] is not None, row["doc_id"] or 0)
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row["rank"] = rank
    return scored_rows


@settings(deadline=None)
@given(st.lists(st.text("aB7 \x00-_É😀", max_size=12), max_size=6), st.integers(1, 4))
def test_ngrams_do_not_cross_text_boundaries(texts, max_words):
    features = HashedNgrams(max_words, 2**32)
    actual = [[] for _ in texts]
    for text_indices, buckets in features.of(pa.array(texts, pa.string())):
        for text_index, bucket in zip(text_indices, buckets):
            actual[text_index].append(bucket)
    assert actual == [hash_ngrams(text, features) for text in texts]


@pytest.mark.parametrize("features", [HashedNgrams(1), HashedNgrams(3, 97)])
def test_sampling_matches_reference_for_edge_case_and_duplicate_rows(spark, features):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 400_000)),
        *(" ".join(generate_words(n, n)) for n in range(40)),
    ]
    rows = [{"doc_id": i - 5, "text": text} for i, text in enumerate(texts)]
    rows += [rows[20]] * 15 + [{"doc_id": None, "text": "no id here"}] * 2
    targets = [None, "", " ".join(generate_words(30, 25)), "İSTANBUL one"]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(5), "score", "rank", "row"
    )
    scored_df = importance.score(
        docs_df, importance.fit(docs_df, items(spark, targets), features), seed=7
    )
    assert_same_rows(
        importance.draw(scored_df, 60, 3),
        reference_sample(rows, targets, features, 60, 3, 7),
    )


def test_score_ties_are_broken_by_lowest_id(spark):
    scored_df = spark.range(9, -1, -1).selectExpr(
        "nullif(id, 5) AS doc_id",
        "20L AS n_words",
        "20L AS n_features",
        "0L AS weight",
        "0L score",
    )
    sampled_df = (
        importance.draw(scored_df, percent=39).dropna(subset="rank").orderBy("rank")
    )
    assert [row.doc_id for row in sampled_df.collect()] == [None, 0, 1]


def test_resample_returns_full_documents_similar_to_target(spark):
    rng = random.Random(1)
    topics = [generate_words(1, 200), generate_words(2, 200)]
    texts = [" ".join(rng.choices(topics[i % 5 == 0], k=30)) for i in range(200)]
    docs_df = with_conflicting_columns(documents(spark, texts), "weight", "lack")
    sampled_rows = collect_rows(
        importance.resample(docs_df, items(spark, [" ".join(topics[1] * 9)]))
    )
    assert len(sampled_rows) == 20 and all(
        row["doc_id"] % 5 == 0 for row in sampled_rows
    )
    assert all(
        (row["text"], row["lack"]) == (texts[row["doc_id"]], "extra")
        for row in sampled_rows
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    rows = [{"doc_id": 1, "text": "a b"}]
    assert importance.resample(empty_df, items(spark, ["a b"])).collect() == []
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows)
    result_df = importance.draw(
        importance.score(docs_df, importance.fit(docs_df, empty_df)), 100, 0
    )
    assert_same_rows(result_df, reference_sample(rows, [], HashedNgrams(), 100, 0, 0))


def test_resampling_matches_reference_sql_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    result_df = queries.resample_towards_benchmark(spark, data_dir)
    assert_same_rows(result_df, run_reference_sql("importance_draw", data_dir))
