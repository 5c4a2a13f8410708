"""Test that the Jaccard join finds exactly the same links as a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pytest

from signyard.llm import jaccard, joins, queries
from signyard.llm.tables import read_corpus
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    generate_words,
    run_reference_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_rows, sample_dir, values


def shingle_set(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def make_near_duplicate_texts():
    """Generate edited copies, a chain of growing texts, boilerplate and small-vocabulary texts."""
    rng, texts = random.Random(5), []
    for _ in range(50):
        words = generate_words(0, 120)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(120)] = str(rng.random())
        texts.append(words)
    texts += [generate_words(1, length) for length in range(1, 70)]
    texts += [
        generate_words(2, 30) + generate_words(seed, seed % 6) for seed in range(10, 50)
    ]
    texts += [rng.choices("ab", k=rng.randint(1, 40)) for _ in range(40)]
    texts += [
        generate_words(3, 30_000),
        generate_words(3, 29_000),
        ["ONE"],
        ["É"],
        ["é"],
    ]
    return [*map(" ".join, texts), *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    ("width", "threshold", "crowded"), [(3, "0.9", False), (5, "0.8", True)]
)
def test_links_and_components_match_brute_force(
    spark, request, monkeypatch, width, threshold, crowded
):
    if crowded:
        monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 3000)
        monkeypatch.setattr(joins, "FILTER_WORDS", 1)
        monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
        request.getfixturevalue("as_if_large")
    texts = make_near_duplicate_texts()
    shingle_sets = [shingle_set(text, width) for text in texts]
    min_similarity = Fraction(threshold)
    expected = brute_force_components(
        shingle_sets, lambda a, b: (a & b) and len(a & b) >= min_similarity * len(a | b)
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts), "digest", "node", "n_shingles"
    ).repartition(3)
    result_df = jaccard.link_similar(docs_df, width, float(threshold))
    assert values(result_df, "doc_id", "n_shingles", "n_links", "component_id") == {
        doc_id: (len(shingle_sets[doc_id]), *expected[doc_id]) for doc_id in expected
    }
    if crowded:
        no_counts_df = jaccard.link_similar(
            docs_df, width, float(threshold), count_links=False
        )
        assert_same_rows(no_counts_df, result_df.drop("n_links"))


def test_shuffle_size_is_linear_in_near_duplicate_cluster_size(spark, monkeypatch):
    def link_tiles_spy(tiled_df, *args):
        row_counts.append(tiled_df.count())
        return link_tiles(tiled_df, *args)

    row_counts = []
    link_tiles = jaccard.link_tiles
    prefix = " ".join(generate_words(0, 99))
    monkeypatch.setattr(jaccard, "link_tiles", link_tiles_spy)
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 100 * jaccard.TEXT_WEIGHT)
    docs_df = documents(spark, (f"{prefix} {i}" for i in range(4000)))
    components_df = jaccard.link_similar(docs_df, count_links=False)
    assert set(values(components_df, "doc_id", "component_id").values()) == {0}
    # Building every tile for these 40 blocks would replicate each text 40 times.
    assert sum(row_counts) < 2.5 * 4000


def test_bin_counts_detect_hot_shingle_misclassified_as_rare(spark):
    shingles_df = spark.range(300_000).selectExpr("if(id % 3 = 0, 7, id) AS shingle")
    hot_df = shingles_df.filter(jaccard._may_be_hot_key(shingles_df))
    assert (
        hot_df.filter("shingle = 7").count()
        == shingles_df.filter("shingle = 7").count()
    )
    assert hot_df.filter("shingle <> 7").count() < 100


def test_finds_all_links_for_shingles_in_hot_bins(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "COMMON_SHINGLES", 1)
    monkeypatch.setattr(jaccard, "CROWD_TEXTS", 8)
    texts = make_near_duplicate_texts()
    shingle_sets = [shingle_set(text, 5) for text in texts]
    expected = brute_force_components(
        shingle_sets, lambda a, b: (a & b) and 5 * len(a & b) >= 4 * len(a | b)
    )
    result_df = jaccard.link_similar(documents(spark, texts))
    assert values(result_df, "doc_id", "n_links", "component_id") == expected


def match_all(rows, keys, on):
    return rows.selectExpr("*", "true AS may_match")


@pytest.mark.parametrize("prefilter", [joins.with_may_match, match_all])
def test_deduplication_keeps_one_row_per_group_regardless_of_id(
    spark, monkeypatch, prefilter
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(jaccard, "with_may_match", prefilter)
    first, second, third, fourth = (
        " ".join(generate_words(seed, 60)) for seed in range(4)
    )
    expected = [
        (1, first),
        (2, second),
        (2, third),
        (None, fourth),
        (7, None),
        (8, ""),
        (9, ""),
    ]
    expected += [(10, "a text of its own"), (None, "and another")]
    duplicates = [
        (1, first),
        (5, first + " more"),
        (None, second + " more"),
        (None, fourth),
        (6, third),
    ]
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        ({"doc_id": doc_id, "text": text} for doc_id, text in duplicates + expected),
    )
    docs_df = with_conflicting_columns(docs_df, "digest", "leads", "first_id")
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = [(row["doc_id"], row["text"]) for row in collect_rows(deduplicated_df)]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert jaccard.link_similar(documents(spark, [])).collect() == []


def test_sample_groups_match_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    expected = run_reference_sql("similar_document_groups", data_dir)
    assert_same_rows(queries.link_similar_documents(spark, data_dir), expected)
    link_counts_df = jaccard.link_similar(
        read_corpus(spark, data_dir), width=3, threshold=0.9
    )
    assert_same_rows(
        link_counts_df, run_reference_sql("similar_document_links", data_dir)
    )
