"""Test that sharded phrase mining exactly matches a global count of all phrases."""

import random
import re
from collections import Counter

import pytest

from signyard.llm import collocations, frequent_phrases, queries
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows, sample_dir, values


def make_corpus():
    rng = random.Random(3)
    words = [
        "New",
        "york",
        "city",
        "É",
        "é",
        "a\x00",
        *"bcdefgh",
        ",",
        "x.y",
        "\n",
        "\t",
    ]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(words, weights, k=size)) for size in range(90)),
    ]
    texts += ["ad hoc rule of thumb"] * 30 + ["ha " * 20_000]
    return [
        {"text": text, "lang": rng.choice(["en", "en", "fr", "und", None])}
        for text in texts
    ]


def reference_counts(rows, max_words):
    counts = Counter()
    for row in rows:
        lang = row["lang"] or "und"
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(row["text"])):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ""] += len(words)
            for size in range(1, max_words + 1):
                starts = range(len(words) - size + 1)
                counts.update(
                    (lang, " ".join(words[start : start + size])) for start in starts
                )
    return counts


def assert_counts_match_reference(spark, min_count, shard_bytes):
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, make_corpus()),
        "shard",
        "size",
        "phrase",
        "count",
    )
    counts_df = frequent_phrases.count_frequent_phrases(
        docs_df.coalesce(2), min_count, 3, shard_bytes
    )
    assert {(lang, phrase): count for lang, phrase, count in counts_df.collect()} == {
        key: count
        for key, count in reference_counts(make_corpus(), 3).items()
        if count >= min_count or not key[1]
    }


@pytest.mark.parametrize(
    ("min_count", "shard_bytes"),
    [(1, 1 << 20), (4, 1500), (10, 1 << 20), (40, 1500), (300, 4000)],
)
def test_counts_are_exact_for_any_shard_size(spark, min_count, shard_bytes):
    assert_counts_match_reference(spark, min_count, shard_bytes)


def test_hash_collisions_do_not_affect_counts(spark, monkeypatch):
    hash_strings = frequent_phrases.hash_strings
    monkeypatch.setattr(
        frequent_phrases, "hash_strings", lambda words: hash_strings(words) % 3
    )
    assert_counts_match_reference(spark, 10, 3000)


def test_finds_frequent_phrase_that_is_rare_in_each_shard(spark):
    texts = [f"thin pair.w{i:02}" for i in range(12)]
    counts_df = frequent_phrases.count_frequent_phrases(
        documents(spark, texts, lang="en"), 12, 2, 40
    )
    assert values(counts_df, "phrase", "count") == {
        "": 36,
        "thin": 12,
        "pair": 12,
        "thin pair": 12,
    }


def test_scores_nesting_and_ranks_match_reference(spark, configure):
    counts = reference_counts(make_corpus(), 4)
    expected = []
    candidates = {
        key: freq for key, freq in counts.items() if " " in key[1] and freq >= 3
    }
    for (lang, phrase), freq in candidates.items():
        superphrase_counts = (
            count
            for (other_lang, other), count in candidates.items()
            if other_lang == lang and other != phrase and f" {phrase} " in f" {other} "
        )
        if 100 * max(superphrase_counts, default=0) < 50 * freq:
            splits = (i for i, char in enumerate(phrase) if char == " ")
            split_counts = [
                (counts[lang, phrase[:i]], counts[lang, phrase[i + 1 :]])
                for i in splits
            ]
            scores = [
                10**6 * freq * freq // (left * right) for left, right in split_counts
            ]
            left, right = split_counts[scores.index(min(scores))]
            stats = {
                "a": freq,
                "l": left,
                "r": right,
                "n": counts[lang, ""],
                "score": min(scores),
            }
            expected.append({"lang": lang, "phrase": phrase, **stats})
    scored_df = collocations.mine(
        make_df(spark, DOCUMENTS_SCHEMA, make_corpus()), 3, 4, shard_bytes=5000
    )
    assert_same_rows(scored_df, expected)

    ranked, rank_by_lang = [], Counter()
    for row in sorted(
        expected, key=lambda row: (-row["score"], -row["a"], row["phrase"].encode())
    ):
        rank_by_lang[row["lang"]] += 1
        ranked.append({"lang": row["lang"], "rank": rank_by_lang[row["lang"]], **row})
    configure({"spark.sql.shuffle.partitions": "130"})
    assert_same_rows(
        collocations.get_top_phrases(scored_df, 7),
        [r for r in ranked if r["rank"] <= 7],
    )


def test_large_counts_score_exactly_and_ties_use_first_split(spark):
    freq = 10**14 + 1
    counts = {
        "": 9 * freq,
        "x y z": freq,
        "x": 3 * freq + 1,
        "y z": 3 * freq,
        "x y": 3 * freq + 2,
        "z": 3 * freq,
    }
    rows = [
        {"lang": "en", "phrase": p, "count": n}
        for p, n in (counts | {"y": 3 * freq + 3}).items()
    ]
    scored_df = collocations.score(
        make_df(spark, "lang string, phrase string, count long", rows)
    )
    assert values(scored_df, "phrase", "l", "score") == {
        "x y z": (3 * freq + 1, 111_111),
        "x y": (3 * freq + 1, 1_000_000),
        "y z": (3 * freq + 3, 999_999),
    }


@pytest.mark.parametrize("texts", [[], [None, "", "?!"]])
def test_input_without_words_returns_no_phrases(spark, texts):
    assert (
        collect_rows(
            collocations.get_top_phrases(collocations.mine(documents(spark, texts)), 5)
        )
        == []
    )


def test_sample_collocations_match_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    result_df = queries.mine_collocations(spark, data_dir)
    assert_same_rows(result_df, run_reference_sql("strongest_collocations", data_dir))
