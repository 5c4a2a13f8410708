"""Test positional index search and benchmark overlap against a brute-force scan."""

import random

import pytest

from signyard.llm import decontamination, joins, queries
from signyard.llm.postings import PositionalIndex, build_index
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


def occurrences(words, phrase, slop):
    """Yield (start, end) for the shortest phrase match at each start position."""
    for start in (
        pos for pos, word in enumerate(words) if phrase and word == phrase[0]
    ):
        n_matched = 0
        for pos, word in enumerate(words[start : start + len(phrase) + slop], start):
            n_matched += word == phrase[n_matched]
            if n_matched == len(phrase):
                yield start, pos + 1
                break


def reference_overlap(row, benchmark, width):
    words = split_normalized_words(row["text"])
    hit_positions = set()
    item_ids = set()
    for item in benchmark:
        item_words = split_normalized_words(item["text"])
        for offset in range(max(len(item_words) - width, 0) + 1):
            for start, end in occurrences(
                words, item_words[offset : offset + width], 0
            ):
                hit_positions.update(range(start, end))
                item_ids.add(item["item_id"])
    starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
    ends = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "contaminated": bool(hit_positions),
        "item_ids": sorted(str(item_id) for item_id in item_ids - {None}),
        "spans": [{"start": start, "end": end} for start, end in zip(starts, ends)],
    }


@pytest.mark.parametrize(("slop", "large"), [(0, False), (3, False), (1, True)])
def test_phrase_and_proximity_search_match_full_scan(
    spark, tmp_path, request, slop, large
):
    if large:
        request.getfixturevalue("as_if_large")
        request.getfixturevalue("monkeypatch").setattr(joins, "BROADCAST_KEYS", 0)
    rng = random.Random(slop)
    words = ["the", "The", "of", "b-b", "É", "é"]

    def generate_text(size):
        return " ".join(rng.choices(words, [9, 3, 4, 2, 1, 1], k=size))

    texts = [*EDGE_CASE_TEXTS, *(generate_text(size) for size in range(60))]
    phrases = [
        None,
        "",
        "?",
        "the unknown",
        "ONE",
        *(generate_text(1 + n % 6) for n in range(60)),
    ]
    build_index(documents(spark, texts).repartition(3), tmp_path / "index")
    phrases_df = make_df(
        spark, "phrase string", ({"phrase": phrase} for phrase in phrases)
    )
    expected = [
        {"doc_id": doc_id, "phrase": phrase, "start": start, "end": end}
        for doc_id, text in enumerate(texts)
        for phrase in set(phrases)
        for start, end in occurrences(
            split_normalized_words(text), split_normalized_words(phrase), slop
        )
    ]
    assert_same_rows(
        PositionalIndex(spark, tmp_path / "index").search(phrases_df, slop), expected
    )


def test_overlap_matches_reference_for_edge_case_and_duplicate_rows(spark, tmp_path):
    item_words = generate_words(1, 30)
    filler = generate_words(2, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join([*filler, *item_words[3:8], "and", *item_words[20:]]),
        ", ".join(item_words[:7] + item_words[10:15]).upper(),
        " ".join(item_words[:4]),
        "οδος İSTANBUL",
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    rows += [
        rows[11],
        {"doc_id": 11, "text": "other"},
        {"doc_id": None, "text": "One one"},
    ]
    item_texts = {
        9: " ".join(item_words),
        10: " ".join(item_words[:6]),
        3: None,
        4: "...",
        5: "ΟΔΟΣ İstanbul",
    }
    benchmark = [
        {"item_id": item_id, "text": text}
        for item_id, text in (item_texts | {None: "one"}).items()
    ]
    conflicting_cols = ("doc", "pos", "term", "words", "phrase")
    index = build_index(
        with_conflicting_columns(
            make_df(spark, DOCUMENTS_SCHEMA, rows), *conflicting_cols
        ),
        tmp_path / "index",
    )
    benchmark_df = with_conflicting_columns(
        make_df(spark, "item_id long, text string", benchmark * 2), *conflicting_cols
    )
    expected = [reference_overlap(row, benchmark, 5) for row in rows]
    assert (expected[11]["item_ids"], expected[11]["n_hit"]) == (["10", "9"], 12)
    assert_same_rows(
        decontamination.find_overlap(index, benchmark_df, width=5), expected
    )


def test_passage_with_inserted_words_is_dropped_only_with_slop(spark):
    words = generate_words(1, 10)
    texts = [
        " ".join(words),
        " ".join([*words[:5], "well", *words[5:]]),
        " ".join(words[::-1]),
        None,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "doc")
    benchmark_df = items(spark, texts[:1])
    for slop, clean_ids in [(0, [1, 2, 3]), (1, [2, 3])]:
        clean_df = decontamination.drop_contaminated(docs_df, benchmark_df, slop=slop)
        assert_same_rows(
            clean_df,
            [row for row in collect_rows(docs_df) if row["doc_id"] in clean_ids],
        )


def test_empty_tables(spark):
    non_empty, empty = ["a b"], []
    for texts, item_texts in [(empty, non_empty), (non_empty, empty)]:
        clean_df = decontamination.drop_contaminated(
            documents(spark, texts), items(spark, item_texts)
        )
        assert [row.text for row in clean_df.collect()] == texts


def test_postings_lookup_pushes_down_term_filter(spark, tmp_path, capsys):
    postings_df = build_index(documents(spark, ["a b A"]), tmp_path / "index").postings(
        "A"
    )
    postings_df.explain("formatted")
    assert "EqualTo(term," in capsys.readouterr().out
    assert sorted(row.pos for row in postings_df.collect()) == [0, 2]


def test_sample_overlap_matches_reference_sql_without_python_udfs(
    spark, monkeypatch, capsys
):
    df_class = type(spark.range(0))
    data_dir = sample_dir("sf0.01")
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or get_writer(df))
    )
    overlap_df = queries.find_benchmark_overlap(spark, data_dir)
    overlap_df.explain()
    plans = capsys.readouterr().out
    assert "Python" not in plans and "Arrow" not in plans
    assert_same_rows(overlap_df, run_reference_sql("benchmark_overlap", data_dir))
