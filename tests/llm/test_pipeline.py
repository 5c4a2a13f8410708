"""Each corpus pipeline stage processes the output of the previous stage."""

import base64
import random
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from signyard.sources.workspace import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_words,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, sample_dir, read_sample_rows, values


def test_each_stage_produces_expected_output(spark):
    # Synthetic corpus with one kind of invalid document for each filter.
    clean = {doc_id: " ".join(generate_words(doc_id, 80)) for doc_id in range(60)}
    no_language = {100: None, 101: "", 102: "1 2 3 4 5 6 7 8 9 10 11"}
    low_quality = {110: "too short", 111: "order it soon or lose " * 30}
    duplicates = {120: clean[1], 121: clean[2] + " more"}
    texts = clean | no_language | low_quality | duplicates
    languages = ["xx", None]
    sources = ["a", "b", None]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": languages[doc_id % 2],
            "source": sources[doc_id % 3],
        }
        for doc_id, text in texts.items()
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows + rows[:1])
    columns, stage_counts = docs.columns, []
    docs = with_conflicting_columns(docs, "score", "kept", "size", "copies", "digest")
    for _, stage in corpus_pipeline.STAGES:
        assert not stage_counts or docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        stage_counts.append(Counter(row["doc_id"] for row in collect_rows(docs)))

    language_filtered, quality_filtered, deduplicated, mixed, encoded = stage_counts
    assert language_filtered.keys() == texts.keys() - no_language.keys()
    assert quality_filtered.keys() == clean.keys() | duplicates.keys()
    assert deduplicated == Counter(clean.keys())
    assert mixed.total() == 90 and {mixed[doc_id] for doc_id in clean} == {0, 1, 2}
    assert encoded == mixed
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for row in collect_rows(docs):
        assert row["token_ids"] == tokenizer.encode(clean[row["doc_id"]]).ids


def test_drops_unknown_languages_and_infers_missing_labels(spark, tmp_path):
    # Synthetic inputs: four unseen scripts, random bytes and a very long text.
    scripts = [
        "абвгдежзиклмнопрст",
        "的一是不了人我在有他这中",
        "ابتثجحخدذرزسش",
        "कखगघचछजझटठडढ",
    ]
    unknown_language_texts = [
        " ".join(generate_words(0, 200, letters)) for letters in scripts
    ]
    unknown_language_texts.append(
        base64.encodebytes(random.Random(0).randbytes(2000)).decode()
    )
    rows = read_sample_rows(sample_dir("sf0.01"), "documents")
    english_words = [
        word for row in rows if row["lang"] == "en" for word in row["text"].split()
    ]
    long_text = " ".join(random.Random(0).sample(english_words, 150_000))
    rows.append({"doc_id": 3_000_000, "text": long_text, "lang": "en", "source": "a"})
    held_out_labels = {
        row["doc_id"]: row.pop("lang") for row in rows if row["doc_id"] % 3 == 0
    }
    rows += [
        {"doc_id": -i, "text": text}
        for i, text in enumerate(unknown_language_texts, start=1)
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)

    lang_by_id = values(
        corpus_pipeline.identify_language(spark, docs, ""), "doc_id", "lang"
    )
    assert min(lang_by_id) == 0
    assert sum(
        lang_by_id.get(doc_id) == lang for doc_id, lang in held_out_labels.items()
    ) >= 0.98 * len(held_out_labels)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    encoded = collect_rows(corpus_pipeline.run(spark, str(tmp_path)).drop("token_ids"))
    assert all(row["lang"] == lang_by_id[row["doc_id"]] for row in encoded)
    assert max(row["n_tokens"] for row in encoded) > 150_000


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
