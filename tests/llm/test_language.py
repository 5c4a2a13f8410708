"""Test GRU gradient correctness and language identification on unseen documents."""

import copy
import zlib

import numpy as np
import pyarrow as pa
import pytest

from signyard.llm import gru, language, queries
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, sample_dir, read_sample_rows, values

# Alphabets of two synthetic test languages.
LETTERS = {"north": "aeikstnr", "south": "aeoéñmlu"}


def generate_text(lang, seed, n_words=20):
    return " ".join(generate_words(seed, n_words, LETTERS[lang]))


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [
        {"lang": lang, "text": generate_text(lang, seed)}
        for lang in LETTERS
        for seed in range(30)
    ]
    invalid_rows = [
        {"text": "no label"},
        {"lang": "mute"},
        {"lang": "digits", "text": "123"},
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows + rows[:5] + invalid_rows)


@pytest.fixture(scope="module")
def model(lessons):
    return language.train(with_conflicting_columns(lessons, "lot", "turn"), steps=30)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.ByteTagger(labels=3, units=2, rng=rng)
    for name, weight in vars(network).items():
        setattr(network, name, weight.astype(np.float64))
    windows = rng.integers(3, size=(6, 4))
    labels = np.array([0, 1, 2, 1])
    windows[3:, 1] = gru.PAD

    def compute_loss():
        label_probs = network.probabilities(windows)[:, labels, np.arange(4)]
        return -np.log(label_probs[windows != gru.PAD]).mean()

    for weight, gradient in zip(network.weights, network.gradients(windows, labels)):
        delta = 1e-7 * rng.normal(size=weight.shape)
        loss_before = compute_loss()
        weight += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=0
        )


def test_forward_pass_matches_reference_gru_on_single_window():
    network = gru.ByteTagger(3, 4, np.random.default_rng(1))
    window = list("añb".encode())

    def iter_logits(direction, symbols):
        state = np.zeros(4)
        for symbol in symbols:
            input_proj = network.inputs[:, symbol + direction * (gru.PAD + 1)]
            hidden_proj = state @ network.recurrent[:, direction]
            update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield network.outputs[direction] @ state

    logits = (
        np.array(list(iter_logits(0, window)))
        + list(iter_logits(1, window[::-1]))[::-1]
    )
    actual = network.probabilities(np.array([[*window, gru.PAD]]).T)[:-1, :, 0]
    assert actual == pytest.approx(
        np.exp(logits) / np.exp(logits).sum(1, keepdims=True), abs=1e-5
    )


def test_ties_resolve_to_first_language(model):
    uniform_model = copy.deepcopy(model)
    uniform_model.network.outputs[:] = uniform_model.network.bias[:] = 0
    langs, scores = uniform_model.predict(pa.array([generate_text("south", 0)]))
    assert (langs.to_pylist(), scores.tolist()) == (["north"], [0.5])


def test_training_covers_all_parts_of_long_text(spark):
    parts = [
        " ".join(generate_words(0, 20_000, letters))
        for letters in ("abcdef", "ghijkl", "mnopqr")
    ]
    model = language.train(documents(spark, [" ".join(parts)], lang="xx"))
    *seen, unseen, too_short = model.surprise(pa.array([*parts, "stuvwxyz", "z"]))
    assert max(seen) < 5 and unseen == 8 and too_short == 0


def test_predicts_expected_language_for_edge_case_texts(spark, model):
    mixed_text = generate_text("north", 1, 2000) + generate_text("south", 2, 20_000)
    expected = {
        None: "und",
        "": "und",
        " 12 !? 😀": "und",
        "ñé": "south",
        mixed_text: "south",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*expected] * 2, lang="north"), "score", "lang_pred"
    )
    predictions = collect_rows(language.predict_language(docs_df, model))
    assert len(predictions) == 2 * len(expected)
    for row in predictions:
        assert row["lang_pred"] == expected[row["text"]]
        assert (
            row["score"] == 0 if row["lang_pred"] == "und" else 0.5 < row["score"] <= 1
        )


def test_language_spans_cover_entire_text(spark, model):
    first = generate_text("north", 100)
    second = generate_text("south", 101)
    docs_df = documents(spark, [f"{first} {second}", None])
    spans_by_doc = values(
        language.label_language_spans(docs_df, model), "doc_id", "stretches"
    )
    assert [span["lang"] for span in spans_by_doc[0]] == ["north", "south"]
    assert spans_by_doc[0][1]["start"] == pytest.approx(len(first), abs=12)
    assert (
        spans_by_doc[0][1]["end"] == len(f"{first} {second}".encode())
        and spans_by_doc[1] == []
    )


def test_results_are_independent_of_partitioning_and_batching(lessons, model):
    retrained_model = language.train(lessons.repartition(5), steps=30)
    assert all(
        map(np.array_equal, retrained_model.network.weights, model.network.weights)
    )
    texts = pa.array([generate_text("north", 7, 3), generate_text("south", 8, 50)])
    assert model.predict(texts)[1][1] == pytest.approx(
        model.predict(texts[1:])[1][0], abs=1e-4
    )


def test_untrained_model_predicts_und_and_accepts_any_text_with_letters(spark):
    untrained_model = language.train(documents(spark, []))
    assert (
        language.predict_language(documents(spark, []), untrained_model).collect() == []
    )
    result_df = language.predict_language(
        documents(spark, ["word", "1"]), untrained_model
    )
    result_df = result_df.withColumn("accepted", language.is_accepted(untrained_model))
    assert values(result_df, "doc_id", "lang_pred", "accepted") == {
        0: ("und", True),
        1: ("und", False),
    }


def test_identifies_language_of_held_out_sample_documents(spark):
    data_dir = sample_dir("sf0.01")
    predictions = values(
        queries.identify_languages(spark, data_dir), "doc_id", "held_out", "lang_pred"
    )
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(data_dir, "documents")
    }
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert {
        doc_id for doc_id, (is_held_out, _) in predictions.items() if is_held_out
    } == held_out
    assert (
        np.mean([predictions[doc_id][1] == labels[doc_id] for doc_id in held_out])
        >= 0.98
    )
