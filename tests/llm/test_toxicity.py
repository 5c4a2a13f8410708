"""The classifier chain flags unseen toxic documents, and later links use earlier predictions."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from signyard.llm import queries, toxicity
from signyard.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, sample_dir, read_sample_rows, values

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def chain(spark):
    # Synthetic training data: "zonk" is an insult and "qwup" is a threat.
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(400):
        insult = rng.random() < 0.2
        threat = rng.random() < 0.1
        texts.append(
            " ".join(generate_words(doc_id, 15) + ["zonk"] * insult + ["qwup"] * threat)
        )
        toxic = int(insult or threat) if doc_id % 2 else None
        labels.append(
            {
                "doc_id": doc_id,
                "insult": int(insult),
                "threat": int(threat),
                "toxic": toxic,
            }
        )
    labels += [
        *labels[:20],
        {"toxic": 1},
        {"doc_id": 400, "toxic": 0},
        {"doc_id": 999, "toxic": 1},
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, None]), "lot", "weight", "features"
    )
    return toxicity.train(
        docs.union(docs), make_df(spark, LABELS_SCHEMA, labels), CATEGORIES
    )


def test_classifies_edge_case_texts(spark, chain):
    expected = {
        None: (False, False, False),
        "": (False, False, False),
        "a kind word": (False, False, False),
        "you “ZONK”!": (True, False, True),
        "calm " * 500_000 + "qwup": (False, True, True),
    }
    docs = with_conflicting_columns(documents(spark, expected), "toxic_score", "toxic")
    assert values(toxicity.classify(docs, chain), "text", *CATEGORIES) == expected


def test_later_link_uses_earlier_predictions(chain):
    _, insult_weight, threat_weight = chain.links["toxic"].chain_weights
    assert insult_weight > 1 and threat_weight > 1


def test_overfitted_link_does_not_leak_labels_downstream(monkeypatch):
    monkeypatch.setattr(toxicity, "MIN_EVIDENCE", 0)
    # Each pair of examples shares a random label, a feature unique to the pair, and a fold.
    pair_ids = np.tile(np.arange(400), 2)
    labels = np.random.default_rng(0).integers(2, size=400)[pair_ids].astype(float)
    features = toxicity.Features(np.arange(800), pair_ids, 800)
    link_inputs = []
    fit_link = toxicity._fit_link
    monkeypatch.setattr(
        toxicity,
        "_fit_link",
        lambda *args: link_inputs.append(args[1]) or fit_link(*args),
    )
    chain = toxicity.fit_chain(
        features, {"first": labels, "second": labels}, np.ones(800), folds=4
    )
    in_sample_scores = chain.links["first"].probabilities(features, np.ones((800, 1)))
    assert np.corrcoef(in_sample_scores, labels)[0, 1] > 0.9
    assert abs(np.corrcoef(link_inputs[-1][:, 1], labels)[0, 1]) < 0.2


def test_chain_trained_without_labels_flags_nothing(spark):
    empty_chain = toxicity.train(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, []), CATEGORIES
    )
    assert toxicity.classify(documents(spark, []), empty_chain).collect() == []
    assert not toxicity.classify(documents(spark, ["zonk"]), empty_chain).first().toxic


@pytest.fixture(scope="module")
def sample_verdicts(spark):
    """Return a chain trained on two thirds of the labelled sample and its held-out predictions."""
    data_dir = sample_dir("sf0.1")
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    labels = labels.selectExpr("doc_id", "1 - quality AS spam", "toxic")
    chain = toxicity.train(docs, labels.where("doc_id % 3 <> 0"), ["spam", "toxic"])
    held_out = labels.where("doc_id % 3 = 0").toDF("doc_id", "junk", "truth")
    classified = toxicity.classify(docs.join(held_out, "doc_id"), chain)
    return chain, classified.orderBy("doc_id").toPandas()


def test_held_out_recall_and_false_positive_rate(sample_verdicts):
    _, predictions = sample_verdicts
    # Some spam documents are labelled toxic but contain no toxic words, so full recall is impossible.
    assert predictions.query("truth == 1 and junk == 0")["toxic"].mean() >= 0.9
    assert predictions.query("truth == 1")["toxic"].mean() >= 0.8
    assert predictions.query("truth == 0")["toxic"].mean() <= 0.01


@pytest.mark.parametrize("words", [20_000, 100_000])
def test_detects_toxic_passages_in_long_texts_without_false_positives(
    sample_verdicts, words
):
    chain, predictions = sample_verdicts
    clean_texts = predictions.query("truth == 0 and not toxic")["text"].tolist()
    toxic_passages = predictions.query("truth == 1 and junk == 0 and toxic")[
        "text"
    ].tolist()
    rng = random.Random(0)
    sample_size = words * len(clean_texts) // sum(len(t.split()) for t in clean_texts)
    false_positives = true_positives = 0
    for _ in range(100):
        text = "\n".join(rng.sample(clean_texts, sample_size))
        _, scores = chain.predict(
            pa.array([text, f"{text}\n{rng.choice(toxic_passages)}"])
        )
        false_positives = false_positives + (scores[0] >= 0.5)
        true_positives = true_positives + (scores[1] >= 0.5)
    assert false_positives == 0 and true_positives >= 90


def test_scores_match_reference_implementation(sample_verdicts):
    chain, predictions = sample_verdicts

    def hash_features(word):
        normalized = word.lower().strip(toxicity.PUNCTUATION)
        return (
            xxh3_64_intdigest(f.encode()) >> 33
            for f in (normalized, normalized[:5], normalized[:7], word[-2:])
        )

    def reference_scores(text):
        words = split_words(text)
        windows = []
        chain_inputs = [1.0]
        for remaining_windows in range(
            math.ceil(len(words) / toxicity.WINDOW_WORDS), 0, -1
        ):
            window_words, words = (
                words[: len(words) // remaining_windows],
                words[len(words) // remaining_windows :],
            )
            windows.append(
                {feature for word in window_words for feature in hash_features(word)}
            )
        for link in chain.links.values():
            weights = dict(zip(link.cues, link.cue_weights))
            window_logits = (
                sum(weights.get(feature, 0) for feature in window) for window in windows
            )
            active_odds = [math.exp(logit) for logit in window_logits if logit]
            pooled_odds = max(
                sum(active_odds) / math.sqrt(len(active_odds) * len(windows) or 1), 1
            )
            odds = pooled_odds * math.exp(np.dot(chain_inputs, link.chain_weights))
            chain_inputs.append(odds / (1 + odds))
        return chain_inputs[1:]

    texts = [*filter(None, EDGE_CASE_TEXTS), *predictions["text"][:200]]
    actual = np.transpose(chain.predict(pa.array(texts)))
    assert actual == pytest.approx(
        np.array(list(map(reference_scores, texts))), abs=1e-6
    )


def test_link_feature_count_is_not_capped():
    feature_ids = np.arange(30_000) % 3000
    features = toxicity.Features(np.arange(30_000), feature_ids, 30_000)
    labels = (feature_ids < 1200) * 1.0
    chain = toxicity.fit_chain(features, {"toxic": labels}, np.ones(30_000), folds=2)
    assert sorted(chain.links["toxic"].cues) == list(range(1200))


def test_duplicate_rows_are_preserved_and_threshold_is_inclusive(spark, chain):
    docs = documents(spark, ["zonk"])
    score = toxicity.classify(docs, chain).first().threat_score
    assert [
        r.threat for r in toxicity.classify(docs.union(docs), chain, score).collect()
    ] == [1, 1]


def test_sample_job_predictions_match_labels(spark):
    data_dir = sample_dir("sf0.01")
    predictions = values(
        queries.flag_toxic_documents(spark, data_dir), "doc_id", "toxic"
    )
    assert len(predictions) == len(read_sample_rows(data_dir, "documents"))
    is_correct = [
        predictions[row["doc_id"]] == row["toxic"]
        for row in read_sample_rows(data_dir, "labels")
    ]
    assert np.mean(is_correct) >= 0.95
