"""Test that the streaming BPE encoder and decoder match `tokenizers` for any chunk size."""

import hashlib
import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from signyard.llm import bpe, memo, queries
from signyard.llm.vocabulary import Vocabulary, compute_lookahead, read_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import sample_dir, read_sample_rows, values

FRAGMENTS = [*"ab'sl ß÷\0.,\n1Σİé́ \x1c가中😀", "the", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = tokenizer_path(request.param)
    return Vocabulary(read_tokenizer_file(path)), Tokenizer.from_file(path)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), st.integers(1, 9))
def test_token_ids_are_independent_of_chunk_size(both, text, chunk_size):
    vocabulary, tokenizer = both
    encoder, ids = bpe.Encoder(vocabulary), []
    for start in range(0, len(text) + 1, chunk_size):
        encoder.feed(
            text[start : start + chunk_size], last=start + chunk_size > len(text)
        )
        ids += encoder.emit().tolist()
    assert ids == [*reference_token_ids(tokenizer, text), bpe.END_OF_TEXT]
    cached_ids = memo.WordCache(partial(bpe.encode_texts, vocabulary)).encode(
        pa.array([text])
    )
    assert cached_ids.to_pylist() == [ids[:-1]]


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshr", "!?-", "中文é"])
def test_encodes_long_word_in_constant_memory(both, letters):
    vocabulary, tokenizer = both
    text = "".join(random.Random(1).choices(letters, k=6000))
    encoder, ids = bpe.Encoder(vocabulary), []
    for start in range(0, len(text), 500):
        encoder.feed(text[start : start + 500])
        ids += encoder.emit().tolist()
        assert encoder.held <= vocabulary.merges.lookahead + 100
    encoder.feed("", last=True)
    assert ids + encoder.emit().tolist()[:-1] == reference_token_ids(tokenizer, text)


@pytest.mark.parametrize("passes", [0, 2])
def test_heap_fallback_matches_reference_after_any_pass(both, monkeypatch, passes):
    vocabulary, tokenizer = both
    monkeypatch.setattr("signyard.llm.vocabulary.SIDE_BY_SIDE_PASSES", passes)
    rng = random.Random(passes)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(300)]
    texts += [
        "a" * 77,
        "ab" * 40,
        "".join(generate_words(1, 900)),
        " ".join(generate_words(2, 200)),
    ]
    ids, counts = bpe.encode_texts(vocabulary, texts)
    actual = [text_ids.tolist() for text_ids in np.split(ids, counts.cumsum()[:-1])]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_lookahead_follows_longest_merge_rule_chain():
    assert compute_lookahead([["c", "d"], ["b", "c"], ["a", "b"]]) == 3
    assert compute_lookahead([["a", "b"], ["b", "c"], ["c", "d"]]) == 1
    with pytest.raises(ValueError, match="out of order"):
        compute_lookahead([["ab", "a"], ["a", "b"]])


def test_character_classes_match_reference_pre_tokenizer(both):
    vocabulary, tokenizer = both
    text = "a".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000, 3)]))
    assert len(vocabulary.pieces.findall(text)) == len(
        tokenizer.pre_tokenizer.pre_tokenize_str(text)
    )


def test_incremental_decoding_matches_reference(both):
    vocabulary, tokenizer = both
    ids = reference_token_ids(tokenizer, "中文 é 😀 <|endoftext|>") + random.Random(
        2
    ).sample(range(600), 300)
    decoder = bpe.Decoder(vocabulary)
    parts = [decoder.feed(np.array([token_id])) for token_id in [*ids, 99_999]]
    parts.append(decoder.feed(np.array([], int), last=True))
    assert "".join(parts) == tokenizer.decode(ids, skip_special_tokens=False)


def test_full_word_cache_does_not_affect_token_ids(both, monkeypatch):
    vocabulary, tokenizer = both
    for name, size in {"SLOT_BITS": 5, "POOL_IDS": 200, "WORDS_AT_ONCE": 7}.items():
        monkeypatch.setattr(memo, name, size)
    texts = [" ".join(generate_words(seed % 3, 30)) for seed in range(6)]
    actual = memo.WordCache(partial(bpe.encode_texts, vocabulary)).encode(
        pa.array(texts)
    )
    assert actual.to_pylist() == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_encodes_and_decodes_edge_case_documents(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(1, 500)) * 700]
    docs_df = with_conflicting_columns(
        documents(spark, texts).coalesce(1), "TOKEN_IDS", "decoded"
    )
    result_df = bpe.decode(bpe.encode(docs_df))
    encoded = [reference_token_ids(tokenizer, text) for text in texts]
    expected = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in encoded
    ]
    assert values(result_df, "doc_id", "token_ids", "decoded") == dict(
        enumerate(expected)
    )
    assert len(result_df.columns) == len(docs_df.columns)


def test_readable_decoding_skips_null_and_unknown_ids(spark):
    ids = reference_token_ids(Tokenizer.from_file(tokenizer_path()), "Café 中")
    id_lists = [ids, None, [], [None, -1, *ids, 10**6]]
    tokens_df = spark.createDataFrame(
        enumerate(id_lists), "k int, token_ids array<int>"
    )
    decoded = values(bpe.decode(tokens_df.coalesce(1), readable=True), "k", "decoded")
    assert decoded == {0: "café 中 ", 1: "", 2: "", 3: "café 中 "}


def test_empty_input_returns_no_rows(spark):
    assert bpe.round_trip(documents(spark, [])).collect() == []


def test_sample_digests_match_reference(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    data_dir = sample_dir("sf0.001")
    expected = {}
    for row in read_sample_rows(data_dir, "documents"):
        ids = reference_token_ids(tokenizer, row["text"])
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected[row["doc_id"]] = len(ids), *(
            hashlib.sha256(t.encode()).hexdigest() for t in texts
        )
    result_df = queries.bpe_round_trip(spark, data_dir)
    assert (
        values(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
