"""Wavelet shards round-trip tokens losslessly and support exact counts and lookups."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from signyard.llm import queries, token_shards, wavelet
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, sample_dir, read_sample_rows, values


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize(
    ("count", "highest"), [(0, 1), (1, 1), (128, 3), (999, 300), (99, 2**17)]
)
def test_shard_queries_match_reference_array(monkeypatch, count, highest):
    monkeypatch.setattr(wavelet, "BLOCK_BITS", 64)
    ids = np.random.default_rng(count).integers(highest, size=count)
    buffer = io.BytesIO()
    writer = wavelet.ShardWriter()
    writer.add(7, ids[:5])
    writer.add(None, ids[5:])
    writer.write(buffer)
    shard = wavelet.Shard(io.BytesIO(buffer.getvalue()))
    assert shard.doc_ids.to_pylist() == [7, None]
    assert (
        shard.tokens().tolist()
        == shard.access(np.arange(count)).tolist()
        == ids.tolist()
    )
    for token in {-1, 0, 2, 10**6, *ids[:5].tolist()}:
        positions = [
            position for batch in shard.occurrences(token) for position in batch
        ]
        assert positions == np.flatnonzero(ids == token).tolist()
        assert shard.count(token) == len(positions)
        assert shard.count(token, end=count // 2) == (ids[: count // 2] == token).sum()
    with pytest.raises(IndexError):
        shard.access([count])


def test_edge_case_documents_are_stored_in_order_and_searchable(
    spark, tmp_path, ids_of, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (50, "a tie"),
        (50, "b tie"),
        (50, "b tie"),
        (None, "one"),
    ]
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        ({"doc_id": doc_id, "text": text} for doc_id, text in reversed(rows)),
    )
    docs = with_conflicting_columns(docs, "start", "ids", "file")
    path = str(tmp_path / "store")
    store = token_shards.write_shards(docs, path, end_id=2, shard_tokens=20)

    encoded = [ids_of(text) for _, text in rows]
    starts = [0, *accumulate(map(len, encoded))]
    stored_rows = collect_rows(store.documents().orderBy("start"))
    assert [tuple(row.values()) for row in stored_rows] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, encoded)
    ]
    assert (
        len(list((tmp_path / "store").glob("*.wavelet"))) == store.manifest.count() > 3
    )

    corpus_tokens, (query_token, _) = [id_ for ids in encoded for id_ in ids], ids_of(
        "one"
    )
    token_slice = values(store.tokens_at(5, 90), "position", "token_id")
    assert token_slice == dict(enumerate(corpus_tokens[5:90], 5))
    counts = values(store.counts([2, query_token, 49_000]), "token_id", "occurrences")
    assert counts == {2: corpus_tokens.count(2), query_token: 3, 49_000: 0}
    assert values(store.occurrences(query_token), "doc_id", "offset") == {
        0: 0,
        6: 0,
        None: 0,
    }
    with pytest.raises(FileExistsError):
        token_shards.write_shards(docs, path, end_id=2)


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = token_shards.write_shards(
        documents(spark, []), str(tmp_path / "store"), end_id=2
    )
    assert store.documents().collect() == []


def test_sample_checksums_match_reference_tokenizer(spark, ids_of):
    data_dir = sample_dir("sf0.001")
    expected = {}
    start = 0
    for row in sorted(
        read_sample_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(ids_of(row["text"]), "<u4")
        expected[row["doc_id"]] = start, len(ids), zlib.crc32(ids)
        start += len(ids)
    result = queries.write_token_shards(spark, data_dir)
    assert values(result, "doc_id", "start", "n_tokens", "ids_crc32") == expected
