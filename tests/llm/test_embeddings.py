"""Test that the range join finds exactly the same links as a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from signyard.llm import embeddings, pivots, queries, tiles
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.support import (
    make_df,
    reference_connected_components,
    collect_rows,
    sample_dir,
    read_sample_rows,
    values,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 3,
    [1, None, 0],
    [1, math.nan, 0],
    [math.inf, 0, 0],
]


def is_close(a, b):
    if a in INVALID_VECTORS or b in INVALID_VECTORS or len(a) != len(b):
        return False
    return math.sumprod(a, b) / math.hypot(*a) / math.hypot(*b) >= 0.9


@pytest.mark.parametrize("length", [3, 64])
def test_links_and_components_match_brute_force(spark, monkeypatch, length):
    monkeypatch.setattr(embeddings, "BLOCK_COMPONENTS", 25 * embeddings.VECTOR_WEIGHT)
    rng = np.random.default_rng(length)
    points = rng.normal(size=(12, length)).repeat(20, axis=0) + rng.normal(
        0, 0.33, (240, length)
    )
    # Pairs just above and below the threshold, too close to distinguish in single precision.
    angles = math.acos(0.9) + np.linspace(-3e-7, 3e-7, 7)
    near_threshold = [
        [1.0, 0.0],
        *np.float32([np.cos(angles), np.sin(angles)]).T.tolist(),
    ]
    points = points.astype(np.float32).tolist()
    vectors = [
        *points,
        *near_threshold,
        *[points[0]] * 5,
        [2.0**100 * x for x in points[1]],
        *INVALID_VECTORS * 2,
    ]
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        ({"vec_id": k, "embedding": v} for k, v in enumerate(vectors)),
    )
    vectors_df = with_conflicting_columns(vectors_df, "digest", "cell", "kept")
    result_df = embeddings.link_similar_vectors(vectors_df, 0.9, cell_vectors=20)
    assert values(result_df, "vec_id", "n_links", "component_id", "kept") == {
        vec_id: (n_links, component_id, vec_id == component_id)
        for vec_id, (n_links, component_id) in brute_force_components(
            vectors, is_close
        ).items()
    }


def test_vectors_far_from_cell_boundary_are_not_replicated():
    home_cells, cell_mask = pivots.needed_cells(
        np.array([[1, 0, 0], [0.8, 0, 0.6]]), np.eye(3), 0.45
    )
    assert home_cells.tolist() == [0, 0]
    assert cell_mask.tolist() == [[True, False, False], [True, False, True]]


def test_vector_is_not_replicated_to_cell_with_no_members_in_range():
    extents = np.array([0.7, 0.7, 0.3])
    _, cell_mask = pivots.needed_cells(
        np.array([[0.8, 0, 0.6]]), np.eye(3), 0.45, extents
    )
    assert cell_mask.tolist() == [[True, False, False]]


def check_join_and_measure_replication(
    spark, monkeypatch, points, threshold=0.9, **options
):
    """Assert that the join matches brute force and return the mean number of tiles per vector."""
    row_counts = []

    def link_tiles_spy(tiled_df, *args):
        row_counts.append(tiled_df.count())
        return tiles.link_tiles(tiled_df, *args)

    monkeypatch.setattr(embeddings, "link_tiles", link_tiles_spy)
    points = points.astype(np.float32).astype(np.float64)
    vectors_df = spark.createDataFrame(enumerate(points.tolist()), VECTORS_SCHEMA)
    result_df = embeddings.link_similar_vectors(vectors_df, threshold, **options)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    is_link = unit_vectors @ unit_vectors.T >= threshold
    component_ids = reference_connected_components(
        range(len(points)), np.argwhere(is_link).tolist()
    )
    expected = {
        i: (n_links - 1, component_ids[i])
        for i, n_links in enumerate(is_link.sum(axis=1))
    }
    assert values(result_df, "vec_id", "n_links", "component_id") == expected
    return sum(row_counts) / len(points)


@pytest.mark.parametrize("clusters", [10, 40])
def test_replication_stays_low_as_clustered_input_grows(spark, monkeypatch, clusters):
    monkeypatch.setattr(embeddings, "BLOCK_COMPONENTS", 100 * embeddings.VECTOR_WEIGHT)
    rng = np.random.default_rng(clusters)
    points = rng.normal(rng.normal(size=(clusters, 64)).repeat(50, axis=0), 0.35)
    assert (
        check_join_and_measure_replication(spark, monkeypatch, points, cell_vectors=25)
        <= 1.2
    )


def test_uses_few_cells_when_pivot_pruning_is_ineffective(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_COMPONENTS", 300 * embeddings.VECTOR_WEIGHT)
    rng = np.random.default_rng(1)
    points = rng.normal(rng.normal(size=(600, 64)).repeat(2, axis=0), 0.33)
    # Four blocks need four copies per vector; replicating to half of the 62 allowed cells needs 31.
    assert (
        check_join_and_measure_replication(spark, monkeypatch, points, cell_vectors=20)
        <= 5.5
    )


@pytest.mark.parametrize("threshold", [-0.5, 0.995])
def test_finds_all_links_for_vectors_outside_small_sample(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(embeddings, "BLOCK_COMPONENTS", 300 * embeddings.VECTOR_WEIGHT)
    points = np.random.default_rng(2).normal(size=(900, 3))
    options = {"cell_vectors": 50, "sample_components": 16 * embeddings.VECTOR_WEIGHT}
    check_join_and_measure_replication(spark, monkeypatch, points, threshold, **options)


def test_null_and_duplicate_ids_are_treated_as_separate_vectors(spark):
    rows = [(4, [1, 0]), (4, [1, 0]), (None, [1, 0.1]), (None, [0, 1])]
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        ({"vec_id": vec_id, "embedding": v} for vec_id, v in rows),
    )
    actual = [
        tuple(row.values())
        for row in collect_rows(embeddings.link_similar_vectors(vectors_df))
    ]
    expected = [
        (4, 2, 4, True),
        (4, 2, 4, True),
        (None, 0, None, True),
        (None, 2, 4, False),
    ]
    assert sorted(actual, key=repr) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        embeddings.link_similar_vectors(make_df(spark, VECTORS_SCHEMA, [])).collect()
        == []
    )


def test_sample_components_match_brute_force(spark):
    data_dir = sample_dir("sf0.01")
    rows = read_sample_rows(data_dir, "embeddings")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = reference_connected_components(
        ids, ids[np.argwhere(vectors @ vectors.T >= 0.9)]
    )
    components_df = queries.link_similar_embeddings(spark, data_dir)
    assert values(components_df, "vec_id", "component_id") == expected
