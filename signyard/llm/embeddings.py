"""Find near-duplicate embeddings with an exact range join in the metric space of unit vectors.

A cosine similarity of at least ``t`` equals a distance of at most ``sqrt(2 - 2t)``. Pivots are
fitted on a sample, and each vector is assigned to the Voronoi cell of its nearest pivot (its home
cell). It is also replicated to the cells that the triangle inequality cannot prune, in only one
direction per pair of cells. Each cell is then joined independently, comparing only vectors at a
similar distance from its pivot.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.llm import pivots
from signyard.llm.batches import to_list_array, with_computed_columns
from signyard.llm.joins import compute_digest
from signyard.llm.tiles import (
    Comparator,
    assign_clusters,
    deduplicate_by_digest,
    assign_tiles,
    link_tiles,
    extract_ordered_pairs,
)
from signyard.operators.groups import salted_lookup
from signyard.sources.workspace import materialize

CELL_VECTORS = 4096
# Sample size limits: max total components (32 MB), and min and max vectors per pivot.
SAMPLE_COMPONENTS = 1 << 22
FEWEST_PER_PIVOT, MOST_PER_PIVOT = 4, 256
# Target components per tile block. Each vector counts as at least VECTOR_WEIGHT components.
BLOCK_COMPONENTS = 1 << 20
VECTOR_WEIGHT = 64

# Maps unit vectors and pivots to a value and a cell membership mask for each vector.
Placement = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def link_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    cell_vectors: int = CELL_VECTORS,
    sample_components: int = SAMPLE_COMPONENTS,
) -> DataFrame:
    """Cluster similar vectors, returning ``n_links``, ``component_id`` and ``kept`` for each.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the lowest id in the connected component. Vectors that are null, empty, all
    zero, or contain a null or non-finite value are never linked, nor are vectors of different
    dimensions.

    At most about one pivot per ``cell_vectors`` distinct vectors is fitted, on a sample of at most
    ``sample_components`` values. Pivots affect performance but never the result.

    Every row counts as a vector, even if its embedding or id is a duplicate. A vector with a null
    id is linked normally but never labels a component. Other columns are ignored, and empty input
    returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    is_usable = F.expr(
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
        " AND exists(embedding, x -> x <> 0)"
    )
    digest = F.when(is_usable, compute_digest(F.col("embedding").cast("string")))
    hashed = vectors.select(
        F.col("vec_id").cast("long"), "embedding", digest.alias("digest")
    )
    hashed = materialize(hashed)
    usable = hashed.filter("digest IS NOT NULL")
    radius = np.sqrt(2 - 2 * threshold)
    broadcast = hashed.sparkSession.sparkContext.broadcast
    pivots_bc = broadcast(_fit_pivots(usable, radius, cell_vectors, sample_components))
    find_candidate_cells = partial(
        pivots.needed_cells,
        radius=radius,
        extents=_compute_cell_radii(usable, pivots_bc),
    )
    unique_vectors = with_computed_columns(
        deduplicate_by_digest(usable, "vec_id", "embedding"),
        F.col("embedding"),
        lambda batch: _assign_cells(batch, pivots_bc.value, find_candidate_cells),
        "home_cell int, cells array<int>",
    )
    unique_vectors = materialize(unique_vectors)

    cell_members = unique_vectors.withColumn("centre", F.explode("cells")).select(
        F.concat_ws(":", F.size("embedding"), "centre").alias("cell"),
        (F.col("centre") == F.col("home_cell")).alias("home"),
        F.greatest(F.size("embedding"), F.lit(VECTOR_WEIGHT)).alias("weight"),
        *("centre", "node", "first_id", "copies", "embedding"),
    )
    tiled = assign_tiles(cell_members, BLOCK_COMPONENTS, guests_apart=True)
    links = link_tiles(
        tiled, lambda tile: _build_comparator(tile, pivots_bc.value, threshold), 128
    )
    clusters = assign_clusters(
        unique_vectors.select("digest", "node", "first_id", "copies"), links
    )
    return salted_lookup(
        hashed.drop("embedding"), clusters, ["digest"], ["vec_id"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )


def _fit_pivots(
    usable: DataFrame, radius: float, cell_vectors: int, sample_components: int
) -> np.ndarray:
    """Fit pivots for the most common dimension on distinct vectors sampled in digest order."""
    distinct = usable.select("digest", F.size("embedding").alias("length")).distinct()
    most_common = (
        distinct.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    )
    if most_common is None:
        return np.ones((1, 1))
    dim, n_vectors = most_common
    weight = max(dim, VECTOR_WEIGHT)
    max_samples = max(sample_components // weight, 1)
    max_pivots = max(
        min(n_vectors // cell_vectors + 2, max_samples // FEWEST_PER_PIVOT), 1
    )
    sample_digests = distinct.filter(F.col("length") == dim).orderBy("digest")
    sample_digests = sample_digests.limit(min(max_pivots * MOST_PER_PIVOT, max_samples))
    sample_df = usable.join(
        F.broadcast(sample_digests), "digest", "left_semi"
    ).dropDuplicates(["digest"])
    sample = _l2_normalize(
        _to_scaled_matrix(
            sample_df.toArrow().sort_by("digest")["embedding"].combine_chunks()
        )
    )
    return pivots.fit(sample, max_pivots, radius, n_vectors, BLOCK_COMPONENTS / weight)


def _compute_cell_radii(usable: DataFrame, pivots_bc: Broadcast) -> np.ndarray:
    """Compute the maximum angle from each pivot to a member of its cell, over all vectors."""
    assigned = with_computed_columns(
        usable,
        F.col("embedding"),
        lambda batch: _assign_cells(batch, pivots_bc.value, pivots.nearest_cells),
        "angle double, cells array<int>",
    )
    max_angles = (
        assigned.select(F.explode("cells").alias("cell"), "angle")
        .groupBy("cell")
        .max("angle")
    )
    radii = np.zeros(len(pivots_bc.value))
    for cell, angle in max_angles.collect():
        radii[cell] = angle
    return radii


def _assign_cells(
    vectors: pa.ListArray, pivot_vectors: np.ndarray, place: Placement
) -> Sequence:
    """Return each vector's value and list of cells, as computed by ``place``.

    Vectors whose dimension differs from that of the pivots get value 0 and cell 0.
    """
    matches_dim = vectors.value_lengths().to_numpy() == pivot_vectors.shape[1]
    values = np.zeros(len(vectors))
    rows = [np.flatnonzero(~matches_dim)]
    cells = [np.zeros(len(rows[0]), int)]
    for batch_rows in pivots.iter_row_batches(
        np.flatnonzero(matches_dim), pivot_vectors
    ):
        values[batch_rows], cell_mask = place(
            _l2_normalize(_to_scaled_matrix(vectors.take(batch_rows))), pivot_vectors
        )
        row_indices, cell_indices = np.nonzero(cell_mask)
        rows.append(batch_rows[row_indices])
        cells.append(cell_indices)
    rows = np.concatenate(rows)
    cells_by_row = np.concatenate(cells)[np.argsort(rows, kind="stable")]
    return values, to_list_array(
        cells_by_row, np.bincount(rows, minlength=len(vectors))
    )


def _build_comparator(
    tile: pa.RecordBatch, pivot_vectors: np.ndarray, threshold: float
) -> Comparator:
    """Build a tile comparator, sorting each section by pivot angle so candidates are contiguous."""
    vectors = _to_scaled_matrix(tile["embedding"])
    sections = tile["section"].to_numpy()
    has_pivot = vectors.shape[1] == pivot_vectors.shape[1]
    pivot = (
        pivot_vectors[tile["centre"][0].as_py()]
        if has_pivot
        else _l2_normalize(vectors[:1])[0]
    )
    angles = pivots.safe_arccos(_l2_normalize(vectors) @ pivot)
    order = np.lexsort((angles, sections))
    angles, find_similar_pairs = angles[order], _build_cosine_comparator(
        vectors[order], threshold
    )
    section_bounds = [0, *np.flatnonzero(np.diff(sections)) + 1, len(tile)]
    max_angle = pivots.max_angle_for_radius(np.sqrt(2 - 2 * threshold))

    def compare(rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
        angle_range = angles[rows].min() - max_angle, angles[rows].max() + max_angle
        matches = [np.empty((2, 0), int)]
        for start, end in pairwise(section_bounds):
            lo, hi = start + np.searchsorted(angles[start:end], angle_range)
            if (lo := max(lo, columns.start)) < (hi := min(hi, columns.stop)):
                matches.append(np.stack(find_similar_pairs(rows, slice(lo, hi))))
        pairs = order[np.hstack(matches)]
        return pairs.min(axis=0), pairs.max(axis=0)

    return compare


def _build_cosine_comparator(vectors: np.ndarray, threshold: float) -> Comparator:
    norms = np.linalg.norm(vectors, axis=1)
    normalized_f32 = _l2_normalize(vectors).astype(np.float32)
    # Single precision is sufficient unless a pair is within its rounding error of the threshold.
    tolerance = 2 * (vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)

    def compare(rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
        cosines = normalized_f32[rows] @ normalized_f32[columns].T
        left, right = extract_ordered_pairs(
            cosines >= threshold - tolerance, rows, columns
        )
        if (
            cosines[left - rows.start, right - columns.start] >= threshold + tolerance
        ).all():
            return left, right
        cosines = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        )
        return extract_ordered_pairs(cosines >= threshold, rows, columns)

    return compare


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
