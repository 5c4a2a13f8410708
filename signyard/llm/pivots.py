"""Pivot-based partitioning of unit vectors into cells, with cell pruning for similarity joins.

Each vector is assigned to the cell of its nearest pivot. By the triangle inequality, it has no
neighbor in another cell if it is too far from the hyperplane bisecting the two pivots, or from the
spherical cap around that cell's pivot that bounds all its members. The angle of that cap is the
cell's extent.
"""

from collections.abc import Iterator

import numpy as np

# Replicating a vector to one more tile costs about as much as comparing this many pairs.
PAIRS_PER_COPY = 2048
FITTING_PASSES = 4
# Exceeds the rounding error of any cosine or angle, so the bounds never prune a true match.
TOLERANCE = 1e-5


def fit(
    sample: np.ndarray,
    max_pivots: int,
    radius: float,
    n_vectors: int,
    block_size: float,
) -> np.ndarray:
    """Fit pivots that minimize the cost of joining ``n_vectors`` distributed like the sample.

    Extra cells save comparisons only if they can be pruned; otherwise they just add replication.
    This fits ``max_pivots`` pivots, repeatedly halves the count down to two, and estimates the cost
    of each set on the sample. ``block_size`` is the number of vectors in a tile's block.
    """
    seeds = _farthest_point_seeds(sample, max_pivots)
    counts = sorted(
        {max(max_pivots >> halvings, 2) for halvings in range(max_pivots.bit_length())}
    )
    candidates = (_update_centroids(sample, seeds[:count]) for count in counts)
    return min(
        candidates,
        key=lambda pivots: _estimate_cost(
            sample, pivots, radius, n_vectors, block_size
        ),
    )


def nearest_cells(
    units: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's angle to its nearest pivot and a mask of cells tied within tolerance."""
    cosines = units @ pivots.T
    max_cosines = cosines.max(axis=1)
    return safe_arccos(max_cosines), cosines >= max_cosines[:, None] - TOLERANCE


def needed_cells(
    units: np.ndarray,
    pivots: np.ndarray,
    radius: float,
    extents: np.ndarray | float = np.pi,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's cell and a mask of cells to probe for neighbors within ``radius``."""
    cosines = units @ pivots.T
    assignments = cosines.argmax(axis=1)
    # A vector's distance to the hyperplane bisecting two pivots is the difference of its cosine
    # similarities to them, divided by the distance between the pivots.
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[assignments] @ pivots.T, 0))
    near_plane = (
        cosines.max(axis=1, keepdims=True) - cosines
        <= radius * pivot_distances + TOLERANCE
    )
    near_cap = (
        cosines
        >= np.cos(np.minimum(extents + max_angle_for_radius(radius), np.pi)) - TOLERANCE
    )
    # Alternate which of two cells processes their pairs, to balance replicas across cells.
    own_cell = assignments[:, None]
    other_cell = np.arange(len(pivots))
    is_pair_owner = (other_cell > own_cell) == ((other_cell + own_cell) % 2 == 0)
    return assignments, near_plane & near_cap & is_pair_owner | (other_cell == own_cell)


def safe_arccos(cosines: np.ndarray) -> np.ndarray:
    """Compute arccos, clipping the input to [-1, 1] to guard against rounding error."""
    return np.arccos(np.clip(cosines, -1, 1))


def max_angle_for_radius(radius: float) -> float:
    """Return an upper bound on the angle between unit vectors at most ``radius`` apart."""
    return 2 * np.arcsin(min(radius / 2, 1)) + TOLERANCE


def iter_row_batches(rows: np.ndarray, pivots: np.ndarray) -> Iterator[np.ndarray]:
    """Yield row batches sized so that their cosine matrix against all pivots takes 8 MB."""
    batch_size = (1 << 20) // len(pivots)
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _farthest_point_seeds(sample: np.ndarray, count: int) -> np.ndarray:
    """Select seeds by farthest-point sampling, so any prefix of them is also well spread out."""
    seed_indices = [0]
    max_similarity = sample @ sample[0]
    while len(seed_indices) < count:
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, sample @ sample[seed_indices[-1]])
    return sample[seed_indices]


def _update_centroids(sample: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Refine pivots with spherical k-means, skipping cells that have no mean direction."""
    for _ in range(FITTING_PASSES):
        sums = np.zeros_like(pivots)
        np.add.at(sums, _assign_nearest_pivots(sample, pivots), sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        pivots = np.where(
            norms > TOLERANCE, sums / np.maximum(norms, TOLERANCE), pivots
        )
    return pivots


def _assign_nearest_pivots(sample: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (batch @ pivots.T).argmax(axis=1)
            for batch in iter_row_batches(sample, pivots)
        ]
    )


def _estimate_cost(
    sample: np.ndarray,
    pivots: np.ndarray,
    radius: float,
    n_vectors: int,
    block_size: float,
) -> float:
    """Estimate join cost as rows shuffled to tiles plus comparisons, in row equivalents."""
    assignments = _assign_nearest_pivots(sample, pivots)
    extents = np.zeros(len(pivots))
    np.maximum.at(
        extents, assignments, safe_arccos(np.vecdot(sample, pivots[assignments]))
    )
    probe_masks = (
        needed_cells(batch, pivots, radius, extents)[1]
        for batch in iter_row_batches(sample, pivots)
    )
    cell_sizes = sum(mask.sum(axis=0) for mask in probe_masks) * (
        n_vectors / len(sample)
    )
    n_assigned = np.bincount(assignments, minlength=len(pivots)) * (
        n_vectors / len(sample)
    )
    n_replicas = cell_sizes - n_assigned
    shuffled_rows = n_assigned @ np.ceil(
        cell_sizes / block_size
    ) + n_replicas @ np.ceil(n_assigned / block_size)
    return shuffled_rows + n_assigned @ (n_assigned / 2 + n_replicas) / PAIRS_PER_COPY
