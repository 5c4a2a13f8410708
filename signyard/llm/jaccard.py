"""Exact Jaccard similarity self-join of documents on their word shingle sets.

1. Prefix filter: identical texts are deduplicated, and each emits a prefix of its rarest shingles,
   long enough that any two similar texts must share one (Chaudhuri, Ganti and Kaushik, 2006).
2. Length filter: texts sharing a prefix shingle are grouped under the first of them, the anchor.
   Each group is banded by size, since sets of very different sizes cannot be similar, then tiled.
3. Bitmap filter: each tile initially receives only a hashed bitmap per set. The Hamming distance
   between two bitmaps gives an upper bound on the overlap (Sandes, Teodoro and Melo, "Bitmap
   filter", 2020).
4. Verification: texts are joined in only for the remaining candidate pairs, and their sorted
   shingles are intersected.

No step drops a similar pair, unless its texts are known to be connected and links are not counted.
Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signyard.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    chunk_by_size,
    spans,
    sanitize_text,
    with_computed_columns,
)
from signyard.llm.joins import compute_digest, skew_safe_join, with_may_match
from signyard.llm.tiles import (
    Comparator,
    assign_clusters,
    deduplicate_by_digest,
    assign_tiles,
    link_tiles,
    extract_ordered_pairs,
    prune_tiles,
    find_spanning_links,
    expand_to_duplicates,
)
from signyard.llm.words import WORD_PATTERN, hash_strings, hash_ngrams, split_words
from signyard.operators.groups import top_n_per_group
from signyard.sources.workspace import materialize

# Ratio of the largest to the smallest set size in a band.
BAND_RATIO = 1.5
# Target number of shingles per tile block. Each text counts as at least TEXT_WEIGHT shingles.
BLOCK_SHINGLES = 1 << 18
TEXT_WEIGHT = 1 << 8
_BATCH_ROWS = 32
# The most frequent shingles are recorded in a fixed-size (4 MB) hash table broadcast to executors.
COMMON_SHINGLES = 1 << 19
_NUM_HASH_SLOTS = 1 << 22
# Prefix shingles are counted in LOAD_BINS hash bins. A bin CROWD_TEXTS above the mean is hot.
LOAD_BINS = 1 << 12
CROWD_TEXTS = 1 << 16
# A shingle's rank packs, from high to low bits: frequency, inverted length and most of its hash.
_COMMON_SHIFT, _SHORT_SHIFT, _LONGEST = 59, 53, 63


def link_similar(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Return each document's ``n_shingles``, ``n_links`` and ``component_id`` (min connected id).

    A document's shingles are its distinct n-grams of ``width`` words, after ASCII lowercasing; a
    shorter text forms a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``threshold``. Texts that are null or contain no words have no shingles and no links. Long
    texts are not truncated and use about 20 times their size in memory.

    Counting links compares every pair in a group of near duplicates. Disabling ``count_links``
    omits ``n_links`` and produces the same components at a cost linear in the group size.

    Each row is a separate document, even with duplicate rows or ids. Rows with a null id are linked
    normally but never supply a component's id. Other columns are ignored, and empty input produces
    empty output.
    """
    rows = _with_digests(docs)
    texts = _cluster_texts(rows, width, threshold, count_links)
    clusters = expand_to_duplicates(texts, rows.drop("text"), "doc_id").selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles > 0, component_id, doc_id) AS component_id",
        "if(n_shingles > 0, n_links, 0) AS n_links",
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id from each ``link_similar`` component, unchanged.

    Only texts that may be linked are shuffled, once, after deduplication within each task.
    """
    clusters = _cluster_texts(_with_digests(docs), width, threshold, count_links=False)
    linked = materialize(clusters.filter("n_links > 0").select("digest", "leads"))
    rows = docs.select(
        F.struct("*").alias("row"),
        compute_digest(sanitize_text()).alias("digest"),
        sanitize_text().rlike(WORD_PATTERN).alias("has_words"),
    )
    rows = with_may_match(rows, linked, "digest")
    is_candidate = F.col("may_match") & F.col("has_words")
    order = [F.asc_nulls_last("row.doc_id"), F.md5(F.to_json("row"))]
    deduplicated = top_n_per_group(
        rows.filter(is_candidate), ["digest"], order, 1, "repeat"
    )
    representatives = deduplicated.join(
        linked.filter("leads IS NOT TRUE"), "digest", "left_anti"
    )
    return (
        rows.filter(~is_candidate)
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _with_digests(docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", sanitize_text().alias("text"))
    return rows.withColumn("digest", compute_digest(F.col("text")))


def _cluster_texts(
    rows: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1"
        )
    min_sim = Fraction(threshold).limit_denominator(10**6)
    freqs = rows.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(rows, width)
    )
    sketches = with_computed_columns(
        rows,
        F.col("text"),
        lambda texts: _build_sketches(texts, width, min_sim, freqs.value),
        "n_shingles long, rarest array<long>, bitmap binary",
    )
    nodes = materialize(
        deduplicate_by_digest(sketches, "doc_id", "n_shingles", "rarest", "bitmap")
    )

    anchored = _select_anchors(nodes, min_sim).join(nodes.drop("rarest"), "node")
    members = _assign_size_bands(materialize(anchored), min_sim)

    def find_links(tiled: DataFrame) -> DataFrame:
        candidates = materialize(
            prune_tiles(
                tiled, lambda tile: _build_bitmap_filter(tile, min_sim), _BATCH_ROWS
            )
        )
        with_text = candidates.join(_lookup_texts(rows, candidates), "digest")
        return link_tiles(
            with_text, lambda tile: _build_comparator(tile, width, min_sim), _BATCH_ROWS
        )

    if count_links:
        links = find_links(assign_tiles(members, BLOCK_SHINGLES))
    else:
        links = find_spanning_links(members, BLOCK_SHINGLES, find_links)
    return assign_clusters(nodes.drop("rarest", "bitmap"), links)


def _estimate_shingle_frequencies(rows: DataFrame, width: int) -> np.ndarray:
    """Estimate log shingle frequency per hash slot from repeats across documents in the same batch.

    Shingle order does not affect the links, but ordering by frequency keeps boilerplate from
    generating candidate pairs.
    """

    def find_repeats(texts: pa.Array) -> list[pa.Array]:
        hashes, _, sizes = _hash_shingles(texts, width)
        hashes = np.sort(_sort_and_deduplicate(hashes, sizes)[0])
        repeats = hashes[1:][hashes[1:] == hashes[:-1]]
        # Store the repeated shingles for the whole slice in its first row.
        return [
            to_list_array(
                repeats.view(np.int64), np.pad([len(repeats)], (0, len(texts) - 1))
            )
        ]

    repeated = with_computed_columns(
        rows, F.col("text"), find_repeats, "repeats array<long>"
    )
    counts = (
        repeated.select(F.explode("repeats").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    top = materialize(
        counts.orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES)
    ).toArrow()
    log_counts = np.minimum(np.log2(top["count"].to_numpy()) + 1, 15).astype(np.uint8)
    table = np.zeros(_NUM_HASH_SLOTS, np.uint8)
    np.maximum.at(table, top["shingle"].to_numpy() & (_NUM_HASH_SLOTS - 1), log_counts)
    return table


def _select_anchors(nodes: DataFrame, min_sim: Fraction) -> DataFrame:
    """Return each text's anchors for the prefix shingles it shares with other texts.

    Texts sharing a shingle are sorted by size and split into groups wherever adjacent sizes are too
    far apart to be similar. Singleton groups need no anchor.
    """
    prefixes = nodes.selectExpr(
        "node", "int(n_shingles) AS size", "explode(rarest) AS shingle"
    )
    is_common = _may_be_hot_key(prefixes)

    def is_boundary(smaller: Column, larger: Column) -> Column:
        too_small = (
            smaller.cast("long") * min_sim.denominator
            < larger.cast("long") * min_sim.numerator
        )
        return F.coalesce(too_small, F.lit(True))

    by_size = Window.partitionBy("shingle").orderBy("size", "node")
    size = F.col("size")
    boundaries = {
        "opens": is_boundary(F.lag(size).over(by_size), size),
        "closes": is_boundary(size, F.lead(size).over(by_size)),
    }
    first_node = F.last(F.when(F.col("opens"), F.col("node")), ignorenulls=True).over(
        by_size
    )
    rare = (
        prefixes.filter(~is_common)
        .withColumns(boundaries)
        .filter("NOT (opens AND closes)")
    )
    # Texts with little unique content have common shingles in their prefix, which may be hot keys.
    common = prefixes.filter(is_common)
    anchors = common.groupBy("shingle").agg(
        F.min("node").alias("anchor"), F.count("*").alias("n")
    )
    common = skew_safe_join(
        common, anchors.filter("n > 1").drop("n"), "shingle", ["node"], "inner"
    )
    shared = rare.select("node", first_node.alias("anchor")).union(
        common.select("node", "anchor")
    )
    return shared.groupBy("node").agg(
        F.sort_array(F.collect_set("anchor")).alias("anchors")
    )


def _may_be_hot_key(prefixes: DataFrame) -> Column:
    """Flag shingles that may appear in too many prefixes for a single task to sort.

    This covers known common shingles and every shingle in a hot bin. The latter is needed because a
    frequent shingle is estimated as rare if no two texts containing it share a batch.
    """
    is_common = F.shiftright("shingle", _COMMON_SHIFT) > 0
    bin_ = F.pmod("shingle", F.lit(LOAD_BINS))
    bin_counts = dict(prefixes.filter(~is_common).groupBy(bin_).count().collect())
    limit = sum(bin_counts.values()) / LOAD_BINS + CROWD_TEXTS
    return is_common | bin_.isin(
        [bin_id for bin_id, count in bin_counts.items() if count > limit]
    )


def _assign_size_bands(anchored: DataFrame, min_sim: Fraction) -> DataFrame:
    """Per anchor, assign each text to its own size band (``home``) and higher bands it may match.

    A pair may share several anchors but is counted only at the first, so each row also lists its
    earlier anchors.
    """

    def get_band(size: Column) -> Column:
        return F.floor(F.log(BAND_RATIO, size))

    own_band = get_band(F.col("n_shingles"))
    max_band = get_band(
        F.expr(f"n_shingles * {min_sim.denominator} div {min_sim.numerator}")
    )
    exploded = anchored.select("*", F.posexplode("anchors").alias("place", "anchor"))
    return exploded.withColumn(
        "band", F.explode(F.sequence(own_band, max_band))
    ).select(
        F.concat_ws(":", "anchor", "band").alias("cell"),
        (F.col("band") == own_band).alias("home"),
        F.greatest("n_shingles", F.lit(TEXT_WEIGHT)).alias("weight"),
        F.slice("anchors", 1, F.col("place")).alias("earlier"),
        *("node", "first_id", "digest", "copies", "n_shingles", "bitmap"),
    )


def _lookup_texts(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one text per candidate digest, Bloom-filtering out most others before the shuffle."""
    filtered = with_may_match(rows, candidates, "digest").filter("may_match")
    return filtered.select("digest", "text").dropDuplicates(["digest"])


def _hash_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's hash and byte length, and the shingle count per text."""
    words, counts = split_words(pc.ascii_lower(texts))
    pad_counts = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    pad_positions = np.repeat(sizes_to_offsets(counts)[1:], pad_counts)
    padded = np.insert(hash_strings(words), pad_positions, 0)
    offsets = sizes_to_offsets(
        np.insert(pc.binary_length(words).to_numpy(), pad_positions, 0)
    )
    hashes, starts, sizes = hash_ngrams(padded, counts + pad_counts, width)
    return hashes, (offsets[width:] - offsets[:-width]).take(starts), sizes


def _sort_and_deduplicate(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's values in place and return the deduplicated values and their sizes."""
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    duplicates = np.setdiff1d(np.flatnonzero(values[1:] == values[:-1]) + 1, offsets)
    return np.delete(values, duplicates), np.diff(
        offsets - np.searchsorted(duplicates, offsets)
    )


def _build_sketches(
    texts: pa.Array, width: int, min_sim: Fraction, freqs: np.ndarray
) -> Sequence:
    """Return each shingle set's size, prefix and bitmap.

    The prefix holds the rarest shingles: one more than a similar set could be missing.
    """
    hashes, lengths, counts = _hash_shingles(texts, width)
    ranks = (
        freqs.take(hashes.view(np.int64) & (_NUM_HASH_SLOTS - 1)).astype(np.int64)
        << _COMMON_SHIFT
    )
    ranks |= np.maximum(_LONGEST - lengths, 0) << _SHORT_SHIFT
    ranks |= (hashes >> np.uint64(64 - _SHORT_SHIFT)).view(np.int64)
    ranks, sizes = _sort_and_deduplicate(ranks, counts)
    max_missing = (
        sizes * (min_sim.denominator - min_sim.numerator) // min_sim.denominator
    )
    prefix_sizes = np.minimum(max_missing + 1, sizes)
    prefixes = to_list_array(
        ranks[spans(sizes_to_offsets(sizes)[:-1], prefix_sizes)], prefix_sizes
    )

    # Bitmaps use two to four bits per shingle, with a power-of-two length so they can be folded.
    n_bits = 2 << np.frexp(np.maximum(sizes, 31))[1].astype(np.int64)
    is_set = np.zeros(n_bits.sum(), bool)
    starts = sizes_to_offsets(n_bits)[:-1].repeat(counts)
    masks = (n_bits - 1).repeat(counts)
    is_set[starts + (hashes.view(np.int64) & masks)] = True
    return sizes, prefixes, to_binary_array(np.packbits(is_set), n_bits // 8)


def _is_similar(
    total: np.ndarray, distance: np.ndarray, min_sim: Fraction
) -> np.ndarray:
    """Check the Jaccard threshold given the summed set sizes and the symmetric difference size.

    ``total - distance`` is twice the intersection, and ``total + distance`` is twice the union.
    """
    return min_sim.denominator * (total - distance) >= min_sim.numerator * (
        total + distance
    )


def _build_bitmap_filter(tile: pa.RecordBatch, min_sim: Fraction) -> Comparator:
    """Build a comparator returning pairs that pass the bitmap bound and share no earlier anchor."""
    sizes = tile["n_shingles"].to_numpy()
    earlier = tile["earlier"]
    anchors = _SortedSets(
        earlier.flatten().to_numpy(), earlier.value_lengths().to_numpy()
    )
    unfolded = [
        np.frombuffer(bitmap, np.uint64) for bitmap in tile["bitmap"].to_pylist()
    ]
    n_words = min(map(len, unfolded))
    bitmaps = np.stack(
        [np.bitwise_or.reduce(bitmap.reshape(-1, n_words)) for bitmap in unfolded]
    )
    labels = tile[
        "component" if "component" in tile.schema.names else "node"
    ].to_numpy()

    def compare(rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
        distance = np.bitwise_count(bitmaps[rows, None] ^ bitmaps[columns]).sum(
            axis=2, dtype=np.int64
        )
        may_link = _is_similar(sizes[rows, None] + sizes[columns], distance, min_sim)
        a, b = extract_ordered_pairs(
            may_link & (labels[rows, None] != labels[columns]), rows, columns
        )
        is_first_anchor = anchors.overlaps(a, b) == 0
        return a[is_first_anchor], b[is_first_anchor]

    return compare


def _build_comparator(
    tile: pa.RecordBatch, width: int, min_sim: Fraction
) -> Comparator:
    hashes, _, sizes = _hash_shingles(tile["text"], width)
    hashes, sizes = _sort_and_deduplicate(hashes, sizes)
    prefilter = _build_bitmap_filter(tile, min_sim)
    shingles = _SortedSets(hashes, sizes, relative=True)

    def compare(rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
        a, b = prefilter(rows, columns)
        distance = shingles.sizes[a] + shingles.sizes[b] - 2 * shingles.overlaps(a, b)
        is_linked = _is_similar(sizes[a] + sizes[b], distance, min_sim)
        return a[is_linked], b[is_linked]

    return compare


class _SortedSets:
    """Sets stored as concatenated sorted arrays and intersected by binary search.

    If ``relative``, each set is stored as its symmetric difference from the elements found in most
    sets. This preserves pairwise symmetric differences and stores near duplicates compactly.
    """

    def __init__(self, values: np.ndarray, sizes: np.ndarray, relative: bool = False):
        _, value_ids, counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        self._keys = sizes_to_parent_indices(sizes) << 32 | value_ids
        bounds = np.arange(len(sizes) + 1) << 32
        if relative:
            majority_keys = bounds[:-1, None] | np.flatnonzero(2 * counts > len(sizes))
            self._keys = np.setxor1d(
                self._keys, majority_keys.ravel(), assume_unique=True
            )
        self._offsets = np.searchsorted(self._keys, bounds)
        self.sizes = np.diff(self._offsets)

    def overlaps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of sets."""
        counts = np.zeros(len(a), np.int64)
        for start, end in (
            chunk_by_size(self.sizes[a], 1 << 18) if len(self._keys) else ()
        ):
            left, right = a[start:end], b[start:end]
            sizes = self.sizes[left]
            probes = self._keys[spans(self._offsets[left], sizes)]
            probes += ((right - left) << 32).repeat(sizes)
            found = (
                self._keys.take(np.searchsorted(self._keys, probes), mode="clip")
                == probes
            )
            counts[start:end] = np.diff(
                sizes_to_offsets(found)[sizes_to_offsets(sizes)]
            )
        return counts
