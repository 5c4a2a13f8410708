"""Shared similarity join helpers that split cells into tiles and cluster linked items.

A join first partitions its distinct items into cells so that each similar pair is compared in
exactly one cell. Pairs are never materialized as rows. A task compares one tile's items in memory
and emits each item's link count and the root of its connected component.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signyard.llm.batches import limit_arrow_batch_size
from signyard.llm.joins import broadcast_if_small, skew_safe_join
from signyard.operators.components import connected_components
from signyard.session import get_parallelism
from signyard.sources.workspace import materialize

# Takes two row ranges of a tile and returns the linked row pairs ``a < b`` between them.
Comparator = Callable[[slice, slice], tuple[np.ndarray, np.ndarray]]


def deduplicate_by_digest(
    df: DataFrame, id_column: str, *extra_columns: str
) -> DataFrame:
    """Return one ``node`` per ``digest``, with its number of ``copies`` and their ``first_id``.

    Map-side aggregation means even a huge group of duplicates shuffles only one row per task.
    """
    items = df.groupBy("digest").agg(
        F.min(id_column).cast("long").alias("first_id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in extra_columns),
    )
    return items.withColumn("node", F.monotonically_increasing_id())


def assign_tiles(
    members: DataFrame,
    capacity: int,
    first_block_only: bool = False,
    guests_apart: bool = False,
) -> DataFrame:
    """Replicate rows of ``cell``, ``node``, ``home`` and ``weight`` to each ``tile`` needing them.

    Rows with ``home`` set are a cell's hosts and the rest are its guests. A pair is compared only
    if it includes a host. Cells whose total weight exceeds ``capacity`` are hash-partitioned into
    blocks, and each pair of blocks forms a tile, limiting a task to a few times that weight. Hosts
    fill the leading blocks so that guest-only tiles can be skipped. ``first_block_only`` restricts
    the output to tiles that include the first block.

    When most rows are guests, set ``guests_apart`` to put them in separate blocks of up to twice
    the weight. Each guest is then shuffled only once per host block.
    """
    cells = _cells(members, capacity)
    host_blocks = "1" if first_block_only else "home_blocks"
    block = F.expr("pmod(xxhash64(node), if(home, home_blocks, blocks))")
    if guests_apart:
        guest_block = F.expr("home_blocks + pmod(xxhash64(node), blocks - home_blocks)")
        block = F.when(
            F.expr("NOT home AND blocks > home_blocks"), guest_block
        ).otherwise(block)
    partner = F.expr(
        f"explode(sequence(0, if(block < {host_blocks}, blocks, {host_blocks}) - 1))"
    )
    assigned = skew_safe_join(members, cells, "cell", ["node"], "inner").withColumn(
        "block", block
    )
    return assigned.withColumn("partner", partner).selectExpr(
        "concat_ws('/', cell, least(block, partner), greatest(block, partner)) AS tile",
        "block = partner AS diagonal",
        "2 * int(block > partner) + int(NOT home) AS section",
        *members.drop("cell", "home", "weight").columns,
    )


def prune_tiles(
    tiled: DataFrame,
    comparer: Callable[[pa.RecordBatch], Comparator],
    rows_at_once: int,
) -> DataFrame:
    """Use a cheap comparison to drop rows that have no candidate match in their tile."""

    def filter_candidates(tile: pa.RecordBatch) -> pa.RecordBatch:
        compare = comparer(tile)
        is_candidate = np.zeros(len(tile), bool)
        for rows, columns in _iter_comparison_ranges(tile, rows_at_once):
            is_candidate[np.concatenate(compare(rows, columns))] = True
        return tile.filter(is_candidate)

    return _map_tiles(tiled, filter_candidates, tiled.schema)


def link_tiles(
    tiled: DataFrame,
    comparer: Callable[[pa.RecordBatch], Comparator],
    rows_at_once: int,
) -> DataFrame:
    """Return the ``links`` count and component ``root`` of each linked ``node``, per tile."""
    schema = "node long, first_id long, root long, links long"
    return _map_tiles(
        tiled, lambda tile: _find_tile_links(tile, comparer(tile), rows_at_once), schema
    )


def find_spanning_links(
    members: DataFrame, capacity: int, link_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Use ``link_fn`` to find enough links to determine the exact connected components.

    The first pass compares items in an oversized cell only with its first block, which takes linear
    time and almost always connects a large group of near-duplicates. The second pass compares only
    items outside the cell's largest component with all others. Its tiles have a ``component``
    column so that pairs within the same component can be skipped.
    """
    links = materialize(link_fn(assign_tiles(members, capacity, first_block_only=True)))
    large_cells = materialize(
        _cells(members, capacity).filter("home_blocks > 1").select("cell")
    )
    if large_cells.isEmpty():
        return links
    nodes = skew_safe_join(members, large_cells, "cell", ["node"], "inner")
    nodes = nodes.join(
        _with_components(links).select("node", "component"), "node", "left"
    )
    nodes = materialize(nodes.withColumn("component", F.coalesce("component", "node")))
    sizes = nodes.groupBy("cell", "component").count()
    largest = sizes.groupBy("cell").agg(
        F.expr("max((count, component)).component AS largest")
    )
    pending = skew_safe_join(nodes, largest, "cell", ["node"])
    pending = pending.withColumn("home", F.col("component") != F.col("largest")).drop(
        "largest"
    )
    return (
        links
        if pending.filter("home").isEmpty()
        else links.union(link_fn(assign_tiles(pending, capacity)))
    )


def assign_clusters(items: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component_id`` and a ``leads`` flag for each cluster's representative."""
    linked = _with_components(links)
    representatives = linked.groupBy("component").agg(
        F.min("first_id").alias("lowest_id"),
        F.expr("min_by(node, (first_id IS NULL, first_id, node)) AS leader"),
    )
    assignments = skew_safe_join(linked, representatives, "component", ["node"])
    assignments = broadcast_if_small(
        assignments.select("node", "links", "lowest_id", "leader")
    )
    return items.join(assignments, "node", "left").selectExpr(
        *items.columns,
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(lowest_id, first_id) AS component_id",
        "node = coalesce(leader, node) AS leads",
    )


def expand_to_duplicates(
    clusters: DataFrame, digests: DataFrame, id_column: str
) -> DataFrame:
    """Expand cluster assignments to every (id, ``digest``) row. Only duplicates need a join."""
    unique = clusters.filter("copies = 1").withColumn(id_column, F.col("first_id"))
    duplicates = clusters.filter("copies > 1")
    return unique.unionByName(
        skew_safe_join(digests, duplicates, "digest", [id_column], "inner")
    )


def extract_ordered_pairs(
    mask: np.ndarray, rows: slice, columns: slice
) -> tuple[np.ndarray, ...]:
    """Return the index pairs ``a < b`` set in a boolean matrix over two row ranges of a tile."""
    a, b = np.divmod(np.flatnonzero(mask), mask.shape[1])
    a, b = a + rows.start, b + columns.start
    return a[a < b], b[a < b]


def _cells(members: DataFrame, capacity: int) -> DataFrame:
    """Compute the ``blocks`` and ``home_blocks`` counts for each cell with a pair to compare."""
    cells = members.groupBy("cell").agg(
        F.ceil(F.sum("weight") / capacity).alias("blocks"),
        F.ceil(F.sum(F.when(F.col("home"), F.col("weight"))) / capacity).alias(
            "home_blocks"
        ),
        F.count("*").alias("members"),
    )
    return cells.filter("members > 1 AND home_blocks > 0").select(
        "cell",
        *(F.least(name, "members").alias(name) for name in ("blocks", "home_blocks")),
    )


def _with_components(links: DataFrame) -> DataFrame:
    """Return each linked node with its ``component``, identified by one of its member nodes.

    Most of the graph is already merged within tiles, so only each node's roots need connecting.
    """
    linked = links.groupBy("node", "first_id").agg(
        F.sum("links").alias("links"),
        F.sort_array(F.collect_set("root")).alias("roots"),
    )
    linked = materialize(linked.withColumn("root", F.col("roots")[0]))
    root_edges = (
        linked.selectExpr("root AS a", "explode(roots) AS b")
        .filter("a <> b")
        .distinct()
    )
    components = connected_components(root_edges).withColumnRenamed("node", "root")
    linked = skew_safe_join(linked, components, "root", ["node"])
    return linked.withColumn("component", F.coalesce("component", "root"))


def _map_tiles(
    tiled: DataFrame,
    tile_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(pa.concat_batches, batched(map(tile_fn, _iter_tiles(batches)), 64))

    limit_arrow_batch_size(tiled.sparkSession)
    partitioned = tiled.repartition(get_parallelism(tiled.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile", "section").mapInArrow(
        process_partition, schema
    )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_chunks() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["tile"])
            bounds = pairwise([0, *runs.run_ends.to_pylist()])
            for tile_id, (start, end) in zip(runs.values.to_pylist(), bounds):
                yield tile_id, batch[start:end]

    for _, tile_chunks in groupby(iter_chunks(), itemgetter(0)):
        yield pa.concat_batches([chunk for _, chunk in tile_chunks])


def _iter_comparison_ranges(
    tile: pa.RecordBatch, rows_at_once: int
) -> Iterator[tuple[slice, slice]]:
    """Yield the row ranges to compare. Sections are ordered by block, with hosts before guests."""
    _, guests, partner, partner_guests, end = np.searchsorted(
        tile["section"], range(5)
    ).tolist()
    if tile["diagonal"][0].as_py():
        regions = [(0, guests, 0, end)]
    else:
        regions = [
            (0, guests, partner, end),
            (guests, partner, partner, partner_guests),
        ]
    for row_start, row_end, col_start, col_end in regions:
        for row in range(row_start, row_end, rows_at_once):
            if (first_col := max(col_start, row + 1)) < col_end:
                yield slice(row, min(row + rows_at_once, row_end)), slice(
                    first_col, col_end
                )


def _find_tile_links(
    tile: pa.RecordBatch, compare: Comparator, rows_at_once: int
) -> pa.RecordBatch:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    root = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for rows, columns in _iter_comparison_ranges(tile, rows_at_once):
        a, b = compare(rows, columns)
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        while (unmerged := root[a] != root[b]).any():
            a, b = root[a[unmerged]], root[b[unmerged]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    result = {
        "node": nodes,
        "first_id": tile["first_id"],
        "root": nodes[root],
        "links": n_links,
    }
    return pa.record_batch(result).filter(n_links > 0)
