"""Joins and per-group operations for skewed tables, where one key may hold a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signyard.session import get_parallelism
from signyard.sources.tables import estimate_source_sizes

BROADCAST_BYTES = 8 << 20
# A slice spans 4,096 positions.
SLICE_BITS = 12
MAX_SLICES = 1 << 16
# A key is salted if it has more than 1 / HOT_ONE_IN of all rows and more than ROWS_PER_SALT rows.
HOT_ONE_IN = 200
ROWS_PER_SALT = 5_000


def is_broadcastable(table: DataFrame) -> bool:
    """Check whether a table is small enough to broadcast by measuring its size as JSON."""
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    return (table.select(size_bytes).first()[0] or 0) <= BROADCAST_BYTES


def comes_from_small_files(table: DataFrame) -> bool:
    """Check whether a table's total source size is within the session's broadcast threshold."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return sum(estimate_source_sizes(table)) <= sql_conf.autoBroadcastJoinThreshold()


def unique_column_name(candidate: str, *tables: DataFrame) -> str:
    """Return a helper column name that none of the tables uses, ignoring case."""
    existing_names = {name.lower() for table in tables for name in table.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table using null-safe equality on the join keys.

    Spark broadcasts the table if it is small. Otherwise adaptive query execution splits skewed
    partitions, but only if both sides come directly from a shuffle. That is not the case for a
    table just aggregated on the same key. Null-safe keys always force a new shuffle.
    """
    key_aliases = {
        name: unique_column_name(f"_lookup_{name}", rows, table) for name in on
    }
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items()
    )
    return rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup_join``, salting hot keys by ``spread_by`` to distribute them across tasks.

    A frequent-items sketch over the join keys finds up to ``HOT_ONE_IN`` hot keys, and only their
    lookup rows are replicated. The sketch runs eagerly, on ``keys_like`` if given, which helps when
    ``rows`` is expensive to compute. The keys it finds do not affect the result. It is skipped if
    the table's sources are small enough for Spark to broadcast it.
    """
    if comes_from_small_files(table):
        return lookup_join(rows, table, on, how)
    n_tasks = get_parallelism(rows.sparkSession)
    cast_exprs = (f"CAST({name} AS {dtype})" for name, dtype in rows.select(*on).dtypes)
    key = f"xxhash64({', '.join(cast_exprs)})"
    keys = (
        (rows if keys_like is None else keys_like)
        .selectExpr(f"{key} AS key")
        .coalesce(n_tasks)
    )
    sketch = f"approx_top_k(key, {HOT_ONE_IN}, {10 * HOT_ONE_IN})"
    [(total, top_keys)] = keys.selectExpr("count(*)", sketch).collect()
    hot_keys = {
        item: n for item, n in top_keys if n > max(total / HOT_ONE_IN, ROWS_PER_SALT)
    }
    if not hot_keys:
        return lookup_join(rows, table, on, how)

    n_salts = min(max(hot_keys.values()) // ROWS_PER_SALT + 1, 4 * n_tasks)
    salts_per_key = F.expr(
        f"if({key} IN ({', '.join(map(str, hot_keys))}), {n_salts}, 1)"
    )
    salt_col = unique_column_name("_salt", rows, table)
    salted = rows.withColumn(salt_col, F.pmod(F.hash(*spread_by), salts_per_key))
    replicated = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return lookup_join(salted, replicated, [*on, salt_col], how).drop(salt_col)


def group_totals(
    rows: DataFrame, by: Sequence[str], position: str, **aggs: Column
) -> DataFrame:
    """Compute per-group sums or counts, repeated for each slice of the group, for ``attach``.

    A slice is a range of consecutive positions, so a small group has one or two and a large group
    has up to ``MAX_SLICES``. This also bounds the window that sums the partial aggregates.
    """
    slice_totals = rows.groupBy(*by, _slice_id(position).alias("_slice")).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    window = Window.partitionBy(*by)
    return slice_totals.withColumns({name: F.sum(name).over(window) for name in aggs})


def attach(
    rows: DataFrame, totals: DataFrame, by: Sequence[str], position: str
) -> DataFrame:
    """Join rows to their ``group_totals`` by group and slice to spread hot groups across tasks."""
    sliced = rows.withColumn("_slice", _slice_id(position))
    return lookup_join(sliced, totals, [*by, "_slice"]).drop("_slice")


def _slice_id(position: str) -> Column:
    return F.expr(f"pmod(shiftright({position}, {SLICE_BITS}), {MAX_SLICES})")


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in the column ``rank``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``count`` rows
    per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= count)
