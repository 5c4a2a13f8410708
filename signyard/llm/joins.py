"""Join result tables to documents, avoiding a shuffle of the text when the table is small."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.operators.groups import is_broadcastable, lookup_join, salted_lookup
from signyard.sources.workspace import materialize

# Maximum row count for broadcasting a table with a few fixed-width key columns.
BROADCAST_KEYS = 500_000
# Maximum Bloom filter size in 64-bit words, and the bits each key sets within a single word.
FILTER_WORDS = 1 << 19
BITS_PER_KEY = 3


def compute_digest(value: Column) -> Column:
    """Return a string's SHA-256 digest truncated to 16 bytes; the collision risk is negligible."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join on a nullable or skewed key, broadcasting a small lookup table and salting otherwise."""
    lookup = materialize(lookup)
    if is_broadcastable(lookup):
        return lookup_join(rows, F.broadcast(lookup), [on], how)
    return salted_lookup(rows, lookup, [on], salt_cols, how)


def with_may_match(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Add ``may_match``, which is false only if a row's key is not in ``keys``.

    Builds a Bloom filter whose size is bounded regardless of the key count, so it can always be
    broadcast. The false positive rate is 2% at three million keys and 20% at ten million, so an
    exact join must follow, but that join only needs to shuffle the rows that may match.
    """
    key_hash = F.xxhash64(on)
    word_idx = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % FILTER_WORDS
    positions = (
        F.shiftright(key_hash, 6 * bit).bitwiseAND(63) for bit in range(BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR, (F.call_function("shiftleft", one, pos) for pos in positions)
    )
    bloom_filter = keys.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = rows.join(
        F.broadcast(materialize(bloom_filter)), word_idx == F.col("_word"), "left"
    )
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    return joined.withColumn("may_match", may_match).drop("_word", "_bits")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to fixed-width keys if their count is at most ``BROADCAST_KEYS``."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
