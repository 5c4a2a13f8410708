"""Mine collocations: frequent phrases whose parts rarely occur independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.llm.frequent_phrases import SHARD_BYTES, count_frequent_phrases
from signyard.llm.joins import skew_safe_join
from signyard.operators.groups import salted_lookup, top_n_per_group
from signyard.session import get_parallelism
from signyard.sources.workspace import materialize

MAX_SCORE = 1_000_000
# Each ranking task merges the top-N results of this many upstream tasks.
_FAN_IN = 64
_PHRASE_KEYS = ["lang", "phrase"]


def mine(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    nested_percent: int = 50,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Score the frequent phrases of each ``lang``; see ``count_frequent_phrases`` and ``score``."""
    return score(
        count_frequent_phrases(docs, min_count, max_words, shard_bytes), nested_percent
    )


def score(phrase_counts: DataFrame, nested_percent: int = 50) -> DataFrame:
    """Return multi-word phrases with their count ``a``, lowest-scoring split and its ``score``.

    Splitting a phrase gives two parts with counts ``l`` and ``r``. The split's score is
    ``floor(1,000,000 * a^2 / (l * r))``, computed exactly, and ties go to the earliest split. ``n``
    is the language's total word count. A phrase is excluded if a longer frequent phrase contains it
    and has at least ``nested_percent`` percent of its count.
    """
    phrases = phrase_counts.filter("contains(phrase, ' ')").withColumnRenamed(
        "count", "a"
    )
    split_counts = splits = materialize(
        phrases.join(_max_superphrase_counts(phrases), _PHRASE_KEYS, "left")
        .filter(f"holder IS NULL OR 100 * holder < {nested_percent} * a")
        .selectExpr(
            *_PHRASE_KEYS, "a", "explode(sequence(1, regexp_count(phrase, ' '))) AS k"
        )
    )
    prefix_expr = "substring_index(phrase, ' ', k)"
    for side, part_expr in {
        "l": prefix_expr,
        "r": f"substr(phrase, length({prefix_expr}) + 2)",
    }.items():
        parts_df, keys_df = (
            df.withColumn("part", F.expr(part_expr)) for df in (split_counts, splits)
        )
        part_counts = phrase_counts.toDF("lang", "part", side)
        split_counts = salted_lookup(
            parts_df, part_counts, ["lang", "part"], ["phrase"], "inner", keys_df
        )

    phrase_count, left_count, right_count = (
        F.col(name).cast("decimal(19, 0)") for name in "alr"
    )
    split_score = F.call_function(
        "div", phrase_count * phrase_count * MAX_SCORE, left_count * right_count
    ).alias("score")
    min_splits = split_counts.groupBy(*_PHRASE_KEYS, "a").agg(
        F.min(F.struct(split_score, *"klr")).alias("cut")
    )
    word_totals = phrase_counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    scored = skew_safe_join(min_splits, word_totals, "lang", ["phrase"])
    return scored.select(*_PHRASE_KEYS, "a", "cut.l", "cut.r", "n", "cut.score")


def get_top_phrases(scored: DataFrame, top_n: int) -> DataFrame:
    """Return each language's top phrases by score, count, then byte order, with a 1-based ``rank``.

    Each language is hashed into buckets that are ranked in parallel and merged by tree reduction.
    """
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    n_buckets = get_parallelism(scored.sparkSession)
    while n_buckets > 1:
        bucketed = scored.withColumn(
            "share", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        scored = top_n_per_group(
            bucketed, ["lang", "share"], order_by, top_n, "rank"
        ).drop("share", "rank")
        n_buckets //= _FAN_IN
    ranked = top_n_per_group(scored, ["lang"], order_by, top_n, "rank")
    return ranked.selectExpr("lang", "bigint(rank) AS rank", "* EXCEPT (lang, rank)")


def _max_superphrase_counts(phrases: DataFrame) -> DataFrame:
    """Return each subphrase with the max count of any longer phrase containing it, as ``holder``."""
    return (
        phrases.withColumn("words", F.split("phrase", " "))
        .filter("size(words) > 2")
        .selectExpr("*", "explode(sequence(2, size(words) - 1)) AS length")
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS first")
        .groupBy(
            "lang", F.expr("array_join(slice(words, first, length), ' ') AS phrase")
        )
        .agg(F.max("a").alias("holder"))
    )
