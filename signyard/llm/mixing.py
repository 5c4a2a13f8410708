"""Mixing sources to target weights by Pareto order sampling, in built-in expressions only.

A source whose target is 1.4 times its size gives one whole copy of every document for certain.
The other 0.4 is a sample of fixed size, counted in words: documents are ranked by random odds
divided by their odds of inclusion and taken in that order (Rosén, "On sampling with probability
proportional to size", 1997).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signyard.llm.joins import skew_safe_join
from signyard.llm.words import WORD_PATTERN
from signyard.operators.groups import lookup_join
from signyard.operators.ordered import with_rank
from signyard.sources.workspace import materialize


def with_size(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words in the whole text; 0 if it is null."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    return docs.withColumn("size", words.cast("long"))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Give the sources, by code point with null last, the weights of a repeating pattern."""
    sources = docs.select("source").distinct()
    places = with_rank(sources, [], [F.asc_nulls_last("source")], "place")
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    turn = ((F.col("place") - 1) % len(pattern)).cast("int")
    return places.select("source", weights[turn].alias("weight"))


def with_source_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Add a ``target`` to rows of ``source_size`` and ``weight``.

    The sources share ``scale`` times their total size by weight. None gets more than
    ``max_copies`` times its own size; the excess is shared out again until none is above.
    """
    limit = max_copies * F.col("source_size").cast("double")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_full = weight * words_per_weight >= limit
        total, settled, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_full, limit)),
            F.sum(F.when(~is_full, weight)),
        ).first()
        raised = (scale * total - (settled or 0)) / open_weight if open_weight else 0.0
        if raised <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, limit)
            )
        words_per_weight = raised


def mix(
    sized: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and the ``copies`` that the mix takes of each document.

    ``sized`` has ``doc_id``, ``source`` and ``size``, and is read twice. ``weights`` has ``source``
    and ``weight``; a source without a positive weight gives nothing. Beyond the whole copies, a
    document's chance is proportional to its ``importance``, by default the same for all.

    A source's words miss its target by half a document at most, and the draw depends only on
    ``seed``, ``doc_id`` and ``size``. Rows that agree in these, null ids included, are drawn
    together like one document. The null source is a source like any other. A document of size 0
    or null is never taken. Columns of the new names are replaced, and no rows give no rows.
    """
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    appeal = (
        F.lit(1.0)
        if importance is None
        else F.nanvl(importance.cast("double"), F.lit(0.0))
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", size), 12) + 0.5
    ) / 2.0**52
    lot = F.struct(
        size.alias("size"),
        F.greatest(appeal, F.lit(1e-6)).alias("appeal"),
        uniform.alias("luck"),
    )
    entered = sized.withColumn("_lot", lot).drop("_plan")
    lots = materialize(entered.select("source", "_lot"))
    plans = materialize(_build_sampling_plans(lots, weights, scale, max_copies))
    plans = lookup_join(plans, _compute_rank_cutoffs(lots, plans), ["source"]).select(
        "source", F.col("_plan").withField("cutoff", F.col("cutoff")).alias("_plan")
    )

    drawn = F.coalesce(_pareto_rank() <= F.col("_plan.cutoff"), F.lit(False))
    copies = F.when(
        F.col("_lot.size") > 0, F.col("_plan.whole") + drawn.cast("long")
    ).otherwise(0)
    added = {name: F.col(f"_plan.{name}") for name in ("source_size", "target")}
    mixed = skew_safe_join(entered, plans, "source", ["doc_id"]).withColumns(
        added | {"copies": copies}
    )
    return mixed.drop("_lot", "_plan")


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say, numbered from 0 in ``copy``."""
    taken = mixed.filter("copies > 0")
    return taken.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _build_sampling_plans(
    lots: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Per source: the whole copies, the words left to draw, and the chance per unit of appeal."""
    sources = lots.groupBy("source").agg(
        F.count("*").alias("n_documents"),
        F.sum("_lot.size").alias("source_size"),
        # Decimals add up to the same value in any order, which doubles do not.
        F.expr("double(sum(CAST(_lot.size * _lot.appeal AS DECIMAL(28, 6)))) AS mass"),
    )
    weights = weights.groupBy("source").agg(
        F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight")
    )
    sources = materialize(
        lookup_join(sources, weights, ["source"]).fillna(0.0, ["weight"])
    )
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - whole * F.col("source_size")
    plan = F.struct(
        "source_size",
        "target",
        whole.alias("whole"),
        remainder.alias("remainder"),
        F.try_divide(remainder, F.col("mass")).alias("chance"),
        F.ceil(F.sqrt("n_documents")).alias("bins"),
    )
    return with_source_targets(sources, scale, max_copies).select(
        "source", plan.alias("_plan")
    )


def _pareto_rank() -> Column:
    """The ratio ``q`` of random odds to inclusion odds, as ``q / (1 + q)``; 0 if it is certain."""
    luck = F.col("_lot.luck")
    chance = F.least(F.col("_plan.chance") * F.col("_lot.appeal"), F.lit(1.0))
    return luck * (1 - chance) / (luck * (1 - chance) + (1 - luck) * chance)


def _compute_rank_cutoffs(lots: DataFrame, plans: DataFrame) -> DataFrame:
    """Per source, the last rank that brings the drawn words nearer to the remainder.

    No source is sorted as a whole. A histogram of about √n bins finds the bin in which the words
    run out, and only the documents of that bin are put in order.
    """
    rank = _pareto_rank()
    share = F.col("_plan.remainder") / F.col("_plan.source_size")
    # Undoing the source's mean odds keeps the order, and spreads the ranks evenly over the bins.
    evened = F.try_divide(rank * share, rank * share + (1 - rank) * (1 - share))
    open_lots = skew_safe_join(lots, plans, "source", ["_lot"])
    entries = open_lots.filter("_plan.remainder > 0 AND _lot.size > 0").select(
        "source",
        "_lot.size",
        "_plan.remainder",
        rank.alias("rank"),
        F.floor(evened * F.col("_plan.bins")).alias("bin"),
    )

    def words_left(steps: DataFrame, step: str) -> DataFrame:
        totals = steps.groupBy("source", step, "remainder").agg(
            F.sum("size").alias("size"), F.max("rank").alias("last")
        )
        spent = F.sum("size").over(Window.partitionBy("source").orderBy(step)) - F.col(
            "size"
        )
        return totals.withColumn("remainder", F.col("remainder") - spent)

    bins = materialize(words_left(entries, "bin").filter("remainder > 0"))
    split = bins.filter("size > remainder").select("source", "bin", "remainder")
    inside = lookup_join(entries.drop("remainder"), split, ["source", "bin"], "inner")
    by_bin = bins.filter("size <= remainder").select("source", "last")
    one_by_one = (
        words_left(inside, "rank")
        .filter("size <= 2 * remainder")
        .select("source", "last")
    )
    return by_bin.union(one_by_one).groupBy("source").agg(F.max("last").alias("cutoff"))
