"""Detect n-gram overlap between training documents and a benchmark using a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signyard.llm.batches import sanitize_text
from signyard.llm.joins import skew_safe_join
from signyard.llm.postings import PositionalIndex, build_index, extract_words
from signyard.operators.barrier import with_columns_barrier
from signyard.sources.workspace import materialize, create_scratch_folder


def extract_item_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the ``width``-word n-grams of each item, with ``item_id`` cast to string.

    An item with fewer than ``width`` words yields a single n-gram.
    """
    if width < 1:
        raise ValueError("A window holds at least one word")
    items = with_columns_barrier(
        benchmark.select("item_id", "text"), words=extract_words(sanitize_text())
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width, F.lit(0)) + 1)
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, width), " ")
    )
    return items.select(
        F.col("item_id").cast("string"), F.explode(ngrams).alias("phrase")
    )


def find_overlap(
    index: PositionalIndex, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Report each indexed document's overlap with the ``text`` of the benchmark items.

    A word is matched if it falls within an occurrence of any item's n-gram, allowing up to ``slop``
    inserted words. ``spans`` lists the contiguous ranges of matched words, from ``start`` to
    ``end`` (exclusive), which cover ``n_hit`` of the ``n_words``. ``item_ids`` lists the matching
    items, sorted as strings. A document with any match is flagged ``contaminated``.

    Null and empty texts on either side never match. Duplicate documents each get a row, while
    duplicate items count once. An item with a null id still matches but is omitted from
    ``item_ids``. Other columns are ignored. An empty benchmark flags no documents, and an empty
    index returns an empty result.
    """
    ngrams = materialize(extract_item_ngrams(benchmark, width).distinct())
    matches = materialize(index.matches(ngrams, slop))
    item_matches = skew_safe_join(
        matches.select("doc", "phrase").distinct(), ngrams, "phrase", ["doc"]
    )
    items_by_doc = item_matches.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    overlaps = _merge_spans(matches).join(items_by_doc, "doc")
    return (
        index.documents()
        .join(overlaps, "doc", "left")
        .selectExpr(
            *(
                "doc_id",
                "n_words",
                "nvl(n_hit, 0) AS n_hit",
                "n_hit IS NOT NULL AS contaminated",
            ),
            *(f"nvl({name}, array()) AS {name}" for name in ("item_ids", "spans")),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Remove documents that overlap with the benchmark, preserving all columns.

    Rows with the same ``doc_id``, including null, are all dropped if any of them is contaminated.
    """
    index = build_index(
        docs, f"{create_scratch_folder(docs.sparkSession, 'index')}/postings"
    )
    contaminated_ids = (
        find_overlap(index, benchmark, width, slop)
        .filter("contaminated")
        .select("doc_id")
    )
    return skew_safe_join(
        docs, contaminated_ids.distinct(), "doc_id", ["text"], "left_anti"
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches per ``doc`` and count the words they cover."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span_no", F.count_if("after_gap").over(doc_window))
        .groupBy("doc", "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(
            F.expr("sum(end - start) AS n_hit"),
            F.expr("sort_array(collect_list((start, end))) AS spans"),
        )
    )
