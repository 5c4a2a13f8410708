"""A positional inverted index of a corpus, built and queried with built-in Spark expressions only.

Each task sorts its own documents' postings by term and writes them as one Parquet segment. Indexing
therefore needs no shuffle, and a frequent term's posting list is spread across all segments.
Phrase search shifts each term's posting list by its offset in the phrase and intersects the lists.
It starts with the two rarest terms, so frequent terms are looked up only at candidate positions.
"""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.llm import joins
from signyard.llm.batches import sanitize_text
from signyard.operators.groups import salted_lookup
from signyard.sources.workspace import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Candidate verification fetches postings in spans of 2 ** _SPAN_BITS positions.
_SPAN_BITS = 6

_Lookup = Callable[..., DataFrame]


def extract_words(text: Column) -> Column:
    """Tokenize text into the words used by the index."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    """Hash a word to a 64-bit term id, lowercasing ASCII letters only."""
    is_ascii = F.octet_length(word) == F.length(word)
    ascii_lowered = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(F.when(is_ascii, F.lower(word)).otherwise(ascii_lowered))


def build_index(docs: DataFrame, path: str) -> "PositionalIndex":
    """Index every word in ``text`` and write the postings to ``path``, which must not exist.

    Each row is a separate document, even if its ``doc_id`` is null or duplicated. Null or empty
    texts have no words, and long texts are not truncated. Other columns are ignored.
    """
    # A trailing sentinel posting with a null term stores each document's id and length. The same
    # task writes it and the other postings, so they share a document number even after a retry.
    words = F.array_append(
        extract_words(sanitize_text()), F.lit(None).cast("string")
    ).alias("words")
    numbered = docs.select(
        F.monotonically_increasing_id().alias("doc"), "doc_id", words
    )
    exploded = numbered.select(
        "doc", "doc_id", F.posexplode("words").alias("pos", "word")
    )
    is_sentinel = F.isnull("word")
    postings = exploded.select(
        F.when(~is_sentinel, term_of(F.col("word"))).alias("term"),
        *("doc", "pos"),
        F.when(is_sentinel, F.col("doc_id")).alias("doc_id"),
    )
    postings.sortWithinPartitions("term").write.parquet(str(path), compression="zstd")
    return PositionalIndex(docs.sparkSession, path)


class PositionalIndex:
    """A persisted index that can be queried repeatedly without the source texts."""

    def __init__(self, spark: SparkSession, path: str):
        self._stored = spark.read.parquet(str(path))

    def documents(self) -> DataFrame:
        """Return each document's internal number ``doc``, its ``doc_id`` and its ``n_words``."""
        sentinels = self._stored.filter("term IS NULL")
        return sentinels.selectExpr("doc", "doc_id", "bigint(pos) AS n_words")

    def postings(self, word: str | None = None) -> DataFrame:
        """Return ``term``, ``doc`` and ``pos`` for all postings, or only those of ``word``."""
        term = F.col("term")
        predicate = term.isNotNull() if word is None else term == term_of(F.lit(word))
        return self._stored.filter(predicate).select("term", "doc", "pos")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return the results of ``matches`` with each document's ``doc_id``."""
        results = self.matches(phrases, slop).join(self.documents(), "doc")
        return results.select("doc_id", "phrase", "start", "end")

    def matches(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find each ``phrase``, returning ``doc`` and the zero-based word range ``[start, end)``.

        The words must appear in order, with at most ``slop`` intervening words in total. Only the
        shortest match is returned for each start position. Phrases are deduplicated, and those
        that are null or contain no words never match.
        """
        if slop < 0:
            raise ValueError("The slop cannot be negative")
        terms = F.transform(extract_words(sanitize_text("phrase")), term_of).alias(
            "terms"
        )
        phrase_no = F.monotonically_increasing_id().alias("phrase_no")
        queries = materialize(
            phrases.select("phrase").distinct().select(phrase_no, "phrase", terms)
        )
        query_terms = queries.selectExpr(
            "phrase_no", "size(terms) AS size", "posexplode(terms) AS (offset, term)"
        )
        lookup = (
            _broadcast_lookup
            if query_terms.count() <= joins.BROADCAST_KEYS
            else salted_lookup
        )
        shift = F.explode(F.sequence(F.lit(0), F.lit(slop)))

        candidates = materialize(
            self._candidates(self._rarest_pairs(query_terms, lookup), shift, lookup)
        )
        expected = lookup(
            candidates, query_terms, ["phrase_no"], ["doc", "start"], "inner"
        )
        expected = expected.withColumn("shift", shift).filter("offset > 0 OR shift = 0")
        expected = expected.selectExpr("*", "start + offset + shift AS pos")
        verified = _filter_ordered_matches(
            expected.join(self._postings_near(expected), ["doc", "pos", "term"])
        )
        phrase_texts = queries.select("phrase_no", "phrase")
        return joins.skew_safe_join(
            verified, phrase_texts, "phrase_no", ["doc", "start"]
        ).drop("phrase_no")

    def _postings_of(self, terms: DataFrame, lookup: _Lookup) -> DataFrame:
        return lookup(
            self.postings(), terms.distinct(), ["term"], ["doc", "pos"], "left_semi"
        )

    def _postings_near(self, positions: DataFrame) -> DataFrame:
        """Prefilter postings by ``doc`` and ``pos`` without a shuffle, allowing false positives."""
        span_key = F.xxhash64("doc", F.shiftright("pos", _SPAN_BITS)).alias("stretch")
        postings = self.postings().select("*", span_key)
        flagged = joins.with_may_match(postings, positions.select(span_key), "stretch")
        return flagged.filter("may_match").select("term", "doc", "pos")

    def _rarest_pairs(self, query_terms: DataFrame, lookup: _Lookup) -> DataFrame:
        """Return each phrase's rarest ``term``, its second rarest and the ``gap`` between them.

        Phrases with a term that is missing from the index are dropped.
        """
        counts = (
            self._postings_of(query_terms.select("term"), lookup)
            .groupBy("term")
            .count()
        )
        indexed_terms = lookup(query_terms, counts, ["term"], ["phrase_no"], "inner")
        by_frequency = F.sort_array(F.collect_list(F.struct("count", "term", "offset")))
        pairs = (
            indexed_terms.groupBy("phrase_no", "size")
            .agg(by_frequency.alias("words"))
            .filter("size(words) = size")
            .selectExpr(
                "phrase_no", "words[0] AS first", "words[least(size, 2) - 1] AS second"
            )
            .selectExpr(
                *("phrase_no", "first.term", "first.offset", "second.term AS partner"),
                "second.offset - first.offset AS gap",
            )
        )
        return materialize(pairs)

    def _candidates(
        self, pairs: DataFrame, shift: Column, lookup: _Lookup
    ) -> DataFrame:
        """Return each candidate ``start`` position where a phrase's two rarest terms match.

        Overlapping windows of a text usually share the same pair, which is intersected only once.
        """
        pair_cols = ["term", "partner", "gap"]
        position_cols = ["doc", "pos"]
        anchors = lookup(
            self.postings(),
            pairs.select(pair_cols).distinct(),
            ["term"],
            position_cols,
            "inner",
        )
        expected_pos = F.expr("pos + gap + int(sign(gap)) * shift")
        anchors = anchors.withColumn("shift", shift).withColumn(
            "expected", expected_pos
        )
        partners = self._postings_of(pairs.selectExpr("partner AS term"), lookup)
        partners = partners.toDF("partner", "doc", "expected")
        pair_matches = anchors.join(partners, partners.columns, "left_semi").select(
            *pair_cols, *position_cols
        )
        return (
            lookup(pair_matches, pairs, pair_cols, position_cols, "inner")
            .withColumn("shift", shift)
            .selectExpr("doc", "phrase_no", "pos - offset - shift AS start")
            .filter("start >= 0")
            .distinct()
        )


def _broadcast_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    _spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    return rows.join(F.broadcast(table), on, how)


def _filter_ordered_matches(term_matches: DataFrame) -> DataFrame:
    """Keep candidates whose terms all match in order, with non-decreasing ``shift``."""
    match_expr = """
        aggregate(
            sort_array(collect_list((offset, shift))),
            (0 AS offset, 0 AS shift),
            (due, word) -> if(
                word.offset = due.offset AND word.shift >= due.shift,
                (due.offset + 1 AS offset, word.shift AS shift),
                due))
    """
    return (
        term_matches.groupBy("doc", "phrase_no", "start", "size")
        .agg(F.expr(match_expr).alias("reached"))
        .filter("reached.offset = size")
        .selectExpr("doc", "phrase_no", "start", "start + size + reached.shift AS end")
    )
