"""Detect licenses by hashing canonicalized text, using only built-in Spark expressions.

Following the SPDX matching guidelines, two texts are the same license if they differ only in case,
whitespace, punctuation, list markers, copyright lines and equivalent spellings. Documents and known
licenses are normalized the same way and joined on the SHA-256 digest of the result. A license
embedded in a longer document is extracted by its known prefix and length, then joined the same way.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.llm.batches import sanitize_text
from signyard.llm.joins import skew_safe_join
from signyard.llm.license_texts import (
    LICENSES,
    NOTICE_TEMPLATES,
    OFFICIAL_TEXTS,
    USAGE_CATEGORIES,
)
from signyard.operators.barrier import with_columns_barrier
from signyard.operators.groups import is_broadcastable
from signyard.sources.workspace import materialize

# Equivalent spellings, as they appear after spaces and punctuation are removed.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "copyright\nowner": "copyright\nholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "version": "v",
    "whilst": "while",
    "wilful": "willful",
}
# Line noise is a copyright statement or list marker at the start of a line, after any comment
# characters. A wrapped sentence starting with "copyright notice" has no year or symbol and is kept.
# A statement ends at the end of its line, or where a later sentence on that line starts a notice.
_NOTICE_PATTERN = (
    r"[.;,]\h++(?:all rights reserved|(?:licen[sc]ed|released|distributed) under|licen[sc]e:"
    r"|this (?:work|project|software) is|spdx-)"
)
_LINE_NOISE_PATTERN = (
    r"\n[^\p{L}\p{N}\n(©]*+(?:"
    r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[<\[{]y)|©|\(c\)\h*+(?:\d{4}|copyright))"
    rf"[^\n]*?(?=\n|\z|{_NOTICE_PATTERN})(?:[.;,]\h++all rights reserved(?={_NOTICE_PATTERN}))?"
    r"|\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h))"
)
_SCOPES = ("text", "paragraph", "passage", "line")
# Known texts of at least PASSAGE_CHARS are also matched as passages, located by their prefix.
PASSAGE_CHARS = 200
PREFIX_CHARS = 24
_PASSAGE_SCOPE = _SCOPES.index("passage")


def canonicalize_lines(text: Column) -> Column:
    """Normalize text for license matching, keeping only letters, digits and newlines."""
    lowered = F.concat(F.lit("\n"), F.replace(F.lower(text), F.lit("&"), F.lit("and")))
    expanded = F.regexp_replace(lowered, r"\+(?<=\d\+)", "orlater")
    normalized = F.regexp_replace(
        F.regexp_replace(expanded, _LINE_NOISE_PATTERN, "\n"), r"[^\p{L}\p{N}\n]+", ""
    )
    for variant, standard in SPELLING_VARIANTS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(standard))
    return normalized


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in licenses as ``license``, ``usage`` and ``text`` rows.

    Includes each license's notices, and its texts with every title variant.
    """
    entries = [
        {"license": name, "usage": usage, "names": [name, *aliases], "texts": texts}
        for name, usage, aliases, texts in LICENSES
    ]
    entry_schema = "struct<license: string, usage: string, names: array<string>, texts: array<string>>"
    licenses = spark.range(1, numPartitions=1).select(
        F.inline(_listed(entries, entry_schema)),
        _listed(NOTICE_TEMPLATES, "string").alias("notices"),
    )
    notices = "flatten(transform(names, name -> transform(notices, n -> replace(n, '{}', name))))"
    titles = "flatten(transform(names || array(''), n -> array(n, n || ' all rights reserved')))"
    titled_texts = f"flatten(transform(texts, text -> transform({titles}, head -> head || ' ' || text)))"
    return licenses.selectExpr(
        "license", "usage", f"explode({notices} || {titled_texts}) AS text"
    )


def compute_fingerprints(licenses: DataFrame) -> DataFrame:
    """Compute the prefix (``opening``), ``length`` and ``digest`` of each canonical ``text``."""
    canonical = with_columns_barrier(
        licenses.select("license", "usage", "text"),
        flat=_remove_newlines(_canonical_text()),
    )
    return canonical.filter("flat <> ''").selectExpr(
        *("license", "usage", f"left(flat, {PREFIX_CHARS}) AS opening"),
        *("length(flat) AS length", "sha2(flat, 256) AS digest"),
    )


def scan(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Return each document's ``licenses``, their strictest ``usage`` and the ``matched`` scope.

    The ``licenses`` argument has ``license``, ``usage`` and ``text`` columns. A match on the whole
    text overrides all others. Licenses embedded in longer documents are found by matching whole
    paragraphs, whole lines, and passages that start a line with the prefix of a long known text.
    "All rights reserved" is dropped if the document matches another license. Partial matches do
    not count, so a sentence that only mentions or modifies a license is not detected.

    Unmatched documents, including those with null or empty text, get an empty list and usage
    ``unknown``. Long texts are not truncated and need a few times their size in memory. Rows are
    deduplicated by id (including null) and canonical text. Other columns are ignored, and empty
    input produces empty output.
    """
    licenses = (
        _builtin_fingerprints(docs.sparkSession)
        if licenses is None
        else compute_fingerprints(licenses)
    )
    strictness = F.array_position(
        F.array(*map(F.lit, USAGE_CATEGORIES)), F.col("usage")
    )
    licenses = materialize(licenses.withColumn("strictness", strictness).distinct())
    units = _with_passage_digests(_extract_match_units(docs), licenses)
    joined = skew_safe_join(
        units, licenses.drop("opening", "length"), "digest", ["doc_id"]
    )
    match = F.when(
        F.isnotnull("license"), F.struct("strictness", "usage", "scope", "license")
    )
    doc_matches = joined.groupBy("doc_id", "canonical_sha256").agg(
        F.collect_set(match).alias("found")
    )
    for preferred in ("m.scope = 0", "m.usage IS DISTINCT FROM 'proprietary'"):
        filter_expr = f"if(exists(found, m -> {preferred}), filter(found, m -> {preferred}), found)"
        doc_matches = doc_matches.withColumn("found", F.expr(filter_expr))
    return doc_matches.select(
        "doc_id",
        F.array_sort(F.array_distinct("found.license")).alias("licenses"),
        F.coalesce(F.array_max("found")["usage"], F.lit("unknown")).alias("usage"),
        F.get(F.array(*map(F.lit, _SCOPES)), F.array_min("found.scope")).alias(
            "matched"
        ),
        "canonical_sha256",
    )


def _builtin_fingerprints(spark: SparkSession) -> DataFrame:
    usages = {name: usage for name, usage, _, _ in LICENSES}
    entries = [
        {
            "license": name,
            "usage": usages[name],
            "opening": prefix,
            "length": length,
            "digest": digest,
        }
        for name, (prefix, length, digest) in OFFICIAL_TEXTS.items()
    ]
    entry_schema = "struct<license: string, usage: string, opening: string, length: int, digest: string>"
    official = spark.range(1, numPartitions=1).select(
        F.inline(_listed(entries, entry_schema))
    )
    return compute_fingerprints(known_licenses(spark)).unionByName(official)


def _listed(values: object, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _canonical_text() -> Column:
    return canonicalize_lines(sanitize_text())


def _remove_newlines(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))


def _hash_lines(lines: Column) -> Column:
    return F.sha2(_remove_newlines(lines), 256)


def _extract_match_units(docs: DataFrame) -> DataFrame:
    """Extract text, multi-line paragraph and line digests, and passage prefixes, by ``scope``."""
    canonical = with_columns_barrier(
        docs.select("doc_id", "text"), lines=_canonical_text()
    )
    canonical = with_columns_barrier(
        canonical.drop("text"), canonical_sha256=_hash_lines(F.col("lines"))
    )
    paragraphs = F.filter(
        F.split("lines", "\n\n"), lambda lines: lines.rlike("[^\n]\n[^\n]")
    )
    prefix_pattern = rf"\n(?=((?:[^\n]\n*+){{{PREFIX_CHARS}}}))"
    units = F.array(
        F.array("canonical_sha256"),
        F.transform(paragraphs, _hash_lines),
        F.array_distinct(
            F.transform(
                F.regexp_extract_all("lines", F.lit(prefix_pattern)), _remove_newlines
            )
        ),
        F.transform(F.array_remove(F.split("lines", "\n"), ""), _hash_lines),
    )
    scoped = canonical.select("*", F.posexplode(units).alias("scope", "units"))
    return scoped.withColumn(
        "lines",
        F.when(F.col("scope") == _PASSAGE_SCOPE, _remove_newlines(F.col("lines"))),
    )


def _with_passage_digests(units: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Explode to one row per ``digest``, hashing passages that share a long known text's prefix."""
    passage_specs = (
        fingerprints.filter(f"length >= {PASSAGE_CHARS}")
        .select("opening", "length")
        .distinct()
    )
    if not is_broadcastable(passage_specs):
        raise ValueError(
            "Too many long licence texts: every task needs all their openings"
        )
    spec_dicts = [spec.asDict() for spec in passage_specs.collect()]
    passage_specs = _listed(spec_dicts, "struct<opening: string, length: int>")

    def hash_passages(spec: Column) -> Column:
        suffix_length = spec["length"] - PREFIX_CHARS
        pattern = F.format_string("(?=(%s.{%d}))", spec["opening"], suffix_length)
        return F.transform(F.regexp_extract_all("lines", pattern), _hash_lines)

    matching_specs = F.filter(
        passage_specs, lambda spec: F.array_contains("units", spec["opening"])
    )
    passage_digests = F.flatten(F.transform(matching_specs, hash_passages))
    digests = F.when(F.col("scope") == _PASSAGE_SCOPE, passage_digests).otherwise(
        F.col("units")
    )
    return units.select(
        "doc_id", "canonical_sha256", "scope", F.explode(digests).alias("digest")
    )
