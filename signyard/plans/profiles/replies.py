"""Parse and validate the profile service's replies.

A reply is usable if its status is 200 and its body is a complete JSON object with a ``results``
array. Anything else is a failed call.
"""

import json
import re
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.functions.counts import conditional_counts
from signyard.functions.documents import (
    has_lossy_scalars,
    parse_object_lenient,
    protect_scalars,
    restore_scalars,
    parse_object_strict,
)
from signyard.functions.times import utc_day
from signyard.operators.barrier import with_columns_barrier
from signyard.operators.calls import Reply

CALL_KEY = ["sheet_id", "batch_num", "attempt"]
# Declaring the profile as a string preserves its JSON regardless of its schema.
SITE_RESULT_SCHEMA = "billboard_id string, status string, error string, profile string"
TITLE_EXPR = "from_json(profile, 'title string').title AS title"

_FAILURE_EXPR = """
    CASE
        WHEN answers IS NOT NULL THEN NULL
        WHEN http_status IS NULL THEN 'no reply'
        WHEN http_status <> 200 THEN 'HTTP status ' || http_status
        ELSE 'reply is not a JSON object with results'
    END
"""
_JSON_SEPARATOR_PATTERN = re.compile(r"[\s,:]*")
# A decoded JSON value and its raw source text.
_ParsedValue = tuple[object, str]


class SiteResult(NamedTuple):
    """One site's result in a reply. ``profile`` holds the unmodified JSON text."""

    billboard_id: str | None
    is_success: bool
    error: str | None
    profile: str | None


def is_unusable(reply: Reply) -> bool:
    """Return whether a single reply needs a retry, using the same rules as ``with_answers``."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    if reply.http_status != 200:
        return True
    try:
        members = json.loads(
            reply.body or "", object_pairs_hook=tuple, parse_constant=reject_constant
        )
    except (ValueError, RecursionError):
        return True
    if not isinstance(members, tuple):
        return True
    return not any(
        name == "results" and isinstance(value, list) for name, value in members
    )


def answers_in(reply: Reply) -> list[SiteResult]:
    """Parse a single usable reply as ``with_answers`` would, so it can be stored immediately."""
    candidates = (
        text
        for name, (_, text) in _parse_json_members(reply.body.strip())
        if name == "results"
    )
    *_, results_json = (text for text in candidates if text[0] == "[")
    site_results = []
    for _, result_json in _values(results_json):
        fields = dict(_parse_json_members(result_json))
        site_id, status, error = map(
            _as_text, map(fields.get, ("billboard_id", "status", "error"))
        )
        profile, text = fields.get("profile", (None, None))
        site_results.append(
            SiteResult(
                site_id, status == "success", error, None if profile is None else text
            )
        )
    return site_results


def _values(text: str) -> Iterator[_ParsedValue]:
    """Yield a valid JSON array's elements, or an object's alternating keys and values."""
    decoder, end = json.JSONDecoder(), 1
    while (start := _JSON_SEPARATOR_PATTERN.match(text, end).end()) < len(text) - 1:
        value, end = decoder.raw_decode(text, start)
        yield value, text[start:end]


def _parse_json_members(text: str) -> list[tuple[str, _ParsedValue]]:
    pairs = batched(_values(text), 2) if text[0] == "{" else ()
    return [(name, member) for (name, _), member in pairs]


def _as_text(member: _ParsedValue | None) -> str | None:
    value, text = member or (None, None)
    return value if value is None or isinstance(value, str) else text


def with_answers(replies: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed ``answers``, or a ``failure`` reason if it is unusable."""
    raw_results = parse_object_lenient("body", "results array<string>")["results"]
    parsed_individually = F.transform(
        raw_results, lambda result: F.from_json(result, SITE_RESULT_SCHEMA)
    )
    # Parsing all results at once is much faster, but fails if one of them is not an object.
    parsed_in_bulk = parse_object_strict(
        "body", f"results array<struct<{SITE_RESULT_SCHEMA}>>"
    )["results"]
    answers = F.coalesce(parsed_in_bulk, parsed_individually)
    parsed_replies = with_columns_barrier(
        replies, answers=F.when(F.col("http_status") == 200, answers)
    )
    output_columns = {
        "answers": _with_exact_profiles(),
        "failure": F.expr(_FAILURE_EXPR),
    }
    return parsed_replies.withColumns(output_columns).drop("body")


def _with_exact_profiles() -> Column:
    """Return ``answers``, re-extracting the profiles in the rare case that parsing was lossy."""
    results = F.from_json(protect_scalars("body", "profile"), "results array<string>")[
        "results"
    ]

    def restore_profile(answer: Column, result: Column) -> Column:
        profile = F.from_json(result, "profile string")["profile"]
        return answer.withField("profile", restore_scalars(profile))

    is_lossy = has_lossy_scalars("body", "profile")
    return F.when(is_lossy, F.zip_with("answers", results, restore_profile)).otherwise(
        F.col("answers")
    )


def parse_recorded_calls(replies: DataFrame) -> DataFrame:
    """Deduplicate recorded calls and parse them using ``with_answers``."""
    return with_answers(replies.distinct())


def explode_answers(calls: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per answer, with its 1-based ``pos`` in the reply and profile ``title``."""
    return (
        calls.select(*keep_columns, F.posexplode("answers").alias("index", "answer"))
        .selectExpr(*keep_columns, "index + 1L AS pos", "answer.*")
        .selectExpr("*", TITLE_EXPR)
    )


def failed_calls(calls: DataFrame) -> DataFrame:
    """Return the calls without a usable reply, along with their failure reasons."""
    return calls.filter("failure IS NOT NULL").drop("answers")


def compute_daily_reliability(calls: DataFrame) -> DataFrame:
    """Count call outcomes, retries and successful retries per UTC day."""
    outcome_counts = conditional_counts(
        calls="true",
        usable="failure IS NULL",
        timeouts="http_status IS NULL",
        http_errors="http_status <> 200",
        bad_bodies="http_status = 200 AND failure IS NOT NULL",
        retries="attempt > 1",
        rescued="attempt > 1 AND failure IS NULL",
    )
    return calls.groupBy(utc_day("received_at").alias("day")).agg(*outcome_counts)
