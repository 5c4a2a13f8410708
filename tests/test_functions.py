"""Test the shared column expressions on hand-picked and random values."""

import json
import random
import time
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from signyard.functions import documents, numbers, text, times
from signyard.operators.barrier import with_columns_barrier
from signyard.operators.calls import Reply
from signyard.plans.profiles.replies import is_unusable, with_answers
from tests.support import make_df, minutes_after_start, values


def evaluate(spark, expression, inputs, data_type="string"):
    df = make_df(spark, f"x {data_type}", [{"x": value} for value in inputs])
    return values(df.select("x", expression(F.col("x")).alias("y")), "x", "y")


CASES = {
    text.strip: {
        "\xa0\t a b\u2003\r\n": "a b",
        " ": "",
        "\u200ba": "\u200ba",
        None: None,
    },
    text.strip_end: {"  a\xa0\r": "  a"},
    text.squeeze: {" a \xa0\n b ": "a b", None: ""},
    text.capitalize: {"dIGITAL OOH": "Digital ooh", "": "", "éA": "Éa"},
    text.title_case: {
        "navi-mumbai o'NEIL": "Navi-Mumbai O'Neil",
        " île 2b": " Île 2B",
        "": "",
    },
    text.comma_list: {"a, ,b\xa0,a,": ["a", "b", "a"], " ": [], None: []},
    numbers.number: {
        **{"\xa012.5 ": 12.5, "-1e2": -100.0, "+.5": 0.5, "5.": 5.0, "1e308": 1e308},
        **dict.fromkeys(
            ["12d", "1f", "12,5", "nan", "Infinity", "1e999", "0x1", "٣", "", "1 2"]
        ),
    },
    numbers.whole_number: {
        **{"2.9": 2, "-2.9": -2, "1e3": 1000, "1e-999999999": 0, "0." + "3" * 60: 0},
        **{
            "9223372036854775807": 2**63 - 1,
            "-9223372036854775808": -(2**63),
            "0e50": 0,
        },
        **dict.fromkeys(["9223372036854775808", "1e999999999", "two", None]),
    },
    numbers.price: {
        "Rs. 42,000": 42000,
        "-500": 500,
        "1.5 Lakh": 1.5,
        ".5": 5,
        "on request": None,
    },
}


@pytest.mark.parametrize(
    "expression", CASES, ids=lambda expression: expression.__name__
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_text_expressions(spark, configure, expression, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert evaluate(spark, expression, CASES[expression]) == CASES[expression]


def test_grouped_digits_truncates_and_adds_thousands_separators(spark):
    cases = {1234567.9: "1,234,567", 0.0: "0", -0.5: "0", -1234.9: "-1,234", None: None}
    assert evaluate(spark, numbers.grouped_digits, cases, "double") == cases


def test_plain_decimal_returns_shortest_round_trip_representation(spark):
    rng = random.Random(3)
    inputs = {0.0, 20.0, 1e7, 12345678.5, 0.001, 0.0005, -2.5e-7, 2e23, 1e22, 10 / 3}
    inputs |= {rng.uniform(-1, 1) * 10 ** rng.randint(-9, 25) for _ in range(500)}
    fixed_point = {value: format(Decimal(repr(value)), "f") for value in inputs}
    expected = {
        value: digits if "." in digits else f"{digits}.0"
        for value, digits in fixed_point.items()
    }
    assert evaluate(spark, numbers.plain_decimal, inputs, "double") == expected


def make_corrupt_documents():
    """Return variants of a synthetic JSON response, truncated and corrupted at every offset."""
    valid_json = (
        '{"id": 1.5e3, "x": [true, {"y": "\\n"}], "results": [{"a": null}, 3, "b"]}'
    )
    payloads = {
        valid_json,
        f" {valid_json}\n",
        f"{valid_json},{valid_json}",
        f'{valid_json},"z":1',
        f"[{valid_json}]",
        "null",
    }
    payloads |= {
        '{"results": [NaN]}',
        '{"results": [], "results": 1}',
        "{'results': []}",
        '""',
    }
    for offset in range(len(valid_json) + 1):
        payloads |= {
            valid_json[:offset],
            valid_json[:offset] + valid_json[offset + 1 :],
        }
        payloads |= {
            valid_json[:offset] + char + valid_json[offset:] for char in ',}]"x\n'
        }
    return sorted(payloads)


def test_only_complete_json_objects_are_accepted(spark):
    def is_object(document):
        try:
            return isinstance(json.loads(document), dict) and "NaN" not in document
        except ValueError:
            return False

    def is_parsed(schema, document):
        return documents.parse_object_lenient(document, schema).isNotNull()

    payloads = make_corrupt_documents()
    expected = {document: is_object(document) for document in payloads}
    assert evaluate(spark, documents.is_json_object, payloads) == expected
    for schema in ("results array<string>", "x array<struct<y string>>, id string"):
        assert evaluate(spark, partial(is_parsed, schema), payloads) == expected


def test_lenient_parse_tolerates_type_mismatch_but_rejects_malformed_json(spark):
    def parse_field(document):
        return documents.parse_object_lenient(document, "a array<string>, b string")[
            "b"
        ]

    cases = {
        '{"a": ["x"], "b": "kept"}': "kept",
        '{"a": {"x": 1}, "b": "kept"}': "kept",
        '{"b": "lost", "a": {"x": 1}': None,
        '{"b": "lost"} {}': None,
    }
    assert evaluate(spark, parse_field, cases) == cases


def test_duplicate_map_key_keeps_first_position_and_last_value(spark):
    def deduplicate_json_keys(document):
        map_col = F.from_json(document, "map<string,string>")
        return F.to_json(documents.deduplicate_map_keys(map_col))

    cases = {
        '{"b": "1", "a": "2", "b": null}': '{"b":null,"a":"2"}',
        '{"b": "1", "a": null}': '{"b":"1","a":null}',
        **dict.fromkeys(["{}", None], "{}"),
    }
    assert evaluate(spark, deduplicate_json_keys, cases) == cases


def test_wide_map_without_duplicates_skips_per_key_lookup(spark):
    wide_json = json.dumps({f"column {n}": "x" for n in range(30_000)})
    df = make_df(spark, "x string", [{"x": wide_json}])
    parsed_df = with_columns_barrier(df, members=F.from_json("x", "map<string,string>"))
    start_time = time.monotonic()
    deduplicated_map = documents.deduplicate_map_keys(F.col("members"))
    assert parsed_df.select(F.size(deduplicated_map)).first()[0] == 30_000
    assert time.monotonic() - start_time < 15


def test_retry_check_matches_reported_failures(spark):
    payloads = make_corrupt_documents()
    rows = [{"sent": body, "body": body, "http_status": 200} for body in payloads]
    parsed_df = with_answers(
        make_df(spark, "sent string, body string, http_status int", rows)
    )
    failed_by_body = values(
        parsed_df.withColumn("failed", F.isnotnull("failure")), "sent", "failed"
    )
    assert failed_by_body == {body: is_unusable(Reply(200, body)) for body in payloads}


def test_calendar_buckets_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    timestamps = [minutes_after_start(-0.001), minutes_after_start(0)]
    days = evaluate(spark, times.utc_day, timestamps, "timestamp")
    hours = evaluate(spark, times.utc_hour, timestamps, "timestamp")
    assert [days[ts] for ts in timestamps] == [date(2025, 2, 28), date(2025, 3, 1)]
    assert [hours[ts] for ts in timestamps] == [
        minutes_after_start(-60),
        minutes_after_start(0),
    ]
