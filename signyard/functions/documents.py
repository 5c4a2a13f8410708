"""Strict JSON parsing. Plain ``from_json`` accepts truncated input and ignores trailing content."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from signyard.functions import ColumnOrName

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?\d[\d.eE+-]*+"
# Matches numbers that may lose precision as a double due to many digits or a large exponent.
_LOSSY_NUMBER_PATTERN = r"-?(?:[\d.]{17}|[\d.]++[eE][+-]?\d{3})"
# These type markers are Unicode noncharacters, which are reserved for internal use.
_WAS_NUMBER, _WAS_STRING = "\ufdd0", "\ufdd1"


def _parse_with_sentinel(text: ColumnOrName, schema: str) -> Column:
    """Parse the text in a wrapper whose trailing sentinel field is only reached for valid JSON."""
    wrapped_json = F.concat(F.lit('{"value":['), text, F.lit('],"closed":true}'))
    wrapper_schema = f"value array<struct<{schema}>>, closed boolean, fault string"
    return F.from_json(
        wrapped_json,
        wrapper_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )


def parse_object_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse exactly one complete JSON object, returning null if any field has the wrong type."""

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = (
            parsed["closed"] & parsed["fault"].isNull() & (F.size(parsed["value"]) == 1)
        )
        return F.when(is_valid, parsed["value"][0])

    # Bind the result to a lambda variable via a one-element array so the JSON is parsed only once.
    return F.transform(F.array(_parse_with_sentinel(text, schema)), unwrap_if_valid)[0]


def is_json_object(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one complete JSON object; never null."""
    return parse_object_strict(text, "").isNotNull()


def parse_object_lenient(text: ColumnOrName, schema: str) -> Column:
    """Parse exactly one complete JSON object, setting fields with the wrong type to null."""
    partial_result = F.when(
        is_json_object(text), F.from_json(text, schema, STRICT_JSON_OPTIONS)
    )
    return F.coalesce(parse_object_strict(text, schema), partial_result)


def has_lossy_scalars(text: ColumnOrName, field: str) -> Column:
    """Return whether parsing the field as a string may round a number or drop a string's quotes."""
    return F.regexp_like(
        text, F.lit(rf'[:,\[]\s*+{_LOSSY_NUMBER_PATTERN}|"{field}"\s*+:\s*+"')
    )


def protect_scalars(text: ColumnOrName, field: str) -> Column:
    """Encode lossy numbers and a string-valued ``field`` in valid JSON as type-marked strings."""
    skip_pattern = rf'(?:[^"\d-]++|{_STRING_PATTERN}|(?!{_LOSSY_NUMBER_PATTERN}){_NUMBER_PATTERN})*+'
    marked = F.regexp_replace(text, rf'("{field}"\s*+:\s*+")', f"$1{_WAS_STRING}")
    return F.regexp_replace(
        marked, rf"\G({skip_pattern})({_NUMBER_PATTERN})", f'$1"{_WAS_NUMBER}$2"'
    )


def restore_scalars(value: Column) -> Column:
    """Restore the exact JSON text of a field parsed as a string after ``protect_scalars``."""
    unmarked = F.substr(value, F.lit(2))
    return (
        F.when(value.startswith(_WAS_NUMBER), unmarked)
        .when(value.startswith(_WAS_STRING), F.to_json(unmarked.cast("variant")))
        .otherwise(
            F.regexp_replace(value, f'"{_WAS_NUMBER}([^"]*)"|{_WAS_STRING}', "$1")
        )
    )


def deduplicate_map_keys(map_col: Column) -> Column:
    """Keep the last value for each key of a parsed JSON map; null returns an empty map."""
    reversed_entries = F.reverse(F.map_entries(map_col))
    keys = F.array_distinct(F.map_keys(map_col))

    def get_last_entry(key: Column) -> Column:
        return F.element_at(
            reversed_entries, F.array_position(reversed_entries["key"], key).cast("int")
        )

    # Each key lookup copies all entries, so only rebuild the rare maps that have duplicate keys.
    deduplicated = F.map_from_entries(F.transform(keys, get_last_entry))
    return F.coalesce(
        F.when(F.size(keys) < F.size(map_col), deduplicated), map_col, F.create_map()
    )
