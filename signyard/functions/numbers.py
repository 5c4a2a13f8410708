"""Parse numbers from free text and format them for display. Bad input gives null, not an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from signyard.functions import ColumnOrName
from signyard.functions.text import SPACE

# Digits with an optional fractional part. The lookbehind prevents matches starting after a digit.
DECIMAL_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++)?"

_FULL_NUMBER_PATTERN = rf"\A{SPACE}*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?){SPACE}*+\z"


def extract_group(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match. No match returns null, which is cheap to cast."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def extract_number(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match as a double."""
    return extract_group(text, pattern, group).try_cast("double")


def number(text: ColumnOrName) -> Column:
    """Parse the entire string as a finite double. A plain cast would also accept '12d' and 'nan'."""
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return F.nanvl(extract_number(text, _FULL_NUMBER_PATTERN) % math.inf, F.lit(None))


def whole_number(text: ColumnOrName) -> Column:
    """Parse the entire string as a long, truncating toward zero; null on 64-bit overflow."""
    numeric_text = extract_group(text, _FULL_NUMBER_PATTERN)
    magnitude = F.abs(numeric_text.try_cast("double"))
    # Casting via decimal preserves all 64 bits, but needs a guard for exponents like 1e-999999999.
    return F.when(magnitude < 1, 0).when(
        magnitude < 1e19, numeric_text.try_cast("decimal(38,18)").try_cast("long")
    )


def price(text: ColumnOrName) -> Column:
    """Extract the first unsigned decimal after removing commas: 'Rs. 42,000/-' becomes 42000."""
    return extract_number(F.replace(text, F.lit(",")), f"({DECIMAL_PATTERN})")


def grouped_digits(value: Column) -> Column:
    """Truncate a double toward zero and format it with commas as thousands separators."""
    return F.format_number(value - value % 1, 0)


def plain_decimal(value: Column) -> Column:
    """Return the shortest round-trip string with no exponent and at least one decimal place."""
    text = value.cast("string")
    # Scientific notation is rare, so handle it in a lambda to keep that path out of codegen.
    expanded = F.transform(F.array(_to_shortest_scientific(value)), _to_plain_decimal)[
        0
    ]
    return F.when(text.contains("E"), expanded).otherwise(text)


def _to_shortest_scientific(value: Column) -> Column:
    # Older JVMs print some large doubles with extra digits, so try shorter representations first.
    short, rounded, full = (
        F.format_string(f"%.{decimals}E", value) for decimals in (14, 15, 16)
    )
    candidates = [short, rounded, F.regexp_replace(full, ".E", "E"), full]
    lossless = (
        F.when(candidate.cast("double") == value, candidate) for candidate in candidates
    )
    return F.coalesce(*lossless, value.cast("string"))


def _to_plain_decimal(text: Column) -> Column:
    digits = F.regexp_replace(text, r"[-.]|0*E.*", "")
    point_pos = F.substring_index(text, "E", -1).cast("int") + 1
    fraction = F.regexp_replace(F.substr(digits, point_pos + 1), r"\A\z", "0")
    large = F.concat(F.rpad(digits, point_pos, "0"), F.lit("."), fraction)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits)
    return F.concat(
        F.regexp_extract(text, r"\A-", 0), F.when(point_pos > 0, large).otherwise(small)
    )


def floor_percent(part: Column, total: Column) -> Column:
    """Return 100 * part / total, rounded down using exact arithmetic; null if the total is 0."""
    quotient = F.call_function(
        "div", part.cast("decimal(22,0)") * 100, F.nullifzero(total)
    )
    return quotient.cast("int")
