"""Derive a listing's lighting code, title and description."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.functions.numbers import grouped_digits, plain_decimal
from signyard.functions.text import capitalize, recode, squeeze, strip

# Regex for each marketplace lighting code, matched against lowercased free text in priority order.
LIGHTING_PATTERNS = {
    "Digital": "digital",
    "BL": r"back|\Abl\z",
    "FL": r"front|\Afl\z",
    "Ambilit": "ambient|ambilit",
}
UNLIT = "NL"
LIGHTING_LABELS = {
    "Digital": "Digital",
    "BL": "Backlit",
    "FL": "Frontlit",
    "Ambilit": "Ambient-lit",
    UNLIT: "Non-lit",
}

# Marketplace templates. Both take format, location and size; the description adds lighting and rate.
TITLE_TEMPLATE = "%s in %s (%s)"
DESCRIPTION_TEMPLATE = (
    "%s %s located at %s. This unit measures %s and is available at %s per month."
)
MISSING_RATE_TEXT = "Price on Request"
CURRENCY = "₹"


def with_lighting_code(sites: DataFrame) -> DataFrame:
    """Add ``lighting_code`` and ``lighting_label``, parsed from the free-text ``lighting_type``."""
    matches = (
        F.when(F.col("_light").rlike(pattern), code)
        for code, pattern in LIGHTING_PATTERNS.items()
    )
    code = F.col("lighting_code")
    return (
        sites.withColumn("_light", F.lower(strip("lighting_type")))
        .withColumn("lighting_code", F.coalesce(*matches, F.lit(UNLIT)))
        .withColumn("lighting_label", recode(code, LIGHTING_LABELS, code))
        .drop("_light")
    )


def with_texts(sites: DataFrame, currency: str = CURRENCY) -> DataFrame:
    """Add the lighting code, ``title`` and ``description``. Expects a cleaned ``format_type``."""
    width, height = (
        plain_decimal(F.zeroifnull(dim)) for dim in ("width_ft", "height_ft")
    )
    amount = F.concat(F.lit(currency), grouped_digits(F.col("base_rate_per_unit")))
    temp_columns = {
        "_format": capitalize(F.translate("format_type", "_", " ")),
        "_place": F.concat_ws(", ", squeeze("location"), squeeze("city")),
        "_size": F.concat(width, F.lit("x"), height, F.lit(" ft")),
    }
    rate = F.coalesce(amount, F.lit(MISSING_RATE_TEXT))
    text_columns = {
        "title": F.format_string(TITLE_TEMPLATE, *temp_columns),
        "description": F.format_string(
            DESCRIPTION_TEMPLATE, "lighting_label", *temp_columns, rate
        ),
    }
    return (
        with_lighting_code(sites)
        .withColumns(temp_columns)
        .withColumns(text_columns)
        .drop(*temp_columns)
    )
