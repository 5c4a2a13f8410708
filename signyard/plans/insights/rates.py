"""Market-wide rate statistics and rate outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.functions.text import null_as_empty, strip
from signyard.operators.groups import lookup_join, salted_lookup
from signyard.operators.medians import exact_medians
from signyard.plans.listings.categories import format_key
from signyard.sources.workspace import materialize

OUTLIER_FACTOR = 20
MIN_RATES_PER_FORMAT = 20


def build_rate_card(sites: DataFrame) -> DataFrame:
    """Aggregate supply and monthly rates at each ``level``: city and format, city, and overall."""
    supply_by_rate = materialize(
        sites.groupBy(
            null_as_empty(F.lower(strip("city"))).alias("city"),
            format_key().alias("format_key"),
            F.expr("if(base_rate_per_month > 0, base_rate_per_month, NULL) AS rate"),
        ).agg(
            F.count("*").alias("sites"), F.expr("sum(greatest(quantity, 1)) AS faces")
        )
    )
    group_keys = ["level", "city", "format_key"]
    levels = supply_by_rate.selectExpr(
        "stack(3, 'format', city, format_key, 'city', city, NULL, 'all', NULL, NULL) "
        "AS (level, city, format_key)",
        "sites",
        "faces",
        "rate",
    )
    priced_count = F.sum(F.when(F.isnotnull("rate"), F.col("sites")))
    aggregations = [
        F.zeroifnull(F.sum("sites")).alias("sites"),
        F.zeroifnull(F.sum("faces")).alias("faces"),
        F.zeroifnull(priced_count).alias("priced"),
        F.min("rate").alias("min_rate"),
        (F.sum(F.col("rate") * F.col("sites")) / priced_count).alias("mean_rate"),
        F.max("rate").alias("max_rate"),
    ]
    # Use a global aggregation for the grand total so that empty input still produces a row.
    overall = supply_by_rate.select(F.lit("all").alias("level"), *aggregations)
    by_city = levels.filter("level <> 'all'").groupBy(*group_keys).agg(*aggregations)
    totals = by_city.unionByName(overall, allowMissingColumns=True)
    medians = exact_medians(levels, group_keys, "rate", "median_rate", weight="sites")
    return lookup_join(totals, medians, group_keys).select(
        *group_keys,
        "sites",
        "faces",
        "priced",
        "min_rate",
        "median_rate",
        "mean_rate",
        "max_rate"
    )


def find_rate_outliers(
    sites: DataFrame,
    factor: float = OUTLIER_FACTOR,
    min_rates: int = MIN_RATES_PER_FORMAT,
) -> DataFrame:
    """Return sites priced more than ``factor`` times above or below their format's median.

    Formats with fewer than ``min_rates`` positive rates are skipped.
    """
    rates = materialize(
        sites.select("row_id", "upload_id", "format_type", "base_rate_per_month")
    )
    rate = F.col("base_rate_per_month")
    median = F.col("format_median")
    medians = exact_medians(
        rates.filter(rate > 0), ["format_type"], "base_rate_per_month", "format_median"
    ).filter(F.col("value_count") >= min_rates)
    flag = F.when(rate > median * factor, "high").when(rate * factor < median, "low")
    return (
        salted_lookup(rates, medians, ["format_type"], ["row_id"], "inner")
        .select(*rates.columns, median, flag.alias("flag"))
        .filter("flag IS NOT NULL")
    )
