"""Approximate aggregations that use mergeable sketches to avoid shuffling every value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signyard.functions.text import comma_list, empty_as_null, strip
from signyard.functions.times import utc_day
from signyard.session import get_parallelism

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2**16 registers give a standard error of 0.4 percent in 32 KB.
HLL_LG_CONFIG_K = 16
# A photo is a placeholder if its share of all image entries is at least 1 / PLACEHOLDER_ONE_IN.
PLACEHOLDER_ONE_IN = 1_000


def approx_price_percentiles(sites: DataFrame) -> DataFrame:
    """Compute the count and approximate p10, p50 and p90 of ``minimal_price`` per upload."""
    percentiles = F.percentile_approx(
        "minimal_price", [0.1, 0.5, 0.9], QUANTILE_ACCURACY
    )
    return (
        sites.groupBy("upload_id")
        .agg(F.count("minimal_price").alias("prices"), percentiles.alias("band"))
        .filter("prices > 0")
        .selectExpr(
            "upload_id", "prices", "band[0] AS p10", "band[1] AS p50", "band[2] AS p90"
        )
    )


def approx_monthly_counts(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct sites and localities per UTC month and overall ('all').

    The overall figures are merged from the monthly sketches, so the table is scanned once.
    """
    distinct_keys = {
        "sites": F.concat(
            "vendor_id", F.lit(":"), empty_as_null(strip("billboard_id"))
        ),
        "localities": empty_as_null(strip("locality")),
    }
    monthly_sketches = df.groupBy(
        F.trunc(utc_day("uploaded_at"), "month").alias("month")
    ).agg(
        F.count("*").alias("records"),
        *(
            F.hll_sketch_agg(key, HLL_LG_CONFIG_K).alias(name)
            for name, key in distinct_keys.items()
        ),
    )
    monthly = monthly_sketches.selectExpr(
        "date_format(month, 'yyyy-MM') AS period", "records", *distinct_keys
    )
    overall = monthly_sketches.selectExpr(
        "'all'",
        "nvl(sum(records), 0)",
        *(f"hll_union_agg({name})" for name in distinct_keys),
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in distinct_keys}
    return monthly.union(overall).withColumns(estimates)


def find_frequent_photos(df: DataFrame, one_in: int = PLACEHOLDER_ONE_IN) -> DataFrame:
    """Return the image entries whose share of all entries is at least ``1 / one_in``.

    A frequent-items sketch yields a bounded candidate set with no false negatives. A second pass
    counts the candidates, treating all other entries as one group to avoid shuffling unique URLs.
    """
    urls = df.select(F.explode(comma_list("image_urls")).alias("piece"))
    # Coalesce the input splits to reduce the number of sketches to merge.
    coalesced = urls.coalesce(get_parallelism(df.sparkSession))
    sketch = coalesced.freqItems(["piece"], support=1 / (2 * one_in)).toDF("suspects")
    candidates = sketch.select(F.explode("suspects").alias("photo"))
    return (
        urls.join(F.broadcast(candidates), F.col("piece") == F.col("photo"), "left")
        .groupBy("photo")
        .agg(F.count("*").alias("uses"))
        .withColumn("total_pieces", F.sum("uses").over(Window.partitionBy()))
        .filter(f"photo IS NOT NULL AND uses * {one_in} >= total_pieces")
    )
