"""Model monthly rates as a base rate for the structure multiplied by a location effect.

A linear regression predicts the log rate from format, size and lighting. Location has too high a
cardinality for a fixed-size model, so its effects are stored in lookup tables: the mean residual
per city, then per area, shrunk toward zero for locations with few sites.
"""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.functions.text import squeeze
from signyard.operators.groups import salted_lookup
from signyard.plans.cleaning.rules import DEFAULT_RULES
from signyard.plans.learning import training
from signyard.plans.listings.categories import format_key
from signyard.plans.listings.texts import with_lighting_code
from signyard.sources.workspace import materialize

FEATURE_BUCKETS = 512
# Rates whose absolute residual (natural log scale) exceeds this are treated as data entry errors.
OUTLIER_RESIDUAL_THRESHOLD = 2.0
# Shrinks each location effect as if the location had this many extra sites with zero residual.
PRIOR_WEIGHT = 1.5
PLACE_LEVELS = (["city"], ["city", "area"])

_FEATURES = [
    "format_key",
    "lighting_code",
    "log_size",
    "has_size",
    "log_faces",
    "is_moving",
]
_IS_TRAINING = "actual_rate IS NOT NULL AND NOT held_out"
_RESIDUAL = "ln(actual_rate) - estimate"


def train_rate_model(inventory: DataFrame, out_dir: str) -> training.EvaluationResult:
    """Predict a monthly rate for every row and evaluate the model against a median baseline."""
    examples = materialize(_build_examples(inventory))
    min_rate, median_rate, max_rate = (
        examples.filter(_IS_TRAINING)
        .selectExpr(
            "min(actual_rate)",
            "percentile_approx(actual_rate, 0.5)",
            "max(actual_rate)",
        )
        .first()
    )
    if median_rate is None:
        median_rate = DEFAULT_RULES.default_rate
        scored = examples.withColumn("predicted_rate", F.lit(median_rate))
    else:
        clipped_rate = F.least(
            F.greatest(F.exp("estimate"), F.lit(min_rate)), F.lit(max_rate)
        )
        estimates = _with_location_effects(_with_regression_estimate(examples))
        scored = estimates.withColumn("predicted_rate", clipped_rate)
    predictions = scored.select("row_id", "held_out", "actual_rate", "predicted_rate")
    return training.publish(
        predictions, lambda df: _compute_error_metrics(df, median_rate), out_dir
    )


def _build_examples(inventory: DataFrame) -> DataFrame:
    log_size = F.ln("width_ft") + F.ln("height_ft")
    return with_lighting_code(inventory).select(
        "row_id",
        training.is_held_out("sheet_id"),
        F.expr("if(base_rate_per_month > 0, base_rate_per_month, NULL) AS actual_rate"),
        format_key().alias("format_key"),
        "lighting_code",
        F.zeroifnull(log_size).alias("log_size"),
        log_size.isNotNull().alias("has_size"),
        F.zeroifnull(F.ln("quantity")).alias("log_faces"),
        F.expr("(frequency_per_minute > 0) IS TRUE AS is_moving"),
        *(F.lower(squeeze(name)).alias(name) for name in ("city", "area")),
    )


def _with_regression_estimate(examples: DataFrame) -> DataFrame:
    """Add the log-rate ``estimate`` from a regression refitted with outliers down-weighted."""
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=FEATURE_BUCKETS
    )
    regression = LinearRegression(
        solver="normal", regParam=1e-3, weightCol="weight", predictionCol="estimate"
    )
    features = hasher.transform(examples)
    train_df = features.filter(_IS_TRAINING).selectExpr(
        "*", "ln(actual_rate) AS label", "1D AS weight"
    )
    weight = F.expr(f"if(abs({_RESIDUAL}) <= {OUTLIER_RESIDUAL_THRESHOLD}, 1D, 1e-3D)")
    reweighted = (
        regression.fit(train_df)
        .transform(train_df)
        .withColumn("weight", weight)
        .drop("estimate")
    )
    return materialize(
        regression.fit(reweighted).transform(features).drop("features", *_FEATURES)
    )


def _with_location_effects(base_estimates: DataFrame) -> DataFrame:
    effect_expr = F.expr(f"sum({_RESIDUAL}) / (count(*) + {PRIOR_WEIGHT}D) AS premium")
    estimates = base_estimates
    for location_keys in PLACE_LEVELS:
        inliers = estimates.filter(
            f"{_IS_TRAINING} AND abs({_RESIDUAL}) <= {OUTLIER_RESIDUAL_THRESHOLD}"
        )
        effects = inliers.groupBy(*location_keys).agg(effect_expr)
        estimates = (
            salted_lookup(
                estimates, effects, location_keys, ["row_id"], keys_like=base_estimates
            )
            .withColumn("estimate", F.expr("estimate + nvl(premium, 0)"))
            .drop("premium")
        )
    return estimates


def _compute_error_metrics(predictions: DataFrame, median_rate: float) -> dict:
    """Compute the held-out median absolute log error of the model and of the median baseline."""

    def median_abs_log_error(prediction: Column) -> Column:
        return F.percentile_approx(F.abs(F.ln(prediction / F.col("actual_rate"))), 0.5)

    metrics = predictions.filter("held_out AND actual_rate IS NOT NULL").select(
        F.count("*").alias("held_out_rows"),
        median_abs_log_error(F.col("predicted_rate")).alias("model_error"),
        median_abs_log_error(F.lit(median_rate)).alias("median_error"),
    )
    return metrics.first().asDict()
