"""Classify a site's format from its dimensions, lighting, counts and rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.plans.learning import training
from signyard.plans.listings.categories import with_category
from signyard.plans.listings.texts import with_lighting_code
from signyard.sources.workspace import materialize


def _log_bucket(expr: str, buckets_per_doubling: int) -> str:
    """Build SQL that buckets ``expr`` on a log scale, yielding null for non-positive values."""
    return f"floor(log2({expr}) * {buckets_per_doubling})"


# One token per feature. A null feature produces no token and so contributes no evidence.
_FEATURES = {
    "width": _log_bucket("width_ft", 3),
    "height": _log_bucket("height_ft", 3),
    "face": f"{_log_bucket('width_ft', 2)} || ' ' || {_log_bucket('height_ft', 2)}",
    "shape": _log_bucket("try_divide(width_ft, height_ft)", 3),
    "rate": _log_bucket(
        "coalesce(base_rate_per_month, base_rate_per_unit, card_rate_per_month)", 2
    ),
    "light": "lighting_code",
    "faces": _log_bucket("quantity", 2),
    "moving": "frequency_per_minute > 0",
}


def train_format_classifier(
    inventory: DataFrame, category_entries: DataFrame, out_dir: str
) -> training.EvaluationResult:
    """Train on the rows whose format has a category, then predict a format key for every row."""
    tokens = ", ".join(f"'{name} ' || ({expr})" for name, expr in _FEATURES.items())
    examples = materialize(
        with_lighting_code(with_category(inventory, category_entries)).select(
            "row_id",
            training.is_held_out("sheet_id"),
            F.expr("nvl2(category_id, format_key, NULL) AS label"),
            F.expr(f"array_compact(array({tokens})) AS tokens"),
        )
    )
    predictions = training.classify(examples).selectExpr(
        "row_id", "held_out", "label", "predicted AS predicted_format"
    )
    return training.publish(
        predictions, lambda saved: training.accuracy(saved, "predicted_format"), out_dir
    )
