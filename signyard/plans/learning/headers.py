"""Train a classifier that maps vendor headers to standard fields, using confirmed mapping specs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.plans.intake.fields import Field
from signyard.plans.intake.mapping import with_spec
from signyard.plans.learning import training
from signyard.sources.vendor_files import get_readable_headers
from signyard.sources.workspace import materialize

NO_FIELD = "none"

# Tokens: the full header, its words, and character bigrams and trigrams to tolerate misspellings.
_TOKENS_EXPR = """
    array_repeat('header ' || words, 3)
    || transform(split(words, ' '), word -> 'word ' || word)
    || transform(sequence(1, length(words) + 1), at -> substr(' ' || words || ' ', at, 2))
    || transform(sequence(1, length(words) + 1), at -> substr(' ' || words || ' ', at, 3))
"""


def train_header_classifier(
    files: DataFrame, fields: Sequence[Field], out_dir: str
) -> training.EvaluationResult:
    """Predict a standard field, or 'none', for every header of every readable file."""
    target_field = F.try_element_at("renames", F.col("header"))
    label = F.when(
        target_field.isin([field.field for field in fields]), target_field
    ).otherwise(NO_FIELD)
    examples = materialize(
        with_spec(get_readable_headers(files))
        .select("*", F.posexplode("headers").alias("index", "header"))
        .select(
            "file_id",
            (F.col("index") + 1).alias("col_no"),
            "header",
            F.when(F.size("spec.rename_mapping") > 0, label).alias("label"),
            training.is_held_out("file_id"),
            F.trim(
                F.regexp_replace(F.lower("header"), r"[^\p{L}\p{M}\p{N}]+", " ")
            ).alias("words"),
        )
    )
    classified = training.classify(examples.withColumn("tokens", F.expr(_TOKENS_EXPR)))
    predicted_field = F.coalesce("predicted", F.lit(NO_FIELD)).alias("predicted_field")
    predictions = classified.select(
        "file_id", "col_no", "header", "label", "held_out", predicted_field
    )
    return training.publish(
        predictions, lambda df: training.accuracy(df, "predicted_field"), out_dir
    )
