"""Shared training utilities: the holdout split, a token classifier, evaluation and publishing."""

import logging
import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.sources.folders import Folder
from signyard.sources.published import Published, save_table
from signyard.sources.workspace import materialize

HELD_OUT_ONE_IN = 5
# Together these cap the size of each model sent to the executors, regardless of training set size.
LABELS_PER_MODEL = 500
TOKEN_BUCKETS = 1 << 13
SMOOTHING = 0.05
_PREDICTION_SCHEMA = "struct<score: double, label: string>"

log = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """A model's predictions for all rows and its metrics on the held-out rows."""

    predictions: DataFrame
    scores: dict


def is_held_out(group_col: str) -> Column:
    """Flag held-out rows by file or sheet, so that similar rows do not leak across the split."""
    return (F.col(group_col) % HELD_OUT_ONE_IN == 0).alias("held_out")


def classify(examples: DataFrame) -> DataFrame:
    """Add the ``predicted`` label for each row's ``tokens``, or null if there is no training data.

    Trains Naive Bayes on rows that have a ``label`` and are not ``held_out``. Training is
    count-based, so the result does not depend on partitioning. To support any number of labels,
    one bounded-size model is fitted per batch of labels and the highest-scoring label is chosen.
    """
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=TOKEN_BUCKETS
    )
    train_df = examples.filter("label IS NOT NULL AND NOT held_out")
    scored = examples.withColumn("best", F.lit(None).cast(_PREDICTION_SCHEMA))
    label_filter = F.lit(True)
    while True:
        label_counts = (
            train_df.filter(label_filter).groupBy("label").count().orderBy("label")
        )
        label_counts = dict(label_counts.take(LABELS_PER_MODEL))
        if label_counts:
            scored = _with_best_label(scored, train_df, label_counts, hashing_tf)
        if len(label_counts) < LABELS_PER_MODEL:
            return scored.select(
                *examples.columns, F.col("best.label").alias("predicted")
            )
        scored = materialize(scored)
        label_filter = F.col("label") > max(label_counts)


def _with_best_label(
    scored: DataFrame,
    train_df: DataFrame,
    label_counts: dict[str, int],
    hashing_tf: HashingTF,
) -> DataFrame:
    """Fit a model on one batch of labels and update ``best`` where it scores higher."""
    labels = F.lit(list(label_counts))
    indexed = train_df.withColumn("index", F.array_position(labels, F.col("label")) - 1)
    estimator = NaiveBayes(labelCol="index", smoothing=SMOOTHING, probabilityCol="")
    model = estimator.fit(hashing_tf.transform(indexed.filter("index >= 0")))
    # Priors are normalized within each batch. Undo that so scores are comparable across models.
    log_normalizer = math.log(
        sum(label_counts.values()) + SMOOTHING * len(label_counts)
    )
    score = F.array_max(vector_to_array("rawPrediction")) + log_normalizer
    candidate = F.struct(score, F.get(labels, F.col("prediction").cast("int"))).cast(
        _PREDICTION_SCHEMA
    )
    predictions = model.transform(hashing_tf.transform(scored))
    return predictions.withColumn("best", F.greatest("best", candidate)).select(
        scored.columns
    )


def accuracy(predictions: DataFrame, prediction_col: str) -> dict:
    """Return the number of labelled held-out rows and the prediction accuracy on them."""
    test_df = predictions.filter("held_out AND label IS NOT NULL")
    accuracy_expr = f"avg(int({prediction_col} <=> label)) AS accuracy"
    return (
        test_df.selectExpr("count(*) AS held_out_rows", accuracy_expr).first().asDict()
    )


def publish(
    predictions: DataFrame, evaluate: Callable[[DataFrame], dict], out_dir: str
) -> EvaluationResult:
    """Publish ``predictions`` along with their evaluation metrics in ``scores.json``."""
    spark = predictions.sparkSession
    with Published(spark, out_dir).replacement() as folder:
        saved_predictions = save_table(predictions, f"{folder}/predictions")
        metrics = evaluate(saved_predictions)
        Folder(spark, folder).write_json("scores.json", metrics)
    log.info("Held-out scores of %s: %s", folder, metrics)
    return EvaluationResult(saved_predictions, metrics)
