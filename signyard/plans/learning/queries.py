"""Training jobs. Each publishes its predictions and its metrics on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from signyard.plans.intake.fields import load_fields
from signyard.plans.learning import formats, headers, rates
from signyard.sources.tables import read_table
from signyard.sources.workspace import new_folder_path


def learn_header_mapping(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on confirmed specs to map vendor headers to standard fields.

    Returns a prediction for every header of every readable file. A fifth of the files is held out
    to measure accuracy.
    """
    files = read_table(spark, data_dir, "vendor_files").drop("vendor_id", "uploaded_at")
    fields = load_fields(read_table(spark, data_dir, "target_fields"))
    out_dir = out_dir or new_folder_path(spark, "header-model")
    return headers.train_header_classifier(files, fields, out_dir).predictions


def learn_monthly_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model to predict monthly rates from format, size, lighting and location.

    Returns a predicted rate for every row, which imputes missing rates better than a per-upload
    median. A fifth of the sheets is held out to compare the model against a median baseline.
    """
    inventory = read_table(spark, data_dir, "site_inventory")
    return rates.train_rate_model(
        inventory, out_dir or new_folder_path(spark, "rate-model")
    ).predictions


def learn_site_formats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier to predict a site's format from its size, lighting and rate.

    Returns a prediction for every row, for use where the format is missing or unknown. A fifth of
    the sheets is held out to measure accuracy.
    """
    inventory = read_table(spark, data_dir, "site_inventory")
    category_entries = read_table(spark, data_dir, "category_entries")
    out_dir = out_dir or new_folder_path(spark, "format-model")
    return formats.train_format_classifier(
        inventory, category_entries, out_dir
    ).predictions
