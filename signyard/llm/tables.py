"""Readers for the corpus tables, each stored as one Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from signyard.sources.tables import read_with_inferred_schema

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "embeddings": ("vec_id", "embedding", "label"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a full table with its stored types, dropping columns not in ``TABLE_COLUMNS``."""
    return _select_table_columns(
        read_with_inferred_schema(spark, data_dir, table_name), table_name
    )


def select_document_columns(docs: DataFrame) -> DataFrame:
    """Select the standard document columns, dropping any added by an operator or producer."""
    return _select_table_columns(docs, "documents")


def _select_table_columns(df: DataFrame, table_name: str) -> DataFrame:
    return df.select(
        *(column for column in TABLE_COLUMNS[table_name] if column in df.columns)
    )
