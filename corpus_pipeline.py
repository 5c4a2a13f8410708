"""Filter, deduplicate, mix and tokenize raw documents into a training corpus.

Each stage takes the session, the previous stage's output and the data directory. Its result is
checkpointed to Parquet, so losing an executor never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.llm import bpe, jaccard, language, mixing, quality
from signyard.llm.queries import apply_standard_mix
from signyard.llm.tables import select_document_columns, read_corpus
from signyard.sources.published import save_table
from signyard.sources.workspace import materialize, create_scratch_folder, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the corpus's labelled languages.

    Drops null texts, texts without letters, unknown scripts and encoded data. A null ``lang`` is
    filled with the prediction. Long texts are not truncated, and duplicate rows are preserved.
    """
    model = language.train(docs)
    accepted_df = language.predict_language(docs, model).filter(
        language.is_accepted(model)
    )
    return select_document_columns(
        accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred"))
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and whose source is not rejected.

    Null and empty texts fail the minimum word count, and long texts are not truncated. Null sources
    are grouped as one host. Duplicate rows are all counted and get the same result.
    """
    metrics_df = materialize(
        quality.with_quality_metrics(select_document_columns(docs))
    )
    return select_document_columns(quality.evaluate_quality(metrics_df).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Duplicate rows are reduced to one. Texts without words never match, and long texts are compared
    in full.
    """
    return jaccard.drop_near_duplicates(
        select_document_columns(docs), width=5, threshold=0.8
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard mix, returning zero, one or two copies of each.

    Null is treated as a separate source and ordered last. Documents are never truncated.
    """
    return select_document_columns(
        mixing.explode_copies(apply_standard_mix(mixing.with_size(docs)))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 digest of the decoded text.

    Null text yields no ids, long texts are not truncated, and duplicate rows are preserved.
    """
    return bpe.round_trip(docs).select(
        *("doc_id", "lang", "source", "token_ids"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    The first stage drops null texts and texts without letters, and the third drops duplicates. A
    null language, source or id does not cause a document to be rejected. Extra columns are dropped,
    and empty input returns an empty DataFrame.
    """
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = save_table(stage(spark, docs, sf_dir), f"{stage_dir}/documents")
    return docs
