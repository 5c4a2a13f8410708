"""Queries that run each corpus operator on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.llm import (
    bpe,
    chat,
    collocations,
    decontamination,
    embeddings,
    importance,
    jaccard,
    language,
    licenses,
    mixing,
    postings,
    quality,
    token_shards,
    toxicity,
)
from signyard.llm.tables import read_corpus
from signyard.sources.workspace import materialize, create_scratch_folder

# Standard mix: cycle source weights 5, 2, 1 and sample 150% of the corpus, with at most two copies.
MIX_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MIX_MAX_COPIES = 2
END_OF_DOCUMENT = 2


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs.

    The digests allow comparing tokenizer versions on a corpus without storing its token ids.
    """
    return bpe.round_trip(read_corpus(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def apply_standard_mix(sized_docs: DataFrame) -> DataFrame:
    """Mix documents using the standard source weights, slightly downweighting short documents."""
    weights = mixing.assign_cyclic_weights(sized_docs, MIX_WEIGHTS)
    return mixing.mix(
        sized_docs, weights, MIX_SCALE, MIX_MAX_COPIES, importance=F.log1p("size")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target under the standard mix."""
    sized_docs = mixing.with_size(read_corpus(spark, data_dir)).select(
        "doc_id", "source", "size"
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mixed = apply_standard_mix(materialize(sized_docs))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def write_token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards and read back each document's offset and checksum."""
    path = out_dir or create_scratch_folder(spark, "token-shards")
    docs = read_corpus(spark, data_dir)
    store = token_shards.write_shards(docs, path, END_OF_DOCUMENT, tokenizer)
    stored_docs = store.documents(packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by Jaccard similarity >= 0.9 on three-word shingles."""
    docs = read_corpus(spark, data_dir)
    return jaccard.link_similar(docs, width=3, threshold=0.9, count_links=False)


def chat_windows(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    turns = read_corpus(spark, data_dir, "conversations")
    return chat.format_conversations(turns, tokenizer=tokenizer)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, smoothed source failure rate and ``kept`` flag."""
    metrics = quality.with_quality_metrics(read_corpus(spark, data_dir))
    evaluated = quality.evaluate_quality(
        materialize(metrics.select("doc_id", "source", *quality.METRIC_COLUMNS))
    )
    reason_columns = ("rule_failed", "source", "host_failure_rate", "host_rejected")
    return evaluated.select(
        "doc_id", *quality.METRIC_COLUMNS, "base_failed", "kept", *reason_columns
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses each document matches or contains, with their permissions."""
    return licenses.scan(read_corpus(spark, data_dir))


def link_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors by cosine similarity >= 0.9 and keep the first of each cluster."""
    return embeddings.link_similar_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.9
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    model = language.train(docs.filter("NOT held_out"))
    return language.predict_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def flag_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for spam, then predict toxicity using the spam score as a feature.

    These are the only two labeled categories; spam is derived from the low-quality label.
    """
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels").withColumn(
        "spam", 1 - F.col("quality")
    )
    predictions = toxicity.classify(
        docs, toxicity.train(docs, labels, ["spam", "toxic"])
    )
    return predictions.select("doc_id", "toxic", "toxic_score", "spam_score")


def resample_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by unigram similarity to the benchmark and sample 10% of them.

    ``rank`` is null for unsampled documents. Documents under 20 words are never sampled.
    """
    docs = read_corpus(spark, data_dir)
    target = read_corpus(spark, data_dir, "benchmark")
    model = importance.fit(
        docs, target, importance.HashedNgrams(max_words=1, buckets=10_000)
    )
    return importance.draw(
        importance.score(docs, model, seed=2024), percent=10, min_words=20
    )


def find_benchmark_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the corpus and report each document's word 10-gram overlap with benchmark items.

    The index persists in ``out_dir``, so ``PositionalIndex`` can reuse it for other benchmarks.
    """
    path = out_dir or f"{create_scratch_folder(spark, 'index')}/postings"
    index = postings.build_index(read_corpus(spark, data_dir), path)
    overlap = decontamination.find_overlap(
        index, read_corpus(spark, data_dir, "benchmark"), 10
    )
    return overlap.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 two- or three-word collocations with 10+ occurrences."""
    scored = collocations.mine(read_corpus(spark, data_dir), min_count=10, max_words=3)
    return collocations.get_top_phrases(scored, 2000)
