"""Small synthetic corpora and reference implementations of the corpus operators."""

import os
import random
import re
from collections.abc import Callable, Iterable
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard import plain_sql
from tests.support import make_df, reference_connected_components

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic cases: null or empty text, unusual whitespace, diacritics, special tokens, long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's  DON'T we'll 'l 'x 12 3.5, a.b,c",
    "ΟΔΟΣ İstanbul é ẹ́ 각 中文，字 😀‍🔥 \x00\x1c",
    "no break   wide\u0085 next　 x",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext \x01 \x02",
    "a" * 5000 + " " + "?!" * 3000 + "'s",
    "one",
]


def tokenizer_path(filename: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def documents(
    spark: SparkSession, texts: Iterable[str | None], **common_fields: object
) -> DataFrame:
    """Build a documents DataFrame from the texts, with ids starting at 0."""
    rows = (
        {"doc_id": doc_id, "text": text, **common_fields}
        for doc_id, text in enumerate(texts)
    )
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column whose name needs escaping, plus columns that collide with an operator's own."""
    return df.withColumns({name: F.lit("extra") for name in ("odd.`name", *names)})


def generate_words(seed: int, count: int, alphabet: str = "aeioustrnlmdk") -> list[str]:
    """Generate random words with few duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def split_normalized_words(text: str | None) -> list[str]:
    """Split ASCII-lowercased text into runs of letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def items(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of benchmark items from the texts, with ids starting at 0."""
    return documents(spark, texts).selectExpr("doc_id AS item_id", "text")


def brute_force_components(
    nodes: list, has_edge: Callable[[object, object], bool]
) -> dict:
    """Map each node's index to its degree and the lowest index in its connected component."""
    indices = range(len(nodes))
    edges = [
        (a, b) for a, b in combinations(indices, 2) if has_edge(nodes[a], nodes[b])
    ]
    component_ids = reference_connected_components(indices, edges)
    return {
        index: (sum(index in edge for edge in edges), component_ids[index])
        for index in indices
    }


def run_reference_sql(query_name: str, data_dir: str) -> list[dict]:
    """Run one of the package's reference SQL queries in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(plain_sql.build_query(query_name))).to_pylist()
