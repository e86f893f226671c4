"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import create_small_dataframe
from duecast.llm.definitions import definition_sql

# Covers null, blank and non-ASCII text, unusual whitespace and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "É ß 漢字 🙂",
    "a\x0bb\x0cc d\x1fe\x00f",
    "x" * 300,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return make_docs_df(spark, enumerate(texts))


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def split_words(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace into UTF-8 encoded words."""
    return (text or "").encode().split()


def run_reference_query(data_dir: str, name: str, **tables: pa.Table) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the corpus in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(data_dir, f"{table_name}.parquet"))
            ).create_view(table_name)
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.sql(definition_sql(name)).to_arrow_table()
