"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.runtime.frames import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "two words",
    "ÉCOLE İstanbul ΟΔΟΣ é ́a straße",
    "😀 日本語のテキスト no break\x1cfile\x85next",
    "it's <|endoftext|> <|ENDOFTEXT|> 12,5% \x00 done...",
    "a" * 30_000,
    "la " * 30_000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, {"doc_id": "bigint", "text": "string"})


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("unrelated") for name in column_names})


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text from random words, distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
