"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Stages process texts of any
length without truncation and return an empty result for empty input. All but the last preserve the input columns,
including extra columns of any name. Run with ``spark-submit corpus_pipeline.py INPUT OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from triplint.llm.corpus import read_documents
from triplint.llm.decontamination import drop_contaminated, read_benchmark
from triplint.llm.language_id import drop_unidentified, fit_dictionaries
from triplint.llm.near_duplicates import drop_near_duplicates
from triplint.llm.packing import pack_documents
from triplint.llm.secret_scanning import redact_secrets
from triplint.runtime.session import build_session
from triplint.runtime.shared_folder import stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no identifiable language: null text, no letters, or tied or nearly tied scores.

    The classifier is fitted on documents with a ``lang`` label. If there are none, the input is returned unchanged.
    """
    dictionaries = fit_dictionaries(docs)
    return drop_unidentified(docs, dictionaries) if dictionaries else docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null and empty texts count as duplicates of each other. Duplicate rows are kept once, but rows with a null id are
    always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Rows with duplicate or null ids are evaluated independently on their own text.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No rows are dropped; null text stays null."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning pieces of token ids with their sequence id and offset.

    Null or empty text yields only the end token. Duplicate rows are packed separately, and null ids are preserved.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, redact and pack a corpus."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
