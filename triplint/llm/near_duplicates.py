"""Group near-duplicate documents by SimHash. Texts are read once; all later steps work on 8-byte fingerprints."""

from collections.abc import Iterable, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from triplint.llm.components import connected_components
from triplint.llm.corpus import read_documents
from triplint.llm.pigeonhole import BITS, find_hamming_edges
from triplint.llm.tasks import ship_package
from triplint.operators.joins import lookup_join, salted_join
from triplint.runtime.shared_folder import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42


def hash_features(features: Iterable[bytes]) -> np.ndarray:
    """Hash each feature with XXH64, using the same seed as Spark's ``xxhash64``."""
    return np.fromiter(map(xxh64_intdigest, features, repeat(_SEED)), "<u8")


def shingles(words: Sequence[bytes], length: int) -> Iterable[bytes]:
    """Return space-joined n-grams of ``length`` words. Shorter input yields one shingle; empty input yields none."""
    return map(
        b" ".join, zip(*(words[offset:] for offset in range(min(length, len(words)))))
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's signed 64-bit SimHash. A bit is set if it is set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with no words hashes to zero.
    """
    hashes = hash_features(shingles(text.lower().split(), shingle_words))
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``doc_id`` and SimHash ``fingerprint`` of each row. Null text is treated as empty."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [simhash(text.as_py() or b"", shingle_words) for text in encoded],
            pa.int64(),
        )

    return docs.select("doc_id", simhash_udf("text").alias("fingerprint"))


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Fingerprints are deduplicated before the search, then linked if their Hamming distance is at most ``max_distance``.
    """
    agg_exprs = [F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")]
    fingerprints = stored(fingerprints.select("doc_id", "fingerprint"), "fingerprints")
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(*agg_exprs), "distinct-fingerprints"
    )

    node_components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    )
    members = distinct_fingerprints.join(
        node_components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = stored(
        members.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )
    components = stored(members.groupBy("component").agg(*agg_exprs), "component-ids")

    component_ids = components.select(
        "component", F.col("doc_id").alias("component_id")
    )
    component_lookup = salted_join(
        members,
        component_ids,
        "component",
        key_sizes=components,
        spread_by="fingerprint",
    )
    component_lookup = component_lookup.select("fingerprint", "component_id")
    grouped = salted_join(
        fingerprints,
        component_lookup,
        "fingerprint",
        key_sizes=distinct_fingerprints,
        spread_by="doc_id",
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    Other columns are ignored. Null, empty and blank texts have fingerprint zero and are linked like any other. A row
    with a null id is assigned to its group, but a group with only null ids has a null ``component_id``. Empty input
    returns no rows.
    """
    return group_fingerprints(fingerprint_documents(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, with all its columns.

    Rows that share an id are deduplicated, keeping the one whose text sorts first. Rows with a null id cannot be
    identified, so all of them are kept.

    Keep/drop decisions use only ids. Texts are compared only for duplicate ids, first locally within each task.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    id_stats = groups.groupBy("doc_id").agg(
        F.expr("count(*) AS rows"), F.expr("any(doc_id != component_id) AS copy")
    )
    id_stats = stored(id_stats, "verdicts")
    rows = docs.select("doc_id", F.struct("*").alias("row"))

    def join_matching_ids(condition: str, how: str) -> DataFrame:
        ids = id_stats.where(condition).select("doc_id").dropna()
        return lookup_join(rows, ids, "doc_id", how, key_sizes=id_stats)

    unique_id_rows = join_matching_ids("copy OR rows > 1", "left_anti")
    duplicate_id_rows = join_matching_ids("NOT copy AND rows > 1", "left_semi")
    ranked = duplicate_id_rows.withColumn(
        "number", F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    )
    return unique_id_rows.union(ranked.where("number = 1").drop("number")).select(
        "row.*"
    )


def simhash_components(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's fingerprint, as 16 hexadecimal digits, and its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, location))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
