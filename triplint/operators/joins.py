"""Many-to-one lookup joins that handle skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from triplint.operators.counting import count_rows
from triplint.runtime.session import get_shuffle_partitions
from triplint.runtime.shared_folder import checkpointed

# Maximum size of a lookup table to broadcast.
BROADCAST_BYTES = 64 * 1024 * 1024

# Maximum number of file names to push down in an IN filter.
MAX_PUSHED_NAMES = 1_000


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast. Triggers a job, so pass a stored or checkpointed DataFrame."""
    row_bytes = sum(map(_variable_bytes, df.schema), F.lit(8 * (len(df.columns) + 1)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _variable_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return 0


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, using a broadcast join if its measured size allows and ``salted_join`` otherwise."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, how, key_sizes)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    key_sizes: DataFrame | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``rows`` to distribute them across tasks.

    A key is hot if its row count exceeds the average shuffle partition size. Hot keys therefore never outnumber
    partitions, which bounds their broadcast size, and no other key can more than double the load of its task.

    A hot key's lookup row is replicated once per salt value. The salt comes from the ``spread_by`` column if given,
    or the input partition ID; unlike a random salt, both are stable across task retries. ``key_sizes`` optionally
    provides precomputed ``rows`` counts per key; otherwise they are computed here.
    """
    sizes = checkpointed(count_rows(rows, key)) if key_sizes is None else key_sizes
    avg_partition_rows = F.ceil(
        sizes.agg(F.sum("rows")).scalar() / get_shuffle_partitions(rows.sparkSession)
    )
    hot_keys = sizes.select(
        F.col(key).alias("_hot_key"),
        F.ceil(F.try_divide("rows", avg_partition_rows)).alias("_shards"),
    )
    hot_keys = hot_keys.where("_shards > 1")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_shard_counts = df.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return with_shard_counts.withColumn("_salt", salt).drop("_hot_key", "_shards")

    shard_count = F.coalesce("_shards", F.lit(1))
    salted_rows = add_salt(
        rows,
        F.pmod(
            F.xxhash64(spread_by) if spread_by else F.spark_partition_id(), shard_count
        ),
    )
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), shard_count - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def filter_by_files(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Filter trips to those from ``files``, a stored or checkpointed DataFrame with one row per ``file``.

    A short list is pushed down to the scan as a filter, skipping the other files. A long list uses a semi join.
    """
    file_names = [row.file for row in files.select("file").take(MAX_PUSHED_NAMES + 1)]
    if len(file_names) <= MAX_PUSHED_NAMES:
        return trips.where(F.col("file").isin(file_names))
    return lookup_join(trips, files.select("file"), "file", "left_semi")
