"""Co-locate rows by key so that multiple aggregations and windows share one shuffle, handling hot keys separately."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplint.operators.counting import count_rows
from triplint.runtime.session import get_shuffle_partitions

# Keys with at most this many rows are too small to cause skew, regardless of their share of the data.
MIN_HOT_ROWS = 1_000

# Approximate upper bound on the rows that one task aggregates or sorts.
ROWS_PER_TASK = 500_000

_BUCKETS_PER_PARTITION = 64


def find_hot_keys(key_sizes: DataFrame, column: str) -> list:
    """Return the keys whose ``rows`` exceed the average shuffle partition size (always fewer keys than partitions)."""
    avg_partition_rows = key_sizes.agg(F.sum("rows")).scalar() / get_shuffle_partitions(
        key_sizes.sparkSession
    )
    hot_keys = key_sizes.where(
        F.col("rows") > F.greatest(avg_partition_rows, F.lit(MIN_HOT_ROWS))
    )
    return [row[column] for row in hot_keys.select(column).collect()]


def apply_colocated(
    rows: DataFrame, key: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to rows co-located by ``key``. Every step must process each key value independently.

    When nearly all keys are unique, partial aggregation saves nothing and each step would reshuffle all rows, so the
    rows are repartitioned by the key once. Hot keys are detected by hashing the first key column into a fixed number of
    buckets. Their rows are processed separately, with one shuffle per step, after partial aggregation on a finer key.

    The bucket counts also set the number of tasks, so task size stays bounded as the input grows. By default, Spark
    coalesces partitions by their compressed size, which is only a fraction of their size in memory.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket = F.pmod(F.xxhash64(key[0]), F.lit(_BUCKETS_PER_PARTITION * num_partitions))
    sizes = dict(count_rows(rows, bucket.alias("bucket")).collect())
    total = sum(sizes.values())
    is_hot = bucket.isin(
        [
            bucket_id
            for bucket_id, size in sizes.items()
            if size > max(total / num_partitions, MIN_HOT_ROWS)
        ]
    )

    unskewed = rows.where(~is_hot)
    num_tasks = math.ceil(total / ROWS_PER_TASK)
    by_key = (
        unskewed.repartition(max(num_tasks, num_partitions), *key)
        if num_tasks > 1
        else unskewed.repartition(*key)
    )
    return transform(by_key).unionByName(transform(rows.where(is_hot)))
