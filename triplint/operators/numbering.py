"""Number rows within ordered groups, including groups too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplint.runtime.shared_folder import checkpointed

# Maximum group size to process in a single window partition.
MAX_WINDOW_ROWS = 50_000


def number_runs(
    rows: DataFrame, group_columns: list[str], order: str, value: str, name: str
) -> DataFrame:
    """Add column ``name``, numbering consecutive runs of equal ``value`` from 1 within each group (gaps and islands).

    ``order`` must be unique within a group, and the group columns, ``order`` and ``value`` must be non-null. Passing
    ``order`` as ``value`` makes each row its own run, which is equivalent to ``row_number``.

    Uses a single window if all groups are small. Otherwise the rows are range-partitioned into evenly sized slices,
    and each slice is numbered independently and offset by the number of runs in the preceding slices.
    """
    if (
        rows.groupBy(*group_columns)
        .count()
        .where(F.col("count") > MAX_WINDOW_ROWS)
        .isEmpty()
    ):
        return rows.withColumn(name, _run_number(group_columns, order, value))

    # Range boundaries are resampled each time the plan is evaluated, so checkpoint the slices before reusing them.
    sliced = checkpointed(
        rows.repartitionByRange(*group_columns, order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_key = [*group_columns, "_slice"]
    numbered = sliced.withColumn(name, _run_number(slice_key, order, value))

    slice_stats = numbered.groupBy(*slice_key).agg(
        F.max(name).alias("_runs"),
        F.min_by(value, order).alias("_head"),
        F.max_by(value, order).alias("_tail"),
    )
    window = Window.partitionBy(*group_columns).orderBy("_slice")
    continues_run = F.col("_head").eqNullSafe(F.lag("_tail").over(window)).cast("int")
    cumulative_runs = F.sum(F.col("_runs") - continues_run).over(window)
    offsets = slice_stats.select(
        *slice_key, (cumulative_runs - F.col("_runs")).alias("_offset")
    )

    run_number = (F.col(name) + F.col("_offset")).cast("int").alias(name)
    return numbered.join(offsets, slice_key).select(*rows.columns, run_number)


def _run_number(partition_columns: list[str], order: str, value: str) -> Column:
    window = Window.partitionBy(*partition_columns).orderBy(order)
    starts_run = ~F.col(value).eqNullSafe(F.lag(value).over(window))
    return (
        F.count_if(starts_run)
        .over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("int")
    )
