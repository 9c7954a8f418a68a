"""Flag incoming trips that duplicate an earlier trip, with unbounded lookback and without dropping rows.

The written output serves as the history of seen trips. A state store would need a second copy of every trip, and
``dropDuplicates`` would shuffle all duplicates of a trip to a single task and then drop them.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from triplint.columns import PICKUP, TRIP_IDENTITY
from triplint.functions.wall_clock import day_of
from triplint.operators.colocation import find_hot_keys
from triplint.runtime.session import get_shuffle_partitions
from triplint.runtime.shared_folder import checkpointed, new_workspace
from triplint.runtime.storage import join_path
from triplint.sinks.parquet_tables import read_or_empty
from triplint.sources.stream import stream_trips
from triplint.streaming.job import StreamJob

# Pickup minutes wrap around about every four years, which caps a micro-batch's minute index at 32 MB.
_MINUTE_RING_SIZE = 1 << 21

_SHARDS_PER_PARTITION = 8


def _pickup_month() -> Column:
    """Return YYMM, or 0 for a null pickup. Omitting the century bounds the partitions created by outlier timestamps."""
    return F.zeroifnull(F.pmod(F.year(PICKUP), 100) * 100 + F.month(PICKUP))


def _minute() -> Column:
    epoch_minutes = (
        F.unix_date(day_of(PICKUP)).cast("bigint") * 24 + F.hour(PICKUP)
    ) * 60 + F.minute(PICKUP)
    return F.zeroifnull(F.pmod(epoch_minutes, _MINUTE_RING_SIZE))


def _pickup_second_bitmask() -> Column:
    return F.expr(f"shiftleft(1L, zeroifnull(second({PICKUP})))")


class Pickups(NamedTuple):
    """Pickup time statistics for a micro-batch, computed by scanning only the pickup column."""

    minutes: DataFrame  # ``rows`` count and ``_seconds`` bitmask per ``pickup_month`` and ``_minute``
    rows_per_month: dict[int, int]

    @classmethod
    def of(cls, trips: DataFrame) -> "Pickups":
        grouped = trips.groupBy(
            _pickup_month().alias("pickup_month"), _minute().alias("_minute")
        )
        minute_stats = checkpointed(
            grouped.agg(
                F.count("*").alias("rows"),
                F.bit_or(_pickup_second_bitmask()).alias("_seconds"),
            )
        )
        return cls(
            minute_stats,
            dict(minute_stats.groupBy("pickup_month").sum("rows").collect()),
        )

    def coinciding(self, other_trips: DataFrame) -> DataFrame:
        """Filter ``other_trips`` to candidate duplicates: those whose pickup second matches a trip in the batch."""
        bitmasks = self.minutes.groupBy("_minute").agg(
            F.bit_or("_seconds").alias("_seconds")
        )
        join_condition = (_minute() == F.col("_minute")) & (
            F.col("_seconds").bitwiseAND(_pickup_second_bitmask()) != 0
        )
        return other_trips.join(F.broadcast(bitmasks), join_condition, "left_semi")

    def shards(self) -> Column:
        """Return the shard count for a row's month. A month with few rows gets one shard, and so one output file."""
        total_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(
            self.minutes.sparkSession
        )
        total_rows = sum(self.rows_per_month.values())
        shard_counts = {
            month: math.ceil(rows / total_rows * total_shards)
            for month, rows in self.rows_per_month.items()
        }
        when_clauses = " ".join(
            f"WHEN {month} THEN {count}" for month, count in shard_counts.items()
        )
        return (
            F.expr(f"CASE pickup_month {when_clauses} ELSE 1 END")
            if when_clauses
            else F.lit(1)
        )


def flag_duplicates(
    trips: DataFrame, history: DataFrame, pickups: Pickups | None = None
) -> DataFrame:
    """Add ``pickup_month`` and ``is_repeat``, which is false only for one row per distinct trip not in ``history``.

    Trips are shuffled once, except that those in a hot (skewed) pickup minute are first ranked against identical trips
    from the same input partition. Rows after the first are known duplicates and are salted (``_heat``) to spread them
    across tasks, so no single task receives every copy of a trip.
    """
    pickups = pickups or Pickups.of(trips)
    is_hot_key = _minute().isin(find_hot_keys(pickups.minutes, "_minute"))
    local_window = Window.partitionBy(*TRIP_IDENTITY, "_heat").orderBy("file")
    hot_trips = trips.where(is_hot_key).withColumn("_heat", F.spark_partition_id())
    hot_trips = hot_trips.withColumn(
        "_heat", F.when(F.row_number().over(local_window) > 1, F.col("_heat"))
    )
    new_trips = (
        trips.where(~is_hot_key)
        .unionByName(hot_trips, allowMissingColumns=True)
        .withColumn("_new", F.lit(True))
    )

    prior_trips = pickups.coinciding(history.select(*TRIP_IDENTITY)).withColumn(
        "_new", F.lit(False)
    )
    combined = new_trips.unionByName(prior_trips, allowMissingColumns=True).withColumn(
        "pickup_month", _pickup_month()
    )
    combined = combined.withColumn(
        "_shard", F.pmod(F.xxhash64(*TRIP_IDENTITY, "_heat"), pickups.shards())
    )
    final_window = Window.partitionBy(
        "pickup_month", "_shard", *TRIP_IDENTITY, "_heat"
    ).orderBy("_new", "file")
    is_duplicate = F.isnotnull("_heat") | (F.row_number().over(final_window) > 1)
    flagged = combined.repartition("pickup_month", "_shard").withColumn(
        "is_repeat", is_duplicate
    )
    return flagged.where("_new").drop("_heat", "_new", "_shard")


class RepeatMarkStream(StreamJob):
    """Appends every trip with its duplicate flag, partitioned by ``pickup_month`` and ``batch``.

    Duplicates share a pickup timestamp, so a micro-batch reads history only for its own pickup months. Replays are
    idempotent: a replayed batch ignores and overwrites its previous output.
    """

    def __init__(self, trips: DataFrame, store_dir: str) -> None:
        super().__init__(trips.sparkSession, store_dir)
        self._trips = trips
        self._output_dir = join_path(store_dir, "trips")
        self._types = {
            **dict(trips.dtypes),
            "is_repeat": "boolean",
            "pickup_month": "int",
            "batch": "bigint",
        }

    def writer(self) -> DataStreamWriter:
        return self._trips.writeStream.foreachBatch(self.store)

    def store(self, trips: DataFrame, batch_id: int) -> None:
        """Flag duplicates in one micro-batch and write the result."""
        pickups = Pickups.of(trips)
        partition_dirs = [f"pickup_month={month}" for month in pickups.rows_per_month]
        history = read_or_empty(
            self.spark, self._output_dir, self._types, partition_dirs
        )
        originals = history.where((F.col("batch") < batch_id) & ~F.col("is_repeat"))
        flagged = flag_duplicates(trips, originals, pickups).withColumn(
            "batch", F.lit(batch_id)
        )
        writer = flagged.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self._output_dir, mode="overwrite", partitionBy=["pickup_month", "batch"]
        )

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self._output_dir, self._types)


def count_duplicates_per_day(flagged: DataFrame) -> DataFrame:
    """Count total, original and duplicate rows per pickup date."""
    return flagged.groupBy(day_of(PICKUP).alias("day")).agg(
        F.count("*").alias("rows"),
        F.expr("count_if(NOT is_repeat) AS originals"),
        F.count_if("is_repeat").alias("repeats"),
    )


def stream_duplicate_trips(spark: SparkSession, location: str) -> DataFrame:
    """Stream current-layout trips into a new workspace with duplicate flags, and return the output's daily counts."""
    job = RepeatMarkStream(
        stream_trips(spark, location), new_workspace(spark, "repeat-marks")
    )
    return count_duplicates_per_day(job.catch_up())
