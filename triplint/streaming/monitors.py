"""Streaming aggregations that maintain tables of running counts as trips arrive.

Spark's state store holds the counts, and each micro-batch emits the new totals for the keys it updated. Writing
totals, rather than adding increments, makes batch replays idempotent.
"""

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from triplint.analyses.codes import invalid_codes
from triplint.analyses.zones import with_borough
from triplint.columns import PICKUP
from triplint.functions.numbers import percent
from triplint.functions.rules import DEFAULT_RULES, RuleSet
from triplint.functions.wall_clock import day_of
from triplint.operators.counting import count_flagged
from triplint.operators.flagging import add_flags
from triplint.operators.joins import fits_broadcast
from triplint.operators.summaries import summarise_files
from triplint.runtime.shared_folder import new_workspace
from triplint.runtime.storage import join_path
from triplint.sinks.parquet_tables import read_or_empty
from triplint.sinks.snapshots import SnapshotTable, null_safe_anti_join
from triplint.sources.stream import stream_trips
from triplint.sources.tables import read_zones
from triplint.streaming.job import StreamJob

ALERT_MIN_TRIPS = 3
WINDOW_DAYS = 7


class Monitor(StreamJob):
    """A streaming aggregation whose updated rows are upserted into a snapshot table after each micro-batch.

    Spark writes every state partition in every micro-batch, so the default is only one partition per core.
    """

    keys: tuple[str, ...]

    def __init__(
        self,
        trips: DataFrame,
        store_dir: str,
        state_partitions: int | None = None,
        rules: RuleSet = DEFAULT_RULES,
    ) -> None:
        super().__init__(trips.sparkSession, store_dir, rules)
        self.trips = trips
        self._state_partitions = (
            state_partitions or self.spark.sparkContext.defaultParallelism
        )
        self._totals = self.totals()
        self.table = SnapshotTable(
            self.spark, join_path(store_dir, "table"), dict(self._totals.dtypes)
        )

    @abstractmethod
    def totals(self) -> DataFrame:
        """Return the running aggregate of ``self.trips``, grouped by ``keys``."""

    def store(self, updates: DataFrame) -> None:
        """Upsert the rows of ``totals`` updated by a micro-batch into the snapshot table."""
        self.table.upsert(updates, self.keys)

    def partitions(self) -> int:
        return self._state_partitions

    def writer(self) -> DataStreamWriter:
        return self._totals.writeStream.outputMode("update").foreachBatch(
            self._store_batch
        )

    def _store_batch(self, updates: DataFrame, _batch_id: int) -> None:
        updates.persist()
        try:
            self.store(updates)
        finally:
            updates.unpersist()

    def read(self) -> DataFrame:
        return self.table.read()


class FileSummaryMonitor(Monitor):
    """Maintains the per-file summary, even when a file's rows span multiple micro-batches."""

    keys = ("file",)

    def totals(self) -> DataFrame:
        return summarise_files(self.trips, rules=self.rules)


class VendorAlertMonitor(Monitor):
    """Alerts when most of a vendor's trips on a day are flagged. Alerts are removed if later trips resolve them."""

    keys = ("VendorID", "day")

    def totals(self) -> DataFrame:
        trips_with_pickup = self.trips.where(F.isnotnull(PICKUP))
        return count_flagged(
            trips_with_pickup, "VendorID", day_of(PICKUP).alias("day"), rules=self.rules
        )

    def store(self, updates: DataFrame) -> None:
        is_alert_open = (F.col("rows") >= ALERT_MIN_TRIPS) & F.expr(
            "2 * flagged > rows"
        )
        self.table.publish(
            self.table.merged_with(updates, self.keys).where(is_alert_open)
        )


class InvalidCodeMonitor(Monitor):
    """Maintains a register of invalid values per code column and writes one notice when a value is first seen.

    Running counts are grouped by file and then rolled up into the register. Aggregating ``min(file)`` directly would
    force a sort-based aggregation of the trips, whereas fixed-width totals allow hash aggregation.
    """

    _VALUE = ("column_name", "raw_value")
    _NOTICE_TYPES = {
        "column_name": "string",
        "raw_value": "double",
        "first_file": "string",
        "noticed_at": "timestamp",
    }

    keys = (*_VALUE, "file")

    @cached_property
    def register(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark,
            join_path(self.store_dir, "register"),
            dict(self._rolled_up().dtypes),
        )

    def totals(self) -> DataFrame:
        return (
            invalid_codes(self.trips, "file", PICKUP, rules=self.rules)
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("rows"),
                F.min(PICKUP).alias("first_pickup"),
                F.max(PICKUP).alias("last_pickup"),
            )
        )

    def _rolled_up(self) -> DataFrame:
        file_totals = self.table.read()
        return file_totals.groupBy(*self._VALUE).agg(
            F.sum("rows").alias("rows"),
            F.min("file").alias("first_file"),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
        )

    def store(self, updates: DataFrame) -> None:
        super().store(updates)
        self.register.publish(self._rolled_up())
        # Anti-join the full register against existing notices so that a replay neither duplicates nor loses a notice.
        new_notices = null_safe_anti_join(
            self.read(), self.read_notices(), self._VALUE
        ).withColumn("noticed_at", F.now())
        new_notices.select(*self._NOTICE_TYPES).write.parquet(
            join_path(self.store_dir, "notices"), mode="append"
        )

    def read(self) -> DataFrame:
        return self.register.read()

    def read_notices(self) -> DataFrame:
        """Read the notices written so far."""
        return read_or_empty(
            self.spark, join_path(self.store_dir, "notices"), self._NOTICE_TYPES
        )


class BoroughWindowMonitor(Monitor):
    """Tracks the percentage of flagged trips per pickup borough in seven-day windows that slide by one day.

    Trips are exploded into their seven windows and aggregated map-side, so only counts are shuffled, and a micro-batch
    upserts only the windows it updated. Invalid zones all map to the null borough, so they cannot inflate the state.
    """

    keys = ("window_start", "borough")

    def __init__(
        self,
        trips: DataFrame,
        zones: DataFrame,
        store_dir: str,
        state_partitions: int | None = None,
        rules: RuleSet = DEFAULT_RULES,
    ) -> None:
        self._zones = F.broadcast(zones) if fits_broadcast(zones) else zones
        super().__init__(trips, store_dir, state_partitions, rules)

    def totals(self) -> DataFrame:
        flagged = add_flags(self.trips.where(F.isnotnull(PICKUP)), self.rules)
        enriched = with_borough(
            flagged.select(day_of(PICKUP).alias("day"), "PULocationID", "flag_any"),
            self._zones,
        )
        exploded = enriched.withColumn(
            "age", F.explode(F.lit(list(range(WINDOW_DAYS))))
        )
        window_counts = exploded.groupBy(
            F.date_sub("day", "age").alias("window_start"), "borough"
        ).agg(F.count("*").alias("rows"), F.count_if("flag_any").alias("flagged"))
        return window_counts.withColumn("flagged_pct", percent("flagged", "rows"))


def stream_file_summary(spark: SparkSession, location: str) -> DataFrame:
    """Stream current-layout trips into a per-file summary in a new workspace and return the summary."""
    return FileSummaryMonitor(
        stream_trips(spark, location), new_workspace(spark, "file-summary")
    ).catch_up()


def stream_vendor_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Monitor for vendors with three or more trips in a day, most of them flagged, and return the open alerts."""
    return VendorAlertMonitor(
        stream_trips(spark, location), new_workspace(spark, "vendor-alerts")
    ).catch_up()


def stream_invalid_codes(spark: SparkSession, location: str) -> DataFrame:
    """Write a notice for each new invalid code, such as a new vendor ID, and return the full register."""
    return InvalidCodeMonitor(
        stream_trips(spark, location), new_workspace(spark, "invalid-codes")
    ).catch_up()


def stream_borough_windows(spark: SparkSession, location: str) -> DataFrame:
    """Track the flagged percentage per pickup borough in sliding seven-day windows, and return all windows."""
    trips = stream_trips(spark, location)
    return BoroughWindowMonitor(
        trips, read_zones(spark, location), new_workspace(spark, "borough-windows")
    ).catch_up()
