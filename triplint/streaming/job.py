"""Base class for streaming jobs, providing checkpointing and query execution.

No job sets a watermark. Files arrive months late and pickup timestamps can be off by decades, so any watermark would
drop trips that the audit has to count.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from triplint.functions.rules import RuleSet
from triplint.runtime import storage
from triplint.runtime.session import session_setting, get_shuffle_partitions
from triplint.sinks.rule_records import enforce_unchanged_rules

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in ``store_dir``.

    Restarting with the same directory resumes from the checkpoint without losing or duplicating rows. A job that
    validates trips against ``rules`` fails to restart if they have changed, to avoid mixing rule sets in one result.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, rules: RuleSet | None = None
    ) -> None:
        self.spark = spark
        self.store_dir = store_dir
        self.rules = rules

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer that defines the job's transformation and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def partitions(self) -> int:
        """Return the number of shuffle partitions. For a stateful job, Spark keeps the value from the first run."""
        return get_shuffle_partitions(self.spark)

    def start(self, **trigger_options: str | bool) -> StreamingQuery:
        """Start the streaming query. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        if self.rules is not None:
            enforce_unchanged_rules(self.spark, self.store_dir, self.rules)
        writer = self.writer().option(
            "checkpointLocation", storage.join_path(self.store_dir, "checkpoint")
        )
        with session_setting(self.spark, _SHUFFLE_PARTITIONS, str(self.partitions())):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the stored output."""
        self.start(availableNow=True).awaitTermination()
        return self.read()
