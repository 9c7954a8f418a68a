"""Append trips to a flagged dataset as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from triplint.functions.rules import DEFAULT_RULES, RuleSet
from triplint.operators.flagging import to_flagged_dataset
from triplint.runtime.shared_folder import new_workspace
from triplint.runtime.storage import join_path
from triplint.sinks.flagged_rows import read_flagged
from triplint.sources.stream import stream_trips
from triplint.streaming.job import StreamJob


class FlaggedTripStream(StreamJob):
    """Streams the batch audit's projection to Spark's file sink, whose metadata log guarantees exactly-once output."""

    def __init__(
        self, trips: DataFrame, store_dir: str, rules: RuleSet = DEFAULT_RULES
    ) -> None:
        super().__init__(trips.sparkSession, store_dir, rules)
        self._flagged = to_flagged_dataset(trips, rules)
        self._output_dir = join_path(store_dir, "flagged")

    def writer(self) -> DataStreamWriter:
        return (
            self._flagged.writeStream.format("parquet")
            .partitionBy("file")
            .option("path", self._output_dir)
        )

    def read(self) -> DataFrame:
        return read_flagged(self.spark, self._output_dir, self._flagged.schema)


def stream_flagged_trips(spark: SparkSession, location: str) -> DataFrame:
    """Stream current-layout trips into a flagged dataset in a new workspace and return the written rows."""
    return FlaggedTripStream(
        stream_trips(spark, location), new_workspace(spark, "flagged-stream")
    ).catch_up()
