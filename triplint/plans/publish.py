"""Publish clean trips for analysts and quarantine flagged trips in a review table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.errors import VerificationError
from triplint.functions.numbers import total
from triplint.functions.rules import ALL_FLAGS, DEFAULT_RULES, RuleSet, broken_rules
from triplint.operators.flagging import add_flags
from triplint.runtime.session import run_concurrently
from triplint.runtime.shared_folder import checkpointed, new_workspace
from triplint.sinks.parquet_tables import write_table
from triplint.sources.delivery import read_trips


def publish_split(
    trips: DataFrame, output_dir: str, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Write each trip, unchanged, to ``trips/destination=clean`` or, if it has ``broken_rules``, to ``...=review``.

    Both tables come from one scan, are divided by year and are replaced by a rerun. Returns their rows and broken rules
    per year, counted from what was written, after checking that together they hold as many rows as the input.
    """
    routed = add_flags(trips, rules).withColumns(
        {
            "broken_rules": broken_rules(),
            "destination": F.expr("IF(flag_any, 'review', 'clean')"),
        }
    )
    write_job = partial(
        write_table,
        routed.drop(*ALL_FLAGS),
        output_dir,
        "trips",
        ["destination", "year"],
    )
    written, input_count = run_concurrently(
        trips.sparkSession, [write_job, trips.count]
    )

    aggregations = F.count("*").alias("rows"), F.sum(F.size("broken_rules")).alias(
        "reasons"
    )
    counts = checkpointed(written.groupBy("destination", "year").agg(*aggregations))
    written_count = counts.agg(total("rows")).first()[0]
    if written_count != input_count:
        raise VerificationError(
            f"{output_dir} holds {written_count} trips, but the input has {input_count}"
        )
    return counts


def clean_and_review_split(spark: SparkSession, location: str) -> DataFrame:
    """Publish the clean table and the review table in a new workspace and return their counts per year."""
    return publish_split(read_trips(spark, location), new_workspace(spark, "published"))
