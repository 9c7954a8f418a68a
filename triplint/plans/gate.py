"""Quality gate: accept or hold each incoming file by comparing its row count and violation rates with prior months."""

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from triplint.functions.file_names import standard_month
from triplint.functions.logic import true_labels
from triplint.functions.rules import DEFAULT_RULES, MAIN_FLAGS, MAIN_RULES, RuleSet
from triplint.operators.flagging import add_flags
from triplint.operators.joins import lookup_join, filter_by_files
from triplint.operators.summaries import summarise_files
from triplint.runtime.frames import create_local_dataframe
from triplint.runtime.shared_folder import checkpointed, new_workspace
from triplint.runtime.storage import join_path
from triplint.sinks.rule_records import enforce_unchanged_rules
from triplint.sinks.snapshots import SnapshotTable
from triplint.sources.delivery import read_trips
from triplint.sources.tables import read_table

BASELINE_FILES = 3

# A file is held if its row count deviates from the baseline by more than VOLUME_TOLERANCE, or if a rule's violations
# exceed the expected count by more than RATE_STDDEVS Poisson standard deviations plus RATE_TOLERANCE of its trips.
VOLUME_TOLERANCE = 0.5
RATE_STDDEVS = 3
RATE_TOLERANCE = 0.02

# Prevent floating-point error from failing a count that is exactly at its threshold.
_BOUNDARY_TOLERANCE_FACTOR = 1 + 1e-14

_VERDICT_TYPES = {
    "file": "string",
    "arrived_at": "timestamp_ntz",
    "rows": "bigint",
    "baseline_files": "int",
    "expected_rows": "double",
    "reasons": "array<string>",
    "verdict": "string",
}
_COUNT_COLUMNS = ("rows", *MAIN_FLAGS)


def evaluate_files(counts: DataFrame) -> DataFrame:
    """Add a verdict for each ``file``, based on its ``arrived_at``, ``rows`` and main flag counts.

    A file's baseline is the closest preceding non-empty files by name that arrived no later, including held files.
    Later arrivals therefore never change a verdict. A file without a baseline is held only if it is empty.
    """
    # Safe to collect: files are named by month (YYYY-MM), which bounds their number.
    listing = (
        counts.selectExpr("file", "string(arrived_at) AS arrival", "rows")
        .orderBy("arrived_at")
        .collect()
    )
    pairs = create_local_dataframe(
        counts.sparkSession,
        _baseline_pairs(listing),
        {"judged": "string", "file": "string"},
    )
    baselines = pairs.join(counts, "file").groupBy(F.col("judged").alias("file"))
    baselines = baselines.agg(
        F.count("*").alias("files"),
        *(F.sum(name).alias(f"usual_{name}") for name in _COUNT_COLUMNS),
    )

    rows = F.col("rows")
    baseline_rows = F.col("usual_rows")

    def exceeds_rate_threshold(flag: str) -> Column:
        expected = rows * (F.col(f"usual_{flag}") / baseline_rows)
        return (
            F.col(flag)
            > (expected + RATE_STDDEVS * F.sqrt(expected) + RATE_TOLERANCE * rows)
            * _BOUNDARY_TOLERANCE_FACTOR
        )

    hold_conditions = {
        "empty": rows == 0,
        "volume": (rows > 0)
        & (
            F.abs(rows * F.col("files") - baseline_rows)
            > VOLUME_TOLERANCE * baseline_rows
        ),
        **{
            rule: exceeds_rate_threshold(flag)
            for rule, flag in zip(MAIN_RULES, MAIN_FLAGS)
        },
    }
    evaluated = counts.join(baselines, "file", "left").select(
        *counts.columns,
        F.zeroifnull("files").cast("int").alias("baseline_files"),
        (baseline_rows / F.col("files")).alias("expected_rows"),
        true_labels(hold_conditions).alias("reasons"),
    )
    return evaluated.withColumn(
        "verdict", F.expr("IF(size(reasons) = 0, 'accept', 'hold')")
    )


def _baseline_pairs(listing: list[Row]) -> Iterator[tuple[str, str]]:
    """Yield (file, baseline file) pairs in a single pass over a listing sorted by arrival time."""
    candidates: list[str] = []
    for _, arrivals in groupby(listing, key=lambda entry: entry.arrival):
        batch = list(arrivals)
        for entry in batch:
            if entry.rows:
                insort(candidates, entry.file)
        for entry in batch:
            index = bisect_left(candidates, entry.file)
            yield from (
                (entry.file, baseline)
                for baseline in candidates[max(index - BASELINE_FILES, 0) : index]
            )


def gate_new_files(
    trips: DataFrame,
    listing: DataFrame,
    output_dir: str,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Evaluate the listed monthly files that have no verdict yet, write their trips, and return all verdicts.

    Trips are written with their flags to ``trips/verdict=accept`` or ``trips/verdict=hold``; none are dropped. Only new
    files are scanned, since earlier counts are stored with the verdicts. Verdicts are written last, so the next run
    completes an interrupted one. Rates are only comparable under the same ``rules``, so rule changes are rejected.
    """
    enforce_unchanged_rules(trips.sparkSession, output_dir, rules)
    verdict_table = SnapshotTable(
        trips.sparkSession,
        join_path(output_dir, "verdicts"),
        _VERDICT_TYPES | dict.fromkeys(MAIN_FLAGS, "bigint"),
    )
    existing = verdict_table.read()
    arrivals = listing.where(standard_month("file_name").isNotNull()).selectExpr(
        "file_name AS file", "arrived_at"
    )
    new_files = checkpointed(arrivals.join(existing, "file", "left_anti"))
    if not new_files.isEmpty():
        new_trips = filter_by_files(trips, new_files)
        columns = ("file", "arrived_at", *_COUNT_COLUMNS)
        counts = (
            summarise_files(new_trips, new_files, rules)
            .join(new_files, "file")
            .select(*columns)
            .union(existing.select(*columns))
        )
        new_verdicts = checkpointed(
            evaluate_files(checkpointed(counts)).join(new_files, "file", "left_semi")
        )

        routed = lookup_join(
            add_flags(new_trips, rules), new_verdicts.select("file", "verdict"), "file"
        )
        writer = routed.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            join_path(output_dir, "trips"),
            mode="overwrite",
            partitionBy=["verdict", "file"],
        )
        verdict_table.upsert(new_verdicts, ["file"])
    return verdict_table.read().select(*_VERDICT_TYPES)


def run_gate(
    spark: SparkSession, location: str, output_dir: str, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Run ``gate_new_files`` on a location, using the arrival times in its ``input_files`` table."""
    return gate_new_files(
        read_trips(spark, location),
        read_table(spark, location, "input_files"),
        output_dir,
        rules,
    )


def file_quality_gate(spark: SparkSession, location: str) -> DataFrame:
    """Run the quality gate on all listed files in a new workspace and return the verdicts with their reasons."""
    return run_gate(spark, location, new_workspace(spark, "gate"))
