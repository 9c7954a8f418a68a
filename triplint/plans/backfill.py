"""Backfill a stored flagged dataset and its reports after the code lists or the calendar change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.functions.codes import CODES
from triplint.functions.file_names import file_year
from triplint.functions.logic import any_of
from triplint.functions.rules import ALL_FLAGS, DEFAULT_RULES, RuleSet
from triplint.operators.counting import flag_counts
from triplint.operators.flagging import add_flags, to_flagged_dataset
from triplint.operators.joins import filter_by_files
from triplint.operators.summaries import PER_FILE_TYPES
from triplint.plans.audit import write_flagged_rows
from triplint.runtime import storage
from triplint.runtime.frames import add_codegen_barrier
from triplint.runtime.shared_folder import checkpointed
from triplint.sinks.csv_reports import write_audit_reports
from triplint.sinks.flagged_rows import read_flagged
from triplint.sinks.rule_records import write_rules, read_rules
from triplint.sources.delivery import Delivery, open_delivery


def backfill(
    delivery: Delivery,
    output_dir: str,
    reports_dir: str,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Update the stored rows and reports to match a fresh audit under ``rules``, rewriting only stale files.

    A file is stale if any of its trips has different flags under the rules recorded with the dataset, or if its stored
    counts do not match the source. If no rules are recorded, all files are stale. The job therefore also handles the
    initial load and resumes interrupted runs, and a rerun writes nothing. Files whose name has no year are kept.

    Returns per-file counts of the stored rows, including ``evidence_values`` and the number of trips ``newly_flagged``
    or ``cleared`` by the rule change.
    """
    spark = delivery.trips.sparkSession
    previous_rules = read_rules(spark, output_dir)
    expected = checkpointed(_count_changes(delivery, previous_rules or rules, rules))

    def count_stored_rows() -> DataFrame:
        flagged = to_flagged_dataset(delivery.trips, rules)
        stored = (
            read_flagged(spark, output_dir, flagged.schema)
            if storage.exists(spark, output_dir)
            else flagged.limit(0)
        )
        evidence_count = sum(F.count(code.evidence) for code in CODES).alias(
            "evidence_values"
        )
        return stored.groupBy("file").agg(
            F.count("*").alias("rows"), *flag_counts(), evidence_count
        )

    stale_files = expected
    if previous_rules is not None:
        counts = F.array("rows", *ALL_FLAGS)
        comparison = expected.join(
            count_stored_rows().select("file", counts.alias("found")), "file", "left"
        )
        counts_match = F.coalesce(F.col("found") == counts, F.col("rows") == 0)
        stale_files = checkpointed(
            comparison.where((F.col("reflagged") > 0) | ~counts_match).drop("found")
        )

    # Write the reports first: if the job fails afterwards, the next run still detects the stale rows and resumes.
    has_stale_files = not stale_files.isEmpty()
    if has_stale_files or read_rules(spark, reports_dir) != rules:
        write_audit_reports(expected, reports_dir, rules)
    if has_stale_files:
        write_flagged_rows(
            filter_by_files(delivery.trips, stale_files), stale_files, output_dir, rules
        )
    if previous_rules != rules:
        write_rules(spark, output_dir, rules)
    updated_counts = count_stored_rows().join(
        expected.select("file", "year", "newly_flagged", "cleared"), "file"
    )
    return updated_counts.select(
        *PER_FILE_TYPES, "evidence_values", "newly_flagged", "cleared"
    )


def _count_changes(
    delivery: Delivery, previous_rules: RuleSet, rules: RuleSet
) -> DataFrame:
    """Compute the per-file report under the new rules and count flag changes from the previous rules, in one scan.

    Whole-stage codegen would fuse both rule sets and the aggregation into a method too large to JIT-compile, which the
    JVM would then interpret for every trip. Codegen barriers split the three into separate methods.
    """
    previous_flags = {f"_before_{flag}": F.col(flag) for flag in ALL_FLAGS}
    flagged = add_flags(delivery.trips, previous_rules).withColumns(previous_flags)
    if rules != previous_rules:
        flagged = add_flags(add_codegen_barrier(flagged), rules)
    flagged = add_codegen_barrier(flagged.select("file", *previous_flags, *ALL_FLAGS))
    if delivery.listed is not None:
        flagged = flagged.unionByName(
            delivery.listed.select("file"), allowMissingColumns=True
        )
    counts = flagged.groupBy("file").agg(
        F.count("flag_any").alias("rows"),
        *flag_counts(),
        F.count_if(
            any_of(F.col(old) != new for old, new in previous_flags.items())
        ).alias("reflagged"),
        F.expr("count_if(flag_any AND NOT _before_flag_any) AS newly_flagged"),
        F.expr("count_if(_before_flag_any AND NOT flag_any) AS cleared"),
    )
    return counts.withColumn("year", file_year("file"))


def run_backfill(
    spark: SparkSession,
    location: str,
    output_dir: str,
    reports_dir: str,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Run ``backfill`` on the trips at ``location``."""
    return backfill(open_delivery(spark, location), output_dir, reports_dir, rules)
