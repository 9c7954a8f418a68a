"""Update the audit reports incrementally, scanning only new files."""

from pyspark.sql import DataFrame, SparkSession

from triplint.functions.rules import ALL_FLAGS, DEFAULT_RULES, RuleSet
from triplint.operators.joins import filter_by_files
from triplint.operators.summaries import PER_FILE_TYPES, summarise_files
from triplint.plans.audit import check_file_names
from triplint.runtime.shared_folder import checkpointed
from triplint.runtime.storage import join_path
from triplint.sinks.csv_reports import write_audit_reports
from triplint.sinks.snapshots import SnapshotTable
from triplint.sources.delivery import Delivery, open_delivery


def get_summary_table(
    spark: SparkSession, reports_dir: str, rules: RuleSet = DEFAULT_RULES
) -> SnapshotTable:
    """Return the table of per-file counts from previous runs under these rules, stored alongside the reports."""
    return SnapshotTable(
        spark,
        join_path(reports_dir, "_per_file_counts"),
        PER_FILE_TYPES,
        rules.to_json(),
    )


def audit_new_files(
    delivery: Delivery, reports_dir: str, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Audit the listed files missing from the stored summary, refresh the reports, and return those files' counts.

    Nothing is written if there are no new files. The summary is published after the reports, so if a run fails between
    the two, the next run reprocesses the same files. Changing the rules causes all files to be reprocessed.
    """
    summary_table = get_summary_table(delivery.trips.sparkSession, reports_dir, rules)
    summary_table.supersede_if_void()
    # Counts stored before a rule was added are null for its flag. Drop them so those files are audited again.
    stored_counts = summary_table.read().dropna(subset=list(ALL_FLAGS))
    new_files = checkpointed(
        delivery.files.distinct().join(stored_counts, "file", "left_anti")
    )
    if new_files.isEmpty():
        return stored_counts.limit(0)

    new_counts = checkpointed(
        summarise_files(filter_by_files(delivery.trips, new_files), new_files, rules)
    )
    check_file_names(new_counts)
    merged_counts = stored_counts.unionByName(new_counts)
    write_audit_reports(merged_counts, reports_dir, rules)
    summary_table.publish(merged_counts)
    return new_counts


def run_incremental_audit(
    spark: SparkSession, location: str, reports_dir: str, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Run ``audit_new_files`` on the current contents of ``location``. Intended for scheduled runs."""
    return audit_new_files(open_delivery(spark, location), reports_dir, rules)
