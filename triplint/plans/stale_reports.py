"""Refresh reports that were generated with an older rule set."""

import logging

from pyspark.sql import DataFrame, SparkSession

from triplint.errors import InputError
from triplint.functions.numbers import percent
from triplint.functions.rules import DEFAULT_RULES, RuleSet
from triplint.operators.summaries import PER_FILE_TYPES, summarise_files
from triplint.runtime.shared_folder import checkpointed
from triplint.sinks.csv_reports import PER_FILE_REPORT, read_report, write_audit_reports
from triplint.sinks.rule_records import read_rules
from triplint.sources.delivery import Delivery, open_delivery

log = logging.getLogger(__name__)


def regenerate_reports(
    delivery: Delivery, reports_dir: str, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Rerun the audit if the reports are stale, and return the change in flagged trips per file.

    Reports are stale if the per-file report is missing a column, or if the recorded rules are missing or differ from
    ``rules``. Up-to-date reports are not rewritten and show no change. Files missing from the old report have null for
    the old count and the differences.
    """
    spark = delivery.trips.sparkSession
    header = read_report(spark, reports_dir, PER_FILE_REPORT).columns
    if not {"file", "flag_any"} <= set(header):
        raise InputError(
            f"{PER_FILE_REPORT} in {reports_dir} is not a per-file report; its columns are {header}"
        )
    old_types = {name: PER_FILE_TYPES.get(name, "string") for name in header}
    old_report = read_report(spark, reports_dir, PER_FILE_REPORT, old_types)

    missing_columns = [name for name in PER_FILE_TYPES if name not in header]
    if not missing_columns and read_rules(spark, reports_dir) == rules:
        return compare_reports(old_report, old_report)

    log.info(
        "The reports in %s were made under other rules; columns that they lack: %s",
        reports_dir,
        missing_columns,
    )
    # Materialise the old counts before their source file is overwritten.
    old_report = checkpointed(old_report)
    new_report = checkpointed(summarise_files(*delivery, rules))
    write_audit_reports(new_report, reports_dir, rules)
    return compare_reports(old_report, new_report)


def compare_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return the change in flagged trips for each file in the new report, as a count and in percentage points."""
    joined = new_report.join(
        old_report.selectExpr("file", "flag_any AS old_flagged"), "file", "left"
    )
    changes = joined.selectExpr(
        "file",
        "year",
        "rows",
        "old_flagged",
        "flag_any AS new_flagged",
        "flag_any - old_flagged AS newly_flagged",
    )
    return changes.withColumn("change_points", percent("newly_flagged", "rows"))


def refresh_stale_reports(
    spark: SparkSession, location: str, reports_dir: str, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Run ``regenerate_reports`` on the trips at ``location``."""
    return regenerate_reports(open_delivery(spark, location), reports_dir, rules)
