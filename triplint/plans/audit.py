"""End-to-end audit job: read and flag trips, write the reports and optionally write the flagged dataset."""

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from triplint.errors import InputError
from triplint.functions.file_names import file_year
from triplint.functions.rules import DEFAULT_RULES, RuleSet
from triplint.operators.flagging import to_flagged_dataset
from triplint.operators.summaries import summarise_files, summarise_run
from triplint.runtime.shared_folder import checkpointed, new_workspace
from triplint.runtime.storage import join_path
from triplint.sinks.csv_reports import read_per_file_report, write_audit_reports
from triplint.sinks.flagged_rows import (
    read_flagged,
    replace_files,
    truncate_file_partitions,
)
from triplint.sinks.rule_records import write_rules
from triplint.sources.delivery import Delivery, open_delivery

log = logging.getLogger(__name__)


def run_audit(
    spark: SparkSession,
    location: str,
    reports_dir: str,
    output_dir: str | None = None,
    write_flagged: bool = False,
    rules: RuleSet = DEFAULT_RULES,
) -> Row:
    """Audit a location, write the four CSV reports and return the run summary.

    With ``write_flagged``, also write every trip to ``output_dir`` with its flags, evidence columns and downcast codes.
    A rerun overwrites the reports and each file's rows. Nothing is written if there is no input, if a file name has no
    year, or if a file is unreadable or lacks a required column.
    """
    if write_flagged and output_dir is None:
        raise ValueError("write_flagged needs an output_dir")
    return audit_delivery(
        open_delivery(spark, location),
        reports_dir,
        output_dir if write_flagged else None,
        rules,
    )


def audit_delivery(
    delivery: Delivery,
    reports_dir: str,
    output_dir: str | None = None,
    rules: RuleSet = DEFAULT_RULES,
) -> Row:
    """Audit an open ``Delivery`` (see ``run_audit``). Write the flagged dataset if ``output_dir`` is given."""
    if delivery.listed is not None:
        # Fail fast on invalid file names in the listing, before scanning any trips.
        check_file_names(delivery.listed)
    per_file = checkpointed(summarise_files(*delivery, rules))
    check_file_names(per_file)
    summary = summarise_run(per_file).first()
    if summary.files == 0:
        raise InputError("The input holds no trip files")

    if output_dir is not None:
        write_flagged_rows(delivery.trips, per_file, output_dir, rules)
        write_rules(per_file.sparkSession, output_dir, rules)
    write_audit_reports(per_file, reports_dir, rules)
    log.info("Audit finished: %s", summary.asDict())
    return summary


def write_flagged_rows(
    trips: DataFrame, per_file: DataFrame, output_dir: str, rules: RuleSet
) -> None:
    """Overwrite the output partition of every file in ``per_file``, truncating it if the file is now empty."""
    flagged = to_flagged_dataset(trips, rules)
    truncate_file_partitions(per_file.where("rows = 0"), flagged.schema, output_dir)
    replace_files(flagged, output_dir)


def check_file_names(files: DataFrame) -> None:
    """Raise ``InputError`` for the first ``file`` whose name has no parseable year."""
    if (
        invalid_row := files.select("file")
        .where(F.isnull(file_year("file")))
        .orderBy("file")
        .first()
    ):
        raise InputError(
            f"File name {invalid_row.file!r} does not end in YYYY-MM.parquet, so its year is unknown"
        )


def audit_reports(spark: SparkSession, location: str) -> DataFrame:
    """Run the audit in a new workspace and read back the per-file report."""
    reports_dir = new_workspace(spark, "audit")
    run_audit(spark, location, reports_dir)
    return read_per_file_report(spark, reports_dir)


def audit_write_flagged(spark: SparkSession, location: str) -> DataFrame:
    """Run the audit with row-level output in a new workspace and read back the flagged dataset."""
    workspace = new_workspace(spark, "audit")
    output_dir = join_path(workspace, "flagged")
    delivery = open_delivery(spark, location)
    audit_delivery(delivery, join_path(workspace, "reports"), output_dir)
    return read_flagged(spark, output_dir, to_flagged_dataset(delivery.trips).schema)
