"""Read and write CSV reports. Each report has its own subfolder, and a rerun overwrites only that subfolder.

The three small audit reports are also copied to standalone ``<name>.csv`` files for consumers outside Spark.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.columns import to_ddl
from triplint.errors import InputError
from triplint.functions.rules import DEFAULT_RULES, RuleSet
from triplint.operators import summaries
from triplint.runtime import storage
from triplint.runtime.session import run_concurrently
from triplint.sinks.rule_records import write_rules

PER_FILE_REPORT = "per_file_summary"

# Use standard quoting and disable trimming so that any file name round-trips through CSV.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(report: DataFrame, reports_dir: str, name: str) -> None:
    """Write a report, preserving row order. Doubles are percentages, formatted as 0.0001 rather than 1.0E-4."""
    formatted = {}
    for column, data_type in report.dtypes:
        if data_type == "double":
            formatted[column] = F.expr(f"format_number({column}, '0.0###')")
        elif data_type.startswith("array"):
            formatted[column] = F.to_json(column)
    report.withColumns(formatted).write.csv(
        storage.join_path(reports_dir, name), mode="overwrite", **_CSV_OPTIONS
    )


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], reports_dir: str
) -> None:
    """Write several small reports concurrently."""
    run_concurrently(
        spark,
        [
            partial(write_report, report, reports_dir, name)
            for name, report in reports.items()
        ],
    )


def write_audit_reports(
    per_file: DataFrame, reports_dir: str, rules: RuleSet = DEFAULT_RULES
) -> None:
    """Write the four audit reports from stored or checkpointed per-file counts, then record the rules used.

    The per-file report grows with the input, so it is written as a folder. A standalone CSV copy is written only if
    one already exists, to prevent consumers from reading stale counts.
    """
    spark = per_file.sparkSession
    totals = summaries.sum_file_counts(per_file)
    # Years have four digits, so this report is always small enough for a single part file.
    per_year = (
        summaries.summarise_years(per_file).coalesce(1).sortWithinPartitions("year")
    )
    rollups = {
        "per_year_summary": per_year,
        "category_summary": summaries.summarise_categories(totals),
        "clean_vs_flagged": summaries.summarise_verdicts(totals),
    }
    file_counts = per_file.select(*summaries.PER_FILE_TYPES)
    if storage.exists(spark, storage.join_path(reports_dir, f"{PER_FILE_REPORT}.csv")):
        write_per_file = partial(
            _write_with_csv_copy, file_counts.coalesce(1).sortWithinPartitions("file")
        )
    else:
        write_per_file = partial(write_report, file_counts.orderBy("file"))
    rollup_writes = [
        partial(_write_with_csv_copy, report, reports_dir, name)
        for name, report in rollups.items()
    ]
    run_concurrently(
        spark, [partial(write_per_file, reports_dir, PER_FILE_REPORT), *rollup_writes]
    )
    write_rules(spark, reports_dir, rules)


def _write_with_csv_copy(report: DataFrame, reports_dir: str, name: str) -> None:
    write_report(report, reports_dir, name)
    (part_file,) = storage.list_folder(
        report.sparkSession, storage.join_path(reports_dir, name), "part-*"
    )
    storage.copy_file(
        report.sparkSession,
        part_file.path,
        storage.join_path(reports_dir, f"{name}.csv"),
    )


def read_report(
    spark: SparkSession,
    reports_dir: str,
    name: str,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a report folder, falling back to a standalone ``<name>.csv`` such as one written by another tool.

    If ``types`` is given, the header must match it. Otherwise, all columns are read as strings.
    """
    matches = storage.list_folder(spark, reports_dir, name + "{,.csv}")
    if not matches:
        raise InputError(f"{reports_dir} has no report {name}")
    schema = to_ddl(types) if types else None
    path = storage.escape_glob(matches[0].path)
    report = spark.read.csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
    # Spark reads empty strings as null, but a file name is never null.
    return report.fillna({"file": ""}) if "file" in report.columns else report


def read_per_file_report(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Read the per-file report using the schema for the current rules."""
    return read_report(spark, reports_dir, PER_FILE_REPORT, summaries.PER_FILE_TYPES)
