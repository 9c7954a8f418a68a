"""Run the library's jobs and queries from a shell or through ``spark-submit``."""

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from triplint.errors import InputError, VerificationError
from triplint.functions.rules import DEFAULT_RULES, RuleSet
from triplint.plans.audit import run_audit
from triplint.plans.backfill import run_backfill
from triplint.plans.diagnostics import (
    diagnose_null_pattern,
    index_archive,
    inspect_schemas,
)
from triplint.plans.gate import run_gate
from triplint.plans.incremental import run_incremental_audit
from triplint.plans.publish import publish_split
from triplint.plans.reissues import apply_reissues
from triplint.plans.resume import run_resumable_audit
from triplint.plans.stale_reports import refresh_stale_reports
from triplint.plans.verification import verify_flagged
from triplint.queries import all_queries
from triplint.runtime.session import build_session
from triplint.sinks.flagged_rows import read_flagged
from triplint.sources.delivery import read_trips
from triplint.sources.stream import FILES_PER_BATCH, stream_trips
from triplint.sources.tables import read_zones
from triplint.streaming import monitors
from triplint.streaming.drifting_files import DriftingFileStream
from triplint.streaming.flagged_trips import FlaggedTripStream
from triplint.streaming.job import StreamJob
from triplint.streaming.repeat_marks import RepeatMarkStream

# How much of a result is printed. The whole of it goes to the reports or output folder.
PREVIEW_ROWS = 100

_STREAM_JOBS = {
    "drifting-files": DriftingFileStream,
    "flagged-trips": FlaggedTripStream,
    "file-summary": monitors.FileSummaryMonitor,
    "vendor-alerts": monitors.VendorAlertMonitor,
    "invalid-codes": monitors.InvalidCodeMonitor,
    "borough-windows": monitors.BoroughWindowMonitor,
    "repeat-marks": RepeatMarkStream,
}

_FOLDER_HELP = {
    "input": "folder of monthly files or of tables",
    "output": "folder of the rows that are written",
    "reports": "folder for the reports",
}


def _show_preview(result: DataFrame, *order: str) -> None:
    (result.orderBy(*order) if order else result).show(PREVIEW_ROWS, truncate=False)


def _show_report(name: str, report: DataFrame, is_stored: bool) -> None:
    """A preview will do for a report that was stored. Any other is printed in full, one partition at a time."""
    print(name)
    if is_stored:
        _show_preview(report)
        return
    print(*report.columns, sep="\t")
    for row in report.toLocalIterator():
        print(*row, sep="\t")


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Flag every trip and write the four reports."""
    summary = run_audit(
        spark,
        args.input,
        args.reports,
        args.write_flagged,
        bool(args.write_flagged),
        args.rules,
    )
    print(json.dumps(summary.asDict(), indent=2))


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Start or continue an audit with row output that survives being stopped."""
    ledger = run_resumable_audit(
        spark, args.input, args.output, args.reports, args.rules
    )
    _show_preview(ledger.select("file", "run", "rows", "flag_any"), "file")


def _update(spark: SparkSession, args: Namespace) -> None:
    """Audit only the files that are new since the last update."""
    added = run_incremental_audit(spark, args.input, args.reports, args.rules)
    _show_preview(added.select("file", "rows", "flag_any"), "file")


def _reissue(spark: SparkSession, args: Namespace) -> None:
    """Put republished months in place of the stored ones."""
    summary = apply_reissues(spark, args.input, args.output, args.reports, args.rules)
    _show_preview(
        summary.where("issued_at IS NOT NULL").select("file", "issued_at", "rows"),
        "file",
    )


def _regenerate(spark: SparkSession, args: Namespace) -> None:
    """Replace reports that were written under older rules."""
    _show_preview(
        refresh_stale_reports(spark, args.input, args.reports, args.rules), "file"
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Renew the flagged rows and the reports after the rules have changed."""
    renewed = run_backfill(spark, args.input, args.output, args.reports, args.rules)
    _show_preview(
        renewed.select("file", "rows", "flag_any", "newly_flagged", "cleared"), "file"
    )


def _gate(spark: SparkSession, args: Namespace) -> None:
    """Accept or hold each newly arrived file."""
    _show_preview(run_gate(spark, args.input, args.output, args.rules), "file")


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write a table of clean trips and a table of trips to review."""
    _show_preview(
        publish_split(read_trips(spark, args.input), args.output, args.rules),
        "destination",
        "year",
    )


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Check that a written flagged dataset accounts for its input."""
    trips = read_trips(spark, args.input)
    stored = read_flagged(spark, args.output)
    _show_preview(
        verify_flagged(trips, stored, pair_all=not args.trust_checksums), "file"
    )


def _nulls(spark: SparkSession, args: Namespace) -> None:
    """Break the null pattern down by year and vendor."""
    for name, report in (
        diagnose_null_pattern(spark, args.input, args.reports)._asdict().items()
    ):
        _show_report(name, report, is_stored=bool(args.reports))


def _schemas(spark: SparkSession, args: Namespace) -> None:
    """Report schema drift from the Parquet footers."""
    for name, report in (
        inspect_schemas(spark, args.input, args.reports)._asdict().items()
    ):
        ordered = report.orderBy(
            "folder", "ordinal" if "ordinal" in report.columns else "file"
        )
        _show_report(name, ordered, is_stored=bool(args.reports))


def _index(spark: SparkSession, args: Namespace) -> None:
    """Store the footers of an archive of many monthly folders, as input for the schema reports."""
    print(
        f"Indexed {index_archive(spark, args.input, args.output, args.folders).count()} files"
    )


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    job_class = _STREAM_JOBS[args.job]
    if job_class is DriftingFileStream:
        return DriftingFileStream(
            spark, args.input, args.output, args.files_per_batch, args.rules
        )
    trips = stream_trips(spark, args.input, args.files_per_batch)
    if job_class is RepeatMarkStream:
        return RepeatMarkStream(trips, args.output)
    lookups = (
        [read_zones(spark, args.input)]
        if job_class is monitors.BoroughWindowMonitor
        else []
    )
    state = [args.state_partitions] if issubclass(job_class, monitors.Monitor) else []
    return job_class(trips, *lookups, args.output, *state, rules=args.rules)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that appear in the input folder."""
    job = _build_stream_job(spark, args)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        _show_preview(job.catch_up())


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one query by name."""
    result = all_queries()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output, mode="errorifexists")
    else:
        _show_preview(result)


def _rules_file(path: str) -> RuleSet:
    try:
        return RuleSet.from_json(Path(path).read_text())
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="triplint", description="Data-quality audits of monthly taxi trip files."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], None], *folders: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_HELP[folder]
            )
        return subparser

    def command_with_rules(
        run: Callable[[SparkSession, Namespace], None], *folders: str
    ) -> argparse.ArgumentParser:
        subparser = command(run, *folders)
        about = "a JSON file with the code lists or fallback dates that differ from the usual ones"
        subparser.add_argument(
            "--rules", type=_rules_file, default=DEFAULT_RULES, help=about
        )
        return subparser

    audit = command_with_rules(_audit, "input", "reports")
    audit.add_argument(
        "--write-flagged",
        metavar="OUTPUT",
        help="also write every trip with its flags to this folder",
    )
    command_with_rules(_resume, "input", "output", "reports")
    command_with_rules(_update, "input", "reports")
    command_with_rules(_reissue, "input", "output", "reports")
    command_with_rules(_regenerate, "input", "reports")
    command_with_rules(_backfill, "input", "output", "reports")
    command_with_rules(_gate, "input", "output")
    command_with_rules(_publish, "input", "output")
    command(_nulls, "input").add_argument("--reports", help=_FOLDER_HELP["reports"])
    command(_schemas, "input").add_argument("--reports", help=_FOLDER_HELP["reports"])
    verify = command(_verify, "input", "output")
    verify.add_argument(
        "--trust-checksums",
        action="store_true",
        help="pair rows only where the checksums differ",
    )
    index = command(_index, "input", "output")
    index.add_argument(
        "--folders",
        default="*",
        metavar="PATTERN",
        help="the monthly folders below the input folder",
    )

    stream = command_with_rules(_stream, "input", "output")
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '5 minutes'; else stop when done",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="the most files in one batch",
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="for a monitor's first start; by default one per core",
    )

    queries = all_queries()
    query = command(_query, "input")
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {inspect.getdoc(run).splitlines()[0]}"
        for name, run in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the input is refused or the output fails its check."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.run(build_session(), args)
    except (InputError, VerificationError) as error:
        print(f"triplint: {error}", file=sys.stderr)
        return 1
    return 0
