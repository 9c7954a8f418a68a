"""Keep the flagged dataset up to date when monthly files are reissued."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.errors import VerificationError
from triplint.functions.rules import DEFAULT_RULES, RuleSet
from triplint.operators.counting import count_rows
from triplint.operators.flagging import to_flagged_dataset
from triplint.operators.joins import lookup_join, filter_by_files
from triplint.operators.summaries import PER_FILE_TYPES, count_per_file
from triplint.runtime.shared_folder import checkpointed, new_workspace
from triplint.runtime.storage import join_path
from triplint.sinks.csv_reports import write_audit_reports
from triplint.sinks.flagged_rows import read_flagged, replace_files
from triplint.sinks.snapshots import SnapshotTable
from triplint.sources.delivery import read_trips
from triplint.sources.tables import read_reissued_trips

_SUMMARY_TYPES = {**PER_FILE_TYPES, "issued_at": "timestamp_ntz"}


class FileVersionStore:
    """Stores each file's flagged rows, along with a per-file summary that tracks the current version.

    A store built with different rules is treated as empty, so all originals and reissues must be loaded again.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: RuleSet = DEFAULT_RULES
    ) -> None:
        self._spark = spark
        self._output_dir = output_dir
        self._rules = rules
        self.summary = SnapshotTable(
            spark, join_path(output_dir, "_issues"), _SUMMARY_TYPES, rules.to_json()
        )
        self.summary.supersede_if_void()

    def add_originals(self, trips: DataFrame) -> None:
        """Store the original file versions. An original predates every reissue, so it never replaces a stored file."""
        self.apply(trips.withColumn("issued_at", F.lit(None).cast("timestamp_ntz")))

    def apply(self, versioned_trips: DataFrame) -> None:
        """Upsert the latest version of each file if it is newer than the stored one. Other files are unchanged.

        Versions may arrive more than once or out of order. The summary is computed from the written rows and
        committed last, so it stays consistent with them and a partially failed call can be safely retried.
        """
        updates = checkpointed(self._newer_than_stored(versioned_trips))
        if updates.isEmpty():
            return
        candidates = lookup_join(
            filter_by_files(versioned_trips, updates),
            updates.select("file", "in_force"),
            "file",
        )
        latest_trips = candidates.where("issued_at <=> in_force").drop(
            "issued_at", "in_force"
        )
        flagged = to_flagged_dataset(latest_trips, self._rules)
        replace_files(flagged, self._output_dir)

        written = count_per_file(
            filter_by_files(
                read_flagged(self._spark, self._output_dir, flagged.schema), updates
            )
        )
        counts = checkpointed(updates.join(written, "file", "left"))
        if mismatch := counts.where("rows IS DISTINCT FROM issued_rows").first():
            raise VerificationError(
                f"{mismatch.file} has {mismatch.issued_rows} rows, but {mismatch.rows or 0} were stored"
            )
        self.summary.upsert(
            counts.withColumnRenamed("in_force", "issued_at").drop("issued_rows"),
            ["file"],
        )

    def _newer_than_stored(self, versioned_trips: DataFrame) -> DataFrame:
        """Return each ``file`` to update, its new version (``in_force``) and ``issued_rows``. Scans only two columns."""
        row_counts = count_rows(versioned_trips, "file", "issued_at")
        latest = row_counts.groupBy("file").agg(
            F.max(F.struct("issued_at", "rows")).alias("issue")
        )
        incoming = latest.selectExpr(
            "file", "issue.issued_at AS in_force", "issue.rows AS issued_rows"
        )
        stored = self.summary.read().selectExpr(
            "file AS stored_file", "issued_at AS stored_issue"
        )
        is_superseded = F.expr(
            "file = stored_file AND (in_force IS NULL OR in_force <= stored_issue)"
        )
        return incoming.join(stored, is_superseded, "left_anti")


def apply_reissues(
    spark: SparkSession,
    location: str,
    output_dir: str,
    reports_dir: str,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Update the store and reports from a location's original and reissued trips, and return the summary."""
    store = FileVersionStore(spark, output_dir, rules)
    store.add_originals(read_trips(spark, location))
    store.apply(read_reissued_trips(spark, location))
    summary = store.summary.read()
    write_audit_reports(summary, reports_dir, rules)
    return summary


def reissued_months_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Load the trips into a new workspace, upsert the reissued months, and return the summary."""
    workspace = new_workspace(spark, "reissues")
    return apply_reissues(
        spark,
        location,
        join_path(workspace, "flagged"),
        join_path(workspace, "reports"),
    )
