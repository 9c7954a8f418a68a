"""An audit with row-level output that can be interrupted at any point and resumed.

Files are written in batches, and a batch is committed to the ledger only after its rows are written. A restart skips
committed files and overwrites any partial output, so an interruption loses at most one batch and creates no duplicates.
Unlike the standard audit, it does not fail on a file name without a year: the file is kept with a null year.
Changing the rules between runs invalidates the ledger, so every file is rewritten.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.functions.rules import DEFAULT_RULES, RuleSet
from triplint.operators.counting import count_rows
from triplint.operators.flagging import to_flagged_dataset
from triplint.operators.joins import MAX_PUSHED_NAMES
from triplint.operators.summaries import PER_FILE_TYPES, summarise_files
from triplint.plans.audit import write_flagged_rows
from triplint.runtime import storage
from triplint.runtime.shared_folder import checkpointed
from triplint.sinks.csv_reports import write_audit_reports
from triplint.sinks.flagged_rows import read_flagged
from triplint.sinks.rule_records import write_rules
from triplint.sinks.snapshots import SnapshotTable
from triplint.sources.delivery import Delivery, open_delivery

# Soft limit: a batch ends with the file that reaches this row count. About a few minutes of work on a large cluster.
ROWS_PER_BATCH = 20_000_000_000


class ResumableAudit:
    """A single audit run. Progress is tracked in a subfolder of the output folder that table readers ignore."""

    def __init__(
        self, delivery: Delivery, output_dir: str, rules: RuleSet = DEFAULT_RULES
    ) -> None:
        self._spark = delivery.trips.sparkSession
        self._delivery = delivery
        self._output_dir = output_dir
        self._rules = rules
        progress_dir = storage.join_path(output_dir, "_progress")
        self.ledger = SnapshotTable(
            self._spark, progress_dir, {**PER_FILE_TYPES, "run": "int"}, rules.to_json()
        )
        self.ledger.supersede_if_void()
        self.run = len(storage.list_folder(self._spark, progress_dir, "run-*")) + 1
        storage.touch(self._spark, storage.join_path(progress_dir, f"run-{self.run}"))

    def pending_waves(self, rows_per_wave: int = ROWS_PER_BATCH) -> Iterator[list[str]]:
        """Yield batches of pending file names in sorted order. Only the ``file`` column is scanned."""
        trips, listed_files = self._delivery
        row_counts = count_rows(trips, "file")
        if listed_files is not None:
            row_counts = row_counts.join(listed_files, "file", "full").fillna(
                {"rows": 0}
            )
        pending = checkpointed(row_counts.join(self.ledger.read(), "file", "left_anti"))

        remaining = pending
        while candidates := remaining.orderBy("file").take(MAX_PUSHED_NAMES):
            row_offsets = accumulate((entry.rows for entry in candidates), initial=0)
            batch = [
                entry.file
                for entry, offset in zip(candidates, row_offsets)
                if offset < rows_per_wave
            ]
            yield batch
            remaining = pending.where(F.col("file") > batch[-1])

    def complete(self, files: Sequence[str]) -> None:
        """Write the rows for one batch of files, then commit the files and their counts to the ledger."""
        batch = self._delivery.where(F.col("file").isin(list(files)))
        per_file = checkpointed(summarise_files(*batch, self._rules))
        write_flagged_rows(batch.trips, per_file, self._output_dir, self._rules)
        self.ledger.upsert(per_file.withColumn("run", F.lit(self.run)), ["file"])

    def finish(self, reports_dir: str, rows_per_wave: int = ROWS_PER_BATCH) -> None:
        """Process all pending files, then write the reports."""
        for batch in self.pending_waves(rows_per_wave):
            self.complete(batch)
        write_rules(self._spark, self._output_dir, self._rules)
        write_audit_reports(self.ledger.read(), reports_dir, self._rules)

    def read_output(self) -> DataFrame:
        """Read the flagged rows written so far."""
        return read_flagged(
            self._spark,
            self._output_dir,
            to_flagged_dataset(self._delivery.trips).schema,
        )


def run_resumable_audit(
    spark: SparkSession,
    location: str,
    output_dir: str,
    reports_dir: str,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Start or resume an audit and return the ledger: each file's counts and the ``run`` that completed it."""
    audit = ResumableAudit(open_delivery(spark, location), output_dir, rules)
    audit.finish(reports_dir)
    return audit.ledger.read()
