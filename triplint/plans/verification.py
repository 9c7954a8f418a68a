"""Verify that the flagged dataset is lossless by reconstructing the raw trips from it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.columns import DROPOFF, PICKUP
from triplint.errors import VerificationError
from triplint.functions.codes import CODES, CodeColumn
from triplint.functions.logic import all_of, any_of, fingerprint
from triplint.functions.rules import ALL_FLAGS, holds
from triplint.operators.colocation import apply_colocated
from triplint.operators.counting import sums
from triplint.operators.flagging import to_flagged_dataset
from triplint.operators.joins import filter_by_files
from triplint.runtime.shared_folder import checkpointed, new_workspace
from triplint.sinks.flagged_rows import read_flagged, replace_files
from triplint.sources.delivery import read_trips
from triplint.sources.layouts import quoted

_COUNT_COLUMNS = (
    "input_rows",
    "output_rows",
    "altered_rows",
    "null_flags",
    "stray_evidence",
)
_ERROR_COLUMNS = ("unmatched_rows", "null_flags", "stray_evidence")


def _restore_code(code: CodeColumn) -> Column:
    """Return a code's raw value: the evidence column if it was flagged as invalid, otherwise the stored value."""
    return F.when(F.col(code.flag), F.col(code.evidence)).otherwise(
        F.col(code.name).cast("double")
    )


def _union_input_and_output(
    trips: DataFrame, stored: DataFrame, compared: list[str]
) -> DataFrame:
    """Union the input and restored trips, adding a 0/1 indicator column for each count."""
    checks = {
        "output_rows": F.lit(True),
        "altered_rows": any_of(
            ~F.col(code.name).eqNullSafe(_restore_code(code)) for code in CODES
        ),
        "null_flags": any_of(F.isnull(flag) for flag in ALL_FLAGS),
        "stray_evidence": any_of(
            F.isnotnull(code.evidence) & ~holds(F.col(code.flag)) for code in CODES
        ),
    }
    restored = stored.withColumns(
        {name: check.cast("int") for name, check in checks.items()}
        | {code.name: _restore_code(code) for code in CODES}
    )
    source = trips.withColumns(
        {code.name: F.col(code.name).cast("double") for code in CODES}
    )
    return source.selectExpr(
        "file", *compared, "1 AS input_rows", *(f"0 AS {name}" for name in checks)
    ).union(restored.selectExpr("file", *compared, "0", *checks))


def _reconcile_rows(rows: DataFrame, compared: list[str]) -> DataFrame:
    """Match identical trips one to one and return per-file counts, including unmatched rows on either side.

    Matching rows are only colocated after the shuffle, so map-side aggregation would buffer a task's entire input
    for no benefit.
    """

    def aggregate_identical_trips(df: DataFrame) -> DataFrame:
        return df.groupBy("file", *compared).agg(*sums(*_COUNT_COLUMNS))

    trips = apply_colocated(rows, [PICKUP, DROPOFF, "file"], aggregate_identical_trips)
    return trips.groupBy("file").agg(
        *sums(*_COUNT_COLUMNS),
        F.expr("sum(abs(input_rows - output_rows)) AS unmatched_rows"),
    )


def _reconcile_checksum_mismatches(rows: DataFrame, compared: list[str]) -> DataFrame:
    """Return per-file counts, reconciling row by row only where checksums or row counts differ.

    Row hashes are summed in four 16-bit chunks to avoid overflow.
    """
    hashed = rows.withColumns(
        {"_hash": fingerprint(*compared), "_side": F.expr("input_rows - output_rows")}
    )
    checksum_diffs = (
        F.expr(f"sum(_side * (shiftright(_hash, {shift}) & 65535))")
        for shift in range(0, 64, 16)
    )
    checksums_match = all_of(
        diff == 0 for diff in (F.sum("_side"), *checksum_diffs)
    ).alias("balanced")
    per_file = checkpointed(
        hashed.groupBy("file").agg(*sums(*_COUNT_COLUMNS), checksums_match)
    )
    matched = per_file.where("balanced").selectExpr(
        "file", *_COUNT_COLUMNS, "0L AS unmatched_rows"
    )
    return matched.union(
        _reconcile_rows(filter_by_files(rows, per_file.where("NOT balanced")), compared)
    )


def _check_no_dropped_columns(trips: DataFrame, stored: DataFrame) -> None:
    stored_columns = {name.lower() for name in stored.columns}
    if dropped_columns := [
        name for name in trips.columns if name.lower() not in stored_columns
    ]:
        has_value = any_of(F.isnotnull(quoted(name)) for name in dropped_columns)
        file = trips.agg(
            F.coalesce(F.min(F.when(has_value, F.col("file"))), F.min("file"))
        ).first()[0]
        raise VerificationError(
            f"The flagged rows of {file} are not sound: they lack {', '.join(dropped_columns)}"
        )


def verify_flagged(
    trips: DataFrame, stored: DataFrame, pair_all: bool = True
) -> DataFrame:
    """Reconcile a stored flagged dataset with its input, and count the rows altered by type narrowing per file.

    Rows are matched on all input columns, which shuffles both datasets once. If ``pair_all`` is false, only files with
    differing checksums are matched row by row. Raises ``VerificationError``, naming the first affected file, on a
    dropped column, an unmatched row, a null flag, or an evidence value whose flag is not set.
    """
    _check_no_dropped_columns(trips, stored)
    compared = [quoted(name) for name in trips.columns if name not in ("file", "year")]
    reconcile = _reconcile_rows if pair_all else _reconcile_checksum_mismatches
    per_file = checkpointed(
        reconcile(_union_input_and_output(trips, stored, compared), compared)
    )

    if (
        failure := per_file.where(F.greatest(*_ERROR_COLUMNS) > 0)
        .orderBy("file")
        .first()
    ):
        details = ", ".join(
            f"{column} = {failure[column]}"
            for column in _ERROR_COLUMNS
            if failure[column]
        )
        raise VerificationError(
            f"The flagged rows of {failure.file} are not sound: {details}"
        )
    return per_file.select(
        "file", "input_rows", "output_rows", "altered_rows", "unmatched_rows"
    )


def flagged_output_verification(spark: SparkSession, location: str) -> DataFrame:
    """Write the flagged dataset to a new workspace, read it back and reconcile it with the input."""
    trips = read_trips(spark, location)
    flagged = to_flagged_dataset(trips)
    output_dir = new_workspace(spark, "flagged")
    replace_files(flagged, output_dir)
    return verify_flagged(trips, read_flagged(spark, output_dir, flagged.schema))
