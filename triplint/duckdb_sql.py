"""Statements of what the queries return, written independently in DuckDB's SQL so that tests can compare the two.

Each is the file ``sql/<query name>.sql`` in the package of its query. It runs over the tables of an input location,
registered as views under their names, and may build on the shared statements below by their aliases.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def _read_statement(path: str, **inputs: str) -> str:
    """The text of a file, optionally made to read other inputs in place of those that it names."""
    text = (_PACKAGE_DIR / path).read_text()
    return (
        "".join(
            f"WITH {name} AS (SELECT * FROM {other})\n"
            for name, other in inputs.items()
        )
        + text
    )


@cache
def _load_shared_statements() -> dict[str, str]:
    """By alias. Each may use the ones above it."""
    flags = "operators/sql/shared/flagged_trips.sql"
    stored = "operators/sql/flagged_dataset.sql"
    per_file = "operators/sql/per_file_summary.sql"
    invalid_codes = "analyses/sql/shared/invalid_codes.sql"
    return {
        "trips": _read_statement("operators/sql/aligned_trips.sql"),
        "flagged_trips": _read_statement(flags),
        "stored_trips": _read_statement(stored),
        "per_file": _read_statement(per_file),
        "year_report": _read_statement("operators/sql/per_year_summary.sql"),
        "category_report": _read_statement("operators/sql/category_summary.sql"),
        "verdict_report": _read_statement("operators/sql/clean_vs_flagged.sql"),
        "all_records": _read_statement("sources/sql/shared/all_records.sql"),
        "flagged_records": _read_statement(flags, trips="all_records"),
        "stored_records": _read_statement(stored, flagged_trips="flagged_records"),
        "invalid_codes": _read_statement(invalid_codes),
        "rule_checks": _read_statement("operators/sql/shared/rule_checks.sql"),
        "monthly_trips": _read_statement("analyses/sql/shared/monthly_trips.sql"),
        "trip_versions": _read_statement("sources/sql/shared/trip_versions.sql"),
        "flagged_versions": _read_statement(flags, trips="trip_versions"),
        "live_trips": _read_statement("streaming/sql/shared/live_trips.sql"),
        "live_flagged_trips": _read_statement(flags, trips="live_trips"),
        "live_stored_trips": _read_statement(
            stored, flagged_trips="live_flagged_trips"
        ),
        "live_per_file": _read_statement(per_file, flagged_trips="live_flagged_trips"),
        "live_invalid_codes": _read_statement(
            invalid_codes, flagged_trips="live_flagged_trips"
        ),
        "used_files": _read_statement("schemas/sql/shared/used_files.sql"),
        "file_columns": _read_statement("schemas/sql/shared/file_columns.sql"),
        "baseline_columns": _read_statement("schemas/sql/baseline_schema.sql"),
        "all_columns": _read_statement("schemas/sql/column_union.sql"),
    }


def load_statements(folder: Path = _PACKAGE_DIR) -> dict[str, str]:
    """The complete statement of every query under a folder, by the query's name."""
    return {
        path.stem: prepend_shared_ctes(path.read_text())
        for path in sorted(folder.rglob("sql/*.sql"))
    }


def prepend_shared_ctes(statement: str) -> str:
    """Put the shared statements that a statement uses, directly or through others, in front of it."""
    definitions: list[str] = []
    for alias, text in reversed(_load_shared_statements().items()):
        if re.search(rf"\b(FROM|JOIN) {alias}\b", "\n".join([statement, *definitions])):
            definitions.insert(0, f"{alias} AS MATERIALIZED (\n{text})")
    if not definitions:
        return statement
    return "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{statement})"
