"""Collect and compare results. Rows are collected via Arrow, which preserves wall-clock timestamps."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from triplint.duckdb_sql import prepend_shared_ctes


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return each file's modification time, for checking that a job did not rewrite it."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def run_sql(location: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``location``."""
    with duckdb.connect() as connection:
        for path in Path(location).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


@cache
def flagged_records(location: str) -> list[dict]:
    """Return every trip in ``location`` with its flags and duration in ``seconds``, computed independently of Spark."""
    duration_sql = (
        "date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6"
    )
    return run_sql(
        location,
        prepend_shared_ctes(f"SELECT *, {duration_sql} AS seconds FROM flagged_trips"),
    ).to_pylist()


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing for floating-point error."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_schema_signature(actual_table) == _get_schema_signature(
        expected_table
    ), f"{_get_schema_signature(actual_table)} != {_get_schema_signature(expected_table)}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for left, right in zip(_sorted_rows(actual_table), _sorted_rows(expected_table)):
        assert all(
            map(_values_match, left, right)
        ), f"{actual_table.column_names}: {left} != {right}"


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return non_float_key, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
