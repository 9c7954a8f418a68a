"""Tests that every query with a SQL equivalent returns the same rows and types as its DuckDB reference."""

import pytest

from tests.support.results import assert_same_table, run_sql
from triplint import InputError
from triplint.duckdb_sql import load_statements
from triplint.queries import all_queries

QUERIES = all_queries()
STATEMENTS = load_statements()

QUERIES_REQUIRING_INPUT = {"audit_reports", "audit_write_flagged"}
QUERIES_REQUIRING_YEARS = {*QUERIES_REQUIRING_INPUT, "null_pattern_diagnosis"}


def assert_query_matches_sql(spark, name, location):
    assert_same_table(
        QUERIES[name](spark, location), run_sql(location, STATEMENTS[name])
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_case_tables(
    spark, awkward, awkward_with_years, name
):
    location = awkward_with_years if name in QUERIES_REQUIRING_YEARS else awkward
    assert run_sql(location, STATEMENTS[name]).num_rows > 0
    assert_query_matches_sql(spark, name, location)


@pytest.mark.parametrize("name", sorted(STATEMENTS.keys() - QUERIES_REQUIRING_INPUT))
def test_query_matches_sql_on_empty_tables(spark, empty, name):
    assert_query_matches_sql(spark, name, empty)


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_YEARS))
def test_strict_jobs_reject_file_name_without_year(spark, awkward, name):
    with pytest.raises(InputError, match="does not end in YYYY-MM.parquet"):
        QUERIES[name](spark, awkward)


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_INPUT))
def test_audits_reject_empty_input(spark, empty, name):
    with pytest.raises(InputError, match="no trip files"):
        QUERIES[name](spark, empty)
