"""Tests that the query registry and its documentation stay in sync."""

from pathlib import Path

from triplint.duckdb_sql import load_statements
from triplint.queries import all_queries


def test_every_query_has_docstring_and_readme_entry():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name, query in all_queries().items()
        if not query.__doc__ or f"`{name}`" not in readme
    ] == []


def test_every_sql_statement_maps_to_a_registered_query():
    assert load_statements().keys() <= all_queries().keys()
