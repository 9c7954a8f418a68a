"""Corpus table readers and column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.sources.tables import read_table


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang`` and any additional columns."""
    return read_table(spark, location, "documents")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Catalyst inlines a column's expression into the lambdas and filters that reference it, so a tokenised text would be
    tokenised again for each of its words. Lambda variables are never inlined.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
