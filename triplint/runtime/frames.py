"""Frames built from a few values that the application already holds, and a way to divide a long plan."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triplint.columns import to_ddl

_NOOP_COALESCE_PARTITIONS = 100_000_000


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so it needs no Python worker and the optimiser knows its size."""
    schema = StructType.fromDDL(to_ddl(types))
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or their partitions.

    A no-op ``coalesce`` creates the boundary while still allowing predicate pushdown and column pruning.
    """
    return df.coalesce(_NOOP_COALESCE_PARTITIONS)
