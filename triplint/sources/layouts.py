"""Reconcile schema drift across file layouts and union them into one table, preserving values.

Column names that differ only in case, such as the two variants of the airport fee, are merged. Missing optional
columns are filled with nulls, and unknown columns pass through. Numeric columns use their widest source type:
narrowing before the rules have run would turn 2.7 passengers into a valid 2.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplint.columns import REQUIRED_COLUMNS, TRIP_TYPES
from triplint.errors import InputError
from triplint.functions.codes import parse_number
from triplint.functions.file_names import file_year
from triplint.runtime.frames import add_codegen_barrier

ROW_KEY = "row_key"

_ADDED_COLUMNS = ("file", "year", ROW_KEY)
_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


@dataclass(frozen=True)
class Layout:
    """Trips that share one source schema.

    ``label`` identifies the table or file in error messages. ``file_sql`` is the SQL expression for the name of a row's
    monthly source file. ``part_sql`` is the expression for its physical file, independent of the input location.
    """

    label: str
    frame: DataFrame
    file_sql: str = "file_name"
    part_sql: str = "_metadata.file_name"

    @cached_property
    def types(self) -> dict[str, str]:
        """The source type of each data column."""
        return {
            name: data_type
            for name, data_type in self.frame.dtypes
            if name != self.file_sql
        }


def check_columns(
    label: str, column_names: Sequence[str], required: Iterable[str]
) -> None:
    """Raise ``InputError`` if a required column is missing or two column names differ only in case."""
    missing = [name for name in required if name not in column_names]
    if missing:
        raise InputError(f"{label} lacks required columns: {', '.join(missing)}")
    name_counts = Counter(name.lower() for name in column_names)
    duplicates = [name for name in column_names if name_counts[name.lower()] > 1]
    if duplicates:
        raise InputError(
            f"{label} has columns that differ only in case: {', '.join(duplicates)}"
        )


def align_layouts(
    layouts: Sequence[Layout],
    required: Sequence[str] = REQUIRED_COLUMNS,
    row_key: bool = False,
) -> DataFrame:
    """Union all layouts under a common schema: ``file``, ``year``, the trip columns, then any extra columns.

    With ``row_key``, each row also gets a 64-bit hash of its storage position. The hash distinguishes duplicate rows
    and, unlike ``rand``, is deterministic regardless of how the scan is partitioned.
    """
    if not layouts:
        raise InputError("The input holds no trip files")
    for layout in layouts:
        check_columns(layout.label, list(layout.types), required)
    schema = common_schema(layouts)
    aligned_dfs = []
    for layout_index, layout in enumerate(layouts):
        lineage_exprs = [f"{layout.file_sql} AS file"]
        if row_key:
            lineage_exprs.append(
                f"xxhash64({layout_index}, {layout.part_sql}, _metadata.row_index) AS {ROW_KEY}"
            )
        aligned_dfs.append(_conform_to_schema(layout, schema, lineage_exprs))
    trips_df = _union(aligned_dfs).withColumn("year", file_year("file"))
    return trips_df.selectExpr("file", "year", "* EXCEPT (file, year)")


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames behind a codegen barrier, so that downstream projections are compiled once.

    Otherwise Catalyst would push them into every branch, and the JVM would re-optimise the rules for each layout.
    """
    return (
        dfs[0] if len(dfs) == 1 else add_codegen_barrier(reduce(DataFrame.union, dfs))
    )


def union_widened(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, widening conflicting column types and filling missing columns with nulls."""
    types_by_column = defaultdict(set)
    for name, data_type in (column for df in dfs for column in df.dtypes):
        types_by_column[name.lower()].add(data_type)

    def widen_types(df: DataFrame) -> DataFrame:
        conflicting_columns = (
            name for name in df.columns if len(types_by_column[name.lower()]) > 1
        )
        return df.withColumns(
            {
                name: F.col(quoted(name)).cast(
                    _common_type(None, types_by_column[name.lower()])
                )
                for name in conflicting_columns
            }
        )

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(widen_types, dfs),
    )


def common_schema(layouts: Sequence[Layout]) -> dict[str, str]:
    """Return each column's common type in output order, keyed by its standard name or else the first name seen."""
    canonical_names = {name.lower(): name for name in TRIP_TYPES}
    source_types: dict[str, set[str]] = {name: set() for name in TRIP_TYPES}
    for layout in layouts:
        for name, data_type in layout.types.items():
            source_types.setdefault(
                canonical_names.setdefault(name.lower(), name), set()
            ).add(data_type)
    return {
        name: _common_type(TRIP_TYPES.get(name), types - {"void"})
        for name, types in source_types.items()
    }


def _common_type(standard_type: str | None, source_types: set[str]) -> str:
    if standard_type == "bigint":
        return "bigint" if source_types <= _INTEGER_TYPES else "double"
    if standard_type:
        return standard_type
    if len(source_types) <= 1:
        return next(iter(source_types), "string")
    if source_types <= _INTEGER_TYPES:
        return "bigint"
    all_numeric = all(
        name.startswith(("float", "double", "decimal"))
        for name in source_types - _INTEGER_TYPES
    )
    return "double" if all_numeric else "string"


def _conform_to_schema(
    layout: Layout, schema: dict[str, str], lineage_exprs: Sequence[str]
) -> DataFrame:
    source_names = {name.lower(): name for name in layout.types}
    select_exprs, columns_to_parse = [], []
    for name, target_type in schema.items():
        alias = quoted(f"stored_{name}" if name.lower() in _ADDED_COLUMNS else name)
        source_name = source_names.get(name.lower())
        source_type = layout.types.get(source_name, "void")
        if source_type == "void":
            select_exprs.append(f"CAST(NULL AS {target_type}) AS {alias}")
        elif source_type == target_type:
            select_exprs.append(f"{quoted(source_name)} AS {alias}")
        elif source_type == "string" and target_type == "double":
            select_exprs.append(f"{quoted(source_name)} AS {alias}")
            columns_to_parse.append(name)
        else:
            select_exprs.append(
                f"try_cast({quoted(source_name)} AS {target_type}) AS {alias}"
            )
    df = layout.frame.selectExpr(*select_exprs, *lineage_exprs)
    return (
        df.withColumns({name: _parse_number(name) for name in columns_to_parse})
        if columns_to_parse
        else df
    )


def _parse_number(name: str) -> Column:
    """Parse a string column as a number. Unparseable values become NaN, not null, so they do not count as missing."""
    return F.when(
        F.isnotnull(name), F.coalesce(parse_number(name), F.lit(float("nan")))
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
