"""Read Parquet files with mixed schemas, using one scan per schema and normalising trip times to ``timestamp_ntz``.

``mergeSchema`` is unsuitable because it rejects column type changes and silently fills missing columns with nulls.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.columns import DROPOFF, PICKUP
from triplint.errors import InputError
from triplint.runtime import storage
from triplint.runtime.frames import create_local_dataframe
from triplint.runtime.session import run_concurrently
from triplint.sources.footers import with_footers
from triplint.sources.layouts import Layout, check_columns

# The name of a row's source file. Spark reports it URI-encoded, and a literal "+" must not be decoded as a space.
FILE_NAME_SQL = """
    IF(contains(_metadata.file_name, '%'), url_decode(replace(_metadata.file_name, '+', '%2B')), _metadata.file_name)
"""

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def paths_to_dataframe(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per file, with its ``path`` and its base name as ``file``."""
    return create_local_dataframe(
        spark,
        [(path, storage.base_name(path)) for path in paths],
        {"path": "string", "file": "string"},
    )


def read_files(
    files_df: DataFrame, required: Sequence[str], base_path: str | None = None
) -> list[Layout]:
    """Read the files in the ``path`` column into one layout per schema, each labelled with its first file.

    Footers are read on the executors. Spark's reader needs the paths on the driver, so the listing is collected with
    a hash of each footer. ``base_path`` is the table root used for partition discovery.
    """
    spark = files_df.sparkSession
    paths_by_schema = defaultdict(list)
    for path, schema_hash in sorted(
        with_footers(files_df).select("path", F.xxhash64(F.to_json("footer"))).collect()
    ):
        paths_by_schema[schema_hash].append(path)
    first_files_df = with_footers(
        paths_to_dataframe(spark, [paths[0] for paths in paths_by_schema.values()])
    )
    footers = dict(first_files_df.select("path", "footer").collect())
    read_tasks = [
        partial(_read_layout, spark, paths, footers[paths[0]], required, base_path)
        for paths in paths_by_schema.values()
    ]
    return run_concurrently(spark, read_tasks)


def _read_layout(
    spark: SparkSession,
    paths: list[str],
    footer: list | None,
    required: Sequence[str],
    base_path: str | None,
) -> Layout:
    label = paths[0] if base_path else storage.base_name(paths[0])
    if footer is None:
        raise InputError(f"{label} is not a readable Parquet file")
    check_columns(label, [column.name for column in footer], ())

    # Spark reads nanosecond timestamps as longs, but can only infer that schema with the nanosAsLong session setting.
    inference_session = spark
    if any("timestamp[ns" in column.data_type for column in footer):
        inference_session = spark.newSession()
        inference_session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    options = {"basePath": base_path} if base_path else {}
    schema = (
        inference_session.read.options(**options)
        .parquet(storage.escape_glob(paths[0]))
        .schema
    )
    check_columns(label, schema.names, required)

    df = (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*map(storage.escape_glob, paths))
    )
    timestamp_casts = {
        name: _to_timestamp_ntz(df, name, dict(footer), label)
        for name in find_nonstandard_time_columns(df)
    }
    return Layout(
        label, df.withColumns(timestamp_casts) if timestamp_casts else df, FILE_NAME_SQL
    )


def find_nonstandard_time_columns(df: DataFrame) -> list[str]:
    """Return the pickup and dropoff columns whose type is neither ``timestamp_ntz`` nor ``void``."""
    return [
        name
        for name, dtype in df.dtypes
        if name in (PICKUP, DROPOFF) and dtype not in ("timestamp_ntz", "void")
    ]


def _to_timestamp_ntz(
    df: DataFrame, name: str, footer: Mapping[str, str], label: str
) -> Column:
    """Convert a time column to ``timestamp_ntz``. Raise an error naming the file if a value would change or be lost."""
    column = F.col(name)
    spark_type = dict(df.dtypes)[name]
    footer_type = footer.get(name, "")
    if footer_type == "null":
        return F.lit(None).cast("timestamp_ntz")
    if spark_type == "string":
        parsed = column.try_cast("timestamp_ntz")
        _raise_if_any_invalid(
            df,
            column.isNotNull() & parsed.isNull(),
            f"a text in {name} that is no time",
        )
        return parsed

    if spark_type == "timestamp":
        micros_sql = f"unix_micros({name})"
    elif footer_type.startswith("timestamp[ns"):
        _raise_if_any_invalid(
            df, column % 1000 != 0, f"a time in {name} that is finer than a microsecond"
        )
        micros_sql = f"{name} DIV 1000"
    else:
        raise InputError(
            f"{label} stores {name} as {footer_type or spark_type}, which does not say what time is meant"
        )
    utc_timestamp = F.expr(f"timestampadd(MICROSECOND, {micros_sql}, {_EPOCH})")
    tz_match = re.search(r"tz=(.+)]", footer_type)
    return (
        F.convert_timezone(F.lit("UTC"), F.lit(tz_match[1]), utc_timestamp)
        if tz_match
        else utc_timestamp
    )


def _raise_if_any_invalid(df: DataFrame, is_invalid: Column, description: str) -> None:
    if invalid_row := df.where(is_invalid).selectExpr(FILE_NAME_SQL).first():
        raise InputError(f"{invalid_row[0]} has {description}")
