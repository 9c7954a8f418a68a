"""Descriptive profiles of the trip columns. Each uses a single scan and shuffles only aggregates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplint.columns import NUMERIC_COLUMNS, REQUIRED_COLUMNS, RIDE_COLUMNS
from triplint.functions.file_names import file_year
from triplint.functions.logic import fingerprint, true_labels
from triplint.functions.numbers import finite_or_null, is_finite, percent, total
from triplint.functions.wall_clock import trip_seconds
from triplint.operators.counting import count_rows, roll_up_to_years, sums
from triplint.operators.flagging import add_flags
from triplint.runtime.shared_folder import new_workspace
from triplint.sinks.parquet_tables import write_table
from triplint.sources.delivery import read_trips

PERCENTILES = (1, 25, 50, 75, 99)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000

# HyperLogLog sketches have 2 ** 14 buckets: at most 16 KB each, for a standard error of 0.8%.
SKETCH_BITS = 14

# Sentinel ``kind`` for NaN and infinity. Finite values use their sign, and nulls have a null kind.
_NON_FINITE = 2


def profile_columns(trips: DataFrame) -> DataFrame:
    """Profile numeric columns per file: null and non-finite counts, plus zeros, negatives, range and mean of the rest.

    Grouping by kind means each value updates only four aggregates. A wide aggregation with seven per column, about a
    hundred in total, is several times slower.
    """
    values = trips.select(
        "file", F.posexplode(F.array(*NUMERIC_COLUMNS)).alias("place", "value")
    )
    kind = F.when(is_finite("value"), F.signum("value").cast("int")).when(
        F.isnotnull("value"), _NON_FINITE
    )
    stats_by_kind = values.groupBy("file", "place", kind.alias("kind")).agg(
        *map(
            F.expr,
            (
                "count(*) AS rows",
                "min(value) AS low",
                "max(value) AS high",
                "sum(value) AS amount",
            ),
        )
    )
    finite_filter = f"FILTER (WHERE kind != {_NON_FINITE})"
    return stats_by_kind.groupBy(
        "file", F.get(F.lit(list(NUMERIC_COLUMNS)), "place").alias("column_name")
    ).agg(
        *sums("rows"),
        F.expr("sum(IF(kind IS NULL, rows, 0)) AS nulls"),
        F.expr(f"sum(IF(kind = {_NON_FINITE}, rows, 0)) AS non_finite"),
        F.expr("sum(IF(kind = 0, rows, 0)) AS zeros"),
        F.expr("sum(IF(kind = -1, rows, 0)) AS negatives"),
        F.expr(f"min(low) {finite_filter} AS min_value"),
        F.expr(f"max(high) {finite_filter} AS max_value"),
        F.expr(
            f"sum(amount) {finite_filter} / sum(rows) {finite_filter} AS mean_value"
        ),
    )


def count_null_combinations(trips: DataFrame) -> DataFrame:
    """Count trips per year and combination of null required columns ('complete' if none), up to 1,024 rows a year."""
    per_file = count_rows(
        trips, "file", *(F.isnull(name).alias(name) for name in REQUIRED_COLUMNS)
    )
    per_year = roll_up_to_years(per_file, *REQUIRED_COLUMNS)
    null_columns = F.array_join(
        true_labels({name: F.col(name) for name in REQUIRED_COLUMNS}), "+"
    )
    return per_year.select(
        "year",
        F.coalesce(F.nullif(null_columns, F.lit("")), F.lit("complete")).alias(
            "pattern"
        ),
        "rows",
        percent("rows", F.sum("rows").over(Window.partitionBy("year"))).alias(
            "pct_of_year"
        ),
    )


def estimate_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate percentiles of finite fares, totals, distances and durations per year and flagged status."""
    measures = {
        name: finite_or_null(name)
        for name in ("fare_amount", "total_amount", "trip_distance")
    }
    measures["seconds"] = trip_seconds()
    fractions = [percentile / 100 for percentile in PERCENTILES]
    agg_exprs = (
        F.struct(
            F.count(name).alias("n"),
            F.percentile_approx(name, fractions, QUANTILE_ACCURACY).alias("estimates"),
        ).alias(name)
        for name in measures
    )
    stats = (
        add_flags(trips)
        .withColumns(measures)
        .groupBy("year", F.col("flag_any").alias("flagged"))
        .agg(*agg_exprs)
    )
    unpivoted = stats.unpivot(["year", "flagged"], list(measures), "measure", "summary")
    return unpivoted.select(
        "*", F.posexplode("summary.estimates").alias("index", "estimate")
    ).select(
        "year",
        "flagged",
        "measure",
        F.get(F.lit(list(PERCENTILES)), "index").alias("percentile"),
        "summary.n",
        "estimate",
    )


def build_file_sketches(trips: DataFrame) -> DataFrame:
    """Return each file's row count and mergeable HyperLogLog sketches of its ``routes`` and ``trips``."""
    return trips.groupBy("file").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(
            fingerprint("PULocationID", "DOLocationID"), SKETCH_BITS
        ).alias("routes"),
        F.hll_sketch_agg(fingerprint(*RIDE_COLUMNS), SKETCH_BITS).alias("trips"),
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per file, per year and overall, using only the output of ``build_file_sketches``."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"distinct_{name}")
        for name in ("routes", "trips")
    )
    agg_exprs = [total("rows").alias("rows"), *estimates]
    by_scope = sketches.withColumn("year", file_year("file")).selectExpr(
        "*",
        "stack(2, 'file', file, 'year', lpad(string(year), 4, '0')) AS (scope, label)",
    )
    overall = sketches.agg(*agg_exprs).selectExpr(
        "'all' AS scope", "'all' AS label", "*"
    )
    return (
        by_scope.where("label IS NOT NULL")
        .groupBy("scope", "label")
        .agg(*agg_exprs)
        .union(overall)
    )


def column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Report summary statistics for every numeric column of every monthly file."""
    return profile_columns(read_trips(spark, location))


def missingness_patterns(spark: SparkSession, location: str) -> DataFrame:
    """Report which required columns are null together, beyond the single null pattern covered by a rule."""
    return count_null_combinations(read_trips(spark, location))


def approx_trip_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Compare approximate fare, distance and duration quantiles between flagged and clean trips."""
    return estimate_quantiles(read_trips(spark, location))


def approx_distinct_profile(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct routes and trips as a cheap check for coverage and large-scale duplication.

    The per-file sketches are written to a table in a new workspace, and all estimates come from that table.
    """
    sketches = build_file_sketches(read_trips(spark, location))
    return merge_sketches(
        write_table(sketches, new_workspace(spark, "profile"), "file_sketches")
    )
