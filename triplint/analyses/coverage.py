"""Completeness and out-of-period checks for the monthly files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.columns import PICKUP
from triplint.functions.file_names import month_label, standard_month
from triplint.functions.numbers import total
from triplint.functions.wall_clock import day_of, in_file_month, month_of
from triplint.operators.counting import count_rows, with_real_month
from triplint.operators.flagging import add_flags
from triplint.sources.delivery import open_delivery, read_trips

# Inclusive range of years in which every month is expected.
FIRST_YEAR = 2021
LAST_YEAR = 2025


def check_month_coverage(
    trips: DataFrame,
    files: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the ``status``, row count and number of days with pickups for each expected or listed month.

    Only files with the month's standard file name count; copies under other names are ignored.
    """
    daily_counts = count_rows(trips, "file", day_of(PICKUP).alias("day"))
    actual = daily_counts.select(
        standard_month("file").alias("month"),
        "rows",
        in_file_month("day").alias("covered"),
    )
    listed = files.select(
        standard_month("file").alias("month"), F.lit(True).alias("listed")
    ).where("month IS NOT NULL")
    calendar = trips.sparkSession.range(
        first_year * 12, (last_year + 1) * 12, numPartitions=1
    )
    expected = calendar.select(
        month_label("id").alias("month"), F.lit(True).alias("expected")
    )

    combined = actual.unionByName(listed, allowMissingColumns=True).unionByName(
        expected, allowMissingColumns=True
    )
    monthly_coverage = combined.groupBy("month").agg(
        F.expr("count(expected) > 0 AS expected"),
        F.expr("count(listed) > 0 AS listed"),
        total("rows").alias("rows"),
        F.count_if("covered").cast("int").alias("days_covered"),
    )
    status = """CASE WHEN NOT expected THEN 'unexpected'
                     WHEN NOT listed THEN 'missing'
                     WHEN rows = 0 THEN 'empty'
                     ELSE 'present' END AS status"""
    return monthly_coverage.where("expected OR listed").selectExpr(
        "month", status, "rows", "days_covered"
    )


def find_out_of_period_trips(trips: DataFrame) -> DataFrame:
    """Count trips per file and ``month_offset``, the number of calendar months from file month to pickup month.

    Offset 0 is excluded, and a null pickup has a null offset. ``unflagged`` counts the trips that pass every rule.
    Files whose names do not contain a valid month are also excluded.
    """
    monthly_counts = (
        add_flags(trips)
        .groupBy("file", month_of(PICKUP).alias("pickup_month"))
        .agg(
            F.count("*").alias("rows"),
            F.expr("count_if(NOT flag_any) AS unflagged"),
            F.min(PICKUP).alias("earliest"),
            F.max(PICKUP).alias("latest"),
        )
    )
    mismatched = with_real_month(monthly_counts).where(
        "pickup_month IS DISTINCT FROM month"
    )
    return mismatched.selectExpr(
        "file",
        "pickup_month - month AS month_offset",
        "rows",
        "unflagged",
        "earliest",
        "latest",
    )


def month_completeness(spark: SparkSession, location: str) -> DataFrame:
    """Report the delivery status, row count and day coverage of every month from 2021 to 2025."""
    delivery = open_delivery(spark, location)
    return check_month_coverage(delivery.trips, delivery.files)


def out_of_period_trips(spark: SparkSession, location: str) -> DataFrame:
    """Report trips whose pickup falls outside the month of their file."""
    return find_out_of_period_trips(read_trips(spark, location))
