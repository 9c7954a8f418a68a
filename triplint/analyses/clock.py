"""Analyses of trips with zero or negative durations, or affected by daylight saving time (DST) transitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.columns import DROPOFF, PICKUP
from triplint.functions.numbers import is_finite
from triplint.functions.rules import FALLBACK_DATES, is_dst_fallback
from triplint.functions.wall_clock import (
    SECONDS_PER_HOUR,
    SKIPPED_HOUR,
    day_of,
    is_fallback_sunday,
    is_spring_forward_sunday,
    reversed_within_repeated_hour,
    seconds_between,
    trip_seconds,
)
from triplint.operators.counting import count_flagged, count_rows
from triplint.sources.delivery import read_trips


def bucket_time_anomalies(trips: DataFrame) -> DataFrame:
    """Count zero- and negative-duration trips by year, vendor, anomaly ``kind`` and duration bucket (``band``)."""
    anomalies_df = trips.where(F.col(PICKUP) >= F.col(DROPOFF)).withColumn(
        "lead", seconds_between(DROPOFF, PICKUP)
    )
    kind = (
        F.when(F.col("lead") == 0, "equal")
        .when(is_dst_fallback(), "dst_like")
        .otherwise("non_dst")
    )
    duration_bucket = F.expr("""CASE WHEN lead = 0 THEN 'zero'
                WHEN lead <= 60 THEN 'minute'
                WHEN lead <= 3600 THEN 'hour'
                WHEN lead <= 86400 THEN 'day'
                ELSE 'longer' END""")
    return anomalies_df.groupBy(
        "year", "VendorID", kind.alias("kind"), duration_bucket.alias("band")
    ).agg(F.count("*").alias("rows"), F.max("lead").alias("max_lead_seconds"))


def repair_fallback_trips(trips: DataFrame) -> DataFrame:
    """Add one hour to each DST fallback trip's duration and compute its speed if distance is finite and positive."""
    fallback_df = trips.where(is_dst_fallback()).select(
        "file", "VendorID", PICKUP, DROPOFF, "trip_distance"
    )
    repaired_df = fallback_df.withColumn(
        "repaired_seconds", trip_seconds() + SECONDS_PER_HOUR
    )
    distance = F.col("trip_distance")
    speed = distance * SECONDS_PER_HOUR / F.col("repaired_seconds")
    return repaired_df.withColumn(
        "repaired_mph", F.when(is_finite(distance) & (distance > 0), speed)
    )


def find_dst_calendar_gaps(trips: DataFrame) -> DataFrame:
    """Count reversed trips in any year's repeated DST hour by date and file year, with the audit's ``verdict``."""
    pickup_date = day_of(PICKUP)
    fallback_df = trips.where(
        reversed_within_repeated_hour() & is_fallback_sunday(pickup_date)
    )
    verdict = (
        F.when(
            ~F.col("night").cast("string").isin(*FALLBACK_DATES),
            "night_not_in_calendar",
        )
        .when(F.year("night") == F.col("year"), "recognised")
        .otherwise("other_year_file")
    )
    return count_rows(fallback_df, pickup_date.alias("night"), "year").select(
        "night", "year", verdict.alias("verdict"), "rows"
    )


def find_spring_forward_trips(trips: DataFrame) -> DataFrame:
    """Count total and unflagged spring-forward trips by transition date (``night``), vendor and ``kind``.

    A trip is 'impossible' if either timestamp falls in the skipped hour, meaning the meter's clock was not adjusted
    for DST. It is 'stretched' if it starts before the skipped hour and ends after it on the same day, which inflates
    its duration by one hour.
    """

    def get_skipped_hour_date(column: str) -> Column:
        return F.when(
            (F.hour(column) == SKIPPED_HOUR) & is_spring_forward_sunday(day_of(column)),
            day_of(column),
        )

    pickup_date = day_of(PICKUP)
    spans_gap = (
        (F.hour(PICKUP) < SKIPPED_HOUR)
        & (F.hour(DROPOFF) > SKIPPED_HOUR)
        & (pickup_date == day_of(DROPOFF))
    )
    skipped_hour_date = F.coalesce(
        get_skipped_hour_date(PICKUP), get_skipped_hour_date(DROPOFF)
    )
    dst_date = F.coalesce(
        skipped_hour_date,
        F.when(spans_gap & is_spring_forward_sunday(pickup_date), pickup_date),
    )
    kind = F.when(skipped_hour_date.isNull(), "stretched").otherwise("impossible")
    counts_df = count_flagged(
        trips.where(dst_date.isNotNull()),
        dst_date.alias("night"),
        "VendorID",
        kind.alias("kind"),
    )
    return counts_df.selectExpr(
        "night", "VendorID", "kind", "rows", "rows - flagged AS unflagged"
    )


def time_anomaly_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Report zero- and negative-duration trips by vendor and duration bucket."""
    return bucket_time_anomalies(read_trips(spark, location))


def dst_duration_repair(spark: SparkSession, location: str) -> DataFrame:
    """Report the corrected duration and speed of DST-like trips, assuming the fallback occurred mid-trip."""
    return repair_fallback_trips(read_trips(spark, location))


def dst_calendar_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Report DST fallback trips the audit misses because the date is not in its calendar or the file year differs."""
    return find_dst_calendar_gaps(read_trips(spark, location))


def spring_forward_trips(spark: SparkSession, location: str) -> DataFrame:
    """Report spring-forward trips with a nonexistent local time or an extra hour of duration, which no rule detects."""
    return find_spring_forward_trips(read_trips(spark, location))
