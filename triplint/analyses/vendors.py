"""Data quality by vendor. Trips are heavily skewed to one vendor, so no window runs over a vendor's raw rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplint.columns import PICKUP
from triplint.functions.codes import VENDOR
from triplint.functions.numbers import percent
from triplint.functions.rules import MAIN_FLAGS, has_null_pattern
from triplint.functions.wall_clock import day_of, in_file_month, seconds_between
from triplint.operators.colocation import apply_colocated
from triplint.operators.counting import (
    count_flagged,
    flag_counts,
    roll_up_to_years,
    sums,
)
from triplint.operators.flagging import add_flags
from triplint.sources.delivery import read_trips


def score_vendors(trips: DataFrame) -> DataFrame:
    """Count rule violations per file and vendor. ``worst_rank`` is 1 for the highest flag rate; ties share a rank."""
    counts = (
        add_flags(trips)
        .groupBy("file", "VendorID")
        .agg(F.count("*").alias("rows"), *flag_counts([*MAIN_FLAGS, "flag_any"]))
        .withColumn("flagged_pct", percent("flag_any", "rows"))
    )
    file_window = Window.partitionBy("file")
    return counts.withColumns(
        {
            "share_of_file_pct": percent("rows", F.sum("rows").over(file_window)),
            "worst_rank": F.rank().over(file_window.orderBy(F.desc("flagged_pct"))),
        }
    )


def attribute_yearly_change(trips: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in flagged percentage into a rate effect and a mix effect per vendor.

    The rate effect is the vendor's change in flag rate weighted by its mean volume share; the mix effect is its change
    in volume share weighted by its mean flag rate. A year's effects sum to its total change. A vendor absent from one
    of the two years has only a mix effect.
    """
    counts = roll_up_to_years(count_flagged(trips, "file", "VendorID"), "VendorID")
    counts = counts.withColumn(
        "first_year", F.min("year").over(Window.partitionBy("VendorID"))
    )
    # Emit each year twice: as the current period of its own comparison and as the prior period of the next year's.
    stacked = counts.selectExpr(
        "VendorID",
        "first_year",
        "stack(2, year, 0L, 0L, rows, flagged, year + 1, rows, flagged, 0L, 0L) AS (year, n0, f0, n1, f1)",
    )
    year_window = Window.partitionBy("year")
    year_pairs = stacked.groupBy("year", "VendorID", "first_year").agg(
        *sums("n0", "f0", "n1", "f1")
    )
    year_pairs = year_pairs.withColumns(
        {"all0": F.sum("n0").over(year_window), "all1": F.sum("n1").over(year_window)}
    )
    shares = year_pairs.where("year IS NOT NULL AND all0 > 0 AND all1 > 0").selectExpr(
        "*",
        "n0 / all0 AS s0",
        "n1 / all1 AS s1",
        "coalesce(try_divide(f0, n0), try_divide(f1, n1)) AS r0",
        "coalesce(try_divide(f1, n1), try_divide(f0, n0)) AS r1",
    )
    return shares.selectExpr(
        "year",
        "VendorID",
        "first_year = year AS is_new",
        "100 * (r1 - r0) * (s0 + s1) / 2 AS rate_effect",
        "100 * (s1 - s0) * (r0 + r1) / 2 AS mix_effect",
    )


def find_outages(trips: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which more than half of a vendor's trips have the null pattern."""
    daily_counts = (
        trips.where(F.isnotnull(PICKUP))
        .groupBy("VendorID", day_of(PICKUP).alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(has_null_pattern()).alias("null_pattern_rows"),
        )
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days, so it identifies the run.
    run_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("VendorID").orderBy("day")
    )
    outages = (
        daily_counts.where("2 * null_pattern_rows > rows")
        .withColumn("run", run_id)
        .groupBy("VendorID", "run")
    )
    return outages.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").cast("int").alias("days"),
        *sums("rows", "null_pattern_rows"),
    ).drop("run")


def find_longest_pickup_gaps(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Find each valid vendor's longest gaps between consecutive pickups, ignoring pickups outside their file's month.

    Distinct pickup times are partitioned by vendor and hour so they can be sorted in parallel. Gaps that cross an hour
    boundary come from a second window over only the first and last pickup of each hour.
    """
    valid_trips = trips.where(
        VENDOR.is_valid(F.col("VendorID")) & in_file_month(PICKUP)
    )
    epoch_hour = F.unix_date(day_of(PICKUP)) * 24 + F.hour(PICKUP)
    pickups = valid_trips.select(
        "VendorID", F.col(PICKUP).alias("gap_end"), epoch_hour.alias("hour")
    )
    # The hourly window and aggregation below both reuse this shuffle.
    times = apply_colocated(pickups, ["hour", "VendorID"], lambda df: df.distinct())

    hour_window = Window.partitionBy("hour", "VendorID").orderBy("gap_end")
    intra_hour_gaps = times.select(
        "VendorID", F.lag("gap_end").over(hour_window).alias("gap_start"), "gap_end"
    )
    hour_bounds = times.groupBy("hour", "VendorID").agg(
        F.min("gap_end").alias("first"), F.max("gap_end").alias("last")
    )
    vendor_window = Window.partitionBy("VendorID")
    cross_hour_gaps = hour_bounds.select(
        "VendorID", F.lag("last").over(vendor_window.orderBy("hour")), "first"
    )

    # Spark pushes the row number limit down into each task, before the shuffle by vendor.
    position = F.row_number().over(
        vendor_window.orderBy(F.expr("gap_start - gap_end"), "gap_start")
    )
    gaps = (
        intra_hour_gaps.union(cross_hour_gaps)
        .where("gap_start IS NOT NULL")
        .withColumn("position", position)
    )
    return gaps.where(F.col("position") <= top_n).select(
        "VendorID",
        "position",
        "gap_start",
        "gap_end",
        seconds_between("gap_start", "gap_end").alias("gap_seconds"),
    )


def vendor_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Score and rank the vendors in each monthly file by their rule violations."""
    return score_vendors(read_trips(spark, location))


def flag_jump_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Attribute each year's change in flag rate to changes in vendor quality and vendor volume share."""
    return attribute_yearly_change(read_trips(spark, location))


def null_pattern_outages(spark: SparkSession, location: str) -> DataFrame:
    """Report the date ranges in which most of a vendor's trips were missing all three null pattern columns."""
    return find_outages(read_trips(spark, location))


def vendor_reporting_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Report each vendor's ten longest gaps between pickups, which suggest trips missing from delivered files."""
    return find_longest_pickup_gaps(read_trips(spark, location))
