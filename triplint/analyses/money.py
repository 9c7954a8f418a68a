"""Checks for negative amounts, unreconciled totals and fare outliers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplint.columns import ITEM_COLUMNS, RIDE_COLUMNS
from triplint.functions.numbers import cents, is_finite, percent, total
from triplint.operators.colocation import apply_colocated
from triplint.operators.counting import count_rows, roll_up_to_years, sums
from triplint.operators.flagging import filter_clean_trips
from triplint.sources.delivery import read_trips

# Amounts at or above this threshold are treated as corrupt.
MAX_PLAUSIBLE_AMOUNT = 1e9

# A fare is an outlier if it is more than this many interquartile ranges below Q1 or above Q3.
OUTLIER_IQR_MULTIPLIER = 3


def profile_negative_money(trips: DataFrame) -> DataFrame:
    """Count and sum negative amounts per year, vendor, payment type and ``kind``, with their share of vendor trips."""
    kind = F.expr("""CASE WHEN fare_amount < 0 AND total_amount < 0 THEN 'both'
                WHEN fare_amount < 0 THEN 'fare_only'
                WHEN total_amount < 0 THEN 'total_only' END""")

    def sum_negatives(name: str) -> Column:
        return total(F.when((F.col(name) < 0) & is_finite(name), F.col(name)))

    # Keep trips without a negative amount (null kind) until they have been counted in the vendor's total.
    per_file = trips.groupBy(
        "file", "VendorID", "payment_type", kind.alias("kind")
    ).agg(
        F.count("*").alias("rows"),
        sum_negatives("fare_amount").alias("negative_fares"),
        sum_negatives("total_amount").alias("negative_totals"),
    )
    per_year = roll_up_to_years(per_file, "VendorID", "payment_type", "kind")
    vendor_rows = F.sum("rows").over(Window.partitionBy("year", "VendorID"))
    return per_year.withColumn("pct_of_vendor", percent("rows", vendor_rows)).where(
        "kind IS NOT NULL"
    )


def match_reversals(trips: DataFrame) -> DataFrame:
    """Count the negative totals per file that match a charge in the same file, in another file, or not at all.

    Within each ride and absolute total, the n-th reversal in file order matches the n-th charge. Pairs are never
    materialized: a file's reversals and charges each span a range of sequence numbers, and the overlap of the ranges
    is the match count. Each window partition therefore has one row per file, however many duplicates the ride has.
    """
    booked = trips.where(is_finite("total_amount") & (F.col("total_amount") != 0))
    matches = apply_colocated(
        booked.select("file", *RIDE_COLUMNS, "total_amount"),
        RIDE_COLUMNS,
        _match_reversals_within_rides,
    )
    return matches.groupBy("file").agg(
        *sums("reversals", "paired_same_file"),
        F.expr("sum(reversals - paired_same_file - unpaired) AS paired_other_file"),
        *sums("unpaired"),
        F.expr("sum(-unpaired * amount) AS unpaired_amount"),
    )


def _match_reversals_within_rides(booked: DataFrame) -> DataFrame:
    per_file = booked.groupBy(
        *RIDE_COLUMNS, F.abs("total_amount").alias("amount"), "file"
    ).agg(
        F.expr("count_if(total_amount < 0) AS reversals"),
        F.expr("count_if(total_amount > 0) AS charges"),
    )
    ride_window = Window.partitionBy(*RIDE_COLUMNS, "amount").orderBy("file")
    running_window = ride_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ride_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranges = per_file.withColumns(
        {
            "last_reversal": F.sum("reversals").over(running_window),
            "last_charge": F.sum("charges").over(running_window),
            "all_charges": F.sum("charges").over(full_window),
        }
    )
    return ranges.where("reversals > 0").selectExpr(
        "file",
        "amount",
        "reversals",
        """greatest(0, least(last_reversal, last_charge) - greatest(last_reversal - reversals, last_charge - charges))
           AS paired_same_file""",
        "least(reversals, greatest(0, last_reversal - all_charges)) AS unpaired",
    )


def reconcile_totals(trips: DataFrame) -> DataFrame:
    """Count trips per year, vendor and ``status``, comparing each total to its line items with a one-cent tolerance."""
    gap = cents("total_amount") - sum(
        F.zeroifnull(cents(item)) for item in ITEM_COLUMNS
    )
    # ``greatest`` skips nulls and ranks NaN highest, so one comparison excludes both NaN and implausible amounts.
    max_amount = F.greatest(*(F.abs(name) for name in ("total_amount", *ITEM_COLUMNS)))
    with_gap = trips.withColumn(
        "gap",
        F.when(F.isnotnull("fare_amount") & (max_amount < MAX_PLAUSIBLE_AMOUNT), gap),
    )
    status = F.expr(
        "CASE WHEN gap IS NULL THEN 'unknown' WHEN gap > 1 THEN 'over' WHEN gap < -1 THEN 'under' ELSE 'balanced' END"
    )
    per_file = with_gap.groupBy("file", "VendorID", status.alias("status")).agg(
        F.count("*").alias("rows"), F.sum("gap").alias("gap_cents")
    )
    return roll_up_to_years(per_file, "VendorID", "status")


def count_fare_outliers(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Compute exact fare quartiles and IQR outlier counts for clean trips per year and route.

    Quartiles come from a histogram of fares in cents, so even the busiest route needs only one row per distinct fare.
    """
    clean = filter_clean_trips(trips).where(
        is_finite("fare_amount") & (F.col("fare_amount") < MAX_PLAUSIBLE_AMOUNT)
    )
    group_cols = ("year", "PULocationID", "DOLocationID")
    hist = count_rows(clean, *group_cols, cents("fare_amount").alias("cents"))

    fare_window = Window.partitionBy(*group_cols).orderBy("cents")
    running_window = fare_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = fare_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = hist.withColumns(
        {
            "reached": F.sum("rows").over(running_window),
            "trips": F.sum("rows").over(full_window),
        }
    )
    quartiles = {
        name: F.min(F.expr(f"IF(4 * reached >= {quartile} * trips, cents, NULL)")).over(
            full_window
        )
        for quartile, name in enumerate(
            ("q1_cents", "median_cents", "q3_cents"), start=1
        )
    }
    margin = f"{OUTLIER_IQR_MULTIPLIER} * (q3_cents - q1_cents)"
    return (
        ranked.where(F.col("trips") >= min_trips)
        .withColumns(quartiles)
        .groupBy(*group_cols, "trips", *quartiles)
        .agg(
            F.expr(f"sum(IF(cents < q1_cents - {margin}, rows, 0)) AS low_outliers"),
            F.expr(f"sum(IF(cents > q3_cents + {margin}, rows, 0)) AS high_outliers"),
        )
        .withColumnRenamed("trips", "rows")
    )


def negative_money_by_vendor(spark: SparkSession, location: str) -> DataFrame:
    """Report negative amounts by vendor and payment type."""
    return profile_negative_money(read_trips(spark, location))


def reversal_matching(spark: SparkSession, location: str) -> DataFrame:
    """Distinguish accounting reversals, which cancel a charge, from unmatched negative amounts."""
    return match_reversals(read_trips(spark, location))


def total_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile totals with their charges and fees, allowing for schema drift in the fee columns."""
    return reconcile_totals(read_trips(spark, location))


def route_fare_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Report fares that pass every rule but are outliers for their route."""
    return count_fare_outliers(read_trips(spark, location))
