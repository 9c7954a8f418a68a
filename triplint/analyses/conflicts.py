"""Detection of rides reported more than once with conflicting amounts or codes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplint.columns import DROPOFF, PICKUP, RIDE_COLUMNS, TRIP_COLUMNS
from triplint.functions.logic import true_labels
from triplint.functions.numbers import finite_or_null
from triplint.functions.rules import holds
from triplint.operators.colocation import apply_colocated
from triplint.sources.delivery import read_trips
from triplint.sources.tables import read_resent_trips

COMPARED_COLUMNS = (
    "passenger_count",
    "RatecodeID",
    "payment_type",
    "fare_amount",
    "extra",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "airport_fee",
    "cbd_congestion_fee",
)


def find_conflicts(trips: DataFrame) -> DataFrame:
    """Return one row per ride with multiple ``versions``, listing the conflicting columns in ``differing``.

    Rides are keyed by vendor, timestamps and zones; records with a null timestamp are excluded. A negative record
    counts as a reversal rather than a version if the same ride has a record with both its fare and its total negated.
    """
    records = trips.where(F.isnotnull(PICKUP) & F.isnotnull(DROPOFF)).select(
        "file", *RIDE_COLUMNS, *COMPARED_COLUMNS
    )
    return apply_colocated(records, RIDE_COLUMNS, _compare_versions)


def _sign_bitmask(direction: int) -> Column:
    """Encode the fare and total signs as one of nine bits. ``direction=-1`` negates them; null and NaN count as 0."""
    fare, total = (
        F.zeroifnull(F.signum(name).try_cast("int"))
        for name in ("fare_amount", "total_amount")
    )
    return F.call_function("shiftleft", F.lit(1), 4 + direction * (3 * fare + total))


def _compare_versions(records: DataFrame) -> DataFrame:
    versions = records.groupBy(*RIDE_COLUMNS, *COMPARED_COLUMNS).agg(
        F.count("*").alias("rows"),
        F.min("file").alias("first_file"),
        F.max("file").alias("last_file"),
    )
    abs_amount_window = Window.partitionBy(
        *RIDE_COLUMNS, F.abs("fare_amount"), F.abs("total_amount")
    )
    has_opposite = (
        F.bit_or(_sign_bitmask(1)).over(abs_amount_window).bitwiseAND(_sign_bitmask(-1))
        != 0
    )
    marked = versions.withColumn(
        "reverses", holds(F.expr("fare_amount < 0 OR total_amount < 0")) & has_opposite
    )

    def non_reversal(name: str) -> Column:
        return F.when(~F.col("reverses"), F.col(name))

    n_versions = F.count(non_reversal("rows"))

    def has_conflict(c: str) -> Column:
        return (F.min(non_reversal(c)) != F.max(non_reversal(c))) | F.count(
            non_reversal(c)
        ).between(1, n_versions - 1)

    rides = marked.groupBy(*RIDE_COLUMNS).agg(
        F.sum(non_reversal("rows")).alias("records"),
        F.expr("sum(IF(reverses, rows, 0)) AS reversals"),
        n_versions.alias("versions"),
        true_labels({name: has_conflict(name) for name in COMPARED_COLUMNS}).alias(
            "differing"
        ),
        F.min(non_reversal("first_file")).alias("first_file"),
        F.max(non_reversal("last_file")).alias("last_file"),
        F.min(finite_or_null(non_reversal("total_amount"))).alias("min_total"),
        F.max(finite_or_null(non_reversal("total_amount"))).alias("max_total"),
    )
    key_cols = sorted(RIDE_COLUMNS, key=TRIP_COLUMNS.index)
    return rides.where("versions > 1").select(
        *key_cols, *rides.drop(*RIDE_COLUMNS).columns
    )


def conflicting_ride_records(spark: SparkSession, location: str) -> DataFrame:
    """Report rides with conflicting records, including records sent after month close and ignoring reversals."""
    trips = read_trips(spark, location).select("file", *TRIP_COLUMNS)
    return find_conflicts(
        trips.union(read_resent_trips(spark, location).select(*trips.columns))
    )
