"""Data quality by zone and borough.

Trips are always aggregated by location ID before the join to the zone lookup table. That leaves only a few rows per
zone regardless of skew, so the join needs neither a broadcast hint nor salting.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplint.functions.codes import PICKUP_ZONE
from triplint.functions.numbers import finite_or_null, percent, to_decimal
from triplint.operators.counting import count_flagged, count_rows, file_to_year, sums
from triplint.operators.flagging import add_flags
from triplint.sources.delivery import read_trips
from triplint.sources.tables import read_zones


def with_borough(counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Replace ``PULocationID`` in aggregated rows with its ``borough``, which is null for an unknown zone."""
    boroughs = zones.selectExpr("LocationID AS PULocationID", "Borough AS borough")
    return counts.join(boroughs, "PULocationID", "left").drop("PULocationID")


def compare_with_zone_table(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find pickup and dropoff IDs that are outside the valid range, missing from the zone table, or both."""
    locations = trips.selectExpr("PULocationID AS pickup", "DOLocationID AS dropoff")
    id_counts = count_rows(
        locations.unpivot([], ["pickup", "dropoff"], "side", "location_id"),
        "side",
        "location_id",
    )
    checked = id_counts.join(zones, F.expr("location_id = LocationID"), "left").select(
        "side",
        "location_id",
        PICKUP_ZONE.is_valid(F.col("location_id")).alias("in_range"),
        F.isnotnull("LocationID").alias("in_lookup"),
        F.col("Zone").alias("zone"),
        "rows",
    )
    return checked.where("NOT (in_range AND in_lookup)")


def cube_flagged_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the flag rate for every grouping set of year, vendor and borough.

    ``level`` is the grouping ID, which distinguishes a subtotal from a real null. It adds 4 when year is rolled up,
    2 for vendor and 1 for borough.
    """
    counts = with_borough(
        file_to_year(count_flagged(trips, "file", "VendorID", "PULocationID")), zones
    )
    cube = counts.cube("year", "VendorID", "borough").agg(
        F.grouping_id().cast("int").alias("level"), *sums("rows", "flagged")
    )
    return cube.select(
        "level",
        "year",
        "VendorID",
        "borough",
        "rows",
        "flagged",
        percent("flagged", "rows").alias("flagged_pct"),
    )


def rank_pickup_zones(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's top zones by ``excess``: flagged trips above the count expected at that year's flag rate."""
    counts = file_to_year(count_flagged(trips, "file", "PULocationID"))
    counts = counts.join(zones, F.expr("PULocationID = LocationID"), "left")
    # Unknown IDs count towards the yearly totals but collapse into one row, so the zone table bounds the window size.
    per_zone = counts.groupBy("year", "LocationID", "Borough", "Zone").agg(
        *sums("rows", "flagged")
    )

    year_window = Window.partitionBy("year")
    year_rows = F.sum("rows").over(year_window)
    year_flagged = F.sum("flagged").over(year_window)
    surplus = to_decimal("flagged") * to_decimal(year_rows) - to_decimal(
        "rows"
    ) * to_decimal(year_flagged)
    candidates = per_zone.withColumns(
        {"surplus": surplus, "year_rows": year_rows}
    ).where("LocationID IS NOT NULL")
    ranked = candidates.withColumn(
        "position",
        F.row_number().over(year_window.orderBy(F.desc("surplus"), "LocationID")),
    )
    return ranked.where(F.col("position") <= top_n).selectExpr(
        "year",
        "position",
        "LocationID",
        "Borough",
        "Zone",
        "rows",
        "flagged",
        "double(surplus) / year_rows AS excess",
    )


def measure_deletion_impact(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare trip count, revenue and mean fare between all trips and clean trips, per year and borough.

    Non-finite amounts are excluded from revenue and mean fare.
    """
    amounts = add_flags(trips).withColumns(
        {"fare": finite_or_null("fare_amount"), "total": finite_or_null("total_amount")}
    )
    per_zone = amounts.groupBy("file", "PULocationID", "flag_any").agg(
        F.count("*").alias("rows"),
        F.count("fare").alias("fares"),
        *sums("fare", "total"),
    )
    clean_filter = "FILTER (WHERE NOT flag_any)"
    return (
        with_borough(file_to_year(per_zone), zones)
        .groupBy("year", "borough")
        .agg(
            F.expr("sum(rows) AS rows"),
            F.expr(f"coalesce(sum(rows) {clean_filter}, 0) AS clean_rows"),
            F.expr("coalesce(sum(total), 0) AS takings_all"),
            F.expr(f"coalesce(sum(total) {clean_filter}, 0) AS takings_clean"),
            F.expr("try_divide(sum(fare), sum(fares)) AS mean_fare_all"),
            F.expr(
                f"try_divide(sum(fare) {clean_filter}, sum(fares) {clean_filter}) AS mean_fare_clean"
            ),
        )
    )


def find_frequent_flagged_routes(trips: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Find routes that account for at least ``1 / one_in_n`` of the flagged trips with both location IDs.

    Route cardinality is bounded by the number of zone pairs, so partial aggregation gives exact counts at the cost of
    a frequent-items sketch. ``estimated_rows`` is therefore exact.
    """
    flagged = add_flags(trips).where(
        "flag_any AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL"
    )
    routes = flagged.groupBy("PULocationID", "DOLocationID").agg(
        F.count("*").alias("estimated_rows")
    )
    with_total = routes.withColumn(
        "flagged_total", routes.select(F.sum("estimated_rows")).scalar()
    )
    return with_total.where(
        F.col("estimated_rows") * one_in_n >= F.col("flagged_total")
    )


def zone_lookup_check(spark: SparkSession, location: str) -> DataFrame:
    """Report trip location IDs that fail the zone table lookup, the fixed range check, or both."""
    return compare_with_zone_table(
        read_trips(spark, location), read_zones(spark, location)
    )


def quality_cube(spark: SparkSession, location: str) -> DataFrame:
    """Report the flag rate by year, vendor and pickup borough, with all subtotals."""
    return cube_flagged_share(read_trips(spark, location), read_zones(spark, location))


def worst_pickup_zones(spark: SparkSession, location: str) -> DataFrame:
    """Report each year's ten pickup zones with the most flagged trips above the count expected for their volume."""
    return rank_pickup_zones(read_trips(spark, location), read_zones(spark, location))


def deletion_impact(spark: SparkSession, location: str) -> DataFrame:
    """Report how deleting flagged trips would change each borough's metrics."""
    return measure_deletion_impact(
        read_trips(spark, location), read_zones(spark, location)
    )


def frequent_flagged_routes(spark: SparkSession, location: str) -> DataFrame:
    """Report the routes that each account for at least 0.2% of flagged trips."""
    return find_frequent_flagged_routes(read_trips(spark, location))
