"""Report by vendor on the null pattern: rate code, passenger count and store-and-forward flag are all missing.

Vendor IDs are not validated here: null and each invalid ID form separate groups.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.columns import NULL_PATTERN_COLUMNS
from triplint.functions.file_names import file_year
from triplint.functions.numbers import rounded_percent
from triplint.functions.rules import has_null_pattern
from triplint.operators.counting import sums
from triplint.sources.delivery import read_trips

NEEDED_COLUMNS = ("VendorID", *NULL_PATTERN_COLUMNS)


def count_null_pattern(trips: DataFrame) -> DataFrame:
    """Count ``rows`` and ``null_pattern_rows`` per file and vendor. The three reports below roll up these counts."""
    counts = trips.groupBy("file", "VendorID").agg(
        F.count("*").alias("rows"),
        F.count_if(has_null_pattern()).alias("null_pattern_rows"),
    )
    return counts.select(
        "file", file_year("file").alias("year"), "VendorID", "rows", "null_pattern_rows"
    )


def rate_by_year_and_vendor(counts: DataFrame) -> DataFrame:
    """Compute the percentage of trips with the null pattern for each year and vendor."""
    yearly_counts = counts.groupBy("year", "VendorID").agg(
        *sums("rows", "null_pattern_rows")
    )
    return yearly_counts.withColumn(
        "null_pct_within_vendor", rounded_percent("null_pattern_rows", "rows", 2)
    )


def vendors_by_year(counts: DataFrame) -> DataFrame:
    """Return sorted vendor IDs per year, null first. IDs are wrapped in structs because ``collect_set`` drops nulls."""
    vendors = F.sort_array(F.collect_set(F.struct("VendorID")))
    return counts.groupBy("year").agg(vendors["VendorID"].alias("vendors"))


def share_by_vendor(counts: DataFrame) -> DataFrame:
    """Compute each vendor's percentage of all null-pattern trips, or null if there are none."""
    vendor_counts = counts.groupBy("VendorID").agg(*sums("null_pattern_rows"))
    grand_total = vendor_counts.select(F.sum("null_pattern_rows")).scalar()
    share = rounded_percent("null_pattern_rows", "all_vendors", 2).alias(
        "pct_of_all_null_pattern"
    )
    return vendor_counts.withColumn("all_vendors", grand_total).select(
        "VendorID", "null_pattern_rows", share
    )


def null_pattern_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return total and null-pattern trip counts per file and vendor, to identify the month the pattern began."""
    return count_null_pattern(read_trips(spark, location, NEEDED_COLUMNS))


def vendor_presence(spark: SparkSession, location: str) -> DataFrame:
    """Return the vendor IDs seen in each year, showing when a vendor joined or left."""
    return vendors_by_year(null_pattern_counts(spark, location))


def null_pattern_vendor_share(spark: SparkSession, location: str) -> DataFrame:
    """Return the distribution of null-pattern trips across vendors."""
    return share_by_vendor(null_pattern_counts(spark, location))
