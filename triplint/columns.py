"""Column names and types of the trip schema."""

from collections.abc import Mapping

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The trip columns in output order, each with its narrowest type after schema alignment.
TRIP_TYPES = {
    "VendorID": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "RatecodeID": "double",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
}

TRIP_COLUMNS = tuple(TRIP_TYPES)

# Composite key for matching identical trips. Sorting is much faster with a high-cardinality column first.
TRIP_IDENTITY = (PICKUP, *(name for name in TRIP_COLUMNS if name != PICKUP))

# Natural key of a ride, shared by all of its records: the charge and any reversal or correction.
RIDE_COLUMNS = (PICKUP, DROPOFF, "VendorID", "PULocationID", "DOLocationID")

NUMERIC_COLUMNS = tuple(
    name for name, data_type in TRIP_TYPES.items() if data_type in ("bigint", "double")
)

# The columns that the quality rules read. A file missing any of them cannot be audited.
REQUIRED_COLUMNS = (
    "VendorID",
    PICKUP,
    DROPOFF,
    "passenger_count",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "fare_amount",
    "total_amount",
)

# Three columns that some vendors leave null together: the "null pattern".
NULL_PATTERN_COLUMNS = ("RatecodeID", "passenger_count", "store_and_fwd_flag")

# The charges and fees that should add up to total_amount.
ITEM_COLUMNS = (
    "fare_amount",
    "extra",
    "tip_amount",
    "tolls_amount",
    "airport_fee",
    "cbd_congestion_fee",
)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
