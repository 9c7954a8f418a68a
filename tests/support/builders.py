"""Builders for synthetic trip records, tables and Parquet files."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from triplint.columns import DROPOFF, PICKUP, TRIP_TYPES
from triplint.functions.codes import CODES
from triplint.runtime.frames import create_local_dataframe
from triplint.sources.layouts import Layout, align_layouts

NAN, INF = float("nan"), float("inf")

_TIMESTAMP_TYPE = pa.timestamp("us")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": _TIMESTAMP_TYPE,
}
_TYPES_WITHOUT_FEES = {
    name: _ARROW_TYPES[dtype]
    for name, dtype in TRIP_TYPES.items()
    if not name.endswith("_fee")
}
_NARROWED_TYPES = {
    "VendorID": pa.int32(),
    "RatecodeID": pa.int64(),
    "PULocationID": pa.int32(),
    "DOLocationID": pa.int32(),
}

SCHEMA_V1 = {**_TYPES_WITHOUT_FEES, "airport_fee": pa.float64()}
SCHEMA_V2 = {**_TYPES_WITHOUT_FEES, **_NARROWED_TYPES, "Airport_fee": pa.float64()}
SCHEMA_V3 = {**SCHEMA_V2, "cbd_congestion_fee": pa.float64()}

_FILE_NAME_FIELD = {"file_name": pa.string()}
TABLE_TYPES = {
    "trips_v1": {**_FILE_NAME_FIELD, **SCHEMA_V1},
    "trips_v2": {**_FILE_NAME_FIELD, **SCHEMA_V2},
    "trips_v3": {**_FILE_NAME_FIELD, **SCHEMA_V3},
    "trips_reissued": {**_FILE_NAME_FIELD, "issued_at": _TIMESTAMP_TYPE, **SCHEMA_V3},
    "trips_resent": {
        **_FILE_NAME_FIELD,
        **SCHEMA_V1,
        "cbd_congestion_fee": pa.float64(),
        "sent_at": _TIMESTAMP_TYPE,
        "message_id": pa.int64(),
        "sender": pa.string(),
    },
    "trips_text": {
        **_FILE_NAME_FIELD,
        **_TYPES_WITHOUT_FEES,
        **{code.name: pa.string() for code in CODES},
    },
    "input_files": {**_FILE_NAME_FIELD, "arrived_at": _TIMESTAMP_TYPE},
    "file_footers": {
        "folder": pa.string(),
        **_FILE_NAME_FIELD,
        "size_bytes": pa.int64(),
        "footer": pa.list_(pa.struct({"name": pa.string(), "data_type": pa.string()})),
    },
    "zone_lookup": {
        "LocationID": pa.int64(),
        **dict.fromkeys(("Borough", "Zone", "service_zone"), pa.string()),
    },
    "code_book": {
        "column_name": pa.string(),
        "code": pa.int64(),
        "valid_from": pa.date32(),
        "valid_to": pa.date32(),
    },
}


def file_name(month: str) -> str:
    return f"yellow_tripdata_{month}.parquet"


def trip(
    month: str = "2024-05",
    pickup: str | datetime | None = "2024-05-01 10:00",
    dropoff: str | datetime | None = "2024-05-01 10:10",
    **changes: object,
) -> dict:
    """Build a trip record whose defaults pass every rule, with ``changes`` applied as column overrides."""
    pickup, dropoff = (
        datetime.fromisoformat(ts) if isinstance(ts, str) else ts
        for ts in (pickup, dropoff)
    )
    return {
        "file_name": file_name(month),
        "VendorID": 1,
        PICKUP: pickup,
        DROPOFF: dropoff,
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "RatecodeID": 1,
        "store_and_fwd_flag": "N",
        "PULocationID": 1,
        "DOLocationID": 265,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.5,
        "tip_amount": 1.5,
        "tolls_amount": 0.0,
        "total_amount": 12.0,
        "airport_fee": 0.0,
        "cbd_congestion_fee": None,
        **changes,
    }


def write_parquet(
    path: Path, rows: Iterable[dict], schema: Mapping[str, pa.DataType]
) -> None:
    """Write rows to a single Parquet file. The airport fee column name uses the casing in ``schema``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    rows_with_alias = [{**row, "Airport_fee": row.get("airport_fee")} for row in rows]
    pq.write_table(pa.Table.from_pylist(rows_with_alias, pa.schema(schema)), path)


def write_tables(folder: Path, parts: int = 1, **tables: Sequence[dict]) -> str:
    """Write all tables to ``folder``, leaving omitted ones empty. If ``parts > 1``, each is a folder of part files."""
    for name, schema in TABLE_TYPES.items():
        path = folder / f"{name}.parquet"
        rows = tables.get(name, [])
        for part in range(parts):
            write_parquet(
                path / f"part-{part}.parquet" if parts > 1 else path,
                rows[part::parts],
                schema,
            )
    return str(folder)


def create_trips_df(
    spark: SparkSession, rows: Iterable[dict], **schema_overrides: str
) -> DataFrame:
    """Create a DataFrame with the aligned trip schema from rows built by ``trip``."""
    schema = {"file_name": "string", **TRIP_TYPES, **schema_overrides}
    return align_layouts(
        [
            Layout(
                "test",
                create_local_dataframe(
                    spark, ([row[name] for name in schema] for row in rows), schema
                ),
            )
        ]
    )
