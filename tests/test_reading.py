"""Test that the reader preserves values across timestamp types and part layouts, or raises an error naming the file."""

from datetime import UTC, datetime

import pyarrow as pa
import pytest

from tests.support.builders import (
    SCHEMA_V1,
    TABLE_TYPES,
    file_name,
    trip,
    write_parquet,
    write_tables,
)
from tests.support.results import records
from triplint import InputError, add_flags, read_trips
from triplint.columns import DROPOFF, PICKUP
from triplint.sources.layouts import ROW_KEY

NANOSECONDS = 1_714_557_600 * 10**9


@pytest.fixture(
    params=[file_name("2024-11"), "trips_v1.parquet", "trips_v1.parquet/part-0.parquet"]
)
def stored_as(request, tmp_path):
    """Return a function that writes one trip as a monthly file, table or part file and returns the file name."""

    def write_trip(time_type, pickup, dropoff):
        schema = {
            "file_name": pa.string(),
            **SCHEMA_V1,
            PICKUP: time_type,
            DROPOFF: time_type,
        }
        write_parquet(
            tmp_path / request.param,
            [trip("2024-11") | {PICKUP: pickup, DROPOFF: dropoff}],
            schema,
        )
        return request.param.rpartition("/")[2]

    return write_trip


@pytest.mark.parametrize("unit", ["us", "ns"])
def test_timezone_aware_timestamps_preserve_local_time(
    spark, tmp_path, stored_as, unit
):
    utc_timestamps = datetime(2024, 11, 3, 5, 50, tzinfo=UTC), datetime(
        2024, 11, 3, 6, 10, tzinfo=UTC
    )
    stored_as(pa.timestamp(unit, "America/New_York"), *utc_timestamps)
    (row,) = records(add_flags(read_trips(spark, str(tmp_path), row_key=True)))
    assert (row[PICKUP], row[DROPOFF]) == (
        datetime(2024, 11, 3, 1, 50),
        datetime(2024, 11, 3, 1, 10),
    )
    assert row["flag_dst_fallback"]
    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "false"


def test_parses_string_timestamps(spark, tmp_path, stored_as):
    stored_as(pa.string(), "2024-03-10 02:30:00", None)
    (row,) = records(read_trips(spark, str(tmp_path)))
    assert (row[PICKUP], row[DROPOFF]) == (datetime(2024, 3, 10, 2, 30), None)


@pytest.mark.parametrize(
    ("time_type", "pickup", "dropoff", "reason"),
    [
        (
            pa.timestamp("ns"),
            NANOSECONDS + 800,
            NANOSECONDS,
            "finer than a microsecond",
        ),
        (pa.int64(), 1_714_557_600, 1_714_558_200, "as int64"),
        (pa.string(), "05/01/2024 10:10", "05/01/2024 10:00", "that is no time"),
    ],
)
def test_rejects_lossy_timestamp_conversions(
    spark, tmp_path, stored_as, time_type, pickup, dropoff, reason
):
    with pytest.raises(
        InputError, match=f"{stored_as(time_type, pickup, dropoff)} .*{reason}"
    ):
        read_trips(spark, str(tmp_path))


def test_reads_each_part_file_with_its_own_schema(spark, tmp_path):
    location = write_tables(tmp_path, 2, trips_v2=[trip()])
    new_part = tmp_path / "trips_v2.parquet/part-9.parquet"
    schema = TABLE_TYPES["trips_v1"] | {"mta_tax": pa.float64()}
    write_parquet(new_part, [trip(RatecodeID=1.5, mta_tax=0.5)], schema)
    assert sorted(
        read_trips(spark, location).select("RatecodeID", "mta_tax").collect()
    ) == [(1, None), (1.5, 0.5)]

    del schema["fare_amount"]
    write_parquet(new_part, [trip()], schema)
    with pytest.raises(
        InputError, match="part-9.parquet lacks required columns: fare_amount"
    ):
        read_trips(spark, location)


def test_row_keys_are_unique_across_partitions_and_independent_of_base_path(
    spark, tmp_path
):
    for base_dir in ("here", "there"):
        for month in ("2021-01", "2021-02"):
            part_path = (
                tmp_path
                / base_dir
                / f"trips_v1.parquet/file_name={file_name(month)}/part-0.parquet"
            )
            write_parquet(part_path, 5 * [trip()], SCHEMA_V1)
    original_keys, moved_keys = (
        {
            row[ROW_KEY]
            for row in read_trips(
                spark, str(tmp_path / base_dir), row_key=True
            ).collect()
        }
        for base_dir in ("here", "there")
    )
    assert len(original_keys) == 10 and original_keys == moved_keys
