"""Test streaming jobs across multiple micro-batches, including restarts and batch replays."""

import os
import shutil
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.builders import (
    SCHEMA_V1,
    SCHEMA_V2,
    SCHEMA_V3,
    NAN,
    TABLE_TYPES,
    file_name,
    trip,
    create_trips_df,
    write_parquet,
)
from tests.support.results import assert_same_table, run_sql
from triplint import read_trips, to_flagged_dataset
from triplint.columns import PICKUP
from triplint.duckdb_sql import load_statements
from triplint.operators.summaries import per_file_summary
from triplint.sources.stream import stream_trips
from triplint.sources.tables import read_zones
from triplint.streaming import drifting_files
from triplint.streaming.drifting_files import DriftingFileStream
from triplint.streaming.flagged_trips import FlaggedTripStream
from triplint.streaming.monitors import (
    BoroughWindowMonitor,
    FileSummaryMonitor,
    InvalidCodeMonitor,
    VendorAlertMonitor,
)
from triplint.streaming.repeat_marks import (
    Pickups,
    RepeatMarkStream,
    count_duplicates_per_day,
)

JOBS = {
    "stream_flagged_trips": FlaggedTripStream,
    "stream_file_summary": FileSummaryMonitor,
    "stream_vendor_alerts": VendorAlertMonitor,
    "stream_invalid_codes": InvalidCodeMonitor,
    "stream_borough_windows": BoroughWindowMonitor,
    "stream_duplicate_trips": RepeatMarkStream,
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ):
        path.unlink()


def write_input_batch(input_dir: Path, rows: list[dict]) -> None:
    table_dir = input_dir / "trips_v3.parquet"
    write_parquet(
        table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet",
        rows,
        TABLE_TYPES["trips_v3"],
    )


@pytest.mark.parametrize("name", JOBS)
def test_batches_restarts_and_replays_do_not_change_the_result(
    spark, awkward, tmp_path, name
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "store"
    table_dir = input_dir / "trips_v3.parquet"
    table_dir.mkdir(parents=True)
    lookups = [read_zones(spark, awkward)] if name == "stream_borough_windows" else []

    def ingest_parts(*parts):
        for part in parts:
            shutil.copy(
                Path(awkward, table_dir.name, f"part-{part}.parquet"), table_dir
            )
        return JOBS[name](
            stream_trips(spark, str(input_dir), max_files_per_batch=1),
            *lookups,
            str(output_dir),
        ).catch_up()

    ingest_parts(2, 0)
    delete_last_commit(output_dir)
    output_df = ingest_parts(1)
    result_df = (
        count_duplicates_per_day(output_df)
        if name == "stream_duplicate_trips"
        else output_df
    )
    assert_same_table(result_df, run_sql(awkward, load_statements()[name]))


def test_history_is_filtered_to_batch_pickup_seconds(spark):
    batch_df = create_trips_df(
        spark, [trip(pickup="2024-05-01 10:00:59.5"), trip(pickup=None)]
    )
    pickups = [
        "2024-05-01 10:00:59",
        "2024-05-01 10:00:58",
        "2024-05-01 10:01:59",
        "2024-05-02 10:00:59",
        None,
    ]
    history_df = create_trips_df(
        spark, [trip(pickup=pickup, VendorID=i) for i, pickup in enumerate(pickups)]
    )
    assert [
        row.VendorID for row in Pickups.of(batch_df).coinciding(history_df).collect()
    ] == [0, 4]


def test_monitor_handles_late_file_with_oldest_schema(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "store"
    write_parquet(input_dir / file_name("2025-01"), [trip()], SCHEMA_V3)
    monitor = FileSummaryMonitor(
        stream_trips(spark, str(input_dir)), str(output_dir), state_partitions=3
    )
    write_parquet(input_dir / file_name("2021-01"), [trip(RatecodeID=1.5)], SCHEMA_V1)
    assert_same_table(monitor.catch_up(), per_file_summary(spark, str(input_dir)))
    assert len(list(output_dir.glob("checkpoint/state/0/[0-9]*"))) == 3


@pytest.mark.parametrize(
    "pattern", ["trips_v3.parquet/part-{}.parquet", file_name("2025-0{}")]
)
def test_new_column_fails_stream_and_is_included_after_restart(
    spark, tmp_path, pattern
):
    def create_job():
        return FlaggedTripStream(
            stream_trips(spark, str(tmp_path / "inbox")), str(tmp_path / "store")
        )

    write_parquet(
        tmp_path / "inbox" / pattern.format(1), [trip()], TABLE_TYPES["trips_v3"]
    )
    original_job = create_job()
    evolved_schema = TABLE_TYPES["trips_v3"] | {"mta_tax": pa.float64()}
    write_parquet(
        tmp_path / "inbox" / pattern.format(2), [trip(mta_tax=0.5)], evolved_schema
    )
    with pytest.raises(
        StreamingQueryException, match=f"{pattern.format(2)} has new columns: mta_tax"
    ):
        original_job.catch_up()
    assert [
        row.mta_tax for row in create_job().catch_up().orderBy("mta_tax").collect()
    ] == [None, 0.5]


def test_stream_rejects_integer_timestamps(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = FlaggedTripStream(
        stream_trips(spark, str(tmp_path / "inbox")), str(tmp_path / "store")
    )
    write_parquet(
        tmp_path / "inbox" / file_name("2025-01"),
        [trip() | {PICKUP: 1}],
        SCHEMA_V3 | {PICKUP: pa.int64()},
    )
    with pytest.raises(
        StreamingQueryException,
        match=f"{file_name('2025-01')} cannot be read .* stored as int64",
    ):
        job.catch_up()


def test_schema_drift_stream_matches_batch_audit(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "store"
    input_dir.mkdir()
    job = DriftingFileStream(
        spark, str(input_dir), str(output_dir), max_files_per_batch=1
    )
    assert job.catch_up().collect() == []

    extra_columns = {"mta_tax": pa.int32(), "a note": pa.string()}
    write_parquet(
        input_dir / file_name("2025-01"),
        2 * [trip(mta_tax=1, **{"a note": " É "})],
        SCHEMA_V3 | extra_columns,
    )
    job.catch_up()
    delete_last_commit(output_dir)
    oldest_schema = SCHEMA_V1 | {"mta_tax": pa.float64()}
    write_parquet(
        input_dir / file_name("2021-01"),
        [trip(RatecodeID=1.5, mta_tax=0.5)],
        oldest_schema,
    )
    write_parquet(input_dir / file_name("2023-09"), [], SCHEMA_V2)
    output_df = DriftingFileStream(
        spark, str(input_dir), str(output_dir), max_files_per_batch=1
    ).catch_up()
    assert output_df.columns[-2:] == list(extra_columns)
    assert_same_table(
        output_df,
        to_flagged_dataset(read_trips(spark, str(input_dir))).select(
            *output_df.columns
        ),
    )


def test_schema_drift_batch_with_dropped_column_is_not_committed(
    spark, tmp_path, monkeypatch
):
    write_parquet(
        tmp_path / "inbox" / file_name("2025-01"),
        [trip(mta_tax=0.5)],
        SCHEMA_V3 | {"mta_tax": pa.float64()},
    )
    job = DriftingFileStream(spark, str(tmp_path / "inbox"), str(tmp_path / "store"))
    monkeypatch.setattr(
        drifting_files,
        "to_flagged_dataset",
        lambda trips, rules: to_flagged_dataset(trips.drop("mta_tax")),
    )
    with pytest.raises(
        StreamingQueryException,
        match=f"{file_name('2025-01')} are not sound: they lack mta_tax",
    ):
        job.catch_up()
    monkeypatch.undo()
    assert [row.mta_tax for row in job.catch_up().collect()] == [0.5]


def test_batch_writes_only_updated_borough_windows(spark, awkward, tmp_path):
    batch_row_counts = []

    class RecordingMonitor(BoroughWindowMonitor):
        def store(self, df):
            batch_row_counts.append(df.count())
            super().store(df)

    for day in ("2025-01-01", "2025-06-01"):
        write_input_batch(tmp_path / "inbox", [trip(pickup=day)])
    trips = stream_trips(spark, str(tmp_path / "inbox"), max_files_per_batch=1)
    assert (
        RecordingMonitor(trips, read_zones(spark, awkward), str(tmp_path / "store"))
        .catch_up()
        .count()
        == 14
    )
    assert batch_row_counts == [7, 7]


def test_monthly_files_are_ingested_regardless_of_mtime(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    write_parquet(input_dir / "bus_2025-01.parquet", [trip()], SCHEMA_V3)
    for month, schema, file_times in (
        ("2025-01", SCHEMA_V3, None),
        ("2024-12", SCHEMA_V2, (1, 1)),
    ):
        write_parquet(input_dir / file_name(month), [trip()], schema)
        os.utime(input_dir / file_name(month), file_times)
        summary_df = FileSummaryMonitor(
            stream_trips(spark, str(input_dir)), str(tmp_path / "store")
        ).catch_up()
    assert_same_table(summary_df, per_file_summary(spark, str(input_dir)))


def test_vendor_alert_is_raised_cleared_and_raised_again(spark, tmp_path):
    def ingest_and_get_alerts(rows):
        write_input_batch(tmp_path / "inbox", rows)
        alerts_df = VendorAlertMonitor(
            stream_trips(spark, str(tmp_path / "inbox")), str(tmp_path / "store")
        ).catch_up()
        return [(row.rows, row.flagged) for row in alerts_df.collect()]

    flagged = trip(passenger_count=0.0)
    assert ingest_and_get_alerts(
        [flagged, flagged, trip(), trip(pickup="2087-01-01", dropoff=None)]
    ) == [(3, 2)]
    assert ingest_and_get_alerts([trip()]) == []
    assert ingest_and_get_alerts([flagged]) == [(5, 3)]


def test_each_invalid_value_is_reported_exactly_once(spark, tmp_path):
    def ingest_and_get_notices(rows):
        write_input_batch(tmp_path / "inbox", rows)
        monitor = InvalidCodeMonitor(
            stream_trips(spark, str(tmp_path / "inbox")), str(tmp_path / "store")
        )
        monitor.catch_up()
        return sorted(
            (str(row.raw_value), row.first_file[16:23])
            for row in monitor.read_notices().collect()
        )

    initial = ingest_and_get_notices(
        [trip("2025-02", passenger_count=value) for value in (None, NAN, -0.0, -0.0)]
    )
    assert initial == [("0.0", "2025-02"), ("None", "2025-02"), ("nan", "2025-02")]
    delete_last_commit(tmp_path / "store")
    updated = ingest_and_get_notices(
        [trip("2025-01", passenger_count=value) for value in (None, NAN, 0.0, 9.0)]
    )
    assert updated == sorted([*initial, ("9.0", "2025-01")])


def test_flags_duplicates_after_first_occurrence_and_preserves_values(spark, tmp_path):
    batches = [
        2 * [trip("2025-02", fare_amount=NAN)],
        [trip("2025-01", fare_amount=NAN, tolls_amount=-0.0)],
    ]
    for rows in batches:
        write_input_batch(tmp_path / "inbox", rows)
        flagged_df = RepeatMarkStream(
            stream_trips(spark, str(tmp_path / "inbox")), str(tmp_path / "store")
        ).catch_up()
    actual = sorted(
        (row.file[16:23], str(row.tolls_amount), row.is_repeat)
        for row in flagged_df.collect()
    )
    assert actual == [
        ("2025-01", "-0.0", True),
        ("2025-02", "0.0", False),
        ("2025-02", "0.0", True),
    ]
