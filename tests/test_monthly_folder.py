"""Tests for reading and auditing a folder of monthly Parquet files on disk."""

import csv
import math
from pathlib import Path

import pyarrow as pa
import pytest

from tests.support.builders import (
    SCHEMA_V1,
    SCHEMA_V2,
    SCHEMA_V3,
    TABLE_TYPES,
    file_name,
    trip,
    write_parquet,
    write_tables,
)
from tests.support.results import get_file_mtimes, records
from triplint import (
    InputError,
    diagnose_null_pattern,
    inspect_schemas,
    read_trips,
    run_audit,
)
from triplint.analyses.zones import worst_pickup_zones
from triplint.columns import DROPOFF, NULL_PATTERN_COLUMNS, PICKUP, TRIP_TYPES
from triplint.operators.null_pattern import NEEDED_COLUMNS
from triplint.operators.summaries import CATEGORIES
from triplint.runtime.frames import create_local_dataframe
from triplint.schemas.catalog import schema_catalog
from triplint.schemas.readiness import input_preflight
from triplint.sinks.csv_reports import write_report
from triplint.sinks.flagged_rows import read_flagged


def without(schema, *columns):
    return {
        name: data_type for name, data_type in schema.items() if name not in columns
    }


def read_report_rows(reports_dir: Path, name: str) -> list[list[str]]:
    (part_file,) = (reports_dir / name).glob("*.csv")
    return list(csv.reader(part_file.read_text().splitlines()))


@pytest.fixture
def folder(tmp_path):
    """Create a folder with three schema versions, an empty file and three similar paths that should be ignored."""
    raw_dir = tmp_path / "raw [2025] data"
    write_parquet(
        raw_dir / file_name("2021-13"),
        [trip(RatecodeID=1.5, airport_fee=1.25), trip()],
        SCHEMA_V1,
    )
    write_parquet(raw_dir / file_name("2023-09"), [], SCHEMA_V2)
    write_parquet(raw_dir / file_name("2024-05"), [trip(airport_fee=1.75)], SCHEMA_V2)
    write_parquet(
        raw_dir / file_name("a+b 100% [é]_2025-01"),
        [trip(cbd_congestion_fee=0.75, VendorID=9)],
        SCHEMA_V3,
    )
    for ignored_path in (
        f"old/{file_name('2022-01')}",
        f"{file_name('2022-02')}/part.parquet",
        "bus_2022-03.parquet",
    ):
        write_parquet(raw_dir / ignored_path, [trip()], SCHEMA_V1)
    return raw_dir


def test_schemas_are_aligned_without_data_loss(spark, folder):
    trips_df = read_trips(spark, str(folder))
    assert trips_df.dtypes == [("file", "string"), ("year", "int"), *TRIP_TYPES.items()]
    assert sorted(
        trips_df.select(
            "file", "year", "RatecodeID", "airport_fee", "cbd_congestion_fee"
        ).collect()
    ) == [
        (file_name("2021-13"), 2021, 1.0, 0.0, None),
        (file_name("2021-13"), 2021, 1.5, 1.25, None),
        (file_name("2024-05"), 2024, 1.0, 1.75, None),
        (file_name("a+b 100% [é]_2025-01"), 2025, 1.0, 0.0, 0.75),
    ]


def test_unexpected_schema_drift_is_handled(spark, tmp_path):
    dst_gap_trip = trip(pickup="2024-03-10 02:30", dropoff="2024-03-10 02:45")
    drift_by_month = {
        "2024-01": (
            {"VendorID": 1.5, "mta_tax": 1},
            {"VendorID": pa.float64(), "mta_tax": pa.int32()},
        ),
        "2024-02": (
            {"RatecodeID": " 2.0", "passenger_count": "n/a"},
            dict.fromkeys(NULL_PATTERN_COLUMNS, pa.string()),
        ),
        "2024-03": (
            {"MTA_tax": 0.5, "year": 1999},
            {"MTA_tax": pa.float32(), "year": pa.int16()},
        ),
        "2024-04": (
            {"airport_fee": None},
            {"airport_fee": pa.null(), "PULocationID": pa.uint16()},
        ),
        "2024-05": (
            {},
            {PICKUP: pa.timestamp("ns"), DROPOFF: pa.timestamp("ms", "UTC")},
        ),
    }
    for month, (values, types) in drift_by_month.items():
        write_parquet(
            tmp_path / file_name(month),
            [dst_gap_trip | values],
            without(SCHEMA_V1, "airport_fee") | types,
        )

    rows = records(read_trips(spark, str(tmp_path)).orderBy("file"))
    assert [row["VendorID"] for row in rows] == [1.5, 1, 1, 1, 1]
    assert [row["mta_tax"] for row in rows] == [1, None, 0.5, None, None]
    assert rows[1]["RatecodeID"] == 2 and math.isnan(rows[1]["passenger_count"])
    assert (rows[2]["year"], rows[2]["stored_year"]) == (2024, 1999)
    assert {(row[PICKUP], row[DROPOFF], row["airport_fee"]) for row in rows} == {
        (dst_gap_trip[PICKUP], dst_gap_trip[DROPOFF], None)
    }


def test_audit_writes_four_ordered_reports(spark, folder, tmp_path):
    reports_dir = tmp_path / "reports"
    summary = run_audit(spark, str(folder), str(reports_dir))

    assert summary[:8] == (4, 2021, 2025, 4, 2, 50.0, 2, 50.0)
    assert [line[:3] for line in read_report_rows(reports_dir, "per_file_summary")] == [
        ["file", "year", "rows"],
        [file_name("2021-13"), "2021", "2"],
        [file_name("2023-09"), "2023", "0"],
        [file_name("2024-05"), "2024", "1"],
        [file_name("a+b 100% [é]_2025-01"), "2025", "1"],
    ]
    assert read_report_rows(reports_dir, "per_year_summary") == [
        ["year", "rows", "flagged", "flagged_pct"],
        ["2021", "2", "1", "50.0"],
        ["2023", "0", "0", ""],
        ["2024", "1", "0", "0.0"],
        ["2025", "1", "1", "100.0"],
    ]
    assert [
        line[0] for line in read_report_rows(reports_dir, "category_summary")[1:]
    ] == [name for name, _, _ in CATEGORIES]
    assert read_report_rows(reports_dir, "clean_vs_flagged")[1:] == [
        ["flagged_rows", "2", "50.0"],
        ["clean_rows", "2", "50.0"],
    ]


def test_standalone_csv_reports_are_replaced_unless_audit_fails(
    spark, folder, tmp_path
):
    reports_dir = tmp_path / "reports"
    reports_dir.mkdir()
    for name in ("per_file_summary", "clean_vs_flagged"):
        (reports_dir / f"{name}.csv").write_text("outdated\n")
    run_audit(spark, str(folder), str(reports_dir))
    csv_reports = {
        path.stem: list(csv.reader(path.read_text().splitlines()))
        for path in reports_dir.glob("*.csv")
    }
    assert len(csv_reports) == 4 and all(
        lines == read_report_rows(reports_dir, name)
        for name, lines in csv_reports.items()
    )

    mtimes_before = get_file_mtimes(reports_dir)
    write_parquet(folder / file_name("latest"), [trip()], SCHEMA_V1)
    with pytest.raises(InputError):
        run_audit(spark, str(folder), str(reports_dir))
    assert get_file_mtimes(reports_dir) == mtimes_before


def test_small_percentages_are_written_without_scientific_notation(spark, tmp_path):
    write_report(
        create_local_dataframe(spark, [(0.0001,), (0.0,)], {"pct": "double"}).coalesce(
            1
        ),
        str(tmp_path),
        "shares",
    )
    assert read_report_rows(tmp_path, "shares") == [["pct"], ["0.0001"], ["0.0"]]


def test_rerun_overwrites_only_rows_and_reports(spark, folder, tmp_path):
    reports_dir = tmp_path / "reports"
    output_dir = tmp_path / "flagged"
    run_audit(spark, str(folder), str(reports_dir), str(output_dir), write_flagged=True)
    (reports_dir / "notes.txt").write_text("mine")
    write_parquet(folder / file_name("2021-13"), [trip()], SCHEMA_V1)
    write_parquet(folder / file_name("a+b 100% [é]_2025-01"), [], SCHEMA_V3)
    run_audit(spark, str(folder), str(reports_dir), str(output_dir), write_flagged=True)

    assert sorted(
        row.file for row in read_flagged(spark, str(output_dir)).collect()
    ) == [
        file_name("2021-13"),
        file_name("2024-05"),
    ]
    assert [line[2] for line in read_report_rows(reports_dir, "per_file_summary")] == [
        "rows",
        "1",
        "0",
        "1",
        "0",
    ]
    assert (reports_dir / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize(
    "month, content",
    [
        ("latest", SCHEMA_V1),
        ("2021-01_flagged", SCHEMA_V1),
        ("2022-06", without(SCHEMA_V1, "total_amount")),
        ("2022-06", without(SCHEMA_V1, "VendorID") | {"vendorid": pa.int64()}),
        ("2022-06", SCHEMA_V1 | {"Airport_fee": pa.float64()}),
        # Simulated failed downloads.
        ("2022-06", b""),
        ("2022-06", b"<html>Access denied</html>"),
    ],
)
def test_invalid_file_is_reported_before_any_output_is_written(
    spark, folder, tmp_path, month, content
):
    if isinstance(content, bytes):
        (folder / file_name(month)).write_bytes(content)
    else:
        write_parquet(folder / file_name(month), [trip()], content)
    with pytest.raises(InputError, match=file_name(month)):
        run_audit(
            spark,
            str(folder),
            str(tmp_path / "out/reports"),
            str(tmp_path / "out/rows"),
            write_flagged=True,
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("name", [".", "absent"])
def test_folder_without_trip_files_is_rejected(spark, tmp_path, name):
    with pytest.raises(InputError, match="No files matching"):
        run_audit(spark, str(tmp_path / name), str(tmp_path / "reports"))
    with pytest.raises(InputError, match="No files matching|does not exist"):
        inspect_schemas(spark, str(tmp_path / name))


@pytest.mark.parametrize("column", ["file_name", "fare_amount"])
def test_table_missing_required_column_is_reported(spark, tmp_path, column):
    location = write_tables(tmp_path)
    write_parquet(
        tmp_path / "trips_v2.parquet",
        [trip()],
        without(TABLE_TYPES["trips_v2"], column),
    )
    with pytest.raises(InputError, match=f"trips_v2 lacks required columns: {column}"):
        read_trips(spark, location)


def test_null_pattern_diagnosis_needs_only_four_columns(spark, tmp_path):
    null_fields = dict.fromkeys(NULL_PATTERN_COLUMNS)
    for month, schema in (("2021-01", SCHEMA_V1), ("2023-01", SCHEMA_V2)):
        rows = [trip(VendorID=None), trip(VendorID=6, **null_fields)]
        write_parquet(
            tmp_path / file_name(month),
            rows,
            {name: schema[name] for name in NEEDED_COLUMNS},
        )
    reports_dir = tmp_path / "reports"
    diagnose_null_pattern(spark, str(tmp_path), str(reports_dir))

    assert read_report_rows(reports_dir, "vendor_presence")[1:] == [
        ["2021", "[null,6]"],
        ["2023", "[null,6]"],
    ]
    assert read_report_rows(reports_dir, "null_pattern_vendor_share")[1:] == [
        ["6", "2", "100.0"],
        ["", "0", "0.0"],
    ]
    assert len(read_report_rows(reports_dir, "null_pattern_by_year_vendor")) == 5


def test_schema_inspection_reads_parquet_footers_from_folder(spark, folder, tmp_path):
    (folder / file_name("2020-01")).write_bytes(b"")
    reports = inspect_schemas(spark, str(folder), str(tmp_path / "reports"))

    assert [row.file for row in reports.unreadable_files.collect()] == [
        file_name("2020-01")
    ]
    assert [
        row.column_name for row in reports.baseline_schema.orderBy("ordinal").collect()
    ] == list(SCHEMA_V1)
    assert reports.column_union.count() == len(SCHEMA_V1 | SCHEMA_V3)
    schema_diff = reports.schema_differences.where("file LIKE '%2024-05%'").first()
    assert (schema_diff.missing, schema_diff.extra) == (
        ["airport_fee", "cbd_congestion_fee"],
        ["Airport_fee"],
    )
    assert schema_diff.type_changes[:2] == [
        "VendorID: int64 -> int32",
        "RatecodeID: double -> int64",
    ]
    assert input_preflight(spark, str(folder)).first().first_bad_file == file_name(
        "2020-01"
    )


def test_schema_catalog_lists_type_variants_across_part_files(spark, tmp_path):
    location = write_tables(tmp_path, parts=3)
    drifted_schema = TABLE_TYPES["trips_v2"] | {
        "VendorID": pa.int16(),
        "file_name": pa.large_string(),
    }
    write_parquet(
        tmp_path / "trips_v2.parquet/part-9.parquet", [trip()], drifted_schema
    )

    expected = [
        (table, ordinal, name, str(data_type))
        for table, schema in TABLE_TYPES.items()
        for ordinal, (name, data_type) in enumerate(schema.items(), start=1)
        if table.startswith("trips") and table != "trips_resent"
    ]
    expected.append(("trips_v2", 2, "VendorID", "int16"))
    assert sorted(schema_catalog(spark, location).collect()) == sorted(expected)


def test_zone_lookup_supports_csv(spark, folder):
    (folder / "zone_lookup.csv").write_text(
        'LocationID,Borough,Zone,service_zone\n1,"North","Quay, East","N/A"\n'
    )
    assert {row.Zone for row in worst_pickup_zones(spark, str(folder)).collect()} == {
        "Quay, East"
    }
