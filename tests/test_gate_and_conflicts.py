"""Tests for the file quality gate and trip conflict detection, using synthetic cases with hand-computed results."""

from datetime import datetime

from tests.support.builders import NAN, file_name, trip, create_trips_df
from tests.support.results import get_file_mtimes
from triplint.analyses.conflicts import find_conflicts
from triplint.functions.rules import MAIN_FLAGS
from triplint.plans.gate import gate_new_files, evaluate_files
from triplint.runtime.frames import create_local_dataframe


def verdicts(spark, *files):
    """Evaluate files given as (month, arrival day, row count, negative_money count) tuples."""
    schema = {
        "file": "string",
        "arrived_at": "timestamp_ntz",
        "rows": "bigint",
    } | dict.fromkeys(MAIN_FLAGS, "bigint")
    rows = [
        (file_name(month), datetime(2025, 1, day), *counts, *7 * [0])
        for month, day, *counts in files
    ]
    verdicts_df = evaluate_files(create_local_dataframe(spark, rows, schema)).orderBy(
        "file"
    )
    return [
        tuple(row)
        for row in verdicts_df.select(
            "baseline_files", "expected_rows", "reasons"
        ).collect()
    ]


def test_count_exactly_at_threshold_passes(spark):
    # At a 4% baseline rate, 400 trips allow 16 + 3 * 4 + 400 / 50 = 36 flagged rows, and 400 is exactly half of 800.
    baseline = ("2024-01", 1, 800, 32)
    assert verdicts(spark, baseline, ("2024-02", 2, 400, 36))[1] == (1, 800, [])
    assert verdicts(spark, baseline, ("2024-02", 2, 400, 37))[1] == (
        1,
        800,
        ["negative_money"],
    )
    assert verdicts(spark, baseline, ("2024-02", 2, 399, 37))[1] == (
        1,
        800,
        ["volume", "negative_money"],
    )


def test_baseline_excludes_empty_files_and_later_arrivals(spark):
    days_and_rows = [(1, 10), (9, 1000), (2, 0), (3, 40), (3, 10), (4, 25), (5, 30)]
    files = [
        (f"2024-0{month}", day, rows, 0)
        for month, (day, rows) in enumerate(days_and_rows, start=1)
    ]
    assert verdicts(spark, *files) == [
        (0, None, []),
        (1, 10, ["volume"]),
        (1, 10, ["empty"]),
        (1, 10, ["volume"]),
        (2, 25, ["volume"]),
        (3, 20, []),
        (3, 25, []),
    ]


def test_gate_preserves_all_trips_and_existing_verdicts(spark, tmp_path):
    def run_gate(*arrivals):
        rows = [
            trip(month, VendorID=i + 1)
            for month, count in arrivals
            for i in range(count)
        ]
        listing_rows = [
            (file_name(month), datetime(2025, 1, day))
            for day, (month, _) in enumerate(arrivals, start=1)
        ]
        listing_df = create_local_dataframe(
            spark, listing_rows, {"file_name": "string", "arrived_at": "timestamp_ntz"}
        )
        verdicts_df = gate_new_files(
            create_trips_df(spark, rows), listing_df, str(tmp_path)
        )
        return [row.verdict for row in verdicts_df.orderBy("file").collect()]

    assert run_gate(("2024-01", 3), ("2024-03", 1)) == ["accept", "hold"]
    all_arrivals = (("2024-01", 3), ("2024-03", 1), ("2024-02", 2))
    assert run_gate(*all_arrivals) == ["accept", "accept", "hold"]
    stored_counts_df = (
        spark.read.parquet(str(tmp_path / "trips"))
        .groupBy("verdict", "flag_any")
        .count()
    )
    assert sorted(stored_counts_df.collect()) == [
        ("accept", False, 4),
        ("accept", True, 1),
        ("hold", False, 1),
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    assert run_gate(*all_arrivals) == ["accept", "accept", "hold"]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_reversals_are_excluded_before_comparing_versions(spark):
    reversal = {"fare_amount": -10.0, "total_amount": -12.0}
    vendor_versions = {
        1: [{}, {"tolls_amount": -0.0, "trip_distance": 9.0}, reversal],
        2: [
            {"month": "2024-06"},
            {"extra": None},
            {"extra": None},
            {**reversal, "month": "2024-09"},
            reversal,
        ],
        3: [{}, {"total_amount": -12.0}],
        4: [{"fare_amount": NAN}, {"fare_amount": NAN, "total_amount": -12.0}],
        5: [{"total_amount": NAN}, {"total_amount": None}],
        6: [{"dropoff": None}, {"dropoff": None, "extra": 1.0}],
    }
    rows = [
        trip(VendorID=vendor, **overrides)
        for vendor, versions in vendor_versions.items()
        for overrides in versions
    ]
    may = file_name("2024-05")
    june = file_name("2024-06")
    conflicts_df = find_conflicts(create_trips_df(spark, rows)).orderBy("VendorID")
    assert [(row.VendorID, *row[5:]) for row in conflicts_df.collect()] == [
        (2, 3, 2, 2, ["extra"], may, june, 12.0, 12.0),
        (3, 2, 0, 2, ["total_amount"], may, may, -12.0, 12.0),
        (5, 2, 0, 2, ["total_amount"], may, may, None, None),
    ]
