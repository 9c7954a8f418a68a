"""Test that incremental jobs accept a custom rule set and reject a different one on later runs."""

from datetime import datetime

import pytest

from tests.support.builders import (
    SCHEMA_V3,
    file_name,
    trip,
    create_trips_df,
    write_parquet,
)
from triplint import InputError
from triplint.cli import main
from triplint.functions.rules import RuleSet
from triplint.plans.gate import gate_new_files
from triplint.plans.publish import publish_split
from triplint.runtime.frames import create_local_dataframe
from triplint.sources.stream import stream_trips
from triplint.streaming.drifting_files import DriftingFileStream
from triplint.streaming.flagged_trips import FlaggedTripStream
from triplint.streaming.monitors import (
    BoroughWindowMonitor,
    FileSummaryMonitor,
    InvalidCodeMonitor,
    VendorAlertMonitor,
)

WITH_NEW_VENDOR = RuleSet(vendors=[1, 2, 8])
TRIPS = [trip("2024-05", VendorID=vendor) for vendor in (8, 8, 9)]


@pytest.fixture
def inbox(tmp_path) -> str:
    write_parquet(tmp_path / "inbox" / file_name("2024-05"), TRIPS, SCHEMA_V3)
    return str(tmp_path / "inbox")


@pytest.mark.parametrize(
    ("job", "column", "values"),
    [
        (FlaggedTripStream, "raw_invalid_VendorID", {None, 9}),
        (DriftingFileStream, "raw_invalid_VendorID", {None, 9}),
        (FileSummaryMonitor, "flag_any", {1}),
        (VendorAlertMonitor, "VendorID", {9}),
        (InvalidCodeMonitor, "raw_value", {9}),
        (BoroughWindowMonitor, "flagged", {1}),
    ],
)
def test_stream_applies_rules_and_rejects_rule_changes(
    spark, inbox, tmp_path, monkeypatch, job, column, values
):
    monkeypatch.setattr("triplint.streaming.monitors.ALERT_MIN_TRIPS", 1)
    source_args = (
        [spark, inbox] if job is DriftingFileStream else [stream_trips(spark, inbox)]
    )
    if job is BoroughWindowMonitor:
        source_args.append(
            create_local_dataframe(
                spark, [], {"LocationID": "bigint", "Borough": "string"}
            )
        )
    result_df = job(
        *source_args, str(tmp_path / "store"), rules=WITH_NEW_VENDOR
    ).catch_up()
    assert {row[0] for row in result_df.select(column).collect()} == values
    with pytest.raises(InputError, match="other rules"):
        job(*source_args, str(tmp_path / "store")).catch_up()


def test_cli_resumes_stream_with_saved_rules(spark, inbox, tmp_path):
    (tmp_path / "rules.json").write_text(WITH_NEW_VENDOR.to_json())
    command = [
        "stream",
        "flagged-trips",
        "--input",
        inbox,
        "--output",
        str(tmp_path / "store"),
    ]
    assert main([*command, "--rules", str(tmp_path / "rules.json")]) == 0
    assert main(command) == 1
    assert main([*command, "--rules", str(tmp_path / "store/_rules.json")]) == 0


def test_quality_gate_applies_rules_and_rejects_rule_changes(spark, tmp_path):
    listing_rows = [(file_name("2024-05"), datetime(2024, 6, 1))]
    listing_df = create_local_dataframe(
        spark, listing_rows, {"file_name": "string", "arrived_at": "timestamp_ntz"}
    )
    gate_new_files(
        create_trips_df(spark, TRIPS), listing_df, str(tmp_path), WITH_NEW_VENDOR
    )
    assert spark.read.parquet(str(tmp_path / "trips")).where("flag_any").count() == 1
    with pytest.raises(InputError, match="other rules"):
        gate_new_files(create_trips_df(spark, TRIPS), listing_df, str(tmp_path))


def test_publish_split_applies_custom_rules(spark, tmp_path):
    counts_df = publish_split(
        create_trips_df(spark, TRIPS), str(tmp_path), WITH_NEW_VENDOR
    )
    assert dict(counts_df.select("destination", "rows").collect()) == {
        "clean": 2,
        "review": 1,
    }


def test_invalid_codes_are_counted_without_sorting(spark, inbox, tmp_path, capsys):
    InvalidCodeMonitor(
        stream_trips(spark, inbox), str(tmp_path / "store")
    ).totals().explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan
