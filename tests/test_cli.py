"""End-to-end tests for every CLI command, using a small set of monthly files."""

import json
from datetime import datetime

import pytest

from tests.support.builders import (
    SCHEMA_V1,
    SCHEMA_V3,
    TABLE_TYPES,
    file_name,
    trip,
    write_parquet,
    write_tables,
)
from triplint.cli import main
from triplint.schemas.readiness import input_preflight


@pytest.fixture
def run(spark, tmp_path, capsys):
    write_parquet(
        tmp_path / "raw" / file_name("2021-01"), [trip(), trip(VendorID=4)], SCHEMA_V1
    )
    write_parquet(tmp_path / "raw" / file_name("2025-01"), [trip()], SCHEMA_V3)
    write_tables(
        tmp_path / "tables",
        trips_v3=[trip()],
        trips_reissued=[trip(issued_at=datetime(2026, 2, 3))],
        input_files=[
            {"file_name": file_name("2024-05"), "arrived_at": datetime(2024, 6, 1)}
        ],
        zone_lookup=[{"LocationID": 1, "Borough": "North"}],
    )

    def run_command(command, status=0):
        assert main(command.replace("@", f"{tmp_path}/").split()) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_audit_then_verify_and_regenerate(run):
    summary = json.loads(
        run("audit --input @raw --reports @reports --write-flagged @flagged")
    )
    assert (summary["files"], summary["rows"], summary["flagged_pct"]) == (
        2,
        3,
        33.3333,
    )
    assert file_name("2025-01") in run("verify --input @raw --output @flagged")
    assert "not sound" in run("verify --input @tables --output @flagged", status=1)
    assert "newly_flagged" in run("regenerate --input @raw --reports @reports")


@pytest.mark.parametrize(
    "line, expected",
    [
        (
            "resume --input @raw --output @flagged --reports @reports",
            f"|{file_name('2021-01')}|1  |2 ",
        ),
        ("update --input @raw --reports @reports", file_name("2021-01")),
        ("reissue --input @tables --output @flagged --reports @reports", "2026-02-03"),
        ("publish --input @raw --output @published", "review"),
        ("nulls --input @raw", "[1, 4]"),
        ("schemas --input @raw", "VendorID: int64 -> int32"),
        ("stream borough-windows --input @tables --output @windows", "North"),
        (
            "stream drifting-files --input @raw --output @drifting",
            "raw_invalid_VendorID",
        ),
        ("gate --input @tables --output @gate", "accept"),
        ("query flag_combinations --input @raw", "invalid_vendor_id"),
    ],
)
def test_commands_print_results(run, line, expected):
    assert expected in run(line)


def test_schema_queries_can_read_archive_index(run, spark, tmp_path):
    (tmp_path / "raw" / file_name("2021-02")).write_bytes(b"")
    (tmp_path / "no files").mkdir()
    assert (
        run("index --input @ --output @index")
        == f"Indexed {3 + len(TABLE_TYPES)} files\n"
    )
    assert [
        row[1:]
        for row in sorted(input_preflight(spark, str(tmp_path / "index")).collect())
    ] == [
        (3, 0, 1, 0, 0, file_name("2021-02"), False),
        (0, 0, 0, 0, 0, None, False),
    ]


def test_loads_rules_from_file(run, tmp_path):
    (tmp_path / "rules.json").write_text('{"vendors": [1, 4]}')
    run(
        "backfill --input @raw --output @flagged --reports @reports --rules @rules.json"
    )
    assert (
        "flagged_rows,0,0.0" in (tmp_path / "reports/clean_vs_flagged.csv").read_text()
    )


def test_unsaved_reports_are_printed_without_truncation(run, monkeypatch):
    monkeypatch.setattr("triplint.cli.PREVIEW_ROWS", 1)
    assert run("schemas --input @raw").count("total_amount") == 2


def test_query_writes_result_to_parquet(run, spark, tmp_path):
    run("query month_completeness --input @raw --output @months")
    assert (
        spark.read.parquet(str(tmp_path / "months")).where("status = 'missing'").count()
        == 58
    )


def test_invalid_input_prints_error_and_exits_with_status_1(run):
    assert "No files matching" in run(
        "audit --input @nowhere --reports @reports", status=1
    )
    assert "does not exist" in run(
        "stream file-summary --input @nowhere --output @store", status=1
    )
    assert "no report per_file_summary" in run(
        "regenerate --input @raw --reports @reports", status=1
    )
    assert "no table zone_lookup" in run("query quality_cube --input @raw", status=1)
