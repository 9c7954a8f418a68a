"""Tests for jobs that persist results: restarts, reruns and updates."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support.builders import (
    SCHEMA_V1,
    SCHEMA_V2,
    NAN,
    file_name,
    trip,
    create_trips_df,
    write_parquet,
)
from tests.support.results import assert_same_table, get_file_mtimes, records
from triplint import InputError, VerificationError, to_flagged_dataset
from triplint.operators.summaries import count_per_file, summarise_files
from triplint.plans.incremental import (
    audit_new_files,
    run_incremental_audit,
    get_summary_table,
)
from triplint.plans.publish import publish_split
from triplint.plans.reissues import FileVersionStore
from triplint.plans.resume import ResumableAudit
from triplint.plans.stale_reports import regenerate_reports
from triplint.plans.verification import verify_flagged
from triplint.runtime.frames import create_local_dataframe
from triplint.sinks.csv_reports import read_per_file_report, read_report
from triplint.sinks.flagged_rows import read_flagged
from triplint.sinks.snapshots import SnapshotTable
from triplint.sources.delivery import Delivery

MONTHS = ("2024-01", "2024-02", "2024-03")


def make_monthly_trips(month):
    return [trip(month), trip(month), trip(month, passenger_count=2.7)]


def fail_after_publishes(monkeypatch, times):
    """Patch ``SnapshotTable.publish`` to allow ``times`` calls, then raise before publishing."""
    original_publish = SnapshotTable.publish
    allowed_calls = iter(range(times))

    def publish_or_raise(table, df):
        if next(allowed_calls, None) is None:
            raise ConnectionError("the application was lost")
        original_publish(table, df)

    monkeypatch.setattr(SnapshotTable, "publish", publish_or_raise)


@pytest.fixture
def trips(spark):
    return create_trips_df(
        spark, [row for month in MONTHS for row in make_monthly_trips(month)]
    )


def test_restart_keeps_complete_files_and_replaces_incomplete_ones(
    spark, trips, tmp_path, monkeypatch
):
    output_dir = tmp_path / "flagged"
    reports_dir = tmp_path / "reports"
    delivery = Delivery(
        trips,
        create_local_dataframe(spark, [(file_name("2024-04"),)], {"file": "string"}),
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_after_publishes(patch, times=1)
        ResumableAudit(delivery, str(output_dir)).finish(
            str(reports_dir), rows_per_wave=3
        )
    completed_mtimes = get_file_mtimes(output_dir / f"file={file_name('2024-01')}")
    assert (
        get_file_mtimes(output_dir / f"file={file_name('2024-02')}")
        and not reports_dir.exists()
    )

    resumed_audit = ResumableAudit(delivery, str(output_dir))
    resumed_audit.finish(str(reports_dir))
    assert (
        get_file_mtimes(output_dir / f"file={file_name('2024-01')}") == completed_mtimes
    )
    assert [
        row.run for row in resumed_audit.ledger.read().orderBy("file").collect()
    ] == [1, 2, 2, 2]
    assert_same_table(resumed_audit.read_output(), to_flagged_dataset(trips))
    assert_same_table(
        read_per_file_report(spark, str(reports_dir)), summarise_files(*delivery)
    )


def test_incremental_audit_reads_each_file_once(spark, tmp_path, monkeypatch):
    raw_dir = tmp_path / "raw"
    reports_dir = tmp_path / "reports"

    def run_update():
        return [
            row.file
            for row in run_incremental_audit(
                spark, str(raw_dir), str(reports_dir)
            ).collect()
        ]

    write_parquet(raw_dir / file_name("2024-02"), [trip(), trip()], SCHEMA_V2)
    assert run_update() == [file_name("2024-02")]

    write_parquet(raw_dir / file_name("2024-02"), 9 * [trip()], SCHEMA_V2)
    write_parquet(raw_dir / file_name("2021-01"), [trip(VendorID=3)], SCHEMA_V1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_after_publishes(patch, times=0)
        run_update()
    assert run_update() == [file_name("2021-01")]
    assert sorted(
        read_per_file_report(spark, str(reports_dir))
        .select("year", "rows", "flag_any")
        .collect()
    ) == [
        (2021, 1, 1),
        (2024, 2, 0),
    ]
    assert read_report(spark, str(reports_dir), "clean_vs_flagged").first() == (
        "flagged_rows",
        "1",
        "33.3333",
    )

    mtimes_before = get_file_mtimes(reports_dir)
    assert run_update() == []
    assert get_file_mtimes(reports_dir) == mtimes_before


def test_incremental_audit_recomputes_counts_that_predate_a_rule(
    spark, trips, tmp_path
):
    stale_counts_df = summarise_files(trips).withColumn(
        "flag_invalid_passenger_count", F.lit(None).cast("bigint")
    )
    get_summary_table(spark, str(tmp_path)).publish(stale_counts_df)
    assert audit_new_files(Delivery(trips), str(tmp_path)).count() == len(MONTHS)
    assert_same_table(
        get_summary_table(spark, str(tmp_path)).read(), summarise_files(trips)
    )


@pytest.mark.parametrize(
    "order", [("originals", "early", "late", "late"), ("late", "originals", "early")]
)
def test_latest_file_version_is_kept_regardless_of_arrival_order(
    spark, trips, tmp_path, order
):
    versions = {
        "early": [
            trip(month, issued_at=datetime(2025, 1, 1))
            for month in ("2024-02", "2024-09")
        ],
        "late": 2 * [trip("2024-02", VendorID=3, issued_at=datetime(2025, 6, 1))],
    }
    store = FileVersionStore(spark, str(tmp_path))
    for step in order:
        if step == "originals":
            store.add_originals(trips)
            original_mtimes = get_file_mtimes(tmp_path / f"file={file_name('2024-01')}")
        else:
            store.apply(
                create_trips_df(spark, versions[step], issued_at="timestamp_ntz")
            )

    summary_df = store.summary.read().orderBy("file")
    assert [
        (row["rows"], row["flag_any"], row["issued_at"]) for row in records(summary_df)
    ] == [
        (3, 1, None),
        (2, 2, datetime(2025, 6, 1)),
        (3, 1, None),
        (1, 0, datetime(2025, 1, 1)),
    ]
    assert_same_table(
        count_per_file(read_flagged(spark, str(tmp_path))), summary_df.drop("issued_at")
    )
    assert get_file_mtimes(tmp_path / f"file={file_name('2024-01')}") == original_mtimes


def test_file_version_is_not_committed_if_rows_were_not_written(
    spark, trips, tmp_path, monkeypatch
):
    store = FileVersionStore(spark, str(tmp_path))
    store.add_originals(trips)
    monkeypatch.setattr(
        "triplint.plans.reissues.replace_files", lambda df, output_dir: None
    )
    with pytest.raises(
        VerificationError, match=f"{file_name('2024-02')} has 1 rows, but 3 were stored"
    ):
        store.apply(
            create_trips_df(
                spark,
                [trip("2024-02", issued_at=datetime(2025, 1, 1))],
                issued_at="timestamp_ntz",
            )
        )
    assert store.summary.read().where("issued_at IS NOT NULL").isEmpty()


@pytest.mark.parametrize(
    "old_report", ["per_file_summary/part-0.csv", "per_file_summary.csv"]
)
def test_only_stale_reports_are_regenerated(spark, trips, tmp_path, old_report):
    (tmp_path / old_report).parent.mkdir(exist_ok=True)
    old_lines = ["file,year,rows,flag_negative_money,flag_any"]
    old_lines += [f"{file_name(month)},2024,3,0,0" for month in MONTHS[:2]]
    (tmp_path / old_report).write_text("\n".join(old_lines))

    changes_df = regenerate_reports(Delivery(trips), str(tmp_path)).orderBy("file")
    assert [row[3:6] for row in changes_df.collect()] == [
        (0, 1, 1),
        (0, 1, 1),
        (None, 1, None),
    ]
    assert_same_table(
        read_per_file_report(spark, str(tmp_path)), summarise_files(trips)
    )
    assert len(list(tmp_path.glob("*/*.csv"))) == 4
    assert not any(
        path.read_text().startswith(old_lines[0]) for path in tmp_path.rglob("*.csv")
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert {
        row.newly_flagged
        for row in regenerate_reports(Delivery(trips), str(tmp_path)).collect()
    } == {0}
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_unrelated_csv_is_not_overwritten(trips, tmp_path):
    (tmp_path / "per_file_summary").mkdir()
    (tmp_path / "per_file_summary/budget.csv").write_text("item,cost\ntea,3\n")
    with pytest.raises(InputError, match="not a per-file report"):
        regenerate_reports(Delivery(trips), str(tmp_path))


def test_split_preserves_all_trips_and_is_idempotent(spark, tmp_path):
    trips_df = create_trips_df(
        spark,
        [
            trip(),
            trip(),
            trip("latest"),
            trip("2021-01", passenger_count=2.7, fare_amount=-1.0),
        ],
    )
    for _ in range(2):
        publish_split(trips_df, str(tmp_path))

    clean_df, review_df = (
        spark.read.parquet(str(tmp_path / f"trips/destination={name}"))
        for name in ("clean", "review")
    )
    assert (tmp_path / "trips/destination=clean/year=2024").is_dir()
    assert [row.broken_rules for row in review_df.collect()] == [
        ["negative_money", "invalid_passenger_count"]
    ]
    assert_same_table(
        clean_df.select(*trips_df.columns).union(review_df.select(*trips_df.columns)),
        trips_df,
    )


@pytest.mark.parametrize(
    "column, damaged, fault",
    [
        ("fare_amount", "fare_amount + 0.01", "unmatched_rows = 6"),
        ("raw_invalid_passenger_count", "NULL", "unmatched_rows = 2"),
        ("file", "IF(flag_any, 'zzz', file)", "unmatched_rows = 1"),
        ("flag_equal_time", "NULL", "null_flags = 3"),
        ("raw_invalid_VendorID", "1", "stray_evidence = 3"),
    ],
)
def test_verification_reports_corrupted_file(trips, column, damaged, fault):
    stored_df = to_flagged_dataset(trips).withColumn(
        column, F.expr(f"IF(file LIKE '%-02.%', {damaged}, {column})")
    )
    with pytest.raises(
        VerificationError, match=f"{file_name('2024-02')} are not sound: {fault}$"
    ):
        verify_flagged(trips, stored_df)


@pytest.mark.parametrize("pair_all", [False, True])
def test_verification_compares_duplicate_counts(spark, pair_all):
    first = trip(extra=None, tip_amount=1.0)
    second = trip(extra=1.0, tip_amount=None)
    trips_df = create_trips_df(spark, [first, first, second])
    assert verify_flagged(trips_df, to_flagged_dataset(trips_df), pair_all).first()[
        1:
    ] == (3, 3, 0, 0)
    with pytest.raises(VerificationError, match="unmatched_rows = 2"):
        verify_flagged(
            trips_df,
            to_flagged_dataset(create_trips_df(spark, [first, second, second])),
            pair_all,
        )


def test_verification_includes_extra_columns_when_matching_rows(spark, monkeypatch):
    monkeypatch.setattr(
        "triplint.plans.verification.fingerprint", lambda *columns: F.lit(0)
    )
    trips_df = create_trips_df(
        spark,
        [trip("2024-01", mta_tax=None), trip("2024-02", mta_tax=0.5)],
        mta_tax="double",
    )
    stored_df = to_flagged_dataset(trips_df)
    with pytest.raises(
        VerificationError,
        match=f"{file_name('2024-02')} are not sound: they lack mta_tax",
    ):
        verify_flagged(trips_df, stored_df.drop("mta_tax"))
    with pytest.raises(
        VerificationError,
        match=f"{file_name('2024-02')} are not sound: unmatched_rows = 2",
    ):
        verify_flagged(trips_df, stored_df.withColumn("mta_tax", F.col("mta_tax") * 2))


def test_snapshot_ignores_uncommitted_versions_and_prunes_only_its_own(spark, tmp_path):
    schema = {"key": "double", "value": "int"}
    SnapshotTable(spark, str(tmp_path), schema).publish(
        create_local_dataframe(spark, [(None, 0), (NAN, 0), (1.0, 0)], schema)
    )
    create_local_dataframe(spark, [(9.0, 9)], schema).write.parquet(
        str(tmp_path / f"version-{2:012d}")
    )

    table = SnapshotTable(spark, str(tmp_path), schema)
    for value in (1, 2, 3):
        table.upsert(
            create_local_dataframe(spark, [(None, value), (NAN, value)], schema),
            ["key"],
        )
    assert_same_table(
        table.read(),
        create_local_dataframe(spark, [(None, 3), (NAN, 3), (1.0, 0)], schema),
    )
    assert sorted(int(path.name[-2:]) for path in tmp_path.glob("version-*")) == [
        1,
        2,
        4,
        5,
    ]
