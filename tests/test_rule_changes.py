"""Test that stored rows, counts and reports are updated when the code lists or the DST calendar change."""

import re

import pytest

from tests.support.builders import file_name, trip, create_trips_df
from tests.support.results import assert_same_table, get_file_mtimes
from triplint import RuleSet, add_flags, read_trips, to_flagged_dataset
from triplint.operators.summaries import summarise_files
from triplint.plans.audit import audit_delivery
from triplint.plans.backfill import _count_changes, backfill
from triplint.plans.incremental import audit_new_files
from triplint.plans.reissues import FileVersionStore
from triplint.plans.resume import ResumableAudit
from triplint.plans.stale_reports import regenerate_reports
from triplint.runtime.session import session_setting
from triplint.sinks.csv_reports import read_per_file_report
from triplint.sinks.flagged_rows import read_flagged, replace_files
from triplint.sources.delivery import Delivery

NEW_RULES = RuleSet(
    vendors=[1, 2, 6, 7, 8], rate_codes=range(1, 7), fallback_dates=["2026-11-01"]
)


@pytest.fixture
def trips(spark):
    rows = [
        trip("2024-01", passenger_count=2.7),
        *2 * [trip("2024-02", VendorID=8)],
        trip("2024-02", RatecodeID=99),
        trip("2024-02", passenger_count=2.7),
        trip("2026-11", "2026-11-01 01:50", "2026-11-01 01:10"),
    ]
    return create_trips_df(spark, rows)


def test_equivalent_rule_sets_are_equal():
    assert RuleSet.from_json(NEW_RULES.to_json()) == NEW_RULES != RuleSet()
    assert RuleSet.from_json('{"vendors": [7, 6, 2, 1, 1]}') == RuleSet()
    with pytest.raises(ValueError):
        RuleSet(fallback_dates=["November"])


def test_empty_rule_lists_match_no_values(trips):
    flagged_df = add_flags(trips, RuleSet(vendors=[], fallback_dates=[]))
    assert set(
        flagged_df.select("flag_invalid_vendor_id", "flag_dst_fallback").collect()
    ) == {(True, False)}


def test_backfill_rewrites_only_affected_files(spark, trips, tmp_path):
    output_dir = str(tmp_path / "flagged")
    reports_dir = str(tmp_path / "reports")
    audit_delivery(Delivery(trips), reports_dir, output_dir)
    unaffected_mtimes = get_file_mtimes(
        tmp_path / f"flagged/file={file_name('2024-01')}"
    )

    backfill_df = backfill(Delivery(trips), output_dir, reports_dir, NEW_RULES).orderBy(
        "file"
    )
    counts_df = backfill_df.select(
        "rows", "flag_dst_fallback", "evidence_values", "newly_flagged", "cleared"
    )
    assert counts_df.collect() == [(1, 0, 1, 0, 0), (4, 0, 2, 1, 2), (1, 1, 0, 0, 0)]
    assert_same_table(
        read_flagged(spark, output_dir), to_flagged_dataset(trips, NEW_RULES)
    )
    assert_same_table(
        read_per_file_report(spark, reports_dir),
        summarise_files(trips, rules=NEW_RULES),
    )
    assert (
        get_file_mtimes(tmp_path / f"flagged/file={file_name('2024-01')}")
        == unaffected_mtimes
    )

    mtimes_before = get_file_mtimes(tmp_path)
    backfill(Delivery(trips), output_dir, reports_dir, NEW_RULES)
    assert get_file_mtimes(tmp_path) == mtimes_before

    # Simulate an interrupted run that left one file partially written.
    replace_files(
        to_flagged_dataset(trips.where("VendorID = 8"), NEW_RULES), output_dir
    )
    backfill(Delivery(trips), output_dir, reports_dir, NEW_RULES)
    assert_same_table(
        read_flagged(spark, output_dir), to_flagged_dataset(trips, NEW_RULES)
    )


@pytest.mark.parametrize("new_nights", [[], ["2026-11-01", "2027-11-07"]])
def test_rule_comparison_codegen_stays_within_jit_limit(
    spark, awkward, capsys, new_nights
):
    """The JVM does not JIT-compile methods larger than 8,000 bytes."""
    rules = RuleSet(fallback_dates=[*RuleSet().fallback_dates, *new_nights])
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        _count_changes(Delivery(read_trips(spark, awkward)), RuleSet(), rules).explain(
            "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8_000
    )


@pytest.mark.parametrize("renew", [audit_new_files, regenerate_reports])
def test_rule_change_regenerates_reports_with_unchanged_schema(
    spark, trips, tmp_path, renew
):
    audit_new_files(Delivery(trips), str(tmp_path))
    renew(Delivery(trips), str(tmp_path), NEW_RULES)
    assert_same_table(
        read_per_file_report(spark, str(tmp_path)),
        summarise_files(trips, rules=NEW_RULES),
    )


def test_resumed_audit_does_not_mix_rule_sets(trips, tmp_path):
    output_dir = str(tmp_path / "flagged")
    reports_dir = str(tmp_path / "reports")
    ResumableAudit(Delivery(trips), output_dir).finish(reports_dir)
    # Simulate a run with the new rules that writes rows but is interrupted before updating the ledger.
    ResumableAudit(Delivery(trips), output_dir, NEW_RULES)
    replace_files(to_flagged_dataset(trips, NEW_RULES), output_dir)

    reverted_audit = ResumableAudit(Delivery(trips), output_dir)
    reverted_audit.finish(reports_dir)
    assert_same_table(reverted_audit.read_output(), to_flagged_dataset(trips))


def test_rule_change_rebuilds_file_version_store(spark, trips, tmp_path):
    for rules in (RuleSet(), NEW_RULES):
        FileVersionStore(spark, str(tmp_path), rules).add_originals(trips)
    assert_same_table(
        read_flagged(spark, str(tmp_path)), to_flagged_dataset(trips, NEW_RULES)
    )
