"""Test physical query plans and the code paths used only for large or skewed input."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support.builders import file_name, trip, create_trips_df
from tests.support.results import assert_same_table, run_sql
from triplint import read_trips
from triplint.analyses.conflicts import find_conflicts
from triplint.analyses.money import match_reversals
from triplint.analyses.repeats import find_duplicates
from triplint.columns import PICKUP, REQUIRED_COLUMNS
from triplint.duckdb_sql import load_statements
from triplint.operators import colocation, joins, numbering
from triplint.operators.colocation import apply_colocated
from triplint.operators.flagging import to_flagged_dataset
from triplint.operators.null_pattern import NEEDED_COLUMNS
from triplint.operators.summaries import summarise_files
from triplint.plans.audit import audit_delivery
from triplint.queries import all_queries
from triplint.runtime.frames import create_local_dataframe
from triplint.runtime.session import session_setting
from triplint.runtime.shared_folder import new_workspace, get_shared_folder
from triplint.sinks.csv_reports import read_per_file_report
from triplint.sinks.flagged_rows import read_flagged
from triplint.sources.delivery import Delivery
from triplint.streaming.repeat_marks import flag_duplicates

QUERIES = all_queries()


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.fixture
def everything_is_large(spark, monkeypatch):
    """Lower the size thresholds so that small tables exercise the large-input code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_PUSHED_NAMES", 1)
    monkeypatch.setattr(numbering, "MAX_WINDOW_ROWS", 1)
    with (
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "conflicting_ride_records",
        "duplicate_trips",
        "file_manifest",
        "file_quality_gate",
        "reissue_row_diff",
        "reissued_months_upsert",
        "reversal_matching",
        "schema_eras",
        "schema_inspection",
        "stream_borough_windows",
    ],
)
def test_large_input_path_matches_reference_sql(
    spark, awkward, everything_is_large, name
):
    assert_same_table(
        QUERIES[name](spark, awkward), run_sql(awkward, load_statements()[name])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, everything_is_large, how):
    df = spark.range(900, numPartitions=9).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS value")
    assert_same_table(
        joins.lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("value", ["text", "binary(text)", "array(text)"])
def test_long_values_count_against_the_broadcast_limit(spark, monkeypatch, value):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    text_df = spark.range(2).selectExpr("id", "repeat('x', int(2000 * id)) AS text")
    lookup_df = text_df.selectExpr("id", f"{value} AS value")
    assert joins.fits_broadcast(lookup_df.where("id = 0")) and not joins.fits_broadcast(
        lookup_df
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, everything_is_large):
    skewed_df = spark.range(3200, numPartitions=32).selectExpr(
        "IF(id < 0, id, 7) AS key"
    )
    joined_df = joins.lookup_join(skewed_df, spark.range(10).toDF("key"), "key")
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 3200 / 3
    )


def test_runs_are_numbered_across_partitions(spark, everything_is_large):
    df = spark.range(400).selectExpr(
        "id < 390 AS big", "id", "int(sqrt(id)) DIV 5 % 2 AS value"
    )
    numbered_df = numbering.number_runs(df, ["big"], "id", "value", "run").orderBy("id")
    assert [row.run for row in numbered_df.collect()] == [
        int(n**0.5) // 5 + 1 if n < 390 else 1 for n in range(400)
    ]


def test_duplicate_flagging_is_distributed_across_partitions(
    spark, everything_is_large
):
    duplicates_df = create_trips_df(spark, 3200 * [trip()]).repartition(32)
    flagged_df = flag_duplicates(duplicates_df, duplicates_df.limit(0))
    assert flagged_df.where("NOT is_repeat").count() == 1
    assert (
        flagged_df.groupBy(F.spark_partition_id(), "is_repeat")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 3200 / 3
    )


@pytest.mark.parametrize(
    "analyse",
    [
        find_duplicates,
        match_reversals,
        find_conflicts,
        lambda df: flag_duplicates(df, df.limit(0)),
    ],
)
def test_trips_are_shuffled_only_once(spark, small_sample, capsys, analyse):
    plan = get_explain_output(analyse(read_trips(spark, small_sample)), capsys)
    shuffle_keys = re.findall(r"Arguments: hashpartitioning\((\w+)", plan)
    assert (
        len([key for key in shuffle_keys if key != "file"])
        == plan.count("trips_v1.parquet")
        == 1
    )


def test_hot_key_is_aggregated_before_shuffle(spark, everything_is_large):
    def count_rows_per_partition(df):
        return df.groupBy("key", F.spark_partition_id()).count()

    df = spark.range(9_000, numPartitions=30).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    )
    assert apply_colocated(df, ["key"], count_rows_per_partition).agg(
        F.max("count"), F.sum("count")
    ).first() == (100, 9_000)


@pytest.mark.parametrize("size", [5_000, 20_000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, size):
    def count_rows_per_partition(df):
        return df.groupBy(F.spark_partition_id()).count()

    monkeypatch.setattr(colocation, "ROWS_PER_TASK", 1_000, raising=False)
    counts_df = apply_colocated(spark.range(size), ["id"], count_rows_per_partition)
    max_rows, total_rows = counts_df.agg(F.max("count"), F.sum("count")).first()
    assert max_rows < 1_200 and total_rows == size


def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, awkward_with_years, everything_is_large, tmp_path
):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the executor was lost")
            yield batch.slice(len(batch) // 2)

    trips = read_trips(spark, awkward_with_years)
    flaky_df = trips.mapInArrow(fail_on_first_attempt, trips.schema)
    audit_delivery(
        Delivery(flaky_df), str(tmp_path / "reports"), str(tmp_path / "flagged")
    )

    assert_same_table(
        read_flagged(spark, str(tmp_path / "flagged")), to_flagged_dataset(trips)
    )
    assert_same_table(
        read_per_file_report(spark, str(tmp_path / "reports")), summarise_files(trips)
    )
    assert_same_table(
        find_duplicates(flaky_df),
        run_sql(awkward_with_years, load_statements()["duplicate_trips"]),
    )


def test_flagging_uses_no_shuffle_or_python_udf(spark, small_sample, capsys):
    assert not re.search(
        "Exchange|Python|Arrow",
        get_explain_output(QUERIES["flagged_dataset"](spark, small_sample), capsys),
    )


def test_audit_uses_one_column_pruned_scan_and_one_shuffle(spark, small_sample, capsys):
    plan = get_explain_output(QUERIES["per_file_summary"](spark, small_sample), capsys)
    assert get_scanned_columns(plan) == {"file_name", *REQUIRED_COLUMNS}
    assert plan.count("trips_v1.parquet") == len(re.findall(r"\) Exchange", plan)) == 1


def test_rules_are_compiled_once_for_all_schemas(spark, small_sample, capsys):
    flagged_df = QUERIES["trip_flags"](spark, small_sample)
    assert get_explain_output(flagged_df, capsys).count("AS flag_negative_money") == 1
    assert flagged_df.select(F.spark_partition_id()).distinct().count() == 3


def test_null_pattern_query_scans_only_required_columns(spark, small_sample, capsys):
    plan = get_explain_output(
        QUERIES["null_pattern_counts"](spark, small_sample), capsys
    )
    assert get_scanned_columns(plan) == {"file_name", *NEEDED_COLUMNS}


def test_dst_fallback_date_filter_is_pushed_down(spark, small_sample, capsys):
    plan = get_explain_output(
        QUERIES["dst_duration_repair"](spark, small_sample), capsys
    )
    assert f"GreaterThanOrEqual({PICKUP},2024-11-03T00:00)" in plan


def test_short_file_list_filter_is_pushed_down(spark, small_sample, capsys):
    files_df = create_local_dataframe(
        spark, [(file_name("2024-05"),)], {"file": "string"}
    )
    plan = get_explain_output(
        joins.filter_by_files(read_trips(spark, small_sample), files_df), capsys
    )
    assert f"EqualTo(file_name,{file_name('2024-05')})" in plan


@pytest.mark.parametrize(
    "name",
    [
        "flag_combinations",
        "frequent_flagged_routes",
        "null_pattern_vendor_share",
        "vendor_reporting_gaps",
    ],
)
def test_shared_aggregate_reuses_exchange(spark, small_sample, capsys, name):
    result_df = QUERIES[name](spark, small_sample)
    result_df.collect()
    assert "ReusedExchange" in get_explain_output(result_df, capsys)


def test_workspaces_use_configured_checkpoint_dir(spark):
    assert new_workspace(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
