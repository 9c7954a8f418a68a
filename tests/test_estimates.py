"""Tests that sketch and sample estimates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support.builders import (
    SCHEMA_V2,
    file_name,
    trip,
    write_parquet,
    write_tables,
)
from tests.support.results import assert_same_table, flagged_records, records
from triplint import read_trips
from triplint.analyses.profiles import (
    PERCENTILES,
    approx_distinct_profile,
    approx_trip_quantiles,
)
from triplint.analyses.sampling import (
    sample_per_rule,
    estimate_flagged_share,
    review_sample,
    sampled_audit,
)
from triplint.columns import DROPOFF, PICKUP, REQUIRED_COLUMNS
from triplint.functions.rules import MAIN_RULES
from triplint.models.clusters import flagged_trip_clusters
from triplint.models.rate_codes import ratecode_imputation
from triplint.runtime.session import session_setting


@pytest.fixture(params=["awkward", "sample", "empty"])
def location(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, location):
    values = defaultdict(list)
    for row in flagged_records(location):
        for measure in ("fare_amount", "total_amount", "trip_distance", "seconds"):
            if row[measure] is not None and math.isfinite(row[measure]):
                values[row["year"], row["flag_any"], measure].append(row[measure])

    estimates = approx_trip_quantiles(spark, location).collect()
    assert Counter(row[:4] for row in estimates) == {
        (*key, p): 1 for key in values for p in PERCENTILES
    }
    for row in estimates:
        sorted_values = sorted(values[row[:3]])
        quantile = row.percentile / 100
        lower_rank = bisect_left(sorted_values, row.estimate)
        upper_rank = bisect_right(sorted_values, row.estimate)
        assert row.n == len(sorted_values) and lower_rank < upper_rank
        assert (
            lower_rank <= (quantile + 0.001) * row.n + 1
            and upper_rank >= (quantile - 0.001) * row.n - 1
        )


def test_distinct_counts_roll_up_from_files_to_years_and_dataset(spark, location):
    keys_by_scope = defaultdict(list, {("all", "all"): []})
    for row in flagged_records(location):
        trip_key = tuple(
            row[name]
            for name in ("PULocationID", "DOLocationID", "VendorID", PICKUP, DROPOFF)
        )
        for scope in (
            ("all", "all"),
            ("file", row["file"]),
            ("year", str(row["year"])),
        ):
            keys_by_scope[scope].append(trip_key)
    keys_by_scope.pop(("year", "None"), None)

    estimates = approx_distinct_profile(spark, location).collect()
    assert sorted(row[:2] for row in estimates) == sorted(keys_by_scope)
    for row in estimates:
        trip_keys = keys_by_scope[row[:2]]
        assert row.rows == len(trip_keys)
        assert row.distinct_routes == pytest.approx(
            len({trip_key[:2] for trip_key in trip_keys}), rel=0.05, abs=3
        )
        assert row.distinct_trips == pytest.approx(len(set(trip_keys)), rel=0.05, abs=3)


def test_review_sample_draws_up_to_20_source_trips_per_stratum(spark, location):
    def get_row_key(row):
        return repr([row[name] for name in ("file", *REQUIRED_COLUMNS)])

    strata = defaultdict(Counter)
    samples = defaultdict(list)
    for row in flagged_records(location):
        for rule in MAIN_RULES:
            if row[f"flag_{rule}"]:
                strata[row["year"], rule][get_row_key(row)] += 1
    for row in records(review_sample(spark, location)):
        samples[row["year"], row["rule"]].append(row)

    assert samples.keys() == strata.keys()
    for stratum, rows in samples.items():
        stratum_size = strata[stratum].total()
        assert sorted(row["draw"] for row in rows) == list(
            range(1, min(stratum_size, 20) + 1)
        )
        assert {row["stratum_rows"] for row in rows} == {stratum_size}
        assert Counter(map(get_row_key, rows)) <= strata[stratum]


def test_sample_is_not_biased_by_partition_or_row_position(spark, tmp_path):
    for month in range(1, 13):
        part_path = (
            tmp_path
            / f"trips_v2.parquet/file_name={file_name(f'2024-{month:02d}')}/part-0.parquet"
        )
        write_parquet(
            part_path,
            [trip(VendorID=3, fare_amount=float(i)) for i in range(500)],
            SCHEMA_V2,
        )
    sampled_rows = review_sample(spark, str(tmp_path)).collect()
    assert max(Counter(row.file for row in sampled_rows).values()) <= 12
    assert len({row.fare_amount for row in sampled_rows}) >= 15


def test_duplicate_trips_are_sampled_independently(spark, tmp_path):
    rows = 1000 * [trip(VendorID=3)] + [
        trip(VendorID=4, fare_amount=float(fare)) for fare in range(1000)
    ]
    trips_df = read_trips(spark, write_tables(tmp_path, trips_v2=rows), row_key=True)
    assert (
        70 <= sample_per_rule(trips_df, size=200).where("VendorID = 3").count() <= 130
    )


def test_sampled_audit_is_within_sampling_error(spark, location):
    flags_by_year = defaultdict(list)
    for row in flagged_records(location):
        flags_by_year[row["year"]].append(row["flag_any"])

    estimates = sampled_audit(spark, location).collect()
    assert {row.year: row.rows for row in estimates} == {
        year: len(flags) for year, flags in flags_by_year.items()
    }
    for row in estimates:
        flag_rate = row.estimated_pct / 100
        assert abs(row.sample_rows - 0.05 * row.rows) <= 5 + 5 * math.sqrt(
            0.05 * row.rows
        )
        assert abs(
            flag_rate - sum(flags_by_year[row.year]) / row.rows
        ) <= 2.5 / math.sqrt(row.sample_rows)
        assert row.margin_pct == pytest.approx(
            196 * math.sqrt(flag_rate * (1 - flag_rate) / row.sample_rows)
        )


def test_empty_sample_returns_null_estimate(spark, awkward):
    estimates_df = estimate_flagged_share(
        read_trips(spark, awkward, row_key=True), fraction=0
    )
    assert {row[2:] for row in estimates_df.collect()} == {(0, None, None)}


@pytest.mark.parametrize(
    "query", [review_sample, sampled_audit, flagged_trip_clusters, ratecode_imputation]
)
def test_results_are_independent_of_input_partitioning(spark, awkward, query):
    expected = query(spark, awkward).toArrow()
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        assert_same_table(query(spark, awkward), expected)
