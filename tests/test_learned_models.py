"""Tests for models without an exact solution: invariants, holdout performance and synthetic cases."""

import math
from collections import Counter
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from tests.support.builders import INF, NAN, file_name, trip, create_trips_df
from tests.support.results import flagged_records, records
from triplint.columns import DROPOFF, NULL_PATTERN_COLUMNS, PICKUP
from triplint.models.anomalies import (
    rule_candidates,
    score_anomalies,
    summarise_reasons,
    unflagged_anomaly_scores,
)
from triplint.models.clock_resolution import dst_clock_resolution, resolve_clocks
from triplint.models.clusters import cluster_flagged_trips, flagged_trip_clusters
from triplint.models.missingness import null_pattern_model, predict_null_pattern
from triplint.models.rate_codes import (
    price_cell,
    ratecode_imputation,
    suggest_rate_codes,
)
from triplint.sources.tables import read_zones


def held_out(row):
    return row[PICKUP] is not None and row[PICKUP].day % 5 == 0


def make_typical_rides(count, start):
    """Generate trips at about 15 mph with a fixed fare per mile."""
    rng = Random(0)
    for i in range(count):
        miles = rng.uniform(1, 9)
        pickup = start + timedelta(seconds=i * 7200 // count)
        dropoff = pickup + timedelta(minutes=4 * miles * rng.lognormvariate(0, 0.15))
        fare = 3 * miles
        yield trip(
            f"{start:%Y-%m}",
            pickup,
            dropoff,
            trip_distance=miles,
            fare_amount=fare,
            total_amount=fare + 2,
        )


def test_rate_code_imputation_beats_majority_baseline_on_holdout(spark, sample):
    holdout_rows = [
        row
        for row in records(ratecode_imputation(spark, sample))
        if row["RatecodeID"] is not None
    ]
    errors = sum(row["suggested_ratecode"] != row["RatecodeID"] for row in holdout_rows)
    assert errors <= 0.3 * sum(row["RatecodeID"] != 1 for row in holdout_rows)


def test_imputation_assigns_known_rate_code_to_every_target_trip(spark, awkward):
    suggestions = records(ratecode_imputation(spark, awkward))
    trip_columns = [name for name in suggestions[0] if name != "suggested_ratecode"]
    targets = [
        row
        for row in flagged_records(awkward)
        if row["RatecodeID"] is None
        or (row["RatecodeID"] in range(1, 7) and held_out(row))
    ]
    assert Counter(
        repr([row[name] for name in trip_columns]) for row in suggestions
    ) == Counter(repr([row[name] for name in trip_columns]) for row in targets)
    assert {row["suggested_ratecode"] for row in suggestions} <= {1, 2, 5}


@pytest.mark.parametrize(
    "training, suggestion", [([], None), ([trip(pickup=None, RatecodeID=4)], 4)]
)
def test_rate_code_training_excludes_holdout_trips(spark, training, suggestion):
    rows = [
        *training,
        *20 * [trip(pickup="2024-05-05", RatecodeID=2)],
        trip(RatecodeID=None, fare_amount=NAN),
    ]
    suggestions = suggest_rate_codes(create_trips_df(spark, rows)).collect()
    assert [row.suggested_ratecode for row in suggestions] == 21 * [suggestion]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_null_pattern_model_beats_base_rate_on_holdout(spark, request, tables):
    location = request.getfixturevalue(tables)
    trips = flagged_records(location)
    training_labels = [row["flag_null_pattern"] for row in trips if not held_out(row)]
    holdout_labels = [row["flag_null_pattern"] for row in trips if held_out(row)]
    groups = null_pattern_model(spark, location).collect()

    def log_loss(predict_proba):
        return -sum(
            row.null_pattern_rows * math.log(predict_proba(row))
            + (row.rows - row.null_pattern_rows) * math.log1p(-predict_proba(row))
            for row in groups
        )

    assert len({row[:4] for row in groups}) == len(groups)
    assert sum(row.rows for row in groups) == len(holdout_labels)
    assert sum(row.null_pattern_rows for row in groups) == sum(holdout_labels)
    assert log_loss(lambda row: row.probability) <= 0.9 * log_loss(
        lambda _: sum(training_labels) / len(training_labels)
    )


def test_null_pattern_model_learns_from_training_trips_only(spark, awkward):
    def predict_proba(training, label):
        holdout = trip("2030-01", pickup="2030-01-10", VendorID=42)
        holdout.update(dict.fromkeys(NULL_PATTERN_COLUMNS if label else ()))
        (row,) = predict_null_pattern(
            create_trips_df(spark, training + 9 * [holdout]), read_zones(spark, awkward)
        ).collect()
        return row.probability

    assert predict_proba([], True) is None
    assert (
        0
        < predict_proba(5 * [trip()], True)
        == predict_proba(5 * [trip()], False)
        < 0.5
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_clusters_cover_all_points_and_explain_most_variance(spark, request, tables):
    location = request.getfixturevalue(tables)
    flagged_rows = (row for row in flagged_records(location) if row["flag_any"])
    features = [
        (row["fare_amount"], row["trip_distance"], row["seconds"])
        for row in flagged_rows
    ]
    points = np.arcsinh(np.array(features, dtype=float) / [1, 1, 60])
    points = points[np.isfinite(points).all(axis=1)]

    clusters = flagged_trip_clusters(spark, location).collect()
    squared_distances = (
        (points[:, None] - np.array([row[1:4] for row in clusters])) ** 2
    ).sum(axis=2)
    assert [row.cluster for row in clusters] == list(range(6))
    assert [row.rows for row in clusters] == np.bincount(
        squared_distances.argmin(axis=1)
    ).tolist()
    squared_errors = np.bincount(
        squared_distances.argmin(axis=1), squared_distances.min(axis=1)
    )
    assert [row.squared_error for row in clusters] == pytest.approx(
        squared_errors.tolist(), rel=1e-9
    )
    assert squared_errors.sum() <= 0.25 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    "fares, centres",
    [
        ([], 0),
        ([5.0, 5.0], 1),
        ([0.0, -0.0, 1e300, -1e300], 3),
        ([10 + n / 1e6 for n in range(9)], 6),
    ],
)
def test_cluster_count_is_reduced_only_with_too_few_distinct_points(
    spark, fares, centres
):
    trips_df = create_trips_df(
        spark, [trip(VendorID=3, fare_amount=fare) for fare in fares]
    )
    clusters = cluster_flagged_trips(trips_df).collect()
    assert len({row[1:4] for row in clusters}) == len(clusters) == centres
    assert sum(row.rows for row in clusters) == len(fares)
    assert all(row.rows > 0 and row.squared_error < 1e-5 for row in clusters)


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rides = list(make_typical_rides(2000, datetime(2024, 5, 1, 10)))
    shortest, longest = (
        selector(rides, key=lambda row: row["trip_distance"]) for selector in (min, max)
    )
    injected = {
        "unexplained_total_for_vendor": {**rides[0], "total_amount": 900.0},
        "period_mismatch_for_vendor": {**rides[1], "file_name": file_name("2019-05")},
        "tip_share_for_payment": {
            **rides[2],
            "tip_amount": 500.0,
            "total_amount": rides[2]["total_amount"] + 498.5,
        },
    }
    anomalies = [
        {**row, "store_and_fwd_flag": label} for label, row in injected.items()
    ]
    # Multivariate anomaly: each field is normal in isolation.
    anomalies.append(
        {
            **shortest,
            "trip_distance": longest["trip_distance"],
            "store_and_fwd_flag": "mismatch",
        }
    )

    scored_df = score_anomalies(create_trips_df(spark, rides + anomalies))
    top_rows = scored_df.orderBy("score", ascending=False).take(len(anomalies))
    reasons = {row.store_and_fwd_flag: row.reason for row in top_rows}
    assert "distance" in reasons.pop("mismatch")
    assert reasons == {reason: reason for reason in injected}
    assert sorted(row[:3] for row in summarise_reasons(scored_df, 10).collect()) == [
        (r, 1, 1) for r in sorted(injected)
    ]


def test_period_mismatch_score_is_consistent_across_year_boundary(spark):
    prior_month_trips = [
        trip(
            "2024-01",
            "2023-12-31 10:00",
            "2023-12-31 10:10",
            store_and_fwd_flag="stray",
        ),
        trip(
            "2024-05",
            "2024-04-30 10:00",
            "2024-04-30 10:10",
            store_and_fwd_flag="stray",
        ),
    ]
    scored_df = score_anomalies(
        create_trips_df(
            spark, [*50 * [trip()], *prior_month_trips, *9 * prior_month_trips[1:]]
        )
    )
    assert (
        len(
            {
                row.score
                for row in scored_df.where("store_and_fwd_flag = 'stray'").collect()
            }
        )
        == 1
    )


def test_missing_negative_and_high_fares_get_separate_price_buckets(spark):
    fares = [0.0, -5.0, 200.0, 300.0, 900.0, None, NAN]
    trips_df = create_trips_df(spark, [trip(fare_amount=fare) for fare in fares])
    buckets = [row[0] for row in trips_df.select(price_cell()).collect()]
    assert len(set(buckets)) == len(fares) - 1 and buckets[-1] == buckets[-2]


def test_rule_candidates_aggregate_high_scoring_anomalies(spark, sample):
    anomalies = (
        unflagged_anomaly_scores(spark, sample).where("reason_score >= 8").collect()
    )
    candidates = rule_candidates(spark, sample).collect()
    assert {row.reason: row.rows for row in candidates} == Counter(
        row.reason for row in anomalies
    )
    for row in candidates:
        files = {anomaly.file for anomaly in anomalies if anomaly.reason == row.reason}
        assert (row.files, row.first_file) == (len(files), min(files))


def test_every_clean_trip_gets_a_finite_score(spark, awkward):
    scores = [
        row.score
        for row in unflagged_anomaly_scores(spark, awkward).select("score").collect()
    ]
    assert len(scores) == sum(not row["flag_any"] for row in flagged_records(awkward))
    assert all(0 <= score < INF for score in scores)


def test_clock_resolution_recovers_known_trip_times(spark):
    # Wall-clock pickup, wall-clock dropoff and miles, then the expected DST transition sides and elapsed minutes.
    cases = [
        ("01:50", "01:10", 5.0, "before", "after", 20),
        ("01:10", "01:30", 5.0, "before", "before", 20),
        ("00:50", "01:10", 5.0, "before", "before", 20),
        ("01:50", "02:10", 5.0, "after", "after", 20),
        ("01:55", "01:05", None, "before", "after", 10),
        ("01:30", "00:40", 5.0, "before", "before", -50),
    ]
    dst_trips = [
        trip("2026-11", f"2026-11-01 {a}", f"2026-11-01 {b}", trip_distance=miles)
        for a, b, miles, *_ in cases
    ]
    dst_trips.append(trip(pickup="2026-11-01 01:30", dropoff=None))
    dst_trips = [{**row, "VendorID": i} for i, row in enumerate(dst_trips)]
    trips_df = create_trips_df(
        spark, [*make_typical_rides(1000, datetime(2024, 5, 1, 0, 30)), *dst_trips]
    )

    *resolved, null_dropoff = resolve_clocks(trips_df).orderBy("VendorID").collect()
    actual = [
        (row.pickup_side, row.dropoff_side, row.elapsed_seconds / 60)
        for row in resolved
    ]
    assert actual == [case[3:] for case in cases]
    assert [row.true_order for row in resolved] == 5 * ["forward"] + ["reversed"]
    assert [f"{row.standard_pickup:%H:%M}" for row in resolved[:4]] == [
        "00:50",
        "00:10",
        "23:50",
        "01:50",
    ]
    assert all(
        (row.standard_dropoff - row.standard_pickup).total_seconds()
        == row.elapsed_seconds
        for row in resolved
    )
    assert all(row.elapsed_confidence > 0.95 for row in resolved[:5])
    assert resolved[0].confidence > 0.95 and resolved[1].confidence == pytest.approx(
        2 / 3, abs=0.02
    )
    assert (
        null_dropoff.pickup_side,
        null_dropoff.dropoff_side,
        null_dropoff.true_order,
    ) == ("before", None, None)


def test_equal_timestamps_resolve_to_zero_duration_unless_distance_implies_an_hour(
    spark,
):
    start = datetime(2024, 5, 1, 1, 10)
    zero_duration = 20 * [trip(pickup=start, dropoff=start, trip_distance=0.3)]
    long_rides = [
        trip(
            pickup=start,
            dropoff=start + timedelta(minutes=50 + i % 21),
            trip_distance=20.0,
        )
        for i in range(400)
    ]
    dst_trips = [
        trip("2024-11", "2024-11-03 01:20", "2024-11-03 01:20", trip_distance=miles)
        for miles in (0.3, 2.0, 20.0)
    ]
    trips_df = create_trips_df(
        spark,
        [
            *make_typical_rides(1000, datetime(2024, 5, 1, 0, 30)),
            *zero_duration,
            *long_rides,
            *dst_trips,
        ],
    )

    resolved = resolve_clocks(trips_df).orderBy("trip_distance").collect()
    assert [row.true_order for row in resolved] == ["equal", "equal", "forward"]
    assert [row.elapsed_seconds for row in resolved] == [0, 0, 3600]
    assert (resolved[2].pickup_side, resolved[2].dropoff_side) == ("before", "after")
    assert all(row.order_confidence > 0.5 for row in resolved)


def test_clock_resolution_puts_dst_like_trips_in_forward_order(spark, sample):
    resolved = records(dst_clock_resolution(spark, sample))
    fallbacks = [
        row
        for row in resolved
        if row[PICKUP] and row[DROPOFF] and row[PICKUP].hour == row[DROPOFF].hour
    ]
    fallbacks = [
        row["true_order"] == "forward"
        for row in fallbacks
        if row[PICKUP] > row[DROPOFF]
    ]
    assert len(fallbacks) >= sum(
        row["flag_dst_fallback"] for row in flagged_records(sample)
    )
    assert sum(fallbacks) >= 0.9 * len(fallbacks)


def test_clock_resolution_covers_every_trip_in_an_ambiguous_hour(spark, awkward):
    def is_ambiguous(ts):
        return (
            ts is not None
            and (ts.month, ts.weekday(), ts.hour) == (11, 6, 1)
            and ts.day <= 7
        )

    confidences = [
        row.confidence for row in dst_clock_resolution(spark, awkward).collect()
    ]
    trips = flagged_records(awkward)
    assert len(confidences) == sum(
        is_ambiguous(row[PICKUP]) or is_ambiguous(row[DROPOFF]) for row in trips
    )
    assert all(0.25 <= confidence <= 1 for confidence in confidences)


@pytest.mark.parametrize(
    "query",
    [
        ratecode_imputation,
        null_pattern_model,
        unflagged_anomaly_scores,
        rule_candidates,
        dst_clock_resolution,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
