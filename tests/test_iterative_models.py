"""Tests for models with exact solutions, compared against brute-force, row-level reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support.builders import INF, trip, create_trips_df
from tests.support.results import assert_same_table, flagged_records
from triplint.columns import PICKUP
from triplint.models.change_points import flag_rate_change_points, segment_days
from triplint.models.root_causes import find_root_cause_slices, root_cause_slices
from triplint.models.speed_limits import clip_speeds, speed_limits_by_clipping
from triplint.models.tariff import audit_fares, fare_model
from triplint.runtime.frames import create_local_dataframe


@pytest.fixture(params=["awkward", "small_sample", "empty"])
def location(request):
    return request.getfixturevalue(request.param)


def assert_rows(df, expected):
    assert_same_table(
        df, create_local_dataframe(df.sparkSession, expected, dict(df.dtypes))
    )


def make_ride(miles, minutes, **overrides):
    start = datetime(2024, 5, 1, 10)
    return trip(
        pickup=start,
        dropoff=start + timedelta(minutes=minutes),
        trip_distance=miles,
        **overrides,
    )


def test_change_points_match_reference(spark, location):
    flags_by_day = defaultdict(list)
    for row in flagged_records(location):
        if row[PICKUP] and row["file"].endswith(f"{row[PICKUP]:%Y-%m}.parquet"):
            flags_by_day[row[PICKUP].date()].append(row["flag_any"])
    days = sorted(flags_by_day)
    row_counts, flagged_counts = (
        [aggregate(flags_by_day[day]) for day in days] for aggregate in (len, sum)
    )

    def gain(start, cut, end):
        a = sum(row_counts[start:cut])
        b = sum(row_counts[cut:end])
        return (
            a
            * b
            / (a + b)
            * (sum(flagged_counts[start:cut]) / a - sum(flagged_counts[cut:end]) / b)
            ** 2
        )

    bounds = sorted({0, len(days)})
    for _ in range(12 if days else 0):
        candidates = [
            (-gain(start, cut, end), cut)
            for start, end in pairwise(bounds)
            for cut in range(start + 1, end)
        ]
        bounds = sorted([*bounds, min(candidates)[1]])
    segments = [
        (days[i], days[j - 1], sum(row_counts[i:j]), sum(flagged_counts[i:j]))
        for i, j in pairwise(bounds)
    ]
    assert_rows(
        flag_rate_change_points(spark, location),
        [(*row, 100 * row[3] / row[2]) for row in segments],
    )


def test_change_points_break_ties_by_earliest_day_and_stop_without_gain(spark):
    vendors = enumerate([1, 1, 3, 1, 1], start=1)
    trips_df = create_trips_df(
        spark,
        [
            trip(pickup=f"2024-05-0{day}", dropoff=None, VendorID=v)
            for day, v in vendors
        ],
    )
    assert [
        row.first_day.day for row in segment_days(trips_df, max_cuts=1).collect()
    ] == [1, 3]
    assert [row.first_day.day for row in segment_days(trips_df).collect()] == [1, 3, 4]


def test_root_cause_slices_match_reference(spark, location):
    def get_slice_labels(row):
        hour = row[PICKUP] and row[PICKUP].hour
        dimensions = {
            "year": row["year"],
            "vendor": row["VendorID"],
            "hour": hour,
            "zone": row["PULocationID"],
        }
        terms = [
            f"{name}={value}" for name, value in dimensions.items() if value is not None
        ]
        return {*terms, *map("&".join, combinations(terms, 2))}

    remaining, expected = [
        (get_slice_labels(row), row["flag_any"]) for row in flagged_records(location)
    ], []
    while remaining and len(expected) < 8:
        base_rate = sum(flag for _, flag in remaining) / len(remaining)
        totals = Counter(label for slices, _ in remaining for label in slices)
        flagged = Counter(
            label for slices, flag in remaining if flag for label in slices
        )
        loss, label = min(
            (-(flagged[label] / n - base_rate) * math.sqrt(n), label)
            for label, n in totals.items()
        )
        expected.append(
            (len(expected) + 1, label, totals[label], flagged[label], -loss)
        )
        remaining = [entry for entry in remaining if label not in entry[0]]
    assert_rows(root_cause_slices(spark, location), expected)


def test_root_causes_break_ties_by_label_and_stop_when_no_slice_exceeds_base_rate(
    spark,
):
    evenly_flagged = [trip(), trip(passenger_count=0.0)]
    trips_df = create_trips_df(
        spark, [*evenly_flagged, trip(VendorID=3, PULocationID=None)]
    )
    assert [row.label for row in find_root_cause_slices(trips_df).collect()] == [
        "vendor=3"
    ]


@pytest.mark.parametrize("absurd", [1e200, 1e308])
def test_sigma_clipping_handles_extreme_distance(spark, absurd):
    miles = [*(2 + i / 100 for i in range(50)), 500.0, absurd]
    zone_stats = clip_speeds(
        create_trips_df(spark, [trip(trip_distance=distance) for distance in miles])
    ).first()
    assert (zone_stats.set_aside, zone_stats.rounds, zone_stats.max_mph) == (
        2,
        2,
        pytest.approx(2.49 * 6),
    )


def test_speed_limits_match_reference(spark, location):
    speeds_by_zone = defaultdict(list)
    for row in flagged_records(location):
        if (
            not row["flag_any"]
            and row["seconds"]
            and 0 < (row["trip_distance"] or 0) < INF
        ):
            speeds_by_zone[row["PULocationID"]].append(
                row["trip_distance"] / (row["seconds"] / 3600)
            )

    expected = []
    for zone, speeds in speeds_by_zone.items():
        inliers, rounds = np.array(speeds), 0
        while (
            rounds < 10
            and (
                outlier_mask := np.abs(inliers - inliers.mean()) > 3 * inliers.std()
            ).any()
        ):
            inliers = inliers[~outlier_mask]
            rounds = rounds + 1
        expected.append(
            (
                zone,
                len(speeds),
                len(speeds) - len(inliers),
                rounds,
                inliers.min(),
                inliers.mean(),
                inliers.max(),
            )
        )
    assert_rows(speed_limits_by_clipping(spark, location), expected)


def test_sigma_clipping_edge_cases(spark):
    identical = 30 * [make_ride(0.1, 7, PULocationID=1)]
    at_threshold = 9 * [make_ride(1.1, 60, PULocationID=2)] + [
        make_ride(7.7, 60, PULocationID=2)
    ]
    non_converging = [
        make_ride(miles, 60, PULocationID=3)
        for miles in 30 * [1.0] + [100.0**n for n in range(1, 13)]
    ]
    limits_df = clip_speeds(
        create_trips_df(spark, identical + at_threshold + non_converging)
    )
    assert [row[:4] for row in limits_df.collect()] == [
        (1, 30, 0, 0),
        (2, 10, 0, 0),
        (3, 42, 10, 10),
    ]


def test_fare_model_matches_reference(spark, location):
    samples_by_year = defaultdict(list)
    for row in flagged_records(location):
        miles = row["trip_distance"] or 0
        minutes = (row["seconds"] or 0) / 60
        fare = row["fare_amount"] or 0
        in_range = 0 < miles <= 100 and 0 < minutes <= 180 and 0 < fare <= 500
        if in_range and not row["flag_any"] and row["RatecodeID"] == 1:
            samples_by_year[row["year"]].append((1, miles, minutes, fare))

    expected = []
    for year, samples in samples_by_year.items():
        features = np.array(samples)[:, :3]
        fares = np.array(samples)[:, 3]
        coefficients = np.linalg.lstsq(features, fares, rcond=None)[0]
        abs_residuals = np.abs(fares - features @ coefficients)
        rmse = np.sqrt(np.mean(abs_residuals**2))
        expected.append(
            (
                year,
                len(samples),
                *coefficients,
                rmse,
                int((abs_residuals > max(3 * rmse, 0.01)).sum()),
            )
        )
    assert_rows(fare_model(spark, location), expected)


def test_fare_model_is_exact_on_noiseless_data_and_null_if_rank_deficient(spark):
    rides = {
        "2021-01": [(n / 10, n * n % 17 + 1) for n in range(1, 40)],
        "2022-01": [(n / 10, 3 * n) for n in range(1, 40)],
        "2023-01": [(0.7, n) for n in range(1, 40)],
        "2024-01": [(1.0, 5), (2.3, 6)],
    }
    rows = [
        make_ride(x, z, month=month, fare_amount=3 + 2.5 * x + 0.4 * z)
        for month in rides
        for x, z in rides[month]
    ]
    null_fit = 5 * [None]
    expected = [
        (2021, 39, 3.0, 2.5, 0.4, 0.0, 0),
        (2022, 39, *null_fit),
        (2023, 39, *null_fit),
        (2024, 2, *null_fit),
    ]
    assert_rows(audit_fares(create_trips_df(spark, rows)), expected)
