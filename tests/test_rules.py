"""Test the edge cases of each rule and how code columns are stored in the flagged dataset."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.builders import INF, NAN, trip, create_trips_df
from tests.support.results import records
from triplint import add_flags, to_flagged_dataset
from triplint.functions.codes import CODES
from triplint.functions.rules import ALL_FLAGS, MAIN_FLAGS
from triplint.runtime.session import session_setting

NULL_PATTERN_VALUES = {
    "RatecodeID": None,
    "passenger_count": None,
    "store_and_fwd_flag": None,
}
FALLBACK_2024 = {"pickup": "2024-11-03 01:50", "dropoff": "2024-11-03 01:10"}
FALLBACK_2026 = {"pickup": "2026-11-01 01:50", "dropoff": "2026-11-01 01:10"}

# Each case pairs overrides to a valid trip with the expected flags.
CASES = [
    ({"fare_amount": 0.0, "total_amount": -0.0}, ""),
    ({"fare_amount": None, "total_amount": -1.0}, "negative_money"),
    ({"fare_amount": -INF}, "negative_money"),
    ({"fare_amount": None, "total_amount": NAN}, ""),
    (NULL_PATTERN_VALUES, "null_pattern invalid_passenger_count invalid_ratecode_id"),
    (
        {**NULL_PATTERN_VALUES, "store_and_fwd_flag": ""},
        "invalid_passenger_count invalid_ratecode_id",
    ),
    (
        {**NULL_PATTERN_VALUES, "passenger_count": NAN},
        "invalid_passenger_count invalid_ratecode_id",
    ),
    ({"VendorID": 5}, "invalid_vendor_id"),
    ({"VendorID": None}, "invalid_vendor_id"),
    (
        {"VendorID": 7, "RatecodeID": 99, "passenger_count": 6.0, "PULocationID": 264},
        "",
    ),
    ({"passenger_count": 0.0}, "invalid_passenger_count"),
    ({"passenger_count": 7.0}, "invalid_passenger_count"),
    ({"passenger_count": 2.7}, "invalid_passenger_count"),
    ({"RatecodeID": 7}, "invalid_ratecode_id"),
    ({"RatecodeID": 1.5}, "invalid_ratecode_id"),
    ({"PULocationID": 2**32 + 1}, "invalid_pu_location_id invalid_location_id"),
    (
        {"PULocationID": None, "DOLocationID": 266},
        "invalid_pu_location_id invalid_do_location_id invalid_location_id",
    ),
    ({"dropoff": "2024-05-01 10:00"}, "equal_time"),
    ({"dropoff": None}, ""),
    ({"pickup": None, "dropoff": None}, ""),
    ({"dropoff": "2024-05-01 09:59:59.999999"}, "reverse_time reverse_time_non_dst"),
    ({"pickup": "2024-03-10 02:30", "dropoff": "2024-03-10 03:10"}, ""),
    (
        {"pickup": "2024-11-03 01:59:59", "dropoff": "2024-11-03 01:00"},
        "reverse_time dst_fallback",
    ),
    (
        {"pickup": "2024-11-03 02:00", "dropoff": "2024-11-03 01:10"},
        "reverse_time reverse_time_non_dst",
    ),
    (
        {"pickup": "2024-11-03 01:50", "dropoff": "2024-11-02 01:10"},
        "reverse_time reverse_time_non_dst",
    ),
    ({"pickup": "2024-11-03 01:10", "dropoff": "2024-11-03 01:50"}, ""),
    ({"month": "2025-01", **FALLBACK_2024}, "reverse_time reverse_time_non_dst"),
    ({"month": "2026-11", **FALLBACK_2026}, "reverse_time reverse_time_non_dst"),
    ({"month": "latest", **FALLBACK_2024}, "reverse_time reverse_time_non_dst"),
]


@pytest.mark.parametrize(
    "setting",
    [
        ("spark.sql.session.timeZone", "UTC"),
        ("spark.sql.session.timeZone", "America/New_York"),
        ("spark.sql.session.timeZone", "Asia/Kathmandu"),
        ("spark.sql.ansi.enabled", "false"),
    ],
)
def test_flags_for_rule_edge_cases(spark, setting):
    with session_setting(spark, *setting):
        rows = records(
            add_flags(
                create_trips_df(spark, [trip(**overrides) for overrides, _ in CASES])
            )
        )
    for row, (overrides, rules) in zip(rows, CASES, strict=True):
        expected = {f"flag_{rule}" for rule in rules.split()} | (
            {"flag_any"} if rules else set()
        )
        assert {flag: row[flag] for flag in ALL_FLAGS} == {
            flag: flag in expected for flag in ALL_FLAGS
        }, overrides


@pytest.mark.parametrize(
    "column, cases",
    [
        (
            "passenger_count",
            [
                (3.0, None, 3),
                (2.7, 2.7, 2),
                (-0.5, -0.5, 0),
                (255.5, 255.5, 255),
                (NAN, NAN, None),
            ],
        ),
        ("RatecodeID", [(99, None, 99), (256, 256.0, None), (INF, INF, None)]),
        ("VendorID", [(2, None, 2), (5, 5.0, 5), (-1, -1.0, None), (None, None, None)]),
        (
            "DOLocationID",
            [(265, None, 265), (65535, 65535.0, 65535), (65536, 65536.0, None)],
        ),
    ],
)
def test_evidence_columns_preserve_raw_values_after_downcast(spark, column, cases):
    flagged_df = to_flagged_dataset(
        create_trips_df(spark, [trip(**{column: raw}) for raw, _, _ in cases])
    )
    actual = [
        tuple(row)
        for row in flagged_df.select(f"raw_invalid_{column}", column).collect()
    ]
    assert repr(actual) == repr([case[1:] for case in cases])


ANY_NUMBER = st.none() | st.floats() | st.integers(0, 8).map(float)
ANY_ID = st.none() | st.integers(-(2**63), 2**63 - 1) | st.integers(0, 8)
AROUND_FALLBACK = st.none() | st.datetimes(
    datetime(2024, 11, 3, 0, 50), datetime(2024, 11, 3, 2, 10)
)
ANY_TRIP = st.builds(
    trip,
    month=st.sampled_from(["2024-11", "2025-01", "latest"]),
    pickup=AROUND_FALLBACK,
    dropoff=AROUND_FALLBACK,
    store_and_fwd_flag=st.sampled_from([None, "", "N"]),
    **dict.fromkeys(("VendorID", "PULocationID", "DOLocationID"), ANY_ID),
    **dict.fromkeys(
        ("passenger_count", "RatecodeID", "fare_amount", "total_amount"), ANY_NUMBER
    ),
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(ANY_TRIP, min_size=20, max_size=40))
def test_invariants_hold_for_arbitrary_trips(spark, trips):
    rows = records(to_flagged_dataset(create_trips_df(spark, trips)))
    assert len(rows) == len(trips)
    for row in rows:
        assert None not in [row[flag] for flag in ALL_FLAGS]
        assert row["flag_any"] == any(row[flag] for flag in MAIN_FLAGS)
        assert (
            row["flag_reverse_time"]
            == row["flag_dst_fallback"] + row["flag_reverse_time_non_dst"]
        )
        for code in CODES:
            assert row[code.flag] or (
                row[code.evidence] is None and row[code.name] in code.valid
            )
