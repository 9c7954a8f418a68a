"""Tests that compare column expressions with pure Python reference implementations."""

import math
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support.builders import INF, NAN
from triplint.functions.file_names import file_month, file_year
from triplint.functions.logic import fingerprint
from triplint.functions.numbers import cents, rounded_percent
from triplint.functions.wall_clock import seconds_between
from triplint.runtime.frames import create_local_dataframe

batch_settings = settings(max_examples=8, deadline=None, database=None)

DIGITS_WITH_NOISE = "0123456789" * 4 + " +-.e\t٣"
FILE_NAMES = st.builds(
    "{}{}{}{}{}".format,
    st.sampled_from(["", "yellow_tripdata_", "é9"]),
    st.text(st.sampled_from(DIGITS_WITH_NOISE), min_size=3, max_size=4),
    st.sampled_from("---_"),
    st.text(st.sampled_from(DIGITS_WITH_NOISE), min_size=2, max_size=2),
    st.sampled_from(
        [".parquet", ".parquet", ".parquet", ".parquet\n", ".PARQUET", "xparquet"]
    ),
)


def evaluate(spark, rows, schema, *columns):
    return [
        tuple(row)
        for row in create_local_dataframe(spark, rows, schema)
        .select(*columns)
        .collect()
    ]


@batch_settings
@given(st.lists(FILE_NAMES, min_size=100, max_size=200))
@example(
    [
        "",
        "2021-13.parquet",
        "0000-01.parquet",
        "9999-12.parquet",
        "021-01.parquet",
        "2021-1 .parquet",
    ]
)
def test_parses_year_and_month_from_file_name_suffix(spark, names):
    def expected(name):
        match = re.search(r"([0-9]{4})-([0-9]{2})\.parquet\Z", name)
        if not match:
            return None, None
        year, month = map(int, match.groups())
        return year, year * 12 + month - 1 if 1 <= month <= 12 else None

    actual = evaluate(
        spark, zip(names), {"name": "string"}, file_year("name"), file_month("name")
    )
    assert actual == [expected(name) for name in names]


@batch_settings
@given(
    st.lists(
        st.floats(-1e9, 1e9) | st.integers(-9999, 9999).map(lambda n: n / 200),
        min_size=100,
        max_size=200,
    )
)
@example([0.125, -0.125, 0.0049999999999999994, 1.005, -0.0])
def test_cents_rounds_half_away_from_zero(spark, amounts):
    expected = [
        (int(Decimal(amount * 100).to_integral_value(ROUND_HALF_UP)),)
        for amount in amounts
    ]
    assert (
        evaluate(spark, zip(amounts), {"amount": "double"}, cents("amount")) == expected
    )


def test_cents_returns_null_for_invalid_amounts(spark):
    assert evaluate(
        spark, zip([None, NAN, INF, -INF, 1e300]), {"amount": "double"}, cents("amount")
    ) == 5 * [(None,)]


@batch_settings
@given(
    st.lists(
        st.lists(st.integers(1, 10**15), min_size=2, max_size=2).map(sorted),
        min_size=50,
        max_size=100,
    )
)
@example(
    [[numerator, 2_000_000] for numerator in range(0, 400)]
    + [[10**15 - 1, 2 * 10**15], [0, 0]]
)
def test_rounded_percent_is_exact_for_ties_and_large_counts(spark, pairs):
    def expected(numerator, denominator):
        return (
            math.floor(Fraction(10**6 * numerator, denominator) + Fraction(1, 2))
            / 10**4
            if denominator
            else None
        )

    actual = evaluate(
        spark,
        pairs,
        {"part": "bigint", "whole": "bigint"},
        rounded_percent("part", "whole", 4),
    )
    assert actual == [(expected(*pair),) for pair in pairs]


def test_seconds_between_uses_wall_clock_time_across_dst_transitions(spark):
    pairs = [
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 40, 0, 250_000)),
        (datetime(2024, 11, 3, 2, 30), datetime(2024, 11, 3, 0, 30)),
        (datetime(1, 1, 1), datetime(9999, 12, 31)),
    ]
    actual = evaluate(
        spark,
        pairs,
        {"a": "timestamp_ntz", "b": "timestamp_ntz"},
        seconds_between("a", "b"),
    )
    assert actual == [((end - start).total_seconds(),) for start, end in pairs]


def test_fingerprint_depends_on_null_position(spark):
    assert (
        len(
            set(
                evaluate(
                    spark,
                    [(None, 1), (1, None)],
                    {"a": "int", "b": "int"},
                    fingerprint("a", "b"),
                )
            )
        )
        == 2
    )
