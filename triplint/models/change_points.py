"""Detect data quality change points by binary segmentation of the daily flag rate."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.columns import PICKUP
from triplint.functions.numbers import percent
from triplint.functions.wall_clock import day_of, in_file_month
from triplint.operators.counting import count_flagged
from triplint.runtime.frames import create_local_dataframe
from triplint.sources.delivery import read_trips

MAX_CHANGE_POINTS = 12


def count_trips_by_day(trips: DataFrame) -> DataFrame:
    """Count ``rows`` and ``flagged`` per pickup ``day``, excluding pickups outside their file's month."""
    per_file = count_flagged(trips, "file", day_of(PICKUP).alias("day")).withColumn(
        "in_month", in_file_month("day")
    )
    totals = (
        F.expr(f"sum({name}) FILTER (WHERE in_month) AS {name}")
        for name in ("rows", "flagged")
    )
    return per_file.groupBy("day").agg(*totals).where("rows > 0")


def segment_days(trips: DataFrame, max_cuts: int = MAX_CHANGE_POINTS) -> DataFrame:
    """Segment pickup dates into periods with a stable flag rate. Pickups outside their file's month are ignored.

    Spark aggregates the trips to one row per day. The result has at most 366 rows per year regardless of trip
    volume, so the change point search runs on the driver.
    """
    days = sorted(
        count_trips_by_day(trips).withColumn("day", F.unix_date("day")).collect()
    )
    cum_rows = [0, *accumulate(day.rows for day in days)]
    cum_flagged = [0, *accumulate(day.flagged for day in days)]

    segments = [
        (
            days[start].day,
            days[end - 1].day,
            cum_rows[end] - cum_rows[start],
            cum_flagged[end] - cum_flagged[start],
        )
        for start, end in pairwise(
            _find_segment_boundaries(cum_rows, cum_flagged, max_cuts)
        )
    ]
    column_types = {
        "first_day": "int",
        "last_day": "int",
        "rows": "bigint",
        "flagged": "bigint",
    }
    date_columns = {
        name: F.date_from_unix_date(name) for name in ("first_day", "last_day")
    }
    periods = create_local_dataframe(
        trips.sparkSession, segments, column_types
    ).withColumns(date_columns)
    return periods.withColumn("flagged_pct", percent("flagged", "rows"))


def _find_segment_boundaries(
    cum_rows: Sequence[int], cum_flagged: Sequence[int], max_cuts: int
) -> list[int]:
    """Return segment boundaries as indexes into the cumulative counts, greedily choosing the highest-gain split."""

    def score_splits(start: int, end: int) -> Iterator[tuple[Fraction, int]]:
        """Yield each split's gain (reduction in squared error) and index. Exact fractions keep ties free of rounding."""
        for split in range(start + 1, end):
            n_left = cum_rows[split] - cum_rows[start]
            n_right = cum_rows[end] - cum_rows[split]
            contrast = (cum_flagged[split] - cum_flagged[start]) * n_right - (
                cum_flagged[end] - cum_flagged[split]
            ) * n_left
            yield Fraction(contrast**2, n_left * n_right * (n_left + n_right)), split

    boundaries = sorted({0, len(cum_rows) - 1})
    for _ in range(max_cuts):
        candidates = (
            candidate
            for segment in pairwise(boundaries)
            for candidate in score_splits(*segment)
        )
        gain, split = max(
            candidates, key=lambda candidate: candidate[0], default=(0, 0)
        )
        if gain == 0:
            break
        boundaries = sorted([*boundaries, split])
    return boundaries


def flag_rate_change_points(spark: SparkSession, location: str) -> DataFrame:
    """Return up to 13 periods with a stable flag rate. Their boundaries mark changes in data quality."""
    return segment_days(read_trips(spark, location))
