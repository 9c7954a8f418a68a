"""Find a small set of data slices that explain the flagged trips, using greedy search."""

from functools import cache
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.columns import PICKUP
from triplint.functions.logic import all_of, stack_rows
from triplint.functions.numbers import total
from triplint.operators.counting import count_flagged, roll_up_to_years, sums
from triplint.runtime.frames import create_local_dataframe
from triplint.runtime.shared_folder import checkpointed
from triplint.sources.delivery import read_trips

MAX_STEPS = 8

# The dimensions of a slice, in label order.
DIMENSIONS = ("year", "vendor", "hour", "zone")

_RESULT_TYPES = {
    "step": "int",
    "label": "string",
    "rows": "bigint",
    "flagged": "bigint",
    "score": "double",
}


def _count_cells(trips: DataFrame) -> DataFrame:
    """Count ``rows`` and ``flagged`` per cell, where a cell is one combination of all dimensions."""
    keys = (
        F.expr("VendorID AS vendor"),
        F.hour(PICKUP).alias("hour"),
        F.expr("PULocationID AS zone"),
    )
    return roll_up_to_years(
        count_flagged(trips, "file", *keys), "vendor", "hour", "zone"
    )


@cache
def _explode_slice_keys() -> Column:
    """Build a generator column with one row per grouping set of one or two dimensions, with the others null."""
    grouping_sets = (
        grouping_set
        for size in (1, 2)
        for grouping_set in combinations(DIMENSIONS, size)
    )
    return stack_rows(
        {
            **{
                name: F.col(name) if name in grouping_set else F.lit(None)
                for name in DIMENSIONS
            },
            "has_values": all_of(map(F.isnotnull, grouping_set)),
        }
        for grouping_set in grouping_sets
    )


def _slice_memberships(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per slice containing it, excluding slices defined by a null value."""
    return (
        cells.select(_explode_slice_keys(), "rows", "flagged")
        .where("has_values")
        .drop("has_values")
    )


def _aggregate_slices(memberships: DataFrame) -> DataFrame:
    return (
        memberships.groupBy(*DIMENSIONS).agg(*sums("rows", "flagged")).where("rows > 0")
    )


def find_root_cause_slices(trips: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """Repeatedly select the highest-scoring slice and exclude its trips from later steps.

    The score is the slice's flag rate minus that of all remaining trips, times the square root of its size. Trips are
    scanned once and aggregated into cells. Each step subtracts the cells already covered from the slice totals, and
    collects only the top slice to the driver.
    """
    cells = checkpointed(_count_cells(trips))
    slices = checkpointed(_aggregate_slices(_slice_memberships(cells)))
    remaining_rows, remaining_flagged = cells.agg(
        total("rows"), total("flagged")
    ).first()
    negated_cells = cells.selectExpr(
        *DIMENSIONS, "-rows AS rows", "-flagged AS flagged"
    )
    label = F.concat_ws(
        "&", *(F.expr(f"concat('{name}=', {name})") for name in DIMENSIONS)
    )

    selected_slices, is_covered = [], F.lit(False)
    while len(selected_slices) < max_steps and remaining_flagged:
        remaining_slices = _aggregate_slices(
            slices.union(_slice_memberships(negated_cells.where(is_covered)))
        )
        score = (
            F.expr("flagged / rows") - remaining_flagged / remaining_rows
        ) * F.sqrt("rows")
        best = (
            remaining_slices.withColumns({"label": label, "score": score})
            .orderBy(F.desc("score"), "label")
            .first()
        )
        if best is None or best.score <= 0:
            break
        selected_slices.append(
            (len(selected_slices) + 1, best.label, best.rows, best.flagged, best.score)
        )
        is_covered |= all_of(
            F.col(name) == best[name] for name in DIMENSIONS if best[name] is not None
        )
        remaining_rows = remaining_rows - best.rows
        remaining_flagged = remaining_flagged - best.flagged
    return create_local_dataframe(trips.sparkSession, selected_slices, _RESULT_TYPES)


def root_cause_slices(spark: SparkSession, location: str) -> DataFrame:
    """Return up to eight slices by year, vendor, hour and pickup zone, each explaining flags not already covered."""
    return find_root_cause_slices(read_trips(spark, location))
