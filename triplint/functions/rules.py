"""Data quality rules. Each produces a flag: a Boolean column that is never null.

Null handling varies by column: a null code is invalid, while a null amount or timestamp violates no rule.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields, replace
from datetime import date
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplint.columns import DROPOFF, NULL_PATTERN_COLUMNS, PICKUP
from triplint.functions.codes import (
    CODES,
    DROPOFF_ZONE,
    PASSENGERS,
    PICKUP_ZONE,
    RATE_CODE,
    VENDOR,
    CodeColumn,
)
from triplint.functions.logic import all_of, any_of, true_labels
from triplint.functions.wall_clock import reversed_within_repeated_hour

# Daylight saving time (DST) fallback dates. The list is explicit so that reversed trips in an unlisted year are
# never attributed to DST; the dst_calendar_gaps report shows when it needs another entry.
FALLBACK_DATES = ("2021-11-07", "2022-11-06", "2023-11-05", "2024-11-03", "2025-11-02")

# A trip is "flagged" if it violates any of these rules.
MAIN_RULES = (
    "negative_money",
    "null_pattern",
    "invalid_vendor_id",
    "invalid_passenger_count",
    "invalid_ratecode_id",
    "invalid_location_id",
    "equal_time",
    "reverse_time",
)
MAIN_FLAGS = tuple(f"flag_{rule}" for rule in MAIN_RULES)

# Subcategories of the main rules. They do not flag any additional trips.
DETAIL_FLAGS = (
    PICKUP_ZONE.flag,
    DROPOFF_ZONE.flag,
    "flag_dst_fallback",
    "flag_reverse_time_non_dst",
)

ALL_FLAGS = (*MAIN_FLAGS, *DETAIL_FLAGS, "flag_any")


@dataclass(frozen=True)
class RuleSet:
    """Rule configuration that changes over time: the valid codes and the DST fallback dates."""

    vendors: Sequence[int] = VENDOR.valid
    passenger_counts: Sequence[int] = PASSENGERS.valid
    rate_codes: Sequence[int] = RATE_CODE.valid
    zones: Sequence[int] = PICKUP_ZONE.valid
    fallback_dates: Sequence[str] = FALLBACK_DATES

    def __post_init__(self) -> None:
        """Normalize, deduplicate and sort each field so that equivalent rule sets compare equal."""
        for field in fields(self):
            normalize = (
                (lambda value: str(date.fromisoformat(str(value))))
                if field.name == "fallback_dates"
                else int
            )
            object.__setattr__(
                self,
                field.name,
                tuple(sorted(set(map(normalize, getattr(self, field.name))))),
            )

    @property
    def codes(self) -> list[CodeColumn]:
        """The five code columns with their valid values under these rules."""
        valid_values = (
            self.vendors,
            self.passenger_counts,
            self.rate_codes,
            self.zones,
            self.zones,
        )
        return [
            replace(code, valid=values) for code, values in zip(CODES, valid_values)
        ]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "RuleSet":
        """Parse a rule set from a JSON object. Omitted fields keep their defaults."""
        return cls(**json.loads(text))


DEFAULT_RULES = RuleSet()


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def has_null_pattern() -> Column:
    """Check whether rate code, passenger count and store-and-forward flag are all null. NaN and '' are not null."""
    return all_of(F.isnull(name) for name in NULL_PATTERN_COLUMNS)


def is_dst_fallback(fallback_dates: Sequence[str] = FALLBACK_DATES) -> Column:
    """Check whether a trip is reversed within the repeated hour on the fallback date of its file's year. May be null.

    Dates are expressed as plain range predicates on the pickup time so that a filter can skip row groups.
    """
    pickup = F.col(PICKUP)
    day_starts = (F.lit(day).cast("timestamp_ntz") for day in fallback_dates)
    on_fallback_date = any_of(
        (pickup >= start) & (pickup < start + F.expr("INTERVAL 1 DAY"))
        for start in day_starts
    )
    return (
        reversed_within_repeated_hour()
        & on_fallback_date
        & (F.year(PICKUP) == F.col("year"))
    )


@cache
def measured_flags(rules: RuleSet) -> dict[str, Column]:
    """Build the flags computed directly from trip columns. Cached because nearly every job needs them."""
    return {
        "flag_negative_money": holds(
            (F.col("fare_amount") < 0) | (F.col("total_amount") < 0)
        ),
        "flag_null_pattern": has_null_pattern(),
        **{code.flag: ~code.is_valid(F.col(code.name)) for code in rules.codes},
        "flag_equal_time": holds(F.col(PICKUP) == F.col(DROPOFF)),
        "flag_reverse_time": holds(F.col(PICKUP) > F.col(DROPOFF)),
        "flag_dst_fallback": holds(is_dst_fallback(rules.fallback_dates)),
    }


@cache
def derived_flags() -> dict[str, Column]:
    """Build the flags derived from the ``measured_flags`` columns."""
    derived = {
        "flag_reverse_time_non_dst": F.col("flag_reverse_time")
        & ~F.col("flag_dst_fallback"),
        "flag_invalid_location_id": F.col(PICKUP_ZONE.flag) | F.col(DROPOFF_ZONE.flag),
    }
    return {
        **derived,
        "flag_any": any_of(derived.get(flag, F.col(flag)) for flag in MAIN_FLAGS),
    }


def broken_rules() -> Column:
    """Return the names of the main rules that a flagged row violates, in rule order."""
    return true_labels(
        {rule: F.col(flag) for rule, flag in zip(MAIN_RULES, MAIN_FLAGS)}
    )
