"""Overlap analysis of the eight main rules.

Trips are counted per combination of violated rules (at most 256 combinations), and each report is derived
from those counts.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.functions.numbers import percent
from triplint.functions.rules import MAIN_FLAGS, MAIN_RULES, broken_rules
from triplint.operators.counting import count_rows, file_to_year, sums
from triplint.operators.flagging import add_flags
from triplint.sources.delivery import read_trips


def _count_rows_where(condition: str, alias: str) -> Column:
    return F.expr(f"coalesce(sum(rows) FILTER (WHERE {condition}), 0) AS {alias}")


def count_rule_combinations(trips: DataFrame) -> DataFrame:
    """Count trips per exact combination of violated rules, with the first and last file in which it occurs."""
    # Group by file first so the trips use a hash aggregate; min() on a string column would force a sort aggregate.
    per_file = count_rows(add_flags(trips), "file", *MAIN_FLAGS)
    per_combination = per_file.groupBy(broken_rules().alias("rules")).agg(
        *sums("rows"),
        F.min("file").alias("first_file"),
        F.max("file").alias("last_file"),
    )
    return per_combination.select(
        F.expr("IF(size(rules) = 0, 'clean', array_join(rules, '+')) AS combination"),
        F.size("rules").alias("n_rules"),
        "rows",
        percent("rows", per_file.select(F.sum("rows")).scalar()).alias(
            "pct_of_dataset"
        ),
        "first_file",
        "last_file",
    )


def measure_overlap(trips: DataFrame) -> DataFrame:
    """For each of the 28 rule pairs, count the trips violating each rule and both, with Jaccard index and lift."""
    pairs = list(combinations(MAIN_RULES, 2))
    totals = count_rows(add_flags(trips), *MAIN_FLAGS).agg(
        _count_rows_where("true", "trips"),
        *(_count_rows_where(f"flag_{rule}", rule) for rule in MAIN_RULES),
        *(
            _count_rows_where(f"flag_{a} AND flag_{b}", f"{a}_and_{b}")
            for a, b in pairs
        ),
    )
    values = ", ".join(f"'{a}', '{b}', {a}, {b}, {a}_and_{b}" for a, b in pairs)
    counts = totals.selectExpr(
        "trips",
        f"stack({len(pairs)}, {values}) AS (rule_a, rule_b, rows_a, rows_b, rows_both)",
    )
    return counts.selectExpr(
        "* EXCEPT (trips)",
        "try_divide(rows_both, rows_a + rows_b - rows_both) AS jaccard",
        "try_divide(double(rows_both) * trips, double(rows_a) * rows_b) AS lift",
    )


def measure_marginal_impact(trips: DataFrame) -> DataFrame:
    """Per year and rule, count the trips that violate it, violate only it, and would still be flagged without it."""
    counts = file_to_year(count_rows(add_flags(trips), "file", *MAIN_FLAGS)).withColumn(
        "rules", broken_rules()
    )
    impact = (
        counts.withColumn("rule", F.explode(F.lit(list(MAIN_RULES))))
        .groupBy("year", "rule")
        .agg(
            _count_rows_where("array_contains(rules, rule)", "rule_rows"),
            _count_rows_where("rules = array(rule)", "sole_rows"),
            _count_rows_where("size(array_remove(rules, rule)) > 0", "flagged_without"),
            F.sum("rows").alias("trips"),
        )
    )
    return impact.withColumn(
        "flagged_pct_without", percent("flagged_without", "trips")
    ).drop("trips")


def flag_combinations(spark: SparkSession, location: str) -> DataFrame:
    """Break overlapping issue categories into mutually exclusive combinations, so each trip is counted once."""
    return count_rule_combinations(read_trips(spark, location))


def flag_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Report the co-occurrence of each pair of rules, which may indicate a common root cause."""
    return measure_overlap(read_trips(spark, location))


def rule_marginal_impact(spark: SparkSession, location: str) -> DataFrame:
    """Report the yearly flagged percentage with each rule disabled in turn."""
    return measure_marginal_impact(read_trips(spark, location))
