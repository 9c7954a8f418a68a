"""Reproducible random sampling.

Both samplers hash the optional ``row_key`` from ``read_trips``. It depends on a row's storage location rather than its
values, so duplicate trips are sampled independently and a rerun on any cluster selects the same rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplint.columns import REQUIRED_COLUMNS
from triplint.functions.rules import MAIN_FLAGS, MAIN_RULES
from triplint.operators.counting import flag_counts, roll_up_to_years
from triplint.operators.flagging import add_flags
from triplint.sources.delivery import read_trips
from triplint.sources.layouts import ROW_KEY

# Critical z-value for a two-sided 95% confidence interval.
_Z_95 = 1.96

# With 2 * size + _OVERSAMPLE_ROWS expected candidates, the probability of getting too few is below 1e-40.
_OVERSAMPLE_ROWS = 200


def _uniform(seed: int, *salt_cols: str) -> Column:
    """Return a deterministic, uniformly distributed value between 0 and 1 for each row."""
    return F.xxhash64(F.lit(seed), ROW_KEY, *salt_cols) / 2.0**64 + 0.5


def sample_per_rule(keyed_trips: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a stratified sample, without replacement, of up to ``size`` trips per year and violated rule.

    Each trip in a stratum gets a random sort key, and the lowest keys are selected. Candidates are prefiltered with a
    threshold based on the stratum size, so only a few hundred trips per stratum are shuffled and sorted (Meng,
    "Scalable Simple Random Sampling and Stratified Sampling", 2013).
    """
    flagged = add_flags(keyed_trips).withColumnsRenamed(
        dict(zip(MAIN_FLAGS, MAIN_RULES))
    )
    counts = roll_up_to_years(flagged.groupBy("file").agg(*flag_counts(MAIN_RULES)))
    strata = counts.unpivot(
        F.col("year").alias("stratum_year"),
        list(MAIN_RULES),
        "stratum_rule",
        "stratum_rows",
    )

    columns = ("file", *REQUIRED_COLUMNS)
    checks = flagged.where("flag_any").unpivot(
        ["year", ROW_KEY, *columns], list(MAIN_RULES), "rule", "broken"
    )
    # Safe to broadcast: the strata are bounded by eight rules per four-digit year.
    failed = checks.where("broken").join(
        F.broadcast(strata), F.expr("year <=> stratum_year AND rule = stratum_rule")
    )
    candidates = failed.withColumn("ticket", _uniform(seed, "rule")).where(
        F.col("ticket") * F.col("stratum_rows") <= 2 * size + _OVERSAMPLE_ROWS
    )
    rank = F.row_number().over(
        Window.partitionBy("year", "rule").orderBy("ticket", *columns)
    )
    return candidates.select(
        "year", "rule", rank.alias("draw"), "stratum_rows", *columns
    ).where(F.col("draw") <= size)


def estimate_flagged_share(
    keyed_trips: DataFrame, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Estimate each year's flagged percentage from a Bernoulli sample, with its 95% margin of error."""
    trips = add_flags(keyed_trips).withColumn("drawn", _uniform(seed) < fraction)
    per_file = trips.groupBy("file").agg(
        F.count("*").alias("rows"),
        F.count_if("drawn").alias("sample_rows"),
        F.expr("count_if(drawn AND flag_any) AS hits"),
    )
    per_year = roll_up_to_years(per_file).withColumn(
        "share", F.try_divide("hits", "sample_rows")
    )
    margin = F.expr("100 * sqrt(try_divide(share * (1 - share), sample_rows))") * _Z_95
    return per_year.withColumns(
        {"estimated_pct": F.col("share") * 100, "margin_pct": margin}
    ).drop("hits", "share")


def review_sample(spark: SparkSession, location: str) -> DataFrame:
    """Sample up to 20 flagged trips per year and rule for manual review."""
    return sample_per_rule(read_trips(spark, location, row_key=True))


def sampled_audit(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each year's flagged percentage from a 5% sample of trips."""
    return estimate_flagged_share(read_trips(spark, location, row_key=True))
