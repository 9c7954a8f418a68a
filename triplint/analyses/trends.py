"""Data quality trends. Trips are pre-aggregated by day or month, which bounds the size of every window partition."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplint.columns import PICKUP
from triplint.functions.file_names import month_label
from triplint.functions.numbers import percent
from triplint.functions.rules import MAIN_RULES
from triplint.functions.wall_clock import day_of
from triplint.operators.counting import count_flagged, count_rows, sums, with_real_month
from triplint.operators.flagging import add_flags
from triplint.sources.delivery import read_trips

# One-sided z-score threshold, exceeded by chance on about one day in 2,000.
SPIKE_Z_SCORE = 3.29
BASELINE_DAYS = 28

FARE_BIN_WIDTH = 5
FARE_BINS_END = 100

# Bins 0, 1, ... have equal width, and the last is an overflow bin. Two extra bins hold negative and unknown fares.
_UNKNOWN_BIN = -2
_NEGATIVE_BIN = -1
_LAST_BIN = FARE_BINS_END // FARE_BIN_WIDTH


def compute_monthly_trend(trips: DataFrame) -> DataFrame:
    """Compute the flagged percentage per file month, with MoM and YoY changes and the trailing 12-month percentage.

    Each month is exploded across lags 0 to 12, so comparisons use calendar offsets and never skip a missing month.
    """
    lagged = with_real_month(count_flagged(trips, "file")).withColumn(
        "lag", F.expr("explode(sequence(0, 12))")
    )

    def flagged_pct_where(cond: str) -> Column:
        return percent(
            F.expr(f"sum(flagged) FILTER (WHERE {cond})"),
            F.expr(f"sum(rows) FILTER (WHERE {cond})"),
        )

    per_month = lagged.groupBy(F.expr("month + lag AS month")).agg(
        F.expr("sum(rows) FILTER (WHERE lag = 0) AS rows"),
        F.expr("sum(flagged) FILTER (WHERE lag = 0) AS flagged"),
        flagged_pct_where("lag = 0").alias("flagged_pct"),
        (flagged_pct_where("lag = 0") - flagged_pct_where("lag = 1")).alias(
            "month_change"
        ),
        (flagged_pct_where("lag = 0") - flagged_pct_where("lag = 12")).alias(
            "year_change"
        ),
        flagged_pct_where("lag < 12").alias("trailing_pct"),
    )
    return per_month.where("rows > 0").withColumn("month", month_label("month"))


def find_spikes(trips: DataFrame, min_score: float = SPIKE_Z_SCORE) -> DataFrame:
    """Return the pickup days and rules whose violation count has a binomial z-score above ``min_score``.

    The baseline is the violation rate over all trips in the preceding four weeks. A rate of 0 or 1 gives a null score.
    """
    daily = (
        add_flags(trips.where(F.isnotnull(PICKUP)))
        .groupBy(day_of(PICKUP).alias("day"))
        .agg(
            F.count("*").alias("rows"),
            *(F.expr(f"count_if(flag_{rule}) AS {rule}") for rule in MAIN_RULES),
        )
        .unpivot(["day", "rows"], list(MAIN_RULES), "rule", "rule_rows")
    )
    lookback = (
        Window.partitionBy("rule")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    scored = daily.withColumn(
        "baseline", F.sum("rule_rows").over(lookback) / F.sum("rows").over(lookback)
    ).selectExpr(
        "day",
        "rule",
        "rows",
        "rule_rows",
        "baseline",
        "try_divide(rule_rows - rows * baseline, sqrt(rows * baseline * (1 - baseline))) AS score",
    )
    return scored.where(F.col("score") > min_score)


def measure_fare_drift(trips: DataFrame) -> DataFrame:
    """Compute the population stability index (``psi``) of each file month's fares against the previous calendar month.

    Additive smoothing of 0.5 per bin prevents an empty bin from making the index infinite.
    """
    fare = F.col("fare_amount")
    fare_bin = (
        F.when(fare.isNull() | F.isnan(fare), _UNKNOWN_BIN)
        .when(fare < 0, _NEGATIVE_BIN)
        .otherwise(F.floor(F.least(fare, F.lit(FARE_BINS_END)) / FARE_BIN_WIDTH))
    )
    bins = range(_UNKNOWN_BIN, _LAST_BIN + 1)
    histogram = F.array(
        *(F.expr(f"sum(IF(bin = {bin_id}, rows, 0))") for bin_id in bins)
    )
    counts = with_real_month(count_rows(trips, "file", fare_bin.alias("bin")))
    monthly = counts.groupBy("month").agg(*sums("rows"), histogram.alias("histogram"))
    smoothed = (F.col("trips") + 0.5) / (F.col("rows") + 0.5 * len(bins))
    shares = monthly.select(
        "month", "rows", F.posexplode("histogram").alias("bin", "trips")
    ).withColumn("p", smoothed)
    prev_month_window = Window.partitionBy("bin").orderBy("month").rangeBetween(-1, -1)
    return (
        shares.withColumn("q", F.max("p").over(prev_month_window))
        .groupBy(month_label("month").alias("month"), "rows")
        .agg(F.expr("sum((p - q) * ln(p / q)) AS psi"))
    )


def monthly_flag_trend(spark: SparkSession, location: str) -> DataFrame:
    """Report the monthly flagged percentage with month-over-month, year-over-year and trailing 12-month figures."""
    return compute_monthly_trend(read_trips(spark, location))


def daily_flag_spikes(spark: SparkSession, location: str) -> DataFrame:
    """Report days on which a rule's violation rate spiked above its trailing four-week baseline."""
    return find_spikes(read_trips(spark, location))


def fare_distribution_drift(spark: SparkSession, location: str) -> DataFrame:
    """Report month-over-month drift in the fare distribution, which row-level rules cannot detect."""
    return measure_fare_drift(read_trips(spark, location))
