"""Estimate each year's meter tariff by least squares regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.functions.wall_clock import trip_seconds
from triplint.operators.flagging import filter_clean_trips
from triplint.sources.delivery import read_trips

# Upper bounds on the miles, fare and minutes of a normal metered ride.
LIMITS = {"miles": 100, "fare": 500, "minutes": 180}

# A fare is an outlier if its absolute residual exceeds both this multiple of the RMSE and one cent.
OUTLIER_RMSE_MULTIPLIER = 3

# The fit is unique if miles and minutes both vary and are not collinear. The tolerances absorb floating-point error.
_NONSINGULAR_CONDITION = (
    "xx > 1e-24 * x * x AND zz > 1e-24 * z * z AND xx * zz - xz * xz > 1e-12 * xx * zz"
)


def metered_rides(trips: DataFrame) -> DataFrame:
    """Return ``year``, ``miles``, ``minutes`` and ``fare`` for clean standard-rate trips within ``LIMITS``."""
    rides = (
        filter_clean_trips(trips)
        .where("RatecodeID = 1")
        .withColumn("minutes", trip_seconds() / 60)
    )
    rides = rides.selectExpr(
        "year", "trip_distance AS miles", "minutes", "fare_amount AS fare"
    )
    return rides.where(
        " AND ".join(
            f"{name} > 0 AND {name} <= {limit}" for name, limit in LIMITS.items()
        )
    )


def fit_tariffs(rides: DataFrame) -> DataFrame:
    """Return each year's ``intercept``, ``per_mile``, ``per_minute`` and ``error``, or nulls if the fit is not unique.

    With two predictors, the normal equations have a closed form in the means and covariances of miles (x), minutes (z)
    and fare (y). One aggregation therefore fits all years at once.
    """
    variables = {"x": "miles", "z": "minutes", "y": "fare"}
    moments = rides.groupBy("year").agg(
        *(F.avg(column).alias(symbol) for symbol, column in variables.items()),
        *(
            F.covar_pop(variables[a], variables[b]).alias(a + b)
            for a, b in ("xx", "zz", "yy", "xz", "xy", "zy")
        ),
    )
    slopes = moments.withColumn(
        "determinant", F.expr(f"IF({_NONSINGULAR_CONDITION}, xx * zz - xz * xz, NULL)")
    ).selectExpr(
        "*",
        "(zz * xy - xz * zy) / determinant AS per_mile",
        "(xx * zy - xz * xy) / determinant AS per_minute",
    )
    return slopes.selectExpr(
        "year",
        "y - per_mile * x - per_minute * z AS intercept",
        "per_mile",
        "per_minute",
        "sqrt(abs(yy - per_mile * xy - per_minute * zy)) AS error",
    )


def audit_fares(trips: DataFrame) -> DataFrame:
    """Return each year's fitted tariff, its RMSE and the number of outlier fares (``suspects``)."""
    rides = metered_rides(trips)
    # Safe to broadcast: there is at most one row per four-digit year.
    tariffs = F.broadcast(fit_tariffs(rides).withColumnRenamed("year", "tariff_year"))
    residuals = rides.join(tariffs, F.expr("year <=> tariff_year")).withColumn(
        "miss",
        F.expr("abs(fare - intercept - per_mile * miles - per_minute * minutes)"),
    )
    return residuals.groupBy("year").agg(
        F.count("*").alias("rows"),
        *(F.max(name).alias(name) for name in ("intercept", "per_mile", "per_minute")),
        F.expr("sqrt(avg(miss * miss)) AS rmse"),
        F.expr(
            f"sum(int(miss > greatest({OUTLIER_RMSE_MULTIPLIER} * error, 0.01))) AS suspects"
        ),
    )


def fare_model(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each year's tariff from its clean metered trips and count the outlier fares."""
    return audit_fares(read_trips(spark, location))
