"""Per-month least-squares fit of the metered tariff.

fare = intercept + per_mile * distance + per_minute * duration, fitted by
ordinary least squares on standard-rate clean trips.  The fit needs only
means, variances and covariances per month, which Spark computes in one
numerically stable, mergeable aggregate; the 2x2 normal equations are then
solved with column expressions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STANDARD_RATE = 1.0
# Relative size below which the normal equations count as singular.
SINGULAR_TOLERANCE = 1e-10


def fare_linear_fit(clean: DataFrame, rate_code: float = STANDARD_RATE) -> DataFrame:
    """Per month label: trips, intercept, per-mile and per-minute rates, and R squared.

    Coefficients are NULL when they are not unique (collinear or constant
    regressors); R squared is NULL when the fares do not vary.
    """
    y, x1, x2 = F.col("fare_amount"), F.col("trip_distance"), F.col("trip_duration_minutes").cast("double")
    rows = clean.where((F.col("RatecodeID") == F.lit(rate_code)) & y.isNotNull() & x1.isNotNull() & x2.isNotNull())
    rows = rows.select("source_month", y.alias("y"), x1.alias("x1"), x2.alias("x2"))
    m = rows.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("y").alias("my"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        F.var_pop("x1").alias("s11"), F.var_pop("x2").alias("s22"), F.var_pop("y").alias("syy"),
        F.covar_pop("x1", "x2").alias("s12"), F.covar_pop("x1", "y").alias("s1y"),
        F.covar_pop("x2", "y").alias("s2y"),
    )
    s11, s22, s12, s1y, s2y, syy = (F.col(c) for c in ["s11", "s22", "s12", "s1y", "s2y", "syy"])
    det = s11 * s22 - s12 * s12
    unique = (s11 > 0) & (s22 > 0) & (det > F.lit(SINGULAR_TOLERANCE) * s11 * s22)
    b1 = F.when(unique, (s1y * s22 - s2y * s12) / det)
    b2 = F.when(unique, (s2y * s11 - s1y * s12) / det)
    # Explained variance of the least-squares projection, also when the fit is not unique.
    explained = (
        F.when(unique, (s1y * s22 - s2y * s12) / det * s1y + (s2y * s11 - s1y * s12) / det * s2y)
        .when(s11 > 0, s1y * s1y / s11)
        .when(s22 > 0, s2y * s2y / s22)
        .otherwise(F.lit(0.0))
    )
    r2 = F.when(syy > 0, F.lit(1.0) - (syy - explained) / syy)
    return m.select(
        "source_month",
        F.col("trips").cast("long"),
        (F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")).alias("intercept"),
        b1.alias("per_mile"),
        b2.alias("per_minute"),
        r2.alias("r_squared"),
    ).orderBy("source_month")
