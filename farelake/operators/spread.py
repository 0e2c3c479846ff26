"""Exact percentiles per group from counts of equal values, and what they show about fares and durations.

Counting equal values first leaves at most one row for each value that occurs in a group,
however many trips the group has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.exact import micro_units
from farelake.operators.fleet import UNKNOWN_ZONES


def counted_percentiles(counts: DataFrame, keys: list, value: str, percentiles: dict, n: str = "n") -> DataFrame:
    """Per group: ``total`` rows, and for each named percent the smallest value that so many rows are at or below.

    ``counts`` has one row for each group and value, with the number of rows in ``n``.  For
    an even number of rows, 50 percent gives the lower of the two middle values.
    """
    group = Window.partitionBy(*keys)
    upto = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = counts.select("*", F.sum(n).over(upto).alias("_upto"), F.sum(n).over(group).alias("_total"))
    return summed.groupBy(*keys).agg(F.first("_total").alias("total"), *(
        F.min(F.when(F.col("_upto") * 100 >= F.col("_total") * percent, F.col(value))).alias(name) for name, percent in percentiles.items()))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list) -> DataFrame:
    """Inner join on equal keys, null being a value."""
    named = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    condition = [left[k].eqNullSafe(named[f"_{k}"]) for k in keys]
    return left.join(named, condition).drop(*(f"_{k}" for k in keys))


def fare_outlier_trips(clean: DataFrame, least_trips: int = 20, most_deviations: float = 10) -> DataFrame:
    """Clean trips whose fare is far from the median of their route and rate code, with their group's figures.

    Far is more than ``most_deviations`` times the median difference from the median, in
    groups of ``least_trips`` or more.
    """
    group = ["PULocationID", "DOLocationID", "RatecodeID"]
    cents = F.round(micro_units("fare_amount") * 100, 0).cast("long")
    counts = clean.groupBy(*group, cents.alias("cents")).agg(F.count("*").alias("n"))
    medians = counted_percentiles(counts, group, "cents", {"median": 50}).where(F.col("total") >= least_trips)
    away = _join_null_safe(counts, medians, group).groupBy(
        *group, "total", "median", F.abs(F.col("cents") - F.col("median")).alias("away")).agg(F.sum("n").alias("n"))
    limits = counted_percentiles(away, [*group, "median"], "away", {"typical": 50})
    figures = limits.select(*group, "median", "typical", F.col("total").alias("group_trips"), (F.col("median") / 100).alias("median_fare"),
                            (F.col("typical") / 100).alias("typical_deviation"))
    far = F.abs(cents - F.col("median")) > F.col("typical") * most_deviations
    return _join_null_safe(clean, figures, group).where(far).drop("median", "typical")


def zone_pair_duration_spread(clean: DataFrame, frequent: int = 100, least_trips: int = 5) -> DataFrame:
    """Per zone pair and pickup hour: trips and duration percentiles; per frequent pair, how far its median swings over the day.

    Pairs with ``frequent`` trips between known zones are ranked by that swing, which is
    taken over hours with ``least_trips``.  The rank comes from the number of pairs for each
    swing, so pairs are never brought together.
    """
    pair = ["pickup_location_id", "dropoff_location_id"]
    counts = clean.groupBy(F.col("PULocationID").alias(pair[0]), F.col("DOLocationID").alias(pair[1]), "pickup_hour",
                           "trip_duration_minutes").agg(F.count("*").alias("n"))
    hours = counted_percentiles(counts, [*pair, "pickup_hour"], "trip_duration_minutes",
                                {"p10_minutes": 10, "median_minutes": 50, "p90_minutes": 90}).withColumnRenamed("total", "trips")
    median = F.when(F.col("trips") >= least_trips, F.col("median_minutes"))
    known = " and ".join(f"{c} not in {UNKNOWN_ZONES}" for c in pair)
    swings = hours.where(known).groupBy(*pair).agg(
        F.sum("trips").alias("pair_trips"), (F.max(median) - F.min(median)).alias("swing_minutes")).where(F.col("pair_trips") >= frequent)
    # one row for each number of minutes
    ranks = swings.where("swing_minutes is not null").groupBy("swing_minutes").agg(F.count("*").alias("pairs"))
    ranks = ranks.select("swing_minutes", (F.sum("pairs").over(Window.orderBy(F.desc("swing_minutes"))) - F.col("pairs") + 1).alias("swing_rank"))
    swings = swings.drop("pair_trips").join(ranks, "swing_minutes", "left")
    return hours.join(swings, pair, "left").select(
        *pair, "pickup_hour", "trips", "p10_minutes", "median_minutes", "p90_minutes", "swing_minutes", "swing_rank")


# ------------------------------------------------------------------------
# SQL statements (DuckDB) of the same results.
def _spread_sql():
    from farelake.operators.enrich import CLEAN_TRIPS_CTE

    outliers = f"""WITH {CLEAN_TRIPS_CTE},
fares AS (SELECT *, CAST(ROUND(fare_amount * 100) AS BIGINT) AS cents FROM clean),
medians AS (
    SELECT PULocationID, DOLocationID, RatecodeID, COUNT(*) AS group_trips, quantile_disc(cents, 0.5) AS median
    FROM fares GROUP BY ALL
),
away AS (
    SELECT f.*, m.group_trips, m.median, abs(f.cents - m.median) AS away,
           quantile_disc(abs(f.cents - m.median), 0.5) OVER (PARTITION BY m.PULocationID, m.DOLocationID, m.RatecodeID) AS typical
    FROM fares f JOIN medians m ON f.PULocationID IS NOT DISTINCT FROM m.PULocationID
        AND f.DOLocationID IS NOT DISTINCT FROM m.DOLocationID AND f.RatecodeID IS NOT DISTINCT FROM m.RatecodeID
)
SELECT * EXCLUDE (cents, median, away, typical), median / 100 AS median_fare, typical / 100 AS typical_deviation
FROM away WHERE group_trips >= 20 AND away > 10 * typical"""
    spread = f"""WITH {CLEAN_TRIPS_CTE},
hours AS (
    SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, pickup_hour, COUNT(*) AS trips,
           quantile_disc(trip_duration_minutes, 0.1) AS p10_minutes, quantile_disc(trip_duration_minutes, 0.5) AS median_minutes,
           quantile_disc(trip_duration_minutes, 0.9) AS p90_minutes
    FROM clean GROUP BY ALL
),
swings AS (
    SELECT pickup_location_id, dropoff_location_id,
           MAX(median_minutes) FILTER (trips >= 5) - MIN(median_minutes) FILTER (trips >= 5) AS swing_minutes
    FROM hours WHERE pickup_location_id NOT IN (264, 265) AND dropoff_location_id NOT IN (264, 265)
    GROUP BY ALL HAVING SUM(trips) >= 100
),
ranked AS (
    SELECT *, CASE WHEN swing_minutes IS NOT NULL THEN RANK() OVER (ORDER BY swing_minutes DESC NULLS LAST) END AS swing_rank FROM swings
)
SELECT h.*, r.swing_minutes, r.swing_rank
FROM hours h LEFT JOIN ranked r ON h.pickup_location_id = r.pickup_location_id AND h.dropoff_location_id = r.dropoff_location_id"""
    return outliers, spread


FARE_OUTLIER_TRIPS_SQL, ZONE_PAIR_DURATION_SPREAD_SQL = _spread_sql()
