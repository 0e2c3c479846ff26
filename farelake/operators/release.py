"""Trip figures for the public, none of which stands for only a few trips."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.exact import micro_units
from farelake.operators.fleet import distinct_trips
from farelake.session import materialize

GROUP = ["pickup_month", "pickup_date", "pickup_hour", "pickup_location_id", "dropoff_location_id"]

# What each level groups by, from fine to coarse.  Each one's groups are made of groups of the one before.
LEVELS = [
    ["pickup_month", "pickup_date", "pickup_hour", "pickup_location_id", "dropoff_location_id"],
    ["pickup_month", "pickup_date", "pickup_hour", "pickup_location_id"],
    ["pickup_month", "pickup_date", "pickup_location_id"],
    ["pickup_month", "pickup_location_id"],
]


def public_trip_release(clean: DataFrame, least_trips: int = 10) -> DataFrame:
    """Trips and mean fare per group of ``least_trips`` or more, each trip at the finest level that allows it.

    Groups that are too small are merged into those of the next level; what is still too
    small at the last one is withheld.  Repeated rows count as one trip.  Each level adds up
    the sums that the one before left, so trips are read once.
    """
    trips = distinct_trips(clean, "pickup_date", "pickup_hour", "PULocationID", "DOLocationID", "fare_amount")
    left = trips.select(
        F.date_format("pickup_date", "yyyy-MM").alias("pickup_month"), "pickup_date", "pickup_hour",
        F.col("PULocationID").alias("pickup_location_id"), F.col("DOLocationID").alias("dropoff_location_id"),
        F.lit(1).cast("long").alias("trips"), micro_units("fare_amount").alias("fares"))
    types, released = dict(left.dtypes), []
    for level, keys in enumerate(LEVELS, 1):
        groups = left.groupBy(*keys).agg(F.sum("trips").alias("trips"), F.sum("fares").cast("decimal(30,6)").alias("fares"))
        groups = materialize(groups, "release-groups")
        mean = F.round(F.col("fares") / F.col("trips").cast("decimal(20,0)"), 2).cast("double")
        released.append(groups.where(F.col("trips") >= least_trips).select(
            F.lit(level).alias("release_level"), *(F.col(c) if c in keys else F.lit(None).cast(types[c]).alias(c) for c in GROUP),
            "trips", mean.alias("avg_fare_amount")))
        left = groups.where(F.col("trips") < least_trips)
    return reduce(DataFrame.unionByName, released)


def publish(released: DataFrame, path: str) -> DataFrame:
    """Store a release in place of the one before; returns it as stored."""
    released.write.mode("overwrite").parquet(path)
    return released.sparkSession.read.schema(released.schema).parquet(path)


# ------------------------------------------------------------------------
# SQL statement (DuckDB) of the same result.
def _release_sql():
    from farelake.functions.sql_text import sql_exact_mean
    from farelake.operators.enrich import CLEAN_TRIPS_CTE

    steps, source = [], "trips"
    for level, keys in enumerate(LEVELS, 1):
        size = f"COUNT(*) OVER (PARTITION BY {', '.join(keys)})"
        steps.append(f"level{level} AS (SELECT * EXCLUDE (size), {size} AS size FROM {source} WHERE size < 10)")
        source = f"level{level}"
    parts = [
        f"SELECT {level} AS release_level, {', '.join(c if c in keys else f'NULL AS {c}' for c in GROUP)}, COUNT(*) AS trips, "
        f"{sql_exact_mean('fare_amount')} AS avg_fare_amount FROM level{level} WHERE size >= 10 GROUP BY {', '.join(keys)}"
        for level, keys in enumerate(LEVELS, 1)]
    return f"""WITH {CLEAN_TRIPS_CTE},
trips AS (
    SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, pickup_date, pickup_hour, PULocationID AS pickup_location_id,
           DOLocationID AS dropoff_location_id, fare_amount, 0 AS size
    FROM (SELECT DISTINCT * FROM clean)
),
{", ".join(steps)}
{" UNION ALL ".join(parts)}"""


PUBLIC_TRIP_RELEASE_SQL = _release_sql()
