"""How many taxis are on the road at once, and how many trips could have been shared."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.exact import exact_ratio
from farelake.functions.timeparts import from_micros, micros_of
from farelake.operators.rules import DROPOFF, PICKUP
from farelake.operators.scan import exclusive_running_max, running_total
from farelake.session import materialize

HOUR = 3_600_000_000
UNKNOWN_ZONES = (264, 265)


def distinct_trips(trips: DataFrame, *columns) -> DataFrame:
    """``columns`` of each trip, with rows that are equal in every column taken once.

    Columns that aren't asked for are compared by one hash, so that less is shuffled.
    """
    rest = [c for c in trips.columns if c not in columns]
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in rest))
    return trips.select(*columns, F.xxhash64(*rest, nulls).alias("_rest")).distinct().drop("_rest")


def taxis_in_use(clean: DataFrame) -> DataFrame:
    """Per clock hour with a trip under way: the most at one instant, the first such instant, and the average.

    A trip is under way from its pickup up to, not including, its drop-off.  Starts and ends
    are added up per instant and summed over ranges of time, so no task sees a whole day.
    """
    spans = distinct_trips(clean, PICKUP, DROPOFF).select(micros_of(F.col(PICKUP)).alias("begin"), micros_of(F.col(DROPOFF)).alias("end"))
    spans = materialize(spans.where("begin < end").groupBy("begin", "end").agg(F.count("*").alias("trips")), "trip-spans")

    first, last = (F.expr(f"{at} - pmod({at}, {HOUR})") for at in ("begin", "(end - 1)"))
    by_hour = spans.select("*", F.explode(F.sequence(first, last, F.lit(HOUR))).alias("hour"))
    shared = F.least("end", F.col("hour") + HOUR) - F.greatest("begin", "hour")
    hours = by_hour.groupBy("hour").agg(F.sum(shared.cast("decimal(20,0)") * F.col("trips")).alias("time"))

    changes = spans.select(F.inline(F.array(
        F.struct(F.col("begin").alias("instant"), F.col("trips").alias("change")),
        F.struct(F.col("end").alias("instant"), (-F.col("trips")).alias("change")))))
    # every hour starts with the trips that reach into it
    changes = changes.unionByName(hours.select(F.col("hour").alias("instant"), F.lit(0).cast("long").alias("change")))
    changes = changes.groupBy("instant").agg(F.sum("change").alias("change"))
    counted = running_total(changes, ["instant"], "change", "trips")
    peaks = counted.groupBy(F.expr(f"instant - pmod(instant, {HOUR})").alias("hour")).agg(
        F.max(F.struct("trips", (-F.col("instant")).alias("instant"))).alias("peak"))
    return hours.join(peaks, "hour").select(
        from_micros(F.col("hour")).alias("hour_start"), F.col("peak.trips").alias("peak_trips"),
        from_micros(-F.col("peak.instant")).alias("peak_at"), (F.col("time").cast("double") / HOUR).alias("avg_trips"))


def ride_sharing_potential(clean: DataFrame, most_minutes: int = 5, most_passengers: int = 2) -> DataFrame:
    """Per route: how many pairs of trips could have shared a taxi at most.

    Two small parties can share when they leave at most ``most_minutes`` apart.  Trips whose
    neighbours in time are that near form a run, and n trips in a run make n / 2 pairs,
    rounded down.  Pickups are counted per instant first and runs are found across ranges
    of routes and times, so a busy route is spread over tasks.
    """
    route = ["PULocationID", "DOLocationID"]
    known = " and ".join(f"{c} is not null and {c} not in {UNKNOWN_ZONES}" for c in route)
    small = clean.where(f"passenger_count <= {most_passengers} and {known}")
    key = ["pickup_location_id", "dropoff_location_id", "at"]
    pickups = distinct_trips(small, *route, PICKUP).groupBy(
        F.col(route[0]).alias(key[0]), F.col(route[1]).alias(key[1]), micros_of(F.col(PICKUP)).alias("at")).agg(F.count("*").alias("trips"))
    pickups = exclusive_running_max(pickups.withColumn("own", F.struct(*key)), key, "own", "before")
    same_run = F.expr(f"before.{key[0]} = {key[0]} and before.{key[1]} = {key[1]} and at - before.at <= {most_minutes * 60_000_000}")
    starts = pickups.withColumn("starts", F.when(same_run, 0).otherwise(1)).drop("own", "before")
    runs = running_total(starts, key, "starts", "run").groupBy(*key[:2], "run").agg(F.sum("trips").alias("trips"))
    pairs = runs.groupBy(*key[:2]).agg(F.sum("trips").alias("trips"), F.sum(F.expr("trips div 2")).alias("shared_pairs"))
    return pairs.select("*", exact_ratio(F.col("shared_pairs") * 100, F.col("trips"), 2).alias("pct_saved"))


# ------------------------------------------------------------------------
# SQL statements (DuckDB) of the same results.
def _fleet_sql():
    from farelake.functions.sql_text import sql_ratio
    from farelake.operators.enrich import CLEAN_TRIPS_CTE

    trips = f"""WITH {CLEAN_TRIPS_CTE},
trips AS (SELECT DISTINCT * FROM clean)"""
    in_use = trips + """,
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', tpep_pickup_datetime),
                                  date_trunc('hour', tpep_dropoff_datetime - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start,
           tpep_pickup_datetime AS began, tpep_dropoff_datetime AS ended
    FROM trips
),
instants AS (SELECT DISTINCT hour_start, greatest(began, hour_start) AS instant FROM hours),
counts AS (
    SELECT i.hour_start, i.instant, COUNT(*) AS under_way
    FROM instants i JOIN hours h ON i.hour_start = h.hour_start AND h.began <= i.instant AND i.instant < h.ended
    GROUP BY ALL
),
peaks AS (
    SELECT hour_start, MAX(under_way) AS peak_trips, arg_min(instant, (-under_way, instant)) AS peak_at FROM counts GROUP BY hour_start
)
SELECT p.hour_start, p.peak_trips, p.peak_at,
       SUM(date_diff('microsecond', greatest(h.began, h.hour_start), least(h.ended, h.hour_start + INTERVAL 1 HOUR))) / 3600000000.0 AS avg_trips
FROM peaks p JOIN hours h ON p.hour_start = h.hour_start GROUP BY ALL"""
    sharing = trips + f""",
small AS (
    SELECT PULocationID AS pickup, DOLocationID AS dropoff, tpep_pickup_datetime AS began FROM trips
    WHERE passenger_count <= 2 AND PULocationID NOT IN (264, 265) AND DOLocationID NOT IN (264, 265)
),
gaps AS (
    SELECT *, COALESCE(began > lag(began) OVER (PARTITION BY pickup, dropoff ORDER BY began) + INTERVAL 5 MINUTE, TRUE) AS starts FROM small
),
numbered AS (SELECT *, COUNT(*) FILTER (starts) OVER (PARTITION BY pickup, dropoff ORDER BY began RANGE UNBOUNDED PRECEDING) AS run FROM gaps),
runs AS (SELECT pickup, dropoff, run, COUNT(*) AS n FROM numbered GROUP BY ALL)
SELECT pickup AS pickup_location_id, dropoff AS dropoff_location_id, CAST(SUM(n) AS BIGINT) AS trips,
       CAST(SUM(n // 2) AS BIGINT) AS shared_pairs, {sql_ratio("SUM(n // 2) * 100", "SUM(n)", 2)} AS pct_saved
FROM runs GROUP BY ALL"""
    return in_use, sharing


TAXIS_IN_USE_SQL, RIDE_SHARING_POTENTIAL_SQL = _fleet_sql()
