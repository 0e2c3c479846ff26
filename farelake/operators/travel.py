"""Typical travel times between zones, pieced together from busy routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.fleet import UNKNOWN_ZONES
from farelake.operators.spread import counted_percentiles
from farelake.session import materialize


def zone_travel_times(clean: DataFrame, least_trips: int = 20) -> DataFrame:
    """Minutes from each zone to each other one that it is connected with, the trips behind them, and the legs taken.

    A leg is a route with ``least_trips`` or more and takes their median time.  Other pairs
    take the fastest chain of legs, the one with the fewest legs among equals.  Trips are
    counted per route first; after that the tables have at most one row per pair of zones.
    """
    pair = ["from_location_id", "to_location_id"]
    trips = clean.select(F.col("PULocationID").alias(pair[0]), F.col("DOLocationID").alias(pair[1]), "trip_duration_minutes")
    known = " and ".join(f"{c} not in {UNKNOWN_ZONES}" for c in pair)
    counts = trips.where(f"{known} and {pair[0]} != {pair[1]}").groupBy(*pair, "trip_duration_minutes").agg(F.count("*").alias("n"))
    routes = materialize(counted_percentiles(counts, pair, "trip_duration_minutes", {"minutes": 50}), "zone-routes")
    direct = routes.select(*pair, F.col("total").alias("direct_trips"), F.when(F.col("total") >= least_trips, F.col("minutes")).alias("leg"))
    best = fastest_chains(direct.where("leg is not null").select(*pair, F.col("leg").alias("minutes")), *pair)
    return best.join(direct, pair, "left").select(
        *pair, F.coalesce("direct_trips", F.lit(0)).cast("long").alias("direct_trips"), F.coalesce("leg", "minutes").alias("travel_minutes"),
        F.when(F.col("leg").isNotNull(), 1).otherwise(F.col("legs")).cast("int").alias("legs"))


def fastest_chains(legs: DataFrame, start: str, end: str) -> DataFrame:
    """For every two places that legs connect: the least sum of ``minutes``, and the fewest ``legs`` with that sum.

    Each step joins the best chains so far end to end, which doubles their length.  Steps
    end when no chain gets better.
    """
    best = materialize(legs.select(start, end, "minutes", F.lit(1).alias("legs")), "chains")
    before = None
    while True:
        state = best.agg(F.count("*"), F.sum("minutes"), F.sum("legs")).first()
        if state == before:
            return best
        before = state
        onward = best.select(F.col(start).alias("by"), F.col(end).alias("last"), F.col("minutes").alias("more"), F.col("legs").alias("more_legs"))
        longer = best.join(onward, F.col(end) == F.col("by")).where(F.col(start) != F.col("last")).select(
            start, F.col("last").alias(end), (F.col("minutes") + F.col("more")).alias("minutes"), (F.col("legs") + F.col("more_legs")).alias("legs"))
        chains = best.unionByName(longer).groupBy(start, end).agg(F.min(F.struct("minutes", "legs")).alias("best"))
        best = materialize(chains.select(start, end, "best.*"), "chains")
