"""Where freed taxis find no next ride, and where rides find no freed taxi."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.timeparts import from_micros, micros_of
from farelake.operators.fleet import HOUR, UNKNOWN_ZONES, distinct_trips
from farelake.operators.rules import DROPOFF, PICKUP
from farelake.operators.scan import running_clamp, running_totals
from farelake.session import materialize


def taxi_repositioning(clean: DataFrame, wait_minutes: int = 30) -> DataFrame:
    """Per zone and clock hour: pickups, drop-offs, pickups without a taxi near by, and taxis that no pickup took.

    Each pickup takes the taxi that has been free for longest in its zone, of those freed at
    most ``wait_minutes`` before.  As taxis go in the order in which they came free, one number
    says which are gone: how many of all taxis so far have been taken or have left.  Taxis
    that left raise it, pickups raise it by one each, and it can't pass the number of taxis
    freed so far.  That makes it a level kept between bounds, which is worked out over ranges
    of zones and times; a busy zone is spread over many tasks.
    """
    wait = wait_minutes * 60_000_000
    trips = distinct_trips(clean, "PULocationID", "DOLocationID", PICKUP, DROPOFF)
    trips = trips.select("PULocationID", "DOLocationID", micros_of(F.col(PICKUP)).alias("begin"), micros_of(F.col(DROPOFF)).alias("end"))

    def event(zone, at, **counts):
        return F.struct(F.col(zone).alias("zone"), at.alias("at"),
                        *(F.lit(counts.get(c, 0)).cast("long").alias(c) for c in ("pickups", "dropoffs", "left")))

    events = trips.select(F.inline(F.array(
        event("PULocationID", F.col("begin"), pickups=1), event("DOLocationID", F.col("end"), dropoffs=1),
        event("DOLocationID", F.col("end") + wait + 1, left=1)))).where(~F.col("zone").isin(*UNKNOWN_ZONES))
    # All taxis of a zone have left before the next zone begins, so totals run on over zones.
    # Ranges hold all events of an instant, so one shuffle serves to add these up and for the totals.
    order = ["zone", "at"]
    parts = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = events.repartitionByRange(parts, *order).groupBy(*order).agg(*(F.sum(c).alias(c) for c in ("pickups", "dropoffs", "left")))
    events = running_totals(events, order, {"pickups": "all_pickups", "dropoffs": "freed", "left": "all_left"}, in_ranges=True).drop("left")
    low, high = "least(all_left + pickups, freed) - all_pickups", "freed - all_pickups"
    events = running_clamp(events, order, low, high, "level").withColumn(
        "gone", F.expr("greatest(level + all_pickups - pickups, all_left)")).withColumn("gone_after", F.expr("least(gone + pickups, freed)"))
    hour_of = f"{{0}} - pmod({{0}}, {HOUR})"
    events = materialize(events.select(
        "zone", "at", F.expr(hour_of.format("at")).alias("hour"), "pickups", "dropoffs", "freed", "gone", "gone_after"), "taxi-events")

    hours = events.groupBy("zone", "hour").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"),
        F.sum(F.expr("pickups - (gone_after - gone)")).alias("pickups_unserved"),
        F.min(F.expr("freed - dropoffs")).alias("first"), F.max("freed").alias("last")).where("pickups + dropoffs > 0")
    # taxis taken at one instant came free in this hour or shortly before
    taken = events.where("gone_after > gone").select("zone", "gone", "gone_after", F.explode(F.sequence(
        F.expr(hour_of.format(f"(at - {wait})")), F.col("hour"), F.lit(HOUR))).alias("hour"))
    taken = taken.join(hours.select("zone", "hour", "first", "last"), ["zone", "hour"]).groupBy("zone", "hour").agg(
        F.sum(F.expr("greatest(least(gone_after, last) - greatest(gone, first), 0)")).alias("taken"))
    return hours.join(taken, ["zone", "hour"], "left").select(
        F.col("zone").alias("zone_id"), from_micros(F.col("hour")).alias("hour_start"), "pickups", "dropoffs", "pickups_unserved",
        (F.col("dropoffs") - F.coalesce("taken", F.lit(0))).alias("dropoffs_unused"))
