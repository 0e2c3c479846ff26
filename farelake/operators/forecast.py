"""Hourly pickups per zone in the newest month, forecast from the trips before it.

Demand repeats by hour of day and by day of the week, but a single weekday's hour has few
trips.  The forecast weighs both: the zone's daily mean for the hour, and its mean for the
same weekday and hour, each over the last four weeks.  The weights come from a rehearsal:
least squares on the last four weeks before the month, forecast from the four before them.
Everything up to the weights is whole numbers, so the same trips always give the same forecast.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.rules import PICKUP
from farelake.session import materialize

DAYS = 28
WEEKS = 4


def zone_demand_forecast(clean: DataFrame) -> DataFrame:
    """Per zone and hour of the newest month label's month: actual trips and the forecast.

    Zones are those with a trip before the month.  Trips count by their pickup time, whatever
    their month label.  Without trips, or without a zone known before, there are no rows.
    """
    newest = clean.agg(F.max("source_month")).first()[0]
    if newest is None:
        return clean.sparkSession.createDataFrame(
            [], "pickup_location_id bigint, hour_start timestamp_ntz, actual_trips bigint, forecast_trips double")
    month = dt.date.fromisoformat(f"{newest}-01")
    following = (month + dt.timedelta(days=32)).replace(day=1)
    trips = clean.where("PULocationID is not null").groupBy(
        F.col("PULocationID").alias("zone"), "pickup_date", "pickup_hour").agg(F.count("*").alias("trips"))
    trips = materialize(trips, "zone-hours")
    zones = trips.where(F.col("pickup_date") < F.lit(month)).select("zone").distinct()

    by_day, by_week = _weights(_with_past(trips, zones, month - dt.timedelta(days=DAYS), month))
    hours = _with_past(trips, zones, month, following)
    start = F.expr("cast(pickup_date as timestamp_ntz) + make_dt_interval(0, pickup_hour)")
    forecast = F.greatest(F.lit(0.0), by_day * F.col("past_days") / DAYS + by_week * F.col("past_weekdays") / WEEKS)
    return hours.select(F.col("zone").alias("pickup_location_id"), start.alias("hour_start"), F.col("trips").alias("actual_trips"),
                        forecast.alias("forecast_trips"))


def _with_past(trips: DataFrame, zones: DataFrame, begin: dt.date, end: dt.date) -> DataFrame:
    """Every zone, day from ``begin`` to before ``end`` and hour: its trips, and those of the 28 days before ``begin``.

    ``past_days`` has all trips of the zone and hour in these days, ``past_weekdays`` those
    of the same day of the week.
    """
    days = F.sequence(F.lit(begin), F.lit(end - dt.timedelta(days=1)))
    grid = zones.select("zone", F.explode(days).alias("pickup_date")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour")).withColumn("weekday", F.weekday("pickup_date"))
    past = trips.where(F.col("pickup_date").between(F.lit(begin - dt.timedelta(days=DAYS)), F.lit(begin - dt.timedelta(days=1))))
    weekdays = past.groupBy("zone", "pickup_hour", F.weekday("pickup_date").alias("weekday")).agg(F.sum("trips").alias("past_weekdays"))
    hours = past.groupBy("zone", "pickup_hour").agg(F.sum("trips").alias("past_days"))
    return (grid.join(trips, ["zone", "pickup_date", "pickup_hour"], "left").join(hours, ["zone", "pickup_hour"], "left")
            .join(weekdays, ["zone", "pickup_hour", "weekday"], "left").fillna(0, ["trips", "past_days", "past_weekdays"]))


def _weights(rehearsal: DataFrame) -> tuple:
    """Least-squares weights of the two means; the daily mean alone where they can't be told apart."""
    x, z, y = (F.col(c).cast("decimal(19,0)") for c in ("past_days", "past_weekdays", "trips"))
    sums = rehearsal.agg(*(F.sum(a * b).alias(name) for name, a, b in [
        ("xx", x, x), ("xz", x, z), ("zz", z, z), ("xy", x, y), ("zy", z, y)])).first()
    xx, xz, zz, xy, zy = (int(v or 0) for v in sums)
    common = xx * zz - xz * xz
    if common == 0:
        return 1.0, 0.0
    return DAYS * (xy * zz - zy * xz) / common, WEEKS * (zy * xx - xy * xz) / common
