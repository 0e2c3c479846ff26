"""Forecasts come from the past alone and are about as good as a plain daily mean, or better."""

import datetime as dt
import math
import os
import random
from collections import Counter

import pytest

from farelake import jobs
from farelake.operators.forecast import zone_demand_forecast
from farelake.schema import CLEAN_SCHEMA
from tests.conftest import data_root


def made_up_trips(spark, later=1):
    """Trips made up for the test, busier on Mondays; ``later`` multiplies those of the newest month."""
    rng, rows = random.Random(4), []
    for day in range(121):
        date = dt.date(2024, 1, 1) + dt.timedelta(days=day)
        for zone in (1, 2, None):
            for _ in range(rng.randint(10, 20) * (6 if date.weekday() == 0 else 1) * (later if date.month == 4 else 1)):
                rows.append((zone, date, rng.choice([0, 8, 8, 23]), f"2024-{min(date.month, 4):02d}"))
    rows.append((77, dt.date(2024, 4, 2), 8, "2024-04"))
    empty = {f.name: f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in CLEAN_SCHEMA.fields}
    table = spark.createDataFrame(rows, "PULocationID long, pickup_date date, pickup_hour int, source_month string")
    return table.selectExpr(*(c if c in table.columns else empty[c] for c in CLEAN_SCHEMA.names))


def errors(rows, trips):
    """Root mean squared error of the forecast and of the mean of the last 28 days."""
    month = min(r.hour_start for r in rows).date()
    past = Counter((r.PULocationID, r.pickup_hour) for r in trips if month - dt.timedelta(days=28) <= r.pickup_date < month)
    own = sum((r.forecast_trips - r.actual_trips) ** 2 for r in rows)
    plain = sum((past[r.pickup_location_id, r.hour_start.hour] / 28 - r.actual_trips) ** 2 for r in rows)
    return math.sqrt(own / len(rows)), math.sqrt(plain / len(rows))


def test_grid_and_weekly_pattern(spark):
    trips = made_up_trips(spark)
    rows = zone_demand_forecast(trips).collect()
    assert {(r.pickup_location_id, r.hour_start) for r in rows} == {
        (z, dt.datetime(2024, 4, 1) + dt.timedelta(hours=h)) for z in (1, 2) for h in range(30 * 24)} and len(rows) == 2 * 30 * 24
    actual = Counter((r.PULocationID, r.pickup_date, r.pickup_hour) for r in trips.collect())
    assert all(r.actual_trips == actual[r.pickup_location_id, r.hour_start.date(), r.hour_start.hour] for r in rows)
    own, plain = errors(rows, trips.collect())
    assert own < 0.7 * plain
    later = zone_demand_forecast(made_up_trips(spark, later=3)).collect()
    key = lambda r: (r.pickup_location_id, r.hour_start)
    assert {key(r): r.forecast_trips for r in later} == {key(r): r.forecast_trips for r in rows}
    assert zone_demand_forecast(trips.limit(0)).count() == 0
    assert zone_demand_forecast(trips.where("PULocationID = 77")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_error_on_tables(spark, folder):
    folder = os.path.join(data_root(), folder)
    rows = jobs.zone_demand_forecast(spark, folder).collect()
    assert all(math.isfinite(r.forecast_trips) and r.forecast_trips >= 0 for r in rows)
    own, plain = errors(rows, jobs.clean_trips(spark, folder).select("PULocationID", "pickup_date", "pickup_hour").collect())
    print(own, plain)
    assert own <= 1.05 * plain
