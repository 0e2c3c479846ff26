"""Repositioning of free taxis against a queue kept by hand."""

import datetime
import random
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from farelake import jobs
from farelake.operators.repositioning import taxi_repositioning
from farelake.operators.scan import running_clamp
from tests.compare import assert_same_rows, spark_rows

SCHEMA = ("PULocationID long, DOLocationID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "fare_amount double")


def by_hand(trips, minutes):
    """One queue of free taxis per zone."""
    zones = defaultdict(lambda: ([], []))
    for pickup, dropoff, begin, end, _ in set(trips):
        if pickup not in (None, 264, 265):
            zones[pickup][0].append(begin)
        if dropoff not in (None, 264, 265):
            zones[dropoff][1].append(end)
    rows = defaultdict(Counter)
    for zone, (begins, ends) in zones.items():
        free = deque()
        steps = sorted([(t, 0) for t in ends] + [(t, 1) for t in begins])
        for at, is_pickup in steps:
            row = rows[zone, at.replace(minute=0, second=0, microsecond=0)]
            while free and at - free[0] > datetime.timedelta(minutes=minutes):
                free.popleft()
            if not is_pickup:
                free.append(at)
                row["dropoffs"] += 1
                row["unused"] += 1
            else:
                row["pickups"] += 1
                if free:
                    rows[zone, free.popleft().replace(minute=0, second=0, microsecond=0)]["unused"] -= 1
                else:
                    row["unserved"] += 1
    return [(z, h, r["pickups"], r["dropoffs"], r["unserved"], r["unused"]) for (z, h), r in rows.items()]


@pytest.mark.parametrize("minutes", [0, 30, 150])
def test_equals_queues_kept_by_hand(spark, minutes):
    rnd = random.Random(minutes)
    start = datetime.datetime(1969, 12, 31, 20)
    trips = []
    for i in range(600):
        begin = start + datetime.timedelta(minutes=rnd.randrange(600), microseconds=rnd.choice([0, 0, 1]))
        zone = [rnd.choice([1, 1, 1, 2, 3, 264, None]) for _ in range(2)]
        trips.append((*zone, begin, begin + datetime.timedelta(minutes=rnd.choice([5, 10, 30, 90])), float(i)))
    trips += trips[:50]
    got = taxi_repositioning(spark.createDataFrame(trips, SCHEMA), minutes)
    assert_same_rows(spark_rows(got), by_hand(trips, minutes))
    assert taxi_repositioning(spark.createDataFrame([], SCHEMA)).count() == 0


def test_taken_taxis_and_served_pickups_agree(spark, sf001):
    rows = jobs.taxi_repositioning(spark, sf001)
    zones = rows.groupBy("zone_id").agg(
        F.sum(F.expr("pickups - pickups_unserved")).alias("served"), F.sum(F.expr("dropoffs - dropoffs_unused")).alias("taken"))
    assert rows.where("pickups_unserved < pickups").count() > 0
    assert zones.where("served != taken").count() == 0


def test_level_stays_between_bounds(spark):
    rnd = random.Random(3)
    rows = [(i, low, low + rnd.randrange(4)) for i, low in enumerate(rnd.randrange(-9, 9) for _ in range(300))]
    got = dict(spark_rows(running_clamp(spark.createDataFrame(rows, "i long, low long, high long"), ["i"], "low", "high", "level", 7)
                          .select("i", "level")))
    level = 0
    for i, low, high in rows:
        assert got[i] == level
        level = min(max(level, low), high)
