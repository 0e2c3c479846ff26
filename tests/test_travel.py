"""Travel times between zones against a plain search over all chains."""

import random
import statistics
from collections import defaultdict

from farelake import jobs
from farelake.operators.travel import zone_travel_times
from tests.compare import assert_same_rows, spark_rows


def by_hand(trips, least):
    durations = defaultdict(list)
    for a, b, minutes in trips:
        if a != b and not {a, b} & {None, 264, 265}:
            durations[a, b].append(minutes)
    legs = {pair: (statistics.median_low(m), 1) for pair, m in durations.items() if len(m) >= least}
    best = dict(legs)
    zones = {z for pair in legs for z in pair}
    for by in zones:
        for a in zones:
            for b in zones:
                if a != b and (a, by) in best and (by, b) in best:
                    chain = tuple(x + y for x, y in zip(best[a, by], best[by, b]))
                    best[a, b] = min(chain, best.get((a, b), chain))
    return [(a, b, len(durations[a, b]), *legs.get((a, b), chain)) for (a, b), chain in best.items()]


def test_equals_a_search_over_all_chains(spark):
    rnd = random.Random(5)
    trips = []
    for _ in range(60):
        a, b = rnd.randrange(25), rnd.randrange(25)
        trips += [(a, b, rnd.choice([0, 3, 7, 40]))] * rnd.randrange(1, 5)
    # a line of zones, which takes several steps to cross, and trips of unknown zones
    trips += [(100 + i, 101 + i, 2) for i in range(20) for _ in range(3)] + [(1, 264, 1), (None, 1, 1), (1, None, 1)] * 3
    schema = "PULocationID long, DOLocationID long, trip_duration_minutes long"
    got = zone_travel_times(spark.createDataFrame(trips, schema), 3)
    assert_same_rows(spark_rows(got), by_hand(trips, 3))
    assert zone_travel_times(spark.createDataFrame([], schema)).count() == 0


def test_stored_trips(spark, sf001):
    trips = jobs.clean_trips(spark, sf001).select("PULocationID", "DOLocationID", "trip_duration_minutes")
    expected = by_hand(spark_rows(trips), 20)
    assert len(expected) > 100
    assert_same_rows(spark_rows(jobs.zone_travel_times(spark, sf001)), expected)
