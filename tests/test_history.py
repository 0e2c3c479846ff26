"""Daily runs over files that go on landing, and runs that are stopped."""

import datetime as dt
import os
import re

import pytest

from farelake import jobs
from farelake.schema import LANDED_SCHEMA, MANIFEST_SCHEMA
from farelake.sources.feed import LandedFeed
from tests.test_corrections import labels, landed_trip, rules


@pytest.fixture()
def feed(spark):
    at = dt.datetime
    files = [(1, "2024-01", 1, at(2024, 2, 1, 2)), (2, "2024-01", 2, at(2024, 2, 1, 2, 0, 0, 1)), (3, "2024-01", 1, at(2024, 2, 2, 1, 59)),
             (4, "2024-02", 1, at(2024, 3, 5, 12)), (5, "2024-02", 1, at(2024, 3, 6, 12))]
    manifest = [(i, f"f{i}", month, shard, 1, landed) for i, month, shard, landed in files]
    trips = [landed_trip(1), landed_trip(1), landed_trip(2, fare_amount=-1.0), landed_trip(3), landed_trip(5)]
    return LandedFeed(spark.createDataFrame(manifest, MANIFEST_SCHEMA), {"current": spark.createDataFrame(trips, LANDED_SCHEMA)})


RUNS = [(dt.datetime(2024, 2, 1, 2), 1, 1, 2, 2, 2), (dt.datetime(2024, 2, 2, 2), 2, 1, 1, 3, 2),
        (dt.datetime(2024, 3, 6, 2), 1, 0, 0, 3, 2), (dt.datetime(2024, 3, 7, 2), 1, 1, 1, 4, 3)]


def test_daily_job_ends_like_one_run(spark, sf0001):
    rows = jobs.daily_refresh_history(spark, sf0001).orderBy("run_at").collect()
    assert sum(r.rows_loaded for r in rows) == rows[-1].raw_rows == jobs.raw_trips(spark, sf0001).count()
    assert rows[-1].clean_rows == jobs.clean_trips(spark, sf0001).count()
