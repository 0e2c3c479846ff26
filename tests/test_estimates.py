"""Estimate jobs checked against brute-force computations on the same rows."""

import math

import numpy as np
import pandas as pd
import pytest

from farelake import jobs
from farelake.operators.enrich import CLEAN_TRIPS_SQL
from farelake.plans.loading import RAW_TRIPS_SQL
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck_connection


@pytest.fixture(scope="module")
def clean_pdf(sf001):
    return duck_connection(sf001).execute(CLEAN_TRIPS_SQL).df()


def quantile_ok(values, v, q, e):
    """The accepted-answer rule: v is a group value with the right rank bounds."""
    values = np.asarray(values, dtype=float)
    n = len(values)
    below = int((values < v).sum())
    at_or_below = int((values <= v).sum())
    return (values == v).any() and below < (q + e) * n and at_or_below >= (q - e) * n


def test_fare_quantiles_by_hour(spark, sf001, clean_pdf):
    got = jobs.approx_fare_quantiles_by_hour(spark, sf001).toPandas()
    groups = clean_pdf.groupby("pickup_hour")["fare_amount"]
    assert sorted(got["pickup_hour"]) == sorted(groups.groups.keys())
    for _, row in got.iterrows():
        values = groups.get_group(row["pickup_hour"]).to_numpy()
        assert row["trips"] == len(values)
        for q, col in [(0.5, "fare_p50"), (0.9, "fare_p90"), (0.99, "fare_p99")]:
            assert quantile_ok(values, row[col], q, 0.01), (row["pickup_hour"], col)


def test_duration_median_by_location(spark, sf001, clean_pdf):
    got = jobs.approx_duration_median_by_location(spark, sf001).toPandas()
    pdf = clean_pdf.assign(loc=clean_pdf["PULocationID"].astype("float").fillna(-1))
    groups = pdf.groupby("loc")["trip_duration_minutes"]
    assert len(got) == len(groups)
    for _, row in got.iterrows():
        key = -1 if pd.isna(row["pickup_location_id"]) else float(row["pickup_location_id"])
        values = groups.get_group(key).to_numpy()
        assert row["trips"] == len(values)
        assert quantile_ok(values, row["median_minutes"], 0.5, 0.01)


def test_cost_per_mile_percentiles(spark, sf001):
    raw = duck_connection(sf001).execute(RAW_TRIPS_SQL).df()
    raw = raw[(raw["trip_distance"] > 0) & raw["total_amount"].notna()]
    raw = raw.assign(v=raw["total_amount"] / raw["trip_distance"])
    got = jobs.approx_cost_per_mile_percentiles(spark, sf001).toPandas()
    assert sorted(got["source_month"]) == sorted(raw["source_month"].unique())
    for _, row in got.iterrows():
        values = raw.loc[raw["source_month"] == row["source_month"], "v"].to_numpy()
        assert row["rows"] == len(values)
        assert row["rows_above_limit"] == int((values > 100).sum())
        for q, col in [(0.5, "p50"), (0.99, "p99"), (0.999, "p999")]:
            assert quantile_ok(values, row[col], q, 0.0005), (row["source_month"], col)


def test_distinct_routes_by_day(spark, sf001, clean_pdf):
    got = jobs.approx_distinct_routes_by_day(spark, sf001).toPandas()
    pairs = clean_pdf.assign(
        pu=clean_pdf["PULocationID"].astype("float").fillna(-1), do=clean_pdf["DOLocationID"].astype("float").fillna(-1)
    )
    exact = pairs.groupby("pickup_date").apply(lambda g: len(set(zip(g["pu"], g["do"]))), include_groups=False)
    trips = pairs.groupby("pickup_date").size()
    assert len(got) == len(exact)
    for _, row in got.iterrows():
        key = pd.Timestamp(row["pickup_date"])
        match = [k for k in exact.index if pd.Timestamp(k) == key][0]
        assert row["trips"] == trips[match]
        assert abs(row["routes_estimate"] - exact[match]) <= 0.05 * exact[match]


def test_trip_sample(spark, sf001, clean_pdf):
    first = jobs.trip_sample(spark, sf001)
    rows = spark_rows(first)
    n = len(clean_pdf)
    f = 0.01
    assert abs(len(rows) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        assert_same_rows(spark_rows(jobs.trip_sample(spark, sf001)), rows, label="other splits")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    assert sorted(map(repr, rows)) != sorted(map(repr, spark_rows(jobs.trip_sample(spark, sf001, seed=1))))
    clean = spark_rows(jobs.clean_trips(spark, sf001))
    pool = {}
    for r in clean:
        pool[r] = pool.get(r, 0) + 1
    for r in rows:
        assert pool.get(r, 0) > 0
        pool[r] -= 1
    assert first.columns == jobs.clean_trips(spark, sf001).columns


def test_fare_linear_fit(spark, sf001, clean_pdf):
    got = jobs.fare_linear_fit(spark, sf001).toPandas()
    std = clean_pdf[clean_pdf["RatecodeID"] == 1]
    assert list(got["source_month"]) == sorted(std["source_month"].unique())
    for _, row in got.iterrows():
        g = std[std["source_month"] == row["source_month"]]
        x = np.column_stack([np.ones(len(g)), g["trip_distance"], g["trip_duration_minutes"].astype(float)])
        y = g["fare_amount"].to_numpy()
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        resid = y - x @ coef
        r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
        assert row["trips"] == len(g)
        np.testing.assert_allclose(
            [row["intercept"], row["per_mile"], row["per_minute"], row["r_squared"]], [*coef, r2], rtol=1e-6, atol=1e-9
        )


def test_zone_flow_rank(spark, sf001, clean_pdf):
    got = jobs.zone_flow_rank(spark, sf001).toPandas().set_index("zone_id")
    pu, do = clean_pdf["PULocationID"], clean_pdf["DOLocationID"]
    zones = sorted(set(pu.dropna().astype(int)) | set(do.dropna().astype(int)))
    idx = {z: i for i, z in enumerate(zones)}
    n = len(zones)
    w = np.zeros((n, n))
    both = clean_pdf[pu.notna() & do.notna()]
    for a, b in zip(both["PULocationID"].astype(int), both["DOLocationID"].astype(int)):
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    # Solve (I - d M) r = (1 - d)/N directly.
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    assert sorted(got.index) == zones
    for z in zones:
        assert got.loc[z, "trips_out"] == out[idx[z]]
        assert got.loc[z, "trips_in"] == w[:, idx[z]].sum()
        assert abs(got.loc[z, "flow_rank"] - r[idx[z]]) <= 1e-12 + 1e-9 * r[idx[z]]
    assert abs(got["flow_rank"].sum() - 1) < 1e-9
