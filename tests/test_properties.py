"""Invariants of cleaning and reports on random small trip tables (with NULLs and repeats)."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelake.functions.exact import exact_mean
from farelake.functions.timeparts import minutes_between
from farelake.operators import audit, enrich
from farelake.operators import rules as rule_ops
from farelake.plans import reports
from farelake.schema import RAW_COLUMNS, RAW_SCHEMA

BASE = dt.datetime(2024, 3, 9, 22, 0)


def maybe(strategy):
    return st.one_of(st.none(), strategy)


trip_strategy = st.fixed_dictionaries({
    "start": st.integers(min_value=0, max_value=60 * 72),
    "seconds": maybe(st.integers(min_value=-600, max_value=60 * 240)),
    "passenger_count": maybe(st.sampled_from([0.0, 1.0, 2.0, 5.0])),
    "trip_distance": maybe(st.sampled_from([-1.0, 0.0, 0.01, 0.5, 1.0, 3.25, 12.0])),
    "fare_amount": maybe(st.sampled_from([-5.0, 0.0, 2.5, 7.01, 10.02, 55.55])),
    "total_amount": maybe(st.sampled_from([-3.0, 0.0, 3.5, 10.0, 100.0, 250.0])),
    "PULocationID": maybe(st.integers(min_value=1, max_value=6)),
    "payment_type": maybe(st.integers(min_value=0, max_value=6)),
    "copies": st.integers(min_value=1, max_value=3),
})


def to_rows(specs):
    rows = []
    for s in specs:
        pickup = BASE + dt.timedelta(minutes=s["start"], seconds=s["start"] % 59)
        dropoff = None if s["seconds"] is None else pickup + dt.timedelta(seconds=s["seconds"])
        values = dict(
            VendorID=1, tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff,
            passenger_count=s["passenger_count"], trip_distance=s["trip_distance"], RatecodeID=1.0,
            store_and_fwd_flag="N", PULocationID=s["PULocationID"], DOLocationID=3,
            payment_type=s["payment_type"], fare_amount=s["fare_amount"], extra=0.5, mta_tax=0.5,
            tip_amount=1.0, tolls_amount=0.0, improvement_surcharge=1.0, total_amount=s["total_amount"],
            congestion_surcharge=0.0, airport_fee=None, source_month="2024-03", file_id=7,
        )
        rows.extend([tuple(values[c] for c in RAW_COLUMNS)] * s["copies"])
    return rows


LABELS = [(1, "Credit Card"), (2, "Cash"), (3, "No Charge"), (4, "Dispute"), (5, "Unknown")]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(trip_strategy, min_size=0, max_size=25), st.randoms(use_true_random=False))
def test_cleaning_and_report_invariants(spark, specs, rnd):
    rows = to_rows(specs)
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    rules = rule_ops.default_rules()
    clean = enrich.clean_trips(raw, rules)
    n_clean = clean.count()

    funnel = audit.cleaning_funnel(raw, rules).collect()
    assert sum(r["rows_removed"] for r in funnel) + n_clean == len(rows)
    assert funnel[-1]["rows_remaining"] == n_clean
    assert len(funnel) == 6

    shuffled = rules[:]
    rnd.shuffle(shuffled)
    reordered = [rule_ops.CleaningRule(i + 1, r.name, r.reason, r.keep) for i, r in enumerate(shuffled)]
    assert sorted(map(repr, rule_ops.apply_rules(raw, reordered).collect())) == sorted(
        map(repr, rule_ops.apply_rules(raw, rules).collect()))

    labels = spark.createDataFrame(LABELS, "payment_type_id bigint, payment_label string")
    assert sum(r["total_trips"] for r in reports.daily_summary(clean).collect()) == n_clean
    assert sum(r["total_trips"] for r in reports.payment_type_breakdown(clean, labels).collect()) == n_clean
    assert sum(r["trips"] for r in reports.date_hour_demand(clean).collect()) == n_clean

    # Repartitioning the input changes no result.
    spread = spark.createDataFrame(rows, RAW_SCHEMA).repartition(5)
    assert [tuple(r) for r in audit.cleaning_funnel(spread, rules).collect()] == [tuple(r) for r in funnel]
    assert [tuple(r) for r in reports.hourly_demand(enrich.clean_trips(spread, rules)).collect()] == [
        tuple(r) for r in reports.hourly_demand(clean).collect()]


@SETTINGS
@given(st.lists(trip_strategy, min_size=1, max_size=20))
def test_widening_thresholds_never_removes_rows(spark, specs):
    raw = spark.createDataFrame(to_rows(specs), RAW_SCHEMA)
    narrow = rule_ops.apply_rules(raw, rule_ops.default_rules()).count()
    wide = rule_ops.default_rules(rule_ops.Thresholds(
        min_fare=-10.0, min_distance=-2.0, min_passengers=0.0, max_minutes=1000.0, max_cost_per_mile=1e6))
    assert rule_ops.apply_rules(raw, wide).count() >= narrow


def minutes_by_hand(a, b):
    """Minute boundaries crossed from a to b: both truncated to the minute, then subtracted."""
    if a is None or b is None:
        return None
    ta = a.replace(second=0, microsecond=0)
    tb = b.replace(second=0, microsecond=0)
    return int((tb - ta).total_seconds() // 60)


stamp = st.datetimes(min_value=dt.datetime(2023, 12, 30), max_value=dt.datetime(2024, 3, 2))


@SETTINGS
@given(st.lists(st.tuples(maybe(stamp), maybe(stamp)), min_size=1, max_size=40))
def test_minutes_between_matches_truncated_difference(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(minutes_between(F.col("a"), F.col("b"))).collect()]
    assert got == [minutes_by_hand(a, b) for a, b in pairs]


def mean_by_hand(cents):
    """Exact mean of cent amounts, rounded half away from zero to 2 decimals."""
    total = sum(Decimal(c) / 100 for c in cents)
    return float((total / len(cents)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@SETTINGS
@given(st.lists(st.lists(st.integers(min_value=-50_000, max_value=50_000), min_size=1, max_size=6),
                min_size=1, max_size=30))
def test_exact_means_round_midpoints_away_from_zero(spark, groups):
    rows = [(g, c / 100) for g, cents in enumerate(groups) for c in cents]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(exact_mean("v", 2).alias("m")).collect()}
    assert got == {g: mean_by_hand(cents) for g, cents in enumerate(groups)}
