"""Cleaning rules, derived columns and reports on small hand-built trips.

Every trip here (made up for the tests) is one valid trip with the named fields
changed; ``faulty`` has the valid one and, for each rule, one that breaks only it.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelake.functions.timeparts import minutes_between
from farelake.operators import audit, enrich
from farelake.operators import rules as rule_ops
from farelake.plans import reports
from farelake.schema import RAW_COLUMNS, RAW_SCHEMA

DAY = dt.date(2024, 2, 14)


def at(hh, mm, ss=0, day=DAY):
    return dt.datetime(day.year, day.month, day.day, hh, mm, ss)


def trip(**kw):
    row = dict(
        VendorID=2, tpep_pickup_datetime=at(8, 0), tpep_dropoff_datetime=at(8, 24), passenger_count=1.0,
        trip_distance=3.2, RatecodeID=1.0, store_and_fwd_flag="N", PULocationID=100, DOLocationID=61,
        payment_type=1, fare_amount=17.5, extra=1.0, mta_tax=0.5, tip_amount=4.0, tolls_amount=0.0,
        improvement_surcharge=1.0, total_amount=24.0, congestion_surcharge=0.0, airport_fee=0.0,
        source_month="2024-02", file_id=1,
    )
    row.update(kw)
    return tuple(row[c] for c in RAW_COLUMNS)


FAULTS = [
    dict(fare_amount=0.0), dict(trip_distance=0.0), dict(passenger_count=0.0), dict(tpep_dropoff_datetime=at(7, 59)),
    dict(tpep_dropoff_datetime=at(12, 30)), dict(total_amount=400.0),
]

LABELS = [(1, "Credit Card"), (2, "Cash"), (3, "No Charge"), (4, "Dispute"), (5, "Unknown")]


@pytest.fixture()
def faulty(spark):
    rows = [trip()] + [trip(PULocationID=zone, **fault) for zone, fault in enumerate(FAULTS, 101)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture()
def labels(spark):
    return spark.createDataFrame(LABELS, "payment_type_id bigint, payment_label string")


@pytest.fixture()
def rules():
    return rule_ops.default_rules()


def pu(df):
    return sorted(r["PULocationID"] for r in df.select("PULocationID").collect())


@pytest.mark.parametrize("name,gone", [
    (rule_ops.FARE_RULE, 101), (rule_ops.DISTANCE_RULE, 102), (rule_ops.PASSENGER_RULE, 103),
    (rule_ops.TIME_ORDER_RULE, 104), (rule_ops.DURATION_RULE, 105),
])
def test_single_rules_remove_their_violator(faulty, rules, name, gone):
    kept = rule_ops.apply_rule(faulty, rule_ops.rule_by_name(rules, name))
    assert pu(kept) == [p for p in range(100, 107) if p != gone]


def test_cost_per_mile_rule_alone_also_drops_zero_distance(faulty, rules):
    kept = rule_ops.apply_rule(faulty, rule_ops.rule_by_name(rules, rule_ops.COST_PER_MILE_RULE))
    assert pu(kept) == [100, 101, 103, 104, 105]


def test_time_order_with_duration(faulty, rules):
    both = [rule_ops.rule_by_name(rules, rule_ops.TIME_ORDER_RULE), rule_ops.rule_by_name(rules, rule_ops.DURATION_RULE)]
    assert pu(rule_ops.apply_rules(faulty, both)) == [100, 101, 102, 103, 106]


def test_all_rules_keep_only_the_valid_trip(faulty, rules):
    clean = enrich.clean_trips(faulty, rules).collect()
    assert len(clean) == 1
    row = clean[0]
    assert (row["trip_duration_minutes"], row["cost_per_mile"], row["pickup_date"], row["pickup_hour"]) == (
        24, 7.5, DAY, 8)


def test_rule_order_never_changes_survivors(faulty, rules):
    reordered = [rule_ops.CleaningRule(7 - r.step_order, r.name, r.reason, r.keep) for r in rules]
    assert pu(rule_ops.apply_rules(faulty, reordered)) == pu(rule_ops.apply_rules(faulty, rules)) == [100]


def test_funnel_and_totals(faulty, rules):
    funnel = audit.cleaning_funnel(faulty, rules).collect()
    assert [(r["rows_removed"], r["pct_removed"]) for r in funnel] == [(1, 14.29)] * 6
    assert [r["rows_remaining"] for r in funnel] == [6, 5, 4, 3, 2, 1]
    totals = audit.cleaning_totals(faulty, rules).first()
    assert tuple(totals) == (7, 6, 1, 85.7)


def test_reports_on_the_valid_trip(faulty, rules, labels):
    clean = enrich.clean_trips(faulty, rules)
    assert [tuple(r) for r in reports.daily_summary(clean).collect()] == [(DAY, 1, 17.5, 24.0, 3.2)]
    assert [tuple(r) for r in reports.hourly_demand(clean).collect()] == [(8, 1.0, 17.5)]
    assert [tuple(r) for r in reports.pickup_location_ranking(clean).collect()] == [(100, 1, 17.5)]
    assert [tuple(r) for r in reports.payment_type_breakdown(clean, labels).collect()] == [
        (1, "Credit Card", 1, 17.5, 24.0)]


@pytest.mark.parametrize("start,end,minutes", [
    (at(8, 0, 59), at(8, 1, 0), 1),
    (at(8, 0, 1), at(8, 0, 59), 0),
    (at(8, 0, 0), at(11, 0, 59), 180),
    (at(8, 0, 59), at(11, 1, 0), 181),
    (at(23, 59, 30), at(0, 0, 10, day=DAY + dt.timedelta(days=1)), 1),
    (at(12, 30), at(12, 0), -30),
])
def test_minute_boundaries(spark, start, end, minutes):
    df = spark.createDataFrame([(start, end)], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(minutes_between(F.col("a"), F.col("b"))).first()[0] == minutes


def test_minutes_ignore_daylight_saving(spark):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 50), dt.datetime(2024, 3, 10, 2, 30))],
                                   "a timestamp_ntz, b timestamp_ntz")
        assert df.select(minutes_between(F.col("a"), F.col("b"))).first()[0] == 40
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


@pytest.mark.parametrize("changes,first_failed", [
    (dict(tpep_dropoff_datetime=at(11, 0, 59)), None),
    (dict(tpep_pickup_datetime=at(8, 0, 59), tpep_dropoff_datetime=at(11, 1, 0)), 5),
    (dict(tpep_dropoff_datetime=at(8, 0)), 4),
    (dict(fare_amount=None), 1),
    (dict(trip_distance=None), 2),
    (dict(passenger_count=None), 3),
    (dict(tpep_dropoff_datetime=None), 4),
    (dict(total_amount=None), 6),
    (dict(fare_amount=0.0, trip_distance=0.0), 1),
    (dict(trip_distance=1.0, total_amount=100.0), None),
    (dict(trip_distance=1.0, total_amount=100.00004), 6),
    (dict(total_amount=-5.0), None),
])
def test_first_failed_rule(spark, rules, changes, first_failed):
    df = spark.createDataFrame([trip(**changes)], RAW_SCHEMA)
    got = df.select(rule_ops.first_failed_order(rules)).first()[0]
    assert got == first_failed
    assert enrich.clean_trips(df, rules).count() == (1 if first_failed is None else 0)


def test_repeated_rows_are_kept(spark, rules):
    df = spark.createDataFrame([trip(), trip()], RAW_SCHEMA)
    assert enrich.clean_trips(df, rules).count() == 2


def test_hourly_demand_is_a_mean_of_daily_means(spark, rules):
    d1, d2, d3 = dt.date(2023, 1, 10), dt.date(2023, 1, 11), dt.date(2023, 1, 12)
    rows = [trip(tpep_pickup_datetime=at(8, 0, day=d1), tpep_dropoff_datetime=at(8, 10, day=d1), fare_amount=10.0)
            for _ in range(3)]
    rows.append(trip(tpep_pickup_datetime=at(8, 0, day=d2), tpep_dropoff_datetime=at(8, 10, day=d2), fare_amount=30.0))
    rows.append(trip(tpep_pickup_datetime=at(9, 0, day=d3), tpep_dropoff_datetime=at(9, 10, day=d3), fare_amount=12.0))
    clean = enrich.clean_trips(spark.createDataFrame(rows, RAW_SCHEMA), rules)
    got = [tuple(r) for r in reports.hourly_demand(clean).collect()]
    assert got == [(8, 2.0, 20.0), (9, 1.0, 12.0)]


def test_codes_without_label_read_other(spark, rules, labels):
    rows = [trip(payment_type=code) for code in (0, 6, None, 1, 1)]
    clean = enrich.clean_trips(spark.createDataFrame(rows, RAW_SCHEMA), rules)
    got = [tuple(r) for r in reports.payment_type_breakdown(clean, labels).collect()]
    assert got == [(1, "Credit Card", 2, 17.5, 24.0), (0, "Other", 1, 17.5, 24.0), (6, "Other", 1, 17.5, 24.0),
                   (None, "Other", 1, 17.5, 24.0)]
    looked_up = reports.payment_label_lookup(clean, labels)
    assert looked_up.count() == 5


def test_ranking_ties_go_to_lower_ids(spark, rules):
    rows = [trip(PULocationID=z) for z in range(21, 0, -1)]
    clean = enrich.clean_trips(spark.createDataFrame(rows, RAW_SCHEMA), rules)
    got = [r["pickup_location_id"] for r in reports.pickup_location_ranking(clean).collect()]
    assert got == list(range(1, 21))


def test_midpoint_means_round_away_from_zero(spark, rules):
    # Two fares with an odd number of cents: the mean sits exactly on a midpoint.
    rows = [trip(fare_amount=10.01, total_amount=10.01), trip(fare_amount=10.02, total_amount=10.02)]
    clean = enrich.clean_trips(spark.createDataFrame(rows, RAW_SCHEMA), rules)
    assert reports.daily_summary(clean).first()["avg_fare_amount"] == 10.02


def test_empty_input(spark, rules, labels):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    funnel = audit.cleaning_funnel(empty, rules).collect()
    assert [(r["rows_removed"], r["pct_removed"], r["rows_remaining"]) for r in funnel] == [(0, 0.0, 0)] * 6
    assert tuple(audit.cleaning_totals(empty, rules).first()) == (0, 0, 0, 0.0)
    clean = enrich.clean_trips(empty, rules)
    for name in reports.STANDARD_REPORTS:
        assert reports.standard_report(name, clean, labels).count() == 0


def test_custom_thresholds_only_widen(spark, rules):
    rows = [trip(), trip(trip_distance=0.05, total_amount=19.3), trip(passenger_count=0.0),
            trip(tpep_dropoff_datetime=at(12, 0))]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    base = rule_ops.apply_rules(df, rules).count()
    wider = rule_ops.default_rules(rule_ops.Thresholds(min_passengers=0.0, max_minutes=300.0,
                                                       max_cost_per_mile=1000.0))
    assert base == 1
    assert rule_ops.apply_rules(df, wider).count() == 4


def test_user_rule_written_in_sql(faulty, rules):
    # A seventh rule in SQL: keep trips with a tip of at most half the fare.
    tip_rule = rule_ops.sql_rule(7, "tip_over_half_fare", "Tips above half the fare need review",
                                 "tip_amount <= fare_amount / 2")
    extended = rules + [tip_rule]
    funnel = audit.cleaning_funnel(faulty, extended).collect()
    assert [r["step"] for r in funnel][-1] == "tip_over_half_fare"
    assert funnel[-1]["rows_removed"] == 0
    assert pu(rule_ops.apply_rules(faulty, extended)) == [100]
    only_tip = rule_ops.apply_rule(faulty, tip_rule)
    # Fare 0 with a tip breaks the new rule.
    assert 101 not in pu(only_tip)
