"""Physical plans stay scalable; landing helpers keep their laws."""

import re

import pytest
from pyspark.sql import functions as F

from farelake import jobs
from farelake.operators import rules as rule_ops
from farelake.plans import reports
from farelake.sources import feed
from tests.compare import assert_same_rows, spark_rows


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_funnel_reads_raw_once_and_shuffles_once(spark, sf001, capsys):
    text = plan_text(jobs.cleaning_funnel(spark, sf001), capsys)
    body = text.split("\n\n(1)")[0]
    # The trip tables are scanned once for rows and once (file_id only) for the load decision.
    assert body.count("Scan parquet") == 5
    assert "SortMergeJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_reports_broadcast_labels_and_never_shuffle_trip_rows_for_joins(spark, sf001, capsys):
    text = plan_text(jobs.payment_type_breakdown(spark, sf001), capsys)
    assert "SortMergeJoin" not in text
    assert text.count("BroadcastHashJoin") >= 2
    assert "PythonUDF" not in text


@pytest.mark.parametrize("job", [
    jobs.daily_summary, jobs.hourly_demand, jobs.pickup_location_ranking, jobs.payment_type_breakdown, jobs.cleaning_funnel])
def test_trips_are_not_shuffled_without_broadcasts(spark, sf001, capsys, job):
    original = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(job(spark, sf001), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", original)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", text)
    assert shuffled and not [columns for columns in shuffled if re.search(r"\b(fare_amount|trip_distance|tpep_\w+)#", columns)]


def test_repeated_rows_are_grouped_in_shares(spark, sf001, capsys):
    jobs.raw_duplicate_rows(spark, sf001).explain()
    shares = capsys.readouterr().out.split("REPARTITION_BY_COL")
    assert len(shares) == 2 and "HashAggregate(keys=[VendorID" in shares[0]
    assert "HashAggregate(keys=[VendorID" not in shares[1]


def test_report_amounts_are_made_decimals_once(spark, sf001, capsys):
    reports.shared_partials(jobs.clean_trips(spark, sf001)).explain()
    sums, trips = capsys.readouterr().out.split("Expand", 1)
    assert "as decimal(20,6)" in trips and "as decimal(20,6)" not in sums


def test_rule_filters_reach_the_scan(spark, sf001, capsys):
    text = plan_text(jobs.clean_trips(spark, sf001), capsys)
    assert "GreaterThan(fare_amount,0.0)" in text
    assert "GreaterThan(trip_distance,0.0)" in text
    assert "GreaterThanOrEqual(passenger_count,1.0)" in text


def test_reports_read_only_needed_columns(spark, sf001, capsys):
    text = plan_text(jobs.pickup_location_ranking(spark, sf001), capsys)
    read = [line for line in text.splitlines() if line.startswith("ReadSchema") and "tpep_pickup" in line][0]
    assert "tip_amount" not in read and "airport_fee" not in read and "VendorID" not in read
    assert "TakeOrderedAndProject" in text


def test_file_schema_check_reports_old_layout(spark, sf001):
    got = sorted(spark_rows(jobs.file_schema_check(spark, sf001)))
    old_ids = {r[0] for r in feed.read_trip_table(spark, sf001, feed.OLD_LAYOUT_TABLE).select("file_id").distinct().collect()}
    expected = sorted(
        (fid, col, found, exp, issue)
        for fid in old_ids
        for col, found, exp, issue in [
            ("VendorID", "int", "bigint", "type"),
            ("passenger_count", "bigint", "double", "type"),
            ("RatecodeID", "bigint", "double", "type"),
            ("PULocationID", "int", "bigint", "type"),
            ("DOLocationID", "int", "bigint", "type"),
            ("Airport_fee", "double", "double", "name_case"),
        ]
    )
    assert got == expected


def test_schema_differences_cover_missing_and_extra(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "VENDORID bigint, surprise string, file_id double")
    diffs = {d[0]: d for d in feed.schema_differences(df.schema)}
    assert diffs["VENDORID"][3] == "name_case"
    assert diffs["surprise"] == ("surprise", "string", None, "extra")
    assert diffs["file_id"] == ("file_id", "double", "bigint", "type")
    assert diffs["airport_fee"] == ("airport_fee", None, "double", "missing")


def test_conforming_current_layout_changes_nothing(spark, sf001):
    cur = feed.read_trip_table(spark, sf001)
    assert_same_rows(spark_rows(feed.conform_layout(cur)), spark_rows(cur), label="conform")
    old = feed.read_trip_table(spark, sf001, feed.OLD_LAYOUT_TABLE)
    assert jobs.conform_schema(spark, sf001).count() == old.count()


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_clean_rows_do_not_depend_on_session_zone(spark, sf001, zone):
    original = spark.conf.get("spark.sql.session.timeZone")
    expected = spark_rows(jobs.clean_trips(spark, sf001))
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = spark_rows(jobs.clean_trips(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert_same_rows(got, expected, label=zone)


def test_filters_are_idempotent_and_partition_raw(spark, sf001):
    raw = jobs.raw_trips(spark, sf001)
    kept = jobs.filter_duration(spark, sf001)
    rule = rule_ops.rule_by_name(jobs.Inputs(spark, sf001).rules, rule_ops.DURATION_RULE)
    twice = rule_ops.apply_rule(kept, rule)
    assert twice.count() == kept.count()
    removed = raw.where(~F.coalesce(rule.keep, F.lit(False)))
    assert kept.count() + removed.count() == raw.count()


def test_layout_validation(spark, sf001):
    old = feed.read_trip_table(spark, sf001, feed.OLD_LAYOUT_TABLE)
    accepted = feed.validate_layout(old.schema)
    assert {d[3] for d in accepted} == {"type", "name_case"}
    broken = spark.createDataFrame([("x",)], "fare_amount string")
    with pytest.raises(feed.LayoutError):
        feed.validate_layout(broken.schema)
