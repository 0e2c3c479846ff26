"""Each job against its SQL statement run by DuckDB, over the same tables."""

import pytest

from farelake import jobs
from farelake.operators import audit, drift, enrich, fleet, profile, release, rules, spread
from farelake.plans import loading, reports
from farelake.sources import feed
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_connection

# (job, SQL statement, whether row order is part of the result)
CASES = [
    ("parquet_scan", jobs.parquet_scan, feed.PARQUET_SCAN_SQL, False),
    ("conform_schema", jobs.conform_schema, feed.CONFORM_SCHEMA_SQL, False),
    ("tag_source_month", jobs.tag_source_month, feed.TAG_SOURCE_MONTH_SQL, False),
    ("month_manifest_scan", jobs.month_manifest_scan, loading.MONTH_MANIFEST_SCAN_SQL, False),
    ("ingest_load_counts", jobs.ingest_load_counts, loading.INGEST_LOAD_COUNTS_SQL, False),
    ("ingest_month_totals", jobs.ingest_month_totals, loading.INGEST_MONTH_TOTALS_SQL, True),
    ("raw_trips", jobs.raw_trips, loading.RAW_TRIPS_SQL, False),
    ("filter_fare", jobs.filter_fare, rules.FILTER_FARE_SQL, False),
    ("filter_distance", jobs.filter_distance, rules.FILTER_DISTANCE_SQL, False),
    ("filter_passengers", jobs.filter_passengers, rules.FILTER_PASSENGERS_SQL, False),
    ("filter_time_order", jobs.filter_time_order, rules.FILTER_TIME_ORDER_SQL, False),
    ("filter_duration", jobs.filter_duration, rules.FILTER_DURATION_SQL, False),
    ("filter_cost_per_mile", jobs.filter_cost_per_mile, rules.FILTER_COST_PER_MILE_SQL, False),
    ("custom_rules", jobs.custom_rules, rules.CUSTOM_RULES_SQL, False),
    ("derived_columns", jobs.derived_columns, enrich.DERIVED_COLUMNS_SQL, False),
    ("clean_trips", jobs.clean_trips, enrich.CLEAN_TRIPS_SQL, False),
    ("cleaning_funnel", jobs.cleaning_funnel, audit.CLEANING_FUNNEL_SQL, False),
    ("cleaning_totals", jobs.cleaning_totals, audit.CLEANING_TOTALS_SQL, False),
    ("funnel_by_month", jobs.funnel_by_month, audit.FUNNEL_BY_MONTH_SQL, False),
    ("rule_violation_counts", jobs.rule_violation_counts, audit.RULE_VIOLATION_COUNTS_SQL, False),
    ("quarantine_rejected_rows", jobs.quarantine_rejected_rows, audit.QUARANTINE_REJECTED_ROWS_SQL, False),
    ("daily_summary", jobs.daily_summary, reports.DAILY_SUMMARY_SQL, True),
    ("hourly_demand", jobs.hourly_demand, reports.HOURLY_DEMAND_SQL, True),
    ("date_hour_demand", jobs.date_hour_demand, reports.DATE_HOUR_DEMAND_SQL, False),
    ("pickup_location_ranking", jobs.pickup_location_ranking, reports.PICKUP_LOCATION_RANKING_SQL, True),
    ("payment_type_breakdown", jobs.payment_type_breakdown, reports.PAYMENT_TYPE_BREAKDOWN_SQL, True),
    ("payment_label_lookup", jobs.payment_label_lookup, reports.PAYMENT_LABEL_LOOKUP_SQL, False),
    ("location_payment_breakdown", jobs.location_payment_breakdown, reports.LOCATION_PAYMENT_BREAKDOWN_SQL, False),
    ("pickup_tip_pct", jobs.pickup_tip_pct, reports.PICKUP_TIP_PCT_SQL, True),
    ("daily_top_locations", jobs.daily_top_locations, reports.DAILY_TOP_LOCATIONS_SQL, False),
    ("monthly_summary", jobs.monthly_summary, reports.MONTHLY_SUMMARY_SQL, True),
    ("funnel_by_vendor", jobs.funnel_by_vendor, audit.FUNNEL_BY_VENDOR_SQL, False),
    ("tip_pct_by_hour", jobs.tip_pct_by_hour, reports.TIP_PCT_BY_HOUR_SQL, True),
    ("airport_trip_summary", jobs.airport_trip_summary, reports.AIRPORT_TRIP_SUMMARY_SQL, True),
    ("taxis_in_use", jobs.taxis_in_use, fleet.TAXIS_IN_USE_SQL, False),
    ("ride_sharing_potential", jobs.ride_sharing_potential, fleet.RIDE_SHARING_POTENTIAL_SQL, False),
    ("fare_outlier_trips", jobs.fare_outlier_trips, spread.FARE_OUTLIER_TRIPS_SQL, False),
    ("zone_pair_duration_spread", jobs.zone_pair_duration_spread, spread.ZONE_PAIR_DURATION_SPREAD_SQL, False),
    ("feed_drift", jobs.feed_drift, drift.FEED_DRIFT_SQL, False),
    ("public_trip_release", jobs.public_trip_release, release.PUBLIC_TRIP_RELEASE_SQL, False),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_statement(spark, folder, name, job, sql, ordered):
    con = duck_connection(folder)
    expected = duck_rows(con, sql)
    df = job(spark, folder)
    assert_same_rows(spark_rows(df), expected, ordered=ordered, label=name)

PROFILE_CASES = [
    ("raw_row_count", jobs.raw_row_count, profile.RAW_ROW_COUNT_SQL, False),
    ("raw_duplicate_rows", jobs.raw_duplicate_rows, profile.RAW_DUPLICATE_ROWS_SQL, False),
    ("pickup_outside_month", jobs.pickup_outside_month, profile.PICKUP_OUTSIDE_MONTH_SQL, False),
    ("raw_column_profile", jobs.raw_column_profile, profile.RAW_COLUMN_PROFILE_SQL, False),
    ("late_file_arrivals", jobs.late_file_arrivals, profile.LATE_FILE_ARRIVALS_SQL, False),
    ("redelivery_changes", jobs.redelivery_changes, profile.REDELIVERY_CHANGES_SQL, False),
    ("flag_variant_profile", jobs.flag_variant_profile, profile.FLAG_VARIANT_PROFILE_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", PROFILE_CASES, ids=[c[0] for c in PROFILE_CASES])
def test_profile_matches_sql_statement(spark, folder, name, job, sql, ordered):
    con = duck_connection(folder)
    expected = duck_rows(con, sql)
    df = job(spark, folder)
    assert_same_rows(spark_rows(df), expected, ordered=ordered, label=name)
