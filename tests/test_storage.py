"""Stored tables: idempotent ingest, whole-table rebuild, audit, CSV export."""

import csv
import glob
import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from farelake import jobs
from farelake.operators import audit as audit_ops
from farelake.operators import rules as rule_ops
from farelake.plans import pipeline, reports, storage
from farelake.plans.loading import RAW_TRIPS_SQL
from farelake.session import write_partitioned
from farelake.sources.feed import read_landed_feed
from farelake.sources.lookups import read_payment_codes
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_connection


@pytest.fixture()
def store(scratch):
    return storage.TripStore(os.path.join(scratch, "store"))


def test_ingest_is_idempotent(spark, sf001, store):
    feed = read_landed_feed(spark, sf001)
    first = storage.ingest(spark, feed, store).collect()
    assert len(first) == 12
    rows = spark_rows(storage.read_raw(spark, store))
    assert_same_rows(rows, duck_rows(duck_connection(sf001), RAW_TRIPS_SQL), label="raw")
    again = storage.ingest(spark, feed, store).collect()
    assert again == []
    assert storage.read_raw(spark, store).count() == len(rows)
    assert spark.catalog.databaseExists("raw") and spark.catalog.databaseExists("analytics")
    ingest_rows = storage.read_audit(spark, store).where(F.col("entry_type") == "ingest")
    assert ingest_rows.agg(F.sum("rows")).first()[0] == len(rows)
    assert os.path.isdir(os.path.join(store.raw_path, "source_month=2024-01"))


def test_partitioned_write_starts_before_all_rows_are_read(spark, scratch):
    path = os.path.join(scratch, "table")

    def watched(batches):
        yield from (batch.assign(seen=False) for batch in batches)
        deadline = time.time() + 20
        while not (files := glob.glob(f"{path}/**/*.parquet", recursive=True)) and time.time() < deadline:
            time.sleep(0.1)
        yield pd.DataFrame({"id": [-1], "month": ["b"], "seen": [bool(files)]})

    rows = spark.range(0, 100_000, 1, 1).select("id", F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("month"))
    write_partitioned(rows.mapInPandas(watched, "id long, month string, seen boolean"), "month", path, "error")
    stored = spark.read.parquet(path)
    assert stored.groupBy("month").count().orderBy("month").collect() == [("a", 50_000), ("b", 50_001)]
    assert stored.where("id = -1").first().seen


def test_raw_row_count_before_and_after_load(spark, sf001, store):
    assert storage.raw_row_count(spark, store).first()[0] == 0
    storage.ingest(spark, read_landed_feed(spark, sf001), store)
    assert storage.raw_row_count(spark, store).first()[0] == jobs.raw_trips(spark, sf001).count()


def test_rebuild_matches_clean_rows_and_funnel(spark, sf001, store):
    feed = read_landed_feed(spark, sf001)
    rules = rule_ops.default_rules()
    storage.ingest(spark, feed, store)
    funnel = storage.rebuild_clean(spark, store, rules).collect()
    clean = spark_rows(storage.read_clean(spark, store))
    assert_same_rows(clean, spark_rows(jobs.clean_trips(spark, sf001)), label="clean")
    assert_same_rows([tuple(r) for r in funnel], spark_rows(jobs.cleaning_funnel(spark, sf001)), label="funnel")
    raw_rows = storage.read_raw(spark, store).count()
    assert sum(r["rows_removed"] for r in funnel) + len(clean) == raw_rows
    # A second build over the same raw gives an equal table.
    storage.rebuild_clean(spark, store, rules)
    assert_same_rows(spark_rows(storage.read_clean(spark, store)), clean, label="rebuild")


def test_rebuild_replaces_whole_table(spark, sf001, store, scratch):
    rules = rule_ops.default_rules()
    storage.ingest(spark, read_landed_feed(spark, sf001), store)
    storage.rebuild_clean(spark, store, rules)
    # A second store whose raw table holds a single month: its rebuild keeps only that month.
    one_month = storage.TripStore(os.path.join(scratch, "one_month"))
    storage.read_raw(spark, store).where(F.col("source_month") == "2024-03").write.partitionBy(
        "source_month"
    ).parquet(one_month.raw_path)
    storage.rebuild_clean(spark, one_month, rules)
    months = {r[0] for r in storage.read_clean(spark, one_month).select("source_month").distinct().collect()}
    assert months == {"2024-03"}
    # Rebuilding over an existing clean table replaces it: overwrite one_month's clean from an empty raw.
    empty = storage.TripStore(os.path.join(scratch, "empty"))
    spark.createDataFrame([], storage.RAW_SCHEMA).write.partitionBy("source_month").parquet(empty.raw_path)
    storage.read_clean(spark, store).write.partitionBy("source_month").parquet(empty.clean_path)
    funnel = storage.rebuild_clean(spark, empty, rules).collect()
    assert len(funnel) == 6
    assert all(r["rows_removed"] == 0 and r["pct_removed"] == 0.0 and r["rows_remaining"] == 0 for r in funnel)
    assert storage.read_clean(spark, empty).count() == 0
    assert not glob.glob(os.path.join(empty.clean_path, "source_month=*"))


def test_export_reports_keep_order_and_values(spark, sf001, store):
    feed = read_landed_feed(spark, sf001)
    labels = read_payment_codes(spark, os.path.join(sf001, "payment_codes.parquet"))
    storage.ingest(spark, feed, store)
    storage.rebuild_clean(spark, store, rule_ops.default_rules())
    written = dict(spark_rows(storage.export_reports(spark, store, labels)))
    clean = storage.read_clean(spark, store)
    for name in reports.STANDARD_REPORTS:
        expected = spark_rows(reports.standard_report(name, clean, labels))
        parts = glob.glob(os.path.join(store.reports_dir, name, "part-*.csv"))
        assert len(parts) == 1
        with open(parts[0], newline="") as fh:
            lines = list(csv.reader(fh))
        assert lines[0] == reports.standard_report(name, clean, labels).columns
        assert written[name] == len(expected) == len(lines) - 1
        for got, exp in zip(lines[1:], expected):
            assert [("" if v is None else str(v)) for v in exp] == got or all(
                (g == "" and e is None) or (e is not None and str(e) == g) or (e is not None and float(g) == float(e))
                for g, e in zip(got, exp)
            ), (name, got, exp)
    # Re-running replaces the files with the same content.
    again = dict(spark_rows(storage.export_reports(spark, store, labels)))
    assert again == written


def test_full_refresh_is_repeatable(spark, sf001, store):
    feed = read_landed_feed(spark, sf001)
    labels = read_payment_codes(spark, os.path.join(sf001, "payment_codes.parquet"))
    rules = rule_ops.default_rules()
    first = sorted(spark_rows(pipeline.full_refresh(spark, feed, store, rules, labels)))
    second = sorted(spark_rows(pipeline.full_refresh(spark, feed, store, rules, labels)))
    assert first == second
    removed = spark_rows(audit_ops.cleaning_funnel(storage.read_raw(spark, store), rules))
    assert sum(r[0] - r[1] for r in [(a[1], a[2]) for a in first]) == sum(r[3] for r in removed)
    audit_rows = storage.read_audit(spark, store)
    assert audit_rows.select("run_id").distinct().count() == 2


def test_bundled_sql_report_counts_both_tables(spark, sf0001):
    rows = jobs.sql_report(spark, sf0001).collect()
    assert sum(r.raw_rows for r in rows) == jobs.raw_row_count(spark, sf0001).first()[0]
    assert sum(r.clean_rows for r in rows) == jobs.clean_trips(spark, sf0001).count()
    assert all(0 <= r.pct_kept <= 100 for r in rows)


def test_sql_report(spark, sf001, store, scratch):
    storage.ingest(spark, read_landed_feed(spark, sf001), store)
    storage.rebuild_clean(spark, store, rule_ops.default_rules())
    path = os.path.join(scratch, "months.sql")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("SELECT source_month, COUNT(*) AS n FROM analytics.yellow_taxi_clean GROUP BY source_month")
    result = dict(spark_rows(pipeline.run_sql_report(spark, store, path)))
    expected = dict(spark_rows(storage.read_clean(spark, store).groupBy("source_month").count()))
    assert result == expected
    assert glob.glob(os.path.join(store.reports_dir, "months", "part-*.csv"))
    with pytest.raises(FileNotFoundError):
        pipeline.run_sql_report(spark, store, os.path.join(scratch, "missing.sql"))


def test_failing_report_stops_export(spark, sf001, store):
    labels = read_payment_codes(spark, os.path.join(sf001, "payment_codes.parquet"))
    storage.ingest(spark, read_landed_feed(spark, sf001), store)
    storage.rebuild_clean(spark, store, rule_ops.default_rules())
    with pytest.raises(storage.ReportExportError, match="no_such_report"):
        storage.export_reports(spark, store, labels, names=["daily_summary", "no_such_report", "hourly_demand"])
    assert os.path.isdir(os.path.join(store.reports_dir, "daily_summary"))
    assert not os.path.exists(os.path.join(store.reports_dir, "hourly_demand"))


def test_month_rebuild_equals_full_rebuild(spark, sf001, store, scratch):
    rules = rule_ops.default_rules()
    storage.ingest(spark, read_landed_feed(spark, sf001), store)
    storage.rebuild_clean(spark, store, rules)
    full = spark_rows(storage.read_clean(spark, store))
    # Rebuild two months only: the table stays equal to the full rebuild.
    funnel = storage.rebuild_clean(spark, store, rules, months=["2024-02", "2024-05"]).collect()
    assert_same_rows(spark_rows(storage.read_clean(spark, store)), full, label="months")
    raw_two = storage.read_raw(spark, store).where(F.col("source_month").isin("2024-02", "2024-05"))
    assert_same_rows([tuple(r) for r in funnel], spark_rows(audit_ops.cleaning_funnel(raw_two, rules)), label="funnel")


def test_shared_partials_give_the_same_reports(spark, sf001):
    clean = jobs.clean_trips(spark, sf001)
    labels = read_payment_codes(spark, os.path.join(sf001, "payment_codes.parquet"))
    parts = reports.shared_partials(clean)
    for name in reports.STANDARD_REPORTS:
        shared = spark_rows(reports.report_from_shared(name, parts, labels))
        alone = spark_rows(reports.standard_report(name, clean, labels))
        assert shared == alone, name


def test_partials_of_parts_merge_to_the_same_reports(spark, sf001):
    clean = jobs.clean_trips(spark, sf001)
    labels = read_payment_codes(spark, os.path.join(sf001, "payment_codes.parquet"))
    early = F.col("source_month") < "2024-03"
    parts = reports.shared_partials(clean.where(early)).unionByName(reports.shared_partials(clean.where(~early)))
    merged = reports.merge_partials(parts)
    for name in reports.STANDARD_REPORTS:
        assert spark_rows(reports.report_from_shared(name, merged, labels)) == spark_rows(
            reports.standard_report(name, clean, labels)), name


def test_ingest_completes_a_half_written_file(spark, sf001, store):
    """A load that stopped while committing leaves some rows of a file; the next one adds the others."""
    expected = spark_rows(jobs.raw_trips(spark, sf001))
    raw = jobs.raw_trips(spark, sf001)
    file_id = raw.groupBy("file_id").count().orderBy(F.desc("count")).first()[0]
    raw.where(F.col("file_id") == file_id).limit(5).write.partitionBy("source_month").parquet(store.raw_path)
    feed = read_landed_feed(spark, sf001)
    loaded = {r.file_id: r.rows_loaded for r in storage.ingest(spark, feed, store).collect()}
    assert_same_rows(spark_rows(storage.read_raw(spark, store)), expected, label="raw")
    assert sum(loaded.values()) == len(expected) - 5
    assert storage.ingest(spark, feed, store).collect() == []


def test_export_follows_the_stored_clean_table(spark, sf001, store):
    """Stopped after the clean table was rebuilt with new limits, an export reports the new table."""
    labels = read_payment_codes(spark, os.path.join(sf001, "payment_codes.parquet"))
    storage.ingest(spark, read_landed_feed(spark, sf001), store)

    def exported():
        storage.export_reports(spark, store, labels)
        path = os.path.join(store.reports_dir, "payment_type_breakdown")
        return spark.read.option("header", True).csv(path).agg(F.sum("total_trips").cast("long")).first()[0]

    storage.rebuild_clean(spark, store, rule_ops.default_rules())
    before = exported()
    assert before == storage.read_clean(spark, store).count()
    storage.rebuild_clean(spark, store, rule_ops.default_rules(rule_ops.Thresholds(min_fare=40.0)))
    after = exported()
    assert after == storage.read_clean(spark, store).count() < before
