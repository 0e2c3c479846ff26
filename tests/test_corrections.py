"""Replaced and repaired batches of the stored tables, on small hand-made deliveries."""

import datetime as dt
import glob
import os

import pytest

from farelake import jobs
from farelake.operators import enrich
from farelake.operators import rules as rule_ops
from farelake.plans import corrections, pipeline, storage
from farelake.schema import LANDED_SCHEMA, MANIFEST_SCHEMA, RAW_COLUMNS
from farelake.sources.feed import LandedFeed
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_root, duck_connection
from tests.test_fixture_rules import LABELS, trip


def landed_trip(file_id, **changes):
    row = dict(zip(RAW_COLUMNS, trip(file_id=file_id, **changes)))
    return tuple(row[c] for c in LANDED_SCHEMA.names)


@pytest.fixture()
def rules(spark):
    return rule_ops.default_rules()


@pytest.fixture()
def labels(spark):
    return spark.createDataFrame(LABELS, "payment_type_id bigint, payment_label string")


@pytest.fixture()
def feed(spark):
    """Batch 1 comes three times (the last one empty), batch 2 with an empty file first, batch 3 once."""
    files = [(1, "2024-01", 1, 1), (2, "2024-01", 1, 2), (3, "2024-01", 1, 3), (4, "2024-02", 2, 1), (5, "2024-02", 2, 2), (6, "2024-02", 3, 1)]
    manifest = [(i, f"f{i}", month, shard, revision, dt.datetime(2024, 3, i)) for i, month, shard, revision in files]
    trips = [landed_trip(1), landed_trip(1), landed_trip(1, fare_amount=-5.0), landed_trip(2), landed_trip(2, fare_amount=18.5),
             landed_trip(5, airport_fee=None), landed_trip(6, tip_amount=None, extra=0.0), landed_trip(6), landed_trip(6)]
    return LandedFeed(spark.createDataFrame(manifest, MANIFEST_SCHEMA), {"current": spark.createDataFrame(trips, LANDED_SCHEMA)})


@pytest.fixture()
def store(spark, feed, labels, rules, scratch):
    store = storage.TripStore(os.path.join(scratch, "store"))
    pipeline.full_refresh(spark, feed, store, rules, labels)
    return store


def raw(spark, store):
    return sorted(map(str, spark_rows(storage.read_raw(spark, store))))


def assert_clean_follows(spark, store):
    assert_same_rows(spark_rows(storage.read_clean(spark, store)), spark_rows(enrich.clean_trips(storage.read_raw(spark, store), rule_ops.default_rules())))


def test_restatement_takes_the_latest_delivery_with_rows(spark, feed, store, labels, rules):
    found = corrections.restatement_by_month(spark, feed, store, rules, labels).orderBy("source_month")
    assert spark_rows(found) == [("2024-01", 1, 3, 2, 2, 2, 17.5, 18.0), ("2024-02", 0, 4, 4, 4, 4, 17.5, 17.5)]
    after = raw(spark, store)
    assert {r.file_id for r in storage.read_raw(spark, store).collect()} == {2, 5, 6}
    assert_clean_follows(spark, store)
    # neither a second run nor a later load changes anything
    assert corrections.restate_redeliveries(spark, feed, store, rules, labels).count() == 0
    pipeline.full_refresh(spark, feed, store, rules, labels)
    assert raw(spark, store) == after
    storage.register_tables(spark, store)
    assert spark.table("raw.yellow_taxi_raw").count() == len(after)
    storage.register_tables(spark, store)


@pytest.mark.parametrize("stopped", ["_latest_version", "bring_in_line"])
def test_stopped_restatement_leaves_old_or_new_rows(spark, feed, store, labels, rules, monkeypatch, stopped):
    def stop(*args):
        raise InterruptedError

    before = raw(spark, store)
    with monkeypatch.context() as patch:
        patch.setattr(corrections, stopped, stop)  # before the rows count, or after
        with pytest.raises(InterruptedError):
            corrections.restate_redeliveries(spark, feed, store, rules, labels)
    ids = {r.file_id for r in storage.read_raw(spark, store).collect()}
    assert raw(spark, store) == before if stopped == "_latest_version" else ids == {2, 5, 6}
    corrections.restate_redeliveries(spark, feed, store, rules, labels)
    assert {r.file_id for r in storage.read_raw(spark, store).collect()} == {2, 5, 6}
    assert storage.read_raw(spark, store).count() == 6
    assert_clean_follows(spark, store)


def test_repair_restores_missing_and_doubled_rows(spark, feed, store, labels, rules, scratch):
    # damage made up for the test: file 1 lost a row, file 5 lost all, file 6 has one row twice and a null moved
    rows = storage.read_raw(spark, store).collect()
    kept = [r for r in rows if r.file_id == 6 and r.tip_amount is not None]
    kept += kept[:1] + [r for r in rows if r.file_id == 1][:2] + [trip(file_id=6, extra=None, tip_amount=0.0)]
    damaged = storage.TripStore(os.path.join(scratch, "damaged"))
    spark.createDataFrame([tuple(r) for r in kept], storage.RAW_SCHEMA).write.partitionBy("source_month").parquet(damaged.raw_path)
    found = corrections.repair_batches(spark, feed, damaged, rules, labels).orderBy("shard")
    assert [tuple(r)[2:] for r in found.collect()] == [(1, 3, 2, 1, 0, "repaired"), (5, 1, 0, 1, 0, "repaired"), (6, 3, 4, 1, 2, "repaired")]
    assert raw(spark, damaged) == raw(spark, store)
    assert_clean_follows(spark, damaged)
    files = set(glob.glob(damaged.raw_path + "/**/*.parquet", recursive=True))
    again = corrections.repair_batches(spark, feed, damaged, rules, labels).collect()
    assert {(r.state, r.missing_rows, r.surplus_rows) for r in again} == {("intact", 0, 0)}
    assert files == set(glob.glob(damaged.raw_path + "/**/*.parquet", recursive=True))
    pipeline.full_refresh(spark, feed, damaged, rules, labels)
    assert raw(spark, damaged) == raw(spark, store)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restatement_job(spark, folder):
    folder = os.path.join(data_root(), folder)
    found = spark_rows(jobs.redelivery_restatement(spark, folder))
    assert any(r[1] for r in found)
    assert_same_rows(found, duck_rows(duck_connection(folder), corrections.REDELIVERY_RESTATEMENT_SQL))
