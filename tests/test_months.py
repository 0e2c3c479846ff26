"""Monthly files: one Parquet file per month, loaded once per month label."""

import os

import pytest
from pyspark.sql import functions as F

from farelake.plans import storage
from farelake.sources import months
from farelake.sources.feed import read_trip_table
from farelake.sources.lookups import payment_labels


def write_months(spark, data_dir, folder):
    """Month files built from the landed rows of two months (the older layout for March)."""
    trips = read_trip_table(spark, data_dir).drop("file_id")
    old = read_trip_table(spark, data_dir, "taxi_trips_old_layout").drop("file_id")
    jan = trips.where(F.month("tpep_pickup_datetime") == 1)
    mar = old.where(F.month("tpep_pickup_datetime") == 2)
    jan.coalesce(1).write.parquet(os.path.join(folder, months.month_file_name(2024, 1)))
    mar.coalesce(1).write.parquet(os.path.join(folder, months.month_file_name(2024, 3)))
    return jan.count(), mar.count()


def test_month_names():
    assert months.month_file_name(2023, 1) == "yellow_tripdata_2023-01.parquet"
    assert months.month_label(2024, 11) == "2024-11"


def test_monthly_ingest_loads_each_month_once(spark, sf001, scratch):
    base = os.path.join(scratch, "landed")
    n_jan, n_mar = write_months(spark, sf001, base)
    store = storage.TripStore(os.path.join(scratch, "store"))
    first = {r["source_month"]: (r["rows"], r["loaded"]) for r in
             storage.ingest_months(spark, base, [(2024, 1), (2024, 3)], store).collect()}
    assert first == {"2024-01": (n_jan, True), "2024-03": (n_mar, True)}
    second = {r["source_month"]: (r["rows"], r["loaded"]) for r in
              storage.ingest_months(spark, base, [(2024, 1), (2024, 3)], store).collect()}
    assert second == {"2024-01": (n_jan, False), "2024-03": (n_mar, False)}
    raw = storage.read_raw(spark, store)
    assert raw.count() == n_jan + n_mar
    assert dict(raw.groupBy("source_month").count().collect()) == {"2024-01": n_jan, "2024-03": n_mar}
    assert raw.schema == storage.RAW_SCHEMA


def test_half_loaded_month_is_completed(spark, sf001, scratch):
    base = os.path.join(scratch, "landed")
    n_jan, _ = write_months(spark, sf001, base)
    store = storage.TripStore(os.path.join(scratch, "store"))
    # what a load that was stopped while it committed leaves behind
    rows = months.read_month_files(spark, base, [(2024, 1)]).withColumn("file_id", F.lit(None).cast("long"))
    rows.where("PULocationID > 100").write.partitionBy("source_month").parquet(store.raw_path)
    half = storage.read_raw(spark, store).count()
    assert 0 < half < n_jan
    assert [tuple(r) for r in storage.ingest_months(spark, base, [(2024, 1)], store).collect()] == [("2024-01", n_jan - half, True)]
    raw = storage.read_raw(spark, store).select(rows.columns)
    assert raw.exceptAll(rows).isEmpty() and rows.exceptAll(raw).isEmpty()


def test_missing_month_fails(spark, scratch):
    store = storage.TripStore(os.path.join(scratch, "store"))
    with pytest.raises(Exception):
        storage.ingest_months(spark, os.path.join(scratch, "nothing"), [(2030, 1)], store)


def test_inline_payment_labels(spark, capsys):
    rows = [tuple(r) for r in payment_labels(spark).orderBy("payment_type_id").collect()]
    assert rows == [(1, "Credit Card"), (2, "Cash"), (3, "No Charge"), (4, "Dispute"), (5, "Unknown")]
    payment_labels(spark).explain()
    assert "LocalTableScan" in capsys.readouterr().out


def test_conform_by_position_ignores_renamed_headers(spark, sf001, scratch):
    trips = read_trip_table(spark, sf001).drop("file_id").limit(50)
    renamed = trips.toDF(*[f"col_{i}" for i in range(len(trips.columns))])
    base = os.path.join(scratch, "renamed")
    renamed.write.parquet(os.path.join(base, months.month_file_name(2024, 2)))
    by_position = months.read_month_file(spark, base, 2024, 2, by_position=True)
    assert by_position.drop("source_month").columns == trips.columns
    assert sorted(map(repr, by_position.drop("source_month").collect())) == sorted(map(repr, trips.collect()))
    with pytest.raises(Exception):
        months.read_month_file(spark, base, 2024, 2)
