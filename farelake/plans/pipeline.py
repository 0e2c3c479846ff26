"""End-to-end runs over a store: ingest, clean-table rebuild, reports, SQL reports."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.plans import storage
from farelake.plans.storage import TripStore
from farelake.sources.feed import LandedFeed


def full_refresh(spark: SparkSession, feed: LandedFeed, store: TripStore, rules, labels: DataFrame,
                 run_id: str = None) -> DataFrame:
    """Ingest landed batches, rebuild the clean table, export the four reports.

    A failing stage raises and later stages do not run.  Running again over
    the same landed files loads nothing and leaves equal tables and
    reports.  Returns ``source_month, raw_rows, clean_rows`` of the stored
    tables after the run.
    """
    run_id = run_id or storage.new_run_id()
    storage.ingest(spark, feed, store, run_id)
    storage.rebuild_clean(spark, store, rules, run_id)
    storage.export_reports(spark, store, labels)
    return month_counts(spark, store)


def month_counts(spark: SparkSession, store: TripStore) -> DataFrame:
    """Per month label of the stored raw table: raw rows and clean rows."""
    raw = storage.read_raw(spark, store).groupBy("source_month").agg(F.count(F.lit(1)).alias("raw_rows"))
    clean = storage.read_clean(spark, store).groupBy("source_month").agg(F.count(F.lit(1)).alias("clean_rows"))
    return raw.join(clean, "source_month", "left").select(
        "source_month",
        F.col("raw_rows").cast("long"),
        F.coalesce(F.col("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"),
    )


def run_sql_report(spark: SparkSession, store: TripStore, sql_path: str, out_path: str = None) -> DataFrame:
    """Run a user SQL report file over the stored tables and export it as CSV.

    The file is UTF-8 Spark SQL and may read ``raw.yellow_taxi_raw`` and
    ``analytics.yellow_taxi_clean``.  A missing file raises
    ``FileNotFoundError``.  The result is written as CSV to ``out_path``
    (default: ``reports/<file stem>``), one part per partition since its
    size is the query's business, and returned.
    """
    with open(sql_path, encoding="utf-8") as fh:
        text = fh.read()
    storage.register_tables(spark, store)
    result = spark.sql(text)
    if out_path is None:
        stem = os.path.splitext(os.path.basename(sql_path))[0]
        out_path = os.path.join(store.reports_dir, stem)
    storage.write_csv(result, out_path, single_file=False)
    return result


def _full_refresh_sql():
    from farelake.operators.enrich import CLEAN_TRIPS_CTE

    return f"""WITH {CLEAN_TRIPS_CTE},
r AS (SELECT source_month, COUNT(*) AS raw_rows FROM raw GROUP BY source_month),
c AS (SELECT source_month, COUNT(*) AS clean_rows FROM clean GROUP BY source_month)
SELECT r.source_month, r.raw_rows, COALESCE(c.clean_rows, 0) AS clean_rows
FROM r LEFT JOIN c ON r.source_month = c.source_month"""


# SQL statement (DuckDB): raw and clean rows per month after one full run.
FULL_REFRESH_RUN_SQL = _full_refresh_sql()
