"""Corrections of the stored tables: replacing loaded files by better ones, and repairing damaged rows.

Replacing rows takes two steps.  First the new rows are added to the raw table under a load
id of their own, by which readers leave them out.  Then one small file is added to the
record of replaced files: it names each file and the load that now holds its rows.  That
file is there as a whole or not at all, so readers see either the old rows or the new ones.
Clean table and reports follow; if a run stops before they do, the next one brings them in line.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.exact import exact_mean
from farelake.plans import loading, storage
from farelake.plans.storage import TripStore
from farelake.schema import FEED_COLUMNS, RAW_COLUMNS
from farelake.session import materialize, read_parquet_if_exists, write_partitioned
from farelake.sources.feed import LandedFeed


def replace_files(spark: SparkSession, feed: LandedFeed, store: TripStore, new: DataFrame, old: DataFrame) -> None:
    """Store the landed rows of the files ``new`` in place of all rows of ``old`` and of their own earlier ones.

    Both have ``file_id, source_month`` with one row for each file.
    """
    load_id = storage.new_run_id()
    rows = loading.rows_of_files(feed.trips, new).select(*RAW_COLUMNS, F.lit(load_id).alias("load_id"))
    write_partitioned(rows, "source_month", store.raw_path, "append")
    files = new.unionByName(old).select(F.lit(_latest_version(spark, store) + 1).alias("version"), "file_id",
                                        F.lit(load_id).alias("load_id"), "source_month")
    files.distinct().repartition(1).write.mode("append").parquet(store.replaced_path)


def _latest_version(spark: SparkSession, store: TripStore, condition: str = "true") -> int:
    record = read_parquet_if_exists(spark, store.replaced_path, storage.REPLACED_DDL)
    return 0 if record is None else record.where(condition).agg(F.max("version")).first()[0] or 0


def bring_in_line(spark: SparkSession, store: TripStore, rules, labels: DataFrame) -> None:
    """Clean the months of files replaced since the last call again, and export the reports.

    A record row without a file says up to which version the clean table has followed.
    """
    done, latest = _latest_version(spark, store, "file_id is null"), _latest_version(spark, store)
    if latest > done:
        record = spark.read.schema(storage.REPLACED_DDL).parquet(store.replaced_path)
        months = record.where(F.col("version") > done).where("file_id is not null").select("source_month").distinct()
        storage.rebuild_clean(spark, store, rules, months=[r[0] for r in months.collect()])
    storage.export_reports(spark, store, labels)
    if latest > done:
        mark = spark.createDataFrame([(latest, None, None, None)], storage.REPLACED_DDL)
        mark.coalesce(1).write.mode("append").parquet(store.replaced_path)


def files_of_batches(spark: SparkSession, store: TripStore, decisions: DataFrame) -> DataFrame:
    """Landed files that have rows, with their ``stored_rows`` in raw (null if none)."""
    stored = storage.stored_file_rows(spark, store, storage.candidate_months(decisions))
    return decisions.where("file_rows > 0").join(stored, "file_id", "left")


# ------------------------------------------------------------------ re-deliveries
def restate_redeliveries(spark: SparkSession, feed: LandedFeed, store: TripStore, rules, labels: DataFrame) -> DataFrame:
    """Replace loaded batches by their latest delivery that has rows, with clean table and reports.

    Running it again replaces nothing, and a later load never brings the old rows back,
    since it leaves alone every batch that has rows.  Returns the files stored now:
    ``file_id, source_month, shard``.
    """
    files = files_of_batches(spark, store, loading.feed_decisions(feed, checkpoint=True))
    batch = Window.partitionBy(*loading.BATCH_KEYS)
    newest = F.row_number().over(batch.orderBy(F.desc("landed_at"), F.desc("file_id"))) == 1
    files = files.select("file_id", F.col("month_label").alias("source_month"), "shard", newest.alias("newest"),
                         F.col("stored_rows").isNotNull().alias("stored"))
    batch = Window.partitionBy("source_month", "shard")
    files = files.withColumn("stale", F.max(F.col("stored") & ~F.col("newest")).over(batch))
    files = materialize(files.where("stale and (newest or stored)"), "redelivered")
    new, old = files.where("newest"), files.where("not newest")
    if not new.isEmpty():
        replace_files(spark, feed, store, new.select("file_id", "source_month"), old.select("file_id", "source_month"))
    bring_in_line(spark, store, rules, labels)
    return new.select("file_id", "source_month", "shard")


def month_figures(spark: SparkSession, store: TripStore) -> DataFrame:
    """Per month label in raw: raw rows, clean rows and their exact mean fare."""
    raw = storage.read_raw(spark, store).groupBy("source_month").agg(F.count("*").alias("raw_rows"))
    clean = storage.read_clean(spark, store).groupBy("source_month").agg(
        F.count("*").alias("clean_rows"), exact_mean("fare_amount").alias("avg_fare_amount"))
    return raw.join(clean, "source_month", "left").fillna(0, ["clean_rows"])


def restatement_by_month(spark: SparkSession, feed: LandedFeed, store: TripStore, rules, labels: DataFrame) -> DataFrame:
    """Replace re-delivered batches and compare each month's figures before and after."""
    before = materialize(month_figures(spark, store), "figures-before")
    replaced = restate_redeliveries(spark, feed, store, rules, labels)
    replaced = replaced.groupBy("source_month").agg(F.count("*").alias("batches_replaced"))
    after = month_figures(spark, store)
    figures = ["raw_rows", "clean_rows", "avg_fare_amount"]
    both = before.select("source_month", *(F.col(c).alias(f"{c}_before") for c in figures)).join(
        after.select("source_month", *(F.col(c).alias(f"{c}_after") for c in figures)), "source_month")
    return both.join(replaced, "source_month", "left").fillna(0, ["batches_replaced"]).select(
        "source_month", "batches_replaced", *(f"{c}_{when}" for c in figures for when in ("before", "after")))


# ------------------------------------------------------------------ damaged rows
def hashed_rows(trips: DataFrame) -> DataFrame:
    """``file_id`` and a hash of each trip's feed columns, in which nulls count by their place."""
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in FEED_COLUMNS))
    return trips.select("file_id", F.xxhash64(*FEED_COLUMNS, nulls).alias("row"))


def repair_batches(spark: SparkSession, feed: LandedFeed, store: TripStore, rules, labels: DataFrame) -> DataFrame:
    """Compare each batch's rows in raw with its landed file and restore those that differ.

    Rows are compared as multisets.  Each file's rows are first added up to one number on
    both sides, and only files whose numbers differ are compared row by row, so trips of
    intact files are not shuffled and their stored files stay as they are.  Clean table and
    reports follow.  Returns per batch the landed file, its rows, those that were stored,
    missing and surplus, and ``state``: intact or repaired.
    """
    files = files_of_batches(spark, store, loading.feed_decisions(feed, checkpoint=True))
    # a batch's file is the one that raw has rows of, or else the one that a load takes
    best = Window.partitionBy(*loading.BATCH_KEYS).orderBy(
        F.desc_nulls_last("stored_rows"), F.col("action") != loading.LOAD, "landed_at", "file_id")
    files = files.withColumn("place", F.row_number().over(best)).where("place = 1")
    landed, stored = hashed_rows(feed.trips), hashed_rows(storage.read_raw(spark, store))

    def sums(rows, name):
        return rows.groupBy("file_id").agg(F.sum(F.col("row").cast("decimal(20,0)")).alias(name))

    files = files.join(sums(landed, "landed_sum"), "file_id").join(sums(stored, "stored_sum"), "file_id", "left")
    files = materialize(files.select(
        "month_label", "shard", "file_id", "file_rows", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        F.expr("not (stored_rows <=> file_rows and stored_sum <=> landed_sum)").alias("damaged")), "batch-sums")

    damaged = files.where("damaged").select("file_id", F.col("month_label").alias("source_month"))
    both = landed.withColumn("n", F.lit(1)).unionByName(stored.withColumn("n", F.lit(-1)))
    rows = both.join(damaged.select("file_id"), "file_id").groupBy("file_id", "row").agg(F.sum("n").alias("n"))
    found = rows.groupBy("file_id").agg(F.sum(F.greatest("n", F.lit(0))).alias("missing_rows"),
                                        F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("surplus_rows"))
    result = materialize(files.join(found, "file_id", "left").fillna(0, ["missing_rows", "surplus_rows"]).select(
        "month_label", "shard", "file_id", "file_rows", "stored_rows", "missing_rows", "surplus_rows",
        F.when(F.col("damaged"), "repaired").otherwise("intact").alias("state")), "repaired-batches")
    if not damaged.isEmpty():
        replace_files(spark, feed, store, damaged, damaged.limit(0))
    bring_in_line(spark, store, rules, labels)
    return result


# ------------------------------------------------------------------------
# SQL statement (DuckDB) of the months before and after a restatement.
def _restatement_sql():
    from farelake.functions.sql_text import sql_exact_mean
    from farelake.operators.rules import ALL_RULES_KEEP_SQL

    return f"""WITH {loading.DECISIONS_CTE},
latest AS (
    SELECT file_id, ROW_NUMBER() OVER (PARTITION BY month_label, shard ORDER BY landed_at DESC, file_id DESC) AS place
    FROM files WHERE file_rows > 0
),
stored AS (
    SELECT d.month_label AS source_month, d.file_id, d.action = 'load' AS before, l.place = 1 AS after
    FROM decisions d JOIN latest l ON d.file_id = l.file_id
),
trips AS (
    SELECT s.source_month, s.before, s.after, t.fare_amount, {ALL_RULES_KEEP_SQL} AS clean
    FROM landed t JOIN stored s ON t.file_id = s.file_id
),
figures AS (
    SELECT source_month,
           COUNT(*) FILTER (before) AS raw_rows_before, COUNT(*) FILTER (after) AS raw_rows_after,
           COUNT(*) FILTER (before AND clean) AS clean_rows_before, COUNT(*) FILTER (after AND clean) AS clean_rows_after,
           {sql_exact_mean("CASE WHEN before AND clean THEN fare_amount END")} AS avg_fare_amount_before,
           {sql_exact_mean("CASE WHEN after AND clean THEN fare_amount END")} AS avg_fare_amount_after
    FROM trips GROUP BY source_month
),
replaced AS (SELECT source_month, COUNT(*) FILTER (after AND NOT before) AS batches_replaced FROM stored GROUP BY source_month)
SELECT f.source_month, r.batches_replaced, f.* EXCLUDE (source_month)
FROM figures f JOIN replaced r ON f.source_month = r.source_month"""


REDELIVERY_RESTATEMENT_SQL = _restatement_sql()
