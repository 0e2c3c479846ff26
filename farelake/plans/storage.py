"""The stored tables of a pipeline run, kept as Parquet folders under one root.

Layout (paths are the truth; catalog entries are registered over them):

* ``raw/yellow_taxi_raw``            - raw trips, partitioned by ``source_month``
* ``raw/replaced_files``          - whose rows in raw have been replaced, and by which load
* ``analytics/yellow_taxi_clean``    - clean trips, partitioned by ``source_month``
* ``analytics/quality_audit``        - appended audit rows of every run
* ``analytics/quarantine``           - rejected raw trips, partitioned by ``source_month``
* ``analytics/report_partials``      - the standard reports' partial sums and the clean files they cover
* ``reports/<name>``                 - one CSV per report

The raw table is append-only and loaded per (month, shard) batch at most
once, so a re-run adds nothing, and a run after one that stopped halfway adds
just the rows that are missing.  A full run rebuilds the clean table as a whole
(static overwrite), so months that left the raw table disappear from it too; an
incremental run adds the rows of the newly loaded files.
"""

import datetime
import os
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators import audit, enrich
from farelake.plans import loading, reports
from farelake.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from farelake.sources import months as month_src
from farelake.sources.feed import LandedFeed, validate_layout
from farelake.session import materialize, path_exists, read_parquet_if_exists, write_partitioned

AUDIT_DDL = (
    "entry_type string, name string, rows bigint, pct_removed double, reason string, "
    "run_id string, recorded_at timestamp_ntz"
)
AUDIT_COLUMNS = ["entry_type", "name", "rows", "pct_removed", "reason"]
QUARANTINE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields) + (
    ", failed_step_order int, failed_step string"
)

# The clean table also keeps the id of the file that each trip came in.
STORED_CLEAN_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("file_id", T.LongType())])


# Rows that replace others carry the id of the load that brought them.
STORED_RAW_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("load_id", T.StringType())])
REPLACED_DDL = "version int, file_id bigint, load_id string, source_month string"


class ReportExportError(RuntimeError):
    """A report failed to export; later reports were not run."""


@dataclass(frozen=True)
class TripStore:
    """Locations of the stored tables under ``root``."""

    root: str

    @property
    def raw_path(self) -> str:
        return os.path.join(self.root, "raw", "yellow_taxi_raw")

    @property
    def replaced_path(self) -> str:
        return os.path.join(self.root, "raw", "replaced_files")

    @property
    def clean_path(self) -> str:
        return os.path.join(self.root, "analytics", "yellow_taxi_clean")

    @property
    def audit_path(self) -> str:
        return os.path.join(self.root, "analytics", "quality_audit")

    @property
    def partials_path(self) -> str:
        return os.path.join(self.root, "analytics", "report_partials")

    @property
    def quarantine_path(self) -> str:
        return os.path.join(self.root, "analytics", "quarantine")

    @property
    def reports_dir(self) -> str:
        return os.path.join(self.root, "reports")


def new_run_id() -> str:
    return uuid.uuid4().hex


def bootstrap_namespaces(spark: SparkSession, store: TripStore) -> None:
    """Create the ``raw`` and ``analytics`` namespaces when absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS raw LOCATION '{os.path.join(store.root, 'raw')}'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS analytics LOCATION '{os.path.join(store.root, 'analytics')}'")


def _read_table(spark: SparkSession, path: str, schema, columns) -> DataFrame:
    df = read_parquet_if_exists(spark, path, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*columns)


def read_raw(spark: SparkSession, store: TripStore) -> DataFrame:
    """The stored raw table in raw column order (empty before any load).

    Of a file that has been replaced, only the rows of its latest replacement count.
    """
    stored = _read_table(spark, store.raw_path, STORED_RAW_SCHEMA, STORED_RAW_SCHEMA.names)
    replaced = read_parquet_if_exists(spark, store.replaced_path, REPLACED_DDL)
    if replaced is None:
        return stored.where("load_id is null").select(*RAW_COLUMNS)
    latest = replaced.groupBy("file_id").agg(F.max_by("load_id", "version").alias("valid"))
    return stored.join(latest, "file_id", "left").where("load_id <=> valid").select(*RAW_COLUMNS)


def read_clean(spark: SparkSession, store: TripStore) -> DataFrame:
    """The stored clean table in clean column order (empty before any build)."""
    return _read_table(spark, store.clean_path, CLEAN_SCHEMA, CLEAN_COLUMNS)


def read_audit(spark: SparkSession, store: TripStore) -> DataFrame:
    df = read_parquet_if_exists(spark, store.audit_path, AUDIT_DDL)
    return spark.createDataFrame([], AUDIT_DDL) if df is None else df


def raw_row_count(spark: SparkSession, store: TripStore) -> DataFrame:
    """One row: stored raw rows, 0 when the raw table does not exist yet."""
    return read_raw(spark, store).agg(F.count(F.lit(1)).cast("long").alias("raw_rows"))


def append_audit(spark: SparkSession, store: TripStore, rows: DataFrame, run_id: str) -> None:
    """Append audit rows (``entry_type, name, rows, pct_removed, reason``) for a run."""
    stamped = rows.select(
        F.col("entry_type").cast("string"),
        F.col("name").cast("string"),
        F.col("rows").cast("long"),
        F.col("pct_removed").cast("double"),
        F.col("reason").cast("string"),
        F.lit(run_id).alias("run_id"),
        F.lit(datetime.datetime.now()).cast("timestamp_ntz").alias("recorded_at"),
    )
    stamped.coalesce(1).write.mode("append").parquet(store.audit_path)


def in_months(months) -> Column:
    """Whether a row belongs to one of the month labels (which may include None)."""
    known = F.col("source_month").isin([m for m in months if m is not None])
    return known | F.col("source_month").isNull() if None in months else known


def stored_file_rows(spark: SparkSession, store: TripStore, months) -> DataFrame:
    """``file_id, stored_rows`` of the files in raw, reading one column of the given months' partitions."""
    raw = read_raw(spark, store).where(in_months(months))
    return raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("stored_rows"))


def candidate_months(decisions: DataFrame) -> list:
    """Month labels of the files a load would take (a list bounded by the calendar)."""
    return [r[0] for r in decisions.where(F.col("action") == loading.LOAD).select("month_label").distinct().collect()]


def files_to_load(decisions: DataFrame, stored: DataFrame) -> DataFrame:
    """The chosen files that raw does not hold in full, with their ``stored_rows``.

    A file is left out if all its rows are stored, or if none are and another
    file of its batch has been loaded.  A file with some of its rows in raw is
    one whose load was stopped while it committed.
    """
    files = decisions.join(stored, "file_id", "left").withColumn("stored_rows", F.coalesce("stored_rows", F.lit(0)))
    batch = Window.partitionBy(*loading.BATCH_KEYS)
    files = files.withColumn("batch_rows", F.sum("stored_rows").over(batch))
    return files.where(F.col("action") == loading.LOAD).where(
        "batch_rows = 0 or stored_rows > 0 and stored_rows < file_rows").drop("batch_rows")


def ingest(spark: SparkSession, feed: LandedFeed, store: TripStore, run_id: str = None) -> DataFrame:
    """Load every landed batch not yet in raw; returns the files loaded now.

    The decision table picks each batch's file, and the rows of the files not
    yet in raw are appended, partitioned by ``source_month`` - a map-only write.
    A file that an earlier run left incomplete gets the rows that are missing
    (the difference of the two multisets), so a stop at any point loses and
    doubles nothing.  Rows loaded per file go to the audit.
    Returns ``file_id, file_name, month_label, shard, rows_loaded``.
    """
    run_id = run_id or new_run_id()
    bootstrap_namespaces(spark, store)
    for name, layout in feed.layouts.items():
        validate_layout(layout.schema, name)
    decisions = loading.feed_decisions(feed, checkpoint=True)
    # Only the partitions of months the landed files belong to are read from raw.
    months = candidate_months(decisions)
    pending = materialize(files_to_load(decisions, stored_file_rows(spark, store, months)), "pending")
    new, unfinished = pending.where("stored_rows = 0"), pending.where("stored_rows > 0")
    trips = loading.trips_of_few(feed.trips, pending)
    rows = loading.rows_of_files(trips, loading.loaded_files(new)).select(*RAW_COLUMNS)
    if not unfinished.isEmpty():
        whole = loading.rows_of_files(trips, loading.loaded_files(unfinished)).select(*RAW_COLUMNS)
        present = read_raw(spark, store).where(in_months(months)).join(unfinished.select("file_id"), "file_id", "left_semi")
        rows = rows.unionByName(whole.exceptAll(present.select(*RAW_COLUMNS)))
    write_partitioned(rows, "source_month", store.raw_path, "append")
    # Audit every loaded file that has no ingest row yet: the files loaded now, plus any
    # file whose rows reached raw in an earlier run that stopped before its audit append.
    audited = read_audit(spark, store).where(F.col("entry_type") == "ingest").select(F.col("name").alias("file_name"))
    in_raw = decisions.where(F.col("action") == loading.LOAD).join(
        stored_file_rows(spark, store, months), "file_id", "left_semi"
    )
    unaudited = in_raw.join(audited, "file_name", "left_anti")
    append_audit(
        spark, store,
        unaudited.select(
            F.lit("ingest").alias("entry_type"), F.col("file_name").alias("name"), F.col("file_rows").alias("rows"),
            F.lit(None).cast("double").alias("pct_removed"), F.lit(None).cast("string").alias("reason"),
        ),
        run_id,
    )
    return pending.select(
        "file_id", "file_name", "month_label", "shard", (F.col("file_rows") - F.col("stored_rows")).alias("rows_loaded"))


def rebuild_clean(spark: SparkSession, store: TripStore, rules, run_id: str = None, months=None) -> DataFrame:
    """Rebuild the clean table from stored raw; returns the cleaning funnel.

    The funnel counts are collected by an ``Observation`` on the same scan
    that writes the clean table, so raw is read once for both.  Without
    ``months`` the clean table is replaced as a whole (months that left raw
    disappear).  With ``months`` (month labels) only those partitions are
    rebuilt, from a partition-pruned read of raw, and the other months are
    left as they are; a month's clean rows depend on that month's raw rows
    only, so the table equals a full rebuild.  The funnel then covers the
    given months.  Removals per rule go to the audit.
    """
    run_id = run_id or new_run_id()
    bootstrap_namespaces(spark, store)
    raw = read_raw(spark, store)
    if months is not None:
        raw = raw.where(in_months(months))
    clean, obs = _cleaned(raw, rules, run_id)
    write_partitioned(clean, "source_month", store.clean_path, "overwrite", "static" if months is None else "dynamic")
    values = _removed_counts(obs, rules)
    # Count what was stored and check it against the survivors the scan saw.
    stored = read_clean(spark, store)
    if months is not None:
        stored = stored.where(in_months(months))
    survivors = values["_raw"] - sum(v for k, v in values.items() if k != "_raw")
    stored_rows = stored.count()
    if stored_rows != survivors:
        raise RuntimeError(f"clean table holds {stored_rows} rows, the cleaning scan kept {survivors}")
    return _audited_funnel(spark, store, values, rules, run_id)


def clean_files(spark: SparkSession, store: TripStore, rules, file_ids: list, months: list, run_id: str = None) -> DataFrame:
    """Add the clean rows of some files in raw to the clean table; returns those files' funnel.

    Rules judge each trip on its own, so the table then equals a full rebuild
    with the same ``rules``; after a change of rules, rebuild it.  ``months``
    are the files' month labels.  Rows that an earlier, stopped run has added
    are not added again.
    """
    run_id = run_id or new_run_id()
    mine = in_months(months) & F.col("file_id").isin(file_ids)
    clean, obs = _cleaned(read_raw(spark, store).where(mine), rules, run_id)
    columns = STORED_CLEAN_SCHEMA.names
    stored = _read_table(spark, store.clean_path, STORED_CLEAN_SCHEMA, columns).where(mine)
    if not stored.isEmpty():
        clean = clean.exceptAll(stored)
    write_partitioned(clean, "source_month", store.clean_path, "append")
    return _audited_funnel(spark, store, _removed_counts(obs, rules), rules, run_id)


def _cleaned(raw: DataFrame, rules, run_id: str):
    """The clean rows of ``raw`` and an ``Observation`` of how many rows each rule removes."""
    obs = Observation(f"cleaning_funnel_{run_id}")
    observed = audit.with_first_failed(raw, rules).observe(obs, *audit.funnel_aggregates(rules))
    clean = enrich.with_derived_columns(observed.where(F.col(audit.FAILED).isNull()))
    return clean.select(*STORED_CLEAN_SCHEMA.names), obs


def _removed_counts(obs: Observation, rules) -> dict:
    counts = obs.get
    return {k: int(counts.get(k, 0) or 0) for k in ["_raw", *(f"_removed_{r.step_order}" for r in rules)]}


def _audited_funnel(spark: SparkSession, store: TripStore, values: dict, rules, run_id: str) -> DataFrame:
    counts = spark.createDataFrame([tuple(values.values())], ", ".join(f"{k} bigint" for k in values))
    funnel = audit.funnel_from_counts(counts, rules)
    append_audit(
        spark, store,
        funnel.select(
            F.lit("rule").alias("entry_type"), F.col("step").alias("name"), F.col("rows_removed").alias("rows"),
            "pct_removed", "reason",
        ),
        run_id,
    )
    return funnel


def report_partials(spark: SparkSession, store: TripStore) -> DataFrame:
    """The standard reports' partial sums over the stored clean table.

    Partial sums are kept with the names of the clean table's files that they
    cover, each set of them in one file of its own.  Sets that cover a file
    that is gone are out of date and ignored; files that no valid set covers
    are summed now and kept for the next call.  So the result always belongs to
    the clean table as it is, and after an incremental load only the new files
    are read.
    """
    clean = read_clean(spark, store)
    uncovered = {unquote(name) for name in clean.inputFiles()}
    schema = T.StructType([
        *reports.shared_partials(spark.createDataFrame([], CLEAN_SCHEMA)).schema.fields,
        T.StructField("part", T.StringType()), T.StructField("clean_file", T.StringType())])
    valid = []
    kept = read_parquet_if_exists(spark, store.partials_path, schema)
    if kept is not None:
        covers = kept.where("clean_file is not null").groupBy("part").agg(F.collect_set("clean_file").alias("files"))
        for part, files in covers.collect():
            if uncovered.issuperset(files):
                valid.append(part)
                uncovered.difference_update(files)
    if uncovered or not valid:
        part = new_run_id()
        if valid:
            clean = spark.read.schema(CLEAN_SCHEMA).option("basePath", store.clean_path).parquet(*sorted(uncovered))
        files = spark.createDataFrame([(name,) for name in uncovered], "clean_file string")
        rows = reports.shared_partials(clean).unionByName(files, allowMissingColumns=True).withColumn("part", F.lit(part))
        # one small file, which is there as a whole or not at all
        rows.repartition(1).write.mode("append" if valid else "overwrite").parquet(store.partials_path)
        valid.append(part)
    kept = spark.read.schema(schema).parquet(store.partials_path)
    return reports.merge_partials(kept.where(F.col("part").isin(valid) & F.col("clean_file").isNull()))


def write_quarantine(spark: SparkSession, store: TripStore, raw: DataFrame, rules) -> DataFrame:
    """Replace the quarantine table with raw rows rejected by ``rules``; returns it."""
    rejected = audit.quarantine_rows(raw, rules)
    write_partitioned(rejected, "source_month", store.quarantine_path, "overwrite")
    cols = RAW_COLUMNS + ["failed_step_order", "failed_step"]
    return spark.read.schema(QUARANTINE_DDL).parquet(store.quarantine_path).select(*cols)


def report_order(name: str) -> list:
    """Row order of a standard report, used when writing its single CSV part."""
    orders = {
        "daily_summary": lambda: [F.asc_nulls_last("date")],
        "hourly_demand": lambda: [F.asc_nulls_last("hour_of_day")],
        "pickup_location_ranking": lambda: [F.desc("total_trips"), F.asc_nulls_last("pickup_location_id")],
        "payment_type_breakdown": lambda: [F.desc("total_trips"), F.asc_nulls_last("payment_type_code")],
    }
    return orders[name]() if name in orders else []


def write_csv(df: DataFrame, path: str, order=None, single_file: bool = True) -> None:
    """Write a result as CSV with a header, replacing ``path``.

    With ``single_file`` (bounded results such as the standard reports) the
    rows are gathered into one task so one file keeps the result's order.
    Otherwise each partition writes its own part; a globally sorted result
    keeps its order across the numbered parts.
    """
    if single_file:
        df = df.coalesce(1)
        if order:
            df = df.sortWithinPartitions(*order)
    df.write.mode("overwrite").option("header", True).csv(path)


def export_reports(spark: SparkSession, store: TripStore, labels: DataFrame, names=None) -> DataFrame:
    """Export the standard reports over the stored clean table as CSV.

    The reports are finished from shared partial sums (:func:`report_partials`),
    so only clean rows added since the last export are read.  Returns ``report,
    rows_written``.  Stops at the first failing report and raises
    :class:`ReportExportError` naming it.
    """
    names = names or reports.STANDARD_REPORTS
    parts = materialize(report_partials(spark, store), "report-partials")
    written = []
    for name in names:
        path = os.path.join(store.reports_dir, name)
        try:
            report = reports.report_from_shared(name, parts, labels)
            write_csv(report, path, report_order(name))
            rows = spark.read.option("header", True).csv(path).count()
        except Exception as exc:
            raise ReportExportError(f"report {name!r} failed: {exc}") from exc
        written.append((name, rows))
    return spark.createDataFrame(written, "report string, rows_written bigint")


# The raw table as SQL sees it once files have been replaced.
CURRENT_RAW_VIEW_SQL = f"""
CREATE VIEW raw.yellow_taxi_raw AS
SELECT {", ".join("stored." + c for c in RAW_COLUMNS)}
FROM raw.yellow_taxi_raw_stored AS stored
LEFT JOIN (SELECT file_id, max_by(load_id, version) AS valid FROM raw.replaced_files GROUP BY file_id) AS latest
ON stored.file_id = latest.file_id
WHERE stored.load_id <=> latest.valid"""


def register_tables(spark: SparkSession, store: TripStore) -> None:
    """Register the stored tables as ``raw.yellow_taxi_raw`` and ``analytics.yellow_taxi_clean``."""
    bootstrap_namespaces(spark, store)
    tables = {"analytics.yellow_taxi_clean": (store.clean_path, CLEAN_SCHEMA)}
    replaced = path_exists(spark, store.replaced_path)
    if replaced:
        tables["raw.yellow_taxi_raw_stored"] = (store.raw_path, STORED_RAW_SCHEMA)
        tables["raw.replaced_files"] = (store.replaced_path, T.StructType.fromDDL(REPLACED_DDL))
    else:
        tables["raw.yellow_taxi_raw"] = (store.raw_path, RAW_SCHEMA)
    for name in ["raw.yellow_taxi_raw", *tables]:
        if spark.catalog.tableExists(name):
            spark.sql(f"DROP {'VIEW' if spark.catalog.getTable(name).tableType == 'VIEW' else 'TABLE'} {name}")
    for name, (path, schema) in tables.items():
        if path_exists(spark, path):
            spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    if replaced:
        spark.sql(CURRENT_RAW_VIEW_SQL)


# ------------------------------------------------------------------------
# SQL statement (DuckDB) of what one run from an empty store leaves behind.
def _storage_sql():
    from farelake.operators.audit import CLEANING_FUNNEL_SQL
    from farelake.plans.loading import DECISIONS_CTE
    from farelake.plans.reports import (
        DAILY_SUMMARY_SQL, HOURLY_DEMAND_SQL, PAYMENT_TYPE_BREAKDOWN_SQL, PICKUP_LOCATION_RANKING_SQL,
    )

    audit_sql = f"""WITH {DECISIONS_CTE}
SELECT 'ingest' AS entry_type, file_name AS name, file_rows AS rows, CAST(NULL AS DOUBLE) AS pct_removed,
       CAST(NULL AS VARCHAR) AS reason
FROM decisions WHERE action = 'load'
UNION ALL
SELECT 'rule', step, rows_removed, pct_removed, reason FROM ({CLEANING_FUNNEL_SQL})"""
    export_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS report, COUNT(*) AS rows_written FROM ({sql})"
        for name, sql in [
            ("daily_summary", DAILY_SUMMARY_SQL),
            ("hourly_demand", HOURLY_DEMAND_SQL),
            ("pickup_location_ranking", PICKUP_LOCATION_RANKING_SQL),
            ("payment_type_breakdown", PAYMENT_TYPE_BREAKDOWN_SQL),
        ]
    )
    return audit_sql, export_sql


QUALITY_AUDIT_LOG_SQL, REPORT_EXPORT_SQL = _storage_sql()


def ingest_months(spark: SparkSession, base_uri: str, months, store: TripStore, run_id: str = None,
                  prefix: str = None) -> DataFrame:
    """Load whole monthly files into raw, each month label at most once.

    A month is loaded once the audit has its rows, or if raw has rows of it from
    other files; a changed file is never reloaded, and an empty month is retried.  If a run was
    stopped while it stored a month, the next one adds the rows that are
    missing.  All pending months are appended in one write.  Returns
    ``source_month, rows, loaded`` for every configured month: the rows
    added now, or the rows already stored for a skipped month.
    """
    run_id = run_id or new_run_id()
    bootstrap_namespaces(spark, store)
    months = list(dict.fromkeys(months))
    kwargs = {"prefix": prefix} if prefix else {}
    labels = {month_src.month_label(y, m): month_src.month_file_name(y, m, **kwargs) for y, m in months}

    def stored_rows():
        # Partition-pruned counts of the configured months: all rows, and those of other files
        return read_raw(spark, store).where(F.col("source_month").isin(list(labels))).groupBy("source_month").agg(
            F.count("*").alias("rows"), F.count("file_id").alias("others")).collect()

    audited = read_audit(spark, store).where("entry_type = 'ingest' and rows > 0").where(F.col("name").isin(list(labels.values())))
    audited = {r["name"] for r in audited.select("name").distinct().collect()}
    stored = stored_rows()
    before = after = {r["source_month"]: r["rows"] for r in stored}
    others = {r["source_month"] for r in stored if r["others"]}
    pending = [(y, m) for (y, m), (label, name) in zip(months, labels.items()) if name not in audited and label not in others]
    if pending:
        rows = month_src.read_month_files(spark, base_uri, pending, **kwargs).withColumn("file_id", F.lit(None).cast("long"))
        rows = rows.select(*RAW_COLUMNS)
        begun = [label for label in (month_src.month_label(y, m) for y, m in pending) if label in before]
        if begun:
            present = read_raw(spark, store).where(F.col("source_month").isin(begun))
            missing = rows.where(F.col("source_month").isin(begun)).exceptAll(present)
            rows = rows.where(~F.col("source_month").isin(begun)).unionByName(missing)
        write_partitioned(rows, "source_month", store.raw_path, "append")
        after = {r["source_month"]: r["rows"] for r in stored_rows()}
        entries = [("ingest", labels[label], after.get(label, 0)) for label in (month_src.month_label(y, m) for y, m in pending)]
        append_audit(
            spark, store,
            spark.createDataFrame(entries, "entry_type string, name string, rows bigint").select(
                "*", F.lit(None).cast("double").alias("pct_removed"), F.lit(None).cast("string").alias("reason")),
            run_id,
        )
    result = []
    for (y, m), label in zip(months, labels):
        loaded = (y, m) in pending
        result.append((label, after.get(label, 0) - (before.get(label, 0) if loaded else 0), loaded))
    return spark.createDataFrame(result, "source_month string, rows bigint, loaded boolean")
