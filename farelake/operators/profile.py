"""Profiles of the raw trip table and of the landed files.

All profiles are grouped aggregates whose partial aggregation runs
map-side, so a month or a file holding a large share of the rows is
collapsed to one partial row per task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.plans.loading import BATCH_KEYS, LOAD
from farelake.operators.scan import exclusive_running_max
from farelake.schema import FEED_COLUMNS, FEED_FIELDS, RAW_COLUMNS
from farelake.session import materialize


def raw_row_count(raw: DataFrame) -> DataFrame:
    """One row: the number of raw rows, repeated rows counted each time."""
    return raw.agg(F.count(F.lit(1)).cast("long").alias("raw_rows"))


def raw_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Per month label: rows, distinct rows over all raw columns, and repeats.

    Distinct rows come from grouping on every column (NULLs compare equal).
    Rows are first dealt out by their values, in shares of limited size, and then
    grouped, as few rows repeat: grouping them where they are read would keep
    nearly all rows of a task in memory.
    """
    groups = raw.repartition(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_month = groups.groupBy("source_month").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    )
    return per_month.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def month_bounds(label_col: str = "source_month"):
    """First instant of the labelled month and of the next month, zone-less."""
    first_day = F.to_date(F.concat(F.col(label_col), F.lit("-01")), "yyyy-MM-dd")
    return first_day.cast("timestamp_ntz"), F.add_months(first_day, 1).cast("timestamp_ntz")


def pickup_outside_month(raw: DataFrame) -> DataFrame:
    """Per month label: rows, pickups before the month, at/after its end, and NULL pickups."""
    start, end = month_bounds()
    pickup = F.col("tpep_pickup_datetime")
    return raw.groupBy("source_month").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(pickup < start).cast("long").alias("before_month"),
        F.count_if(pickup >= end).cast("long").alias("after_month"),
        F.count_if(pickup.isNull()).cast("long").alias("null_pickup"),
    )


def _is_numeric(dtype) -> bool:
    return isinstance(dtype, (T.LongType, T.IntegerType, T.DoubleType))


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Per month label and feed column: rows, NULLs, and numeric min and max.

    One wide aggregate computes every column's statistics in a single scan;
    ``inline`` then turns each month's row into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (name, dtype) in enumerate(FEED_FIELDS):
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"_n{i}"))
        if _is_numeric(dtype):
            aggs.append(F.min(F.col(name).cast("double")).alias(f"_lo{i}"))
            aggs.append(F.max(F.col(name).cast("double")).alias(f"_hi{i}"))
    stats = raw.groupBy("source_month").agg(*aggs)
    entries = []
    for i, (name, dtype) in enumerate(FEED_FIELDS):
        numeric = _is_numeric(dtype)
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("_rows").cast("long").alias("rows"),
                F.col(f"_n{i}").cast("long").alias("null_count"),
                (F.col(f"_lo{i}") if numeric else F.lit(None).cast("double")).alias("min_value"),
                (F.col(f"_hi{i}") if numeric else F.lit(None).cast("double")).alias("max_value"),
            )
        )
    return stats.select("source_month", F.inline(F.array(*entries)))


def flag_variant_profile(raw: DataFrame) -> DataFrame:
    """Per month label and raw ``store_and_fwd_flag`` spelling: rows and whether it is canonical.

    The feed's flag should read exactly ``Y`` or ``N``; case and space
    variants (and NULL) are listed so a cleaning rule can be judged before
    it is written.
    """
    flag = F.col("store_and_fwd_flag")
    counts = raw.groupBy("source_month", flag.alias("flag_value")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return counts.withColumn("canonical", F.coalesce(F.col("flag_value").isin("Y", "N"), F.lit(False)))


def late_file_arrivals(decisions: DataFrame) -> DataFrame:
    """Landed files with rows that arrive after a file of a later month.

    Files are taken by (landed_at, file_id); ``newest_month_before`` is the
    greatest month label among earlier files with rows, computed with a
    distributed prefix scan.  ``months_behind`` counts whole months.
    """
    files = decisions.where(F.col("file_rows") > 0).select("file_id", "month_label", "landed_at")
    scanned = exclusive_running_max(files, ["landed_at", "file_id"], "month_label", "newest_month_before")
    late = scanned.where(F.col("newest_month_before") > F.col("month_label"))

    def month_index(col):
        d = F.to_date(F.concat(F.col(col), F.lit("-01")), "yyyy-MM-dd")
        return F.year(d) * 12 + F.month(d)

    return late.select(
        "file_id",
        "month_label",
        "landed_at",
        "newest_month_before",
        (month_index("newest_month_before") - month_index("month_label")).cast("int").alias("months_behind"),
    )


def redelivery_changes(trips: DataFrame, decisions: DataFrame) -> DataFrame:
    """How each skipped re-delivery with rows differs from its batch's loaded file.

    Rows are compared as multisets on the feed columns (NULLs equal).  Both
    files' rows are tagged with the pair they belong to and counted in one
    grouped aggregate keyed by (pair, row); the per-row minimum of the two
    counts is the overlap.  No pairwise row join is made.
    """
    loaded = decisions.where(F.col("action") == LOAD).select(*BATCH_KEYS, F.col("file_id").alias("loaded_file_id"))
    skipped = decisions.where((F.col("action") == "skip_loaded") & (F.col("file_rows") > 0)).select(
        *BATCH_KEYS, "file_id"
    )
    pairs = skipped.join(loaded, BATCH_KEYS, "inner").select("file_id", "loaded_file_id")
    pairs = materialize(pairs, "redelivered")
    skipped_rows = trips.join(pairs, "file_id", "inner").select(
        "file_id", "loaded_file_id", *FEED_COLUMNS, F.lit(1).alias("_side")
    )
    loaded_rows = trips.join(
        pairs.withColumnRenamed("file_id", "_skipped").withColumnRenamed("loaded_file_id", "file_id"),
        "file_id",
        "inner",
    ).select(
        F.col("_skipped").alias("file_id"), F.col("file_id").alias("loaded_file_id"), *FEED_COLUMNS,
        F.lit(2).alias("_side"),
    )
    counts = skipped_rows.unionByName(loaded_rows).groupBy("file_id", "loaded_file_id", *FEED_COLUMNS).agg(
        F.count_if(F.col("_side") == 1).alias("_a"), F.count_if(F.col("_side") == 2).alias("_b")
    )
    both = F.least("_a", "_b")
    return counts.groupBy("file_id", "loaded_file_id").agg(
        F.sum(both).cast("long").alias("rows_in_both"),
        F.sum(F.col("_a") - both).cast("long").alias("rows_only_skipped"),
        F.sum(F.col("_b") - both).cast("long").alias("rows_only_loaded"),
    )


# ------------------------------------------------------------------------
# SQL statement (DuckDB) of the profiles.
def _profile_sql():
    from farelake.plans.loading import DECISIONS_CTE, RAW_TRIPS_CTE

    cols = ", ".join(RAW_COLUMNS)
    count_sql = f"WITH {RAW_TRIPS_CTE} SELECT COUNT(*) AS raw_rows FROM raw"
    dups = f"""WITH {RAW_TRIPS_CTE},
g AS (SELECT source_month, COUNT(*) AS c FROM raw GROUP BY {cols})
SELECT source_month, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
       CAST(SUM(c) - COUNT(*) AS BIGINT) AS repeated_rows
FROM g GROUP BY source_month"""
    outside = f"""WITH {RAW_TRIPS_CTE},
b AS (SELECT *, CAST(strptime(source_month || '-01', '%Y-%m-%d') AS TIMESTAMP) AS m0 FROM raw)
SELECT source_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime < m0) AS before_month,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime >= m0 + INTERVAL 1 MONTH) AS after_month,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup
FROM b GROUP BY source_month"""
    parts = []
    for name, dtype in FEED_FIELDS:
        if _is_numeric(dtype):
            lo, hi = f"MIN(CAST({name} AS DOUBLE))", f"MAX(CAST({name} AS DOUBLE))"
        else:
            lo = hi = "CAST(NULL AS DOUBLE)"
        parts.append(
            f"SELECT source_month, '{name}' AS column_name, COUNT(*) AS rows, "
            f"COUNT(*) FILTER (WHERE {name} IS NULL) AS null_count, {lo} AS min_value, {hi} AS max_value "
            f"FROM raw GROUP BY source_month"
        )
    profile = f"WITH {RAW_TRIPS_CTE} " + " UNION ALL ".join(parts)
    late = f"""WITH {DECISIONS_CTE},
f AS (SELECT file_id, month_label, landed_at FROM decisions WHERE file_rows > 0),
s AS (SELECT *, MAX(month_label) OVER (ORDER BY landed_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_month_before FROM f)
SELECT file_id, month_label, landed_at, newest_month_before,
       CAST((CAST(substr(newest_month_before, 1, 4) AS INTEGER) * 12 + CAST(substr(newest_month_before, 6, 2) AS INTEGER))
          - (CAST(substr(month_label, 1, 4) AS INTEGER) * 12 + CAST(substr(month_label, 6, 2) AS INTEGER)) AS INTEGER) AS months_behind
FROM s WHERE newest_month_before > month_label"""
    feed_cols = ", ".join(FEED_COLUMNS)
    redelivery = f"""WITH {DECISIONS_CTE},
ld AS (SELECT month_label, shard, file_id AS loaded_file_id FROM decisions WHERE action = 'load'),
pairs AS (SELECT d.file_id, ld.loaded_file_id FROM decisions d JOIN ld USING (month_label, shard)
          WHERE d.action = 'skip_loaded' AND d.file_rows > 0),
a AS (SELECT p.file_id, p.loaded_file_id, {feed_cols}, COUNT(*) AS n FROM landed l JOIN pairs p ON l.file_id = p.file_id GROUP BY ALL),
b AS (SELECT p.file_id, p.loaded_file_id, {feed_cols}, COUNT(*) AS n FROM landed l JOIN pairs p ON l.file_id = p.loaded_file_id GROUP BY ALL),
j AS (
    SELECT COALESCE(a.file_id, b.file_id) AS file_id, COALESCE(a.loaded_file_id, b.loaded_file_id) AS loaded_file_id,
           COALESCE(a.n, 0) AS na, COALESCE(b.n, 0) AS nb
    FROM a FULL OUTER JOIN b ON a.file_id = b.file_id AND {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in FEED_COLUMNS)}
)
SELECT file_id, loaded_file_id, CAST(SUM(LEAST(na, nb)) AS BIGINT) AS rows_in_both,
       CAST(SUM(na - LEAST(na, nb)) AS BIGINT) AS rows_only_skipped, CAST(SUM(nb - LEAST(na, nb)) AS BIGINT) AS rows_only_loaded
FROM j GROUP BY file_id, loaded_file_id"""
    flags = f"""WITH {RAW_TRIPS_CTE}
SELECT source_month, store_and_fwd_flag AS flag_value, COUNT(*) AS rows,
       COALESCE(store_and_fwd_flag IN ('Y', 'N'), FALSE) AS canonical
FROM raw GROUP BY source_month, store_and_fwd_flag"""
    return count_sql, dups, outside, profile, late, redelivery, flags


(
    RAW_ROW_COUNT_SQL,
    RAW_DUPLICATE_ROWS_SQL,
    PICKUP_OUTSIDE_MONTH_SQL,
    RAW_COLUMN_PROFILE_SQL,
    LATE_FILE_ARRIVALS_SQL,
    REDELIVERY_CHANGES_SQL,
    FLAG_VARIANT_PROFILE_SQL,
) = _profile_sql()
