"""Which landed file of each batch is loaded, and the raw trip rows that follow.

A batch is a (month_label, shard) pair; the same batch can be delivered more
than once (a re-delivery gets a higher revision).  Taking files by
``landed_at`` then ``file_id``, a batch's loaded file is its first file that
has at least one row.  No other file of the batch is ever loaded, even if
it changes rows, so a load is idempotent and a re-delivery never doubles a
month.

The decision needs only the manifest and a per-file row count, which is a
one-column scan of the trip rows with map-side partial counting.  The files
to load are written down before trips are joined to them, so Spark knows their
real size and shuffles trips only if the list is too large to broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.schema import FEED_COLUMNS, RAW_COLUMNS
from farelake.session import materialize
from farelake.sources.feed import LandedFeed

LOAD = "load"
SKIP_EMPTY = "skip_empty"
SKIP_LOADED = "skip_loaded"
BATCH_KEYS = ["month_label", "shard"]


def file_row_counts(trips: DataFrame) -> DataFrame:
    """``file_id, file_rows`` for every file id present in the trip rows."""
    return trips.groupBy("file_id").agg(F.count(F.lit(1)).alias("file_rows"))


def load_decisions(manifest: DataFrame, file_rows: DataFrame) -> DataFrame:
    """Every manifest row with its ``file_rows`` and the ingest ``action``.

    ``action`` is 'skip_empty' for a file without rows, 'load' for the first
    file with rows of its batch by (landed_at, file_id), 'skip_loaded' for
    any other file with rows.  The window partitions by batch, so each task
    sees only the few deliveries of one batch.
    """
    files = manifest.join(file_rows, "file_id", "left").withColumn(
        "file_rows", F.coalesce(F.col("file_rows"), F.lit(0)).cast("long")
    )
    has_rows = F.col("file_rows") > 0
    order_key = F.struct("landed_at", "file_id")
    first_with_rows = F.min(F.when(has_rows, order_key)).over(Window.partitionBy(*BATCH_KEYS))
    action = (
        F.when(~has_rows, F.lit(SKIP_EMPTY))
        .when(order_key == first_with_rows, F.lit(LOAD))
        .otherwise(F.lit(SKIP_LOADED))
    )
    return files.select(
        "file_id", "file_name", "month_label", "shard", "revision", "landed_at", "file_rows",
        action.alias("action"),
    )


def feed_decisions(feed: LandedFeed, checkpoint: bool = False) -> DataFrame:
    """Load decisions for everything that has landed in ``feed``.

    With ``checkpoint`` the small decision table is written once to the
    shared folder and read back, for callers that read it several times.
    """
    decisions = load_decisions(feed.manifest, file_row_counts(feed.trips.select("file_id")))
    if checkpoint:
        decisions = materialize(decisions, "decisions")
    return decisions


def loaded_files(decisions: DataFrame) -> DataFrame:
    """``file_id, source_month`` of the files chosen for loading."""
    return decisions.where(F.col("action") == LOAD).select(
        "file_id", F.col("month_label").alias("source_month")
    )


# Up to so many files are named in a scan's filter.
FEW_FILES = 1000


def trips_of_few(trips: DataFrame, files: DataFrame) -> DataFrame:
    """The trips of ``files`` if these are few, else all ``trips``, to be joined to ``files``.

    Naming the files lets the scan pass over the folders and row groups of all others.
    """
    ids = [r.file_id for r in files.select("file_id").limit(FEW_FILES + 1).collect()]
    return trips.where(F.col("file_id").isin(ids)) if len(ids) <= FEW_FILES else trips


def rows_of_files(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Trip rows of the given files in raw-table layout.

    ``files`` holds ``file_id, source_month`` with one row per file.  Give a stored
    table, whose size Spark knows: for a computed one it may shuffle the trips.
    """
    return trips.join(files, "file_id").select(*FEED_COLUMNS, "source_month", "file_id")


def sum_over_loaded(parts: DataFrame, decisions: DataFrame, keys) -> DataFrame:
    """Counts and sums per ``file_id`` and ``keys``, added up per ``keys`` over the loaded files.

    Trips that are first summed per file need no join of their own: only these
    sums meet the load decision, whatever the number of files.
    """
    values = [c for c in parts.columns if c != "file_id" and c not in keys]
    loaded = parts.join(loaded_files(decisions).select("file_id"), "file_id")
    return loaded.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def raw_trips(feed: LandedFeed, decisions: DataFrame = None) -> DataFrame:
    """The raw trip table as a load of everything landed would leave it.

    Every row of every loaded file, repeated rows kept, tagged with the
    file's month label; 21 columns in raw order.
    """
    if decisions is None:
        decisions = feed_decisions(feed)
    files = materialize(loaded_files(decisions), "loaded-files")
    return rows_of_files(feed.trips, files).select(*RAW_COLUMNS)


def ingest_load_counts(decisions: DataFrame) -> DataFrame:
    """Per batch: the loaded file, rows it put in raw, files landed and skipped."""
    is_load = F.col("action") == LOAD
    return decisions.groupBy(*BATCH_KEYS).agg(
        F.max(F.when(is_load, F.col("file_id"))).alias("loaded_file_id"),
        F.coalesce(F.sum(F.when(is_load, F.col("file_rows"))), F.lit(0)).cast("long").alias("rows_loaded"),
        F.count(F.lit(1)).alias("files_landed"),
        (F.count(F.lit(1)) - F.count(F.when(is_load, F.lit(1)))).alias("files_skipped"),
    )


def ingest_month_totals(decisions: DataFrame) -> DataFrame:
    """Rows and files loaded per month label, plus a grand total row (``month_label`` NULL).

    A rollup over the decision table (one row per landed file), so it costs
    nothing beyond the decisions themselves.
    """
    loaded = decisions.where(F.col("action") == LOAD)
    return loaded.rollup("month_label").agg(
        F.sum("file_rows").cast("long").alias("rows_loaded"),
        F.count(F.lit(1)).cast("long").alias("files_loaded"),
    ).orderBy(F.asc_nulls_last("month_label"))


# ------------------------------------------------------------------------
# SQL statement of the same results (DuckDB, tables registered as views under their names).
# The common table expressions restate the load rule; the jobs' tests run
# these next to the Spark jobs and compare the rows.

LANDED_ROWS_CTE = """
landed AS (
    SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
           CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag,
           CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
           payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, congestion_surcharge, airport_fee, file_id
    FROM taxi_trips
    UNION ALL
    SELECT CAST(VendorID AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE), trip_distance, CAST(RatecodeID AS DOUBLE), store_and_fwd_flag,
           CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
           payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, file_id
    FROM taxi_trips_old_layout
)"""

DECISIONS_CTE = LANDED_ROWS_CTE + """,
file_counts AS (SELECT file_id, COUNT(*) AS n FROM landed GROUP BY file_id),
files AS (
    SELECT f.file_id, f.file_name, f.month_label, f.shard, f.revision, f.landed_at,
           COALESCE(c.n, 0) AS file_rows
    FROM trip_files f LEFT JOIN file_counts c ON f.file_id = c.file_id
),
firsts AS (
    SELECT file_id, ROW_NUMBER() OVER (PARTITION BY month_label, shard ORDER BY landed_at, file_id) AS rk
    FROM files WHERE file_rows > 0
),
decisions AS (
    SELECT files.*, CASE WHEN file_rows = 0 THEN 'skip_empty'
                         WHEN firsts.rk = 1 THEN 'load' ELSE 'skip_loaded' END AS action
    FROM files LEFT JOIN firsts ON files.file_id = firsts.file_id
)"""

RAW_TRIPS_CTE = DECISIONS_CTE + """,
raw AS (
    SELECT l.VendorID, l.tpep_pickup_datetime, l.tpep_dropoff_datetime, l.passenger_count,
           l.trip_distance, l.RatecodeID, l.store_and_fwd_flag, l.PULocationID, l.DOLocationID,
           l.payment_type, l.fare_amount, l.extra, l.mta_tax, l.tip_amount, l.tolls_amount,
           l.improvement_surcharge, l.total_amount, l.congestion_surcharge, l.airport_fee,
           d.month_label AS source_month, l.file_id
    FROM landed l JOIN decisions d ON l.file_id = d.file_id AND d.action = 'load'
)"""

MONTH_MANIFEST_SCAN_SQL = f"""WITH {DECISIONS_CTE}
SELECT file_id, file_name, month_label, shard, revision, landed_at, file_rows, action FROM decisions"""

INGEST_LOAD_COUNTS_SQL = f"""WITH {DECISIONS_CTE}
SELECT month_label, shard,
       MAX(CASE WHEN action = 'load' THEN file_id END) AS loaded_file_id,
       CAST(COALESCE(SUM(CASE WHEN action = 'load' THEN file_rows END), 0) AS BIGINT) AS rows_loaded,
       COUNT(*) AS files_landed,
       COUNT(*) - COUNT(CASE WHEN action = 'load' THEN 1 END) AS files_skipped
FROM decisions GROUP BY month_label, shard"""

RAW_TRIPS_SQL = f"WITH {RAW_TRIPS_CTE} SELECT * FROM raw"

INGEST_MONTH_TOTALS_SQL = f"""WITH {DECISIONS_CTE}
SELECT month_label, CAST(SUM(file_rows) AS BIGINT) AS rows_loaded, COUNT(*) AS files_loaded
FROM decisions WHERE action = 'load' GROUP BY ROLLUP (month_label) ORDER BY month_label NULLS LAST"""
