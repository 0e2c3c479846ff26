"""How far the values of each feed column moved from one month's files to the next."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.timeparts import micros_of
from farelake.operators.scan import running_total
from farelake.schema import FEED_COLUMNS
from farelake.session import materialize

DAY = 86_400_000_000

# Columns whose values are codes: only equal or different.  All others are compared by size.
CODES = ["VendorID", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type"]


def feed_drift(raw: DataFrame) -> DataFrame:
    """Per month but the first, and feed column: shares of nulls, and ``shift`` of the other values since the month before.

    ``shift`` is the part of the rows that would need another value to match the month
    before (codes), or the largest difference between the two months' shares of values up to
    some value (all others; timestamps by time of day).  It is null if a month has no values.

    Equal values are counted first.  A count is weighted by the other month's total, so
    that shares compare as whole numbers, and the differences of each pair of months add up to 0.
    One running total over all columns and months therefore does for the sizes.
    """
    def value(column):
        kind = dict(raw.dtypes)[column]
        number = F.lit(None) if kind == "string" else F.pmod(micros_of(F.col(column)), F.lit(DAY)) if kind == "timestamp_ntz" else F.col(column)
        return F.struct(F.lit(column).alias("column_name"), number.cast("double").alias("number"),
                        (F.col(column) if kind == "string" else F.lit(None).cast("string")).alias("text"))

    key = ["source_month", "column_name"]
    counts = raw.select("source_month", F.inline(F.array(*map(value, FEED_COLUMNS)))).groupBy(*key, "number", "text").agg(F.count("*").alias("n"))
    counts = materialize(counts, "value-counts")
    has_value = F.coalesce(F.col("number").isNotNull() | F.col("text").isNotNull(), F.lit(False))
    totals = counts.groupBy(*key).agg(F.sum("n").alias("rows"), F.sum(F.when(has_value, F.col("n")).otherwise(0)).alias("present"))
    before = Window.partitionBy("column_name").orderBy("source_month")
    months = totals.select("*", *(F.lag(c).over(before).alias(f"previous_{name}") for c, name in (
        ("source_month", "month"), ("rows", "rows"), ("present", "present")))).where("previous_month is not null")
    months = materialize(months, "month-pairs")

    def weighed(other, sign):
        return (F.col("n").cast("decimal(19,0)") * F.col(other).cast("decimal(18,0)") * F.lit(sign)).cast("decimal(38,0)").alias("moved")

    values = counts.where(has_value)
    now = values.join(F.broadcast(months), key).select(*key, "number", "text", weighed("previous_present", 1))
    then = values.withColumnRenamed("source_month", "previous_month").join(F.broadcast(months), ["previous_month", "column_name"])
    moved = now.unionByName(then.select(*key, "number", "text", weighed("present", -1)))
    moved = moved.groupBy(*key, "number", "text").agg(F.sum("moved").cast("decimal(38,0)").alias("moved"))
    codes = moved.where(F.col("column_name").isin(CODES)).groupBy(*key).agg((F.sum(F.abs("moved")).cast("double") / 2).alias("most"))
    sizes = running_total(moved.where(~F.col("column_name").isin(CODES)), [*key, "number"], "moved", "ahead")
    sizes = sizes.groupBy(*key).agg(F.max(F.abs("ahead")).cast("double").alias("most"))
    return months.join(codes.unionByName(sizes), key, "left").select(
        *key, "previous_month", ((F.col("rows") - F.col("present")) / F.col("rows")).alias("null_share"),
        ((F.col("previous_rows") - F.col("previous_present")) / F.col("previous_rows")).alias("previous_null_share"),
        F.when((F.col("present") > 0) & (F.col("previous_present") > 0),
               F.col("most") / F.col("present").cast("double") / F.col("previous_present").cast("double")).alias("shift"))


# ------------------------------------------------------------------------
# SQL statement (DuckDB) of the same result.
def _drift_sql():
    from farelake.plans.loading import RAW_TRIPS_CTE

    def text(column):
        value = f"epoch_us({column}) % {DAY}" if column.startswith("tpep_") else column
        number, code = ("NULL", value) if column == "store_and_fwd_flag" else (value, "NULL")
        return f"SELECT source_month, '{column}' AS column_name, CAST({number} AS DOUBLE) AS number, CAST({code} AS VARCHAR) AS code FROM raw"

    codes = ", ".join(f"'{c}'" for c in CODES)
    return f"""WITH {RAW_TRIPS_CTE},
cells AS ({" UNION ALL ".join(map(text, FEED_COLUMNS))}),
counts AS (SELECT source_month, column_name, number, code, COUNT(*) AS n FROM cells GROUP BY ALL),
totals AS (
    SELECT source_month, column_name, SUM(n) AS total, COALESCE(SUM(n) FILTER (number IS NOT NULL OR code IS NOT NULL), 0) AS present
    FROM counts GROUP BY ALL
),
pairs AS (
    SELECT *, lag(source_month) OVER w AS previous_month, lag(total) OVER w AS previous_total, lag(present) OVER w AS previous_present
    FROM totals WINDOW w AS (PARTITION BY column_name ORDER BY source_month)
),
shares AS (
    SELECT p.source_month, p.column_name, c.number, c.code,
           SUM(CASE WHEN c.source_month = p.source_month THEN c.n / p.present ELSE -c.n / p.previous_present END) AS moved
    FROM pairs p JOIN counts c ON c.column_name = p.column_name AND c.source_month IN (p.source_month, p.previous_month)
    WHERE (c.number IS NOT NULL OR c.code IS NOT NULL) AND p.present > 0 AND p.previous_present > 0
    GROUP BY ALL
),
sums AS (SELECT *, SUM(moved) OVER (PARTITION BY source_month, column_name ORDER BY number) AS ahead FROM shares),
shifts AS (
    SELECT source_month, column_name, CASE WHEN column_name IN ({codes}) THEN SUM(abs(moved)) / 2 ELSE MAX(abs(ahead)) END AS shift
    FROM sums GROUP BY source_month, column_name
)
SELECT p.source_month, p.column_name, p.previous_month, (p.total - p.present) / p.total AS null_share,
       (p.previous_total - p.previous_present) / p.previous_total AS previous_null_share, s.shift
FROM pairs p LEFT JOIN shifts s ON p.source_month = s.source_month AND p.column_name = s.column_name
WHERE p.previous_month IS NOT NULL"""


FEED_DRIFT_SQL = _drift_sql()
