"""Data-quality audits of a cleaning run.

Every audit here is a single pass over the raw rows: each row gets the
order of the first rule it fails, and one grouped aggregate counts rows per
rule (``count_if``), so map-side partial aggregation absorbs any hot month
or hot key before the shuffle.  The six funnel rows are then generated from
that one aggregate row with ``inline``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.exact import exact_ratio
from farelake.operators.rules import first_failed_name, first_failed_order

FAILED = "_failed_step"


def funnel_aggregates(rules):
    failed = F.col(FAILED)
    aggs = [F.count(F.lit(1)).alias("_raw")]
    for r in rules:
        aggs.append(F.count_if(failed == F.lit(r.step_order)).alias(f"_removed_{r.step_order}"))
    return aggs


def _funnel_rows(rules, with_reason: bool = True):
    """Generator expression turning one aggregate row into one row per rule."""
    ordered = sorted(rules, key=lambda r: r.step_order)
    entries = []
    removed_so_far = F.lit(0).cast("long")
    for r in ordered:
        removed = F.col(f"_removed_{r.step_order}")
        removed_so_far = removed_so_far + removed
        fields = [
            F.lit(r.step_order).cast("int").alias("step_order"),
            F.lit(r.name).alias("step"),
        ]
        if with_reason:
            fields.append(F.lit(r.reason).cast("string").alias("reason"))
        fields += [
            removed.cast("long").alias("rows_removed"),
            F.coalesce(exact_ratio(removed * F.lit(100), F.col("_raw"), 2), F.lit(0.0)).alias("pct_removed"),
            (F.col("_raw") - removed_so_far).cast("long").alias("rows_remaining"),
        ]
        entries.append(F.struct(*fields))
    return F.inline(F.array(*entries))


def with_first_failed(raw: DataFrame, rules) -> DataFrame:
    return raw.withColumn(FAILED, first_failed_order(rules))


def funnel_counts(raw: DataFrame, rules, by=()) -> DataFrame:
    """Rows in all and rows that each rule removes, over all rows or ``by`` some columns."""
    return with_first_failed(raw, rules).groupBy(*by).agg(*funnel_aggregates(rules))


def cleaning_funnel(raw: DataFrame, rules) -> DataFrame:
    """Per rule: rows removed (charged to the first failed rule), percent, rows remaining.

    ``pct_removed`` is 100 * removed / raw rows, 2 decimals half away from
    zero, 0 for empty input.  Every rule appears, also when it removes
    nothing.
    """
    return funnel_from_counts(funnel_counts(raw, rules), rules)


def funnel_from_counts(counts: DataFrame, rules) -> DataFrame:
    """Funnel rows from an aggregate row of ``_raw`` and ``_removed_<order>`` columns (NULL without rows)."""
    return counts.fillna(0).select(_funnel_rows(rules))


def funnel_by(raw: DataFrame, rules, key: str, alias: str = None) -> DataFrame:
    """The cleaning funnel computed separately for each value of ``key`` (NULL its own group)."""
    alias = alias or key
    counts = with_first_failed(raw, rules).groupBy(F.col(key).alias(alias)).agg(*funnel_aggregates(rules))
    return counts.select(alias, _funnel_rows(rules, with_reason=False)).select(
        alias, "step_order", "step", "rows_removed", "rows_remaining", "pct_removed"
    )


def funnel_by_month(raw: DataFrame, rules) -> DataFrame:
    """The cleaning funnel computed separately for each ``source_month``."""
    return funnel_by(raw, rules, "source_month")


def funnel_by_vendor(raw: DataFrame, rules) -> DataFrame:
    """The cleaning funnel per meter vendor: which vendors' meters produce which faults."""
    return funnel_by(raw, rules, "VendorID", "vendor_id")


def cleaning_totals(raw: DataFrame, rules) -> DataFrame:
    """One row: raw rows, rows removed, clean rows and percent removed (1 decimal)."""
    failed = F.col(FAILED)
    counts = with_first_failed(raw, rules).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(failed.isNull()).alias("clean_rows"),
    )
    removed = F.col("raw_rows") - F.col("clean_rows")
    return counts.select(
        F.col("raw_rows").cast("long"),
        removed.cast("long").alias("removed_rows"),
        F.col("clean_rows").cast("long"),
        F.coalesce(exact_ratio(removed * F.lit(100), F.col("raw_rows"), 1), F.lit(0.0)).alias("pct_removed"),
    )


def rule_violation_counts(raw: DataFrame, rules) -> DataFrame:
    """Per month and rule: rows failing that rule on its own (order has no effect)."""
    ordered = sorted(rules, key=lambda r: r.step_order)
    counts = raw.groupBy("source_month").agg(
        *[F.count_if(~r.passes()).alias(f"_fail_{r.step_order}") for r in ordered]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(r.step_order).cast("int").alias("step_order"),
                F.lit(r.name).alias("step"),
                F.col(f"_fail_{r.step_order}").cast("long").alias("rows_failing"),
            )
            for r in ordered
        ]
    )
    return counts.select("source_month", F.inline(entries))


def quarantine_rows(raw: DataFrame, rules) -> DataFrame:
    """Every raw row failing a rule, tagged with the first rule it fails."""
    return (
        raw.withColumn("failed_step_order", first_failed_order(rules))
        .where(F.col("failed_step_order").isNotNull())
        .withColumn("failed_step", first_failed_name(rules))
    )


# ------------------------------------------------------------------------
# SQL statement (DuckDB) of the audits.
def _audit_sql():
    from farelake.functions.sql_text import sql_ratio
    from farelake.operators.rules import FIRST_FAILED_SQL, RULE_KEEP_SQL
    from farelake.plans.loading import RAW_TRIPS_CTE

    tagged = RAW_TRIPS_CTE + f""",
tagged AS (SELECT *, {FIRST_FAILED_SQL} AS failed FROM raw)"""
    funnel_body = """
steps AS (SELECT step_order, step_name, reason FROM quality_rules),
removed AS (SELECT failed, COUNT(*) AS n FROM tagged WHERE failed IS NOT NULL GROUP BY failed),
total AS (SELECT COUNT(*) AS n_raw FROM tagged),
joined AS (
    SELECT s.step_order, s.step_name, s.reason, COALESCE(r.n, 0) AS removed, t.n_raw
    FROM steps s CROSS JOIN total t LEFT JOIN removed r ON r.failed = s.step_order
)"""
    funnel = f"""WITH {tagged}, {funnel_body}
SELECT CAST(step_order AS INTEGER) AS step_order, step_name AS step, reason,
       CAST(removed AS BIGINT) AS rows_removed,
       {sql_ratio('removed * 100', 'n_raw', 2)} AS pct_removed,
       CAST(n_raw - SUM(removed) OVER (ORDER BY step_order) AS BIGINT) AS rows_remaining
FROM joined"""
    by_month = f"""WITH {tagged},
steps AS (SELECT step_order, step_name FROM quality_rules),
months AS (SELECT source_month, COUNT(*) AS n_raw FROM tagged GROUP BY source_month),
removed AS (SELECT source_month, failed, COUNT(*) AS n FROM tagged WHERE failed IS NOT NULL GROUP BY ALL),
joined AS (
    SELECT m.source_month, s.step_order, s.step_name, COALESCE(r.n, 0) AS removed, m.n_raw
    FROM months m CROSS JOIN steps s
    LEFT JOIN removed r ON r.source_month = m.source_month AND r.failed = s.step_order
)
SELECT source_month, CAST(step_order AS INTEGER) AS step_order, step_name AS step,
       CAST(removed AS BIGINT) AS rows_removed,
       CAST(n_raw - SUM(removed) OVER (PARTITION BY source_month ORDER BY step_order) AS BIGINT) AS rows_remaining,
       {sql_ratio('removed * 100', 'n_raw', 2)} AS pct_removed
FROM joined"""
    totals = f"""WITH {tagged}
SELECT COUNT(*) AS raw_rows, COUNT(failed) AS removed_rows, COUNT(*) - COUNT(failed) AS clean_rows,
       {sql_ratio('COUNT(failed) * 100', 'COUNT(*)', 1)} AS pct_removed
FROM tagged"""
    fails = " UNION ALL ".join(
        f"SELECT source_month, {i} AS step_order, COUNT(*) FILTER (WHERE NOT COALESCE({RULE_KEEP_SQL[i]}, FALSE)) AS n FROM raw GROUP BY source_month"
        for i in range(1, 7)
    )
    violations = f"""WITH {RAW_TRIPS_CTE}, fails AS ({fails})
SELECT f.source_month, CAST(f.step_order AS INTEGER) AS step_order, q.step_name AS step, CAST(f.n AS BIGINT) AS rows_failing
FROM fails f JOIN quality_rules q ON q.step_order = f.step_order"""
    quarantine = f"""WITH {tagged}
SELECT t.* EXCLUDE (failed), CAST(t.failed AS INTEGER) AS failed_step_order, q.step_name AS failed_step
FROM tagged t JOIN quality_rules q ON q.step_order = t.failed"""
    by_vendor = f"""WITH {tagged},
steps AS (SELECT step_order, step_name FROM quality_rules),
groups AS (SELECT VendorID, COUNT(*) AS n_raw FROM tagged GROUP BY VendorID),
removed AS (SELECT VendorID, failed, COUNT(*) AS n FROM tagged WHERE failed IS NOT NULL GROUP BY ALL),
joined AS (
    SELECT g.VendorID, s.step_order, s.step_name, COALESCE(r.n, 0) AS removed, g.n_raw
    FROM groups g CROSS JOIN steps s
    LEFT JOIN removed r ON r.VendorID IS NOT DISTINCT FROM g.VendorID AND r.failed = s.step_order
)
SELECT VendorID AS vendor_id, CAST(step_order AS INTEGER) AS step_order, step_name AS step,
       CAST(removed AS BIGINT) AS rows_removed,
       CAST(n_raw - SUM(removed) OVER (PARTITION BY VendorID ORDER BY step_order) AS BIGINT) AS rows_remaining,
       {sql_ratio('removed * 100', 'n_raw', 2)} AS pct_removed
FROM joined"""
    return funnel, by_month, totals, violations, quarantine, by_vendor


(
    CLEANING_FUNNEL_SQL,
    FUNNEL_BY_MONTH_SQL,
    CLEANING_TOTALS_SQL,
    RULE_VIOLATION_COUNTS_SQL,
    QUARANTINE_REJECTED_ROWS_SQL,
    FUNNEL_BY_VENDOR_SQL,
) = _audit_sql()
