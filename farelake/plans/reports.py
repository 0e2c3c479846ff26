"""Reports over clean trips.

Each report is split into *partials* - a grouped aggregate of exact decimal
sums and counts, which Spark merges map-side before the shuffle and which a
streaming query can keep as state - and a *finish* step that turns the
partials into rounded means and orders the rows.  The batch report is
``finish(partials(clean))``; the streaming report applies the same finish to
the state table, so both give identical rows.  Partials can be kept apart ``by``
further columns, such as the file a trip came in, and added up later.

Means are exact means of the stored values, rounded half away from zero to
2 decimals.  Reports that carry labels aggregate first and join the five
payment labels afterwards, on the aggregated side only.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.exact import micro_units

OTHER_LABEL = "Other"
DEFAULT_TOP_N = 20
TIP_TOP_N = 10
CARD_PAYMENT = 1


def mean_parts(col: str, name: str) -> list:
    """Partial aggregates of an exact mean: decimal sum and non-NULL count."""
    value = micro_units(col)
    return [F.sum(value).alias(f"{name}_sum"), F.count(value).alias(f"{name}_n")]


def mean_of_parts(name: str, digits: int = 2) -> Column:
    """Finish an exact mean from its partials: rounded half away from zero, double."""
    total = F.col(f"{name}_sum").cast("decimal(30,6)")
    count = F.nullif(F.col(f"{name}_n"), F.lit(0)).cast("decimal(20,0)")
    return F.round(total / count, digits).cast("double")


def trip_count() -> Column:
    return F.count(F.lit(1)).alias("trips")


# ---------------------------------------------------------------- daily summary
DAILY_KEYS = ["pickup_date"]


def daily_partials(clean: DataFrame, by=()) -> DataFrame:
    return clean.groupBy(*by, *DAILY_KEYS).agg(
        trip_count(),
        *mean_parts("fare_amount", "fare"),
        *mean_parts("trip_duration_minutes", "duration"),
        *mean_parts("trip_distance", "distance"),
    )


def daily_finish(parts: DataFrame) -> DataFrame:
    return parts.select(
        F.col("pickup_date").alias("date"),
        F.col("trips").cast("long").alias("total_trips"),
        mean_of_parts("fare").alias("avg_fare_amount"),
        mean_of_parts("duration").alias("avg_trip_duration_minutes"),
        mean_of_parts("distance").alias("avg_trip_distance_miles"),
    ).orderBy(F.asc_nulls_last("date"))


def daily_summary(clean: DataFrame) -> DataFrame:
    """Per pickup date: trips and mean fare, duration and distance, by date."""
    return daily_finish(daily_partials(clean))


# ------------------------------------------------- date x hour grid and hourly demand
GRID_KEYS = ["pickup_date", "pickup_hour"]


def grid_partials(clean: DataFrame, by=()) -> DataFrame:
    return clean.groupBy(*by, *GRID_KEYS).agg(trip_count(), *mean_parts("fare_amount", "fare"))


def date_hour_finish(parts: DataFrame) -> DataFrame:
    return parts.select(
        "pickup_date",
        "pickup_hour",
        F.col("trips").cast("long"),
        mean_of_parts("fare").alias("avg_fare_amount"),
    )


def date_hour_demand(clean: DataFrame) -> DataFrame:
    """Per (pickup date, hour) with trips: trips and mean fare."""
    return date_hour_finish(grid_partials(clean))


def hourly_finish(grid: DataFrame) -> DataFrame:
    """Per hour: mean trips per day and unweighted mean of daily mean fares.

    Only dates with a trip in that hour count.  Each daily mean is kept
    exactly to 9 decimals before the outer mean, then both outer means are
    rounded half away from zero to 2 decimals.
    """
    daily_mean = F.round(
        F.col("fare_sum").cast("decimal(30,6)") / F.nullif(F.col("fare_n"), F.lit(0)).cast("decimal(20,0)"), 9
    ).cast("decimal(24,9)")
    per_day = grid.select("pickup_hour", "trips", daily_mean.alias("daily_mean"))
    hours = per_day.groupBy("pickup_hour").agg(
        F.sum("trips").alias("trips"),
        F.count(F.lit(1)).alias("days"),
        F.sum("daily_mean").alias("mean_sum"),
        F.count("daily_mean").alias("mean_n"),
    )
    return hours.select(
        F.col("pickup_hour").alias("hour_of_day"),
        F.round(F.col("trips").cast("decimal(20,0)") / F.col("days").cast("decimal(20,0)"), 2)
        .cast("double").alias("avg_trip_count_per_day"),
        F.round(F.col("mean_sum").cast("decimal(34,9)") / F.nullif(F.col("mean_n"), F.lit(0)).cast("decimal(20,0)"), 2)
        .cast("double").alias("avg_fare_amount"),
    ).orderBy(F.asc_nulls_last("hour_of_day"))


def hourly_demand(clean: DataFrame) -> DataFrame:
    """Per hour of day: average trips per day and average of daily mean fares."""
    return hourly_finish(grid_partials(clean))


# ------------------------------------------------------ pickup location ranking
def location_partials(clean: DataFrame, by=()) -> DataFrame:
    return clean.groupBy(*by, "PULocationID").agg(trip_count(), *mean_parts("fare_amount", "fare"))


def ranking_finish(parts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` busiest locations, ties by id ascending with NULL last.

    ``orderBy(...).limit(n)`` plans as a single TakeOrderedAndProject: each
    task keeps its own top ``n`` and only those are merged.
    """
    return (
        parts.select(
            F.col("PULocationID").alias("pickup_location_id"),
            F.col("trips").cast("long").alias("total_trips"),
            mean_of_parts("fare").alias("avg_fare_amount"),
        )
        .orderBy(F.desc("total_trips"), F.asc_nulls_last("pickup_location_id"))
        .limit(n)
    )


def pickup_location_ranking(clean: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Busiest ``n`` pickup locations with trips and mean fare."""
    return ranking_finish(location_partials(clean), n)


# --------------------------------------------------------------- tip percentage
def tip_pct_value() -> Column:
    """100 * tip / fare of a card-paid trip, exact to 9 decimals; NULL otherwise."""
    pct = (micro_units("tip_amount") * F.lit(100)) / F.nullif(micro_units("fare_amount"), F.lit(0))
    return F.when(F.col("payment_type") == F.lit(CARD_PAYMENT), F.round(pct, 9).cast("decimal(24,9)"))


def tip_partials(clean: DataFrame) -> DataFrame:
    tip = tip_pct_value()
    return clean.groupBy("PULocationID").agg(
        trip_count(),
        *mean_parts("fare_amount", "fare"),
        F.sum(tip).alias("tip_sum"),
        F.count(tip).alias("tip_n"),
    )


def tip_finish(parts: DataFrame, n: int = TIP_TOP_N) -> DataFrame:
    tip_mean = F.round(
        F.col("tip_sum").cast("decimal(34,9)") / F.nullif(F.col("tip_n"), F.lit(0)).cast("decimal(20,0)"), 2
    ).cast("double")
    return (
        parts.select(
            F.col("PULocationID").alias("pickup_location_id"),
            F.col("trips").cast("long").alias("total_trips"),
            mean_of_parts("fare").alias("avg_fare_amount"),
            tip_mean.alias("avg_tip_pct"),
        )
        .orderBy(F.desc("total_trips"), F.asc_nulls_last("pickup_location_id"))
        .limit(n)
    )


def pickup_tip_pct(clean: DataFrame, n: int = TIP_TOP_N) -> DataFrame:
    """Busiest ``n`` locations with mean fare and mean tip percent of card-paid trips."""
    return tip_finish(tip_partials(clean), n)


def tip_pct_by_hour(clean: DataFrame) -> DataFrame:
    """Per pickup hour: card-paid trips and their mean tip percentage (100 * tip / fare).

    Only card payments record tips reliably, so other methods never enter
    the mean.  Hours without card trips get no row.
    """
    tip = tip_pct_value()
    parts = clean.where(F.col("payment_type") == F.lit(CARD_PAYMENT)).groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("card_trips"), F.sum(tip).alias("tip_sum"), F.count(tip).alias("tip_n")
    )
    return parts.select(
        "pickup_hour",
        F.col("card_trips").cast("long"),
        F.round(F.col("tip_sum").cast("decimal(34,9)") / F.nullif(F.col("tip_n"), F.lit(0)).cast("decimal(20,0)"), 2)
        .cast("double").alias("avg_tip_pct"),
    ).orderBy("pickup_hour")


# ------------------------------------------------------------ payment breakdown
def label_codes(df: DataFrame, code_col: str, labels: DataFrame) -> DataFrame:
    """Append ``payment_type_label`` for ``code_col``; 'Other' for codes without a label.

    ``labels`` is the small code table.  The left join keeps every row and
    never repeats one (codes are unique).
    """
    lab = labels.select(
        F.col("payment_type_id").alias("_code"), F.col("payment_label").alias("_label")
    )
    joined = df.join(lab, F.col(code_col) == F.col("_code"), "left")
    return joined.withColumn(
        "payment_type_label", F.coalesce(F.col("_label"), F.lit(OTHER_LABEL))
    ).drop("_code", "_label")


def payment_partials(clean: DataFrame, by=()) -> DataFrame:
    return clean.groupBy(*by, "payment_type").agg(
        trip_count(), *mean_parts("fare_amount", "fare"), *mean_parts("total_amount", "total")
    )


def payment_finish(parts: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = label_codes(parts, "payment_type", labels)
    return labelled.select(
        F.col("payment_type").alias("payment_type_code"),
        "payment_type_label",
        F.col("trips").cast("long").alias("total_trips"),
        mean_of_parts("fare").alias("avg_fare_amount"),
        mean_of_parts("total").alias("avg_total_amount"),
    ).orderBy(F.desc("total_trips"), F.asc_nulls_last("payment_type_code"))


def payment_type_breakdown(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Per payment code: label (or 'Other'), trips, mean fare and mean total."""
    return payment_finish(payment_partials(clean), labels)


def payment_label_lookup(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Every clean trip with its payment method label ('Other' when the code has none)."""
    return label_codes(clean, "payment_type", labels).select(*clean.columns, "payment_type_label")


def location_payment_breakdown(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (pickup location, payment code) pair present: label, trips and mean fare."""
    parts = clean.groupBy("PULocationID", "payment_type").agg(trip_count(), *mean_parts("fare_amount", "fare"))
    labelled = label_codes(parts, "payment_type", labels)
    return labelled.select(
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("payment_type").alias("payment_type_code"),
        "payment_type_label",
        F.col("trips").cast("long").alias("total_trips"),
        mean_of_parts("fare").alias("avg_fare_amount"),
    )


# ------------------------------------------------------------- monthly summary
def monthly_summary(clean: DataFrame) -> DataFrame:
    """Per month label: trips and mean fare, duration, distance and total charged."""
    parts = clean.groupBy("source_month").agg(
        trip_count(),
        *mean_parts("fare_amount", "fare"),
        *mean_parts("trip_duration_minutes", "duration"),
        *mean_parts("trip_distance", "distance"),
        *mean_parts("total_amount", "total"),
    )
    return parts.select(
        "source_month",
        F.col("trips").cast("long").alias("total_trips"),
        mean_of_parts("fare").alias("avg_fare_amount"),
        mean_of_parts("duration").alias("avg_trip_duration_minutes"),
        mean_of_parts("distance").alias("avg_trip_distance_miles"),
        mean_of_parts("total").alias("avg_total_amount"),
    ).orderBy(F.asc_nulls_last("source_month"))


# ------------------------------------------------------------- airport trips
def airport_trip_summary(clean: DataFrame) -> DataFrame:
    """Per month label: clean trips charged an airport fee, with mean fare, total and duration."""
    airport = clean.where(F.col("airport_fee") > 0)
    parts = airport.groupBy("source_month").agg(
        trip_count(),
        *mean_parts("fare_amount", "fare"),
        *mean_parts("total_amount", "total"),
        *mean_parts("trip_duration_minutes", "duration"),
    )
    return parts.select(
        "source_month",
        F.col("trips").cast("long").alias("airport_trips"),
        mean_of_parts("fare").alias("avg_fare_amount"),
        mean_of_parts("total").alias("avg_total_amount"),
        mean_of_parts("duration").alias("avg_trip_duration_minutes"),
    ).orderBy("source_month")


# --------------------------------------------------------- daily top locations
def daily_top_locations(clean: DataFrame, n: int = 5) -> DataFrame:
    """Per pickup date, the ``n`` pickup locations with most trips, ranked 1..n.

    The window runs over the (date, location) aggregate, never over trips,
    so a hot location is one row per date after map-side counting.
    """
    counts = clean.groupBy("pickup_date", "PULocationID").agg(F.count(F.lit(1)).alias("total_trips"))
    w = Window.partitionBy("pickup_date").orderBy(F.desc("total_trips"), F.asc_nulls_last("PULocationID"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(
        "pickup_date", "rank", F.col("PULocationID").alias("pickup_location_id"), F.col("total_trips").cast("long")
    )


# The four standard reports, in export order.
STANDARD_REPORTS = ["daily_summary", "hourly_demand", "pickup_location_ranking", "payment_type_breakdown"]

# Grouping set of each standard report's partials (its group keys).
REPORT_KEYS = {
    "daily_summary": ["pickup_date"],
    "hourly_demand": ["pickup_date", "pickup_hour"],
    "pickup_location_ranking": ["PULocationID"],
    "payment_type_breakdown": ["payment_type"],
}
ALL_KEYS = ["pickup_date", "pickup_hour", "PULocationID", "payment_type"]


def _set_id(keys, columns=ALL_KEYS) -> int:
    """``grouping_id()`` of a grouping set over ``columns``: a bit per column left out."""
    return sum(1 << (len(columns) - 1 - i) for i, k in enumerate(columns) if k not in keys)


def _measures() -> list:
    return [
        trip_count(),
        *mean_parts("fare_amount", "fare"),
        *mean_parts("trip_duration_minutes", "duration"),
        *mean_parts("trip_distance", "distance"),
        *mean_parts("total_amount", "total"),
    ]


MEASURES = ["trips", "fare_sum", "fare_n", "duration_sum", "duration_n", "distance_sum", "distance_n",
            "total_sum", "total_n"]


def shared_partials(clean: DataFrame) -> DataFrame:
    """Partials of the four standard reports from one scan and one shuffle.

    ``GROUPING SETS`` computes every report's group-by in the same
    aggregate (rows are expanded once per set before the map-side partial
    aggregation), so the clean table is read once instead of four times.
    The result is small: one row per date, date x hour, location and code.
    """
    # made decimals once here, not once for each grouping set
    amounts = ["fare_amount", "trip_duration_minutes", "trip_distance", "total_amount"]
    clean = clean.select(*ALL_KEYS, *(micro_units(c).alias(c) for c in amounts))
    return clean.groupingSets([REPORT_KEYS[name] for name in STANDARD_REPORTS], *ALL_KEYS).agg(
        F.grouping_id().alias("_set"), *_measures()
    )


def merge_partials(parts: DataFrame) -> DataFrame:
    """Add up partials of separate parts of the clean table (sums and counts, so this is exact)."""
    return parts.groupBy("_set", *ALL_KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])


def report_from_shared(name: str, parts: DataFrame, labels: DataFrame) -> DataFrame:
    """One standard report finished from :func:`shared_partials`."""
    mine = parts.where(F.col("_set") == F.lit(_set_id(REPORT_KEYS[name])))
    if name == "daily_summary":
        return daily_finish(mine)
    if name == "hourly_demand":
        return hourly_finish(mine)
    if name == "pickup_location_ranking":
        return ranking_finish(mine)
    if name == "payment_type_breakdown":
        return payment_finish(mine, labels)
    raise KeyError(name)


def standard_report(name: str, clean: DataFrame, labels: DataFrame) -> DataFrame:
    """One of the four standard reports by name."""
    if name == "daily_summary":
        return daily_summary(clean)
    if name == "hourly_demand":
        return hourly_demand(clean)
    if name == "pickup_location_ranking":
        return pickup_location_ranking(clean)
    if name == "payment_type_breakdown":
        return payment_type_breakdown(clean, labels)
    raise KeyError(name)


# ------------------------------------------------------------------------
# SQL statement (DuckDB) of the reports, over the clean rows.
def _report_sql():
    from farelake.functions.sql_text import sql_exact_mean, sql_micro, sql_round_div
    from farelake.operators.enrich import CLEAN_TRIPS_CTE

    w = CLEAN_TRIPS_CTE
    labels = "payment_codes"
    daily = f"""WITH {w}
SELECT pickup_date AS date, COUNT(*) AS total_trips,
       {sql_exact_mean('fare_amount')} AS avg_fare_amount,
       {sql_exact_mean('trip_duration_minutes')} AS avg_trip_duration_minutes,
       {sql_exact_mean('trip_distance')} AS avg_trip_distance_miles
FROM clean GROUP BY pickup_date ORDER BY pickup_date NULLS LAST"""
    date_hour = f"""WITH {w}
SELECT pickup_date, pickup_hour, COUNT(*) AS trips, {sql_exact_mean('fare_amount')} AS avg_fare_amount
FROM clean GROUP BY pickup_date, pickup_hour"""
    # Daily mean fares kept exactly in units of 1e-9, then the outer means.
    hourly = f"""WITH {w},
grid AS (
    SELECT pickup_hour, pickup_date, COUNT(*) AS trips,
           {sql_round_div(f'SUM({sql_micro("fare_amount")}) * 1000', 'COUNT(fare_amount)')} AS mean_nano
    FROM clean GROUP BY pickup_hour, pickup_date
)
SELECT pickup_hour AS hour_of_day,
       CAST({sql_round_div('CAST(SUM(trips) AS HUGEINT) * 100', 'COUNT(*)')} AS DOUBLE) / 100 AS avg_trip_count_per_day,
       CAST({sql_round_div('SUM(mean_nano) * 100', 'COUNT(mean_nano) * 1000000000')} AS DOUBLE) / 100 AS avg_fare_amount
FROM grid GROUP BY pickup_hour ORDER BY pickup_hour"""
    ranking = f"""WITH {w}
SELECT PULocationID AS pickup_location_id, COUNT(*) AS total_trips, {sql_exact_mean('fare_amount')} AS avg_fare_amount
FROM clean GROUP BY PULocationID ORDER BY total_trips DESC, pickup_location_id ASC NULLS LAST LIMIT 20"""
    payment = f"""WITH {w},
agg AS (
    SELECT payment_type, COUNT(*) AS total_trips, {sql_exact_mean('fare_amount')} AS avg_fare_amount,
           {sql_exact_mean('total_amount')} AS avg_total_amount
    FROM clean GROUP BY payment_type
)
SELECT a.payment_type AS payment_type_code, COALESCE(l.payment_label, 'Other') AS payment_type_label,
       a.total_trips, a.avg_fare_amount, a.avg_total_amount
FROM agg a LEFT JOIN {labels} l ON a.payment_type = l.payment_type_id
ORDER BY total_trips DESC, payment_type_code ASC NULLS LAST"""
    lookup = f"""WITH {w}
SELECT c.*, COALESCE(l.payment_label, 'Other') AS payment_type_label
FROM clean c LEFT JOIN {labels} l ON c.payment_type = l.payment_type_id"""
    loc_pay = f"""WITH {w},
agg AS (
    SELECT PULocationID, payment_type, COUNT(*) AS total_trips, {sql_exact_mean('fare_amount')} AS avg_fare_amount
    FROM clean GROUP BY PULocationID, payment_type
)
SELECT a.PULocationID AS pickup_location_id, a.payment_type AS payment_type_code,
       COALESCE(l.payment_label, 'Other') AS payment_type_label, a.total_trips, a.avg_fare_amount
FROM agg a LEFT JOIN {labels} l ON a.payment_type = l.payment_type_id"""
    tip_nano = sql_round_div(f"{sql_micro('tip_amount')} * 100000000000", sql_micro("fare_amount"))
    tip = f"""WITH {w},
t AS (SELECT *, CASE WHEN payment_type = 1 THEN {tip_nano} END AS tip_nano FROM clean)
SELECT PULocationID AS pickup_location_id, COUNT(*) AS total_trips, {sql_exact_mean('fare_amount')} AS avg_fare_amount,
       CASE WHEN COUNT(tip_nano) = 0 THEN NULL ELSE
         CAST({sql_round_div('SUM(tip_nano) * 100', 'COUNT(tip_nano) * 1000000000')} AS DOUBLE) / 100 END AS avg_tip_pct
FROM t GROUP BY PULocationID ORDER BY total_trips DESC, pickup_location_id ASC NULLS LAST LIMIT 10"""
    top_daily = f"""WITH {w},
c AS (SELECT pickup_date, PULocationID, COUNT(*) AS total_trips FROM clean GROUP BY ALL),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY pickup_date ORDER BY total_trips DESC, PULocationID ASC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT pickup_date, rank, PULocationID AS pickup_location_id, total_trips FROM r WHERE rank <= 5"""
    monthly = f"""WITH {w}
SELECT source_month, COUNT(*) AS total_trips, {sql_exact_mean('fare_amount')} AS avg_fare_amount,
       {sql_exact_mean('trip_duration_minutes')} AS avg_trip_duration_minutes,
       {sql_exact_mean('trip_distance')} AS avg_trip_distance_miles,
       {sql_exact_mean('total_amount')} AS avg_total_amount
FROM clean GROUP BY source_month ORDER BY source_month"""
    tip_hour = f"""WITH {w},
t AS (SELECT pickup_hour, {tip_nano} AS tip_nano FROM clean WHERE payment_type = 1)
SELECT pickup_hour, COUNT(*) AS card_trips,
       CAST({sql_round_div('SUM(tip_nano) * 100', 'COUNT(tip_nano) * 1000000000')} AS DOUBLE) / 100 AS avg_tip_pct
FROM t GROUP BY pickup_hour ORDER BY pickup_hour"""
    airport = f"""WITH {w}
SELECT source_month, COUNT(*) AS airport_trips, {sql_exact_mean('fare_amount')} AS avg_fare_amount,
       {sql_exact_mean('total_amount')} AS avg_total_amount,
       {sql_exact_mean('trip_duration_minutes')} AS avg_trip_duration_minutes
FROM clean WHERE airport_fee > 0 GROUP BY source_month ORDER BY source_month"""
    return daily, date_hour, hourly, ranking, payment, lookup, loc_pay, tip, top_daily, monthly, tip_hour, airport


(
    DAILY_SUMMARY_SQL,
    DATE_HOUR_DEMAND_SQL,
    HOURLY_DEMAND_SQL,
    PICKUP_LOCATION_RANKING_SQL,
    PAYMENT_TYPE_BREAKDOWN_SQL,
    PAYMENT_LABEL_LOOKUP_SQL,
    LOCATION_PAYMENT_BREAKDOWN_SQL,
    PICKUP_TIP_PCT_SQL,
    DAILY_TOP_LOCATIONS_SQL,
    MONTHLY_SUMMARY_SQL,
    TIP_PCT_BY_HOUR_SQL,
    AIRPORT_TRIP_SUMMARY_SQL,
) = _report_sql()
