"""Derived trip columns and the clean trip rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.exact import round_half_away
from farelake.functions.timeparts import minutes_between, pickup_date, pickup_hour
from farelake.operators.rules import DROPOFF, PICKUP, apply_rules, cost_per_mile
from farelake.schema import CLEAN_COLUMNS


def derived_columns() -> list:
    """The four derived columns as named expressions.

    * ``trip_duration_minutes``: minute boundaries from pickup to drop-off
      (negative when drop-off is earlier, NULL if a time is NULL).
    * ``cost_per_mile``: total charged per mile, 4 decimals, half away from
      zero; NULL at zero distance.
    * ``pickup_date`` / ``pickup_hour``: calendar date and hour of pickup.
    """
    return [
        minutes_between(F.col(PICKUP), F.col(DROPOFF)).cast("long").alias("trip_duration_minutes"),
        round_half_away(cost_per_mile(), 4).alias("cost_per_mile"),
        pickup_date(F.col(PICKUP)).alias("pickup_date"),
        pickup_hour(F.col(PICKUP)).alias("pickup_hour"),
    ]


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Every row of ``df`` with the four derived columns appended."""
    return df.select("*", *derived_columns())


def clean_trips(raw: DataFrame, rules) -> DataFrame:
    """Raw trips passing every rule, in the 24-column clean layout."""
    return with_derived_columns(apply_rules(raw, rules)).select(*CLEAN_COLUMNS)


# ------------------------------------------------------------------------
# SQL statement (DuckDB) of the enrichment and the clean rows.
def _clean_sql():
    from farelake.operators.rules import ALL_RULES_KEEP_SQL
    from farelake.plans.loading import RAW_TRIPS_CTE

    derived = """
           date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_minutes,
           ROUND(total_amount / NULLIF(trip_distance, 0), 4) AS cost_per_mile,
           CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           CAST(EXTRACT(hour FROM tpep_pickup_datetime) AS INTEGER) AS pickup_hour"""
    carried = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
           trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
           total_amount, congestion_surcharge, airport_fee, source_month"""
    clean_cte = RAW_TRIPS_CTE + f""",
clean AS (
    SELECT {carried},{derived}
    FROM raw WHERE {ALL_RULES_KEEP_SQL}
)"""
    derived_sql = f"WITH {RAW_TRIPS_CTE} SELECT *,{derived} FROM raw"
    return clean_cte, derived_sql


CLEAN_TRIPS_CTE, DERIVED_COLUMNS_SQL = _clean_sql()
CLEAN_TRIPS_SQL = f"WITH {CLEAN_TRIPS_CTE} SELECT * FROM clean"
