"""The ordered cleaning rule set.

Each rule is a *keep* predicate over raw trip columns; a row is removed when
the predicate is false or NULL (a NULL input fails the rule).  Rule order
never changes which rows survive, only which rule is charged for a removal.
Thresholds are parameters, defaulting to the configured rule table.

All predicates are built-in column expressions, so they stay inside
whole-stage codegen; the column-versus-constant ones (fare, distance,
passengers) are pushed down to the Parquet scan when the rules run alone.
"""

from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.timeparts import minutes_between

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Rule names, in their default order.
FARE_RULE = "negative_or_zero_fare"
DISTANCE_RULE = "zero_distance"
PASSENGER_RULE = "zero_passenger_count"
TIME_ORDER_RULE = "dropoff_before_pickup"
DURATION_RULE = "outlier_long_trips"
COST_PER_MILE_RULE = "outlier_high_cost_per_mile"


@dataclass(frozen=True)
class Thresholds:
    """Limits of the cleaning rules (defaults: the configured rule table)."""

    min_fare: float = 0.0
    min_distance: float = 0.0
    min_passengers: float = 1.0
    max_minutes: float = 180.0
    max_cost_per_mile: float = 100.0


def fare_keep(t: Thresholds = Thresholds()) -> Column:
    return F.col("fare_amount") > F.lit(t.min_fare)


def distance_keep(t: Thresholds = Thresholds()) -> Column:
    return F.col("trip_distance") > F.lit(t.min_distance)


def passenger_keep(t: Thresholds = Thresholds()) -> Column:
    return F.col("passenger_count") >= F.lit(t.min_passengers)


def time_order_keep(t: Thresholds = Thresholds()) -> Column:
    return F.col(DROPOFF) > F.col(PICKUP)


def duration_keep(t: Thresholds = Thresholds()) -> Column:
    return minutes_between(F.col(PICKUP), F.col(DROPOFF)) <= F.lit(t.max_minutes)


def cost_per_mile(total: Column = None, distance: Column = None) -> Column:
    """Unrounded total charged per mile; NULL at zero distance, never an error."""
    total = F.col("total_amount") if total is None else total
    distance = F.col("trip_distance") if distance is None else distance
    return F.try_divide(total, distance)


def cost_per_mile_keep(t: Thresholds = Thresholds()) -> Column:
    return cost_per_mile() <= F.lit(t.max_cost_per_mile)


# Predicate builder of each known rule name.
KEEP_BUILDERS = {
    FARE_RULE: fare_keep,
    DISTANCE_RULE: distance_keep,
    PASSENGER_RULE: passenger_keep,
    TIME_ORDER_RULE: time_order_keep,
    DURATION_RULE: duration_keep,
    COST_PER_MILE_RULE: cost_per_mile_keep,
}

# Which threshold field each rule's table row sets.
THRESHOLD_FIELDS = {
    FARE_RULE: "min_fare",
    DISTANCE_RULE: "min_distance",
    PASSENGER_RULE: "min_passengers",
    DURATION_RULE: "max_minutes",
    COST_PER_MILE_RULE: "max_cost_per_mile",
}

# Default reasons, used when no rule table is supplied.
DEFAULT_REASONS = {
    FARE_RULE: "Fare must be above zero to count as a paid trip",
    DISTANCE_RULE: "Distance must be above zero for a per-mile figure",
    PASSENGER_RULE: "A trip needs at least one recorded rider",
    TIME_ORDER_RULE: "Drop-off must come after pickup",
    DURATION_RULE: "Trips over the duration limit point to meter faults",
    COST_PER_MILE_RULE: "Charges per mile above the limit look implausible",
}
DEFAULT_ORDER = [FARE_RULE, DISTANCE_RULE, PASSENGER_RULE, TIME_ORDER_RULE, DURATION_RULE, COST_PER_MILE_RULE]


@dataclass(frozen=True, eq=False)
class CleaningRule:
    """One named keep predicate with its position in the charging order."""

    step_order: int
    name: str
    reason: str
    keep: Column = field(repr=False)

    def passes(self) -> Column:
        """TRUE when the row passes; a NULL predicate counts as failing."""
        return F.coalesce(self.keep, F.lit(False))


def default_rules(thresholds: Thresholds = Thresholds(), reasons: dict = None) -> list:
    """The six rules in default order with the given thresholds."""
    reasons = {**DEFAULT_REASONS, **(reasons or {})}
    return [
        CleaningRule(i + 1, name, reasons[name], KEEP_BUILDERS[name](thresholds))
        for i, name in enumerate(DEFAULT_ORDER)
    ]


def rules_from_table(quality_rules: DataFrame, overrides: dict = None, max_rules: int = 100) -> list:
    """Build the rule set from a rule table (``step_order, step_name, reason, threshold``).

    The table is configuration (a handful of rows, checked against
    ``max_rules``), so it is read on the driver.  ``overrides`` maps
    threshold field names (``min_fare`` ...) to values that replace the
    table's thresholds.
    """
    rows = quality_rules.limit(max_rules + 1).collect()
    if len(rows) > max_rules:
        raise ValueError(f"rule table has more than {max_rules} rows")
    t = Thresholds()
    for row in rows:
        fld = THRESHOLD_FIELDS.get(row["step_name"])
        if fld is not None and row["threshold"] is not None:
            t = replace(t, **{fld: float(row["threshold"])})
    if overrides:
        t = replace(t, **{k: float(v) for k, v in overrides.items() if v is not None})
    rules = []
    for row in sorted(rows, key=lambda r: r["step_order"]):
        name = row["step_name"]
        if name not in KEEP_BUILDERS:
            raise ValueError(f"unknown cleaning rule {name!r}")
        rules.append(CleaningRule(int(row["step_order"]), name, row["reason"], KEEP_BUILDERS[name](t)))
    return rules


def sql_rule(step_order: int, name: str, reason: str, keep_sql: str) -> CleaningRule:
    """A user rule written as a SQL boolean expression over raw columns."""
    return CleaningRule(step_order, name, reason, F.expr(keep_sql))


def all_pass(rules) -> Column:
    """Conjunction of every rule; NULL counts as failing."""
    return reduce(lambda a, b: a & b, [r.passes() for r in rules], F.lit(True))


def apply_rules(df: DataFrame, rules) -> DataFrame:
    """Rows passing every rule, unchanged.

    The bare predicates are used: a WHERE already drops a NULL result, and
    column-versus-constant predicates then reach the Parquet scan as pushed
    filters (row groups whose statistics fail them are skipped).
    """
    return df.where(reduce(lambda a, b: a & b, [r.keep for r in rules]))


def apply_rule(df: DataFrame, rule: CleaningRule) -> DataFrame:
    """Rows passing one rule on its own, unchanged."""
    return df.where(rule.keep)


def rule_by_name(rules, name: str) -> CleaningRule:
    for r in rules:
        if r.name == name:
            return r
    raise KeyError(name)


def first_failed_order(rules) -> Column:
    """``step_order`` of the first rule (in charging order) the row fails; NULL if none."""
    ordered = sorted(rules, key=lambda r: r.step_order)
    expr = None
    for r in ordered:
        expr = (F.when(~r.passes(), F.lit(r.step_order)) if expr is None
                else expr.when(~r.passes(), F.lit(r.step_order)))
    return expr.otherwise(F.lit(None).cast("int")).cast("int")


def first_failed_name(rules) -> Column:
    """``step_name`` of the first rule the row fails; NULL if none."""
    ordered = sorted(rules, key=lambda r: r.step_order)
    expr = None
    for r in ordered:
        expr = (F.when(~r.passes(), F.lit(r.name)) if expr is None
                else expr.when(~r.passes(), F.lit(r.name)))
    return expr.otherwise(F.lit(None).cast("string"))


# ------------------------------------------------------------------------
# SQL statement (DuckDB) of the rules, with thresholds read from the rule table.
def _threshold_sql(step_order: int) -> str:
    return f"(SELECT threshold FROM quality_rules WHERE step_order = {step_order})"


RULE_KEEP_SQL = {
    1: f"fare_amount > {_threshold_sql(1)}",
    2: f"trip_distance > {_threshold_sql(2)}",
    3: f"passenger_count >= {_threshold_sql(3)}",
    4: "tpep_dropoff_datetime > tpep_pickup_datetime",
    5: f"date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) <= {_threshold_sql(5)}",
    6: f"total_amount / NULLIF(trip_distance, 0) <= {_threshold_sql(6)}",
}

ALL_RULES_KEEP_SQL = " AND ".join(f"COALESCE({RULE_KEEP_SQL[i]}, FALSE)" for i in range(1, 7))

FIRST_FAILED_SQL = "CASE " + " ".join(
    f"WHEN NOT COALESCE({RULE_KEEP_SQL[i]}, FALSE) THEN {i}" for i in range(1, 7)
) + " END"


def single_rule_sql(step_order: int) -> str:
    """SQL statement of one rule applied on its own to the raw rows."""
    from farelake.plans.loading import RAW_TRIPS_CTE

    return f"WITH {RAW_TRIPS_CTE} SELECT * FROM raw WHERE {RULE_KEEP_SQL[step_order]}"


FILTER_FARE_SQL = single_rule_sql(1)
FILTER_DISTANCE_SQL = single_rule_sql(2)
FILTER_PASSENGERS_SQL = single_rule_sql(3)
FILTER_TIME_ORDER_SQL = single_rule_sql(4)
FILTER_DURATION_SQL = single_rule_sql(5)
FILTER_COST_PER_MILE_SQL = single_rule_sql(6)


def _custom_rules_sql() -> str:
    from farelake.plans.loading import RAW_TRIPS_CTE

    return f"WITH {RAW_TRIPS_CTE} SELECT * FROM raw WHERE {ALL_RULES_KEEP_SQL}"


CUSTOM_RULES_SQL = _custom_rules_sql()
