"""Exact means and half-away-from-zero rounding.

Reports round means to a few decimals, and small groups land exactly on a
rounding midpoint (two fares with an odd number of cents).  Averaging doubles
loses the midpoint to summation order, so money and distances are summed as
decimals and divided in decimal arithmetic; Spark's decimal ``round`` is
HALF_UP, i.e. half away from zero, and exact.  Partial aggregation still
happens map-side: a decimal sum is an ordinary mergeable aggregate.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values are summed as decimal(20, 6): 14 integer digits, 6 decimals.
VALUE_DECIMAL = "decimal(20,6)"


def micro_units(col) -> Column:
    """The stored double as an exact decimal with 6 decimals."""
    return F.col(col).cast(VALUE_DECIMAL) if isinstance(col, str) else col.cast(VALUE_DECIMAL)


def round_half_away(col: Column, digits: int) -> Column:
    """Round a double half away from zero at ``digits`` decimals.

    Scales, rounds to an integer and scales back, so a quotient that is
    stored as 1.00499999... rounds the way its decimal digits read.
    """
    scale = float(10**digits)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


def exact_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """``numerator / denominator`` of counts, computed in decimals, rounded half away from zero.

    Returns a double; NULL when the denominator is 0 or NULL.  Both sides
    are whole numbers (counts), so the decimal quotient keeps 18 decimals
    and the final HALF_UP round sees true midpoints.
    """
    num = numerator.cast("decimal(20,0)")
    den = F.nullif(denominator, F.lit(0)).cast("decimal(20,0)")
    return F.round(num / den, digits).cast("double")


def rounded_decimal_mean(col, digits: int) -> Column:
    """Aggregate: exact mean of a column as a decimal rounded to ``digits``.

    The sum is exact and the quotient keeps at least 14 decimals, so the
    final HALF_UP round sees true midpoints.  NULL inputs are skipped; an
    all-NULL group gives NULL.
    """
    value = micro_units(col)
    return F.round(F.sum(value) / F.count(value).cast("decimal(20,0)"), digits)


def exact_mean(col, digits: int = 2) -> Column:
    """Aggregate: exact mean rounded half away from zero, as a double."""
    return rounded_decimal_mean(col, digits).cast("double")
