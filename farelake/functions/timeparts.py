"""Zone-less calendar arithmetic on TIMESTAMP_NTZ columns.

All three helpers read only the wall-clock fields of the timestamp, so the
result never depends on the session time zone or daylight-saving shifts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def minutes_between(start: Column, end: Column) -> Column:
    """Signed number of minute boundaries crossed from ``start`` to ``end``.

    Both instants are truncated to the minute before subtracting, so
    08:00:59 -> 08:01:00 is 1 and 08:00:01 -> 08:00:59 is 0.  NULL if
    either side is NULL.
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return (
        days * F.lit(1440)
        + (F.hour(end) - F.hour(start)).cast("long") * F.lit(60)
        + (F.minute(end) - F.minute(start)).cast("long")
    )


def pickup_date(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(ts)


def pickup_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a zone-less timestamp."""
    return F.hour(ts).cast("int")


EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def micros_of(ts: Column) -> Column:
    """Microseconds from 1970 to a zone-less timestamp, on its own clock."""
    seconds = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def from_micros(micros: Column) -> Column:
    """The zone-less timestamp that many microseconds after 1970."""
    return F.expr(EPOCH) + F.make_dt_interval(secs=micros.cast("decimal(18,0)") / 1_000_000)
