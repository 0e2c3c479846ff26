"""Column layouts of the feed, the raw table and the clean table."""

from pyspark.sql import types as T

# The trip feed's own 19 columns, in feed order, with the types of the current layout.
FEED_FIELDS = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]

# A landed file's rows: the feed columns plus the id of the file they came in.
LANDED_FIELDS = FEED_FIELDS + [("file_id", T.LongType())]
LANDED_COLUMNS = [name for name, _ in LANDED_FIELDS]

# The raw table: feed columns, the file's month label, and the file id.
RAW_FIELDS = FEED_FIELDS + [("source_month", T.StringType()), ("file_id", T.LongType())]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]

# Columns derived for every trip by the enrichment step.
DERIVED_FIELDS = [
    ("trip_duration_minutes", T.LongType()),
    ("cost_per_mile", T.DoubleType()),
    ("pickup_date", T.DateType()),
    ("pickup_hour", T.IntegerType()),
]
DERIVED_COLUMNS = [name for name, _ in DERIVED_FIELDS]

# The clean table: feed columns, month label, derived columns (no file id).
CLEAN_FIELDS = FEED_FIELDS + [("source_month", T.StringType())] + DERIVED_FIELDS
CLEAN_COLUMNS = [name for name, _ in CLEAN_FIELDS]

MANIFEST_FIELDS = [
    ("file_id", T.LongType()),
    ("file_name", T.StringType()),
    ("month_label", T.StringType()),
    ("shard", T.IntegerType()),
    ("revision", T.IntegerType()),
    ("landed_at", T.TimestampNTZType()),
]


def struct(fields):
    """StructType of nullable fields from ``(name, type)`` pairs."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LANDED_SCHEMA = struct(LANDED_FIELDS)
RAW_SCHEMA = struct(RAW_FIELDS)
CLEAN_SCHEMA = struct(CLEAN_FIELDS)
MANIFEST_SCHEMA = struct(MANIFEST_FIELDS)
