"""Monthly trip files: one Parquet file per month, named by the month.

This is the plain layout many trip feeds are published in
(``yellow_tripdata_2023-01.parquet``, ...).  Each configured month is read
where it lies (any Hadoop-compatible file system), conformed to the
current column layout by case-insensitive name, and tagged with its month
label; a missing month fails the read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.schema import FEED_FIELDS
from farelake.sources.feed import conform_layout

FILE_PREFIX = "yellow_tripdata"


def month_label(year: int, month: int) -> str:
    """``yyyy-MM`` label of a month."""
    return f"{year:04d}-{month:02d}"


def month_file_name(year: int, month: int, prefix: str = FILE_PREFIX) -> str:
    """File name of a month's trips, e.g. ``yellow_tripdata_2023-01.parquet``."""
    return f"{prefix}_{month_label(year, month)}.parquet"


def read_month_file(spark: SparkSession, base_uri: str, year: int, month: int,
                    prefix: str = FILE_PREFIX, by_position: bool = False) -> DataFrame:
    """One month's trips in the current layout, tagged with ``source_month``.

    Columns are matched by case-insensitive name, or by position with
    ``by_position``.  Raises if the file is missing or lacks a feed column.
    """
    path = f"{base_uri.rstrip('/')}/{month_file_name(year, month, prefix)}"
    rows = conform_layout(spark.read.parquet(path), FEED_FIELDS, by_position)
    return rows.withColumn("source_month", F.lit(month_label(year, month)))


def read_month_files(spark: SparkSession, base_uri: str, months, prefix: str = FILE_PREFIX,
                     by_position: bool = False) -> DataFrame:
    """All configured ``(year, month)`` files as one DataFrame (a union, duplicates kept)."""
    frames = [read_month_file(spark, base_uri, y, m, prefix, by_position) for y, m in months]
    if not frames:
        raise ValueError("no months configured")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
