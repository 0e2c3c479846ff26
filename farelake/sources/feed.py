"""Landed trip files.

A landed file is a manifest row (``trip_files``); its trip records carry the
file's ``file_id``.  Files arrive in more than one column layout: the current
one, and an older one with narrower integer types and a differently cased
``Airport_fee`` header.  Every layout is conformed to the current layout by
case-insensitive name before anything else looks at the rows.
"""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.schema import LANDED_FIELDS, LANDED_COLUMNS, MANIFEST_FIELDS
from farelake.session import read_parquet_if_exists

# Table names of the landed data inside a data folder.
CURRENT_LAYOUT_TABLE = "taxi_trips"
OLD_LAYOUT_TABLE = "taxi_trips_old_layout"
MANIFEST_TABLE = "trip_files"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_trip_table(spark: SparkSession, data_dir: str, name: str = CURRENT_LAYOUT_TABLE) -> DataFrame:
    """A table of landed trip rows exactly as delivered (no conforming)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing manifest, one row per landed file."""
    df = spark.read.parquet(table_path(data_dir, MANIFEST_TABLE))
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in MANIFEST_FIELDS])


def conform_layout(df: DataFrame, fields=LANDED_FIELDS, by_position: bool = False) -> DataFrame:
    """Select ``fields`` from ``df`` by case-insensitive name, cast to their types.

    Integer columns widen exactly (int to bigint, bigint to double); strings
    and timestamps pass through.  A missing column is an error, extra
    columns are dropped.  Conforming a frame already in the layout is a
    no-op projection.  With ``by_position`` the first ``len(fields)``
    columns are taken in order whatever their names (for files whose header
    was renamed); fewer columns is an error.
    """
    if by_position:
        if len(df.columns) < len(fields):
            raise ValueError(f"expected at least {len(fields)} columns, found {df.columns}")
        return df.select(
            *[F.col(f"`{src}`").cast(dtype).alias(name) for src, (name, dtype) in zip(df.columns, fields)]
        )
    by_lower = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    missing = [name for name, _ in fields if name.lower() not in by_lower]
    if missing:
        raise ValueError(f"landed rows lack columns {missing}; found {df.columns}")
    return df.select(
        *[F.col(f"`{by_lower[name.lower()]}`").cast(dtype).alias(name) for name, dtype in fields]
    )


@dataclass(frozen=True)
class LandedFeed:
    """Everything that has landed: the manifest and each layout's trip rows."""

    manifest: DataFrame
    layouts: dict

    @property
    def trips(self) -> DataFrame:
        """All landed trip rows in the current layout (feed columns and ``file_id``)."""
        frames = [conform_layout(df) for df in self.layouts.values()]
        out = frames[0]
        for df in frames[1:]:
            out = out.unionByName(df)
        return out


def read_landed_feed(
    spark: SparkSession,
    data_dir: str,
    layout_tables=(CURRENT_LAYOUT_TABLE, OLD_LAYOUT_TABLE),
) -> LandedFeed:
    """The manifest and the trip tables of every layout present in a data folder."""
    layouts = {}
    for name in layout_tables:
        table = read_parquet_if_exists(spark, table_path(data_dir, name))
        if table is not None:
            layouts[name] = table
    if not layouts:
        raise FileNotFoundError(f"no trip tables in {data_dir}")
    return LandedFeed(manifest=read_manifest(spark, data_dir), layouts=layouts)


def tag_source_month(trips: DataFrame, manifest: DataFrame) -> DataFrame:
    """Append each trip's file month label as ``source_month`` (NULL for an unknown file).

    The label is never compared with the trip's own timestamps.
    """
    labels = manifest.select("file_id", F.col("month_label").alias("source_month"))
    joined = trips.join(labels, "file_id", "left")
    return joined.select(*trips.columns, "source_month")


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def schema_differences(found: T.StructType, expected=LANDED_FIELDS) -> list:
    """Column-level differences of a file layout from the expected layout.

    Returns ``(column_name, found_type, expected_type, issue)`` tuples with
    issue 'type', 'name_case', 'missing' or 'extra'.  A column differing in
    both case and type is reported as 'type' under the file's spelling.
    """
    found_by_lower = {f.name.lower(): f for f in found.fields}
    matched = set()
    diffs = []
    for name, dtype in expected:
        f = found_by_lower.get(name.lower())
        if f is None:
            diffs.append((name, None, _type_name(dtype), "missing"))
            continue
        matched.add(f.name)
        if _type_name(f.dataType) != _type_name(dtype):
            diffs.append((f.name, _type_name(f.dataType), _type_name(dtype), "type"))
        elif f.name != name:
            diffs.append((f.name, _type_name(f.dataType), _type_name(dtype), "name_case"))
    for f in found.fields:
        if f.name not in matched:
            diffs.append((f.name, _type_name(f.dataType), None, "extra"))
    return diffs


# Type changes that convert every value exactly (older narrower layouts).
SAFE_WIDENINGS = {
    ("int", "bigint"), ("int", "double"), ("bigint", "double"), ("float", "double"),
    ("smallint", "bigint"), ("tinyint", "bigint"), ("smallint", "double"), ("timestamp", "timestamp_ntz"),
}


class LayoutError(ValueError):
    """A landed layout cannot be conformed to the raw layout."""


def validate_layout(schema: T.StructType, name: str = "layout") -> list:
    """Check a landed layout against the raw layout before loading.

    Case differences and exact widenings are accepted (they are conformed);
    a missing column or a type that cannot convert exactly raises
    :class:`LayoutError`.  Returns the accepted differences.
    """
    diffs = schema_differences(schema)
    bad = [
        d for d in diffs
        if d[3] == "missing" or (d[3] == "type" and (d[1], d[2]) not in SAFE_WIDENINGS)
    ]
    if bad:
        raise LayoutError(f"{name} cannot be loaded: {bad}")
    return diffs


def file_schema_check(feed: LandedFeed) -> DataFrame:
    """Per landed file with rows, every column that differs from the current layout.

    The layout of a file is the layout of the table holding its rows.  The
    differences are computed once per layout from its schema (metadata
    only) and attached to each of the layout's files with a generator, so
    the only data read is the ``file_id`` column.
    """
    out = None
    for df in feed.layouts.values():
        diffs = schema_differences(df.schema)
        files = df.select("file_id").where(F.col("file_id").isNotNull()).distinct()
        if not diffs:
            continue
        entries = F.array(
            *[
                F.struct(
                    F.lit(col).cast("string").alias("column_name"),
                    F.lit(found).cast("string").alias("found_type"),
                    F.lit(exp).cast("string").alias("expected_type"),
                    F.lit(issue).cast("string").alias("issue"),
                )
                for col, found, exp, issue in diffs
            ]
        )
        part = files.select("file_id", F.inline(entries))
        out = part if out is None else out.unionByName(part)
    if out is None:
        spark = feed.manifest.sparkSession
        return spark.createDataFrame(
            [], "file_id bigint, column_name string, found_type string, expected_type string, issue string"
        )
    return out


__all__ = [
    "CURRENT_LAYOUT_TABLE",
    "LANDED_COLUMNS",
    "LandedFeed",
    "MANIFEST_TABLE",
    "OLD_LAYOUT_TABLE",
    "conform_layout",
    "file_schema_check",
    "read_landed_feed",
    "read_manifest",
    "read_trip_table",
    "schema_differences",
    "tag_source_month",
]


# SQL statement (DuckDB) of the landing jobs.
PARQUET_SCAN_SQL = "SELECT * FROM taxi_trips"

CONFORM_SCHEMA_SQL = """
SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
       CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag,
       CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, Airport_fee AS airport_fee, file_id
FROM taxi_trips_old_layout"""

TAG_SOURCE_MONTH_SQL = """
SELECT t.*, f.month_label AS source_month
FROM taxi_trips t LEFT JOIN trip_files f ON t.file_id = f.file_id"""
