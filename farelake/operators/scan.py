"""Distributed prefix scans over an ordered table.

A window with an ORDER BY and no PARTITION BY moves every row into one
task.  This two-level scan keeps the work spread: rows are range
partitioned on the order key, each partition computes its local running
value, the per-partition totals (one row per partition) are scanned, and
each row combines its partition's offset with its local value.  The offsets
are broadcast: there is one for each partition.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.session import materialize

PART = "_scan_part"


def exclusive_running_max(df: DataFrame, order_cols: list, value_col: str, out_col: str,
                          num_partitions: int = None) -> DataFrame:
    """Append ``out_col``: the max of ``value_col`` over all rows strictly before each row.

    Rows are ordered by ``order_cols`` (which must make the order total).
    NULL when no earlier row has a value.
    """
    if num_partitions is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(num_partitions, *order_cols).withColumn(PART, F.spark_partition_id())
    before_in_part = Window.partitionBy(PART).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = materialize(ranged.withColumn("_local_before", F.max(value_col).over(before_in_part)), "prefix-scan")
    part_max = local.groupBy(PART).agg(F.max(value_col).alias("_part_max"))
    # One row per partition: scanning these in a single task is bounded by the partition count.
    offsets = part_max.select(
        PART,
        F.max("_part_max").over(Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
    )
    joined = local.join(F.broadcast(offsets), PART, "left")
    return joined.withColumn(out_col, F.greatest("_local_before", "_offset")).drop(PART, "_local_before", "_offset")


def running_total(df: DataFrame, order_cols: list, value_col: str, out_col: str, num_partitions: int = None) -> DataFrame:
    """Append ``out_col``: the sum of ``value_col`` over all rows up to and including each row.

    Rows are ordered by ``order_cols`` (which must make the order total) and stay spread over ranges of them.
    """
    return running_totals(df, order_cols, {value_col: out_col}, num_partitions)


def running_totals(df: DataFrame, order_cols: list, sums: dict, num_partitions: int = None, in_ranges: bool = False) -> DataFrame:
    """:func:`running_total` of several columns at once; ``sums`` maps each to the name of its total.

    Columns of type long are added up where each range lies; a window, as other types
    need, shuffles all rows once more.  ``in_ranges``: the rows have been range
    partitioned on ``order_cols`` already, so they stay where they are.
    """
    if num_partitions is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df if in_ranges else df.repartitionByRange(num_partitions, *order_cols)
    ranged = ranged.sortWithinPartitions(*order_cols).withColumn(PART, F.spark_partition_id())
    if all(isinstance(df.schema[v].dataType, T.LongType) for v in sums):
        local = _sums_so_far(ranged, list(sums))
    else:
        upto = Window.partitionBy(PART).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = ranged.select("*", *(F.sum(v).over(upto).alias(f"_local_{v}") for v in sums))
    local = materialize(local, "running-total")
    # one row for each partition
    parts = local.groupBy(PART).agg(*(F.sum(v).alias(f"_part_{v}") for v in sums))
    offsets = parts.select(PART, *(
        (F.sum(f"_part_{v}").over(Window.orderBy(PART)) - F.col(f"_part_{v}")).alias(f"_offset_{v}") for v in sums))
    joined = local.join(F.broadcast(offsets), PART)
    return joined.select(*df.columns, *((F.col(f"_offset_{v}") + F.col(f"_local_{v}")).alias(out) for v, out in sums.items()))


def _sums_so_far(df: DataFrame, columns: list) -> DataFrame:
    """The sum of each column up to each row of a sorted partition, as ``_local_`` and its name; a missing value adds nothing."""
    def add_up(batches):
        totals = dict.fromkeys(columns, 0)
        for batch in batches:
            if not batch.num_rows:
                continue
            for name in columns:
                sums = pc.cumulative_sum_checked(batch.column(name).fill_null(0), start=totals[name])
                totals[name] = sums[-1].as_py()
                batch = batch.append_column(f"_local_{name}", sums)
            yield batch

    return df.mapInArrow(add_up, T.StructType([*df.schema.fields, *(T.StructField(f"_local_{c}", T.LongType()) for c in columns)]))


FAR = 1 << 62


def running_clamp(df: DataFrame, order_cols: list, low: str, high: str, out_col: str, num_partitions: int = None) -> DataFrame:
    """Append ``out_col``: a level as it stands before each row, when every row moves it into ``low`` to ``high``.

    The level starts at 0 and moves no further than it must.  ``low`` is at most ``high``;
    both are SQL expressions, worked out where they are needed and neither shuffled nor stored.
    Any run of rows moves a level into one range, too.  So each partition works out the
    range of its rows up to each row, and only the ranges of whole partitions are put in line.
    """
    if num_partitions is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(num_partitions, *order_cols).sortWithinPartitions(*order_cols).withColumn(PART, F.spark_partition_id())
    bounded = ranged.select("*", F.expr(low).alias("_low"), F.expr(high).alias("_high"))
    local = materialize(_levels(bounded, "_low", "_high", -FAR, FAR).drop("_low", "_high"), "levels")

    def moved(level):
        return F.least(F.greatest(level, F.expr(low)), F.expr(high))

    last = F.max_by(F.struct(moved("_least").alias("least"), moved("_most").alias("most")), F.struct(*order_cols))
    parts = local.groupBy(PART).agg(last.alias("last")).select(PART, "last.*")
    # one row for each partition
    starts = _levels(parts.repartition(1).sortWithinPartitions(PART), "least", "most", 0, 0).select(PART, F.col("_least").alias("_start"))
    level = F.least(F.greatest("_start", "_least"), "_most")
    return local.join(F.broadcast(starts), PART).select(*df.columns, level.alias(out_col))


def _levels(df: DataFrame, low: str, high: str, least: int, most: int) -> DataFrame:
    """Before each row of a sorted partition, where levels that start at ``least`` and ``most`` stand."""
    def follow(batches):
        a, b = least, most
        for batch in batches:
            before = []
            for bottom, top in zip(batch.column(low).to_pylist(), batch.column(high).to_pylist()):
                before.append((a, b))
                a, b = min(max(a, bottom), top), min(max(b, bottom), top)
            columns = [pa.array([x[i] for x in before], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "_least", "_most"])

    return df.mapInArrow(follow, T.StructType([*df.schema.fields, T.StructField("_least", T.LongType()), T.StructField("_most", T.LongType())]))
