"""Mixing sources to target weights by a proportionally fair schedule.

Each source's documents are shuffled and cut into blocks of equal text.  With weight w,
block k of a source may not start before slot floor((k - 1) / w) and must end by slot
ceil(k / w); taking the earliest deadline first then keeps every source within one block
of its share after every slot.  Both times come from the exact weights, so nothing adds up
over long schedules, and sources with small weights take nothing from the others.
"""

import heapq
import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F


def schedule(weights: list, blocks: list) -> list:
    """Every block's (source, block, slot), in order of slots; source i has ``blocks[i]`` blocks.

    Slots that only ended sources could use stay empty.
    """
    exact = [Fraction(w) for w in weights]
    scale = math.lcm(*(w.denominator for w in exact))
    shares = [int(w * scale) for w in exact]
    total, slot, ready, placed = sum(shares), 0, [], []
    waiting = [(0, source, 1) for source, n in enumerate(blocks) if n]
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-block * total // shares[source]), source, block))
        _, source, block = heapq.heappop(ready)
        placed.append((source, block - 1, slot))
        if block < blocks[source]:
            heapq.heappush(waiting, (block * total // shares[source], source, block + 1))
        slot += 1
    return placed


def for_all(weights: list, period: int) -> list:
    """The weights, with one slot per period shared out to the sources that have none."""
    without, total = sum(not w for w in weights), sum(map(Fraction, weights))
    if not total:
        return [1] * len(weights)
    return [w or total / ((period - 1) * without) for w in weights]


def mix_sources(docs: DataFrame, weights: dict = None, power: float = 0.5, block_chars: int = 100_000, period: int = 1000,
                source: str = "source", text: str = "text", doc_id: str = "doc_id", rows_in_bucket: int = 10_000) -> DataFrame:
    """Every row of ``docs``, as column ``row``, with its source's number, its block and the block's slot.

    ``weights`` maps sources to their target shares of the text; those without one
    share one slot per period.  Without ``weights``, shares follow each source's amount
    of text to ``power``, so that small sources count for more.  Nothing is dropped or
    repeated: when a source has ended, its slots stay empty and the others keep their
    shares of each other.  A null source is a source of its own; a null text is empty.

    Sources are a matter of configuration: one row for each comes to the driver, which
    works out one number for each block.
    Documents of a source, however many, are ranked in buckets of about ``rows_in_bucket``.
    """
    sized = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), F.col(doc_id).alias("id"),
                        F.coalesce(F.length(text), F.lit(0)).cast("long").alias("chars"))
    sized = sized.select("*", F.xxhash64("id", "chars").alias("mixed"))
    totals = sized.groupBy("source").agg(F.sum("chars").alias("chars"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r.source is not None, str(r.source)))
    if weights is None:
        weights = {r.source: max(r.chars, 1) ** power for r in totals}
    placed = schedule(for_all([weights.get(r.source) or 0 for r in totals], period), [r.chars // block_chars + 1 for r in totals])
    spark = docs.sparkSession
    names = spark.createDataFrame([(r.source, i, max(1, r.rows // rows_in_bucket)) for i, r in enumerate(totals)],
                                  f"name {docs.schema[source].dataType.simpleString()}, number int, buckets long")
    columns = zip(*placed) if placed else ([], [], [])
    table = spark.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()))],
                                           names=["number", "block", "slot"]))

    # both tables are small: one row per source, one per block of text
    sized = sized.join(F.broadcast(names), sized.source.eqNullSafe(names.name))
    sized = sized.withColumn("bucket", F.pmod("mixed", "buckets"))
    before = sized.groupBy("number", "bucket").agg(F.sum("chars").alias("held"))
    before = before.select("number", "bucket", (F.sum("held").over(
        Window.partitionBy("number").orderBy("bucket")) - F.col("held")).alias("before"))
    in_bucket = Window.partitionBy("number", "bucket").orderBy("mixed", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("before") + F.sum("chars").over(in_bucket) - F.col("chars")
    ranked = sized.join(before, ["number", "bucket"]).select("row", "number", F.floor(start / block_chars).alias("block"))
    placed = ranked.join(F.broadcast(table), ["number", "block"])
    return placed.select("row", F.col("number").alias("source_number"), "block", "slot")


def in_mixed_order(docs: DataFrame, weights: dict = None, **options) -> DataFrame:
    """The rows of ``docs`` with all their columns, sorted by slot: read in order, every stretch has the target mix."""
    mixed = mix_sources(docs, weights, **options).orderBy("slot", F.xxhash64("row.doc_id"))
    return mixed.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))


def with_written_position(docs: DataFrame, name: str = "position") -> DataFrame:
    """The rows of Parquet files that Spark wrote in order, with their position in that order as column ``name``.

    Reading takes large files first, so the order is only in the numbers of the files and
    of the rows in each.  Positions grow from row to row, with gaps between files.
    """
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    part, piece = (F.regexp_extract(file, pattern, 1).cast("long") for pattern in (r"^part-(\d+)-", r"-c(\d+)\."))
    position = F.shiftleft(part, 43).bitwiseOR(F.shiftleft(piece, 31)).bitwiseOR(row)
    return docs.select("*", position.alias(name))
