"""What each of several document filters removes in every order in which they could run.

Documents are first counted by which filters they fail, one small cell for each
combination.  A recursive query then extends orders of filters by one unused filter at a
time: it joins the cells, carries which filters have run, and each level says what becomes
of a cell's documents in that step.  The texts are read once, whatever the number of orders.
"""

from pyspark.sql import DataFrame, Window, functions as F

from farelake.llm.quality_rules import SPACES
from farelake.session import materialize

# Every order's steps: what becomes of the documents that fail the filters in ``mask``.
WALK_SQL = """
with recursive walk (filter_order, step, filter, bit, applied, mask, outcome) as (
    select '', 0, '', 0, 0, mask, 'kept' from {masks}
    union all
    select concat(walk.filter_order, next.filter), walk.step + 1, next.filter, next.bit,
           walk.applied | next.bit, walk.mask,
           case when walk.mask & walk.applied = 0 then if(walk.mask & next.bit = 0, 'kept', 'removed')
                else if(walk.mask & next.bit = 0, 'gone', 'redundant') end
    from walk join {next} next on walk.applied = next.applied and walk.mask = next.mask)
select * from walk where step > 0
"""


def audit_filter_orders(docs: DataFrame, filters: list, part: str = "part", lost: list = ()) -> DataFrame:
    """Per value of ``part``, order of the filters and step: what the step's filter does.

    ``filters`` names boolean columns of ``docs``, by one letter each, that are true where
    a document fails; ``lost`` names boolean columns of documents whose loss is counted.
    Null counts as false, and a null ``part`` as the empty string.

    Returns ``part``, ``filter_order`` (the letters in their order), ``step`` (from 1) and
    the counts kept (after the step), removed (in it), redundant (failing its filter but
    gone before), unique_fails (failing no other filter), one per column of ``lost``
    (removed in it), and shapley (removed by its filter, added up over all orders).
    Steps without any document are there with zeros; no documents give no rows.

    n filters have n! orders, so this is meant for up to about seven.
    """
    bits = {name: 1 << i for i, name in enumerate(filters)}
    mask = sum((F.when(F.col(name), bit).otherwise(0) for name, bit in bits.items()), F.lit(0))
    cells = docs.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask"), *lost)
    cells = materialize(cells.groupBy("part", "mask").agg(
        F.count("*").alias("n"), *(F.count_if(name).alias(name) for name in lost)), "filter-cells")

    masks = cells.select("mask").distinct()
    unused = F.array(*(F.struct(F.lit(name).alias("filter"), F.lit(bit).alias("bit")) for name, bit in bits.items()))
    following = masks.select("mask", F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))).alias("applied"))
    following = following.select("*", F.inline(unused)).where("applied & bit = 0")
    walk = materialize(docs.sparkSession.sql(WALK_SQL, masks=masks, next=following), "filter-walk")

    def number(outcome, of="n"):
        return F.sum(F.when(F.col("outcome") == outcome, F.col(of)).otherwise(0))

    # the walk's size depends on the number of filters alone
    steps = cells.join(F.broadcast(walk), "mask").groupBy("part", F.col("filter_order").alias("prefix"), "filter").agg(
        number("kept").alias("kept"), number("removed").alias("removed"), number("redundant").alias("redundant"),
        F.sum(F.when(F.col("mask") == F.col("bit"), F.col("n")).otherwise(0)).alias("unique_fails"),
        *(number("removed", name).alias(name) for name in lost))
    orders = walk.where(F.col("step") == len(filters)).select("filter_order").distinct()
    orders = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    orders = orders.select("*", F.expr("left(filter_order, step)").alias("prefix"))
    every_order = Window.partitionBy("part", "filter")
    return steps.join(F.broadcast(orders), "prefix").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost,
        F.sum("removed").over(every_order).alias("shapley"))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Five usual filters on each whole text, and whether its labels call it good or toxic.

    A: under 200 words; B: under half of the words are distinct; C: over 2 % capitals A-Z;
    D: a character of ``#$%&*|``; E: the same text as a document with a smaller doc_id.
    Words are runs of anything but ASCII white space.  A null text is empty.  A document
    without a doc_id repeats none.  Of several labels of a document any one counts.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", "source", text.alias("text"), F.array_remove(F.split(text, SPACES), "").alias("words"))
    # a generator, so that what follows reads these columns and doesn't compute them again
    measured = words.select("doc_id", F.col("source").alias("part"), F.inline(F.array(F.struct(
        F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("distinct"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("capitals"), F.length("text").alias("chars"),
        F.col("text").rlike("[#$%&*|]").alias("D"), F.unhex(F.md5("text")).alias("digest")))))
    measured = materialize(measured.select(
        "doc_id", "part", "digest", (F.col("n") < 200).alias("A"), (F.col("distinct") * 100 < F.col("n") * 50).alias("B"),
        (F.col("capitals") * 100 > F.col("chars") * 2).alias("C"), "D"), "failed-filters")
    # joined by document, so that a text with many copies stays spread
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "digest", F.lit(True).alias("first"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost"))
    return measured.join(known, "doc_id", "left").join(first, ["doc_id", "digest"], "left").select(
        "part", "A", "B", "C", "D", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"), "good_lost", "toxic_lost")
