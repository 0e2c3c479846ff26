"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join over the distinct words of each line.  Words are ordered
from rare to common; two similar lines must share one of their first words (the prefix),
have similar numbers of words (the length filter), and share so many of the first words
that the places after them leave room for enough overlap (the positional filter).  Pairs
that pass are compared by one number for each set, in which every word turns over one bit:
sets that differ in few words differ in few bits.  What is left is verified on the whole sets.

Equal sets are one class, so copies never meet each other.  Each class is first
compared with the earliest one that has a prefix word in common; only classes that
this leaves are compared with all earlier ones, so a large group of near copies
costs about one comparison each.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from farelake.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
RANK_GROUPS = 1 << 19
RANK_BITS = 6
FILTER_BITS = 1 << 21
_HASH_BITS = (1 << 55) - 1


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_percent: int = 85,
                        min_words: int = 5) -> DataFrame:
    """The rows of ``docs`` as column ``row``, the ``kept_text`` of each, and n_lines and n_removed.

    A line goes if an earlier line has the same set of words, or one with an
    intersection of at least ``min_percent`` % of the union.  Earlier means a smaller
    doc_id, then a smaller line number; lines are judged as they were, not on what is
    left.  Lines of fewer than ``min_words`` distinct words only go for the same set, as
    one word makes much of a difference there; lines without words separate paragraphs
    and stay.  Words are told apart by 55-bit hashes.  Repeated rows are one document and keep the same lines;
    rows with equal ids and different texts follow each other in a fixed order; rows
    without an id come first.  A null text stays null and has no lines.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = rows.select("*", F.xxhash64("id", "text").alias("key"))
    words = _word_order(rows)
    lines = _lines(rows, words)
    need = F.ceil(F.size("words") * min_percent / 100).cast("int")
    lines = materialize(lines.select(
        "at", F.xxhash64("words").alias("same"), F.size("words").alias("n"),
        F.aggregate("words", F.lit(0).cast("long"), _turn_over).alias("bits"),
        F.when(F.size("words") >= min_words, F.slice("words", F.lit(1), F.size("words") - need + 1)).alias("prefix")).where("n > 0"), "lines")
    # classes are numbered in order of their first line
    classes = lines.groupBy("same").agg(F.min("at").alias("at"), F.first("n").alias("n"), F.first("bits").alias("bits"),
                                         F.first("prefix").alias("prefix"))
    classes = materialize(classes.orderBy("at").withColumn("class", F.monotonically_increasing_id()), "line-classes")

    entries = classes.select("class", "n", "bits", F.posexplode("prefix").alias("place", "word")).where(_occurs_again("word"))
    earliest = entries.groupBy("word").agg(F.min(F.struct("class", "n", "place", "bits")).alias("earliest"), F.count("*").alias("holders"))
    shared = materialize(entries.join(earliest.where("holders > 1").drop("holders"), "word"), "shared-words")
    # what the numbers of words, the places of a common word and the bits leave possible
    fits = F.expr(f"""other < class and 100 * least(n, other_n) >= {min_percent} * greatest(n, other_n)
        and {100 + min_percent} * (1 + least(place, other_place) + least(n - place, other_n - other_place) - 1) >= {min_percent} * (n + other_n)
        and {100 + min_percent} * (n + other_n - bit_count(bits ^ other_bits)) >= {2 * min_percent} * (n + other_n)""")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """Of pairs per common prefix word, the classes that repeat the other one."""
        # what else is in the prefix is not common, which bounds the overlap
        most = f"greatest(ceil(n * {min_percent} / 100), ceil(other_n * {min_percent} / 100)) - 1 + count"
        pairs = pairs.where(fits).groupBy("class", "n", "other", "other_n").count()
        pairs = pairs.where(f"{100 + min_percent} * ({most}) >= {min_percent} * (n + other_n)")
        pairs = materialize(pairs.select("class", "other"), "line-pairs")
        involved = pairs.select("class").unionByName(pairs.select(F.col("other").alias("class"))).distinct()
        sets = materialize(_sets_of(rows, classes.join(involved, "class")), "line-sets")
        return materialize(_verified(pairs, sets, min_percent), name)

    leaders = shared.select("*", F.col("earliest.class").alias("other"), F.col("earliest.n").alias("other_n"),
                            F.col("earliest.place").alias("other_place"), F.col("earliest.bits").alias("other_bits"))
    repeats = verified(leaders, "repeated-lines")
    rest = shared.drop("earliest").join(repeats, "class", "left_anti")
    earlier = shared.select("word", F.col("class").alias("other"), F.col("n").alias("other_n"), F.col("place").alias("other_place"),
                            F.col("bits").alias("other_bits"))
    repeats = repeats.unionByName(verified(rest.join(earlier, "word"), "repeated-lines"))

    first = classes.join(repeats.withColumn("repeats", F.lit(True)), "class", "left").select(
        "same", F.when(F.col("repeats").isNull(), F.col("at")).alias("stays"))
    gone = lines.join(first, "same").where("stays is null or at != stays").groupBy("at.key").agg(F.collect_set("at.line").alias("gone"))
    out = rows.join(gone, "key", "left").withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    return out.select("row", kept.alias("kept_text"), F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
                      F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"))


def _turn_over(bits: Column, word: Column) -> Column:
    """``bits`` with the one turned over that the word's hash names."""
    return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int")))


def _word_order(rows: DataFrame):
    """A function from a word to a number that is larger for common words and tells words apart.

    Counts are kept for groups of words with equal hashes modulo ``RANK_GROUPS``, as powers
    of two: one byte for each group, whatever the size of the vocabulary.
    """
    group = F.pmod(F.xxhash64("word"), F.lit(RANK_GROUPS))
    counts = rows.select(F.explode(F.split("text", SPACES)).alias("word")).groupBy(group.alias("group")).count()
    counts = counts.select(F.col("group") + 1, F.ceil(F.log2("count")).cast("int").alias("rank")).toDF("group", "rank")
    digits = counts.select("group", F.explode(F.sequence(F.lit(0), F.lit(RANK_BITS - 1))).alias("digit"), "rank")
    maps = digits.where(F.expr("getbit(rank, digit)") == 1).groupBy("digit", F.bitmap_bucket_number("group").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("group")).alias("bits"))
    ranks = np.zeros(RANK_GROUPS, dtype=np.uint8)
    for row in maps.collect():
        bits = np.unpackbits(np.frombuffer(row.bits, dtype=np.uint8), bitorder="little")
        ranks[(row.bucket - 1) * len(bits): row.bucket * len(bits)] |= bits << row.digit
    table = F.lit(bytearray(ranks.tobytes()))

    def order(word: Column) -> Column:
        spread = F.xxhash64(word)
        rank = F.ascii(F.substring(table, (F.pmod(spread, F.lit(RANK_GROUPS)) + 1).cast("int"), F.lit(1)).cast("string"))
        return F.shiftleft(rank.cast("long"), 55).bitwiseOR(spread.bitwiseAND(F.lit(_HASH_BITS)))

    return order


def _occurs_again(number: str) -> Column:
    """Whether a word of that number can be in more than one place of the corpus."""
    return F.col(number) > _HASH_BITS


def _lines(rows: DataFrame, order) -> DataFrame:
    """Each line of each text: ``at`` (its place in the corpus) and ``words`` (its distinct words, rare ones first)."""
    lines = rows.select("id", "key", F.posexplode(F.split("text", "\n")).alias("line", "written"))
    words = F.array_remove(F.split("written", SPACES), "")
    words = F.sort_array(F.array_distinct(F.transform(words, order)))
    # a generator, so that filters on a set don't compute it again below it
    return lines.select(F.struct("id", "key", "line").alias("at"), F.explode(F.array(words)).alias("words"))


def _sets_of(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """The whole word sets of classes, from the texts that hold their first lines.

    A bitmap of fixed size keeps most other lines out of the work; it decides nothing else.
    """
    bit = F.pmod(F.xxhash64("at.key", "at.line"), F.lit(FILTER_BITS)) + 1
    maps = classes.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    size = FILTER_BITS // 8
    held = bytearray(size)
    for row in maps.collect():
        held[(row.bucket - 1) * size // (FILTER_BITS // 32768): row.bucket * size // (FILTER_BITS // 32768)] = row.bits
    lines = rows.select("id", "key", F.posexplode(F.split("text", "\n")).alias("line", "written"))
    place = F.pmod(F.xxhash64("key", "line"), F.lit(FILTER_BITS))
    byte = F.conv(F.hex(F.substring(F.lit(held), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    lines = lines.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(F.struct("id", "key", "line").alias("at"), "written")
    found = lines.join(classes.select("at", "class"), "at").dropDuplicates(["class"])
    return found.select("class", F.array_distinct(F.array_remove(F.split("written", SPACES), "")).alias("words"))


def _verified(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The classes that are similar enough to the other one of a pair."""
    other = sets.select(F.col("class").alias("other"), F.col("words").alias("other_words"))
    both = F.size(F.array_intersect("words", "other_words"))
    united = F.size("words") + F.size("other_words") - both
    return pairs.join(other, "other").join(sets, "class").where(100 * both >= min_percent * united).select("class").distinct()


def without_repeated_lines(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with all their columns and their texts without the repeated lines."""
    out = drop_repeated_lines(docs, text=text, **options)
    return out.select(*(F.col("kept_text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns))
