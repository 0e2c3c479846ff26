"""Near-duplicate documents by an exact Jaccard join on word shingles.

The global order of shingles (by hash) is cut into fragments.  Each fragment
holds the postings of its own shingles, counts overlaps on its own, and the
partial counts are summed per document or per pair, so no task ever needs a
whole document collection or all documents of a group.

1. One scan deals the distinct shingles of every text out to the fragments.  A
   fragment knows how many documents hold each of its shingles; the shared ones
   go back to their document.  A document can only have a partner if enough of
   its set is shared, which ends the work for most documents here.
2. The others put their shingles in order of rarity.  Two similar sets must
   share one of the rarest (the prefix), so only prefixes are joined.
3. Groups of copies would still give a pair for any two members.  Equal sets
   are therefore one member, and each member is first compared with one leader
   of its group, the one with the fewest shingles of its own, as an original has;
   after that only members of different components are compared.  Two things bound the
   overlap of a pair before it is counted: shingles that no other document holds, and a
   short row of bits per set.  Each shingle flips one bit, so sets differ in at least as
   many shingles as their rows differ in bits.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from farelake.llm.components import connected_components
from farelake.llm.textblocks import (
    RangeHasher, Words, bring_together, mix, number_of_parts, pack, packed_schema, part_of, text_slices, unpack, windows)
from farelake.session import materialize

FRAGMENTS = 4
BITS = 512
# tasks over which the rows of one group are spread when they get its name
SPREAD = 32


def link_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                         min_percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id.

    ASCII letters are lower-cased; words are runs of anything but ASCII white
    space.  A set holds the distinct runs of ``shingle_words`` words, or the
    whole text where it is shorter.  Texts link when the intersection is at least
    ``min_percent`` % of the union, and ``component_id`` is the smallest doc_id
    that links lead to.  Null, empty and blank texts have no shingles and link
    with nothing.  Repeated rows link with each other; a row without a doc_id
    takes part, and its component has the smallest doc_id that is known, if any.
    Other columns of ``docs`` are ignored.
    """
    sets = materialize(_shared_sets(docs, doc_id, text, shingle_words, min_percent), "shingle-sets")
    groups = sets.where("same is not null").groupBy("same").agg(
        F.min("node").alias("node"), F.first("n_shingles").alias("n"), F.min("doc_id").alias("least"), F.count("*").alias("members"))
    groups = materialize(groups, "equal-sets")
    rep = sets.where("size(shared) > 0").select("node", "shared", "prefix", "bits").join(groups.select("node", "n"), "node")
    rep = materialize(rep, "shingle-groups")
    fragments = materialize(
        rep.select("node", "n", "shared", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))).alias("fragment"))
        .selectExpr("node", "n", "fragment", f"filter(shared, x -> pmod(x, {FRAGMENTS}) = fragment) xs",
                    f"size(filter(shared, x -> pmod(x, {FRAGMENTS}) > fragment)) later"), "shingle-fragments")
    prefixes = rep.select("node", "n", F.size("shared").alias("m"), F.posexplode("prefix").alias("place", "x"))

    links = _verified(_leader_pairs(prefixes, min_percent), fragments, min_percent)
    links = materialize(links, "shingle-links")
    found = connected_components(links)
    rest = _verified(_pairs_between(rep, found, min_percent), fragments, min_percent)
    found = connected_components(links.unionByName(rest))

    # groups get the smallest doc_id of their component first, then documents that of their group
    groups = groups.join(found, "node", "left").select("same", "least", "members", F.coalesce("component", "node").alias("component"))
    first = groups.groupBy("component").agg(F.min("least").alias("component_id"), F.sum("members").alias("members")).where("members > 1")
    named = _look_up(groups.select("same", "component"), first.select("component", "component_id"), "component").where("component_id is not null")
    return _look_up(sets.select("doc_id", "n_shingles", "same"), named.select("same", "component_id"), "same").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _look_up(rows: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """Left join to a table with one row per key; rows with the same key are spread over ``SPREAD`` tasks."""
    rows = rows.withColumn("salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int"))
    names = names.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.join(names, [key, "salt"], "left")


def _shared_sets(docs, doc_id, text, shingle_words, min_percent) -> DataFrame:
    """Per row: its node (equal rows have equal ones), set size, and where it may have partners
    ``same`` (equal for equal sets), all shared shingles, the rarest of them that a partner must have, and
    the row of bits that the shared ones flip."""
    parts = number_of_parts(docs.sparkSession)

    def deal(batches):
        for batch, data, offsets in text_slices(batches, "text"):
            nodes = batch.column("node").to_numpy()
            words = Words(data, offsets, lower=True)
            whole = RangeHasher(words.hashes())
            starts, of = windows(words.first, shingle_words)
            short = np.flatnonzero((words.counts() > 0) & (words.counts() < shingle_words))
            x = np.concatenate([whole(starts, starts + shingle_words), whole(words.first[short], words.first[short + 1])])
            of = np.concatenate([of, short])
            order = np.argsort(x, kind="stable")
            x, of = x[order], of[order]
            new = np.ones(len(x), dtype=bool)
            new[1:] = (x[1:] != x[:-1]) | (of[1:] != of[:-1])
            x, of = x[new], of[new]
            sizes = np.bincount(of, minlength=len(nodes)).astype(np.int64)
            ids = batch.column("doc_id")
            heads = {"ids": ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), "nodes": nodes, "sizes": sizes,
                     "known": ids.is_valid().to_numpy(zero_copy_only=False)}
            home = pack(part_of(mix(nodes.view(np.uint64)), parts), heads)
            part = part_of(x, parts)
            # within a part by document, so that a document's number is sent once
            order = np.argsort(part.astype(np.int64) * len(nodes) + of, kind="stable")
            part, x, of = part[order], x[order], of[order]
            begins = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (of[1:] != of[:-1]))) if len(x) else order
            runs = np.diff(np.append(begins, len(x))).astype(np.uint32)
            keys = pack(part[begins], {"holders": nodes[of[begins]], "runs": runs})
            values = pack(part, {"x": x})
            yield from _in_columns([home, keys, values], "ids nodes sizes known holders runs x".split())

    def count(part, rows):
        """Send the shingles that several documents hold back to them, with the number of holders."""
        nodes = unpack(rows, "nodes", np.int64)
        if len(nodes):
            heads = {n: unpack(rows, n, t) for n, t in (("ids", np.int64), ("nodes", np.int64), ("sizes", np.int64), ("known", bool))}
            yield from _in_columns([pack(part_of(mix(nodes.view(np.uint64)), parts), heads)], back)
        x = unpack(rows, "x", np.uint64)
        holders = np.repeat(unpack(rows, "holders", np.int64), unpack(rows, "runs", np.uint32))
        order = np.argsort(x)
        x, holders = x[order], holders[order]
        begins = np.flatnonzero(np.append(True, x[1:] != x[:-1])) if len(x) else order
        number = np.diff(np.append(begins, len(x)))
        number = np.repeat(number, number)
        kept = number > 1
        x, holders, number = x[kept], holders[kept], np.minimum(number[kept], 65535).astype(np.uint16)
        if len(x):
            order = np.argsort(holders, kind="stable")
            x, holders, number = x[order], holders[order], number[order]
            begins = np.flatnonzero(np.append(True, holders[1:] != holders[:-1]))
            homes = part_of(mix(holders.view(np.uint64)), parts)
            runs = np.diff(np.append(begins, len(x))).astype(np.uint32)
            yield from _in_columns([pack(homes[begins], {"holders": holders[begins], "runs": runs}),
                                    pack(homes, {"x": x, "number": number})], back)

    back = "ids nodes sizes known holders runs x number".split()

    def choose(part, rows):
        heads = {n: unpack(rows, n, t) for n, t in (("ids", np.int64), ("nodes", np.int64), ("sizes", np.int64), ("known", bool))}
        nodes, at = np.unique(heads["nodes"], return_index=True)
        sizes = heads["sizes"][at]
        x, number = unpack(rows, "x", np.uint64), unpack(rows, "number", np.uint16)
        of = np.searchsorted(nodes, np.repeat(unpack(rows, "holders", np.int64), unpack(rows, "runs", np.uint32)))
        need = -(-min_percent * sizes // 100)
        able = np.bincount(of, minlength=len(nodes)) >= np.maximum(need, 1)
        kept = able[of]
        x, number, of = x[kept], number[kept], of[kept]
        order = np.lexsort((x, number, of))
        x, of = x[order], of[order]
        new = np.ones(len(x), dtype=bool)
        new[1:] = (x[1:] != x[:-1]) | (of[1:] != of[:-1])
        x, of = x[new], of[new]
        shared = np.bincount(of, minlength=len(nodes))
        able = shared >= np.maximum(need, 1)
        first = np.append(0, np.cumsum(shared))
        prefix = np.maximum(sizes - need + 1 - (sizes - shared), 0)
        sums = np.append(np.uint64(0), np.cumsum(mix(x), dtype=np.uint64))
        same = mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64))
        same = np.where(shared == sizes, same.view(np.int64), nodes)
        x = x.view(np.int64)
        # the sets of equal rows go out once, with the first of them
        order = np.argsort(heads["nodes"], kind="stable")
        where = np.searchsorted(nodes, heads["nodes"][order])
        once = np.append(True, where[1:] != where[:-1])
        for a in range(0, len(order), 2000):
            rows_of, first_of = where[a: a + 2000], once[a: a + 2000]
            has = able[rows_of]
            lengths = np.where(has & first_of, shared[rows_of], 0)
            yield pa.RecordBatch.from_arrays([
                pa.array(heads["ids"][order[a: a + 2000]], mask=~heads["known"][order[a: a + 2000]]),
                pa.array(nodes[rows_of]), pa.array(sizes[rows_of]), pa.array(same[rows_of], mask=~has),
                _lists(x, first[rows_of], lengths), _lists(x, first[rows_of], np.where(has & first_of, prefix[rows_of], 0)),
                _flipped_bits(x, first[rows_of], lengths)],
                names=["doc_id", "node", "n_shingles", "same", "shared", "prefix", "bits"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("node"))
    dealt = rows.mapInArrow(deal, packed_schema(*"ids nodes sizes known holders runs x".split()))
    counted = bring_together(dealt, count, packed_schema(*back))
    return bring_together(counted, choose, "doc_id long, node long, n_shingles long, same long, "
                          "shared array<long>, prefix array<long>, bits array<long>")


def _in_columns(packed: list, names: list):
    """Packed rows with all the columns of a shuffle, null where a row has no such values."""
    for batch in packed:
        if batch.num_rows:
            have = set(batch.schema.names)
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), *(batch.column(n) if n in have else pa.nulls(batch.num_rows, pa.binary()) for n in names)],
                names=["part", *names])


def _places(starts, lengths):
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _lists(values, starts, lengths) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[_places(starts, lengths)]))


def _flipped_bits(values, starts, lengths) -> pa.ListArray:
    """``BITS`` bits per list, each set if an odd number of the list's values belongs to it."""
    bit = (values[_places(starts, lengths)] >> 32) & (BITS - 1)
    flips = np.bincount(np.repeat(np.arange(len(lengths)), lengths) * BITS + bit, minlength=len(lengths) * BITS)
    longs = np.packbits((flips & 1).astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(lengths) + 1, dtype=np.int32) * (BITS // 64)), pa.array(longs))


def _may_link(min_percent: int):
    """Whether two sets of n and n_b shingles, of which others hold m and m_b, can have enough in common."""
    return F.expr(f"100 * least(m, m_b) >= {min_percent} * (n + n_b - least(m, m_b))")


def _bits_allow(min_percent: int):
    """Whether the bits of two sets leave room for enough common shingles."""
    differ = " + ".join(f"bit_count(bits[{i}] ^ bits_b[{i}])" for i in range(BITS // 64))
    return F.expr(f"{100 + min_percent} * (m + m_b - ({differ})) >= {2 * min_percent} * (n + n_b)")


def _leader_pairs(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """For each member the leader of a prefix shingle that it shares most prefix shingles with."""
    leader = F.min(F.struct((F.col("n") - F.col("m")).alias("own"), F.col("node").alias("leader"), F.col("n").alias("n_b"), F.col("m").alias("m_b")))
    leaders = prefixes.groupBy("x").agg(leader.alias("first"), F.count("*").alias("holders")).where("holders > 1")
    shared = prefixes.join(leaders.select("x", "first.*"), "x").where("node != leader").where(_may_link(min_percent))
    best = shared.groupBy("node", "leader").count().groupBy("node").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))
    return best.select(F.col("leader").alias("a"), F.col("node").alias("b"))


def _pairs_between(sets: DataFrame, found: DataFrame, min_percent: int) -> DataFrame:
    """Members of different components that may have enough in common, by what their prefixes share.

    The smaller set of a pair needs a larger part of itself in common than ``min_percent`` %,
    so only the first shingles of its prefix are joined.  The number of shared ones then
    bounds the overlap: what else is in the prefix is not common.
    """
    named = sets.select("node", "n", F.size("shared").alias("m"), "prefix").join(found, "node", "left").select(
        "node", "n", "m", F.coalesce("component", "node").alias("component"), F.posexplode("prefix").alias("place", "x"))
    mixed = named.groupBy("x").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    # most shingles are gone by now, so the bits travel with few
    named = named.join(mixed.select("x"), "x").join(sets.select("node", "bits"), "node").select(
        "*", F.expr(f"ceil(2 * {min_percent} * n / {100 + min_percent})").alias("need"))
    small = named.where("n - m + place < n - need + 1").withColumnRenamed("node", "a")
    large = named.select("x", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("m").alias("m_b"),
                         F.col("component").alias("c_b"), F.col("bits").alias("bits_b"))
    pairs = small.join(large, "x").where("(n < n_b or n = n_b and a < b) and component != c_b").where(_may_link(min_percent)).where(
        _bits_allow(min_percent))
    shared = pairs.groupBy("a", "b", "n", "n_b", "need").count()
    most = f"greatest(need, ceil({min_percent} * n_b / 100)) - 1 + count"
    return shared.where(f"{100 + min_percent} * ({most}) >= {min_percent} * (n + n_b)").select("a", "b")


def _verified(pairs: DataFrame, fragments: DataFrame, min_percent: int) -> DataFrame:
    """The pairs that are similar enough: overlaps are counted fragment by fragment and summed per pair.

    A pair goes as soon as the fragments still to come can't make up for what is missing.
    """
    pairs = pairs.withColumn("overlap", F.lit(0))
    for fragment in range(FRAGMENTS):
        part = fragments.where(F.col("fragment") == fragment)
        one = part.selectExpr("node a", "n n_a", "xs xs_a", "later later_a")
        two = part.selectExpr("node b", "n n_b", "xs xs_b", "later later_b")
        pairs = pairs.join(one, "a").join(two, "b").selectExpr(
            "a", "b", "n_a", "n_b", "overlap + size(array_intersect(xs_a, xs_b)) overlap", "least(later_a, later_b) later")
        pairs = pairs.where(f"100 * (overlap + later) >= {min_percent} * (n_a + n_b - overlap - later)").select("a", "b", "overlap")
    return pairs.select("a", "b")


def first_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without near duplicates: of linked documents the one with the smallest doc_id stays.

    Texts without shingles link with nothing and stay, and so do rows without a doc_id.
    Of rows with the same doc_id and text one stays; different texts with one doc_id
    that are linked stay or go together.
    """
    found = link_near_duplicates(docs, doc_id, text, **options)
    later = found.where("n_shingles > 0 and doc_id != component_id").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("key"))
    rows = rows.join(later, "id", "left_anti")
    again = F.lag("key").over(Window.partitionBy("id").orderBy("key"))
    rows = rows.withColumn("again", F.col("id").isNotNull() & again.eqNullSafe(F.col("key"))).where("not again")
    return rows.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
