"""Word sequences that occur together far more often than their parts alone.

Every word of a text points at a suffix, the words from there to the end of its piece.
The suffixes are routed by their leading words and sorted by multikey three-way quicksort:
it splits them by one word at a time, the part that equals the pivot is one phrase, and its
weight is how often the phrase occurs.  Parts that weigh too little are abandoned.

A first pass finds which pairs of words can be frequent at all, so that only their suffixes
are routed.  It leaves two bitmaps of fixed size, which may name too many pairs but never
too few.  Words are told apart by 64-bit hashes of themselves and their language.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from farelake.llm.bpe import expand
from farelake.llm.textblocks import (
    bring_together, byte_hasher, lower_case, mix, number_of_parts, pack, packed_schema, part_of, text_slices, unpack)
from farelake.session import materialize

SLICE_BYTES = 8 << 20
BITMAP_BITS = 26
LONGEST = 4
ENDS_PIECE = np.zeros(256, dtype=bool)
ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
ENDS_WORD = ENDS_PIECE.copy()
ENDS_WORD[[*b" \t"]] = True
PHRASES = "w1 long, w2 long, w3 long, w4 long, n long, lang string, word string"


def word_suffixes(data: np.ndarray, offsets: np.ndarray) -> tuple:
    """Where words start and end, and whether the next word is in the same piece of the same text."""
    word = np.zeros(len(data) + 1, dtype=bool)
    word[:-1] = ~ENDS_WORD[data]
    opens, closes = word.copy(), ~word
    opens[1:] &= closes[:-1]
    opens[offsets[:-1]] = word[offsets[:-1]]
    closes[offsets[:-1]] = True
    starts, ends = np.flatnonzero(opens[:-1]), np.flatnonzero(closes[1:] & word[:-1]) + 1
    breaks = np.zeros(len(data) + 1, dtype=np.int32)
    breaks[:-1] = ENDS_PIECE[data]
    np.add.at(breaks, offsets[:-1], 1)
    piece = np.cumsum(breaks)[starts]
    return starts, ends, np.append(piece[1:] == piece[:-1], False)[:len(starts)]


def by_language(batches):
    """Slices of the texts of one language each: (language, lower-case bytes, offsets)."""
    for batch, _, _ in text_slices(batches, slice_bytes=SLICE_BYTES):
        for lang in batch.column("lang").unique().to_pylist():
            mine = batch.filter(pa.compute.equal(batch.column("lang"), lang))
            for _, data, offsets in text_slices([mine], slice_bytes=1 << 60):
                yield lang, lower_case(data), offsets


def hashed_words(lang: str, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    salt = np.frombuffer(hashlib.sha256(lang.encode()).digest()[:8], dtype=np.uint64)
    return np.maximum(mix(byte_hasher(data)(starts, ends) ^ salt), np.uint64(1))  # 0 stands for no word


def joint_hash(first: np.ndarray, *others) -> np.ndarray:
    for other in others:
        first = mix(first) + other
    return mix(first)


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple:
    """Distinct keys, the place of each one's first occurrence, and the sum of its weights."""
    distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
    return distinct, first, np.bincount(which, weights, len(distinct)).astype(np.int64)


# ---------------------------------------------------------------- which pairs can be frequent
def _bits_of(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint32(32 - BITMAP_BITS)


def find_frequent(docs: DataFrame, least: int, hot: int) -> np.ndarray:
    """Two bitmaps over hashes: of words and pairs that occur ``least`` times or more, and ``hot`` times or more."""
    parts = number_of_parts(docs.sparkSession)

    def count(batches):
        for lang, data, offsets in by_language(batches):
            starts, ends, followed = word_suffixes(data, offsets)
            words = hashed_words(lang, data, starts, ends)
            at = np.flatnonzero(followed)
            keys = np.append(joint_hash(words), joint_hash(words[at], words[at + 1])) >> np.uint64(32)
            keys, counts = np.unique(keys.astype(np.uint32), return_counts=True)
            yield pack(part_of(keys.astype(np.uint64) << np.uint64(32), parts), {"keys": keys, "counts": counts.astype(np.uint32)})

    def reduce(part, rows):
        keys, _, counts = summed(unpack(rows, "keys", np.uint32), unpack(rows, "counts", np.uint32))
        begin = int(_bits_of(keys[:1])[0]) // 8
        maps = []
        for limit in (least, hot):
            bits = np.zeros(8 * (int(_bits_of(keys[-1:])[0]) // 8 + 1 - begin), dtype=bool)
            bits[_bits_of(keys[counts >= limit]) - np.uint32(8 * begin)] = True
            maps.append(np.packbits(bits, bitorder="little").tobytes())
        yield pa.record_batch([pa.array([begin]), *(pa.array([m], pa.binary()) for m in maps)], ["begin", "frequent", "hot"])

    found = np.zeros((2, 1 << BITMAP_BITS - 3), dtype=np.uint8)
    packed = docs.mapInArrow(count, packed_schema("keys", "counts"))
    # the parts cover the hashes range by range, so together they have the size of the bitmaps
    for row in bring_together(packed, reduce, "begin long, frequent binary, hot binary").toLocalIterator():
        for bitmap, piece in zip(found, (row.frequent, row.hot)):
            bitmap[row.begin: row.begin + len(piece)] |= np.frombuffer(piece, dtype=np.uint8)
    return found


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = _bits_of((hashes >> np.uint64(32)).astype(np.uint32))
    return (bitmap[bits >> np.uint32(3)] >> (bits & np.uint32(7)).astype(np.uint8) & 1).astype(bool)


# ---------------------------------------------------------------- sorting suffixes
def frequent_phrases(words: np.ndarray, weights: np.ndarray, least: int):
    """Multikey three-way quicksort of weighted suffixes: phrases of two words or more that weigh ``least``.

    ``words`` has a row for each place in a suffix, with 0 behind its end.  All parts of a
    round are split at once.  Yields the length of phrases, one suffix that begins with
    each, and their weights.
    """
    at, sizes, depth = np.arange(len(weights)), np.array([len(weights)]), np.zeros(1, dtype=np.int64)
    while len(at):
        part = np.repeat(np.arange(len(sizes)), sizes)
        value = words[depth[part], at]
        pivot = value[np.cumsum(sizes) - sizes + sizes // 2]
        pivots = pivot[part]
        side = (value >= pivots).astype(np.int64) + (value > pivots)
        group = part * 3 + side
        size = np.bincount(group, minlength=3 * len(sizes)).reshape(-1, 3)
        weight = np.bincount(group, weights[at], 3 * len(sizes)).astype(np.int64).reshape(-1, 3)
        go = weight >= least
        go[:, 1] &= pivot > 0
        equal = at[(side == 1) & go[part, 1]]
        length = depth[go[:, 1]] + 1
        ends = np.cumsum(size[go[:, 1], 1])
        yield length, equal[ends - 1], weight[go[:, 1], 1]
        go[:, 1] &= depth + 1 < len(words)
        pieces = [(at[(side == s) & go[part, s]], size[go[:, s], s], depth[go[:, s]] + (s == 1)) for s in range(3)]
        at, sizes, depth = (np.concatenate(x) for x in zip(*pieces))


def count_phrases(docs: DataFrame, least: int, hot: int) -> DataFrame:
    """How often words (with their text) and phrases of 2 to 4 words occur, for those that occur ``least`` times.

    Phrases have the numbers of their words in ``w1`` to ``w4``.  A language's number of all
    words stands beside the empty word.
    """
    spark, parts = docs.sparkSession, number_of_parts(docs.sparkSession)
    bitmaps = spark.sparkContext.broadcast(find_frequent(docs, least, hot))
    names = [f"w{i + 1}" for i in range(LONGEST)]

    def route(batches):
        frequent, often = bitmaps.value
        for lang, data, offsets in by_language(batches):
            starts, ends, followed = word_suffixes(data, offsets)
            words = hashed_words(lang, data, starts, ends)
            ids, first, counts = np.unique(words, return_index=True, return_counts=True)
            known = holds(frequent, joint_hash(ids))
            none = hashed_words(lang, data, np.zeros(1, np.int64), np.zeros(1, np.int64))
            yield _dictionary(lang, data, np.append(ids[known], none), np.append(starts[first[known]], 0),
                              np.append(ends[first[known]], 0), np.append(counts[known], len(words)), parts)

            pairs = np.flatnonzero(followed)
            followed[pairs] = holds(frequent, joint_hash(words[pairs], words[pairs + 1]))
            at, more = np.flatnonzero(followed), None
            suffixes = [words[at], words[at + 1]]
            words, followed = np.append(words, np.zeros(LONGEST, np.uint64)), np.append(followed, np.zeros(LONGEST, bool))
            for i in range(2, LONGEST):
                more = followed[at + i - 1] if more is None else more & followed[at + i - 1]
                suffixes.append(np.where(more, words[at + i], np.uint64(0)))
            _, first, counts = np.unique(joint_hash(*suffixes), return_index=True, return_counts=True)
            suffixes = [w[first] for w in suffixes]
            lead = joint_hash(*suffixes[:2])
            # suffixes of a very frequent pair are spread by their third word
            lead = np.where(holds(often, lead), joint_hash(*suffixes[:3]), lead)
            rows = pack(part_of(lead, parts), {**dict(zip(names, suffixes)), "counts": counts.astype(np.uint32)})
            yield _filled(rows)

    def reduce(part, rows):
        often = bitmaps.value[1]
        words = rows.filter(pa.compute.is_valid(rows.column("texts")))
        if words.num_rows:
            yield _words(words, least)
        rows = rows.filter(pa.compute.is_null(rows.column("texts")))
        suffixes = np.array([unpack(rows, name, np.uint64) for name in names])
        weights = unpack(rows, "counts", np.uint32)
        spread = np.flatnonzero(holds(often, joint_hash(*suffixes[:2])))
        if len(spread):
            # other parts have the rest of these pairs
            _, first, sums = summed(joint_hash(*suffixes[:2, spread]), weights[spread])
            yield _phrases(suffixes[:, spread[first]], np.full(len(first), 2), sums)
        for length, at, sums in frequent_phrases(suffixes, weights, least):
            own = (length > 2) | (length == 2) & ~holds(often, joint_hash(*suffixes[:2, at]))
            yield _phrases(suffixes[:, at[own]], length[own], sums[own])

    packed = docs.mapInArrow(route, packed_schema(*names, "counts", "lengths", "texts") + ", lang string")
    found = materialize(bring_together(packed, reduce, PHRASES), "phrases")
    phrases = found.where("word is null").groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return phrases.unionByName(found.where("word is not null"), allowMissingColumns=True)


def _filled(rows: pa.RecordBatch) -> pa.RecordBatch:
    """With all columns of the packed rows, null where ``rows`` has none."""
    names = ["part", *(f"w{i + 1}" for i in range(LONGEST)), "counts", "lengths", "texts", "lang"]
    missing = {n: pa.nulls(rows.num_rows, pa.string() if n == "lang" else pa.binary()) for n in names if n not in rows.schema.names}
    return pa.record_batch([missing[n] if n in missing else rows.column(n) for n in names], names)


def _dictionary(lang, data, ids, starts, ends, counts, parts) -> pa.RecordBatch:
    """Packed words with their texts after each other."""
    part = part_of(ids, parts)
    rows = pack(part, {"w1": ids, "counts": counts.astype(np.uint32), "lengths": (ends - starts).astype(np.uint32)})
    order = np.argsort(part, kind="stable")
    texts, text_ends = expand(data, starts[order], (ends - starts)[order])
    edges = np.append(0, text_ends)[np.append(0, np.cumsum(np.bincount(part)[np.unique(part)]))]
    texts = pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(texts)])
    return _filled(rows.append_column("texts", texts).append_column("lang", pa.array([lang] * rows.num_rows)))


def _words(rows: pa.Table, least: int) -> pa.RecordBatch:
    """Each frequent word once, with its text and the sum of its counts."""
    lengths = unpack(rows, "lengths", np.uint32).astype(np.int64)
    ids, first, counts = summed(unpack(rows, "w1", np.uint64), unpack(rows, "counts", np.uint32))
    kept = (counts >= least) | (lengths[first] == 0)
    ids, first, counts = ids[kept], first[kept], counts[kept]
    texts, ends = unpack(rows, "texts", np.uint8), np.cumsum(lengths)
    in_row = np.searchsorted(np.cumsum([len(c) // 8 for c in rows.column("w1").to_pylist()]), first, side="right")
    texts = [texts[e - n: e].tobytes().decode("utf-8", "replace") for e, n in zip(ends[first], lengths[first])]
    langs = rows.column("lang").take(pa.array(in_row)).combine_chunks()
    none = pa.nulls(len(ids), pa.int64())
    return pa.record_batch([pa.array(ids.view(np.int64)), none, none, none, pa.array(counts), langs, pa.array(texts, pa.string())],
                           ["w1", "w2", "w3", "w4", "n", "lang", "word"])


def _phrases(suffixes: np.ndarray, length: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(w.view(np.int64), mask=length <= i) for i, w in enumerate(suffixes)]
    none = pa.nulls(len(length), pa.string())
    return pa.record_batch([*columns, pa.array(counts), none, none], ["w1", "w2", "w3", "w4", "n", "lang", "word"])


# ---------------------------------------------------------------- scores
def mine_collocations(docs: DataFrame, least: int = 30, most: int = 2000, absorbed: int = 80, hot: int = 1_000_000,
                      text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``most`` strongest phrases of 2 to 4 words of each language.

    Texts are lower-cased (A to Z), cut into pieces at ``.,;:!?`` and line ends, and these
    into words at blanks and tabs.  A phrase counts where its words follow each other in a
    piece, and is a candidate if it occurs ``least`` times.  Cut in two, its score is
    2,000,000 times its count by the sum of its parts' counts, rounded down, for the cut
    that gives the least (of equal ones the first).  A candidate inside a longer one that
    occurs at least ``absorbed`` percent as often is left out.

    Returns lang, rank, phrase, a (its count), l and r (those of its parts), n (words of the
    language) and score; equal scores and counts are ranked by the phrase's bytes.  A null
    text is empty, a null language is ``und``, and repeated rows count each time.  ``hot``
    is the count from which a pair's suffixes are spread over several tasks.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counted = materialize(count_phrases(docs, least, hot).select(
        F.array_compact(F.array("w1", "w2", "w3", "w4")).alias("key"), "n", "lang", "word"), "phrase-counts")
    words = counted.where("word != ''").select(F.col("key")[0].alias("id"), "word", "lang")
    totals = counted.where("word = ''").select("lang", F.col("n").alias("total"))
    counts = counted.where("word is null or word != ''").select("key", "n")
    phrases = counts.where("size(key) > 1")

    cut = phrases.select("key", "n", F.explode(F.expr("sequence(1, size(key) - 1)")).alias("k"))
    cut = cut.select("*", F.expr("slice(key, 1, k)").alias("left"), F.expr("slice(key, k + 1, size(key))").alias("right"))
    cut = cut.join(counts.select(F.col("key").alias("left"), F.col("n").alias("l")), "left")
    cut = cut.join(counts.select(F.col("key").alias("right"), F.col("n").alias("r")), "right")
    score = F.expr("cast(n as decimal(19, 0)) * 2000000bd div (cast(l as decimal(19, 0)) + r)")
    scored = cut.groupBy("key", F.col("n").alias("a")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("size(key) > 2").select("n", F.explode(F.expr("sequence(2, size(key) - 1)")).alias("k"), "key")
    inner = inner.select("n", F.explode(F.expr("transform(sequence(1, size(key) - k + 1), i -> slice(key, i, k))")).alias("key"))
    inner = inner.groupBy("key").agg(F.max("n").alias("outer"))
    kept = scored.join(inner, "key", "left").where(
        F.col("outer").isNull() | F.expr(f"cast(outer as decimal(19, 0)) * 100 < cast(a as decimal(19, 0)) * {absorbed}"))
    kept = kept.select("key", "a", "cut.*", F.col("key")[0].alias("id")).join(words.select("id", "lang"), "id")

    # the best of each language in two steps, so that no task ranks all phrases of one
    best_first = [F.desc("score"), F.desc("a")]
    for group in (["lang", F.pmod(F.xxhash64("key"), F.lit(256))], ["lang"]):
        kept = kept.withColumn("place", F.rank().over(Window.partitionBy(*group).orderBy(*best_first))).where(F.col("place") <= most)
    spelled = kept.select("lang", "key", "a", "l", "r", "score", F.posexplode("key").alias("at", "id"))
    spelled = spelled.join(words.select("id", "word"), "id").groupBy("lang", "key", "a", "l", "r", "score").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    ranked = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first, "phrase")))
    return ranked.where(F.col("rank") <= most).join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
