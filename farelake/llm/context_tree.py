"""Language-model scores by context-tree weighting over the bytes of texts.

A text is its words, each followed by a blank, and an end mark.  Every byte is coded as
eight binary decisions.  For each decision, Krichevsky-Trofimov estimates for contexts of
none to six preceding bytes, which run on into the words before, are mixed by how well
each depth would have coded the training texts.  An estimate starts from that of the next
shorter context instead of one half, so contexts that are rare or new cost little.

Texts also repeat whole passages.  Words form chunks that end at words chosen by their
hash, eight words on average.  A chunk is either one of the training texts' chunks or
spelled byte by byte, at even odds, and the chunk before it is the context for both.

No task holds the model.  Documents form blocks by ranges of doc_id; each block sends its
distinct words and byte contexts, with training counts, to the tasks that own them, and
gets back counts and code lengths for just these.  Only the counts of pairs of bytes, a
table of fixed size, are known to all tasks: they give the estimates of depths 0 and 1.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from farelake.llm.textblocks import (
    RangeHasher, Words, bring_together, mix, number_of_parts, pack, packed_schema, part_of, text_slices, unpack)
from farelake.session import materialize

DEPTHS = range(2, 7)
BLANK, END = 32, 10
# keys of words are even, those of chunks odd
END_WORD, ALL_CHUNKS, ODD = np.uint64(2), np.uint64(3), np.uint64(1)
SLICE = 8 << 20
SENT = ["asker", "word", "times", "gram_asker", "gram", "gram_times"]
TOLD = ["word", "count", "own", "gram", "bits"]


def spell(words: Words) -> tuple:
    """The bytes of all texts as they are coded, where each word begins, and where each text's end mark is."""
    lengths, texts = words.ends - words.starts, np.arange(len(words.first) - 1)
    upto = np.append(0, np.cumsum(lengths + 1))
    begins = upto[:-1] + np.repeat(texts, words.counts())
    ends = upto[words.first[1:]] + texts
    signs = np.full(upto[-1] + len(texts), BLANK, dtype=np.uint8)
    signs[ends] = END
    to = np.arange(lengths.sum()) + np.repeat(begins - np.cumsum(lengths) + lengths, lengths)
    signs[to] = words.data[to + np.repeat(words.starts - begins, lengths)]
    return signs, begins, ends


def contexts(signs: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For every byte six bytes of context, nearest first, and the byte (one number).  Before a text is one blank."""
    grams = signs.astype(np.int64)
    for back in range(1, 7):
        grams[back:] |= signs[:-back].astype(np.int64) << (8 * (7 - back))
    starts = np.append(0, ends[:-1] + 1)[: len(ends)]
    for within in range(6):
        at = starts[starts + within <= ends] + within
        own = (((1 << 8 * within) - 1) << (8 * (7 - within))) | 255
        grams[at] = (grams[at] & own) | (BLANK << (8 * (6 - within)))
    return grams


def count_pairs(signs: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How often each byte follows each other one; the first of a text follows a blank."""
    before = np.append(np.uint8(BLANK), signs[:-1])[: len(signs)]
    before[ends[:-1] + 1] = BLANK
    return np.bincount(before.astype(np.int64) << 8 | signs, minlength=1 << 16)


def chunks(hashes: np.ndarray, first: np.ndarray) -> tuple:
    """Where the chunks of words begin, the key of each, and that of each with the chunk before it in its text."""
    begins = np.zeros(len(hashes) + 1, dtype=bool)
    begins[1:] = hashes & np.uint64(0x700) == 0
    begins[first] = True
    begins = np.flatnonzero(begins[:-1])
    ends, hasher = np.append(begins[1:], len(hashes)), RangeHasher(hashes)
    before = np.append(0, begins[:-1])[: len(begins)]
    before = np.where(np.isin(begins, first), begins, before)
    return begins, hasher(begins, ends) | ODD, mix(hasher(before, ends) + np.uint64(5)) | ODD


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series from x + 8 on."""
    low = np.ones_like(x)
    for i in range(8):
        low = low * (x + i)
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5) - 1 / (1680 * x ** 7) - np.log(low)


def evidence(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Logarithm of the probability that a Krichevsky-Trofimov estimator gives to so many ones and zeros."""
    return log_gamma(ones + 0.5) + log_gamma(zeros + 0.5) - log_gamma(ones + zeros + 1) - np.log(np.pi)


def preferred(this: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The weight of the first of two models that gave these (logarithmic) probabilities to the training texts."""
    return 1 / (1 + np.exp(np.clip(other - this, -700, 700)))


def shallow_chances(pairs: np.ndarray) -> np.ndarray:
    """Chances of a one by depths 0 and 1, from ``count_pairs`` of the training texts.

    The place of a decision is 256 times the byte before, plus a one and the bits so far as a binary number.
    """
    chances = np.full((256, 256), 0.5)
    for bit in range(8):
        zeros, ones = np.moveaxis(pairs.reshape(256, 1 << bit, 2, -1).sum(axis=3).astype(float), 2, 0)
        none = (ones.sum(axis=0) + 0.5) / ((ones + zeros).sum(axis=0) + 1)
        stop = preferred(ones * np.log(none) + zeros * np.log(1 - none), evidence(ones, zeros))
        chances[:, 1 << bit: 2 << bit] = stop * none + (1 - stop) * (ones + none) / (ones + zeros + 1)
    return chances.ravel()


def code_lengths(grams: np.ndarray, times: np.ndarray, shallow: np.ndarray) -> np.ndarray:
    """log10 of the probability of each gram's last byte after its context.

    ``grams`` are distinct, sorted, and hold all that have their first two context bytes
    in common; ``shallow`` are the chances by shorter contexts.
    """
    levels = [(grams, times, None)]  # for each depth, from six to two: contexts with their byte, counts, and places one level up
    for _ in DEPTHS[1:]:
        keys, times, _ = levels[-1]
        shorter, up = np.unique(keys >> 16 << 8 | keys & 255, return_inverse=True)
        levels[-1] = keys, times, up
        levels.append((shorter, np.bincount(up, times, len(shorter)), None))
    keys = levels[-1][0]
    total = np.zeros(len(grams))
    for bit in range(8):
        found, inner, below = [], None, None
        for keys, times, _ in levels:
            nodes = keys >> (8 - bit)
            begins = np.append(True, nodes[1:] != nodes[:-1])
            group, first = np.cumsum(begins) - 1, np.flatnonzero(begins)
            one = keys >> (7 - bit) & 1 == 1
            both = np.add.reduceat(times, first).astype(float)
            ones = np.add.reduceat(np.where(one, times, 0), first).astype(float)
            alone, stop = evidence(ones, both - ones), np.ones(len(first))
            if inner is None:
                inner = alone
            else:
                split = np.bincount(group[below], inner, len(first))
                stop, inner = preferred(alone, split), np.logaddexp(alone, split) - np.log(2)
            found.append((np.where(one, ones[group], (both - ones)[group]), both[group], stop[group]))
            up = levels[len(found) - 1][2]
            below = None if up is None else up[first]
        chance = shallow[keys >> 16 << 8 | 1 << bit | (keys & 255) >> (8 - bit)]
        given = ones * np.log(chance[first]) + (both - ones) * np.log(1 - chance[first])
        estimate, stop = np.where(one, chance, 1 - chance), preferred(given, inner)[group]
        mixed, left = stop * estimate, 1 - stop
        for (same, both, stop), (_, _, up) in zip(found[::-1], levels[::-1]):
            if up is not None:
                estimate, mixed, left = estimate[up], mixed[up], left[up]
            estimate = (same + estimate) / (both + 1)
            mixed, left = mixed + left * stop * estimate, left * (1 - stop)
        total += np.log10(mixed)
    return total


def squeeze(numbers: np.ndarray) -> bytes:
    """Sorted numbers as differences, all first bytes before all second ones and so on, which compresses well."""
    return np.diff(numbers, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def unsqueeze(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def score_texts(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every row of ``docs`` by a model of the rows for which ``train`` is true.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.  ASCII
    letters are lower-cased; tokens are runs of anything but ASCII white space, then one
    end.  ``score`` is the log10 probability of the text; ``base_score`` that of its tokens
    on their own, with 0.1 added to each count.  A null text is empty: just the end.
    Repeated rows count each time.  Other columns are ignored.
    """
    parts = number_of_parts(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    bounds = rows.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    block = F.size(F.filter(F.lit(sorted(set(bounds))), lambda b: b < F.coalesce("doc_id", F.lit(0)))) if bounds else F.lit(0)
    rows = rows.withColumn("block", block.cast("int"))

    def pairs_of(batches):
        pairs = np.zeros(1 << 16, dtype=np.int64)
        for _, data, offsets in text_slices(batches, slice_bytes=SLICE):
            signs, _, ends = spell(Words(data, offsets, lower=True))
            pairs += count_pairs(signs, ends)
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(pairs[found])], names=["pair", "times"])

    pairs = np.zeros(1 << 16, dtype=np.int64)
    for pair, times in rows.where("train").select("text").mapInArrow(pairs_of, "pair long, times long").groupBy("pair").agg(F.sum("times")).collect():
        pairs[pair] = times
    shallow = shallow_chances(pairs)

    def ask(batches):
        # texts of a block next to each other
        batches = (b.take(pa.array(np.argsort(b.column("block").to_numpy(), kind="stable"))) for b in batches)
        for batch, data, offsets in text_slices(batches, slice_bytes=SLICE):
            words = Words(data, offsets, lower=True)
            hashes, of = words.hashes() & ~ODD, np.repeat(np.arange(batch.num_rows), words.counts())
            begins, alone, paired = chunks(hashes, words.first)
            blocks, train = batch.column("block").to_numpy(), batch.column("train").to_numpy(zero_copy_only=False).astype(float)
            asked = {n: [] for n in SENT[:3]}
            for asker in np.unique(blocks).tolist():
                here = np.flatnonzero(blocks[of] == asker)
                found, which = np.unique(hashes[here], return_inverse=True)
                times, ends = np.bincount(which, train[of[here]], len(found)), train[blocks == asker].sum()
                mine = np.flatnonzero(blocks[of[begins]] == asker)
                passages, which_passage = np.unique(np.append(alone[mine], paired[mine]), return_inverse=True)
                passage_times = np.bincount(which_passage, np.tile(train[of[begins[mine]]], 2), len(passages))
                asked["word"].append(np.concatenate([found, passages, [END_WORD, ALL_CHUNKS]]))
                asked["times"].append(np.concatenate([times, passage_times, [ends, passage_times.sum() / 2]]).astype(np.int64))
                asked["asker"].append(np.full(len(found) + len(passages) + 2, asker, np.int32))
            asked = {n: np.concatenate(x) for n, x in asked.items()}
            yield from _filled(pack(part_of(mix(asked["word"]), parts), {n: asked[n] for n in SENT[:3]}), SENT)
            signs, _, ends = spell(words)
            grams = contexts(signs, ends) << 1
            grams |= np.repeat(train.astype(np.int64), np.diff(ends, prepend=-1))
            edges = np.append(0, ends[np.append(blocks[1:] != blocks[:-1], True)] + 1)
            for asker, a, b in zip(np.unique(blocks).tolist(), edges[:-1], edges[1:]):
                yield grams_by_owner(asker, np.sort(grams[a:b]))

    def grams_by_owner(asker, grams):
        """Distinct grams of a block, whose last bit tells whether they are from a training text, and their training counts."""
        first = np.flatnonzero(np.append(True, grams[1:] >> 1 != grams[:-1] >> 1))
        times, grams = np.add.reduceat(grams & 1, first), grams[first] >> 1
        runs = np.flatnonzero(np.append(True, grams[1:] >> 40 != grams[:-1] >> 40))
        owner = np.repeat(part_of(mix((grams[runs] >> 40).astype(np.uint64)), parts), np.diff(np.append(runs, len(grams))))
        order = np.argsort(owner, kind="stable")
        owners, begins = np.unique(owner[order], return_index=True)
        pieces = np.split(order, begins[1:])
        return _table(SENT, owners, gram_asker=[np.int32(asker).tobytes()] * len(owners), gram=[squeeze(grams[p]) for p in pieces],
                      gram_times=[times[p].astype(np.uint32).tobytes() for p in pieces])

    def answer(part, table):
        word, times, asker = unpack(table, "word", np.uint64), unpack(table, "times", np.int64), unpack(table, "asker", np.int32)
        if len(word):
            _, first, which = np.unique(word, return_index=True, return_inverse=True)
            count = np.bincount(which, times, len(first)).astype(np.int64)
            own = np.zeros(len(word), dtype=bool)  # each word is counted as distinct by one of those that ask
            own[first[count > 0]] = True
            own &= word & ODD == 0
            known = count[which] > 0
            yield from _filled(pack(asker[known], {"word": word[known], "count": count[which][known], "own": own[known]}), TOLD)
        grams = [unsqueeze(g) for g in table.column("gram").drop_null().to_pylist()]
        if grams:
            times, asker = unpack(table, "gram_times", np.uint32), unpack(table, "gram_asker", np.int32)
            distinct, which = np.unique(np.concatenate(grams), return_inverse=True)
            bits = code_lengths(distinct, np.bincount(which, times, len(distinct)), shallow).astype(np.float32)
            pieces = np.split(which, np.cumsum([len(g) for g in grams])[:-1])
            for one in np.unique(asker):
                asked = np.unique(np.concatenate([pieces[i] for i in np.flatnonzero(asker == one)]))
                yield _table(TOLD, [one], gram=[squeeze(distinct[asked])], bits=[bits[asked].tobytes()])

    def score(batches):
        told, block = [], None
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            answers = batch.column("text").is_null().to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero((blocks[1:] != blocks[:-1]) | (answers[1:] != answers[:-1])) + 1), len(blocks)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                piece = batch.slice(a, b - a)
                if answers[a]:
                    told = [*told, piece] if blocks[a] == block and isinstance(told, list) else [piece]
                    block = blocks[a]
                    continue
                if isinstance(told, list):
                    told = _Answers(pa.Table.from_batches(told))
                yield from told.score(piece)

    asked = rows.select("text", "train", "block").mapInArrow(ask, packed_schema(*SENT))
    told = bring_together(asked, answer, packed_schema(*TOLD)).withColumnRenamed("part", "block")
    texts = rows.select("block", "doc_id", "train", F.coalesce("text", F.lit("")).alias("text"))
    both = texts.unionByName(told, allowMissingColumns=True).repartitionById(parts, F.col("block"))
    both = both.sortWithinPartitions("block", F.col("text").isNotNull())
    scored = materialize(both.mapInArrow(score, "doc_id long, train boolean, n_tokens long, n_known long, counts double, score double, own long"),
                         "text-scores")
    known = scored.agg(F.coalesce(F.sum(F.when(F.col("train"), F.col("n_tokens"))), F.lit(0)), F.coalesce(F.sum("own"), F.lit(0))).first()
    base = F.col("counts") - F.col("n_tokens") * float(np.log10(known[0] + 0.1 * (known[1] + 1)))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", F.lit(known[0]).cast("long").alias("train_tokens"),
                         base.alias("base_score"), "score")


def _filled(batch: pa.RecordBatch, names: list):
    if batch.num_rows:
        have = set(batch.schema.names)
        yield pa.RecordBatch.from_arrays(
            [batch.column("part"), *(batch.column(n) if n in have else pa.nulls(batch.num_rows, pa.binary()) for n in names)],
            names=["part", *names])


def _table(names: list, part, **columns) -> pa.RecordBatch:
    """Packed rows with nulls in the other columns."""
    return pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), *(pa.array(columns.get(n, [None] * len(part)), pa.binary()) for n in names)], names=["part", *names])


class _Answers:
    """Counts of the words and code lengths of the grams of one block."""

    def __init__(self, table: pa.Table):
        word, count = unpack(table, "word", np.uint64), unpack(table, "count", np.int64)
        self.own = int(unpack(table, "own", bool).sum())
        self.words, first = np.unique(word, return_index=True)
        self.counts = count[first]
        grams = np.concatenate([unsqueeze(g) for g in table.column("gram").drop_null().to_pylist()])
        order = np.argsort(grams)
        self.grams, self.bits = grams[order], unpack(table, "bits", np.float32)[order]

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Training counts; what got no answer does not occur there."""
        if not len(self.words):
            return np.zeros(len(keys), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, self.counts[at], 0)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        order, bits = np.argsort(grams), np.empty(len(grams))
        bits[order] = self.bits[np.searchsorted(self.grams, grams[order])]  # much faster in order
        return bits

    def score(self, texts: pa.RecordBatch):
        end_count, all_chunks = self.count(np.array([END_WORD, ALL_CHUNKS]))
        for batch, data, offsets in text_slices([texts], slice_bytes=SLICE):
            words = Words(data, offsets, lower=True)
            hashes = words.hashes() & ~ODD
            found, which = np.unique(hashes, return_inverse=True)
            signs, spelled, ends = spell(words)
            bits = self.code_lengths(contexts(signs, ends))
            end_bits, bits[ends] = bits[ends], 0
            counts, of, n = self.count(found), np.repeat(np.arange(batch.num_rows), words.counts()), batch.num_rows
            begins, alone, paired = chunks(hashes, words.first)
            spelled = np.add.reduceat(bits, spelled[begins]) * np.log(10) if len(begins) else np.zeros(0)
            alone = self.count(alone)
            with np.errstate(divide="ignore"):
                chance = np.logaddexp(spelled, np.log(alone / max(all_chunks, 1))) - np.log(2)
                leads = np.append(0, alone[:-1])[: len(alone)] * ~np.isin(begins, words.first)
                chance = np.logaddexp(chance, np.log(np.where(leads > 0, self.count(paired), 0))) - np.log(leads + 1)
            own = np.zeros(n, dtype=np.int64)
            own[0], self.own = self.own, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("train"), pa.array(words.counts() + 1),
                 pa.array(np.bincount(of, counts[which] > 0, n).astype(np.int64) + int(end_count > 0)),
                 pa.array(np.bincount(of, np.log10(counts[which] + 0.1), n) + np.log10(end_count + 0.1)),
                 pa.array(np.bincount(of[begins], chance / np.log(10), n) + end_bits), pa.array(own)],
                names=["doc_id", "train", "n_tokens", "n_known", "counts", "score", "own"])
