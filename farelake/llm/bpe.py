"""Byte-pair encoding and decoding of documents, by proposing tokens and checking them.

A word's byte-pair encoding is the one split in which no two neighbouring tokens
could have come about differently.  So each new word is first split by greedy
longest match, an array operation then tests every pair of neighbours, and only
the words with a pair that fails go through the merges one by one.
"""

import functools
import heapq
import itertools
import json
import re
import unicodedata

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from farelake.llm.textblocks import text_slices

WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
OTHER, LETTER, NUMBER, SPACE = range(4)
NEVER = np.int64(1) << 40
KEPT_WORDS = 600_000
SHORT = 100


@functools.cache
def character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(text: str, begins: np.ndarray) -> np.ndarray:
    """Where the pieces of texts start that byte-level BPE never merges across.

    ``text`` holds the texts after each other and ``begins`` where each starts.
    A piece is a run of letters, numbers or other signs with the blank before it,
    or the rest of a run of white space.  An apostrophe right after a word or
    number, or at the start, makes a piece with the endings s, t, m, d, re, ve and ll.
    """
    codes = np.frombuffer((text + "\0\0\0").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds, n = character_kinds()[codes], len(text)
    opens = np.zeros(n + 3, dtype=bool)
    opens[begins] = True
    same_text = ~opens
    opens[1:] |= kinds[1:] != kinds[:-1]
    last = np.flatnonzero((kinds[:n] == SPACE) & (kinds[1: n + 1] != SPACE) & same_text[1: n + 1])
    last = last[last < n - 1]
    opens[last] = True
    opens[last[codes[last] == 32] + 1] = False
    at = np.flatnonzero((codes[:n] == 39) & opens[:n])
    for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
        fits = at
        for i, letter in enumerate(ending, 1):
            fits = fits[(codes[fits + i] == ord(letter)) & same_text[fits + i]]
        opens[fits + 1] = False
        opens[fits + len(ending) + 1] = True
    return np.flatnonzero(opens[:n])


def byte_letters() -> dict:
    """The letter by which a vocabulary file writes each byte: printable Latin-1 as itself, others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in shown)
    return {**{chr(b): b for b in shown}, **{chr(256 + i): b for i, b in enumerate(hidden)}}


class ByteBpe:
    """Encoder and decoder for one vocabulary: the text of a ``tokenizer.json`` with a byte-level BPE model."""

    def __init__(self, definition: str):
        definition = json.loads(definition)
        model, added = definition["model"], definition["added_tokens"]
        if model["type"] != "BPE" or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("only byte-level BPE with plain added tokens is supported")
        letters = byte_letters()
        raw = {token: bytes(letters[c] for c in token) for token in model["vocab"]}
        self.tokens = {raw[token].decode("latin-1"): i for token, i in model["vocab"].items()}
        self.single = [self.tokens[chr(b)] for b in range(256)]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        size = 1 + max([*model["vocab"].values(), *(t["id"] for t in added)])
        # for each token the merge that makes it: its rank, left and right part
        self.rank, self.left, self.right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.merge = {}
        for rank, (a, b) in enumerate(merges):
            a, b, c = model["vocab"][a], model["vocab"][b], model["vocab"][a + b]
            self.merge.setdefault(a << 32 | b, (rank, c))
            if self.rank[c] < 0:
                self.rank[c], self.left[c], self.right[c] = rank, a, b
        keys = np.array(list(self.merge), dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.array([r for r, _ in self.merge.values()])[order], NEVER)
        # a token that its own bytes don't lead to can't occur in an encoding
        self.tokens = {t: i for t, i in self.tokens.items() if len(t) == 1 or self.exact(t) == [i]}
        self.matcher = ahocorasick.Automaton()
        for token, i in self.tokens.items():
            self.matcher.add_word(token, i)
        self.matcher.add_word(chr(256), -1)
        self.matcher.make_automaton()
        self.added = {t["content"]: t["id"] for t in added}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        table = {i: raw[t] for t, i in model["vocab"].items()} | {i: t.encode() for t, i in self.added.items()}
        spelled = [table.get(i, b"") for i in range(size)]
        self.spelled = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.spelled_at = np.append(0, np.cumsum([len(t) for t in spelled]))
        self.forget()

    def forget(self):
        """Start with an empty memory of encoded pieces: their tokens after each other, where each begins, and its length."""
        self.known = {}
        self.flat, self.at, self.length = (np.zeros(0, dtype=np.int32) for _ in range(3))

    def propose(self, words: list) -> tuple:
        """Greedy longest match of all words, which have one Latin-1 letter per byte: tokens, and where each word ends."""
        joined = chr(256).join([*words, ""])
        found = np.array([token for _, token in self.matcher.iter_long(joined)], dtype=np.int64)
        marks = np.flatnonzero(found < 0)
        return found[found >= 0], marks - np.arange(len(marks))

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of both tokens of each pair leaves exactly these two.

        Undoes the merges of both from the last to the first.  At each moment the
        two parts that touch must not have been joined before the next merge of
        either; of equal merges the one further left comes first.
        """
        good = np.ones(len(left), dtype=bool)
        at = np.arange(len(left))
        left_next, right_next = np.full(len(left), NEVER), np.full(len(left), NEVER)
        while len(at):
            key = (left << 32) + right
            found = np.searchsorted(self.pair_keys, key)
            joined = np.where(self.pair_keys[found] == key, self.pair_ranks[found], NEVER)
            bad = (joined < left_next) & (joined <= right_next) & (joined < NEVER)
            good[at[bad]] = False
            made_left, made_right = self.rank[left], self.rank[right]
            undo_left = made_left > made_right
            left_next = np.where(undo_left, made_left, left_next)
            right_next = np.where(undo_left, right_next, made_right)
            go = ~bad & ((made_left >= 0) | (made_right >= 0))
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
            at, left, right, left_next, right_next = at[go], left[go], right[go], left_next[go], right_next[go]
        return good

    def exact(self, word: str) -> list:
        """Merge by merge: always the earliest learned pair, leftmost first."""
        ids, merge = [self.single[b] for b in word.encode("latin-1")], self.merge
        if len(ids) > SHORT:
            return self._exact_by_heap(ids)
        nothing = (NEVER, None)
        pairs = [merge.get(a << 32 | b, nothing) for a, b in zip(ids, ids[1:])]
        while pairs and (best := min(pairs))[1] is not None:
            i = pairs.index(best)
            ids[i: i + 2] = best[1:]
            del pairs[i]
            if i:
                pairs[i - 1] = merge.get(ids[i - 1] << 32 | ids[i], nothing)
            if i < len(pairs):
                pairs[i] = merge.get(ids[i] << 32 | ids[i + 1], nothing)
        return ids

    def _exact_by_heap(self, ids: list) -> list:
        """The same for long words, in time n log n."""
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        merge = self.merge
        heap = [(merge[p][0], i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (p := a << 32 | b) in merge]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i] if ids[i] == a else len(ids)
            if j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j] = merge[a << 32 | b][1], None
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (p := ids[k] << 32 | ids[after[k]]) in merge:
                    heapq.heappush(heap, (merge[p][0], k, ids[k], ids[after[k]]))
        return [i for i in ids if i is not None]

    def learn(self, words: list):
        """Encode new words and remember them; an added token comes as a tuple."""
        bytewise = ["" if isinstance(w, tuple) else w if w.isascii() else w.encode().decode("latin-1") for w in words]
        flat, ends = self.propose(bytewise)
        inner = np.ones(len(flat), dtype=bool)
        inner[ends[ends > 0] - 1] = False
        at = np.flatnonzero(inner)
        pairs, which = np.unique((flat[at] << 32) + flat[at + 1], return_inverse=True)
        good = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[which]
        failed = np.unique(np.searchsorted(ends, at[~good], side="right"))
        special = np.array([i for i, w in enumerate(words) if isinstance(w, tuple)], dtype=np.int64)
        again = np.append(failed, special)
        merged = [self.exact(bytewise[i]) for i in failed.tolist()] + [[self.added[words[i][0]]] for i in special.tolist()]
        lengths, starts = np.diff(ends, prepend=0), len(self.flat) + ends - np.diff(ends, prepend=0)
        lengths[again] = np.fromiter(map(len, merged), dtype=np.int64, count=len(merged))
        starts[again] = len(self.flat) + len(flat) + np.cumsum(lengths[again]) - lengths[again]
        self.known.update(zip(words, range(len(self.at), len(self.at) + len(words))))
        self.at, self.length = np.append(self.at, starts), np.append(self.length, lengths)
        merged = np.fromiter(itertools.chain.from_iterable(merged), dtype=np.int32)
        self.flat = np.concatenate([self.flat, flat.astype(np.int32), merged])

    def pieces(self, texts: list) -> tuple:
        """The pieces of all texts and how many each text has."""
        begins = np.append(0, np.cumsum([len(t) for t in texts], dtype=np.int64))
        joined = "".join(texts)
        if self.split and any(t in joined for t in self.added):
            found = []
            for text in texts:
                parts = self.split.split(text)
                found.append([p for i, part in enumerate(parts) if part
                              for p in ([(part,)] if i % 2 else self._cut(part, np.zeros(1, np.int64)))])
            return [p for f in found for p in f], [len(f) for f in found]
        filled = begins[:-1][begins[:-1] < len(joined)]
        starts = piece_starts(joined, filled)
        return self._slices(joined, starts), np.diff(np.searchsorted(starts, begins))

    def _cut(self, text, begins):
        return self._slices(text, piece_starts(text, begins))

    @staticmethod
    def _slices(text, starts):
        edges = [*starts.tolist(), len(text)]
        return [text[a:b] for a, b in zip(edges, edges[1:])]

    def encode(self, texts: list) -> tuple:
        """Token ids of all texts after each other, and where each text's begin and end."""
        if len(self.known) > KEPT_WORDS:
            self.forget()
        pieces, counts = self.pieces(texts)
        found = list(map(self.known.get, pieces))
        if None in found:
            self.learn(list({p for p, i in zip(pieces, found) if i is None}))
            found = list(map(self.known.get, pieces))
        found = np.array(found, dtype=np.int64)
        ids, ends = expand(self.flat, self.at[found], self.length[found])
        return ids, np.append(0, ends)[np.append(0, np.cumsum(counts, dtype=np.int64))]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of token ids; bytes that are not UTF-8 become U+FFFD."""
        data, ends = expand(self.spelled, self.spelled_at[ids], np.diff(self.spelled_at)[ids])
        edges = np.append(0, ends)[bounds]
        texts = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def expand(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple:
    """The ranges ``values[start: start + length]`` after each other, and where each ends."""
    ends = np.cumsum(lengths, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)], ends


_loaded = {}


def _codec(definition) -> ByteBpe:
    """The codec of a broadcast vocabulary, built once per Python worker."""
    if definition.value not in _loaded:
        _loaded.clear()
        _loaded[definition.value] = ByteBpe(definition.value)
    return _loaded[definition.value]


def _broadcast(spark, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in a new column ``ids`` (array of int).

    Equals what the tokenizers library returns for the same file without special
    tokens added; added tokens that are spelled out in a text are recognised.  A
    null or empty text has no tokens.  All other columns, of any name, stay.
    """
    if ids in docs.columns:
        raise ValueError(f"there is a column {ids} already")
    definition = _broadcast(docs.sparkSession, tokenizer_file)

    def run(batches):
        codec = _codec(definition)
        for batch, _, _ in text_slices(batches, text):
            found, bounds = codec.encode(batch.column(text).fill_null("").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found))
            yield batch.append_column(ids, lists)

    schema = docs.select("*", F.array(F.lit(0)).alias(ids)).schema
    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ids in a new column ``text``; null ids give an empty text."""
    if text in encoded.columns:
        raise ValueError(f"there is a column {text} already")
    definition = _broadcast(encoded.sparkSession, tokenizer_file)

    def run(batches):
        codec = _codec(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                lists = rows.column(ids)
                lengths = np.array([n or 0 for n in lists.value_lengths().to_pylist()], dtype=np.int64)
                found = lists.flatten().to_numpy(zero_copy_only=False)
                yield rows.append_column(text, codec.decode(found, np.append(0, np.cumsum(lengths))))

    return encoded.mapInArrow(run, encoded.select("*", F.lit("").alias(text)).schema)
