"""Document fingerprints from the phrases of a Lempel-Ziv parse.

A text is cut into the shortest phrases that it has not had before, as a dictionary
compressor does.  Texts that would compress well together share many phrases, and the
least hashes of a text's phrases in each of 64 classes estimate how many.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from farelake.llm.textblocks import RangeHasher, mix, number_of_parts

CLASSES = 64
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_EDGES = np.arange(CLASSES, dtype=np.uint64) << np.uint64(58)
LEAST_LETTERS = 4
# from which class each one without phrases takes over: the filled one with the least number in its row
_TURNS = np.random.Generator(np.random.PCG64(3)).random((CLASSES, CLASSES))
np.fill_diagonal(_TURNS, -1)


def cut_phrases(text: str, seen: set, pending: str = "") -> tuple:
    """The new phrases of ``text`` after ``pending``, which go into ``seen`` too, and what is left over."""
    found, phrase = [], pending
    add, keep = seen.add, found.append
    for letter in text:
        phrase += letter
        if phrase not in seen:
            add(phrase)
            keep(phrase)
            phrase = ""
    return found, phrase


def least_hashes(phrases: list) -> np.ndarray:
    """For each class of hashes the least one, where phrases of ``LEAST_LETTERS`` letters or more go first.

    Shorter phrases are common to nearly all long texts and say little about their
    likeness, but short texts have few others.
    """
    lengths = np.fromiter(map(len, phrases), dtype=np.int64, count=len(phrases))
    codes = np.frombuffer("".join(phrases).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    ends = np.cumsum(lengths)
    hashes = RangeHasher(mix(codes + np.uint64(1)))(ends - lengths, ends)
    # below the six bits of the class, one bit puts short phrases last
    short = (lengths < LEAST_LETTERS).astype(np.uint64) << np.uint64(57)
    hashes = hashes & _EDGES[-1] | short | (hashes & ~_EDGES[-1]) >> np.uint64(1)
    hashes = np.append(np.sort(hashes), NONE)
    found = hashes[np.searchsorted(hashes, _EDGES)]
    return np.where(found >> np.uint64(58) == _EDGES >> np.uint64(58), found, NONE)


def fingerprint(least: np.ndarray, whole: str) -> np.ndarray:
    """16 bits per class; a class without phrases takes over another one's, and an empty text is hashed whole."""
    filled = np.flatnonzero(least != NONE)
    if not len(filled):
        codes = np.frombuffer(("^" + whole).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        one = RangeHasher(mix(codes))(np.zeros(1, np.int64), np.array([len(codes)]))
        return (mix(one + np.arange(CLASSES, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)
    taken = filled[np.argmin(_TURNS[:, filled], axis=1)] if len(filled) < CLASSES else filled
    return (least[taken] >> np.uint64(42)).astype(np.uint16)


def fingerprint_text(text: str) -> str:
    return fingerprint(least_hashes(cut_phrases(text, set())[0]), text).astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of classes in which two fingerprints agree."""
    return sum(a[i: i + 4] == b[i: i + 4] for i in range(0, len(a), 4)) / CLASSES


def compare_with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited text, whose last quarter comes from the next document.

    Returns doc_id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited and
    near_next.  The edited text ends with the first letters of the next text by doc_id, as
    many as were taken away or all it has; after the last comes the first.  A null text is
    empty, a missing id comes first, and rows with equal ids follow each other by a hash
    of their texts.  Other columns are ignored.

    Documents are dealt out by ranges of doc_id, and each range also gets the first
    document of the next one.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("order", F.coalesce("doc_id", F.lit(-(1 << 63))))
    parts = number_of_parts(docs.sparkSession)
    bounds = rows.agg(F.percentile_approx("order", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    bounds = sorted(set(bounds))
    part = F.size(F.filter(F.lit(bounds), lambda b: b < F.col("order"))) if bounds else F.lit(0)
    firsts = sorted(map(tuple, rows.groupBy(part.alias("part")).agg(F.min("order")).collect()))
    # one row for each part: its first document, and the part before it
    before = docs.sparkSession.createDataFrame([(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "order long, part int")

    def run(batches):
        held, done, out = None, False, []
        for batch in batches:
            for doc, content, borrowed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "borrowed"))):
                if done:
                    continue
                now = _Parsed(doc, content)
                if held is not None:
                    out.append(held.compared(now))
                held, done = now, borrowed
                if len(out) >= 500:
                    yield _rows(out)
                    out = []
        if out:
            yield _rows(out)

    here = rows.withColumn("part", part).withColumn("borrowed", F.lit(False))
    lent = rows.join(F.broadcast(before), "order").select(*rows.columns, "part", F.lit(True).alias("borrowed"))
    dealt = here.unionByName(lent).repartitionById(parts, F.col("part"))
    dealt = dealt.sortWithinPartitions("borrowed", "order", F.xxhash64("text"))
    return dealt.select("doc_id", "text", "borrowed").mapInArrow(
        run, "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


class _Parsed:
    """A text, parsed up to its last quarter and then to its end."""

    def __init__(self, doc, text):
        self.doc, self.text, self.cut = doc, text, len(text) - len(text) // 4
        self.seen = set()
        phrases, self.pending = cut_phrases(text[: self.cut], self.seen)
        self.least = least_hashes(phrases)
        rest, _ = cut_phrases(text[self.cut:], self.seen, self.pending)
        self.seen.difference_update(rest)
        self.print = fingerprint(np.minimum(self.least, least_hashes(rest)), text)

    def compared(self, following) -> tuple:
        edited = self.text[: self.cut] + following.text[: len(self.text) - self.cut]
        rest, _ = cut_phrases(edited[self.cut:], self.seen, self.pending)
        other = fingerprint(np.minimum(self.least, least_hashes(rest)), edited)
        self.seen = None
        return (self.doc, len(self.text), edited, self.print.astype(">u2").tobytes().hex(), other.astype(">u2").tobytes().hex(),
                float(np.mean(self.print == other)), float(np.mean(self.print == following.print)))


def _rows(found: list) -> pa.RecordBatch:
    names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)
