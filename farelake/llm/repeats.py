"""Exact search for long passages that occur more than once, in a sequence of words or bytes.

A passage is a window of ``width`` items.  Anchors are short runs chosen so that two
equal windows always have an anchor at the same place; only they are shuffled.  With an
anchor goes a hash of its surroundings, which are all windows that it can stand for.

1. Anchors that occur once end there.  Where whole surroundings are equal, every window
   in them is repeated, and one occurrence speaks for all.
2. Where surroundings differ, an occurrence of each kind sends the hashes of its windows.

So the hashes of single windows are needed only around the ends of passages and edits,
and a group of copies, however large, takes part as one.
"""

from dataclasses import dataclass
from typing import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from farelake.llm.textblocks import (
    RangeHasher, bring_together, covered, mix, number_of_parts, pack, packed_schema, part_of, text_slices, unpack)
from farelake.session import materialize

REPEATED, ASK, START = 1, 2, 4
LAST = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Search:
    """``items(data, offsets)`` gives the values of a piece of texts and where each text begins;
    ``anchors(hasher, values, first)`` the anchor positions.  An anchor is ``core`` items long and stands for windows
    that begin up to ``reach`` items before it.  ``earlier_only``: a window counts only
    where a document with a smaller id has it, otherwise wherever another window is equal."""

    width: int
    core: int
    reach: int
    earlier_only: bool
    items: Callable
    anchors: Callable


def keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """id, text and key of each row; equal rows have equal keys, and a missing id counts as the largest."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.select("doc_id", F.coalesce("doc_id", F.lit(int(LAST))).alias("id"), "text", F.xxhash64("doc_id", "text").alias("key"))


def part_of_anchor(core: np.ndarray, parts: int) -> np.ndarray:
    """The part that compares each anchor.  Anchors may be chosen for a small hash, so hashes are mixed again to fill all parts."""
    return part_of(mix(core), parts)


def find_repeats(rows: DataFrame, search: Search) -> DataFrame:
    """For texts with repeated windows: key, and packed answers that ``repeated`` reads."""
    parts = number_of_parts(rows.sparkSession)
    width, reach = search.width, search.reach

    def deal_anchors(batches):
        for batch, data, offsets in text_slices(batches):
            values, first = search.items(data, offsets)
            hasher = RangeHasher(values)
            at = search.anchors(hasher, values, first)
            if not len(at):
                continue
            of = np.searchsorted(first, at, side="right") - 1
            begin, end = np.maximum(at - reach, first[of]), np.minimum(at + width, first[of + 1])
            core = hasher(at, at + search.core)
            around = mix(hasher(begin, end) + ((at - begin) * 65536 + (end - at)).astype(np.uint64))
            yield pack(part_of_anchor(core, parts), {
                "core": core, "around": around, "key": batch.column("key").to_numpy()[of],
                "id": batch.column("id").to_numpy()[of], "at": (at - first[of]).astype(np.int32)})

    def compare_anchors(part, table):
        core, around = unpack(table, "core", np.uint64), unpack(table, "around", np.uint64)
        ids = unpack(table, "id", np.int64)
        order = np.lexsort((ids, around, core))
        core, around, ids = core[order], around[order], ids[order]
        new_core = np.append(True, core[1:] != core[:-1])
        new = np.append(True, around[1:] != around[:-1]) | new_core
        begins = np.flatnonzero(new)
        sizes = np.diff(np.append(begins, len(core)))
        classes = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_core))
        several = np.repeat(classes, classes) > 1  # for each class: whether its core has others
        several, size, least = np.repeat(several, sizes), np.repeat(sizes, sizes), np.repeat(ids[begins], sizes)
        if search.earlier_only:
            kind = np.where(ids > least, REPEATED, 0) | np.where(several & (ids == least), ASK, 0)
        else:
            kind = np.where(size > 1, REPEATED, 0) | np.where(several & new, ASK, 0)
        yield from _send_home(table, order, kind, parts)

    def deal_windows(batches):
        for batch, data, offsets in text_slices(batches):
            values, first = search.items(data, offsets)
            starts, of = _starts(batch, first, ASK, search)
            if len(starts):
                window = RangeHasher(values)(starts, starts + width)
                yield pack(part_of(window, parts), {
                    "window": window, "key": batch.column("key").to_numpy()[of], "id": batch.column("id").to_numpy()[of],
                    "at": (starts - first[of]).astype(np.int32)})

    def compare_windows(part, table):
        window, ids = unpack(table, "window", np.uint64), unpack(table, "id", np.int64)
        order = np.lexsort((ids, window))
        window, ids = window[order], ids[order]
        begins = np.flatnonzero(np.append(True, window[1:] != window[:-1]))
        sizes = np.diff(np.append(begins, len(window)))
        again = ids > np.repeat(ids[begins], sizes) if search.earlier_only else np.repeat(sizes, sizes) > 1
        yield from _send_home(table, order, np.where(again, START, 0), parts)

    home = packed_schema("key", "at", "kind")
    anchors = rows.select("id", "text", "key").mapInArrow(deal_anchors, packed_schema("core", "around", "key", "id", "at"))
    anchors = bring_together(anchors, compare_anchors, home)
    anchors = materialize(bring_together(anchors, _by_text, "key long, at binary, kind binary, asks boolean"), "repeat-anchors")
    asking = rows.select("id", "text", "key").join(anchors.where("asks").drop("asks"), "key")
    asking = asking.mapInArrow(deal_windows, packed_schema("window", "key", "id", "at"))
    starts = bring_together(bring_together(asking, compare_windows, home), _by_text, "key long, at binary, kind binary, asks boolean")
    starts = starts.select("key", F.col("at").alias("starts"))
    return anchors.select("key", "at", "kind").join(starts, "key", "full")


def _send_home(table, order, kind, parts):
    """Answers for the anchors or windows that get one, on their way to their text."""
    told = kind > 0
    if told.any():
        key, at = unpack(table, "key", np.int64)[order][told], unpack(table, "at", np.int32)[order][told]
        yield pack(part_of(mix(key.view(np.uint64)), parts), {"key": key, "at": at, "kind": kind[told].astype(np.uint8)})


def _by_text(part, table):
    key, at, kind = unpack(table, "key", np.int64), unpack(table, "at", np.int32), unpack(table, "kind", np.uint8)
    order = np.lexsort((at, key))
    key, at, kind = key[order], at[order], kind[order]
    begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    asks = np.maximum.reduceat(kind & ASK, begins) > 0
    ends = np.append(begins[1:], len(key))
    yield pa.RecordBatch.from_arrays(
        [pa.array(key[begins]), pa.array([at[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
         pa.array([kind[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()), pa.array(asks)],
        names=["key", "at", "kind", "asks"])


def _starts(batch, first, wanted, search):
    """Starts of the windows that the anchors of one kind stand for, and the text of each."""
    ats, kinds = batch.column("at").fill_null(b"").to_pylist(), batch.column("kind").fill_null(b"").to_pylist()
    of = np.repeat(np.arange(len(ats)), [len(k) for k in kinds])
    at, kind = np.frombuffer(b"".join(ats), np.int32) + first[of], np.frombuffer(b"".join(kinds), np.uint8)
    chosen = (kind & wanted) > 0
    at, of = at[chosen], of[chosen]
    begin, end = np.maximum(at - search.reach, first[of]), np.minimum(at, first[of + 1] - search.width)
    fits = end >= begin
    inside = covered(begin[fits], end[fits] - begin[fits] + 1, int(first[-1]))
    starts = np.flatnonzero(inside)
    return starts, np.searchsorted(first, starts, side="right") - 1


def repeated(batch, first, search: Search) -> np.ndarray:
    """Which items of a piece of texts lie in a repeated window; ``batch`` has the columns of ``find_repeats``."""
    starts, _ = _starts(batch, first, REPEATED, search)
    exact = batch.column("starts").fill_null(b"").to_pylist()
    of = np.repeat(np.arange(len(exact)), [len(x) // 4 for x in exact])
    exact = np.frombuffer(b"".join(exact), np.int32) + first[of]
    return covered(np.concatenate([starts, exact]), search.width, int(first[-1]))
