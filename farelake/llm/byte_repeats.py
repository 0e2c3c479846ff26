"""Removal of long strings of bytes that occur more than once anywhere.

Anchors are minimisers: of all short strings in a window, the one with the smallest
hash.  Equal windows choose the same one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.repeats import Search, find_repeats, keyed, repeated
from farelake.llm.textblocks import _BYTE_VALUES, text_slices

CORE = 32
PLACE_BITS = np.uint64(31)


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each run of ``size`` values, from running minima of blocks in both directions."""
    n = len(values)
    padded = np.full(-(-n // size) * size, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - size + 1], ahead[size - 1: n])


def _search(width: int) -> Search:
    reach = width - CORE

    def items(data, offsets):
        return _BYTE_VALUES[data], offsets

    def anchors(hasher, values, first):
        if len(values) < width:
            return np.zeros(0, dtype=np.int64)
        at = np.arange(len(values) - CORE + 1)
        # hash above, place below: of equal strings in a window the first counts
        ranked = (hasher(at, at + CORE) >> PLACE_BITS << PLACE_BITS) | at.astype(np.uint64)
        least = sliding_minimum(ranked, reach + 1) & np.uint64((1 << 31) - 1)
        inside = np.zeros(len(values) + 1, dtype=np.int64)
        full = np.diff(first) >= width
        np.add.at(inside, first[:-1][full], 1)
        np.add.at(inside, first[1:][full] - width + 1, -1)
        least = least[np.cumsum(inside)[: len(least)] > 0]
        return np.unique(least[np.append(True, least[1:] != least[:-1])] if len(least) else least).astype(np.int64)

    return Search(width, CORE, reach, False, items, anchors)


def drop_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 200) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary) for every row of ``docs``.

    A byte of the UTF-8 text goes if it lies in a string of ``width`` bytes that also
    starts anywhere else, in the same text or another; strings never cross texts and are
    judged as the texts were, told apart by 64-bit hashes.  ``n_spans`` counts the
    removed runs.  A null text is empty.  Repeated rows are copies of each other, so
    their long strings go in all of them.  Other columns are ignored.
    """
    search, rows = _search(width), keyed(docs, doc_id, text)

    def cut(batches):
        for batch, data, offsets in text_slices(batches):
            gone = repeated(batch, offsets, search)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            filled = offsets[:-1][offsets[:-1] < len(gone)]
            begins[filled] = gone[filled]
            sums = [np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (gone, begins, ~gone)]
            edges = np.append(0, np.cumsum(sums[2])).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(sums[0]), [None, pa.py_buffer(edges), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(sums[0]), pa.array(sums[1]), kept],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = rows.join(find_repeats(rows, search), "key", "left")
    return found.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
