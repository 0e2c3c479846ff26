"""Vectorised hashing of words and byte windows, and packed shuffles, for Arrow text columns.

Spark partitions and shuffles the work; these helpers let one task handle a few
megabytes of text at a time with array operations, and send arrays of numbers
through a shuffle as one row per destination instead of one row per number.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple:
    """Powers of the hash base and of its inverse modulo 2**64, for positions 0 to n - 1."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, SLICE_BYTES)
        up, down = np.full(size, _BASE, dtype=np.uint64), np.full(size, _BASE_INVERSE, dtype=np.uint64)
        up[0] = down[0] = 1
        _powers, _inverse_powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers, _inverse_powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class RangeHasher:
    """Hashes of any ranges of a sequence of 64-bit values, from one running sum."""

    def __init__(self, values: np.ndarray):
        up, self._down = _power_tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def lower_case(data: np.ndarray) -> np.ndarray:
    """Bytes with A to Z in lower case."""
    return _LOWER[data]


def byte_hasher(data: np.ndarray) -> RangeHasher:
    return RangeHasher(_BYTE_VALUES[data])


def text_slices(batches, text: str = "text", slice_bytes: int = SLICE_BYTES):
    """Cut record batches into pieces of about ``slice_bytes`` of text: (batch, bytes, offsets).

    A text longer than that is a piece of its own; a null text counts as empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text).cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
        at = 0
        while at < len(column):
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, side="right")) - 1)
            yield batch.slice(at, upto - at), data[offsets[at]: offsets[upto]], offsets[at: upto + 1] - offsets[at]
            at = upto


class Words:
    """The words (runs of bytes other than ASCII white space) of a piece of texts.

    ``starts`` and ``ends`` are byte positions, ``first`` the index of each
    text's first word with the number of all words at its end.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        word = np.zeros(len(data) + 1, dtype=bool)
        word[:-1] = ~_SPACE[data]
        opens, closes = word.copy(), ~word
        opens[1:] &= closes[:-1]
        breaks = offsets[:-1]
        opens[breaks] = word[breaks]
        closes[breaks] = True
        self.starts = np.flatnonzero(opens[:-1])
        after = np.flatnonzero(closes[1:] & word[:-1]) + 1
        self.ends = after
        self.first = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        return byte_hasher(self.data)(self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def windows(first: np.ndarray, size: int) -> tuple:
    """Starts of all runs of ``size`` items that stay in one text, and the text of each."""
    number = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(number)), number)
    within = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    return first[:-1][text] + within, text


def covered(starts: np.ndarray, length, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in one of the runs of ``length`` that begin at ``starts``."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps[:-1]) > 0


def pack(part: np.ndarray, columns: dict) -> pa.RecordBatch:
    """One row per destination: its number and the packed values that go there."""
    order = np.argsort(part, kind="stable")
    parts, begins = np.unique(part[order], return_index=True)
    bounds = np.append(begins, len(part)).astype(np.int64)
    arrays = [pa.array(parts.astype(np.int32))]
    for values in columns.values():
        values = np.ascontiguousarray(values[order])
        edges = (bounds * values.itemsize).astype(np.int32)
        arrays.append(pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(edges), pa.py_buffer(values)]))
    return pa.RecordBatch.from_arrays(arrays, names=["part", *columns])


def packed_schema(*names: str) -> str:
    return ", ".join(["part int", *(f"{n} binary" for n in names)])


def bring_together(packed: DataFrame, reduce_part, schema: str) -> DataFrame:
    """Shuffle packed rows by ``part`` and call ``reduce_part(part, rows)`` once per part.

    ``rows`` is an Arrow table of the part's packed rows; the function yields record batches.
    """
    names = [n for n in packed.columns if n != "part"]

    def run(batches):
        part, held = None, []
        for batch in batches:
            keys = batch.column("part").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                if held and keys[a] != part:
                    yield from reduce_part(part, pa.Table.from_batches(held))
                    held = []
                part = int(keys[a])
                held.append(batch.slice(a, b - a).select(names))
        if held:
            yield from reduce_part(part, pa.Table.from_batches(held))

    parts = number_of_parts(packed.sparkSession)
    return packed.repartitionById(parts, F.col("part")).sortWithinPartitions("part").mapInArrow(run, schema)


def unpack(rows: pa.Table, name: str, dtype) -> np.ndarray:
    """The values of a packed column, all rows after each other."""
    return np.frombuffer(b"".join(rows.column(name).drop_null().to_pylist()), dtype=dtype)


def number_of_parts(spark) -> int:
    """Parts for a packed shuffle: one for each shuffle partition, so that they grow with that setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each hash: ranges of its upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
