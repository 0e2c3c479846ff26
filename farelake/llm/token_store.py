"""Token-id files for training, and an index that finds each document's ids in them.

A store is a folder with three parts:

* ``ids``: shard files, in ascending order of doc_id.  A shard holds the ids of its
  documents after each other as little-endian unsigned integers of 2 or 4 bytes, then its
  table of contents (all numbers little-endian 64-bit): the doc_ids, where each document
  ends, and last the number of documents, of those without a doc_id, and the bytes of an
  id.  A line feed ends the file.
* ``index``: a minimal perfect hash over the doc_ids, in parts of bounded size.  It gives
  every key a place of its own among as many places as there are keys, and each place
  holds a fingerprint of its key, the shard, and where in the shard the ids lie.
* ``shards``: each shard's number and how many ids it holds.

Spark's own writers make all files, so a store can lie on any file system that Spark knows,
and a lost executor leaves no half-written shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from farelake.llm.textblocks import bring_together, mix, pack, packed_schema, text_slices, unpack
from farelake.llm.word_tokens import WordTokenizer

ROOM = 2.0
KEYS_IN_PART = 200_000
SHARD_IDS = 8_000_000
INDEX = {"levels": np.int64, "bits": np.uint64, "prints": np.uint32, "shards": np.int64, "starts": np.int64, "ends": np.int64}


# ---------------------------------------------------------------- the hash function
class PerfectHash:
    """Maps n known keys to the numbers 0 to n - 1, each to its own.

    On each level every remaining key sets a bit; bits that exactly one key set stay, and
    the others' keys go on to the next, smaller level.  A key's number is the number of
    bits before its own.
    """

    def __init__(self, levels: np.ndarray, bits: np.ndarray):
        self.levels, self.bits = levels, bits
        ones = np.bitwise_count(bits).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        hashes = mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))
        return ((hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """For distinct 64-bit keys, at about four bits each."""
        levels, parts = [], []
        while len(keys):
            size = -(-int(len(keys) * ROOM + 1) // 64) * 64
            at = cls.place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            parts.append(np.packbits(alone, bitorder="little").view(np.uint64))
            levels.append(size)
            keys = keys[~alone[at]]
        return cls(np.array(levels, dtype=np.int64), np.concatenate([np.zeros(0, np.uint64), *parts]))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1; a key that was never put in may get any number."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left, begin = np.arange(len(keys)), 0
        for level, size in enumerate(self.levels.tolist()):
            at = begin + self.place(keys[left], level, size)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[left[hit]] = self.before[at[hit] >> 6] + np.bitwise_count(below)
            left, begin = left[~hit], begin + size
        return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA0761D6478BD642F)) >> np.uint64(32)).astype(np.uint32)


# ---------------------------------------------------------------- writing
_loaded = {}


def tokenizer_of(definition) -> WordTokenizer:
    """The tokenizer of a broadcast vocabulary, built once per Python worker."""
    if definition.value not in _loaded:
        _loaded.clear()
        _loaded[definition.value] = WordTokenizer(definition.value)
    return _loaded[definition.value]


def shard_bytes(ids: list, doc_ids: list, without_id: int) -> bytes:
    """The bytes of one shard: arrays of ids, one for each document, and their doc_ids."""
    ends = np.cumsum([len(i) for i in ids], dtype="<i8")
    width = ids[0].itemsize
    return b"".join([*(i.tobytes() for i in ids), np.array(doc_ids, dtype="<i8").tobytes(), ends.tobytes(),
                     np.array([len(ids), without_id, width], dtype="<i8").tobytes()])


def read_shard(data: bytes) -> tuple:
    """The ids of a shard file, its doc_ids, where each document ends, and how many, first, have no doc_id."""
    n, without_id, width = np.frombuffer(data, "<i8", 3, len(data) - 25).tolist()
    at = len(data) - 25 - 16 * n
    return (np.frombuffer(data, f"<u{width}", at // width), np.frombuffer(data, "<i8", n, at),
            np.frombuffer(data, "<i8", n, at + 8 * n), without_id)


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, shard_ids: int = SHARD_IDS,
                      keys_in_part: int = KEYS_IN_PART, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, end it with ``end_id``, and write shards and index under ``path``.

    A null or empty text is its end id alone.  ``doc_id`` is an integer.  Rows without one
    come last, in no fixed order, and can't be looked up.  Of rows with the same doc_id,
    all are stored and the index finds the first.  A shard ends with the document that
    brings it to ``shard_ids`` ids, so one very long text makes one long shard.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    width = 2 if max(tokenizer_of(definition).size - 1, end_id) < 1 << 16 else 4
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    # one number for each part: ranges of doc_id with about as many documents each
    limits = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    limits = np.unique(np.array(limits or [], dtype=np.int64))

    def encode(batches):
        tokenizer = tokenizer_of(definition)
        for batch, _, _ in text_slices(batches):
            ids, bounds = tokenizer.encode(batch.column("text").fill_null("").to_pylist(), end_id)
            data = ids.astype(f"<u{width}").tobytes()
            packed = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(bounds * width), pa.py_buffer(data)])
            keys, missing = batch.column("doc_id").fill_null(0).to_numpy(), batch.column("doc_id").is_null().to_numpy(False)
            # rows without an id are dealt over as many parts of their own
            spread = parts + (bounds[:-1] + np.arange(len(keys))) % parts
            part = np.where(missing, spread, np.searchsorted(limits, keys)).astype(np.int32)
            yield pa.record_batch([pa.array(part), batch.column("doc_id"), packed.cast(pa.binary())], ["part", "doc_id", "ids"])

    encoded = docs.mapInArrow(encode, "part int, doc_id long, ids binary")

    def shards(batches):
        held, keys, missing, size = [], [], 0, 0
        for batch in batches:
            for key, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                held.append(np.frombuffer(ids, f"<u{width}"))
                keys.append(key or 0)
                missing, size = missing + (key is None), size + len(held[-1])
                if size >= shard_ids:
                    yield _one_row(shard_bytes(held, keys, missing))
                    held, keys, missing, size = [], [], 0, 0
        if held:
            yield _one_row(shard_bytes(held, keys, missing))

    dealt = encoded.repartitionById(2 * parts, F.col("part")).sortWithinPartitions("part", "doc_id")
    written = dealt.mapInArrow(shards, "shard binary").select(F.col("shard").cast("string"))
    written.write.option("maxRecordsPerFile", 1).text(f"{path}/ids")
    _write_index(spark, path, keys_in_part)


def _one_row(data: bytes) -> pa.RecordBatch:
    return pa.record_batch([pa.array([data], pa.binary())], ["shard"])


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """``shard`` and ``content`` of each shard file; shards are numbered in the order of their ids, with gaps."""
    files = spark.read.format("binaryFile").load(f"{path}/ids")
    part, piece = (F.regexp_extract("path", pattern, 1).cast("long") for pattern in (r"/part-(\d+)-[^/]*$", r"-c(\d+)[^/]*$"))
    return files.select(F.shiftleft(part, 32).bitwiseOR(piece).alias("shard"), "content")


def _write_index(spark: SparkSession, path: str, keys_in_part: int) -> None:
    """Read the shards' tables of contents, and write the shards' sizes and the index."""

    def contents(batches):
        for batch in batches:
            for shard, data in zip(batch.column("shard").to_pylist(), batch.column("content")):
                ids, keys, ends, without_id = read_shard(data.as_buffer())
                starts = np.append(0, ends[:-1])
                columns = [a[:len(a) - without_id if without_id else None].tobytes() for a in (keys, starts, ends)]
                yield pa.record_batch([pa.array([shard]), pa.array([len(ids)]), pa.array([len(keys) - without_id]),
                                       *(pa.array([c], pa.binary()) for c in columns)], ["shard", "n_ids", "n_keys", "keys", "starts", "ends"])

    read_shards(spark, path).mapInArrow(
        contents, "shard long, n_ids long, n_keys long, keys binary, starts binary, ends binary").write.parquet(f"{path}/shards")
    shards = spark.read.parquet(f"{path}/shards")
    parts = -(-(shards.agg(F.sum("n_keys")).first()[0] or 0) // keys_in_part) or 1

    def deal(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["keys"], np.int64)
                if len(keys):
                    yield pack(index_part(keys, parts), {
                        "keys": keys, "shards": np.full(len(keys), row["shard"]),
                        "starts": np.frombuffer(row["starts"], np.int64), "ends": np.frombuffer(row["ends"], np.int64)})

    def build(part, rows):
        keys, shards, starts, ends = (unpack(rows, name, np.int64) for name in ("keys", "shards", "starts", "ends"))
        order = np.lexsort((starts, shards, keys))
        order = order[np.append(True, keys[order][1:] != keys[order][:-1])]
        keys = keys[order].astype(np.uint64)
        places = PerfectHash.build(keys)
        by_place = np.empty(len(keys), dtype=np.int64)
        by_place[places(keys)] = np.arange(len(keys))
        order = order[by_place]
        columns = [places.levels, places.bits, fingerprints(keys[by_place]), shards[order], starts[order], ends[order]]
        yield pa.record_batch([pa.array([part], pa.int32()), *(pa.array([c.tobytes()], pa.binary()) for c in columns)], ["part", *INDEX])

    dealt = shards.select("shard", "keys", "starts", "ends").mapInArrow(deal, packed_schema("keys", "shards", "starts", "ends"))
    index = bring_together(dealt, build, packed_schema(*INDEX))
    index.select(F.lit(parts).alias("parts"), "*").write.parquet(f"{path}/index")


def index_part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of the index that each key belongs to."""
    return PerfectHash.place(keys.astype(np.uint64), -2, parts).astype(np.int32)


# ---------------------------------------------------------------- reading
def _answer(held: DataFrame, asked: DataFrame, key: str, respond, schema: str) -> DataFrame:
    """Bring each row of ``held`` to the rows of ``asked`` with the same ``key`` and respond to them.

    The held row comes first and the asked rows stream past it, however many there are.
    ``respond(row, batch)`` returns a record batch.
    """
    both = held.withColumn("turn", F.lit(0)).unionByName(asked.withColumn("turn", F.lit(1)), allowMissingColumns=True)

    def run(batches):
        opened = None
        for batch in batches:
            keys = batch.column(key).to_numpy()
            turns = batch.column("turn").to_numpy()
            edges = [0, *(np.flatnonzero((np.diff(keys) != 0) | (np.diff(turns) != 0)) + 1).tolist(), len(keys)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                if turns[a] == 0:
                    opened = int(keys[a]), batch.slice(a, 1)
                elif opened and opened[0] == keys[a]:
                    yield from respond(opened, batch.slice(a, b - a))

    parts = int(held.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return both.repartition(parts, key).sortWithinPartitions(key, "turn").mapInArrow(run, schema)


def locate(keys: DataFrame, path: str) -> DataFrame:
    """Where the ids of documents lie: (doc_id, shard, start, end), one row for each row of ``keys`` that is in the store.

    The index gives the place of a key in constant time and its fingerprint tells keys that
    are not in the store, but for one in four thousand million.
    """
    spark = keys.sparkSession
    index = spark.read.parquet(f"{path}/index")
    first = index.select("parts").first()
    parts = first.parts if first else 1

    def deal(batches):
        for batch in batches:
            doc_ids = batch.column("doc_id").drop_null()
            yield pa.record_batch([pa.array(index_part(doc_ids.to_numpy(), parts)), doc_ids], ["part", "doc_id"])

    latest = {}

    def respond(opened, batch):
        part, row = opened
        if latest.get("part") != part:
            columns = {name: np.frombuffer(row.column(name)[0].as_buffer(), dtype) for name, dtype in INDEX.items()}
            latest.update(part=part, columns=columns, places=PerfectHash(columns["levels"], columns["bits"]))
        columns, keys = latest["columns"], batch.column("doc_id").to_numpy()
        at = latest["places"](keys.astype(np.uint64))
        known = (at >= 0) & (columns["prints"][at] == fingerprints(keys.astype(np.uint64)))
        at = at[known]
        yield pa.record_batch([pa.array(keys[known]), *(pa.array(columns[c][at]) for c in ("shards", "starts", "ends"))],
                              ["doc_id", "shard", "start", "end"])

    asked = keys.select(F.col("doc_id").cast("long")).mapInArrow(deal, "part int, doc_id long")
    return _answer(index.drop("parts"), asked, "part", respond, "doc_id long, shard long, start long, end long")


def fetch(keys: DataFrame, path: str) -> DataFrame:
    """The stored ids of the documents in ``keys``: (doc_id, start, ids), found through the index.

    ``start`` is the number of ids of all documents before it, and ``ids`` holds unsigned
    little-endian 32-bit integers, the end id included.
    """
    spark = keys.sparkSession

    def respond(opened, batch):
        ids, *_ = read_shard(opened[1].column("content")[0].as_buffer())
        starts, ends = batch.column("start").to_pylist(), batch.column("end").to_pylist()
        found = pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)], pa.binary())
        yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "shard", "start")), found], ["doc_id", "shard", "start", "ids"])

    found = _answer(read_shards(spark, path), locate(keys, path), "shard", respond, "doc_id long, shard long, start long, ids binary")
    # one small row for each shard file
    sizes = spark.read.parquet(f"{path}/shards").select("shard", "n_ids")
    before = sizes.select("shard", (F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")).alias("before"))
    return found.join(before, "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "ids")
