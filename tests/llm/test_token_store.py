import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from farelake.llm.jobs import stored_token_ids, tokenizer_file
from farelake.llm.token_store import PerfectHash, fetch, fingerprints, locate, read_shard, read_shards, write_token_store
from farelake.llm.word_tokens import WordTokenizer

from .helpers import documents, made_up_texts

WORDS = "word_bpe_49k.json"
ODD = ["it's  'S x", "<|endoftext|>a <|startoftext|>", "Å é\ńx", "ΣΑΣ ß İ", "漢字12 34é", " ", "\x1c a\x85b c", "a" * 5000, "x. y.. Z.\nThe the THE it's.",
       "<|ENDOFTEXT|> <|endoftext|> The", " ".join("x" + chr(c) + "Y, " + chr(c) + "." for c in range(33, 0x260))]


def test_perfect_hash_gives_every_key_its_own_place():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
        places = PerfectHash.build(keys)
        assert sorted(places(keys).tolist()) == list(range(len(keys)))
        assert len(places.bits) * 64 <= 5 * len(keys) + 64 * len(places.levels)
        others = rng.integers(2**63, 2**64, 1000, dtype=np.uint64)
        at = places(others)
        hit = at >= 0
        by_place = np.zeros(len(keys), np.uint32)
        by_place[places(keys)] = fingerprints(keys)
        assert not (by_place[at[hit]] == fingerprints(others[hit])).any()


def test_word_tokenizer_equals_library():
    for name in (WORDS, "byte_bpe_50k.json"):
        with open(tokenizer_file(name), encoding="utf-8") as f:
            definition = f.read()
        mine, library = WordTokenizer(definition), Tokenizer.from_str(definition)
        assert mine.by_word == (name == WORDS)
        texts = [t or "" for t in made_up_texts(4)] + ODD
        for _ in range(2):
            ids, bounds = mine.encode(texts, 7)
            for t, a, b in zip(texts, bounds[:-1], bounds[1:]):
                assert ids[a:b].tolist() == library.encode(t, add_special_tokens=False).ids + [7], t


def expected(pairs):
    library, out, start = Tokenizer.from_file(tokenizer_file(WORDS)), {}, 0
    for i, text in sorted(pairs):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        out[i] = start, ids.tobytes()
        start += len(ids)
    return out


def test_fetched_ids(spark, scratch):
    texts = made_up_texts(6) + ODD + ["many words " * 250_000]
    numbers = random.Random(2).sample(range(-50, 1000), len(texts))
    pairs = list(zip(numbers, texts))
    docs = documents(spark, pairs, 5).selectExpr("*", "1 as shard", "2 as part")
    write_token_store(docs, f"{scratch}/store", tokenizer_file(WORDS), 2, shard_ids=2000, keys_in_part=20)
    assert read_shards(spark, f"{scratch}/store").count() > 5
    rows = fetch(docs, f"{scratch}/store").collect()
    assert {r.doc_id: (r.start, bytes(r.ids)) for r in rows} == expected(pairs) and len(rows) == len(pairs)
    some = spark.createDataFrame([(numbers[3],), (numbers[3],), (5000,), (None,)], "doc_id long")
    assert [r.doc_id for r in locate(some, f"{scratch}/store").collect()] == [numbers[3]] * 2


def test_missing_and_repeated_ids_are_stored(spark, scratch):
    pairs = [(None, "one"), (None, None), (3, "two"), (3, "two words"), (1, None)]
    write_token_store(documents(spark, pairs), f"{scratch}/store", tokenizer_file(WORDS), 2)
    shards = [read_shard(r.content) for r in read_shards(spark, f"{scratch}/store").collect()]
    assert sum(len(ends) for _, _, ends, _ in shards) == 5 and sum(s[3] for s in shards) == 2
    assert sorted(r.doc_id for r in fetch(documents(spark, pairs[2:]), f"{scratch}/store").collect()) == [1, 3, 3]
    write_token_store(documents(spark, []), f"{scratch}/none", tokenizer_file(WORDS), 2)
    assert fetch(documents(spark, pairs), f"{scratch}/none").count() == 0


def test_whole_job(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()
    rows = {r.doc_id: tuple(r)[1:] for r in stored_token_ids(spark, sf0001).collect()}
    assert rows == {i: (a, len(ids) // 4, zlib.crc32(ids)) for i, (a, ids) in expected([(r.doc_id, r.text) for r in docs]).items()}
