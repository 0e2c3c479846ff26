import os
import random
import sys
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from farelake.llm.bpe import ByteBpe, decode, encode

from .helpers import documents, made_up_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec():
    with open(FILE, encoding="utf-8") as f:
        return ByteBpe(f.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def odd_texts():
    rng = random.Random(5)
    alphabets = ["abcde ", "aA1 .\n", " \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 ​", "éüß漢字😀é ", "'stremvld ", "-=_*# ", "hetionrsa"]
    texts = ["".join(rng.choice(a) for _ in range(rng.randint(0, 60))) for a in alphabets for _ in range(150)]
    return texts + ["a" * 5000, " " * 3000 + "x", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "<|endoftext|", "I'll don't 'S\n\n  x"]


def test_ids_and_text_equal_the_library(codec, library):
    texts = odd_texts() + [t or "" for t in made_up_texts()]
    ids, bounds = codec.encode(texts)
    expected = library.encode_batch(texts, add_special_tokens=False)
    for text, a, b, e in zip(texts, bounds, bounds[1:], expected):
        assert ids[a:b].tolist() == e.ids, text
    assert codec.decode(ids, bounds).to_pylist() == [library.decode(e.ids, skip_special_tokens=False) for e in expected]


def test_splits_equal_the_library_for_every_character(codec, library):
    for code in range(sys.maxunicode + 1):
        # newer versions of Unicode may give a class to what has none yet
        if unicodedata.category(chr(code)) in ("Cn", "Cs") or code % 7 and code > 0x3000:
            continue
        text = f"a {chr(code)}{chr(code)}1 {chr(code)} "
        assert len(codec.pieces([text])[0]) == len(library.pre_tokenizer.pre_tokenize_str(text)), hex(code)


def test_bytes_that_are_no_text(codec, library):
    ids = [codec.single[0xE9], codec.single[0x20]]
    assert codec.decode(np.array(ids), np.array([0, 1, 2])).to_pylist() == [library.decode(ids[:1]), " "]


def test_tables_round_trip(spark):
    texts = made_up_texts(4) + [(None, "x y"), (3, None)]
    docs = documents(spark, texts).selectExpr("*", "1 as known", "'a' as part")
    rows = decode(encode(docs, FILE), FILE).collect()
    assert len(rows) == len(texts)
    assert all(r.decoded == (r.text or "") for r in rows)
    assert decode(encode(documents(spark, []), FILE), FILE).count() == 0
