import random
from collections import defaultdict

import numpy as np
import pytest

from farelake.llm import byte_repeats
from farelake.llm.byte_repeats import drop_repeated_strings
from farelake.llm.repeats import part_of_anchor
from farelake.llm.textblocks import RangeHasher
from farelake.llm.word_repeats import drop_repeated_passages

from .helpers import documents, made_up_texts, words


def passages_by_hand(rows, width=50):
    least = {}
    for doc, text in rows:
        w = words(text)
        for i in range(len(w) - width + 1):
            k = tuple(w[i:i + width])
            least[k] = min(least.get(k, float("inf")), float("inf") if doc is None else doc)
    out = []
    for doc, text in rows:
        w, gone = words(text), set()
        for i in range(len(w) - width + 1):
            if least[tuple(w[i:i + width])] < (float("inf") if doc is None else doc):
                gone.update(range(i, i + width))
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=str)


def strings_by_hand(rows, width=200):
    number = defaultdict(int)
    texts = [(doc, (text or "").encode()) for doc, text in rows]
    for _, t in texts:
        for i in range(len(t) - width + 1):
            number[t[i:i + width]] += 1
    out = []
    for doc, t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - width + 1):
            if number[t[i:i + width]] > 1:
                gone[i:i + width] = [True] * width
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


def sets_of_rows():
    rng = random.Random(8)
    periodic = [" ".join(["ab", "cd"] * 90), " ".join(["ab", "cd"] * 61), "x" * 450, "yx" + "x" * 230 + "y", "ab cd " * 40 + "é" * 150]
    return [list(enumerate(made_up_texts(1))), list(enumerate(made_up_texts(2, n=80))),
            list(enumerate(periodic + made_up_texts(3, n=20))) + [(3, " ".join(["ab", "cd"] * 90)), (None, "x " * 70), (None, "x " * 70)]
            + [(50 + i, " ".join(str(rng.randint(0, 1)) for _ in range(150))) for i in range(8)]]


@pytest.mark.parametrize("rows", sets_of_rows())
def test_removals_equal_the_plain_search(spark, rows):
    docs = documents(spark, rows).selectExpr("*", "1 as key", "'x' as at", "2 as kind", "3 as id")
    assert sorted(map(tuple, drop_repeated_passages(docs).collect()), key=str) == passages_by_hand(rows)
    got = [(*r[:4], bytes(r.kept)) for r in drop_repeated_strings(docs).collect()]
    assert sorted(got, key=str) == strings_by_hand(rows)


def test_empty_table(spark):
    assert drop_repeated_passages(documents(spark, [])).count() == 0
    assert drop_repeated_strings(documents(spark, [])).count() == 0


def test_anchors_fill_all_parts():
    data, search = np.random.default_rng(6).integers(97, 123, 400_000, dtype=np.uint8), byte_repeats._search(200)
    values, first = search.items(data, np.array([0, len(data)]))
    hasher = RangeHasher(values)
    at = search.anchors(hasher, values, first)
    sizes = np.bincount(part_of_anchor(hasher(at, at + search.core), 20), minlength=20)
    assert sizes.min() > len(at) / 40 and sizes.max() < len(at) / 10
