import os
import random
import re
from collections import Counter, defaultdict

import numpy as np

from farelake.llm.collocations import frequent_phrases, mine_collocations
from farelake.llm.jobs import strongest_phrases

from .helpers import documents, made_up_texts, words


def by_hand(rows, least, most, absorbed=80):
    """Counts all phrases of (lang, text) rows one by one."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            w = re.findall("[^ \t]+", piece)
            totals[lang] += len(w)
            for k in range(1, 5):
                counts[lang].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        absorbing = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    absorbing[p[i:i + k]] = max(absorbing[p[i:i + k]], a)
        for p, a in candidates.items():
            if p in absorbing and 100 * absorbing[p] >= absorbed * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def test_quicksort_of_suffixes():
    rng = np.random.default_rng(3)
    for n in (0, 1, 5, 3000):
        suffixes = rng.integers(1, 6, (4, n)).astype(np.uint64) ** np.uint64(9)
        for i in range(2, 4):
            suffixes[i, (rng.random(n) < 0.3) | (suffixes[i - 1] == 0)] = 0
        weights = rng.integers(1, 4, n)
        expected = Counter()
        for s, w in zip(suffixes.T.tolist(), weights.tolist()):
            for k in range(1, 5):
                if s[k - 1]:
                    expected[tuple(s[:k])] += w
        found = {}
        for lengths, at, sums in frequent_phrases(suffixes, weights, 9):
            found |= {tuple(suffixes[:k, i].tolist()): w for k, i, w in zip(lengths.tolist(), at, sums.tolist())}
        assert found == {p: w for p, w in expected.items() if w >= 9}


def texts_with_phrases():
    rng = random.Random(8)
    phrases = ["New York City", "der die das", "é à", "of the", "in the end of", "a b"]
    texts = []
    for t in made_up_texts(9, n=80, vocabulary=60):
        w = words(t)
        for _ in range(rng.randint(0, 8)):
            w.insert(rng.randint(0, len(w)), rng.choice(phrases))
        texts.append("".join(x + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r", " !"]) for x in w))
    return texts + [None, "", " , ", "\x85 x\x00y " * 20, "of the " * 300_000]


def test_phrases_equal_plain_counting(spark):
    texts = texts_with_phrases()
    docs = documents(spark, texts).selectExpr("*", "1 as n", "'x' as word", "2 as w1").drop("lang")
    docs = docs.selectExpr("*", "case doc_id % 4 when 0 then null when 1 then 'und' when 2 then 'de' else '' end as lang")
    rows = [((None, "und", "de", "")[i % 4], t) for i, t in enumerate(texts)]
    for least, most, hot in ((5, 2000, 1_000_000), (5, 40, 8), (300, 7, 1)):
        found = mine_collocations(docs, least, most, hot=hot)
        assert sorted(map(tuple, found.collect())) == by_hand(rows, least, most) != []
    assert mine_collocations(docs.limit(0)).count() == 0


def test_whole_job(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("lang", "text").collect()
    assert sorted(map(tuple, strongest_phrases(spark, sf001).collect())) == by_hand(rows, 30, 2000)
