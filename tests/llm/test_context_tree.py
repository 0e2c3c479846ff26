import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from farelake.llm.context_tree import code_lengths, contexts, count_pairs, log_gamma, score_texts, shallow_chances, spell
from farelake.llm.jobs import language_model_scores
from farelake.llm.textblocks import Words

from .helpers import documents, made_up_texts, words


def test_log_gamma():
    x = np.array([0.5, 1, 1.5, 3, 10.5, 1e6])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-11, atol=1e-10)


def test_probabilities_of_a_context_sum_to_one():
    signs, _, ends = spell(Words(np.frombuffer(b"the then thatthe", dtype=np.uint8), np.array([0, 13, 13, 16])))
    assert signs.tobytes() == b"the then that \n\nthe \n"
    known, shallow = Counter(contexts(signs, ends).tolist()), shallow_chances(count_pairs(signs, ends))
    for context in {g >> 8 for g in known} | {ord("q") << 40}:
        pair = context >> 32
        every = sorted({(context << 8) | b for b in range(256)} | {g for g in known if g >> 40 == pair})
        every = np.array(every, dtype=np.int64)
        found = code_lengths(every, np.array([known.get(g, 0) for g in every.tolist()], dtype=float), shallow)
        assert abs((10 ** found[every >> 8 == context]).sum() - 1) < 1e-9


def test_base_scores_and_counts(spark):
    rows = [(i, t) for i, t in enumerate(made_up_texts(5))] + [(None, "a b"), (3, "a b"), (3, "a b")]
    docs = documents(spark, rows).selectExpr("*", "true as train", "1 as block", "'x' as word")
    got = score_texts(docs, F.col("doc_id") % 10 != 0).collect()
    tokens = [(doc, [*words(text, lower=True), None]) for doc, text in rows]
    counts = Counter(w for doc, t in tokens if doc is not None and doc % 10 for w in t)
    total = sum(counts.values())
    expected = sorted((str(doc), len(t), sum(w in counts for w in t), total, round(sum(
        math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t), 6)) for doc, t in tokens)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    assert all(r.held_out == (r.doc_id is None or r.doc_id % 10 == 0) and r.score < 0 for r in got)


def test_nothing_to_learn_from(spark):
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0
    row, = score_texts(documents(spark, ["ab"]), F.lit(False)).collect()
    assert (row.n_known, row.train_tokens) == (0, 0) and abs(row.score + 4 * math.log10(256) + math.log10(2)) < 1e-5


def test_held_out_texts_are_coded_better_than_by_single_words(spark, sf001):
    rows = [r for r in language_model_scores(spark, sf001).collect() if r.held_out]
    assert sum(r.score for r in rows) > 0.95 * sum(r.base_score for r in rows)


def test_contexts_run_on_into_the_words_before():
    signs, _, ends = spell(Words(np.frombuffer(b"ab  cdab", dtype=np.uint8), np.array([0, 6, 8])))
    spelled = [g.to_bytes(7, "big") for g in contexts(signs, ends).tolist()]
    assert spelled == [b" \0\0\0\0\0a", b"a \0\0\0\0b", b"ba \0\0\0 ", b" ba \0\0c", b"c ba \0d", b"dc ba  ", b" dc ba\n",
                       b" \0\0\0\0\0a", b"a \0\0\0\0b", b"ba \0\0\0 ", b" ba \0\0\n"]


def test_word_order_counts_in_texts_that_are_no_copies(spark):
    # made-up sentences: a colour always comes before its thing
    rng, pairs = random.Random(4), ["red fox", "blue sky", "grey owl", "pink pig", "gold ore", "dark ink"]
    texts = [" ".join(rng.choice(pairs) for _ in range(12)) for _ in range(300)]
    shuffled = [" ".join(rng.sample(t.split(), 24)) for t in texts[:30]]
    rows = score_texts(documents(spark, texts + shuffled), F.col("doc_id").between(30, 299)).collect()
    score = {r.doc_id: r.score for r in rows}
    assert all(score[i] > score[300 + i] + 5 for i in range(30))
