import random
from collections import Counter

from farelake.llm.quality_rules import MEASURES, judge_documents, keep_good_documents, learn_rules, measure

from .helpers import documents, made_up_texts, words


def by_hand(text):
    text = text or ""
    w = words(text)
    triples = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    number = Counter(triples)
    repeated = {j for i, t in enumerate(triples) if number[t] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if words(x)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_measures(spark):
    texts = made_up_texts(2) + ["a b c a b c d", "x x x x", "x x x", "#a|b <c>\n#a|b <c>\n \n \n", "é 漢字 😀 \x0b\x0c B", "a\n\na\n a\na"]
    rows = measure(documents(spark, texts)).select("row.text", *MEASURES).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(r.text), r.text


def labelled(spark):
    """Made-up prose, half of it with signs between its words."""
    rng = random.Random(3)
    texts = []
    for i in range(300):
        w = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(80)]
        texts.append((" # " if i % 4 == 0 else " ").join(w))
    return documents(spark, texts), spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 300)], "doc_id long, quality long")


def test_learned_rules_reject_only_bad_rows(spark):
    docs, labels = labelled(spark)
    rules = learn_rules(measure(docs).select("row.doc_id", *MEASURES), labels)
    assert rules and all(len(r.conditions) <= 3 for r in rules)
    rows = judge_documents(docs, labels).collect()
    assert {r.doc_id for r in rows if not r.kept} == set(range(0, 300, 4))
    assert not any(r.base_failed for r in rows)


def test_null_repeated_and_unlabelled_rows(spark):
    docs = documents(spark, [(1, None), (1, None), (None, "x " * 60), (2, ""), (3, " ".join(map(str, range(60))))])
    docs = docs.selectExpr("*", "1 as n_words", "'x' as row", "2 as words", "3 as measures")
    labels = spark.createDataFrame([(1, None), (2, 0), (None, 1)], "doc_id long, quality long")
    rows = judge_documents(docs, labels).collect()
    assert len(rows) == 5 and [r.doc_id for r in rows if r.kept] == [3]
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [3]
    assert judge_documents(documents(spark, []), labels.limit(0)).count() == 0
