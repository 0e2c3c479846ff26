import itertools
import random

from farelake.llm.filter_audit import audit_filter_orders, failed_filters
from farelake.llm.jobs import filter_interactions

from .helpers import documents, words


def one_by_one(rows, filters):
    """Runs every order over all documents, one filter after the other."""
    out, by_filter = {}, {}
    for part in {r["part"] or "" for r in rows}:
        mine = [r for r in rows if (r["part"] or "") == part]
        for order in itertools.permutations(filters):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[name]]
                redundant = sum(bool(r[name]) for r in mine) - len(gone)
                unique = sum(bool(r[name]) and not any(r[f] for f in filters if f != name) for r in mine)
                left = [r for r in left if not r[name]]
                out[part, "".join(order), step] = (len(left), len(gone), redundant, unique, sum(bool(r["good"]) for r in gone))
                by_filter[part, name] = by_filter.get((part, name), 0) + len(gone)
    return {key: (*v, by_filter[key[0], key[1][key[2] - 1]]) for key, v in out.items()}


def test_every_order_equals_running_the_filters(spark):
    rng = random.Random(5)
    rows = [{"part": rng.choice(["a", "b", None, ""]), "A": rng.random() < 0.3, "B": rng.choice([True, False, None]),
             "C": rng.random() < 0.1, "good": rng.choice([True, False, None])} for _ in range(200)]
    table = spark.createDataFrame(rows, "part string, A boolean, B boolean, C boolean, good boolean")
    found = audit_filter_orders(table, ["A", "B", "C"], lost=["good"]).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == one_by_one(rows, "ABC")
    assert len(found) == 3 * 6 * 3
    assert audit_filter_orders(table.limit(0), ["A", "B"]).count() == 0


def by_hand(text, doc_id, smaller):
    w = words(text)
    return (len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            any(c in "#$%&*|" for c in text), text in smaller)


def test_filters_on_texts(spark):
    long = " ".join(f"w{i}" for i in range(300))
    texts = [(5, long), (3, long), (9, long), (1, None), (2, ""), (4, "x " * 250), (6, long.upper()), (7, long + " |"), (8, "É é" * 90),
             (10, " ".join(f"w{i}" for i in range(400_000))), (11, "Ab" + "c" * 98), (12, "A" * 2 + "c" * 98), (13, "AAA" + "c" * 97)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(5, 1, 0), (5, None, None), (9, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = failed_filters(docs.withColumn("source", docs.doc_id.cast("string")), labels).collect()
    texts = {i: t or "" for i, t in texts}
    assert len(found) == len(texts)
    for r in found:
        i = int(r.part)
        assert (r.A, r.B, r.C, r.D, r.E) == by_hand(texts[i], i, {t for j, t in texts.items() if j < i}), i
        assert (bool(r.good_lost), bool(r.toxic_lost)) == (i == 5, i == 9)


def test_documents_without_id_and_whole_job(spark, scratch):
    docs = documents(spark, [(None, "a"), (None, "a"), (1, "a"), (1, "a"), (2, "a")]).selectExpr("*", "1 as digest", "2 as n")
    labels = spark.createDataFrame([(2, 1, 1)], "doc_id long, quality int, toxic int")
    assert [r.E for r in failed_filters(docs, labels).orderBy("E").collect()] == [False] * 4 + [True]
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    rows = filter_interactions(spark, scratch).collect()
    assert len(rows) == 120 * 5 * len({r.source for r in docs.collect()})
    assert rows[0].asDict().keys() >= {"part", "filter_order", "step", "kept", "shapley", "good_lost", "toxic_lost"}
