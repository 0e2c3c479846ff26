import statistics

from farelake.llm.phrase_fingerprint import compare_with_next, cut_phrases, fingerprint_text, likeness

from .helpers import documents, made_up_texts


def test_phrases_spell_the_text_and_are_new():
    text = "abababababacacacéé" * 9
    phrases, rest = cut_phrases(text, set())
    assert "".join(phrases) + rest == text and len(set(phrases)) == len(phrases)
    assert all(p[:-1] in ["", *phrases[:i]] for i, p in enumerate(phrases))


def by_hand(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    out = []
    for i, (doc, text) in enumerate(rows):
        text, following = text or "", rows[(i + 1) % len(rows)][1] or ""
        q = len(text) // 4
        edited = text[: len(text) - q] + following[:q]
        a, b, c = map(fingerprint_text, (text, edited, following))
        out.append((doc, len(text), edited, a, b, likeness(a, b), likeness(a, c)))
    return sorted(out, key=str)


def test_rows_equal_one_pass_in_order(spark):
    for texts in (made_up_texts(3), ["only one text"], [(None, "a null id"), (7, "x" * 40), (3, None), (-4, "b")]):
        rows = [t if isinstance(t, tuple) else (i * 3, t) for i, t in enumerate(texts)]
        got = compare_with_next(documents(spark, rows).selectExpr("*", "1 as part", "2 as borrowed", "3 as `order`")).collect()
        assert sorted(map(tuple, got), key=str) == by_hand(rows)


def test_repeated_rows_and_empty_table(spark):
    got = compare_with_next(documents(spark, [(1, "a b"), (1, "a b"), (2, "c")])).collect()
    assert sorted(r.doc_id for r in got) == [1, 1, 2]
    assert compare_with_next(documents(spark, [])).count() == 0


def test_edited_texts_are_nearer_than_others(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 400")
    rows = compare_with_next(docs).collect()
    # with a quarter replaced, at most three of the five quarters that both texts have are common
    assert 0.5 < statistics.mean(r.near_edited for r in rows) < 0.65
    assert statistics.mean(r.near_edited > r.near_next for r in rows) > 0.97


def test_near_copies_of_short_texts_are_alike():
    text = "The shop opens at nine and closes at six."
    assert likeness(fingerprint_text(text), fingerprint_text(text[:-4] + "ten.")) > 0.6
    assert likeness(fingerprint_text("Sold out"), fingerprint_text("Sold out!")) > 0.6
    assert likeness(fingerprint_text(text), fingerprint_text("0123456789" * 4)) < 0.1


def test_many_parts(spark):
    docs = documents(spark, [f"text number {i}" for i in range(1500)])
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1200")
    try:
        rows = compare_with_next(docs).select("doc_id", "edited_text").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert {r.doc_id: r.edited_text for r in rows} == {
        i: t[:len(t) - len(t) // 4] + "text number"[:len(t) // 4] for i, t in enumerate(f"text number {i}" for i in range(1500))}
