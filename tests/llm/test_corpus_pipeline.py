import os

import corpus_pipeline
from farelake.llm.jobs import read_table, tokenizer_file
from farelake.session import materialize

from .helpers import documents, made_up_texts


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    given, clean = docs, {r.doc_id for r in read_table(spark, sf001, "labels").where("quality = 1").collect()}
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        out = materialize(stage(spark, docs, sf001), "stage")
        counts.append(out.count())
        if name != "tokens":
            assert out.schema == given.schema, name
        if name == "quality rules":
            long = {r.doc_id for r in given.collect() if len((r.text or "").split()) >= 50}
            kept = {r.doc_id for r in out.collect()}
            assert len((clean & long) - kept) <= 0.01 * len(clean & long)
        docs = out
    assert counts[0] < given.count() and counts[2] < counts[1] == counts[0] and counts[4] == counts[3] == counts[2]
    assert docs.columns == [*given.columns, "position", "token_ids"]


def test_stages_accept_odd_rows(spark, odd_dir):
    rows = documents(spark, made_up_texts(7) + [(None, None), (None, "a b c d e f"), (3, "x"), (3, "x")])
    rows = rows.selectExpr("*", "1 as row", "'k' as key", "2 as id", "3 as words")
    for docs in (materialize(rows, "stage"), materialize(rows.limit(0), "stage")):
        for name, stage in corpus_pipeline.STAGES:
            docs = materialize(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == [*rows.columns, "position", "token_ids"]


def test_tokens_keep_the_mixed_order(spark, odd_dir):
    # later files are larger, so they are read first
    rows = documents(spark, ["word " * (1 + i) for i in range(600)]).repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id")
    mixed = materialize(rows, "stage")
    out = materialize(corpus_pipeline.tokenize(spark, mixed, odd_dir), "stage")
    assert [r.doc_id for r in out.orderBy("position").collect()] == list(range(600))
    assert out.select("position").distinct().count() == 600


def test_a_task_encodes_or_decodes(spark, odd_dir):
    out = corpus_pipeline.tokenize(spark, materialize(documents(spark, ["one two", None]), "stage"), odd_dir)
    assert out._jdf.queryExecution().sparkPlan().toString().count("MapInArrow") == 1


def test_taken_names_and_decoded_texts(spark, odd_dir):
    rows = documents(spark, ["one two", "naïve 漢字", "three"]).selectExpr("*", "1 as position", "'x' as token_ids", "2 as decoded")
    out = corpus_pipeline.tokenize(spark, materialize(rows, "stage"), odd_dir)
    assert out.columns == [*rows.columns, "position_", "token_ids_"]
    assert {r.text for r in out.collect()} == {"one two", "naïve 漢字", "three"} and all(r.token_ids_ for r in out.collect())


def test_documents_without_words_are_not_encoded(spark, odd_dir):
    text = "\n".join(" ".join(f"w{i}x{j}" for i in range(12)) for j in range(9))
    docs = materialize(documents(spark, [text, text, text + "\nmore words of its own here"]), "stage")
    left = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_lines(spark, docs, odd_dir), odd_dir)
    assert sorted(r.doc_id for r in left.collect()) == [0, 2]


def test_vocabulary_comes_from_the_environment():
    assert os.path.dirname(tokenizer_file()) == os.environ["TOKENIZER_DIR"].rstrip("/")
