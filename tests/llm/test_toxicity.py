import os

from pyspark.sql import functions as F

from farelake.llm.jobs import toxicity_scores
from farelake.llm.toxicity import learn_toxicity, score_toxicity

from .helpers import data_root, documents, made_up_texts


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    rows = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    found = [r for r in rows if r.predicted]
    right = sum(r.toxic for r in found)
    assert right >= 0.95 * len(found) and right >= 0.9 * sum(r.toxic for r in rows)


def test_odd_rows(spark):
    docs = documents(spark, made_up_texts(2) + [(None, None), (1, "you idiot, a pathetic loser"), (1, "you idiot, a pathetic loser")])
    docs = docs.selectExpr("*", "1 as id", "'x' as label")
    for labels in ([(1, None), (None, 1)], [(2, 1), (2, 0), (3, 0)]):
        model = learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic long"))
        rows = score_toxicity(docs, model).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
        empty = score_toxicity(documents(spark, [None, ""]), model).agg(F.max("score")).first()[0]
        assert empty < 0.5 < max(r.score for r in rows)
    assert score_toxicity(documents(spark, []), model).count() == 0
