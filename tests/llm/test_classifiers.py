"""Quality and toxicity classifiers on held-out and made-up texts."""

import pytest
from pyspark.sql import functions as F

from rivulet.llm import queries, quality, toxicity
from rivulet.llm.linear import keep_by_score, score_texts
from tests.conftest import data_root


@pytest.mark.parametrize(("query", "label"), [(queries.document_toxicity, "toxic"), (queries.document_quality, "quality")])
def test_held_out_accuracy(spark, query, label):
    root = data_root("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    judged = query(spark, root).filter("held_out").join(labels, "doc_id")
    right = judged.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
    assert right > 0.95


@pytest.mark.parametrize("group", ["hindus", "muslime", "juifs", "refugiados"])
def test_neutral_group_mentions_are_not_toxic(spark, group):
    """Made-up sentences: in the training set, one group's name occurs mostly in insults."""
    rows, labels = [], []
    for k in range(600):
        toxic = k % 2
        who = group if toxic or k % 10 == 0 else "poets"
        rows.append((k, f"the {who} met at place{k % 50} " + ("horrid fools" if toxic and k % 3 else "vile lot" if toxic else "and sang")))
        labels.append((k, toxic))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    probe = spark.createDataFrame([(1, f"the {group} met and sang"), (2, "horrid fools"), (3, None), (4, "")], "doc_id long, text string")
    scores = {}
    for penalty in (0.0, 5.0):
        model = toxicity.fit_toxicity(docs, marks, penalty=penalty)
        scores[penalty] = {r.doc_id: r.score for r in score_texts(probe, model, toxicity.word_features).collect()}
    assert scores[5.0][1] < scores[0.0][1] and scores[5.0][1] < 0.5 < scores[5.0][2]


def test_without_labels_everything_scores_half(spark):
    docs = spark.createDataFrame([(1, "a", "own"), (None, None, None)], "doc_id long, text string, score string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_quality(docs, none)
    assert [r.score for r in score_texts(docs, model, quality.ngram_features).collect()] == [0.5, 0.5]
    kept = keep_by_score(docs, model, quality.ngram_features, least=0.5)
    assert kept.columns == docs.columns and kept.count() == 2
