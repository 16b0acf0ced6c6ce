"""Stages of the corpus pipeline on small tables."""

import corpus_pipeline

TEXTS = ["the cat and the dog went out", "кошка и собака вышли из дома", "123 456", None, "the other dog and the cat"]


def kept(spark, languages):
    docs = spark.createDataFrame(list(zip(range(5), TEXTS, languages)), "doc_id long, text string, lang string")
    stage = corpus_pipeline.drop_unreadable(spark, docs, "")
    assert stage.columns == docs.columns
    return sorted(row.doc_id for row in stage.collect())


def test_texts_in_unlabelled_languages_stay(spark):
    assert kept(spark, [None] * 5) == [0, 1, 4]
    assert kept(spark, ["en", None, None, None, "en"]) == [0, 1, 4]
