"""Dictionaries of any size give the same results as those that travel in the plan."""

import pytest
from pyspark.sql import functions as F

from campanile.operators import lookup
from campanile.plans import features, posts, reviews

JOBS = {
    "clean_review_text": reviews.run_clean_review_text,
    "remove_stop_words": reviews.run_remove_stop_words,
    "lemmatize_reviews": reviews.run_lemmatize_reviews,
    "prepare_corpus": reviews.run_prepare_corpus,
    "review_sentiment": reviews.run_review_sentiment,
    "post_sentiment": posts.run_post_sentiment,
    "encode_sequences": features.run_encode_sequences,
}


def _rows(df):
    return sorted(repr([round(v, 9) if isinstance(v, float) else v for v in row]) for row in df.collect())


@pytest.mark.parametrize("name", JOBS)
def test_joined_dictionaries_give_equal_results(spark, data_root, monkeypatch, name):
    folder = f"{data_root}/odd"
    expected = _rows(JOBS[name](spark, folder))
    monkeypatch.setattr(lookup, "MAX_LITERAL_ENTRIES", 0)
    assert expected and _rows(JOBS[name](spark, folder)) == expected


@pytest.mark.parametrize("limit", [0, 10])
def test_look_up_keeps_every_row(spark, limit):
    # Made-up words; one text repeats, one is missing and one has no listed word.
    docs = spark.createDataFrame([(1, "b a b x"), (2, "b a b x"), (3, None), (4, "x"), (5, "")], "id int, text string")
    table = spark.createDataFrame([("a", 1), ("b", 2)], "word string, n int")
    found, numbers = lookup.look_up(docs, lookup.space_tokens(F.col("text")), table, "word", "n", "int", max_entries=limit)
    got = {r[0]: r[1] for r in found.select("id", F.transform(lookup.space_tokens(F.col("text")), numbers.get)).collect()}
    assert got == {1: [2, 1, 2, None], 2: [2, 1, 2, None], 3: [], 4: [None], 5: []}


def test_a_large_dictionary_stays_in_the_plan(spark):
    table = spark.range(50_000).select(F.concat(F.lit("w'\"\\"), "id").alias("word"), "id")
    docs = table.limit(500)
    found, ids = lookup.look_up(docs, F.array("word"), table, "word", "id", "bigint")
    assert found.where(ids.get(F.col("word")) == F.col("id")).count() == 500
