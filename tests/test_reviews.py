import os

import pytest
from pyspark.sql import functions as F

from campanile.plans import features, reviews, reviews_sql as S
from tests.oracle import check_against_sql

JOBS = [
    ("load_reviews", reviews.run_load_reviews, S.LOAD_REVIEWS_SQL),
    ("review_missing_profile", reviews.run_review_missing_profile, S.REVIEW_MISSING_PROFILE_SQL),
    ("review_table_shape", reviews.run_review_table_shape, S.REVIEW_TABLE_SHAPE_SQL),
    ("reviews_per_product", reviews.run_reviews_per_product, S.REVIEWS_PER_PRODUCT_SQL),
    ("clean_review_text", reviews.run_clean_review_text, S.CLEAN_REVIEW_TEXT_SQL),
    ("remove_stop_words", reviews.run_remove_stop_words, S.REMOVE_STOP_WORDS_SQL),
    ("longest_review_per_product", reviews.run_longest_review_per_product, S.LONGEST_REVIEW_PER_PRODUCT_SQL),
    ("lemmatize_reviews", reviews.run_lemmatize_reviews, S.LEMMATIZE_REVIEWS_SQL),
    ("prepare_corpus", reviews.run_prepare_corpus, S.PREPARE_CORPUS_SQL),
    ("review_sentiment", reviews.run_review_sentiment, S.REVIEW_SENTIMENT_SQL),
    ("tfidf_features", features.run_tfidf_features, S.TFIDF_FEATURES_SQL),
    ("split_dataset", features.run_split_dataset, S.SPLIT_DATASET_SQL),
    ("build_vocabulary", features.run_build_vocabulary, S.BUILD_VOCABULARY_SQL),
    ("encode_sequences", features.run_encode_sequences, S.ENCODE_SEQUENCES_SQL),
    ("pad_sequences", features.run_pad_sequences, S.PAD_SEQUENCES_SQL),
    ("sequence_length_histogram", features.run_sequence_length_histogram, S.SEQUENCE_LENGTH_HISTOGRAM_SQL),
    ("load_word_vectors", features.run_load_word_vectors, S.LOAD_WORD_VECTORS_SQL),
    ("vector_moments", features.run_vector_moments, S.VECTOR_MOMENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    base = os.path.join(data_root, folder)
    check_against_sql(job(spark, base), sql, base, digits=5)


def _words(spark):
    rows = [("contraction", "he's", None, "he is"), ("contraction", "don't", None, "do not"),
            ("stop_word", "the", None, None), ("stop_word", "a", None, None),
            ("tag", "cars", None, "NNS"), ("tag", "running", None, "VBG"), ("tag", "running", None, "NN"),
            ("tag", "quickly", None, "RB"), ("lemma", "cars", "n", "car"), ("lemma", "running", "n", "running"),
            ("lemma", "running", "v", "run"), ("lemma", "quickly", "r", "quick"), ("lemma", "quickly", "r", "aquick")]
    return spark.createDataFrame(rows, "list_name string, word string, pos string, value string")


def test_cleaning_rules(spark):
    words = _words(spark)
    # Review texts made up for the test.
    docs = spark.createDataFrame([
        ("p", 0, "he's sure she's in"),
        ("p", 0, "a <u+1f600> b <ul> c"),
        ("p", 0, "See http://x.y/z?q=1 NOW!!  Café ok"),
        ("p", 0, "   "),
    ], "asin string, label int, review_text string")
    got = [r.clean_text for r in reviews.clean_review_text(docs, words).collect()]
    assert got == ["he is sure she is in", "a b c", "see now caf ok", ""]


def test_stop_words_keep_order_and_repeats(spark):
    words = _words(spark)
    docs = spark.createDataFrame([("p", 0, "the cat the dog a cat"), ("q", 1, "the a"), ("r", 2, "")],
                                 "asin string, label int, clean_text string")
    got = [(r.text, r.length) for r in reviews.remove_stop_words(docs, words).collect()]
    assert got == [("cat dog cat", 11), ("", 0), ("", 0)]


def test_longest_ties(spark):
    docs = spark.createDataFrame([("p", 2, "bb", 2), ("p", 1, "aa", 2), ("p", 0, "a", 1), ("q", 3, "", 0)],
                                 "asin string, label int, text string, length int")
    got = sorted(tuple(r) for r in reviews.longest_review_per_product(docs).collect())
    assert got == [("p", 1, "aa", 2), ("q", 3, "", 0)]


def test_lemmas_by_smallest_tag_and_lemma(spark):
    words = _words(spark)
    docs = spark.createDataFrame([("p", 0, "cars running quickly dog cars")], "asin string, label int, text string")
    # 'running' takes its smallest tag NN, so the noun lemma applies.
    assert reviews.lemmatize_reviews(docs, words).first().text == "car running aquick dog car"


def test_tfidf_example(spark):
    docs = spark.createDataFrame([("d1", "aa bb"), ("d2", "aa")], "doc_id string, text string")
    got = {(r.doc_id, r.term): r.weight for r in features.tfidf_features(docs).collect()}
    assert got[("d1", "aa")] == pytest.approx(0.5797, abs=1e-4)
    assert got[("d1", "bb")] == pytest.approx(0.8148, abs=1e-4)
    assert got[("d2", "aa")] == pytest.approx(1.0)


def test_padding_examples(spark):
    seqs = spark.createDataFrame([("a", [1, 2]), ("b", [1, 2, 3, 4]), ("c", [])], "doc_id string, ids array<int>")
    got = {r.doc_id: r.padded for r in features.pad_sequences(seqs, 3).collect()}
    assert got == {"a": [0, 1, 2], "b": [2, 3, 4], "c": [0, 0, 0]}


def test_histogram_edges(spark):
    seqs = spark.createDataFrame([(str(n), n) for n in (0, 10, 399, 400, 401)], "doc_id string, length int")
    got = {r.bin: r.documents for r in features.sequence_length_histogram(seqs).collect()}
    assert len(got) == 40 and got[0] == 1 and got[1] == 1 and got[39] == 2 and sum(got.values()) == 4


def test_split_is_stable_and_sized(spark, data_root):
    docs = spark.range(20000).select(F.concat(F.lit("doc"), F.col("id").cast("string")).alias("doc_id"))
    a = features.split_dataset(docs)
    b = features.split_dataset(docs.repartition(7))
    assert a.exceptAll(b).count() == 0
    shares = {r.split: r["count"] / 20000 for r in a.groupBy("split").count().collect()}
    assert abs(shares["test"] - 0.2) < 0.01 and abs(shares["validation"] - 0.08) < 0.01
    assert abs(shares["train"] - 0.72) < 0.01


def test_embedding_table_laws(spark, sf001):
    cf = features.CorpusFeatures(spark, sf001)
    table = cf.embeddings()
    rows = {r.id: r for r in table.collect()}
    assert sorted(rows) == list(range(features.NUM_WORDS))
    assert rows[0].word is None and rows[0].pretrained is False and set(rows[0].vector) == {0.0}
    vectors = {r.word: r.vector for r in cf.vectors().collect()}
    vocab = {r.id: r.word for r in cf.vocabulary().collect()}
    for i, r in rows.items():
        assert len(r.vector) == 50
        if i in vocab and vocab[i] in vectors:
            assert r.pretrained and r.word == vocab[i] and list(r.vector) == list(vectors[vocab[i]])
        elif i > 0:
            assert not r.pretrained
    again = {r.id: r.vector for r in features.CorpusFeatures(spark, sf001).embeddings().repartition(3).collect()}
    assert all(list(again[i]) == list(rows[i].vector) for i in rows)
    draws = [v for r in rows.values() if not r.pretrained and r.id > 0 for v in r.vector]
    m = cf.vectors().select(F.explode("vector").alias("v")).agg(F.avg("v"), F.stddev_pop("v")).first()
    mean = sum(draws) / len(draws)
    std = (sum((x - mean) ** 2 for x in draws) / len(draws)) ** 0.5
    assert abs(mean - m[0]) < 0.05 and abs(std - m[1]) / m[1] < 0.1


def test_pooling_matches_python(spark, sf001):
    cf = features.CorpusFeatures(spark, sf001)
    table = {r.id: r.vector for r in cf.embeddings().collect()}
    padded = {r.doc_id: r.padded for r in cf.padded().collect()}
    pooled = {r.doc_id: r.features for r in cf.pooled().collect()}
    assert pooled.keys() == padded.keys()
    for doc, ids in padded.items():
        vs = [table[i] for i in ids if i != 0]
        if not vs:
            assert pooled[doc] == [0.0] * 100
            continue
        mean = [sum(v[d] for v in vs) / len(vs) for d in range(50)]
        mx = [max(v[d] for v in vs) for d in range(50)]
        assert pooled[doc] == pytest.approx(mean + mx, rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("limit", [0, features.MAX_LITERAL_TABLE_VALUES])
def test_pooling_paths_on_odd_rows(spark, limit):
    # Made-up table: id 3 has a NULL component, id 5 is not in the table, id 0 is padding.
    table = spark.createDataFrame([(1, [1.0, -2.0]), (2, [3.0, 4.0]), (3, [None, 0.5])],
                                  "id int, vector array<float>")
    padded = spark.createDataFrame([("a", [0, 1, 2, 2]), ("b", [0, 0, 5]), ("c", [3, 1]), ("d", [])],
                                   "doc_id string, padded array<int>")
    got = {r.doc_id: r.features for r in
           features.pool_embeddings(padded, table, 2, max_literal_values=limit).collect()}
    assert got["a"] == pytest.approx([7.0 / 3, 2.0, 3.0, 4.0])
    assert got["b"] == [0.0, 0.0, 0.0, 0.0]
    assert got["c"][0] is None and got["c"][1:] == pytest.approx([-0.75, 1.0, 0.5])
    assert got["d"] == [0.0, 0.0, 0.0, 0.0]


def test_dense_features_fill_missing_indices_with_zero(spark):
    weights = spark.createDataFrame([("a", 0, 1.0), ("a", 2, 3.0), ("b", 3, 2.0)],
                                    "doc_id string, index int, weight double")
    got = {r.doc_id: r.features for r in features.dense_features(weights, 4).collect()}
    assert got == {"a": [1.0, 0.0, 3.0, 0.0], "b": [0.0, 0.0, 0.0, 2.0]}
