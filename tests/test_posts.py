import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from campanile.functions import numeric as N
from campanile.functions import text as T
from campanile.plans import posts, posts_sql
from tests.oracle import check_against_sql

JOBS = [
    ("localize_posts", posts.run_localize_posts, posts_sql.LOCALIZE_POSTS_SQL),
    ("post_rejects", posts.run_post_rejects, posts_sql.POST_REJECTS_SQL),
    ("purge_before_cutoff", posts.run_purge_before_cutoff, posts_sql.PURGE_BEFORE_CUTOFF_SQL),
    ("dedup_posts", posts.run_dedup_posts, posts_sql.DEDUP_POSTS_SQL),
    ("duplicate_post_groups", posts.run_duplicate_post_groups, posts_sql.DUPLICATE_POST_GROUPS_SQL),
    ("stored_posts", posts.run_stored_posts, posts_sql.STORED_POSTS_SQL),
    ("stream_track", posts.run_stream_track, posts_sql.STREAM_TRACK_SQL),
    ("listed_mentions", posts.run_listed_mentions, posts_sql.LISTED_MENTIONS_SQL),
    ("mentions_per_person", posts.run_mentions_per_person, posts_sql.MENTIONS_PER_PERSON_SQL),
    ("post_sentiment", posts.run_post_sentiment, posts_sql.POST_SENTIMENT_SQL),
    ("audience_slot_medians", posts.run_audience_slot_medians, posts_sql.AUDIENCE_SLOT_MEDIANS_SQL),
    ("audience_vs_posts", posts.run_audience_vs_posts, posts_sql.AUDIENCE_VS_POSTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    base = os.path.join(data_root, folder)
    check_against_sql(job(spark, base), sql, base)


def test_name_functions(spark):
    df = spark.createDataFrame([("ada d'ORO-neri",), ("\t Mario Rossi  ",), ("a😀b中c🥰",)], "s string")
    got = df.select(T.capitalize(F.col("s")), T.title_case(F.col("s")), T.lower_strip(F.col("s")),
                    T.strip_emoji(F.col("s"))).collect()
    assert got[0][0] == "Ada d'oro-neri" and got[0][1] == "Ada D'Oro-Neri"
    assert got[1][2] == "mario rossi"
    assert got[2][3] == "abc🥰"  # the CJK character sits inside a removed range


def test_row_median(spark):
    df = spark.createDataFrame([(1.0, None, 4.0, None), (3.0, float("nan"), 1.0, 2.0), (None, None, None, None)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(N.row_median(["a", "b", "c", "d"])).collect()]
    assert got == [2.5, 2.0, None]


def test_midnight_rolls_over(spark):
    msgs = spark.createDataFrame([(1, "2024-01-01 23:30:00"), (2, "2024-01-01T10:00:00Z"), (3, "01/01/2024 10.00"),
                                  (4, None)], "msg_offset bigint, created_at string")
    got = {r.msg_offset: (r.created_local, r.error) for r in posts.localize_posts(msgs).collect()}
    assert got[1] == (dt.datetime(2024, 1, 2, 0, 30), None)
    assert got[2] == (dt.datetime(2024, 1, 1, 11, 0), None)
    assert got[3] == (None, "bad_format") and got[4] == (None, "missing")


def test_purge_keeps_unknown_times(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 2, 9, 23, 0)), (2, dt.datetime(2024, 2, 10)),
                                (3, dt.datetime(2024, 2, 10, 0, 0, 1)), (4, None)],
                               "msg_offset bigint, created_local timestamp_ntz")
    got = sorted(r.msg_offset for r in posts.purge_through(df, "created_local", posts.CUTOFF).collect())
    assert got == [3, 4]


def test_whole_word_tracking(spark):
    df = spark.createDataFrame([(1, 1, "#SalottoVerde!", "it", "p"), (2, 1, "xsalottoverde", "it", "p"),
                                (3, 1, "salottoverde", "en", "p"), (4, 1, None, "it", "p"),
                                (5, 1, "ciao salottoverde2", "it", "p"), (6, 1, "é salottoverde", None, "p")],
                               "msg_offset bigint, user_id bigint, text string, lang string, programme string")
    got = [r.msg_offset for r in posts.stream_track(df, ["salottoverde"]).collect()]
    assert got == [1]


@pytest.mark.parametrize("limit", [0, None])
def test_phrase_index_equals_a_pattern(spark, monkeypatch, limit):
    from campanile.operators import lookup
    if limit is not None:
        monkeypatch.setattr(lookup, "MAX_LITERAL_ENTRIES", limit)
    # Made-up keywords and texts, with marks, other alphabets and letters that differ only by case.
    keywords = ["salotto verde", "c++", "#quiz", "++", "🙂", "straße", "İstanbul", r"a\Eb", "il", "kelvin", "οδοσ", "su", "ß", "3.5", " x"]
    parts = ["Salotto", "salotto", " ", " ", "VERDE", "verdi", "c", "C", "+", "+", "#", "quiz", "QUIZ", "🙂", "Straße", "STRAẞE", "istanbul",
             "İSTANBUL", r"a\Eb", "il", "IL", "\u212aelvin", "ß", "ẞ", "3.5", "13.5", ".", "x", "é", "\n", "\u0307", "ΟΔΟΣ", "οδος", "\u017fu"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 7))) for _ in range(3000)] + ["salotto verde"]
    df = spark.createDataFrame([(i, 1, t, "it", "p") for i, t in enumerate(texts)],
                               "msg_offset bigint, user_id bigint, text string, lang string, programme string")
    quoted = "|".join(r"\Q" + k.replace(r"\E", r"\E\\E\Q") + r"\E" for k in keywords)
    expected = df.where(F.col("text").rlike(r"(?iu)(?<![\p{L}\p{N}])(?:" + quoted + r")(?![\p{L}\p{N}])"))
    got = posts.stream_track(df, keywords)
    assert expected.count() > 500
    assert [(r.text) for r in expected.exceptAll(got).collect()] == [] and got.exceptAll(expected).count() == 0


def test_fifty_thousand_keywords(spark):
    keywords = spark.range(50_000).select(F.concat(F.lit("il programma "), "id").alias("word"))
    df = spark.createDataFrame([(1, 1, "ecco Il Programma 49999!", "it", "p"), (2, 1, "il programma 50000", "it", "p")],
                               "msg_offset bigint, user_id bigint, text string, lang string, programme string")
    assert [r.msg_offset for r in posts.stream_track(df, keywords).collect()] == [1]


def test_deletions_account_for_every_message(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    deleted = posts.run_post_deletions(spark, folder, str(tmp_path))
    parts = [deleted.select("msg_offset"), posts.run_post_rejects(spark, folder).select("msg_offset"),
             posts.run_stored_posts(spark, folder).select(F.col("post_id").alias("msg_offset"))]
    messages = spark.read.parquet(f"{folder}/post_messages.parquet").select("msg_offset")
    assert parts[0].union(parts[1]).union(parts[2]).exceptAll(messages).count() == 0
    assert sum(p.count() for p in parts) == messages.count() and {r.reason for r in deleted.collect()} == {"repeat", "old"}
    assert spark.read.parquet(str(tmp_path / "posts")).count() == parts[2].count()


def test_deletion_reasons(spark):
    day = lambda d: dt.datetime(2024, 2, d)
    # Made-up posts: a repeat of an old post is a repeat, and the old one goes too.
    store = spark.createDataFrame([(1, 1, "a", day(9)), (2, 1, "a", day(9)), (3, 1, "A", day(11)), (4, 2, "a", day(10)), (5, 1, "A", day(12))],
                                  "msg_offset bigint, user_id bigint, text string, created_local timestamp_ntz")
    assert sorted(tuple(r) for r in posts.post_deletions(store).collect()) == [
        (1, "old", None), (2, "repeat", 1), (4, "old", None), (5, "repeat", 3)]


def test_sentiment_negation(spark):
    from campanile.operators.sentiment import lexicon_map, sentiment_score
    lex = lexicon_map(spark.createDataFrame([("good", 2.0)], "word string, score double"))
    df = spark.createDataFrame([("good",), ("not good",), ("",), (None,), ("Good good",)], "t string")
    got = [r[0] for r in df.select(sentiment_score(F.col("t"), lex)).collect()]
    assert got[0] == pytest.approx(2 / (4 + 15) ** 0.5)
    assert got[1] == pytest.approx(-1.48 / (1.48 ** 2 + 15) ** 0.5)
    assert got[2] == 0.0 and got[3] == 0.0
    assert got[4] == pytest.approx(4 / (16 + 15) ** 0.5)


def test_sentiment_join_path_agrees(spark, sf001):
    from campanile.operators.sentiment import (lexicon_from_word_lists, lexicon_map, sentiment_score,
                                               with_sentiment)
    wl = spark.read.parquet(f"{sf001}/word_lists.parquet")
    msgs = spark.read.parquet(f"{sf001}/post_messages.parquet").select("msg_offset", "text")
    lexicon = lexicon_from_word_lists(wl)
    a = {r.msg_offset: r.s for r in msgs.select("msg_offset", sentiment_score(F.col("text"), lexicon_map(lexicon)).alias("s")).collect()}
    b = {r.msg_offset: r.sentiment for r in with_sentiment(msgs, "text", lexicon, max_entries=0).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k]) for k in a)
