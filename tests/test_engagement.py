import datetime as dt

import pytest

from campanile.plans.engagement import airing_engagement, audience_post_correlation, run_audience_post_correlation

T = dt.datetime


def test_posts_go_to_the_latest_airing_that_had_begun(spark):
    # Made-up listings, posts and ratings.
    schedule = spark.createDataFrame(
        [("Quiz Uno", T(2024, 2, 5, 20)), ("Quiz Uno", T(2024, 2, 5, 20)), ("Quiz Uno", T(2024, 2, 6, 20)),
         ("Quiz Uno", T(2024, 2, 7, 20)), ("Quiz Uno", None)], "programme string, start timestamp_ntz")
    posts = [(1, 10, T(2024, 2, 5, 19, 44), "bello"),   # before the first capture
             (2, 10, T(2024, 2, 5, 19, 45), "bello"), (3, 10, T(2024, 2, 6, 3), "boh"),
             (3, 10, T(2024, 2, 6, 3), "boh"),          # a second mention of the same post
             (4, 11, T(2024, 2, 6, 19, 44), "brutto"), (5, 12, T(2024, 2, 6, 21), "bello")]
    mentions = spark.createDataFrame([(*p, "quiz uno") for p in posts],
                                     "post_id long, user_id long, created_local timestamp_ntz, text string, programme string")
    words = spark.createDataFrame([("valence", "bello", None, None, 1.0), ("valence", "brutto", None, None, -1.0)],
                                  "list_name string, word string, value string, pos string, score double")
    day = ("QUIZ UNO",)
    audience = spark.createDataFrame(
        [(*day, dt.date(2024, 2, d), *[float(d)] * 8) for d in (5, 6, 6, 7)] + [("Altro", dt.date(2024, 2, 5), *[1.0] * 8)],
        "programme_name string, air_date date, shr_1 double, shr_2 double, shr_3 double, shr_4 double, "
        "amr_1 double, amr_2 double, amr_3 double, amr_4 double")
    rows = sorted((r.start.day, r.posts, r.authors, r.median_amr, r.mean_sentiment is None)
                  for r in airing_engagement(schedule, audience, mentions, words).collect())
    assert rows == [(5, 3, 2, 5.0, False), (6, 1, 1, 6.0, False), (6, 1, 1, 6.0, False), (7, 0, 0, 7.0, True)]


def test_correlations_of_worked_airings(spark):
    nan, inf = float("nan"), float("inf")
    # Made-up airings: Uno rises with its share, Due has one usable row, Tre never varies.
    rows = [("Uno", 1, 2.0, 5.0), ("Uno", 2, 4.0, 4.0), ("Uno", 3, 6.0, 3.0), ("Uno", 9, nan, None), ("Due", 5, 1.0, 1.0),
            ("Due", 6, None, inf), ("Tre", 2, 1.0, 0.1), ("Tre", 2, 3.0, 0.1)]
    df = spark.createDataFrame(rows, "programme string, posts long, median_shr double, median_amr double")
    got = {r.programme: (r.airings, r.shr_correlation, r.amr_correlation) for r in audience_post_correlation(df).collect()}
    assert got["Uno"] == (4, pytest.approx(1), pytest.approx(-1)) and got["Due"] == (2, None, None) and got["Tre"] == (2, None, None)
    assert got["all"][0] == 8 and -1 <= got["all"][1] <= 1
    assert [tuple(r) for r in audience_post_correlation(df.limit(0)).collect()] == [("all", 0, None, None)]


def test_reports_are_exported_with_a_header(spark, sf0001, tmp_path):
    for _ in range(2):  # the second run replaces the files of the first
        found = run_audience_post_correlation(spark, sf0001, str(tmp_path)).collect()
    airings = spark.read.option("header", True).csv(str(tmp_path / "airings_csv"))
    assert airings.columns[:4] == ["programme", "air_date", "start", "posts"]
    assert airings.count() == next(r.airings for r in found if r.programme == "all")
    assert spark.read.option("header", True).csv(str(tmp_path / "correlations_csv")).count() == len(found)
