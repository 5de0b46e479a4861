import datetime as dt

import pytest

from campanile.plans import posts, reviews, schedule
from campanile.sources.pages import parse_elements
from campanile.sources.tables import materialize


@pytest.fixture()
def rome(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_times_do_not_follow_the_session_zone(rome):
    # The second time falls in the hour that clocks in Rome skip.
    rows = [(1, "2024-02-05 20:00:00"), (2, "2024-03-31T02:30:00Z"), (3, "2024-03-31 02:30"), (4, None)]
    got = posts.localize_posts(rome.createDataFrame(rows, "msg_offset long, created_at string"))
    found = got.selectExpr("msg_offset", "unix_seconds(created_utc)", "created_local", "error").collect()
    assert [tuple(r) for r in found] == [
        (1, 1707163200, dt.datetime(2024, 2, 5, 21), None), (2, 1711852200, dt.datetime(2024, 3, 31, 3, 30), None),
        (3, None, None, "bad_format"), (4, None, None, "missing")]
    gate = rome.createDataFrame([("Quiz", dt.datetime(2024, 2, 5, 21, 15))], "programme string, start timestamp_ntz")
    messages = rome.createDataFrame([(1, "quiz", "2024-02-05 20:00:00"), (2, "quiz", "2024-02-05 19:59:59")],
                                    "msg_offset long, programme string, created_at string")
    assert [r.msg_offset for r in schedule.capture_gate(messages, gate).collect()] == [1]


def test_elements_keep_the_blocks_inside_them():
    html = ('<ul><li><div class="t"><p>20</p>:30</div><li><div class="t">a<ul><li>b<li>c</ul>d<br>e</div>'
            '<li><div class="t">unclosed</ul>after')
    assert [t for _, _, t in parse_elements(html, [("div", "t")])] == ["20:30", "abcde", "unclosed"]


def test_partition_values_keep_their_type(spark, tmp_out):
    table = materialize(spark.createDataFrame([(1, "0100")], "id int, programme string"), f"{tmp_out}/t", ["programme"])
    assert [tuple(r) for r in table.select("id", "programme").collect()] == [(1, "0100")]


def test_corpus_stages_are_counted(spark, sf0001, tmp_out):
    written = reviews.run_prepare_corpus(spark, sf0001, f"{tmp_out}/corpus")
    counts = dict(map(tuple, spark.read.parquet(f"{tmp_out}/corpus/stage_counts").collect()))
    loaded = reviews.run_load_reviews(spark, sf0001, f"{tmp_out}/reviews").count()
    assert counts == {"load": loaded, "clean": loaded, "stop_words": loaded,
                      "longest_per_product": written.count(), "lemmatize": written.count()}
