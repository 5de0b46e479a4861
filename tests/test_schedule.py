import datetime as dt
import os

import pytest

from campanile.plans import schedule, schedule_sql
from campanile.sources.pages import extract_elements, parse_elements
from tests.oracle import check_against_sql


@pytest.mark.parametrize("name,job,sql", [
    ("listing_elements", schedule.run_listing_elements, schedule_sql.LISTING_ELEMENTS_SQL),
    ("programme_schedule", schedule.run_programme_schedule, schedule_sql.PROGRAMME_SCHEDULE_SQL),
], ids=["listing_elements", "programme_schedule"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    base = os.path.join(data_root, folder)
    check_against_sql(job(spark, base), sql, base)


def test_lenient_parsing():
    html = ("<html><head><script>var s='</p><span class=\"t\">no</span>';</script></head><body>"
            "<p>intro <b>bold"
            "<li><span class=\"t\">A &amp; B</span><span class=\"x t\"> two </span>"
            "<li><span class=\"t\">unclosed"
            "<li><div class=\"t\">d1<span>inner</span></div>"
            "<div class=\"t\">open block<li>after</body></html>")
    got = parse_elements(html, [("span", "t"), ("div", "t")])
    assert got == [(0, 0, "A & B"), (0, 1, " two "), (0, 2, "unclosed"),
                   (1, 0, "d1inner"), (1, 1, "open block")]


def test_pairing_stops_at_shortest(spark):
    html = ('<li><span class="programma">A</span><span class="durata">Film (90\')</span><div class="orario">20:00</div>'
            '<li><span class="programma">B</span><span class="durata">Quiz (1h 30\')</span><div class="orario">21:30</div>'
            '<li><span class="programma">C</span><div class="orario">23:00</div>')
    pages = spark.createDataFrame([(1, dt.date(2024, 2, 5), "ch", "u", html)],
                                  "page_id bigint, listing_date date, channel string, url string, html string")
    rows = sorted((r.title, r.type, r.minutes, r.start, r.end) for r in schedule.listing_entries(pages).collect())
    assert rows == [("A", "Film", 90, dt.datetime(2024, 2, 5, 20), dt.datetime(2024, 2, 5, 21, 30)),
                    ("B", "Quiz", 130, dt.datetime(2024, 2, 5, 21, 30), dt.datetime(2024, 2, 5, 23, 40))]
    assert extract_elements(pages, [("span", "durata")]).count() == 2


def test_schedule_and_gate(spark, sf001):
    sched = schedule.run_programme_schedule(spark, sf001).collect()
    assert len(sched) == 1 and sched[0].weekday == "Lunedì" and sched[0].hashtag == "quiz della torre"
    gate = schedule.run_stream_capture_gate(spark, sf001)
    start = sched[0].start - dt.timedelta(hours=1, minutes=15)
    bad = gate.filter(gate.created_utc < start).count()
    assert bad == 0 and gate.count() > 0
    assert {r.programme for r in gate.select("programme").distinct().collect()} == {"Quiz della Torre"}
