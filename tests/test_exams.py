import os

import pytest
from pyspark.sql import functions as F

from campanile.operators.compare import compare_tables
from campanile.plans import exams, exams_sql
from tests.oracle import check_against_sql

REPORTS = [
    ("enrolments_by_year", exams.run_enrolments_by_year, exams_sql.ENROLMENTS_BY_YEAR_SQL),
    ("outcomes_by_degree_year", exams.run_outcomes_by_degree_year, exams_sql.OUTCOMES_BY_DEGREE_YEAR_SQL),
    ("hardest_courses", exams.run_hardest_courses, exams_sql.HARDEST_COURSES_SQL),
    ("session_overlap", exams.run_session_overlap, exams_sql.SESSION_OVERLAP_SQL),
    ("grade_extremes", exams.run_grade_extremes, exams_sql.GRADE_EXTREMES_SQL),
    ("student_pace", exams.run_student_pace, exams_sql.STUDENT_PACE_SQL),
    ("most_retried_courses", exams.run_most_retried_courses, exams_sql.MOST_RETRIED_COURSES_SQL),
    ("foreign_students", exams.run_foreign_students, exams_sql.FOREIGN_STUDENTS_SQL),
    ("course_session_span", exams.run_course_session_span, exams_sql.COURSE_SESSION_SPAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, sf001, name, job, sql):
    check_against_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_on_odd_tables(spark, data_root, name, job, sql):
    base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        pytest.skip("no odd tables")
    check_against_sql(job(spark, base), sql, base)


def test_flat_load_matches_sql(spark, sf001):
    check_against_sql(exams.run_exam_flat_load(spark, sf001), exams_sql.EXAM_FLAT_LOAD_SQL, sf001)


def _worked_tables(spark):
    # Small hand-made enrolments: two degrees, three courses, mixed outcomes.
    rows = [
        (1, "D1", "A", "10/01/2020", 0, 1, 0, None, "ITALIA", "F"),
        (2, "D1", "A", "10/01/2020", 1, 0, 0, 24, "FRANCIA", "M"),
        (3, "D1", "A", "10/01/2020", 0, 0, 0, None, None, "F"),
        (1, "D1", "A", "3/2/2020", 1, 0, 0, 30, "ITALIA", "F"),
        (1, "D1", "B", "10/01/2020", 1, 0, 0, 20, "ITALIA", "F"),
        (2, "D1", "B", "10/01/2020", 0, 0, 1, None, "FRANCIA", "M"),
        (4, "D2", "C", "15/06/2021", 0, 1, 0, None, "SPAGNA", "M"),
    ]
    sess_keys = sorted({(r[1], r[2], r[3]) for r in rows})
    sid = {k: i + 1 for i, k in enumerate(sess_keys)}
    sessions = spark.createDataFrame([(sid[k], k[1], k[0], k[2]) for k in sess_keys],
                                     "session_id bigint, course_code string, degree_code string, session_date string")
    enrol = spark.createDataFrame([(sid[(r[1], r[2], r[3])], r[0], r[4], r[5], r[6], r[7]) for r in rows],
                                  "session_id bigint, student_id bigint, passed int, failed int, withdrawn int, grade int")
    students = spark.createDataFrame(sorted({(r[0], r[9], r[8]) for r in rows}),
                                     "student_id bigint, gender string, citizenship string")
    courses = spark.createDataFrame([("A", "Alpha"), ("B", "Beta"), ("C", "Gamma")], "course_code string, course_name string")
    degrees = spark.createDataFrame([("D1", "One"), ("D2", "Two")], "degree_code string, degree_name string")
    return enrol, sessions, students, courses, degrees


@pytest.mark.parametrize("layout", ["star", "flat"])
def test_worked_example(spark, layout):
    enrol, sessions, students, courses, degrees = _worked_tables(spark)
    records = exams.StarExams(enrol, sessions, courses, degrees, students)
    if layout == "flat":
        flat = exams.flat_enrolments(enrol, sessions, courses, degrees, students)
        # The caller's own column names.
        records = exams.FlatExams(flat.withColumnsRenamed({"degree_code": "programme", "grade": "mark"}),
                                  {"degree_code": "programme", "grade": "mark"})
    q1 = {tuple(r) for r in exams.enrolments_by_year(records).collect()}
    assert q1 == {("D1", "A", 2020, 4), ("D1", "B", 2020, 2), ("D2", "C", 2021, 1)}
    q2 = {(r.degree_code, r.course_code, r.sessions, round(r.pass_rate, 2), r.pass_rate_std)
          for r in exams.hardest_courses(records).collect()}
    assert q2 == {("D1", "B", 1, 50.0, 0.0), ("D1", "A", 2, 75.0, 35.36), ("D2", "C", 1, 0.0, 0.0)}
    q3 = [tuple(r) for r in exams.session_overlap(records).collect()]
    assert [(d, n, o, float(c)) for d, n, o, c in q3] == [("D1", 2, 1, 50.0)]
    q4 = {(r.course_code, r.type, r.passed, r.participants, float(r.mean_grade))
          for r in exams.grade_extremes(records).collect()}
    assert q4 == {("B", t, 1, 2, 10.0) for t in ("Hardest", "Easiest")} | \
                 {("A", t, 2, 3, 18.0) for t in ("Hardest", "Easiest")}
    q5 = [tuple(r) for r in exams.student_pace(records).collect()]
    assert len(q5) == 1 and q5[0][0] == 1 and q5[0][5] == 25 and q5[0][6] == 2 and q5[0][8] == 1.0
    q6 = {(r.course_code, r.students, r.attempts, r.mean_attempts)
          for r in exams.most_retried_courses(records).collect()}
    assert q6 == {("A", 2, 3, 1.5), ("B", 2, 2, 1.0)}
    q6b = {(r.course_code, r.students, r.attempts, r.mean_attempts)
           for r in exams.most_retried_courses(records, offset=1).collect()}
    assert q6b == {("A", 3, 6, 2.0), ("B", 2, 4, 2.0)}
    q7 = {tuple(r) for r in exams.foreign_students(records).collect()}
    assert q7 == {("D1", "FRANCIA", 1), ("D2", "SPAGNA", 1)}


def test_comparison_shows_each_difference(spark):
    schema = "k string, n int, x double, t string"
    left = spark.createDataFrame([("a", 1, 0.1, "s"), (None, None, None, None), ("c", 1, 5.0, "s"), ("d", 1, 1.0, "s"), ("e", 1, 1.0, "")], schema)
    right = spark.createDataFrame([("a", 1, 0.1 + 1e-17, "s"), (None, None, None, None), ("c", 1, 5.001, "s"), ("d", 2, 1.0, "s"), ("f", 1, 1.0, "")], schema)
    assert tuple(compare_tables(left, right, ["k"]).first()) == (5, 5, 2)
    assert tuple(compare_tables(left, right, ["k"], tolerance=0.01).first()) == (5, 5, 3)
    assert tuple(compare_tables(left.limit(0), right, ["k", "n"]).first()) == (0, 5, 0)


def test_both_layouts_give_the_same_reports(spark, data_root, tmp_path):
    found = {r.report: r for r in exams.run_exam_layout_check(spark, f"{data_root}/odd", str(tmp_path)).collect()}
    assert set(found) == {report.__name__ for report in exams.REPORTS}
    for name, r in found.items():
        assert r.matching_rows <= min(r.flat_rows, r.star_rows)
        # Only this report counts sessions without enrolments, which the flat table lacks.
        assert name == "session_overlap" or r.flat_rows == r.star_rows == r.matching_rows > 0, r
        assert spark.read.parquet(str(tmp_path / "reports" / name)).count() == r.flat_rows


def test_top_k_ties_break_by_code(spark):
    df = spark.createDataFrame([("D", c, 1.0) for c in "edcba"], "degree_code string, course_code string, v double")
    got = [r.course_code for r in exams.top_k_per_group(df, ["degree_code"], [F.col("v"), F.col("course_code")], 3)
           .orderBy("_rn").collect()]
    assert got == ["a", "b", "c"]


def test_unparsed_dates_listed(spark):
    s = spark.createDataFrame([(1, "A", "D", "31/02/2021"), (2, "A", "D", "2021-02-03"), (3, "A", "D", None),
                               (4, "A", "D", ""), (5, "A", "D", "3/2/2021"), (6, "A", "D", "03/02/2021")],
                              "session_id bigint, course_code string, degree_code string, session_date string")
    assert sorted(r.session_id for r in exams.unparsed_session_dates(s).collect()) == [1, 2, 3, 4]
