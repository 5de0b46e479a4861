"""Exam reports, from star tables or from one flat table.

Star tables: ``enrolments`` (fact, one row per student and session, repeats possible),
``exam_sessions`` (session -> course, degree, day/month/year date text), ``courses``,
``degrees`` and ``students``. The flat table has all of it on every enrolment row.

A report is written once, over ``StarExams`` or ``FlatExams``. Reports by course or date
aggregate the star's fact table by ``session_id`` *before* joining the session table. The
partial aggregate runs map-side, so a session holding a large share of all enrolments costs
one row per input partition in the shuffle instead of all its rows, and the join that follows
sees one row per session. Names are attached last, to results that are already small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from campanile.functions.dates import parse_day_month_year, span_days
from campanile.functions.numeric import exact_sample_std_hundredths, half_up_hundredths
from campanile.operators.compare import compare_tables
from campanile.sources.tables import materialize, read_table
from campanile.session import scratch_path

FLAGS = ("passed", "failed", "withdrawn")


def is_participant() -> F.Column:
    """A participant row has any of the three outcome flags equal to 1 (NULL is not 1)."""
    return F.coalesce((F.col("passed") == 1) | (F.col("failed") == 1) | (F.col("withdrawn") == 1),
                      F.lit(False))


def typed_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with the date text replaced by a real date (NULL when it does not parse)."""
    return sessions.select("session_id", "course_code", "degree_code",
                           parse_day_month_year(F.col("session_date")).alias("session_date"))


def unparsed_session_dates(sessions: DataFrame) -> DataFrame:
    """Sessions whose date text is NULL, empty, in another layout or not a real date."""
    return (sessions
            .filter(parse_day_month_year(F.col("session_date")).isNull())
            .select("session_id", "course_code", "degree_code",
                    F.col("session_date").alias("raw_session_date")))


# ---------------------------------------------------------------------------
# Flat table
# ---------------------------------------------------------------------------

def flat_enrolments(enrolments: DataFrame, sessions: DataFrame, courses: DataFrame,
                    degrees: DataFrame, students: DataFrame) -> DataFrame:
    """One row per enrolment joined to its session, course, degree and student (inner).

    This is a row-level join on ``session_id``; with AQE's skew handling a hot session
    is split across tasks instead of landing in one.
    """
    s = typed_sessions(sessions)
    return (enrolments
            .join(s, "session_id")
            .join(courses.select("course_code", "course_name"), "course_code")
            .join(degrees.select("degree_code", "degree_name"), "degree_code")
            .join(students.select("student_id", "gender", "citizenship"), "student_id")
            .select("student_id", "gender", "citizenship", "degree_code", "degree_name",
                    "course_code", "course_name", "session_id", "session_date",
                    "passed", "failed", "withdrawn", "grade"))


# ---------------------------------------------------------------------------
# Layouts
# ---------------------------------------------------------------------------

class StarExams:
    """The five star tables; leave out those that the wanted reports don't read."""

    def __init__(self, enrolments: DataFrame | None, sessions: DataFrame, courses: DataFrame | None = None,
                 degrees: DataFrame | None = None, students: DataFrame | None = None):
        self.enrolments, self.sessions = enrolments, typed_sessions(sessions)
        self.courses, self.degrees, self.students = courses, degrees, students

    def rows(self) -> DataFrame:
        """One row per enrolment with its course, degree and date; Spark splits a hot session."""
        return self.enrolments.join(self.sessions, "session_id")

    def by_session(self, *aggs, where=None) -> DataFrame:
        """Aggregates of the enrolments that share a session, with its course, degree and date."""
        rows = self.enrolments if where is None else self.enrolments.filter(where)
        return rows.groupBy("session_id").agg(*aggs).join(self.sessions, "session_id")


class FlatExams:
    """One table with a row per enrolment and everything about it.

    ``columns`` names the caller's column for each of ours that is called otherwise, such as
    ``{"degree_code": "degree"}``; a table that knows a course only by name can give that name as
    the code too. Reports read nothing but these rows, so a session without enrolments is unknown.
    """

    COLUMNS = ("student_id", "gender", "citizenship", "degree_code", "degree_name", "course_code", "course_name",
               "session_date", *FLAGS, "grade")

    def __init__(self, flat: DataFrame, columns: dict[str, str] | None = None):
        theirs = {c: (columns or {}).get(c, c) for c in self.COLUMNS}
        self.flat = flat.select(*(F.col(name).alias(c) for c, name in theirs.items() if name in flat.columns))
        self.sessions = self.flat.select("course_code", "degree_code", "session_date")

    def rows(self) -> DataFrame:
        return self.flat

    def by_session(self, *aggs, where=None) -> DataFrame:
        rows = self.flat if where is None else self.flat.filter(where)
        return rows.groupBy("course_code", "degree_code", "session_date").agg(*aggs)

    def _names(self, key: str, *values: str) -> DataFrame:
        return self.flat.groupBy(key).agg(*(F.max(v).alias(v) for v in values))

    @property
    def courses(self) -> DataFrame:
        return self._names("course_code", "course_name")

    @property
    def degrees(self) -> DataFrame:
        return self._names("degree_code", "degree_name")

    @property
    def students(self) -> DataFrame:
        return self._names("student_id", "gender", "citizenship")


Exams = StarExams | FlatExams


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def enrolments_by_year(exams: Exams) -> DataFrame:
    """Enrolment rows (absentees and repeats included) per degree, course and year."""
    return (exams.by_session(F.count(F.lit(1)).alias("n"))
            .groupBy("degree_code", "course_code",
                     F.year("session_date").cast("int").alias("year"))
            .agg(F.sum("n").cast("long").alias("enrolled")))


def outcomes_by_degree_year(exams: Exams) -> DataFrame:
    """Sums of the outcome flags and the count of absentees per degree and year."""
    absent = (F.col("passed") == 0) & (F.col("failed") == 0) & (F.col("withdrawn") == 0)
    per_session = exams.by_session(*[F.sum(f).alias(f) for f in FLAGS],
                                   F.count_if(F.coalesce(absent, F.lit(False))).alias("absent"))
    return (per_session.groupBy("degree_code", F.year("session_date").cast("int").alias("year"))
            .agg(*[F.sum(f).cast("long").alias(f) for f in FLAGS],
                 F.sum("absent").cast("long").alias("absent")))


def top_k_per_group(df: DataFrame, keys: list[str], order: list, k: int,
                    rank_name: str = "_rn") -> DataFrame:
    """At most ``k`` rows per group in the given order (planned as a group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def hardest_courses(exams: Exams, k: int = 10) -> DataFrame:
    """Per degree, the ``k`` courses with the lowest mean per-date pass rate.

    rate per (degree, course, date) = 100 * passed participants / participants, rounded
    half up to 2 places; pass_rate is the unrounded mean of those rates and
    pass_rate_std their sample deviation rounded to 2 places (0 for a single date).
    Rates are carried as exact integer hundredths so the ranking is reproducible.
    """
    per_session = exams.by_session(F.count(F.lit(1)).alias("n"), F.count_if(F.col("passed") == 1).alias("p"),
                                   where=is_participant())
    per_date = (per_session.groupBy("degree_code", "course_code", "session_date")
                .agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
                .withColumn("h", half_up_hundredths(F.col("p"), F.col("n"), 100)))
    per_course = (per_date.groupBy("degree_code", "course_code")
                  .agg(F.count(F.lit(1)).alias("sessions"), F.sum("h").alias("s1"),
                       F.sum(F.col("h") * F.col("h")).alias("s2")))
    scored = per_course.select(
        "degree_code", "course_code", "sessions",
        (F.col("s1") / (F.col("sessions") * F.lit(100.0))).alias("pass_rate"),
        F.coalesce(exact_sample_std_hundredths(F.col("sessions"), F.col("s1"), F.col("s2"))
                   / F.lit(100.0), F.lit(0.0)).alias("pass_rate_std"))
    top = top_k_per_group(scored, ["degree_code"],
                          [F.col("pass_rate").asc(), F.col("course_code").asc()], k)
    return (top.join(exams.degrees.select("degree_code", "degree_name"), "degree_code")
            .join(exams.courses.select("course_code", "course_name"), "course_code")
            .select("degree_code", "degree_name", "course_code", "course_name",
                    F.col("sessions").cast("long"), "pass_rate", "pass_rate_std"))


def session_overlap(exams: Exams, keep_zero: bool = False) -> DataFrame:
    """Share of a degree's exam dates on which two or more distinct courses sit.

    Reads every session that the layout knows, enrolled or not; NULL dates are ignored. Degrees without an
    overlapping date are left out unless ``keep_zero``.
    """
    per_date = (exams.sessions.filter(F.col("session_date").isNotNull())
                .groupBy("degree_code", "session_date")
                .agg(F.count_distinct("course_code").alias("courses")))
    per_degree = (per_date.groupBy("degree_code")
                  .agg(F.count(F.lit(1)).alias("dates"),
                       F.count_if(F.col("courses") > 1).alias("overlap_dates")))
    if not keep_zero:
        per_degree = per_degree.filter(F.col("overlap_dates") > 0)
    commitment = (half_up_hundredths(F.col("overlap_dates"), F.col("dates"), 100)
                  .cast("decimal(38,0)") / F.lit(100)).cast("decimal(5,2)")
    return per_degree.select("degree_code", F.col("dates").cast("long"),
                             F.col("overlap_dates").cast("long"), commitment.alias("commitment"))


def grade_extremes(exams: Exams, k: int = 3) -> DataFrame:
    """Per degree, the ``k`` lowest ('Hardest') and ``k`` highest ('Easiest') mean grades.

    mean_grade = sum of grades / participant rows, so a missing grade counts as 0;
    only courses with at least one grade take part. A course can carry both types.
    """
    per_session = exams.by_session(F.sum("passed").alias("passed"),
                                   F.count(F.lit(1)).alias("participants"),
                                   F.sum("grade").alias("grade_sum"),
                                   F.count("grade").alias("graded"), where=is_participant())
    per_course = (per_session.groupBy("degree_code", "course_code")
                  .agg(F.sum("passed").alias("passed"),
                       F.sum("participants").alias("participants"),
                       F.sum("grade_sum").alias("grade_sum"),
                       F.sum("graded").alias("graded"))
                  .filter(F.col("graded") > 0)
                  .withColumn("h", half_up_hundredths(F.col("grade_sum"), F.col("participants"))))
    w_low = Window.partitionBy("degree_code").orderBy(F.col("h").asc(), F.col("course_code").asc())
    w_high = Window.partitionBy("degree_code").orderBy(F.col("h").desc(), F.col("course_code").asc())
    ranked = (per_course.withColumn("rn_low", F.row_number().over(w_low))
              .withColumn("rn_high", F.row_number().over(w_high))
              .filter((F.col("rn_low") <= k) | (F.col("rn_high") <= k)))
    typed = ranked.withColumn(
        "type", F.explode(F.filter(F.array(F.when(F.col("rn_low") <= k, F.lit("Hardest")),
                                           F.when(F.col("rn_high") <= k, F.lit("Easiest"))),
                                   lambda t: t.isNotNull())))
    mean_grade = (F.col("h").cast("decimal(38,0)") / F.lit(100)).cast("decimal(6,2)")
    return (typed.join(exams.courses.select("course_code", "course_name"), "course_code")
            .select("degree_code", "course_code", "course_name", "type",
                    F.col("passed").cast("long"), F.col("participants").cast("long"),
                    mean_grade.alias("mean_grade")))


def student_pace(exams: Exams) -> DataFrame:
    """Mean grade per inclusive day from a student's first to last session in a degree.

    Dates span every enrolled session, absent ones included; only pairs with more than
    one grade and a known first date are kept.
    """
    per_degree = (exams.rows().groupBy("student_id", "degree_code")
                  .agg(F.min("session_date").alias("first_date"),
                       F.max("session_date").alias("last_date"),
                       F.count("grade").alias("exams"), F.sum("grade").alias("grade_sum"))
                  .filter((F.col("exams") > 1) & F.col("first_date").isNotNull()))
    mean_grade = F.col("grade_sum") / F.col("exams").cast("double")
    days = span_days(F.col("first_date"), F.col("last_date")).cast("int")
    return (per_degree.join(exams.students.select("student_id", "gender"), "student_id")
            .select("student_id", "degree_code", "gender", "first_date", "last_date",
                    days.alias("span_days"), F.col("exams").cast("long"),
                    mean_grade.alias("mean_grade"), (mean_grade / days).alias("pace")))


def most_retried_courses(exams: Exams, k: int = 3, offset: int = 0) -> DataFrame:
    """Per degree, the ``k`` courses with the highest mean attempts per student.

    attempts per (degree, course, student) = sum of the three flags over rows (NULL as
    0) + ``offset``; students with attempts > 0 count, courses need more than one.
    """
    flags = sum(F.coalesce(F.col(f), F.lit(0)) for f in FLAGS)
    per_student = (exams.rows().groupBy("degree_code", "course_code", "student_id")
                   .agg((F.sum(flags) + F.lit(offset)).alias("attempts"))
                   .filter(F.col("attempts") > 0))
    per_course = (per_student.groupBy("degree_code", "course_code")
                  .agg(F.count(F.lit(1)).alias("students"), F.sum("attempts").alias("attempts"))
                  .filter(F.col("students") > 1)
                  .withColumn("mean_attempts", F.col("attempts") / F.col("students").cast("double")))
    top = top_k_per_group(per_course, ["degree_code"],
                          [F.col("mean_attempts").desc(), F.col("course_code").asc()], k)
    return (top.join(exams.courses.select("course_code", "course_name"), "course_code")
            .select("degree_code", "course_code", "course_name",
                    F.col("students").cast("long"), F.col("attempts").cast("long"),
                    "mean_attempts"))


def foreign_students(exams: Exams, home: str = "ITALIA") -> DataFrame:
    """Distinct students per degree and citizenship other than ``home`` (exact compare)."""
    pairs = exams.rows().select("student_id", "degree_code").distinct()
    foreign = exams.students.filter(F.col("citizenship") != F.lit(home)).select("student_id", "citizenship")
    return (pairs.join(foreign, "student_id")
            .groupBy("degree_code", "citizenship")
            .agg(F.count(F.lit(1)).alias("students")))


def course_session_span(exams: Exams) -> DataFrame:
    """First and last parseable exam date per course, inclusive days and distinct dates."""
    return (exams.sessions.filter(F.col("session_date").isNotNull())
            .groupBy("course_code")
            .agg(F.min("session_date").alias("first_date"), F.max("session_date").alias("last_date"),
                 F.count_distinct("session_date").alias("dates"))
            .select("course_code", "first_date", "last_date",
                    span_days(F.col("first_date"), F.col("last_date")).cast("int").alias("span_days"),
                    F.col("dates").cast("long")))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def run_exam_flat_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the flat enrolment table (replacing it) and, beside it, the sessions whose
    date text does not parse; return the written flat table."""
    root = out or scratch_path(spark, "exam_flat")
    sessions = _t(spark, base, "exam_sessions")
    flat = flat_enrolments(_t(spark, base, "enrolments"), sessions, _t(spark, base, "courses"),
                           _t(spark, base, "degrees"), _t(spark, base, "students"))
    materialize(unparsed_session_dates(sessions), f"{root}/unparsed_session_dates")
    return materialize(flat, f"{root}/enrolments_flat")


def _star(spark: SparkSession, base: str) -> StarExams:
    return StarExams(*(_t(spark, base, name) for name in ("enrolments", "exam_sessions", "courses", "degrees", "students")))


def run_enrolments_by_year(spark: SparkSession, base: str) -> DataFrame:
    return enrolments_by_year(_star(spark, base))


def run_outcomes_by_degree_year(spark: SparkSession, base: str) -> DataFrame:
    return outcomes_by_degree_year(_star(spark, base))


def run_hardest_courses(spark: SparkSession, base: str) -> DataFrame:
    return hardest_courses(_star(spark, base))


def run_session_overlap(spark: SparkSession, base: str) -> DataFrame:
    return session_overlap(_star(spark, base))


def run_grade_extremes(spark: SparkSession, base: str) -> DataFrame:
    return grade_extremes(_star(spark, base))


def run_student_pace(spark: SparkSession, base: str) -> DataFrame:
    return student_pace(_star(spark, base))


def run_most_retried_courses(spark: SparkSession, base: str) -> DataFrame:
    return most_retried_courses(_star(spark, base))


def run_foreign_students(spark: SparkSession, base: str) -> DataFrame:
    return foreign_students(_star(spark, base))


def run_course_session_span(spark: SparkSession, base: str) -> DataFrame:
    return course_session_span(_star(spark, base))


#: The reports that both layouts give, with the columns that identify a row.
REPORTS = {
    enrolments_by_year: ["degree_code", "course_code", "year"],
    hardest_courses: ["degree_code", "course_code"],
    session_overlap: ["degree_code"],
    grade_extremes: ["degree_code", "course_code", "type"],
    student_pace: ["student_id", "degree_code"],
    most_retried_courses: ["degree_code", "course_code"],
    foreign_students: ["degree_code", "citizenship"],
}


def run_exam_layout_check(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Make each report from the flat table, write it, and compare it with the one from the star.

    One row per report: the rows of both results, and the keys whose other columns all agree.
    """
    root = out or scratch_path(spark, "exam_layouts")
    star, flat = _star(spark, base), FlatExams(run_exam_flat_load(spark, base, f"{root}/flat"))
    rows = []
    for report, keys in REPORTS.items():
        name = report.__name__
        written = materialize(report(flat), f"{root}/reports/{name}")
        rows.append(compare_tables(written, report(star), keys).select(
            F.lit(name).alias("report"), F.col("left_rows").alias("flat_rows"), F.col("right_rows").alias("star_rows"),
            "matching_rows"))
    return reduce(DataFrame.unionByName, rows)


def migrate_date_column(df: DataFrame, column: str = "session_date") -> DataFrame:
    """Replace a day/month/year text column by a date column of the same name; as with
    an add-update-drop-rename migration, the new column moves last."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, parse_day_month_year(F.col(column)).alias(column))


def run_unparsed_session_dates(spark: SparkSession, base: str) -> DataFrame:
    return unparsed_session_dates(_t(spark, base, "exam_sessions"))
