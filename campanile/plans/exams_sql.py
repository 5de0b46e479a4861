"""Reference SQL (DuckDB dialect) for the exam reports, over views named by table.

Each constant states in plain SQL what the matching report in ``exams`` returns; the
tests run both and compare.
"""

_SESSIONS = """
sessions AS (
  SELECT session_id, course_code, degree_code,
         CASE WHEN regexp_matches(session_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(session_date, '%d/%m/%Y') AS DATE) END AS session_date
  FROM exam_sessions)"""

_PARTICIPANTS = "(coalesce(passed = 1, false) OR failed = 1 OR withdrawn = 1)"

EXAM_FLAT_LOAD_SQL = f"""
WITH {_SESSIONS}
SELECT e.student_id, st.gender, st.citizenship, s.degree_code, d.degree_name,
       s.course_code, c.course_name, e.session_id, s.session_date,
       e.passed, e.failed, e.withdrawn, e.grade
FROM enrolments e
JOIN sessions s USING (session_id)
JOIN courses c ON c.course_code = s.course_code
JOIN degrees d ON d.degree_code = s.degree_code
JOIN students st ON st.student_id = e.student_id
"""

ENROLMENTS_BY_YEAR_SQL = f"""
WITH {_SESSIONS}
SELECT degree_code, course_code, CAST(year(session_date) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS enrolled
FROM enrolments JOIN sessions USING (session_id)
GROUP BY ALL
"""

OUTCOMES_BY_DEGREE_YEAR_SQL = f"""
WITH {_SESSIONS}
SELECT degree_code, CAST(year(session_date) AS INTEGER) AS year,
       CAST(sum(passed) AS BIGINT) AS passed, CAST(sum(failed) AS BIGINT) AS failed,
       CAST(sum(withdrawn) AS BIGINT) AS withdrawn,
       CAST(count(*) FILTER (WHERE passed = 0 AND failed = 0 AND withdrawn = 0) AS BIGINT) AS absent
FROM enrolments JOIN sessions USING (session_id)
GROUP BY ALL
"""

HARDEST_COURSES_SQL = f"""
WITH {_SESSIONS},
per_date AS (
  SELECT degree_code, course_code, session_date,
         (20000 * count(*) FILTER (WHERE passed = 1) + count(*)) // (2 * count(*)) AS h
  FROM enrolments JOIN sessions USING (session_id)
  WHERE {_PARTICIPANTS}
  GROUP BY degree_code, course_code, session_date),
per_course AS (
  SELECT degree_code, course_code, count(*) AS sessions,
         CAST(sum(h) AS DOUBLE) / (count(*) * 100.0) AS pass_rate,
         CASE WHEN count(*) > 1 THEN
           floor(sqrt(CAST(count(*) * sum(h * h) - sum(h) * sum(h) AS DOUBLE)
                      / (count(*) * (count(*) - 1.0))) + 0.5) / 100.0
         ELSE 0.0 END AS pass_rate_std
  FROM per_date GROUP BY degree_code, course_code),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY degree_code ORDER BY pass_rate, course_code) AS rn
  FROM per_course)
SELECT r.degree_code, d.degree_name, r.course_code, c.course_name,
       CAST(r.sessions AS BIGINT) AS sessions, r.pass_rate, CAST(r.pass_rate_std AS DOUBLE) AS pass_rate_std
FROM ranked r
JOIN degrees d ON d.degree_code = r.degree_code
JOIN courses c ON c.course_code = r.course_code
WHERE rn <= 10
"""

SESSION_OVERLAP_SQL = f"""
WITH {_SESSIONS},
per_date AS (
  SELECT degree_code, session_date, count(DISTINCT course_code) AS courses
  FROM sessions WHERE session_date IS NOT NULL GROUP BY ALL),
per_degree AS (
  SELECT degree_code, count(*) AS dates, count(*) FILTER (WHERE courses > 1) AS overlap_dates
  FROM per_date GROUP BY degree_code)
SELECT degree_code, CAST(dates AS BIGINT) AS dates, CAST(overlap_dates AS BIGINT) AS overlap_dates,
       CAST(((20000 * overlap_dates + dates) // (2 * dates)) / 100 AS DECIMAL(5,2)) AS commitment
FROM per_degree WHERE overlap_dates > 0
"""

GRADE_EXTREMES_SQL = f"""
WITH {_SESSIONS},
per_course AS (
  SELECT degree_code, course_code, sum(passed) AS passed, count(*) AS participants,
         (200 * sum(grade) + count(*)) // (2 * count(*)) AS h
  FROM enrolments JOIN sessions USING (session_id)
  WHERE {_PARTICIPANTS}
  GROUP BY degree_code, course_code
  HAVING count(grade) > 0),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY degree_code ORDER BY h, course_code) AS rn_low,
    row_number() OVER (PARTITION BY degree_code ORDER BY h DESC, course_code) AS rn_high
  FROM per_course),
typed AS (
  SELECT *, 'Hardest' AS type FROM ranked WHERE rn_low <= 3
  UNION ALL
  SELECT *, 'Easiest' AS type FROM ranked WHERE rn_high <= 3)
SELECT t.degree_code, t.course_code, c.course_name, t.type,
       CAST(t.passed AS BIGINT) AS passed, CAST(t.participants AS BIGINT) AS participants,
       CAST(t.h / 100 AS DECIMAL(6,2)) AS mean_grade
FROM typed t JOIN courses c ON c.course_code = t.course_code
"""

STUDENT_PACE_SQL = f"""
WITH {_SESSIONS},
per_degree AS (
  SELECT student_id, degree_code, min(session_date) AS first_date, max(session_date) AS last_date,
         count(grade) AS exams, avg(grade) AS mean_grade
  FROM enrolments JOIN sessions USING (session_id)
  GROUP BY student_id, degree_code
  HAVING count(grade) > 1 AND min(session_date) IS NOT NULL)
SELECT p.student_id, p.degree_code, st.gender, p.first_date, p.last_date,
       CAST(p.last_date - p.first_date + 1 AS INTEGER) AS span_days,
       CAST(p.exams AS BIGINT) AS exams, CAST(p.mean_grade AS DOUBLE) AS mean_grade,
       CAST(p.mean_grade / (p.last_date - p.first_date + 1) AS DOUBLE) AS pace
FROM per_degree p JOIN students st USING (student_id)
"""

MOST_RETRIED_COURSES_SQL = f"""
WITH {_SESSIONS},
per_student AS (
  SELECT degree_code, course_code, student_id,
         sum(coalesce(passed, 0) + coalesce(failed, 0) + coalesce(withdrawn, 0)) + 0 AS attempts
  FROM enrolments JOIN sessions USING (session_id)
  GROUP BY ALL),
per_course AS (
  SELECT degree_code, course_code, count(*) AS students, sum(attempts) AS attempts,
         CAST(sum(attempts) AS DOUBLE) / count(*) AS mean_attempts
  FROM per_student WHERE attempts > 0
  GROUP BY degree_code, course_code HAVING count(*) > 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY degree_code ORDER BY mean_attempts DESC, course_code) AS rn
  FROM per_course)
SELECT r.degree_code, r.course_code, c.course_name, CAST(r.students AS BIGINT) AS students,
       CAST(r.attempts AS BIGINT) AS attempts, r.mean_attempts
FROM ranked r JOIN courses c ON c.course_code = r.course_code
WHERE rn <= 3
"""

FOREIGN_STUDENTS_SQL = """
SELECT s.degree_code, st.citizenship, CAST(count(DISTINCT e.student_id) AS BIGINT) AS students
FROM enrolments e
JOIN exam_sessions s USING (session_id)
JOIN students st ON st.student_id = e.student_id
WHERE st.citizenship <> 'ITALIA'
GROUP BY ALL
"""

COURSE_SESSION_SPAN_SQL = f"""
WITH {_SESSIONS}
SELECT course_code, min(session_date) AS first_date, max(session_date) AS last_date,
       CAST(max(session_date) - min(session_date) + 1 AS INTEGER) AS span_days,
       CAST(count(DISTINCT session_date) AS BIGINT) AS dates
FROM sessions WHERE session_date IS NOT NULL
GROUP BY course_code
"""

UNPARSED_SESSION_DATES_SQL = f"""
WITH {_SESSIONS}
SELECT e.session_id, e.course_code, e.degree_code, e.session_date AS raw_session_date
FROM exam_sessions e JOIN sessions s USING (session_id)
WHERE s.session_date IS NULL
"""
