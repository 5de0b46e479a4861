"""Reference SQL (DuckDB dialect) for the listing jobs, over views named by table.

Regular expressions stand in for the lenient parser; they agree with it on listings
whose title, duration and clock elements are closed and carry a single class.
"""

LISTING_ELEMENTS_SQL = """
SELECT page_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS text
FROM (SELECT page_id, regexp_extract_all(html, '<span class="programma">([^<]*)</span>', 1) AS t
      FROM programme_pages)"""

PROGRAMME_SCHEDULE_SQL = """
WITH page AS (
  SELECT * FROM programme_pages
  WHERE listing_date = DATE '2024-02-05'
    AND page_id = (SELECT min(page_id) FROM programme_pages WHERE listing_date = DATE '2024-02-05')),
lists AS (
  SELECT page_id, listing_date,
         regexp_extract_all(html, '<span class="programma">([^<]*)</span>', 1) AS t,
         regexp_extract_all(html, '<span class="durata">([^<]*)</span>', 1) AS d,
         regexp_extract_all(html, '<div class="orario">([^<]*)</div>', 1) AS c
  FROM page),
entries AS (
  SELECT page_id, listing_date, i, t[i] AS title, trim(split_part(d[i], '(', 1)) AS type,
         CAST(regexp_replace(d[i], '[^0-9]', '', 'g') AS INTEGER) AS minutes,
         strptime(CAST(listing_date AS VARCHAR) || ' ' || trim(c[i]), '%Y-%m-%d %H:%M') AS start
  FROM lists, range(1, least(len(t), len(d), len(c)) + 1) r(i)),
last AS (
  SELECT * FROM entries WHERE title = 'Quiz della Torre' AND type = 'Quiz'
  ORDER BY page_id DESC, i DESC LIMIT 1)
SELECT title AS programme, start, start + minutes * INTERVAL 1 MINUTE AS "end",
       lower(trim(title)) AS hashtag,
       ['Lunedì', 'Martedì', 'Mercoledì', 'Giovedì', 'Venerdì', 'Sabato', 'Domenica'][isodow(start)] AS weekday
FROM last"""
