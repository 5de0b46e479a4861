"""Reference SQL (DuckDB dialect) for the catalogue jobs, over views named by table."""

_CLEAN = r"""
raw AS (
  SELECT line_no,
         nullif(app_name, 'Varies with device') AS app_name,
         nullif(category, 'Varies with device') AS category,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         nullif(size, 'Varies with device') AS size,
         nullif(installs, 'Varies with device') AS installs,
         nullif(price, 'Varies with device') AS price,
         nullif(genres, 'Varies with device') AS genres,
         nullif(current_ver, 'Varies with device') AS current_ver,
         nullif(android_ver, 'Varies with device') AS android_ver
  FROM apps),
typed AS (
  SELECT line_no, app_name, category, rating,
         CASE WHEN regexp_extract(size, '([0-9.]*[0-9]+)([a-zA-Z]|\+)', 2) = 'k'
              THEN TRY_CAST(regexp_extract(size, '([0-9.]*[0-9]+)([a-zA-Z]|\+)', 1) AS DOUBLE) / 1000.0
              ELSE TRY_CAST(regexp_extract(size, '([0-9.]*[0-9]+)([a-zA-Z]|\+)', 1) AS DOUBLE) END AS size_mb,
         TRY_CAST(replace(replace(installs, '+', ''), ',', '') AS BIGINT) AS installs,
         TRY_CAST(replace(price, '$', '') AS DECIMAL(12,2)) AS price,
         genres,
         nullif(regexp_extract(current_ver, '([0-9.]*[0-9]+)', 1), '') AS current_ver,
         nullif(regexp_extract(android_ver, '([0-9.]*[0-9]+)', 1), '') AS android_ver,
         row_number() OVER (PARTITION BY replace(lower(app_name), ' ', '') ORDER BY line_no DESC) AS rn
  FROM raw),
clean AS (
  SELECT line_no, app_name, category, rating, size_mb, installs, price, genres, current_ver,
         android_ver, CAST(price * installs AS DECIMAL(32,2)) AS income
  FROM typed WHERE rn = 1)"""

CLEAN_CATALOG_SQL = f"WITH {_CLEAN} SELECT * FROM clean"

GENRE_RATINGS_SQL = f"""WITH {_CLEAN}
SELECT genres, avg(rating) AS mean_rating, count(*) AS apps FROM clean GROUP BY genres"""

GENRE_RATINGS_SPLIT_SQL = f"""WITH {_CLEAN},
items AS (SELECT rating, unnest(list_distinct(string_split(genres, ';'))) AS genre FROM clean)
SELECT genre, avg(rating) AS mean_rating, count(*) AS apps FROM items GROUP BY genre"""

APP_GENRE_BRIDGE_SQL = f"""WITH {_CLEAN}
SELECT line_no, CAST(generate_subscripts(string_split(genres, ';'), 1) - 1 AS INTEGER) AS position,
       unnest(string_split(genres, ';')) AS genre
FROM clean"""

APPS_PER_CATEGORY_SQL = f"""WITH {_CLEAN}
SELECT category, count(*) AS apps, count(rating) AS rated_apps FROM clean GROUP BY category"""

CATEGORY_RATING_RANGE_SQL = f"""WITH {_CLEAN}
SELECT category, min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating
FROM clean WHERE rating IS NOT NULL GROUP BY category"""

CATALOG_MISSING_PROFILE_SQL = """
SELECT column_name, missing_fraction FROM (
  SELECT avg(CASE WHEN line_no IS NULL THEN 1 ELSE 0 END) AS line_no,
         avg(CASE WHEN app_name IS NULL THEN 1 ELSE 0 END) AS app_name,
         avg(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS category,
         avg(CASE WHEN rating IS NULL OR isnan(rating) THEN 1 ELSE 0 END) AS rating,
         avg(CASE WHEN size IS NULL THEN 1 ELSE 0 END) AS size,
         avg(CASE WHEN installs IS NULL THEN 1 ELSE 0 END) AS installs,
         avg(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS price,
         avg(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS genres,
         avg(CASE WHEN current_ver IS NULL THEN 1 ELSE 0 END) AS current_ver,
         avg(CASE WHEN android_ver IS NULL THEN 1 ELSE 0 END) AS android_ver
  FROM apps)
UNPIVOT (missing_fraction FOR column_name IN
  (line_no, app_name, category, rating, size, installs, price, genres, current_ver, android_ver))"""

TOP_INCOME_APPS_SQL = f"""WITH {_CLEAN}
SELECT line_no, app_name, installs, price, income FROM clean WHERE income IS NOT NULL
ORDER BY income DESC, line_no LIMIT 5"""

DUPLICATE_APP_NAMES_SQL = """
SELECT replace(lower(app_name), ' ', '') AS name_key, count(*) AS lines,
       list_sort(list(line_no)) AS line_nos, max(line_no) AS kept_line
FROM apps GROUP BY 1 HAVING count(*) >= 2"""

APP_POLARITY_RANGE_SQL = f"""WITH {_CLEAN},
ranges AS (
  SELECT replace(lower(app_name), ' ', '') AS name_key,
         min(sentiment_polarity) FILTER (WHERE NOT isnan(sentiment_polarity)) AS min_polarity,
         max(sentiment_polarity) FILTER (WHERE NOT isnan(sentiment_polarity)) AS max_polarity
  FROM app_reviews GROUP BY 1)
SELECT line_no, app_name, min_polarity, max_polarity
FROM clean JOIN ranges ON replace(lower(app_name), ' ', '') = name_key"""
