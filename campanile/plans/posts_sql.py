"""Reference SQL (DuckDB dialect) for the post jobs, over views named by table."""

_LOCALIZED = """
localized AS (
  SELECT *,
    coalesce(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'),
             try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')) AS created_utc
  FROM post_messages),
timed AS (
  SELECT *, created_utc + INTERVAL 1 HOUR AS created_local,
    CASE WHEN created_at IS NULL THEN 'missing' WHEN created_utc IS NULL THEN 'bad_format' END AS error
  FROM localized)"""

_POSTS = _LOCALIZED + """,
first_copy AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, text ORDER BY msg_offset) AS rn
  FROM timed WHERE error IS NULL),
posts AS (
  SELECT msg_offset AS post_id, user_id, username, created_local, followers, friends, location,
         text, hashtags, user_mentions_id, user_mentions_name, programme
  FROM first_copy WHERE rn = 1 AND created_local > TIMESTAMP '2024-02-10 00:00:00')"""

_MENTIONS = _POSTS + r""",
exploded AS (
  SELECT post_id, user_id, created_local, text, programme,
         CAST(generate_subscripts(user_mentions_name, 1) - 1 AS INTEGER) AS position,
         unnest(user_mentions_name) AS raw
  FROM posts),
normed AS (
  SELECT *, regexp_replace(
      regexp_replace(lower(raw), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'),
      '[\x{200D}\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{1F926}-\x{1F937}]', '', 'g') AS mention
  FROM exploded),
mentions AS (
  SELECT post_id, position, user_id, created_local, text, programme, mention,
         array_to_string(list_transform(regexp_extract_all(mention, '(\p{L}+|[^\p{L}]+)', 1),
                         lambda r: upper(left(r, 1)) || lower(substr(r, 2))), '') AS display_name
  FROM normed
  WHERE mention IN (SELECT lower(word) FROM word_lists WHERE list_name = 'mention_allow'))"""

LOCALIZE_POSTS_SQL = f"""WITH {_LOCALIZED}
SELECT msg_offset, created_utc, created_local, error FROM timed"""

POST_REJECTS_SQL = f"""WITH {_LOCALIZED}
SELECT msg_offset, created_at, error AS reason FROM timed WHERE error IS NOT NULL"""

PURGE_BEFORE_CUTOFF_SQL = f"""WITH {_LOCALIZED}
SELECT msg_offset, created_local FROM timed
WHERE created_local > TIMESTAMP '2024-02-10 00:00:00' OR created_local IS NULL"""

DEDUP_POSTS_SQL = """
SELECT msg_offset, user_id, text, created_at, programme FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, text ORDER BY msg_offset) AS rn
  FROM post_messages) WHERE rn = 1"""

DUPLICATE_POST_GROUPS_SQL = """
SELECT user_id, text, count(*) AS copies, list_sort(list(msg_offset)) AS msg_offsets,
       min(msg_offset) AS kept
FROM post_messages GROUP BY user_id, text HAVING count(*) >= 2"""

STORED_POSTS_SQL = f"WITH {_POSTS} SELECT * FROM posts"

STREAM_TRACK_SQL = r"""
SELECT msg_offset, user_id, text, lang, programme FROM post_messages
WHERE lang IN ('it') AND EXISTS (
  SELECT 1 FROM word_lists k WHERE k.list_name = 'track_keyword'
    AND regexp_matches(lower(text), '(^|[^\p{L}\p{N}])' || lower(k.word) || '($|[^\p{L}\p{N}])'))"""

LISTED_MENTIONS_SQL = f"WITH {_MENTIONS} SELECT * FROM mentions"

MENTIONS_PER_PERSON_SQL = f"""WITH {_MENTIONS}
SELECT programme, display_name, count(DISTINCT post_id) AS posts, count(*) AS mentions
FROM mentions GROUP BY ALL"""

_SENTIMENT = r"""
tok AS (
  SELECT d.*, unnest(regexp_extract_all(lower(coalesce(d.text, '')), '[\p{L}'']+')) AS token,
         unnest(list_prepend(NULL, regexp_extract_all(lower(coalesce(d.text, '')), '[\p{L}'']+'))[1:-2]) AS prev
  FROM docs d),
hits AS (
  SELECT t.doc_key, sum(CASE WHEN t.prev IN ('not', 'no', 'never', 'non', 'isn''t', 'don''t', 'didn''t')
                             THEN -0.74 * v.score ELSE v.score END) AS s
  FROM tok t JOIN (SELECT word, avg(score) AS score FROM word_lists WHERE list_name = 'valence' GROUP BY word) v
    ON v.word = t.token
  GROUP BY t.doc_key),
scored AS (
  SELECT d.*, coalesce(h.s, 0.0) / sqrt(coalesce(h.s, 0.0) * coalesce(h.s, 0.0) + 15.0) AS sentiment
  FROM docs d LEFT JOIN hits h USING (doc_key))"""

POST_SENTIMENT_SQL = f"""WITH {_MENTIONS},
docs AS (SELECT DISTINCT post_id, programme, text, programme || '/' || post_id AS doc_key FROM mentions),
{_SENTIMENT}
SELECT post_id, programme, text, sentiment FROM scored"""

AUDIENCE_SLOT_MEDIANS_SQL = """
SELECT programme_name, air_date,
  list_aggregate(list_filter([amr_1, amr_2, amr_3, amr_4], lambda x: x IS NOT NULL AND NOT isnan(x)), 'median') AS median_amr,
  list_aggregate(list_filter([shr_1, shr_2, shr_3, shr_4], lambda x: x IS NOT NULL AND NOT isnan(x)), 'median') AS median_shr
FROM audience"""

AUDIENCE_VS_POSTS_SQL = f"""WITH {_MENTIONS},
per_programme AS (
  SELECT programme, count(DISTINCT post_id) AS unique_posts,
         upper(left(programme, 1)) || lower(substr(programme, 2)) AS k
  FROM mentions GROUP BY programme),
medians AS ({AUDIENCE_SLOT_MEDIANS_SQL})
SELECT p.programme, m.air_date, m.median_amr, m.median_shr, p.unique_posts
FROM medians m JOIN per_programme p
  ON upper(left(m.programme_name, 1)) || lower(substr(m.programme_name, 2)) = p.k"""
