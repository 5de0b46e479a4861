"""Reference SQL (DuckDB dialect) for review preparation and text features."""

_WS = r"\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}"

_LOADED = """
loaded AS (
  SELECT asin, reviewer_id, review_text, source,
         CAST(list_position(['toys_games', 'garden_outdoor', 'music_instruments', 'office_supplies'], source) - 1 AS INTEGER) AS label
  FROM product_reviews
  WHERE review_text IS NOT NULL
    AND source IN ('toys_games', 'garden_outdoor', 'music_instruments', 'office_supplies'))"""

_CLEANED = _LOADED + f""",
contractions AS (
  SELECT map(list(word ORDER BY word), list(value ORDER BY word)) AS m
  FROM (SELECT word, min(value) AS value FROM word_lists WHERE list_name = 'contraction' GROUP BY word)),
step1 AS (
  SELECT l.*, regexp_replace(lower(review_text), 'http[^{_WS}]+', '', 'g') AS t FROM loaded l),
step2 AS (
  SELECT s.*, list_reduce(
      list_filter(regexp_split_to_array(s.t, '[{_WS}]+'), lambda w: c.m[w] IS NOT NULL),
      lambda acc, w: replace(acc, w, c.m[w]), s.t) AS t2
  FROM step1 s, contractions c),
cleaned AS (
  SELECT asin, label, review_text,
         trim(regexp_replace(regexp_replace(regexp_replace(t2, '<u+[^{_WS}]*>', '', 'g'),
                                            '[^a-zA-Z]', ' ', 'g'), '[{_WS}]+', ' ', 'g'), ' ') AS clean_text
  FROM step2)"""

_STOPPED = _CLEANED + """,
stops AS (SELECT list(DISTINCT word) AS s FROM word_lists WHERE list_name = 'stop_word'),
stopped AS (
  SELECT asin, label,
         array_to_string(list_filter(string_split(clean_text, ' '),
                                     lambda w: w <> '' AND NOT list_contains(st.s, w)), ' ') AS text
  FROM cleaned, stops st),
stopped_len AS (SELECT asin, label, text, CAST(length(text) AS INTEGER) AS length FROM stopped)"""

_LONGEST = _STOPPED + """,
longest AS (
  SELECT asin, label, text, length FROM (
    SELECT *, row_number() OVER (PARTITION BY asin ORDER BY length DESC, text, label) AS rn
    FROM stopped_len) WHERE rn = 1)"""

_LEMMATIZED = _LONGEST + """,
tags AS (SELECT word, min(value) AS tag FROM word_lists WHERE list_name = 'tag' GROUP BY word),
tagged AS (
  SELECT word, CASE WHEN starts_with(tag, 'NN') THEN 'n' WHEN starts_with(tag, 'VB') THEN 'v'
                    WHEN starts_with(tag, 'JJ') THEN 'a' WHEN starts_with(tag, 'R') THEN 'r' END AS pos
  FROM tags),
lemmas AS (
  SELECT t.word, min(l.value) AS lemma
  FROM tagged t JOIN word_lists l ON l.list_name = 'lemma' AND l.word = t.word AND l.pos = t.pos
  GROUP BY t.word),
lemma_map AS (SELECT map(list(word), list(lemma)) AS m FROM lemmas),
lemmatized AS (
  SELECT asin, label,
         array_to_string(list_transform(list_filter(string_split(text, ' '), lambda w: w <> ''),
                                        lambda w: coalesce(lm.m[w], w)), ' ') AS text
  FROM longest, lemma_map lm),
corpus AS (SELECT asin AS doc_id, text, label FROM lemmatized)"""

LOAD_REVIEWS_SQL = f"WITH {_LOADED} SELECT * FROM loaded"

REVIEW_MISSING_PROFILE_SQL = """
SELECT source, column_name, missing_fraction FROM (
  SELECT source,
    avg(CASE WHEN asin IS NULL THEN 1 ELSE 0 END) AS asin,
    avg(CASE WHEN reviewer_id IS NULL THEN 1 ELSE 0 END) AS reviewer_id,
    avg(CASE WHEN review_text IS NULL THEN 1 ELSE 0 END) AS review_text,
    avg(CASE WHEN overall IS NULL THEN 1 ELSE 0 END) AS overall,
    avg(CASE WHEN review_time IS NULL THEN 1 ELSE 0 END) AS review_time
  FROM product_reviews GROUP BY source)
UNPIVOT (missing_fraction FOR column_name IN (asin, reviewer_id, review_text, overall, review_time))"""

REVIEW_TABLE_SHAPE_SQL = """
SELECT source AS "table", count(*) AS rows_before, count(review_text) AS rows_after, 5 AS columns
FROM product_reviews GROUP BY source
UNION ALL
SELECT 'all', count(*), count(*) FILTER (WHERE review_text IS NOT NULL AND source IN
        ('toys_games', 'garden_outdoor', 'music_instruments', 'office_supplies')), 5
FROM product_reviews"""

REVIEWS_PER_PRODUCT_SQL = f"""WITH {_LOADED}
SELECT source, asin, count(reviewer_id) AS reviews FROM loaded GROUP BY source, asin"""

CLEAN_REVIEW_TEXT_SQL = f"WITH {_CLEANED} SELECT asin, label, review_text, clean_text FROM cleaned"

REMOVE_STOP_WORDS_SQL = f"WITH {_STOPPED} SELECT * FROM stopped_len"

LONGEST_REVIEW_PER_PRODUCT_SQL = f"WITH {_LONGEST} SELECT * FROM longest"

LEMMATIZE_REVIEWS_SQL = f"WITH {_LEMMATIZED} SELECT asin, label, text FROM lemmatized"

PREPARE_CORPUS_SQL = f"WITH {_LEMMATIZED} SELECT * FROM corpus"

REVIEW_SENTIMENT_SQL = f"""WITH {_LOADED},
docs AS (SELECT asin, reviewer_id, label, review_text AS text, row_number() OVER () AS doc_key FROM loaded),
""" + r"""
tok AS (
  SELECT d.doc_key, unnest(regexp_extract_all(lower(coalesce(d.text, '')), '[\p{L}'']+')) AS token,
         unnest(list_prepend(NULL, regexp_extract_all(lower(coalesce(d.text, '')), '[\p{L}'']+'))[1:-2]) AS prev
  FROM docs d),
hits AS (
  SELECT t.doc_key, sum(CASE WHEN t.prev IN ('not', 'no', 'never', 'non', 'isn''t', 'don''t', 'didn''t')
                             THEN -0.74 * v.score ELSE v.score END) AS s
  FROM tok t JOIN (SELECT word, avg(score) AS score FROM word_lists WHERE list_name = 'valence' GROUP BY word) v
    ON v.word = t.token
  GROUP BY t.doc_key)
SELECT d.asin, d.reviewer_id, d.label,
       coalesce(h.s, 0.0) / sqrt(coalesce(h.s, 0.0) * coalesce(h.s, 0.0) + 15.0) AS sentiment
FROM docs d LEFT JOIN hits h USING (doc_key)"""

_TF = _LEMMATIZED + r""",
tf AS (
  SELECT doc_id, term, count(*) AS tf FROM (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '\w{2,}')) AS term FROM corpus)
  GROUP BY doc_id, term),
vocab AS (
  SELECT term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY term
  ORDER BY total DESC, term LIMIT 500),
raw AS (
  SELECT tf.doc_id, tf.term,
         tf.tf * (ln((1.0 + (SELECT count(*) FROM corpus)) / (1.0 + v.df)) + 1.0) AS w
  FROM tf JOIN vocab v USING (term))"""

TFIDF_FEATURES_SQL = f"""WITH {_TF}
SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM raw"""

_SPLIT = _LEMMATIZED + """,
splits AS (
  SELECT doc_id,
    CASE WHEN CAST(('0x' || substr(md5('123:' || doc_id), 1, 13)) AS BIGINT) / 4503599627370496.0 < 0.2 THEN 'test'
         WHEN CAST(('0x' || substr(md5('456:' || doc_id), 1, 13)) AS BIGINT) / 4503599627370496.0 < 0.1 THEN 'validation'
         ELSE 'train' END AS split
  FROM corpus)"""

SPLIT_DATASET_SQL = f"WITH {_SPLIT} SELECT * FROM splits"

_VOCAB = _SPLIT + """,
toks AS (
  SELECT c.doc_id, CAST(generate_subscripts(list_filter(string_split(c.text, ' '), lambda w: w <> ''), 1) - 1 AS INTEGER) AS pos,
         unnest(list_filter(string_split(c.text, ' '), lambda w: w <> '')) AS word
  FROM corpus c JOIN splits s USING (doc_id) WHERE s.split <> 'test'),
ranked AS (
  SELECT word, count(*) AS cnt, min(doc_id) AS first_doc,
         min(struct_pack(d := doc_id, p := pos)) AS first
  FROM toks GROUP BY word),
vocabulary AS (
  SELECT word, CAST(row_number() OVER (ORDER BY cnt DESC, first) AS INTEGER) AS id, CAST(cnt AS BIGINT) AS count
  FROM ranked QUALIFY id < 1000)"""

BUILD_VOCABULARY_SQL = f"WITH {_VOCAB} SELECT * FROM vocabulary"

_SEQ = _VOCAB + """,
vmap AS (SELECT map(list(word), list(id)) AS m FROM vocabulary),
seqs AS (
  SELECT doc_id, list_filter(list_transform(list_filter(string_split(text, ' '), lambda w: w <> ''),
                                            lambda w: vm.m[w]), lambda x: x IS NOT NULL) AS ids
  FROM corpus, vmap vm)"""

ENCODE_SEQUENCES_SQL = f"""WITH {_SEQ}
SELECT doc_id, CAST(ids AS INTEGER[]) AS ids, CAST(len(ids) AS INTEGER) AS length FROM seqs"""

PAD_SEQUENCES_SQL = f"""WITH {_SEQ}
SELECT doc_id, CAST(CASE WHEN len(ids) >= 50 THEN ids[len(ids) - 49:]
                         ELSE list_concat(list_transform(range(50 - len(ids)), lambda x: 0), ids) END
                    AS INTEGER[]) AS padded
FROM seqs"""

SEQUENCE_LENGTH_HISTOGRAM_SQL = f"""WITH {_SEQ},
binned AS (SELECT least(len(ids) // 10, 39) AS bin FROM seqs WHERE len(ids) <= 400)
SELECT CAST(b.range AS INTEGER) AS bin, CAST(b.range * 10 AS INTEGER) AS lower,
       CAST(count(binned.bin) AS BIGINT) AS documents
FROM range(40) b LEFT JOIN binned ON binned.bin = b.range
GROUP BY b.range"""

LOAD_WORD_VECTORS_SQL = """
SELECT word, arg_max(vector, line_no) AS vector, CAST(len(arg_max(vector, line_no)) AS INTEGER) AS dim
FROM word_vectors GROUP BY word"""

VECTOR_MOMENTS_SQL = f"""WITH loaded AS ({LOAD_WORD_VECTORS_SQL}),
comps AS (SELECT unnest(vector) AS v FROM loaded)
SELECT count(v) AS components, avg(v) AS mean, stddev_pop(v) AS std FROM comps"""

REVIEW_SOURCE_REJECTS_SQL = """
SELECT source, count(*) AS "rows" FROM product_reviews
WHERE source IS NULL OR source NOT IN ('toys_games', 'garden_outdoor', 'music_instruments', 'office_supplies')
GROUP BY source"""
