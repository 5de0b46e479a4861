"""Social posts captured for TV programmes: localisation, clean-up, mentions, sentiment.

``post_messages`` is the message topic read as a table (``msg_offset`` is the position in
the topic). The batch functions here define what the streaming ingestion
(``campanile.streaming.ingest``) appends to the post table; both use the same column
expressions, so a stream and a batch over the same messages agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from campanile.functions.dates import shift_hours, to_event_time, utc_wall_clock
from campanile.functions.numeric import row_median
from campanile.functions.text import capitalize, lower_strip, strip_emoji, title_case
from campanile.operators.lookup import look_up
from campanile.operators.sentiment import lexicon_from_word_lists, with_sentiment
from campanile.sources.tables import materialize, read_table
from campanile.session import scratch_path

OFFSET_HOURS = 1
CUTOFF = dt.datetime(2024, 2, 10, 0, 0, 0)
POST_COLUMNS = ["post_id", "user_id", "username", "created_local", "followers", "friends",
                "location", "text", "hashtags", "user_mentions_id", "user_mentions_name",
                "programme"]


# ---------------------------------------------------------------------------
# Time
# ---------------------------------------------------------------------------

def parse_error(raw: Column, parsed: Column) -> Column:
    """'missing' for NULL text, 'bad_format' when no layout parses, else NULL."""
    return F.when(raw.isNull(), F.lit("missing")).when(parsed.isNull(), F.lit("bad_format"))


def localize(messages: DataFrame, offset_hours: int = OFFSET_HOURS) -> DataFrame:
    """Add ``created_utc``, ``created_local`` (zone-less, offset applied) and ``error``."""
    utc = to_event_time(F.col("created_at"))
    return messages.select(
        "*", utc.alias("created_utc"),
        shift_hours(utc_wall_clock(utc), offset_hours).alias("created_local"),
        parse_error(F.col("created_at"), utc).alias("error"))


def localize_posts(messages: DataFrame, offset_hours: int = OFFSET_HOURS) -> DataFrame:
    return localize(messages, offset_hours).select("msg_offset", "created_utc", "created_local",
                                                    "error")


def post_rejects(messages: DataFrame) -> DataFrame:
    """Messages whose creation time cannot be read, with the reason."""
    utc = to_event_time(F.col("created_at"))
    return (messages.select("msg_offset", "created_at",
                            parse_error(F.col("created_at"), utc).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def purge_through(df: DataFrame, ts: str, cutoff: dt.datetime) -> DataFrame:
    """Drop rows at or before ``cutoff``; rows with no time stay."""
    return df.filter((F.col(ts) > F.lit(cutoff).cast("timestamp_ntz")) | F.col(ts).isNull())


def purge_before_cutoff(messages: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    return purge_through(localize(messages).select("msg_offset", "created_local"),
                         "created_local", cutoff)


# ---------------------------------------------------------------------------
# Repeats
# ---------------------------------------------------------------------------

def keep_first(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the one with the lowest ``order``.

    ``min_by`` is combined map-side, so a key that holds a large share of rows (an
    automated account repeating a few texts) never gathers in one task.
    """
    cols = df.columns
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_row"))
            .select("_row.*"))


def dedup_posts(messages: DataFrame) -> DataFrame:
    """Per (user_id, text), compared exactly, the message earliest in the topic."""
    return keep_first(messages.select("msg_offset", "user_id", "text", "created_at", "programme"),
                      ["user_id", "text"], "msg_offset")


def duplicate_post_groups(messages: DataFrame) -> DataFrame:
    """(user_id, text) pairs sent more than once, with all their offsets and the kept one."""
    return (messages.groupBy("user_id", "text")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.sort_array(F.collect_list("msg_offset")).alias("msg_offsets"),
                 F.min("msg_offset").alias("kept"))
            .filter(F.col("copies") >= 2))


def stored_posts(messages: DataFrame, offset_hours: int = OFFSET_HOURS,
                 cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """The post table: parsed messages, first per (user_id, text), after the cutoff."""
    parsed = localize(messages, offset_hours).filter(F.col("error").isNull())
    first = keep_first(parsed, ["user_id", "text"], "msg_offset")
    kept = purge_through(first, "created_local", cutoff)
    return kept.select(F.col("msg_offset").alias("post_id"), *POST_COLUMNS[1:])


# ---------------------------------------------------------------------------
# Tracking
# ---------------------------------------------------------------------------

def _words(text: Column) -> Column:
    """Runs of letters and digits without regard to case, and an empty one."""
    # Letters whose other forms the pattern takes for the same: dotted I, final sigma, long s, micro sign.
    folded = F.translate(F.lower(F.translate(text, "\u0130", "i")), "\u03c2\u017f\u00b5", "\u03c3s\u03bc")
    return F.array_append(F.split(folded, r"[^\p{L}\p{N}]+"), F.lit(""))


def _holds_phrase(text: Column, phrase: Column) -> Column:
    """Whether the phrase is in the text, ignoring case and not inside a longer word."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(phrase, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.rlike(text, F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), quoted, F.lit(r")(?![\p{L}\p{N}])")))


def track_keywords(word_lists: DataFrame) -> DataFrame:
    """The tracked keywords, as a column ``word``."""
    return word_lists.filter(F.col("list_name") == "track_keyword").select("word").distinct()


def track(messages: DataFrame, keywords: DataFrame | list[str], languages: tuple[str, ...] = ("it",)) -> DataFrame:
    """Messages (or statuses) in a tracked language whose text holds a keyword as a whole word.

    Keywords (a column ``word``, or a list) are filed under their longest word, which the text
    must hold too; only the phrases filed under its words are compared with a text. So any number
    of keywords can be tracked, on a stream up to the size that a plan can carry (``look_up``).
    Keywords without a letter or digit, such as single emoji, are compared with every text.
    """
    columns = messages.columns
    if isinstance(keywords, list):
        keywords = messages.sparkSession.createDataFrame([(k,) for k in keywords], "word string")
    longest = F.array_max(F.transform(_words(F.col("word")), lambda t: F.struct(F.length(t).alias("n"), t.alias("t"))))["t"]
    index = (keywords.where("word <> ''").select(longest.alias("start"), "word")
             .groupBy("start").agg(F.collect_set("word").alias("phrases")))
    tracked, filed = look_up(messages.filter(F.col("lang").isin(*languages)), _words(F.col("text")),
                             index, "start", "phrases", "array<string>")
    found = F.exists(_words(F.col("text")), lambda t: F.exists(
        F.coalesce(filed.get(t), F.array().cast("array<string>")), lambda phrase: _holds_phrase(F.col("text"), phrase)))
    return tracked.filter(found).select(*columns)


def stream_track(messages: DataFrame, keywords: DataFrame | list[str],
                 languages: tuple[str, ...] = ("it",)) -> DataFrame:
    return track(messages.select("msg_offset", "user_id", "text", "lang", "programme"), keywords, languages)


# ---------------------------------------------------------------------------
# Mentions
# ---------------------------------------------------------------------------

def normalise_mention(c: Column) -> Column:
    """Lower case, outer whitespace stripped, then emoji ranges removed (no second trim)."""
    return strip_emoji(lower_strip(c))


def listed_mentions(posts: DataFrame, word_lists: DataFrame) -> DataFrame:
    """One row per post and mention of a listed person, with a display name.

    The allow-list is semi-joined; Spark broadcasts it when its size allows.
    """
    allowed = (word_lists.filter(F.col("list_name") == "mention_allow")
               .select(F.lower(F.col("word")).alias("mention")).distinct())
    exploded = posts.select("post_id", "user_id", "created_local", "text", "programme",
                            F.posexplode("user_mentions_name").alias("position", "raw"))
    normed = exploded.withColumn("mention", normalise_mention(F.col("raw")))
    return (normed.join(allowed, "mention", "left_semi")
            .select("post_id", F.col("position").cast("int"), "user_id", "created_local",
                    "text", "programme", "mention", title_case(F.col("mention")).alias("display_name")))


def mentions_per_person(mentions: DataFrame) -> DataFrame:
    return (mentions.groupBy("programme", "display_name")
            .agg(F.count_distinct("post_id").alias("posts"), F.count(F.lit(1)).alias("mentions")))


def post_sentiment(mentions: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Lexicon sentiment of each distinct (programme, post) of the mention table."""
    posts = mentions.select("post_id", "programme", "text").dropDuplicates(["programme", "post_id"])
    return with_sentiment(posts, "text", lexicon_from_word_lists(word_lists))


# ---------------------------------------------------------------------------
# Audience
# ---------------------------------------------------------------------------

def audience_slot_medians(audience: DataFrame, slots: int = 4) -> DataFrame:
    return audience.select(
        "programme_name", "air_date",
        row_median([f"amr_{i}" for i in range(1, slots + 1)]).alias("median_amr"),
        row_median([f"shr_{i}" for i in range(1, slots + 1)]).alias("median_shr"))


def audience_vs_posts(audience: DataFrame, mentions: DataFrame) -> DataFrame:
    """Each audience row joined to the distinct posts with a listed mention of its programme."""
    per_programme = (mentions.groupBy("programme")
                     .agg(F.count_distinct("post_id").alias("unique_posts"))
                     .withColumn("_key", capitalize(F.col("programme"))))
    medians = audience_slot_medians(audience).withColumn("_key", capitalize(F.col("programme_name")))
    return (medians.join(per_programme, "_key")
            .select("programme", "air_date", "median_amr", "median_shr", "unique_posts"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "post_messages")


def _mentions(spark: SparkSession, base: str) -> DataFrame:
    return listed_mentions(stored_posts(_messages(spark, base)), read_table(spark, base, "word_lists"))


def run_localize_posts(spark: SparkSession, base: str) -> DataFrame:
    return localize_posts(_messages(spark, base))


def run_post_rejects(spark: SparkSession, base: str) -> DataFrame:
    return post_rejects(_messages(spark, base))


def run_purge_before_cutoff(spark: SparkSession, base: str) -> DataFrame:
    return purge_before_cutoff(_messages(spark, base))


def run_dedup_posts(spark: SparkSession, base: str) -> DataFrame:
    return dedup_posts(_messages(spark, base))


def run_duplicate_post_groups(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_post_groups(_messages(spark, base))


def run_stored_posts(spark: SparkSession, base: str) -> DataFrame:
    return stored_posts(_messages(spark, base))


def run_stream_track(spark: SparkSession, base: str) -> DataFrame:
    return stream_track(_messages(spark, base), track_keywords(read_table(spark, base, "word_lists")))


def run_listed_mentions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the mention table partitioned by programme and return it."""
    return materialize(_mentions(spark, base), out or scratch_path(spark, "mentions"),
                       partition_by=["programme"]).select(
        "post_id", "position", "user_id", "created_local", "text", "programme", "mention",
        "display_name")


def run_mentions_per_person(spark: SparkSession, base: str) -> DataFrame:
    return mentions_per_person(_mentions(spark, base))


def run_post_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return post_sentiment(_mentions(spark, base), read_table(spark, base, "word_lists"))


def run_audience_slot_medians(spark: SparkSession, base: str) -> DataFrame:
    return audience_slot_medians(read_table(spark, base, "audience"))


def run_audience_vs_posts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replace the exported audience-versus-posts table and return it."""
    result = audience_vs_posts(read_table(spark, base, "audience"), _mentions(spark, base))
    return materialize(result, out or scratch_path(spark, "audience_vs_posts"))


# ---------------------------------------------------------------------------
# CSV export of the post table
# ---------------------------------------------------------------------------

EXPORT_COLUMNS = ["post_id", "user_id", "username", "created_local", "text", "user_mentions_name",
                  "programme"]
EXPORT_SCHEMA = ("post_id bigint, user_id bigint, username string, created_local timestamp_ntz, "
                 "text string, user_mentions_name string, programme string")


def export_posts_csv(stored: DataFrame, path: str) -> None:
    """Write the post table as CSV; the mention list is stored as JSON text."""
    from campanile.sources.files import write_csv
    write_csv(stored.select(*EXPORT_COLUMNS), path)


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a post CSV export back, the mention list restored from its JSON text."""
    from campanile.sources.files import json_to_list, scan_csv
    df = scan_csv(spark, path, EXPORT_SCHEMA)
    return df.withColumn("user_mentions_name", json_to_list(F.col("user_mentions_name")))


# ---------------------------------------------------------------------------
# Store maintenance and raw statuses
# ---------------------------------------------------------------------------

def delete_by_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not listed in ``ids`` (an anti-join; ids never reach the driver)."""
    return df.join(ids.select(key).distinct(), key, "left_anti")


def duplicate_ids_to_delete(messages: DataFrame) -> DataFrame:
    """Offsets of every repeated (user_id, text) message except the first copy."""
    groups = duplicate_post_groups(messages)
    return groups.select(F.explode(F.array_remove(F.col("msg_offsets"), F.col("kept")))
                         .alias("msg_offset"))


def post_deletions(store: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Every post that a clean-up of the store deletes, with the reason.

    ``store`` holds localised messages. First the repeats of a (user_id, text) pair go: reason
    'repeat', and kept names the copy with the lowest msg_offset. Of the others, those created at
    or before the cutoff go: reason 'old'.
    """
    firsts = store.groupBy("user_id", "text").agg(F.min("msg_offset").alias("kept"))
    same = [firsts[c].eqNullSafe(store[c]) for c in ("user_id", "text")]
    repeated = F.col("msg_offset") > F.col("kept")
    old = F.col("created_local") <= F.lit(cutoff).cast("timestamp_ntz")
    return (store.join(firsts, same)
            .select("msg_offset", F.when(repeated, "repeat").when(old, "old").alias("reason"),
                    F.when(repeated, F.col("kept")).alias("kept"))
            .where("reason is not null"))


def run_post_deletions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the deletions, and the store without the deleted posts; return the deletions."""
    root = out or scratch_path(spark, "post_store")
    store = localize(_messages(spark, base)).where("error is null")
    deleted = materialize(post_deletions(store), f"{root}/deleted")
    materialize(delete_by_ids(store, deleted, "msg_offset"), f"{root}/posts")
    return deleted


def pluck(items: str, field: str) -> Column:
    """One field of every record of a list; an absent list gives an empty list."""
    return F.coalesce(F.transform(F.col(items), lambda r: r[field]), F.array())


def flatten_status(statuses: DataFrame, programme: str | Column, *keep: str) -> DataFrame:
    """Project raw nested statuses to the flat topic message and tag the programme that the
    capture ran for (a name, or a column that holds it). Columns named in ``keep`` come first.

    Expects ``created_at`` (text, or a timestamp), ``text``, ``lang``, ``user`` (id, name,
    followers_count, friends_count, location) and ``entities`` (hashtags[].text,
    user_mentions[].id/name).
    """
    return statuses.select(
        *keep, F.col("user.id").cast("long").alias("user_id"),
        F.col("user.name").alias("username"),
        F.col("created_at").cast("string").alias("created_at"),
        F.col("user.followers_count").cast("long").alias("followers"),
        F.col("user.friends_count").cast("long").alias("friends"),
        F.col("user.location").alias("location"),
        "text", "lang",
        pluck("entities.hashtags", "text").alias("hashtags"),
        pluck("entities.user_mentions", "id").cast("array<bigint>").alias("user_mentions_id"),
        pluck("entities.user_mentions", "name").alias("user_mentions_name"),
        (F.lit(programme) if isinstance(programme, str) else programme).alias("programme"))
