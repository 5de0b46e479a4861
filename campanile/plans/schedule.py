"""TV listings: programme airings from listing pages, and the capture gate for posts.

Each listing entry has a title (``span.programma``), a ``Type (N')`` duration
(``span.durata``) and a local ``HH:MM`` clock (``div.orario``). The three element lists
of a page are paired by position, stopping at the shortest list, as the listing is
read; an entry without a duration therefore shifts the pairing of the entries after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from campanile.functions.dates import add_minutes, at_utc, italian_weekday, time_on_date, to_event_time
from campanile.functions.text import capitalize, digits_to_int
from campanile.sources.pages import extract_elements, listing_elements
from campanile.sources.tables import read_table

TITLE, DURATION, CLOCK = ("span", "programma"), ("span", "durata"), ("div", "orario")
DAY = dt.date(2024, 2, 5)
PROGRAMME = "Quiz della Torre"
KIND = "Quiz"
LEAD_MINUTES = 15
OFFSET_HOURS = 1


def first_channel_pages(pages: DataFrame) -> DataFrame:
    """The first-channel page of each listing date (lowest page_id of that date)."""
    first = pages.groupBy("listing_date").agg(F.min("page_id").alias("page_id"))
    return pages.join(first, ["listing_date", "page_id"], "left_semi")


def listing_entries(pages: DataFrame) -> DataFrame:
    """``(page_id, listing_date, channel, n, title, type, minutes, clock, start, end)``.

    The nth title, duration and clock of a page pair up; a position missing one of the
    three is dropped. Pages are parsed once, and the pairing is one aggregation over
    ``(page_id, n)`` groups of at most three element rows.
    """
    elems = extract_elements(pages, [TITLE, DURATION, CLOCK])
    texts = [F.max(F.when(F.col("spec") == i, F.col("text"))).alias(name)
             for i, name in enumerate(["title", "duration", "clock"])]
    counts = [F.count_if(F.col("spec") == i).alias(f"_k{i}") for i in range(3)]
    paired = (elems.groupBy("page_id", F.col("pos").alias("n")).agg(*texts, *counts)
              .filter((F.col("_k0") > 0) & (F.col("_k1") > 0) & (F.col("_k2") > 0))
              .drop("_k0", "_k1", "_k2"))
    kind = F.trim(F.split_part(F.col("duration"), F.lit("("), F.lit(1)))
    minutes = digits_to_int(F.col("duration"))
    meta = pages.select("page_id", "listing_date", "channel")
    start = time_on_date(F.col("clock"), F.col("listing_date"))
    return (paired.join(meta, "page_id")
            .select("page_id", "listing_date", "channel", "n", "title", kind.alias("type"),
                    minutes.alias("minutes"), "clock", start.alias("start"),
                    add_minutes(start, F.col("minutes")).alias("end")))


def programme_schedule(pages: DataFrame, day: dt.date = DAY, programme: str = PROGRAMME,
                       kind: str = KIND) -> DataFrame:
    """Start, end, hashtag and weekday of the last airing of ``programme`` of type ``kind``
    on the first-channel listing of ``day``."""
    todays = first_channel_pages(pages.filter(F.col("listing_date") == F.lit(day)))
    entries = listing_entries(todays).filter((F.col("title") == programme) & (F.col("type") == kind))
    last = entries.groupBy("title").agg(F.max_by(F.struct("start", "end"), F.struct("page_id", "n"))
                                        .alias("_e"))
    return last.select(F.col("title").alias("programme"),
                       F.col("_e.start").alias("start"), F.col("_e.end").alias("end"),
                       F.lower(F.trim(F.col("title"))).alias("hashtag"),
                       italian_weekday(F.col("_e.start")).alias("weekday"))


def weekly_schedule(pages: DataFrame, programmes: DataFrame) -> DataFrame:
    """Every airing of the listed programmes (a column ``programme``; capitalised titles are
    compared) on any page."""
    keys = programmes.select(capitalize(F.col("programme")).alias("_key")).distinct()
    return (listing_entries(pages).withColumn("_key", capitalize(F.col("title"))).join(keys, "_key", "left_semi")
            .select("page_id", "listing_date", "channel", F.col("title").alias("programme"),
                    "type", "start", "end", "minutes"))


def captured_programmes(word_lists: DataFrame) -> DataFrame:
    """Programme names of the tracked keywords."""
    return (word_lists.filter((F.col("list_name") == "track_keyword") & F.col("value").isNotNull())
            .select(F.col("value").alias("programme")).distinct())


def first_starts(schedule: DataFrame) -> DataFrame:
    """``(_key, first_start)``: the earliest known start of each programme of a schedule."""
    return (schedule.where("start is not null").groupBy(capitalize(F.col("programme")).alias("_key"))
            .agg(F.min("start").alias("first_start")))


def captured(statuses: DataFrame, created_local: F.Column, starts: DataFrame,
             lead_minutes: int = LEAD_MINUTES) -> DataFrame:
    """Statuses of a programme from ``lead_minutes`` before its first start on; there is no end.

    A status without a readable time passes, and one of a programme without a start does not.
    ``starts`` has a row per programme, so this also works on a stream.
    """
    begin = add_minutes(F.col("first_start"), F.lit(-lead_minutes))
    return (statuses.withColumn("_key", capitalize(F.col("programme"))).join(starts, "_key")
            .where(created_local.isNull() | (created_local >= begin)).select(*statuses.columns))


def capture_gate(messages: DataFrame, schedule: DataFrame, offset_hours: int = OFFSET_HOURS,
                 lead_minutes: int = LEAD_MINUTES) -> DataFrame:
    """Messages of a scheduled programme created at or after its capture start.

    capture start (UTC) = local start - ``offset_hours`` - ``lead_minutes``; there is no
    end. Works on a stream as well: the schedule is a small static table (one row per
    programme of one day), joined by broadcast.
    """
    gate = schedule.select(
        capitalize(F.col("programme")).alias("_key"),
        at_utc(F.timestamp_add("MINUTE", F.lit(-lead_minutes),
                               F.timestamp_add("HOUR", F.lit(-offset_hours), F.col("start"))))
        .alias("capture_start_utc"))
    msgs = messages.select("msg_offset", "programme",
                           to_event_time(F.col("created_at")).alias("created_utc"),
                           capitalize(F.col("programme")).alias("_key"))
    return (msgs.join(F.broadcast(gate), "_key")
            .filter(F.col("created_utc") >= F.col("capture_start_utc"))
            .select("msg_offset", "programme", "created_utc", "capture_start_utc"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def run_listing_elements(spark: SparkSession, base: str) -> DataFrame:
    return listing_elements(read_table(spark, base, "programme_pages"), *TITLE)


def run_programme_schedule(spark: SparkSession, base: str) -> DataFrame:
    return programme_schedule(read_table(spark, base, "programme_pages"))


def run_weekly_schedule(spark: SparkSession, base: str) -> DataFrame:
    programmes = captured_programmes(read_table(spark, base, "word_lists"))
    return weekly_schedule(read_table(spark, base, "programme_pages"), programmes)


def run_stream_capture_gate(spark: SparkSession, base: str) -> DataFrame:
    schedule = programme_schedule(read_table(spark, base, "programme_pages"))
    return capture_gate(read_table(spark, base, "post_messages"), schedule)
