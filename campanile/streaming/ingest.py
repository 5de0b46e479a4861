"""Structured Streaming ingestion of the post topic.

The topic is read from its earliest position (a Kafka topic, or a folder of message
files read oldest first). Each micro-batch localises creation times, sends unreadable
ones to a rejects table, keeps the first message of every (user_id, text) pair ever
seen, drops posts created at or before the cutoff and appends the rest to the post
table. Seen pairs live in the checkpointed state store, so a restart neither repeats
nor loses posts; the file sinks commit each micro-batch exactly once.

The column logic is the batch logic of ``campanile.plans.posts``; only the repeat
filter differs, because Spark's own ``dropDuplicates`` keeps an arbitrary row of a
micro-batch while this job must keep the lowest topic position.

The whole capture (``capture_posts``) puts a producer in front: raw statuses are filtered by
keyword, language and airtime, flattened and published as JSON lines to a topic, which the
ingestion reads from its start. Each half has its own checkpoint and can stop and restart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from campanile.functions.dates import shift_hours, to_event_time, utc_wall_clock
from campanile.plans.posts import (CUTOFF, OFFSET_HOURS, POST_COLUMNS, flatten_status, localize, purge_through,
                                   stream_track, track, track_keywords)
from campanile.plans.schedule import captured, captured_programmes, first_starts, weekly_schedule
from campanile.session import scratch_path
from campanile.sources.tables import read_table, table_path

#: The fields of a message in a JSON topic.
TOPIC_SCHEMA = ("msg_offset bigint, user_id bigint, username string, created_at string, followers bigint, "
                "friends bigint, location string, text string, hashtags array<string>, "
                "user_mentions_id array<bigint>, user_mentions_name array<string>, programme string")


def read_topic_files(spark: SparkSession, folder: str, schema: StructType | str,
                     max_files_per_trigger: int | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """Parquet message files of a topic folder, oldest first, as a stream; ``file_glob``
    keeps only matching file names."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka_topic(spark: SparkSession, servers: str, topic: str,
                     schema: StructType | str) -> DataFrame:
    """A Kafka topic from its earliest offset, JSON values decoded; ``msg_offset`` is the
    partition offset. Needs the Kafka connector on the classpath."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(F.from_json(F.col("value").cast("string"), schema).alias("m"),
                      F.col("offset").alias("_offset")).select(
        "m.*").withColumn("msg_offset", F.coalesce(F.col("msg_offset"), F.col("_offset")))


def decode_lines(lines: DataFrame, schema: str = TOPIC_SCHEMA) -> DataFrame:
    """Decode JSON text (a column ``value``) and keep the text of broken lines in ``broken``.

    A line that is no whole JSON object has no values at all, not even those before the break.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"}
    decoded = lines.select("value", F.from_json("value", f"{schema}, broken string", options).alias("m"))
    broken = F.when(F.col("m").isNull() | F.col("m.broken").isNotNull(), F.col("value"))
    names = [f.name for f in decoded.schema["m"].dataType.fields if f.name != "broken"]
    return decoded.select(*(F.when(broken.isNull(), F.col("m")[n]).alias(n) for n in names), broken.alias("broken"))


def read_json_topic(spark: SparkSession, folder: str, schema: str = TOPIC_SCHEMA,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic folder of JSON lines, oldest file first, as a stream; see ``decode_lines``."""
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return decode_lines(reader.text(folder).select("value"), schema)


def first_per_key(stream: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Pass only the first row (lowest ``order``) of every key ever seen.

    This is a streaming aggregation, to be written with ``append_batches``. Rows of a key are
    combined before they are shuffled, so a key that fills most of a micro-batch costs a row per
    input partition. Its state, one row per key, is kept by Spark and never expires, so a key seen
    in an early micro-batch is suppressed in every later one: a key is new as long as the earliest
    and the latest micro-batch that it appeared in are the same. Spark logs the time of a
    micro-batch before running it, so a repeated run gives the same rows.
    """
    others = [c for c in stream.columns if c not in keys]
    firsts = (stream.withColumn("_batch", F.current_timestamp()).groupBy(*keys)
              .agg(F.min_by(F.struct(*others), F.col(order)).alias("_row"),
                   F.min("_batch").alias("_first"), F.max("_batch").alias("_last")))
    return firsts.where("_first = _last").select(
        *(F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in stream.columns))


def first_within(stream: DataFrame, keys: list[str], event_time: str, delay: str) -> DataFrame:
    """Drop repeats of a key that come within ``delay`` (such as ``"2 hours"``) of its first row.

    State is removed once the watermark, the latest event time less ``delay``, has passed it, so its
    size follows the traffic of that period and not the age of the stream. Which copy of a micro-batch
    stays is not fixed, and rows without an event time are dropped.
    """
    return (stream.where(F.col(event_time).isNotNull()).withWatermark(event_time, delay)
            .dropDuplicatesWithinWatermark(keys))


def post_stream(messages: DataFrame, offset_hours: int = OFFSET_HOURS,
                cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Stored posts as a stream: parsed, first per (user_id, text), after the cutoff."""
    readable = localize(messages, offset_hours).filter(F.col("error").isNull()).select(
        *messages.columns)
    first = localize(first_per_key(readable, ["user_id", "text"], "msg_offset"), offset_hours)
    return purge_through(first, "created_local", cutoff).select(
        F.col("msg_offset").alias("post_id"), *POST_COLUMNS[1:])


def reject_stream(messages: DataFrame) -> DataFrame:
    return (localize(messages).filter(F.col("error").isNotNull())
            .select("msg_offset", "created_at", F.col("error").alias("reason")))


def append_parquet(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                   name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with a checkpoint (exactly-once file sink)."""
    writer = (df.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def append_batches(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append what an aggregation passes in each micro-batch to a Parquet table.

    Every micro-batch has a folder of its own (partition column ``batch``), which it replaces when it
    runs again after a failure, so rows are neither lost nor repeated.
    """
    def write(rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")

    writer = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_posts(messages: DataFrame, post_table: str, rejects_table: str, checkpoint_root: str,
                 available_now: bool = True, offset_hours: int = OFFSET_HOURS,
                 cutoff: dt.datetime = CUTOFF) -> list[StreamingQuery]:
    """Start the post and reject sinks of one topic stream."""
    return [
        append_batches(post_stream(messages, offset_hours, cutoff), post_table,
                       f"{checkpoint_root}/posts", available_now),
        append_parquet(reject_stream(messages), rejects_table, f"{checkpoint_root}/rejects",
                       available_now),
    ]


def dedup_stream(messages: DataFrame) -> DataFrame:
    """First message per (user_id, text) over the whole topic, as a stream."""
    cols = messages.select("msg_offset", "user_id", "text", "created_at", "programme")
    return first_per_key(cols, ["user_id", "text"], "msg_offset")


def publish(messages: DataFrame, path: str, checkpoint: str, kafka_servers: str | None = None,
            topic: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Send each message as unkeyed JSON (NULL fields kept) to Kafka or to text files."""
    value = F.to_json(F.struct(*[F.col(c) for c in messages.columns]),
                      {"ignoreNullFields": "false"}).alias("value")
    out = messages.select(value)
    if kafka_servers:
        writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                  .option("topic", topic))
    else:
        writer = out.writeStream.format("text").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


RAW_STATUS_SCHEMA = (
    "msg_offset bigint, created_at string, text string, lang string, programme string, "
    "user struct<id: bigint, name: string, followers_count: bigint, friends_count: bigint, location: string>, "
    "entities struct<hashtags: array<struct<text: string>>, user_mentions: array<struct<id: bigint, name: string>>>")


def status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Flat messages from a folder of raw statuses, one JSON document per line, as a stream."""
    statuses = spark.readStream.schema(RAW_STATUS_SCHEMA).json(folder)
    return flatten_status(statuses, F.col("programme"))


def captured_messages(statuses: DataFrame, keywords: DataFrame, starts: DataFrame,
                      offset_hours: int = OFFSET_HOURS) -> DataFrame:
    """The flat messages of those raw statuses that the capture lets through.

    A status needs a tracked keyword and language, and must not come before the capture of its
    programme began (``starts``, see ``first_starts``).
    """
    created_local = shift_hours(utc_wall_clock(to_event_time(F.col("created_at"))), offset_hours)
    passed = captured(track(statuses, keywords), created_local, starts)
    return flatten_status(passed, F.col("programme"), "msg_offset").drop("lang")


def publish_captured(spark: SparkSession, statuses: str, topic: str, checkpoint: str, keywords: DataFrame,
                     starts: DataFrame, available_now: bool = True) -> StreamingQuery:
    """First half of the capture: raw statuses (a folder of JSON lines) to a JSON topic."""
    stream = spark.readStream.schema(RAW_STATUS_SCHEMA).json(statuses)
    return publish(captured_messages(stream, keywords, starts), topic, checkpoint, available_now=available_now)


def store_topic(spark: SparkSession, topic: str, root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Second half: a JSON topic, from its start, to ``posts``, ``rejects`` and ``broken`` under ``root``."""
    lines = read_json_topic(spark, topic)
    messages = lines.where("broken is null").drop("broken")
    return [*ingest_posts(messages, f"{root}/posts", f"{root}/rejects", f"{root}/checkpoints", available_now),
            append_parquet(lines.where("broken is not null").select("broken"), f"{root}/broken",
                           f"{root}/checkpoints/broken", available_now)]


def capture_posts(spark: SparkSession, statuses: str, pages: DataFrame, word_lists: DataFrame, root: str) -> DataFrame:
    """Run both halves to the end of what the status folder holds now and return the post table.

    Run it again with the same ``root`` after more statuses arrived, or after a failure of either half.
    """
    starts = first_starts(weekly_schedule(pages, captured_programmes(word_lists)))
    _await([publish_captured(spark, statuses, f"{root}/topic", f"{root}/checkpoints/topic", track_keywords(word_lists), starts)])
    _await(store_topic(spark, f"{root}/topic", root))
    return spark.read.parquet(f"{root}/posts").select(*POST_COLUMNS)


def load_topic_archive(spark: SparkSession, topic: str, root: str) -> DataFrame:
    """Read a saved JSON topic as a stream into ``messages`` under ``root`` and return that table.

    Broken lines go to ``broken`` with their text and stop nothing.
    """
    lines = read_json_topic(spark, topic)
    messages = lines.where("broken is null").drop("broken")
    _await([append_parquet(messages, f"{root}/messages", f"{root}/checkpoints/messages"),
            append_parquet(lines.where("broken is not null").select("broken"), f"{root}/broken", f"{root}/checkpoints/broken")])
    return spark.read.schema(messages.schema).parquet(f"{root}/messages")


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise RuntimeError(str(q.exception()))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables: the topic is the post_messages table read as a stream
# ---------------------------------------------------------------------------

def _topic(spark: SparkSession, base: str) -> DataFrame:
    path = table_path(base, "post_messages")
    # Written as a pattern: a stream takes a plain path only if it is a folder, and a table may
    # be one file or a folder of files.
    return read_topic_files(spark, path[:-1] + "[t]", spark.read.parquet(path).schema)


def run_ingest_posts(spark: SparkSession, base: str) -> DataFrame:
    """Run the ingestion to the end of the topic and return the post table."""
    root = scratch_path(spark, "ingest")
    _await(ingest_posts(_topic(spark, base), f"{root}/posts", f"{root}/rejects",
                        f"{root}/checkpoints"))
    return spark.read.parquet(f"{root}/posts").select(*POST_COLUMNS)


def run_stream_dedup_posts(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "stream_dedup")
    _await([append_batches(dedup_stream(_topic(spark, base)), f"{root}/out", f"{root}/checkpoint")])
    return spark.read.parquet(f"{root}/out").select("msg_offset", "user_id", "text", "created_at",
                                                    "programme")


def run_stream_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish the tracked messages as JSON lines and return the published values."""
    keywords = track_keywords(read_table(spark, base, "word_lists"))
    root = scratch_path(spark, "publish")
    _await([publish(stream_track(_topic(spark, base), keywords), f"{root}/topic",
                    f"{root}/checkpoint")])
    return spark.read.text(f"{root}/topic")
