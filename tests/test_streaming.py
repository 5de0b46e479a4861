import os
import time

from pyspark.sql import functions as F

from campanile.plans import posts
from campanile.streaming import ingest


def _write_topic_part(df, folder, name):
    tmp = os.path.join(folder, f"_{name}")
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))
    time.sleep(1.1)  # file streams read oldest first; keep modification times apart


def test_ingest_survives_restart_and_equals_batch(spark, sf001, tmp_path):
    messages = spark.read.parquet(f"{sf001}/post_messages.parquet")
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    bounds = [0, 3000, 6000, 10 ** 12]
    out, rejects, ckpt = str(tmp_path / "posts"), str(tmp_path / "rejects"), str(tmp_path / "ckpt")

    def run():
        stream = ingest.read_topic_files(spark, topic, messages.schema, max_files_per_trigger=1,
                                         file_glob="part*.parquet")
        ingest._await(ingest.ingest_posts(stream, out, rejects, ckpt))

    _write_topic_part(messages.filter(F.col("msg_offset") < bounds[1]), topic, "part0")
    run()
    first = spark.read.parquet(out).count()
    for i in (1, 2):
        _write_topic_part(messages.filter((F.col("msg_offset") >= bounds[i]) & (F.col("msg_offset") < bounds[i + 1])),
                          topic, f"part{i}")
    run()
    run()  # nothing new: a rerun adds no rows
    got = spark.read.parquet(out).select(*posts.POST_COLUMNS)
    expected = posts.stored_posts(messages)
    assert 0 < first < got.count()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    rej = spark.read.parquet(rejects)
    assert rej.count() == posts.post_rejects(messages).count()
    assert rej.exceptAll(posts.post_rejects(messages)).count() == 0


def test_repeat_in_later_batch_is_dropped(spark, tmp_path):
    schema = "msg_offset bigint, user_id bigint, text string, created_at string, programme string"
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    # Made-up messages: the pair (1, 'hi') repeats across batches and within one.
    _write_topic_part(spark.createDataFrame([(5, 1, "hi", "x", "p"), (3, 1, "hi", "x", "p"), (4, 2, "hi", "x", "p")],
                                            schema), topic, "part0")
    _write_topic_part(spark.createDataFrame([(9, 1, "hi", "x", "p"), (10, 3, "yo", "x", "p")], schema), topic, "part1")
    stream = ingest.read_topic_files(spark, topic, schema, max_files_per_trigger=1, file_glob="part*.parquet")
    out = str(tmp_path / "out")
    ingest._await([ingest.append_batches(ingest.dedup_stream(stream), out, str(tmp_path / "ckpt"))])
    assert sorted(r.msg_offset for r in spark.read.parquet(out).collect()) == [3, 4, 10]


def test_capture_gate_on_a_stream(spark, sf001, tmp_path):
    from campanile.plans import schedule
    schema = spark.read.parquet(f"{sf001}/post_messages.parquet").schema
    stream = ingest.read_topic_files(spark, sf001, schema, file_glob="post_messages.parquet")
    sched = schedule.run_programme_schedule(spark, sf001)
    out = str(tmp_path / "gate")
    ingest._await([ingest.append_parquet(schedule.capture_gate(stream, sched), out, str(tmp_path / "ckpt"))])
    got = spark.read.parquet(out)
    expected = schedule.run_stream_capture_gate(spark, sf001)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_ingest_odd_rows_equals_batch(spark, data_root, tmp_path):
    """NULL fields, empty lists and repeated pairs keep their values through the stream."""
    odd = os.path.join(data_root, "odd")
    messages = spark.read.parquet(f"{odd}/post_messages.parquet")
    stream = ingest.read_topic_files(spark, odd, messages.schema, file_glob="post_messages.parquet")
    out, rejects = str(tmp_path / "posts"), str(tmp_path / "rejects")
    ingest._await(ingest.ingest_posts(stream, out, rejects, str(tmp_path / "ckpt")))
    got = spark.read.parquet(out).select(*posts.POST_COLUMNS)
    expected = posts.stored_posts(messages)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_topic_is_one_file_or_a_folder_of_files(spark, data_root, tmp_path):
    from campanile.streaming.ingest import run_stream_dedup_posts, run_stream_publish
    base = f"{data_root}/sf0.001"
    posts = spark.read.parquet(f"{base}/post_messages.parquet")
    # Later offsets come first, so that the order of files can't decide which copy stays.
    posts.repartitionByRange(3, posts.msg_offset.desc()).write.parquet(str(tmp_path / "post_messages.parquet"))
    for name in ("word_lists", "programme_pages"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (run_stream_dedup_posts, run_stream_publish):
        one, many = (sorted(map(str, job(spark, folder).collect())) for folder in (base, str(tmp_path)))
        assert one and one == many


def _commit_files(checkpoint):
    return sorted((f for f in os.listdir(os.path.join(checkpoint, "commits")) if f.isdigit()), key=int)


def test_a_batch_that_runs_twice_changes_nothing(spark, tmp_path):
    schema = "msg_offset bigint, user_id bigint, text string, created_at string, programme string"
    topic, out, ckpt = (str(tmp_path / name) for name in ("topic", "out", "ckpt"))
    os.makedirs(topic)
    # Made-up messages; one pair fills most of both files.
    hot = [(k, 1, "hi", "x", "p") for k in range(2, 3000)]
    _write_topic_part(spark.createDataFrame([*hot, (1, 2, "yo", "x", "p")], schema), topic, "part0")
    _write_topic_part(spark.createDataFrame([(o + 5000, *rest) for o, *rest in hot] + [(4000, 3, None, None, "p")], schema), topic, "part1")

    def run():
        stream = ingest.read_topic_files(spark, topic, schema, max_files_per_trigger=1, file_glob="part*.parquet")
        ingest._await([ingest.append_batches(ingest.dedup_stream(stream), out, ckpt)])
        return sorted(r.msg_offset for r in spark.read.parquet(out).collect())

    assert run() == [1, 2, 4000]
    # Forget that the last batch was committed, as after a crash between writing and committing.
    last = _commit_files(ckpt)[-1]
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(ckpt, "commits", name)):
            os.remove(os.path.join(ckpt, "commits", name))
    assert run() == [1, 2, 4000]


def test_repeats_within_a_time_limit(spark, tmp_path):
    topic, out, ckpt = (str(tmp_path / name) for name in ("topic", "out", "ckpt"))
    os.makedirs(topic)
    # Made-up posts: hour of the day, author.
    for name, rows in (("part0", [(1, "a"), (1, "b")]), ("part1", [(2, "a"), (9, "c")]), ("part2", [(10, "d")]), ("part3", [(11, "a")])):
        _write_topic_part(spark.createDataFrame([(f"2024-02-05 {h:02}:00:00", u) for h, u in rows], "at string, author string")
                          .select(F.col("at").cast("timestamp"), "author"), topic, name)
    stream = ingest.read_topic_files(spark, topic, "at timestamp, author string", max_files_per_trigger=1, file_glob="part*.parquet")
    query = ingest.append_parquet(ingest.first_within(stream, ["author"], "at", "3 hours"), out, ckpt)
    ingest._await([query])
    got = sorted((r.at.hour, r.author) for r in spark.read.parquet(out).collect())
    assert got == [(1, "a"), (1, "b"), (9, "c"), (10, "d"), (11, "a")]  # the repeat at 2 is gone, the one at 11 is new
    assert sum(p["stateOperators"][0]["numRowsRemoved"] for p in query.recentProgress if p["stateOperators"]) >= 2


def test_broken_topic_lines_are_set_aside(spark, tmp_path):
    topic = tmp_path / "topic"
    topic.mkdir()
    # Made-up lines: a whole one, one cut off inside the text, an empty object, and no JSON at all.
    whole = '{"msg_offset":9007199254740993,"text":" a\\n\\"b\\" é ","hashtags":["x",null,"x"],"location":null}'
    (topic / "a.json").write_text(whole + "\n" + '{"msg_offset":5,"user_id":7,"text":"hal' + "\n", encoding="utf-8")
    (topic / "b.json").write_text("{}\nnonsense\n", encoding="utf-8")
    rows = ingest.load_topic_archive(spark, str(topic), str(tmp_path / "out")).collect()
    assert sorted((r.msg_offset, r.text, r.hashtags) for r in rows if r.msg_offset) == [(9007199254740993, ' a\n"b" é ', ["x", None, "x"])]
    assert len(rows) == 2
    assert sorted(r.broken for r in spark.read.parquet(str(tmp_path / "out" / "broken")).collect()) == [
        "nonsense", '{"msg_offset":5,"user_id":7,"text":"hal']


def test_capture_stops_and_restarts(spark, tmp_path):
    import datetime as dt
    import json
    folder, root = tmp_path / "statuses", str(tmp_path / "job")
    folder.mkdir()
    page = "<span class=programma>Quiz Uno</span><span class=durata>Quiz (60')</span><div class=orario>20:00</div>"
    pages = spark.createDataFrame([(1, dt.date(2024, 2, 12), "c", "u", page)],
                                  "page_id bigint, listing_date date, channel string, url string, html string")
    words = spark.createDataFrame([("track_keyword", "quiz uno", "quiz uno"), ("track_keyword", "altro", "Altro")],
                                  "list_name string, word string, value string")

    def status(offset, clock, text, user=1, lang="it", programme="QUIZ UNO"):
        return json.dumps({"msg_offset": offset, "created_at": clock, "text": text, "lang": lang, "programme": programme,
                           "user": {"id": user, "name": "n"}, "entities": {}})

    # Made-up statuses. Capture begins at 19:45 local time, which is 18:45 UTC.
    first = [status(1, "2024-02-12 18:44:59", "#Quiz Uno!"), status(2, "2024-02-12 18:45:00", "#Quiz Uno!"),
             status(3, "2024-02-12 19:00:00", "#Quiz Uno!"), status(4, "no time", "quiz uno"),
             status(5, "2024-02-12 19:00:00", "xquiz uno"), status(6, "2024-02-12 19:00:00", "quiz uno", lang="en"),
             status(7, "2024-02-12 19:00:00", "altro", programme="Altro")]
    (folder / "a.json").write_text("\n".join(first))
    run = lambda: sorted(r.post_id for r in ingest.capture_posts(spark, str(folder), pages, words, root).collect())
    assert run() == [2]
    (folder / "b.json").write_text("\n".join([status(8, "2024-02-13 10:00:00", "#Quiz Uno!"), status(9, "2024-02-13 10:00:00", "QUIZ UNO", 2)]))
    assert run() == [2, 9] and run() == [2, 9]
    assert [r.msg_offset for r in spark.read.parquet(f"{root}/rejects").collect()] == [4]
