import datetime as dt

from pyspark.sql import functions as F

from campanile.plans import exams, posts


def test_date_migration_moves_column_last(spark):
    df = spark.createDataFrame([(1, "3/2/2021", "x"), (2, "31/02/2021", "y")], "id int, session_date string, c string")
    out = exams.migrate_date_column(df)
    assert out.columns == ["id", "c", "session_date"]
    assert [r.session_date for r in out.orderBy("id").collect()] == [dt.date(2021, 2, 3), None]


def test_delete_repeats_by_id(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/post_messages.parquet")
    kept = posts.delete_by_ids(msgs, posts.duplicate_ids_to_delete(msgs), "msg_offset")
    first = posts.dedup_posts(msgs)
    assert kept.count() == first.count()
    assert kept.select("msg_offset").exceptAll(first.select("msg_offset")).count() == 0


def test_flatten_status(spark):
    schema = ("created_at timestamp, text string, lang string, "
              "user struct<id: bigint, name: string, followers_count: bigint, friends_count: bigint, location: string>, "
              "entities struct<hashtags: array<struct<text: string>>, user_mentions: array<struct<id: bigint, name: string>>>")
    # A made-up raw status with one hashtag and one mention, and one without entities.
    rows = [(dt.datetime(2024, 2, 5, 20, 1, 2), "ciao #quiz", "it", (7000000000000007, "u", 10, 2, None),
             ([("quiz",)], [(9007199254740993, "Ada")])),
            (dt.datetime(2024, 2, 5, 20, 1, 3), "x", "it", (1, "v", 0, 0, "Roma"), (None, None))]
    out = posts.flatten_status(spark.createDataFrame(rows, schema), "Quiz della Torre").collect()
    assert out[0].user_id == 7000000000000007 and out[0].hashtags == ["quiz"]
    assert out[0].user_mentions_id == [9007199254740993] and out[0].user_mentions_name == ["Ada"]
    assert out[0].created_at == "2024-02-05 20:01:02" and out[0].programme == "Quiz della Torre"
    assert out[1].hashtags == [] and out[1].user_mentions_id == []


def test_replace_literals_applies_pairs_in_order(spark):
    from pyspark.sql import functions as F
    from campanile.functions.text import replace_literals
    # Made-up names: a stray Arabic letter to remove and a spelling to fix.
    df = spark.createDataFrame([("Alنfa Show",), ("al fa",), (None,)], "t string")
    got = [r[0] for r in df.select(replace_literals(F.col("t"), [("ن", ""), ("Alfa", "Alpha")])).collect()]
    assert got == ["Alpha Show", "al fa", None]
