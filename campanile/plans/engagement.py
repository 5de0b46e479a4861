"""How the audience of each airing compares with the posts that it drew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from campanile.functions.dates import add_minutes
from campanile.functions.text import capitalize
from campanile.operators.sentiment import lexicon_from_word_lists, with_sentiment
from campanile.plans.posts import audience_slot_medians, listed_mentions, stored_posts
from campanile.plans.schedule import LEAD_MINUTES, captured_programmes, weekly_schedule
from campanile.session import scratch_path
from campanile.sources.files import write_report
from campanile.sources.tables import materialize, read_table


def airing_posts(airings: DataFrame, mentions: DataFrame, word_lists: DataFrame,
                 lead_minutes: int = LEAD_MINUTES) -> DataFrame:
    """Posts, authors and mean sentiment per ``(_key, start)``, for airings with posts.

    A post belongs to the latest airing of its programme whose capture, ``lead_minutes`` before
    the start, had begun. The starts of a programme travel as one array (an entry per airing),
    so each post finds its airing in its own row, however many posts a programme has.
    """
    starts = airings.groupBy("_key").agg(F.collect_set("start").alias("starts"))
    posts = (mentions.groupBy("programme", "post_id")
             .agg(F.min(F.struct("user_id", "created_local", "text")).alias("post"))
             .select(capitalize(F.col("programme")).alias("_key"), "post.*"))
    begun = add_minutes(F.col("created_local"), lead_minutes)
    placed = (posts.withColumn("begun", begun).join(starts, "_key")
              .withColumn("start", F.array_max(F.filter("starts", lambda s: s <= F.col("begun"))))
              .where("start is not null"))
    return (with_sentiment(placed.select("_key", "start", "user_id", "text"), "text", lexicon_from_word_lists(word_lists))
            .groupBy("_key", "start")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors"),
                 F.avg("sentiment").alias("mean_sentiment")))


def airing_engagement(schedule: DataFrame, audience: DataFrame, mentions: DataFrame,
                      word_lists: DataFrame) -> DataFrame:
    """One row per airing and audience row of its programme and day.

    Airings without posts count 0 posts and have no mean sentiment; airings without an
    audience row drop out. Programme names are compared with only the first letter in upper case.
    """
    airings = (schedule.where("start is not null").select("programme", "start").distinct()
               .withColumn("_key", capitalize(F.col("programme"))))
    medians = audience_slot_medians(audience).withColumn("_key", capitalize(F.col("programme_name")))
    return (airings.withColumn("air_date", F.to_date("start")).join(medians, ["_key", "air_date"])
            .join(airing_posts(airings, mentions, word_lists), ["_key", "start"], "left")
            .select("programme", "air_date", "start", F.coalesce("posts", F.lit(0)).alias("posts"),
                    F.coalesce("authors", F.lit(0)).alias("authors"), "mean_sentiment",
                    "median_amr", "median_shr"))


def run_airing_engagement(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the report table and return it."""
    words = read_table(spark, base, "word_lists")
    schedule = weekly_schedule(read_table(spark, base, "programme_pages"), captured_programmes(words))
    mentions = listed_mentions(stored_posts(read_table(spark, base, "post_messages")), words)
    report = airing_engagement(schedule, read_table(spark, base, "audience"), mentions, words)
    return materialize(report, out or scratch_path(spark, "airing_engagement"))


def _correlation(value: str) -> F.Column:
    """Pearson correlation with ``posts`` over finite values; NULL where either does not vary."""
    finite = ~F.isnan(value) & (F.abs(value) < float("inf"))
    x, y = F.when(finite, F.col("posts").cast("double")), F.when(finite, F.col(value))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # Not F.corr, which fails on a group without variance.
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def audience_post_correlation(airings: DataFrame) -> DataFrame:
    """How closely the posts on an airing go with its share and rating, per programme and over 'all'."""
    figures = [F.count(F.lit(1)).alias("airings"), _correlation("median_shr").alias("shr_correlation"),
               _correlation("median_amr").alias("amr_correlation")]
    return airings.groupBy("programme").agg(*figures).unionByName(
        airings.agg(*figures).select(F.lit("all").alias("programme"), "airings", "shr_correlation", "amr_correlation"))


def run_audience_post_correlation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Export the airings and the correlations as CSV reports and return the correlations."""
    root = out or scratch_path(spark, "audience_reports")
    airings = run_airing_engagement(spark, base, f"{root}/airings")
    result = materialize(audience_post_correlation(airings), f"{root}/correlations")
    write_report(airings, f"{root}/airings_csv", "csv")
    write_report(result, f"{root}/correlations_csv", "csv")
    return result
