"""Cleaning and summaries of a scraped app catalogue.

The raw listing has one row per scraped line (``line_no`` gives file order; later
lines win), dirty number texts, a device sentinel, NaN ratings and repeated apps whose
names differ only in case or spaces. ``clean_catalog`` types and deduplicates it in a
single shuffle (a partial ``max_by`` aggregate per name key); every summary reads the
cleaned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from campanile.functions.text import (count_to_number, dotted_version, name_key, nan_to_null,
                                      price_to_number, size_to_mb)
from campanile.sources.tables import materialize, read_table
from campanile.session import scratch_path

DEVICE_SENTINEL = "Varies with device"
CLEAN_COLUMNS = ["line_no", "app_name", "category", "rating", "size_mb", "installs", "price",
                 "genres", "current_ver", "android_ver", "income"]


def null_sentinels(df: DataFrame, sentinels: tuple[str, ...] = (DEVICE_SENTINEL,)) -> DataFrame:
    """Every string cell equal to a sentinel becomes NULL."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.simpleString() == "string":
            c = F.when(~c.isin(*sentinels), c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def keep_last_per_name(df: DataFrame, name: str = "app_name", order: str = "line_no") -> DataFrame:
    """One row per name key (lower case, ASCII spaces removed): the one with the highest order.

    ``max_by`` is combined map-side, so a key repeated on a large share of lines costs
    one row per partition in the shuffle.
    """
    cols = df.columns
    return (df.groupBy(name_key(F.col(name)).alias("_key"))
            .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
            .select("_row.*"))


def clean_catalog(apps: DataFrame) -> DataFrame:
    """Typed, deduplicated catalogue with estimated income (price x installs)."""
    raw = null_sentinels(apps)
    typed = raw.select(
        "line_no", "app_name", "category",
        nan_to_null(F.col("rating")).alias("rating"),
        size_to_mb(F.col("size")).alias("size_mb"),
        count_to_number(F.col("installs")).alias("installs"),
        price_to_number(F.col("price")).alias("price"),
        "genres",
        dotted_version(F.col("current_ver")).alias("current_ver"),
        dotted_version(F.col("android_ver")).alias("android_ver"))
    kept = keep_last_per_name(typed)
    income = (F.col("price") * F.col("installs").cast("decimal(20,0)")).cast("decimal(32,2)")
    return kept.withColumn("income", income).select(*CLEAN_COLUMNS)


def genre_ratings(clean: DataFrame) -> DataFrame:
    """Mean rating per whole ``genres`` text, best first."""
    return (clean.groupBy("genres")
            .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("apps"))
            .orderBy(F.col("mean_rating").desc_nulls_last(), F.col("genres")))


def genre_items(clean: DataFrame) -> DataFrame:
    """One row per cleaned app and genre item, with its 0-based position, repeats kept."""
    return clean.select("line_no", F.posexplode(F.split(F.col("genres"), ";"))
                        .alias("position", "genre"))


def genre_ratings_split(clean: DataFrame) -> DataFrame:
    """Mean rating per single genre; an app with two genres counts for both."""
    items = clean.select("rating", F.explode(F.array_distinct(F.split(F.col("genres"), ";")))
                         .alias("genre"))
    return (items.groupBy("genre")
            .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("apps"))
            .orderBy(F.col("mean_rating").desc_nulls_last(), F.col("genre")))


def apps_per_category(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("category")
            .agg(F.count(F.lit(1)).alias("apps"), F.count("rating").alias("rated_apps"))
            .orderBy(F.col("apps").desc(), F.col("category")))


def category_rating_range(clean: DataFrame) -> DataFrame:
    return (clean.filter(F.col("rating").isNotNull()).groupBy("category")
            .agg(F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
                 F.avg("rating").alias("mean_rating")))


def missing_profile(df: DataFrame, nan_columns: tuple[str, ...] = ()) -> DataFrame:
    """Fraction of missing values per column (NULL, or NaN for ``nan_columns``), in one pass."""
    aggs = []
    for c in df.columns:
        missing = F.col(c).isNull()
        if c in nan_columns:
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.avg(missing.cast("int")).alias(c))
    wide = df.agg(*aggs)
    return wide.unpivot([], df.columns, "column_name", "missing_fraction").select(
        "column_name", F.col("missing_fraction").cast("double"))


def catalog_missing_profile(apps: DataFrame) -> DataFrame:
    return missing_profile(apps, nan_columns=("rating",))


def top_income_apps(clean: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` apps with the highest known income; ties by lower line number."""
    return (clean.filter(F.col("income").isNotNull())
            .orderBy(F.col("income").desc(), F.col("line_no").asc()).limit(n)
            .select("line_no", "app_name", "installs", "price", "income"))


def duplicate_app_names(apps: DataFrame) -> DataFrame:
    """Name keys found on two or more raw lines, their line numbers and the kept line."""
    return (apps.groupBy(name_key(F.col("app_name")).alias("name_key"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sort_array(F.collect_list("line_no")).alias("line_nos"),
                 F.max("line_no").alias("kept_line"))
            .filter(F.col("lines") >= 2))


def one_hot(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Append one boolean column per distinct value of ``col``.

    The distinct values name the new columns, so they reach the driver; the indicator columns
    are one projection. A missing value is all false.
    """
    values = [r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().orderBy(col).collect()]
    flags = [F.coalesce(F.col(col) == F.lit(v), F.lit(False)).alias(f"{prefix}{v}") for v in values]
    return df.select("*", *flags)


def app_polarity_range(clean: DataFrame, app_reviews: DataFrame) -> DataFrame:
    """Lowest and highest review polarity of each catalogued app that has a review.

    Names are compared in lower case without spaces. Reviews are reduced to one row per name
    before the join; NULL and NaN polarities are left out, so both ends can be NULL.
    """
    polarity = nan_to_null(F.col("sentiment_polarity"))
    ranges = (app_reviews.groupBy(name_key(F.col("app_name")).alias("_key"))
              .agg(F.min(polarity).alias("min_polarity"), F.max(polarity).alias("max_polarity")))
    return (clean.select("line_no", "app_name", name_key(F.col("app_name")).alias("_key"))
            .join(ranges, "_key").select("line_no", "app_name", "min_polarity", "max_polarity"))


def write_clean_catalog(clean: DataFrame, path: str) -> DataFrame:
    return materialize(clean, path)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _clean(spark: SparkSession, base: str) -> DataFrame:
    return clean_catalog(read_table(spark, base, "apps"))


def run_clean_catalog(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the cleaned catalogue and return the written table."""
    return write_clean_catalog(_clean(spark, base), out or scratch_path(spark, "clean_catalog"))


def run_genre_ratings(spark: SparkSession, base: str) -> DataFrame:
    return genre_ratings(_clean(spark, base))


def run_genre_ratings_split(spark: SparkSession, base: str) -> DataFrame:
    return genre_ratings_split(_clean(spark, base))


def run_app_genre_bridge(spark: SparkSession, base: str) -> DataFrame:
    return genre_items(_clean(spark, base))


def run_apps_per_category(spark: SparkSession, base: str) -> DataFrame:
    return apps_per_category(_clean(spark, base))


def run_category_rating_range(spark: SparkSession, base: str) -> DataFrame:
    return category_rating_range(_clean(spark, base))


def run_catalog_missing_profile(spark: SparkSession, base: str) -> DataFrame:
    return catalog_missing_profile(read_table(spark, base, "apps"))


def run_top_income_apps(spark: SparkSession, base: str) -> DataFrame:
    return top_income_apps(_clean(spark, base))


def run_duplicate_app_names(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_app_names(read_table(spark, base, "apps"))


def run_app_polarity_range(spark: SparkSession, base: str) -> DataFrame:
    return app_polarity_range(_clean(spark, base), read_table(spark, base, "app_reviews"))


def run_genre_one_hot(spark: SparkSession, base: str) -> DataFrame:
    return one_hot(_clean(spark, base), "genres")
