import os

import pytest
from pyspark.sql import functions as F

from campanile.functions import text as T
from campanile.plans import catalog, catalog_sql
from tests.oracle import check_against_sql

JOBS = [
    ("app_polarity_range", catalog.run_app_polarity_range, catalog_sql.APP_POLARITY_RANGE_SQL),
    ("clean_catalog", catalog.run_clean_catalog, catalog_sql.CLEAN_CATALOG_SQL),
    ("genre_ratings", catalog.run_genre_ratings, catalog_sql.GENRE_RATINGS_SQL),
    ("genre_ratings_split", catalog.run_genre_ratings_split, catalog_sql.GENRE_RATINGS_SPLIT_SQL),
    ("app_genre_bridge", catalog.run_app_genre_bridge, catalog_sql.APP_GENRE_BRIDGE_SQL),
    ("apps_per_category", catalog.run_apps_per_category, catalog_sql.APPS_PER_CATEGORY_SQL),
    ("category_rating_range", catalog.run_category_rating_range, catalog_sql.CATEGORY_RATING_RANGE_SQL),
    ("catalog_missing_profile", catalog.run_catalog_missing_profile, catalog_sql.CATALOG_MISSING_PROFILE_SQL),
    ("top_income_apps", catalog.run_top_income_apps, catalog_sql.TOP_INCOME_APPS_SQL),
    ("duplicate_app_names", catalog.run_duplicate_app_names, catalog_sql.DUPLICATE_APP_NAMES_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    base = os.path.join(data_root, folder)
    check_against_sql(job(spark, base), sql, base)


def test_edge_values(spark):
    df = spark.createDataFrame([("19M", "10,000+", "$4.99", "4.0.3 and up"),
                                ("512k", "Free", "0", "v2."),
                                ("1,000+", "0", "Everyone", "beta"),
                                ("Varies with device", None, None, None),
                                ("512K", "1+", "$0.99", "NaN")],
                               "size string, installs string, price string, ver string")
    got = df.select(T.size_to_mb(F.col("size")), T.count_to_number(F.col("installs")),
                    T.price_to_number(F.col("price")).cast("double"),
                    T.dotted_version(F.col("ver"))).collect()
    assert [tuple(r) for r in got] == [(19.0, 10000, 4.99, "4.0.3"), (0.512, None, 0.0, "2"),
                                       (0.0, 0, None, None), (None, None, None, None),
                                       (512.0, 1, 0.99, None)]


def test_keep_last_spelling(spark):
    df = spark.createDataFrame([(1, "My App", "x"), (2, "myapp", "y"), (3, "Other", "z")],
                               "line_no bigint, app_name string, v string")
    got = sorted(tuple(r) for r in catalog.keep_last_per_name(df).collect())
    assert got == [(2, "myapp", "y"), (3, "Other", "z")]


def test_bridge_two_genres(spark):
    df = spark.createDataFrame([(1, "Art & Design;Creativity"), (2, "Puzzle"), (3, "A;A")],
                               "line_no bigint, genres string")
    got = sorted(tuple(r) for r in catalog.genre_items(df).collect())
    assert got == [(1, 0, "Art & Design"), (1, 1, "Creativity"), (2, 0, "Puzzle"), (3, 0, "A"), (3, 1, "A")]


def test_one_hot(spark, sf001):
    out = catalog.run_genre_one_hot(spark, sf001)
    clean_cols = len(catalog.CLEAN_COLUMNS)
    extra = out.columns[clean_cols:]
    assert len(extra) == catalog.run_clean_catalog(spark, sf001).select("genres").distinct().count()
    row = out.filter(F.col("genres").isNotNull()).first().asDict()
    assert row[row["genres"]] is True
    assert sum(1 for c in extra if row[c]) == 1


def test_one_hot_has_no_limit_on_values(spark):
    from campanile.plans.catalog import one_hot
    wide = one_hot(spark.range(1200).selectExpr("concat('g', id) AS genre"), "genre")
    assert len(wide.columns) == 1201 and wide.where("g7").first().genre == "g7"
