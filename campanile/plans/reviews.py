"""Product reviews to a labelled training corpus.

The reviews come from four source files; the source is the class label. Preparation
runs, in order: load (drop reviews without text), clean, remove stop words, keep the
longest review of each product, lemmatise. Cleaning, stop words and lemmas are single
projections with dictionary maps; the only shuffle is the per-product choice, which is a
partial ``min_by`` aggregate (a product holding a large share of reviews is combined
map-side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from campanile.functions.text import (WHITESPACE_CLASS, letters_only, squeeze_whitespace,
                                      strip_escape_tags, strip_urls)
from campanile.operators.lookup import Lookup, look_up, look_up_set, space_tokens
from campanile.operators.sentiment import lexicon_from_word_lists, with_sentiment
from campanile.sources.tables import materialize, read_table
from campanile.session import scratch_path

# The review source files, in label order (label = position in this list).
SOURCES = ("toys_games", "garden_outdoor", "music_instruments", "office_supplies")
REVIEW_COLUMNS = ("asin", "reviewer_id", "review_text", "overall", "review_time")
# Part-of-speech tag prefixes and the lemma dictionary's part of speech.
TAG_PREFIX_POS = (("NN", "n"), ("VB", "v"), ("JJ", "a"), ("R", "r"))


def source_label(source: Column, sources=SOURCES) -> Column:
    """Position of the source in ``sources`` (0-based), NULL for an unknown source."""
    return F.array_position(F.array(*[F.lit(s) for s in sources]), source).cast("int") - 1


def labelled(reviews: DataFrame, sources=SOURCES) -> DataFrame:
    return reviews.withColumn("label", F.when(F.col("source").isin(*sources),
                                              source_label(F.col("source"), sources)))


def load_reviews(reviews: DataFrame, sources=SOURCES) -> DataFrame:
    """Stack the known sources with their label; reviews with NULL text are dropped."""
    return (labelled(reviews, sources)
            .filter(F.col("label").isNotNull() & F.col("review_text").isNotNull())
            .select("asin", "reviewer_id", "review_text", "source", "label"))


def rejected_sources(reviews: DataFrame, sources=SOURCES) -> DataFrame:
    """Rows per source that is not one of the known ones."""
    return (reviews.filter(~F.col("source").isin(*sources) | F.col("source").isNull())
            .groupBy("source").agg(F.count(F.lit(1)).alias("rows")))


def review_missing_profile(reviews: DataFrame, columns=REVIEW_COLUMNS) -> DataFrame:
    """Fraction of NULL values per source and column, before anything is dropped."""
    wide = reviews.groupBy("source").agg(
        *[F.avg(F.col(c).isNull().cast("int")).alias(c) for c in columns])
    return wide.unpivot(["source"], list(columns), "column_name", "missing_fraction").select(
        "source", "column_name", F.col("missing_fraction").cast("double"))


def review_table_shape(reviews: DataFrame, sources=SOURCES) -> DataFrame:
    """Rows before and after dropping NULL texts, per source and for the stacked table."""
    n_columns = len(load_reviews(reviews.limit(0), sources).columns)
    per_source = (reviews.groupBy(F.col("source").alias("table"))
                  .agg(F.count(F.lit(1)).alias("rows_before"),
                       F.count("review_text").alias("rows_after")))
    known = F.col("source").isin(*sources)
    overall = reviews.agg(F.lit("all").alias("table"), F.count(F.lit(1)).alias("rows_before"),
                          F.count_if(known & F.col("review_text").isNotNull()).alias("rows_after"))
    return per_source.unionByName(overall).select(
        "table", F.col("rows_before").cast("long"), F.col("rows_after").cast("long"),
        F.lit(n_columns).cast("int").alias("columns"))


def reviews_per_product(loaded: DataFrame) -> DataFrame:
    """Reviews with a known reviewer per source and product, most first."""
    return (loaded.groupBy("source", "asin").agg(F.count("reviewer_id").alias("reviews"))
            .orderBy(F.col("reviews").desc(), "source", "asin"))


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------

def word_list(word_lists: DataFrame, name: str) -> DataFrame:
    return word_lists.filter(F.col("list_name") == name)


def contraction_table(word_lists: DataFrame) -> DataFrame:
    """Contraction -> expansion; a contraction listed without an expansion is ignored."""
    return (word_list(word_lists, "contraction").filter(F.col("value").isNotNull())
            .groupBy("word").agg(F.min("value").alias("value")))


def whitespace_tokens(text: Column) -> Column:
    return F.split(text, f"{WHITESPACE_CLASS}+")


def expand_contractions(text: Column, contractions: Lookup) -> Column:
    """Each whitespace token of the text that is a listed contraction, left to right,
    is replaced everywhere in the text, also inside longer words, by its expansion."""
    listed = F.filter(whitespace_tokens(text), contractions.contains)
    return F.aggregate(listed, text, lambda acc, t: F.replace(acc, t, contractions.get(t)))


def clean_text(text: Column, contractions: Lookup) -> Column:
    """Lower case, URLs removed, contractions expanded, escaped emoji removed,
    ASCII letters only, single spaces."""
    return clean_after_urls(strip_urls(F.lower(text)), contractions)


def clean_after_urls(t: Column, contractions: Lookup) -> Column:
    """The cleaning steps after lower-casing and URL removal."""
    t = expand_contractions(t, contractions)
    t = strip_escape_tags(t)
    return squeeze_whitespace(letters_only(t))


def clean_review_text(loaded: DataFrame, word_lists: DataFrame) -> DataFrame:
    """The URL-free lower-case text is its own column first: contraction expansion reads
    it twice (its tokens and the text it rewrites)."""
    lowered = loaded.select("asin", "label", "review_text",
                            strip_urls(F.lower(F.col("review_text"))).alias("_lowered"))
    lowered, contractions = look_up(lowered, whitespace_tokens(F.col("_lowered")), contraction_table(word_lists),
                                    "word", "value", "string")
    return lowered.select("asin", "label", "review_text",
                          clean_after_urls(F.col("_lowered"), contractions).alias("clean_text"))


def remove_stop_words(cleaned: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Drop listed stop words (case-sensitive), keeping order and repeats of the rest."""
    cleaned, stops = look_up_set(cleaned, space_tokens(F.col("clean_text")), word_list(word_lists, "stop_word"), "word")
    kept = F.filter(space_tokens(F.col("clean_text")), lambda t: ~stops.contains(t))
    kept_text = cleaned.select("asin", "label", F.array_join(kept, " ").alias("text"))
    return kept_text.select("asin", "label", "text", F.length("text").cast("int").alias("length"))


def longest_review_per_product(docs: DataFrame) -> DataFrame:
    """The longest text per product; ties by smaller text, then smaller label."""
    order = F.struct((-F.col("length")).alias("neg_length"), "text", "label")
    return (docs.groupBy("asin")
            .agg(F.min_by(F.struct("label", "text", "length"), order).alias("_row"))
            .select("asin", "_row.label", "_row.text", "_row.length"))


def lemma_table(word_lists: DataFrame) -> DataFrame:
    """``(word, lemma)``: a word's smallest tag gives its part of speech, and the
    smallest lemma listed for that word and part of speech is its replacement."""
    tags = word_list(word_lists, "tag").groupBy("word").agg(F.min("value").alias("tag"))
    pos = F.lit(None).cast("string")
    for prefix, p in reversed(TAG_PREFIX_POS):
        pos = F.when(F.col("tag").startswith(prefix), F.lit(p)).otherwise(pos)
    tagged = tags.select("word", pos.alias("pos")).filter(F.col("pos").isNotNull())
    lemmas = (word_list(word_lists, "lemma").groupBy("word", "pos")
              .agg(F.min("value").alias("lemma")))
    return tagged.join(lemmas, ["word", "pos"]).select("word", "lemma")


def lemmatize(docs: DataFrame, word_lists: DataFrame, text: str = "text") -> DataFrame:
    columns = docs.columns
    docs, lemmas = look_up(docs, space_tokens(F.col(text)), lemma_table(word_lists), "word", "lemma", "string")
    lemmatized = F.transform(space_tokens(F.col(text)),
                             lambda t: F.coalesce(lemmas.get(t), t))
    return docs.withColumn(text, F.array_join(lemmatized, " ")).select(*columns)


def lemmatize_reviews(longest: DataFrame, word_lists: DataFrame) -> DataFrame:
    return lemmatize(longest, word_lists).select("asin", "label", "text")


def prepare_corpus(reviews: DataFrame, word_lists: DataFrame,
                   counts: dict[str, Observation] | None = None) -> DataFrame:
    """One cleaned, lemmatised review per product: ``(doc_id, text, label)``.

    With ``counts``, an observation of the rows that leave each stage is added to it under the
    stage's name; it is filled while the corpus is computed.
    """
    def counted(name: str, rows: DataFrame) -> DataFrame:
        if counts is None:
            return rows
        counts[name] = Observation(name)
        return rows.observe(counts[name], F.count(F.lit(1)).alias("rows"))

    loaded = counted("load", load_reviews(reviews))
    cleaned = counted("clean", clean_review_text(loaded, word_lists))
    docs = counted("stop_words", remove_stop_words(cleaned, word_lists))
    longest = counted("longest_per_product", longest_review_per_product(docs))
    return counted("lemmatize", lemmatize_reviews(longest, word_lists)).select(
        F.col("asin").alias("doc_id"), "text", "label")


def review_sentiment(loaded: DataFrame, word_lists: DataFrame) -> DataFrame:
    scored = with_sentiment(loaded.select("asin", "reviewer_id", "label", "review_text"), "review_text",
                            lexicon_from_word_lists(word_lists))
    return scored.drop("review_text")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "product_reviews")


def _words(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "word_lists")


def run_load_reviews(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the stacked review table, and the row count of every rejected source beside
    it; return the stacked table."""
    root = out or scratch_path(spark, "reviews")
    materialize(rejected_sources(_reviews(spark, base)), f"{root}/rejected_sources")
    return materialize(load_reviews(_reviews(spark, base)), f"{root}/reviews")


def run_review_missing_profile(spark: SparkSession, base: str) -> DataFrame:
    return review_missing_profile(_reviews(spark, base))


def run_review_table_shape(spark: SparkSession, base: str) -> DataFrame:
    return review_table_shape(_reviews(spark, base))


def run_reviews_per_product(spark: SparkSession, base: str) -> DataFrame:
    return reviews_per_product(load_reviews(_reviews(spark, base)))


def run_clean_review_text(spark: SparkSession, base: str) -> DataFrame:
    return clean_review_text(load_reviews(_reviews(spark, base)), _words(spark, base))


def run_remove_stop_words(spark: SparkSession, base: str) -> DataFrame:
    words = _words(spark, base)
    return remove_stop_words(clean_review_text(load_reviews(_reviews(spark, base)), words), words)


def run_longest_review_per_product(spark: SparkSession, base: str) -> DataFrame:
    return longest_review_per_product(run_remove_stop_words(spark, base))


def run_lemmatize_reviews(spark: SparkSession, base: str) -> DataFrame:
    return lemmatize_reviews(run_longest_review_per_product(spark, base), _words(spark, base))


def corpus(spark: SparkSession, base: str) -> DataFrame:
    return prepare_corpus(_reviews(spark, base), _words(spark, base))


def run_prepare_corpus(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the corpus table and its stage row counts; return the written corpus."""
    root = out or scratch_path(spark, "corpus")
    counts: dict[str, Observation] = {}
    written = materialize(prepare_corpus(_reviews(spark, base), _words(spark, base), counts), f"{root}/corpus")
    materialize(spark.createDataFrame([(stage, seen.get["rows"]) for stage, seen in counts.items()],
                                      "stage string, rows bigint"), f"{root}/stage_counts")
    return written


def run_review_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return review_sentiment(load_reviews(_reviews(spark, base)), _words(spark, base))


def run_review_source_rejects(spark: SparkSession, base: str) -> DataFrame:
    return rejected_sources(_reviews(spark, base))
