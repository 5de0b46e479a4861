"""Lexicon sentiment scoring as a per-row column expression.

Tokens are maximal runs of Unicode letters and apostrophes, lower-cased. Every token in
the valence lexicon adds its score, flipped and damped by -0.74 when the token right
before it is a negation. The sum ``s`` is normalised to ``s / sqrt(s*s + 15)`` in
[-1, 1]; text without a lexicon hit scores 0.

The lexicon is a lookup table of any size (``campanile.operators.lookup``): a small one
travels in the plan and scoring is one projection; a larger one is joined first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from campanile.operators.lookup import Lookup, literal_map, look_up

# Negation words that flip the valence of the token that follows them.
NEGATIONS = ("not", "no", "never", "non", "isn't", "don't", "didn't")
NEGATION_FACTOR = -0.74
# Normalisation constant of the compound score.
ALPHA = 15.0
TOKEN_PATTERN = r"[\p{L}']+"


def lexicon_from_word_lists(word_lists: DataFrame) -> DataFrame:
    """``(word, score)`` of the valence list; a repeated word keeps its mean score."""
    return (word_lists.filter(F.col("list_name") == "valence")
            .groupBy("word").agg(F.avg("score").alias("score")))


def lexicon_map(lexicon: DataFrame, max_entries: int | None = None) -> Lookup:
    """A ``Lookup`` from a small ``(word, score)`` table."""
    return literal_map(lexicon.select("word", F.col("score").cast("double").alias("score")),
                       "word", "score", "double", max_entries)


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def sentiment_score(text: Column, lex: Lookup) -> Column:
    """Compound score of ``text`` against a lexicon ``Lookup``."""
    negations = F.array(*[F.lit(w) for w in NEGATIONS])

    # One left-to-right pass that carries the previous token in the accumulator, so the
    # token array is produced once per row and never indexed from inside the lambda.
    def step(acc, t):
        base = F.coalesce(lex.get(t), F.lit(0.0))
        prev_neg = F.coalesce(F.array_contains(negations, acc["prev"]), F.lit(False))
        w = F.when(prev_neg, base * F.lit(NEGATION_FACTOR)).otherwise(base)
        return F.struct(t.alias("prev"), (acc["s"] + w).alias("s"))

    start = F.struct(F.lit(None).cast("string").alias("prev"), F.lit(0.0).alias("s"))
    s = F.aggregate(tokens(text), start, step, lambda acc: acc["s"])
    return s / F.sqrt(s * s + F.lit(ALPHA))


def with_sentiment(docs: DataFrame, text: str, lexicon: DataFrame, name: str = "sentiment",
                   max_entries: int | None = None) -> DataFrame:
    """Add the compound score of a text column against a ``(word, score)`` table of any size."""
    columns = docs.columns
    docs, lex = look_up(docs, tokens(F.col(text)), lexicon.where("word is not null and score is not null"),
                        "word", "score", "double", max_entries)
    return docs.select(*columns, sentiment_score(F.col(text), lex).alias(name))
