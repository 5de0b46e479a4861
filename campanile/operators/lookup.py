"""Dictionary lookups for per-row text work.

Word lists (stop words, contractions, tags, lemmas, vocabularies) are lookup tables of any
size. ``look_up`` prepares one for the tokens of a text column and returns an object whose
``get`` is a column expression, so the code that uses it is the same in both cases:

* A table of up to ``MAX_LITERAL_ENTRIES`` words travels inside the plan as a literal: each
  text is transformed in one projection, with no join and no shuffle.
* A larger table is joined to the distinct words of each distinct text, and the words that
  it lists come back as one small map per text.

Spark finds a key in a map value by comparing it with every key of the map. Both kinds
therefore spread their entries over small maps by Spark's ``hash`` of the key.
"""

from __future__ import annotations

import itertools
import json
import math

from pyspark.sql import Column, DataFrame, functions as F

MAX_LITERAL_ENTRIES = 200_000
# Mean number of keys per bucket map.
BUCKET_SIZE = 4
# Buckets of the map that a joined lookup keeps per text.
ROW_BUCKETS = 64
_numbers = itertools.count()


class Lookup:
    """A ``key -> value`` dictionary embedded in the plan as an array of hash-bucketed maps."""

    def __init__(self, rows: list[tuple[str, object, int]], value_type: str):
        self.size = len(rows)
        self.n_buckets = max(1, math.ceil(len(rows) / BUCKET_SIZE))
        buckets: list[dict[str, object]] = [{} for _ in range(self.n_buckets)]
        for key, value, h in rows:
            buckets[h % self.n_buckets][key] = value
        # One JSON literal, which the optimizer turns into an array once for the whole query.
        self.buckets = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,{value_type}>>")

    def get(self, key: Column) -> Column:
        """The value of ``key``, NULL when it is not listed."""
        bucket = F.get(self.buckets, F.pmod(F.hash(key.cast("string")), F.lit(self.n_buckets)))
        return F.try_element_at(bucket, key.cast("string"))

    def contains(self, key: Column) -> Column:
        return self.get(key).isNotNull()


class JoinedLookup(Lookup):
    """The same for a dictionary that was joined: ``column`` maps a bucket to its listed words."""

    def __init__(self, column: str):
        self.column = column

    def get(self, key: Column) -> Column:
        bucket = F.try_element_at(F.col(self.column), F.pmod(F.hash(key.cast("string")), F.lit(ROW_BUCKETS)))
        return F.try_element_at(bucket, key.cast("string"))


def _small_rows(table: DataFrame, key: str, value: str, max_entries: int) -> list | None:
    """The entries with the hash of their key, or None if there are more than ``max_entries``."""
    rows = (table.select(F.col(key).cast("string"), value, F.hash(F.col(key).cast("string")))
            .limit(max_entries + 1).collect())
    return rows if len(rows) <= max_entries else None


def literal_map(table: DataFrame, key: str, value: str, value_type: str,
                max_entries: int | None = None) -> Lookup:
    """A ``Lookup`` from a two-column table with unique, non-NULL keys and non-NULL values;
    for tables known to be small. ``look_up`` takes tables of any size."""
    limit = MAX_LITERAL_ENTRIES if max_entries is None else max_entries
    rows = _small_rows(table, key, value, limit)
    if rows is None:
        raise ValueError(f"lookup table above {limit} entries")
    return Lookup([tuple(r) for r in rows], value_type)


def look_up(docs: DataFrame, tokens: Column, table: DataFrame, key: str, value: str, value_type: str,
            max_entries: int | None = None) -> tuple[DataFrame, Lookup]:
    """Make the values of ``tokens`` (array<string>) in a dictionary table available to ``docs``.

    Returns the documents, to be used from here on, and the lookup. Keys are unique and not NULL,
    and values are not NULL. Above ``max_entries`` (default ``MAX_LITERAL_ENTRIES``) the documents
    carry one more column that the lookup reads; the join finds it by the text's content, so a
    repeated text is looked up once and a task that runs again gives the same rows. That join
    works on tables, and on a stream inside ``foreachBatch``.
    """
    rows = _small_rows(table, key, value, MAX_LITERAL_ENTRIES if max_entries is None else max_entries)
    if rows is not None:
        return docs, Lookup([tuple(r) for r in rows], value_type)
    column = f"_listed_{next(_numbers)}"
    keyed = docs.withColumn("_text_key", F.sha2(F.to_json(tokens), 256))
    words = (keyed.select("_text_key", F.array_distinct(tokens).alias("_words")).dropDuplicates(["_text_key"])
             .select("_text_key", F.explode("_words").alias("_word")))
    entries = table.select(F.col(key).cast("string").alias("_word"), F.col(value).cast(value_type).alias("_value"))
    listed = (words.join(entries, "_word")
              .groupBy("_text_key", F.pmod(F.hash("_word"), F.lit(ROW_BUCKETS)).alias("_bucket"))
              .agg(F.map_from_entries(F.collect_list(F.struct("_word", "_value"))).alias("_map"))
              .groupBy("_text_key").agg(F.map_from_entries(F.collect_list(F.struct("_bucket", "_map"))).alias(column)))
    return keyed.join(listed, "_text_key", "left").drop("_text_key"), JoinedLookup(column)


def look_up_set(docs: DataFrame, tokens: Column, table: DataFrame, key: str,
                max_entries: int | None = None) -> tuple[DataFrame, Lookup]:
    """``look_up`` for a list of words; test with ``contains``."""
    words = table.where(F.col(key).isNotNull()).select(key, F.lit(True).alias("_v")).distinct()
    return look_up(docs, tokens, words, key, "_v", "boolean", max_entries)


def space_tokens(text: Column) -> Column:
    """Space-separated tokens; empty text gives an empty list."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), " "), lambda t: t != "")
