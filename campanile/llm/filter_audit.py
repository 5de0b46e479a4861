"""What each of several document filters removes, in every order in which they can be applied.

Rows are dealt by ranges of their id. In each range, every filter has a sorted posting list of the
rows that fail it, for each part of the corpus. The lists are merged by galloping: the shorter one
looks up its rows in the longer one. A filter's effect after any others follows from the sizes of
unions, and sizes of different ranges add up, so only 2**filters numbers a part leave a range.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campanile.session import scratch_path
from campanile.sources.tables import materialize, read_table

WORD_BREAK, BREAK_CHARS = r"[\x20\x09-\x0D]+", " \t\n\x0b\x0c\r"


def merge(long: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Union of two sorted lists without repeats."""
    if len(long) < len(short):
        long, short = short, long
    at = np.searchsorted(long, short)
    new = at == len(long)
    new[~new] = long[at[~new]] != short[~new]
    return np.insert(long, at[new], short[new])


def union_sizes(lists: list[np.ndarray]) -> list[int]:
    """Size of the union of every subset of the lists; bit k of a subset's number stands for list k."""
    unions = [np.zeros(0, np.int64)]
    for postings in lists:
        unions += [merge(union, postings) for union in unions]
    return [len(union) for union in unions]


def _count_ranges(filters: int, marks: list[str]):
    """Task that sums the union sizes of each part over the id ranges that it reads."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for rows in batches:  # each is one range of ids
            parts = rows.column("part").dictionary_encode()
            part, failed = np.asarray(parts.indices), np.asarray(rows.column("failed"))
            marked = [np.ones(len(part), bool), *(np.asarray(rows.column(m)).astype(bool) for m in marks)]
            for k, name in enumerate(parts.dictionary.to_pylist()):
                own = [np.flatnonzero(m & (part == k)) for m in marked]
                sizes = [union_sizes([ids[failed[ids] >> f & 1 > 0] for f in range(filters)]) for ids in own]
                counts = np.array([[len(own[0])] * len(sizes[0]), *sizes])
                totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * counts.shape[1], pa.string()), pa.array(range(counts.shape[1])), *map(pa.array, counts)],
                ["part", "subset", "documents", "removed", *(f"{m}_lost" for m in marks)])
    return run


def _list_orders(names: list[str], lost: list[str], columns: list[str]):
    """Task that turns the union sizes of each part into a row per order and step."""
    n, every = len(names), (1 << len(names)) - 1
    # So many orders have exactly the filters of a set before one that is not in it.
    orders_with = [factorial(s.bit_count()) * factorial(max(n - 1 - s.bit_count(), 0)) for s in range(every + 1)]

    def part_rows(part: str, sizes: list[dict]) -> Iterator[tuple]:
        documents = sizes[0]["documents"]
        union = {row["subset"]: [row["removed"], *(row[c] for c in lost)] for row in sizes}
        failing = {s: counts[0] for s, counts in union.items()}
        shapley = [sum(orders_with[s] * (failing[s | 1 << f] - failing[s]) for s in failing if not s >> f & 1) for f in range(n)]
        for order in permutations(range(n)):
            before = 0
            for step, f in enumerate(order, 1):
                after = before | 1 << f
                removed, *marked = (a - b for a, b in zip(union[after], union[before]))
                yield (part, "".join(names[g] for g in order), step, documents - failing[after], removed,
                       failing[1 << f] - removed, failing[every] - failing[every ^ 1 << f], *marked, shapley[f])
                before = after

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*part_rows(row["part"], row["sizes"]))], columns)
    return run


def audit_filters(rows: DataFrame, filters: dict[str, Column], key: str, part: str, marks: dict[str, Column] | None = None) -> DataFrame:
    """Show what each filter removes per part, for every order of the filters (up to six).

    ``filters`` maps a short name to the condition under which a row fails, ``marks`` a name to the
    rows whose loss is counted. Returns, for each value of the string column ``part``, each order and
    each step: kept (rows left after it), removed (by it), redundant (rows that fail it but were
    removed before), unique_fails (rows that fail no other filter), ``<mark>_lost`` (marked rows
    removed by it) and shapley (its removed rows, summed over all orders).

    A condition that is null does not hold, and a null part is the empty string. Every row counts,
    also one whose key is null or repeated: a row's place in its range stands for its id. A part of
    any size spans as many ranges as it needs. An empty table gives no rows.
    """
    marks = marks or {}
    if len(filters) > 6:
        raise ValueError("more than six filters have too many orders to list")
    holds = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    failed = sum((holds(c) * (1 << k) for k, c in enumerate(filters.values())), F.lit(0))
    lost = [f"{m}_lost" for m in marks]
    counts = ["documents", "removed", *lost]
    sizes = (rows.select(F.col(key).alias("key"), F.coalesce(part, F.lit("")).alias("part"), failed.alias("failed"),
                         *(holds(c).alias(m) for m, c in marks.items()))
             .repartitionByRange("key").sortWithinPartitions("key").drop("key")
             .mapInArrow(_count_ranges(len(filters), list(marks)),
                         "part string, subset long, " + ", ".join(f"{c} long" for c in counts))
             .groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in counts)))
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    kinds = {"part": "string", "filter_order": "string"}
    return (sizes.groupBy("part").agg(F.collect_list(F.struct("subset", *counts)).alias("sizes"))  # 2**filters items
            .mapInArrow(_list_orders(list(filters), lost, columns), ", ".join(f"{c} {kinds.get(c, 'long')}" for c in columns))
            .withColumn("step", F.col("step").cast("int")))


def document_failures(docs: DataFrame) -> DataFrame:
    """Mark the ``text`` of documents (doc_id, text) that five common filters would remove.

    Keeps all columns but the text and adds booleans: short (under 100 words), repetitive (fewer than
    80 of 100 words are distinct), shouting (over a tenth of the characters are A-Z), symbols (holds one of
    #$%&*|) and copied (equal to the text of a smaller doc_id). Words are runs of characters other
    than ASCII white space, and case counts; a null text is empty. The marks are written once, as
    copies are looked up among them by digest; only digests that occur again are looked up.
    """
    text = F.coalesce("text", F.lit(""))
    stripped = F.btrim(text, F.lit(BREAK_CHARS))
    words = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, WORD_BREAK))
    marked = materialize(docs.withColumn("_words", words).withColumns({
        "short": F.size("_words") < 100,
        "repetitive": 100 * F.size(F.array_distinct("_words")) < 80 * F.size("_words"),
        "shouting": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "symbols": text.rlike("[#$%&*|]"), "_digest": F.unhex(F.sha2(text.cast("binary"), 256))}).drop("text", "_words"),
        scratch_path(docs.sparkSession, "filter-marks"))
    # Written, so that both sides of the join are plain shuffles and Spark can split a text with very many copies.
    firsts = materialize(marked.groupBy("_digest").agg(F.min("doc_id").alias("_first"), F.count("*").alias("_n"))
                         .where("_n > 1").drop("_n"), scratch_path(docs.sparkSession, "filter-firsts"))
    return (marked.join(firsts, "_digest", "left")
            .withColumn("copied", F.coalesce(F.col("doc_id") > F.col("_first"), F.lit(False))).drop("_digest", "_first"))


def run_audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Audit five filters over all ``documents``, per language, with the good and toxic ones lost."""
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = document_failures(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    filters = dict(zip("ABCDE", map(F.col, ("short", "repetitive", "shouting", "symbols", "copied"))))
    return audit_filters(docs.join(labels, "doc_id", "left"), filters, "doc_id", "lang",
                         {"good": F.col("good"), "toxic": F.col("toxic")})
