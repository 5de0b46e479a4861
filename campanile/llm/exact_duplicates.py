"""Exact copies, found by sorting documents by content."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campanile.session import scratch_path
from campanile.sources.tables import materialize, read_table

WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
SPLITTER_CHARS = 32


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours of a sorted partition and describe the run each row belongs to.

    A run's ids are held until it ends; they are rows of this partition, without their texts.
    ``edge`` marks the partition's first and last run, which may go on in its neighbours.
    """
    names = ["doc_id", "keep_id", "group_size", "digest", "edge", "run_start"]
    ids, text, first = [], None, True

    def close(out: list, edge: bool) -> None:
        digest = sha256(text.encode("utf-8", "surrogatepass")).digest()
        out.extend((i, ids[0], len(ids), digest, edge, k == 0) for k, i in enumerate(ids))

    def batch(out: list) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_(), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    for rows in batches:
        texts, own, out = rows.column("text"), rows.column("doc_id").to_pylist(), []
        if not len(own):
            continue
        new = [True] + pc.not_equal(texts[1:], texts[:-1]).to_pylist()
        new[0] = text is None or texts[0].as_py() != text
        for k, starts in enumerate(new):
            if starts:
                if text is not None:
                    close(out, first)
                    first = False
                ids, text = [], texts[k].as_py()
            ids.append(own[k])
        if out:
            yield batch(out)
    if text is not None:
        out = []
        close(out, True)
        yield batch(out)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) with equal texts and choose the one that stays.

    Texts are equal when they are identical after each run of ASCII white space is replaced by
    one space; null counts as empty. Returns (doc_id, keep_id, group_size, kept, text_sha256),
    a row per input row: keep_id is the smallest doc_id of the group, and the digest is that of
    the normalised text. Rows that repeat a doc_id stand or fall together; a row without doc_id
    stays only if its whole group has none. Other columns are ignored.

    Rows are dealt by sampled splitters over (start of the text, its hash, doc_id), so equal
    texts are neighbours, and a text that very many rows share spans several partitions. Whole
    texts are compared after an external sort. Groups that cross a border are added up from the
    two outer runs of each partition.
    """
    spark = docs.sparkSession
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE_RUN, " ")
    order = ["start", "hash", "text", F.asc_nulls_last("doc_id")]
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
               .withColumns({"start": F.substring("text", 1, SPLITTER_CHARS), "hash": F.xxhash64("text")})
               .repartitionByRange("start", "hash", F.asc_nulls_last("doc_id"))
               .sortWithinPartitions(*order).select("doc_id", "text"))
    runs = materialize(ordered.mapInArrow(
        _runs, "doc_id long, keep_id long, group_size long, digest binary, edge boolean, run_start boolean"),
        scratch_path(spark, "exact-runs"))
    crossing = runs.where("edge and run_start").groupBy("digest").agg(
        F.min("keep_id").alias("all_keep"), F.sum("group_size").alias("all_size"))
    # At most two rows per partition.
    return (runs.join(F.broadcast(crossing), "digest", "left")
            .withColumn("keep_id", F.when(F.col("all_size").isNull(), F.col("keep_id")).otherwise(F.col("all_keep")))
            .select("doc_id", "keep_id", F.coalesce("all_size", "group_size").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among ``documents``."""
    return exact_duplicates(read_table(spark, folder, "documents"))
