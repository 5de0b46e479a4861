"""A quality classifier learnt from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from campanile.llm.hashing import chunks, map_batches
from campanile.llm.languages import fold_of
from campanile.llm.subwords import MAX_TRAINING_ROWS, Features, TextClassifier, train
from campanile.sources.tables import read_table

ACCEPT_FROM = 0.7


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> TextClassifier:
    """Learn (doc_id, quality) labels of 0 or 1 from the texts of ``docs``, on at most ``max_rows`` rows.

    Letter case is kept, since shouting is a sign of poor text.
    """
    return train(docs, labels.select("doc_id", F.col("quality").cast("int").alias("label")),
                 Features(bytes=(1, 2, 3), words=(1, 2), fold_case=False), max_rows)


def score_quality(docs: DataFrame, model: TextClassifier, column: str = "score") -> DataFrame:
    """Add the calibrated probability that a whole text is of good quality.

    A null text counts as empty. Equal texts score the same, repeated rows and all other columns are
    kept, but for one called ``column``, and an empty table gives an empty one. A model that learnt
    from no row gives 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    good = model.labels.index(1) if 1 in model.labels else None
    unseen = 0.5 if model.labels == [None] else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            chances = shared.value.probabilities(part.column("text"))
            score = chances[:, good] if good is not None else 0 * chances[:, 0] + unseen
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], [*part.schema.names, column])

    kept = docs.drop(column)
    return map_batches(kept, run, StructType([*kept.schema.fields, StructField(column, DoubleType())]))


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, learnt from the labels of three folds of four."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold_of(F.col("doc_id"), 4) == 2, F.lit(False))
    model = train_quality_model(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"))
