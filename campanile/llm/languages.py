"""Language identification with calibrated rejection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campanile.llm.hashing import chunks
from campanile.llm.subwords import MAX_TRAINING_ROWS, Features, TextClassifier, train
from campanile.sources.tables import read_table

UNDETERMINED = "und"
REJECT_BELOW = 0.5


def train_language_model(rows: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> TextClassifier:
    """Learn languages from (doc_id, text, lang), on at most ``max_rows`` rows."""
    labels = rows.where("text is not null").select("doc_id", F.col("lang").alias("label"))
    return train(rows, labels, Features(bytes=(1, 2, 3)), max_rows)


def identify_languages(docs: DataFrame, model: TextClassifier, reject_below: float = REJECT_BELOW) -> DataFrame:
    """The likeliest language of each whole text (doc_id, text).

    Returns (doc_id, lang_pred, score, accepted): score is the calibrated probability of
    lang_pred, and accepted is false where it is below ``reject_below``. A null text or one
    without a letter is ``und`` with score 0 and not accepted, and so is every text if the model
    learnt from no row. Of equally likely languages, the first in the alphabet is taken. Texts are
    read whole, repeated rows are kept, other columns are ignored, and an empty table gives an
    empty one.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            chances = shared.value.probabilities(part.column("text"))
            letters = part.column("letters").to_numpy(zero_copy_only=False) & (shared.value.labels != [None])
            best = [shared.value.labels[k] for k in chances.argmax(1)]
            score = np.where(letters, chances.max(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([x if ok else UNDETERMINED for x, ok in zip(best, letters)], pa.string()),
                 pa.array(score), pa.array(letters & (score >= reject_below))],
                ["doc_id", "lang_pred", "score", "accepted"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", has_letter.alias("letters")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, accepted boolean")


def fold_of(key: Column, folds: int) -> Column:
    """Deal rows to folds by the CRC-32 of their key written as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all ``documents``, learnt from two folds of three."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(fold_of(F.col("doc_id"), 3) == 1, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
