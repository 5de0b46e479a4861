"""Word and shingle hashes of whole text columns, computed in numpy over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SPACES = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def separators(chars: bytes) -> np.ndarray:
    """Lookup table that is true for the bytes that end a word."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


WHITE_SPACE = separators(SPACES)
#: Every ASCII character but letters and digits; bytes of other characters belong to words.
PUNCTUATION = separators(bytes(c for c in range(128) if not chr(c).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (x >> np.uint64(29))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, for n positions."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes of text each."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def map_batches(df: DataFrame, run, schema: StructType) -> DataFrame:
    """``df.mapInArrow(run, schema)``, which fails by itself when a column's name holds a dot."""
    if not any("." in name for name in df.columns):
        return df.mapInArrow(run, schema)
    inner = lambda name: name.replace(".", "\uff0e")
    fields = [StructField(inner(f.name), f.dataType, f.nullable) for f in schema.fields]
    return df.toDF(*map(inner, df.columns)).mapInArrow(run, StructType(fields)).toDF(*schema.names)


def word_hashes(column: pa.Array, breaks: np.ndarray = WHITE_SPACE,
                fold: np.ndarray = LOWER_ASCII) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where the words of each text start in that array.

    A word is a run of bytes outside ``breaks``; ``fold`` maps bytes before hashing.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1])) | inside & edge[:-1])
    ends = np.flatnonzero(inside & (np.concatenate((~inside[1:], [True])) | edge[1:])) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[fold[data]] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """The distinct ``length``-word shingles of one text, sorted; a shorter text is one shingle."""
    if not len(words):
        return words
    n = max(len(words) - length + 1, 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(length, len(words))):
        total = mix(total + words[k:k + n])
    return np.unique(total)
