"""Whitening of embeddings from exact integer statistics.

Entries become integers, and each block of rows is turned into bit planes: one bit per row for
each binary digit of each dimension. The rows that two planes have in common, counted by AND and
popcount and weighted by the planes' places, add up to exact cross-products. They are centred as
integers, so the covariance carries no rounding before it is decomposed on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType

from campanile.session import scratch_path
from campanile.sources.tables import materialize, read_table

SCALE, SHIFT = 1024, 100_000
BLOCK_ROWS = 8192
#: Entries beyond this count as this, which keeps all sums within 38 digits.
LARGEST = 1e6
#: An eigenvalue below this share of the largest is rounding: the rows do not vary that way.
SMALLEST_SHARE = 1e-12


@dataclass
class Whitening:
    """What a fit found: row count, sums of the whole numbers, and the components (one a row)."""
    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Entries scaled, rounded down and shifted, as 64-bit integers."""
    return np.floor(np.clip(vectors, -LARGEST, LARGEST) * SCALE).astype(np.int64) + SHIFT


def bit_planes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binary digits of non-negative integers (rows by dimensions), packed across the rows.

    Returns the planes (one row of 64-bit words each), and each plane's dimension and place.
    """
    rows, dims = numbers.shape
    places = [int(top).bit_length() for top in numbers.max(axis=0)]
    dim = np.repeat(np.arange(dims), places)
    place = np.concatenate([np.arange(n) for n in places])
    padded = np.zeros((len(dim), -(-rows // 64) * 64), bool)
    padded[:, :rows] = (numbers.T[dim] >> place[:, None]) & 1
    return np.packbits(padded, axis=1).view(np.uint64), dim, place


def cross_products(numbers: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of the products of every two dimensions, as Python integers.

    Only the upper triangle is filled.
    """
    low = numbers.min(axis=0)
    planes, dim, place = bit_planes(numbers - low)
    dims = numbers.shape[1]
    # Counted by the sum of the two places, so that no weight enters a 64-bit number.
    counts = np.zeros((dims, dims, 2 * int(place.max(initial=0)) + 1), np.int64)
    for k in range(len(planes)):
        common = np.bitwise_count(planes[k] & planes[k:]).sum(axis=1, dtype=np.int64)
        # Two different places of one dimension meet twice in its square.
        common[1:] *= 1 + (dim[k + 1:] == dim[k])
        np.add.at(counts, (dim[k], dim[k:], place[k] + place[k:]), common)
    total = counts.astype(object) @ np.array([1 << p for p in range(counts.shape[2])], object)
    sums, low = (numbers - low).sum(axis=0).astype(object), low.astype(object)
    return np.triu(total + np.outer(low, sums) + np.outer(sums, low) + len(numbers) * np.outer(low, low))


def _rows(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return whole_numbers(np.asarray(batch.column("vector").flatten()).reshape(-1, dims))


def usable_vectors(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Add ``vector`` (array of double) and keep the rows that have one of the usual length.

    Rows whose vector is null, empty, or holds a null or non-finite entry are left out, and so are
    those of another length than most rows have (of equally frequent lengths, the longest counts).
    """
    entry = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    df = df.withColumn("vector", F.col(f"`{column}`").cast("array<double>")).where(
        (F.size("vector") > 0) & F.forall("vector", entry))
    usual = df.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return (df.where(F.size("vector") == usual.dims), usual.dims) if usual else (df, 0)


def fit_whitening(vectors: DataFrame, dims: int, components: int = 8) -> Whitening:
    """Principal components of all rows' ``vector`` columns.

    Each partition sends its cross-products, whose number depends on the dimensions alone. A
    constant dimension beside the others makes the sums and the row count part of them.
    Components are numbered by falling variance; directions in which the rows do not vary are
    left out, so there may be fewer than asked for.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                x = _rows(batch.slice(start, BLOCK_ROWS), dims)
                total = total + cross_products(np.column_stack([x, np.ones(len(x), np.int64)]))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(dims + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i), pa.array(j), pa.array(map(Decimal, total[i, j]), pa.decimal128(38, 0))], ["i", "j", "total"])

    found = vectors.select("vector").mapInArrow(run, "i long, j long, total decimal(38,0)")
    products = np.zeros((dims + 1, dims + 1), object)
    for i, j, total in found.groupBy("i", "j").agg(F.sum("total")).collect():  # dims**2 / 2 rows
        products[i, j] = products[j, i] = int(total)
    n, sums = products[dims, dims], products[dims, :dims]
    if not n:
        return Whitening(0, [0] * dims, np.zeros((0, dims)), np.zeros(0), np.zeros(0))
    centred = n * products[:dims, :dims] - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(float)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions.T[::-1][:components]
    varied = values > SMALLEST_SHARE * max(values[0], 0)
    directions = directions * np.sign(directions[np.arange(len(values)), np.abs(directions).argmax(axis=1)])[:, None]
    return Whitening(n, list(sums), directions[varied], values[varied], values[varied] / max(covariance.trace(), 1e-300))


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """Replace ``vector`` by whitened (array of double, one per component) and add deviation.

    deviation, an exact decimal(38, 0), is the squared distance of a row's whole numbers from their
    mean, times the squared row count of the fit (null above 38 digits).
    """
    dims, scale = len(fit.sums), fit.components.T / np.sqrt(fit.eigenvalues)
    kept = [c for c in vectors.columns if c not in ("vector", "whitened", "deviation")]
    schema = vectors.select(*(f"`{c}`" for c in kept)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                x = _rows(batch, dims)
                reach = fit.n * int(np.abs(x).max()) * 2
                # Beyond 64 bits the same steps run on Python's integers.
                off = fit.n * (x if reach < 1 << 62 else x.astype(object)) - np.array(fit.sums, np.int64 if reach < 1 << 62 else object)
                off_exact = off if dims * reach * reach < 1 << 63 else off.astype(object)
                deviation = [Decimal(int(d)) if d < 10 ** 38 else None for d in (off_exact * off_exact).sum(axis=1)]
                whitened = (off / fit.n).astype(float) @ scale
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), pa.array(list(whitened), pa.list_(pa.float64())),
                     pa.array(deviation, pa.decimal128(38, 0))], [*kept, "whitened", "deviation"])

    return vectors.mapInArrow(run, schema.add("whitened", ArrayType(DoubleType())).add("deviation", DecimalType(38, 0)))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest absolute entry of the covariance of the whitened rows minus the identity matrix."""
    w = [F.col("whitened")[k] for k in range(components)]
    entries = [F.abs(F.avg(w[i] * w[j]) - F.avg(w[i]) * F.avg(w[j]) - int(i == j))
               for i in range(components) for j in range(i, components)]
    return max(whitened.agg(*entries).first(), default=0.0) if entries else 0.0


def whiten_embeddings(df: DataFrame, column: str = "embedding", key: str = "vec_id", components: int = 8) -> DataFrame:
    """Whiten the vectors of a table: one row per usable vector and component.

    Returns the key, component (from 1, by falling variance), n (vectors fitted), deviation,
    whitened, explained (the component's share of all variance) and identity_error, one value
    that tells how far the covariance of the result is from the identity.

    Which rows are usable is told at ``usable_vectors``. Repeated rows count as often as they
    occur, a null key is kept, and other columns are ignored. An empty table, or one whose
    vectors are all equal, gives no rows. Entries beyond a million count as a million.
    """
    vectors, dims = usable_vectors(df.select(F.col(f"`{key}`").alias(key), F.col(f"`{column}`").alias("_given")), "_given")
    vectors = vectors.select(key, "vector")
    fit = fit_whitening(vectors, dims, components)
    rows = materialize(whiten(vectors, fit), scratch_path(df.sparkSession, "whitened"))
    error = identity_error(rows, len(fit.eigenvalues))
    shares = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return rows.select(key, "deviation", F.posexplode("whitened").alias("_place", "whitened")).select(
        key, (F.col("_place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("_place")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def run_whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all ``embeddings``; a deviation that does not fit 64 bits is null, its decimal form follows."""
    found = whiten_embeddings(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation_decimal", F.col("deviation")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
