"""Compare two results that should be equal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType


def _agree(left: Column, right: Column, tolerance: float | None) -> Column:
    same = left.eqNullSafe(right)
    if tolerance is None:
        return same
    near = F.abs(left - right) <= F.lit(tolerance) * F.greatest(F.abs(left), F.abs(right))
    return same | F.coalesce(near, F.lit(False))


def compare_tables(left: DataFrame, right: DataFrame, keys: list[str], tolerance: float = 1e-9) -> DataFrame:
    """One row with left_rows, right_rows and matching_rows.

    A row matches when its key is in both tables and all other columns agree: floating-point numbers
    within a relative ``tolerance``, everything else exactly, and NULL with NULL, in keys too. Both
    tables have the same columns, and keys don't repeat.
    """
    others = [f for f in left.schema.fields if f.name not in keys]
    sides = [df.select(*(F.col(k).alias(f"_{side}{i}") for i, k in enumerate(keys)),
                       F.struct(F.lit(True).alias("_present"), *(F.col(f.name) for f in others)).alias(side))
             for side, df in (("left", left), ("right", right))]
    on = [F.col(f"_left{i}").eqNullSafe(F.col(f"_right{i}")) for i in range(len(keys))]
    agree = F.col("left").isNotNull() & F.col("right").isNotNull()
    for f in others:
        fuzzy = isinstance(f.dataType, (DoubleType, FloatType))
        agree &= _agree(F.col("left")[f.name], F.col("right")[f.name], tolerance if fuzzy else None)
    return sides[0].join(sides[1], on, "full_outer").agg(
        F.count("left").alias("left_rows"), F.count("right").alias("right_rows"), F.count_if(agree).alias("matching_rows"))
