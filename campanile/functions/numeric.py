"""Exact rounding and row-wise statistics."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def half_up_hundredths(num: Column, den: Column, factor: int = 1) -> Column:
    """``factor * num / den`` in hundredths, rounded half up, for non-negative integers.

    Integer arithmetic keeps the result exact, so ranks built on it do not depend on
    floating-point summation order: ``(200*factor*num + den) div (2*den)``.
    NULL when ``den`` is 0 or NULL.
    """
    top = F.lit(200 * factor) * num.cast("long") + den.cast("long")
    bottom = F.lit(2) * den.cast("long")
    return F.when(den.cast("long") > 0, int_div(top, bottom))


def int_div(a: Column, b: Column) -> Column:
    """Exact integer quotient of non-negative longs (SQL ``div``)."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def exact_sample_std_hundredths(n: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation of integers from their count, sum and sum of squares.

    The variance numerator ``n*s2 - s1*s1`` is computed in exact decimals; the result
    is the deviation rounded half up to a whole number, NULL for fewer than two values.
    """
    n_d = n.cast("decimal(38,0)")
    num = n_d * s2.cast("decimal(38,0)") - s1.cast("decimal(38,0)") * s1.cast("decimal(38,0)")
    var = num.cast("double") / (n.cast("double") * (n.cast("double") - F.lit(1.0)))
    return F.when(n > 1, F.floor(F.sqrt(var) + F.lit(0.5)))


def row_median(cols: list[str | Column]) -> Column:
    """Median of the non-missing values across columns of one row.

    NULL and NaN are skipped; an even count gives the mean of the two middle values;
    no value gives NULL.
    """
    items = F.array(*[F.col(c) if isinstance(c, str) else c for c in cols])
    kept = F.array_sort(F.filter(items, lambda x: x.isNotNull() & ~F.isnan(x)))
    n = F.size(kept)
    lo = F.get(kept, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(kept, F.floor(n / 2).cast("int"))
    return F.when(n > 0, (lo + hi) / F.lit(2.0))
