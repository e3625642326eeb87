"""Exact quantiles of a large column without sorting or collecting it.

Approximate percentiles (a bounded sketch per executor) give pivots around the
wanted rank, and counting the rows below and at each pivot tells between which
two the rank lies, or that a pivot is the answer. Every pass leaves a few
ten-thousandths of the rows, so a handful of passes suffices at any size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def exact_quantile(df: DataFrame, col: str, q: float, *, n: int | None = None) -> float | None:
    """The q quantile of the non-null values, interpolated linearly.

    Position p = q * (n - 1), counted from 0; the result is
    v[floor(p)] + (p - floor(p)) * (v[floor(p) + 1] - v[floor(p)]).
    None for no rows. ``n``, the count of non-null values, saves a scan
    when the caller already has it.
    """
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    if n is None:
        n = values.count()
    if n == 0:
        return None
    p = q * (n - 1)
    k = math.floor(p)
    low = order_statistic(values, k, n)
    if p == k:
        return low
    upto, above = values.agg(
        F.count_if(F.col("v") <= F.lit(low)), F.min(F.when(F.col("v") > F.lit(low), F.col("v")))
    ).first()
    high = low if upto > k + 1 else above
    return low + (p - k) * (high - low)


def order_statistic(values: DataFrame, k: int, n: int, accuracy: int = SKETCH_ACCURACY) -> float:
    """The value of column ``v`` with ``k`` of the ``n`` rows before it in order."""
    v = F.col("v")
    inside = values
    while True:
        # Half a row less than the rank, so that rounding up meets it.
        ranks = [(k + 0.5) / n + shift / accuracy for shift in (-2, 0, 2)]
        pivots = inside.agg(F.percentile_approx(v, [min(max(r, 0.0), 1.0) for r in ranks], accuracy)).first()[0]
        pivots = list(dict.fromkeys(pivots))
        counts = inside.agg(*[F.count_if(c) for p in pivots for c in (v < F.lit(p), v <= F.lit(p))]).first()
        passed, after, end = 0, None, n
        for pivot, below, upto in zip(pivots, counts[::2], counts[1::2], strict=True):
            if k < below:
                inside, end = inside.filter(v < F.lit(pivot)), below
                break
            if k < upto:
                return float(pivot)
            passed, after = upto, pivot
        if after is not None:
            inside = inside.filter(v > F.lit(after))
        k, n = k - passed, end - passed


def approx_quantile(df: DataFrame, col: str, q: float, accuracy: int = SKETCH_ACCURACY) -> float | None:
    """A value whose rank is within n / accuracy of the q quantile's rank."""
    row = df.agg(F.percentile_approx(col, q, accuracy)).first()
    return None if row[0] is None else float(row[0])
