"""Exact quantiles without gathering a column into one task.

Spark's exact ``percentile`` keeps every distinct value of a column in one
aggregation buffer. ``exact_quantiles`` narrows instead: it counts the values in
equal steps between the smallest and the largest one, keeps the step that holds
the wanted rank, and repeats there until that step holds a single value. The
counts reach the driver, at most ``STEPS`` for each rank, whatever the number of
rows. The smallest and the largest value always part, so every pass narrows.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 2048


def _step(low: float, high: float) -> Column:
    """Which of the equal steps from ``low`` to ``high`` holds x; ``high`` itself is in the last one."""
    share = (F.col("x") - F.lit(low)) / F.lit(high - low)
    return F.when(F.col("x") == F.lit(high), STEPS - 1).otherwise(F.least(F.floor(share * (STEPS - 1)), F.lit(STEPS - 2)))


def _narrowed(values: DataFrame, ranks: dict[int, tuple[float, float, int]]) -> dict[int, tuple[float, float, int]]:
    """For each rank a smaller range that holds it; a range is its ends and the number of values below it."""
    ranges = sorted({r for r in ranks.values() if r[0] < r[1]})
    place = F.lit(None)
    for i, (low, high, _) in enumerate(ranges):
        place = F.when(F.col("x").between(low, high), F.struct(F.lit(i).alias("range"), _step(low, high).alias("step"))).otherwise(place)
    counted = values.groupBy(place.alias("place")).agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n"))
    steps = sorted(counted.where("place IS NOT NULL").select("place.range", "low", "high", "n").collect())
    found, at = dict(ranks), {i: below for i, (_, _, below) in enumerate(ranges)}
    for i, low, high, n in steps:
        for rank, now in ranks.items():
            if now == ranges[i] and at[i] <= rank < at[i] + n:
                found[rank] = (low, high, at[i])
        at[i] += n
    return found


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> list[float | None]:
    """Quantiles of the finite, non-NULL values of ``column``; None for each if there are none.

    They interpolate linearly between the values around position (n - 1) p.
    """
    values = df.select(F.col(column).cast("double").alias("x")).where(F.abs("x") < math.inf)
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, low, high = values.agg(F.count("*"), F.min("x"), F.max("x")).first()
        if not n:
            return [None for _ in probs]
        positions = [(n - 1) * p for p in probs]
        ranks = {rank: (low, high, 0) for p in positions for rank in (math.floor(p), math.ceil(p))}
        while any(low < high for low, high, _ in ranks.values()):
            ranks = _narrowed(values, ranks)
    finally:
        values.unpersist()
    value = lambda rank: ranks[rank][0]
    return [value(math.floor(p)) + (p - math.floor(p)) * (value(math.ceil(p)) - value(math.floor(p))) for p in positions]


def exact_median(df: DataFrame, column: str) -> float | None:
    """Median (mean of the two middle values for an even count)."""
    return exact_quantiles(df, column, [0.5])[0]
