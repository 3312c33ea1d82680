"""Exact "first n rows" of a large table without funnelling it through one task.

A plain ``orderBy(key).limit(n)`` ends in one task holding n rows. Here the
cut-off key is found with bucket counts instead: count rows per key bucket
(at most ``buckets`` small rows reach the driver), find the bucket where the
running count passes n, and refine inside it until the bucket is one key
wide. Keys must be unique integers; every step is a filtered aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cutoff_key(df: DataFrame, key: str, n: int, buckets: int = 4096) -> int | None:
    """The n-th smallest value of the unique integer column ``key``, or the
    largest one when the table has fewer than n rows; None when empty."""
    if n <= 0:
        return None
    bounds = df.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    lo, hi, total = bounds[0], bounds[1], bounds[2]
    if total == 0:
        return None
    if total <= n:
        return hi
    need = n
    while hi > lo:
        width = max(1, -(-(hi - lo + 1) // buckets))
        counts = (
            df.where(F.col(key).between(lo, hi))
            .groupBy(F.floor((F.col(key) - F.lit(lo)) / F.lit(width)).alias("b"))
            .agg(F.count(F.lit(1)).alias("c"))
            .collect()
        )
        running = 0
        for row in sorted(counts, key=lambda r: r["b"]):
            if running + row["c"] >= need:
                need -= running
                lo, hi = lo + row["b"] * width, min(hi, lo + (row["b"] + 1) * width - 1)
                break
            running += row["c"]
        if width == 1:
            break
    return lo


def first_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (all rows if fewer)."""
    cut = cutoff_key(df, key, n)
    if cut is None:
        return df.where(F.lit(False))
    return df.where(F.col(key) <= F.lit(cut))
