"""Splitting hot keys so that no single task holds a huge group.

A page may send or receive a third of all links. Joins on such a key would put
all its rows in one task, so its rows are cut into ``n_parts`` pieces by a salt
and the one-row-per-key side is copied once per piece. Only keys with more
than ``split_rows`` rows are cut; there are at most ``total_rows / split_rows``
of them, which bounds the size of the hot-key table that is broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows one task handles comfortably for one key before it is split.
DEFAULT_SPLIT_ROWS = 2_000_000
# Upper bound on hot keys, and so on the broadcast hot-key table.
MAX_HOT_KEYS = 20_000


def split_threshold(total_rows: int, split_rows: int | None = None) -> int:
    """Rows per piece: ``split_rows`` (or the default), raised if needed so that
    at most :data:`MAX_HOT_KEYS` keys can exceed it."""
    base = DEFAULT_SPLIT_ROWS if split_rows is None else split_rows
    return max(1, base, math.ceil(total_rows / MAX_HOT_KEYS))


def hot_keys(counts: DataFrame, key: str, count_col: str, threshold: int) -> DataFrame:
    """``key, n_parts`` for keys with more than ``threshold`` rows."""
    return counts.where(F.col(count_col) > threshold).select(
        F.col(key),
        F.ceil(F.col(count_col) / F.lit(threshold)).cast("int").alias("n_parts"),
    )


def salt(
    big: DataFrame, key: str, hot: DataFrame | None, spread_cols: list[str]
) -> DataFrame:
    """Add ``part``: 0 for ordinary keys, a hash of ``spread_cols`` modulo
    ``n_parts`` for hot ones. ``hot`` is broadcast; its size is bounded.
    ``None`` means no key is hot."""
    if hot is None:
        return big.withColumn("part", F.lit(0))
    joined = big.join(F.broadcast(hot), key, "left")
    n_parts = F.coalesce(F.col("n_parts"), F.lit(1))
    part = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), n_parts).cast("int")
    return joined.withColumn("part", part).drop("n_parts")


def replicate(small: DataFrame, key: str, hot: DataFrame | None) -> DataFrame:
    """Copy each row of a one-row-per-key table once per piece of its key,
    adding ``part``; ordinary keys keep one copy with ``part = 0``."""
    if hot is None:
        return small.withColumn("part", F.lit(0))
    joined = small.join(F.broadcast(hot), key, "left")
    n_parts = F.coalesce(F.col("n_parts"), F.lit(1))
    return joined.withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1))).drop(
        "n_parts"
    )


def hot_table(counts: DataFrame, key: str, count_col: str, threshold: int) -> DataFrame | None:
    """The cached hot-key table, or None when no key exceeds ``threshold``.

    The table has at most ``total_rows / threshold`` rows; it is computed once
    and reused by every join that needs it.
    """
    hot = hot_keys(counts, key, count_col, threshold).cache()
    if hot.isEmpty():
        hot.unpersist()
        return None
    return hot


def join_per_key(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    threshold: int,
    spread_cols: list[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """``rows`` joined (inner or left) with a one-row-per-key table, with hot keys split.

    Keys holding more than ``threshold`` rows are found with a partial
    aggregate; their rows are spread over pieces by a hash of ``spread_cols``
    and the matching ``per_key`` row is copied to each piece. Where ``rows`` is
    costly to compute, ``counted`` names a cheaper table with the same keys.
    """
    counts = (rows if counted is None else counted).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = hot_table(counts, key, "_n", threshold)
    if hot is None:
        return rows.join(per_key, key, how)
    return salt(rows, key, hot, spread_cols).join(replicate(per_key, key, hot), [key, "part"], how).drop("part")
