"""Running totals over one global order, without a single-task window.

Rows are range-partitioned by the order and numbered inside each range; the
ranges' totals (one row per partition, so a bounded table) give every range its
offset. The layout is checkpointed first, because a repeated range partitioning
could cut the ranges elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A per-key table with at most this many rows is broadcast; a larger one is shuffled.
SMALL_ROWS = 100_000


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """``df`` with one exclusive running total per entry of ``totals``.

    ``totals`` maps new column names to non-null numeric expressions; each row
    gets the sum over all rows that come before it. Rows that are equal in
    ``order`` follow each other in an arbitrary but fixed order. Pass narrow
    rows: everything in ``df`` is shuffled and checkpointed.
    """
    values = {f"_v_{name}": value for name, value in totals.items()}
    # The row's number breaks ties, so that many equal rows spread over ranges.
    keyed = df.withColumns(values | {"_tie": F.monotonically_increasing_id()})
    ranged = (
        keyed.repartitionByRange(*order, F.col("_tie"))
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sums = ranged.groupBy("_range").agg(
        *[F.sum(f"_v_{name}").alias(f"_s_{name}") for name in totals]
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "_range",
        *[F.coalesce(F.sum(f"_s_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in totals],
    )
    inside = (
        Window.partitionBy("_range")
        .orderBy(*order, F.col("_tie"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = ranged.withColumns(
        {f"_i_{n}": F.coalesce(F.sum(f"_v_{n}").over(inside), F.lit(0)) for n in totals}
    ).join(F.broadcast(offsets), "_range")
    return summed.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[(F.col(f"_i_{n}") + F.col(f"_o_{n}")).alias(n) for n in totals],
    )


def join_per_key(rows: DataFrame, per_key: DataFrame, on: Column, how: str = "inner") -> DataFrame:
    """``rows`` joined with a table of one row per key. The table is counted, and
    broadcast only if it is small; a large one is left to a shuffled join, whose
    skewed partitions Spark splits."""
    small = per_key.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS
    return rows.join(F.broadcast(per_key) if small else per_key, on, how)
