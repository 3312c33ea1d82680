"""Pages with overlapping out-link sets, found with MinHash banding.

Each source's distinct targets are summarised by ``bands * rows`` MinHash
values, computed as plain ``min`` aggregates of seeded hashes (combined
map-side, so a hub with millions of targets costs one partial row per task).
Two sources become candidates when all ``rows`` values of some band agree;
candidates are then checked exactly against the link table, so every pair
returned carries its true Jaccard similarity.

With rows = 5 and bands = 10, a pair with Jaccard 0.9 is a candidate with
probability above 0.999 and a pair with Jaccard 0.5 with about 0.27.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators import skew


def minhash_signatures(pairs: DataFrame, n_hashes: int) -> DataFrame:
    """``src, n_targets, h0..h{n-1}``: per source, the minimum of each seeded hash."""
    return pairs.groupBy("src").agg(
        F.count(F.lit(1)).alias("n_targets"),
        *[F.min(F.xxhash64("dst", F.lit(i))).alias(f"h{i}") for i in range(n_hashes)],
    )


def similar_sources(
    edges: DataFrame,
    min_jaccard: float = 0.7,
    min_targets: int = 5,
    bands: int = 10,
    rows: int = 5,
    split_rows: int | None = None,
) -> DataFrame:
    """``page_a, page_b, jaccard``: sources (with at least ``min_targets``
    distinct targets) whose out-sets have Jaccard similarity ``>= min_jaccard``,
    ``page_a < page_b``, each pair once. Sources with more than ``split_rows``
    distinct targets are checked in several pieces (see :mod:`linkrank.operators.skew`)."""
    pairs = G.distinct_edges(edges)
    sigs = minhash_signatures(pairs, bands * rows).where(F.col("n_targets") >= min_targets)
    band_keys = sigs.select(
        "src",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(b).alias("band"),
                        F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)]).alias("key"),
                    )
                    for b in range(bands)
                ]
            )
        ).alias("bk"),
    ).select("src", "bk.band", "bk.key")
    left = band_keys.select(F.col("src").alias("page_a"), "band", "key")
    right = band_keys.select(F.col("src").alias("page_b"), "band", "key")
    sizes = sigs.select("src", "n_targets").persist(StorageLevel.MEMORY_AND_DISK)
    size_a = sizes.select(F.col("src").alias("page_a"), F.col("n_targets").alias("na"))
    size_b = sizes.select(F.col("src").alias("page_b"), F.col("n_targets").alias("nb"))
    # Jaccard never exceeds min(|A|, |B|) / max(|A|, |B|), so pairs of very
    # different sizes are dropped exactly before any link is read.
    candidates = (
        left.join(right, ["band", "key"])
        .where(F.col("page_a") < F.col("page_b"))
        .select("page_a", "page_b")
        .distinct()
        .join(size_a, "page_a")
        .join(size_b, "page_b")
        .where(F.least("na", "nb") >= F.lit(min_jaccard) * F.greatest("na", "nb"))
    )
    # A source may hold a large share of all links: its link rows are spread
    # over pieces by target and its candidate rows copied to every piece, so
    # the check never puts all of one source's links in one task.
    total = sizes.agg(F.sum("n_targets")).first()[0] or 0
    hot = skew.hot_table(
        sizes.withColumnRenamed("src", "page_a"), "page_a", "n_targets", skew.split_threshold(total, split_rows)
    )
    a_links = skew.salt(pairs.select(F.col("src").alias("page_a"), "dst"), "page_a", hot, ["dst"])
    b_links = pairs.select(F.col("src").alias("page_b"), "dst")
    shared = (
        skew.replicate(candidates, "page_a", hot)
        .join(a_links, ["page_a", "part"])
        .join(b_links, ["page_b", "dst"])
        .groupBy("page_a", "page_b", "na", "nb")
        .agg(F.count(F.lit(1)).alias("inter"))
    )
    scored = shared.select(
        "page_a",
        "page_b",
        (F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter"))).alias("jaccard"),
    )
    return scored.where(F.col("jaccard") >= F.lit(min_jaccard))
