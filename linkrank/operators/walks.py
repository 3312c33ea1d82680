"""PageRank estimates from short random walks (Monte Carlo, complete path).

From every page ``walks_per_page`` walkers start. At each step a walker stops
with probability 1 - damping, or at a page without out-links; otherwise it
moves to one of the page's distinct targets, each with the same chance. A page's
estimated PageRank is its share of all visits, which converges to the
normalised PageRank whose dangling mass restarts uniformly (Avrachenkov et
al., 2007).

Walkers on the same page are alike, so a page only holds their number, and a step
moves one row for each page instead of one for each walker. The walkers of a page
are dealt out evenly over its targets, from a random target on. Each walker's chances
stay the same, and the estimates vary less than if every walker chose alone.

Dealing them out needs each target's position within its source's
list. Positions come from one range-partitioned sort of the links (a hub's
links are spread over several tasks) plus per-(task, source) counts, so no
task ever holds a whole hub.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators import skew
from linkrank.operators.page_keys import page_keys
from linkrank.session import shuffle_partitions


def indexed_targets(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``src, idx, dst``, ``src, deg``): distinct links numbered 0..deg-1 per source."""
    spark = edges.sparkSession
    pairs = G.distinct_edges(edges)
    laid = (
        pairs.repartitionByRange(shuffle_partitions(spark), "src", "dst")
        .sortWithinPartitions("src", "dst")
        .select(
            "src",
            "dst",
            F.spark_partition_id().alias("pid"),
            F.monotonically_increasing_id().alias("pos"),
        )
        .checkpoint(eager=True)
    )
    per_task = laid.groupBy("pid", "src").agg(
        F.min("pos").alias("first"), F.count(F.lit(1)).alias("cnt")
    )
    # Rows of the same source in earlier tasks: a window over at most one row per task.
    earlier = Window.partitionBy("src").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.withColumn("prior", F.coalesce(F.sum("cnt").over(earlier), F.lit(0)))
    indexed = laid.join(per_task, ["pid", "src"]).select(
        "src", (F.col("pos") - F.col("first") + F.col("prior")).alias("idx"), "dst"
    )
    degrees = per_task.groupBy("src").agg(F.sum("cnt").alias("deg"))
    return indexed.checkpoint(eager=True), degrees.checkpoint(eager=True)


def walk_visits(
    edges: DataFrame,
    walks_per_page: int = 16,
    damping: float = 0.85,
    seed: int = 7,
    max_steps: int = 10_000,
) -> DataFrame:
    """``page, visits, est_rank``: visit counts of all walks and their shares."""
    keys = page_keys(edges)
    targets, degrees = indexed_targets(keys.of_links(edges))
    hot = skew.hot_table(degrees, "src", "deg", skew.split_threshold(targets.count()))
    by = ["src", "part"]
    links = (
        skew.salt(targets, "src", hot, ["dst"])
        .join(skew.replicate(degrees, "src", hot), by)
        .repartition(shuffle_partitions(edges.sparkSession), *by)
        .sortWithinPartitions(*by)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    walkers = keys.titles.select("page", F.lit(walks_per_page).cast("long").alias("n")).checkpoint()
    positions = [walkers]
    step = 0
    while step < max_steps and not walkers.isEmpty():
        step += 1
        # A number from 0 to 1 for each page and step rounds the walkers that go on up or down.
        chance = F.pmod(F.xxhash64("page", F.lit(step), F.lit(seed), F.lit("go")), F.lit(1_000_000)) / 1_000_000
        going = walkers.select(
            F.col("page").alias("src"),
            F.floor(F.col("n") * F.lit(damping) + chance).alias("n"),
            F.xxhash64("page", F.lit(step), F.lit(seed), F.lit("to")).alias("first"),
        ).where("n > 0")
        # Every target gets the same number; those left over go one each to the targets from a random one on.
        dealt = F.expr("n div deg + if(pmod(idx - pmod(first, deg), deg) < n % deg, 1, 0)")
        moved = links.join(skew.replicate(going, "src", hot), by).select(F.col("dst").alias("page"), dealt.alias("n"))
        walkers = moved.where("n > 0").groupBy("page").agg(F.sum("n").alias("n")).checkpoint()
        positions.append(walkers)
    links.unpersist()
    # Every position of every walk, counted once at the end.
    everywhere = positions[0]
    for more in positions[1:]:
        everywhere = everywhere.unionAll(more)
    visits = keys.named(everywhere.groupBy("page").agg(F.sum("n").alias("visits"))).checkpoint()
    total = visits.agg(F.sum("visits")).first()[0]
    return visits.select("page", "visits", (F.col("visits") / F.lit(total)).alias("est_rank"))


def top_pages_by_walks(edges: DataFrame, k: int = 100, **kwargs) -> DataFrame:
    """``position, page, est_rank``: the ``k`` pages most visited by the walks."""
    est = walk_visits(edges, **kwargs)
    order = [F.desc("est_rank"), F.asc("page")]
    best = est.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "page", "est_rank"
    )
