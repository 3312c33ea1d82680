"""Unnormalised fixed-round PageRank on DataFrames.

The recurrence, with ``E`` the links (a bag, or a set of distinct pairs) and
``deg(u)`` the number of links leaving ``u``::

    round 0:    every page with deg(u) > 0 has rank 1.0
    round k+1:  r(v) = base + damping * SUM r(u) / deg(u)
                over links (u, v) whose u holds a rank after round k

Ranks are not normalised, rank reaching a page without out-links is not passed
on, and a page that receives nothing drops out (so an acyclic graph empties).

How it runs: repeated pairs are first combined into one weighted row
(``weight = n_links / deg(u)``, or ``1 / distinct targets`` when each distinct
link counts once). The weighted links are laid out by ``(src, part)`` with the
session's shuffle width, sorted and kept for all rounds, so each round only
shuffles the rank table (one row per page) and the per-target partial sums.
Sources with very many links are split into several ``part`` pieces
(:mod:`linkrank.operators.skew`). The rounds know pages by number
(:mod:`linkrank.operators.page_keys`). After every ``checkpoint_every`` rounds the
ranks are written as a Parquet table under ``state_dir``; a run stopped midway
resumes from the last complete round and gives the same result.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.operators import graph as G
from linkrank.operators import skew
from linkrank.operators.page_keys import page_keys
from linkrank.session import run_dir, shuffle_partitions

RANK_SCHEMA = T.StructType(
    [T.StructField("page", T.StringType()), T.StructField("rank", T.DoubleType())]
)
DEFAULT_ROUNDS = 10
DEFAULT_DAMPING = 0.85


@dataclass
class RankGraph:
    """Weighted links laid out for the rounds, plus the hot-source table."""

    links: DataFrame  # src, part, dst, weight; cached, partitioned by (src, part)
    degrees: DataFrame  # src, out_degree, n_targets; cached, one row per source
    hot: DataFrame | None  # src, n_parts: sources split over several tasks (bounded)
    n_pairs: int

    @property
    def keys(self) -> list[str]:
        """Join keys of the layout: the source, plus its piece when some are split."""
        return ["src"] if self.hot is None else ["src", "part"]

    @property
    def sources(self) -> DataFrame:
        """``page``: every page with an out-link."""
        return self.degrees.select(F.col("src").alias("page"))

    def release(self) -> None:
        self.links.unpersist()
        self.degrees.unpersist()
        if self.hot is not None:
            self.hot.unpersist()


def base_rank(damping: float) -> float:
    # 1 - 0.85 is 0.15000000000000002 in binary; keep the decimal base term.
    return round(1.0 - damping, 12)


def prepare_graph(
    edges: DataFrame,
    distinct: bool = False,
    split_rows: int | None = None,
    partitions: int | None = None,
) -> RankGraph:
    """Combine, weigh, split and lay out the links for repeated rounds.

    With ``distinct`` every distinct (src, dst) pair counts once; otherwise
    each row counts, so a pair seen n times carries n times the weight.
    """
    spark = edges.sparkSession
    n_out = partitions or shuffle_partitions(spark)
    # Kept only while the layout is built, so the combine runs once.
    pairs = G.link_multiplicity(edges).persist(StorageLevel.MEMORY_AND_DISK)
    degrees = pairs.groupBy("src").agg(
        F.sum("n_links").alias("out_degree"), F.count(F.lit(1)).alias("n_targets")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    stats = degrees.agg(F.sum("n_targets"), F.max("n_targets")).first()
    n_pairs, widest = stats[0] or 0, stats[1] or 0
    threshold = skew.split_threshold(n_pairs, split_rows)
    # Only when some source exceeds the threshold is a hot-source table built.
    hot = skew.hot_table(degrees, "src", "n_targets", threshold) if widest > threshold else None
    weight = (
        F.lit(1.0) / F.col("n_targets")
        if distinct
        else F.col("n_links").cast("double") / F.col("out_degree")
    )
    if hot is None:
        keys = ["src"]
        weighted = pairs.join(degrees, "src")
    else:
        keys = ["src", "part"]
        weighted = skew.salt(pairs, "src", hot, ["dst"]).join(
            skew.replicate(degrees, "src", hot), keys
        )
    links = (
        weighted.select(*keys, "dst", weight.alias("weight"))
        .repartition(n_out, *keys)
        .sortWithinPartitions(*keys)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    links.count()
    pairs.unpersist()
    return RankGraph(links=links, degrees=degrees, hot=hot, n_pairs=n_pairs)


def store_graph(graph: RankGraph, table: str, path: str) -> RankGraph:
    """``graph`` with its links kept in the bucketed table ``table``, whose files lie in
    ``path``, and no longer in the executors.

    The buckets are those of the layout, as many as the session's shuffle has partitions, so
    joins on :attr:`RankGraph.keys` read the table without a shuffle. Lost executors cost
    nothing: the links are read again, not laid out again.
    """
    spark = graph.links.sparkSession
    n_buckets = shuffle_partitions(spark)
    laid_out = graph.links.repartition(n_buckets, *graph.keys)
    laid_out.write.bucketBy(n_buckets, *graph.keys).sortBy(*graph.keys).option("path", path).saveAsTable(table)
    graph.links.unpersist()
    return replace(graph, links=spark.table(table))


def initial_ranks_of(sources: DataFrame) -> DataFrame:
    """Round 0: rank 1.0 for every page with an out-link (not divided by the page count)."""
    return sources.select("page", F.lit(1.0).alias("rank"))


def rank_round(graph: RankGraph, ranks: DataFrame, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """One round: send rank along the weighted links, sum per target, damp."""
    return apply_damping(sum_contributions(edge_contributions(graph, ranks)), damping)


def push_along(graph: RankGraph, values: DataFrame, col: str, weighted: bool = True) -> DataFrame:
    """``page, <col>``: each page's value sent along its laid-out links to the
    targets (times the link weight when ``weighted``). Only the value table
    moves; values of split sources are copied to each of their pieces."""
    senders = values.select(F.col("page").alias("src"), col)
    if graph.hot is not None:
        senders = skew.replicate(senders, "src", graph.hot)
    amount = F.col(col) * F.col("weight") if weighted else F.col(col)
    return graph.links.join(senders, graph.keys).select(F.col("dst").alias("page"), amount.alias(col))


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """``page, total``: contributions summed per target (partial, then final)."""
    return contributions.groupBy("page").agg(F.sum("contribution").alias("total"))


def apply_damping(sums: DataFrame, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """``page, rank = base + damping * total``."""
    return sums.select(
        "page", (F.lit(base_rank(damping)) + F.lit(damping) * F.col("total")).alias("rank")
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def round_path(state_dir: str, k: int) -> str:
    return posixpath.join(state_dir, f"round={k:04d}")


def last_complete_round(spark: SparkSession, state_dir: str, rounds: int) -> int:
    """Highest round ``k <= rounds`` whose ranks were fully written, or 0."""
    for k in range(rounds, 0, -1):
        if _exists(spark, posixpath.join(round_path(state_dir, k), "_SUCCESS")):
            return k
    return 0


def pagerank(
    edges: DataFrame,
    rounds: int = DEFAULT_ROUNDS,
    damping: float = DEFAULT_DAMPING,
    distinct: bool = False,
    state_dir: str | None = None,
    checkpoint_every: int = 5,
    split_rows: int | None = None,
) -> DataFrame:
    """``page, rank`` after ``rounds`` rounds; see the module docstring.

    ``state_dir`` names a shared folder for the round checkpoints of this run;
    pass the same folder (for the same input and parameters) to resume a
    stopped run. By default a fresh folder under ``spark.checkpoint.dir`` is used.
    Rows with a null endpoint are ignored.
    """
    spark = edges.sparkSession
    state_dir = state_dir or run_dir(spark, "pagerank")
    done = last_complete_round(spark, state_dir, rounds)
    if done == rounds:
        return spark.read.schema(RANK_SCHEMA).parquet(round_path(state_dir, rounds))
    keys = page_keys(edges)
    graph = prepare_graph(keys.of_links(edges), distinct=distinct, split_rows=split_rows)
    try:
        if done:
            ranks = keys.of_pages(spark.read.schema(RANK_SCHEMA).parquet(round_path(state_dir, done)))
        else:
            ranks = initial_ranks_of(graph.sources)
        for k in range(done + 1, rounds + 1):
            ranks = rank_round(graph, ranks, damping)
            if k % checkpoint_every == 0 or k == rounds:
                path = round_path(state_dir, k)
                keys.named(ranks).write.mode("overwrite").parquet(path)
                ranks = keys.of_pages(spark.read.schema(RANK_SCHEMA).parquet(path))
    finally:
        graph.release()
    if rounds == 0:
        return initial_ranks_of(G.source_pages(edges))
    return spark.read.schema(RANK_SCHEMA).parquet(round_path(state_dir, rounds))


def top_pages(ranks: DataFrame, k: int = 10) -> DataFrame:
    """``position, page, rank``: the ``k`` best pages, rank descending then title
    descending in binary order. A top-k sort, not a full sort."""
    best = ranks.orderBy(F.desc("rank"), F.desc("page")).limit(k)
    order = Window.orderBy(F.desc("rank"), F.desc("page"))
    return best.select(F.row_number().over(order).cast("int").alias("position"), "page", "rank")


def best_page(ranks: DataFrame) -> DataFrame:
    """``page, rank``: the maximum of ``(rank, page)``, so ties go to the
    greatest title; no row when nothing is ranked."""
    best = ranks.agg(F.max(F.struct("rank", "page")).alias("best"))
    return best.where(F.col("best").isNotNull()).select(
        F.col("best.page").alias("page"), F.col("best.rank").alias("rank")
    )


def lay_out_rows(
    edges: DataFrame, split_rows: int | None = None, partitions: int | None = None
) -> RankGraph:
    """Each usable link row with its source's degree, laid out for repeated rounds.

    As :func:`prepare_graph`, but repeated rows stay repeated and ``links`` also has
    ``out_degree``. The rows are kept in memory and on disk.
    """
    n_out = partitions or shuffle_partitions(edges.sparkSession)
    links = G.usable_links(edges).select("src", "dst")
    degrees = links.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree")).persist(StorageLevel.MEMORY_AND_DISK)
    total = degrees.agg(F.sum("out_degree")).first()[0] or 0
    hot = skew.hot_table(degrees, "src", "out_degree", skew.split_threshold(total, split_rows))
    if hot is None:
        keys, joined = ["src"], links.join(degrees, "src")
    else:
        # Any piece number is correct here, since the degree row is copied to
        # every piece; a row-level id spreads even one repeated pair evenly.
        rows = links.withColumn("row_id", F.monotonically_increasing_id())
        keys = ["src", "part"]
        joined = skew.salt(rows, "src", hot, ["dst", "row_id"]).join(skew.replicate(degrees, "src", hot), keys)
    kept = (
        joined.select(*keys, "dst", "out_degree")
        .repartition(n_out, *keys)
        .sortWithinPartitions(*keys)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    weighted = kept.withColumn("weight", F.lit(1.0) / F.col("out_degree"))
    return RankGraph(links=weighted, degrees=degrees, hot=hot, n_pairs=total)


def edge_contributions(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """``page, contribution``: the share of its source's rank that each link row carries."""
    return push_along(graph, ranks, "rank").withColumnRenamed("rank", "contribution")


def _moved(before, after) -> list:
    """Aggregates of the stop test: pages ranked in only one of two rounds,
    and the largest absolute move of a rank held in both."""
    return [
        F.sum(F.when(before.isNull() | after.isNull(), 1).otherwise(0)).alias("changed"),
        F.max(F.abs(after - before)).alias("moved"),
    ]


def _is_settled(changed, moved, tolerance: float) -> bool:
    return (changed or 0) == 0 and (moved is None or moved <= tolerance)


def pagerank_until_converged(
    edges: DataFrame,
    tolerance: float = 1e-6,
    max_rounds: int = 100,
    damping: float = DEFAULT_DAMPING,
    distinct: bool = False,
    state_dir: str | None = None,
    split_rows: int | None = None,
) -> DataFrame:
    """``page, rank, n_rounds``: rounds as in :func:`pagerank` until, after a
    round k >= 1, the ranked pages equal those of round k-1 and no rank moved
    by more than ``tolerance``, or until ``max_rounds``.

    Every round's ranks are written under ``state_dir``, and the stop test is
    observed by the same job that writes the round (one job per round); a
    stopped run resumes from the last complete round, repeating its stop test
    from the tables. These tables hold page numbers, which follow from the titles.
    """
    spark = edges.sparkSession
    state_dir = posixpath.join(state_dir or run_dir(spark, "pagerank_converged"), "numbered")
    keys = page_keys(edges)
    links = keys.of_links(edges)

    def read(k: int) -> DataFrame:
        return spark.read.schema("page long, rank double").parquet(round_path(state_dir, k))

    def settled(k: int) -> bool:
        if k == 0:
            return False
        prev = read(k - 1).withColumnRenamed("rank", "before")
        row = prev.join(read(k), "page", "full_outer").agg(
            *_moved(F.col("before"), F.col("rank"))
        ).first()
        return _is_settled(row["changed"], row["moved"], tolerance)

    def advance(graph: RankGraph, k: int) -> bool:
        """Write round k from round k-1; the stop test rides on the same job."""
        prev = read(k - 1).withColumnRenamed("rank", "before")
        both = rank_round(graph, read(k - 1), damping).join(prev, "page", "full_outer")
        moved = Observation(f"round-{k}")
        both = both.observe(moved, *_moved(F.col("before"), F.col("rank")))
        both.where(F.col("rank").isNotNull()).select("page", "rank").write.mode("overwrite").parquet(
            round_path(state_dir, k)
        )
        return _is_settled(moved.get["changed"], moved.get["moved"], tolerance)

    done = last_complete_round(spark, state_dir, max_rounds)
    if done == 0 and not _exists(spark, posixpath.join(round_path(state_dir, 0), "_SUCCESS")):
        initial_ranks_of(G.source_pages(links)).write.mode("overwrite").parquet(
            round_path(state_dir, 0)
        )
    k = done
    if not (settled(k) or k == max_rounds):
        graph = prepare_graph(links, distinct=distinct, split_rows=split_rows)
        try:
            while True:
                k += 1
                if advance(graph, k) or k == max_rounds:
                    break
        finally:
            graph.release()
    return keys.named(read(k)).withColumn("n_rounds", F.lit(k).cast("int"))
