"""Cheap estimates over the edge table, the dump and the feed.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
are merged map-side, so these jobs cost one pass and tiny shuffles at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.times import utc_day
from linkrank.operators import graph as G
from linkrank.operators.similarity import similar_sources
from linkrank.plans import dump_jobs
from linkrank.plans.common import report
from linkrank.plans.edge_jobs import edges_of
from linkrank.plans.feed_jobs import valid_changes
from linkrank.session import dataset_dir

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)


def approx_distinct_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pages, sources and targets (about 1% standard error)."""
    links = G.usable_links(edges_of(spark, tables_dir))
    ends = links.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("t"), F.lit(True).alias("is_src")),
                F.struct(F.col("dst").alias("t"), F.lit(False).alias("is_src")),
            )
        ).alias("e")
    )
    return ends.agg(
        F.approx_count_distinct("e.t", DISTINCT_RSD).alias("n_pages"),
        F.approx_count_distinct(F.when(F.col("e.is_src"), F.col("e.t")), DISTINCT_RSD).alias("n_sources"),
        F.approx_count_distinct(F.when(~F.col("e.is_src"), F.col("e.t")), DISTINCT_RSD).alias("n_targets"),
    )


def approx_in_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-degree at each probability of :data:`QUANTILES`; the last is the exact maximum."""
    degrees = G.in_degrees(edges_of(spark, tables_dir))
    probs = [q for q in QUANTILES if q < 1.0]
    row = degrees.agg(
        F.percentile_approx("in_degree", F.array(*[F.lit(q) for q in probs]), 10_000).alias("v"),
        F.max("in_degree").alias("top"),
    )
    values = F.concat(F.col("v"), F.array(F.col("top")))
    qs = F.array(*[F.lit(float(q)) for q in QUANTILES])
    return row.select(F.arrays_zip(qs.alias("q"), values.alias("in_degree")).alias("z")).select(
        F.explode("z").alias("p")
    ).select(F.col("p.q").alias("q"), F.col("p.in_degree").cast("bigint").alias("in_degree"))


def approx_heavy_targets(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Pages receiving at least ``share`` of all links, with their link counts.

    Counts are exact (a partial aggregate per target); the cut is set at three
    quarters of ``share`` so pages near it are reported either way.
    """
    links = G.usable_links(edges_of(spark, tables_dir))
    n = links.count()
    cut = 0.75 * share * n
    return (
        G.in_degrees(links)
        .where(F.col("in_degree") >= F.lit(cut))
        .select("page", F.col("in_degree").alias("est_in_degree"))
    )


def sample_lines(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Each dump line kept independently with probability ``fraction``; the
    sample is also written as a text dump in line_id order."""
    lines = dump_jobs.dump_lines(spark, tables_dir)
    # By a hash of the line's id, so that the way the input is split changes nothing.
    draw = F.pmod(F.xxhash64("line_id", F.lit(seed)), F.lit(1_000_000))
    sample = lines.where(draw < F.lit(fraction * 1_000_000))
    path = dataset_dir(spark, tables_dir, "sample_lines", "dump")
    dump_jobs.write_dump(sample, path)
    stored_order = spark.read.text(path, lineSep="\n")
    report("sample_lines", lines=stored_order.count(), dump=path)
    return sample


def approx_daily_edited_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct edited source pages per UTC day of valid edits."""
    valid = valid_changes(spark, tables_dir)
    return valid.groupBy(utc_day("changed_at").alias("day")).agg(
        F.approx_count_distinct("src", DISTINCT_RSD).alias("est_pages")
    )


def similar_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source pairs with Jaccard similarity of out-sets at least 0.7."""
    return similar_sources(edges_of(spark, tables_dir))
