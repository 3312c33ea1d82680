"""Degree, duplicate and adjacency statistics of an edge table.

Every aggregate here is a hash aggregate with a map-side partial step, so a
page that receives or sends a large share of all links is combined inside each
map task before the shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_links(edges: DataFrame) -> DataFrame:
    """Rows with both endpoints present; ``''`` and self-loops stay."""
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def null_endpoint_links(edges: DataFrame) -> DataFrame:
    """Rows with a missing endpoint, the quarantine of :func:`usable_links`."""
    return edges.where(F.col("src").isNull() | F.col("dst").isNull())


def out_degrees(edges: DataFrame) -> DataFrame:
    """``src, out_degree``: rows leaving each source, repeats and self-loops counted."""
    return usable_links(edges).groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """``page, in_degree``: rows arriving at each target, repeats counted."""
    return (
        usable_links(edges)
        .groupBy(F.col("dst").alias("page"))
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )


def edge_count(edges: DataFrame) -> DataFrame:
    """One row ``n_edges``: all rows as stored."""
    return edges.agg(F.count(F.lit(1)).alias("n_edges"))


def source_pages(edges: DataFrame) -> DataFrame:
    """``page``: distinct titles that link out."""
    return usable_links(edges).select(F.col("src").alias("page")).distinct()


def distinct_edges(edges: DataFrame) -> DataFrame:
    """``src, dst``: each directed pair once."""
    return usable_links(edges).select("src", "dst").distinct()


def link_multiplicity(edges: DataFrame) -> DataFrame:
    """``src, dst, n_links``: each distinct pair with its number of rows.

    This is the compact form the ranking iterates on: a pair repeated a
    million times becomes one row with weight, combined map-side.
    """
    return usable_links(edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_links"))


def adjacency(edges: DataFrame) -> DataFrame:
    """``src, targets``: each source's distinct targets, sorted in binary order.

    A list holds one source's whole neighbourhood by definition; the ranking
    does not use it, it iterates on pair rows so a huge hub is split over tasks.
    """
    return (
        distinct_edges(edges)
        .groupBy("src")
        .agg(F.sort_array(F.collect_list("dst")).alias("targets"))
    )


def out_degree_histogram(edges: DataFrame) -> DataFrame:
    """``out_degree, n_pages``: how many sources have each out-degree."""
    return out_degrees(edges).groupBy("out_degree").agg(F.count(F.lit(1)).alias("n_pages"))


def dangling_pages(edges: DataFrame) -> DataFrame:
    """``page, in_degree``: targets that never link out."""
    links = usable_links(edges)
    sources = links.select(F.col("src").alias("page")).distinct()
    return in_degrees(links).join(sources, "page", "left_anti")


def source_only_pages(edges: DataFrame) -> DataFrame:
    """``page, out_degree``: sources that never receive a link."""
    links = usable_links(edges)
    targets = links.select(F.col("dst").alias("page")).distinct()
    degrees = out_degrees(links).withColumnRenamed("src", "page")
    return degrees.join(targets, "page", "left_anti")


def self_loops(edges: DataFrame) -> DataFrame:
    """``page, n_links``: pages linking to themselves and how often."""
    return (
        usable_links(edges)
        .where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("page"))
        .agg(F.count(F.lit(1)).alias("n_links"))
    )


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """``page_a, page_b``: unordered pairs of different pages linked both ways.

    Each distinct pair is keyed by its unordered form; a key seen in both
    directions is reciprocal. One aggregate, no self-join.
    """
    pairs = distinct_edges(edges).where(F.col("src") != F.col("dst"))
    return (
        pairs.select(
            F.least("src", "dst").alias("page_a"),
            F.greatest("src", "dst").alias("page_b"),
        )
        .groupBy("page_a", "page_b")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 2)
        .select("page_a", "page_b")
    )
