"""Audits of the page titles in the edge table.

Titles are compared exactly, so case variants and percent-escaped spellings of
one page are separate pages in the graph; these jobs list them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.titles import has_percent_escape, percent_decode
from linkrank.plans.edge_jobs import edges_of


def distinct_titles(edges: DataFrame) -> DataFrame:
    """``title``: every distinct title used as a source or a target."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("title"))
    return ends.where(F.col("title").isNotNull()).distinct()


def case_variant_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case forms shared by several distinct titles, with those titles."""
    titles = distinct_titles(edges_of(spark, tables_dir))
    return (
        titles.groupBy(F.lower("title").alias("folded"))
        .agg(
            F.count(F.lit(1)).alias("n_titles"),
            F.sort_array(F.collect_list("title")).alias("titles"),
        )
        .where(F.col("n_titles") >= 2)
    )


def percent_encoded_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with percent escapes, their decoded form and whether that form
    is itself a title of the graph."""
    titles = distinct_titles(edges_of(spark, tables_dir))
    escaped = titles.where(has_percent_escape("title")).select(
        "title", percent_decode("title").alias("decoded")
    )
    known = titles.select(F.col("title").alias("decoded"), F.lit(True).alias("known"))
    return escaped.join(known, "decoded", "left").select(
        "title", "decoded", F.coalesce(F.col("known"), F.lit(False)).alias("exists_decoded")
    )
