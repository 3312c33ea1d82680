"""Graph algorithm jobs over the stored edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import algorithms as A
from linkrank.operators import centrality, cohesion, distances, misspellings
from linkrank.operators.walks import top_pages_by_walks
from linkrank.plans.edge_jobs import edges_of

# Default start page of the walks and distances: the large index page.
DEFAULT_START = "Index_of_Corvanth_articles"


def weakly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weakly_connected_components(edges_of(spark, tables_dir))


def hop_distance(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START) -> DataFrame:
    return A.hop_distance(edges_of(spark, tables_dir), start)


def pagerank_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.pagerank_normalized(edges_of(spark, tables_dir))


def personalized_pagerank(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_START
) -> DataFrame:
    return A.personalized_pagerank(edges_of(spark, tables_dir), start)


def hits_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hits(edges_of(spark, tables_dir))


def link_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.label_propagation(edges_of(spark, tables_dir))


def k_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.k_core(edges_of(spark, tables_dir))


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.triangle_count(edges_of(spark, tables_dir))


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.strongly_connected_components(edges_of(spark, tables_dir))


def neighbourhood_sizes(spark: SparkSession, tables_dir: str, clicks: int = 3) -> DataFrame:
    """About how many pages a reader can get to from each page within ``clicks`` clicks."""
    return distances.neighbourhood_sizes(edges_of(spark, tables_dir), clicks)


def misspelt_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing pages that links to a missing page may have meant."""
    return misspellings.misspelt_targets(edges_of(spark, tables_dir))


def link_trusses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely knit the surroundings of each link are."""
    return cohesion.link_trusses(edges_of(spark, tables_dir))


def bridge_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that alone hold parts of the wiki together, with the pages each keeps connected."""
    return cohesion.bridge_links(edges_of(spark, tables_dir))


def densest_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of pages with most links per page among themselves, as link farms have."""
    return cohesion.densest_group(edges_of(spark, tables_dir))


def path_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the ways through the wiki leads through each page."""
    return centrality.path_centrality(edges_of(spark, tables_dir))


def approx_pagerank_walks(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most important pages by random-walk PageRank estimates."""
    return top_pages_by_walks(edges_of(spark, tables_dir), k)
