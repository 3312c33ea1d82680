"""Jobs over the stored edge table ``wiki_links``: cleaning, degrees and profiles.

Every job drops rows with a null endpoint first (except the counts over the
table as stored), treats ``''`` as an ordinary title and compares titles
exactly, byte for byte.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators import numbering
from linkrank.operators import ranking as R
from linkrank.operators import skew
from linkrank.plans.common import report
from linkrank.session import dataset_dir, run_dir
from linkrank.sources.files import check_edge_schema, read_table, write_edges

EDGES = "wiki_links"


def edges_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored edge table of a tables folder, schema checked."""
    edges = read_table(spark, tables_dir, EDGES)
    check_edge_schema(edges)
    return edges.select("src", "dst")


def clean_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable links of the edge table; rows with a missing endpoint are written
    unchanged to a quarantine table, and both counts are reported."""
    edges = edges_of(spark, tables_dir)
    quarantine = dataset_dir(spark, tables_dir, "clean_edges", "quarantine")
    write_edges(G.null_endpoint_links(edges), quarantine)
    kept = G.usable_links(edges)
    report(
        "clean_edges",
        kept=kept.count(),
        quarantined=spark.read.parquet(quarantine).count(),
        quarantine=quarantine,
    )
    return kept


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.out_degrees(edges_of(spark, tables_dir))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.in_degrees(edges_of(spark, tables_dir))


def edge_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.edge_count(edges_of(spark, tables_dir))


def source_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.source_pages(edges_of(spark, tables_dir))


def distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.distinct_edges(edges_of(spark, tables_dir))


def adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.adjacency(edges_of(spark, tables_dir))


def out_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.out_degree_histogram(edges_of(spark, tables_dir))


def dangling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.dangling_pages(edges_of(spark, tables_dir))


def source_only_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.source_only_pages(edges_of(spark, tables_dir))


def self_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.self_loops(edges_of(spark, tables_dir))


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.reciprocal_links(edges_of(spark, tables_dir))


def edge_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table rewritten as distinct links with ``n_links`` and the source's
    ``out_degree``: what a ranking iterates on. The files are cut by ranges of sources, so
    a source's links lie together and a source with very many spans several files."""
    links = G.link_multiplicity(edges_of(spark, tables_dir)).select("src", "dst", "n_links")
    degrees = links.groupBy("src").agg(F.sum("n_links").alias("out_degree"))
    path = dataset_dir(spark, tables_dir, "edge_table_compaction", "links")
    rated = skew.join_per_key(links, degrees, "src", skew.split_threshold(links.count()), ["dst"])
    laid_out = rated.select("src", "dst", "n_links", "out_degree").repartitionByRange("src", "dst").sortWithinPartitions("src", "dst")
    laid_out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bucketed_edge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after one round, read off a bucketed table of weighted links.

    The table is laid out for ranking once. Rounds, and later sessions, join it with the
    ranks where it lies, so that only the ranks move.
    """
    path = run_dir(spark, "bucketed_edge_table", "links")
    graph = R.store_graph(R.prepare_graph(edges_of(spark, tables_dir)), f"links_{posixpath.basename(path)}", path)
    report("bucketed_edge_table", links=path)
    return R.rank_round(graph, R.initial_ranks_of(graph.sources))


def numbered_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links with page numbers for titles, so that ranking rounds and outside tools
    handle small keys. Stored with the page table, which turns the numbers back to titles."""
    edges = edges_of(spark, tables_dir)
    folder = dataset_dir(spark, tables_dir, "numbered_graph")
    pages, links = f"{folder}/pages", f"{folder}/links"
    numbering.number_pages(edges, f"{folder}/sorted_titles").write.mode("overwrite").parquet(pages)
    numbering.number_links(edges, spark.read.parquet(pages)).write.mode("overwrite").parquet(links)
    report("numbered_graph", pages=pages, links=links)
    return spark.read.parquet(links)


def link_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted edge table, stored as Parquet (replacing earlier output) and read back."""
    path = dataset_dir(spark, tables_dir, "link_multiplicity", "weighted_edges")
    G.link_multiplicity(edges_of(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def most_linked_pages(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` pages with most incoming links, in-degree descending then title ascending."""
    best = G.in_degrees(edges_of(spark, tables_dir)).orderBy(
        F.desc("in_degree"), F.asc("page")
    ).limit(k)
    order = Window.orderBy(F.desc("in_degree"), F.asc("page"))
    return best.select(
        F.row_number().over(order).cast("int").alias("position"), "page", "in_degree"
    )


def edges_with_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each link row with its source's out-degree, laid out by source and kept in memory and
    on disk; a join on ``src`` uses the layout unless some source had to be split."""
    return R.lay_out_rows(edges_of(spark, tables_dir)).links.select("src", "dst", "out_degree")


def initial_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.initial_ranks_of(G.source_pages(edges_of(spark, tables_dir)))


def _starting_contributions(links: DataFrame) -> DataFrame:
    """``page, contribution``: 1.0 shared evenly by the rows of each source. The rows are only
    joined with their source's share; nothing is stored, as there is no second round."""
    shares = links.groupBy("src").agg((F.lit(1.0) / F.count(F.lit(1))).alias("contribution"))
    shared = skew.join_per_key(links, shares, "src", skew.DEFAULT_SPLIT_ROWS, ["dst"])
    return shared.select(F.col("dst").alias("page"), "contribution")


def edge_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-0 contributions along every link row: 1.0 / out-degree."""
    return _starting_contributions(G.usable_links(edges_of(spark, tables_dir)))


def adjacency_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-0 contributions along every distinct link: 1.0 / distinct targets.

    Runs on distinct pair rows, which equals exploding each neighbour list but never
    builds a list for a hub.
    """
    return _starting_contributions(G.distinct_edges(edges_of(spark, tables_dir)))


def pagerank_one_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.pagerank(edges_of(spark, tables_dir), rounds=1)


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row health summary: null rows, links, distinct links, pages, sources,
    targets, self-loops, empty targets, dangling and source-only pages.

    Three aggregates (rows, distinct pairs, distinct titles) are unioned and
    summed in one final aggregate, so nothing is joined or collected.
    """
    edges = edges_of(spark, tables_dir)
    usable = F.col("src").isNotNull() & F.col("dst").isNotNull()
    rows = edges.select(
        F.lit("row").alias("kind"),
        F.when(usable, 0).otherwise(1).alias("a"),
        F.when(usable & (F.col("src") == F.col("dst")), 1).otherwise(0).alias("b"),
        F.when(usable & (F.col("dst") == ""), 1).otherwise(0).alias("c"),
    )
    pairs = G.distinct_edges(edges).select(
        F.lit("pair").alias("kind"), F.lit(0).alias("a"), F.lit(0).alias("b"), F.lit(0).alias("c")
    )
    links = G.usable_links(edges)
    titles = (
        links.select(F.explode(F.array(
            F.struct(F.col("src").alias("t"), F.lit(1).alias("s"), F.lit(0).alias("d")),
            F.struct(F.col("dst").alias("t"), F.lit(0).alias("s"), F.lit(1).alias("d")),
        )).alias("x"))
        .groupBy("x.t")
        .agg(F.max("x.s").alias("a"), F.max("x.d").alias("b"))
        .select(F.lit("title").alias("kind"), "a", "b", F.lit(0).alias("c"))
    )
    u = rows.unionByName(pairs).unionByName(titles)
    is_row, is_pair, is_title = (F.col("kind") == k for k in ("row", "pair", "title"))

    def count_if(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    return u.agg(
        count_if(is_row).alias("n_rows"),
        count_if(is_row & (F.col("a") == 1)).alias("n_null_rows"),
        count_if(is_row & (F.col("a") == 0)).alias("n_links"),
        count_if(is_pair).alias("n_distinct_links"),
        count_if(is_title & (F.col("a") == 1)).alias("n_sources"),
        count_if(is_title & (F.col("b") == 1)).alias("n_targets"),
        count_if(is_title).alias("n_pages"),
        count_if(is_row & (F.col("b") == 1)).alias("n_self_loop_rows"),
        count_if(is_row & (F.col("c") == 1)).alias("n_empty_target_rows"),
        count_if(is_title & (F.col("a") == 0)).alias("n_dangling"),
        count_if(is_title & (F.col("b") == 0)).alias("n_source_only"),
    )


# Reference SQL (DuckDB dialect) for these jobs, over a view named wiki_links.
_USABLE = "SELECT src, dst FROM wiki_links WHERE src IS NOT NULL AND dst IS NOT NULL"

CLEAN_EDGES_SQL = _USABLE
OUT_DEGREES_SQL = f"SELECT src, COUNT(*) AS out_degree FROM ({_USABLE}) GROUP BY src"
IN_DEGREES_SQL = f"SELECT dst AS page, COUNT(*) AS in_degree FROM ({_USABLE}) GROUP BY dst"
EDGE_COUNT_SQL = "SELECT COUNT(*) AS n_edges FROM wiki_links"
SOURCE_PAGES_SQL = f"SELECT DISTINCT src AS page FROM ({_USABLE})"
DISTINCT_EDGES_SQL = f"SELECT DISTINCT src, dst FROM ({_USABLE})"
ADJACENCY_SQL = (
    f"SELECT src, list_sort(list(DISTINCT dst)) AS targets FROM ({_USABLE}) GROUP BY src"
)
OUT_DEGREE_HISTOGRAM_SQL = (
    f"SELECT out_degree, COUNT(*) AS n_pages FROM ({OUT_DEGREES_SQL}) GROUP BY out_degree"
)
DANGLING_PAGES_SQL = (
    f"SELECT page, in_degree FROM ({IN_DEGREES_SQL}) "
    f"WHERE page NOT IN (SELECT src FROM ({_USABLE}))"
)
SOURCE_ONLY_PAGES_SQL = (
    f"SELECT src AS page, out_degree FROM ({OUT_DEGREES_SQL}) "
    f"WHERE src NOT IN (SELECT dst FROM ({_USABLE}))"
)
SELF_LOOPS_SQL = (
    f"SELECT src AS page, COUNT(*) AS n_links FROM ({_USABLE}) WHERE src = dst GROUP BY src"
)
LINK_MULTIPLICITY_SQL = (
    f"SELECT src, dst, COUNT(*) AS n_links FROM ({_USABLE}) GROUP BY src, dst"
)
RECIPROCAL_LINKS_SQL = (
    f"SELECT DISTINCT a.src AS page_a, a.dst AS page_b FROM ({_USABLE}) a "
    f"JOIN ({_USABLE}) b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst"
)
MOST_LINKED_PAGES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, page ASC) AS INTEGER) AS position, "
    f"page, in_degree FROM ({IN_DEGREES_SQL}) ORDER BY in_degree DESC, page ASC LIMIT 100"
)
EDGES_WITH_DEGREE_SQL = (
    f"SELECT e.src, e.dst, d.out_degree FROM ({_USABLE}) e JOIN ({OUT_DEGREES_SQL}) d USING (src)"
)
INITIAL_RANKS_SQL = f"SELECT DISTINCT src AS page, CAST(1.0 AS DOUBLE) AS rank FROM ({_USABLE})"
EDGE_CONTRIBUTIONS_SQL = (
    f"SELECT dst AS page, 1.0 / out_degree AS contribution FROM ({EDGES_WITH_DEGREE_SQL})"
)
ADJACENCY_CONTRIBUTIONS_SQL = (
    "SELECT p.dst AS page, 1.0 / c.n AS contribution "
    f"FROM ({DISTINCT_EDGES_SQL}) p "
    f"JOIN (SELECT src, COUNT(*) AS n FROM ({DISTINCT_EDGES_SQL}) GROUP BY src) c USING (src)"
)
PAGERANK_ONE_ROUND_SQL = (
    "SELECT dst AS page, CAST(0.15 AS DOUBLE) + CAST(0.85 AS DOUBLE) * SUM(1.0 / out_degree) AS rank "
    f"FROM ({EDGES_WITH_DEGREE_SQL}) GROUP BY dst"
)
GRAPH_SUMMARY_SQL = f"""
WITH u AS ({_USABLE}),
t AS (SELECT src AS title FROM u UNION SELECT dst FROM u),
s AS (SELECT DISTINCT src FROM u),
d AS (SELECT DISTINCT dst FROM u)
SELECT
  (SELECT COUNT(*) FROM wiki_links) AS n_rows,
  (SELECT COUNT(*) FROM wiki_links WHERE src IS NULL OR dst IS NULL) AS n_null_rows,
  (SELECT COUNT(*) FROM u) AS n_links,
  (SELECT COUNT(*) FROM (SELECT DISTINCT src, dst FROM u)) AS n_distinct_links,
  (SELECT COUNT(*) FROM s) AS n_sources,
  (SELECT COUNT(*) FROM d) AS n_targets,
  (SELECT COUNT(*) FROM t) AS n_pages,
  (SELECT COUNT(*) FROM u WHERE src = dst) AS n_self_loop_rows,
  (SELECT COUNT(*) FROM u WHERE dst = '') AS n_empty_target_rows,
  (SELECT COUNT(*) FROM d WHERE dst NOT IN (SELECT src FROM s)) AS n_dangling,
  (SELECT COUNT(*) FROM s WHERE src NOT IN (SELECT dst FROM d)) AS n_source_only
"""
NUMBERED_GRAPH_SQL = """
WITH links AS (SELECT src, dst FROM wiki_links WHERE src IS NOT NULL AND dst IS NOT NULL),
pages AS (SELECT page, row_number() OVER (ORDER BY encode(page)) - 1 AS page_id
          FROM (SELECT src AS page FROM links UNION SELECT dst FROM links))
SELECT s.page_id AS src_id, d.page_id AS dst_id
FROM links JOIN pages s ON s.page = links.src JOIN pages d ON d.page = links.dst
"""
