"""Jobs over raw dumps: extraction to an edge table, sampling and audits.

A dump is either a text file (plain or bzip2, one N-Triples statement per
line) or the table ``dump_lines`` (``line_id``, ``value``) of a tables folder,
where ``line_id`` gives the file order.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.triples import LINK_PREDICATE, is_link_predicate, local_name
from linkrank.operators import extract as X
from linkrank.operators import ranking as R
from linkrank.operators import redirects
from linkrank.operators.numbering import number_lines
from linkrank.operators.releases import compare_releases as compare
from linkrank.operators.sampling import first_rows
from linkrank.plans.common import input_fingerprint, report
from linkrank.plans.rank_jobs import pagerank_sql
from linkrank.session import dataset_dir, job_dir, run_dir
from linkrank.sources.files import read_edges, read_table, write_edges, write_lines

LINES = "dump_lines"
TRIPLES = "link_triples"
EDGES = "wiki_links"
# Java regex whitespace, as the triple patterns use it.
WS = r"[ \t\n\x0B\f\r]"


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES).select("line_id", "value")


def read_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """A text dump, one row per line; only ``\\n`` ends a line so a trailing
    ``\\r`` stays part of the text."""
    return spark.read.text(path, lineSep="\n")


# ----------------------------------------------------------------- extraction


def extract_to_table(lines: DataFrame, edges_path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Extract link edges from dump lines, store them as Parquet (replacing
    earlier output), report the link count and return the stored table."""
    write_edges(X.extract_links(lines, keep=keep), edges_path)
    stored = lines.sparkSession.read.parquet(edges_path)
    report("extract_links", links=stored.count(), edges=edges_path)
    return stored


def extract_dump(spark: SparkSession, dump_path: str, edges_path: str) -> DataFrame:
    """Text dump (plain or bzip2) to a stored edge table ``src, dst``."""
    return extract_to_table(read_dump_text(spark, dump_path), edges_path)


def dump_top_page(spark: SparkSession, dump_path: str, edges_path: str) -> DataFrame:
    """End to end: extract a text dump, store the edges, rank from the stored
    table (ten duplicate-counting rounds) and return the winner."""
    extract_dump(spark, dump_path, edges_path)
    edges = read_edges(spark, edges_path)
    key = input_fingerprint(edges, "pagerank", R.DEFAULT_ROUNDS, R.DEFAULT_DAMPING)
    ranks = R.pagerank(edges, state_dir=job_dir(spark, "pagerank", key))
    best = R.best_page(ranks)
    row = best.first()
    report("dump_to_top_page", page=row["page"] if row else None, rank=row["rank"] if row else None)
    return best


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of every line of ``dump_lines``, stored under the shared folder."""
    return extract_to_table(
        dump_lines(spark, tables_dir), dataset_dir(spark, tables_dir, "extract_links", "edges")
    )


def extract_links_with_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges with the line id they came from; the stored table is replaced as a
    whole, so a rerun after a stop leaves one copy."""
    return extract_to_table(
        dump_lines(spark, tables_dir),
        dataset_dir(spark, tables_dir, "extract_links_with_lines", "edges"),
        keep=("line_id",),
    )


def parse_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.parse_triples(dump_lines(spark, tables_dir), keep=("line_id",))


def triples_to_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link edges of already split triples, stored as Parquet and read back."""
    triples = read_table(spark, tables_dir, TRIPLES)
    path = dataset_dir(spark, tables_dir, "triples_to_edges", "edges")
    write_edges(X.triples_to_edges(triples), path)
    return spark.read.parquet(path)


def dump_to_top_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end over ``dump_lines``: extract, store, rank from the stored table."""
    edges = extract_links(spark, tables_dir)
    key = input_fingerprint(edges, "pagerank", R.DEFAULT_ROUNDS, R.DEFAULT_DAMPING)
    return R.best_page(R.pagerank(edges, state_dir=job_dir(spark, "pagerank", key)))


def compare_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that the dump's edges have more or less often than the stored edge table: what
    would change if the table were replaced."""
    return compare(read_table(spark, tables_dir, EDGES), X.extract_links(dump_lines(spark, tables_dir)))


def resolve_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table with every title replaced by the page its redirects lead to, stored
    as an edge table of its own."""
    finals = redirects.final_pages(redirects.redirects_of(dump_lines(spark, tables_dir)))
    path = dataset_dir(spark, tables_dir, "resolve_redirects", "edges")
    write_edges(redirects.resolve_links(read_table(spark, tables_dir, EDGES), finals), path)
    return read_edges(spark, path)


def release_rank_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page, rank_old, rank_new``: every page's rank in the stored release and in the one
    that the dump holds; null where a release does not rank it.

    Redirects are followed in both, so that a renamed page is not taken for a lost one. Both
    releases are stored as edge tables and ranked from these.
    """
    lines = dump_lines(spark, tables_dir)
    finals = redirects.final_pages(redirects.redirects_of(lines)).checkpoint()
    folder = dataset_dir(spark, tables_dir, "release_rank_report")
    dumped = extract_to_table(lines, f"{folder}/extracted")
    ranks = {}
    for release, edges in (("old", read_table(spark, tables_dir, EDGES)), ("new", dumped)):
        path = f"{folder}/{release}"
        write_edges(redirects.resolve_links(edges, finals), path)
        ranks[release] = R.pagerank(read_edges(spark, path)).withColumnRenamed("rank", f"rank_{release}")
    return ranks["old"].join(ranks["new"], "page", "full_outer")


# ------------------------------------------------------------------- sampling


def head_lines(lines: DataFrame, n: int) -> DataFrame:
    """The ``n`` lines with the smallest ``line_id`` (all when fewer)."""
    return first_rows(lines, "line_id", n)


def write_dump(lines: DataFrame, path: str, compression: str | None = None) -> None:
    """Store lines as a text dump in file order (ascending ``line_id``)."""
    write_lines(lines.orderBy("line_id").select("value"), path, compression)


def head_sample(spark: SparkSession, tables_dir: str, n: int = 1_000_000) -> DataFrame:
    """The first ``n`` lines of the dump, also written as a smaller text dump."""
    sample = head_lines(dump_lines(spark, tables_dir), n)
    path = dataset_dir(spark, tables_dir, "head_sample", "dump")
    write_dump(sample, path)
    report("head_sample", dump=path)
    return sample


def numbered_dump(spark: SparkSession, dump_path: str, head_path: str, n: int = 1_000_000) -> DataFrame:
    """The numbered lines of a text dump (plain or bzip2); its first ``n`` lines are also
    written to ``head_path`` as a smaller text dump for trial runs."""
    lines = number_lines(spark, dump_path)
    write_lines(lines.where(F.col("line_no") <= n).orderBy("line_no").select("value"), head_path)
    return lines


def sample_top_page(spark: SparkSession, tables_dir: str, n: int = 1_000_000) -> DataFrame:
    """Trial run: extract and rank only the first ``n`` dump lines."""
    sample = head_lines(dump_lines(spark, tables_dir), n)
    edges = extract_to_table(sample, run_dir(spark, "sample_top_page", "edges"))
    return R.best_page(R.pagerank(edges))


# --------------------------------------------------------------------- audits


def classify_lines(
    lines: DataFrame, needle: str = LINK_PREDICATE, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``line_id, line_class``: empty, comment, link, lost_target,
    other_predicate or unparsed, decided in that order. ``keep`` names parts of the triple to add."""
    parsed = X.parse_triples(lines, keep=("line_id", "value"))
    line_class = (
        F.when(F.col("value").rlike(rf"^{WS}*\z"), "empty")
        .when(F.col("value").rlike(rf"^{WS}*#"), "comment")
        .when(is_link_predicate("predicate", needle) & (local_name("dst_url") != ""), "link")
        .when(is_link_predicate("predicate", needle), "lost_target")
        .when(F.col("predicate") != "", "other_predicate")
        .otherwise("unparsed")
    )
    return parsed.select("line_id", line_class.alias("line_class"), *keep)


def classify_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_lines(dump_lines(spark, tables_dir))


def dump_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct subjects by line class and predicate, with all subtotals.

    A null class or predicate stands for all of them. The lines are read once and first
    counted by subject, so the subtotals are made from one row per subject and group.
    """
    lines = classify_lines(dump_lines(spark, tables_dir), keep=("predicate", "src_url"))
    subjects = lines.groupBy("line_class", "predicate", "src_url").agg(F.count(F.lit(1)).alias("n"))
    return subjects.cube("line_class", "predicate").agg(
        F.sum("n").alias("n_lines"), F.count_distinct(F.nullif("src_url", F.lit(""))).alias("n_subjects")
    )


def quarantine_lost_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept link lines whose target title is ``''``, written apart from the edges."""
    lines = dump_lines(spark, tables_dir)
    lost = X.extract_links(lines, keep=("line_id", "value")).where(F.col("dst") == "")
    path = dataset_dir(spark, tables_dir, "quarantine_lost_targets", "lines")
    lost.select("line_id", "value", "src").write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    report("quarantine_lost_targets", quarantined=stored.count(), quarantine=path)
    return stored


def dump_predicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = X.parse_triples(dump_lines(spark, tables_dir))
    return parsed.groupBy("predicate").agg(F.count(F.lit(1)).alias("n_lines"))


def triple_predicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    triples = read_table(spark, tables_dir, TRIPLES)
    return (
        triples.groupBy("predicate")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("is_link", is_link_predicate("predicate"))
    )


def repeated_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        dump_lines(spark, tables_dir)
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_id").alias("first_line_id"))
        .where(F.col("n_lines") >= 2)
    )


def title_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that several distinct IRIs of kept link triples shorten to."""
    kept = read_table(spark, tables_dir, TRIPLES).where(is_link_predicate("predicate"))
    iris = (
        kept.select(F.explode(F.array("src_url", "dst_url")).alias("iri"))
        .where(F.col("iri") != "")
        .distinct()
    )
    return (
        iris.groupBy(local_name("iri").alias("title"))
        .agg(F.count(F.lit(1)).alias("n_iris"))
        .where(F.col("n_iris") >= 2)
    )


def text_dump_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a text dump written by a job."""
    return posixpath.join(run_dir(spark, name), "dump")


# Reference SQL (DuckDB dialect) over views dump_lines and link_triples.
# RE2's \s lacks the vertical tab, so whitespace is spelled out.
_PARSED = (
    "SELECT line_id, value, "
    "regexp_extract(value, '<([^>]+)>', 1) AS src_url, "
    "regexp_extract(value, '<([^>]+)>[ \\t\\n\\x0B\\f\\r]+<([^>]+)>', 2) AS predicate, "
    "regexp_extract(value, '[ \\t\\n\\x0B\\f\\r]+<([^>]+)>[ \\t\\n\\x0B\\f\\r]*\\.', 1) AS dst_url "
    "FROM dump_lines"
)
_TITLE = "regexp_extract({0}, '[^/]*$')"
_KEPT = (
    f"SELECT line_id, value, {_TITLE.format('src_url')} AS src, {_TITLE.format('dst_url')} AS dst "
    f"FROM ({_PARSED}) WHERE contains(predicate, 'wikiPageWikiLink')"
)

PARSE_TRIPLES_SQL = f"SELECT line_id, src_url, predicate, dst_url FROM ({_PARSED})"
EXTRACT_LINKS_SQL = f"SELECT src, dst FROM ({_KEPT})"
EXTRACT_LINKS_WITH_LINES_SQL = f"SELECT line_id, src, dst FROM ({_KEPT})"
QUARANTINE_LOST_TARGETS_SQL = f"SELECT line_id, value, src FROM ({_KEPT}) WHERE dst = ''"
DUMP_PREDICATE_COUNTS_SQL = (
    f"SELECT predicate, COUNT(*) AS n_lines FROM ({_PARSED}) GROUP BY predicate"
)
REPEATED_DUMP_LINES_SQL = (
    "SELECT value, COUNT(*) AS n_lines, MIN(line_id) AS first_line_id FROM dump_lines "
    "GROUP BY value HAVING COUNT(*) >= 2"
)
HEAD_SAMPLE_SQL = "SELECT line_id, value FROM dump_lines ORDER BY line_id LIMIT 1000000"
CLASSIFY_DUMP_LINES_SQL = f"""
SELECT line_id, CASE
  WHEN regexp_full_match(value, '[ \\t\\n\\x0B\\f\\r]*') THEN 'empty'
  WHEN regexp_matches(value, '^[ \\t\\n\\x0B\\f\\r]*#') THEN 'comment'
  WHEN contains(predicate, 'wikiPageWikiLink') AND {_TITLE.format('dst_url')} <> '' THEN 'link'
  WHEN contains(predicate, 'wikiPageWikiLink') THEN 'lost_target'
  WHEN predicate <> '' THEN 'other_predicate'
  ELSE 'unparsed' END AS line_class
FROM ({_PARSED})
"""
DUMP_PROFILE_SQL = f"""
SELECT line_class, predicate, COUNT(*) AS n_lines, COUNT(DISTINCT NULLIF(src_url, '')) AS n_subjects
FROM ({_PARSED}) JOIN ({CLASSIFY_DUMP_LINES_SQL}) USING (line_id) GROUP BY CUBE (line_class, predicate)
"""
COMPARE_RELEASES_SQL = f"""
WITH both_releases AS (
  SELECT src, dst, 1 AS old, 0 AS new FROM wiki_links WHERE src IS NOT NULL AND dst IS NOT NULL
  UNION ALL SELECT src, dst, 0, 1 FROM ({EXTRACT_LINKS_SQL}))
SELECT src, dst, SUM(old) AS n_old, SUM(new) AS n_new FROM both_releases GROUP BY src, dst HAVING SUM(old) <> SUM(new)
"""
RESOLVE_REDIRECTS_SQL = f"""
WITH RECURSIVE redirects AS (
  SELECT title, arg_min(target, line_id) AS target
  FROM (SELECT line_id, {_TITLE.format('src_url')} AS title, {_TITLE.format('dst_url')} AS target
        FROM ({_PARSED}) WHERE contains(predicate, 'wikiPageRedirects'))
  WHERE title <> '' AND target <> '' AND title <> target GROUP BY title),
walks AS (
  SELECT title, target AS page FROM redirects
  UNION SELECT w.title, r.target FROM walks w JOIN redirects r ON r.title = w.page),
finals AS (SELECT title, page FROM walks WHERE page NOT IN (SELECT title FROM redirects))
SELECT coalesce(s.page, src) AS src, coalesce(d.page, dst) AS dst
FROM wiki_links LEFT JOIN finals s ON s.title = src LEFT JOIN finals d ON d.title = dst
WHERE src IS NOT NULL AND dst IS NOT NULL
"""
_OLD_RANKS = pagerank_sql().replace("FROM wiki_links", f"FROM ({RESOLVE_REDIRECTS_SQL})")
_NEW_LINKS = RESOLVE_REDIRECTS_SQL.replace("FROM wiki_links", f"FROM ({EXTRACT_LINKS_SQL}) new_links")
_NEW_RANKS = pagerank_sql().replace("FROM wiki_links", f"FROM ({_NEW_LINKS})")
RELEASE_RANK_REPORT_SQL = f"""
SELECT page, o.rank AS rank_old, n.rank AS rank_new FROM ({_OLD_RANKS}) o FULL OUTER JOIN ({_NEW_RANKS}) n USING (page)
"""
TRIPLES_TO_EDGES_SQL = (
    f"SELECT {_TITLE.format('src_url')} AS src, {_TITLE.format('dst_url')} AS dst "
    "FROM link_triples WHERE contains(predicate, 'wikiPageWikiLink')"
)
TRIPLE_PREDICATE_COUNTS_SQL = (
    "SELECT predicate, COUNT(*) AS n_rows, contains(predicate, 'wikiPageWikiLink') AS is_link "
    "FROM link_triples GROUP BY predicate"
)
TITLE_COLLISIONS_SQL = f"""
WITH k AS (SELECT src_url, dst_url FROM link_triples WHERE contains(predicate, 'wikiPageWikiLink')),
i AS (SELECT src_url AS iri FROM k UNION SELECT dst_url FROM k)
SELECT {_TITLE.format('iri')} AS title, COUNT(*) AS n_iris FROM i WHERE iri <> ''
GROUP BY title HAVING COUNT(*) >= 2
"""


def _winner_sql(edges_sql: str) -> str:
    ranks = pagerank_sql().replace("FROM wiki_links", f"FROM ({edges_sql})")
    return f"SELECT page, rank FROM ({ranks}) ORDER BY rank DESC, page DESC LIMIT 1"


DUMP_TO_TOP_PAGE_SQL = _winner_sql(EXTRACT_LINKS_SQL)
SAMPLE_TOP_PAGE_SQL = _winner_sql(
    EXTRACT_LINKS_SQL.replace(
        "FROM dump_lines",
        "FROM (SELECT * FROM dump_lines ORDER BY line_id LIMIT 1000000)",
    )
)
