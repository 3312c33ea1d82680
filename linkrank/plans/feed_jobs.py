"""Jobs over the link change feed ``link_changes`` and its effect on the graph.

The streaming stages (dedup, validation, late quarantine, hourly counts, link
state) keep their checkpoints and tables under
``<spark.checkpoint.dir>/linkrank/feed/<feed key>/``, keyed by the feed's
location, so a later run over the same feed continues the same streams. Every
stage first brings the table of deduplicated edits up to date and reads from it.
Reports over valid edits are batch aggregates of the validated edit table.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.times import utc_day
from linkrank.operators import graph as G
from linkrank.operators import ranking as R
from linkrank.operators.distances import distance_bounds as bounds_between
from linkrank.operators.joint_ranks import joint_pagerank
from linkrank.operators.releases import link_periods
from linkrank.operators.residual_ranks import normalised, stationary_weights, update_weights
from linkrank.plans.common import input_fingerprint, report
from linkrank.plans.edge_jobs import edges_of
from linkrank.plans.rank_jobs import pagerank_sql
from linkrank.session import dataset_dir, job_dir
from linkrank.sources.files import write_edges
from linkrank.streaming import changes as C

FEED = "link_changes"
# Windows that touch are one session, so a gap of exactly thirty minutes continues it.
SESSION_GAP = "30 minutes"


def feed_path(tables_dir: str) -> str:
    return posixpath.join(tables_dir, f"{FEED}.parquet")


def _stage(spark: SparkSession, tables_dir: str, stage: str) -> str:
    path = feed_path(tables_dir)
    # A feed is a folder that gains files. One that is a single file can only be replaced,
    # which starts it anew, so the file's size and time belong to its name.
    file = spark.read.format("binaryFile").option("pathGlobFilter", posixpath.basename(path)).load(path)
    state = file.select("length", F.col("modificationTime").cast("string")).first()
    key = hashlib.sha1(repr((path, *(state or ()))).encode()).hexdigest()[:16]
    return job_dir(spark, "feed", key, stage)


def dedup_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per edit, redeliveries dropped however late they come."""
    root = _stage(spark, tables_dir, "dedup")
    return C.dedup_stream(
        spark, feed_path(tables_dir), posixpath.join(root, "table"), posixpath.join(root, "checkpoint")
    )


def _edits(spark: SparkSession, tables_dir: str) -> str:
    """Path of the deduplicated edits, with all that has arrived."""
    dedup_changes(spark, tables_dir)
    return posixpath.join(_stage(spark, tables_dir, "dedup"), "table")


def _validated(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    root = _stage(spark, tables_dir, "valid")
    return C.validate_stream(
        spark,
        _edits(spark, tables_dir),
        posixpath.join(root, "table"),
        posixpath.join(root, "quarantine"),
        posixpath.join(root, "checkpoint"),
    )


def valid_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated add/remove edits with the action normalised; the rest is
    quarantined once each."""
    valid, quarantined = _validated(spark, tables_dir)
    report("valid_changes", quarantined=quarantined.count())
    return valid


def late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits delivered an hour or more after they happened, as a quarantine table."""
    root = _stage(spark, tables_dir, "late")
    return C.late_stream(
        spark, _edits(spark, tables_dir), posixpath.join(root, "table"), posixpath.join(root, "checkpoint")
    )


def changes_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly add/remove counts of on-time edits; late edits go to the late quarantine."""
    late_changes(spark, tables_dir)
    root = _stage(spark, tables_dir, "hourly")
    return C.hourly_stream(
        spark, _edits(spark, tables_dir), posixpath.join(root, "table"), posixpath.join(root, "checkpoint")
    )


def link_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per touched link: present or removed after its deciding edit."""
    root = _stage(spark, tables_dir, "link_state")
    return C.link_state_stream(
        spark, _edits(spark, tables_dir), posixpath.join(root, "table"), posixpath.join(root, "checkpoint")
    )


def merged_links(base: DataFrame, state: DataFrame) -> DataFrame:
    """Distinct base links upserted with the link state: a decided link is
    present only if its deciding edit adds it; undecided links keep the base."""
    untouched = G.distinct_edges(base).join(state.select("src", "dst"), ["src", "dst"], "left_anti")
    return untouched.unionByName(state.where("present").select("src", "dst"))


def merge_link_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current links after the feed, stored as the merged edge table (replaced
    as a whole, so a rerun on the same feed leaves the same table)."""
    merged = merged_links(edges_of(spark, tables_dir), link_state(spark, tables_dir))
    path = dataset_dir(spark, tables_dir, "merge_link_changes", "edges")
    write_edges(merged, path)
    return spark.read.parquet(path)


def link_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each link existed, stored as a history table: the graph of a
    past moment is the links whose period holds it."""
    path = dataset_dir(spark, tables_dir, "link_history", "periods")
    periods = link_periods(edges_of(spark, tables_dir), valid_changes(spark, tables_dir))
    periods.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ranks_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct-link ranking of the merged edge table."""
    merged = merge_link_changes(spark, tables_dir)
    key = input_fingerprint(merged, "pagerank_distinct", R.DEFAULT_ROUNDS, R.DEFAULT_DAMPING)
    return R.pagerank(merged, distinct=True, state_dir=job_dir(spark, "ranks_after_changes", key))


def rank_timeline(spark: SparkSession, tables_dir: str, days_at_once: int = 32) -> DataFrame:
    """``day, page, rank``: the distinct-link ranking at the end of every UTC day with edits.

    Every link is kept once, with one bit for each day on which it existed, and the same
    rounds rank up to ``days_at_once`` days (at most 63).
    """
    edits = valid_changes(spark, tables_dir)
    path = dataset_dir(spark, tables_dir, "rank_timeline", "periods")
    began, ended = utc_day("valid_from"), utc_day("valid_to")
    periods = link_periods(edges_of(spark, tables_dir), edits)
    periods.select("src", "dst", began.alias("began"), ended.alias("ended")).write.mode("overwrite").parquet(path)
    periods = spark.read.parquet(path)
    # One value for each day of the feed.
    days = [row.day for row in edits.select(utc_day("changed_at").alias("day")).distinct().orderBy("day").collect()]
    timeline = spark.createDataFrame([], "day date, page string, rank double")
    for first in range(0, len(days), days_at_once):
        block = days[first : first + days_at_once]
        alive = [f"if(coalesce(began <= DATE'{day}', true) AND coalesce(ended > DATE'{day}', true), {1 << k}L, 0L)" for k, day in enumerate(block)]
        links = periods.select("src", "dst", F.expr(" | ".join(alive)).alias("days")).where("days <> 0")
        ranks = joint_pagerank(links, F.bit_or("days").alias("days"), {f"{day}": f"(shiftright(days, {k}) & 1)" for k, day in enumerate(block)})
        by_day = F.explode(F.array(*[F.struct(F.lit(day).alias("day"), F.col(f"`{day}`").alias("rank")) for day in block])).alias("at")
        timeline = timeline.unionByName(ranks.select("page", by_day).select("at.day", "page", "at.rank").where("rank IS NOT NULL"))
    return timeline


def incremental_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published stationary ranks, kept current with the feed.

    The store holds numbered versions: the ranks, and the link state they were made for. The
    first version ranks the edge table alone. Whenever the feed has changed links since the
    last one, its ranks are updated from the changed links and stored as the next version.
    A version counts once its ranks are complete, so a stopped run is simply repeated.
    """
    base = G.distinct_edges(edges_of(spark, tables_dir))
    root = job_dir(spark, "published_ranks", input_fingerprint(base))
    ranks_of = lambda version: posixpath.join(root, f"ranks={version:09d}")
    state_of = lambda version: posixpath.join(root, f"state={version:09d}")

    def store(version: int, weights: DataFrame, state: DataFrame) -> None:
        state.write.mode("overwrite").parquet(state_of(version))
        weights.write.mode("overwrite").parquet(ranks_of(version))

    state = link_state(spark, tables_dir).select("src", "dst", "present")
    version = max(C.finished(spark, root, "ranks"), default=-1)
    if version < 0:
        version = 0
        weights, n_sent = stationary_weights(base)
        store(version, weights, state.limit(0))
        report("incremental_pagerank", version=version, residuals_sent=n_sent)
    known = spark.read.schema(state.schema).parquet(state_of(version))
    # A link's state is never withdrawn, so all differences are in the new state.
    changed = state.join(known, ["src", "dst", "present"], "left_anti").select("src").checkpoint()
    weights = spark.read.parquet(ranks_of(version))
    if not changed.isEmpty():
        updated, n_sent = update_weights(weights, merged_links(base, known), merged_links(base, state), changed)
        version += 1
        store(version, updated, state)
        report("incremental_pagerank", version=version, residuals_sent=n_sent)
        weights = spark.read.parquet(ranks_of(version))
    return normalised(weights)


def distance_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clicks lay between the two pages of each link that the feed adds."""
    added = valid_changes(spark, tables_dir).where(F.col("action") == "add").select("src", "dst").distinct()
    return bounds_between(edges_of(spark, tables_dir), added)


def net_in_degree_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target: valid additions, removals and their difference."""
    valid = valid_changes(spark, tables_dir)
    counts = valid.groupBy(F.col("dst").alias("page")).agg(
        F.count(F.when(F.col("action") == "add", 1)).alias("n_add"),
        F.count(F.when(F.col("action") == "remove", 1)).alias("n_remove"),
    )
    return counts.withColumn("net", F.col("n_add") - F.col("n_remove"))


def edit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of a page's valid edits separated by more than thirty quiet minutes.

    Session windows merge partially inside each task before the shuffle, so
    a page with a huge share of edits reaches its final task as few sessions.
    """
    valid = valid_changes(spark, tables_dir)
    return (
        valid.groupBy("src", F.session_window("changed_at", SESSION_GAP).alias("s"))
        .agg(
            F.min("changed_at").alias("session_start"),
            F.max("changed_at").alias("session_end"),
            F.count(F.lit(1)).alias("n_edits"),
        )
        .select("src", "session_start", "session_end", "n_edits")
    )


def daily_top_targets(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per UTC day of edits, the ``k`` pages with most valid additions.

    The ``position <= k`` filter on a row number lets Spark keep only the
    top k per day inside each task before the shuffle.
    """
    adds = valid_changes(spark, tables_dir).where(F.col("action") == "add")
    counts = adds.groupBy(utc_day("changed_at").alias("day"), F.col("dst").alias("page")).agg(
        F.count(F.lit(1)).alias("n_adds")
    )
    order = Window.partitionBy("day").orderBy(F.desc("n_adds"), F.asc("page"))
    return (
        counts.withColumn("position", F.row_number().over(order).cast("int"))
        .where(F.col("position") <= k)
        .select("day", "position", "page", "n_adds")
    )


def most_edited_links(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` links with most valid edits, with their adds and removes."""
    valid = valid_changes(spark, tables_dir)
    counts = valid.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n_edits"),
        F.count(F.when(F.col("action") == "add", 1)).alias("n_add"),
        F.count(F.when(F.col("action") == "remove", 1)).alias("n_remove"),
    )
    order = [F.desc("n_edits"), F.asc("src"), F.asc("dst")]
    best = counts.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "src", "dst", "n_edits", "n_add", "n_remove",
    )


# Reference SQL (DuckDB dialect) over views link_changes and wiki_links.
_DEDUP = (
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS rn "
    "FROM link_changes) WHERE rn = 1"
)
_VALID = (
    "SELECT change_id, changed_at, received_at, lower(trim(action, ' ')) AS action, src, dst "
    f"FROM ({_DEDUP}) WHERE lower(trim(action, ' ')) IN ('add', 'remove')"
)
DEDUP_CHANGES_SQL = f"SELECT change_id, changed_at, received_at, action, src, dst FROM ({_DEDUP})"
VALID_CHANGES_SQL = _VALID
LATE_CHANGES_SQL = (
    "SELECT change_id, changed_at, received_at, "
    "(epoch_us(received_at) - epoch_us(changed_at)) / 1000000.0 AS delay_seconds "
    f"FROM ({_DEDUP}) WHERE received_at >= changed_at + INTERVAL 1 HOUR"
)
CHANGES_PER_HOUR_SQL = (
    "SELECT date_trunc('hour', changed_at) AS window_start, "
    "COUNT(*) FILTER (WHERE action = 'add') AS n_add, "
    "COUNT(*) FILTER (WHERE action = 'remove') AS n_remove "
    f"FROM ({_VALID}) WHERE received_at < changed_at + INTERVAL 1 HOUR GROUP BY 1"
)
LINK_STATE_SQL = (
    "SELECT src, dst, arg_max(action, (changed_at, change_id)) = 'add' AS present, "
    "max(changed_at) AS last_changed_at, arg_max(change_id, (changed_at, change_id)) AS last_change_id, "
    f"COUNT(*) AS n_edits FROM ({_VALID}) GROUP BY src, dst"
)
MERGE_LINK_CHANGES_SQL = (
    f"SELECT src, dst FROM (SELECT DISTINCT src, dst FROM wiki_links "
    "WHERE src IS NOT NULL AND dst IS NOT NULL) b "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({LINK_STATE_SQL}) s WHERE s.src = b.src AND s.dst = b.dst) "
    f"UNION ALL SELECT src, dst FROM ({LINK_STATE_SQL}) WHERE present"
)
LINK_HISTORY_SQL = f"""
WITH turns AS (
  SELECT DISTINCT src, dst, CAST(NULL AS TIMESTAMPTZ) AS moment, true AS present
  FROM wiki_links WHERE src IS NOT NULL AND dst IS NOT NULL
  UNION ALL
  SELECT src, dst, changed_at, arg_max(action, change_id) = 'add' FROM ({_VALID}) GROUP BY src, dst, changed_at),
marked AS (SELECT *, lag(present, 1, false) OVER (PARTITION BY src, dst ORDER BY moment NULLS FIRST) AS before FROM turns),
kept AS (SELECT *, lead(moment) OVER (PARTITION BY src, dst ORDER BY moment NULLS FIRST) AS ended FROM marked
         WHERE present <> before)
SELECT src, dst, moment AS valid_from, ended AS valid_to FROM kept WHERE present
"""
NET_IN_DEGREE_CHANGE_SQL = (
    "SELECT dst AS page, COUNT(*) FILTER (WHERE action = 'add') AS n_add, "
    "COUNT(*) FILTER (WHERE action = 'remove') AS n_remove, "
    "COUNT(*) FILTER (WHERE action = 'add') - COUNT(*) FILTER (WHERE action = 'remove') AS net "
    f"FROM ({_VALID}) GROUP BY dst"
)
EDIT_SESSIONS_SQL = f"""
WITH v AS ({_VALID}),
g AS (SELECT src, changed_at, CASE WHEN changed_at - lag(changed_at) OVER (PARTITION BY src ORDER BY changed_at)
       > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk FROM v),
s AS (SELECT src, changed_at, SUM(brk) OVER (PARTITION BY src ORDER BY changed_at
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT src, MIN(changed_at) AS session_start, MAX(changed_at) AS session_end, COUNT(*) AS n_edits
FROM s GROUP BY src, sid
"""
DAILY_TOP_TARGETS_SQL = f"""
WITH c AS (SELECT CAST(changed_at AS DATE) AS day, dst AS page, COUNT(*) AS n_adds
           FROM ({_VALID}) WHERE action = 'add' GROUP BY 1, 2),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n_adds DESC, page ASC) AS INTEGER)
      AS position, page, n_adds FROM c)
SELECT day, position, page, n_adds FROM r WHERE position <= 10
"""
MOST_EDITED_LINKS_SQL = f"""
WITH c AS (SELECT src, dst, COUNT(*) AS n_edits, COUNT(*) FILTER (WHERE action = 'add') AS n_add,
           COUNT(*) FILTER (WHERE action = 'remove') AS n_remove FROM ({_VALID}) GROUP BY src, dst)
SELECT CAST(row_number() OVER (ORDER BY n_edits DESC, src ASC, dst ASC) AS INTEGER) AS position,
       src, dst, n_edits, n_add, n_remove FROM c ORDER BY n_edits DESC, src ASC, dst ASC LIMIT 20
"""


def _ranks_after_changes_sql() -> str:
    ranks = pagerank_sql(distinct=True)
    return ranks.replace("FROM wiki_links", f"FROM ({MERGE_LINK_CHANGES_SQL})", 1)


RANKS_AFTER_CHANGES_SQL = _ranks_after_changes_sql()


def _rank_timeline_sql() -> str:
    """Reference SQL: the ranking of each day's links, with the day in front of the titles."""
    daily = f"""
SELECT strftime(day, '%Y-%m-%d') || src AS src, strftime(day, '%Y-%m-%d') || dst AS dst FROM ({LINK_HISTORY_SQL})
JOIN (SELECT DISTINCT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ({_VALID})) ON
  coalesce(CAST(valid_from AT TIME ZONE 'UTC' AS DATE) <= day, true) AND coalesce(CAST(valid_to AT TIME ZONE 'UTC' AS DATE) > day, true)"""
    ranks = pagerank_sql(distinct=True).replace("FROM wiki_links", f"FROM ({daily})", 1)
    return f"SELECT CAST(page[:10] AS DATE) AS day, page[11:] AS page, rank FROM ({ranks})"


RANK_TIMELINE_SQL = _rank_timeline_sql()
