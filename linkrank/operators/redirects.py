"""Following page redirects to their end, and moving links to the final pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.triples import local_name
from linkrank.operators import graph as G
from linkrank.operators import skew
from linkrank.operators.extract import parse_triples

REDIRECT_PREDICATE = "wikiPageRedirects"


def redirects_of(lines: DataFrame) -> DataFrame:
    """``title, target``: the redirect of each title in dump lines (``line_id, value``), the
    first by ``line_id`` if there are several. Empty titles and redirects of a title to
    itself are left out."""
    found = parse_triples(lines, keep=("line_id",)).where(F.col("predicate").contains(REDIRECT_PREDICATE))
    named = found.select("line_id", local_name("src_url").alias("title"), local_name("dst_url").alias("target"))
    usable = named.where((F.col("title") != "") & (F.col("target") != "") & (F.col("title") != F.col("target")))
    return usable.groupBy("title").agg(F.min(F.struct("line_id", "target"))["target"].alias("target"))


def final_pages(redirects: DataFrame, split_rows: int | None = None) -> DataFrame:
    """``title, final``: where each title's redirects end. Titles that lead into a loop have
    no end and are left out.

    Every round joins the table with itself and so doubles the steps taken: after round k
    all chains of up to 2^k steps have ended. While longer ones exist, each round ends
    some; once a round ends none, only loops are left.
    """
    sources = redirects.select(F.col("title").alias("at"), F.lit(False).alias("ended"))
    hops = redirects.withColumnRenamed("target", "at").join(sources, "at", "left")
    hops = hops.select("title", "at", F.coalesce("ended", F.lit(True)).alias("ended")).checkpoint()
    threshold = skew.split_threshold(hops.count(), split_rows)
    n_open = hops.where(~F.col("ended")).count()
    while n_open:
        onward = hops.select(F.col("title").alias("at"), F.col("at").alias("next"), F.col("ended").alias("next_ended"))
        moved = skew.join_per_key(hops.where(~F.col("ended")), onward, "at", threshold, ["title"])
        moved = moved.select("title", F.col("next").alias("at"), F.col("next_ended").alias("ended"))
        hops = hops.where("ended").unionByName(moved).checkpoint()
        still_open = hops.where(~F.col("ended")).count()
        if still_open == n_open:
            break
        n_open = still_open
    return hops.where("ended").select("title", F.col("at").alias("final"))


def resolve_links(edges: DataFrame, finals: DataFrame, split_rows: int | None = None) -> DataFrame:
    """``src, dst``: each usable link row with both ends replaced by their final pages."""
    stored = G.usable_links(edges)
    threshold = skew.split_threshold(stored.count(), split_rows)
    links = stored.select("src", "dst", F.monotonically_increasing_id().alias("row"))
    for end in ("src", "dst"):
        moved = finals.select(F.col("title").alias(end), "final")
        links = skew.join_per_key(links, moved, end, threshold, ["row"], "left", stored)
        links = links.withColumn(end, F.coalesce("final", end)).drop("final")
    return links.select("src", "dst")
