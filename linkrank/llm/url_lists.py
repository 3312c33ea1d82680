"""URL filters with dated block lists: was a page's host listed when it was fetched?

A block list changes over time. Its dated changes become validity intervals, and an
as-of join holds every capture against the intervals that were open at its fetch time.
An entry is a domain and covers its subdomains, so a capture looks up its host and all
of the host's parent domains, up to the top-level one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.ordering import join_per_key

HOST = r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def host_of(url: Column) -> Column:
    """Host name in lower case without a final dot; empty if there is none."""
    return F.coalesce(F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(".")), F.lit(""))


def labels_of(domain: Column) -> Column:
    return F.split(domain, r"\.")


def domains_of(host: Column, longest: int) -> Column:
    """The last label of a host, the last two and so on, up to the host itself or to ``longest`` labels."""
    labels = labels_of(host)
    return F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(longest))),
        lambda k: F.array_join(F.slice(labels, F.size(labels) - k + 1, k), "."),
    )


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``entry, listed_from, listed_until`` from list changes ``entry, changed_at, listed``.

    ``listed`` says if the entry is on the list from then on. An entry that is still listed has
    a null end. Of changes at the same time, a listing wins. Changes without entry, time or
    ``listed`` are left out. Intervals of an entry do not overlap.
    """
    states = (
        changes.where("entry is not null and changed_at is not null and listed is not null")
        .groupBy(F.lower("entry").alias("entry"), "changed_at")
        .agg(F.bool_or("listed").alias("listed"))
    )
    order = Window.partitionBy("entry").orderBy("changed_at")
    turns = states.withColumn("_before", F.lag("listed", 1, False).over(order)).where("listed <> _before")
    return (
        turns.withColumn("listed_until", F.lead("changed_at").over(order))
        .where("listed")
        .select("entry", F.col("changed_at").alias("listed_from"), "listed_until")
    )


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``page_id, url, fetched_at, blocked, entry, listed_from`` for every capture.

    Of several listed domains the longest is named. A capture without a host or fetch time
    is not blocked. Repeated captures stay repeated.
    """
    intervals = validity_intervals(changes).checkpoint()
    # No entry has more labels than this, so longer domains need no look-up.
    longest = intervals.agg(F.max(F.size(labels_of(F.col("entry"))))).first()[0] or 1
    rows = captures.select(
        "page_id", "url", "fetched_at", F.monotonically_increasing_id().alias("_row")
    )
    looked_up = rows.withColumn("_domain", F.explode(domains_of(host_of(F.col("url")), longest)))
    open_then = (
        (F.col("_domain") == F.col("entry"))
        & (F.col("fetched_at") >= F.col("listed_from"))
        & (F.col("listed_until").isNull() | (F.col("fetched_at") < F.col("listed_until")))
    )
    found = F.struct(F.length("entry").alias("depth"), "entry", "listed_from")
    return (
        join_per_key(looked_up, intervals, open_then, "left")
        .groupBy("_row")
        .agg(
            *[F.first(c).alias(c) for c in ("page_id", "url", "fetched_at")],
            F.max(F.when(F.col("entry").isNotNull(), found)).alias("_found"),
        )
        .select(
            "page_id", "url", "fetched_at", F.col("_found").isNotNull().alias("blocked"), "_found.entry", "_found.listed_from"
        )
    )
