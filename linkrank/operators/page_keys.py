"""Numbers in place of page titles while rounds run over the links.

A title's key is a hash of it, so links get their keys without a join, and rounds move eight
bytes instead of a title. A hash under which two titles share a key is never used.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators import skew


def title_key(title: str, seed: int) -> Column:
    """The key of the titles in column ``title`` under hash number ``seed``."""
    return F.xxhash64(F.lit(seed), F.col(title))


@dataclass
class PageKeys:
    """The keys of a set of titles."""

    titles: DataFrame  # page (the key), title
    seed: int

    def of_links(self, links: DataFrame) -> DataFrame:
        """``src, dst`` of the usable links as keys."""
        return G.usable_links(links).select(*[title_key(end, self.seed).alias(end) for end in ("src", "dst")])

    def of_pages(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the key in place of the title ``page``."""
        return rows.withColumn("page", title_key("page", self.seed))

    def named(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the title in place of the key ``page``."""
        others = [c for c in rows.columns if c != "page"]
        return rows.join(self.titles, "page").select(F.col("title").alias("page"), *others)

    def named_pairs(self, rows: DataFrame) -> DataFrame:
        """``rows`` with titles in place of the keys ``page_a, page_b``, the lesser title first."""
        others = [c for c in rows.columns if c not in ("page_a", "page_b")]
        stored = rows.checkpoint()
        named, threshold = stored, skew.split_threshold(stored.count())
        for end, other in (("page_a", "page_b"), ("page_b", "page_a")):
            titles = self.titles.select(F.col("page").alias(end), F.col("title").alias(f"title_{end}"))
            named = skew.join_per_key(named, titles, end, threshold, [other], counted=stored)
        ends = F.col("title_page_a"), F.col("title_page_b")
        return named.select(F.least(*ends).alias("page_a"), F.greatest(*ends).alias("page_b"), *others)

    def named_ends(self, stored: DataFrame) -> DataFrame:
        """``stored`` with titles in place of the keys ``src, dst``."""
        named, threshold = stored, skew.split_threshold(stored.count())
        for end, other in (("src", "dst"), ("dst", "src")):
            titles = self.titles.select(F.col("page").alias(end), F.col("title").alias(f"title_{end}"))
            named = skew.join_per_key(named, titles, end, threshold, [other], counted=stored)
        return named.withColumns({end: F.col(f"title_{end}") for end in ("src", "dst")}).select(*stored.columns)

    def named_groups(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the title in place of the key ``page``, and the least title of each
        ``component`` in place of the component's key."""
        named = self.named(rows).checkpoint()
        least = named.groupBy("component").agg(F.min("page").alias("least"))
        groups = skew.join_per_key(named, least, "component", skew.split_threshold(named.count()), ["page"])
        return groups.withColumn("component", F.col("least")).select(*rows.columns)


def page_keys(links: DataFrame) -> PageKeys:
    """Keys for all titles of the usable links."""
    pages = G.usable_links(links).select(F.explode(F.array("src", "dst")).alias("title")).distinct()
    titles = pages.checkpoint()
    for seed in itertools.count():
        keyed = titles.select(title_key("title", seed).alias("page"), "title")
        if keyed.groupBy("page").count().where("count > 1").isEmpty():
            return PageKeys(keyed, seed)
