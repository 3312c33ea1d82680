"""Dump lines and split triples to link edges, in one shuffle-free stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linkrank.functions.triples import (
    LINK_PREDICATE,
    is_link_predicate,
    local_name,
    triple_object,
    triple_predicate,
    triple_subject,
)


def parse_triples(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split every line's ``value`` into ``src_url, predicate, dst_url``.

    No line is dropped; a part that is absent is ``''``. Columns named in
    ``keep`` (such as ``line_id``) are carried along in front.
    """
    return lines.select(
        *keep,
        triple_subject("value").alias("src_url"),
        triple_predicate("value").alias("predicate"),
        triple_object("value").alias("dst_url"),
    )


def triples_to_edges(
    triples: DataFrame, needle: str = LINK_PREDICATE, keep: Sequence[str] = ()
) -> DataFrame:
    """Keep link triples and shorten both IRIs to titles: ``src, dst``.

    One row per kept triple, so repeated triples stay repeated.
    """
    return triples.where(is_link_predicate("predicate", needle)).select(
        *keep,
        local_name("src_url").alias("src"),
        local_name("dst_url").alias("dst"),
    )


def extract_links(
    lines: DataFrame, needle: str = LINK_PREDICATE, keep: Sequence[str] = ()
) -> DataFrame:
    """Raw dump lines to link edges ``src, dst`` (lenient: ``''`` targets kept,
    comments not skipped, no decoding or case folding)."""
    return triples_to_edges(parse_triples(lines, keep), needle, keep)
