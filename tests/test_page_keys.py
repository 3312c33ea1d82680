"""Rounds over the links know pages by number, and send no more than they have to."""

import pytest
from pyspark.sql import functions as F

from linkrank.operators import algorithms as A
from linkrank.operators import page_keys as K
from linkrank.operators import ranking as R

LINKS = [("A", "B"), ("B", "C"), ("C", "A"), ("A", "C"), ("C", ""), ("", "A"), ("A", None)]


def test_titles_never_share_a_key(spark, edges, monkeypatch):
    good = K.title_key
    # Under the first hash all titles of one length are alike.
    monkeypatch.setattr(K, "title_key", lambda title, seed: good(title, seed) if seed else F.length(title).cast("long"))
    keys = K.page_keys(edges(LINKS))
    assert keys.seed == 1
    linked = keys.of_links(edges(LINKS))
    assert linked.distinct().count() == 6
    named = keys.named(linked.select(F.col("src").alias("page")).distinct())
    assert {r.page for r in named.collect()} == {"A", "B", "C", ""}


@pytest.mark.parametrize("rank", [A.pagerank_normalized, R.pagerank])
def test_rounds_move_numbers(spark, edges, monkeypatch, rank):
    laid_out, prepare = [], R.prepare_graph
    monkeypatch.setattr(R, "prepare_graph", lambda links, **how: laid_out.append(dict(links.dtypes)) or prepare(links, **how))
    assert {r.page for r in rank(edges(LINKS)).collect()} == {"A", "B", "C", ""}
    assert laid_out == [{"src": "bigint", "dst": "bigint"}]


def test_only_changed_cores_are_sent(spark, edges, monkeypatch):
    # A chain behind a triangle: its estimates fall one page at a time.
    rows = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "p0")] + [(f"p{i}", f"p{i + 1}") for i in range(5)]
    senders, push = [], R.push_along
    monkeypatch.setattr(R, "push_along", lambda graph, values, *a, **b: senders.append(values.count()) or push(graph, values, *a, **b))
    cores = {r.page: r.core for r in A.k_core(edges(rows)).collect()}
    assert cores == {p: 2 for p in "ABC"} | {f"p{i}": 1 for i in range(6)}
    assert senders[0] == 9 and max(senders[1:]) <= 2


def converged(links):
    return R.pagerank_until_converged(links, tolerance=0.1)


@pytest.mark.parametrize("algorithm", [A.label_propagation, A.weakly_connected_components, A.strongly_connected_components, A.hits, A.pagerank_of_all_pages, A.triangle_count, converged])
def test_links_are_laid_out_as_numbers(spark, edges, monkeypatch, algorithm):
    seen = []
    for module, name in ((R, "prepare_graph"), (A, "undirected_pairs")):
        used = getattr(module, name)
        monkeypatch.setattr(module, name, lambda links, *a, used=used, **how: seen.append(dict(links.dtypes)) or used(links, *a, **how))
    algorithm(edges(LINKS)).collect()
    assert seen and all(set(types.values()) == {"bigint"} for types in seen)


def test_ranks_from_one_page_move_numbers(spark, edges, monkeypatch):
    laid_out, prepare = [], R.prepare_graph
    monkeypatch.setattr(R, "prepare_graph", lambda links, **how: laid_out.append(dict(links.dtypes)) or prepare(links, **how))
    ranks = {r.page: r.rank for r in A.personalized_pagerank(edges([("A", "B"), ("A", ""), ("D", "A")]), "A").collect()}
    assert ranks == pytest.approx({"A": 1 / 1.85, "B": 0.425 / 1.85, "": 0.425 / 1.85})
    assert laid_out == [{"src": "bigint", "dst": "bigint"}]


def test_ranks_from_a_page_without_links(spark, edges):
    assert A.personalized_pagerank(edges([("A", "B")]), "no page").collect() == [("no page", 1.0)]
