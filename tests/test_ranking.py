"""Ranking on small graphs with hand-checked ranks, and properties."""

import pytest
from pyspark.sql import functions as F

from linkrank.operators import ranking as R

CYCLE = [("A", "B"), ("B", "C"), ("C", "A")]
DUPS = [("A", "B"), ("A", "B"), ("A", "C"), ("B", "A"), ("C", "A")]

TEN_ROUNDS = [
    ("cycle", CYCLE, False, {"A": 1.0, "B": 1.0, "C": 1.0}),
    ("chain", [("A", "B"), ("B", "C")], False, {}),
    ("source only", [("S", "A"), ("A", "B"), ("B", "A")], False, {"A": 1.0, "B": 1.196874}),
    ("dangling", [("A", "B"), ("B", "A"), ("A", "D")], False,
     {"A": 0.437922, "B": 0.338731, "D": 0.338731}),
    ("duplicates weigh", DUPS, False, {"A": 1.369004, "B": 1.037331, "C": 0.593665}),
    ("duplicates once", DUPS, True, {"A": 1.369004, "B": 0.815498, "C": 0.815498}),
    ("self loop", [("A", "A"), ("A", "B")], False, {"A": 0.261012, "B": 0.261012}),
    ("empty", [], False, {}),
    ("null endpoints", CYCLE + [("A", None), (None, "A")], False, {"A": 1.0, "B": 1.0, "C": 1.0}),
]


def as_dict(df):
    return {r.page: r.rank for r in df.collect()}


@pytest.mark.parametrize("name,rows,distinct,expected", TEN_ROUNDS)
def test_ten_rounds(spark, edges, name, rows, distinct, expected):
    got = as_dict(R.pagerank(edges(rows), distinct=distinct))
    assert got.keys() == expected.keys()
    for page, rank in expected.items():
        assert got[page] == pytest.approx(rank, abs=1e-6)


def test_one_round(spark, edges):
    got = as_dict(R.pagerank(edges([("S", "A"), ("A", "B"), ("B", "A")]), rounds=1))
    assert got == pytest.approx({"A": 1.85, "B": 1.0})
    got = as_dict(R.pagerank(edges(DUPS), rounds=1))
    assert got == pytest.approx({"A": 1.85, "B": 0.716667, "C": 0.433333}, abs=1e-6)


def test_winner_ties_go_to_greatest_title(spark, edges):
    ranks = R.pagerank(edges(CYCLE))
    assert [tuple(r) for r in R.best_page(ranks).collect()] == [("C", 1.0)]
    assert R.best_page(R.pagerank(edges([("A", "B")]))).count() == 0
    top = R.top_pages(ranks, 2).collect()
    assert [(r.position, r.page) for r in top] == [(1, "C"), (2, "B")]


def test_split_hot_sources_give_same_ranks(spark, sf001):
    links = spark.read.parquet(f"{sf001}/wiki_links.parquet")
    plain = as_dict(R.pagerank(links))
    split = as_dict(R.pagerank(links, split_rows=5))
    assert plain.keys() == split.keys()
    for page, rank in plain.items():
        assert split[page] == pytest.approx(rank, rel=1e-9)


def test_doubling_every_edge_changes_nothing(spark, edges):
    rows = [("A", "B"), ("B", "C"), ("C", "A"), ("A", "C"), ("C", "D"), ("D", "A")]
    once = as_dict(R.pagerank(edges(rows)))
    twice = as_dict(R.pagerank(edges(rows + rows)))
    assert once == pytest.approx(twice, rel=1e-12)
    distinct = as_dict(R.pagerank(edges(rows), distinct=True))
    assert once == pytest.approx(distinct, rel=1e-12)


def test_partition_count_changes_nothing(spark, sf001):
    links = spark.read.parquet(f"{sf001}/wiki_links.parquet")
    base = as_dict(R.pagerank(links, rounds=3))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = as_dict(R.pagerank(links, rounds=3))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for page, rank in base.items():
        assert other[page] == pytest.approx(rank, abs=1e-9)


def test_resume_from_checkpoint(spark, edges, tmp_path):
    rows = [("A", "B"), ("B", "C"), ("C", "A"), ("A", "C"), ("C", "D"), ("D", "A")]
    state = str(tmp_path / "state")
    full = as_dict(R.pagerank(edges(rows)))
    # Stop after four rounds, then resume the same run to ten.
    R.pagerank(edges(rows), rounds=4, state_dir=state).collect()
    assert R.last_complete_round(spark, state, 10) == 4
    resumed = as_dict(R.pagerank(edges(rows), rounds=10, state_dir=state))
    assert resumed == pytest.approx(full, rel=1e-12)


def test_every_rank_at_least_base(spark, sf001):
    links = spark.read.parquet(f"{sf001}/wiki_links.parquet")
    low = R.pagerank(links).agg(F.min("rank")).first()[0]
    assert low >= 0.15 - 1e-12


def test_converged_stops_on_cycle(spark, edges):
    got = R.pagerank_until_converged(edges(CYCLE)).collect()
    assert {r.page for r in got} == {"A", "B", "C"}
    assert {r.n_rounds for r in got} == {1}


def _converged_by_hand(rows, tolerance=1e-6, max_rounds=100):
    links = [(s, d) for s, d in rows if s is not None and d is not None]
    deg = {}
    for s, _ in links:
        deg[s] = deg.get(s, 0) + 1
    ranks = {s: 1.0 for s in deg}
    for k in range(1, max_rounds + 1):
        sums = {}
        for s, d in links:
            if s in ranks:
                sums[d] = sums.get(d, 0.0) + ranks[s] / deg[s]
        new = {p: 0.15 + 0.85 * v for p, v in sums.items()}
        settled = new.keys() == ranks.keys() and all(
            abs(new[p] - ranks[p]) <= tolerance for p in new
        )
        ranks = new
        if settled:
            break
    return ranks, k


@pytest.mark.parametrize("max_rounds", [100, 7])
def test_converged_matches_rounds_by_hand(spark, edges, max_rounds):
    rows = [
        ("A", "B"), ("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "D"),
        ("D", "D"), ("D", "A"), ("S", "A"), ("A", "E"),  # S links out only, E is dangling
        ("A", None), (None, "B"),
    ]
    expected, rounds = _converged_by_hand(rows, max_rounds=max_rounds)
    got = R.pagerank_until_converged(edges(rows), max_rounds=max_rounds).collect()
    assert {r.n_rounds for r in got} == {rounds}
    assert {r.page: r.rank for r in got} == pytest.approx(expected, abs=1e-9)
    if max_rounds == 100:
        assert rounds < 100
