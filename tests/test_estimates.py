"""Estimates against exact answers, and similar pages against brute force."""

import itertools
import math
import random

import duckdb
import pytest

from linkrank.operators.similarity import similar_sources
from linkrank.plans import estimate_jobs as A


@pytest.fixture(scope="module")
def exact(sf001):
    con = duckdb.connect()
    con.execute(
        f"CREATE VIEW u AS SELECT * FROM '{sf001}/wiki_links.parquet' "
        "WHERE src IS NOT NULL AND dst IS NOT NULL"
    )
    return con


def test_distinct_pages_within_three_percent(spark, sf001, exact):
    got = A.approx_distinct_pages(spark, sf001).first()
    pages = exact.execute(
        "SELECT COUNT(DISTINCT t) FROM (SELECT src t FROM u UNION ALL SELECT dst FROM u)"
    ).fetchone()[0]
    sources, targets = exact.execute("SELECT COUNT(DISTINCT src), COUNT(DISTINCT dst) FROM u").fetchone()
    for est, true in [(got.n_pages, pages), (got.n_sources, sources), (got.n_targets, targets)]:
        assert abs(est - true) <= 0.03 * true


def test_quantiles_within_rank_error(spark, sf001, exact):
    degrees = sorted(r[0] for r in exact.execute("SELECT COUNT(*) FROM u GROUP BY dst").fetchall())
    n = len(degrees)
    for row in A.approx_in_degree_quantiles(spark, sf001).collect():
        if row.q == 1.0:
            assert row.in_degree == degrees[-1]
            continue
        lo = sum(1 for d in degrees if d < row.in_degree)
        hi = sum(1 for d in degrees if d <= row.in_degree)
        assert lo - 0.01 * n <= row.q * n <= hi + 0.01 * n


def test_heavy_targets_bounds(spark, sf001, exact):
    n = exact.execute("SELECT COUNT(*) FROM u").fetchone()[0]
    true = dict(exact.execute("SELECT dst, COUNT(*) FROM u GROUP BY dst").fetchall())
    got = {r.page: r.est_in_degree for r in A.approx_heavy_targets(spark, sf001).collect()}
    assert all(p in got for p, c in true.items() if c >= 0.001 * n)
    assert all(true[p] >= 0.0005 * n and abs(c - true[p]) <= 0.0005 * n for p, c in got.items())


def test_sample_is_seeded_subset(spark, sf001):
    first = A.sample_lines(spark, sf001, fraction=0.1, seed=7).collect()
    again = A.sample_lines(spark, sf001, fraction=0.1, seed=7).collect()
    assert sorted(first) == sorted(again)
    n = 15000 if "sf0.01" in sf001 else None
    ids = [r.line_id for r in first]
    assert len(ids) == len(set(ids))
    if n:
        assert abs(len(ids) - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9)


def test_similar_pages_match_brute_force(spark, edges):
    rnd = random.Random(3)
    pool = [f"T{i}" for i in range(60)]
    sets = {}
    for i in range(40):
        base = set(rnd.sample(pool, rnd.randint(5, 25)))
        sets[f"P{i:02d}"] = base
        if i % 3 == 0:  # a near copy of the same page
            near = set(base)
            if len(near) > 10:
                near.discard(sorted(near)[0])
            sets[f"Q{i:02d}"] = near
    sets["Small"] = {"T1", "T2"}
    sets["Small2"] = {"T1", "T2"}
    rows = [(s, t) for s, ts in sets.items() for t in ts] + [("P00", "T_extra")] * 0
    got = {(r.page_a, r.page_b): r.jaccard for r in similar_sources(edges(rows)).collect()}
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        if len(sets[a]) >= 5 and len(sets[b]) >= 5:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            truth[(a, b)] = j
    for pair, j in got.items():
        assert j >= 0.7 and j == pytest.approx(truth[pair])
    wanted = [p for p, j in truth.items() if j >= 0.9]
    assert wanted, "the made-up graph should hold near copies"
    assert sum(1 for p in wanted if p in got) >= 0.9 * len(wanted)


def test_similar_pages_same_when_sources_are_split(spark, edges):
    rnd = random.Random(5)
    pool = [f"T{i}" for i in range(40)]
    sets = {f"P{i:02d}": set(rnd.sample(pool, rnd.randint(5, 30))) for i in range(20)}
    sets["Copy"] = set(sets["P03"])
    sets["Near"] = set(sorted(sets["P07"])[1:])
    rows = [(s, t) for s, ts in sets.items() for t in sorted(ts)]
    rows += rows[:15] + [(None, "T1"), ("P01", None)]  # repeated rows and rows with a null end
    whole = {(r.page_a, r.page_b): r.jaccard for r in similar_sources(edges(rows)).collect()}
    split = {
        (r.page_a, r.page_b): r.jaccard
        for r in similar_sources(edges(rows), split_rows=4).collect()
    }
    assert whole[("Copy", "P03")] == 1.0
    assert split == whole
