"""Graph algorithms against plain Python versions on the sf0.01 edge table."""

import collections
import itertools

import duckdb
import pytest

from linkrank.operators import algorithms as A
from linkrank.plans import algorithm_jobs as J


@pytest.fixture(scope="module")
def links(sf001):
    rows = duckdb.sql(
        f"SELECT src, dst FROM '{sf001}/wiki_links.parquet' WHERE src IS NOT NULL AND dst IS NOT NULL"
    ).fetchall()
    return rows


def undirected(links):
    adj = collections.defaultdict(set)
    for s, d in links:
        if s != d:
            adj[s].add(d)
            adj[d].add(s)
    return adj


def test_weak_components(spark, sf001, links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in links:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    expected = {p: min(ms) for ms in groups.values() for p in ms}
    got = {r.page: r.component for r in J.weakly_connected_components(spark, sf001).collect()}
    assert got == expected


def test_hop_distance(spark, sf001, links):
    out = collections.defaultdict(set)
    for s, d in links:
        out[s].add(d)
    start = J.DEFAULT_START
    dist, frontier = {start: 0}, [start]
    while frontier:
        nxt = []
        for u in frontier:
            for v in out[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    got = {r.page: r.hops for r in J.hop_distance(spark, sf001).collect()}
    assert got == dist


def test_k_core(spark, sf001, links):
    adj = {p: set(n) for p, n in undirected(links).items()}
    deg = {p: len(n) for p, n in adj.items()}
    core, k = {}, 0
    remaining = dict(deg)
    while remaining:
        k = max(k, min(remaining.values()))
        drop = [p for p, d in remaining.items() if d <= k]
        while drop:
            p = drop.pop()
            if p not in remaining:
                continue
            core[p] = k
            del remaining[p]
            for q in adj[p]:
                if q in remaining:
                    remaining[q] -= 1
                    if remaining[q] <= k:
                        drop.append(q)
    got = {r.page: r.core for r in J.k_core(spark, sf001).collect()}
    assert got == core


def test_triangles(spark, sf001, links):
    adj = undirected(links)
    count = collections.Counter()
    for a in adj:
        for b in adj[a]:
            if b <= a:
                continue
            for c in adj[a] & adj[b]:
                if c > b:
                    count[a] += 1
                    count[b] += 1
                    count[c] += 1
    got = {r.page: r.triangles for r in J.triangle_count(spark, sf001).collect()}
    assert got == dict(count)


def _power(links, start=None, damping=0.85, rounds=400):
    pairs = set(links)
    pages = sorted({p for e in pairs for p in e})
    out = collections.defaultdict(list)
    for s, d in pairs:
        out[s].append(d)
    if start is not None:
        seen, stack = {start}, [start]
        while stack:
            u = stack.pop()
            for v in out[u]:
                if v not in seen:
                    seen.add(v)
                    stack.append(v)
        pages = sorted(seen)
    n = len(pages)
    restart = {p: (1.0 / n if start is None else float(p == start)) for p in pages}
    r = dict(restart)
    for _ in range(rounds):
        nxt = {p: 0.0 for p in pages}
        dangling = sum(r[p] for p in pages if not out[p])
        for u in pages:
            for v in out[u]:
                nxt[v] += damping * r[u] / len(out[u])
        r = {p: nxt[p] + (1 - damping + damping * dangling) * restart[p] for p in pages}
    return {p: x for p, x in r.items() if x > 0}


def test_pagerank_normalized(spark, sf001, links):
    expected = _power(links)
    got = {r.page: r.rank for r in J.pagerank_normalized(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for p, x in expected.items():
        assert got[p] == pytest.approx(x, rel=1e-6)


def test_personalized_pagerank(spark, sf001, links):
    expected = _power(links, start=J.DEFAULT_START)
    got = {r.page: r.rank for r in J.personalized_pagerank(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for p, x in expected.items():
        assert got[p] == pytest.approx(x, rel=1e-6)


def test_hits(spark, sf001, links):
    pairs = set(links)
    pages = sorted({p for e in pairs for p in e})
    hub = {p: 1.0 for p in pages}
    for _ in range(20):
        auth = {p: 0.0 for p in pages}
        for s, d in pairs:
            auth[d] += hub[s]
        hub = {p: 0.0 for p in pages}
        for s, d in pairs:
            hub[s] += auth[d]
        na = sum(v * v for v in auth.values()) ** 0.5 or 1.0
        nh = sum(v * v for v in hub.values()) ** 0.5 or 1.0
        auth = {p: v / na for p, v in auth.items()}
        hub = {p: v / nh for p, v in hub.items()}
    got = {r.page: (r.hub, r.authority) for r in J.hits_scores(spark, sf001).collect()}
    assert got.keys() == set(pages)
    for p in pages:
        assert got[p][0] == pytest.approx(hub[p], abs=1e-9)
        assert got[p][1] == pytest.approx(auth[p], abs=1e-9)


def test_label_propagation_is_within_components(spark, sf001):
    comps = {r.page: r.component for r in J.weakly_connected_components(spark, sf001).collect()}
    communities = J.link_communities(spark, sf001).collect()
    assert {r.page for r in communities} == set(comps)
    by_label = collections.defaultdict(set)
    for r in communities:
        by_label[r.community].add(comps[r.page])
    assert all(len(c) == 1 for c in by_label.values())
    assert all(itertools.islice(by_label, 1))


def test_communities_settle_on_close_groups(edges):
    # Two groups in which all know each other, with one link between them, and a loose pair.
    groups = [[(f"{g}{i}", f"{g}{j}") for i in range(6) for j in range(i)] for g in "ab"]
    links = [*groups[0], *groups[1], ("a0", "b0"), ("x", "y"), ("lone", "lone")]
    found = {r.page: r.community for r in A.label_propagation(edges(links)).collect()}
    assert len({found[f"a{i}"] for i in range(6)}) == len({found[f"b{i}"] for i in range(6)}) == 1
    assert len(set(found.values())) == 4 and found["x"] == found["y"]


def _tarjan(links):
    out = collections.defaultdict(set)
    nodes = set()
    for s, d in links:
        out[s].add(d)
        nodes.update((s, d))
    index, low, on, stack, comp = {}, {}, set(), [], {}
    counter = [0]
    for root in sorted(nodes):
        if root in index:
            continue
        work = [(root, iter(sorted(out[root])))]
        index[root] = low[root] = counter[0]
        counter[0] += 1
        stack.append(root)
        on.add(root)
        while work:
            v, it = work[-1]
            nxt = next(it, None)
            if nxt is not None:
                if nxt not in index:
                    index[nxt] = low[nxt] = counter[0]
                    counter[0] += 1
                    stack.append(nxt)
                    on.add(nxt)
                    work.append((nxt, iter(sorted(out[nxt]))))
                elif nxt in on:
                    low[v] = min(low[v], index[nxt])
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[v])
            if low[v] == index[v]:
                members = []
                while True:
                    w = stack.pop()
                    on.discard(w)
                    members.append(w)
                    if w == v:
                        break
                for w in members:
                    comp[w] = (min(members), len(members))
    return comp


def test_strong_components(spark, sf001, links):
    expected = _tarjan(links)
    got = {
        r.page: (r.component, r.component_size)
        for r in J.strongly_connected_components(spark, sf001).collect()
    }
    assert got == expected


def test_walk_estimates_near_exact_for_top_pages(spark, sf001, links):
    from linkrank.operators.walks import indexed_targets

    exact = _power(links)
    top = J.approx_pagerank_walks(spark, sf001, 10).collect()
    assert [r.position for r in top] == list(range(1, 11))
    for r in top[:5]:
        assert r.est_rank == pytest.approx(exact[r.page], rel=0.1)
    targets, degrees = indexed_targets(spark.read.parquet(f"{sf001}/wiki_links.parquet").dropna())
    per_src = {r.src: r.deg for r in degrees.collect()}
    seen = collections.defaultdict(set)
    for r in targets.collect():
        seen[r.src].add(r.idx)
    assert all(seen[s] == set(range(d)) for s, d in per_src.items())
