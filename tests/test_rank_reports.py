"""Rankings and reports over a small invented edge table, against plain Python."""

from collections import Counter, defaultdict

import pytest

from linkrank.plans import edge_jobs

LINKS = [
    ("a", "b"), ("a", "b"), ("b", "a"), ("b", "Category:X"), ("a", "Category:X"), ("new", "Category:X"), ("new", "a"),
    ("new", "Category:Y"), ("new", "Category:Y"), ("Category:X", "Category:Y"), ("a", None), (None, "b"), ("", "a"), ("c", "c"), ("c", "Category:X"),
]
KEPT = [(s, d) for s, d in LINKS if s is not None and d is not None]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("links")
    spark.createDataFrame(LINKS, "src string, dst string").write.parquet(f"{path}/wiki_links.parquet")
    return str(path)


def ranks(drop):
    degree = Counter(s for s, _ in KEPT)
    now = {p: 1.0 for link in KEPT for p in link if not drop or p in degree}
    for _ in range(10):
        new = defaultdict(float) if drop else {p: 0.0 for p in now}
        for s, d in KEPT:
            if s in now:
                new[d] += now[s] / degree[s]
        now = {p: 0.15 + 0.85 * x for p, x in new.items()}
    return now


def test_compacted_edge_table(spark, folder):
    degree = Counter(s for s, _ in KEPT)
    wanted = {(s, d, n, degree[s]) for (s, d), n in Counter(KEPT).items()}
    for _ in range(2):
        rows = edge_jobs.edge_table_compaction(spark, folder).collect()
        assert {(r.src, r.dst, r.n_links, r.out_degree) for r in rows} == wanted and len(rows) == len(wanted)
