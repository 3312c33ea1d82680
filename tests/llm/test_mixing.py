import math
import re
from collections import defaultdict

import pytest

from linkrank.llm.mixing import mix_sources, with_copies


def level_by_steps(sizes):
    """Targets of sources by capping and sharing again until none is above its cap."""
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    capped, total = {}, sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in capped]
        left = total - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s: 3 * sizes[s] for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return capped | share
        capped |= over


def test_sources_meet_their_targets(spark, docs, rows):
    found = with_copies(docs).collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += size(text)
        largest[source] = max(largest[source], size(text))
    targets = level_by_steps(sizes)
    assert len(found) == len(rows)
    for r in found:
        assert r.size == size(r.text) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1
    copies = defaultdict(set)
    for r in found:
        copies[r.source].add(r.copies if r.size else math.floor(targets[r.source] / max(sizes[r.source], 1)))
    assert all(max(c) - min(c) <= 1 for c in copies.values())
    again = with_copies(docs.repartition(5)).collect()
    assert sorted((str(r.doc_id), r.text or "", r.copies) for r in again) == sorted((str(r.doc_id), r.text or "", r.copies) for r in found)


def test_documents_are_there_as_often_as_taken(spark, docs):
    mixed = mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in with_copies(docs).collect())
    assert with_copies(docs.limit(0)).count() == 0


def test_columns_keep_their_values(spark):
    # Columns that bear the names of the mix's own figures.
    rows = [(i, f"word {i}", "s", f"size {i}", f"target {i}", i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, target string, copies int")
    mixed = mix_sources(spark, docs, "").collect()
    assert {tuple(r) for r in mixed} <= set(rows) and len(mixed) > 0
