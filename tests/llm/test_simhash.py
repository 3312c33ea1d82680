import re
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from linkrank.llm.simhash import keep_one_per_group, links, near_duplicates


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, bits=2):
    """Each value's group by comparing all pairs."""
    parent = {p: p for p in prints}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= bits:
                parent[top(a)] = top(b)
    return {p: top(p) for p in prints}


def test_fingerprints_and_groups_equal_a_comparison_of_all_pairs(docs, rows):
    prints = [(i, fingerprint(t)) for i, t, _ in rows]
    group = groups({p for _, p in prints})
    least = defaultdict(list)
    for i, p in prints:
        least[group[p]].append(i)
    wanted = [(i, f"{p:016x}", min((x for x in least[group[p]] if x is not None), default=None)) for i, p in prints]
    found = [tuple(r) for r in near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_crowded_bands_lose_no_link(spark):
    base = 0x0123456789ABCDEF
    values = sorted({base ^ (1 << i) ^ (1 << j) ^ (k << 59) for i in range(0, 40, 3) for j in range(0, 40, 5) for k in range(3)})
    table = spark.createDataFrame([(v,) for v in values], "bits long")
    for most in (0, 10_000):
        pairs = {(r.src, r.dst) for r in links(table, paired_bucket=most).collect()}
        assert all(a in values and b in values for a, b in pairs)
        parent = {v: v for v in values}

        def top(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in pairs:
            parent[top(a)] = top(b)
        wanted = groups(values)
        assert len({top(v) for v in values}) == len(set(wanted.values()))


def test_one_document_of_each_group_stays(spark, docs):
    kept = keep_one_per_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} - {None} == {r.component_id for r in found.collect()} - {None}
    assert near_duplicates(docs.limit(0)).count() == 0
    assert keep_one_per_group(spark, docs.where(F.lit(False)), "").count() == 0


def test_rows_with_repeated_ids_are_told_apart(spark):
    one, two = (" ".join(f"{name}{i}" for i in range(40)) for name in "ab")
    rows = [(1, one), (1, one), (2, one), (2, two), (None, one), (None, two), (None, "c"), (None, "c")]
    kept = keep_one_per_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, one), (2, two), (None, "c")]
