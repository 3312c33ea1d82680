"""Periodic runs against a search that tries every period at every word."""

import random

import numpy as np

from linkrank.llm.periodic_runs import _collapse, find_runs, periodic_runs, run_digests


def plain_runs(words, exponent, length):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start >= q:
                found.setdefault((start, i + q), q)
            i += i == start
    return sorted((s, e - s, q) for (s, e), q in found.items() if e - s >= max(length, exponent * q))


def plain_collapse(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def looping_words(rng, n):
    words = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(n)]
    if n and rng.random() < 0.5:
        a = rng.randrange(n)
        p = rng.randint(1, n - a)
        words[a:] = [words[a + (i - a) % p] for i in range(a, n)]
    return words


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(5)
    for _ in range(2000):
        words = looping_words(rng, rng.randint(0, 60))
        exponent, length = rng.choice([(2, 2), (3, 1), (4, 6)])
        found = find_runs(np.array(words, np.int64), exponent, length)
        assert [tuple(map(int, r)) for r in found] == plain_runs(words, exponent, length), words


def test_documents_that_share_an_array_do_not_mix():
    rng = random.Random(6)
    texts = [[b"%d" % w for w in looping_words(rng, rng.randint(0, 40))] for _ in range(300)]
    texts += [[b"a"] * 7, [b"a"] * 7, [], [b"a"] * 5]
    for text, (n, runs, collapsed) in zip(texts, _collapse(texts, 4, 6), strict=True):
        wanted = plain_runs(text, 4, 6)
        assert n == len(text) and [tuple(map(int, r)) for r in runs] == wanted
        assert collapsed.decode() == plain_collapse([w.decode() for w in text], wanted)


def test_documents_with_every_oddity(spark, docs, rows):
    found = {(r.doc_id, r.n_words): r for r in periodic_runs(docs).collect()}
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        row = found[doc_id, len(words)]
        if len(words) < 1000:
            assert [tuple(r) for r in row.runs] == plain_runs(words, 4, 6)
    assert [tuple(r) for r in found[111, 5000].runs] == [(0, 5000, 1)] and found[111, 5000].collapsed == "word"
    assert periodic_runs(docs).count() == len(rows) and periodic_runs(docs.limit(0)).count() == 0


def test_the_longest_run_is_reported(spark):
    # x*8 and y*8 tie at length 8; 'a b' * 4 ties with them and comes first.
    text = "a b a b a b a b " + "x " * 8 + "y " * 8
    row = run_digests(periodic_runs(spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string"))).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 0, 8, 2, 4000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)
