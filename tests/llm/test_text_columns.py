"""Operators on columns of texts: chat formatting, URL lists, fingerprints."""

import itertools
from collections import Counter
from datetime import datetime

import numpy as np

from linkrank.llm.chat import format_conversations, formatted, read_turns, trained_text, transcript_digests
from linkrank.llm.fingerprints import SAMPLES, WordDraws, likeness, text_fingerprints
from linkrank.llm.url_lists import judge_captures, validity_intervals


def test_events_fold_into_turns(spark):
    # A made-up log. It holds control strings, an unknown kind and nulls on purpose.
    events = [
        (1, 0, 0, "delta", "user", "Say </turn>"), (1, 0, 1, None, "user", " or <\\turn>"),
        (1, 1, 0, "delta", "assistant", "draft"), (1, 1, 1, "regenerate", "assistant", "dropped"), (1, 1, 2, "delta", "assistant", "<turn>user\n"),
        (1, 1, 3, "delta", None, "<"), (1, 2, 5, "edit", "assistant", "new"), (1, 2, 4, "delta", "assistant", "old"), (1, 2, 6, "delta", None, "er"),
        (1, 3, 0, "typing", "user", None), (2, 0, 0, "delta", None, None), (None, 0, 0, "delta", "assistant", "x"),
    ]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string").repartition(4)
    done = format_conversations(log)
    found = {r[0]: (r[1], r[2]) for r in done.select("conv_id", read_turns(formatted()), trained_text()).collect()}
    assert found == {
        1: (["user\nSay </turn> or <\\turn>", "assistant\n<turn>user\n<", "assistant\nnewer", "user\n"], "<turn>user\n<newer"),
        2: (["\n"], ""),
        None: (["assistant\nx"], "x"),
    }
    assert transcript_digests(format_conversations(log.limit(0))).count() == 0


def test_repeated_and_tied_events_count_once(spark):
    # A made-up log that delivers some events twice.
    events = [(1, 0, 0, "delta", "user", "hi")] * 2 + [(1, 1, 0, "delta", "user", "old")] + [(1, 1, 1, "edit", "user", "new")] * 2
    events += [(1, 2, 0, "edit", "user", "a"), (1, 2, 0, "edit", "user", "b"), (1, 2, 1, "delta", "user", "c")]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    row = format_conversations(log).select(read_turns(formatted())).first()
    assert row[0] == ["user\nhi", "user\nnew", "user\nbc"]


def test_captures_meet_the_list_of_their_time(spark):
    day = lambda d: datetime(2025, 1, d)
    changes = [
        ("Bad.test", day(3), True), ("bad.test", day(3), True), ("bad.test", day(5), False), ("bad.test", day(8), True), ("bad.test", day(9), True),
        ("x.bad.test", day(4), True), ("off.test", day(1), False), ("tie.test", day(2), True), ("tie.test", day(2), False), (None, day(1), True), ("no.test", None, True),
    ]
    changed = spark.createDataFrame(changes, "entry string, changed_at timestamp, listed boolean")
    assert sorted(map(tuple, validity_intervals(changed).collect()), key=str) == sorted(
        [("bad.test", day(3), day(5)), ("bad.test", day(8), None), ("x.bad.test", day(4), None), ("tie.test", day(2), None)], key=str
    )
    rows = [
        (1, "http://bad.test/a", day(2), None), (2, "http://u@BAD.test.:80/a", day(3), "bad.test"), (3, "https://a.x.bad.test?q", day(4), "x.bad.test"),
        (4, "http://bad.test", day(5), None), (5, "http://notbad.test", day(9), None), (6, None, day(9), None), (7, "http://bad.test", None, None),
        (8, "nonsense", day(9), None), (9, "http://bad.test#x", day(20), "bad.test"), (9, "http://bad.test#x", day(20), "bad.test"),
    ]
    captures = spark.createDataFrame([(*r[:3], "spare") for r in rows], "page_id long, url string, fetched_at timestamp, entry string")
    found = [(r.page_id, r.entry, r.blocked) for r in judge_captures(captures, changed).collect()]
    assert sorted(found, key=str) == sorted([(r[0], r[3], r[3] is not None) for r in rows], key=str)
    assert judge_captures(captures.limit(0), changed).count() == 0
    assert judge_captures(captures, changed.limit(0)).where("blocked").count() == 0


def test_entries_of_any_depth_cover_their_subdomains(spark):
    day = datetime(2025, 1, 1)
    deep = "h.g.f.e.d.c.b.test"
    changed = spark.createDataFrame([("zip", day, True), (deep, day, True)], "entry string, changed_at timestamp, listed boolean")
    hosts = {"a.zip": "zip", "c.b.a.zip": "zip", "zip": "zip", "zip.test": None, deep: deep, f"k.j.i.{deep}": deep, deep[2:]: None}
    rows = [(i, f"http://{host}/", day) for i, host in enumerate(hosts)]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp")
    found = {r.page_id: r.entry for r in judge_captures(captures, changed).collect()}
    assert found == dict(enumerate(hosts.values()))


def test_fingerprints_estimate_weighted_similarity(spark):
    many = lambda words: " ".join(words)
    texts = [many(f"w{i}" for i in range(100)), many(f"w{i}" for i in range(50, 150)), many(f"w{i % 100}" for i in range(200)), None, "", " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    prints = text_fingerprints(docs, "id", "text", samples=400)
    a, b = prints.toDF("a", "x"), prints.toDF("b", "y")
    pairs = {(r[0], r[1]): r[2] for r in a.join(b, a.a <= b.b).select("a", "b", likeness(a.x, b.y, 400)).collect()}
    assert abs(pairs[0, 1] - 1 / 3) < 0.08 and abs(pairs[0, 2] - 1 / 2) < 0.08
    assert pairs[0, 0] == 1 and pairs[3, 4] == 1 and pairs[4, 5] == 1 and pairs[0, 3] == 0


def test_fingerprints_are_close_without_further_settings(spark):
    # Every pair shares 100 of 150 words.
    texts = [" ".join(f"{i}w{j}" for j in range(start, start + 125)) for i in range(200) for start in (0, 25)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    prints = {r.id: r.fingerprint for r in text_fingerprints(docs, "id", "text").collect()}
    pairs = spark.createDataFrame([(prints[i], prints[i + 1]) for i in range(0, len(texts), 2)], "a string, b string")
    off = [r[0] - 2 / 3 for r in pairs.select(likeness(pairs.a, pairs.b)).collect()]
    assert (sum(x * x for x in off) / len(off)) ** 0.5 < 0.055


def test_fingerprints_equal_a_plain_version(spark, docs, rows):
    draws = WordDraws(SAMPLES)

    def plain(text):
        counts = Counter((text or "").encode().split())
        least = [(np.inf, 0)] * SAMPLES
        for word, n in counts.items():
            at = draws.places_of([word])[0]
            for k in range(SAMPLES):
                r, b = draws.r[at, k], draws.b[at, k]
                t = np.floor(np.log(np.float32(n)) / r + b)
                least[k] = min(least[k], (draws.log_c[at, k] - r * (t - b + 1), (word, t)))
        return [pair for _, pair in least] if counts else []

    short = [i for i, r in enumerate(rows) if len(r[1] or "") < 500]
    texts = [rows[i][1] for i in short] + ["b a a", "a b a", "a a a b"]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    found = {r.id: r.fingerprint for r in text_fingerprints(table, "id", "text").collect()}
    parts = [[found[i][4 * k : 4 * k + 4] for k in range(len(found[i]) // 4)] for i in range(len(texts))]
    pairs = [plain(text) for text in texts]
    assert [len(p) for p in parts] == [len(p) for p in pairs]
    for i, j in itertools.combinations([i for i, p in enumerate(pairs) if p], 2):
        chance = sum((a == b) != (x == y) for a, b, x, y in zip(parts[i], parts[j], pairs[i], pairs[j], strict=True))
        assert chance <= 2
    assert text_fingerprints(docs, "doc_id", "text").count() == len(rows)
    assert text_fingerprints(docs.limit(0), "doc_id", "text").count() == 0
