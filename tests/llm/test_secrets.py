"""Secret scans against plain pattern searches, and the linking of weak parts."""

import re

from linkrank.llm.secrets import BASE, KINDS, scan_secrets


def plain_spans(text):
    """Spans of the kinds that count by themselves, found one by one."""
    found = []
    for number, (name, _, strong, pattern, _) in enumerate(KINDS):
        for m in re.finditer(pattern, text, re.ASCII) if strong else ():
            long_enough = {"assign": lambda: len(m[2]) >= 6, "access": lambda: len(m[0]) >= 20, "hex": lambda: True}
            if long_enough[name]():
                found.append((m.start(), number, name, m.end()))
    return sorted(found)


# All credentials below are made up for these tests.
ACCESS = "AKIA" + "MADEUP0FORTESTS0"
BLOB = "Made/Up+0" * 4 + "aB3x"
HEX = "0123456789abcdef" * 2
TEXTS = [
    None, "", "nothing here", f"é\U0001f600 {ACCESS} and {HEX}{HEX}", f"token = '{HEX}'", "secret=token:abcdefgh password==abc",
    "PassWd : \"abcdef\" api-key=zzzzzz apikey=zzzzzz API_KEY:'=.-/+_'", f"{ACCESS[:19]} {HEX[:23]} secret: abcde", f"token={ACCESS}{HEX}",
    (f"token={HEX} x " * 3000) + ACCESS,
]


def test_strong_parts_are_found_as_by_plain_search(spark):
    rows = [(i, t, "spare", 1) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], None, None), (None, TEXTS[3], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string, row int").repartition(3)
    found = [(r.doc_id, [tuple(s) for s in r.spans if s["name"] in BASE]) for r in scan_secrets(docs).collect()]
    assert sorted(found, key=str) == sorted([(r[0], plain_spans(r[1] or "")) for r in rows], key=str)
    assert scan_secrets(docs.limit(0)).count() == 0


def test_documents_with_every_oddity(docs, rows):
    found = [(r.doc_id, [tuple(s) for s in r.spans if s["name"] in BASE]) for r in scan_secrets(docs).collect()]
    assert sorted(found, key=str) == sorted([(i, plain_spans(t or "")) for i, t, _ in rows], key=str)


def test_weak_parts_count_only_beside_their_complements(spark):
    far = " word" * 100
    url, login = "mysql://db.example.test/x", "user: made.up"
    texts = {
        BLOB: [], url: [], login: [], f"{login} {url}": [], f"{login} {BLOB}": [], f"{BLOB} {url}": [],
        f"{ACCESS} {BLOB}": ["access", "blob"], f"{ACCESS}{far} {BLOB}": ["access"], f"{BLOB}{far}{ACCESS}": ["access"],
        f"{login} {HEX}": ["login", "hex"], f"{url} {login} {BLOB}": ["endpoint", "login", "blob"],
        f"{url}{far} {login} {BLOB}": [], f"{ACCESS} {url}": ["access"], f"{url} {ACCESS} {BLOB} {ACCESS}": ["endpoint", "access", "blob", "access"],
        far * 2 + f" {BLOB} {ACCESS}": ["blob", "access"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in scan_secrets(docs).collect()}
    for i, (text, names) in enumerate(texts.items()):
        assert [s["name"] for s in found[i]] == names, text
        for s in found[i]:
            assert text[s["start"] : s["end"]] in (ACCESS, BLOB, HEX, url, login)
