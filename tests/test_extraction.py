"""Extraction of link edges from dump lines, case by case.

The lines are made up for the test; r: and o: stand for short namespaces.
"""

import bz2
import os
import tempfile

import pytest

from linkrank.operators.extract import extract_links, parse_triples
from linkrank.plans import dump_jobs

R = "http://example.org/resource/"
O = "http://example.org/ontology/"
LINK = f"<{O}wikiPageWikiLink>"

CASES = [
    (f"<{R}A> {LINK} <{R}B> .", [("A", "B")]),
    (f"<{R}!!!!!!!> {LINK} <{R}Category:2019_songs> .", [("!!!!!!!", "Category:2019_songs")]),
    (f"<{R}A> {LINK} <{R}B>.", [("A", "B")]),
    (f"<{R}A> <{O}redirect> <{R}B> .", []),
    ("# started", []),
    ("", []),
    (f"<{R}A>{LINK}<{R}B>.", []),
    (f'<{R}A> {LINK} "text"@en .', [("A", "")]),
    (f"<{R}A> {LINK} _:b .", [("A", "")]),
    (f"<{R}A> {LINK} <{R}B>", [("A", "")]),
    (f"<{R}A> <{O}wikiPageWikiLinkText> <{R}B> .", [("A", "B")]),
    (f"<{R}A> <{O}WikiPageWikiLink> <{R}B> .", []),
    (f"<{R}AC/DC> {LINK} <{R}B> .", [("DC", "B")]),
    (f"<{R}A> {LINK} <{R}B/> .", [("A", "")]),
    (f"# <{R}A> {LINK} <{R}B> .", [("A", "B")]),
    (f"<{R}A> {LINK} <{R}B> <{R}G> .", [("A", "G")]),
    (f"_:b {LINK} <{R}B> .", []),
    (f"<{R}Café> {LINK} <{R}Caf%C3%A9> .", [("Café", "Caf%C3%A9")]),
    (f"<{R}A>\t{LINK}\x0b<{R}B>\f. \r", [("A", "B")]),
    (f"   <{R}A> {LINK} <{R}B> .  ", [("A", "B")]),
    ("noIRIatall", []),
]


@pytest.mark.parametrize("line,expected", CASES)
def test_case(spark, line, expected):
    lines = spark.createDataFrame([(line,)], "value string")
    got = [tuple(r) for r in extract_links(lines).collect()]
    assert got == expected


def test_repeated_line_gives_repeated_rows(spark):
    line = f"<{R}A> {LINK} <{R}B> ."
    lines = spark.createDataFrame([(line,), (line,)], "value string")
    assert [tuple(r) for r in extract_links(lines).collect()] == [("A", "B")] * 2


def test_parse_keeps_every_line(spark):
    rows = [(i, line) for i, (line, _) in enumerate(CASES)]
    lines = spark.createDataFrame(rows, "line_id long, value string")
    parsed = parse_triples(lines, keep=("line_id",)).collect()
    assert len(parsed) == len(CASES)
    assert all(r.src_url is not None and r.dst_url is not None for r in parsed)


@pytest.mark.parametrize("compressed", [False, True])
def test_text_dump_round_trip(spark, compressed):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    text = "\n".join(line for line, _ in CASES) + "\n"
    if compressed:
        path = os.path.join(folder, "dump.nt.bz2")
        with open(path, "wb") as f:
            f.write(bz2.compress(text.encode()))
    else:
        path = os.path.join(folder, "dump.nt")
        with open(path, "w") as f:
            f.write(text)
    out = os.path.join(folder, "edges")
    first = dump_jobs.extract_dump(spark, path, out)
    expected = sorted(e for _, exp in CASES for e in exp)
    assert sorted(tuple(r) for r in first.collect()) == expected
    # A second run replaces the first output instead of adding to it.
    again = dump_jobs.extract_dump(spark, path, out)
    assert again.count() == len(expected)
