"""Numbered pages and lines, redirects, releases and link periods on small made-up rows."""

import datetime as dt

import pytest

from linkrank.operators import algorithms, redirects
from linkrank.plans import dump_jobs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("compression", [None, "bzip2"])
def test_lines_are_numbered_across_splits(spark, tmp_path, compression):
    # Made-up lines: repeated, empty, with a carriage return, a line feed or blanks.
    odd = ["same", "same", "", "ends in \r", "one\ntwo", "  blanks\t", "# comment"]
    values = [odd[i % len(odd)] if i % 3 else f"line {i} é" for i in range(3000)]
    lines = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    dump_jobs.write_dump(lines.repartition(3), f"{tmp_path}/dump", compression)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        found = dump_jobs.numbered_dump(spark, f"{tmp_path}/dump", f"{tmp_path}/head", n=1000)
        assert compression or found.rdd.getNumPartitions() > 1
        expected = "\n".join(values).split("\n")
        assert [tuple(r) for r in found.orderBy("line_no").collect()] == list(enumerate(expected, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    head = b"".join(p.read_bytes() for p in sorted((tmp_path / "head").glob("part-*")))
    assert head == "".join(line + "\n" for line in expected[:1000]).encode()


@pytest.mark.parametrize("split_rows", [None, 1])
def test_redirects_end_or_loop(spark, edges, split_rows):
    chain = [(f"p{i:02}", f"p{i + 1:02}") for i in range(21)]
    loop = [("x", "y"), ("y", "z"), ("z", "x"), ("into", "x")]
    table = spark.createDataFrame([*chain, *loop, ("other", "p05")], "title string, target string")
    finals = redirects.final_pages(table, split_rows)
    assert rows(finals) == sorted([(a, "p21") for a, _ in chain] + [("other", "p21")])
    links = edges([("p00", "x"), ("p00", "x"), ("", "other"), ("p21", "p03"), (None, "p01")])
    resolved = redirects.resolve_links(links, finals, split_rows)
    assert rows(resolved) == [("", "p21"), ("p21", "p21"), ("p21", "x"), ("p21", "x")]


def test_triangles_do_not_depend_on_splits(edges):
    table = edges([("hub", f"p{i}") for i in range(9)] + [(f"p{i}", f"p{i + 1}") for i in range(8)])
    found = rows(algorithms.triangle_count(table))
    assert ("hub", 8) in found and ("p0", 1) in found and ("p4", 2) in found
    assert found == rows(algorithms.triangle_count(table, split_rows=2))
