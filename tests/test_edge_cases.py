"""Cases at the edges: long paths and cycles, half-empty rows, session gaps, time zones,
changed files and several tables folders."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from linkrank.operators import algorithms as A
from linkrank.plans import edge_jobs, estimate_jobs, feed_jobs, title_jobs
from linkrank.plans.common import input_fingerprint


def test_long_paths_and_cycles_run_until_settled(spark, edges):
    path = edges([(f"p{i:02}", f"p{i + 1:02}") for i in range(24)])
    assert {r.core for r in A.k_core(path).collect()} == {1}
    cycle = edges([(f"c{i:02}", f"c{(i + 1) % 12:02}") for i in range(12)] + [("a", "c00"), ("c03", "z")])
    found = {(r.page, r.component, r.component_size) for r in A.strongly_connected_components(cycle).collect()}
    assert found == {(f"c{i:02}", "c00", 12) for i in range(12)} | {("a", "a", 1), ("z", "z", 1)}
    for job, graph in ((A.k_core, path), (A.strongly_connected_components, cycle), (A.weakly_connected_components, path)):
        with pytest.raises(RuntimeError, match="not settled"):
            job(graph, max_rounds=1)


def test_empty_graph_has_no_normalised_ranks(edges):
    assert A.pagerank_normalized(edges([])).count() == 0


def test_titles_of_half_empty_rows_count(edges):
    table = edges([("Title", None), (None, "title"), ("other", "other")])
    assert {r.title for r in title_jobs.distinct_titles(table).collect()} == {"Title", "title", "other"}


def test_sessions_split_above_thirty_minutes(spark):
    start = datetime(2026, 3, 1, 12)
    for gap, sessions in ((timedelta(minutes=30), 1), (timedelta(minutes=30, microseconds=1), 2)):
        rows = spark.createDataFrame([("a", start), ("a", start + gap)], "src string, t timestamp")
        assert rows.groupBy("src", F.session_window("t", feed_jobs.SESSION_GAP)).count().count() == sessions


def test_changed_rows_have_another_fingerprint(edges):
    rows = [("a", "b"), ("a", "b"), ("b", None)]
    key = input_fingerprint(edges(rows), "job")
    assert key == input_fingerprint(edges(rows[::-1]).repartition(3), "job")
    assert len({key, input_fingerprint(edges(rows[1:]), "job"), input_fingerprint(edges([("a", "c"), *rows[1:]]), "job"), input_fingerprint(edges(rows))}) == 4


def test_outputs_of_two_folders_stay_apart(spark, edges, tmp_path):
    tables = {}
    for name in ("one", "two"):
        edges([(name, "x")]).write.parquet(f"{tmp_path}/{name}/wiki_links.parquet")
        tables[name] = edge_jobs.link_multiplicity(spark, f"{tmp_path}/{name}")
    assert all([r.src for r in table.collect()] == [name] for name, table in tables.items())


def test_line_sample_does_not_depend_on_splits(spark, tmp_path):
    lines = spark.range(20_000).select(F.col("id").alias("line_id"), F.lit("made up").alias("value"))
    found = []
    for parts in (1, 7):
        lines.repartition(parts).write.parquet(f"{tmp_path}/{parts}/dump_lines.parquet")
        found.append({r.line_id for r in estimate_jobs.sample_lines(spark, f"{tmp_path}/{parts}").collect()})
    assert found[0] == found[1] and 120 < len(found[0]) < 280


def test_replaced_feed_is_read_anew(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    now = datetime(2026, 3, 1, tzinfo=timezone.utc)
    for n in (2, 5):
        rows = [{"change_id": i, "changed_at": now, "received_at": now, "action": "add", "src": "a", "dst": "b"} for i in range(n)]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / "link_changes.parquet", coerce_timestamps="us")
        assert feed_jobs.dedup_changes(spark, str(tmp_path)).count() == n
