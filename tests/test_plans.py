"""Physical plan checks for the ranking rounds."""

import pytest

from linkrank.operators import ranking as R


def exchanges_below_links(plan: str, scan: str) -> list[str]:
    """Shuffles between the last join above a scan and that scan."""
    above = plan.split(scan)[0].splitlines()
    join_at = max(i for i, line in enumerate(above) if "SortMergeJoin" in line)
    return [line for line in above[join_at + 1 :] if "Exchange" in line]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_round_shuffles_ranks_not_links(spark, sf001):
    links = spark.read.parquet(f"{sf001}/wiki_links.parquet")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for split_rows in (None, 5):
            graph = R.prepare_graph(links, split_rows=split_rows)
            try:
                plan = plan_text(R.rank_round(graph, R.initial_ranks_of(graph.sources)))
                assert "SortMergeJoin" in plan
                assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
                # The cached links are scanned as laid out: no exchange above them.
                scan_side = plan.split("InMemoryTableScan")[0].splitlines()
                join_at = max(i for i, line in enumerate(scan_side) if "SortMergeJoin" in line)
                between = scan_side[join_at + 1:]
                cached_branch = [line for line in between if "Exchange" in line]
                assert not cached_branch
            finally:
                graph.release()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("split_rows", [None, 5])
def test_stored_links_are_joined_where_they_lie(spark, sf001, tmp_path, split_rows):
    links = spark.read.parquet(f"{sf001}/wiki_links.parquet")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    graph = R.prepare_graph(links, split_rows=split_rows)
    wanted = {r.page: r.rank for r in R.rank_round(graph, R.initial_ranks_of(graph.sources)).collect()}
    stored = R.store_graph(graph, f"stored_links_{split_rows}", f"{tmp_path}/links")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ranked = R.rank_round(stored, R.initial_ranks_of(stored.sources))
        assert not exchanges_below_links(plan_text(ranked), "FileScan parquet")
        assert {r.page: r.rank for r in ranked.collect()} == pytest.approx(wanted)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.sql(f"DROP TABLE stored_links_{split_rows}")
        stored.release()
