"""Rankings computed together, against the same rankings computed one by one."""

import datetime
import glob
import random

import pytest

from linkrank.operators import ranking as R
from linkrank.plans import feed_jobs
from linkrank.session import dataset_dir

COUNTS = {"even": "n.even", "odd": "n.odd", "once": "1"}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    page = lambda: f"p{int(rng.random() ** 2 * 40)}"
    return [(page(), page()) for _ in range(400)] + [("lone", "end"), ("end", "last"), ("", "p1"), ("p1", ""), (None, "p1"), ("p1", None)]


def ranks(table, col="rank"):
    return {r.page: r[col] for r in table.collect() if r[col] is not None}


def test_timeline_keeps_a_link_once_for_all_days(spark, tmp_path):
    links = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "a")]
    spark.createDataFrame(links, "src string, dst string").write.parquet(f"{tmp_path}/wiki_links.parquet")
    at = lambda day: datetime.datetime(2024, 5, day, 12, tzinfo=datetime.UTC)
    # Made-up edits: one link goes on the second day and is back on the fourth.
    edits = [(1, 1, "add", "a", "c"), (2, 2, "remove", "b", "c"), (3, 4, "add", "b", "c"), (4, 7, "add", "d", "a")]
    changes = [(i, at(day), at(day), action, src, dst) for i, day, action, src, dst in edits]
    schema = "change_id long, changed_at timestamp, received_at timestamp, action string, src string, dst string"
    spark.createDataFrame(changes, schema).coalesce(1).write.parquet(f"{tmp_path}/link_changes.parquet")
    now, wanted = set(links), {}
    for _, day, action, src, dst in edits:
        now = now | {(src, dst)} if action == "add" else now - {(src, dst)}
        graph = spark.createDataFrame(sorted(now), "src string, dst string")
        wanted |= {(at(day).date(), page): rank for page, rank in ranks(R.pagerank(graph, distinct=True)).items()}
    for days_at_once in (32, 3):
        found = feed_jobs.rank_timeline(spark, str(tmp_path), days_at_once).collect()
        assert {(r.day, r.page): r.rank for r in found} == pytest.approx(wanted, abs=1e-9)
        assert len(found) == len(wanted)
    # Six links, one of them in two periods.
    assert spark.read.parquet(dataset_dir(spark, str(tmp_path), "rank_timeline", "periods")).count() == 7
