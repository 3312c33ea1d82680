import itertools
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from linkrank.llm.sharding import min_cost_flow, reshard, rewrite_shards, transfers


def test_flow_costs_as_little_as_the_best_of_all():
    rng = np.random.default_rng(0)
    for _ in range(20):
        supply = rng.integers(0, 3, 3).tolist()
        capacity = rng.integers(1, 4, 3).tolist()
        if sum(supply) > sum(capacity):
            continue
        cost = rng.integers(0, 5, (3, 3)).astype(float)
        pairs = list(itertools.product(range(3), range(3)))
        arcs = [(f"old{i}", f"new{j}", sum(supply), int(cost[i, j])) for i, j in pairs]
        arcs += [("start", f"old{i}", supply[i], 0) for i in range(3)] + [(f"new{j}", "end", capacity[j], 0) for j in range(3)]
        flow = np.array(min_cost_flow(arcs, "start", "end")[:9]).reshape(3, 3)
        assert flow.sum(axis=1).tolist() == supply and (flow.sum(axis=0) <= capacity).all()
        units = [i for i, n in enumerate(supply) for _ in range(n)]
        best = min(
            (sum(cost[i, j] for i, j in zip(units, to)) for to in itertools.product(range(3), repeat=len(units)) if all(to.count(j) <= capacity[j] for j in range(3))),
        )
        assert (flow * cost).sum() == best


def test_thousands_of_shards_move_as_little_as_possible():
    rng = np.random.default_rng(1)
    for n_old, n_new in ((2000, 2100), (2100, 2000), (1, 3), (3, 1)):
        held = rng.integers(0, 10**9, n_old).tolist()
        held[0] = sum(held) // 2
        total = sum(held)
        room = [total // n_new + (j < total % n_new) for j in range(n_new)]
        flow = transfers(held, room)
        given, taken = [0] * n_old, [0] * n_new
        for (i, j), units in flow.items():
            given[i] += units
            taken[j] += units
        assert given == held and taken == room and len(flow) <= 2 * (n_old + n_new)
        # No shard can keep more than it has or may have.
        assert sum(n for (i, j), n in flow.items() if i == j) == sum(map(min, held, room))


def test_shards_are_equal_and_nothing_is_lost(spark, docs, rows):
    small = docs.where("text is null or length(text) < 20000")
    kept = [r for r in rows if len(r[1] or "") < 20000]
    placed = rewrite_shards(spark, small).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in placed) == sorted((str(i), t or "") for i, t, _ in kept)
    many = small.crossJoin(spark.range(40)).withColumn("doc_id", F.col("id"))
    sizes = defaultdict(int)
    for r in reshard(many, F.col("id") % 7, 5)[0].select("shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n")).collect():
        sizes[r.shard] += r.n + 16
    assert sorted(sizes) == [0, 1, 2, 3, 4]
    assert max(sizes.values()) - min(sizes.values()) < 20_000
    assert rewrite_shards(spark, docs.limit(0)).count() == 0


def test_shards_that_neither_lose_nor_gain_stay(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 84).alias("text"))
    old = F.when(F.col("doc_id") < 100, 0).when(F.col("doc_id") < 300, 1).otherwise(2)
    placed, changed = reshard(docs, old, 4)
    assert changed == {1, 3}
    assert placed.where("shard <> _old").count() == 100


def test_rows_in_no_shard_yet_are_placed(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 84).alias("text"))
    placed, changed = reshard(docs, F.when(F.col("doc_id") >= 100, F.col("doc_id") % 3), 4)
    sizes = {r.shard: r["count"] for r in placed.groupBy("shard").count().collect()}
    assert sizes == {0: 100, 1: 100, 2: 100, 3: 100} and 3 in changed
