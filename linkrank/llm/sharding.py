"""Resharding by minimum-cost flow: equal shards with the fewest bytes moved.

Old shard sizes and new capacities are a small flow problem, solved on the driver:
bytes that stay cost nothing, bytes that move cost one each. All moved bytes pass one
shared node, so the problem grows with the number of shards and not with their pairs. Its
solution says how many bytes each old shard keeps, gives away and takes. An old shard keeps its largest
documents and hands over blocks of smaller ones, so the cuts fall close to the
solution. Only shards that lose or gain documents are written again.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Hashable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.ordering import running_totals
from linkrank.session import run_dir
from linkrank.sources.files import read_table

OLD_SHARDS = 32
SHARDS = 40
# Bytes that a document takes beside its text.
ROW_BYTES = 16


def min_cost_flow(arcs: list[tuple], start: Hashable, end: Hashable) -> list[int]:
    """Units sent along each of ``arcs`` (from, to, room, cost) when as much as possible
    goes from ``start`` to ``end`` at the least total cost.

    Every pass finds the cheapest way to each node and fills all ways of that cost. Units
    sent earlier may be taken back.
    """
    # Each arc is followed by one that takes its units back.
    to, room, cost = [], [], []
    leaving = defaultdict(list)
    for source, target, units, price in arcs:
        leaving[source].append(len(to))
        leaving[target].append(len(to) + 1)
        to += [target, source]
        room += [units, 0]
        cost += [price, -price]

    def cheapest() -> dict:
        reach, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for arc in leaving[node]:
                price = reach[node] + cost[arc]
                if room[arc] and price < reach.get(to[arc], math.inf):
                    reach[to[arc]] = price
                    queue.append(to[arc])
        return reach

    def send(node: Hashable, most: float) -> int:
        if node == end:
            return most
        passing.add(node)
        sent = 0
        while untried[node]:
            arc = untried[node][-1]
            if room[arc] and to[arc] not in passing and reach.get(to[arc]) == reach[node] + cost[arc]:
                units = send(to[arc], min(most - sent, room[arc]))
                room[arc] -= units
                room[arc ^ 1] += units
                sent += units
                if sent == most:
                    break
            untried[node].pop()
        passing.discard(node)
        return sent

    while end in (reach := cheapest()):
        untried, passing = {node: list(leaving[node]) for node in reach}, set()
        send(start, math.inf)
    return room[1::2]


def transfers(held: list[int], capacity: list[int]) -> dict[tuple[int, int], int]:
    """Bytes that go from old shards to new ones, those that stay included, with the
    fewest bytes moved. Shard ``i`` keeps its number; capacities must suffice."""
    keeping = range(min(len(held), len(capacity)))
    arcs = [
        *[(("old", i), ("new", i), held[i], 0) for i in keeping],
        *[(("old", i), "moved", n, 1) for i, n in enumerate(held)],
        *[("moved", ("new", j), n, 0) for j, n in enumerate(capacity)],
        *[("start", ("old", i), n, 0) for i, n in enumerate(held)],
        *[(("new", j), "end", n, 0) for j, n in enumerate(capacity)],
    ]
    sent = min_cost_flow(arcs, "start", "end")
    flow = {(i, i): sent[i] for i in keeping if sent[i]}
    given, taken = sent[len(keeping) :][: len(held)], sent[len(keeping) + len(held) :][: len(capacity)]
    # What passed the shared node is dealt out in order of the shards' numbers.
    i = j = 0
    while i < len(given) and j < len(taken):
        units = min(given[i], taken[j])
        if units:
            flow[i, j] = flow.get((i, j), 0) + units
        given[i] -= units
        taken[j] -= units
        if given[i]:
            j += 1
        else:
            i += 1
    return flow


def text_bytes(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def reshard(docs: DataFrame, old_shard: Column, capacities: int = SHARDS) -> tuple[DataFrame, set[int]]:
    """``docs`` with ``shard`` (0 to ``capacities`` - 1), and the shards that change.

    ``old_shard`` is the number of the shard that holds a row now. The new shards get
    nearly the same number of bytes each; rows that repeat id and text stay together. A row
    whose old shard is null lies in none yet and counts as moved. A column ``shard`` in
    ``docs`` is replaced. Null and empty texts take :data:`ROW_BYTES` each.
    """
    docs = docs.drop("shard")
    keyed = docs.withColumns(
        {
            "_old": old_shard.cast("int"),
            # Ascending order puts the largest documents first.
            "_place": F.struct((-text_bytes(F.col("text"))).alias("bytes"), F.xxhash64("doc_id", "text").alias("tie")),
        }
    )
    narrow = keyed.select("_old", "_place").checkpoint()
    held = {
        row[0]: row[1]
        for row in narrow.groupBy("_old").agg(F.sum(-F.col("_place.bytes"))).collect()
    }
    n_old = max([*(i for i in held if i is not None), capacities - 1]) + 1
    if None in held:
        # A number of its own, to which no new shard answers.
        held[n_old] = held.pop(None)
        placed_nowhere = F.coalesce("_old", F.lit(n_old))
        keyed, narrow = keyed.withColumn("_old", placed_nowhere), narrow.withColumn("_old", placed_nowhere)
        n_old += 1
    supply = [held.get(i, 0) for i in range(n_old)]
    total = sum(supply)
    room = [total // capacities + (i < total % capacities) for i in range(capacities)]
    blocks = defaultdict(list)
    for (i, j), units in transfers(supply, room).items():
        blocks[i].append((j != i, j, units))

    # The byte ranges of every old shard: first what stays, then the blocks that go.
    ends, begun = [], 0
    for i in range(n_old):
        at = begun
        for _, j, units in sorted(blocks[i]):
            at += units
            ends.append((i, j, at))
        begun += supply[i]
    spark = docs.sparkSession
    ranges = spark.createDataFrame(ends, "_of int, _to int, _end long")
    lists = ranges.groupBy("_of").agg(F.array_sort(F.collect_list(F.struct("_end", "_to"))).alias("_ends"))
    ordered = running_totals(narrow, [F.col("_old"), F.col("_place")], {"_at": -F.col("_place.bytes")})
    # About as many rows as there are old and new shards together.
    found = (
        ordered.join(F.broadcast(lists), F.col("_old") == F.col("_of"))
        .withColumn("_to", F.expr("filter(_ends, e -> e._end > _at - _place.bytes div 2)[0]._to"))
        .groupBy("_old", "_to")
        .agg(F.max("_place").alias("last"))
        .groupBy(F.col("_old").alias("_of"))
        .agg(F.array_sort(F.collect_list(F.struct("last", "_to"))).alias("_cuts"))
        .checkpoint()
    )
    shard = F.expr("filter(_cuts, c -> c.last >= _place)[0]._to")
    placed = keyed.join(F.broadcast(found), F.col("_old") == F.col("_of")).withColumn("shard", shard)
    moved = {(i, j) for i, j, _ in ends if i != j}
    return placed.drop("_of", "_cuts", "_place"), {shard for pair in moved for shard in pair}


def rewrite_shards(spark: SparkSession, docs: DataFrame, old_shard: Column | None = None) -> DataFrame:
    """Reshard ``docs``, write the shards that change and return all rows with ``shard``.

    The files go to a new folder below the shared one, a subfolder for each shard. Without
    ``old_shard`` rows are taken to lie where a hash of the id put them.
    """
    if old_shard is None:
        old_shard = F.pmod(F.xxhash64("doc_id"), F.lit(OLD_SHARDS))
    placed, changed = reshard(docs, old_shard)
    touched = F.col("_old").isin(changed) | F.col("shard").isin(changed)
    path = run_dir(spark, "shards")
    # A shard's rows are dealt over several tasks, each of which writes one file of it.
    placed.where(touched).drop("_old").repartition("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(8))).write.partitionBy("shard").parquet(path)
    schema = placed.drop("_old").schema
    written = spark.read.schema(schema).parquet(path)
    return written.unionByName(placed.where(~touched).drop("_old"))


def shard_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """:func:`rewrite_shards` as the last step of a corpus build."""
    return rewrite_shards(spark, docs)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table in shards of nearly equal bytes, with each row's
    place (``slot``) in its shard."""
    rows = rewrite_shards(spark, read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        "shard",
    )
    placed = running_totals(rows, [F.col("shard"), F.col("doc_id")], {"_at": F.lit(1)}).checkpoint()
    first = placed.groupBy("shard").agg(F.min("_at").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("_at") - F.col("_first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
