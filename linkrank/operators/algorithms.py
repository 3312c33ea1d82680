"""Graph algorithms over the link table, as driver loops of DataFrame rounds.

Each round is a few joins and partial aggregates; the loop cuts the lineage
with ``DataFrame.checkpoint`` (written to ``spark.checkpoint.dir``, so it
survives lost executors) every few rounds. Pages are titles; rows with a null
endpoint are ignored everywhere.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators import ranking as R
from linkrank.operators import numbering, residual_ranks, skew
from linkrank.operators.page_keys import page_keys
from linkrank.session import run_dir

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, round_no: int, every: int = CHECKPOINT_EVERY) -> DataFrame:
    return df.checkpoint(eager=True) if round_no % every == 0 else df


def _threshold(rows: DataFrame) -> int:
    return skew.split_threshold(rows.count())


def _rounds(what: str, limit: int | None) -> Iterator[int]:
    """1, 2, 3 and so on until the caller stops. An unfinished result would be wrong, so
    reaching ``limit`` is an error."""
    for round_no in itertools.count(1):
        if limit is not None and round_no > limit:
            raise RuntimeError(f"{what} have not settled after {limit} rounds")
        yield round_no


def pages_of(edges: DataFrame) -> DataFrame:
    """``page``: every title used by a usable link."""
    links = G.usable_links(edges)
    return links.select(F.explode(F.array("src", "dst")).alias("page")).distinct()


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """``a, b`` with ``a < b``: the simple undirected graph (no loops, no repeats)."""
    links = G.usable_links(edges).where(F.col("src") != F.col("dst"))
    return links.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()


def both_ways(pairs: DataFrame) -> DataFrame:
    """``u, v``: each undirected pair in both orientations."""
    return pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


# ------------------------------------------------------------- components


def _contents(pairs: DataFrame) -> tuple:
    """A short value that differs between sets of pairs: their number and two sums of hashes."""
    sums = [F.sum(F.xxhash64(F.lit(seed), "a", "b").cast("decimal(20,0)")) for seed in (0, 1)]
    return tuple(pairs.agg(F.count(F.lit(1)), *sums).first())


def weakly_connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``page, component``: the smallest title of each page's undirected component."""
    keys = page_keys(edges)
    return keys.named_groups(components_of_keys(keys.of_links(edges), max_rounds))


def components_of_keys(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``page, component``: the smallest key of each page's undirected component, for links
    between keys of any type with an order.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) shrink
    every component to a star around its smallest page in O(log^2 n) rounds;
    each round is a per-page minimum (a partial aggregate) joined back to the
    pairs, with hub pages split over several tasks.
    """
    pairs = undirected_pairs(edges).checkpoint(eager=True)
    threshold = _threshold(pairs)
    contents = _contents(pairs)
    for _ in _rounds("weak components", max_rounds):
        # Large star: link every larger neighbour of u to u's smallest neighbour.
        both = both_ways(pairs)
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        low = low.select("u", F.least("u", "m").alias("m"))
        large = (
            skew.join_per_key(both.where(F.col("v") > F.col("u")), low, "u", threshold, ["v"])
            .select(F.col("v").alias("b"), F.col("m").alias("a"))
            .distinct()
        )
        # Small star: link u and its smaller neighbours to the smallest of them.
        low2 = large.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m"))
        small = skew.join_per_key(
            large.withColumnRenamed("b", "u"), low2, "u", threshold, ["a"]
        )
        star = (
            small.select(F.col("a").alias("x"), F.col("m").alias("y"))
            .unionByName(small.select(F.col("u").alias("x"), F.col("m").alias("y")))
            .where(F.col("x") != F.col("y"))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
            .checkpoint(eager=True)
        )
        before, contents, pairs = contents, _contents(star), star
        if contents == before:
            break
    roots = pairs.groupBy(F.col("b").alias("page")).agg(F.min("a").alias("m"))
    pages = pages_of(edges)
    return pages.join(roots, "page", "left").select(
        "page", F.least(F.col("page"), F.coalesce(F.col("m"), F.col("page"))).alias("component")
    )


# ---------------------------------------------------------------- distance


def hop_distance(edges: DataFrame, start: str, max_hops: int | None = None) -> DataFrame:
    """``page, hops``: least number of links from ``start`` (forward), for every
    reachable page; ``start`` itself has 0. Breadth-first, one frontier per round."""
    spark = edges.sparkSession
    graph = R.prepare_graph(edges, distinct=True)
    seen = spark.createDataFrame([(start, 0)], "page string, hops int")
    frontier = seen.select("page", F.lit(0).alias("hops"))
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        reached = (
            R.push_along(graph, frontier, "hops", weighted=False)
            .select("page")
            .distinct()
            .join(seen, "page", "left_anti")
            .checkpoint(eager=True)
        )
        if reached.isEmpty():
            break
        seen = seen.unionByName(reached.select("page", F.lit(hops).alias("hops")))
        seen = _cut(seen, hops)
        frontier = reached.select("page", F.lit(hops).alias("hops"))
    seen = seen.checkpoint(eager=True)
    graph.release()
    return seen


# ------------------------------------------------------- stationary ranks


def pagerank_of_all_pages(
    edges: DataFrame, rounds: int = R.DEFAULT_ROUNDS, damping: float = R.DEFAULT_DAMPING
) -> DataFrame:
    """``page, rank``: unnormalised PageRank in which every page keeps its base rank.

    The ranking of :func:`linkrank.operators.ranking.pagerank` drops pages that receive
    nothing; here they hold ``1 - damping`` and pass it on. Repeated links weigh.
    """
    keys = page_keys(edges)
    graph = R.prepare_graph(keys.of_links(edges))
    pages = keys.titles.select("page")
    ranks = pages.select("page", F.lit(1.0).alias("rank"))
    for round_no in range(1, rounds + 1):
        inflow = R.push_along(graph, ranks, "rank").select("page", (F.col("rank") * F.lit(damping)).alias("rank"))
        held = pages.select("page", F.lit(1.0 - damping).alias("rank"))
        ranks = held.unionByName(inflow).groupBy("page").agg(F.sum("rank").alias("rank"))
        if round_no % 5 == 0 or round_no == rounds:
            ranks = ranks.checkpoint(eager=True)
    graph.release()
    return keys.named(ranks)


def pagerank_normalized(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """``page, rank``: stationary PageRank over distinct links, ranks summing to 1. The rank
    of pages without out-links is spread over all pages."""
    weights, _ = residual_ranks.stationary_weights(edges, damping)
    return residual_ranks.normalised(weights)


def personalized_pagerank(edges: DataFrame, start: str, damping: float = 0.85) -> DataFrame:
    """``page, rank``: stationary visit shares of a walk restarting at ``start``;
    only pages with positive rank (start and what it reaches) are returned.

    The rank of pages without out-links restarts too. As that only scales all ranks, it is
    left out of the rounds.
    """
    weights, _ = residual_ranks.weights_seen_from(edges, start, damping)
    ranks = residual_ranks.normalised(weights.where("weight > 0").checkpoint())
    if ranks.isEmpty():
        return edges.sparkSession.createDataFrame([(start, 1.0)], "page string, rank double")
    return ranks


def hits(edges: DataFrame, rounds: int = 20, rescale_every: int = 5) -> DataFrame:
    """``page, hub, authority`` after ``rounds`` rounds of mutual reinforcement
    over distinct links, each vector scaled to unit Euclidean length per round.

    Scaling a vector by a positive number commutes with the sums of a round,
    so the per-round scaling is applied every ``rescale_every`` rounds (and
    after the last): the direction of each vector is the same, and values stay
    far from overflow (a round grows them by at most the squared number of
    links). That cuts the lineage and runs the norm actions only there; the
    other rounds run with no action. Pages without in-links (or out-links)
    drop out of the sums and come back with 0 at the end.
    """
    keys = page_keys(edges)
    links = keys.of_links(edges)
    forward = R.prepare_graph(links, distinct=True)
    backward = R.prepare_graph(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), distinct=True
    )
    pages = keys.titles.select("page")
    hub = pages.select("page", F.lit(1.0).alias("hub"))
    auth = pages.select("page", F.lit(1.0).alias("authority"))

    def gather(graph, values: DataFrame, col: str) -> DataFrame:
        return R.push_along(graph, values, col, weighted=False).groupBy("page").agg(
            F.sum(col).alias(col)
        )

    def unit(scores: DataFrame, col: str) -> DataFrame:
        norm = scores.agg(F.sqrt(F.sum(F.col(col) * F.col(col)))).first()[0] or 0.0
        scale = 1.0 / norm if norm > 0 else 0.0
        return scores.select("page", (F.col(col) * F.lit(scale)).alias(col))

    for round_no in range(1, rounds + 1):
        cut = round_no % rescale_every == 0 or round_no == rounds
        auth = gather(forward, hub.withColumnRenamed("hub", "authority"), "authority")
        if cut:
            auth = auth.checkpoint(eager=True)
        hub = gather(backward, auth.withColumnRenamed("authority", "hub"), "hub")
        if cut:
            hub = hub.checkpoint(eager=True)
            auth = unit(auth, "authority")
            hub = unit(hub, "hub")
    forward.release()
    backward.release()
    return keys.named(
        pages.join(hub, "page", "left")
        .join(auth, "page", "left")
        .select(
            "page",
            F.coalesce(F.col("hub"), F.lit(0.0)).alias("hub"),
            F.coalesce(F.col("authority"), F.lit(0.0)).alias("authority"),
        )
    )


# ------------------------------------------------------------ communities


# Rounds for which one number says when a page may move.
TURNS = 63


def _turns(pages: DataFrame, first: int) -> DataFrame:
    """``page, turns``: bit i is set if the page may move in round ``first + i``."""
    in_turn = f"if(pmod(xxhash64(page, i + {first}), 2) = 0, shiftleft(1L, i), 0L)"
    return pages.select(F.col("page_id").alias("page"), F.expr(f"aggregate(sequence(0, {TURNS - 1}), 0L, (bits, i) -> bits | {in_turn})").alias("turns"))


def label_propagation(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``page, community``: label propagation on the undirected graph until it settles, when
    no other label is more frequent among a page's neighbours than its own.

    Every page starts with its own title and takes the label most frequent among its
    neighbours (ties to the smallest label) if its own is rarer there. A hash picks half of
    the pages to move in each round, as neighbours that move at once can swap labels for
    ever. Counting labels is a partial aggregate per (page, label), so hubs stay spread.
    The rounds know titles by their position in the order of all titles.
    """
    pages = numbering.number_pages(edges, run_dir(edges.sparkSession, "communities")).checkpoint()
    links = numbering.number_links(edges, pages).toDF("src", "dst")
    graph = R.prepare_graph(both_ways(undirected_pairs(links)).toDF("dst", "src"), distinct=True)
    labels = pages.select(F.col("page_id").alias("page"), F.col("page_id").alias("label"))
    for round_no in _rounds("communities", max_rounds):
        place = (round_no - 1) % TURNS
        if place == 0:
            labels = labels.join(_turns(pages, round_no), "page").select("page", "label", "turns").checkpoint()
        sent = R.push_along(graph, labels, "label", weighted=False).withColumn("n", F.lit(1))
        # A page's own label is the one with turns.
        counts = sent.unionByName(labels.withColumn("n", F.lit(0)), allowMissingColumns=True)
        counts = counts.groupBy("page", "label").agg(F.sum("n").alias("n"), F.max("turns").alias("turns"))
        own = F.max(F.when(F.col("turns").isNotNull(), F.struct("label", "n", "turns")))
        rated = counts.groupBy("page").agg(F.min(F.struct((-F.col("n")).alias("k"), "label")).alias("best"), own.alias("own"))
        restless = -F.col("best.k") > F.col("own.n")
        turn = F.shiftright("own.turns", place).bitwiseAND(F.lit(1)) == 1
        new = rated.select(
            "page", F.when(restless & turn, F.col("best.label")).otherwise(F.col("own.label")).alias("label"), "own.turns", restless.alias("restless")
        ).checkpoint()
        labels = new.select("page", "label", "turns")
        if new.where("restless").isEmpty():
            break
    graph.release()
    titles = pages.withColumnRenamed("page", "title")
    named = labels.join(titles.withColumnRenamed("page_id", "page"), "page").select(F.col("title").alias("page"), "label").checkpoint()
    communities = titles.select(F.col("page_id").alias("label"), F.col("title").alias("community"))
    return skew.join_per_key(named, communities, "label", _threshold(named), ["page"]).select("page", "community")


# ------------------------------------------------------------------ cores


def h_index(values: DataFrame, key: str) -> DataFrame:
    """``key, h`` for ``key, x, c`` (``c`` times the value ``x``, each ``x`` once per key): the
    largest h of which there are at least h values of h or more, that is the maximum over x of
    min(x, number of values >= x)."""
    w = Window.partitionBy(key).orderBy(F.desc("x")).rowsBetween(Window.unboundedPreceding, 0)
    at_least = values.withColumn("ge", F.sum("c").over(w))
    return at_least.groupBy(key).agg(F.max(F.least(F.col("x"), F.col("ge"))).alias("h"))


def _lower_to_h_index(state: DataFrame, arrived: DataFrame) -> DataFrame:
    """``page, was, own, x, c`` after one round of an h-index iteration, stored.

    ``state`` holds for each page its estimate ``own`` and how often (``c``) each value ``x``
    is around it; ``arrived`` (``page, x, c``) corrects these counts. The new estimate is the
    largest h of which there are at least h values of h or more, at most the old one (``was``).
    Values above an estimate count like the estimate itself, so a page keeps few rows.
    """
    sums = arrived.groupBy("page", "x").agg(F.sum("c").alias("c"))
    rows = state.select("page", "own", "x", "c").unionByName(sums, allowMissingColumns=True)
    counts = rows.repartition("page").groupBy("page", "x").agg(F.max("own").alias("own"), F.sum("c").alias("c"))
    of_page = Window.partitionBy("page")
    down = of_page.orderBy(F.desc("x")).rowsBetween(Window.unboundedPreceding, 0)
    capped = counts.withColumn("was", F.max("own").over(of_page)).withColumn("at_least", F.sum("c").over(down))
    lowered = capped.withColumn("own", F.max(F.least("x", "was", "at_least")).over(of_page))
    return lowered.select("page", "was", "own", F.least("x", "own").alias("x"), "c").where("c <> 0").checkpoint()


def k_core(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``page, core``: core number of every page with a neighbour.

    Distributed h-index iteration (Montresor et al., 2013): each page's
    estimate starts at its degree and becomes the h-index of its neighbours'
    estimates, capped by its own, until nothing changes. Every page keeps how many
    neighbours have each estimate, so that after the first round only pages whose own
    estimate has changed send anything, and a hub holds few distinct values.
    """
    keys = page_keys(edges)
    nbrs = both_ways(undirected_pairs(keys.of_links(edges)))
    graph = R.prepare_graph(nbrs.select(F.col("v").alias("src"), F.col("u").alias("dst")), distinct=True)
    degrees = graph.degrees.select(F.col("src").alias("page"), F.col("n_targets").alias("own"))
    state = degrees.selectExpr("page", "own", "0L AS x", "0L AS c")
    changed = degrees.selectExpr("page", "CAST(NULL AS bigint) AS was", "own")
    for _ in _rounds("core numbers", max_rounds):
        # A neighbour takes the old estimate off its counts and adds the new one.
        sent = changed.selectExpr("page", "array(struct(was AS x, -1L AS c), struct(own AS x, 1L AS c)) AS sent")
        arrived = R.push_along(graph, sent, "sent", weighted=False).selectExpr("page", "inline(sent)").where("x is not null")
        state = _lower_to_h_index(state, arrived)
        changed = state.where("was <> own").select("page", "was", "own").distinct()
        if changed.isEmpty():
            break
    graph.release()
    return keys.named(state.select("page", F.col("own").cast("int").alias("core")).distinct())


# -------------------------------------------------------------- triangles


def triangles(pairs: DataFrame, split_rows: int | None = None) -> DataFrame:
    """``low, a, b`` with ``a < b``: every triangle of a simple undirected graph once.

    Each pair is oriented from the endpoint of lower degree to the higher one
    (ties by title), which leaves every page O(sqrt(m)) out-neighbours. A triangle
    is found once, at its lowest corner: two out-neighbours that are linked. The
    join therefore never gathers a hub's neighbours, and yields O(m^1.5) rows at most.
    """
    threshold = skew.split_threshold(pairs.count(), split_rows)
    degrees = both_ways(pairs).groupBy("u").agg(F.count(F.lit(1)).alias("d"))
    ranked = pairs
    for end, other in (("a", "b"), ("b", "a")):
        of_end = degrees.select(F.col("u").alias(end), F.col("d").alias(f"d{end}"))
        ranked = skew.join_per_key(ranked, of_end, end, threshold, [other], counted=pairs)
    a_first = F.struct("da", "a") < F.struct("db", "b")
    oriented = ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("low"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("high"),
    ).checkpoint(eager=True)
    first = oriented.withColumnRenamed("high", "a")
    second = oriented.withColumnRenamed("high", "b")
    return first.join(second, "low").where(F.col("a") < F.col("b")).join(pairs, ["a", "b"]).select("low", "a", "b")


def triangle_count(edges: DataFrame, split_rows: int | None = None) -> DataFrame:
    """``page, triangles``: triangles through each page of the undirected graph."""
    keys = page_keys(edges)
    found = triangles(undirected_pairs(keys.of_links(edges)).checkpoint(eager=True), split_rows)
    corners = found.select(F.explode(F.array("low", "a", "b")).alias("page"))
    return keys.named(corners.groupBy("page").agg(F.count(F.lit(1)).alias("triangles")))


# ------------------------------------------------------ strong components


def _links_within(links: DataFrame, pages: DataFrame, threshold: int) -> DataFrame:
    """``src, dst`` of the links whose ends are both in ``pages``; hub pages are split."""
    from_them = skew.join_per_key(links, pages.withColumnRenamed("page", "src"), "src", threshold, ["dst"])
    within = skew.join_per_key(from_them, pages.withColumnRenamed("page", "dst"), "dst", threshold, ["src"])
    return within.select("src", "dst").checkpoint(eager=True)


def _propagate_min(links: DataFrame, labels: DataFrame, max_rounds: int | None) -> DataFrame:
    """``page, c``: least label reaching each page along ``links`` (src -> dst). Every page of
    the links has a label; only labels that have changed are sent on."""
    graph = R.prepare_graph(links, distinct=True)
    changed = labels
    for _ in _rounds("colours", max_rounds):
        arrived = R.push_along(graph, changed, "c", weighted=False)
        held = labels.select("page", "c", F.col("c").alias("was"))
        new = held.unionByName(arrived, allowMissingColumns=True).groupBy("page").agg(F.min("c").alias("c"), F.min("was").alias("was")).checkpoint()
        labels, changed = new.select("page", "c"), new.where("c <> was").select("page", "c")
        if changed.isEmpty():
            break
    graph.release()
    return labels


def strongly_connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``page, component, component_size``: component = smallest title of the
    page's strongly connected component.

    Colouring (Orzan, 2004): every remaining page takes the least page number that
    reaches it; the page whose own number is its colour is a root, and the
    pages of that colour that reach the root backwards form the root's
    component. Those pages are removed and the rest is coloured again. Pages without
    a link in or out are components of their own and are taken off before.
    """
    keys = page_keys(edges)
    links = G.distinct_edges(keys.of_links(edges)).where(F.col("src") != F.col("dst")).checkpoint(eager=True)
    threshold = _threshold(links)
    left = keys.titles.select("page")
    done = None
    while not left.isEmpty():
        inside = _links_within(links, left, threshold)
        for _ in _rounds("trimmed pages", max_rounds):
            both = inside.select(F.col("src").alias("page")).intersect(inside.select(F.col("dst").alias("page")))
            both = both.checkpoint(eager=True)
            single = left.join(both, "page", "left_anti").select("page", F.col("page").alias("component")).checkpoint()
            if single.isEmpty():
                break
            done = single if done is None else done.unionByName(single)
            left, inside = both, _links_within(inside, both, threshold)
        if left.isEmpty():
            break
        colours = _propagate_min(inside, left.select("page", F.col("page").alias("c")), max_rounds)
        # Backward search from each root, over the links that stay inside its colour.
        member = colours.where(F.col("page") == F.col("c")).select("page", "c")
        coloured = inside
        for end, other in (("src", "dst"), ("dst", "src")):
            of_end = colours.select(F.col("page").alias(end), F.col("c").alias(f"c_{end}"))
            coloured = skew.join_per_key(coloured, of_end, end, threshold, [other], counted=inside)
        back = coloured.where("c_src = c_dst").select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        graph, newest = R.prepare_graph(back, distinct=True), member
        for _ in _rounds("strong components", max_rounds):
            newest = R.push_along(graph, newest, "c", weighted=False).distinct().join(member, "page", "left_anti").checkpoint(eager=True)
            if newest.isEmpty():
                break
            member = member.unionByName(newest)
        graph.release()
        member = member.withColumnRenamed("c", "component").checkpoint()
        done = member if done is None else done.unionByName(member)
        left = left.join(member, "page", "left_anti").checkpoint(eager=True)
    if done is None:
        return edges.sparkSession.createDataFrame(
            [], "page string, component string, component_size bigint"
        )
    named = keys.named_groups(done).checkpoint()
    sizes = named.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return named.join(sizes, "component").select("page", "component", "component_size")
