"""Graph closures as iterated DataFrame joins.

- ``ancestor_pairs``: every ancestor of every node of a parent forest (each
  node has at most one parent), by pointer jumping: round k joins the
  2^k-th ancestor of each node with the ancestors already known within 2^k
  steps, so a chain of depth d needs about log2(d) rounds instead of d.
- ``link_scores``: how much a node is trusted by those that link to it, as the
  sum of all walks; each round passes on only what the last one added.
- ``connected_components``: the alternating large-star / small-star
  algorithm of Kiveris et al., "Connected Components in MapReduce and
  Beyond" (SoCC 2014), which converges in O(log^2 n) rounds.

Each round is materialised with a reliable ``checkpoint()`` below the
session's checkpoint folder, which keeps the plans short and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from .lineage import materialise as _materialise


def ancestor_pairs(parent: DataFrame) -> DataFrame:
    """All (node, ancestor, distance) reached by following ``parent``.

    ``parent`` has columns (node, parent); only parents that are nodes themselves
    lead on. ``distance`` is the smallest
    number of steps; a walk stops when it revisits a node, so nodes on a cycle
    list every cycle member, themselves included.

    The known pairs and the jump pointers travel in one frame (``jump`` rows
    carry a null distance), so each round writes one checkpoint.
    """
    state = _materialise(
        parent.select("node", F.col("parent").alias("other"), F.lit(1).alias("distance"))
              .unionByName(parent.select("node", F.col("parent").alias("other"),
                                         F.lit(None).cast("int").alias("distance"))))
    step = 1
    known = state.where(F.col("distance").isNotNull()).count()
    while True:
        pairs = state.where(F.col("distance").isNotNull())
        jump = state.where(F.col("distance").isNull()).select("node", F.col("other").alias("hop"))
        # Ancestors between step + 1 and 2 * step: continue from the ancestor
        # exactly `step` away, using the pairs known within `step`.
        reach = (jump.join(pairs.select(F.col("node").alias("hop"), "other", F.col("distance").alias("rest")), "hop")
                     .select("node", "other", (F.col("rest") + F.lit(step)).alias("distance")))
        grown = pairs.unionByName(reach).groupBy("node", "other").agg(F.min("distance").alias("distance"))
        doubled = (jump.join(jump.select(F.col("node").alias("hop"), F.col("hop").alias("hop2")), "hop")
                       .select("node", F.col("hop2").alias("other"), F.lit(None).cast("int").alias("distance")).distinct())
        state = _materialise(grown.unionByName(doubled))
        size = state.where(F.col("distance").isNotNull()).count()
        if size == known:
            return state.where(F.col("distance").isNotNull()).select(
                "node", F.col("other").alias("ancestor"), "distance")
        known = size
        step *= 2


def link_scores(links: DataFrame, damping: float = 0.85, error: float = 5e-5, hops: int = 4) -> DataFrame:
    """(node, score): the stationary share of a walk over ``links`` (a, b).

    The walk follows a link of its node with probability ``damping``, each alike, and
    else, or where there is none, goes on anywhere. Repeated links count once and
    links to oneself not at all, but all names in ``links`` are nodes. Scores sum to
    1 and each is within ``error`` of the exact one, as a share of it.

    Going on anywhere gives every node the same, so scores are in proportion to 1 plus
    what arrives over links. That is summed up round by round. What later rounds can
    still add to all nodes together is at most damping / (1 - damping) times
    the last round, and each node has at least 1; this decides when to stop.
    """
    nodes = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    pairs = links.where(F.col("a") != F.col("b")).select("a", "b").distinct()
    shares = _materialise(pairs.join(pairs.groupBy("a").agg((F.lit(damping) / F.count("b")).alias("share")), "a"))
    last = _materialise(nodes.withColumn("part", F.lit(1.0)))
    rounds = [last]
    while True:
        steps = []
        for hop in range(1, hops + 1):
            last = (last.select("node", "part").join(shares, F.col("node") == F.col("a")).groupBy(F.col("b").alias("node"))
                        .agg(F.sum(F.col("part") * F.col("share")).alias("part"))).withColumn("hop", F.lit(hop))
            steps.append(last)
        # One checkpoint for several hops, as most rounds have few rows.
        found = _materialise(reduce(DataFrame.unionByName, steps))
        rounds.append(found.select("node", "part"))
        last = found.where(F.col("hop") == hops)
        left = last.agg(F.coalesce(F.sum("part"), F.lit(0.0))).first()[0]
        # Half of the error for a node's own sum, half for the total.
        if left * damping / (1 - damping) <= error / 2:
            break
    sums = reduce(DataFrame.unionByName, rounds).groupBy("node").agg(F.sum("part").alias("part"))
    total = sums.agg(F.sum("part")).first()[0]
    return sums.select("node", (F.col("part") / F.lit(total)).alias("score"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``edges`` has columns (a, b), read as undirected; repeats, both
    directions and self-loops are allowed. Returns (node, component).
    """
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    e = _materialise(edges.where(F.col("a") != F.col("b"))
                          .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())

    def both_ways(g: DataFrame) -> DataFrame:
        return g.unionByName(g.select(F.col("v").alias("u"), F.col("u").alias("v")))

    def large_star(g: DataFrame) -> DataFrame:
        adj = both_ways(g)
        low = adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        return (adj.where(F.col("v") > F.col("u")).join(low, "u")
                   .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())

    def small_star(g: DataFrame) -> DataFrame:
        adj = both_ways(g).where(F.col("v") < F.col("u"))
        low = adj.groupBy("u").agg(F.min("v").alias("m"))
        linked = adj.join(low, "u")
        spokes = linked.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        hub = low.select("u", F.col("m").alias("v"))
        return spokes.unionByName(hub).distinct()

    # One checkpoint per round: a round's plan starts from the previous
    # round's written edges, so it stays a few joins deep.
    size = e.count()
    while True:
        after = _materialise(small_star(large_star(e)))
        after_size = after.count()
        same = after_size == size and after.exceptAll(e).isEmpty()
        e, size = after, after_size
        if same:
            break
    labels = both_ways(e).groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))
    return (nodes.join(labels, "node", "left")
                 .select("node", F.least(F.col("node"), F.coalesce("m", "node")).alias("component")))
