"""Graph operators over edge DataFrames, iterated as joins.

Each round joins the current frontier with the edges and anti-joins what is
already known (semi-naive evaluation), so a round's work is proportional to
the new pairs, not to the whole closure. The loop count is the graph's depth;
the only driver-side values are per-round emptiness checks. Every round's
new rows are a reliable checkpoint in the shared checkpoint folder, so the
accumulated result is a union of materialised rounds: plans stay small and a
lost executor recomputes one round only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.session import shared_root



def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder. Each round's
    result feeds the next round twice, so without this cut the plan would
    double every round."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def reachability(edges: DataFrame, src: str = "src", dst: str = "dst",
                 scope: Sequence[str] = ()) -> DataFrame:
    """All pairs ``(src, dst)`` connected by one or more edges, with the
    least number of edges ``hops``. A node on a cycle reaches itself.
    ``scope`` columns partition the graph (edges never cross scopes).
    Returns ``*scope, src, dst, hops``."""
    scope = list(scope)
    e = _cut(edges.select(*scope, F.col(src).alias("__s"), F.col(dst).alias("__d")).distinct())
    known = e.withColumn("hops", F.lit(1))
    frontier = known
    while True:
        step = (frontier.select(*scope, "__s", F.col("__d").alias("__m"), "hops")
                .join(e.withColumnRenamed("__s", "__m"), [*scope, "__m"])
                .select(*scope, "__s", "__d", (F.col("hops") + 1).alias("hops")))
        new = (step.groupBy(*scope, "__s", "__d").agg(F.min("hops").alias("hops"))
               .join(known, [*scope, "__s", "__d"], "left_anti"))
        new = _cut(new)
        if new.isEmpty():
            break
        # ``known`` is a union of checkpointed rounds: its plan grows by one
        # leaf per round, never by copies of earlier rounds.
        known = known.unionByName(new)
        frontier = new
    return known.select(*scope, F.col("__s").alias(src), F.col("__d").alias(dst), "hops")


def reachable_pairs(edges: DataFrame, src: str = "src", dst: str = "dst",
                    scope: Sequence[str] = ()) -> DataFrame:
    """All pairs ``(src, dst)`` connected by one or more edges, without hop
    counts, by repeated squaring: each round joins the known pairs with
    themselves, so paths of length up to 2^k are found after k rounds. Meant
    for small scoped graphs (one manifest's items), where the pairs of a
    scope stay few. Returns ``*scope, src, dst``."""
    scope = list(scope)
    known = _cut(edges.select(*scope, F.col(src).alias("__s"), F.col(dst).alias("__d"))
                 .distinct())
    size = known.count()
    while True:
        left = known.withColumnRenamed("__d", "__m")
        right = known.withColumnRenamed("__s", "__m")
        step = left.join(right, [*scope, "__m"]).select(*scope, "__s", "__d")
        grown = _cut(known.unionByName(step).distinct())
        new_size = grown.count()
        if new_size == size:
            break
        known, size = grown, new_size
    return known.select(*scope, F.col("__s").alias(src), F.col("__d").alias(dst))


def dependency_levels(nodes: DataFrame, edges: DataFrame, node: str = "node",
                      scope: Sequence[str] = ()) -> DataFrame:
    """Level of every node of a dependency graph (edge ``src`` depends on
    ``dst``): 0 without dependencies, else one more than its deepest
    dependency. Nodes on a cycle, or depending on one, get NULL;
    ``in_cycle`` is true for nodes on a cycle.

    Levels are assigned in rounds (a node is settled once all its
    dependencies are), so the loop runs once per level. Cycle membership is
    then decided by reachability (path doubling) on the unsettled remainder
    only.
    Returns ``*scope, node, level, in_cycle``.
    """
    scope = list(scope)
    n = _cut(nodes.select(*scope, F.col(node).alias("__n")).distinct())
    e = _cut(edges.select(*scope, F.col("src").alias("__n"), F.col("dst").alias("__dep")).distinct())
    degree = e.groupBy(*scope, "__n").agg(F.count(F.lit(1)).alias("__deg"))
    pending = n.join(degree, [*scope, "__n"], "left").fillna(0, ["__deg"])
    settled = pending.where(F.col("__deg") == 0).select(*scope, "__n", F.lit(0).alias("level"))
    # Of the others, the open dependencies; each round takes off those that the
    # last round settled.
    open_nodes = pending.where(F.col("__deg") > 0)
    ready, level = settled, 0
    while True:
        level += 1
        done = (e.join(ready.select(*scope, F.col("__n").alias("__dep")), [*scope, "__dep"])
                .groupBy(*scope, "__n").agg(F.count(F.lit(1)).alias("__done")))
        open_nodes = _cut(open_nodes.join(done, [*scope, "__n"], "left")
                          .select(*scope, "__n", (F.col("__deg") - F.coalesce("__done", F.lit(0))).alias("__deg")))
        ready = open_nodes.where("__deg = 0").select(*scope, "__n", F.lit(level).alias("level"))
        if ready.isEmpty():
            break
        settled = settled.unionByName(ready)
        open_nodes = open_nodes.where("__deg > 0")
    unsettled = _cut(n.join(settled, [*scope, "__n"], "left_anti"))
    if unsettled.isEmpty():
        loops = n.limit(0).select(*scope, "__n", F.lit(True).alias("in_cycle"))
    else:
        sub = (e.join(unsettled, [*scope, "__n"], "left_semi")
               .join(unsettled.withColumnRenamed("__n", "__dep"), [*scope, "__dep"], "left_semi"))
        loops = (reachable_pairs(sub, "__n", "__dep", scope)
                 .where(F.col("__n") == F.col("__dep"))
                 .select(*scope, "__n", F.lit(True).alias("in_cycle")))
    return (n.join(settled, [*scope, "__n"], "left")
            .join(loops, [*scope, "__n"], "left")
            .select(*scope, F.col("__n").alias(node), F.col("level").cast("int").alias("level"),
                    F.coalesce("in_cycle", F.lit(False)).alias("in_cycle")))
