"""Connected components by randomised contraction.

In each round every node picks, among itself and its neighbours, the node with
the smallest keyed hash; the edges are then redrawn between the picked nodes.
The hash changes with the round, so the graph shrinks by a constant factor
however its nodes are named or chained, and a chain of n nodes needs about
log(n) rounds. There is no round limit: the loop ends when no edge is left.
The picks of all rounds are then composed, last round first.

Rounds are joins and grouped minimums, so a hub with many edges is combined
map-side and no group's members are ever gathered into one row. Every round is
checkpointed to the session's checkpoint folder, which cuts the lineage and
lets the job survive the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(node: Column, turn: int) -> Column:
    """Sort key of a node in one round; the node itself breaks hash ties."""
    return F.struct(F.xxhash64(F.lit(turn), node).alias("order"), node.alias("node"))


def dealt_anew(df: DataFrame) -> DataFrame:
    """Drop the partitioning ``df`` has from an earlier grouping or join.

    A join then moves both of its sides, and only such joins have a hot key
    split over several tasks by adaptive execution. Meant for the small side.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _contract(links: DataFrame) -> list[DataFrame]:
    """The picks (``node``, ``pick``) of every round until no edge is left."""
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(rounds)
        picks = (
            links.groupBy("src")
            .agg(F.min(_pick(F.col("dst"), turn)).alias("near"))
            .select(F.col("src").alias("node"), F.least("near", _pick(F.col("src"), turn))["node"].alias("pick"))
            .checkpoint()
        )
        rounds.append(picks)
        small = dealt_anew(picks)
        links = (
            links.join(small.toDF("src", "new_src"), "src")
            .join(small.toDF("dst", "new_dst"), "dst")
            .select(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"))
            .filter("src != dst")
            .distinct()
            .checkpoint()
        )
    return rounds


def connected_components(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Smallest reachable label per node.

    ``edges``: columns ``src``, ``dst`` (undirected; null ends are ignored).
    ``labels``: columns ``node``, ``label``, one row per node; a null label
    never wins, so auxiliary nodes (for example a shared parent question)
    connect labelled nodes without naming their component. Returns ``node``,
    ``label`` for every row of ``labels``; nodes without edges keep their own.
    """
    links = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .filter("src != dst")
        .distinct()
        .checkpoint()
    )
    rounds = _contract(links)
    if not rounds:
        return labels.select("node", "label")
    centre = rounds[-1]
    for picks in reversed(rounds[:-1]):
        later = dealt_anew(centre).toDF("pick", "last")
        centre = picks.join(later, "pick", "left").select("node", F.coalesce("last", "pick").alias("pick"))
    linked = labels.join(centre, "node").select("node", "label", "pick").checkpoint()
    smallest = dealt_anew(linked.groupBy("pick").agg(F.min("label").alias("least")))
    found = linked.join(smallest, "pick").select("node", F.col("least").alias("label"))
    return labels.select("node", "label").join(linked.select("node"), "node", "left_anti").unionByName(found)
