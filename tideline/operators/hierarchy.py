"""Hierarchies held as adjacency lists (node, parent).

Reachability and levels are found by pointer jumping: every round each open
node takes over the pointer of the node it points to, so the distance covered
doubles and a chain of length L resolves in about log2(L) rounds, each a
distributed join.  Each round's state is written as a table in the job's
shared work folder, which keeps plans small and survives lost executors.

A round that resolves no node proves that every node still open lies on or
below a cycle: on a finite chain the nodes nearest the resolved end always
resolve in the next round.  So cycles cost one extra round, not log2(n).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REACHED = "reached"
ORPHAN = "orphan"
CYCLE = "cycle"


class _Rounds:
    """Writes each round's state to its own folder below ``workdir``."""

    def __init__(self, workdir: str, name: str):
        self.workdir, self.name, self.i = workdir.rstrip("/"), name, 0

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.workdir}/{self.name}-round-{self.i}"
        self.i += 1
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve(nodes: DataFrame, node: str, parent: str, workdir: str) -> DataFrame:
    """Classify every node by where its chain of parents ends.

    Returns ``(node, parent, status, level)``: status ``reached`` with the
    level from 1 at a top node (NULL parent), ``orphan`` when the chain ends at
    a parent that is not a node, ``cycle`` when the chain never ends.
    Nodes are taken as unique.
    """
    rounds = _Rounds(workdir, "resolve")
    base = nodes.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    state = rounds.save(base.select(
        "node",
        "parent",
        F.col("parent").alias("up"),
        F.lit(1).alias("dist"),
        F.when(F.col("parent").isNull(), F.lit(REACHED)).alias("status"),
        F.when(F.col("parent").isNull(), F.lit(1)).alias("level"),
    ))
    still_open = state.where(F.col("status").isNull()).count()
    while still_open:
        open_ = state.where(F.col("status").isNull()).alias("a")
        done = state.where(F.col("status").isNotNull())
        look = state.select(
            F.col("node").alias("b_node"),
            F.col("up").alias("b_up"),
            F.col("dist").alias("b_dist"),
            F.col("status").alias("b_status"),
            F.col("level").alias("b_level"),
        )
        step = open_.join(look, F.col("a.up") == F.col("b_node"), "left")
        step = step.select(
            "node",
            "parent",
            F.when(F.col("b_status").isNull() & F.col("b_node").isNotNull(), F.col("b_up")).alias("up"),
            F.when(
                F.col("b_status").isNull() & F.col("b_node").isNotNull(),
                F.col("dist") + F.col("b_dist"),
            ).otherwise(F.col("dist")).alias("dist"),
            F.when(F.col("b_node").isNull(), F.lit(ORPHAN))
            .when(F.col("b_status") == REACHED, F.lit(REACHED))
            .when(F.col("b_status") == ORPHAN, F.lit(ORPHAN))
            .alias("status"),
            F.when(F.col("b_status") == REACHED, F.col("b_level") + F.col("dist")).alias("level"),
        )
        state = rounds.save(done.unionByName(step))
        now_open = state.where(F.col("status").isNull()).count()
        if now_open == still_open:
            break
        still_open = now_open

    return state.select(
        "node",
        "parent",
        F.coalesce(F.col("status"), F.lit(CYCLE)).alias("status"),
        F.col("level").cast("int").alias("level"),
    )


def _open(state: DataFrame, before: int | None) -> int:
    """Nodes that still have a pointer to follow.  Each round settles the topmost
    of them, so a round without progress means that the nodes aren't a forest."""
    now = state.where(F.col("up").isNotNull()).count()
    if now and now == before:
        raise ValueError("some nodes have no top node: pass only nodes that resolve() found to be reached")
    return now


def root_paths(reached: DataFrame, labels: DataFrame, workdir: str, sep: str = ">") -> DataFrame:
    """Paths of labels from the top node down to each reached node.

    ``reached`` has ``(node, parent, level)`` of reached nodes and ``labels``
    ``(node, label)``.  A NULL label makes its path and every path below it
    NULL.  Returns ``(node, path)``.
    """
    rounds = _Rounds(workdir, "paths")
    state = rounds.save(
        reached.join(labels, "node", "left").select("node", F.col("parent").alias("up"), F.col("label").alias("path"))
    )
    left = _open(state, None)
    while left:
        look = state.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("above"))
        step = state.where(F.col("up").isNotNull()).join(look, "up").select(
            "node", F.col("next").alias("up"), F.concat("above", F.lit(sep), "path").alias("path")
        )
        state = rounds.save(state.where(F.col("up").isNull()).unionByName(step))
        left = _open(state, left)
    return state.select("node", "path")


def subtree_sizes(reached: DataFrame, workdir: str) -> DataFrame:
    """Descendant count and subtree depth of every reached node.

    ``reached`` has ``(node, parent, level)``.  A node's count within 2d levels
    is its count within d, plus the counts within d of the nodes exactly d below
    it.  So the distance doubles each round, with one row per node throughout.
    """
    rounds = _Rounds(workdir, "sizes")
    state = rounds.save(reached.select(
        "node", F.col("parent").alias("up"), "level", F.lit(1).cast("bigint").alias("n"), F.col("level").alias("deepest")
    ))
    left = _open(state, None)
    while left:
        below = state.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("node")).agg(
            F.sum("n").alias("more"), F.max("deepest").alias("deeper")
        )
        look = state.where(F.col("up").isNotNull()).select(F.col("node").alias("up"), F.col("up").alias("next"))
        state = rounds.save(state.join(below, "node", "left").join(look, "up", "left").select(
            "node", F.col("next").alias("up"), "level",
            (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"), F.greatest("deepest", "deeper").alias("deepest"),
        ))
        left = _open(state, left)
    return state.select(
        "node", (F.col("n") - 1).alias("descendants"), (F.col("deepest") - F.col("level")).cast("int").alias("depth")
    )
