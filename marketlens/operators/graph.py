"""Chains of ownership: the ultimate parent of every node of a parent-pointer forest.

Resolved by pointer doubling: each round, every unresolved node jumps to its
pointer's pointer, so a chain of length d is resolved in about log2(d)
rounds of one join each, with lineage cut by a checkpoint per round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import reliable_checkpoint


def _double(state: DataFrame) -> DataFrame:
    """One doubling round over (node, jump, jdist, root, depth, done)."""
    look = state.select(
        F.col("node").alias("jump"),
        F.col("done").alias("_jdone"),
        F.col("root").alias("_jroot"),
        F.col("depth").alias("_jdepth"),
        F.col("jump").alias("_jjump"),
        F.col("jdist").alias("_jjdist"),
    )
    open_ = state.where(~F.col("done")).join(look, "jump", "left")
    resolved = F.coalesce(F.col("_jdone"), F.lit(False))
    stepped = open_.select(
        "node",
        F.when(resolved, F.col("jump")).otherwise(F.col("_jjump")).alias("jump"),
        F.when(resolved, F.col("jdist")).otherwise(F.col("jdist") + F.col("_jjdist")).alias("jdist"),
        F.when(resolved, F.col("_jroot")).alias("root"),
        F.when(resolved, F.col("jdist") + F.col("_jdepth")).alias("depth"),
        resolved.alias("done"),
    )
    return state.where(F.col("done")).unionByName(stepped)


def _resolve(state: DataFrame) -> tuple[DataFrame, int]:
    """Double until a round resolves nothing; returns the state and the open count."""
    state = reliable_checkpoint(state)
    open_count = state.where(~F.col("done")).count()
    while open_count:
        state = reliable_checkpoint(_double(state))
        now = state.where(~F.col("done")).count()
        if now == open_count:
            break
        open_count = now
    return state, open_count


def ultimate_parents(edges: DataFrame, node: str, parent: str) -> DataFrame:
    """For each node with a parent: its root (first ancestor without a parent) and depth.

    ``edges`` has one row per node. A node whose chain of parents runs into a
    cycle gets a null root and, as depth, the number of distinct nodes on its
    chain before the first revisit.
    """
    e = edges.select(F.col(node).alias("node"), F.col(parent).alias("owner"))
    nodes = e.select(F.col("node").alias("owner"), F.lit(True).alias("_owner_has_parent"))
    init = e.join(nodes, "owner", "left").select(
        "node",
        F.col("owner").alias("jump"),
        F.lit(1).cast("long").alias("jdist"),
        F.when(F.col("_owner_has_parent").isNull(), F.col("owner")).alias("root"),
        F.when(F.col("_owner_has_parent").isNull(), F.lit(1).cast("long")).alias("depth"),
        F.col("_owner_has_parent").isNull().alias("done"),
    )
    state, open_count = _resolve(init)
    result = state.where("done").select("node", "root", "depth")
    if open_count:
        result = result.unionByName(_cycle_depths(e, state.where(~F.col("done")).select("node"), open_count))
    return e.join(result, "node").select(
        F.col("node").alias(node), F.col("owner").alias("owner_id"), F.col("root").alias("root_id"), "depth"
    )


def _cycle_depths(edges: DataFrame, open_nodes: DataFrame, n_open: int) -> DataFrame:
    """Depth of nodes whose chains end in a cycle: tail length plus cycle length; root null."""
    sub = edges.join(open_nodes, "node", "left_semi")
    # f^(2^k) and the minimum node id over the first 2^k steps, for 2^k >= n_open.
    state = reliable_checkpoint(sub.select("node", F.col("owner").alias("jump"), F.least("node", "owner").alias("lab")))
    for _ in range(max(1, math.ceil(math.log2(max(n_open, 2)))) + 1):
        look = state.select(F.col("node").alias("jump"), F.col("jump").alias("_jj"), F.col("lab").alias("_jl"))
        state = reliable_checkpoint(
            state.join(look, "jump", "left").select("node", F.col("_jj").alias("jump"), F.least("lab", "_jl").alias("lab"))
        )
    # jump is now on the node's cycle; the cycle's label is that node's label over a full turn.
    labels = state.select(F.col("node").alias("jump"), F.col("lab").alias("cycle"))
    on_cycle = state.select("jump").distinct().join(labels, "jump")
    lengths = on_cycle.groupBy("cycle").agg(F.count("*").alias("cycle_len"))
    cycle_nodes = on_cycle.select(F.col("jump").alias("node"), "cycle")
    members = cycle_nodes.select(F.col("node").alias("owner"), F.lit(True).alias("_c"))
    init = (
        sub.join(cycle_nodes, "node", "left")
        .join(members, "owner", "left")
        .select(
            "node",
            F.col("owner").alias("jump"),
            F.lit(1).cast("long").alias("jdist"),
            F.when(F.col("cycle").isNotNull(), F.col("cycle")).when(F.col("_c"), F.lit(None)).alias("root"),
            F.when(F.col("cycle").isNotNull(), F.lit(0).cast("long")).when(F.col("_c"), F.lit(1).cast("long")).alias("depth"),
            (F.col("cycle").isNotNull() | F.coalesce(F.col("_c"), F.lit(False))).alias("done"),
        )
    )
    tails, _ = _resolve(init)
    tails = tails.select("node", "depth")
    entry = state.select("node", F.col("jump").alias("_on"))
    cyc = entry.join(labels.withColumnRenamed("jump", "_on"), "_on").select("node", "cycle")
    out = tails.join(cyc, "node").join(lengths, "cycle")
    return out.select("node", F.lit(None).cast(edges.schema["node"].dataType).alias("root"), (F.col("depth") + F.col("cycle_len")).alias("depth"))
