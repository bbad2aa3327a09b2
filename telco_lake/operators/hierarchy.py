"""Parent-link resolution by pointer jumping.

Each round joins every unresolved node with the node its pointer names and jumps the pointer
two links at once, so a chain of length L resolves in about log2(L) rounds of ordinary joins.
Nodes whose pointers never reach a root (cycles, or chains into a cycle) are detected when a
round resolves no new node. Every round is checkpointed to the shared folder, keeping lineage
short and the job restartable after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telco_lake.session import cut_lineage


def resolve_roots(nodes: DataFrame, node: str = "id", parent: str = "parent") -> DataFrame:
    """For each node: its top-level ancestor ``root`` and the number of links ``depth``.

    ``nodes`` holds one row per node. A parent that names no node ends the chain (the node is a
    root). Nodes on or leading into a cycle get NULL root and depth.
    """
    base = nodes.select(F.col(node).alias("id"), F.col(parent).alias("parent"))
    known = base.select(F.col("id").alias("parent"), F.lit(True).alias("_known"))
    linked = base.join(known, "parent", "left").select(
        "id", F.when(F.col("_known"), F.col("parent")).alias("parent"))
    state = linked.select(
        "id",
        F.coalesce("parent", "id").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("bigint").alias("dist"),
        F.col("parent").isNull().alias("done"),
    )
    state = cut_lineage(state)
    resolved = state.where("done").count()
    while True:
        open_ = state.where(~F.col("done"))
        hop = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("next_ptr"),
                           F.col("dist").alias("next_dist"), F.col("done").alias("next_done"))
        jumped = open_.join(hop, "ptr", "inner").select(
            "id", F.col("next_ptr").alias("ptr"),
            (F.col("dist") + F.col("next_dist")).alias("dist"),
            F.col("next_done").alias("done"))
        state = cut_lineage(state.where("done").unionByName(jumped))
        now_resolved = state.where("done").count()
        if now_resolved == resolved:
            break
        resolved = now_resolved
    return state.select(
        F.col("id").alias(node),
        F.when(F.col("done"), F.col("ptr")).alias("root"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )
