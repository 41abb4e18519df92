"""Retry chains: resolve each attempt to the first attempt of its chain.

Pointer jumping on DataFrames: every unresolved attempt points some number of
steps ahead; each round follows the pointer once, either finishing at a resolved
attempt or doubling its reach. Chains of length L resolve in about log2(L)
rounds, each a join of the shrinking unresolved set with the attempts it points
to. A walk that takes more steps than there are attempts must have revisited one,
so such attempts are reported as cycles. Each round's state is checkpointed to
the shared folder to keep lineage short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

_SMALL = 2_000_000


def resolve_chains(edges: DataFrame, node: str = "payment_id", parent: str = "retry_of",
                   seq: str = "change_seq") -> DataFrame:
    """``(node, parent, seq)`` rows to ``node, root_<node>, depth, broken``.

    A node's parent is that of its row with the highest ``seq`` among those that name one.

    A walk follows ``parent`` until an attempt whose parent is NULL (``broken`` false)
    or whose parent is no known attempt (``broken`` true); that attempt is the root
    and ``depth`` counts the steps. Attempts on or leading into a cycle get NULL root
    and depth and ``broken`` true.
    """
    named = F.struct(F.coalesce(seq, F.lit(-1)).alias("seq"), F.col(parent).alias("p"))
    latest = F.max(F.when(F.col(parent).isNotNull(), named))
    nodes = cut_lineage(edges.where(F.col(node).isNotNull())
                        .groupBy(F.col(node).alias("u")).agg(latest["p"].alias("p")))
    total = nodes.count()
    known = nodes.select(F.col("u").alias("k"))
    classified = nodes.join(known, nodes["p"] == known["k"], "left")

    # Resolved attempts accumulate as checkpointed pieces, one per round.
    done_parts = [cut_lineage(classified.where(F.col("p").isNull() | F.col("k").isNull()).select(
        "u", F.col("u").alias("root"), F.lit(0).alias("depth"),
        F.col("p").isNotNull().alias("broken")))]
    active = cut_lineage(classified.where(F.col("p").isNotNull() & F.col("k").isNotNull())
                         .select("u", F.col("p").alias("ptr"), F.lit(1).cast("long").alias("dist")))
    n_active = active.count()
    while n_active > 0:
        finished = reduce(DataFrame.unionByName, done_parts).select(
            F.col("u").alias("ptr"), F.col("root").alias("r"), F.col("depth").alias("d"),
            F.col("broken").alias("b"))
        hop = active.join(finished, "ptr", "left")
        newly = hop.where(F.col("r").isNotNull()).select(
            "u", F.col("r").alias("root"), (F.col("dist") + F.col("d")).cast("int").alias("depth"),
            F.col("b").alias("broken"))
        pending = hop.where(F.col("r").isNull()).select("u", "ptr", "dist")
        ahead = active.select(F.col("u").alias("ptr"), F.col("ptr").alias("ptr2"),
                              F.col("dist").alias("dist2"))
        if n_active <= _SMALL:
            ahead = F.broadcast(ahead)
        jumped = pending.join(ahead, "ptr", "inner").select(
            "u", F.col("ptr2").alias("ptr"), (F.col("dist") + F.col("dist2")).alias("dist"))
        done_parts.append(cut_lineage(newly))
        active = cut_lineage(jumped.where(F.col("dist") <= total))
        n_active = active.count()
    done = reduce(DataFrame.unionByName, done_parts)
    out = done.select(F.col("u").alias(node), F.col("root").alias(f"root_{node}"),
                      F.col("depth").cast("int").alias("depth"), F.col("broken"))
    # Attempts never resolved took more steps than there are attempts, or point at
    # such an attempt: their walks revisit an attempt.
    cycles = nodes.select("u").join(done.select("u"), "u", "left_anti")
    out = out.unionByName(cycles.select(
        F.col("u").alias(node), F.lit(None).cast(edges.schema[node].dataType).alias(f"root_{node}"),
        F.lit(None).cast("int").alias("depth"), F.lit(True).alias("broken")))
    return out
