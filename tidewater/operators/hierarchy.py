"""Adjacency-list hierarchies (categories pointing at their parent)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize


def leaves(df: DataFrame, id_col: str = "sk", parent_col: str = "category") -> DataFrame:
    """Rows whose id is no other row's parent (self anti join)."""
    parents = df.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias(id_col)).distinct()
    return df.join(parents, id_col, "left_anti")


def resolve_paths(
    df: DataFrame,
    id_col: str = "sk",
    parent_col: str = "category",
    label_col: str = "bk",
    store_every: int = 4,
) -> DataFrame:
    """Walk every node's parent chain to its root, at any depth.

    Each round joins the still-open chains to the node table once (frontier
    expansion), so the work is one join per level of the deepest chain, never one
    job per node. A chain stops at a root (NULL parent), at a parent that does not
    exist (``broken``), or at a repeat (``broken`` with NULL root, depth and path).
    The open chains are stored every ``store_every`` rounds, which keeps the lineage
    of a deep walk short without paying a write for every level.

    Returns: id, root_sk, depth, path (labels top-down joined by ' > ', NULL labels
    skipped, NULL when no label is known), broken.
    """
    # Every round joins the node table; store it once so rounds read it instead of re-deriving it.
    nodes = materialize(
        df.select(F.col(id_col).alias("_node"), F.col(parent_col).alias("_parent"), F.col(label_col).alias("_label")),
        "nodes",
    )
    chains = nodes.select(
        F.col("_node").alias("start"),
        F.col("_node").alias("last"),
        F.col("_parent").alias("next"),
        F.array(F.col("_node")).alias("seen"),
        F.array(F.col("_label")).alias("labels"),
    )
    finished = []
    rounds = 0

    def ended(frame: DataFrame, root, broken: bool, cycle: bool) -> DataFrame:
        return frame.select("start", root.cast("bigint").alias("root_sk"), "seen", "labels",
                            F.lit(broken).alias("broken"), F.lit(cycle).alias("cycle"))

    while not chains.isEmpty():
        finished.append(ended(chains.where(F.col("next").isNull()), F.col("last"), False, False))
        stepped = chains.where(F.col("next").isNotNull()).join(nodes, F.col("next") == F.col("_node"), "left")
        finished.append(ended(stepped.where(F.col("_node").isNull()), F.col("last"), True, False))
        repeat = F.col("_node").isNotNull() & F.array_contains("seen", F.col("_node"))
        finished.append(ended(stepped.where(repeat), F.lit(None), True, True))
        advancing = stepped.where(F.col("_node").isNotNull() & ~F.array_contains("seen", F.col("_node")))
        chains = advancing.select(
            "start",
            F.col("_node").alias("last"),
            F.col("_parent").alias("next"),
            F.concat("seen", F.array(F.col("_node"))).alias("seen"),
            F.concat("labels", F.array(F.col("_label"))).alias("labels"),
        )
        rounds += 1
        if rounds % store_every == 0:
            chains = materialize(chains, "chains")
    done = finished[0]
    for part in finished[1:]:
        done = done.unionByName(part)
    depth = F.size("seen")
    return done.select(
        F.col("start").alias(id_col),
        F.col("root_sk"),
        F.when(~F.col("cycle"), depth).cast("int").alias("depth"),
        F.when(~F.col("cycle"), F.nullif(F.array_join(F.reverse("labels"), " > "), F.lit(""))).alias("path"),
        F.col("broken"),
    )
