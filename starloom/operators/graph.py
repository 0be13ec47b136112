"""Iterative graph algorithms built on joins and aggregations. Checkpoints limit executor loss to one pass of work."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.operators.joins import skew_aware_join, salted_join
from starloom.operators.skew import KeyProfile, profile_keys, get_key_profile
from starloom.session import default_settings
from starloom.storage import Scratch

_STEPS_PER_PASS = 6
# The steps in a pass generate the same code, so let Spark compile it once and reuse it.
_CODEGEN_REUSE_SETTINGS = {"spark.sql.codegen.useIdInClassName": "false"}


def _to_undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    non_loop_edges = edges.filter(F.col(src) != F.col(dst))
    return non_loop_edges.select(
        F.least(src, dst).alias("source"), F.greatest(src, dst).alias("target")
    ).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader``: the node with the lowest seeded hash among itself and its neighbours.

    For even seeds, a node of degree one always picks its neighbour, which contracts a hub's leaves in one pass.
    """
    endpoints = F.array("source", "target")
    candidates = edges.withColumn("node", F.explode(endpoints)).withColumn(
        "choice", F.explode(endpoints)
    )
    leader = F.min_by("choice", F.xxhash64(F.lit(seed), "choice"))
    if seed % 2 == 0:
        neighbour = F.nullif("choice", "node")
        leader = F.when(F.count(neighbour) == 1, F.min(neighbour)).otherwise(leader)
    return candidates.groupBy("node").agg(leader.alias("leader"))


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node, component`` for each node with a ``source, target`` edge to another node. Labels are arbitrary.

    Uses randomized contraction: each pass merges nodes with the same leader and keeps the edges between
    different leaders. Each pass is expected to remove a constant fraction of the nodes, so even a long chain
    takes a logarithmic number of progressively smaller passes (Bögeholz, Brand and Todor, 2020).
    """
    levels = []
    remaining = scratch.save(_to_undirected(edges, "source", "target"))
    while remaining.size:
        leaders = _elect_leaders(remaining.rows, len(levels))
        levels.append(leaders)
        edge_df = remaining.rows
        for col, profile in zip(
            edge_df.columns,
            profile_keys(edge_df, [{col: F.col(col)} for col in edge_df.columns]),
        ):
            edge_df = skew_aware_join(
                edge_df, leaders.toDF(col, f"{col}_leader"), [col], like=profile
            )
        remaining = scratch.save(
            _to_undirected(edge_df, "source_leader", "target_leader")
        )

    labels = levels.pop() if levels else remaining.rows
    for leaders in reversed(levels):
        joined = skew_aware_join(
            leaders, labels.toDF("leader", "last_leader"), ["leader"], "left"
        )
        labels = joined.select("node", F.coalesce("last_leader", "leader"))
    return labels.toDF("node", "component")


def _propagate_scores(
    links: DataFrame, scores: DataFrame, profile: KeyProfile
) -> DataFrame:
    contributions = salted_join(
        links, scores.hint("shuffle_hash"), ["node"], "inner", profile
    )
    return (
        contributions.groupBy("target")
        .agg(F.expr("1 + sum(score * chance)"))
        .toDF("node", "score")
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    scratch: Scratch,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute PageRank as ``node, score``. The random walk follows an edge with probability ``damping`` or teleports.

    ``edges`` has columns ``source, target, share``, and each source's shares must sum to 1. Dangling
    nodes always teleport. The returned scores sum to 1, and iteration stops when their L1 change
    over a pass is below ``tolerance``.

    Internally, scores are scaled so that teleportation contributes exactly 1 to each node. A step then
    needs no global sum, so several steps run as one query that shuffles the edges once. Scores are
    rescaled between passes.
    """
    transitions = edges.select(
        F.col("source").alias("node"),
        "target",
        (F.col("share") * damping).alias("chance"),
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    links = scratch.save(
        transitions.union(nodes.select("node", "node", F.lit(0.0)))
    ).rows
    profile = get_key_profile(links, ["node"])
    initial_state = links.groupBy("node").agg(
        F.lit(1.0).alias("score"), (1 - F.sum("chance")).alias("jumps")
    )
    state, num_nodes = scratch.save(initial_state)
    scale = 1.0
    # At worst the error shrinks by the damping factor per step; allow twice the number of steps that implies.
    for _ in range(
        2 * math.ceil(math.log(tolerance) / math.log(damping) / _STEPS_PER_PASS)
    ):
        previous = state.withColumn("score", F.col("score") * scale)
        scores = previous.drop("jumps")
        for _ in range(_STEPS_PER_PASS):
            scores = _propagate_scores(links, scores, profile)
        metrics = Observation()
        observed = scores.join(
            previous.withColumnRenamed("score", "before"), "node"
        ).observe(
            metrics,
            F.sum("score").alias("total"),
            F.sum(F.col("score") * F.col("jumps")).alias("jumping"),
            F.sum(F.abs(F.col("score") - F.col("before"))).alias("moved"),
        )
        with default_settings(scratch.spark, _CODEGEN_REUSE_SETTINGS):
            state = scratch.save(observed.drop("before")).rows
        if not num_nodes or metrics.get["moved"] < tolerance * metrics.get["total"]:
            return state.select(
                "node", (F.col("score") / metrics.get["total"]).alias("score")
            )
        scale = num_nodes / metrics.get["jumping"]
    raise ArithmeticError(f"scores did not settle to within {tolerance}")
