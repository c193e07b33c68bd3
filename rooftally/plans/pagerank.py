"""Weighted PageRank by power iteration."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.plans.checkpoints import (
    Stored,
    checkpoint,
    materialise,
    materialise_as_parquet,
)
from rooftally.plans.joins import RepeatedLookup, lookup
from rooftally.plans.shapes import union_by_name

_HUB = -1
_HUB_RETENTION = 0.25
_STEPS_PER_CHECK = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute PageRank over the edges ``(source, target, weight)``; scores sum to one.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. The scores of dangling nodes, and the
    teleport share of all other nodes, are redistributed uniformly. Iteration stops when the L1 change
    in scores over one step is within ``tolerance``.
    """
    edges = checkpoint(edges)
    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0L, source, 0L, weight) AS (node, arriving, leaving)"
    )
    totals = endpoints.groupBy("node").agg(
        F.sum("arriving").alias("weight_in"), F.sum("leaving").alias("weight_out")
    )
    nodes = materialise(totals.withColumn("id", F.monotonically_increasing_id()))
    if not nodes.rows:
        return totals.withColumn("score", F.lit(0.0))

    transitions = checkpoint(_build_transitions(edges, nodes, damping))
    scores = materialise(
        transitions.select("id")
        .distinct()
        .withColumn("score", F.lit(1 / (nodes.rows + 1)))
    )
    transition_lookup = RepeatedLookup(transitions, ["id"])
    while scores.figures.get("change", 1.0) > tolerance:
        previous_scores = scores
        scores = _run_power_iterations(transition_lookup, scores)
        previous_scores.release()
    scored_nodes = lookup(nodes.frame, scores, ["id"]).drop("id")
    return scored_nodes.withColumn("score", F.col("score") / scores.figures["mass"])


def _build_transitions(edges: DataFrame, nodes: Stored, damping: float) -> DataFrame:
    """Build the transition matrix, where ``share`` is the probability of moving from node ``id`` to node ``to``.

    Uniform redistribution goes through a virtual hub node, so each iteration is a plain join and sum with
    no global aggregation. The hub retains part of its score to prevent the random walk from oscillating.
    Neither changes the relative scores of the real nodes.
    """
    sources = nodes.derive(nodes.frame.selectExpr("node AS source", "id", "weight_out"))
    targets = nodes.derive(nodes.frame.selectExpr("node AS target", "id AS to"))
    indexed_edges = lookup(lookup(edges, sources, ["source"]), targets, ["target"])
    hub = F.lit(_HUB).cast("long")
    teleport_probability = F.when(F.col("weight_out") > 0, 1 - damping).otherwise(1.0)
    parts = [
        indexed_edges.select(
            "id", "to", F.col("weight") / F.col("weight_out") * damping
        ),
        nodes.frame.select("id", hub, teleport_probability),
        nodes.frame.select(hub, "id", F.lit((1 - _HUB_RETENTION) / nodes.rows)),
        edges.sparkSession.range(1, numPartitions=1).select(
            hub, hub, F.lit(_HUB_RETENTION)
        ),
    ]
    return union_by_name(part.toDF("id", "to", "share") for part in parts).hint(
        "rebalance"
    )


def _run_power_iterations(transitions: RepeatedLookup, scores: Stored) -> Stored:
    """Run ``_STEPS_PER_CHECK`` iterations and measure the L1 change in scores over the last one."""
    for _ in range(_STEPS_PER_CHECK):
        previous_scores = scores
        contributions = (
            transitions.join(previous_scores, "inner")
            .groupBy("to")
            .agg(F.expr("sum(score * share)"))
        )
        scores = previous_scores.derive(contributions.toDF("id", "score"))
    updated_scores = materialise_as_parquet(
        lookup(scores.frame.toDF("id", "new_score"), previous_scores, ["id"]),
        change=F.expr("sum(abs(new_score - score))"),
        mass=F.expr(f"sum(IF(id = {_HUB}, 0, new_score))"),
    )
    return replace(
        updated_scores,
        frame=updated_scores.frame.selectExpr("id", "new_score AS score"),
    )
