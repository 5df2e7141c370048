"""Weighted PageRank, iterated to convergence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialise

_ITERATIONS_PER_CHECK = 10


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the ``score`` of each non-null ``node`` from edges ``(source, target, weight)``.

    Scores sum to 1, and dangling nodes distribute their score uniformly. Iteration stops when the
    L1 change in scores over ten iterations is below ``tolerance``. ``edges`` is read twice.

    The teleport term needs a global aggregation but only affects the scale of the fixed point. It
    is therefore updated at each convergence check, and the iterations in between run as one job.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = materialise(_transition_probabilities(nodes, edges))
    score = F.col("score")
    scores = nodes.withColumn("score", F.lit(1.0))
    teleport = 1 - damping
    while True:
        previous_scores = scores.select("node", score.alias("earlier"))
        new_score = (teleport + damping * F.sum(score * F.col("share"))).alias("score")
        for _ in range(_ITERATIONS_PER_CHECK):
            scores = (
                lookup_join(transitions, scores.select("node", "score"), ["node"])
                .groupBy(F.col("target").alias("node"))
                .agg(new_score, F.bool_or("is_dead_end").alias("is_dead_end"))
            )
        scores = materialise(scores)
        teleport_mass = F.when(F.col("is_dead_end"), score).otherwise(
            score * (1 - damping)
        )
        total, l1_delta, teleport = (
            scores.join(previous_scores, "node")
            .agg(
                F.sum(score),
                F.sum(F.abs(score - F.col("earlier"))),
                F.avg(teleport_mass),
            )
            .first()
        )
        if total is None or l1_delta < tolerance * total:
            return scores.select("node", (score / F.lit(total)).alias("score"))


def _transition_probabilities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Normalise edge weights per source node, adding zero-weight self-loops to retain all nodes."""
    edges = edges.withColumnRenamed("source", "node")
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outflow"))
    transitions = lookup_join(edges, out_weights, ["node"]).select(
        "node", "target", F.col("weight") / F.col("outflow"), F.lit(False)
    )
    self_loops = nodes.join(out_weights, "node", "left").select(
        "node", "node", F.lit(0.0), F.isnull("outflow")
    )
    return transitions.union(self_loops).toDF("node", "target", "share", "is_dead_end")
