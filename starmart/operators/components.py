"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component`` representative.

    Each iteration assigns every node a leader from among itself and its neighbours. The graph
    shrinks by a constant factor, so the iteration count is logarithmic in component size regardless
    of diameter, and fully contracted components need no further work. ``edges`` is read several
    times.
    """
    levels = []
    while not levels or not edges.isEmpty():
        levels.append(choose_leaders(edges, seed=len(levels)))
        edges = materialise(contract_edges(edges, levels[-1]))

    labels = levels.pop().toDF("node", "component")
    for leaders in reversed(levels):
        joined = lookup_join(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    a_has_lower_hash = F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(a_has_lower_hash, F.col("a")).otherwise(F.col("b")).alias("leader"),
    )
    min_hash_leader = F.min_by("leader", F.xxhash64(F.lit(seed), "leader"))
    return candidates.groupBy("node").agg(min_hash_leader.alias("leader"))


def contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    leader_cols = ("leader_a", "leader_b")
    contracted = edges.select(
        F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
    )
    return contracted.filter(F.col("a") != F.col("b")).distinct()
