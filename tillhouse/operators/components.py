"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
In each iteration, every node merges into the neighbour with the smallest hash. This shrinks any
graph by a constant fraction, so even a long chain converges in a logarithmic number of
progressively cheaper iterations. Only aggregations and lookups are needed, so high-degree nodes
do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sources.staging import stage, stage_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its smallest reachable node as ``component``.

    ``edges`` must have two columns of the same type. Edge direction and duplicates are ignored.
    """
    return stage_result(
        edges.sparkSession,
        lambda: _label_components(_contract_graph(edges.toDF("a", "b"))),
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    """Contract the graph until no edges remain, and map each ``node`` to its final ``target``."""
    edges = _normalise_edges(edges)
    contractions = []
    while not edges.isEmpty():
        contraction = stage(_choose_targets(edges, seed=len(contractions)))
        contractions.append(contraction)
        for endpoint in ("a", "b"):
            edges = lookup(edges, contraction.toDF(endpoint, "target"), [endpoint])
            edges = edges.withColumn(endpoint, F.col("target")).drop("target")
        edges = _normalise_edges(edges)

    targets = contractions.pop() if contractions else edges.toDF("node", "target")
    for contraction in reversed(contractions):
        resolved_df = lookup(contraction, targets.toDF("target", "last"), ["target"])
        targets = resolved_df.select(
            "node", F.coalesce("last", "target").alias("target")
        )
    return stage(targets)


def _label_components(targets: DataFrame) -> DataFrame:
    component_ids = targets.groupBy("target").agg(F.min("node").alias("component"))
    return lookup(targets, component_ids, ["target"]).select("node", "component")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    canonical_edges = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return stage(canonical_edges.distinct())


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    """For each node, select the ``target`` with the smallest hash among it and its neighbours."""
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("target"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_endpoints).alias("draw"),
    )
    return candidates.groupBy("node").agg(F.min("draw")["target"].alias("target"))
