"""Iterative algorithms on undirected graphs, represented as ``(a, b, weight)`` edge lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.operators.partitioning import as_lookup, prepare_for_skew_join
from threadpulse.storage import materialize

# Number of iterations in one query plan before the result is materialized to truncate the lineage.
STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` ID (the smallest member) and component ``size``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected components in
    MapReduce and beyond" (2014), until every component is a star. The number of iterations is
    logarithmic in the path length, and the edge count never exceeds that of the input.
    """
    oriented_edges = materialize(
        edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    roots = oriented_edges.groupBy("low").agg((F.count("*") + 1).alias("size"))
    leaves = oriented_edges.join(as_lookup(roots), "low").select("high", "low", "size")
    return leaves.union(roots.select("low", "low", "size")).toDF(
        "node", "component", "size"
    )


def page_rank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute each node's ``strength`` (weighted degree) and weighted PageRank ``centrality``."""
    directed_edges, nodes = _build_directed_graph(edges)
    uniform_rank = 1 / max(nodes.count(), 1)
    transitions = directed_edges.join(
        as_lookup(nodes.withColumnRenamed("node", "source")), "source"
    ).select(
        "source", "node", (damping * F.col("weight") / F.col("strength")).alias("share")
    )
    initial_ranks = nodes.select("node", F.lit(uniform_rank).alias("centrality"))
    return nodes.join(
        _iterate_propagation(
            transitions, initial_ranks, steps, inflow=(1 - damping) * uniform_rank
        ),
        "node",
    )


def propagate_labels(edges: DataFrame, seeds: DataFrame, steps: int = 10) -> DataFrame:
    """Run label propagation from ``seeds`` and return the non-seed nodes with their values.

    ``seeds`` has a ``node`` column and any number of value columns. Seed values stay fixed; other
    nodes start at 0 and take the weighted mean of their neighbours in each iteration.
    """
    directed_edges, nodes = _build_directed_graph(edges)
    unlabeled_nodes = nodes.join(seeds, "node", "anti")
    transitions = directed_edges.join(as_lookup(unlabeled_nodes), "node").selectExpr(
        "source", "node", "weight / strength AS share"
    )
    seed_self_loops = seeds.selectExpr("node AS source", "node", "1D AS share")
    initial_values = materialize(
        nodes.select("node").join(seeds, "node", "left").fillna(0)
    )
    return _iterate_propagation(
        seed_self_loops.union(transitions), initial_values, steps
    ).join(seeds, "node", "anti")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = edges.join(as_lookup(min_neighbours), "low", "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = edges.join(as_lookup(min_neighbours), "high")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return node_flags.filter("unsettled").isEmpty()


def _build_directed_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``(source, node)`` edges in both directions, and each node's weighted degree."""
    directed_edges = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (source, node)", "weight")
    )
    return directed_edges, materialize(
        directed_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    )


def _iterate_propagation(
    transitions: DataFrame, values: DataFrame, steps: int, inflow: float = 0.0
) -> DataFrame:
    """Iteratively set each node to ``inflow`` plus the ``share``-weighted sum of its sources' values."""
    transitions = materialize(transitions)
    weighted_sums = [
        (inflow + F.sum(F.col("share") * F.col(name))).alias(name)
        for name in values.drop("node").columns
    ]
    for step in range(steps):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            values = materialize(values)
        source_values = values.withColumnRenamed("node", "source")
        values = (
            transitions.join(prepare_for_skew_join(source_values), "source")
            .groupBy("node")
            .agg(*weighted_sums)
        )
    return values
