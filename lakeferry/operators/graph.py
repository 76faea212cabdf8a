"""Join-based graph algorithms that materialize each iteration and run until convergence."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.hierarchy import find_roots
from lakeferry.operators.joins import skew_join
from lakeferry.plans.scratch import materialize, materialize_measured, scratch_dir

_STEPS_PER_PASS = 5


def group_by_shared_tags(tags: DataFrame) -> DataFrame:
    """Group each ``node`` with all nodes transitively connected to it by a shared ``tag``.

    Returns ``node`` and ``leader`` (the minimum node in its group) for every non-leader node.
    Nodes that share a tag are linked only to that tag's minimum node, never pairwise.
    """
    tags, metrics = materialize_measured(
        tags.filter("tag IS NOT NULL"), rows=F.count("*")
    )
    tag_bounds = tags.groupBy("tag").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    edges = skew_join(
        tags,
        tag_bounds.filter("leader != last"),
        ["tag"],
        largest_group=metrics["rows"],
    )
    return connected_components(
        edges.filter("node != leader").select("node", "leader").distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Repoint each edge from a ``node`` to a smaller ``leader`` at its component's minimum node.

    Alternates large-star and small-star steps; see Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and chain lengths halve per iteration.
    """
    edges, metrics = materialize_measured(edges, rows=F.count("*"))
    while metrics["rows"] and not _is_star_forest(edges):
        # Large-star: if an edge's target has smaller neighbours, repoint it at the smallest.
        leader_minima = edges.groupBy(F.col("node").alias("leader")).agg(
            F.min("leader").alias("least")
        )
        large_star = skew_join(
            edges, leader_minima, ["leader"], "left", metrics["rows"]
        ).select("node", F.coalesce("least", "leader").alias("leader"))
        # Small-star: link all of a node's smaller neighbours to the smallest one.
        node_minima = large_star.groupBy("node").agg(F.min("leader").alias("least"))
        is_minimum = F.col("leader") == F.col("least")
        small_star = skew_join(
            large_star, node_minima, ["node"], largest_group=metrics["rows"]
        ).select(
            F.when(is_minimum, F.col("node")).otherwise(F.col("leader")).alias("node"),
            F.col("least").alias("leader"),
        )
        edges, metrics = materialize_measured(small_star.distinct(), rows=F.count("*"))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that has a leader appears in exactly one edge."""
    endpoints = edges.select("node", F.lit(True).alias("follows"))
    endpoints = endpoints.union(edges.select("leader", F.lit(False))).groupBy("node")
    violation_flags = endpoints.agg(
        (F.max("follows") & (F.count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter("tangled").isEmpty()


def find_nearest_origins(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` of each ``node`` and its ``distance`` in hops.

    Edges are directed from ``source`` to ``node`` and must be distinct. Origins are nodes with no
    incoming edges, and ties go to the smallest origin. Unreachable nodes get nulls.

    Chains of nodes with in-degree 1 are first contracted by pointer jumping. The iterative search
    then runs only between junctions (nodes with multiple incoming edges).
    """
    in_degrees = edges.groupBy("node").agg(
        F.count("*").alias("sources"), F.min("source").alias("one")
    )
    links, metrics = materialize_measured(
        nodes.join(in_degrees, "node", "left").select(
            F.col("node").alias("key"),
            F.when(F.col("sources") == 1, F.col("one")).alias("parent"),
            "sources",
        ),
        rows=F.count("*"),
        edges=F.sum("sources"),
    )
    graph_size = metrics["rows"] + (metrics["edges"] or 0)
    chains = materialize(find_roots(links).select("key", "top", "depth"))
    junctions = links.filter("sources > 1").select(F.col("key").alias("node"))
    junction_edges = skew_join(edges, junctions, ["node"], "left_semi", graph_size)
    contracted_edges = skew_join(
        junction_edges.withColumnRenamed("source", "key"),
        chains,
        ["key"],
        "inner",
        graph_size,
    )
    contracted_edges = materialize(
        contracted_edges.select("top", "node", (F.col("depth") + 1).alias("length"))
    )
    origins = links.filter("sources IS NULL").select(
        F.col("key").alias("top"),
        F.lit(0).alias("distance"),
        F.col("key").alias("origin"),
    )
    distances = origins.union(
        _shortest_paths_to_junctions(origins, contracted_edges, graph_size)
    )
    return skew_join(chains, distances, ["top"], "left", graph_size).select(
        F.col("key").alias("node"),
        (F.col("distance") + F.col("depth")).alias("distance"),
        "origin",
    )


def _shortest_paths_to_junctions(
    origins: DataFrame, edges: DataFrame, graph_size: int
) -> DataFrame:
    """Find weighted shortest paths. Each iteration extends and stores only the improved paths."""
    spark = origins.sparkSession
    output_dir = scratch_dir(spark, "ways")

    def keep_shortest(paths: DataFrame) -> DataFrame:
        shortest_path = F.min(F.struct(*paths.drop("top").columns))
        return (
            paths.groupBy("top").agg(shortest_path.alias("way")).select("top", "way.*")
        )

    known_paths, frontier = origins.limit(0), origins
    for iteration in count():
        candidates = skew_join(
            edges, frontier, ["top"], largest_group=graph_size
        ).select("node", F.col("distance") + F.col("length"), "origin", F.lit(True))
        existing = known_paths.join(
            candidates.select("node"), F.col("top") == F.col("node"), "left_semi"
        )
        # The existing path sorts first on a tie, so only strict improvements enter the frontier.
        paths = keep_shortest(
            existing.withColumn("is_new", F.lit(False)).union(candidates)
        )
        frontier, metrics = materialize_measured(
            paths.filter("is_new").drop("is_new"),
            f"{output_dir}/pass={iteration}",
            gains=F.count("*"),
        )
        known_paths = (
            spark.read.schema(frontier.schema).parquet(output_dir).drop("pass")
        )
        if not metrics["gains"]:
            return keep_shortest(known_paths)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    Edges have ``source``, ``target`` and ``weight``. The random walk follows an edge with
    probability ``damping``; otherwise, or at a dangling node, it teleports to a random node.
    Iterates until the L1 change in scores is within ``tolerance``. ``outflow`` and ``inflow`` are
    a node's total outgoing and incoming edge weights.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    edges = materialize(edges)
    outgoing = edges.select("source", "weight", F.lit(0)).toDF(
        "node", "outflow", "inflow"
    )
    endpoints = outgoing.union(edges.select("target", F.lit(0), "weight")).groupBy(
        "node"
    )
    nodes, node_metrics = materialize_measured(
        endpoints.agg(
            F.sum("outflow").alias("outflow"), F.sum("inflow").alias("inflow")
        ),
        nodes=F.count("*"),
    )
    node_count = max(node_metrics["nodes"], 1)
    transitions = materialize(_build_transitions(edges, nodes, node_count, damping))
    ranks = nodes.select(
        F.struct("node").alias("place"), F.lit(1 / node_count).alias("share")
    )
    metrics = {"change": node_metrics["nodes"], "on_nodes": 1.0}
    while metrics["change"] > tolerance:
        new_ranks = ranks
        for _ in range(_STEPS_PER_PASS):
            new_ranks = (
                skew_join(
                    transitions, new_ranks, ["place"], largest_group=node_count + 1
                )
                .groupBy(F.col("next_place").alias("place"))
                .agg(F.sum(F.col("share") * F.col("chance")).alias("share"))
            )
        previous_ranks = ranks.select("place", F.col("share").alias("earlier"))
        ranks, metrics = materialize_measured(
            new_ranks.join(previous_ranks, "place", "full").fillna(0),
            change=F.sum(F.abs(F.col("share") - F.col("earlier"))),
            on_nodes=F.sum(F.when(F.col("place.node").isNotNull(), F.col("share"))),
        )
    scores = ranks.select(
        "place.node", (F.col("share") / metrics["on_nodes"]).alias("score")
    )
    return scores.join(nodes, "node")


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the transition probabilities (``chance``) from each ``place`` to each ``next_place``.

    Teleports are routed through a virtual null node, so they need two transitions per node instead
    of one per node pair. Dropping that node and renormalising gives the true PageRank scores.
    """
    virtual_node = F.lit(None).cast(nodes.schema["node"].dataType)
    outgoing = edges.withColumnRenamed("source", "node")
    teleport_probability = F.when(F.col("outflow") > 0, 1 - damping).otherwise(1)
    transitions = (
        skew_join(outgoing, nodes, ["node"], largest_group=node_count)
        .select("node", "target", damping * F.col("weight") / F.col("outflow"))
        .union(nodes.select("node", virtual_node, teleport_probability))
        .union(nodes.select(virtual_node, "node", F.lit(1 / node_count)))
        .toDF("node", "target", "chance")
    )
    next_state = F.struct(F.col("target").alias("node"))
    return transitions.select(
        F.struct("node").alias("place"), next_state.alias("next_place"), "chance"
    )
