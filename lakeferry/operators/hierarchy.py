"""Traversals of parent-child tables in which each ``key`` references one ``parent``.

Pointer jumping doubles the distance covered per iteration, so a depth of a million takes about
twenty iterations. Keys must be unique. Parent references may be null, dangling or cyclic, and
there is no depth limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.joins import skew_join
from lakeferry.operators.running import with_running_aggregates
from lakeferry.plans.scratch import materialize_measured


def find_roots(links: DataFrame, with_path: bool = False) -> DataFrame:
    """Return the root (``top``), ``depth`` and ``orphaned`` flag for each ``key``.

    A root is a row whose parent is null or matches no key; the latter marks its whole tree as
    orphaned. ``path`` lists the keys from the root down. For rows in or below a cycle, all columns
    except the key are null.
    """
    initial_path = F.array("key") if with_path else F.slice(F.array("key"), 1, 0)
    pending = links.select(
        "key",
        F.col("parent").alias("next"),
        F.col("key").alias("top"),
        F.lit(0).alias("depth"),
        initial_path.alias("path"),
        F.lit(False).alias("orphaned"),
    )
    resolved = pending.filter("next IS NULL")
    pending = pending.filter("next IS NOT NULL")
    pending_count = pending.count()
    while pending_count:
        ancestors = resolved.union(pending).select(
            F.col("key").alias("next"), F.struct("*").alias("up")
        )
        updated = skew_join(pending, ancestors, ["next"], "left", pending_count).select(
            "key",
            "up.next",
            F.coalesce("up.top", "top").alias("top"),
            (F.col("depth") + F.coalesce(F.col("up.depth") + 1, F.lit(0))).alias(
                "depth"
            ),
            F.coalesce(F.concat("up.path", "path"), "path").alias("path"),
            F.coalesce("up.orphaned", F.lit(True)).alias("orphaned"),
        )
        updated, metrics = materialize_measured(updated, walking=F.count("next"))
        # The row nearest a root always resolves, so if none did, the rest are in or below cycles.
        if metrics["walking"] == pending_count:
            break
        resolved = resolved.union(updated.filter("next IS NULL"))
        pending = updated.filter("next IS NOT NULL")
        pending_count = metrics["walking"]
    result = resolved.drop("next").unionByName(
        pending.select("key"), allowMissingColumns=True
    )
    return result if with_path else result.drop("path")


def ancestor_pairs(links: DataFrame) -> DataFrame:
    """Return the transitive closure as ``ancestor``/``descendant`` pairs, including self-pairs.

    ``distance`` is the length of the shortest path between them. ``weight`` is the product of
    ``factor`` over the rows from the descendant up to, but not including, the ancestor.
    """
    keys = links.select(F.col("key").alias("ancestor"))
    self_pairs = keys.withColumns(
        {"descendant": F.col("ancestor"), "distance": F.lit(0), "weight": F.lit(1)}
    )
    direct_pairs = links.filter("key != parent").select(
        F.col("parent").alias("ancestor"),
        F.col("key").alias("descendant"),
        F.lit(1).alias("distance"),
        F.col("factor").alias("weight"),
    )
    new_pairs, metrics = materialize_measured(
        skew_join(direct_pairs, keys, ["ancestor"], "left_semi"), farthest=F.count("*")
    )
    pairs, max_distance = new_pairs, 1
    while metrics["farthest"]:
        ancestors = pairs.select(
            F.col("descendant").alias("ancestor"), F.struct("*").alias("up")
        )
        frontier = new_pairs.filter(F.col("distance") == max_distance)
        candidates = skew_join(
            frontier, ancestors, ["ancestor"], largest_group=metrics["farthest"]
        ).select(
            "up.ancestor",
            "descendant",
            (F.col("distance") + F.col("up.distance")).alias("distance"),
            (F.col("weight") * F.col("up.weight")).alias("weight"),
        )
        unseen_pairs = candidates.filter("ancestor != descendant").join(
            pairs, ["ancestor", "descendant"], "left_anti"
        )
        max_distance *= 2
        new_pairs, metrics = materialize_measured(
            unseen_pairs, farthest=F.count_if(F.col("distance") == max_distance)
        )
        pairs = pairs.union(new_pairs)
    return self_pairs.union(pairs)


def subtree_totals(links: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures over each ``key`` and its descendants, and compute the subtree ``height``.

    Each row counts once, even in cycles, and ``height`` is the distance to the deepest descendant.
    Partial sums are propagated upward, so the cost scales with the number of rows rather than the
    number of ancestor-descendant pairs. Measures must not be null.
    """
    nodes = links.select("key", "parent", F.lit(0).alias("height"), *measures)
    totals = nodes.withColumn("next", F.col("parent"))
    row_count = None
    updated_count = None
    stride = 1
    while updated_count != 0:
        totals, metrics = materialize_measured(
            _propagate_totals_up(totals, measures, stride, row_count),
            rows=F.count("*"),
            receivers=F.count_if("received"),
        )
        # Fewer rows are updated each time the stride doubles, until only cycles remain.
        if metrics["receivers"] == updated_count:
            resolved = totals.filter("NOT received")
            cycle_nodes = nodes.join(totals.filter("received"), "key", "left_semi")
            resolved_cycles = _cycle_totals(
                cycle_nodes, resolved, measures, metrics["rows"]
            )
            return resolved.select("key", "height", *measures).unionByName(
                resolved_cycles
            )
        row_count = metrics["rows"]
        updated_count = metrics["receivers"]
        stride = stride * 2
    return totals.select("key", "height", *measures)


def _propagate_totals_up(
    totals: DataFrame, measures: Sequence[str], stride: int, row_count: int | None
) -> DataFrame:
    """Extend totals covering ``stride`` levels to cover twice as many."""
    descendant_totals = _aggregate_totals(
        totals.filter("next IS NOT NULL"), "next", F.lit(stride), measures
    )
    descendant_totals = descendant_totals.select(
        "key", F.struct("height", *measures).alias("below")
    )
    ancestors = totals.select(
        F.col("key").alias("next"), F.col("next").alias("after_next")
    )
    joined = skew_join(
        totals.join(descendant_totals, "key", "left"),
        ancestors,
        ["next"],
        "left",
        row_count,
    )
    types = dict(totals.dtypes)
    return joined.select(
        "key",
        "parent",
        F.coalesce("below.height", "height").alias("height"),
        *(
            F.coalesce(F.col(name) + F.col("below")[name], name)
            .cast(types[name])
            .alias(name)
            for name in measures
        ),
        F.col("after_next").alias("next"),
        F.col("below").isNotNull().alias("received"),
    )


def _cycle_totals(
    cycle_nodes: DataFrame, resolved: DataFrame, measures: Sequence[str], row_count: int
) -> DataFrame:
    """Compute each cycle node's totals over its entire cycle and all attached subtrees."""
    child_totals = _aggregate_totals(resolved, "parent", F.lit(1), measures)
    subtrees = _aggregate_totals(
        cycle_nodes.drop("parent").unionByName(child_totals), "key", F.lit(0), measures
    )
    with_positions = subtrees.join(_cycle_positions(cycle_nodes), "key")
    cycle_totals = _aggregate_totals(
        with_positions, "leader", F.col("place"), measures
    ).withColumnRenamed("key", "leader")
    aggregates = {"nearer": (F.max, F.col("height") + F.col("place"))}
    with_running_max = with_running_aggregates(
        with_positions.drop(*measures), ["leader"], ["place"], aggregates
    )
    lengths = with_positions.groupBy("leader").agg(
        F.count("*").cast("int").alias("length")
    )
    joined = skew_join(
        with_running_max.drop("height"),
        cycle_totals.join(lengths, "leader"),
        ["leader"],
        largest_group=row_count,
    )
    # Subtrees attached closer to the leader than a node must wrap around the cycle to reach it.
    height = F.greatest("height", F.col("nearer") + F.col("length")) - F.col("place")
    return joined.select("key", height.alias("height"), *measures)


def _cycle_positions(cycle_nodes: DataFrame) -> DataFrame:
    """Return each cycle's minimum key (``leader``) and every node's distance to it (``place``)."""
    initial_min = F.struct(F.col("key").alias("leader"), F.lit(0).alias("place"))
    positions = cycle_nodes.select(
        "key", F.col("parent").alias("next"), initial_min.alias("least")
    )
    stride = 1
    while True:
        ancestors = positions.select(
            F.col("key").alias("next"), F.struct("*").alias("up")
        )
        candidate_min = F.col("up.least").withField(
            "place", F.col("up.least.place") + stride
        )
        positions, metrics = materialize_measured(
            positions.join(ancestors, "next").select(
                "key", "up.next", F.least("least", candidate_min).alias("least")
            ),
            found=F.count_if(F.col("least.place") >= stride),
        )
        if not metrics["found"]:
            return positions.select("key", "least.*")
        stride *= 2


def _aggregate_totals(
    totals: DataFrame, group_key: str, distance: Column, measures: Sequence[str]
) -> DataFrame:
    types = dict(totals.dtypes)
    return totals.groupBy(F.col(group_key).alias("key")).agg(
        F.max(F.col("height") + distance).alias("height"),
        *(F.sum(name).cast(types[name]).alias(name) for name in measures),
    )
