"""Test hierarchy and graph operators against Python reference implementations."""

import random

import numpy as np
import pytest

from lakeferry.operators.graph import (
    group_by_shared_tags,
    find_nearest_origins,
    page_rank,
)
from lakeferry.operators.hierarchy import ancestor_pairs, subtree_totals, find_roots
from lakeferry.trips.queries import trip_zone_flow_rank
from tests.building import table
from tests.comparing import query_duckdb, assert_rows_equal, collect_rows

# Covers a deep chain, a high fan-out node, an orphan, a self-loop, and a cycle with descendants.
PARENTS = {
    0: None,
    **{key: key - 1 for key in range(1, 18)},
    **dict.fromkeys(range(20, 40), 2),
    **{50: 999, 51: 50, 60: 60, 61: 60},
    **{70: 71, 71: 72, 72: 73, 73: 74, 74: 70, 75: 72, 76: 75, 77: 76},
}


def get_ancestor_path(key):
    path = []
    while key in PARENTS and key not in path:
        path.append(key)
        key = PARENTS[key]
    return path


def compute_reference_pagerank(edges):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - transitions.T, np.full(len(nodes), 0.15 / len(nodes))
    )
    return dict(zip(nodes, scores, strict=True))


@pytest.fixture
def links(spark, as_if_large):
    rows = [(key, parent, -1 if key % 2 else 1, key) for key, parent in PARENTS.items()]
    return table(spark, "key bigint, parent bigint, factor int, amount bigint", rows)


def test_find_roots_resolves_roots_and_returns_null_for_cycles(links):
    expected = []
    for key in PARENTS:
        path = get_ancestor_path(key)
        next_parent = PARENTS[path[-1]]
        root_info = (path[-1], len(path) - 1, path[::-1], next_parent is not None)
        expected.append((key, *([None] * 4 if next_parent in PARENTS else root_info)))
    assert_rows_equal(find_roots(links, with_path=True), expected)


def test_ancestor_pairs_returns_each_ancestor_once_with_sign(links):
    expected = [
        (
            ancestor,
            key,
            distance,
            (-1) ** sum(node % 2 for node in get_ancestor_path(key)[:distance]),
        )
        for key in PARENTS
        for distance, ancestor in enumerate(get_ancestor_path(key))
    ]
    assert_rows_equal(ancestor_pairs(links), expected)


def test_subtree_totals_counts_each_row_once_with_cycles(links):
    expected = []
    for key in PARENTS:
        descendant_depths = {
            node: get_ancestor_path(node).index(key)
            for node in PARENTS
            if key in get_ancestor_path(node)
        }
        expected.append((key, max(descendant_depths.values()), sum(descendant_depths)))
    assert_rows_equal(subtree_totals(links, ["amount"]), expected)


def test_subtree_totals_handles_large_cycle_without_transitive_closure(spark):
    size = 30_000
    cycle_df = spark.range(size).selectExpr(
        "id AS key", f"(id + 7) % {size} AS parent", "1L AS amount"
    )
    assert_rows_equal(
        subtree_totals(cycle_df, ["amount"]).drop("key").distinct(), [(size - 1, size)]
    )


def test_group_by_shared_tags_finds_connected_components(spark, as_if_large):
    chain = random.Random(4).sample(range(100, 130), 30)
    tags = [
        (node, f"link{index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    tags += [(node, "popular") for node in range(5, 40)] + [
        (1, None),
        (2, None),
        (3, "own"),
    ] * 2
    expected = [(node, 100) for node in range(101, 130)] + [
        (node, 5) for node in range(6, 40)
    ]
    assert_rows_equal(
        group_by_shared_tags(table(spark, "node int, tag string", tags)), expected
    )


def test_find_nearest_origins_matches_breadth_first_search(spark, as_if_large):
    rng, nodes = random.Random(5), range(45)
    edges = {(node - 1, node) for node in range(4, 20)} | {
        (40, 41),
        (41, 40),
        (41, 42),
        (42, 25),
    }
    edges |= {tuple(rng.sample(range(15, 40), 2)) for _ in range(30)} | {
        (1, 43),
        (0, 43),
    }
    visited = {}
    frontier = {node: node for node in set(nodes) - {target for _, target in edges}}
    for distance in nodes:
        visited |= {node: (distance, origin) for node, origin in frontier.items()}
        candidates = [
            (frontier[src], dst)
            for src, dst in edges
            if src in frontier and dst not in visited
        ]
        frontier = {node: origin for origin, node in sorted(candidates, reverse=True)}
    result_df = find_nearest_origins(
        table(spark, "node int", zip(nodes)),
        table(spark, "source int, node int", edges),
    )
    assert_rows_equal(
        result_df, [(node, *visited.get(node, (None, None))) for node in nodes]
    )


def test_page_rank_handles_dangling_and_source_nodes(spark):
    edges = [
        ("a", "b", 3),
        ("a", "a", 1),
        ("b", "c", 1),
        ("b", "a", 1),
        ("start", "a", 2),
    ]
    ranked_df = page_rank(
        table(spark, "source string, target string, weight bigint", edges)
    )
    assert dict(collect_rows(ranked_df.select("node", "score"))) == pytest.approx(
        compute_reference_pagerank(edges)
    )
    expected_flows = [("a", 4, 4), ("b", 2, 3), ("c", 0, 1), ("start", 2, 0)]
    assert_rows_equal(ranked_df.drop("score"), expected_flows)


def test_zone_scores_match_reference_pagerank(spark, medium_tables):
    edges = query_duckdb(
        medium_tables,
        """SELECT pulocationid, dolocationid, count(*) FROM taxi_trips
           WHERE pulocationid <> '' AND dolocationid <> '' GROUP BY ALL""",
    )
    scores_df = trip_zone_flow_rank(spark, medium_tables).select("locationid", "score")
    assert dict(collect_rows(scores_df)) == pytest.approx(
        compute_reference_pagerank(edges), rel=1e-8
    )
