"""Tests for the graph operators against plain Python reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from flowgauge.operators import graphs
from flowgauge.operators.frames import create_local_df
from flowgauge.sources.scratch import ScratchFolder
from tests.support import rows_of

CHAIN_DEPTH = 1500


def named(prefix, pairs):
    """Convert integer pairs to edges whose node names sort independently of the topology."""

    def node_name(node_id):
        return f"{random.Random(node_id).randrange(100)}{prefix}{node_id}"

    return [(node_name(node), node_name(target)) for node, target in pairs]


CHAIN_EDGES = named("chain", [(n + 1, n) for n in range(CHAIN_DEPTH)])
HUB_EDGES = named("hub", [(n, 0) for n in range(1, 800)])
CYCLIC_EDGES = named(
    "loop", [(0, 0), (1, 0), *((n, n + 1) for n in range(2, 40)), (40, 25)]
)


def make_random_edges(n_nodes, n_edges):
    randrange = random.Random(n_nodes).randrange
    return named(
        "any", {(randrange(n_nodes), randrange(n_nodes)) for _ in range(n_edges)}
    )


def ladder(length):
    return named("ladder", [(n + gap, n) for n in range(length) for gap in (1, 2)])


def make_edges_df(spark, edges):
    return create_local_df(spark, edges, "node string, target string")


@pytest.fixture
def writes(monkeypatch):
    """Record one entry for each materialized intermediate result."""
    calls, original_keep = [], ScratchFolder.keep
    monkeypatch.setattr(
        ScratchFolder, "keep", lambda *args: calls.append(1) or original_keep(*args)
    )
    return calls


def reference_roots(parents):
    for start in parents:
        node, seen = start, set()
        while node in parents and node not in seen:
            seen.add(node)
            node = parents[node]
        yield (start, None, None) if node in parents else (start, node, len(seen))


def reference_longest_paths(edges):
    targets = defaultdict(set)
    for node, target in edges:
        targets[node].add(target)
    best = {target: (0, target) for _, target in edges if target not in targets}
    while ready := [n for n in targets if n not in best and targets[n] <= best.keys()]:
        for node in ready:
            best[node] = min(
                (best[target][0] - 1, best[target][1]) for target in targets[node]
            )
    return sorted(
        (node, -best[node][0], best[node][1]) for node in targets if node in best
    )


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for edge in edges:
        small, large = sorted((components[node] for node in edge), key=len)
        large |= small
        components.update(dict.fromkeys(small, large))
    return {frozenset(component) for component in components.values()}


def test_find_roots_matches_reference_in_logarithmic_iterations(spark, writes):
    parents = dict(CHAIN_EDGES + HUB_EDGES + CYCLIC_EDGES + make_random_edges(300, 500))
    roots = graphs.find_roots(make_edges_df(spark, list(parents.items())))
    assert rows_of(roots) == sorted(reference_roots(parents))
    assert len(writes) <= CHAIN_DEPTH.bit_length() + 2


def test_longest_paths_match_reference_in_logarithmic_iterations(spark, writes):
    fan_out_edges = named("wide", [(0, n) for n in range(1, 900)])
    edges = (
        CHAIN_EDGES
        + HUB_EDGES
        + CYCLIC_EDGES
        + fan_out_edges
        + make_random_edges(300, 380)
        + ladder(60)
    )
    edges += [
        ("above", fan_out_edges[0][0]),
        ("torn", CYCLIC_EDGES[1][0]),
        ("torn", CHAIN_EDGES[9][0]),
    ]
    assert rows_of(
        graphs.find_longest_paths(make_edges_df(spark, edges))
    ) == reference_longest_paths(edges)
    assert len(writes) <= CHAIN_DEPTH.bit_length() + 3


def test_longest_paths_match_reference_with_minimal_shortcut_budget(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MIN_SHORTCUT_BUDGET", 1)
    monkeypatch.setattr(graphs, "SHORTCUTS_PER_LINK", 1)
    dense_edges = named(
        "dense", [(high, low) for high in range(9) for low in range(high)]
    )
    edges = dense_edges + ladder(12) + CYCLIC_EDGES[:2]
    assert rows_of(
        graphs.find_longest_paths(make_edges_df(spark, edges))
    ) == reference_longest_paths(edges)


def test_longest_paths_bound_iterations_and_intermediate_size_on_dense_chains(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "MIN_SHORTCUT_BUDGET", 1)
    row_counts, original_keep = [], ScratchFolder.keep

    def keep_and_count(*args):
        materialized_df = original_keep(*args)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(ScratchFolder, "keep", keep_and_count)
    banded_edges = named("band", [(n + gap, n) for n in range(48) for gap in (1, 2, 3)])
    layered_edges = named(
        "layer", [(n + 3, n - n % 3 + k) for n in range(3 * 48) for k in range(3)]
    )
    cyclic_edges = named(
        "knot", [(0, 1), (0, 2), (1, 2), (2, 1), (1, 3), (2, 3), (4, 4), (4, 5), (6, 4)]
    )
    edges = banded_edges + layered_edges + cyclic_edges + HUB_EDGES
    assert rows_of(
        graphs.find_longest_paths(make_edges_df(spark, edges))
    ) == reference_longest_paths(edges)
    assert len(row_counts) <= 8
    assert max(row_counts[2:]) < len(HUB_EDGES)


def test_connected_components_match_reference_in_logarithmic_iterations(spark, writes):
    edges = (
        CHAIN_EDGES
        + HUB_EDGES
        + CYCLIC_EDGES
        + make_random_edges(400, 300)
        + CHAIN_EDGES[:5]
        + [("alone", "alone")]
    )
    members = defaultdict(list)
    for node, component in graphs.connected_components(
        make_edges_df(spark, edges)
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )
    assert len(writes) <= 2 * CHAIN_DEPTH.bit_length()
