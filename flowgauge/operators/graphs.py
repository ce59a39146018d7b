"""Roots, longest paths and connected components of link graphs of any depth.

All three algorithms shorten paths by a factor in each iteration, instead of traversing one link at
a time, and run until convergence. Each iteration is checkpointed to the shared folder, which keeps
query plans small and lets a job survive executor loss. High-degree nodes only go through partial
aggregates and joins that Spark can split.

Links are rows with non-null ``node`` and ``target`` columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flowgauge.operators.frames import union_all
from flowgauge.operators.joins import prepare_for_skew_join
from flowgauge.sources.scratch import ScratchFolder, materialize, new_scratch_path

# Shortcut budget for one iteration of ``find_longest_paths``: per link, and the overall minimum.
SHORTCUTS_PER_LINK = 32
MIN_SHORTCUT_BUDGET = 1_000_000


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, given at most one link per node.

    Both are null for a node whose chain leads into a cycle. Uses pointer jumping: each iteration
    points a node at its target's target. The unrooted node nearest a root always reaches it, so
    once an iteration roots no node, only cycles and the chains leading into them remain.
    """
    scratch = ScratchFolder(parents.sparkSession)
    initial_cols = {"depth": lit(1).cast("long"), "is_rooted": lit(False)}
    pending_df = scratch.keep(parents.select("node", "target")).withColumns(
        initial_cols
    )
    rooted_dfs: list[DataFrame] = []
    while not rooted_dfs or not rooted_dfs[-1].isEmpty():
        next_hop_df = _rename_as_next_hop(union_all([pending_df, *rooted_dfs]))
        jumped_df = scratch.keep(
            pending_df.join(next_hop_df, "target", "left").select(
                "node",
                coalesce("next_target", "target").alias("target"),
                (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
                coalesce("next_is_rooted", lit(True)).alias("is_rooted"),
            )
        )
        rooted_dfs.append(jumped_df.where("is_rooted"))
        pending_df = jumped_df.where(~col("is_rooted"))
    roots_df = union_all(rooted_dfs).select(
        "node", col("target").alias("root"), "depth"
    )
    return union_all([roots_df, pending_df.select("node")])


def find_longest_paths(links: DataFrame) -> DataFrame:
    """Return the ``length`` and ``end`` of each ``node``'s longest path.

    Ties go to the smallest ``end``, and nodes that can reach a cycle are omitted. Each node tracks
    its best complete path so far and one open path per unexpanded target. A node with no open
    paths is resolved: it is written to the result, propagates its best path to the nodes that
    depend on it, and leaves the frontier. The unresolved node nearest a sink always resolves, so
    once an iteration resolves none, the remaining nodes all lead into cycles.
    """
    spark = links.sparkSession
    scratch = ScratchFolder(spark)
    results_path = new_scratch_path(spark)
    initial_cols = {"length": lit(1).cast("long"), "is_open": lit(True)}
    paths = links.select("node", "target").withColumns(initial_cols)
    n_links = paths.count()
    budget = max(SHORTCUTS_PER_LINK * n_links, MIN_SHORTCUT_BUDGET)
    paths = scratch.keep(
        _prune_transitive_edges(paths, fan_out=budget // max(n_links, 1))
    )
    prev_node_count = None
    frontier = _FrontierStats.of(paths)
    while True:
        pending_df = prepare_for_skew_join(_count_open_paths(paths))
        resolved_df = paths.where(~col("is_open")).join(pending_df, "node", "left_anti")
        result_df = resolved_df.select("node", "length", col("target").alias("end"))
        result_df.write.parquet(results_path, mode="append")
        if frontier.nodes in (0, prev_node_count):
            return spark.read.schema(result_df.schema).parquet(results_path)
        prev_scratch = scratch
        scratch = ScratchFolder(spark)
        with prev_scratch:
            unresolved_df = _propagate_resolved_paths(
                paths.join(pending_df, "node", "left_semi"), resolved_df
            )
            fan_out = max(budget // frontier.paths, 1)
            next_paths = (
                unresolved_df
                if frontier.widest <= fan_out
                else _limit_fan_out(unresolved_df, fan_out)
            )
            paths = scratch.keep(
                _extend_paths(unresolved_df, next_paths, longest=n_links)
            )
        prev_node_count = frontier.nodes
        frontier = _FrontierStats.of(paths)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked ``node`` with its ``component``, identified by one of its members.

    Each iteration merges every node into the node with the smallest hash within two hops, which
    contracts a chain to a third of its length and a star to a single node. Labels are then
    propagated back from the last iteration.
    """
    with ScratchFolder(links.sparkSession) as scratch:
        *contractions, components = _iter_contractions(links, scratch)
        for labels in reversed(contractions):
            joined_df = labels.join(
                components.toDF("component", "later"), "component", "left"
            )
            components = joined_df.select(
                "node", coalesce("later", "component").alias("component")
            )
        return materialize(components)


def _rename_as_next_hop(paths: DataFrame) -> DataFrame:
    """Rename columns so that a join on ``target`` matches a path to its continuations."""
    return paths.toDF(
        *("target" if name == "node" else f"next_{name}" for name in paths.columns)
    )


def _count_open_paths(paths: DataFrame) -> DataFrame:
    return paths.where("is_open").groupBy("node").agg(F.count("*").alias("width"))


class _FrontierStats(NamedTuple):
    """Number of nodes with open paths, total open paths, and maximum open paths per node."""

    nodes: int
    paths: int
    widest: int

    @classmethod
    def of(cls, paths: DataFrame) -> _FrontierStats:
        return cls(
            *_count_open_paths(paths)
            .agg(F.count("*"), F.sum("width"), F.max("width"))
            .first()
        )


def _prune_transitive_edges(links: DataFrame, fan_out: int) -> DataFrame:
    """Drop some links that cannot be on a longest path because a two-hop alternative exists.

    A link is dropped only if the alternative's first link is kept, which preserves cycles.
    Alternatives through nodes with more than ``fan_out`` links are not considered.
    """
    low_degree_df = links.join(
        prepare_for_skew_join(_count_open_paths(links).where(col("width") <= fan_out)),
        "node",
    )
    first_hop_df = links.select("node", "target")
    second_hop_df = low_degree_df.select("node", "target")
    two_hop_df = (
        first_hop_df.toDF("node", "via")
        .join(second_hop_df.toDF("via", "target"), "via")
        .join(links, ["node", "target"], "left_semi")
    )
    candidates_df = two_hop_df.select("node", col("target").alias("via"))
    prunable_df = two_hop_df.join(candidates_df, ["node", "via"], "left_anti")
    return links.join(prunable_df, ["node", "target"], "left_anti")


def _propagate_resolved_paths(paths: DataFrame, resolved_df: DataFrame) -> DataFrame:
    """Complete each open path that targets a resolved node with that node's best path."""
    next_hop_df = _rename_as_next_hop(resolved_df).withColumn("is_open", lit(True))
    return paths.join(next_hop_df, ["target", "is_open"], "left").select(
        "node",
        coalesce("next_target", "target").alias("target"),
        (col("length") + zeroifnull("next_length")).alias("length"),
        coalesce("next_is_open", "is_open").alias("is_open"),
    )


def _limit_fan_out(paths: DataFrame, fan_out: int) -> DataFrame:
    """Replace a node's paths with a zero-length self-loop if more than ``fan_out`` are open.

    Expanding such a node would multiply the rows, so paths to it are deferred until it has fewer.
    """
    high_degree_df = (
        _count_open_paths(paths).where(col("width") > fan_out).select("node")
    )
    self_loop = {"target": col("node"), "length": lit(0), "is_open": lit(True)}
    return union_all(
        [
            paths.join(prepare_for_skew_join(high_degree_df), "node", "left_anti"),
            high_degree_df.withColumns(self_loop),
        ]
    )


def _extend_paths(paths: DataFrame, next_paths: DataFrame, longest: int) -> DataFrame:
    """Extend every open path with the ``next_paths`` of its target, and keep the best.

    Lengths are capped at ``longest``, which only cycles can exceed.
    """
    length = col("length") + coalesce("next_length", lit(0))
    extended_df = (
        paths.where("is_open")
        .join(_rename_as_next_hop(next_paths), "target", "left")
        .select(
            "node",
            coalesce("next_target", "target").alias("target"),
            least(length, lit(longest)).alias("length"),
            coalesce("next_is_open", lit(False)).alias("is_open"),
        )
    )
    best_path = min_by(struct("target", "length"), struct(-col("length"), "target"))
    return (
        union_all([extended_df, paths.where(~col("is_open"))])
        .groupBy("node", "is_open", when(col("is_open"), col("target")))
        .agg(best_path.alias("best"))
        .select("node", "best.*", "is_open")
    )


def _iter_contractions(links: DataFrame, scratch: ScratchFolder) -> Iterator[DataFrame]:
    """Yield each iteration's ``node`` to ``component`` mapping for nodes that still have a link."""
    remaining_df = scratch.keep(_to_undirected(links))
    for iteration in count():
        labels = scratch.keep(_find_min_hash_neighbours(remaining_df, seed=iteration))
        yield labels
        for endpoint in ("node", "target"):
            labelled_df = remaining_df.join(
                labels.toDF(endpoint, "component"), endpoint
            )
            remaining_df = labelled_df.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        remaining_df = scratch.keep(
            _to_undirected(remaining_df.where(col("node") != col("target")))
        )
        if remaining_df.isEmpty():
            return


def _to_undirected(links: DataFrame) -> DataFrame:
    endpoints = least("node", "target").alias("node"), greatest("node", "target").alias(
        "target"
    )
    return links.select(*endpoints).distinct()


def _find_min_hash_neighbours(links: DataFrame, seed: int) -> DataFrame:
    """Set each ``node``'s ``component`` to the node with the smallest hash within two hops."""
    bidirectional_df = links.union(links.select("target", "node"))
    endpoints = map(col, ("node", "target"))
    hashes = [
        struct(xxhash64(endpoint, lit(seed)), endpoint.alias("key"))
        for endpoint in endpoints
    ]
    one_hop_df = bidirectional_df.groupBy("target").agg(
        F.min(least(*hashes)).alias("lot")
    )
    two_hop_df = bidirectional_df.join(prepare_for_skew_join(one_hop_df), "target")
    return two_hop_df.groupBy("node").agg(F.min("lot")["key"].alias("component"))
