"""Graph algorithms implemented with joins. Edges are ``(source, target)`` rows.

Each iteration is checkpointed to shared storage, which truncates lineage and lets a job recover from executor loss.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import union_all
from watchloom.operators.groups import Groups, map_whole_groups
from watchloom.operators.joins import with_key_in
from watchloom.session import materialize

# Hops to traverse between checkpoints, since a checkpoint costs more than a hop.
HOPS_PER_PASS = 3


def _extend_paths(paths: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """Return ``(source, target, hops)`` paths plus extensions of up to ``max_hops`` edges, keeping the minimum hops."""
    next_edges = edges.selectExpr("source AS _via", "target")
    layers = [paths]
    for _ in range(max_hops):
        extended_paths = (
            layers[-1]
            .selectExpr("source", "target AS _via", "hops + 1 AS hops")
            .distinct()
            .join(next_edges, "_via")
        )
        layers.append(extended_paths.filter("source != target").drop("_via"))
    return (
        union_all(layers).groupBy("source", "target").agg(F.min("hops").alias("hops"))
    )


def find_reachable_nodes(
    edges: DataFrame, sources: DataFrame, max_hops: int
) -> DataFrame:
    """Return ``(source, target, hops)`` for all other nodes within ``max_hops`` of each source.

    ``sources`` must have a single column.
    """
    source_edges = with_key_in(
        edges.filter("source != target"), sources.toDF("source"), "source"
    )
    return _extend_paths(source_edges.withColumn("hops", F.lit(1)), edges, max_hops - 1)


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(source, target, hops)`` for every reachable pair of distinct nodes, using breadth-first search."""
    edges = materialize(edges.filter("source != target").distinct())
    path_dfs = [edges.withColumn("hops", F.lit(1))]
    hops = 1
    while not (frontier := path_dfs[-1].filter(F.col("hops") == hops)).isEmpty():
        new_paths = _extend_paths(frontier, edges, HOPS_PER_PASS).join(
            union_all(path_dfs), ["source", "target"], "left_anti"
        )
        path_dfs.append(materialize(new_paths))
        hops += HOPS_PER_PASS
    return union_all(path_dfs)


def resolve_forest_roots(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Resolve ``(node, parent)`` links to their root (``top``), returning ``(scope, node, top, depth, descendants)``.

    A parent must be null or a node in the same scope. Nodes in or below a cycle are dropped. Pointer jumping doubles
    the stride each iteration, so a million-node chain takes twenty iterations and no tree has to fit in one task.
    """
    state = materialize(
        nodes.selectExpr(
            *scope,
            "node",
            "parent AS up",
            "IF(parent IS NULL, node, NULL) AS top",
            "IF(parent IS NULL, 0, NULL) AS depth",
            "1L AS size",
        )
    )
    stride = 1
    # More nodes can only be resolved if the previous iteration reached its maximum possible depth.
    while not state.filter(f"depth = {stride - 1}").isEmpty():
        ancestors = state.selectExpr(
            *scope, "node AS up", "up AS _up", "top AS _top", "depth AS _depth"
        )
        unresolved = state.filter("up IS NOT NULL")
        descendant_counts = unresolved.groupBy(*scope, F.col("up").alias("node")).agg(
            F.sum("size").alias("_size")
        )
        next_state = (
            union_all(
                [unresolved.join(ancestors, [*scope, "up"]), state.filter("up IS NULL")]
            )
            .join(descendant_counts, [*scope, "node"], "left")
            .selectExpr(
                *scope,
                "node",
                "_up AS up",
                "coalesce(top, _top) AS top",
                f"coalesce(depth, _depth + {stride}) AS depth",
                "size + coalesce(_size, 0) AS size",
            )
        )
        state = materialize(next_state)
        stride = 2 * stride
    return state.filter("top IS NOT NULL").selectExpr(
        *scope, "node", "top", "depth", "size - 1 AS descendants"
    )


def resolve_forest_roots_local(
    parent: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's root index, depth and descendant count, like :func:`resolve_forest_roots` but in memory.

    An index of -1 means no parent or no root.
    """
    pointer = parent.copy()
    root = np.where(pointer < 0, np.arange(len(pointer)), -1)
    depth = np.zeros(len(pointer), np.int64)
    subtree_size = np.ones(len(pointer), np.int64)
    for iteration in range(len(pointer).bit_length()):
        unresolved = np.flatnonzero(pointer >= 0)
        ancestors = pointer[unresolved]
        root[unresolved], depth[unresolved], pointer[unresolved] = (
            root[ancestors],
            depth[ancestors] + 2**iteration,
            pointer[ancestors],
        )
        np.add.at(subtree_size, ancestors, subtree_size[unresolved])
    return root, depth, subtree_size - 1


def connected_components(edges: DataFrame, scope: str) -> DataFrame:
    """Return ``(scope, node, component)`` for every endpoint, identifying each component by its minimum node."""
    schema = edges.selectExpr(
        scope, "source AS node", "source AS component"
    ).schema.toDDL()

    def label_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.MultiIndex.from_arrays(
            [
                np.tile(chunk[scope], 2),
                np.concatenate([chunk["source"], chunk["target"]]),
            ]
        )
        codes, nodes = endpoints.factorize(sort=True)
        source, target = np.split(codes, 2)
        label = np.arange(len(nodes))
        while (label[source] != label[target]).any():
            np.minimum.at(
                label,
                np.maximum(label[source], label[target]),
                np.minimum(label[source], label[target]),
            )
            while (label != label[label]).any():
                label = label[label]
        node_ids = nodes.get_level_values(1)
        return pd.DataFrame(
            {
                scope: nodes.get_level_values(0),
                "node": node_ids,
                "component": node_ids[label],
            }
        )

    labelled = Groups.of(edges, [scope]).map(
        lambda df: map_whole_groups(df, [scope], label_chunk, schema),
        lambda df: _merge_components(df, scope),
    )
    return labelled.rows()


def _merge_components(edges: DataFrame, scope: str) -> DataFrame:
    """Label components by repeatedly linking nodes to their minimum neighbour and contracting each tree to its root."""
    symmetric_edges = edges.select(scope, "source", "target").union(
        edges.select(scope, "target", "source")
    )
    labels = symmetric_edges.selectExpr(
        scope, "source AS node", "source AS component"
    ).distinct()

    def replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
        joined = df.join(
            roots.selectExpr(scope, f"node AS {column}", "top"), [scope, column], "left"
        )
        return joined.withColumn(column, F.coalesce("top", column)).drop("top")

    while True:
        symmetric_edges = materialize(
            symmetric_edges.filter("source != target").distinct()
        )
        if symmetric_edges.isEmpty():
            return labels
        min_neighbours = symmetric_edges.groupBy(
            scope, F.col("source").alias("node")
        ).agg(F.min("target").alias("_lowest"))
        roots = resolve_forest_roots(
            min_neighbours.withColumn(
                "parent", F.expr("IF(_lowest < node, _lowest, NULL)")
            ),
            [scope],
        )
        labels = materialize(replace_with_root(labels, "component", roots))
        symmetric_edges = replace_with_root(
            replace_with_root(symmetric_edges, "source", roots), "target", roots
        )
