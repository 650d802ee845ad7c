"""Connected components, computed over a distributed edge table or locally within a task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.lookup import lookup
from starcast.storage.scratch import write_scratch_table


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return `node, component` for an edge list with two id columns.

    `component` is the smallest id reachable from the node; that root node has no row of its own.
    In each iteration, every node takes its smallest neighbour as its parent, shortcuts to its
    grandparent, and moves its other edges to its parent (Liu and Tarjan, 2019). Path lengths halve
    with each iteration, and high-degree nodes are only ever aggregated or looked up.
    """
    edges_df = _materialize_edges(pairs_df, *map(F.col, pairs_df.columns))
    while not (
        unconverged_df := write_scratch_table(
            _find_unconverged_nodes(edges_df), "parents"
        )
    ).isEmpty():
        with_parents_df = lookup(
            edges_df.withColumn("edge", F.xxhash64("high", "low")),
            (unconverged_df.toDF("high", "high_parent"), ["high"]),
            (unconverged_df.toDF("low", "low_parent"), ["low"]),
            row_id="edge",
        )
        is_non_parent_edge = F.col("high_parent") != F.col("low")
        new_src = F.when(is_non_parent_edge, F.col("high_parent")).otherwise(
            F.col("high")
        )
        edges_df = _materialize_edges(
            with_parents_df, new_src, F.coalesce("low_parent", "low")
        )
    return edges_df.toDF("node", "component")


def with_component(
    df: DataFrame, components_df: DataFrame, node_col: str, row_id: str
) -> DataFrame:
    """Add `component_id` for the id in `node_col`. An isolated node is its own component."""
    joined_df = lookup(
        df, (components_df.toDF(node_col, "component_id"), [node_col]), row_id=row_id
    )
    return joined_df.withColumn("component_id", F.coalesce("component_id", node_col))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node `0 .. num_nodes - 1` of a local graph."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent


def _materialize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges_df = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return write_scratch_table(edges_df.filter("high > low").distinct(), "links")


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return `node, parent` for the nodes that prevent the graph from being a star forest."""
    endpoints = F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("below")),
        F.struct(F.col("low").alias("node"), F.lit(None).alias("below")),
    )
    return (
        edges_df.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.min("below").alias("parent"), F.count("*").alias("degree"))
        .filter("parent IS NOT NULL AND degree > 1")
        .drop("degree")
    )
