"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from wickline.llm.blocks import map_blocks
from wickline.llm.tables import Store

EDGES_PER_BLOCK = 1 << 19


def find_component_roots(
    input_edges: DataFrame, store: Store, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node id in its component.

    ``input_edges`` has two columns of node ids. Each block of edges is first contracted to stars.
    On each iteration, a node then keeps its minimum parent, links its other parents to that one and
    is repointed to its grandparent (pointer jumping). Both joins use materialized tables, so Spark
    can split the skewed join key of a very large component.
    """
    edges = store(input_edges.toDF("node", "parent"))
    blocks = edges.coalesce(edges.count() // block_links + 1)
    schema = "node long, parent long"
    edges = store(
        map_blocks(blocks, _contract_to_stars, schema, weigh=None, size=block_links)
    )
    while not _is_star_forest(edges):
        min_parents = store(edges.groupBy("node").agg(F.min("parent").alias("least")))
        parent_edges = (
            edges.join(min_parents, "node")
            .where("parent != least")
            .select("parent", "least")
        )
        shortcut_edges = min_parents.join(
            min_parents.toDF("least", "above"), "least", "left"
        )
        shortcut_edges = shortcut_edges.selectExpr(
            "node", "coalesce(above, least) AS parent"
        )
        edges = store(shortcut_edges.union(parent_edges.distinct()))
    return edges.toDF("node", "root")


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component root of the node in ``node_col``."""
    joined = df.join(roots.toDF(node_col, "its_root"), node_col, "left")
    return joined.withColumn(output_col, coalesce("its_root", node_col)).drop(
        "its_root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    by_node = edges.selectExpr(
        "stack(2, node, 1, parent, 0) AS (node, as_child)"
    ).groupBy("node")
    return (
        by_node.agg(expr("sum(as_child) > min(as_child) AS tangled"))
        .where("tangled")
        .isEmpty()
    )


def _contract_to_stars(block: pa.RecordBatch) -> dict:
    """Link each non-root node to the minimum node of its component within this block."""
    nodes, endpoints = np.unique(
        np.append(block["node"], block["parent"]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_child = nodes[root] < nodes
    return {"node": nodes[is_child], "parent": nodes[root][is_child]}
