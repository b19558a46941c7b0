"""Node table of a fitted decision tree: split rules and class counts per node.

The tree's structure (at most a few dozen nodes) is read from the fitted MLlib
model; the rows of each class reaching each node are then counted in one
aggregation over the training rows, one conditional count per node and class.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _walk(java_node, keys, node_id, parent, depth, path, out):
    is_leaf = java_node.getClass().getSimpleName() == "LeafNode"
    feature = threshold = None
    if not is_leaf:
        split = java_node.split()
        feature = keys[split.featureIndex()]
        threshold = float(split.threshold())
    out.append({"node_id": node_id, "parent_id": parent, "depth": depth, "feature": feature,
                "threshold": threshold, "is_leaf": is_leaf, "path": list(path)})
    next_id = node_id + 1
    if not is_leaf:
        next_id = _walk(java_node.leftChild(), keys, next_id, node_id, depth + 1,
                        path + [(feature, threshold, True)], out)
        next_id = _walk(java_node.rightChild(), keys, next_id, node_id, depth + 1,
                        path + [(feature, threshold, False)], out)
    return next_id


def _condition(path) -> Column:
    cond = F.lit(True)
    for feature, threshold, left in path:
        value = F.try_element_at("features", F.lit(feature))
        cond = cond & ((value <= F.lit(threshold)) if left else (value > F.lit(threshold)))
    return cond


def tree_nodes(fitted, train: DataFrame, label: str = "had_resistance") -> DataFrame:
    """node_id (pre-order, root 0), parent_id, depth, feature, threshold, is_leaf, n_rows, n_label0, n_label1."""
    nodes: list[dict] = []
    _walk(fitted.model._java_obj.rootNode(), fitted.keys, 0, None, 0, [], nodes)
    y = F.col(label)
    counts = train.agg(*[
        agg for n in nodes for agg in (
            F.count_if(_condition(n["path"]) & (y == 0)).alias(f"z{n['node_id']}"),
            F.count_if(_condition(n["path"]) & (y == 1)).alias(f"o{n['node_id']}"),
        )
    ])
    rows = [
        counts.select(
            F.lit(n["node_id"]).cast("int").alias("node_id"), F.lit(n["parent_id"]).cast("int").alias("parent_id"),
            F.lit(n["depth"]).cast("int").alias("depth"), F.lit(n["feature"]).cast("string").alias("feature"),
            F.lit(n["threshold"]).cast("double").alias("threshold"), F.lit(n["is_leaf"]).alias("is_leaf"),
            (F.col(f"z{n['node_id']}") + F.col(f"o{n['node_id']}")).cast("bigint").alias("n_rows"),
            F.col(f"z{n['node_id']}").cast("bigint").alias("n_label0"),
            F.col(f"o{n['node_id']}").cast("bigint").alias("n_label1"),
        )
        for n in nodes
    ]
    return reduce(DataFrame.unionByName, rows)
