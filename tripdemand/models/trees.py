"""Histogram-based regression trees and their conversion to MLlib models for scoring and persistence."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

from tripdemand.workspace import generate_temp_path

# The children of node n are 2n and 2n + 1.
ROOT = 1

# Maps each node to its split: (feature index, last bin assigned to the left child).
NodeSplits = dict[int, tuple[int, int]]

# Tolerances for floating-point error, relative to the best gain and to a node's mean squared target respectively.
_TIE_TOLERANCE = 1e-9
_MIN_GAIN = 1e-18

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double,
    leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


@dataclass(frozen=True)
class Tree:
    """A single tree in an ensemble. ``moments`` holds the count, sum and sum of squares of each node's targets."""

    weight: float
    cuts: NodeSplits = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)
    moments: dict[int, list[float]] = field(default_factory=dict)

    def split(self, node: int, histogram: np.ndarray) -> None:
        """Apply the split with the largest variance reduction, if any, given the node's moments by feature and bin."""
        left = histogram.cumsum(axis=-1)
        right = left[..., -1:] - left
        count, _, sum_squares = self.moments.setdefault(node, left[:, 0, -1].tolist())
        if not np.isfinite(sum_squares):
            raise ValueError("Labels must be finite")
        mean_diffs = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(
            right[0], 1
        )
        gains = left[0] * right[0] * (mean_diffs / count) ** 2
        best_gain = float(gains.max())
        if best_gain > _MIN_GAIN * abs(sum_squares) / count:
            feature, split_bin = divmod(
                int(np.argmax(gains >= best_gain * (1 - _TIE_TOLERANCE))),
                gains.shape[1],
            )
            self.cuts[node], self.gains[node] = (feature, split_bin), best_gain
            self.moments[2 * node] = left[:, feature, split_bin].tolist()
            self.moments[2 * node + 1] = right[:, feature, split_bin].tolist()

    def smaller_child(self, node: int) -> int:
        return min(2 * node, 2 * node + 1, key=lambda child: self.moments[child][0])

    def contributions(self) -> dict[int, float]:
        """Return each leaf's weighted contribution to the ensemble prediction."""
        leaves = (
            (node, moments)
            for node, moments in self.moments.items()
            if node not in self.cuts
        )
        return {
            node: self.weight * (total / count) for node, (count, total, _) in leaves
        }


def _serialize_nodes(
    tree: Tree, thresholds: Sequence[Sequence[float]]
) -> Iterator[tuple]:
    node_ids = {node: index for index, node in enumerate(sorted(tree.moments))}
    for node, (count, total, sum_squares) in tree.moments.items():
        mean = total / count
        split_fields = (-1.0, -1, -1, (-1, [], -1))
        if node in tree.cuts:
            feature, split_bin = tree.cuts[node]
            split = (feature, [thresholds[feature][split_bin]], -1)
            split_fields = (
                tree.gains[node],
                node_ids[2 * node],
                node_ids[2 * node + 1],
                split,
            )
        yield node_ids[node], mean, max(sum_squares / count - mean * mean, 0.0), [
            count,
            total,
            sum_squares,
        ], int(count), *split_fields


def build_gbt_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    trees: Sequence[Tree],
    thresholds: Sequence[Sequence[float]],
) -> GBTRegressionModel:
    """Convert the trees to an MLlib model with the estimator's parameters. MLlib can only load trees from files."""

    def serialize_metadata(model_class: str, params: dict, **extra_fields: int) -> str:
        base_fields = {
            "uid": estimator.uid,
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
        }
        param_maps = {"paramMap": params, "defaultParamMap": {"impurity": "variance"}}
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{model_class}",
                **base_fields,
                **param_maps,
                **extra_fields,
            }
        )

    params = {
        param.name: estimator.getOrDefault(param)
        for param in estimator.params
        if estimator.isSet(param)
    }
    model_metadata = serialize_metadata(
        "GBTRegressionModel", params, numFeatures=len(thresholds), numTrees=len(trees)
    )
    tree_metadata = serialize_metadata(
        "DecisionTreeRegressionModel", {"maxDepth": estimator.getMaxDepth()}
    )
    nodes = [
        (index, node)
        for index, tree in enumerate(trees)
        for node in _serialize_nodes(tree, thresholds)
    ]
    model_path = generate_temp_path(spark, "trees")
    for name, file_format, schema, rows in (
        ("metadata", "text", "value string", [(model_metadata,)]),
        (
            "treesMetadata",
            "parquet",
            _TREE_METADATA_SCHEMA,
            [(index, tree_metadata, tree.weight) for index, tree in enumerate(trees)],
        ),
        ("data", "parquet", _NODE_DATA_SCHEMA, nodes),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.save(
            f"{model_path}/{name}", file_format
        )
    return GBTRegressionModel.load(model_path)
