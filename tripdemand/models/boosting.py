"""Histogram-based gradient boosting with squared error loss for large tables.

Boosting scans every row once per tree level. MLlib processes one object per row; here rows are cached as blocks with
one byte per feature, and one job per level aggregates their histograms. Thresholds, split selection and boosting steps
match ``GBTRegressor``. Ties between splits go to the first candidate, whereas in MLlib they depend on rounding.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripdemand.functions.times import CALENDAR_FEATURES
from tripdemand.models.dataset import FEATURES, LABEL
from tripdemand.models.trees import ROOT, NodeSplits, Tree, build_gbt_model

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bin indices (feature-major) and current residuals for a block of rows.
Block = tuple[np.ndarray, np.ndarray]
# A tree's splits and each leaf's contribution to the prediction.
Step = tuple[NodeSplits, Mapping[int, float]]

_BINS = 32
_BATCHES_PER_BLOCK = 10
_MAX_ROWS_PER_TASK = 4_000_000
_MAX_TASKS_PER_MERGE = 64
_MAX_CHAINED_ROUNDS = 10

# Depth is limited because every node scans a whole block and leaf indices must fit in one byte.
_DEPTHS = range(1, 9)

# MLlib picks thresholds from a 10,000-row sample, which will not miss a value with at least this frequency.
_COMMON_SHARE = 0.005


def can_boost(params: Mapping[str, Any]) -> bool:
    """Return whether :func:`fit_gbt` supports all of these ``GBTRegressor`` parameters."""
    all_supported = params.keys() <= {"maxIter", "maxDepth", "stepSize", "seed"}
    return all_supported and params["maxIter"] > 0 and params["maxDepth"] in _DEPTHS


def fit_gbt(
    estimator: GBTRegressor, train_df: DataFrame, size: int
) -> GBTRegressionModel:
    """Fit a model with the parameters of ``estimator`` on all ``size`` rows of the materialized ``train_df``."""
    thresholds, base_rdd = _bin_features(train_df, size, estimator.getSeed())
    # MLlib sometimes picks one more threshold than requested.
    grow_tree = partial(
        _grow_tree, depth=estimator.getMaxDepth(), width=1 + max(map(len, thresholds))
    )
    cached: list[RDD[Block]] = []
    try:
        trees = [grow_tree(base_rdd, scale=1.0, weight=1.0)]
        steps: list[Step] = []
        while len(trees) < estimator.getMaxIter():
            steps.append((trees[-1].cuts, trees[-1].contributions()))
            # Periodically recompute residuals from the labels to keep the lineage short without checkpointing.
            source, pending = (
                (cached[-1], steps[-1:])
                if cached and len(steps) % _MAX_CHAINED_ROUNDS
                else (base_rdd, steps[:])
            )
            cached.append(
                source.map(partial(_update_residuals, pending)).persist(
                    StorageLevel.MEMORY_AND_DISK
                )
            )
            # Later trees fit the negative gradient of the squared error, which is twice the residual.
            trees.append(
                grow_tree(cached[-1], scale=2.0, weight=estimator.getStepSize())
            )
            if len(cached) > 1:
                cached.pop(0).unpersist()
    finally:
        for blocks in (base_rdd, *cached):
            blocks.unpersist()
    return build_gbt_model(train_df.sparkSession, estimator, trees, thresholds)


def _bin_features(
    train_df: DataFrame, size: int, seed: int
) -> tuple[list[list[float]], RDD[Block]]:
    """Return each feature's thresholds and a cached RDD of binned blocks, balanced across a few partitions."""
    cores = train_df.sparkSession.sparkContext.defaultParallelism
    partition_count = min(
        train_df.rdd.getNumPartitions(),
        cores * math.ceil(size / (cores * _MAX_ROWS_PER_TASK)),
    )
    features = (
        F.col("features")[index].alias(name) for index, name in enumerate(FEATURES)
    )
    features_df = (
        train_df.withColumn("features", vector_to_array("features"))
        .select(*features, LABEL)
        .persist()
    )
    try:
        thresholds = [_thresholds(features_df, name, size, seed) for name in FEATURES]
        packed = features_df.mapInArrow(
            partial(_pack_blocks, thresholds), "bins binary, labels binary"
        )
        repartitioned = packed.withColumn(
            "origin", F.spark_partition_id()
        ).repartitionById(partition_count, "origin")
        return thresholds, repartitioned.rdd.map(_unpack_block).persist(
            StorageLevel.MEMORY_AND_DISK
        )
    finally:
        features_df.unpersist()


def _thresholds(df: DataFrame, name: str, size: int, seed: int) -> list[float]:
    """Return the candidate split thresholds that MLlib would use for this feature, data and seed.

    A tree fitted to predict the feature from itself uses every threshold that separates any rows. Low-cardinality
    calendar features whose values are all frequent skip that fit and use the midpoints between adjacent values.
    """
    if name in CALENDAR_FEATURES:
        frequent_counts = dict(
            df.groupBy(name)
            .count()
            .filter(F.col("count") >= _COMMON_SHARE * size)
            .collect()
        )
        if len(frequent_counts) < _BINS and sum(frequent_counts.values()) == size:
            return [(low + high) / 2 for low, high in pairwise(sorted(frequent_counts))]
    single_feature_df = df.select(
        array_to_vector(F.array(name)).alias("features"), F.col(name).alias(LABEL)
    )
    tree = DecisionTreeRegressor(
        labelCol=LABEL, maxDepth=30, maxBins=_BINS, seed=seed
    ).fit(single_feature_df)
    return sorted(map(float, re.findall(r"<= (\S+)\)", tree.toDebugString)))


def _pack_blocks(
    thresholds: Sequence[Sequence[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
        *features, labels = (
            column.to_numpy() for column in pa.Table.from_batches(block_batches).columns
        )
        bins = np.array(list(map(np.searchsorted, thresholds, features)), np.uint8)
        yield pa.RecordBatch.from_pydict(
            {"bins": [bins.tobytes()], "labels": [labels.tobytes()]}
        )


def _unpack_block(packed: Row) -> Block:
    labels = np.frombuffer(packed.labels)
    return np.frombuffer(packed.bins, np.uint8).reshape(-1, len(labels)), labels


def _iter_leaf_masks(
    cuts: NodeSplits, bins: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf node with a mask of the rows assigned to it."""
    stack = [(ROOT, np.ones(bins.shape[1], bool))]
    while stack:
        node, mask = stack.pop()
        if node in cuts:
            feature, split_bin = cuts[node]
            left_mask = mask & (bins[feature] <= split_bin)
            stack += [(2 * node, left_mask), (2 * node + 1, mask ^ left_mask)]
        else:
            yield node, mask


def _update_residuals(steps: Sequence[Step], block: Block) -> Block:
    bins, residuals = block[0], block[1].copy()
    for cuts, contributions in steps:
        leaf_indices = np.zeros(len(residuals), np.uint8)
        leaf_values = []
        for node, mask in _iter_leaf_masks(cuts, bins):
            leaf_indices += mask.view(np.uint8) * np.uint8(len(leaf_values))
            leaf_values.append(contributions[node])
        residuals -= np.take(leaf_values, leaf_indices)
    return bins, residuals


def _compute_histograms(
    cuts: NodeSplits, nodes: Sequence[int], width: int, scale: float, block: Block
) -> np.ndarray:
    """Compute the count, sum and sum of squares of the scaled residuals per node, feature and bin."""
    bins, residuals = block
    histograms = np.zeros((len(nodes), 3, len(bins), width))
    for node, mask in _iter_leaf_masks(cuts, bins):
        if node in nodes:
            row_indices = np.flatnonzero(mask)
            histogram = histograms[nodes.index(node)]
            targets = scale * residuals[row_indices]
            stat_weights = (None, targets, targets * targets)
            for feature, column in enumerate(bins):
                bin_indices = column.take(row_indices).astype(np.intp)
                histogram[:, feature] = [
                    np.bincount(bin_indices, weights, width) for weights in stat_weights
                ]
    return histograms


def _grow_tree(
    blocks: RDD[Block], depth: int, width: int, scale: float, weight: float
) -> Tree:
    """Grow a tree level-wise, aggregating only the smaller child and deriving its sibling by histogram subtraction."""
    tree, nodes, parents = Tree(weight), [ROOT], {}
    reduce_depth = 1 + int(math.log(blocks.getNumPartitions(), _MAX_TASKS_PER_MERGE))
    for _ in range(depth):
        sums = blocks.map(
            partial(_compute_histograms, tree.cuts, nodes, width, scale)
        ).treeReduce(np.add, reduce_depth)
        histograms = dict(zip(nodes, sums, strict=True))
        histograms |= {
            node ^ 1: parents[node // 2] - histograms[node]
            for node in nodes
            if node != ROOT
        }
        for node, histogram in histograms.items():
            tree.split(node, histogram)
        nodes, parents = [
            tree.smaller_child(node) for node in histograms if node in tree.cuts
        ], histograms
        if not nodes:
            break
    return tree
