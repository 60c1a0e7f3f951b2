"""Definitions and training logic for the five regression model families."""

from __future__ import annotations

import logging
import math
import threading
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.functions.columns import make_struct
from tripdemand.models.baselines import abstaining_model
from tripdemand.models.boosting import fit_gbt, can_boost
from tripdemand.models.dataset import FEATURES, LABEL, build_assembler
from tripdemand.schemas import ZONE_WINDOW
from tripdemand.session import MAX_CONCURRENT_JOBS, cache_capacity
from tripdemand.settings import SEED
from tripdemand.workspace import materialize

log = logging.getLogger(__name__)

Params = Mapping[str, Any]

# Tree training runs hundreds of short Spark jobs, where launching a task costs about as much as processing this
# many rows. Above the per-task maximum, a cached input partition puts too much memory pressure on an executor.
_TASK_COST_IN_ROWS = 2_000
_MAX_ROWS_PER_TASK = 1_000_000

# Approximate break-even row count for block-based boosting, which costs far less per row than MLlib's but more per job.
_BLOCK_BOOSTING_ROWS = 500_000

# Approximate bytes per row that MLlib caches during tree training: the binned features, plus recent iterations'
# errors for boosting, or each tree's bootstrap sample count and node IDs at recent levels for a random forest.
_TREE_ROW_BYTES = 200
_BOOSTING_ROW_BYTES = 300
_FOREST_ROW_BYTES_PER_TREE = 16

_CENTRED = "_centred"


@dataclass(frozen=True)
class Family:
    """An MLlib estimator class with its fixed parameters and the defaults for its tunable hyperparameters."""

    estimator: type[Estimator]
    fixed: Params
    defaults: Params


FAMILIES = {
    "linear": Family(
        LinearRegression, {"maxIter": 50}, {"regParam": 0.1, "elasticNetParam": 0.0}
    ),
    "poisson": Family(
        GeneralizedLinearRegression,
        {"family": "poisson", "link": "log", "maxIter": 50},
        {"regParam": 0.1},
    ),
    "decision_tree": Family(
        DecisionTreeRegressor,
        {"seed": SEED},
        {"maxDepth": 12, "minInstancesPerNode": 1},
    ),
    # Caching node IDs produces the same forest without sending all its trees to the executors at every level.
    "random_forest": Family(
        RandomForestRegressor,
        {"seed": SEED, "cacheNodeIds": True},
        {"numTrees": 80, "maxDepth": 12, "minInstancesPerNode": 1},
    ),
    "gbt": Family(
        GBTRegressor, {"seed": SEED}, {"maxIter": 120, "maxDepth": 6, "stepSize": 0.1}
    ),
}
DEFAULT_PARAMS = {name: family.defaults for name, family in FAMILIES.items()}


class EmptySplitError(ValueError):
    """Raised when a training or evaluation split has no complete rows."""


def get_family(name: str) -> Family:
    """Return the named model family, or raise ``ValueError`` listing the valid names."""
    if name not in FAMILIES:
        raise ValueError(
            f"Unknown model family {name!r}; choose from {', '.join(FAMILIES)}"
        )
    return FAMILIES[name]


def with_defaults(family: str, params: Params | None = None) -> Params:
    """Return the family's default parameters, overridden by ``params``."""
    return {**get_family(family).defaults, **(params or {})}


def build_estimator(family: str, params: Params | None = None) -> Estimator:
    """Build the family's estimator, with ``params`` overriding its defaults."""
    spec = get_family(family)
    return spec.estimator(
        labelCol=LABEL, **{**spec.fixed, **with_defaults(family, params)}
    )


def unused_features(model: PipelineModel) -> list[str]:
    """Return the features dropped from a model because they were constant in its training data."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            used_features = {
                name.removesuffix(_CENTRED) for name in stage.getInputCols()
            }
            return [name for name in FEATURES if name not in used_features]
    return []


def task_count(rows: int) -> int:
    """Return the training partition count. Trees sample per partition, so it must not depend on cluster size."""
    return max(
        1, math.isqrt(rows // _TASK_COST_IN_ROWS), math.ceil(rows / _MAX_ROWS_PER_TASK)
    )


def estimate_cache_bytes(rows: int, family: str, params: Params | None = None) -> int:
    """Estimate the bytes cached during a fit on this many rows. The linear families stream their input instead."""
    estimator = build_estimator(family, params)
    if isinstance(estimator, RandomForestRegressor):
        return rows * (
            _TREE_ROW_BYTES + _FOREST_ROW_BYTES_PER_TREE * estimator.getNumTrees()
        )
    return rows * {
        DecisionTreeRegressor: _TREE_ROW_BYTES,
        GBTRegressor: _BOOSTING_ROW_BYTES,
    }.get(type(estimator), 0)


def max_concurrent_fits(spark: SparkSession, needs: Iterable[int]) -> int:
    """Return how many fits can run concurrently in the worst case, given each one's :func:`estimate_cache_bytes`.

    Tree training scans its input once per level. Fits that evict each other's cached data read it from disk
    on every scan, which is slower than queuing them.
    """
    capacity = cache_capacity(spark)
    largest_estimates = sorted(needs, reverse=True)[:MAX_CONCURRENT_JOBS]
    return max(1, sum(total <= capacity for total in accumulate(largest_estimates)))


@dataclass(frozen=True)
class TrainingSet:
    """Training data and its summary statistics. Safe to share between fits, including concurrent ones."""

    frame: DataFrame
    size: int
    feature_means: Mapping[str, float]
    label_range: tuple[float, float]
    _vectors: dict[Sequence[str], DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )
    _lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    @classmethod
    def of(cls, df: DataFrame) -> TrainingSet:
        """Build a training set, computing the row count, label range and non-constant feature means in one pass."""
        feature_stats = (
            make_struct(mean=F.avg(name), varies=F.min(name) < F.max(name)).alias(name)
            for name in FEATURES
        )
        label_range = F.struct(F.min(LABEL), F.max(LABEL)).alias("labels")
        stats = df.agg(F.count("*").alias("size"), label_range, *feature_stats).first()
        features = [name for name in FEATURES if stats[name].varies] or FEATURES
        return cls(
            df,
            stats.size,
            {name: stats[name].mean for name in features},
            tuple(stats.labels),
        )

    def fit(self, family: str, params: Params | None = None) -> PipelineModel:
        """Fit a pipeline that computes ``prediction`` from the feature columns.

        Tree models use all features. The two linear families drop constant features, giving them zero weight,
        because they would be collinear with the intercept and force MLlib to fall back from its exact solver.
        """
        estimator = build_estimator(family, params)
        if not self.size:
            raise EmptySplitError(f"There are no rows to fit {family} on")
        if isinstance(estimator, LinearRegression):
            return self._fit_centred(estimator)
        is_large = self.size >= _BLOCK_BOOSTING_ROWS
        if (
            isinstance(estimator, GBTRegressor)
            and is_large
            and can_boost(with_defaults(family, params))
        ):
            return PipelineModel(
                [
                    build_assembler(),
                    fit_gbt(estimator, self._stored_vectors(FEATURES), self.size),
                ]
            )
        features = (
            tuple(self.feature_means)
            if isinstance(estimator, GeneralizedLinearRegression)
            else FEATURES
        )
        stages = [
            build_assembler(features),
            estimator.fit(self._stored_vectors(features)),
        ]
        if isinstance(estimator, RandomForestRegressor):
            stages.append(self._within_label_range())
        return PipelineModel(stages)

    def fit_or_abstain(
        self, family: str, params: Params | None = None
    ) -> PipelineModel:
        """Like :meth:`fit`, but on empty input return a model that predicts nothing, so reports are empty."""
        if self.size:
            return self.fit(family, params)
        log.warning(
            "There are no rows to fit %s on, so nothing will be predicted", family
        )
        return abstaining_model()

    def _fit_centred(self, estimator: LinearRegression) -> PipelineModel:
        """Fit on mean-centred features, reading directly from the training DataFrame.

        Centring gives the same solution with far better numerical precision. The solver sums products of raw
        values, where the small differences between longitudes near -74 would be mostly lost to rounding.
        """
        centred_exprs = {
            name + _CENTRED: f"{name} - ({mean!r}D)"
            for name, mean in self.feature_means.items()
        }
        select_list = ", ".join(
            f"{expr} AS {name}" for name, expr in centred_exprs.items()
        )
        centring_stage = SQLTransformer(
            statement=f"SELECT *, {select_list} FROM __THIS__"
        )
        return Pipeline(
            stages=[centring_stage, build_assembler(centred_exprs), estimator]
        ).fit(self.frame)

    def _within_label_range(self) -> SQLTransformer:
        """Clip forest predictions to the training label range. A tree with an empty bootstrap sample predicts zero."""
        min_label, max_label = self.label_range
        clipped_expr = f"least(greatest(prediction, {min_label!r}D), {max_label!r}D)"
        return SQLTransformer(
            statement=f"SELECT * EXCEPT (prediction), {clipped_expr} AS prediction FROM __THIS__"
        )

    def _stored_vectors(self, features: Sequence[str]) -> DataFrame:
        """Return materialized feature vectors for multi-pass fits, evenly partitioned and deterministically sorted.

        Tree sampling depends on row order, so sorting makes a seeded fit reproducible, even when partitions
        are reread after executor loss. Materializing also keeps the query plan out of every later task.
        """
        with self._lock:
            if features not in self._vectors:
                sorted_df = self.frame.repartition(
                    task_count(self.size), *ZONE_WINDOW
                ).sortWithinPartitions(*ZONE_WINDOW)
                self._vectors[features] = materialize(
                    build_assembler(features)
                    .transform(sorted_df)
                    .select("features", LABEL)
                )
            return self._vectors[features]
