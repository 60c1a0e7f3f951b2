"""What a model relies on, and where it goes wrong. Models are used through their predictions alone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripdemand.functions.accuracy import accuracy_metrics
from tripdemand.models.dataset import FEATURES, LABEL
from tripdemand.models.scoring import predict, repartition_for_scoring
from tripdemand.operators.predictions import accuracy_by_demand
from tripdemand.schemas import ZONE_WINDOW
from tripdemand.settings import SEED

# Rings are small enough that even a few thousand rows keep all cores busy.
_ROWS_PER_RING = 250
_RINGS_PER_TASK = 2_000

# For each metric, the direction in which a worse model moves it.
_METRIC_LOSS_SIGNS = {"rmse": 1.0, "mae": 1.0, "r2": -1.0}
_UNSHUFFLED = -1


def _with_permuted_columns(
    rows: DataFrame,
    columns: Sequence[str],
    key: Sequence[str],
    seed: int,
    repeats: int = 1,
) -> DataFrame:
    """Each row once per ``repeat``, with ``donor``: the columns of a random other row. Every row gives exactly once.

    Rows are hashed into small rings and each takes from its neighbour. That is one even shuffle and no
    join, and the outcome depends on the keys and the seed but not on how the input is ordered or divided.
    """
    rings = max(1, rows.count() // _ROWS_PER_RING)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    seating = Window.partitionBy("repeat", "ring").orderBy(
        F.xxhash64(*key, "repeat", F.lit(seed)), *key
    )
    gift = F.struct(*columns)
    from_first_seat = F.first(gift).over(
        seating.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
        .withColumn(
            "ring", F.pmod(F.xxhash64(F.lit(seed), "repeat", *key), F.lit(rings))
        )
        .repartition(max(cores, rings * repeats // _RINGS_PER_TASK), "repeat", "ring")
        .select(
            *rows.columns,
            "repeat",
            F.coalesce(F.lead(gift).over(seating), from_first_seat).alias("donor"),
        )
    )


def permute_column(
    rows: DataFrame, column: str, key: Sequence[str] = ZONE_WINDOW, seed: int = SEED
) -> DataFrame:
    """Add ``<column>_permuted``: the same values, dealt out at random across all rows."""
    dealt = F.col("donor")[column].alias(f"{column}_permuted")
    return _with_permuted_columns(rows, [column], key, seed).select(
        *rows.columns, dealt
    )


def _predictions_by_family(
    models: Mapping[str, Transformer], rows: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """One row per input row and model, from a single pass over ``rows``."""
    for family, model in models.items():
        rows = predict(model, rows, name=family)
    return rows.unpivot(list(keep), list(models), "family", "prediction")


def _shuffled_variants(frame: DataFrame, repeats: int, seed: int) -> DataFrame:
    """Each row once per repeat and feature with that feature shuffled, and once as it is."""
    first_variant = F.when(F.col("repeat") == 1, _UNSHUFFLED).otherwise(0)
    swapped = (
        F.when(F.col("variant") == index, F.col("donor")[name])
        .otherwise(F.col(name))
        .alias(name)
        for index, name in enumerate(FEATURES)
    )
    return (
        _with_permuted_columns(
            frame.select("window_start", *FEATURES, LABEL),
            FEATURES,
            ZONE_WINDOW,
            seed,
            repeats,
        )
        .withColumn(
            "variant", F.explode(F.sequence(first_variant, F.lit(len(FEATURES) - 1)))
        )
        .select("repeat", "variant", LABEL, *swapped)
    )


def permutation_importance(
    models: Mapping[str, Transformer],
    frame: DataFrame,
    metric: str = "rmse",
    repeats: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Per model and feature, how much worse ``metric`` gets when that feature is shuffled across ``frame``.

    All models, features and repeats share one shuffle of the rows and one pass over the result.
    """
    if metric not in _METRIC_LOSS_SIGNS or repeats < 1:
        raise ValueError(
            f"Choose a metric from {', '.join(_METRIC_LOSS_SIGNS)} and at least one repeat"
        )
    variants = _shuffled_variants(frame, repeats, seed)
    scores = (
        _predictions_by_family(models, variants, ["repeat", "variant", LABEL])
        .groupBy("family", "variant", "repeat")
        .agg(*accuracy_metrics(metric, actual=LABEL))
        .groupBy("family", "variant")
        .agg(F.avg(metric).alias("score"))
    )
    family = Window.partitionBy("family")
    return (
        scores.withColumn(
            "baseline",
            F.max(F.when(F.col("variant") == _UNSHUFFLED, F.col("score"))).over(family),
        )
        .filter(F.col("variant") != _UNSHUFFLED)
        .select(
            "family",
            F.get(F.lit(list(FEATURES)), F.col("variant")).alias("feature"),
            F.col("baseline").alias(f"baseline_{metric}"),
            F.col("score").alias(f"permuted_{metric}_mean"),
            ((F.col("score") - F.col("baseline")) * _METRIC_LOSS_SIGNS[metric]).alias(
                "importance"
            ),
        )
        .withColumn(
            "importance_rank",
            F.row_number().over(family.orderBy(F.desc("importance"), "feature")),
        )
    )


def error_by_quantile(
    models: Mapping[str, Transformer], frame: DataFrame, buckets: int = 4
) -> DataFrame:
    """Each model's error from the quietest to the busiest share of ``frame``."""
    predictions = _predictions_by_family(
        models, repartition_for_scoring(frame, *models.values()), ["trip_count"]
    )
    return accuracy_by_demand(predictions, buckets, groups=["family"])
