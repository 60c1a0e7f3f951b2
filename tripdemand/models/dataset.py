"""Prepare the feature table for training: drop incomplete rows, add the label and split by time."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdemand.functions.times import CALENDAR_FEATURES
from tripdemand.schemas import ZONE, ZONE_WINDOW, require_columns
from tripdemand.settings import GRID, SPLIT_BOUNDS, SplitBounds

FEATURES = (*ZONE, *CALENDAR_FEATURES, *GRID.lag_columns)
LABEL = "label"

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_VALIDATION = "train+validation"


def build_model_frame(df: DataFrame) -> DataFrame:
    """Drop rows missing a required value and add ``trip_count`` as ``label``. No values are imputed."""
    required = ["window_start", *FEATURES, "trip_count"]
    return (
        require_columns(df, required)
        .dropna(subset=required)
        .withColumn(LABEL, F.col("trip_count").cast("double"))
    )


@dataclass(frozen=True)
class Splits:
    """Chronological splits of a model frame, so no model is evaluated on windows that precede its training data.

    Each split is a range filter on ``window_start``, which is pushed down to the Parquet scan.
    """

    rows: DataFrame
    bounds: SplitBounds

    @classmethod
    def of(cls, df: DataFrame, bounds: SplitBounds = SPLIT_BOUNDS) -> Splits:
        """Assign each complete row of a feature table to a ``split``."""
        start = F.col("window_start")
        split = (
            F.when(start < F.lit(bounds.validation_from), TRAIN)
            .when(start < F.lit(bounds.test_from), VALIDATION)
            .otherwise(TEST)
        )
        return cls(build_model_frame(df).withColumn("split", split), bounds)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(
            F.col("window_start") < F.lit(self.bounds.validation_from)
        )

    @property
    def validation(self) -> DataFrame:
        return self.train_validation.filter(
            F.col("window_start") >= F.lit(self.bounds.validation_from)
        )

    @property
    def train_validation(self) -> DataFrame:
        """The train and validation splits combined, read in a single scan."""
        return self.rows.filter(F.col("window_start") < F.lit(self.bounds.test_from))

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("window_start") >= F.lit(self.bounds.test_from))

    def counts(self) -> DataFrame:
        """Return ``row_count`` for each split and for the final refit set. Empty splits report 0."""
        split_counts = [
            F.count_if(F.col("split") == name).alias(name)
            for name in (TRAIN, VALIDATION, TEST)
        ]
        refit_count = F.count_if(F.col("split") != TEST).alias(TRAIN_VALIDATION)
        return self.rows.agg(*split_counts, refit_count).unpivot(
            [], None, "split", "row_count"
        )


def build_assembler(features: Iterable[str] = FEATURES) -> VectorAssembler:
    """Build the stage that assembles ``features`` into a vector, in order and without scaling or encoding."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def feature_arrays(df: DataFrame) -> DataFrame:
    """Return the same features as :func:`build_assembler`, as plain arrays that any tool can read."""
    values = F.array(*(F.col(name).cast("double") for name in FEATURES))
    return df.select(*ZONE_WINDOW, values.alias("features"), LABEL)
