"""Distributed computation of exact quantiles.

Spark's built-in exact percentiles collect all values of a group in one task. This module first aggregates
to value counts, which avoids skew from frequent values, and then range-partitions the counts. Cumulative
partition totals identify which partition contains a quantile, and only that partition is searched.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdemand.functions.numbers import any_of
from tripdemand.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class Distribution:
    """Frequency distribution of values per group.

    ``counts`` has the ``groups`` columns, ``value``, ``frequency`` and ``range_id``, which increases with
    the value. It is materialized, so multiple statistics can be computed from one scan of the input.
    """

    counts: DataFrame
    groups: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        value_column: str,
        groups: Sequence[str] = (),
        details: Sequence[str] = (),
        totals: Sequence[Column] = (),
    ) -> Distribution:
        """Build a distribution from the non-null values of a column.

        ``details`` are extra grouping columns that apply to the counts but not to the quantiles,
        and ``totals`` are extra aggregates to compute alongside each count.
        """
        grouped = df.filter(F.col(value_column).isNotNull()).groupBy(
            *groups, F.col(value_column).alias("value"), *details
        )
        return cls.from_counts(
            grouped.agg(F.count("*").alias("frequency"), *totals), groups
        )

    @classmethod
    def from_counts(cls, counts: DataFrame, groups: Sequence[str] = ()) -> Distribution:
        """Build a distribution from the precomputed ``frequency`` of each ``value``."""
        partitioned_counts = counts.repartitionByRange(*groups, "value").withColumn(
            "range_id", F.spark_partition_id()
        )
        return cls(materialize(partitioned_counts), tuple(groups))

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return each named quantile per group: the smallest value whose empirical CDF reaches the probability."""
        counts = self.counts.withColumn("_place", F.struct(*self.groups, "range_id"))
        running_count = F.sum("frequency").over(
            Window.partitionBy("_place").orderBy("value")
        )
        ranges = self._ranges_to_search(probabilities)
        candidates = counts.join(
            ranges if self.groups else F.broadcast(ranges), "_place"
        ).withColumn("_at_or_below", F.col("_below_range") + running_count)
        return candidates.groupBy(*self.groups).agg(
            *(
                F.min(
                    F.when(
                        _reaches_quantile(F.col("_at_or_below"), probability),
                        F.col("value"),
                    )
                ).alias(name)
                for name, probability in probabilities.items()
            )
        )

    def _ranges_to_search(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Find the range containing each quantile per group. The windows only process one row per range."""
        group_window = Window.partitionBy(*self.groups)
        cumulative_count = F.sum("_size").over(group_window.orderBy("range_id"))
        ranges = (
            self.counts.groupBy(*self.groups, "range_id")
            .agg(F.sum("frequency").alias("_size"))
            .select(
                F.struct(*self.groups, "range_id").alias("_place"),
                (cumulative_count - F.col("_size")).alias("_below_range"),
                cumulative_count.alias("_through_range"),
                F.sum("_size").over(group_window).alias("_total"),
            )
        )
        return ranges.filter(
            any_of(
                _reaches_quantile(F.col("_through_range"), probability)
                & ~_reaches_quantile(F.col("_below_range"), probability)
                for probability in probabilities.values()
            )
        )


def _reaches_quantile(cumulative_count: Column, probability: float) -> Column:
    """Check that ``cumulative_count`` is positive and at least ``probability * _total``, using integer arithmetic."""
    if not 0 <= probability <= 1:
        raise ValueError(f"A probability must lie between 0 and 1, not {probability}")
    fraction = Fraction(probability).limit_denominator(100_000)
    return (cumulative_count > 0) & (
        cumulative_count * fraction.denominator >= F.col("_total") * fraction.numerator
    )
