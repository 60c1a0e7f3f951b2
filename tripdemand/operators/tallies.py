"""Grouped aggregations over raw trips that let multiple reports share a single scan."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdemand.functions.columns import alias_columns, make_struct
from tripdemand.operators.raw_columns import select_typed_columns
from tripdemand.workspace import materialize


@dataclass(frozen=True, eq=False)
class AggregationSpec:
    """A trip count filtered by ``where`` and grouped by ``keys``, both defined over the typed raw ``columns``.

    ``finish`` builds the report from the aggregated rows, which contain the grouping keys,
    ``trip_count`` and the average of each expression in ``means``.
    """

    columns: Sequence[str]
    keys: Mapping[str, Column]
    where: Column = field(default_factory=lambda: F.lit(True))
    means: Mapping[str, Column] = field(default_factory=dict)
    finish: Callable[[DataFrame], DataFrame] = lambda counts: counts

    def report(self, trips: DataFrame) -> DataFrame:
        """Compute this report with a separate scan of ``trips``."""
        grouped = (
            select_typed_columns(trips, *self.columns)
            .filter(self.where)
            .groupBy(*alias_columns(self.keys))
        )
        return self.finish(grouped.agg(*_build_aggregates(self.means)))


def aggregate_grouping_sets(
    trips: DataFrame, specs: Sequence[AggregationSpec]
) -> list[DataFrame]:
    """Aggregate all specs in a single scan, with one grouping set each. Timestamp strings are parsed once."""
    if not specs:
        return []
    keys = {
        f"key_{index}": F.when(spec.where, make_struct(**spec.keys))
        for index, spec in enumerate(specs)
    }
    means = {
        name: F.when(spec.where, value)
        for spec in specs
        for name, value in spec.means.items()
    }
    columns = dict.fromkeys(name for spec in specs for name in spec.columns)

    keyed_df = select_typed_columns(trips, *columns).select(
        *alias_columns(keys), *alias_columns(means)
    )
    grouped = keyed_df.groupingSets([[key] for key in keys], *keys)
    counts = materialize(
        grouped.agg(*_build_aggregates({name: F.col(name) for name in means}))
    )
    return [
        counts.filter(F.col(key).isNotNull()).select(
            f"{key}.*", "trip_count", *spec.means
        )
        for key, spec in zip(keys, specs, strict=True)
    ]


def _build_aggregates(means: Mapping[str, Column]) -> list[Column]:
    return [
        F.count("*").alias("trip_count"),
        *(F.avg(value).alias(name) for name, value in means.items()),
    ]
