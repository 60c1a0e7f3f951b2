"""An incrementally updated demand table that supports late-arriving trips, such as delayed meter uploads."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.functions.numbers import all_of
from tripdemand.functions.times import on_days
from tripdemand.operators.demand import count_demand, with_lags
from tripdemand.schemas import (
    CELL,
    CELL_COUNT_SCHEMA,
    CELL_WINDOW,
    DATE,
    LONG,
    STRING,
    schema,
)
from tripdemand.settings import GRID, Grid
from tripdemand.sources import files
from tripdemand.sources.tables import read_parquet, replace_partitions
from tripdemand.workspace import broadcast_if_small, materialize

log = logging.getLogger(__name__)

_LOAD_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*")


@dataclass(frozen=True)
class DemandTable:
    """Trip counts and lags per cell and window, partitioned by day.

    The counts from each named load are stored alongside the table. A merge uses them to recompute only the
    (cell, window) keys whose count or lags the load can affect, and overwrites only the partitions that changed.
    Merging never rereads raw trips from earlier loads and produces the same result as a full rebuild. It is
    idempotent and safe to retry after a partial failure.
    """

    spark: SparkSession
    path: str
    grid: Grid = GRID

    def read(self) -> DataFrame:
        table_schema = schema(
            CELL_COUNT_SCHEMA, **dict.fromkeys(self.grid.lag_columns, LONG), day=DATE
        )
        return read_parquet(self.spark, self._table_path, "demand table", table_schema)

    def merge(self, events: DataFrame, load_name: str) -> DataFrame:
        """Merge a load of pickup events into the table and return the upserted rows with their new values.

        Loads are immutable: reusing a name with the same counts is idempotent, while different counts raise an error.
        """
        self._record(events, load_name)
        loads, table = self._loads(), self.read()
        affected_keys = self._affected(loads, load_name)
        input_keys = broadcast_if_small(
            self._shifted(affected_keys, (-steps for steps in self.grid.lag_steps))
        )
        recomputed = self._rebuilt(
            _filter_by_keys(loads, input_keys), _filter_by_keys(table, affected_keys)
        )
        changes = materialize(
            recomputed.join(affected_keys, [*CELL_WINDOW], "left_semi").filter(
                F.col("change").isNotNull()
            )
        )

        if days := _collect_distinct_days(changes):
            changed_keys = broadcast_if_small(changes.select(*CELL_WINDOW))
            unchanged = table.filter(on_days("day", days)).join(
                changed_keys, [*CELL_WINDOW], "left_anti"
            )
            merged = unchanged.unionByName(
                changes.drop("change").withColumn("day", _window_date())
            )
            replace_partitions(merged, self._table_path, "day")
            log.info(
                "Merged load %s into %d days of %s", load_name, len(days), self.path
            )
        return changes

    @property
    def _table_path(self) -> str:
        return f"{self.path}/demand"

    @property
    def _values(self) -> tuple[str, ...]:
        return ("trip_count", *self.grid.lag_columns)

    def _record(self, events: DataFrame, load_name: str) -> None:
        if not _LOAD_NAME_PATTERN.fullmatch(load_name):
            raise ValueError(
                f"A load's name may hold letters, digits, dots, dashes and underscores: {load_name!r}"
            )
        files.make_folder(self.spark, self._table_path)
        load_path = f"{self.path}/loads/load={load_name}"
        counts = count_demand(events, self.grid)
        if not files.exists(self.spark, f"{load_path}/_recorded"):
            by_day = counts.withColumn("day", _window_date()).hint("rebalance", "day")
            by_day.write.mode("overwrite").partitionBy("day").parquet(load_path)
            files.make_folder(self.spark, f"{load_path}/_recorded")
            return
        negated_counts = (
            self._loads()
            .filter(F.col("load") == load_name)
            .select(*CELL_WINDOW, -F.col("trip_count"))
        )
        count_diffs = (
            counts.union(negated_counts)
            .groupBy(*CELL_WINDOW)
            .agg(F.sum("trip_count").alias("balance"))
        )
        if not count_diffs.filter(F.col("balance") != 0).isEmpty():
            raise ValueError(
                f"Load {load_name} was merged into {self.path} with other pickups; give these a new name"
            )

    def _loads(self) -> DataFrame:
        loads_schema = schema(CELL_COUNT_SCHEMA, load=STRING, day=DATE)
        return read_parquet(self.spark, f"{self.path}/loads", "loads", loads_schema)

    def _affected(self, loads: DataFrame, load_name: str) -> DataFrame:
        """Return the (cell, window) keys to recompute: those in the load and those whose lags depend on them.

        Also covers any day that has counts but no partition, which a failed partition overwrite can cause.
        """
        stored_days = [
            name.partition("=")[2]
            for name in files.names(self.spark, f"{self._table_path}/day=*")
        ]
        pending_counts = loads.filter(
            (F.col("load") == load_name)
            | ~F.col("day").cast("string").isin(stored_days)
        )
        return broadcast_if_small(self._shifted(pending_counts, self.grid.lag_steps))

    def _shifted(self, df: DataFrame, offsets: Iterable[int]) -> DataFrame:
        """Return the distinct (cell, window) keys of ``df``, plus those keys shifted by each offset, in windows."""
        starts = F.array(
            *(
                F.col("window_start") + F.lit(offset * self.grid.window)
                for offset in (0, *offsets)
            )
        )
        return df.select(F.explode(starts).alias("window_start"), *CELL).distinct()

    def _rebuilt(self, counts: DataFrame, existing: DataFrame) -> DataFrame:
        """Recompute rows from per-load ``counts``, with their ``change`` from ``existing`` (null if unchanged).

        Both inputs are pre-aggregated, so a single shuffle by cell covers the sum, the comparison and the lags.
        """
        old_columns = {name: f"{name}_before" for name in self._values}
        is_unchanged = all_of(
            F.col(name).eqNullSafe(F.col(old_column))
            for name, old_column in old_columns.items()
        )
        change_type = F.when(F.col(old_columns["trip_count"]).isNull(), "insert").when(
            ~is_unchanged, "update"
        )
        totals = (
            counts.unionByName(
                existing.withColumnsRenamed(old_columns), allowMissingColumns=True
            )
            .repartition(*CELL)
            .groupBy(*CELL_WINDOW)
            .agg(
                F.sum("trip_count").alias("trip_count"),
                *(F.max(name).alias(name) for name in old_columns.values()),
            )
        )
        return with_lags(totals, self.grid).select(
            *CELL_WINDOW, change_type.alias("change"), *self._values
        )


def _window_date() -> Column:
    return F.to_date("window_start")


def _collect_distinct_days(df: DataFrame) -> list[int]:
    """Collect the distinct window dates as epoch days. Only one value per day reaches the driver."""
    return [
        day for (day,) in df.select(F.unix_date(_window_date())).distinct().collect()
    ]


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` to the given (cell, window) keys, pruning the partitions of all other days."""
    return df.filter(on_days("day", _collect_distinct_days(keys))).join(
        keys, [*CELL_WINDOW], "left_semi"
    )
