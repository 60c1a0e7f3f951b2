"""Generate all exploratory reports on raw trips from one entry point, using four scans.

One scan profiles the columns and one draws the sample shared by all sampled reports. A third computes the
pickup and dropoff bounding boxes, and the last computes the aggregates for all remaining reports.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from operator import call

from pyspark.sql import DataFrame, SparkSession

from tripdemand.operators import (
    cleaning,
    distributions,
    patterns,
    profiling,
    sampling,
    spatial,
)
from tripdemand.operators.literals import create_literal_table
from tripdemand.operators.raw_columns import DROPOFF_POSITION, PICKUP_POSITION
from tripdemand.operators.tallies import AggregationSpec, aggregate_grouping_sets
from tripdemand.schemas import LONG, ROW_ID, STRING, missing_columns, schema
from tripdemand.session import run_concurrently
from tripdemand.sources.tables import overwrite
from tripdemand.sources.trip_files import read_trips
from tripdemand.workspace import materialize

log = logging.getLogger(__name__)

INDEX = schema(
    section=STRING, report=STRING, status=STRING, row_count=LONG, missing_columns=STRING
)


class Scan(Enum):
    """Report sources other than aggregation specs."""

    PROFILE = auto()
    SAMPLE = auto()


@dataclass(frozen=True)
class Report:
    """A report definition. ``build`` transforms ``source``; ``columns`` lists any additional required columns."""

    section: str
    name: str
    source: Scan | AggregationSpec
    build: Callable[[DataFrame], DataFrame] = lambda df: df
    columns: Sequence[str] = ()

    def missing_from(self, trips: DataFrame) -> list[str]:
        source_columns = (
            self.source.columns if isinstance(self.source, AggregationSpec) else ()
        )
        return missing_columns(trips, (*source_columns, *self.columns))


def explore_trips(spark: SparkSession, raw_path: str, output: str) -> DataFrame:
    """Write every report as Parquet to ``output/<report>``, and return the index stored in ``output/index``.

    Reports with missing input columns are skipped, and the index lists those columns. Any other error fails the job.
    """
    trips_with_id = read_trips(spark, raw_path, with_row_id=True)
    trips = trips_with_id.drop(ROW_ID)
    reports = _reports(trips)
    sources = _materialize_sources(
        trips_with_id, [report for report in reports if not report.missing_from(trips)]
    )

    def write_report(report: Report) -> tuple:
        if missing := ", ".join(report.missing_from(trips)):
            log.warning(
                "Skipping %s, for which these columns are missing: %s",
                report.name,
                missing,
            )
            return report.section, report.name, "skipped", None, missing
        source_df = sources[report.source]
        input_df = (
            report.source.finish(source_df)
            if isinstance(report.source, AggregationSpec)
            else source_df
        )
        report_df = overwrite(report.build(input_df), f"{output}/{report.name}")
        return report.section, report.name, "written", report_df.count(), None

    return overwrite(
        create_literal_table(
            spark, run_concurrently(spark, write_report, reports), INDEX
        ),
        f"{output}/index",
    )


def _reports(trips: DataFrame) -> list[Report]:
    hourly_spec = patterns.hourly_pickups_spec()
    raster_spec = spatial.raster_counts_spec()
    pickup_spec, dropoff_spec = spatial.density_grid_specs(
        trips, [PICKUP_POSITION, DROPOFF_POSITION]
    )
    coordinate_columns = (*PICKUP_POSITION, *DROPOFF_POSITION)
    return [
        Report("quality", "column_profile", Scan.PROFILE),
        Report("quality", "null_profile", Scan.PROFILE, profiling.rank_nulls),
        Report(
            "quality",
            "sampled_duplicates",
            Scan.SAMPLE,
            sampling.sampled_duplicate_count,
        ),
        Report("quality", "cleaning_audit", cleaning.cleaning_audit_spec()),
        Report("time", "trips_by_hour", hourly_spec, patterns.trips_by_hour),
        Report("time", "trips_by_weekday", hourly_spec, patterns.trips_by_weekday),
        Report("time", "trips_by_month", hourly_spec, patterns.trips_by_month),
        Report("time", "trips_by_year", hourly_spec, patterns.trips_by_year),
        Report(
            "distributions",
            "distance_histogram",
            distributions.amount_histogram_spec("trip_distance"),
        ),
        Report(
            "distributions",
            "duration_histogram",
            distributions.duration_histogram_spec(),
        ),
        Report(
            "distributions",
            "fare_histogram",
            distributions.amount_histogram_spec("fare_amt"),
        ),
        Report(
            "distributions", "speed_histogram", distributions.speed_histogram_spec()
        ),
        Report(
            "distributions", "fare_by_distance", distributions.fare_by_distance_spec()
        ),
        Report("payments", "passenger_frequency", patterns.passenger_frequency_spec()),
        Report(
            "payments",
            "payment_frequency",
            patterns.payment_frequency_spec(),
            patterns.rank_payments,
        ),
        Report("payments", "tip_pct_by_hour", patterns.tip_percentage_spec()),
        Report("maps", "pickup_density", pickup_spec),
        Report("maps", "dropoff_density", dropoff_spec),
        Report(
            "maps",
            "map_points",
            Scan.SAMPLE,
            sampling.sample_map_points,
            coordinate_columns,
        ),
        Report(
            "maps",
            "trip_endpoints",
            Scan.SAMPLE,
            sampling.sample_endpoints,
            coordinate_columns,
        ),
        Report("maps", "pickup_raster", raster_spec, spatial.shade_raster),
        Report("maps", "pickup_raster_legend", raster_spec, spatial.raster_summary),
    ]


def _materialize_sources(
    trips_with_id: DataFrame, reports: Sequence[Report]
) -> dict[Scan | AggregationSpec, DataFrame]:
    """Materialize the report sources. All samples use the same random draws, so the largest contains the others."""
    trips = trips_with_id.drop(ROW_ID)
    specs = list(
        dict.fromkeys(
            report.source
            for report in reports
            if isinstance(report.source, AggregationSpec)
        )
    )
    scans = (
        lambda: materialize(profiling.column_profile(trips)),
        lambda: materialize(
            sampling.sample_rows(
                trips_with_id, max(sampling.CHECK_FRACTION, sampling.MAP_FRACTION)
            )
        ),
        lambda: aggregate_grouping_sets(trips, specs),
    )
    profile, sample, aggregates = run_concurrently(trips.sparkSession, call, scans)
    return {
        Scan.PROFILE: profile,
        Scan.SAMPLE: sample,
        **dict(zip(specs, aggregates, strict=True)),
    }
