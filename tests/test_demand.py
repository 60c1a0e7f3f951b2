"""Test demand counts, lags and features, and merging late-arriving data into the stored demand table."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from tests import samples
from tests.compare import assert_same_rows, collect_by_key, collect_tuples
from tests.samples import CELL_X, CELL_Y, EVENTS_SCHEMA, make_timestamp, event
from tripdemand.jobs.demand_table import DemandTable
from tripdemand.operators import demand
from tripdemand.settings import Grid


def create_pickups_df(spark, *timestamps):
    return samples.table(spark, EVENTS_SCHEMA, map(event, timestamps))


def test_lags_cross_midnight_and_are_null_for_empty_windows(spark):
    events = create_pickups_df(
        spark,
        make_timestamp("23:45", 26),
        make_timestamp("23:59", 26),
        make_timestamp("00:00"),
        make_timestamp("00:30"),
        make_timestamp("01:30"),
    )
    rows_by_window = collect_by_key(
        demand.with_lags(demand.count_demand(events)), "window_start"
    )
    assert {
        start: (row["lag_1"], row["lag_2"]) for start, row in rows_by_window.items()
    } == {
        make_timestamp("23:45", 26): (None, None),
        make_timestamp("00:00"): (2, None),
        make_timestamp("00:30"): (None, 1),
        make_timestamp("01:30"): (None, None),
    }


def test_features_require_both_lags_from_same_cell(spark):
    same_cell_events = [
        event(make_timestamp(time_of_day))
        for time_of_day in ("06:30", "06:31", "06:32", "06:45", "06:46", "07:00")
    ]
    features = demand.demand_features(
        samples.table(
            spark,
            EVENTS_SCHEMA,
            [*same_cell_events, event(make_timestamp("07:15"), lon=-73.975)],
        )
    )
    assert collect_tuples(features) == [
        (
            make_timestamp("07:00"),
            make_timestamp("07:15"),
            -73.99,
            40.75,
            1,
            7,
            3,
            0,
            1,
            0,
            2.0,
            3.0,
        )
    ]


def test_cell_size_window_and_lags_are_configurable(spark):
    grid = Grid(cell_degrees=0.5, window=timedelta(hours=1), lag_steps=(24,))
    features = demand.demand_features(
        create_pickups_df(
            spark,
            make_timestamp("08:05", 26),
            make_timestamp("08:55", 26),
            make_timestamp("08:30"),
        ),
        grid,
    )
    assert collect_tuples(features.select("window_end", "zone_lon", "lag_24")) == [
        (make_timestamp("09:00"), -74.0, 2.0)
    ]


@pytest.mark.parametrize(
    "wrong", [{"cell_degrees": 0}, {"window": timedelta(0)}, {"lag_steps": ()}]
)
def test_invalid_grid_is_rejected(wrong):
    with pytest.raises(ValueError, match="must be positive"):
        Grid(**wrong)


def test_dispersion_skips_null_counts_and_requires_two_rows(spark):
    assert collect_tuples(
        demand.demand_dispersion(samples.columns(spark, trip_count=[2, 4, 6, None]))
    ) == [(3, 4, 2, 4, 1)]
    assert collect_tuples(
        demand.demand_dispersion(samples.columns(spark, trip_count=[2]))
    ) == [(1, 2, None, None, None)]


def test_late_merge_across_months_matches_full_rebuild_and_is_idempotent(
    spark, tmp_path
):
    initial_df = create_pickups_df(
        spark,
        make_timestamp("23:30", 31),
        make_timestamp("00:00", 32),
        make_timestamp("00:30", 32),
        make_timestamp("12:00", 30),
    )
    late_df = create_pickups_df(
        spark, make_timestamp("23:31", 31), make_timestamp("23:50", 31)
    )
    table = DemandTable(spark, str(tmp_path))
    table.merge(initial_df, "first")
    unaffected_partition_files = sorted(
        Path(tmp_path, "demand", "day=2009-01-30").iterdir()
    )

    assert_same_rows(
        collect_tuples(table.merge(late_df, "late")),
        [
            (make_timestamp("23:30", 31), CELL_X, CELL_Y, "update", 2, None, None),
            (make_timestamp("23:45", 31), CELL_X, CELL_Y, "insert", 1, 2, None),
            (make_timestamp("00:00", 32), CELL_X, CELL_Y, "update", 1, 1, 2),
        ],
    )
    assert table.merge(late_df, "late").isEmpty()
    rebuilt_df = demand.with_lags(demand.count_demand(initial_df.union(late_df)))
    assert_same_rows(
        collect_tuples(table.read().drop("day")), collect_tuples(rebuilt_df)
    )
    assert (
        sorted(Path(tmp_path, "demand", "day=2009-01-30").iterdir())
        == unaffected_partition_files
    )


def test_merge_rejects_reused_load_name_with_different_data(spark, tmp_path):
    table = DemandTable(spark, str(tmp_path))
    table.merge(create_pickups_df(spark, make_timestamp("08:00")), "monday")
    with pytest.raises(ValueError, match="other pickups"):
        table.merge(
            create_pickups_df(spark, make_timestamp("08:00"), make_timestamp("08:01")),
            "monday",
        )
    assert collect_tuples(table.read().select("trip_count")) == [(1,)]


def test_merge_retry_recovers_from_interrupted_partition_swap(spark, tmp_path):
    initial_df = create_pickups_df(
        spark,
        make_timestamp("08:00"),
        make_timestamp("20:00"),
        make_timestamp("23:45", 26),
    )
    late_df = create_pickups_df(spark, make_timestamp("00:05"))
    table = DemandTable(spark, str(tmp_path))
    table.merge(initial_df, "first")
    table.merge(late_df, "late")
    shutil.rmtree(tmp_path / "demand" / "day=2009-01-27")
    table.merge(late_df, "late")
    rebuilt_df = demand.with_lags(demand.count_demand(initial_df.union(late_df)))
    assert_same_rows(
        collect_tuples(table.read().drop("day")), collect_tuples(rebuilt_df)
    )


def test_merge_rejects_path_traversal_in_load_name(spark, tmp_path):
    with pytest.raises(ValueError, match="name"):
        DemandTable(spark, str(tmp_path)).merge(
            create_pickups_df(spark, make_timestamp("08:00")), "../elsewhere"
        )
