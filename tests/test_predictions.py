"""Tests for reports, exports and upserts from the prediction log."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import PREDICTION_LOG_SCHEMA, make_timestamp, make_prediction_row
from tripdemand.jobs import maps
from tripdemand.jobs.maps import export_frames, read_frames
from tripdemand.operators import frames, predictions
from tripdemand.plans.predictions import (
    daily_prediction_metrics,
    evaluate_stream_output,
    prediction_error_by_hour,
    stream_upsert_predictions,
)
from tripdemand.plans.training import baseline_model_metrics
from tripdemand.streaming import upsert


def create_prediction_log_df(spark, *rows):
    return samples.table(spark, PREDICTION_LOG_SCHEMA, rows)


def read_json_lines(directory):
    return [
        json.loads(line)
        for file in sorted(Path(directory).glob("*.json"))
        for line in file.read_text().splitlines()
    ]


def test_latest_revision_is_selected_by_epoch_then_count_then_prediction(spark):
    revisions = [(1, 9, 9), (2, 3, 9), (2, 4, 1), (2, 4, 2), (2, 4, 2)]
    log_df = create_prediction_log_df(
        spark,
        *(
            make_prediction_row(epoch, make_timestamp("08:00"), *pair)
            for epoch, *pair in revisions
        ),
    )
    assert collect_tuples(predictions.latest_predictions_with_errors(log_df)) == [
        (make_timestamp("08:00"), -73.99, 40.75, 2, 4.0, 2.0, -2.0, 2.0, 2)
    ]


def test_accuracy_metrics_match_known_values(spark):
    log_df = create_prediction_log_df(
        spark,
        *(
            make_prediction_row(1, make_timestamp("08:00"), *pair)
            for pair in [(10, 12), (20, 17), (30, 30), (40, 45)]
        ),
    )
    metrics = predictions.evaluate_predictions(log_df).first()
    assert (metrics.mae, metrics.rmse, metrics.r2) == pytest.approx(
        (2.5, 3.082207, 0.924)
    )


def test_r2_is_null_for_constant_demand(spark):
    log_df = create_prediction_log_df(
        spark,
        *(
            make_prediction_row(1, make_timestamp("08:00"), 0.1, predicted)
            for predicted in range(9)
        ),
    ).repartition(3)
    assert predictions.evaluate_predictions(log_df).first().r2 is None


@pytest.mark.parametrize(
    "query",
    [
        evaluate_stream_output,
        daily_prediction_metrics,
        prediction_error_by_hour,
        baseline_model_metrics,
    ],
)
def test_r2_is_null_for_constant_demand_regardless_of_partitioning(
    spark, tmp_path, many_partitions, query
):
    zone_counts = {
        make_timestamp(f"{hour:02}:00", 27 + hour % 5): 49 + hour**2
        for hour in range(24)
    }
    zone_windows = [
        (start, -74 + zone / 100)
        for start, zone_count in zone_counts.items()
        for zone in range(zone_count)
    ]
    tables_dir = samples.write_tables(
        tmp_path,
        prediction_log=[
            make_prediction_row(1, start, 1, 2, lon) for start, lon in zone_windows
        ],
        demand_history=[
            samples.make_history_row(start, 1, 2, 2, lon)
            for start, lon in zone_windows[:147]
        ],
    )
    assert set(collect_tuples(query(spark, tables_dir).select("r2"))) == {(None,)}


def test_window_mae_uses_rounded_display_values(spark):
    log_df = create_prediction_log_df(
        spark,
        make_prediction_row(1, make_timestamp("08:00"), 10, 10.04),
        make_prediction_row(1, make_timestamp("08:00"), 20, 20.14, lon=-73.98),
    )
    assert collect_tuples(frames.window_mae(log_df)) == [
        (make_timestamp("08:00"), 2, 0.05)
    ]


def test_heatmap_weights_are_normalized_globally_and_null_without_demand(spark):
    weights_df = frames.build_heatmap_points(
        create_prediction_log_df(
            spark,
            make_prediction_row(1, make_timestamp("08:00"), 2, 8),
            make_prediction_row(1, make_timestamp("09:00"), 4, -2),
        )
    )
    assert sorted(row[3:] for row in collect_tuples(weights_df)) == [
        (0.25, 1.0),
        (0.5, -0.25),
    ]
    assert collect_tuples(
        frames.build_heatmap_points(
            create_prediction_log_df(
                spark, make_prediction_row(1, make_timestamp("08:00"), 0, -1)
            )
        )
    )[0][3:] == (None, None)


def test_large_frame_is_split_into_parts_without_changing_entries(
    spark, awkward_tables, many_partitions
):
    log_df = spark.read.parquet(f"{awkward_tables}/prediction_log.parquet")
    unsplit_df = frames.build_demand_frames(log_df)
    split_df = frames.build_demand_frames(log_df, entries_per_part=8)
    assert max(len(row.entries) for row in split_df.collect()) == 8
    assert_same_rows(
        collect_tuples(frames.explode_frame_entries(split_df)),
        collect_tuples(frames.explode_frame_entries(unsplit_df)),
    )


def test_export_writes_json_lines_and_overwrites_previous_export(
    spark, awkward_tables, tmp_path, many_partitions
):
    export_path = f"{tmp_path}/export"
    export_frames(spark, f"{awkward_tables}/prediction_log.parquet", export_path)
    frame_times = [
        line["frame_time"] for line in read_json_lines(f"{export_path}/timeline")
    ]
    assert frame_times == sorted(
        row.frame_time for row in read_frames(spark, export_path).collect()
    )

    rows = [
        make_prediction_row(1, make_timestamp("08:00"), 1, 1),
        make_prediction_row(2, make_timestamp("08:00"), 3, 2.26),
        make_prediction_row(1, make_timestamp("08:00"), 5, 5, -74.0),
    ]
    export_frames(
        spark,
        samples.write(tmp_path / "log", PREDICTION_LOG_SCHEMA, rows),
        export_path,
        latest_only=True,
    )
    entries = [
        {"lon": -74.0, "lat": 40.75, "real": 5.0, "pred": 5.0},
        {"lon": -73.99, "lat": 40.75, "real": 3.0, "pred": 2.3},
    ]
    frame = {"frame_time": "2009-01-27 08:00:00", "mae": 0.35, "part_count": 1}
    assert read_json_lines(f"{export_path}/frames") == [
        frame | {"part": 1, "first_position": 1, "entries": entries}
    ]
    assert read_json_lines(f"{export_path}/timeline") == [frame | {"entry_count": 2}]


def test_frame_parts_include_part_number_and_part_count(spark):
    log_df = create_prediction_log_df(
        spark,
        *[make_prediction_row(1, make_timestamp("08:00"), 1, 1)] * 5,
        *[make_prediction_row(1, make_timestamp("09:00"), 1, 1)] * 2,
    )
    parts = collect_tuples(
        frames.build_demand_frames(log_df, 2).select(
            "part_count", "part", "first_position", F.size("entries")
        )
    )
    assert sorted(parts) == [(1, 1, 1, 2), (3, 1, 1, 2), (3, 2, 3, 2), (3, 3, 5, 1)]


def test_export_scans_prediction_log_twice(spark, tmp_path, monkeypatch):
    tracked_df, get_scan_count = samples.track_scans(
        create_prediction_log_df(
            spark,
            *(
                make_prediction_row(1, make_timestamp(f"{hour:02}:00"), 1, 1)
                for hour in range(24)
            ),
        )
    )
    monkeypatch.setattr(maps, "read_predictions", lambda *_: tracked_df)
    export_frames(spark, "", str(tmp_path))
    assert get_scan_count() == 2


def read_current_rows(spark, table_path):
    return sorted(
        collect_tuples(
            upsert.read_current_table(spark, table_path).select(
                "window_start", "epoch_id", "prediction"
            )
        )
    )


def test_upsert_resumes_from_checkpoint_and_skips_stale_revisions_and_unchanged_partitions(
    spark, tmp_path
):
    source_path = tmp_path / "log"
    table_path = f"{tmp_path}/table"
    checkpoint_path = f"{tmp_path}/checkpoint"
    initial_rows = [
        make_prediction_row(5, make_timestamp("08:00"), 1, 1),
        make_prediction_row(1, make_timestamp("09:00"), 1, 1),
        make_prediction_row(1, make_timestamp("08:00", 28), 1, 1),
    ]
    upsert.start_upsert(
        spark,
        samples.write(source_path, PREDICTION_LOG_SCHEMA, initial_rows),
        table_path,
        checkpoint_path,
    ).awaitTermination()
    hour_8_files = sorted(Path(table_path).glob("*/window_hour=8/*.parquet"))

    new_rows = [
        make_prediction_row(4, make_timestamp("08:00"), 9, 9),
        make_prediction_row(2, make_timestamp("09:00"), 2, 2),
        make_prediction_row(2, make_timestamp("10:00"), 3, 3),
    ]
    samples.write(
        source_path,
        PREDICTION_LOG_SCHEMA,
        new_rows + new_rows,
        files=2,
        prefix="second",
    )
    upsert.start_upsert(
        spark, str(source_path), table_path, checkpoint_path, max_files_per_batch=1
    ).awaitTermination()

    expected = [
        (make_timestamp("08:00"), 5, 1),
        (make_timestamp("09:00"), 2, 2),
        (make_timestamp("10:00"), 2, 3),
        (make_timestamp("08:00", 28), 1, 1),
    ]
    assert read_current_rows(spark, table_path) == expected
    assert (
        len(hour_8_files) == 2
        and sorted(Path(table_path).glob("*/window_hour=8/*.parquet")) == hour_8_files
    )


def test_log_replay_handles_extreme_epoch_ids(spark, tmp_path):
    rows = [
        make_prediction_row(epoch, make_timestamp("08:00"), 1, 1)
        for epoch in (2**63 - 1, 0, -(2**63))
    ]
    merged_df = stream_upsert_predictions(
        spark, samples.write_tables(tmp_path, prediction_log=rows)
    )
    assert collect_tuples(merged_df.select("epoch_id")) == [(2**63 - 1,)]


def test_upsert_retry_after_failed_partition_swap_loses_no_data(spark, tmp_path):
    table_path = tmp_path / "table"
    staging_path = f"{tmp_path}/pending"
    table_path.mkdir()
    upsert.upsert_batch(
        create_prediction_log_df(
            spark, make_prediction_row(1, make_timestamp("08:00"), 1, 1)
        ),
        0,
        str(table_path),
        staging_path,
    )
    batch_df = create_prediction_log_df(
        spark, make_prediction_row(2, make_timestamp("08:15"), 2, 2)
    )
    upsert.upsert_batch(batch_df, 1, str(table_path), staging_path)
    (partition_file,) = table_path.glob("*/window_hour=8/*.parquet")
    partition_file.unlink()

    upsert.upsert_batch(batch_df, 1, str(table_path), staging_path)
    assert read_current_rows(spark, str(table_path)) == [
        (make_timestamp("08:00"), 1, 1),
        (make_timestamp("08:15"), 2, 2),
    ]
