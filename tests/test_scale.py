"""Scalability tests covering physical plans and recovery from task failures and executor loss."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_tuples
from tripdemand import workspace
from tripdemand.functions.times import on_days
from tripdemand.operators import cleaning, ordering
from tripdemand.operators.demand import demand_features
from tripdemand.operators.messages import decode_events
from tripdemand.operators.quantiles import QUARTILES, Distribution
from tripdemand.plans import (
    demand,
    distributions,
    inputs,
    maps,
    patterns,
    predictions,
    quality,
    training,
)
from tripdemand.session import (
    SHUFFLE_PARTITIONS,
    get_fixed_partition_count,
    run_concurrently,
    temporary_settings,
)


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        quality.profile_trip_columns,
        quality.sample_trips,
        patterns.payment_frequency,
        distributions.speed_histogram,
        maps.pickup_density_grid,
        demand.zone_lag_coverage,
        training.baseline_model_metrics,
        training.saved_model_permutation_importance,
        predictions.heat_points,
        predictions.logged_error_by_quartile,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, awkward_tables, plan_of, query):
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop",
        plan_of(query(spark, awkward_tables)),
    )


def test_features_use_one_pruned_filtered_scan_and_aggregate_before_shuffle(
    spark, awkward_tables, plan_of
):
    plan = plan_of(
        demand_features(cleaning.clean_trips(inputs.trips(spark, awkward_tables)))
    )
    (scan,) = re.findall("FileScan.*", plan)
    assert "fare_amt" not in scan
    assert (
        "GreaterThan(trip_distance,0.1)" in scan
        and "LessThanOrEqual(start_lat,40.9)" in scan
    )
    assert plan.count("Exchange") == 2 and plan.index("partial_count") > plan.rindex(
        "Exchange"
    )
    assert plan.count("as timestamp") == 2


def test_messages_are_parsed_once(spark, awkward_tables, plan_of):
    assert (
        plan_of(decode_events(inputs.messages(spark, awkward_tables))).count(
            "from_json"
        )
        == 1
    )


def test_split_bounds_are_pushed_down_to_scan(spark, awkward_tables, plan_of):
    assert "LessThan(window_start,2009-01-27" in plan_of(
        training.train_validation_vectors(spark, awkward_tables)
    )


@pytest.mark.parametrize(
    "query",
    [
        demand.zone_demand_lags,
        training.permute_feature_column,
        predictions.latest_predictions,
    ],
)
def test_large_results_avoid_single_partition_shuffle(
    spark, awkward_tables, plan_of, query
):
    assert "SinglePartition" not in plan_of(query(spark, awkward_tables))


def test_day_filter_prunes_partitions(spark, plan_of, tmp_path):
    days_df = spark.range(3).withColumn(
        "day", F.date_from_unix_date(F.col("id").cast("int"))
    )
    days_df.write.partitionBy("day").parquet(f"{tmp_path}/table")
    filtered_df = spark.read.parquet(f"{tmp_path}/table").where(on_days("day", [1]))
    assert (
        re.search(r"PartitionFilters: \[[^]]*unix_date", plan_of(filtered_df))
        and filtered_df.first().id == 1
    )


def test_row_numbering_avoids_skew_on_identical_rows(spark):
    identical_df = spark.range(0, 9_000, numPartitions=18).select(
        (F.col("id") < 0).alias("x")
    )
    numbered_df = ordering.add_row_numbers(identical_df, ["x"], "position")
    assert (
        max(
            size
            for _, size in collect_tuples(
                numbered_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 3_500
    )
    assert sorted(position for position, _ in collect_tuples(numbered_df)) == list(
        range(1, 9_001)
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcast_join_is_used_only_within_row_limit(
    spark, plan_of, monkeypatch, limit, join
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", limit)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert join in plan_of(
            spark.range(100).join(workspace.broadcast_if_small(spark.range(10)), "id")
        )


def test_fixed_partition_count_uses_session_config_or_cluster_default(
    spark, monkeypatch
):
    with temporary_settings(spark, {SHUFFLE_PARTITIONS: "11"}):
        assert get_fixed_partition_count(spark) == 11
        spark.conf.unset(SHUFFLE_PARTITIONS)
        assert get_fixed_partition_count(spark) == spark.sparkContext.defaultParallelism
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        assert get_fixed_partition_count(spark) >= 200


def test_row_numbers_and_quantiles_are_correct_after_task_retries(
    spark, many_partitions
):
    def fail_on_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.partitionId() % 2 and not task_context.attemptNumber():
            raise OSError("This failure is part of the test")

    values_df = spark.range(0, 400, numPartitions=4).select(
        (F.col("id") % 100).alias("x")
    )
    flaky_df = values_df.mapInArrow(fail_on_first_attempt, values_df.schema)
    assert sorted(collect_tuples(ordering.add_row_numbers(flaky_df, ["x"], "n"))) == [
        (n + 1, n // 4) for n in range(400)
    ]
    assert collect_tuples(Distribution.of(flaky_df, "x").quantiles(QUARTILES)) == [
        (24, 49, 74)
    ]


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs to simulate losing the executor that held them."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [demand.earliest_events, distributions.fare_histogram, maps.sample_map_points],
)
def test_results_are_unchanged_after_executor_loss(
    spark, awkward_tables, many_partitions, query
):
    result_df = query(spark, awkward_tables)
    expected = collect_tuples(result_df)
    simulate_executor_loss(spark)
    assert expected
    assert_same_rows(collect_tuples(result_df), expected)


def test_shared_directory_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        workspace, "SHARED_FOLDER_SETTING", "spark.setting.that.is.unset"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        workspace.generate_temp_path(spark, "anything")


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
