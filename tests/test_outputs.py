"""Tests that jobs overwrite only their own previous output."""

from pathlib import Path

import pytest

from tests.compare import collect_tuples
from tripdemand.jobs.maps import export_frames
from tripdemand.models.store import save_model
from tripdemand.plans.inputs import table_path
from tripdemand.sources import files
from tripdemand.sources.tables import overwrite


def test_overwrite_rejects_input_table_and_input_file_paths(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/raw")
    raw_df = spark.read.parquet(f"{tmp_path}/raw")
    for path in (f"{tmp_path}/raw", raw_df.inputFiles()[0]):
        with pytest.raises(FileExistsError):
            overwrite(raw_df.limit(1), path)
    assert raw_df.count() == 5


def test_overwrite_replaces_incomplete_write_and_previous_output(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    overwrite(spark.range(5), str(tmp_path))
    assert collect_tuples(overwrite(spark.range(7, 8), str(tmp_path))) == [(7,)]


def test_write_can_be_retried_after_partial_failure(spark, tmp_path):
    with pytest.raises(OSError, match="disk full"), files.own_output(
        spark, str(tmp_path)
    ) as output_dir:
        Path(output_dir, "part-0").touch()
        raise OSError("disk full")
    assert collect_tuples(overwrite(spark.range(1), str(tmp_path))) == [(0,)]
