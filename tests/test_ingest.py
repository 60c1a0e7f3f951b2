"""Tests for ingesting raw files with schema drift: differing columns, name casing and types."""

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_tuples
from tests.samples import LAT, LON, make_timestamp, make_trip
from tripdemand.jobs.ingest import ingest_trips
from tripdemand.operators.cleaning import clean_trips
from tripdemand.sources import files
from tripdemand.sources.trip_files import read_trips


@pytest.fixture
def raw(tmp_path):
    """Write one trip per file, each with a unique fare. One directory contains two different schemas."""
    typed_timestamps = {
        "trip_pickup_datetime": make_timestamp("08:00"),
        "trip_dropoff_datetime": make_timestamp("11:00") + timedelta(seconds=0.5),
    }
    row_by_file = {
        "a/first": {
            name: value
            for name, value in make_trip(fare_amt=1.0).items()
            if name != "tip_amt"
        },
        "b 2009/new[1]": {
            name.upper(): value
            for name, value in make_trip(
                fare_amt=2.0, cab=7, **typed_timestamps
            ).items()
        },
        "b 2009/old": make_trip(
            fare_amt="3",
            passenger_count="4.0",
            trip_distance="NaN",
            cab="K9",
            source="meter",
        ),
        "c/broken": make_trip(fare_amt=4.0, trip_pickup_datetime="soon"),
    }
    for name, row in row_by_file.items():
        path = tmp_path / "raw" / f"{name}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist([row]), path)
    return f"{tmp_path}/raw"


def test_reads_column_missing_from_first_file(spark, raw):
    trips_df = read_trips(spark, f"{raw}/{{a,c}}/*.parquet")
    assert sorted(
        collect_tuples(trips_df.select("fare_amt", "tip_amt", "trip_pickup_datetime"))
    ) == [
        (1.0, None, "2009-01-27 08:00:00"),
        (4.0, 1.0, "soon"),
    ]


def test_ingested_table_preserves_all_rows_and_columns_and_can_be_cleaned(
    spark, raw, tmp_path
):
    table_path = tmp_path / "table"
    ingested_df = ingest_trips(spark, f"{raw}/*", str(table_path)).orderBy("fare_amt")
    assert collect_tuples(
        ingested_df.select(
            "source", "pickup_month", "tip_amt", "cab", "raw_source", "is_clean"
        )
    ) == [
        ("a", "2009-01", None, None, None, True),
        ("b 2009", "2009-01", 1.0, "7", None, True),
        ("b 2009", "2009-01", 1.0, "K9", "meter", True),
        ("c", None, 1.0, None, None, False),
    ]
    assert (
        collect_tuples(clean_trips(read_trips(spark, str(table_path))))
        == [(make_timestamp("08:00"), LON, LAT)] * 3
    )

    report = files.read_json(spark, f"{table_path}/_sources.json")
    assert (
        "tip_amt" in report["a"]["missing"] and "tip_amt" not in report["c"]["missing"]
    )
    assert (report["b 2009"]["rows"], report["b 2009"]["extra"]) == (
        2,
        ["cab", "source"],
    )
    assert report["b 2009"]["differently_typed"]["fare_amt"] == ["string"]

    assert ingest_trips(spark, f"{raw}/c", str(table_path)).count() == 1
    assert not Path(table_path, "pickup_month=2009-01").exists()


def test_ingest_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No raw trip files"):
        ingest_trips(spark, str(tmp_path), f"{tmp_path}/table")
