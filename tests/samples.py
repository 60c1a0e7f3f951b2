"""Builders for small test tables. All rows are synthetic, including the malformed timestamps and messages."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

NAN, INF = math.nan, math.inf
QUARTER_HOUR = timedelta(minutes=15)

# Default coordinates for sample rows, and the grid cell that contains them.
LON, LAT = -73.985, 40.755
CELL_X, CELL_Y = -7399, 4075

_TEXT = pa.string()
_WHOLE = pa.int64()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_ZONE_WINDOW_FIELDS = {
    "window_start": _TIME,
    "window_end": _TIME,
    "zone_lon": _NUMBER,
    "zone_lat": _NUMBER,
}
_CALENDAR_COLUMNS = ("hour", "dayofweek", "is_weekend", "is_rush_hour", "is_late_night")

TRIPS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("vendor_name", "trip_pickup_datetime", "trip_dropoff_datetime"), _TEXT
        ),
        "passenger_count": _WHOLE,
        **dict.fromkeys(
            (
                "trip_distance",
                "start_lon",
                "start_lat",
                "rate_code",
                "store_and_forward",
            ),
            _NUMBER,
        ),
        **dict.fromkeys(("end_lon", "end_lat"), _NUMBER),
        "payment_type": _TEXT,
        **dict.fromkeys(
            ("fare_amt", "surcharge", "mta_tax", "tip_amt", "tolls_amt", "total_amt"),
            _NUMBER,
        ),
    }
)
EVENTS_SCHEMA = pa.schema(
    {"pickup_datetime": _TIME, "start_lon": _NUMBER, "start_lat": _NUMBER}
)
MESSAGES_SCHEMA = pa.schema(
    {"msg_offset": _WHOLE, "arrived_at": _TIME, "msg_key": _TEXT, "msg_value": _TEXT}
)
HISTORY_SCHEMA = pa.schema(
    {
        **_ZONE_WINDOW_FIELDS,
        "trip_count": _WHOLE,
        **dict.fromkeys(_CALENDAR_COLUMNS, _WHOLE),
        "lag_1": _NUMBER,
        "lag_2": _NUMBER,
    }
)
PREDICTION_LOG_SCHEMA = pa.schema(
    {
        "epoch_id": _WHOLE,
        **_ZONE_WINDOW_FIELDS,
        "trip_count": _NUMBER,
        "prediction": _NUMBER,
    }
)

TABLE_SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "pickup_events": EVENTS_SCHEMA,
    "trip_messages": MESSAGES_SCHEMA,
    "demand_history": HISTORY_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
}

INVALID_TIMESTAMPS = (
    *(
        "",
        "soon",
        "2009-02-30 08:00:00",
        "2009-01-27 25:00:00",
        "27/01/2009 08:00",
        "08:15",
        "2009",
    ),
    *("2009-01-27 08:00:00 PST", "2009-01-27 8", "2009-01-27 8:0:0", "2009-01-27T"),
)


def make_timestamp(time_of_day: str, day: int = 27) -> datetime:
    """Return a naive datetime, treated as UTC, on the given day of January 2009. The 27th is a Tuesday."""
    return datetime.fromisoformat(f"2009-01-01 {time_of_day}") + timedelta(days=day - 1)


def table(spark: SparkSession, schema: pa.Schema, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def columns(spark: SparkSession, **values: Sequence) -> DataFrame:
    """Create a DataFrame from lists of column values, inferring the schema."""
    return spark.createDataFrame(pa.table(values))


def track_scans(rows: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented DataFrame and a function that reports its scan count (rows read / total rows)."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)
    row_count = rows.count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), lambda: rows_read.value / row_count


def write(
    output_dir: Path,
    schema: pa.Schema,
    rows: Iterable[dict],
    files: int = 1,
    prefix: str = "part",
) -> str:
    """Write the rows round-robin across Parquet files in ``output_dir``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    all_rows = list(rows)
    for index in range(files):
        partition = pa.Table.from_pylist(all_rows[index::files], schema)
        pq.write_table(
            partition, output_dir / f"{prefix}-{index}.parquet", row_group_size=2_000
        )
    return str(output_dir)


def write_tables(data_dir: Path, **rows: Sequence[dict]) -> str:
    """Write all five tables to ``data_dir``. Tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write(
            data_dir / f"{name}.parquet",
            schema,
            rows.get(name, ()),
            files=3 if name in rows else 1,
        )
    return str(data_dir)


def make_trip(
    pickup: datetime = make_timestamp("08:00"),
    seconds: float = 600,
    **overrides: object,
) -> dict:
    """Build a trip whose defaults pass every cleaning rule, then apply ``overrides``."""
    defaults = {
        "vendor_name": "A",
        "trip_pickup_datetime": str(pickup),
        "trip_dropoff_datetime": str(pickup + timedelta(seconds=seconds)),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "start_lon": LON,
        "start_lat": LAT,
        "end_lon": -73.95,
        "end_lat": 40.78,
        "payment_type": "Cash",
        "fare_amt": 10.0,
        "tip_amt": 1.0,
    }
    return defaults | overrides


def event(
    pickup: datetime | None, lon: float | None = LON, lat: float | None = LAT
) -> dict:
    return {"pickup_datetime": pickup, "start_lon": lon, "start_lat": lat}


def make_payload(
    pickup: object, lon: object = LON, lat: object = LAT, **extra_fields: object
) -> str:
    """Build the JSON payload of a message."""
    return json.dumps(
        {"pickup_datetime": pickup, "start_lon": lon, "start_lat": lat, **extra_fields},
        default=str,
    )


def messages(*batches: Iterable[str | None]) -> list[dict]:
    """Build message archive rows, with one batch of payloads arriving per day starting on January 27."""
    arrivals = (
        (make_timestamp("23:00", 27 + index), payload)
        for index, batch in enumerate(batches)
        for payload in batch
    )
    return [
        {
            "msg_offset": offset,
            "arrived_at": arrived_at,
            "msg_key": None,
            "msg_value": payload,
        }
        for offset, (arrived_at, payload) in enumerate(arrivals)
    ]


def make_prediction_row(
    epoch_id: int, start: datetime, actual: float, predicted: float, lon: float = -73.99
) -> dict:
    """Build a prediction log row."""
    zone_window = {
        "window_start": start,
        "window_end": start + QUARTER_HOUR,
        "zone_lon": lon,
        "zone_lat": 40.75,
    }
    return {
        "epoch_id": epoch_id,
        **zone_window,
        "trip_count": float(actual),
        "prediction": float(predicted),
    }


def make_history_row(
    start: datetime,
    trip_count: int | None,
    lag_1: float,
    lag_2: float,
    lon: float = -73.99,
) -> dict:
    """Build a feature table row. The latitude is fixed, so that feature is constant across rows."""
    return {
        "window_start": start,
        "window_end": start + QUARTER_HOUR,
        "zone_lon": lon,
        "zone_lat": 40.75,
        "trip_count": trip_count,
        "hour": start.hour,
        "dayofweek": start.isoweekday() % 7 + 1,
        "is_weekend": int(start.isoweekday() >= 6),
        "is_rush_hour": int(7 <= start.hour <= 9 or 17 <= start.hour <= 19),
        "is_late_night": int(start.hour >= 22 or start.hour <= 3),
        "lag_1": float(lag_1),
        "lag_2": float(lag_2),
    }


def make_learnable_history() -> list[dict]:
    """Build a month of complete rows whose demand depends mainly on ``lag_1``, and less on ``lag_2`` and rush hour."""
    rng, rows = random.Random(1), []
    for hours in range(31 * 24):
        start = make_timestamp("00:00", 1) + timedelta(hours=hours)
        for lon in (-73.99, -73.98, -73.97):
            row = make_history_row(
                start, 0, rng.randint(1, 99), rng.randint(1, 99), lon
            )
            mean_demand = (
                0.8 * row["lag_1"] + 0.1 * row["lag_2"] + 5 * row["is_rush_hour"]
            )
            rows.append(row | {"trip_count": max(1, round(rng.gauss(mean_demand, 2)))})
    return rows


def make_incomplete_history() -> list[dict]:
    """Build rows with missing values in every split, using extreme demand to expose any model that includes them."""
    missing_values = (
        {"trip_count": None},
        {"lag_1": None},
        {"lag_2": NAN},
        {"hour": None},
        {"is_late_night": None},
    )
    return [
        make_history_row(
            make_timestamp("00:00", day) + index * QUARTER_HOUR,
            100_000,
            1,
            1,
            lon=-73.5,
        )
        | override
        for day in (3, 23, 29)
        for index, override in enumerate(missing_values)
    ]


INVALID_PAYLOADS = (
    None,
    "",
    "null",
    "pickup;-73.9;40.7",
    "[-73.9, 40.7]",
    f"[{make_payload(make_timestamp('01:00'))}]",
    make_payload(make_timestamp("01:00"))[:-1],
    make_payload(make_timestamp("01:00"), note="cut off here")[:-5],
    make_payload(make_timestamp("01:00")) + " and more",
    make_payload(make_timestamp("01:00")) + "}",
    make_payload(make_timestamp("01:00")) + "]",
    make_payload(make_timestamp("01:00")) + ',"x":1',
    make_payload(make_timestamp("01:00")) + ',"complete":true} junk',
    'null,"payload":' + make_payload(make_timestamp("01:00")),
    make_payload(make_timestamp("01:00"), speed=NAN),
    make_payload(make_timestamp("01:00")).upper(),
    make_payload(make_timestamp("01:00")).replace('"', "'"),
    json.dumps({"event": json.loads(make_payload(make_timestamp("01:00")))}),
    json.dumps({"pickup_datetime": str(make_timestamp("01:00")), "start_lon": LON}),
    make_payload(None),
    make_payload(20090127),
    *(make_payload(text) for text in INVALID_TIMESTAMPS),
    *(
        make_payload(make_timestamp("01:00"), lon)
        for lon in (None, "-73.985", "NaN", NAN, INF, True, [LON])
    ),
)


def _random_position(rng: random.Random) -> tuple[float, float]:
    return round(rng.uniform(-74.0, -73.97), 5), round(rng.uniform(40.74, 40.76), 5)


def _make_edge_case_trips(rng: random.Random) -> list[dict]:
    def make_random_trip(day: int) -> dict:
        (start_lon, start_lat), (end_lon, end_lat) = _random_position(
            rng
        ), _random_position(rng)
        return make_trip(
            make_timestamp("22:00", day) + timedelta(seconds=rng.randrange(5 * 3600)),
            rng.randrange(60, 3000),
            trip_distance=round(rng.expovariate(0.4), 2),
            fare_amt=round(rng.expovariate(0.1), 1),
            store_and_forward=rng.choice((None, None, None, 0.0, 1.0)),
            start_lon=start_lon,
            start_lat=start_lat,
            end_lon=end_lon,
            end_lat=end_lat,
        )

    float_columns = [field.name for field in TRIPS_SCHEMA if field.type == _NUMBER]
    valid_timestamps = (
        "2009-01-27T00:10:00",
        " 2009-01-27 00:10:00  ",
        "2009-01-27 00:10:00.750",
        "1969-12-31 23:59:59",
    )
    payment_types = (
        "CASH",
        " Cash ",
        "",
        "  ",
        "Crédito",
        "CRÉDITO",
        "Crédito",
        "cash\t",
        "error " * 500,
    )
    boundary_coords = (
        (-74.3, 40.5),
        (-73.7, 40.9),
        (-73.65, 40.45),
        (-74.3, 40.95),
        (-73.99, 40.51),
        (LAT, LON),
    )
    rows = [
        *(make_random_trip(day) for day in (21, 26, 31) for _ in range(300)),
        *(make_random_trip(26) | {name: None} for name in TRIPS_SCHEMA.names),
        *(
            make_random_trip(26) | {name: value}
            for name in float_columns
            for value in (NAN, INF, -INF, 0.0, -0.0, -2.5)
        ),
        *(
            make_random_trip(26) | {"trip_pickup_datetime": text}
            for text in (*INVALID_TIMESTAMPS, *valid_timestamps)
        ),
        *(
            make_random_trip(26) | {"payment_type": payment_type}
            for payment_type in payment_types
        ),
        *(
            make_random_trip(26) | {"passenger_count": count}
            for count in (-1, 0, 6, 7, 2**32 + 1)
        ),
        *(make_trip(seconds=seconds) for seconds in (-60, 0, 0.5, 180, 10_800, 10_801)),
        *(make_trip(start_lon=lon, start_lat=lat) for lon, lat in boundary_coords),
        make_trip(seconds=-600, trip_distance=-2.0),
        make_trip(seconds=3600, trip_distance=100.0),
        make_trip(datetime.min, store_and_forward=1.0),
        {},
    ]
    return rows + [make_trip(make_timestamp("01:05"))] * (len(rows) // 2)


def _make_edge_case_events(rng: random.Random) -> list[dict]:
    timestamps = (
        make_timestamp("22:00", 30) + timedelta(seconds=rng.randrange(5 * 3600))
        for _ in range(300)
    )
    rows = [
        *(event(timestamp, *_random_position(rng)) for timestamp in timestamps),
        *(
            event(make_timestamp("23:00", 30), lon=value)
            for value in (None, NAN, INF, -74.0, -73.995, 0.0, -0.004)
        ),
        event(make_timestamp("23:00", 30), lat=-INF),
        event(None),
        event(datetime(1969, 12, 31, 23, 59, 59)),
    ]
    return rows + [event(make_timestamp("23:59:59", 30))] * (len(rows) // 2)


def _make_edge_case_messages(rng: random.Random) -> list[dict]:
    def make_random_payloads(start: datetime, hours: int) -> list[str]:
        timestamps = (
            start + timedelta(seconds=rng.randrange(hours * 3600))
            for _ in range(60 * hours)
        )
        return [
            make_payload(timestamp, *_random_position(rng)) for timestamp in timestamps
        ]

    stale_payloads = [
        make_payload(make_timestamp("12:00", 2)),
        make_payload(datetime(1969, 12, 31, 23, 59)),
    ]
    first_batch = [
        *make_random_payloads(make_timestamp("00:00"), 5),
        make_payload(make_timestamp("05:00")),
        *stale_payloads,
        *[make_payload(make_timestamp("03:20"))] * 350,
    ]
    last_batch = [
        *make_random_payloads(make_timestamp("02:00"), 6),
        *stale_payloads,
        make_payload(make_timestamp("04:00"), 0, 0, meter={"start_lon": 1}),
    ]
    return messages(first_batch, INVALID_PAYLOADS, last_batch)


def _make_edge_case_predictions(rng: random.Random) -> list[dict]:
    rows = [
        make_prediction_row(
            rng.randrange(6),
            make_timestamp("22:00") + rng.choice((0, 1, 2, 5, 8, 9, 37)) * QUARTER_HOUR,
            rng.choice((1, 2, 2, 2, 3, 40)),
            rng.choice((-1.25, 0.35, 2.0, 2.0, 10.04, 20.14, 41.5)),
            lon=rng.choice((-74.0, -73.99, -73.98, -73.97, 0.0)),
        )
        for _ in range(200)
    ]
    time_outliers = [
        make_prediction_row(9, make_timestamp("12:00", 30), 5, 4),
        make_prediction_row(9, datetime(1, 6, 1), 1, 1),
    ]
    return [*rows, *time_outliers, *[rows[0]] * 100]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write tables containing nulls, NaNs, boundary values, ties and malformed strings.

    In tables that allow duplicates, a third of the rows are copies of a single row.
    """
    rng = random.Random(7)
    return write_tables(
        data_dir,
        trips=_make_edge_case_trips(rng),
        pickup_events=_make_edge_case_events(rng),
        trip_messages=_make_edge_case_messages(rng),
        demand_history=make_learnable_history() + make_incomplete_history(),
        prediction_log=_make_edge_case_predictions(rng),
    )
