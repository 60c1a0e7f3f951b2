"""Table schemas and required-column validation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

ROW_ID = "row_id"
CELL = ("cell_x", "cell_y")
CELL_WINDOW = ("window_start", *CELL)
ZONE = ("zone_lon", "zone_lat")
ZONE_WINDOW = ("window_start", *ZONE)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIP_SCHEMA = schema(
    vendor_name=STRING,
    trip_pickup_datetime=TIMESTAMP,
    trip_dropoff_datetime=TIMESTAMP,
    passenger_count=LONG,
    **dict.fromkeys(
        ("trip_distance", "start_lon", "start_lat", "rate_code", "store_and_forward"),
        DOUBLE,
    ),
    **dict.fromkeys(("end_lon", "end_lat"), DOUBLE),
    payment_type=STRING,
    **dict.fromkeys(
        ("fare_amt", "surcharge", "mta_tax", "tip_amt", "tolls_amt", "total_amt"),
        DOUBLE,
    ),
)
EVENT_SCHEMA = schema(pickup_datetime=TIMESTAMP, start_lon=DOUBLE, start_lat=DOUBLE)
PAYLOAD_SCHEMA = schema(pickup_datetime=STRING, start_lon=DOUBLE, start_lat=DOUBLE)
MESSAGE_SCHEMA = schema(
    msg_offset=LONG, arrived_at=TIMESTAMP, msg_key=STRING, msg_value=STRING
)
CELL_COUNT_SCHEMA = schema(
    window_start=TIMESTAMP, cell_x=LONG, cell_y=LONG, trip_count=LONG
)
PREDICTION_LOG_SCHEMA = schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    zone_lon=DOUBLE,
    zone_lat=DOUBLE,
    trip_count=DOUBLE,
    prediction=DOUBLE,
    epoch_id=LONG,
)


class MissingColumnsError(ValueError):
    """Raised when an input DataFrame is missing required columns."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"Required columns are missing: {', '.join(columns)}")


def missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that are missing from ``df``, compared case-insensitively."""
    existing_columns = {name.lower() for name in df.columns}
    return [name for name in columns if name.lower() not in existing_columns]


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing every missing column."""
    if missing := missing_columns(df, columns):
        raise MissingColumnsError(missing)
    return df
