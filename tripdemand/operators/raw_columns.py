"""Cast raw meter record columns to their expected types, regardless of source column casing or data type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructField

from tripdemand import schemas
from tripdemand.functions.columns import with_pushdown_barrier, alias_columns, quoted
from tripdemand.functions.times import parse_time

PICKUP_TIME = "trip_pickup_datetime"
DROPOFF_TIME = "trip_dropoff_datetime"
PICKUP_POSITION = ("start_lon", "start_lat")
DROPOFF_POSITION = ("end_lon", "end_lat")

EXPECTED_TYPES = {
    field.name: field.dataType
    for field in (*schemas.TRIP_SCHEMA, *schemas.EVENT_SCHEMA)
}


def try_cast_column(field: StructField, target_type: DataType) -> Column:
    """Cast a source column to ``target_type``; values that cannot be cast become null."""
    value = quoted(field.name)
    if _is_string_timestamp(field, target_type):
        return parse_time(value)
    if isinstance(field.dataType, StringType) and isinstance(target_type, IntegralType):
        return F.coalesce(
            value.try_cast(target_type),
            value.try_cast(schemas.DOUBLE).try_cast(target_type),
        )
    return value.try_cast(target_type)


def select_typed_columns(
    raw_df: DataFrame, *columns: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` cast to their expected types, passing the ``carried`` columns through unchanged.

    String timestamps are parsed once, regardless of downstream filters; filters on the other columns
    are still pushed down to the scan.
    """
    source_fields = {
        field.name.lower(): field
        for field in schemas.require_columns(raw_df, columns).schema
    }
    typed_columns = {
        name: try_cast_column(source_fields[name], EXPECTED_TYPES[name])
        for name in columns
    }
    parsed_timestamps = {
        name: typed_columns.pop(name)
        for name in columns
        if _is_string_timestamp(source_fields[name], EXPECTED_TYPES[name])
    }
    return raw_df.select(
        *alias_columns(typed_columns),
        *carried,
        *([with_pushdown_barrier(**parsed_timestamps)] if parsed_timestamps else []),
    ).select(*columns, *carried)


def _is_string_timestamp(field: StructField, target_type: DataType) -> bool:
    return target_type == schemas.TIMESTAMP and isinstance(field.dataType, StringType)
