"""DuckDB SQL fragments shared by the ``*_SQL`` reference queries. Timestamps are timezone-naive UTC."""

from __future__ import annotations

from tripdemand.functions.times import ISO_TIME_PATTERN


def utc_timestamp(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def parse_timestamp(column: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({column}), '{ISO_TIME_PATTERN}') THEN try_cast(trim({column}) AS TIMESTAMP) END"


def with_lags(counts_table: str) -> str:
    """Return SQL that self-joins ``counts_table`` to add each cell's counts from 15 and 30 minutes earlier."""
    return f"""
    SELECT now.*, one.trip_count AS lag_1, two.trip_count AS lag_2
    FROM {counts_table} now
    LEFT JOIN {counts_table} one ON one.cell_x = now.cell_x AND one.cell_y = now.cell_y
        AND one.window_start = now.window_start - INTERVAL 15 MINUTE
    LEFT JOIN {counts_table} two ON two.cell_x = now.cell_x AND two.cell_y = now.cell_y
        AND two.window_start = now.window_start - INTERVAL 30 MINUTE"""


TIMED_TRIPS = f"""timed AS (
    SELECT *, date_diff('second', date_trunc('second', pickup), date_trunc('second', dropoff)) AS seconds
    FROM (
        SELECT *, {parse_timestamp("trip_pickup_datetime")} AS pickup, {parse_timestamp("trip_dropoff_datetime")} AS dropoff
        FROM trips
    )
)"""

CHECKED_TRIPS = f"""{TIMED_TRIPS}, checked AS (
    SELECT *,
        coalesce(trip_distance > 1e-1, false) AS distance,
        coalesce(dropoff > pickup, false) AS time_order,
        coalesce(start_lon BETWEEN -743e-1 AND -737e-1 AND start_lat BETWEEN 405e-1 AND 409e-1, false) AS area,
        coalesce(seconds <= 180 * 60, false) AS duration,
        coalesce(pickup >= TIMESTAMP '2009-01-27' AND pickup < TIMESTAMP '2009-02-01', false) AS period
    FROM timed
)"""

CLEAN_EVENTS = f"""{CHECKED_TRIPS}, pickups AS (
    SELECT pickup AS pickup_datetime, start_lon, start_lat, period, store_and_forward
    FROM checked WHERE distance AND time_order AND area AND duration
)"""

STORED_EVENTS = f"""pickups AS (
    SELECT {utc_timestamp("pickup_datetime")} AS pickup_datetime, start_lon, start_lat
    FROM pickup_events WHERE pickup_datetime IS NOT NULL AND isfinite(start_lon) AND isfinite(start_lat)
)"""

DEMAND_KEYS = """time_bucket(INTERVAL 15 MINUTE, pickup_datetime) AS window_start,
    floor(start_lon / 1e-2)::BIGINT AS cell_x, floor(start_lat / 1e-2)::BIGINT AS cell_y"""

DEMAND = f"""demand AS (SELECT {DEMAND_KEYS}, count(*) AS trip_count FROM pickups GROUP BY ALL),
lagged AS ({with_lags("demand")})"""

WINDOW_END = "window_start + INTERVAL 15 MINUTE AS window_end"
ZONE_CORNERS = (
    "round(cell_x * 1e-2, 4) AS zone_lon, round(cell_y * 1e-2, 4) AS zone_lat"
)

CALENDAR = """hour(window_start)::INT AS hour,
    (dayofweek(window_start) + 1)::INT AS dayofweek,
    (dayofweek(window_start) IN (0, 6))::INT AS is_weekend,
    (hour(window_start) BETWEEN 7 AND 9 OR hour(window_start) BETWEEN 17 AND 19)::INT AS is_rush_hour,
    (hour(window_start) >= 22 OR hour(window_start) <= 3)::INT AS is_late_night"""

HAS_LAGS = "lag_1 IS NOT NULL AND lag_2 IS NOT NULL"

FEATURE_ROWS = f"""
SELECT window_start, {WINDOW_END}, {ZONE_CORNERS}, trip_count, {CALENDAR},
    lag_1::DOUBLE AS lag_1, lag_2::DOUBLE AS lag_2
FROM lagged WHERE {HAS_LAGS}"""

IS_AFTER_WARMUP = "window_start >= TIMESTAMP '2009-01-27 00:45:00'"
LAG_BLEND = "(75e-2 * lag_1 + 25e-2 * lag_2)"

BIAS = "avg(prediction - trip_count) AS bias"
MAE = "avg(abs(prediction - trip_count)) AS mae"
RMSE = "sqrt(avg((prediction - trip_count) ^ 2)) AS rmse"
R2 = """CASE WHEN min(trip_count) < max(trip_count)
    THEN 1 - avg((prediction - trip_count) ^ 2) / var_pop(trip_count) END AS r2"""
