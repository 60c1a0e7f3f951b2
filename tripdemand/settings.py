"""Business rules and constants shared by the batch and streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


@dataclass(frozen=True)
class BoundingBox:
    """A geographic bounding box in degrees, with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def __post_init__(self) -> None:
        if self.west >= self.east or self.south >= self.north:
            raise ValueError(f"{self} has no area")


@dataclass(frozen=True)
class Period:
    """A half-open time interval, ``[start, end)``."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(f"The period {self} is empty")

    def __str__(self) -> str:
        return f"[{self.start:%Y-%m-%d %H:%M:%S}, {self.end:%Y-%m-%d %H:%M:%S})"


# The map extent, and the smaller service area in which a pickup counts as demand.
MAP_AREA = BoundingBox(west=-74.30, east=-73.65, south=40.45, north=40.95)
SERVICE_AREA = BoundingBox(west=-74.3, east=-73.7, south=40.5, north=40.9)

# Split dates for the January 2009 study. Scoring starts after a warm-up that lets the stream populate both lags.
VALIDATION_FROM = utc("2009-01-22 00:00:00")
TEST_PERIOD = Period(utc("2009-01-27 00:00:00"), utc("2009-02-01 00:00:00"))
WARMUP = timedelta(minutes=45)
PREDICT_FROM = TEST_PERIOD.start + WARMUP

# Watermark delay for late messages, and the micro-batch trigger interval.
ALLOWED_LATENESS = timedelta(hours=2)
TRIGGER_INTERVAL = timedelta(seconds=10)

# Number of events in a short replay, taken earliest first.
REPLAY_LIMIT = 50_000

SEED = 42


@dataclass(frozen=True)
class Grid:
    """Demand aggregation settings: square cell size, tumbling window duration and lag offsets in windows."""

    cell_degrees: float = 0.01
    window: timedelta = timedelta(minutes=15)
    lag_steps: tuple[int, ...] = (1, 2)

    def __post_init__(self) -> None:
        if (
            self.cell_degrees <= 0
            or self.window_seconds <= 0
            or min(self.lag_steps, default=0) <= 0
        ):
            raise ValueError(
                f"Cell size, window and lag steps must be positive: {self}"
            )

    @property
    def window_seconds(self) -> int:
        return int(self.window.total_seconds())

    @property
    def lag_columns(self) -> tuple[str, ...]:
        return tuple(f"lag_{step}" for step in self.lag_steps)


@dataclass(frozen=True)
class CleaningRules:
    """Criteria that a trip record must meet to count as a valid pickup."""

    min_miles: float = 0.1
    max_duration: timedelta = timedelta(minutes=180)
    area: BoundingBox = SERVICE_AREA


@dataclass(frozen=True)
class SplitBounds:
    """Boundaries of the chronological train/validation/test split. Each boundary belongs to the later split."""

    validation_from: datetime = VALIDATION_FROM
    test_from: datetime = TEST_PERIOD.start

    def __post_init__(self) -> None:
        if self.validation_from > self.test_from:
            raise ValueError("Validation must not start after the test period")


GRID = Grid()
CLEANING_RULES = CleaningRules()
SPLIT_BOUNDS = SplitBounds()
