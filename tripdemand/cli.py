"""Command-line interface with one subcommand per job. Run ``python -m tripdemand <command> --help`` for options."""

from __future__ import annotations

import logging
import signal
import threading
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripdemand import settings
from tripdemand.jobs import (
    events,
    exploration,
    features,
    forecast,
    maps,
    outlook,
    retraining,
    training,
)
from tripdemand.jobs.demand_table import DemandTable
from tripdemand.jobs.ingest import ingest_trips
from tripdemand.models import store, tuning
from tripdemand.models.families import FAMILIES
from tripdemand.models.horizons import HORIZONS
from tripdemand.operators import predictions
from tripdemand.operators.cleaning import clean_trips
from tripdemand.plans.catalog import discover_queries
from tripdemand.session import create_session
from tripdemand.settings import Period, SplitBounds, utc
from tripdemand.sources import files, tables
from tripdemand.sources.topics import (
    LATEST,
    STARTING_OFFSETS,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from tripdemand.sources.trip_files import read_trips
from tripdemand.streaming.consumer import Consumer, run_until
from tripdemand.streaming.features import Emit
from tripdemand.streaming.lateness import start_lateness_monitor
from tripdemand.streaming.scoring import start_scoring
from tripdemand.streaming.upsert import start_upsert

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

_MAX_DISPLAY_ROWS = 100


def _build_test_period(args: Namespace) -> Period:
    return Period(args.test_from, args.test_until)


def _build_split_bounds(args: Namespace) -> SplitBounds:
    return SplitBounds(args.validation_from, args.test_from)


def _build_topic(args: Namespace, max_files_per_batch: int | None = None) -> Topic:
    if args.brokers:
        return KafkaTopic(args.brokers, args.topic, dict(args.kafka_option))
    return FolderTopic(args.topic, max_files_per_batch)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form key=value")
    return key, value


def _get_trigger_interval(args: Namespace) -> timedelta | None:
    return None if args.once else timedelta(seconds=args.trigger_seconds)


def _build_consumer(args: Namespace) -> Consumer:
    topic = _build_topic(args, args.max_files_per_batch)
    return Consumer(
        topic,
        args.output,
        args.checkpoint,
        args.starting_offsets,
        _get_trigger_interval(args),
    )


def _run_until_stopped(query: StreamingQuery) -> None:
    """Block until the query terminates, stopping it on SIGINT or SIGTERM. A restart resumes from the checkpoint."""
    interrupted = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: interrupted.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        run_until(query, interrupted.is_set)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load raw trip files of any layout into one typed table by month."""
    ingest_trips(spark, args.trips, args.output)


def explore(spark: SparkSession, args: Namespace) -> None:
    """Write the reports on raw trips: quality, time patterns, distributions, payments and maps."""
    exploration.explore_trips(spark, args.trips, args.output).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def raster(spark: SparkSession, args: Namespace) -> None:
    """Rasterize all pickups into a shaded map layer."""
    maps.build_raster_layer(spark, args.trips, args.output)


def build_features(spark: SparkSession, args: Namespace) -> None:
    """Build the training table from raw trips."""
    features.build_features(spark, args.trips, args.output)


def merge_load(spark: SparkSession, args: Namespace) -> None:
    """Merge an incremental load of raw trips into the demand table."""
    changes_df = DemandTable(spark, args.output).merge(
        clean_trips(read_trips(spark, args.trips)), args.load
    )
    changes_df.groupBy("change").count().show()


def tune(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate the model families and write their best parameters to a JSON file."""
    grids = tuning.DEFAULT_GRIDS
    if args.grids:
        grid_config = files.read_json(
            spark, files.require_path(spark, args.grids, "search grids")
        )
        grids = {
            family: tuning.SearchGrid(**grid) for family, grid in grid_config.items()
        }
    training.tune_models(spark, args.features, args.output, grids, args.fold_ends).show(
        _MAX_DISPLAY_ROWS
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Compare the model families, then refit, test and save the best."""
    comparison_df = training.train_best_model(
        spark,
        args.features,
        args.model,
        args.params,
        _build_split_bounds(args),
        args.families,
    )
    comparison_df.show(_MAX_DISPLAY_ROWS)


def diagnose(spark: SparkSession, args: Namespace) -> None:
    """Show a saved model's feature importance and its error by demand level."""
    for report_df in training.diagnose_model(
        spark, args.features, args.model, _build_split_bounds(args)
    ):
        report_df.show()


def score_batch(spark: SparkSession, args: Namespace) -> None:
    """Score the test period of the feature table with a saved model."""
    tables.overwrite(
        training.score_features(spark, args.features, args.model, args.test_from),
        args.output,
    )


def prepare_events(spark: SparkSession, args: Namespace) -> None:
    """Clean raw trips and write pickup events for the test period."""
    events.prepare_events(
        spark, args.trips, args.output, _build_test_period(args), args.files
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish stored pickup events to a topic in event-time order."""
    events.publish_events(spark, args.events, _build_topic(args), args.limit)


def score_stream(spark: SparkSession, args: Namespace) -> None:
    """Predict demand from a topic's messages, until interrupted."""
    _run_until_stopped(
        start_scoring(
            spark, _build_consumer(args), args.model, args.predict_from, Emit(args.emit)
        )
    )


def monitor_lateness(spark: SparkSession, args: Namespace) -> None:
    """Count each batch's invalid, late and accepted messages, until interrupted."""
    _run_until_stopped(start_lateness_monitor(spark, _build_consumer(args)))


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest predictions from a prediction log into a table, until interrupted."""
    _run_until_stopped(
        start_upsert(
            spark,
            args.predictions,
            args.output,
            args.checkpoint,
            _get_trigger_interval(args),
            args.max_files_per_batch,
        )
    )


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a prediction log, and its accuracy overall and by day."""
    log_df = tables.read_predictions(spark, args.predictions)
    predictions_df = (
        predictions.deduplicate_predictions(log_df) if args.latest_only else log_df
    )
    predictions.preview_predictions(predictions_df).show()
    predictions.evaluate_predictions(predictions_df).show()
    predictions.accuracy_by_day(predictions_df).orderBy(
        "window_date", ascending=False
    ).show(_MAX_DISPLAY_ROWS)


def export_frames(spark: SparkSession, args: Namespace) -> None:
    """Export a prediction log as JSON map frames."""
    maps.export_frames(spark, args.predictions, args.output, args.latest_only)


def backtest(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline on raw trips: features, training, test period replay and map frames."""
    log.info(
        "Finished: %s",
        forecast.run_forecast(
            spark, args.trips, args.output, args.family, _build_test_period(args)
        ),
    )


def backtest_retraining(spark: SparkSession, args: Namespace) -> None:
    """Compare the daily metrics of a model retrained nightly with those of a static model."""
    params = store.read_params(spark, args.params)[args.family]
    metrics_df = retraining.backtest_retraining(
        spark, args.features, args.output, args.first_date, args.family, params
    )
    metrics_df.show(_MAX_DISPLAY_ROWS)


def forecast_ahead(spark: SparkSession, args: Namespace) -> None:
    """Forecast each zone's upcoming windows with a saved model and evaluate the forecasts against actual demand."""
    outlook.forecast_demand(spark, args.events, args.model, args.output, args.horizons)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory, write the result and show its first rows."""
    tables.overwrite(
        discover_queries()[args.name](spark, args.data), args.output
    ).show()


_OPTIONS = {
    "name": dict(
        required=True,
        choices=list(discover_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    ),
    "data": dict(required=True, help="folder that holds the tables as <table>.parquet"),
    "trips": dict(
        required=True, help="Parquet files of raw trips: a file, a folder or a glob"
    ),
    "events": dict(required=True, help="folder of pickup events"),
    "features": dict(required=True, help="folder of the training table"),
    "predictions": dict(required=True, help="folder that a scoring stream appends to"),
    "model": dict(required=True, help="folder of the saved model"),
    "output": dict(required=True, help="where the result is stored"),
    "checkpoint": dict(
        required=True, help="folder in which the stream keeps its progress"
    ),
    "topic": dict(
        required=True,
        help="Kafka topic; without --brokers, a folder that stands in for one",
    ),
    "brokers": dict(help="Kafka bootstrap servers"),
    "kafka-option": dict(
        type=_setting,
        action="append",
        default=[],
        help="key=value for Spark's Kafka connector",
    ),
    "load": dict(
        required=True,
        help="name of the load; merging the same load again changes nothing",
    ),
    "params": dict(
        help="JSON file written by tune; the default parameters apply if there is none"
    ),
    "grids": dict(
        help='JSON file such as {"gbt": {"parameter": "maxDepth", "values": [3, 6]}}'
    ),
    "fold-ends": dict(
        type=utc,
        nargs="+",
        default=tuning.DEFAULT_FOLD_ENDS,
        help="the time at which each fold ends",
    ),
    "family": dict(choices=list(FAMILIES), default="gbt", help="default: %(default)s"),
    "families": dict(
        choices=list(FAMILIES), nargs="+", default=list(FAMILIES), help="default: all"
    ),
    "horizons": dict(
        type=int, default=HORIZONS, help="windows to forecast; default: %(default)s"
    ),
    "first-date": dict(
        type=date.fromisoformat,
        default=retraining.FIRST_DATE,
        help="default: %(default)s",
    ),
    "validation-from": dict(
        type=utc, default=settings.VALIDATION_FROM, help="default: %(default)s"
    ),
    "test-from": dict(
        type=utc,
        default=settings.TEST_PERIOD.start,
        help="included; default: %(default)s",
    ),
    "test-until": dict(
        type=utc,
        default=settings.TEST_PERIOD.end,
        help="excluded; default: %(default)s",
    ),
    "predict-from": dict(
        type=utc,
        default=settings.PREDICT_FROM,
        help="first window to score; default: %(default)s",
    ),
    "files": dict(
        type=int,
        default=events.EVENT_FILES,
        help="0 for one per task; default: %(default)s",
    ),
    "limit": dict(
        type=int,
        default=0,
        help="send only this many of the earliest events; default: all",
    ),
    "starting-offsets": dict(
        choices=STARTING_OFFSETS,
        default=LATEST,
        help="for a new checkpoint; default: latest",
    ),
    "emit": dict(
        choices=[mode.value for mode in Emit],
        default=Emit.ON_ANY_CHANGE.value,
        help="default: %(default)s",
    ),
    "trigger-seconds": dict(
        type=float,
        default=settings.TRIGGER_INTERVAL.total_seconds(),
        help="default: %(default)s",
    ),
    "max-files-per-batch": dict(
        type=int, help="work off a folder's backlog in steps; default: all at once"
    ),
    "once": dict(action="store_true", help="process what is waiting, then stop"),
    "latest-only": dict(
        action="store_true", help="use only the latest revision of each zone and window"
    ),
}

_TOPIC_OPTIONS = ("topic", "brokers", "kafka-option")
_SCHEDULE_OPTIONS = ("checkpoint", "trigger-seconds", "max-files-per-batch", "once")
_CONSUMER_OPTIONS = (*_TOPIC_OPTIONS, "starting-offsets", "output", *_SCHEDULE_OPTIONS)

_COMMANDS: dict[Command, tuple[str, ...]] = {
    ingest: ("trips", "output"),
    explore: ("trips", "output"),
    raster: ("trips", "output"),
    build_features: ("trips", "output"),
    merge_load: ("trips", "output", "load"),
    tune: ("features", "output", "grids", "fold-ends"),
    train: ("features", "model", "params", "families", "validation-from", "test-from"),
    diagnose: ("features", "model", "validation-from", "test-from"),
    score_batch: ("features", "model", "output", "test-from"),
    prepare_events: ("trips", "output", "test-from", "test-until", "files"),
    publish: ("events", *_TOPIC_OPTIONS, "limit"),
    score_stream: (*_CONSUMER_OPTIONS, "model", "predict-from", "emit"),
    monitor_lateness: _CONSUMER_OPTIONS,
    upsert: ("predictions", "output", *_SCHEDULE_OPTIONS),
    evaluate: ("predictions", "latest-only"),
    export_frames: ("predictions", "output", "latest-only"),
    backtest: ("trips", "output", "family", "test-from", "test-until"),
    backtest_retraining: ("features", "output", "first-date", "family", "params"),
    forecast_ahead: ("events", "model", "output", "horizons"),
    run_query: ("name", "data", "output"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tripdemand",
        description="Taxi demand analytics on Spark. All times are in UTC.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. On missing or invalid input, log a one-line error and return exit code 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(create_session(f"tripdemand {args.command}"), args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
