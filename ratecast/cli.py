"""The command line: one command per job. Run ``python -m ratecast --help`` for the list."""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import logging
import pkgutil
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratecast import queries
from ratecast.errors import RatecastError
from ratecast.models import catalog
from ratecast.models.bundle import Bundle
from ratecast.plans import (
    evaluate,
    experiments,
    featurize,
    preprocess,
    score,
    stages,
    train,
    upsert,
)
from ratecast.session import build_session
from ratecast.sources.landing import read_landing_folder
from ratecast.sources.tables import read_table, write_table
from ratecast.spec import PROCESSED, QUOTES, FeatureSpec
from ratecast.streaming import files, monitors, quotes, service
from ratecast.streaming.sinks import Trigger
from ratecast.streaming.sources import watch_inbox


def run(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Clean, train and evaluate, skipping the stages that are up to date."""
    read_files = (
        read_landing_folder if args.landing else partial(read_table, name="rate_files")
    )
    wanted = args.stage or stages.STAGES
    stages.run_stages(
        spark, args.landing or args.files, args.output, wanted, read_files
    )
    return stages.summarise(spark, args.output) if "evaluate" in wanted else None


def clean_files(spark: SparkSession, args: Namespace) -> None:
    """Clean supplier files into the processed table, with reports on what was dropped."""
    preprocess.clean_files(_read_rate_files(spark, args), args.output, args.strict)


def consolidate_feeds(spark: SparkSession, args: Namespace) -> None:
    """Clean supplier files and loaded rows into one processed table, with chosen extra columns as columns."""
    preprocess.consolidate_feeds(
        _read_rate_files(spark, args),
        spark.read.parquet(args.rows),
        args.output,
        dict(args.extra),
    )


def clean_rows(spark: SparkSession, args: Namespace) -> None:
    """Clean supplier rows that are already loaded as text, and quarantine those that are dropped."""
    raw = spark.read.parquet(args.rows)
    preprocess.clean_rows(raw, args.output, args.strict)
    preprocess.quarantine_rows(raw, args.output)


def clean_dated_rows(spark: SparkSession, args: Namespace) -> None:
    """Clean supplier rows by their own dates instead of the synthetic calendar."""
    preprocess.clean_dated_rows(spark.read.parquet(args.rows), args.output)


def build_features(spark: SparkSession, args: Namespace) -> None:
    """Write the feature table."""
    series, spec = _read_series(spark, args)
    featurize.write_features(series, args.output, spec)


def train_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and compare the candidates, and store them and the winner in a model folder."""
    series, spec = _read_series(spark, args)
    return train.train_and_select(series, args.output, spec, select_by=args.select_by)


def promote_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit new candidates, compare them with the serving model on recent rows, and let the best one serve."""
    series, spec = _read_series(spark, args)
    saved = read_table(spark, args.bundles, "model_bundles") if args.bundles else None
    return train.train_and_promote(series, args.output, saved, spec)


def evaluate_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report on a saved model's quality over the newest fifth of every series."""
    series, spec = _read_series(spark, args)
    return evaluate.evaluate_bundle(
        series, _load_serving_bundle(spark, args), args.output, spec, args.date
    )


def score_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a table of requests."""
    requests = read_table(spark, args.requests, "score_requests")
    return (
        score.score_requests(requests, _load_serving_bundle(spark, args), args.output)
        .groupBy("status")
        .count()
    )


def score_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer the requests in a folder of JSON files."""
    return (
        score.score_files(
            spark, args.requests, _load_serving_bundle(spark, args), args.output
        )
        .groupBy("status")
        .count()
    )


def export_requests(spark: SparkSession, args: Namespace) -> None:
    """Write the newest features of every series as requests in JSON lines."""
    series, spec = _read_series(spark, args)
    score.export_requests(series, args.output, spec)


def score_history(spark: SparkSession, args: Namespace) -> None:
    """Backfill a saved model's predictions for every feature row."""
    series, spec = _read_series(spark, args)
    score.score_history(series, _load_serving_bundle(spark, args), args.output, spec)


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Write the current forecast of every series."""
    series, spec = _read_series(spark, args)
    score.write_forecasts(series, _load_serving_bundle(spark, args), args.output, spec)


def report_runs(spark: SparkSession, args: Namespace) -> None:
    """Extend the experiment table and write a report for every logged run."""
    runs = read_table(spark, args.runs, "model_runs")
    scores = read_table(spark, args.scores, "logged_scores")
    experiments.record_runs(runs, scores, args.output)
    experiments.report_runs(runs, scores, args.output)


def merge_quotes(spark: SparkSession, args: Namespace) -> None:
    """Upsert quotes and corrections into the table of current quotes."""
    upsert.merge_quotes(read_table(spark, args.increment, "rate_history"), args.output)


def refresh_features(spark: SparkSession, args: Namespace) -> None:
    """Upsert quotes and corrections, and bring the stored features up to date."""
    upsert.refresh_features(
        read_table(spark, args.increment, "rate_history"), args.output
    )


def stream_files(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep the processed table current as supplier files land in the inbox."""
    return files.start_cleaning_folder(
        spark, args.inbox, args.output, _build_trigger(args)
    )


def stream_features(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep the feature table current as quotes arrive."""
    return quotes.start_features(
        watch_inbox(spark, args.inbox, "rate_history"),
        args.output,
        _build_trigger(args),
    )


def stream_forecasts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep a forecast per series as quotes arrive."""
    arriving = watch_inbox(spark, args.inbox, "rate_history")
    return quotes.start_forecasts(
        arriving, _load_serving_bundle(spark, args), args.output, _build_trigger(args)
    )


def stream_training(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Retrain as quotes arrive, adding each winner to a model folder."""
    return service.start_retraining(
        watch_inbox(spark, args.inbox, "rate_history"),
        args.output,
        _build_trigger(args),
    )


def stream_scores(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Answer requests as they arrive. With --models, switch to each new winner."""
    arriving = watch_inbox(spark, args.inbox, "score_requests")
    if args.models:
        winners = train.winners(spark, args.models)
        return service.start_scoring_with_latest(
            arriving, winners, args.output, _build_trigger(args)
        )
    return service.start_scoring(
        arriving, _load_serving_bundle(spark, args), args.output, _build_trigger(args)
    )


def monitor_quotes(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep a daily profile of the rates as quotes arrive."""
    return monitors.start_daily_profile(
        watch_inbox(spark, args.inbox, "rate_history"),
        args.output,
        _build_trigger(args),
    )


def monitor_runs(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep the monthly quality of every run as its predictions are logged."""
    return monitors.start_monthly_quality(
        watch_inbox(spark, args.inbox, "logged_scores"),
        args.output,
        _build_trigger(args),
    )


def monitor_requests(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep hourly counts of rejections, rises and falls as requests arrive."""
    arriving = watch_inbox(spark, args.inbox, "score_requests")
    return monitors.start_hourly_outcomes(
        arriving, _load_serving_bundle(spark, args), args.output, _build_trigger(args)
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Write the result of a ready-made query over a folder of the standard tables."""
    write_table(
        _discover_queries()[args.name](spark, args.data), f"{args.output}/{args.name}"
    )


def build_parser() -> argparse.ArgumentParser:
    landed = _exclusive_path_options(
        landing="folder of supplier files, a subfolder per series",
        files="rate_files table",
    )
    rows = _exclusive_path_options(
        rows="table with row_id, series_id and the rates as text"
    )
    extra = _option_parser(
        "--extra",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "COLUMN"),
        help="may be repeated",
    )
    series = _exclusive_path_options(
        quotes="rate_history table", processed="output folder of clean-files"
    )
    model = _exclusive_path_options(
        bundles="model_bundles table, whose newest usable row serves",
        models="model folder",
    )
    increment = _exclusive_path_options(increment="new rows of rate_history")
    strict = _option_parser(
        "--strict",
        action="store_true",
        help="fail on a garbled rate instead of dropping its row",
    )
    stage = _option_parser(
        "--stage",
        action="append",
        choices=stages.STAGES,
        help="run only this stage; may be repeated",
    )
    select_by = _option_parser(
        "--select-by",
        choices=train.CRITERIA,
        default="roc_auc",
        help="what picks the winner",
    )
    date = _option_parser(
        "--date",
        type=dt.datetime.fromisoformat,
        help="time of the report; by default now",
    )
    stream = _exclusive_path_options(inbox="folder in which new files appear")
    pace = stream.add_mutually_exclusive_group()
    pace.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    pace.add_argument(
        "--every", metavar="INTERVAL", help="time between batches, such as '10 minutes'"
    )

    parser = argparse.ArgumentParser(
        prog="ratecast", description="Predict the direction of exchange rates on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of the environment"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        job: Callable, *options: argparse.ArgumentParser, epilog: str | None = None
    ) -> None:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            parents=options,
            epilog=epilog,
        )
        command.formatter_class = argparse.RawDescriptionHelpFormatter
        command.add_argument(
            "--output",
            required=True,
            metavar="PATH",
            help="folder that the job writes to",
        )
        command.set_defaults(job=job)

    add(run, landed, stage)
    add(clean_files, landed, strict)
    add(clean_rows, rows, strict)
    add(consolidate_feeds, landed, rows, extra)
    add(
        clean_dated_rows,
        _exclusive_path_options(
            rows="table with row_id, series_id, and the rates and date_text as text"
        ),
    )
    add(build_features, series)
    add(train_models, series, select_by)
    add(
        promote_model,
        series,
        _option_parser(
            "--bundles", metavar="PATH", help="model_bundles table to take in first"
        ),
    )
    add(evaluate_model, series, model, date)
    add(score_requests, _exclusive_path_options(requests="score_requests table"), model)
    add(
        score_files,
        _exclusive_path_options(requests="folder of JSON lines and .json files"),
        model,
    )
    add(export_requests, series)
    add(score_history, series, model)
    add(forecast, series, model)
    add(
        report_runs,
        _exclusive_path_options(runs="model_runs table"),
        _exclusive_path_options(scores="logged_scores table"),
    )
    add(merge_quotes, increment)
    add(refresh_features, increment)
    for job in (
        stream_files,
        stream_features,
        stream_training,
        monitor_quotes,
        monitor_runs,
    ):
        add(job, stream)
    for job in (stream_forecasts, stream_scores, monitor_requests):
        add(job, stream, model)
    menu = "\n".join(
        f"{name}\n    {function.__doc__}"
        for name, function in _discover_queries().items()
    )
    query_name = _option_parser(
        "name",
        choices=_discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    add(
        query,
        query_name,
        _exclusive_path_options(data="folder that holds the tables as <name>.parquet"),
        epilog=menu,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ratecast").setLevel(logging.INFO)
    try:
        outcome = args.job(build_session(args.master), args)
    except RatecastError as error:
        print(f"ratecast: {error}", file=sys.stderr)
        return 1
    if isinstance(outcome, StreamingQuery):
        outcome.awaitTermination()
    elif outcome is not None:
        outcome.show(truncate=False, vertical=True)
    return 0


def _exclusive_path_options(**paths: str) -> argparse.ArgumentParser:
    """Path options of which exactly one must be given."""
    options = argparse.ArgumentParser(add_help=False)
    group = options.add_mutually_exclusive_group(required=True)
    for name, description in paths.items():
        group.add_argument(f"--{name}", metavar="PATH", help=description)
    return options


def _option_parser(name: str, **settings: object) -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(name, **settings)
    return options


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of ``ratecast.queries`` that return a DataFrame."""
    topics = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for topic in topics
        for name, function in inspect.getmembers(
            importlib.import_module(topic.name), inspect.isfunction
        )
        if function.__module__ == topic.name
        and not name.startswith("_")
        and function.__annotations__["return"] == "DataFrame"
    }


def _read_rate_files(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_landing_folder(spark, args.landing)
        if args.landing
        else read_table(spark, args.files, "rate_files")
    )


def _read_series(spark: SparkSession, args: Namespace) -> tuple[DataFrame, FeatureSpec]:
    if args.processed:
        return preprocess.read_processed(spark, args.processed), PROCESSED
    return spark.read.parquet(args.quotes), QUOTES


def _load_serving_bundle(spark: SparkSession, args: Namespace) -> Bundle:
    if args.models:
        return train.winners(spark, args.models).load()
    return catalog.serving_bundle(read_table(spark, args.bundles, "model_bundles"))


def _build_trigger(args: Namespace) -> Trigger:
    if args.once:
        return {"availableNow": True}
    return {"processingTime": args.every} if args.every else None
