"""Queries that validate model bundles and requests, and score with the serving model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratecast.models import catalog, scoring
from ratecast.models.bundle import Bundle
from ratecast.operators import requests, roc
from ratecast.operators.features import feature_rows
from ratecast.operators.metrics import CONFUSION, QUALITY
from ratecast.operators.ordering import get_last_rows
from ratecast.operators.skew import find_hot_keys
from ratecast.plans import evaluate, score
from ratecast.session import new_work_dir
from ratecast.sources.tables import load_table
from ratecast.spec import QUOTES


def check_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each model bundle and flag the serving bundle."""
    return catalog.check_bundles(_load_bundles(spark, data_dir))


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request body into the 31 typed feature columns, with nulls for missing values."""
    is_object = (col("status") != "malformed").alias("is_object")
    return requests.validate(_load_requests(spark, data_dir)).select(
        "request_id", is_object, *QUOTES.columns
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request as valid, invalid or malformed, and list the fields that fail validation."""
    validated_df = score.validate_requests(
        _load_requests(spark, data_dir), new_work_dir(spark, "validation")
    )
    return validated_df.select("request_id", "status", "absent_fields", "bad_fields")


def request_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures and affected callers per field."""
    return requests.error_counts(requests.validate(_load_requests(spark, data_dir)))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of each request feature from the serving model's training data."""
    return scoring.request_drift(
        requests.validate(_load_requests(spark, data_dir)),
        serving_bundle(spark, data_dir),
    )


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with the serving model, returning a prediction or a rejection for each."""
    bundle = serving_bundle(spark, data_dir)
    responses_df = score.score_requests(
        _load_requests(spark, data_dir), bundle, new_work_dir(spark, "scores")
    )
    return responses_df.select("request_id", *scoring.RESPONSE_COLUMNS)


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every historical feature row with the serving model."""
    bundle = serving_bundle(spark, data_dir)
    return score.score_history(
        _load_quotes(spark, data_dir), bundle, new_work_dir(spark, "predictions")
    )


def forecast_next_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast whether the USD/RUB rate will rise after the latest quote in each series."""
    bundle = serving_bundle(spark, data_dir)
    return score.write_forecasts(
        _load_quotes(spark, data_dir), bundle, new_work_dir(spark, "forecasts")
    )


def replay_live_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time backtest, pairing the forecast at each quote arrival time with the actual outcome."""
    return scoring.replay_forecasts(
        _load_quotes(spark, data_dir), serving_bundle(spark, data_dir)
    )


def build_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scoring request for the latest quote in each series, using the same features as training."""
    return score.export_requests(
        _load_quotes(spark, data_dir), new_work_dir(spark, "requests")
    )


def select_available_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each bundle's features from the latest feature row per series, and list any that are missing."""
    latest_features_df = get_last_rows(
        feature_rows(_load_quotes(spark, data_dir)), QUOTES.keys, ["pos"]
    )
    return catalog.select_available_features(
        latest_features_df, _load_bundles(spark, data_dir)
    ).select(
        "bundle_id",
        "series_id",
        "pos",
        "used_default",
        "used_names",
        "absent_names",
        "feature_values",
    )


def evaluate_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the serving model on the most recent 20% of each series, pooled across series."""
    bundle = serving_bundle(spark, data_dir)
    return evaluate.evaluate_bundle(
        _load_quotes(spark, data_dir), bundle, new_work_dir(spark, "evaluation")
    )


def serving_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's exact ROC curve on the most recent 20% of each series, for threshold tuning."""
    scored_df = scoring.score_recent(
        _load_quotes(spark, data_dir), serving_bundle(spark, data_dir)
    )
    return roc.roc_curve(roc.rank_scores(scored_df, (), for_curve=True), ())


def evaluate_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the serving model per series, including the baseline accuracy of always predicting 'fall'."""
    bundle = serving_bundle(spark, data_dir)
    quotes_df = _load_quotes(spark, data_dir)
    hot_keys = find_hot_keys(quotes_df, QUOTES.keys)
    return roc.evaluate(
        scoring.score_recent(quotes_df, bundle, hot=hot_keys), QUOTES.keys, hot_keys
    ).selectExpr(
        "series_id",
        "n AS test_set_size",
        *CONFUSION,
        *QUALITY,
        "roc_auc",
        "class_0_ratio AS always_fall_accuracy",
    )


def compare_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all usable bundles on the same recent rows to check whether any outperforms the serving model."""
    usable_bundles = catalog.usable_bundles(_load_bundles(spark, data_dir))
    return scoring.compare_bundles(
        _load_quotes(spark, data_dir), usable_bundles, serving_bundle(spark, data_dir)
    )


def serving_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    return catalog.serving_bundle(_load_bundles(spark, data_dir))


def _load_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "model_bundles")


def _load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "rate_history")


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "score_requests")
