"""Use a model bundle to score requests and forecast series, and evaluate it on recent history."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    min_by,
    nanvl,
    posexplode,
    sequence,
    struct,
    to_date,
    when,
)

from ratecast.errors import NoModelError
from ratecast.functions.decisions import direction_columns, predicted_class
from ratecast.models.bundle import Bundle
from ratecast.models.trials import evaluate_trials, score_trials
from ratecast.operators import features, requests
from ratecast.operators.columns import with_expensive_columns
from ratecast.operators.profiling import deviation
from ratecast.operators.skew import HotKeys
from ratecast.operators.splits import tail_holdout
from ratecast.session import pin, create_small_df
from ratecast.spec import QUOTES, FeatureSpec

RESPONSE_COLUMNS = ("status", "bundle_id", "rise_prob", "prediction", "confidence")
FORECAST_COLUMNS = ("status", "rise_prob", "prediction", "confidence")


def score_requests(
    requests_df: DataFrame, bundle: Bundle, spec: FeatureSpec = QUOTES
) -> DataFrame:
    """Score a batch or streaming DataFrame of requests and add the ``RESPONSE_COLUMNS``.

    ``status`` is 'scored' or 'rejected'. A rejected request has null prediction columns and a ``fault``:
    'malformed', 'invalid' (see ``absent_fields`` and ``bad_fields``), or 'unscorable' if its values
    are so extreme that the probability is undefined.
    """
    validated = requests.validate(requests_df, spec)
    is_valid = col("status") == "valid"
    is_scored = col("rise_prob").isNotNull()
    return (
        _with_direction(validated, bundle, is_valid)
        .drop(*spec.columns)
        .withColumns(
            {
                "status": when(is_scored, "scored").otherwise("rejected"),
                "fault": when(~is_valid, col("status")).when(~is_scored, "unscorable"),
                "bundle_id": when(is_scored, lit(bundle.bundle_id).cast("bigint")),
                "model_name": when(is_scored, bundle.model_name),
            }
        )
    )


def forecast(
    series: DataFrame, bundle: Bundle, spec: FeatureSpec = QUOTES
) -> DataFrame:
    """Predict the direction of each series from its latest row.

    ``status`` is 'incomplete' if that row is missing a feature, or its values are so extreme that the
    probability is undefined. There is no fallback to an older row.
    """
    forecasts = _with_forecast(features.get_latest_features(series, spec), bundle, spec)
    return forecasts.select(*spec.keys, *reversed(spec.order_by), *FORECAST_COLUMNS)


def replay_forecasts(
    series: DataFrame,
    bundle: Bundle,
    spec: FeatureSpec = QUOTES,
    arrival_column: str = "received_at",
) -> DataFrame:
    """Return each series' point-in-time ``forecast`` at every arrival, with ``known_rows`` and the eventual label."""
    forecasts = _with_forecast(
        features.point_in_time_features(series, arrival_column, spec), bundle, spec
    )
    return forecasts.select(
        *spec.keys,
        "as_of",
        "known_rows",
        *reversed(spec.order_by),
        *FORECAST_COLUMNS,
        spec.label,
    )


def predict(feature_rows: DataFrame, bundle: Bundle) -> DataFrame:
    """Add ``rise_prob`` and ``predicted_class`` to complete feature rows."""
    return bundle.score(feature_rows).withColumn(
        "predicted_class", predicted_class(col("rise_prob"))
    )


def score_recent(
    series: DataFrame,
    bundle: Bundle,
    spec: FeatureSpec = QUOTES,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Score the latest 20% of each series' feature rows, in the schema that ``operators.roc`` expects."""
    holdout = tail_holdout(features.numbered_feature_rows(series, spec, hot))
    return bundle.score(holdout, "score").select(
        *spec.keys, col(spec.label).alias("outcome"), "score"
    )


def compare_bundles(
    series: DataFrame,
    groups: Iterable[Sequence[Bundle]],
    serving_bundle: Bundle,
    spec: FeatureSpec = QUOTES,
) -> DataFrame:
    """Evaluate each bundle on the same holdout set and count its predictions that differ from ``serving_bundle``.

    ``is_best`` marks the highest ROC AUC above 0, with ties going to the older bundle.
    """
    holdout = predict(
        tail_holdout(features.numbered_feature_rows(series, spec)), serving_bundle
    )
    holdout = pin(
        holdout.select(
            *spec.columns, col(spec.label).alias("outcome"), "predicted_class"
        )
    )
    group_metrics = [_evaluate_bundle_group(holdout, group) for group in groups]
    if not group_metrics:
        raise NoModelError("there are no bundles to compare")
    metrics = pin(reduce(DataFrame.unionByName, group_metrics))
    best = metrics.where("roc_auc > 0").agg(
        min_by("bundle_id", struct(-col("roc_auc"), "bundle_id"))
    )
    return metrics.withColumn("is_best", col("bundle_id").eqNullSafe(best.scalar()))


def request_drift(validated: DataFrame, bundle: Bundle) -> DataFrame:
    """Measure daily feature drift of valid requests from the scaler's training data, in standard deviations."""
    scaled = col("scaled")
    feature_columns = dict.fromkeys(map(str.lower, bundle.scaler.names))
    deduplicated = (
        validated.where(col("status") == "valid")
        .select(
            "request_id", to_date("received_at").alias("request_day"), *feature_columns
        )
        .distinct()
    )
    max_abs = F.max(F.abs(scaled))

    def aggregate_with_rescaling(statistic: Callable[[Column], Column]) -> Column:
        """Avoid overflow and underflow in sums and squares by rescaling extreme values exactly, by a power of two."""
        for_large, for_small = (
            statistic(scaled * factor) / factor for factor in (2.0**-600, 2.0**600)
        )
        return (
            when(max_abs > 2.0**400, for_large)
            .when(max_abs < 2.0**-400, for_small)
            .otherwise(statistic(scaled))
        )

    return (
        deduplicated.select(
            "request_day",
            posexplode(bundle.scaler.scaled_array()).alias("feature_no", "scaled"),
        )
        .groupBy("request_day", "feature_no")
        .agg(
            get(lit(list(bundle.scaler.names)), "feature_no").alias("feature"),
            count("*").alias("n"),
            aggregate_with_rescaling(avg).alias("mean_scaled"),
            aggregate_with_rescaling(partial(deviation, sample=False)).alias(
                "std_scaled"
            ),
            max_abs.alias("max_abs_scaled"),
        )
    )


def _with_forecast(df: DataFrame, bundle: Bundle, spec: FeatureSpec) -> DataFrame:
    status = when(col("rise_prob").isNotNull(), "scored").otherwise("incomplete")
    return _with_direction(df, bundle, features.is_complete(spec)).withColumn(
        "status", status
    )


def _with_direction(df: DataFrame, bundle: Bundle, is_scorable: Column) -> DataFrame:
    """Add the probability, direction and confidence where ``is_scorable`` is true, and nulls elsewhere."""
    probability = when(is_scorable, nanvl(col("_raw_prob"), lit(None).cast("double")))
    scored = bundle.score(df, "_raw_prob").withColumn("_raw_prob", probability)
    with_probability = with_expensive_columns(
        scored, {"rise_prob": col("_raw_prob")}
    ).drop("_raw_prob")
    return with_probability.withColumns(direction_columns(col("rise_prob")))


def _evaluate_bundle_group(holdout: DataFrame, group: Sequence[Bundle]) -> DataFrame:
    trial_rows = holdout.withColumn(
        "trial_no", explode(sequence(lit(0), lit(len(group) - 1)))
    )
    # Materialize the scores: they are reused to count changed predictions, to find large trials, and for ranking.
    scored = pin(
        score_trials(trial_rows, group).select(
            "trial_no", "outcome", "predicted_class", "score"
        )
    )
    is_changed = predicted_class(col("score")) != col("predicted_class")
    change_counts = scored.groupBy("trial_no").agg(
        count_if(is_changed).alias("changed_predictions")
    )
    ids = create_small_df(
        holdout.sparkSession,
        enumerate(b.bundle_id for b in group),
        "trial_no int, bundle_id bigint",
    )
    return (
        ids.join(
            evaluate_trials(scored, len(group)).join(change_counts, "trial_no"),
            "trial_no",
            "left",
        )
        .select(
            "bundle_id",
            col("n").alias("test_set_size"),
            "accuracy",
            "roc_auc",
            "changed_predictions",
        )
        .fillna(0, ["test_set_size", "changed_predictions"])
    )
