"""Queries that order series, build their features and split them chronologically."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratecast.functions.numbers import finite
from ratecast.operators import features, metrics, splits
from ratecast.operators.ordering import order_series
from ratecast.operators.skew import find_hot_keys
from ratecast.plans import featurize
from ratecast.session import new_work_dir
from ratecast.sources.tables import load_table
from ratecast.spec import QUOTES, FeatureSpec

LABEL_HORIZONS = (1, 3, 7)

EVENT_VALUES = FeatureSpec(
    keys=("user_id",),
    order_by=("ts", "event_id", "is_missing", "value"),
    measures=("value",),
    target="value",
    calendar=False,
)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, keeping only quotes that have all 31 features and a direction label."""
    return featurize.write_features(
        _load_quotes(spark, data_dir), new_work_dir(spark, "features")
    )


def prepare_features_one_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features with all suppliers' quotes treated as a single series."""
    global_spec = replace(QUOTES, keys=())
    return features.feature_rows(_load_quotes(spark, data_dir), global_spec).select(
        *featurize.table_columns(global_spec)
    )


def prepare_features_each_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features and a label separately for each of the three rates, so that any of them can be the target."""
    return features.features_per_measure(_load_quotes(spark, data_dir))


def event_value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feature pipeline to each user's series of event values."""
    events_df = load_table(spark, data_dir, "events").dropna(subset=["user_id", "ts"])
    features_df = features.feature_rows(
        events_df.withColumn("is_missing", finite("value").isNull()), EVENT_VALUES
    )
    return features_df.select(
        "user_id", "pos", "event_id", *EVENT_VALUES.columns, EVENT_VALUES.label
    )


def lags_and_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged rates and USD rate changes for each quote, null where the history is too short or has a gap."""
    return _select_window_features(
        _load_quotes(spark, data_dir), replace(QUOTES, windows=(), calendar=False)
    )


def trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means of the previous three, five and seven rates for each quote, ignoring missing values."""
    return _select_window_features(
        _load_quotes(spark, data_dir),
        replace(QUOTES, lags=(), changes=(), calendar=False),
    )


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether the USD rate is higher one, three and seven quotes later, where the outcome is known."""
    return features.direction_labels(_load_quotes(spark, data_dir), LABEL_HORIZONS)


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's chronological position, both within its series and globally."""
    quotes_df = _load_quotes(spark, data_dir).select(*QUOTES.keys, *QUOTES.order_by)
    global_order_df = order_series(
        quotes_df, (), QUOTES.order_by, "global_pos"
    ).to_frame()
    numbered = order_series(
        global_order_df,
        QUOTES.keys,
        ["global_pos"],
        hot=find_hot_keys(quotes_df, QUOTES.keys),
    )
    return numbered.to_frame().select(
        "global_pos", "series_id", "pos", "quote_id", "quoted_at"
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the earliest 80% of each series' feature rows to 'train' and the rest to 'test'."""
    split_df = featurize.write_split(
        _load_quotes(spark, data_dir), new_work_dir(spark, "split")
    )
    return split_df.select(
        "series_id", "pos", "feature_pos", "quoted_at", QUOTES.label, "split"
    )


def global_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all feature rows 80/20 at a single time cutoff."""
    features_df = features.feature_rows(_load_quotes(spark, data_dir)).select(
        "series_id", "pos", *QUOTES.order_by
    )
    split_df = splits.chronological_split(splits.add_global_positions(features_df))
    return split_df.select(
        "series_id", "pos", col("feature_pos").alias("global_pos"), "quoted_at", "split"
    )


def tail_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout set: the latest 20% of each series' feature rows."""
    holdout_df = splits.tail_holdout(
        features.numbered_feature_rows(_load_quotes(spark, data_dir))
    )
    return holdout_df.select(
        "series_id", "pos", "quoted_at", *QUOTES.columns, QUOTES.label
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's train/test role in five expanding-window cross-validation folds."""
    folds_df = splits.expanding_folds(
        features.numbered_feature_rows(_load_quotes(spark, data_dir))
    )
    return folds_df.select("series_id", "pos", "fold_no", "feature_pos", "role")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of each series' training and test sets."""
    split_df = splits.chronological_split(
        features.numbered_feature_rows(_load_quotes(spark, data_dir))
    )
    return metrics.class_distribution(split_df, ["series_id", "split"], QUOTES.label)


def _load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "rate_history").select(*QUOTES.input_columns)


def _select_window_features(quotes_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    derived_columns = spec.columns[len(spec.measures) :]
    return (
        features.with_features(quotes_df, spec)
        .to_frame()
        .select("series_id", "pos", "quote_id", *derived_columns)
    )
