"""Compare training runs using their logged predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    min_by,
    stddev_pop,
    struct,
    when,
)

from ratecast.operators import roc
from ratecast.operators.ordering import OrderedRows
from ratecast.operators.skew import find_hot_keys

RUN_KEY = ("run_id",)
TEST_SET_KEYS = ("run_id", "fold_no")

# Round fold means to this many decimals so that ties do not depend on floating-point summation order.
CV_DECIMALS = 9


def filter_evaluable(scores_df: DataFrame) -> DataFrame:
    """Keep predictions with a known outcome and a score in [0, 1]."""
    return scores_df.where("outcome IN (0, 1) AND score >= 0 AND score <= 1")


def filter_holdout(scores_df: DataFrame) -> DataFrame:
    """Keep evaluable predictions that are not part of a cross-validation fold."""
    return filter_evaluable(scores_df).where("fold_no IS NULL")


def deduplicate_scores(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the evaluation columns and drop duplicate predictions."""
    return scores_df.select("score_id", *keys, "outcome", "score").distinct()


def rank_logged_scores(
    scores_df: DataFrame, keys: Sequence[str], for_curve: bool = False
) -> OrderedRows:
    """Deduplicate evaluable predictions and rank them with ``roc.rank_scores``."""
    hot_keys = find_hot_keys(scores_df, keys)
    return roc.rank_scores(
        deduplicate_scores(hot_keys.colocate(scores_df), keys),
        keys,
        hot_keys,
        for_curve,
    )


def compute_holdout_metrics(scores_df: DataFrame) -> DataFrame:
    """Compute all evaluation metrics for each run's holdout set."""
    return roc.summarise(
        rank_logged_scores(filter_holdout(scores_df), RUN_KEY), RUN_KEY
    )


def compute_metrics_by_test_set(scores_df: DataFrame) -> DataFrame:
    """Compute all evaluation metrics for each run's folds and its holdout set (null ``fold_no``)."""
    return roc.summarise(
        rank_logged_scores(filter_evaluable(scores_df), TEST_SET_KEYS), TEST_SET_KEYS
    )


def summarise_runs(metrics_df: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Aggregate per-test-set metrics into one row per run, with holdout metrics and cross-validation statistics.

    The mean and population standard deviation of the fold AUCs are null if any fold is missing a class, because
    a mean over the remaining folds would not be comparable across runs.
    """
    is_fold = col("fold_no").isNotNull()
    fold_auc = when(is_fold, col("roc_auc"))
    undefined_folds = count_if(is_fold & col("roc_auc").isNull())

    def get_holdout_metric(name: str) -> Column:
        return F.max(when(~is_fold, col(name)))

    summary_df = metrics_df.groupBy(*keys).agg(
        get_holdout_metric("n").alias("test_size"),
        get_holdout_metric("accuracy").alias("accuracy"),
        get_holdout_metric("roc_auc").alias("roc_auc"),
        count("fold_no").alias("n_folds"),
        undefined_folds.alias("undefined_folds"),
        when(undefined_folds == 0, avg(fold_auc)).alias("cv_roc_auc_mean"),
        when(undefined_folds == 0, stddev_pop(fold_auc)).alias("cv_roc_auc_std"),
    )
    return summary_df.withColumn("spread", 2 * col("cv_roc_auc_std"))


def build_run_records(runs_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Join each run to its ``summarise_runs`` metrics, keeping runs with no logged predictions."""
    return runs_df.join(
        summarise_runs(compute_metrics_by_test_set(scores_df)), "run_id", "left"
    ).fillna({"test_size": 0})


def select_best_by_holdout(records_df: DataFrame) -> DataFrame:
    """Select the run with the highest positive holdout AUC per training, and count the eligible runs."""
    auc = col("roc_auc")
    best_runs_df = (
        records_df.where(auc > 0)
        .groupBy("training_id")
        .agg(
            _best_run_by(auc, "run_id", "candidate_no", "model_name", "roc_auc").alias(
                "best"
            ),
            count("*").alias("n_eligible"),
        )
    )
    return best_runs_df.select("training_id", "best.*", "n_eligible")


def best_by_cv(records_df: DataFrame) -> DataFrame:
    """Select the run with the highest positive mean CV AUC per training, and flag if it is also best on the holdout."""
    cv_auc = col("cv_roc_auc_mean")
    holdout_auc = col("roc_auc")
    output_columns = (
        "run_id",
        "model_name",
        cv_auc,
        holdout_auc.alias("holdout_roc_auc"),
    )
    best_runs_df = records_df.groupBy("training_id").agg(
        _best_run_by(
            when(cv_auc > 0, F.round(cv_auc, CV_DECIMALS)), *output_columns
        ).alias("best"),
        _best_run_by(when(holdout_auc > 0, holdout_auc), "run_id").alias("by_holdout"),
    )
    same_as_holdout = col("best.run_id").eqNullSafe(col("by_holdout.run_id"))
    return best_runs_df.where("best IS NOT NULL").select(
        "training_id", "best.*", same_as_holdout.alias("same_as_holdout")
    )


def _best_run_by(metric: Column, *columns: str | Column) -> Column:
    """Return a struct of ``columns`` for the run with the highest non-null metric. Ties go to the earliest candidate."""
    sort_key = when(metric.isNotNull(), struct(-metric, "candidate_no", "run_id"))
    return min_by(struct(*columns), sort_key)
