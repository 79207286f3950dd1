"""Queries that evaluate and compare past training runs using their logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ratecast.operators import metrics, reports, roc, runs
from ratecast.operators.metrics import CLASS_BALANCE, CONFUSION, QUALITY
from ratecast.operators.runs import RUN_KEY
from ratecast.operators.skew import find_hot_keys
from ratecast.plans import experiments
from ratecast.session import new_work_dir
from ratecast.sources.tables import load_table

SWEEP_PERCENTS = range(5, 100, 5)

_AUC_COLUMNS = ("class_1_count AS positives", "class_0_count AS negatives", "roc_auc")


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's holdout class balance, confusion matrix, accuracy, precision, recall and F1."""
    metrics_df = metrics.confusion_metrics(
        runs.deduplicate_scores(_load_holdout(spark, data_dir), RUN_KEY), RUN_KEY
    )
    return metrics_df.select("run_id", "n", *CLASS_BALANCE, *CONFUSION, *QUALITY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall and F1, with macro and weighted averages."""
    return metrics.classification_report(confusion_metrics(spark, data_dir), RUN_KEY)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's holdout metrics at decision thresholds from 5% to 95%, in steps of 5%."""
    sweep_df = metrics.threshold_sweep(
        runs.deduplicate_scores(_load_holdout(spark, data_dir), RUN_KEY),
        RUN_KEY,
        SWEEP_PERCENTS,
    )
    return sweep_df.select("run_id", "threshold_pct", *CONFUSION, *QUALITY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC on the holdout set and on each cross-validation fold."""
    metrics_df = runs.compute_metrics_by_test_set(_load_scores(spark, data_dir))
    return metrics_df.selectExpr(
        "run_id", "coalesce('fold_' || fold_no, 'holdout') AS test_set", *_AUC_COLUMNS
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's holdout ROC AUC from a histogram instead of ranking all its scores."""
    holdout_df = _load_holdout(spark, data_dir)
    hot_keys = find_hot_keys(holdout_df, RUN_KEY)
    auc_df = roc.estimate_roc_auc(
        runs.deduplicate_scores(hot_keys.colocate(holdout_df), RUN_KEY),
        "score_id",
        hot_keys,
    )
    return auc_df.selectExpr("run_id", *_AUC_COLUMNS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points needed to plot each run's exact holdout ROC curve."""
    return roc.roc_curve(
        runs.rank_logged_scores(
            _load_holdout(spark, data_dir), RUN_KEY, for_curve=True
        ),
        RUN_KEY,
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and spread of each run's ROC AUC across folds."""
    fold_metrics_df = runs.compute_metrics_by_test_set(
        _load_scores(spark, data_dir).where("fold_no IS NOT NULL")
    )
    summary_df = runs.summarise_runs(fold_metrics_df)
    return summary_df.select(
        "run_id",
        "n_folds",
        "undefined_folds",
        "cv_roc_auc_mean",
        "cv_roc_auc_std",
        "spread",
    )


def grade_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each run's five headline metrics as 'good' or 'warning'."""
    return metrics.grade_metrics(
        runs.compute_holdout_metrics(_load_scores(spark, data_dir)), RUN_KEY
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best run of each training job by holdout ROC AUC."""
    return runs.select_best_by_holdout(
        _load_runs(spark, data_dir).join(
            runs.compute_holdout_metrics(_load_scores(spark, data_dir)), "run_id"
        )
    )


def select_best_by_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best run of each training job by cross-validation and flag whether holdout selection agrees."""
    return runs.best_by_cv(
        runs.build_run_records(
            _load_runs(spark, data_dir), _load_scores(spark, data_dir)
        )
    )


def run_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the experiment table with each run's dataset sizes, holdout metrics and cross-validation summary."""
    output_dir = new_work_dir(spark, "experiments")
    return experiments.record_runs(
        _load_runs(spark, data_dir), _load_scores(spark, data_dir), output_dir
    ).drop("params")


def write_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's JSON evaluation report and return it with key metrics read back from the files."""
    output_dir = new_work_dir(spark, "reports")
    return experiments.report_runs(
        _load_runs(spark, data_dir), _load_scores(spark, data_dir), output_dir
    ).select(
        "run_id",
        "model_name",
        "test_set_size",
        *(f"metrics.{name}" for name in reports.HEADLINE_METRICS),
        "class_distribution.class_1_ratio",
        "confusion_matrix.*",
        expr("classification_report['macro avg'].f1_score AS macro_f1"),
        expr("classification_report['weighted avg'].f1_score AS weighted_f1"),
        "report",
    )


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "logged_scores")


def _load_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.filter_holdout(_load_scores(spark, data_dir))


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "model_runs")
