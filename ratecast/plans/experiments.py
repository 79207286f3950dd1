"""Jobs that build the experiments table and per-run reports from logged training runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ratecast.operators import reports
from ratecast.operators.runs import RUN_KEY, compute_holdout_metrics, build_run_records
from ratecast.sources.json_lines import read_reports, write_reports
from ratecast.sources.tables import append_new

EXPERIMENT_COLUMNS = (
    "run_id",
    "training_id",
    "model_name",
    "started_at",
    "train_size",
    "test_size",
    "accuracy",
    "roc_auc",
    "cv_roc_auc_mean",
    "cv_roc_auc_std",
    "params",
)


def record_runs(runs_df: DataFrame, scores_df: DataFrame, output: str) -> DataFrame:
    """Append runs not yet in the ``experiments`` table under ``output``, and return the table."""
    return append_new(
        build_run_records(runs_df, scores_df).select(*EXPERIMENT_COLUMNS),
        f"{output}/experiments",
        RUN_KEY,
    )


def report_runs(
    runs_df: DataFrame,
    scores_df: DataFrame,
    output: str,
    evaluation_date: dt.datetime | None = None,
) -> DataFrame:
    """Overwrite ``reports`` under ``output`` with a JSON report for each run with a holdout, and read them back."""
    metrics_df = compute_holdout_metrics(scores_df).join(
        runs_df.select("run_id", "model_name"), "run_id"
    )
    reports_df = reports.evaluation_report(
        reports.stamp(metrics_df, evaluation_date), ["run_id", "model_name"]
    )
    write_reports(reports_df, f"{output}/reports")
    return read_reports(runs_df.sparkSession, f"{output}/reports", reports_df.schema)
