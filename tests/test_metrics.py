"""Tests for evaluation metrics and run reports, using worked examples and error bounds."""

import datetime as dt
import json
from pathlib import Path

import numpy as np
import pytest

from ratecast.operators import metrics, roc
from ratecast.operators.skew import MIN_HOT_ROWS, find_hot_keys
from ratecast.plans import experiments
from ratecast.queries import metrics as metric_queries
from ratecast.queries import metrics_sql, profiles
from ratecast.queries.features_sql import TAIL_HOLDOUT
from ratecast.session import create_small_df
from ratecast.sources.tables import load_table
from tests.support import assert_same_rows, collect, read_rows, run_sql, setting

LABELLED_SCORES = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.8),
    (0, 0.7),
    (1, 0.6),
    (0, 0.5),
    (1, 0.4),
    (0, 0.3),
    (0, 0.2),
    (0, 0.1),
]


def test_metrics_with_tied_scores_and_score_at_threshold(spark):
    ranked = roc.rank_scores(
        create_small_df(spark, LABELLED_SCORES, "outcome int, score double"),
        (),
        for_curve=True,
    )
    summary_df = roc.summarise(ranked, ())
    assert summary_df.select(*metrics.CONFUSION, "accuracy", "roc_auc").first() == (
        4,
        2,
        1,
        3,
        0.7,
        18.5 / 24,
    )
    assert {
        row[0]: row[1:5]
        for row in metrics.classification_report(summary_df, ()).collect()
    } == {
        "0": pytest.approx((0.8, 2 / 3, 8 / 11, 6)),
        "1": pytest.approx((0.6, 0.75, 2 / 3, 4)),
        "macro avg": pytest.approx((0.7, 0.708333, 0.696970, 10)),
        "weighted avg": pytest.approx((0.72, 0.7, 0.703030, 10)),
    }
    curve_df = (
        roc.roc_curve(ranked, ())
        .orderBy("point_no")
        .select("false_positives", "true_positives")
    )
    assert curve_df.collect() == [
        (0, 0),
        (0, 1),
        (1, 2),
        (2, 2),
        (2, 3),
        (3, 3),
        (3, 4),
        (6, 4),
    ]


def test_approx_auc_is_within_error_bound(spark, data_dir):
    exact = run_sql(
        f"SELECT * EXCLUDE (test_set) FROM ({metrics_sql.ROC_AUC}) WHERE test_set = 'holdout'",
        data_dir,
    )
    assert_same_rows(
        metric_queries.roc_auc_approx(spark, data_dir), exact, tolerance=0.001
    )


def test_approx_auc_is_independent_of_other_runs_and_partitioning(spark):
    skewed_df = spark.range(0, 90_000, 1, 4).selectExpr(
        "id",
        "int(id % 30 = 0) AS run_id",
        "int(id % 7 = 0) AS outcome",
        "0.5 + (hash(id) / 4e9 + outcome / 3) * 1e-9 AS score",
    )

    def estimate_auc(scores_df):
        auc_df = roc.estimate_roc_auc(
            scores_df, "id", find_hot_keys(scores_df, ["run_id"])
        )
        return auc_df.where("run_id = 0").first().roc_auc

    approx_auc = estimate_auc(skewed_df)
    with setting(spark, MIN_HOT_ROWS, "0"):
        assert estimate_auc(skewed_df.where("run_id = 0").repartition(3)) == approx_auc
    exact_auc = roc.evaluate(skewed_df.where("run_id = 0"), ["run_id"]).first().roc_auc
    assert 0 < abs(approx_auc - exact_auc) < 0.001


def test_run_reports_match_metric_queries(spark, data_dir):
    run_ids = {run["run_id"] for run in read_rows(data_dir, "model_runs")}
    auc_by_run = {
        row["run_id"]: row["roc_auc"]
        for row in run_sql(metrics_sql.RUN_METRICS_TABLE, data_dir)
    }
    metrics_by_run = {
        row["run_id"]: row
        for row in run_sql(metrics_sql.CONFUSION_METRICS, data_dir)
        if row["run_id"] in run_ids
    }
    class_metrics = {
        (row["run_id"], row["label"]): row
        for row in run_sql(metrics_sql.CLASSIFICATION_REPORT, data_dir)
    }
    rows = collect(metric_queries.write_run_reports(spark, data_dir))
    assert sorted(row["run_id"] for row in rows) == sorted(metrics_by_run)
    for row in rows:
        run_id, report = row["run_id"], json.loads(row["report"])
        expected = metrics_by_run[run_id] | {"roc_auc": auc_by_run[run_id]}
        actual = (
            report["metrics"]
            | report["class_distribution"]
            | report["confusion_matrix"]
        )
        assert actual | {
            "run_id": report["run_id"],
            "n": report["test_set_size"],
        } == pytest.approx(expected)
        assert all(row[name] == actual[name] for name in row if name in actual)
        assert list(report["classification_report"]) == [
            "0",
            "1",
            "macro avg",
            "weighted avg",
        ]
        for label, values in report["classification_report"].items():
            assert values == pytest.approx(
                {name: class_metrics[run_id, label][name] for name in values}
            )
        assert row["macro_f1"] == pytest.approx(
            class_metrics[run_id, "macro avg"]["f1_score"]
        )
        assert row["weighted_f1"] == pytest.approx(
            class_metrics[run_id, "weighted avg"]["f1_score"]
        )


def test_record_runs_does_not_duplicate_existing_runs(spark, tiny_dir, tmp_path):
    runs_df, scores_df = (
        load_table(spark, tiny_dir, name) for name in ("model_runs", "logged_scores")
    )
    experiments.record_runs(
        runs_df.orderBy("run_id").limit(3), scores_df, str(tmp_path)
    )
    recorded_df = experiments.record_runs(runs_df, scores_df, str(tmp_path))
    assert_same_rows(
        recorded_df.select("run_id", "params"), runs_df.select("run_id", "params")
    )
