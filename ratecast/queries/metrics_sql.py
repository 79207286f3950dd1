"""DuckDB reference SQL for the exact queries in ``ratecast.queries.metrics``."""

EVALUABLE = "SELECT DISTINCT * FROM logged_scores WHERE outcome IN (0, 1) AND score BETWEEN 0 AND 1"
HOLDOUT = f"{EVALUABLE} AND fold_no IS NULL"

CLASS_BALANCE = """
    count(*) FILTER (outcome = 0) AS class_0_count, count(*) FILTER (outcome = 1) AS class_1_count,
    class_0_count / count(*) AS class_0_ratio, class_1_count / count(*) AS class_1_ratio"""


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def confusion_aggregates(threshold: str = "0.5") -> str:
    """Build SQL aggregates over ``outcome`` and ``score``: confusion matrix, accuracy, precision, recall and F1."""
    return f"""
        count(*) FILTER (outcome = 0 AND score <= {threshold}) AS true_negative,
        count(*) FILTER (outcome = 0 AND score > {threshold}) AS false_positive,
        count(*) FILTER (outcome = 1 AND score <= {threshold}) AS false_negative,
        count(*) FILTER (outcome = 1 AND score > {threshold}) AS true_positive,
        (true_negative + true_positive) / count(*) AS accuracy,
        {_safe_divide("true_positive", "true_positive + false_positive")} AS "precision",
        {_safe_divide("true_positive", "true_positive + false_negative")} AS recall,
        {_safe_divide("2 * true_positive", "2 * true_positive + false_positive + false_negative")} AS f1_score"""


def area(scores_sql: str, group_keys: str) -> str:
    """Build a query that computes ROC AUC per group from the rank sum of the positives."""
    return f"""
        SELECT {group_keys}, count(*) FILTER (outcome = 1) AS positives, count(*) FILTER (outcome = 0) AS negatives,
               (sum(mid_rank * outcome) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY score)
                      + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS mid_rank
            FROM ({scores_sql})
        ) GROUP BY {group_keys}"""


CONFUSION_METRICS = f"SELECT run_id, count(*) AS n, {CLASS_BALANCE}, {confusion_aggregates()} FROM ({HOLDOUT}) GROUP BY run_id"

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT run_id, class, count(*) FILTER (outcome = class) AS support,
               count(*) FILTER (outcome = class AND predicted = class) AS hits,
               {_safe_divide("hits", "count(*) FILTER (predicted = class)")} AS p, {_safe_divide("hits", "support")} AS r,
               {_safe_divide("2 * p * r", "p + r")} AS f, avg((predicted = outcome)::INT) AS accuracy
        FROM (SELECT *, (score > 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM ({HOLDOUT}))
        GROUP BY run_id, class
    )
    SELECT run_id, class::VARCHAR AS label, p AS "precision", r AS recall, f AS f1_score, support, accuracy FROM classes
    UNION ALL
    SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT, max(accuracy) FROM classes GROUP BY run_id
    UNION ALL
    SELECT run_id, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
           sum(f * support) / sum(support), sum(support)::BIGINT, max(accuracy)
    FROM classes GROUP BY run_id"""

THRESHOLD_SWEEP = f"""
    SELECT run_id, threshold_pct, {confusion_aggregates("threshold_pct / 100")}
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM ({HOLDOUT})) GROUP BY run_id, threshold_pct"""

ROC_AUC = area(
    f"SELECT *, coalesce('fold_' || fold_no, 'holdout') AS test_set FROM ({EVALUABLE})",
    "run_id, test_set",
)

_HOLDOUT_AUC = area(HOLDOUT, "run_id")

ROC_CURVE = f"""
    WITH steps AS (
        SELECT run_id, score, count(*) FILTER (outcome = 0) AS dx, count(*) FILTER (outcome = 1) AS dy
        FROM ({HOLDOUT}) GROUP BY run_id, score
    ), corners AS (
        SELECT run_id, score AS threshold, (sum(dx) OVER w)::BIGINT AS false_positives,
               (sum(dy) OVER w)::BIGINT AS true_positives
        FROM steps WINDOW w AS (PARTITION BY run_id ORDER BY score DESC)
        QUALIFY lag(dx) OVER w IS NULL OR lead(dx) OVER w IS NULL OR lead(dx) OVER w <> dx OR lead(dy) OVER w <> dy
    )
    SELECT run_id, row_number() OVER (w ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no, threshold,
           false_positives, true_positives,
           false_positives / max(false_positives) OVER w AS fpr, true_positives / max(true_positives) OVER w AS tpr
    FROM (SELECT * FROM corners UNION ALL SELECT DISTINCT run_id, NULL, 0, 0 FROM corners)
    WINDOW w AS (PARTITION BY run_id)
    QUALIFY max(false_positives) OVER w > 0 AND max(true_positives) OVER w > 0"""

CV_SUMMARY = f"""
    SELECT run_id, count(*) AS n_folds, count(*) FILTER (roc_auc IS NULL) AS undefined_folds,
           CASE WHEN undefined_folds = 0 THEN avg(roc_auc) END AS cv_roc_auc_mean,
           CASE WHEN undefined_folds = 0 THEN stddev_pop(roc_auc) END AS cv_roc_auc_std, 2 * cv_roc_auc_std AS spread
    FROM ({ROC_AUC}) WHERE test_set <> 'holdout' GROUP BY run_id"""

GRADE_METRICS = f"""
    SELECT *, CASE WHEN value > limit_value THEN 'good' ELSE 'warning' END AS status FROM (
        SELECT run_id, unnest(['accuracy', 'precision', 'recall', 'f1_score', 'roc_auc']) AS metric,
               unnest([accuracy, "precision", recall, f1_score, roc_auc]) AS value,
               unnest([0.6, 0.6, 0.6, 0.6, 0.7]::DOUBLE[]) AS limit_value
        FROM ({CONFUSION_METRICS}) JOIN ({_HOLDOUT_AUC}) USING (run_id)
    )"""

SELECT_BEST_MODEL = f"""
    SELECT training_id, run_id, candidate_no, model_name, roc_auc,
           count(*) OVER (PARTITION BY training_id) AS n_eligible
    FROM model_runs JOIN ({_HOLDOUT_AUC}) USING (run_id) WHERE roc_auc > 0
    QUALIFY row_number() OVER (PARTITION BY training_id ORDER BY roc_auc DESC, candidate_no, run_id) = 1"""

SELECT_BEST_BY_CV = f"""
    SELECT training_id, run_id, model_name, cv_roc_auc_mean, roc_auc AS holdout_roc_auc,
           run_id IN (SELECT run_id FROM ({SELECT_BEST_MODEL})) AS same_as_holdout
    FROM model_runs JOIN ({CV_SUMMARY}) USING (run_id) LEFT JOIN ({_HOLDOUT_AUC}) USING (run_id)
    WHERE cv_roc_auc_mean > 0
    QUALIFY row_number() OVER (
        PARTITION BY training_id ORDER BY round(cv_roc_auc_mean, 9) DESC, candidate_no, run_id
    ) = 1"""

RUN_METRICS_TABLE = f"""
    SELECT run_id, training_id, model_name, started_at, train_size, coalesce(n, 0) AS test_size, accuracy, roc_auc,
           cv_roc_auc_mean, cv_roc_auc_std
    FROM model_runs LEFT JOIN ({CONFUSION_METRICS}) USING (run_id) LEFT JOIN ({_HOLDOUT_AUC}) USING (run_id)
    LEFT JOIN ({CV_SUMMARY}) USING (run_id)"""
