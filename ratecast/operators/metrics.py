"""Classification metrics derived from the confusion matrix.

A *scored* table has ``outcome``, 0 or 1, and ``score``, the predicted probability of class 1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    inline,
    inline_outer,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from ratecast.functions.decisions import RISE_THRESHOLD
from ratecast.functions.numbers import ratio_or_zero

CONFUSION = ("true_negative", "false_positive", "false_negative", "true_positive")
CLASS_BALANCE = ("class_0_count", "class_1_count", "class_0_ratio", "class_1_ratio")
QUALITY = ("accuracy", "precision", "recall", "f1_score")

# A metric is graded 'good' if it is strictly above its threshold.
GRADE_LIMITS = {
    "accuracy": 0.6,
    "roc_auc": 0.7,
    "precision": 0.6,
    "recall": 0.6,
    "f1_score": 0.6,
}


def class_distribution(
    df: DataFrame, keys: Sequence[str], label_column: str
) -> DataFrame:
    """Compute ``n_rows`` and the count and proportion of labels 0 and 1 for each group."""
    row_count = F.count("*")
    class_counts = [count_if(col(label_column) == value) for value in (0, 1)]
    class_balance = (
        *class_counts,
        *(try_divide(count, row_count) for count in class_counts),
    )
    return (
        df.groupBy(*keys)
        .agg(row_count, *class_balance)
        .toDF(*keys, "n_rows", *CLASS_BALANCE)
    )


def confusion_metrics(
    scored: DataFrame, keys: Sequence[str], threshold: float = RISE_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix and the ``with_quality`` metrics for each group. Supports streaming input."""
    return with_quality(
        scored.groupBy(*keys).agg(*map(expr, _confusion_counts(threshold)))
    )


def with_quality(counts: DataFrame) -> DataFrame:
    """Add ``n``, the class balance, accuracy, and class 1's precision, recall and F1 to confusion counts."""
    tn, fp, fn, tp = map(col, CONFUSION)
    negatives, positives = tn + fp, fn + tp
    n = negatives + positives
    return counts.withColumns(
        {
            "n": n,
            "class_0_count": negatives,
            "class_1_count": positives,
            "class_0_ratio": try_divide(negatives, n),
            "class_1_ratio": try_divide(positives, n),
            "accuracy": try_divide(tn + tp, n),
            **_class_metrics(tp, fp, fn),
        }
    )


def threshold_sweep(
    scored: DataFrame, keys: Sequence[str], threshold_pcts: Sequence[int]
) -> DataFrame:
    """Compute ``confusion_metrics`` at each ``threshold_pct`` in a single pass."""
    points = (
        f"struct({pct} AS threshold_pct, {', '.join(_confusion_counts(pct / 100))})"
        for pct in threshold_pcts
    )
    counts = scored.groupBy(*keys).agg(array(*map(expr, points)).alias("points"))
    return with_quality(counts.select(*keys, inline_outer("points")))


def class_report() -> Column:
    """Build a map of metrics keyed by '0', '1', 'macro avg' and 'weighted avg' from the confusion counts."""
    tn, fp, fn, tp = map(col, CONFUSION)
    neg_metrics = _class_metrics(tn, fn, fp)
    pos_metrics = _class_metrics(tp, fp, fn)
    negatives, positives = tn + fp, fn + tp
    n = negatives + positives
    report_rows = {
        "0": (neg_metrics, negatives),
        "1": (pos_metrics, positives),
        "macro avg": (
            {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics},
            n,
        ),
        "weighted avg": (
            {
                name: ratio_or_zero(
                    neg_metrics[name] * negatives + pos_metrics[name] * positives, n
                )
                for name in pos_metrics
            },
            n,
        ),
    }
    metric_structs = (
        struct(
            *(value.alias(name) for name, value in metrics.items()),
            support.alias("support"),
        )
        for metrics, support in report_rows.values()
    )
    return map_from_arrays(lit(list(report_rows)), array(*metric_structs))


def classification_report(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand each ``confusion_metrics`` row into four: one per class, plus the macro and weighted averages."""
    report_rows = metrics.select(
        *keys, "accuracy", explode(class_report()).alias("label", "measures")
    )
    return report_rows.select(*keys, "label", "measures.*", "accuracy")


def grade_metrics(
    metrics: DataFrame,
    keys: Sequence[str],
    thresholds: Mapping[str, float] = GRADE_LIMITS,
) -> DataFrame:
    """Return one row per metric with ``status`` 'good' or 'warning'. A null metric is graded 'warning'."""
    metric_structs = (
        struct(
            lit(name).alias("metric"),
            col(name).alias("value"),
            lit(threshold).alias("limit_value"),
        )
        for name, threshold in thresholds.items()
    )
    status = when(col("value") > col("limit_value"), "good").otherwise("warning")
    return metrics.select(*keys, inline(array(*metric_structs))).withColumn(
        "status", status
    )


def _confusion_counts(threshold: float) -> list[str]:
    cells = ((outcome, operator) for outcome in (0, 1) for operator in ("<=", ">"))
    return [
        f"count_if(outcome = {outcome} AND score {operator} {float(threshold)!r}D) AS {name}"
        for name, (outcome, operator) in zip(CONFUSION, cells, strict=True)
    ]


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    predicted, actual = tp + fp, tp + fn
    return {
        "precision": ratio_or_zero(tp, predicted),
        "recall": ratio_or_zero(tp, actual),
        "f1_score": ratio_or_zero(2 * tp, predicted + actual),
    }
