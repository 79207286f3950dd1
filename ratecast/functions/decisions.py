"""Convert model probabilities to class predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, nanvl, when

RISE_THRESHOLD = 0.5


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def is_rise(rise_prob: Column, threshold: float = RISE_THRESHOLD) -> Column:
    """Check whether the probability exceeds the threshold. False for NaN, which Spark orders above all numbers."""
    return nanvl(rise_prob, lit(threshold)) > threshold


def predicted_class(rise_prob: Column, threshold: float = RISE_THRESHOLD) -> Column:
    """Return 1 if the probability is strictly above the threshold, otherwise 0."""
    return is_rise(rise_prob, threshold).cast("int")


def direction_columns(
    rise_prob: Column, threshold: float = RISE_THRESHOLD
) -> dict[str, Column]:
    """Return ``prediction`` ('rise' or 'fall') and ``confidence`` (its probability). Both are null for null input."""
    predicts_rise = is_rise(rise_prob, threshold)
    return {
        "prediction": when(predicts_rise, "rise").when(~predicts_rise, "fall"),
        "confidence": when(predicts_rise, rise_prob).otherwise(1 - rise_prob),
    }
