"""Tests that scoring is consistent and well defined at the limits of double precision and range."""

import datetime as dt
import math
import random
import statistics

import pytest

from ratecast.models import scoring
from ratecast.models.bundle import Bundle, LinearModel
from ratecast.models.scaler import Scaler
from ratecast.operators.features import feature_rows
from ratecast.spec import RATES
from tests import odd_tables
from tests.support import make_df


def make_constant_series(spark, rates, length):
    timestamps = (odd_tables.START + dt.timedelta(day) for day in range(length))
    return make_df(
        spark,
        "rate_history",
        [(i, 1, ts, *rates, ts) for i, ts in enumerate(timestamps)],
    )


def test_serving_bundle_compared_to_itself_has_no_changed_predictions(spark):
    rates = (71.3, 83.7, 97.1)
    bundle = Bundle(
        "even odds",
        Scaler(RATES, rates, (1.0,) * 3),
        LinearModel((0.7, 0.5, -0.2), 0.0),
        1,
    )
    comparison = scoring.compare_bundles(
        make_constant_series(spark, rates, 57), [[bundle]], bundle
    ).first()
    assert (
        comparison.test_set_size,
        comparison.accuracy,
        comparison.changed_predictions,
    ) == (10, 1.0, 0)


def test_nan_probability_yields_class_zero_and_incomplete_forecast(spark):
    quotes_df = make_constant_series(spark, (1e308, 1e308, 1.0), 8)
    bundle = Bundle(
        "spread",
        Scaler(RATES[:2], (0.0, 0.0), (0.1, 0.1)),
        LinearModel((1.0, -1.0), 0.0),
    )
    prediction = scoring.predict(feature_rows(quotes_df), bundle).first()
    assert math.isnan(prediction.rise_prob) and prediction.predicted_class == 0
    forecast = (
        scoring.forecast(quotes_df, bundle).select(*scoring.FORECAST_COLUMNS).first()
    )
    assert forecast == ("incomplete", None, None, None)
