"""Check point-in-time forecasts at each arrival against a sequential replay of the quotes."""

import math
import statistics
from itertools import groupby, pairwise
from operator import itemgetter

from ratecast.queries import serving, serving_sql
from ratecast.spec import RATES
from tests import brute_force
from tests.support import assert_same_rows, read_rows, run_sql

QUOTE_SORT_KEY = itemgetter("quoted_at", "quote_id")


def rate_or_nan(quote, name="USD_RUB"):
    value = quote[name.lower()]
    return value if value is not None and math.isfinite(value) else math.nan


def reference_forecast(quotes_desc, bundle):
    required_rates = (
        rate_or_nan(quotes_desc[k], name) for k in (0, 1, 2, 3, 5, 7) for name in RATES
    )
    if len(quotes_desc) < 8 or any(map(math.isnan, required_rates)):
        return {
            "status": "incomplete",
            "rise_prob": None,
            "prediction": None,
            "confidence": None,
        }
    weekday = quotes_desc[0]["quoted_at"].weekday()
    features = {"day_of_week": weekday, "is_weekend": int(weekday >= 5)}
    for name in RATES:
        values = [rate_or_nan(quote, name) for quote in quotes_desc]
        features |= {
            name: values[0],
            **{f"{name}_change_{k}": values[0] - values[k] for k in (1, 3)},
        }
        features |= {f"{name}_lag_{k}": values[k] for k in (1, 2, 3, 5, 7)}
        features |= {
            f"{name}_MA_{k}": statistics.fmean(filter(math.isfinite, values[1 : k + 1]))
            for k in (3, 5, 7)
        }
    p = float(
        brute_force.sigmoid(
            brute_force.scaled(features, bundle) @ bundle["weights"]
            + bundle["intercept"]
        )
    )
    prediction = "rise" if p > 0.5 else "fall"
    return {
        "status": "scored",
        "rise_prob": p,
        "prediction": prediction,
        "confidence": max(p, 1 - p),
    }


def test_forecasts_are_point_in_time_correct(spark, data_dir):
    (serving_id,) = (
        row["bundle_id"]
        for row in run_sql(serving_sql.CHECK_BUNDLES, data_dir)
        if row["is_serving"]
    )
    bundle = next(
        row
        for row in read_rows(data_dir, "model_bundles")
        if row["bundle_id"] == serving_id
    )
    arrivals = sorted(
        read_rows(data_dir, "rate_history"), key=itemgetter("series_id", "received_at")
    )
    expected = []
    for series_id, (*series,) in groupby(arrivals, itemgetter("series_id")):
        sorted_quotes, lookback, known_rows = sorted(series, key=QUOTE_SORT_KEY), [], 0
        labels = {
            quote["quote_id"]: int(rate_or_nan(next_quote) > rate_or_nan(quote))
            for quote, next_quote in pairwise([*sorted_quotes, sorted_quotes[-1]])
        }
        for as_of, (*batch,) in groupby(series, itemgetter("received_at")):
            lookback, known_rows = sorted(
                lookback + batch, key=QUOTE_SORT_KEY, reverse=True
            )[:8], known_rows + len(batch)
            latest_quote = {
                name: lookback[0][name] for name in ("quote_id", "quoted_at")
            }
            metadata = {
                "series_id": series_id,
                "as_of": as_of,
                "known_rows": known_rows,
            }
            expected.append(
                metadata
                | latest_quote
                | reference_forecast(lookback, bundle)
                | {"usd_rub_target": labels[latest_quote["quote_id"]]}
            )
    assert_same_rows(serving.replay_live_forecasts(spark, data_dir), expected)
