"""Tests for request parsing, validation, scoring and monitoring."""

import json
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from ratecast.queries import features_sql, serving, serving_sql
from ratecast.spec import QUOTES
from tests import brute_force
from tests.support import assert_same_rows, collect, read_rows, run_sql


@pytest.fixture
def requests(data_dir):
    return read_rows(data_dir, "score_requests")


@pytest.fixture
def distinct_requests(requests):
    return list({request["request_id"]: request for request in requests}.values())


@pytest.fixture
def bundle(data_dir):
    (serving_id,) = (
        row["bundle_id"]
        for row in run_sql(serving_sql.CHECK_BUNDLES, data_dir)
        if row["is_serving"]
    )
    return next(
        row
        for row in read_rows(data_dir, "model_bundles")
        if row["bundle_id"] == serving_id
    )


def test_parsing(spark, data_dir, requests):
    expected = []
    for request in requests:
        fields = brute_force.parse_request_fields(request["payload"])
        values = {name.lower(): (fields or {}).get(name) for name in QUOTES.names}
        expected.append(
            {
                "request_id": request["request_id"],
                "is_object": fields is not None,
                **values,
            }
        )
    assert_same_rows(serving.parse_requests(spark, data_dir), expected, tolerance=0)


def test_validation(spark, data_dir, requests):
    expected = [
        {"request_id": r["request_id"], **brute_force.validate_payload(r["payload"])}
        for r in requests
    ]
    assert_same_rows(serving.validate_requests(spark, data_dir), expected)


def test_batch_scoring(spark, data_dir, requests, bundle):
    expected = [
        {
            "request_id": r["request_id"],
            **brute_force.score_payload(r["payload"], bundle),
        }
        for r in requests
    ]
    assert_same_rows(serving.score_batch(spark, data_dir), expected)


def test_error_counts(spark, data_dir, distinct_requests):
    requests_by_error = defaultdict(list)
    for request in distinct_requests:
        validation = brute_force.validate_payload(request["payload"])
        errors = [
            (field, error_type)
            for error_type in ("absent", "bad")
            for field in validation[f"{error_type}_fields"]
        ]
        for error in (
            [("payload", "malformed")]
            if validation["status"] == "malformed"
            else errors
        ):
            requests_by_error[error].append(request)
    assert_same_rows(
        serving.request_error_counts(spark, data_dir),
        [
            {
                "field": field,
                "problem": error_type,
                "requests": len(group),
                "callers": len({request["caller_id"] for request in group} - {None}),
                "first_seen": min(request["received_at"] for request in group),
                "last_seen": max(request["received_at"] for request in group),
            }
            for (field, error_type), group in requests_by_error.items()
        ],
    )


def test_drift(spark, data_dir, distinct_requests, bundle):
    scaled_features_by_day = defaultdict(list)
    for request in distinct_requests:
        if brute_force.validate_payload(request["payload"])["status"] == "valid":
            fields = brute_force.parse_request_fields(request["payload"])
            scaled_features_by_day[request["received_at"].date()].append(
                brute_force.scaled(fields, bundle)
            )
    assert_same_rows(
        serving.request_drift(spark, data_dir),
        [
            {
                "request_day": day,
                "feature_no": feature_index,
                "feature": bundle["feature_names"][feature_index],
                "n": len(values),
                "mean_scaled": values.mean(),
                "std_scaled": values.std(),
                "max_abs_scaled": abs(values).max(),
            }
            for day, scaled_features in scaled_features_by_day.items()
            for feature_index, values in enumerate(np.transpose(scaled_features))
        ],
    )


def test_built_requests_match_latest_features(spark, data_dir):
    forecasts = run_sql(serving_sql.FORECAST_NEXT_DIRECTION, data_dir)
    latest_features = {
        row["series_id"]: row
        for row in run_sql(f"{features_sql.PREPARE_FEATURES} ORDER BY pos", data_dir)
    }
    requests_df = serving.build_scoring_requests(spark, data_dir)
    assert_same_rows(
        requests_df.drop("payload"),
        [
            {
                **{
                    name: forecast[name]
                    for name in ("series_id", "quote_id", "quoted_at")
                },
                "feature_values": [
                    latest_features[forecast["series_id"]][column]
                    for column in QUOTES.columns
                ],
            }
            for forecast in forecasts
            if forecast["status"] == "scored"
        ],
    )
    for row in collect(requests_df):
        assert (
            list(brute_force.parse_request_fields(row["payload"]).values())
            == row["feature_values"]
        )
        assert isinstance(json.loads(row["payload"])["day_of_week"], int)
