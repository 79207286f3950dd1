"""Tests that queries on empty tables return either no rows or a fixed set of summary rows."""

import pytest
from ratecast.queries import cleaning, metrics, profiles, serving
from ratecast.sources.tables import SCHEMAS
from tests import odd_tables
from tests.support import write_rows


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_rows(
            base_dir,
            name,
            odd_tables.model_bundles() if name == "model_bundles" else [],
        )
    return str(base_dir)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (cleaning.preprocess_rate_files, 0),
        (profiles.describe_measures_approx, 3),
        (metrics.write_run_reports, 0),
        (serving.score_batch, 0),
    ],
)
def test_row_count_on_empty_input(spark, empty_dir, query, rows):
    assert len(query(spark, empty_dir).collect()) == rows


def test_empty_test_set_returns_summary_row(spark, empty_dir):
    summary = serving.evaluate_serving_model(spark, empty_dir).first()
    assert summary[3:] == (0, 0, 0, None, None, 0, 0, 0, 0, None, 0.0, 0.0, 0.0, None)
