"""Tests for model catalogs too large to process in a single pass."""

import pytest

from ratecast.models import catalog
from ratecast.queries import serving, serving_sql
from tests.support import assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def small_passes(monkeypatch):
    monkeypatch.setattr(catalog, "BUNDLES_PER_PASS", 4)


def test_compares_all_usable_bundles(spark, odd_dir):
    assert_same_rows(
        serving.compare_bundles(spark, odd_dir),
        run_sql(serving_sql.COMPARE_BUNDLES, odd_dir),
    )


def test_selects_features_per_bundle_and_warns_on_missing_features(
    spark, odd_dir, caplog
):
    projected_df = serving.select_available_features(spark, odd_dir)
    assert_same_rows(
        projected_df, run_sql(serving_sql.SELECT_AVAILABLE_FEATURES, odd_dir)
    )
    assert (
        "bundle 21 names features that do not exist: ['usd_rub', 'usd_rub']"
        in caplog.text
    )
