"""Incremental jobs produce the same result regardless of batch boundaries or restarts."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, to_date
from ratecast.plans import upsert
from ratecast.queries import streams_sql
from ratecast.sources.keyed_table import KeyedTable
from ratecast.sources.tables import load_table
from ratecast.streaming import files, quotes
from tests.support import assert_same_rows, run_sql

AVAILABLE_NOW = {"availableNow": True}


class InjectedFailure(Exception):
    pass


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def fail_before_upsert(monkeypatch, table_name):
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, *args, **kwargs):
        if table.path.endswith(table_name):
            raise InjectedFailure
        original_upsert(table, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, "upsert", failing_upsert)


def test_merge_is_idempotent(spark, odd_dir, output):
    history_df = load_table(spark, odd_dir, "rate_history")
    before_cutoff = to_date("received_at") < dt.date(2024, 7, 1)
    for batch_df in (
        history_df.where(before_cutoff),
        history_df.where(~before_cutoff),
        history_df.where(~before_cutoff),
        history_df,
    ):
        table = upsert.merge_quotes(batch_df, output)
    assert_same_rows(table.read(), run_sql(streams_sql.MERGE_RATE_CORRECTIONS, odd_dir))


def test_refresh_recovers_from_failure_and_is_idempotent(
    spark, odd_dir, output, monkeypatch
):
    history_df = load_table(spark, odd_dir, "rate_history")
    incremental_df = history_df.where("quote_id % 19 = 0")
    upsert.refresh_features(history_df.where("quote_id % 19 != 0"), output)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        fail_before_upsert(patch, "features")
        upsert.refresh_features(incremental_df, output)
    for _ in range(2):
        table = upsert.refresh_features(incremental_df, output)
        assert_same_rows(table.read(), run_sql(streams_sql.REFRESH_FEATURES, odd_dir))


def test_single_correction_rewrites_only_affected_rows(spark, odd_dir, output):
    history_df = load_table(spark, odd_dir, "rate_history")
    initial_count = upsert.refresh_features(history_df, output).stored_keys().count()
    correction_df = history_df.where("quote_id = 200").withColumns(
        {"quote_id": lit(10**12), "usd_rub": lit(1.0)}
    )
    assert (
        upsert.refresh_features(correction_df, output).stored_keys().count()
        == initial_count + 9
    )
