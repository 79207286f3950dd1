"""Feature tables are written and read without shuffling their feature columns."""

import random

from pyspark.sql.functions import isnull
from ratecast.session import create_small_df
from ratecast.sources import keyed_table, partitions
from ratecast.sources.keyed_table import MAX_PARTS, KeyedTable
from tests.support import (
    assert_same_rows,
    spy_on,
    run_sql,
    shuffled_columns,
    make_mean_reverting_quotes,
    write_rows,
)


def assert_features_not_shuffled(spark, base_dir, monkeypatch, query, sql):
    quotes = [
        (quote_id, *rest, ts.replace(month=8) if quote_id % 7 == 0 else ts)
        for quote_id, *rest, ts in make_mean_reverting_quotes(20, 60)
    ]
    data_dir = write_rows(base_dir, "rate_history", quotes)
    write_calls = spy_on(monkeypatch, partitions, "write_table")
    result_df = query(spark, data_dir)
    shuffled_cols = shuffled_columns(result_df).union(
        *(shuffled_columns(df) for df, *_ in write_calls)
    )
    assert "usd_rub" in shuffled_cols and "usd_rub_lag_1" not in shuffled_cols
    assert_same_rows(result_df, run_sql(sql, data_dir))


def test_wide_table_applies_upserts_and_deletes(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    table = KeyedTable(spark, str(tmp_path), ["key"], buckets=1, wide=True)
    expected = {key: rng.random() for key in range(70_000)}
    table.upsert(
        create_small_df(spark, expected.items(), "key int, value double").coalesce(1)
    )
    keys = [-1, 0, 1, 7, 8, 32_767, 32_768, 65_536, 69_999, 70_000]
    for _ in range(MAX_PARTS + 2):
        changes = {key: rng.choice([None, rng.random()]) for key in rng.sample(keys, 4)}
        table.upsert(
            create_small_df(spark, changes.items(), "key int, value double"),
            isnull("value"),
        )
        expected |= changes
    expected_rows = sorted(item for item in expected.items() if item[1] is not None)
    assert sorted(table.read().collect()) == expected_rows
    monkeypatch.setattr(keyed_table, "BROADCAST_BITMAPS", 0)
    assert sorted(table.read().collect()) == expected_rows
