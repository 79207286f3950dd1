"""Tests for CSV files, keyed tables and partitioned predictions."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import isnull, lit

from ratecast.errors import RatecastError, SchemaError
from ratecast.session import create_small_df
from ratecast.sources.keyed_table import MAX_PARTS, KeyedTable
from ratecast.sources.tables import read_table, table_path
from tests.support import assert_same_rows


def test_read_table_raises_on_missing_columns(spark, tiny_dir):
    with pytest.raises(SchemaError, match="quoted_at"):
        read_table(spark, table_path(tiny_dir, "raw_rates"), "rate_history")


@pytest.mark.parametrize("base_rows", [10, 50_000], ids=["base rewritten", "base kept"])
def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path, base_rows):
    rng = random.Random(1)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(RatecastError):
        table.read()
    expected = {key: rng.random() for key in range(base_rows)}
    table.upsert(create_small_df(spark, expected.items(), "key int, value double"))
    (base_dir,) = Path(tmp_path, "parts").iterdir()
    for batch_id in range(MAX_PARTS + 1):
        changes = {
            key: rng.choice([None, rng.random()])
            for key in rng.sample(range(-5, 10), 4)
        }
        table.upsert(
            create_small_df(spark, changes.items(), "key int, value double"),
            isnull("value"),
            batch_id,
        )
        expected |= changes
    assert sorted(table.read().collect()) == sorted(
        item for item in expected.items() if item[1] is not None
    )
    assert_same_rows(
        table.look_up(spark.range(-5, 5).toDF("key")), table.read().where("key < 5")
    )
    assert table.has_batch(MAX_PARTS) and not table.has_batch(MAX_PARTS + 1)
    assert (str(base_dir) in table.unused_folders()) == (base_rows == 10)


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(5).withColumn("value", lit(1.0)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(spark.range(5).selectExpr("id", "1 / (id - 4) AS value"))
    assert [row.value for row in table.read().collect()] == [1.0] * 5
