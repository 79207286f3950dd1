"""Tests for partition pruning in incremental loads, verified by making all unaffected partitions unreadable."""

import datetime as dt
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from ratecast.plans import upsert
from ratecast.sources.keyed_table import MAX_PARTS, KeyedTable
from ratecast.sources.partitions import BUCKET, PERIOD, Partitioning
from ratecast.streaming import files, quotes
from tests.support import make_df, explain_plan

START = dt.datetime(2023, 12, 28)


def make_quote(series_id, day, usd=70.0, quote_id=0):
    quoted_at = START + dt.timedelta(day)
    return quote_id, series_id, quoted_at, usd, 80.0, 90.0, quoted_at


@pytest.fixture
def first_bucket(spark, tmp_path):
    """Return the series IDs below 5000 that map to bucket 0."""
    bucket = Partitioning(spark, f"{tmp_path}/probe", "id").bucket
    return [row.id for row in spark.range(5000).where(bucket == 0).collect()]


@contextmanager
def unreadable_except(folder, partition):
    backups = {
        path: path.read_bytes()
        for path in folder.rglob(f"{BUCKET}=*/*/*.parquet")
        if partition not in str(path)
    }
    assert backups
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in backups.items():
        path.write_bytes(content)


@pytest.mark.parametrize("changed", [1, 520])
def test_upsert_reads_only_affected_bucket_and_year(
    spark, tmp_path, first_bucket, changed
):
    history = [
        make_quote(series_id, day) for series_id in range(5000) for day in (0, 10)
    ]
    upsert.merge_quotes(make_df(spark, "rate_history", history), str(tmp_path))
    corrections = [
        make_quote(series_id, 10, 1.0, quote_id=1)
        for series_id in first_bucket[:changed]
    ]
    with unreadable_except(tmp_path, f"{BUCKET}=0/{PERIOD}=2024/"):
        table = upsert.merge_quotes(
            make_df(spark, "rate_history", corrections), str(tmp_path)
        )
    action_counts = dict(table.read().groupBy("merge_action").count().collect())
    assert action_counts == {"kept": 10_000 - changed, "updated": changed}


def test_feature_refresh_reads_only_affected_bucket(spark, tmp_path, first_bucket):
    history = [
        make_quote(series_id, day) for series_id in range(40) for day in range(12)
    ]
    upsert.refresh_features(make_df(spark, "rate_history", history), str(tmp_path))
    correction_df = make_df(
        spark, "rate_history", [make_quote(first_bucket[0], 2, 1.0, quote_id=1)]
    )
    with unreadable_except(tmp_path, f"{BUCKET}=0/"):
        table = upsert.refresh_features(correction_df, str(tmp_path))
    assert table.read().where("usd_rub_lag_7 = 1").select("series_id").collect() == [
        (first_bucket[0],)
    ]


def test_scan_count_is_linear_in_part_count(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], buckets=1)
    for part in range(MAX_PARTS):
        table.upsert(spark.range(3).withColumn("part", lit(part)))
    assert explain_plan(table.read()).count("FileScan") < 2 * MAX_PARTS
