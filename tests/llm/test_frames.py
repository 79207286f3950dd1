from contextlib import ExitStack

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ratecast.llm import frames
from ratecast.llm.frames import sample_per_label, materialize
from ratecast.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tests.llm.corpus import (
    documents,
    near_duplicate_rows,
    generate_text,
    apply_random_edits,
)
from tests.support import assert_same_rows, setting

# Thresholds low enough for Spark to treat the test tables as large and skewed.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def simulate_large_tables(spark):
    stack = ExitStack()
    for key, value in LARGE_TABLE_CONF.items():
        stack.enter_context(setting(spark, key, value))
    return stack


def test_sample_per_label_caps_common_label_and_keeps_all_rare_rows(spark):
    df = spark.range(30_000).withColumn(
        "label", when(col("id") < 4, "rare").otherwise("common")
    )
    sample_df, counts = sample_per_label(df, "label", "id", 100, 5)
    assert counts == {"rare": 4, "common": 29_996}
    assert dict(sample_df.groupBy("label").count().collect()) == {
        "rare": 4,
        "common": 100,
    }


def test_join_with_materialized_aggregate_uses_skew_join_for_hot_key(spark):
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    with simulate_large_tables(spark):
        joined_df = df.join(
            materialize(df.groupBy("key").agg(F.min("id").alias("first")), "firsts"),
            "key",
        )
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_near_duplicate_groups_match_reference_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    texts = [
        apply_random_edits(generate_text("base", 100), seed % 30, 1 + seed % 5)
        for seed in range(45)
    ]
    with simulate_large_tables(spark):
        groups_df = group_near_duplicates(
            documents(spark, texts), SimilarityConfig(3, 85, block_texts=4)
        )
        assert_same_rows(groups_df, near_duplicate_rows(dict(enumerate(texts)), 3, 85))
