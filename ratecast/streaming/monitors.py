"""Streaming aggregations over quotes, logged predictions and requests.

No watermark is set, so late rows always count toward their own period and duplicates are detected no matter
how late they arrive. The trade-off is unbounded state: one entry per period and per distinct ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, pandas_udf, to_date, trunc
from pyspark.sql.streaming import StreamingQuery

from ratecast.functions.dates import hour_start
from ratecast.models.bundle import Bundle
from ratecast.models.scoring import score_requests
from ratecast.operators import metrics, profiling, runs
from ratecast.sources.keyed_table import KeyedTable
from ratecast.streaming.sinks import Trigger, state_on_disk, upsert_aggregates


def daily_profile(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/daily_profile", ["quote_day", "measure"], buckets=1
    )


def monthly_quality(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/monthly_quality", ["run_id", "month_start"])


def hourly_outcomes(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/hourly_outcomes", ["hour_start"], buckets=1)


def start_daily_profile(
    quotes: DataFrame, output_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain ``daily_profile``: daily count, mean, standard deviation, min and max of each rate across all series."""
    table = daily_profile(quotes.sparkSession, output_dir)
    values = profiling.measure_values(
        quotes.withColumn("quote_day", to_date("quoted_at")), ["quote_day"]
    )
    return upsert_aggregates(
        profiling.moments(values, table.keys), table, output_dir, trigger
    )


def start_monthly_quality(
    scores: DataFrame, output_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain ``monthly_quality``: the monthly confusion matrix and quality metrics for each run's holdout set."""
    table = monthly_quality(scores.sparkSession, output_dir)
    holdout = runs.filter_holdout(scores).withColumn(
        "month_start", trunc(to_date("observed_at"), "month")
    )
    deduped = _deduplicate_stream(
        holdout.select("score_id", *table.keys, "outcome", "score"), "score_id"
    )
    stats = metrics.confusion_metrics(deduped, table.keys).select(
        *table.keys, "n", *metrics.CONFUSION, *metrics.QUALITY
    )
    with state_on_disk(scores.sparkSession):
        return upsert_aggregates(stats, table, output_dir, trigger)


def start_hourly_outcomes(
    requests: DataFrame, bundle: Bundle, output_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain ``hourly_outcomes``: hourly request counts by outcome (rejected, rise or fall) and mean confidence."""
    table = hourly_outcomes(requests.sparkSession, output_dir)
    prediction = col("prediction")
    outcomes = (
        score_requests(requests, bundle)
        .select(
            "request_id",
            hour_start("received_at").alias("hour_start"),
            prediction,
            "confidence",
        )
        .transform(_deduplicate_stream, "request_id")
        .groupBy(*table.keys)
        .agg(
            count("*").alias("requests"),
            count_if(prediction.isNull()).alias("rejected"),
            count_if(prediction == "rise").alias("rises"),
            count_if(prediction == "fall").alias("falls"),
            avg("confidence").alias("mean_confidence"),
        )
    )
    with state_on_disk(requests.sparkSession):
        return upsert_aggregates(outcomes, table, output_dir, trigger)


def _deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ``id_column``.

    Streaming deduplication has no map-side combine, so a heavily duplicated ID would overload a single
    task. To avoid that skew, each Arrow batch is deduplicated before the shuffle.
    """
    is_first_in_batch = pandas_udf(
        lambda ids: ~ids.duplicated(), "boolean"
    ).asNondeterministic()
    return stream.where(is_first_in_batch(id_column)).dropDuplicates([id_column])
