import pyarrow as pa

from ratecast.llm.frames import (
    ARROW_BATCH_BYTES,
    DEFAULT_ARROW_BATCH_BYTES,
    map_text_batches,
)
from tests.support import collect, setting


def collect_batch_sizes(spark, n_texts, text_bytes):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    df = spark.range(n_texts, numPartitions=1).selectExpr(
        f"repeat(string(id % 10), {text_bytes}) AS text"
    )
    return [
        row["size"]
        for row in collect(map_text_batches(df, measure_batches, "size bigint"))
    ]


def test_arrow_batch_size_is_bounded(spark):
    sizes = collect_batch_sizes(spark, 2000, 10_000)
    assert sum(sizes) == 2000 * 10_000
    assert max(sizes) <= DEFAULT_ARROW_BATCH_BYTES + 10_000


def test_text_exceeding_batch_limit_is_not_split(spark):
    assert (
        collect_batch_sizes(spark, 2, 2 * DEFAULT_ARROW_BATCH_BYTES)
        == [2 * DEFAULT_ARROW_BATCH_BYTES] * 2
    )


def test_respects_batch_size_from_session_config(spark):
    with setting(spark, ARROW_BATCH_BYTES, "100000"):
        assert max(collect_batch_sizes(spark, 100, 10_000)) <= 110_000
