"""Length-bucketed batching with padding-minimizing bucket boundaries and a per-batch token budget."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from ratecast.llm.frames import materialize
from ratecast.session import get_parallelism


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` ascending bucket boundaries that minimize total padding.

    Each sequence is padded to its bucket's upper boundary. If ``cum_counts[j]`` sequences have one of the ``j``
    shortest lengths, adding a bucket updates the optimal costs to
    ``min(cost[i] + lengths[j] * (cum_counts[j] - cum_counts[i]) for i < j)``. Each ``i`` defines a line in
    ``lengths[j]``, so their lower envelope gives all the minima in linear time (the convex hull trick).
    """
    lengths = [0, *sorted(length for length, count in histogram.items() if count)]
    cum_counts = [0, *accumulate(histogram[length] for length in lengths[1:])]
    cost = [length * count for length, count in zip(lengths, cum_counts, strict=True)]
    backpointers = [[0] * len(lengths)]
    for _ in range(min(n_buckets, len(lengths) - 1) - 1):
        cost, splits = _add_bucket(cost, lengths, cum_counts)
        backpointers.append(splits)
    boundaries, end = [], len(lengths) - 1
    while end:
        boundaries.append(lengths[end])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _add_bucket(
    cost: list[int], lengths: list[int], cum_counts: list[int]
) -> tuple[list[int], list[int]]:
    def total_cost(i: int, j: int) -> int:
        return cost[i] + lengths[j] * (cum_counts[j] - cum_counts[i])

    def is_dominated(a: int, b: int, c: int) -> bool:
        return (cost[c] - cost[b]) * (cum_counts[b] - cum_counts[a]) <= (
            cost[b] - cost[a]
        ) * (cum_counts[c] - cum_counts[b])

    envelope, splits = deque([0]), [0]
    for j in range(1, len(lengths)):
        while len(envelope) > 1 and total_cost(envelope[1], j) <= total_cost(
            envelope[0], j
        ):
            envelope.popleft()
        splits.append(envelope[0])
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], j):
            envelope.pop()
        envelope.append(j)
    return [total_cost(i, j) for j, i in enumerate(splits)], splits


def pack_batches(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    length: str = "n_tokens",
    max_length: int = 4096,
    token_budget: int = 65536,
    n_buckets: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Split documents into sequences and assign each sequence to a batch. Returns one row per sequence:

    - ``doc_id``, ``piece_no``, ``token_start``, ``n_tokens``: a document longer than ``max_length`` is split into
      chunks of that length plus a remainder, so nothing is truncated and the length histogram has at most
      ``max_length`` entries.
    - ``bucket``, ``padded_length``, ``padding``: determined by the smallest optimal boundary that fits the sequence.
    - ``batch_id``, ``slot``: both are zero-based and contiguous. A batch holds ``token_budget // padded_length``
      sequences from one bucket; only a bucket's last batch may have fewer.

    Sequences are shuffled within each bucket using ``seed``; the result does not depend on partitioning. Duplicate
    rows and null IDs are packed like any other row. A document with a null, zero or negative length yields one row
    with 0 tokens and nulls in the bucket and batch columns. Other input columns are dropped.
    """
    if not 0 < max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "packing needs a bucket, and a max_length from 1 to token_budget"
        )
    doc_length = greatest(col(length).cast("bigint"), lit(0))
    doc_lengths = materialize(
        documents.select(col(doc_id).alias("doc_id"), doc_length.alias("size")),
        "lengths",
    )
    last_chunk_idx = _integer_divide(greatest(col("size") - 1, lit(0)), lit(max_length))
    chunks = (
        doc_lengths.withColumn("piece_no", explode(sequence(lit(0), last_chunk_idx)))
        .withColumn("token_start", col("piece_no") * max_length)
        .withColumn(
            "n_tokens", least(col("size") - col("token_start"), lit(max_length))
        )
        .drop("size")
    )
    sequences = chunks.where(col("n_tokens") > 0)

    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, n_buckets) or [max_length]
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    bucket_counts = [
        sum(count for n_tokens, count in histogram.items() if low < n_tokens <= high)
        for low, high in zip([0, *boundaries], boundaries, strict=False)
    ]
    batch_offsets = [
        0,
        *accumulate(
            -(-count // size)
            for count, size in zip(bucket_counts, batch_sizes, strict=True)
        ),
    ]

    def get_for_bucket(values: list[int]) -> Column:
        return lit(values).cast("array<bigint>")[col("bucket")]

    bucket = F.size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    batched = _with_bucket_position(
        sequences.withColumn("bucket", bucket), seed
    ).select(
        *chunks.columns,
        "bucket",
        get_for_bucket(boundaries).alias("padded_length"),
        (get_for_bucket(boundaries) - col("n_tokens")).alias("padding"),
        (
            get_for_bucket(batch_offsets)
            + _integer_divide(col("place"), get_for_bucket(batch_sizes))
        ).alias("batch_id"),
        (col("place") % get_for_bucket(batch_sizes)).alias("slot"),
    )
    return batched.unionByName(
        chunks.where(col("n_tokens") == 0), allowMissingColumns=True
    )


def _with_bucket_position(sequences: DataFrame, seed: int) -> DataFrame:
    """Add ``place``, each sequence's zero-based position within its bucket, ordered by a seeded hash.

    The leading bits of the hash shard each bucket across tasks.
    """
    shard_bits = (4 * get_parallelism(sequences.sparkSession)).bit_length()
    sort_hash = xxhash64("doc_id", "piece_no", lit(seed))
    sharded = sequences.withColumn("shard", shiftright(sort_hash, 64 - shard_bits))
    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("shard")) - col(
        "count"
    )
    # Safe to broadcast: one row per bucket and shard, regardless of the number of sequences.
    offsets = broadcast(
        sharded.groupBy("bucket", "shard")
        .count()
        .select("bucket", "shard", offset.alias("before"))
    )
    shard_window = Window.partitionBy("bucket", "shard").orderBy(
        sort_hash, "doc_id", "piece_no", "n_tokens"
    )
    numbered = sharded.withColumn("place", row_number().over(shard_window) - 1)
    return numbered.join(offsets, ["bucket", "shard"]).withColumn(
        "place", col("before") + col("place")
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
