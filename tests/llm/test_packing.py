import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ratecast.llm.packing import optimal_boundaries, pack_batches
from tests.support import assert_same_rows, collect, setting

OPTIONS = {"max_length": 100, "token_budget": 400, "n_buckets": 4}
HISTOGRAMS = st.dictionaries(
    st.integers(1, 60),
    st.integers(1, 4) | st.integers(1, 10**15),
    min_size=1,
    max_size=9,
)


def padding(histogram, boundaries):
    return sum(
        n * (min(bound for bound in boundaries if bound >= length) - length)
        for length, n in histogram.items()
    )


def lengths():
    """Return skewed (doc_id, n_tokens) rows (a third share one length) plus empty, duplicate, long and null-id rows."""
    rng = random.Random(3)
    rows = [
        (doc_id, 37 if doc_id % 3 == 0 else int(rng.lognormvariate(3, 1)) + 1)
        for doc_id in range(900)
    ]
    return [
        *rows,
        (900, None),
        (901, 0),
        (902, -4),
        (903, 100),
        (904, 1001),
        (905, 9),
        (905, 9),
        (None, 12),
    ]


def table(spark):
    return spark.createDataFrame(lengths(), "doc_id bigint, n_tokens int").withColumn(
        "bucket", lit("clash")
    )


@settings(max_examples=200, deadline=None, database=None)
@given(HISTOGRAMS, st.integers(1, 5))
def test_optimal_boundaries_minimise_padding(histogram, n_buckets):
    boundaries = optimal_boundaries(histogram, n_buckets)
    candidates = combinations(histogram, min(n_buckets, len(histogram)) - 1)
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert padding(histogram, boundaries) == min(
        padding(histogram, [*inner, max(histogram)]) for inner in candidates
    )


def test_packs_every_token_once_into_full_batches_within_budget(spark):
    rows = collect(pack_batches(table(spark), **OPTIONS))
    expected_tokens = Counter()
    packed_tokens = Counter()
    batches = defaultdict(list)
    for doc_id, length in lengths():
        expected_tokens[doc_id] += max(length or 0, 0)
    for row in rows:
        packed_tokens[row["doc_id"]] += row["n_tokens"]
        batches[row["batch_id"]].append(row)
    assert dict(packed_tokens) == dict(expected_tokens)
    assert sorted(row["doc_id"] for row in batches.pop(None)) == [900, 901, 902]
    assert sorted(batches) == list(range(len(batches)))

    partial_batch_counts = Counter()
    for batch in batches.values():
        (padded_length,) = {row["padded_length"] for row in batch}
        assert sorted(row["slot"] for row in batch) == list(range(len(batch)))
        assert len(batch) * padded_length <= 400
        partial_batch_counts[padded_length] += (len(batch) + 1) * padded_length <= 400
    assert max(partial_batch_counts.values()) == 1

    histogram = Counter(row["n_tokens"] for row in rows if row["n_tokens"])
    assert sum(row["padding"] or 0 for row in rows) == padding(
        histogram, optimal_boundaries(histogram, 4)
    )
    assert sorted(row["token_start"] for row in rows if row["doc_id"] == 904) == list(
        range(0, 1001, 100)
    )


def test_batches_do_not_depend_on_partitioning(spark):
    expected = collect(pack_batches(table(spark), **OPTIONS))
    with setting(spark, "spark.sql.shuffle.partitions", "37"):
        assert_same_rows(pack_batches(table(spark).repartition(5), **OPTIONS), expected)
