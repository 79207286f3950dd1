import statistics

import pytest
from pyspark.sql.functions import col, lit, transform, xxhash64

from ratecast.llm.fingerprints import Fingerprinter, add_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    shingle_set,
    apply_random_edits,
)
from tests.support import collect, explain_plan


def compute_similarities(spark, fingerprinter, pairs):
    left_texts, right_texts = zip(*pairs, strict=True)
    df = add_fingerprints(
        documents(spark, left_texts, other=right_texts), fingerprinter
    )
    df = add_fingerprints(df, fingerprinter, text="other", output="other")
    rows = collect_by_id(
        df.withColumn(
            "likeness", fingerprinter.likeness(col("fingerprint"), col("other"))
        )
    )
    return [rows[i]["likeness"] for i in range(len(pairs))]


def jaccard(left, right):
    left = shingle_set(left, 5)
    right = shingle_set(right, 5)
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("bits", [1, 8])
def test_fingerprint_packs_densified_min_hashes_in_bin_order(spark, bits):
    fingerprinter = Fingerprinter(bins=64, bits=bits)
    texts = [generate_text(size, size) for size in (3, 7, 40, 2000)]
    df = documents(
        spark, texts, shingles=[list(map(list, shingle_set(text, 5))) for text in texts]
    )
    fingerprints_df = add_fingerprints(df, fingerprinter).select(
        "fingerprint",
        fingerprinter.signature(col("text")).alias("signature"),
        transform("shingles", lambda shingle: xxhash64(shingle)).alias("hashes"),
    )
    for row in collect(fingerprints_df):
        minima = {
            value >> 56: value
            for value in sorted(
                (raw % 2**64 >> 2 | 1 for raw in row["hashes"]), reverse=True
            )
        }
        assert all(
            row["signature"][bin_index] == min_hash
            for bin_index, min_hash in minima.items()
        )
        assert len(row["signature"]) == 64 and set(row["signature"]) == set(
            minima.values()
        )
        packed = "".join(
            f"{(value >> 1) % 2**bits:0{bits}b}" for value in row["signature"]
        )
        assert row["fingerprint"] == f"{int(packed, 2):0{16 * bits}x}"


@pytest.mark.parametrize("n_words", [12, 60, 600])
@pytest.mark.parametrize("bits", [1, 8])
def test_similarity_estimate_is_unbiased_for_sparse_and_full_bins(spark, n_words, bits):
    texts = [generate_text(seed, n_words) for seed in range(150)]
    pairs = [
        (text, apply_random_edits(text, seed, max(n_words // 15, 1)))
        for seed, text in enumerate(texts)
    ]
    estimates = compute_similarities(spark, Fingerprinter(bits=bits), pairs)
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimates, pairs, strict=True)
    ]
    assert abs(statistics.fmean(errors)) < 0.025
    assert statistics.pstdev(errors) < (
        0.11 if bits == 1 and n_words > 12 else 0.3 if bits == 1 else 0.07
    )


def test_similarity_of_identical_unrelated_and_empty_texts(spark):
    text = generate_text(1, 100_000)
    suffix = generate_text(3, 100_000)
    pairs = [
        (text, text.upper()),
        (None, " "),
        (text, generate_text(2, 500)),
        ("", "word"),
        (text, f"{text} {suffix}"),
    ]
    assert compute_similarities(spark, Fingerprinter(), pairs) == pytest.approx(
        [1, 1, 0, 0, 0.5], abs=0.1
    )


def test_fingerprints_edge_cases_and_duplicates_without_python_udf(spark):
    df = add_fingerprints(
        documents(
            spark, EDGE_CASE_TEXTS * 2, fingerprint=[0] * 2 * len(EDGE_CASE_TEXTS)
        )
    )
    actual = collect_by_id(df)
    assert all(len(row["fingerprint"]) == 256 for row in actual.values())
    assert all(
        actual[i]["fingerprint"] == actual[i + len(EDGE_CASE_TEXTS)]["fingerprint"]
        for i in range(len(EDGE_CASE_TEXTS))
    )
    assert "Python" not in explain_plan(df)


def test_similarity_is_null_for_null_fingerprint(spark):
    assert (
        spark.range(1)
        .select(Fingerprinter().likeness(lit("0" * 256), lit(None)))
        .first()[0]
        is None
    )
