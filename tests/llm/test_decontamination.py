import hashlib

import numpy as np
import pytest

from ratecast.llm import decontamination, queries, queries_sql
from ratecast.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_hit_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    benchmark_hits,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, collect, explain_plan, read_rows, run_sql

# The benchmark items are synthetic.
LONG_ITEM = generate_text("item", 30)
WINDOW = " ".join(LONG_ITEM.split()[5:18])
ITEMS = [
    (2, LONG_ITEM),
    (10, f"{WINDOW} more"),
    *[(3, "Short é item?")] * 2,
    (4, None),
    (5, "..."),
    (None, "x"),
]
TEXTS = [
    f"{generate_text(1, 247)} {WINDOW}",
    f"{generate_text(1, 248)} {WINDOW}",
    f"Before. {LONG_ITEM.upper().replace(' ', ',-')}! After: short é item, done",
    " ".join(LONG_ITEM.split()[:12]),
    " ".join(LONG_ITEM.split()[12:20]),
    "SHORT É ITEM",
    f"{generate_text(2, 60_000)} {LONG_ITEM}",
    *EDGE_CASE_TEXTS,
]


def benchmark(spark, items=ITEMS):
    return spark.createDataFrame(items, "item_id bigint, text string")


def assert_expected_hits(actual):
    for doc_id, (n_words, hits, item_ids) in enumerate(benchmark_hits(TEXTS, ITEMS)):
        row = actual[doc_id]
        assert (row["n_words"], row["n_hit"], row["hit_words"], row["item_ids"]) == (
            n_words,
            len(hits),
            hits,
            item_ids,
        )
        assert row["contaminated"] == (0 < len(hits) and 20 * len(hits) >= n_words)


@pytest.mark.parametrize("broadcast_bytes", [10**6, 120])
def test_hits_match_reference_with_single_or_chunked_broadcast(spark, broadcast_bytes):
    actual = collect_by_id(
        find_contamination(
            documents(spark, TEXTS), benchmark(spark), broadcast_bytes=broadcast_bytes
        )
    )
    assert_expected_hits(actual)
    assert [actual[doc_id]["contaminated"] for doc_id in range(4)] == [
        True,
        False,
        True,
        False,
    ]
    assert actual[0]["item_ids"] == ["10", "2"]


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "HASH_STEP", np.uint64(0))
    assert_expected_hits(
        collect_by_id(
            find_contamination(documents(spark, TEXTS).coalesce(1), benchmark(spark))
        )
    )


def test_shared_passage_reports_all_matching_items(spark):
    items = [
        (i, f"{LONG_ITEM} {LONG_ITEM} {generate_text(i, i % 20)}") for i in range(200)
    ]
    texts = [
        f"{generate_text(i, 5)} {items[i][1]}" if i % 2 else generate_text(i, 19)
        for i in range(200)
    ]
    actual = collect_by_id(
        find_contamination(documents(spark, texts), benchmark(spark, items))
    )
    for i, (_, hits, item_ids) in enumerate(benchmark_hits(texts, items)):
        assert (actual[i]["hit_words"], actual[i]["item_ids"]) == (hits, item_ids)


def test_remove_hit_spans_preserves_unmatched_text(spark):
    cleaned = collect_by_id(remove_hit_spans(documents(spark, TEXTS), benchmark(spark)))
    assert cleaned[2]["text"] == "Before. ! After: , done"
    assert cleaned[1]["text"] == f"{generate_text(1, 248)} "
    assert all(
        row["text"] == TEXTS[doc_id]
        for doc_id, row in cleaned.items()
        if not row["n_hit"]
    )


def test_drop_contaminated_preserves_duplicates_and_conflicting_columns_in_single_pass(
    spark,
):
    conflicting_columns = {
        name: ["a", "b", "b"] for name in ("contaminated", "row", "document", "n_hit")
    }
    df = documents(
        spark,
        [LONG_ITEM, "clean", "clean"],
        doc_id=[1, None, None],
        **conflicting_columns,
    )
    clean_df = drop_contaminated(df, benchmark(spark))
    assert explain_plan(clean_df).count("ArrowEvalPython") == 1
    assert_same_rows(clean_df, [row for row in collect(df) if row["doc_id"] is None])


def test_empty_benchmark_produces_no_hits(spark):
    assert not any(
        row["n_hit"]
        for row in collect(
            find_contamination(documents(spark, TEXTS), benchmark(spark, []))
        )
    )


def test_benchmark_overlap_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    items = [row.values() for row in read_rows(sample_dir, "benchmark")]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_words": n_words,
            "n_hit": len(hits),
            "n_items": len(item_ids),
            "items_sha256": hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            "contaminated": 0 < len(hits) and 20 * len(hits) >= n_words,
        }
        for row, (n_words, hits, item_ids) in zip(
            rows, benchmark_hits([row["text"] for row in rows], items), strict=True
        )
    ]
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)
    assert_same_rows(run_sql(queries_sql.BENCHMARK_OVERLAP, sample_dir), expected)
