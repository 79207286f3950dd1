"""Benchmark decontamination: find benchmark word n-grams in training texts, and remove matching spans or documents.

Tokenization lowercases A-Z and treats each run of ASCII letters, digits and non-ASCII characters as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ratecast.llm.frames import TextFunction, clean_text, materialize, with_text_columns
from ratecast.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    HASH_STEP,
    strings_from_utf8,
    find_segment_indices,
    concat_ranges,
    split_words,
    utf8_bytes,
)

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


class WindowSet(NamedTuple):
    """An index of the distinct benchmark windows (word n-grams) of one width, sorted by hash.

    Window ``w`` starts at benchmark word ``starts[w]``. Windows that occur in exactly the same items share a group id,
    ``groups[w]``, and the items of group ``g`` are ``items[item_offsets[g]:item_offsets[g + 1]]``. When a text
    contains a passage shared by many items, the item list is expanded once per group instead of once per window.
    """

    width: int
    hashes: np.ndarray
    starts: np.ndarray
    groups: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    width: int = 13,
    min_percent: float = 5,
    broadcast_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Scan the full text of each document for n-gram overlap with ``benchmark(item_id, text)``.

    A window is ``width`` consecutive words of a benchmark item, or the whole item if it is shorter. A hit is a document
    word covered by a matching window. Hash matches are verified word by word to rule out collisions. Adds the columns:

    - ``n_words``, ``n_hit`` and ``hit_words``: the word count, the hit count and the sorted, zero-based hit positions.
    - ``item_ids``: the distinct non-null ids of the matched items, as sorted strings.
    - ``contaminated``: true if there is at least one hit and hits make up at least ``min_percent`` of the words.

    Null and empty texts in either table have no words, and an empty benchmark matches nothing. The benchmark is
    broadcast in shards of about ``broadcast_bytes`` of text. Each additional shard costs another pass over the
    documents but does not change the result.
    """
    items = benchmark.select(
        col("item_id").cast("string"), clean_text("text").alias("text")
    ).distinct()
    rows = documents.select(
        struct("*").alias("document"),
        array().cast("array<int>").alias("hit_words"),
        array().cast("array<string>").alias("item_ids"),
    )
    for shard_idx, shard in enumerate(_iter_benchmark_shards(items, broadcast_bytes)):
        rows = _scan_shard(
            materialize(rows, "scanned") if shard_idx else rows,
            f"document.`{text}`",
            shard,
            width,
        )
    n_hit = size("hit_words").cast("bigint")
    output_columns = {
        "n_words": col("n_words"),
        "n_hit": n_hit,
        "hit_words": sort_array("hit_words"),
        "item_ids": sort_array(array_compact("item_ids")),
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words")),
    }
    document = col("document")
    for name, value in output_columns.items():
        document = document.withField(name, value)
    return rows.select(document.alias("document")).select("document.*")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags with the given options, and return the rest unchanged."""
    wrapped = documents.select(struct("*").alias("row"), col(text).alias("text"))
    return (
        find_contamination(wrapped, benchmark, **options)
        .where(~col("contaminated"))
        .select("row.*")
    )


def remove_hit_spans(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Run ``find_contamination`` and remove each span of consecutive hit words from the text.

    All other characters are preserved. Null texts and texts without hits are unchanged.
    """

    @arrow_udf("string")
    def remove_hits(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), hit_words.to_pylist(), strict=True)
        return pa.array(
            [
                _remove_hit_words(value, set(hits)) if hits else None
                for value, hits in pairs
            ],
            pa.string(),
        )

    redacted = remove_hits(when(col("n_hit") > 0, clean_text(text)), "hit_words")
    return find_contamination(documents, benchmark, text=text, **options).withColumn(
        text, coalesce(redacted, text)
    )


def _remove_hit_words(text: str, hits: set[int]) -> str:
    segments, cursor = [], 0
    for position, word in enumerate(_WORD.finditer(text)):
        if position in hits:
            if position - 1 not in hits:
                segments.append(text[cursor : word.start()])
            cursor = word.end()
    return "".join([*segments, text[cursor:]])


def _iter_benchmark_shards(items: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_shards = total_bytes // shard_bytes + 1
    for shard_idx in range(n_shards):
        yield items.where(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_idx
        ).toArrow()


def _scan_shard(rows: DataFrame, text: str, items: pa.Table, width: int) -> DataFrame:
    """Match the texts against one benchmark shard and merge the hits into ``hit_words`` and ``item_ids``."""
    ids, offsets, vocabulary = split_words(
        items["text"].combine_chunks(), PUNCTUATION_SPLIT_TABLE
    )
    window_sets = [
        tuple(windows) for windows in _build_window_sets(ids, offsets, width)
    ]
    item_ids = items["item_id"].combine_chunks()
    broadcast_index = rows.sparkSession.sparkContext.broadcast(
        (ids, vocabulary, item_ids, window_sets)
    )

    def make_matcher() -> TextFunction:
        return lambda texts: _find_hits(texts, *broadcast_index.value)

    scanned = with_text_columns(
        rows,
        text,
        "n_words bigint, new_words array<int>, new_items array<string>",
        make_matcher,
    )
    return scanned.select(
        "document",
        "n_words",
        array_union("hit_words", "new_words").alias("hit_words"),
        array_union("item_ids", "new_items").alias("item_ids"),
    )


def _hash_windows(ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(width):
        hashes = (hashes + ids[shift:][starts].astype(np.uint64)) * HASH_STEP
    return hashes


def _windows_equal(
    ids: np.ndarray,
    starts: np.ndarray,
    other_ids: np.ndarray,
    other_starts: np.ndarray,
    width: int,
):
    return np.logical_and.reduce(
        [
            ids[starts + shift] == other_ids[other_starts + shift]
            for shift in range(width)
        ]
    )


def _build_window_sets(
    ids: np.ndarray, offsets: np.ndarray, max_width: int
) -> Iterator[WindowSet]:
    lengths = np.diff(offsets)
    widths = np.minimum(lengths, max_width)
    for width in np.unique(widths[widths > 0]).tolist():
        items = np.flatnonzero(widths == width)
        starts = concat_ranges(offsets[items], lengths[items] - width + 1)
        hashes = _hash_windows(ids, starts, width)
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
        is_first = np.append(
            True, ~_windows_equal(ids, starts[1:], ids, starts[:-1], width)
        )
        yield WindowSet(
            width,
            hashes[is_first],
            starts[is_first],
            *_deduplicate_item_groups(find_segment_indices(offsets, starts), is_first),
        )


def _deduplicate_item_groups(
    items: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate sorted per-window item lists. Return each window's group id, and the groups' offsets and items."""
    is_new = is_first | np.append(True, items[1:] != items[:-1])
    items = items[is_new]
    offsets = np.append(np.flatnonzero(is_first[is_new]), len(items))
    encoded_groups = strings_from_utf8(
        items.tobytes(), offsets * items.itemsize
    ).dictionary_encode()
    data, offsets = utf8_bytes(encoded_groups.dictionary)
    return (
        encoded_groups.indices.to_numpy(),
        offsets // items.itemsize,
        np.frombuffer(data, items.dtype),
    )


def _find_hits(
    texts: pa.Array,
    item_word_ids: np.ndarray,
    vocabulary: pa.Array,
    item_ids: pa.Array,
    window_sets: list,
) -> dict:
    words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
    ids = pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()[words.ids]
    # A matching window cannot cross a text boundary or contain an out-of-vocabulary word, so split into runs at both.
    oov_positions = np.flatnonzero(ids < 0)
    run_starts = np.sort(np.concatenate([words.offsets[:-1], oov_positions + 1]))
    run_lengths = (
        np.sort(np.concatenate([words.offsets[1:], oov_positions])) - run_starts
    )

    is_hit = np.zeros(len(ids), bool)
    text_item_pairs = [np.empty(0, np.int64)]
    for windows in map(WindowSet._make, window_sets):
        is_long_enough = run_lengths >= windows.width
        starts = concat_ranges(
            run_starts[is_long_enough], run_lengths[is_long_enough] - windows.width + 1
        )
        hashes = _hash_windows(ids, starts, windows.width)
        first_candidate = np.searchsorted(windows.hashes, hashes)
        n_candidates = (
            np.searchsorted(windows.hashes, hashes, side="right") - first_candidate
        )
        starts = np.repeat(starts, n_candidates)
        matches = concat_ranges(first_candidate, n_candidates)
        is_match = _windows_equal(
            ids, starts, item_word_ids, windows.starts[matches], windows.width
        )
        starts = starts[is_match]
        matches = matches[is_match]
        for shift in range(windows.width):
            is_hit[starts + shift] = True
        text_indices, groups = np.divmod(
            np.unique(
                find_segment_indices(words.offsets, starts) << 32
                | windows.groups[matches]
            ),
            1 << 32,
        )
        n_items = windows.item_offsets[groups + 1] - windows.item_offsets[groups]
        text_item_pairs.append(
            np.repeat(text_indices, n_items) << 32
            | windows.items[concat_ranges(windows.item_offsets[groups], n_items)]
        )

    positions = np.flatnonzero(is_hit)
    positions_in_text = (
        positions - words.offsets[find_segment_indices(words.offsets, positions)]
    )
    text_indices, items = np.divmod(np.unique(np.concatenate(text_item_pairs)), 1 << 32)
    return {
        "n_words": np.diff(words.offsets),
        "new_words": pa.ListArray.from_arrays(
            np.searchsorted(positions, words.offsets),
            positions_in_text.astype(np.int32),
        ),
        "new_items": pa.ListArray.from_arrays(
            np.searchsorted(text_indices, range(len(texts) + 1)), item_ids.take(items)
        ),
    }
