"""Convert Arrow text batches to flat arrays of bytes, words and shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Limits memory use: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1024 * 1024

HASH_STEP = np.uint64(0x9E3779B97F4A7C15)

# Translation tables that lowercase A-Z. The second also maps ASCII punctuation and control characters to spaces.
WHITESPACE_SPLIT_TABLE = bytes(range(256)).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in WHITESPACE_SPLIT_TABLE
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slice_batch(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of about ``SLICE_BYTES``, counting each text as at least 256 bytes."""
    starts = lengths_to_offsets(np.maximum(pc.binary_length(texts).to_numpy(), 256))[
        :-1
    ]
    boundaries = np.flatnonzero(np.diff(starts // SLICE_BYTES, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(texts)]))


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must not contain nulls."""
    _, offsets, data = (texts := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def strings_from_utf8(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets. This is the inverse of ``utf8_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Apply ``translation_table`` to the bytes of each text, then split on ASCII whitespace."""
    data, offsets = utf8_bytes(texts)
    word_lists = pc.ascii_split_whitespace(
        strings_from_utf8(data.translate(translation_table), offsets)
    )
    encoded = word_lists.values.dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    empty_positions = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        np.delete(ids, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
        encoded.dictionary,
    )


def hashed_shingles(
    words: TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes that are stable across batches, with per-text offsets."""
    columns, starts, offsets = _shingle_columns(words, shingle_size)
    word_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, [*word_bytes, b""]), np.uint64
    )
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = hashes * HASH_STEP + word_hashes[column]
    return _distinct_per_text(hashes[starts], offsets)


def numbered_shingles(
    words: TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as small, collision-free integer ids, with per-text offsets."""
    columns, starts, offsets = _shingle_columns(words, shingle_size)
    shingle_ids = columns[0]
    for column in columns[1:]:
        shingle_ids = (
            pa.array(shingle_ids.astype(np.int64) << 32 | column)
            .dictionary_encode()
            .indices.to_numpy()
        )
    return _distinct_per_text(shingle_ids[starts], offsets)


def _shingle_columns(
    words: TokenizedTexts, shingle_size: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the word ids shifted by 0 to ``shingle_size - 1``, the shingle start positions, and their per-text offsets.

    A non-empty text shorter than ``shingle_size`` is padded to one shingle with an out-of-vocabulary id.
    """
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    padded_ids = np.insert(
        words.ids, np.repeat(words.offsets[1:], padding), len(words.vocabulary)
    )
    shingle_counts = np.maximum(word_counts + padding - shingle_size + 1, 0)
    n_windows = max(len(padded_ids) - shingle_size + 1, 0)
    columns = [padded_ids[shift : shift + n_windows] for shift in range(shingle_size)]
    return (
        columns,
        concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], shingle_counts),
        lengths_to_offsets(shingle_counts),
    )


def _distinct_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_duplicate[offsets] = False
    return values[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )
