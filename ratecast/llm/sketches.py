"""Executor-side routines for near-duplicate detection: similarity sketches, LSH banding and exact Jaccard checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ratecast.llm.words import HASH_STEP, mix64, lengths_to_offsets

_EMPTY = np.iinfo(np.uint64).max


def similarity_sketches(
    shingles: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) per hash set, as a row of ``n_bins`` values.

    Each round hashes every shingle to a bin and a value. A bin keeps the minimum value from the first round that
    hits it. A set is finished once all its bins are filled, which takes one round for large sets. After ``n_bins``
    random rounds, round ``n_bins + j`` assigns every shingle to bin ``j``, so a non-empty set has no empty bins. Two
    sketches match in a bin with probability equal to the sets' Jaccard similarity, and matches obey Chernoff bounds.
    """
    sketches = np.full((len(offsets) - 1, n_bins), _EMPTY, np.uint64)
    lengths = np.diff(offsets)
    active = np.flatnonzero(lengths)
    row_offsets = np.repeat(active * n_bins, lengths[active])
    for round_idx, seed in enumerate(
        np.arange(1, 2 * n_bins + 1, dtype=np.uint64) * HASH_STEP
    ):
        if not len(active):
            break
        hashes = mix64(shingles + seed)
        bins = (
            (hashes >> np.uint64(40)).view(np.int64) * n_bins >> 24
            if round_idx < n_bins
            else round_idx - n_bins
        )
        np.minimum.at(
            sketches.reshape(-1),
            row_offsets + bins,
            hashes & np.uint64(2**40 - 1) | np.uint64(round_idx << 40),
        )
        has_empty_bins = sketches[active].max(axis=1) == _EMPTY
        if not has_empty_bins.all():
            keep_mask = np.repeat(has_empty_bins, lengths[active])
            shingles = shingles[keep_mask]
            row_offsets = row_offsets[keep_mask]
            active = active[has_empty_bins]
    return sketches


def band_keys(sketches: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each band of ``band_width`` bins to an LSH key, seeded by the band index."""
    n_bands = sketches.shape[1] // band_width
    keys = np.arange(n_bands, dtype=np.uint64) * HASH_STEP
    for column in range(band_width):
        keys = mix64(keys + sketches[:, column : n_bands * band_width : band_width])
    return keys.view(np.int64)


def spanning_links(
    shingles: np.ndarray, offsets: np.ndarray, labels: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield label pairs forming a spanning forest of the similarity graph.

    Two sets are adjacent if their Jaccard similarity is at least ``threshold_pct`` percent. ``shingles`` are small
    integer ids, and sets with the same label are treated as already connected. The traversal compares each set only
    with unvisited sets, so a block of near-duplicates takes linear time.
    """
    set_sizes = np.diff(offsets)
    doc_freq = np.bincount(shingles)
    is_shared = doc_freq[shingles] > 1
    n_shared = np.diff(lengths_to_offsets(is_shared)[offsets])
    shingles = shingles[is_shared]
    offsets = lengths_to_offsets(n_shared)
    is_candidate = (n_shared > 0) & (100 * n_shared >= threshold_pct * set_sizes)
    unvisited = np.flatnonzero(is_candidate)
    unvisited_shingles = shingles[np.repeat(is_candidate, n_shared)]
    in_current_set = np.zeros(len(doc_freq), np.int64)
    frontier, root = [], None
    while len(unvisited):
        if frontier:
            current = frontier.pop()
            current_shingles = shingles[offsets[current] : offsets[current + 1]]
            in_current_set[current_shingles] = 1
            intersection_sizes = np.add.reduceat(
                in_current_set[unvisited_shingles],
                lengths_to_offsets(n_shared[unvisited])[:-1],
            )
            in_current_set[current_shingles] = 0
            is_similar = 100 * intersection_sizes >= threshold_pct * (
                set_sizes[current] + set_sizes[unvisited] - intersection_sizes
            )
            new_labels = set(labels[unvisited[is_similar]].tolist())
            yield from ((label, root) for label in new_labels)
        else:
            new_labels = {root := int(labels[unvisited[0]])}
        if new_labels:
            is_reached = np.isin(labels[unvisited], list(new_labels))
            frontier += unvisited[is_reached].tolist()
            unvisited, unvisited_shingles = (
                unvisited[~is_reached],
                unvisited_shingles[np.repeat(~is_reached, n_shared[unvisited])],
            )
