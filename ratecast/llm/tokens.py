"""Vectorized byte-level BPE token counting that merges whole batches of pre-tokens as ragged arrays."""

from __future__ import annotations

import json
import os
import re
import sys
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from ratecast.errors import RatecastError
from ratecast.llm.frames import TextFunction, with_text_columns
from ratecast.llm.words import strings_from_utf8, lengths_to_offsets, utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Contraction suffixes that the byte-level pre-tokenizer splits off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    """BPE lookup tables. The merge of rank ``r`` replaces the two ids packed in ``pairs[r]`` with ``merged[r]``.

    ``joins[a, b]`` is true if any merge joins a symbol ending in byte ``a`` to one starting with byte ``b``.
    """

    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    joins: np.ndarray
    special_tokens: tuple[str, ...]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file, by default the one in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise RatecastError(f"{path} is not a plain byte-level BPE vocabulary")
    token_to_id = model["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    # Printable bytes map to themselves; the rest map to consecutive code points starting at U+0100.
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    substitute_chars = map(chr, range(0x100, 0x200))
    char_to_byte = {
        chr(byte) if chr(byte) in alphabet else next(substitute_chars): byte
        for byte in range(256)
    }
    can_merge = np.zeros((256, 256), bool)
    for left, right in merges:
        can_merge[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
    return Vocabulary(
        np.array([token_to_id[char] for char in char_to_byte], np.int32),
        pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            dtype=np.int64,
        ),
        np.array([token_to_id[left + right] for left, right in merges], np.int32),
        can_merge,
        tuple(
            sorted((token["content"] for token in added_tokens), key=len, reverse=True)
        ),
    )


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary | None = None, *, text: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column matching the ``tokenizers`` count for the full text, without adding special tokens.

    A special token that appears in the text counts as one token. Null or empty text has 0 tokens.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(
        tuple(vocabulary or load_vocabulary())
    )

    def make_count_fn() -> TextFunction:
        counter = TokenCounter(Vocabulary(*broadcast_vocab.value))
        return lambda texts: {"n_tokens": counter.count(texts)}

    return with_text_columns(documents, text, "n_tokens bigint", make_count_fn)


class TokenCounter:
    """Counts tokens in batches of texts, applying merges only once per distinct pre-token in a batch."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._vocabulary.special_tokens:
            return self._count_plain(texts)
        segments = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, self._vocabulary.special_tokens))
        )
        return (
            np.diff(
                lengths_to_offsets(self._count_plain(segments.values) + 1)[
                    segments.offsets.to_numpy()
                ]
            )
            - 1
        )

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        data, offsets = utf8_bytes(texts)
        char_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        boundaries = char_offsets[
            self._pre_token_cuts(code_points, np.searchsorted(char_offsets, offsets))
        ]
        pre_tokens = strings_from_utf8(data, boundaries).dictionary_encode()
        counts = self._count_pre_tokens(pre_tokens.dictionary)[
            pre_tokens.indices.to_numpy()
        ]
        return np.diff(lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)])

    def _pre_token_cuts(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a boundary mask marking the start of each pre-token and the end of the last one.

        A pre-token is a contraction or a run of characters of the same class. If whitespace is followed by more text,
        its last character is split off and, if it is a plain space, prepended to the next pre-token.
        """
        char_classes = self._kinds_of(code_points)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_last_space = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_boundary[1:-1]
        )
        is_boundary = is_text_boundary.copy()
        is_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_boundary[:-2] |= is_last_space
        apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_boundary[matches + 1] = False
            is_boundary[matches + 1 + len(suffix)] = True
        return is_boundary

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify characters, probing the library's pre-tokenizer on cache misses to match its Unicode version."""
        char_classes = self._kinds[code_points]
        cache_misses = np.flatnonzero(char_classes == _UNSEEN)
        pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        probes = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}
        for code_point in pd.unique(code_points[cache_misses]):
            matching_classes = (
                char_class
                for char_class, probe in probes.items()
                if len(pre_tokenize(probe + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, _SPACE)
        char_classes[cache_misses] = self._kinds[code_points[cache_misses]]
        return char_classes

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the BPE tokens in each pre-token, first splitting at byte boundaries that no merge can cross.

        Splitting does not change the tokens. A sequence needs one iteration per merge rank it uses, so a very long
        one would otherwise be scanned thousands of times.
        """
        data, offsets = utf8_bytes(pre_tokens)
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(byte_values) + 1, bool)
        is_boundary[1:-1] = ~self._vocabulary.joins[byte_values[:-1], byte_values[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_counts = self._surviving_symbols(
            self._vocabulary.byte_ids[byte_values], boundaries
        )
        return np.diff(
            lengths_to_offsets(token_counts)[np.searchsorted(boundaries, offsets)]
        )

    def _surviving_symbols(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges and return the number of symbols left in each sequence.

        In each iteration, every active sequence merges all occurrences of its lowest-ranked pair.
        """
        symbol_counts = np.diff(offsets)
        active = np.arange(len(symbol_counts))
        ranks = np.empty(len(symbols), np.int32)
        stale_positions = np.arange(len(symbols))
        while len(active):
            lengths = symbol_counts[active]
            offsets = lengths_to_offsets(lengths)
            ranks[stale_positions] = self._ranks(
                symbols[stale_positions], symbols.take(stale_positions + 1, mode="clip")
            )
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            symbols[merge_positions] = self._vocabulary.merged[ranks[merge_positions]]
            symbol_counts[active] -= np.diff(np.searchsorted(merge_positions, offsets))
            ranks[merge_positions] = -1
            keep_mask[merge_positions + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[min_ranks != _NO_MERGE]
            new_symbol_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate(
                [new_symbol_positions, np.maximum(new_symbol_positions - 1, 0)]
            )
        return symbol_counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._vocabulary.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaaa``, by keeping every other position starting from the left."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) % 2 == 0]
