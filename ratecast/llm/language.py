"""Compression-based language identification: a text compresses best with the dictionary for its own language."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, xxhash64

from ratecast.llm.frames import (
    TextFunction,
    clean_text,
    sample_per_label,
    with_text_columns,
)
from ratecast.llm.words import PUNCTUATION_SPLIT_TABLE

UNDETERMINED = "und"

# Build each dictionary from many short passages so that no single document dominates it.
_PASSAGE_BYTES = 256
# Compress texts in frames of this size. Larger frames would match against their own history instead of the dictionary.
_FRAME_BYTES = 2048
# zstandard stores a frame uncompressed unless compression saves several bytes. Padding guarantees that saving,
# so the compressed size of a short text still varies by dictionary.
_PADDING = bytes(32)


def fit_dictionaries(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    sample_size: int = 1000,
    dictionary_bytes: int = 512 * 1024,
    max_languages: int = 200,
) -> dict[str, bytes]:
    """Build a raw-content zstandard dictionary for each language, ordered by descending document count.

    Each dictionary is built from up to ``sample_size`` documents. Documents with a null language or no letters
    are ignored. The total size is at most ``max_languages * dictionary_bytes``. Raises ``TrainingError`` if there
    are more than ``max_languages`` languages. An empty input produces no dictionaries.
    """
    labelled = documents.select(
        col(doc_id).alias("id"), col(lang).alias("lang"), clean_text(text).alias("text")
    )
    sample, counts = sample_per_label(
        labelled, "lang", "id", sample_size, max_languages
    )
    docs_with_letters = sample.where(col("text").rlike(r"\p{L}"))

    def split_passages(texts: pa.Array) -> dict:
        return {
            "passages": [
                list(_pieces(_normalise(value), _PASSAGE_BYTES))
                for value in texts.to_pylist()
            ]
        }

    passages = with_text_columns(
        docs_with_letters, "text", "passages array<binary>", lambda: split_passages
    )
    hash_order_window = Window.partitionBy("lang").orderBy(
        xxhash64("passage"), "passage"
    )
    selected_passages = (
        passages.select("lang", explode("passages").alias("passage"))
        .distinct()
        .withColumn("end", F.sum(length("passage")).over(hash_order_window))
        .where(col("end") <= max(dictionary_bytes, _PASSAGE_BYTES))
    )
    dictionaries = {
        language: bytearray()
        for language in sorted(counts, key=lambda name: (-counts[name], name))
    }
    for row in sorted(selected_passages.collect(), key=lambda row: row.end):
        dictionaries[row.lang] += row.passage
    return {
        language: bytes(content)
        for language, content in dictionaries.items()
        if content
    }


def identify_language(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    text: str = "text",
    min_margin: float = 0.005,
) -> DataFrame:
    """Predict each document's language by compressing its full text with every dictionary. Adds the columns:

    - ``lang_pred``: the language with the smallest compressed size. Ties go to the earlier dictionary.
    - ``score``: the confidence in that language, from 0 to 1, assuming each byte saved doubles the odds.
    - ``margin``: the bytes saved over the runner-up, as a fraction of the runner-up's size, or 1 with no runner-up.
    - ``rejected``: whether the margin is below ``min_margin``, for example on a tie.

    Null texts and texts with no letters are labelled ``und`` with a score and margin of 0, and are rejected. If
    ``dictionaries`` is empty, all other texts are also labelled ``und`` but are not rejected.
    """
    languages = list(dictionaries)
    broadcast_dictionaries = documents.sparkSession.sparkContext.broadcast(
        list(dictionaries.values())
    )

    def make_classifier() -> TextFunction:
        compressors = [
            _build_compressor(content) for content in broadcast_dictionaries.value
        ]

        def classify(value: str) -> tuple[str, float, float, bool]:
            if not any(map(str.isalpha, value)):
                return UNDETERMINED, 0.0, 0.0, True
            if not compressors:
                return UNDETERMINED, 0.0, 1.0, False
            frames = [
                chunk + _PADDING for chunk in _pieces(_normalise(value), _FRAME_BYTES)
            ]
            sizes = [
                sum(len(compressor.compress(frame)) for frame in frames)
                for compressor in compressors
            ]
            best_size, runner_up_size, *_ = *sorted(sizes), np.inf
            margin = 1 - best_size / runner_up_size
            score = 1 / sum(2.0 ** (best_size - size) for size in sizes)
            return languages[sizes.index(best_size)], score, margin, margin < min_margin

        column_names = ("lang_pred", "score", "margin", "rejected")
        return lambda texts: dict(
            zip(
                column_names,
                zip(*map(classify, texts.to_pylist()), strict=True),
                strict=True,
            )
        )

    return with_text_columns(
        documents,
        text,
        "lang_pred string, score double, margin double, rejected boolean",
        make_classifier,
    )


def _normalise(text: str) -> bytes:
    """Lowercase the text, collapse whitespace, and drop digits and ASCII punctuation (weak language signals)."""
    words = (
        text.lower()
        .encode()
        .translate(PUNCTUATION_SPLIT_TABLE, delete=b"0123456789")
        .split()
    )
    return b" ".join([b"", *words, b""])


def _pieces(data: bytes, size: int) -> Iterator[bytes]:
    return (data[start : start + size] for start in range(0, len(data), size))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=_FRAME_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
