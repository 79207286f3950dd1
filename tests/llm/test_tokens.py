import os
import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratecast.errors import RatecastError
from ratecast.llm import queries
from ratecast.llm.tokens import (
    DEFAULT_VOCABULARY,
    TokenCounter,
    count_tokens,
    load_vocabulary,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, read_rows

TEXT_FRAGMENTS = [
    *"'stmdaAé1٣!<|> \t\n\r\x0b\x1c\x85\xa0\u3000\u0301🙂",
    "re",
    "ve",
    "ll",
    "  ",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(load_vocabulary())


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
        max_size=20,
    )
)
def test_counts_match_reference_tokenizer(counter, library_count, texts):
    assert counter.count(pa.array(texts)).tolist() == [
        library_count(text) for text in texts
    ]


def test_repeated_characters_merge_left_to_right(counter, library_count):
    texts = [char * length for char in "a0.-= \n" for length in range(1, 70)]
    assert counter.count(pa.array(texts)[3:]).tolist() == [
        library_count(text) for text in texts[3:]
    ]


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters, string.ascii_lowercase, "acgt", "абвгде東京都の"]
)
def test_splitting_long_word_preserves_token_count(counter, library_count, alphabet):
    word = "".join(random.Random(0).choices(alphabet, k=200_000))
    assert counter.count(pa.array([word])).tolist() == [library_count(word)]


def test_handles_edge_case_duplicate_and_long_texts_and_conflicting_column(
    spark, library_count
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 400_000)]
    counts_df = count_tokens(documents(spark, texts, n_tokens=["old"] * len(texts)))
    expected = [
        {"doc_id": doc_id, "n_tokens": library_count(text)}
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(counts_df.drop("text"), expected)


def test_token_counts_query_matches_reference_on_sample_data(
    spark, sample_dir, library_count
):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(row["text"].encode()),
            "n_tokens": count,
            "over_limit": count > 512,
        }
        for row in read_rows(sample_dir, "documents")
        for count in [library_count(row["text"])]
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(RatecastError, match="not a plain byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
