import os
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stallwatch.llm.queries import TOKENIZER_FILE
from stallwatch.llm.token_counts import (
    TokenCounter,
    count_bpe_tokens,
    with_token_counts,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}'!1aé漢🙂",
    "  ",
    "'s",
    "'ll",
    "the",
    "aaaa",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(path)


@pytest.fixture(scope="module")
def encoded_length(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_bpe_merges_by_lowest_rank_then_leftmost_position():
    assert count_bpe_tokens("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 2
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert count_bpe_tokens("", {}) == 0


@settings(database=None, deadline=None, max_examples=600)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=20).map("".join)
)
def test_counts_match_reference_tokenizer(counter, encoded_length, text):
    assert counter.count(text) == encoded_length(text)


def test_handles_edge_case_rows(spark, path, encoded_length):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(Random(1), 30_000)),
        (2, "a<|endoftext|> b"),
    ]
    token_counts_df = with_token_counts(
        add_conflicting_columns(create_documents_df(spark, rows)).withColumnRenamed(
            "count", "n_tokens"
        ),
        path,
    )
    assert_rows_equal(
        token_counts_df.select("doc_id", "n_tokens"),
        [(doc_id, encoded_length(text)) for doc_id, text in rows],
    )
    assert with_token_counts(create_documents_df(spark, []), path).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
