import os
from dataclasses import replace
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from factorloom.llm import queries, tokenizing
from factorloom.llm.token_counts import open_count_cache, count_tokens
from factorloom.llm.tokenizing import TokenizerFile
from tests.compare import assert_rows_equal
from tests.llm.builders import make_documents_df, read_table_rows

TOKENIZER_FILES = ("piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0 ́`'Σİ1😀▁",
    "'s",
    "It",
    "<|endoftext|>",
    "<s>",
    "x" * 40,
]
EDGE_CASE_FRAGMENTS += [
    "<|EndOfText|>",
    "J\u030c",
    "I\u0307",
    "=\u0338",
    "a.",
    ",",
    "'LL",
]


@cache
def library(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_word() -> TokenizerFile:
    return TokenizerFile.read(TOKENIZER_FILES[1])


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(by_word, texts):
    assert isinstance(tokenizing._get_encoder(by_word), tokenizing._WordEncoder)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in by_word.encode(texts)] == [
        *map(library(TOKENIZER_FILES[1]), texts)
    ]


def test_word_cache_stays_within_memory_limit(by_word, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 2000)
    encoder = tokenizing._WordEncoder(by_word.content)
    for text in (" ".join(map(str, range(count))) for count in range(0, 500, 25)):
        assert encoder.encode([text]) == [
            np.array(library(TOKENIZER_FILES[1])(text), "<u4").tobytes()
        ]
    assert 1000 < encoder._known.nbytes <= 2000


def test_counts_edge_case_rows_with_cache_shared_across_tokenizers(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        *[(3, "".join(EDGE_CASE_FRAGMENTS))] * 2,
        (3, "same id"),
        (4, "lång text " * 30_000),
    ]
    count_cache = open_count_cache(spark, str(tmp_path))
    for name in TOKENIZER_FILES:
        counts_df = count_tokens(
            make_documents_df(spark, rows), TokenizerFile.read(name), count_cache
        ).drop("content_digest")
        assert_rows_equal(
            counts_df,
            [
                (doc_id, len((text or "").encode()), len(library(name)(text or "")))
                for doc_id, text in rows
            ],
        )
    assert count_cache.read().count() == 5 * len(TOKENIZER_FILES)
    assert count_tokens(
        make_documents_df(spark, []),
        TokenizerFile.read(TOKENIZER_FILES[0]),
        count_cache,
    ).isEmpty()


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, at_any_size
):
    tokenizer = TokenizerFile.read(TOKENIZER_FILES[0])
    count_cache = open_count_cache(spark, str(tmp_path))
    count_tokens(
        make_documents_df(spark, enumerate(["a b", "c"] * 50)), tokenizer, count_cache
    )
    second_batch_df = make_documents_df(spark, enumerate(["A B", "d", "d", "e", "f"]))
    counts = count_tokens(
        second_batch_df, tokenizer, count_cache, normalise=F.lower
    ).collect()
    assert count_cache.written_since(1).count() == 3 and count_cache.read().count() == 5
    broken_tokenizer = replace(tokenizer, library="tokenizers", content=b"")
    assert_rows_equal(
        count_tokens(second_batch_df, broken_tokenizer, count_cache, normalise=F.lower),
        counts,
    )
    assert count_cache.version() == 2


def test_token_counts_query_matches_tokenizer_library(spark, data_dir):
    texts = read_table_rows(data_dir, "documents", "doc_id", "text")
    counts = [
        (doc_id, len(text.encode()), len(library(TOKENIZER_FILES[0])(text)))
        for doc_id, text in texts
    ]
    assert_rows_equal(
        queries.token_counts(spark, data_dir), [(*row, row[2] > 4096) for row in counts]
    )
