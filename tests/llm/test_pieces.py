"""Tests for subword encoding: parity with SentencePiece and naive BPE, and lossless round trips."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reelstream.llm import arrays, pieces, queries
from reelstream.llm.merges import MergeTable, is_merge_dropped
from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.building import make_documents, make_prose, read_shared_table

LETTERS = st.text("aeinrst ", max_size=40) | st.text(
    "aeinrst", min_size=70, max_size=120
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a" * 5000,
    " " * 300,
    "<s> ▁ \x00\r\n😀\U00010348",
    make_prose(120_000, 1),
]


@pytest.fixture(scope="module")
def library():
    tokenizer_dir = os.environ[pieces.TOKENIZER_DIR_ENV_VAR]
    return SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, pieces.DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


def encode_texts(vocabulary, texts, dropout=0.0):
    return vocabulary.encode(
        pa.array(texts, pa.string()), np.zeros(len(texts), int), dropout
    )


def naive_bpe_encode(processor, text, dropout):
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    salts = arrays.mix64(np.arange(len(symbols))).tolist()
    while candidates := [
        (-processor.get_score(merged_id), n)
        for n, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
        if (merged_id := processor[left + right])
        and not is_merge_dropped(
            salts[offset], MergeTable.key(processor[left], processor[right]), dropout
        )
    ]:
        n = min(candidates)[1]
        symbols[n : n + 2] = [(symbols[n][0], symbols[n][1] + symbols[n + 1][1])]
    return [processor[piece] for _, piece in symbols]


@settings(deadline=None)
@given(
    st.lists(
        LETTERS | st.text().filter(lambda text: "▁" not in text), min_size=1, max_size=4
    )
)
def test_token_ids_match_sentencepiece_without_dropout(library, vocabulary, texts):
    assert encode_texts(vocabulary, texts).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(LETTERS, min_size=1, max_size=3), st.sampled_from([0.1, 0.5, 1.0]))
def test_token_ids_match_naive_bpe_with_dropout(library, vocabulary, texts, dropout):
    expected = [naive_bpe_encode(library, text, dropout) for text in texts]
    assert encode_texts(vocabulary, texts, dropout).to_pylist() == expected


def test_merges_are_dropped_at_configured_rate():
    dropped = is_merge_dropped(arrays.mix64(np.arange(100_000)), 7, 0.1)
    assert dropped.mean() == pytest.approx(0.1, abs=0.005)


def test_edge_cases_round_trip_with_own_decoder_and_sentencepiece(
    spark, library, vocabulary
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    encoded_df = queries.encoded_texts(
        spark, {"documents": make_documents(spark, rows)}
    ).cache()
    assert_rows(pieces.decode_documents(encoded_df, vocabulary), rows)
    for doc_id, token_ids, token_count, lossless in encoded_df.collect():
        assert lossless and token_count == len(token_ids or [])
        assert (None if token_ids is None else library.decode(token_ids)) == dict(rows)[
            doc_id
        ]


def test_segmentations_vary_by_seed_and_id_but_not_by_partitioning(spark, vocabulary):
    def collect_encoded(df, seed):
        return sorted(collect_rows(pieces.encode_documents(df, vocabulary, seed=seed)))

    documents_df = make_documents(spark, [(n, make_prose(100, 2)) for n in range(6)])
    baseline = collect_encoded(documents_df, 0)
    assert (
        baseline
        == collect_encoded(documents_df.repartition(4), 0)
        != collect_encoded(documents_df, 1)
    )
    assert len({tuple(row[1]) for row in baseline}) == 6


def test_decode_skips_special_and_invalid_token_ids(spark, library, vocabulary):
    token_ids = [1, *library.encode("a b"), None, -1, 10**6, library["<0xFF>"], 2]
    encoded_df = make_df(spark, "doc_id bigint, token_ids array<int>", [(1, token_ids)])
    assert_rows(pieces.decode_documents(encoded_df, vocabulary), [(1, "a b\ufffd")])


def test_encodes_shared_table_with_and_without_dropout(spark, library):
    tables = {"documents": read_shared_table(spark, "documents")}
    expected = [
        (row.doc_id, library.encode(row.text)) for row in tables["documents"].collect()
    ]
    no_dropout_df = queries.encoded_texts(spark, tables, dropout=0)
    dropout_df = queries.encoded_texts(spark, tables)
    assert_rows(no_dropout_df.select("doc_id", "token_ids"), expected)
    lossless, total_tokens = dropout_df.selectExpr(
        "every(lossless)", "sum(n_tokens)"
    ).first()
    assert lossless and total_tokens > sum(len(token_ids) for _, token_ids in expected)
