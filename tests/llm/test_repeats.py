"""Test substring deduplication against reference SQL that compares every window."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelstream.llm import arrays, corpus, queries
from reelstream.llm.recompression import find_window_anchors
from reelstream.llm.repeats import remove_duplicate_passages
from tests.comparing import assert_rows
from tests.llm.building import (
    assert_matches_statement,
    make_documents,
    read_shared_table,
    words,
)

SYMBOLS = st.lists(st.integers(1, 3), max_size=40)


def find_anchors(symbols, window):
    tokens = arrays.mix64(np.array(symbols))
    return find_window_anchors(tokens, arrays.RollingHash(tokens), window)


@given(SYMBOLS, st.lists(st.integers(1, 3), min_size=1, max_size=70), SYMBOLS)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    expected = find_anchors(window, len(window))[0]
    assert find_anchors(prefix + window + suffix, len(window))[len(prefix)] == expected


def test_anchors_are_high_level_symbols_shared_by_many_windows():
    anchors = find_anchors(np.arange(20_000), 50)[:-49]
    assert len(set(anchors)) < len(anchors) / 10
    assert (anchors >> 58).min() >= 1


def make_edge_case_rows():
    rng = random.Random(1)
    passage = words(120, 1)
    long_doc = words(30_000, 2)
    tokens_by_id = {
        10: passage,
        11: words(9, 3) + passage[:49] + words(9, 4),
        12: words(9, 5) + passage[7:57] + words(9, 6),
        13: passage[:55] + ["edited"] + passage[56:],
        14: [word.upper() for word in passage],
        15: words(60, 7) * 3,
        16: ["a"] * 49,
        17: ["a"] * 70,
        18: ["b"] + ["a"] * 50 + ["b"],
        19: ["x", "y", "é"] * 40,
        20: ["y", "é", "x"] * 17,
        21: long_doc,
        22: long_doc[-60:],
        -5: long_doc[15_000:15_050],
        None: passage,
        **{
            30 + n: rng.choices("ab", [12, 1], k=rng.randint(40, 150))
            for n in range(25)
        },
        **{
            100 + n: words(n % 5, 100 + n) + passage[60:] + words(n % 3, n)
            for n in range(40)
        },
    }
    rows = [(doc_id, " ".join(tokens)) for doc_id, tokens in tokens_by_id.items()]
    rows += [
        rows[0],
        rows[2],
        (12, "another text under one id"),
        (1, None),
        (2, ""),
        (3, " \n"),
    ]
    return [
        *rows,
        (23, "\x0b\t".join(passage) + "\r\nno\xa0break\x1c "),
        (24, "\xa0".join(passage)),
    ]


def test_edge_case_rows_match_sql_with_duplicate_keys_sharded(spark, monkeypatch):
    monkeypatch.setattr(corpus, "_ROWS_PER_SHARD", 7)
    documents_df = make_documents(spark, make_edge_case_rows())
    result_df = queries.repeated_passages(spark, {"documents": documents_df})
    actual = assert_matches_statement(
        result_df, "repeated_passages", documents=documents_df
    ).to_pydict()
    removed_counts = dict(zip(actual["doc_id"], actual["n_removed"]))
    expected_counts = {10: 0, 11: 0, 13: 119, 14: 0, 15: 0, 18: 50, 21: 50, None: 120}
    assert expected_counts.items() <= removed_counts.items()


def test_shared_table_matches_sql(spark):
    documents_df = read_shared_table(spark, "documents")
    result_df = queries.repeated_passages(spark, {"documents": documents_df})
    actual = assert_matches_statement(
        result_df, "repeated_passages", documents=documents_df
    )
    assert sum(actual["n_removed"].to_pylist()) > 0


def test_rewrites_only_texts_with_removed_passages(spark):
    documents_df = make_documents(
        spark, [(1, "a  b c\nd"), (2, "x a b c y b c d\tz"), (3, None)]
    )
    result_df = remove_duplicate_passages(
        documents_df, window=3, report_as="cuts_made"
    ).cache()
    assert_rows(
        result_df.drop("text", "n_chars", "cuts_made"),
        documents_df.drop("text", "n_chars"),
    )
    ranges = [{"start": 1, "end": 4}, {"start": 5, "end": 8}]
    assert_rows(
        result_df.select("doc_id", "text", "n_chars", "cuts_made.removed"),
        [(1, "a  b c\nd", 8, []), (2, "x y z", 5, ranges), (3, None, None, [])],
    )


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="window"):
        remove_duplicate_passages(make_documents(spark, []), window=0)
