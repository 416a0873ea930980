"""Tests for decontamination on synthetic leaks, and for alignment against a reference version."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelstream.llm import corpus, decontamination, queries
from reelstream.llm.alignment import GAP, MATCH, MISMATCH, smith_waterman
from tests.building import make_df
from tests.comparing import assert_rows, data_folder, collect_rows
from tests.llm.building import (
    BENCHMARK_SCHEMA,
    make_documents,
    make_prose,
    read_shared_table,
    words,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)

ITEM = words(40, 1)
LONG_ITEM = words(200, 2)
POPULAR = words(30, 3)
TEMPLATE = "read the passage below with care and then choose which of the four answers fits it best"
HAN = "甲乙丙丁戊己庚辛壬癸子丑寅卯"
ITEMS = [
    (1, " ".join(ITEM)),
    (9, " ".join(ITEM)),
    (2, " ".join(LONG_ITEM)),
    (3, " ".join(POPULAR)),
]
ITEMS += [(4, None), (5, ""), (6, "the"), (7, "name three blue metals"), (None, HAN)]
ITEMS += [(100 + n, f"{TEMPLATE} {make_prose(20, 100 + n)}") for n in range(25)]


def replace_every_nth_word(tokens, every, *replacement):
    return [
        token
        for n, word in enumerate(tokens, 1)
        for token in ([word] if n % every else replacement)
    ]


# Each case is a passage to inject and the ids of the benchmark items it should match.
CONTAMINATION_CASES = [
    (ITEM, [1]),
    ([word.upper().replace("E", "É") + "," for word in ITEM], [1]),
    (replace_every_nth_word(ITEM, 4, "other"), [1]),
    (replace_every_nth_word(ITEM, 5), [1]),
    (replace_every_nth_word(ITEM, 6, "two", "more"), [1]),
    (LONG_ITEM[90:110], [2]),
    (ITEM[:30] + words(30_000, 4) + POPULAR, [3, 1]),
    (["Name three blue metals?"], [7]),
    (["前" + HAN + "后"], [None]),
    ([ITEMS[-1][1]], [124]),
    (ITEM[:6], []),
    (sorted(ITEM), []),
    (["name three blue"], []),
    ([TEMPLATE], []),
    *[(replace_every_nth_word(POPULAR, 5, "other"), [3])] * 70,
]
ROWS = [
    (n, f"{make_prose(30, 500 + n)} {' '.join(passage)} {make_prose(30, 900 + n)}")
    for n, (passage, _) in enumerate(CONTAMINATION_CASES)
]
CLEAN_ROWS = [
    row for row, (_, item_ids) in zip(ROWS, CONTAMINATION_CASES) if not item_ids
]
CLEAN_ROWS += [
    CLEAN_ROWS[0],
    (-1, None),
    (-2, ""),
    (0, "a clean text under a leaked id"),
]
ROWS += [*CLEAN_ROWS[-4:], ROWS[0], (None, ROWS[0][1])]


def best_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        substitution_score = MATCH if item[i] == passage[j] else MISMATCH
        gap_score = max(scores[i, j + 1], scores[i + 1, j]) + GAP
        scores[i + 1, j + 1] = max(0, scores[i, j] + substitution_score, gap_score)
    return scores.max()


@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_full_matrix_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[start:end])
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_df(spark, BENCHMARK_SCHEMA, ITEMS)


def test_detects_verbatim_edited_and_heavily_duplicated_items(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr(corpus, "_ROWS_PER_SHARD", 9)
    actual = decontamination.detect_contamination(
        make_documents(spark, ROWS), benchmark
    ).collect()
    expected = [
        [] if row in CLEAN_ROWS else CONTAMINATION_CASES[row[0] or 0][1] for row in ROWS
    ]
    assert_rows(
        [
            (row.doc_id, row.contaminated, [m.item_id for m in row.matches])
            for row in actual
        ],
        [(row[0], bool(item_ids), item_ids) for row, item_ids in zip(ROWS, expected)],
    )
    (match,) = next(row.matches for row in actual if row.doc_id is None)
    assert (ROWS[0][1][match.start : match.end], match.similarity) == (
        " ".join(ITEM),
        1.0,
    )


@pytest.mark.parametrize("verbatim", [0, 60])
def test_detects_edited_leak_regardless_of_document_count(spark, verbatim):
    items, texts, expected = [], [], Counter()
    for num_docs in (1, 51, 5000):
        item = words(24, num_docs)
        items.append((num_docs, " ".join(item)))
        texts += [" ".join(replace_every_nth_word(item, 4, "other"))] * num_docs + [
            " ".join(item)
        ] * verbatim
        expected += {(num_docs, 31): num_docs, (num_docs, 48): verbatim}
    documents = make_documents(spark, enumerate(texts))
    actual = decontamination.detect_contamination(
        documents, make_df(spark, BENCHMARK_SCHEMA, items)
    ).collect()
    assert (
        Counter((m.item_id, m.score) for row in actual for m in row.matches) == expected
    )
    assert all(row.contaminated for row in actual)


def test_detects_shared_content_regardless_of_item_count(spark):
    items, rows, expected = [], [], {}
    for count in (20, 21, 300):
        passage, problem = words(100, count), words(20, count + 1000)
        make_variant = " ".join([*problem[:10], "{}", *problem[10:]]).format
        question_ids = range(len(items), len(items) + count)
        items += [
            (n, f"{' '.join(passage)} {make_prose(10, 2000 + n)}") for n in question_ids
        ]
        variant_ids = range(len(items), len(items) + count)
        items += [(n, make_variant(n)) for n in variant_ids]
        for text, item_ids, score in (
            (" ".join(passage), question_ids, 200),
            (" ".join(passage[40:60]), question_ids, 40),
            (" ".join(passage[40:46]), [], None),
            (make_variant(9999), variant_ids, 39),
        ):
            expected[len(rows)] = dict.fromkeys(item_ids, score)
            rows.append((len(rows), text))
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items)
    actual = decontamination.detect_contamination(
        make_documents(spark, rows), benchmark
    ).collect()
    assert {
        row.doc_id: {m.item_id: m.score for m in row.matches} for row in actual
    } == expected


def test_template_alone_is_clean_but_can_be_the_only_seed_of_a_match(spark, benchmark):
    question = ["other", *replace_every_nth_word(words(20, 124)[1:], 3, "other")]
    rows = [(1, TEMPLATE), (2, " ".join([TEMPLATE, *question]))]
    clean_df = decontamination.drop_contaminated(make_documents(spark, rows), benchmark)
    assert_rows(clean_df, make_documents(spark, rows[:1]))


def test_keeps_clean_rows_when_bloom_filter_is_saturated(spark, benchmark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_SLOTS", 1)
    clean_df = decontamination.drop_contaminated(make_documents(spark, ROWS), benchmark)
    assert_rows(clean_df, make_documents(spark, CLEAN_ROWS))


def test_empty_benchmark_drops_no_documents(spark):
    documents = make_documents(spark, ROWS[:2])
    assert_rows(
        decontamination.drop_contaminated(
            documents, make_df(spark, BENCHMARK_SCHEMA, [])
        ),
        documents,
    )


def test_benchmark_leaks_match_ngram_overlap_on_shared_tables(spark):
    def extract_ngrams(text):
        tokens = text.lower().split()
        return {tuple(tokens[i : i + 13]) for i in range(len(tokens) - 12)}

    items = read_shared_table(spark, "benchmark").collect()
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    documents = collect_rows(
        read_shared_table(spark, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in documents
    ]
    actual = queries.benchmark_leaks(spark, data_folder("sf0.01"))
    assert_rows(actual.select("doc_id", "contaminated"), expected)
    assert any(is_contaminated for _, is_contaminated in expected)
