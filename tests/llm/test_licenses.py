"""Tests for license detection. All license notices are synthetic."""

import random
import re

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from reelstream.llm import licenses, queries
from tests.comparing import assert_rows
from tests.llm.building import (
    assert_matches_statement,
    make_documents,
    make_prose,
    read_shared_table,
)

CASES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ("gpl-2.0-or-later", 1.0),
    "the GNU Lesser General Public License, version 2.1": ("gpl,lgpl-2.1", 0.8),
    "Licensed under CC BY-NC-SA 4.0.": ("cc-by,cc-by-nc-sa-4.0", 0.8),
    "https://creativecommons.org/licenses/by-sa/3.0/": ("cc-by-sa-3.0", 0.95),
    "Under the MIT License or the Apache License, Version 2.0": ("apache-2.0,mit", 0.8),
    " * This is free and unencumbered software\n * released into the public domain.": (
        "unlicense",
        0.95,
    ),
    "ALL_RIGHTS\nRESERVED. Tous droits réservés": ("reserved", 0.5),
    "Sie kommt mit dem Zug. acc by, cc bye, cc\xa0by, écc by, general public licenses": (
        "",
        0.0,
    ),
    "cc by " * 20_000: ("cc-by", 0.3),
    f"{make_prose(40_000, 1)} All rights reserved": ("reserved", 0.3),
    "<> ...": ("", 0.0),
    "": ("", 0.0),
    None: ("", 0.0),
}


def test_labels_and_base_phrases_for_edge_case_rows(spark):
    rows = [
        *enumerate(CASES),
        (1, list(CASES)[1]),
        (1, list(CASES)[2]),
        (None, list(CASES)[2]),
    ]
    documents_df = make_documents(spark, rows)
    result_df = queries.license_findings(spark, {"documents": documents_df})
    actual = assert_matches_statement(
        result_df, "license_phrases", documents=documents_df
    )
    expected = [(doc_id, *CASES[text]) for doc_id, text in rows]
    assert_rows(actual.select(["doc_id", "labels", "score"]), expected)


def test_shared_table_matches_sql_in_one_scan_without_shuffle_or_python_udf(
    spark, capsys
):
    documents_df = read_shared_table(spark, "documents")
    result_df = queries.license_findings(spark, {"documents": documents_df})
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Python", plan)
    actual = assert_matches_statement(
        result_df, "license_phrases", documents=documents_df
    )
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", ""} <= set(actual["labels"].to_pylist())


def test_containment_then_priority_resolves_overlaps(spark):
    rules = licenses.parse_rules("""
        [name]
        inner b b
        first e e f
        twin e e f
        middle i i j k
        [mention]
        outer a a b c
        weak-twin e e f
        left h h i
        right k k l
        one m m n
        other n n o
        """)
    documents_df = make_documents(spark, [(1, "a b c d e f g h i j k l m n o b")])
    matches_df = licenses.detect_licenses(documents_df, rules)
    assert_rows(
        matches_df.select("label", "first_word", "last_word"),
        [
            ("outer", 0, 2),
            ("first", 4, 5),
            ("middle", 8, 10),
            ("one", 12, 13),
            ("other", 13, 14),
        ]
        + [("inner", 15, 15)],
    )


def resolve_matches_brute_force(text, rules):
    matches = [
        (
            match.start() // 2,
            match.end() // 2,
            list(licenses.CONFIDENCE_BY_EVIDENCE).index(rule.evidence),
            -n,
        )
        for n, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text)
    ]

    def subsumes(a, b):
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2:] > b[2:])

    def outranks(a, b):
        return a[0] <= b[1] and b[0] <= a[1] and a[2] > b[2]

    outermost = [b for b in matches if not any(subsumes(a, b) for a in matches)]
    return [
        (-b[3], *b[:2]) for b in outermost if not any(outranks(a, b) for a in outermost)
    ]


def test_overlap_suppression_equals_brute_force_on_dense_matches(spark):
    rng = random.Random(1)
    evidence_types = list(licenses.CONFIDENCE_BY_EVIDENCE)

    def make_text(min_words, max_words):
        return " ".join(rng.choices("abc", k=rng.randint(min_words, max_words)))

    patterns = [make_text(1, 5) for _ in range(60)] + [
        "a a a( [ab])+",
        "c( [ab]){6,} c",
    ]
    rules = [
        licenses.Rule("label", rng.choice(evidence_types), pattern[0], pattern)
        for pattern in patterns
    ]
    rows = [(i // 2, make_text(0, 120)) for i in range(80)] * 2
    matches_df = licenses.detect_licenses(make_documents(spark, rows), rules)
    assert_rows(
        matches_df.select("doc_id", "rule", "first_word", "last_word"),
        [
            (doc_id, *match)
            for doc_id, text in rows
            for match in resolve_matches_brute_force(text, rules)
        ],
    )


@pytest.fixture(scope="module")
def phrases():
    """Generate a few phrases matching each rule's pattern, as (rule, phrase) pairs."""
    examples = set()
    for rule in licenses.RULES:

        @settings(
            max_examples=4, derandomize=True, database=None, phases=[Phase.generate]
        )
        @given(st.from_regex(rule.pattern.replace(r"\w+", "word"), fullmatch=True))
        def collect_example(phrase):
            examples.add((rule, phrase))

        collect_example()
    return sorted(examples)


def test_keyword_prefilter_has_no_false_negatives(phrases):
    assert len(licenses.RULES) > 300
    assert [
        rule for rule, phrase in phrases if rule.keyword not in phrase.split()
    ] == []


def test_every_rule_labels_its_own_phrases(spark, phrases):
    documents_df = make_documents(
        spark, [(doc_id, phrase) for doc_id, (_, phrase) in enumerate(phrases)]
    )
    labels_by_id = dict(
        licenses.summarize_licenses(documents_df).select("doc_id", "labels").collect()
    )
    assert [
        p
        for n, (rule, p) in enumerate(phrases)
        if rule.label not in labels_by_id[n].split(",")
    ] == []
