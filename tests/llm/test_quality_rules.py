"""Test quality rules against a Python reference implementation and the shared document labels."""

import random
import re
from collections import Counter
from math import log2, sqrt

import pytest
from pyspark.sql.functions import avg, col

from reelstream.llm import quality_rules, queries
from reelstream.llm.languages import LANGUAGE_PROFILES
from tests.comparing import assert_rows, collect_rows
from tests.llm.building import make_documents, make_prose, read_shared_table, words

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)

ENGLISH = (
    "The ferry left at seven, as it does on every day of the summer, and most of the passengers"
    " went below to get out of the wind. A boy stayed on deck with his aunt. He wanted to be the"
    " first to see the island, which lies 14 miles from the coast and is often hidden by fog."
    ' "Is that it?" he asked at each dark patch on the water, and each time she shook her head.'
)

# (text, language, expected rejection reason). The low-quality texts are synthetic.
CASES = [
    (ENGLISH, "en", None),
    (make_prose(300, 1, "de"), "fr", None),
    (make_prose(20, 2), None, None),
    (make_prose(50_000, 3, "es"), "es", None),
    (" ".join(word for word in words(900, 4) if len(word) > 4), "tr", None),
    (" ".join(word for word in words(900, 4) if len(word) > 4), "en", "unusual words"),
    (None, None, "too short"),
    ("", "en", "too short"),
    (make_prose(19, 5), "en", "too short"),
    (f"{make_prose(15, 6)}\n{make_prose(70, 7)}\n{make_prose(15, 6)}", "en", None),
    (
        f"{make_prose(15, 6)}\n{make_prose(69, 7)}\n{make_prose(15, 6)}",
        "en",
        "repetitive",
    ),
    ("buy " * 100_000, "en", "repetitive"),
    (make_prose(100, 8).upper(), "en", "unusual characters"),
    ("$$$ ".join(words(100, 9)), "en", "unusual characters"),
    (" ".join(map(str, range(500))), "en", "unusual characters"),
    ("a\n\n \n \na\r\na\na\n<é> 😀 |\xa0x\x0b" + " z" * 8, "en", "too short"),
]
ROWS = [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(CASES)]
ROWS += [ROWS[0], (None, ENGLISH, "en")]


def compute_base_metrics(doc_id, text):
    tokenize = re.compile(r"[^\x20\x09-\x0D]+").findall
    tokens = tokenize(text or "")
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def jensen_shannon_distance(counts, reference_probs):
    observed_probs = [count / sum(counts) for count in counts]
    pairs = [
        *zip(observed_probs, reference_probs),
        *zip(reference_probs, observed_probs),
    ]
    return sqrt(sum(p * log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


@pytest.fixture(scope="module")
def judged(spark):
    return queries.quality_verdicts(
        spark, {"documents": make_documents(spark, ROWS)}
    ).toArrow()


def test_base_metrics_for_edge_case_rows(judged):
    assert_rows(
        judged.select(BASE_COLUMNS), [compute_base_metrics(*row[:2]) for row in ROWS]
    )


def test_partially_matching_ngrams_are_not_counted_as_repeats(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices(["a", "b", "ab"][: 2 + n % 2], k=n)))
        for n in range(150)
    ]
    verdicts_df = quality_rules.evaluate_quality(make_documents(spark, rows))
    assert_rows(
        verdicts_df.select(BASE_COLUMNS), [compute_base_metrics(*row) for row in rows]
    )


def test_rejection_reasons_and_detected_languages(judged):
    rows_by_id = {row["doc_id"]: row for row in judged.to_pylist()}
    assert [rows_by_id[doc_id]["reason"] for doc_id in range(len(CASES))] == [
        c[2] for c in CASES
    ]
    assert all(row["kept"] == (row["reason"] is None) for row in rows_by_id.values())
    assert [rows_by_id[doc_id]["language"] for doc_id in (0, 1, 3, 6)] == [
        "en",
        "de",
        "es",
        None,
    ]
    assert [rows_by_id[doc_id]["word_distance"] for doc_id in (2, 4, 7)] == [None] * 3


def test_rejects_short_texts_without_stop_words_and_keeps_short_prose(spark):
    # The keyword lists are synthetic.
    keywords = [word for word in words(900, 4) if len(word) > 4]
    lengths = (30, 60, 80, 100, 150)
    cases = [(" ".join(keywords[:n]), "en", "unusual words") for n in lengths]
    cases += [(" ".join(["the", *keywords[:99]]), None, "unusual words")]
    cases += [
        (" ".join(keywords[:29]), "en", None),
        (" ".join(keywords[:60]), "tr", None),
    ]
    cases += [
        (make_prose(n, n, language), language, None)
        for n in lengths
        for language in LANGUAGE_PROFILES
    ]
    documents_df = make_documents(
        spark, [(n, text, lang) for n, (text, lang, _) in enumerate(cases)]
    )
    reasons_by_id = dict(
        collect_rows(
            quality_rules.evaluate_quality(documents_df).select("doc_id", "reason")
        )
    )
    assert reasons_by_id == {n: reason for n, (_, _, reason) in enumerate(cases)}


def test_distances_are_jensen_shannon(judged):
    profile = LANGUAGE_PROFILES["en"]
    row = next(r for r in judged.to_pylist() if r["doc_id"] == 0)
    predicates = (
        str.islower,
        str.isspace,
        str.isupper,
        '.,?"'.count,
        str.isdigit,
        "#".count,
    )
    class_counts = [sum(map(predicate, ENGLISH)) for predicate in predicates]
    assert row["char_distance"] == pytest.approx(
        jensen_shannon_distance(class_counts, profile.characters.values())
    )
    tokens = [word.rstrip(".,").lower() for word in ENGLISH.split()]
    counts = [*map(tokens.count, profile.words), 0]
    probs = [*profile.words.values(), 0.005]
    expected = jensen_shannon_distance(
        [*counts, len(tokens) - sum(counts)], [*probs, 1 - sum(probs)]
    )
    assert row["word_distance"] == pytest.approx(expected)


def test_filter_preserves_all_columns_without_shuffle_or_python_udf(spark, capsys):
    filtered_df = quality_rules.drop_low_quality(make_documents(spark, ROWS))
    assert_rows(
        filtered_df,
        make_documents(spark, [r for r in ROWS if CASES[r[0] or 0][2] is None]),
    )
    filtered_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_keeps_clean_and_rejects_low_quality_texts_in_shared_table(spark):
    documents_df = read_shared_table(spark, "documents")
    verdicts_df = queries.quality_verdicts(spark, {"documents": documents_df}).cache()
    expected = [
        compute_base_metrics(*row)
        for row in collect_rows(documents_df.select("doc_id", "text"))
    ]
    assert_rows(verdicts_df.select(BASE_COLUMNS), expected)
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_shared_table(spark, "labels"), "doc_id"
    )
    pass_rates = dict(
        collect_rows(labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_fitted_profile_accepts_texts_in_its_language(spark):
    texts = [
        " ".join(word[::-1] + "q" for word in words(600, seed)) for seed in range(4)
    ]
    documents_df = make_documents(
        spark, [*((n, text, "xx") for n, text in enumerate(texts)), (9, None, "yy")]
    )
    profiles = quality_rules.fit_language_profiles(
        documents_df, ["xx", "yy"], common_words=5
    )
    assert list(profiles) == ["xx"] and next(iter(profiles["xx"].words)) == "ehtq"
    assert quality_rules.drop_low_quality(documents_df.drop("lang")).isEmpty()
    assert (
        quality_rules.drop_low_quality(documents_df, references=profiles).count() == 4
    )
