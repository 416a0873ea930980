"""Test URL rules against reference SQL and the tree model on held-out URLs. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from reelstream.llm import queries, url_filter
from tests.building import evaluate_expression, make_df
from tests.comparing import assert_rows
from tests.llm.building import assert_matches_statement, make_pages, read_shared_table

LABELLED_SCHEMA = "page_id bigint, url string, blocked boolean"

EXPECTED_RULE_BY_URL = {
    "http://a.NET/x": "net/",
    "https://WWW.Example.net/en/1?q=/de/": "example.net/en/",
    "https://example.net/EN/": "net/",
    "http://notexample.net/en/": "net/",
    "http://net/": "net/",
    "x://example.com/de/#://org/fr/": "example.com/de/",
    "http://É.org/fr/\nline": "org/fr/",
    "http://a.org/fr/" + "x" * 100_000: "org/fr/",
    "http://a.net": None,
    "http://a.net?/": None,
    "http://a.net:80/": None,
    "http://internet/": None,
    "example.net/en/": None,
    "://": None,
    "": None,
    None: None,
}


def test_applies_matching_rule_and_falls_back_to_model(spark):
    shared_rows = [
        tuple(row)
        for row in read_shared_table(spark, "pages").select("page_id", "url").collect()
    ]
    edge_cases = [(-1 - i, url) for i, url in enumerate(EXPECTED_RULE_BY_URL)]
    pages_df = make_pages(
        spark, [*shared_rows, *edge_cases, edge_cases[0], (None, None)]
    )
    result_df = queries.url_verdicts(spark, {"pages": pages_df})
    actual = assert_matches_statement(
        result_df, "url_rules", pages=pages_df
    ).to_pylist()
    rules_by_id = {row["page_id"]: row["rule"] for row in actual}
    assert [rules_by_id[page_id] for page_id, _ in edge_cases] == list(
        EXPECTED_RULE_BY_URL.values()
    )
    for row in actual:
        model_verdict = "block" if row["block_score"] >= 0.5 else "allow"
        assert row["verdict"] == queries.URL_RULES.get(row["rule"], model_verdict)
    assert {row["verdict"] for row in actual if not row["rule"]} == {"allow", "block"}


def test_saved_model_generalises_to_unseen_hosts(spark, tmp_path):
    rng = random.Random(1)

    def make_labelled_row(page_id):
        domain = "".join(rng.choices("abdeiklmnorstu", k=rng.randint(5, 11)))
        blocked_urls = [
            f"http://{domain}.test/news/{page_id}",
            f"http://{rng.getrandbits(48):x}.example/news/{page_id}",
            f"http://{domain}.example/go?a=1&b=2&c={page_id}&d=4",
            f"http://{domain}.example/news/{page_id}.exe",
        ]
        allowed_url = f"http://{domain}.example/news/{page_id}{rng.choice(['', '.htm', '?page=2'])}"
        return (
            (page_id, rng.choice(blocked_urls), True)
            if page_id % 2
            else (page_id, allowed_url, False)
        )

    labelled_df = make_df(spark, LABELLED_SCHEMA, map(make_labelled_row, range(1000)))
    url_filter.fit_url_model(labelled_df.filter("page_id < 700"), sample_rows=600).save(
        str(tmp_path)
    )
    model = url_filter.UrlModel.load(spark, str(tmp_path))
    predictions = url_filter.classify_urls(
        labelled_df.filter("page_id >= 700"), {}, model
    ).collect()
    assert (
        sum((row.verdict == "block") == row.page_id % 2 for row in predictions)
        >= 0.97 * 300
    )


@pytest.mark.parametrize(("blocked", "verdict"), [(None, "allow"), (True, "block")])
def test_verdict_is_constant_when_trained_on_fewer_than_two_classes(
    spark, blocked, verdict
):
    labelled_df = make_df(spark, LABELLED_SCHEMA, [(1, "http://a.example/", blocked)])
    verdicts_df = url_filter.classify_urls(
        labelled_df, {}, url_filter.fit_url_model(labelled_df)
    )
    assert_rows(verdicts_df.select("verdict"), [(verdict,)])


def test_entropy(spark):
    actual = evaluate_expression(
        spark, "string", ["", "aaa", "ab", "abcé"], url_filter.entropy(col("x"))
    )
    assert actual == pytest.approx([0, 0, 1, 2])
