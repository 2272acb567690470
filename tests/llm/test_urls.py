"""Tests for URL rules, likelihood-ratio scoring and calibration. All URLs here are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from skyarc.llm.jobs import URL_RULES
from skyarc.llm.url_rules import ALLOW, BLOCK, index_rules, create_rule_table
from skyarc.llm.urls import filter_urls, train_url_model
from tests.llm.by_hand import WittenBellModel, classify_by_rules
from tests.llm.support import assert_no_python_or_cross_joins, table, generate_words

PAGE_SCHEMA = "page_id bigint, url string"
EXAMPLE_SCHEMA = "url string, verdict string"
RULE_SCHEMA = "verdict string, host string, path string"
NGRAM_ORDER = 2


def generate_examples(seed: int, count: int) -> list[tuple[str, str]]:
    rng = Random(seed)
    styles = [(ALLOW, "north"), (ALLOW, "north"), (BLOCK, "east")] * count
    return [
        ("http://{}.example/{}".format(*generate_words(rng, 2, style)), verdict)
        for verdict, style in styles
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, ALLOW),
        ("http://x.example/", None),
        ("http://y.example/", "maybe"),
    ]
    return train_url_model(
        table(spark, generate_examples(1, 150) + invalid_rows, EXAMPLE_SCHEMA),
        order=NGRAM_ORDER,
    )


@pytest.fixture(scope="module")
def rules(spark):
    return index_rules(create_rule_table(spark, URL_RULES))


@pytest.fixture(scope="module")
def no_rules(spark):
    return index_rules(create_rule_table(spark, []))


def test_longest_matching_rule_takes_precedence(spark, model, rules):
    cases = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "x://com/de/a://b.org/\n": ("com", "/de/a://b.org/\n", "com/de/", BLOCK),
        "http://É.com/fr/": ("É.com", "/fr/", "com/fr/", ALLOW),
        "http://a.org?/": ("a.org", "", None),
        "http://a.org:80/": ("a.org:80", "/", None),
        "http://borg/": ("borg", "/", None),
        "a.org/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    results = filter_urls(
        table(spark, enumerate(cases), PAGE_SCHEMA), rules, model
    ).collect()
    assert len(results) == len(cases)
    for row in results:
        model_verdict = ALLOW if row.acceptance >= 0.5 else BLOCK
        assert (row.host, row.path, row.rule, row.verdict) == (
            *cases[row.url],
            model_verdict,
        )[:4]


def test_large_rule_index_matches_brute_force(spark, any_limits, capsys):
    rng = Random(3)

    def generate_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(0, 4))
        host = (
            "hot.example"
            if rng.random() < 0.4
            else ".".join([*labels, rng.choice(["example", "test"])])
        )
        return host, "/" + "".join(rng.choices("xyZ/🙂", k=rng.randint(1, 7)))

    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_and_path()) for _ in range(5000)
    ]
    urls = {"http://{}{}".format(*generate_host_and_path()) for _ in range(600)} | {
        f"http://{'a.' * 50_000}hot.example/{'x' * 50_000}"
    }
    matched_df = index_rules(table(spark, rules, RULE_SCHEMA)).longest(
        table(spark, enumerate(urls), PAGE_SCHEMA), "url"
    )
    expected = [
        (url, *classification[2:])
        for url in urls
        if (classification := classify_by_rules(url, rules))[2]
    ]
    assert len(expected) > 400 and sorted(matched_df.collect()) == sorted(expected)
    assert_no_python_or_cross_joins(matched_df, capsys)


def test_handles_invalid_tied_and_duplicate_rules(spark):
    invalid_rules = [(None, "a.test", "/"), ("maybe", "a.test", "/"), (BLOCK, None, "")]
    tied_rules = [
        (ALLOW, "c.test", "/"),
        (BLOCK, "c.test", "/"),
        (ALLOW, "x.d.test", "/"),
        (BLOCK, "d.test", "/ab"),
    ]
    rules = [
        (*rule, "clash")
        for rule in [*invalid_rules, *tied_rules, *[(ALLOW, "B.Test", None)] * 2]
    ]
    urls = [
        None,
        "",
        "http://a.test/",
        "http://b.test",
        "http://c.test/",
        "http://x.d.test/abc",
    ]
    pages = table(
        spark,
        [(None, url, "clash") for url in urls * 2],
        f"{PAGE_SCHEMA}, domain string",
    )
    assert sorted(
        index_rules(table(spark, rules, f"{RULE_SCHEMA}, target string"))
        .longest(pages, "url")
        .collect()
    ) == [
        ("http://b.test", "b.test", ALLOW),
        ("http://c.test/", "c.test/", BLOCK),
        ("http://x.d.test/abc", "d.test/ab", BLOCK),
    ]


def test_likelihood_ratios_match_witten_bell_reference(spark, model, no_rules):
    train_rows = (
        table(spark, set(generate_examples(1, 150)), EXAMPLE_SCHEMA)
        .filter(F.pmod(F.xxhash64("url"), F.lit(5)) != 0)
        .collect()
    )
    allow_model, block_model = (
        WittenBellModel(
            (url for url, label in train_rows if label == verdict), NGRAM_ORDER
        )
        for verdict in (ALLOW, BLOCK)
    )

    urls = [
        "",
        "http://thing.example/ungein",
        "?🙂",
        "http://long.example/" + "thanä" * 4000,
    ]
    for row in filter_urls(
        table(spark, enumerate(urls), PAGE_SCHEMA), no_rules, model
    ).collect():
        assert row.ratio == pytest.approx(
            allow_model.mean_log_likelihood(row.url)
            - block_model.mean_log_likelihood(row.url)
        )


def test_model_is_accurate_and_calibrated_on_unseen_urls(
    spark, model, no_rules, capsys
):
    # Include all-null IDs, duplicate rows and column names that collide with those the filter adds.
    rows = [
        (None, url, verdict, "clash", "clash")
        for url, verdict in generate_examples(2, 100) * 2
    ]
    classified_df = filter_urls(
        table(spark, rows, f"{PAGE_SCHEMA}, truth string, verdict string, row string"),
        no_rules,
        model,
    )
    results = classified_df.collect()
    assert len(results) == len(rows) and {row.row for row in results} == {"clash"}
    assert sum(row.verdict == row.truth for row in results) > 0.97 * len(rows)
    assert sum(
        (row.acceptance - (row.truth == ALLOW)) ** 2 for row in results
    ) < 0.02 * len(rows)
    assert_no_python_or_cross_joins(classified_df, capsys)


@pytest.mark.parametrize(
    "rows", [[], [(f"http://{i}.example/", BLOCK) for i in range(9)]]
)
def test_defaults_to_allow_when_training_data_lacks_a_class(spark, no_rules, rows):
    neutral_model = train_url_model(table(spark, rows, EXAMPLE_SCHEMA))
    classified_df = filter_urls(
        table(spark, [(1, "http://1.example/")], PAGE_SCHEMA), no_rules, neutral_model
    )
    assert classified_df.select("verdict", "acceptance").collect() == [(ALLOW, 0.5)]


def test_empty_input_returns_no_rows(spark, model, rules):
    assert filter_urls(table(spark, [], PAGE_SCHEMA), rules, model).collect() == []
