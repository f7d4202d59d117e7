"""Tests for URL rules against a reference and the classifier on held-out data. All URLs are synthetic."""

from collections import Counter
from itertools import product
from random import Random
from urllib.parse import unquote, urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    prose,
    with_colliding_columns,
)
from tests.support import count_rows
from tillbook.llm import urls
from tillbook.llm.learning import fit_logistic, sigmoid
from tillbook.llm.urls import (
    fit_urls,
    host_of,
    judge_urls,
    path_of,
    normalise_url,
    with_rules,
)

SPAM_WORDS = ["casino", "poker", "pills", "warez"]


def create_rules_df(spark, rules=()):
    return spark.createDataFrame(
        rules, "verdict string, host string, path string"
    ).coalesce(1)


def table(spark, rows):
    return spark.createDataFrame(rows, "url string, label int").coalesce(2)


def make_examples(seed, count):
    rng, rows = Random(seed), []
    for i in range(count):
        words = prose(rng.getrandbits(32), 4).lower().rstrip(".").split()
        if label := i % 2:
            words[rng.randrange(4)] = rng.choice(SPAM_WORDS)
        rows.append(("https://{}-{}.test/{}/{}".format(*words), label))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_urls(table(spark, make_examples(0, 600)))


def test_extracts_host_and_path(spark):
    expected = [
        ("HTTP://Ünï.EXample.org/A/b?c=/d#e", "Ünï.example.org", "/A/b"),
        ("x://a.test?next=http://b.test/c", "a.test", ""),
        ("://me@a.test:80#/b", "me@a.test:80", ""),
        ("a?b#c://d/e\n/f\n", "d", "/e\n/f\n"),
        ("file:///etc", "", "/etc"),
        ("a.test/b", "", ""),
        (None, "", ""),
    ]
    url = F.col("url")
    parsed_df = table(spark, [(row[0], 0) for row in expected]).select(
        url, host_of(url), path_of(url)
    )
    assert count_rows(parsed_df) == Counter(expected)


@pytest.mark.parametrize("inline_rules", [64, 0], ids=["expression", "join"])
def test_longest_matching_rule_takes_precedence(spark, as_if_huge, inline_rules):
    rng = Random(1)

    def generate_host_path(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            "".join(["/", *rng.choices("xy/", k=max_path_length)])[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_path(3, 4)) for _ in range(40)
    ]
    rules += [("allow", "a.a", "/x"), ("block", "a.a", "/x"), rules[0]]
    host_paths = (
        [generate_host_path(4, 6) for _ in range(600)]
        + [("a.a", "/x")] * 300
        + [("", "")]
    )

    def get_expected_row(host, path):
        matches = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matches, default=(None, None))
        return host, path, rule, verdict

    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "a", "/"),
        ("maybe", "b", "/"),
    ]
    input_df = spark.createDataFrame(host_paths, "host string, path string")
    result_df = with_rules(
        input_df, create_rules_df(spark, rules + invalid_rules), inline_rules
    )
    assert count_rows(result_df) == Counter(
        get_expected_row(*host_path) for host_path in host_paths
    )


def test_small_rule_set_avoids_shuffle(spark, model):
    rules_df = create_rules_df(spark, [("block", "a", "")])
    classified_df = judge_urls(table(spark, make_examples(1, 5)), rules_df, model)
    assert (
        "Exchange" not in classified_df._jdf.queryExecution().executedPlan().toString()
    )


def test_classifies_held_out_urls_accurately(spark, model):
    classified_df = judge_urls(
        table(spark, make_examples(1, 400)), create_rules_df(spark), model
    )
    assert classified_df.filter("(verdict = 'block') != (label = 1)").count() <= 4


def test_scores_match_dense_logistic_regression_on_unhashed_ngrams(spark):
    rows = make_examples(2, 16)

    def extract_ngram_features(url):
        host, path = url.removeprefix("https://").split("/", 1)
        for field, text in enumerate([f"#{host}#", f"#/{path}#"]):
            ngrams = {
                text[i : i + n] for n in (3, 4, 5) for i in range(len(text) - n + 1)
            }
            yield from (((field, ngram), len(ngrams) ** -0.5) for ngram in ngrams)

    vectors = [dict(extract_ngram_features(url)) for url, _ in rows]
    vocabulary = sorted(set().union(*vectors))
    # A large constant feature makes the regularisation penalty on the intercept negligible.
    features = np.array(
        [[*(vector.get(ngram, 0) for ngram in vocabulary), 1e3] for vector in vectors]
    )
    weights = fit_logistic(
        features, np.array([label for _, label in rows]), penalty=0.1
    )
    model = fit_urls(table(spark, rows), hash_bits=24)
    classified_df = judge_urls(table(spark, rows), create_rules_df(spark), model)
    scores = dict(classified_df.select("url", "score").collect())
    assert [scores[url] for url, _ in rows] == pytest.approx(
        sigmoid(features @ weights), abs=0.01
    )


def test_rule_overrides_classifier(spark, model):
    rules_df = create_rules_df(
        spark, [("allow", "CASINO.test", None), ("block", "test", "/private")]
    )
    page_urls = [
        "x://casino.test",
        "x://a.casino.test/b",
        "x://mycasino.test",
        "x://ta.test/private",
    ]
    classified_df = judge_urls(
        table(spark, [(url, 0) for url in page_urls]), rules_df, model
    )
    assert set(count_rows(classified_df, "host", "rule", "verdict")) == {
        ("casino.test", "casino.test", "allow"),
        ("a.casino.test", "casino.test", "allow"),
        ("mycasino.test", None, "block"),
        ("ta.test", "test/private", "block"),
    }


def test_returns_one_row_per_edge_case_url(spark, model):
    padded_url = "https://poker.test/" + prose(3, 100_000).replace(" ", "/")
    edge_case_urls = [
        *EDGE_CASE_TEXTS,
        "x",
        "://",
        "x://\U0001f600/İ",
        "x://" + "a." * 100_000,
        padded_url,
    ]
    pages_df = with_colliding_columns(
        table(spark, [(url, 0) for url in edge_case_urls])
    ).withColumn("Host", F.lit(1))
    classified_df = judge_urls(pages_df, create_rules_df(spark), model)
    assert count_rows(classified_df, "url") == Counter((url,) for url in edge_case_urls)
    assert sorted(classified_df.columns) == sorted(
        {"url", "host", "path", "rule", *COLLIDING_COLUMNS}
    )
    rows_by_url = {row.url: row for row in classified_df.collect()}
    assert (
        rows_by_url[None].score
        == rows_by_url["x"].score
        == pytest.approx(sigmoid(model.intercept))
    )
    assert rows_by_url[padded_url].verdict == "block"
    assert judge_urls(pages_df.limit(0), create_rules_df(spark), model).collect() == []


@pytest.mark.parametrize(
    "labelled, score",
    [
        ([], 0),
        ([(None, 1), ("x://a", None), ("x://a", 7)], 0),
        ([("x://a", 0)], 0),
        ([("x://a", 1)], 1),
        ([("x://a", 0), *[("x://a", 1)] * 9], 0.5),
        ([("", 0), ("no address", 1)], 0.5),
    ],
)
def test_uninformative_labels_produce_constant_score(spark, labelled, score):
    model = fit_urls(table(spark, labelled))
    classified_df = judge_urls(
        table(spark, make_examples(1, 3)), create_rules_df(spark), model
    )
    assert count_rows(classified_df, "score") == {(score,): 3}


def test_sample_is_bounded_and_order_independent(spark):
    rows = make_examples(0, 300)
    model, reordered_model = (
        fit_urls(table(spark, examples), sample_size=20)
        for examples in (rows, rows[::-1] * 2)
    )
    assert len(model.buckets) < 20 * 3 * 45 and np.array_equal(
        model.weights, reordered_model.weights
    )


def test_sample_respects_byte_limit_and_is_not_dominated_by_long_urls(spark):
    urls_df = spark.range(900).selectExpr(
        "rpad(id, IF(id % 3 = 0, 20000, 50), '/') AS place"
    )
    sample = urls._sample(urls_df, max_rows=500, max_bytes=10_000)["place"].to_pylist()
    assert Counter(map(len, sample)) == {50: 200}


def test_obfuscated_urls_match_rule_after_normalisation(spark, model):
    expected = {
        "http://good.test@Bad.Test/ads/1": "http://bad.test/ads/1",
        "http://bad.test.:8080/ads/?next=a://b": "http://bad.test/ads/",
        "http://bad.test//%61ds/a+b%2Fc%23": "http://bad.test/ads/a+b%2Fc%23",
        "http://[::1]:80#top": "http://[::1]/",
        "http://bad.test/%61%": "http://bad.test/%61%",
        "bad.test/ads/": "bad.test/ads/",
        None: None,
    }
    raw_df = table(spark, [(url, 0) for url in expected])
    normalised_df = raw_df.select(
        F.col("url").alias("given"), normalise_url(F.col("url")).alias("url")
    )
    assert dict(normalised_df.collect()) == expected
    rules_df = create_rules_df(spark, [("block", "bad.test", "/ads/")])
    assert count_rows(judge_urls(raw_df, rules_df, model), "rule") == {(None,): 7}
    assert count_rows(judge_urls(normalised_df, rules_df, model), "rule") == {
        ("bad.test/ads/",): 3,
        (None,): 4,
    }


def test_normalise_url_resolves_dot_segments_like_a_browser(spark):
    segments = ["ads", ".git", "...", ".", "..", "%2e%2E"]
    segment_sequences = (
        parts for count in range(1, 5) for parts in product(segments, repeat=count)
    )
    paths = [
        f"/{'/'.join(parts)}{suffix}"
        for parts in segment_sequences
        for suffix in ("", "/")
    ]
    paths.append("/x" * 2_000 + "/.." * 2_000 + "/ads/1")
    base_url = "http://bad.test"
    raw_df = table(spark, [(base_url + path, 0) for path in paths])
    actual = dict(raw_df.select("url", normalise_url(F.col("url"))).collect())
    assert actual == {
        base_url + path: urljoin(base_url, unquote(path)) for path in paths
    }
