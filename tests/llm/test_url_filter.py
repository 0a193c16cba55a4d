"""Test URL rules against hand-computed cases and the classifier on held-out URLs. All URLs are synthetic."""

import random

import numpy as np
import pytest

from curbsight.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    classify_urls,
    train_url_model,
)
from tests.llm.corpus import get_physical_plan, generate_text, add_clashing_columns
from tests.support import make_df, rows

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(ALLOW, "a.org", "/"),
    UrlRule(BLOCK, "org", "/x/"),
]


def generate_labelled_urls(seeds):
    for seed in seeds:
        rng = random.Random(seed)
        name, topic = generate_text(seed, 2).lower()[:-1].split()
        host, path = (
            rng.choice([(f"{name}-casino", topic), (name, f"{topic}-pills")])
            if seed % 2
            else (name, topic)
        )
        yield f"https://{host}.test/{path}/{rng.randrange(999)}", bool(seed % 2)


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    cases = [
        (
            "https://EXAMPLE.com/en/a?x=/b#c",
            "example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        (
            "https://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("https://example.com?next=/en/", "example.com", "", None, BLOCK),
        ("https://example.com:80/en/", "example.com:80", "/en/", None, BLOCK),
        ("x://a.org/x/", "a.org", "/x/", "a.org/", ALLOW),
        ("a/b?://É.COM/\nhttp://c/", "É.com", "/\nhttp://c/", "com/", ALLOW),
        (f"http://com/{'😀x' * 100_000}", "com", f"/{'😀x' * 100_000}", "com/", ALLOW),
        ("example.com/en/", "", "", None, BLOCK),
        ("", "", "", None, BLOCK),
        *[(None, "", "", None, BLOCK)] * 2,
    ]
    pages_df = add_clashing_columns(
        make_df(
            spark, "n int, url string", [(n, case[0]) for n, case in enumerate(cases)]
        )
    )
    classified_df = classify_urls(
        pages_df.repartition(2), UrlModel([0.0, 0.0, 3.0]), RULES
    )
    assert [
        row[1:]
        for row in rows(classified_df, "n", "url", "host", "path", "rule", "verdict")
    ] == cases
    assert "Python" not in get_physical_plan(classified_df)


def test_model_learns_keywords_in_hosts_and_paths(spark):
    model = train_url_model(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*generate_labelled_urls(range(300)), (None, False), ("x", None)],
        ),
        4096,
        steps=12,
    )
    classified_df = classify_urls(
        make_df(spark, LABELLED_SCHEMA, generate_labelled_urls(range(1000, 1200))),
        model,
    )
    assert (
        sum(
            blocked == (verdict == BLOCK)
            for blocked, verdict in rows(classified_df, "blocked", "verdict")
        )
        >= 196
    )


def reference_url_ngrams(url):
    host, _, path = url.removeprefix("https://").partition("/")
    parts = {"host": f".{host}.", "path": f"/{path}"}
    ngrams = (
        (part, text[start : start + n])
        for part, text in parts.items()
        for n in (3, 4, 5)
        for start in range(len(text))
    )
    return {(part, ngram) for part, ngram in ngrams if len(ngram) >= 3}


def test_training_converges_to_newton_method_weights(spark):
    examples = [
        *generate_labelled_urls(range(40)),
        *[("https://twice.test/", True)] * 2,
        ("https://twice.test/", False),
    ]
    n_buckets = 512
    ngrams_df = make_df(
        spark,
        "part string, gram string",
        set().union(*(reference_url_ngrams(url) for url, _ in examples)),
    )
    bucket_by_ngram = {
        row[:2]: row[2] % n_buckets
        for row in rows(ngrams_df.selectExpr("*", "hash(part, gram)"))
    }
    features = np.zeros((len(examples), n_buckets + 1))
    labels = np.array([blocked for _, blocked in examples])
    for row, (url, _) in zip(features, examples):
        row[
            [
                *(bucket_by_ngram[ngram] for ngram in reference_url_ngrams(url)),
                n_buckets,
            ]
        ] = 1
    weights = np.zeros(n_buckets + 1)
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + 5 * np.eye(n_buckets + 1)
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + 5 * weights
        )

    model = train_url_model(
        make_df(spark, LABELLED_SCHEMA, examples), n_buckets, penalty=5, tolerance=0.003
    )
    assert np.linalg.norm(model.weights - weights) < 0.03 * np.linalg.norm(weights)
    probability_by_url = dict(
        rows(
            classify_urls(make_df(spark, LABELLED_SCHEMA, examples), model),
            "url",
            "block_probability",
        )
    )
    assert [probability_by_url[url] for url, _ in examples] == pytest.approx(
        1 / (1 + np.exp(-features @ model.weights)), abs=1e-5
    )


def test_conflicting_labels_are_weighted_by_frequency(spark):
    mostly_blocked_url = "http://aaaa.test/"
    mostly_allowed_url = "http://zzzz.invalid/"
    examples = [
        *[(mostly_blocked_url, True), (mostly_allowed_url, False)] * 30,
        *[(mostly_blocked_url, False), (mostly_allowed_url, True)] * 10,
    ]
    model = train_url_model(make_df(spark, "url string, blocked boolean", examples))
    classified_df = classify_urls(
        make_df(spark, "url string", [(mostly_blocked_url,), (mostly_allowed_url,)]),
        model,
    )
    probability_by_url = dict(rows(classified_df, "url", "block_probability"))
    assert probability_by_url == pytest.approx(
        {mostly_blocked_url: 0.75, mostly_allowed_url: 0.25}, abs=0.02
    )


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    untrained_model = train_url_model(make_df(spark, LABELLED_SCHEMA, []), 16, steps=2)
    assert classify_urls(make_df(spark, LABELLED_SCHEMA, []), untrained_model).isEmpty()
    assert rows(
        classify_urls(
            make_df(spark, LABELLED_SCHEMA, generate_labelled_urls([1])),
            untrained_model,
        ),
        "rule",
        "verdict",
    ) == [(None, ALLOW)]
    with pytest.raises(ValueError):
        UrlRule("maybe", "com")
