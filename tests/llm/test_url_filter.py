"""Tests for URL filter rules and the gradient-boosted tree classifier. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from meterlake.llm.boosting import BoostingConfig, fit_trees
from meterlake.llm.queries import URL_RULES, page_url_verdicts
from meterlake.llm.url_filter import (
    UrlRule,
    UrlModel,
    entropy,
    filter_urls,
    fit_url_model,
)
from tests.builders import make_df
from tests.compare import rows_of
from tests.llm.corpus import (
    collect_ordered,
    get_executed_plan,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)

LABELLED_URL_SCHEMA = "url string, blocked int"


@pytest.fixture(scope="module")
def untrained(spark) -> UrlModel:
    return fit_url_model(
        make_labelled_df(spark, [(None, 1), ("http://a.example/", None)])
    )


def make_labelled_df(spark, rows: list[tuple]):
    return make_df(spark, LABELLED_URL_SCHEMA, rows).withColumn(
        "blocked", col("blocked") == 1
    )


def generate_labelled_url(seed: int) -> tuple[str, int]:
    """Return a (url, blocked) pair. Random hex hosts, long query strings and the .invalid TLD are labelled as blocked."""
    rng, (name, page) = random.Random(seed), generate_text(seed, 2).split()
    query_string = "&".join(
        f"{key}=x" for key in generate_text(seed, rng.randint(4, 6)).split()
    )
    return [
        (f"http://{rng.getrandbits(60):x}.example/{page}", 1),
        (f"https://{name}.example/{page}?{query_string}", 1),
        (f"https://{name}.invalid/{page}", 1),
        (f"https://www.{name}.example/{page}/{rng.randint(1, 99)}", 0),
        (f"https://{name}.test/{page}?page=2", 0),
        (f"http://{name}.example/", 0),
    ][seed % 6]


def test_longest_matching_rule_takes_precedence(spark, untrained):
    cases = {
        "HTTP://WWW.Example.NET/en/A?b=/c#d": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/x": ("example.net:80", "/x", None, "allow"),
        "://net/": ("net", "/", "net/", "block"),
        "a://É.example.com/de/\nb://c.org/fr/": (
            "É.example.com",
            "/de/\nb://c.org/fr/",
            "example.com/de/",
            "block",
        ),
        "http://a.org/fr/"
        + "x" * 30_000: ("a.org", "/fr/" + "x" * 30_000, "org/fr/", "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls_df = with_conflicting_columns(
        make_texts_df(spark, [*cases, None]).toDF("doc_id", "url"),
        "host",
        "rule",
        "row",
        "entropy",
    )
    verdicts_df = filter_urls(urls_df, untrained, URL_RULES)
    assert collect_ordered(verdicts_df, "host", "path", "rule", "verdict") == [
        *cases.values(),
        cases[None],
    ]
    assert rows_of(verdicts_df.select("row", "entropy").distinct()) == [
        ("extra", "extra")
    ]
    assert filter_urls(urls_df.limit(0), untrained).isEmpty()


def test_block_rule_overrides_allow_rule_with_same_pattern(spark, untrained):
    rules = [UrlRule("allow", "a.test"), UrlRule("block", "a.test")]
    assert (
        filter_urls(make_labelled_df(spark, [("http://a.test/", 0)]), untrained, rules)
        .first()
        .verdict
        == "block"
    )


def test_entropy_matches_shannon_formula(spark):
    texts = ["", "aaaa", "ab", "https://é.example/\U0001f600?aa=bb"]
    expected = [
        sum(-n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
        for text in texts
    ]
    entropy_df = make_texts_df(spark, texts).withColumn("bits", entropy(col("text")))
    assert collect_ordered(entropy_df, "bits") == pytest.approx(expected)


def test_boosted_stumps_match_reference_newton_steps(spark):
    x = np.repeat([0, 1], 50)
    y = np.repeat([0, 1, 0, 1], [45, 5, 10, 40])
    train_df = make_df(spark, "x bigint, y bigint", list(zip(x, y))).withColumn(
        "y", col("y") == 1
    )
    model = fit_trees(
        train_df, ["x"], "y", BoostingConfig(n_trees=2, depth=1, rate=0.5, min_gain=0)
    )
    margins = np.full(2, math.log(46 / 56))
    for _ in range(2):
        p = 1 / (1 + np.exp(-margins))
        margins += 0.5 * (np.array([5, 40]) - 50 * p) / (50 * p * (1 - p) + 1)
    predictions = rows_of(train_df.select("x", model.probability()).distinct())
    assert [probability for _, probability in predictions] == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_classifies_unseen_urls_without_python_udfs(spark):
    model = fit_url_model(
        make_labelled_df(spark, [generate_labelled_url(seed) for seed in range(900)]),
        BoostingConfig(n_trees=4),
    )
    verdicts_df = filter_urls(
        make_labelled_df(
            spark, [generate_labelled_url(seed) for seed in range(900, 1200)]
        ),
        model,
    )
    assert verdicts_df.where((col("verdict") == "block") != col("blocked")).count() <= 3
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(verdicts_df))


def test_job_blocks_abusive_hosts_with_no_matching_rule(spark, fleet_dir):
    verdicts = page_url_verdicts(spark, fleet_dir).toPandas()
    unmatched = verdicts[verdicts.rule.isna()]
    is_abusive = unmatched.host.str.contains("casino|bets|pills|adult|spam|ads")
    assert (
        is_abusive.any()
        and ((unmatched.verdict == "block") == is_abusive).mean() > 0.97
    )
    assert verdicts.page_id.is_unique
