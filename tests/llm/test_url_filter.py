"""All hosts and pages here are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.queries import URL_RULES
from starmart.llm.url_filter import (
    UrlFilterPolicy,
    compute_host_reputation,
    classify_urls,
    is_likely_spam,
)
from tests.frames import make_df
from tests.llm.texts import with_clashing_columns


def run_url_filter(spark, labeled_urls, policy=UrlFilterPolicy()):
    rows = [
        (page_id, url, is_bad) for page_id, (url, is_bad) in enumerate(labeled_urls)
    ]
    pages_df = with_clashing_columns(
        make_df(spark, rows, "page_id long, url string, bad boolean")
    )
    return classify_urls(pages_df, F.col("bad"), policy).orderBy("page_id").collect()


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/?/en/#y": (
            "a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=http://b.com/de/": ("example.org", "", None, "allow"),
        "x://com/de/\nb": ("com", "/de/\nb", "com/de/", "block"),
        "http://É.telecom/de/": ("É.telecom", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = run_url_filter(
        spark, [(url, None) for url in cases], UrlFilterPolicy(URL_RULES)
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        cases.values()
    )


def test_reputation_is_inherited_by_subdomains_and_overridden_by_rules(spark):
    history = [(f"http://h{n % 6}.good{n % 5}.co.uk/", n % 50 == 0) for n in range(600)]
    history += [(f"http://h{n % 4}.bad.co.uk/", n % 10 > 0) for n in range(80)]
    history += [("http://rotten.good0.co.uk/", True)] * 40 + [
        ("http://bad.com/", True)
    ] * 40
    cases = [
        ("http://new.bad.co.uk/", None, "block"),
        ("http://new.good1.co.uk/", None, "allow"),
        ("http://unlucky.good2.co.uk/", True, "allow"),
        ("http://me@rotten.good0.co.uk.:8080/", None, "block"),
        ("http://h1.good0.co.uk/", None, "allow"),
        ("http://bad.com/en/", None, "block"),
        ("http://bad.com/fr/", None, "allow"),
    ]
    rows = run_url_filter(
        spark, [case[:2] for case in cases] + history, UrlFilterPolicy(URL_RULES)
    )
    assert [row.verdict for row in rows[: len(cases)]] == [case[2] for case in cases]
    assert rows[0].domain == "bad.co.uk"


def test_shrinkage_reduces_error_and_lower_bound_has_expected_coverage(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    rates = rng.beta(3, 9, 600)
    outcomes = rng.random((600, 12)) < rates[:, None]
    rows = [
        (f"h{n}.example.com", bool(bad))
        for n, labels in enumerate(outcomes)
        for bad in labels
    ]
    scores = compute_host_reputation(
        make_df(spark, rows, "site string, is_bad boolean")
    ).collect()
    scores.sort(key=lambda row: int(row.site[1:].partition(".")[0]))

    means, lower_bounds = np.array(
        [(row.bad_rate, row.bad_rate_bound) for row in scores]
    ).T
    assert means == pytest.approx((3 + outcomes.sum(axis=1)) / 24, abs=0.05)
    assert np.mean((means - rates) ** 2) < 0.6 * np.mean(
        (outcomes.mean(axis=1) - rates) ** 2
    )
    assert 0.9 < np.mean(lower_bounds < rates) < 0.99


def test_weak_labels_use_only_visible_text(spark):
    cases = {
        "<script>casino($$$###)</script><p class='poker'>Plain sentences &amp; others.</p>": False,
        "<p>Visit the CASINO tonight</p>": True,
        "<p>a$$$ b### c%%%</p>": True,
        "<p> </p>": None,
        None: None,
    }
    labels_df = make_df(spark, zip(cases), "html string").select(is_likely_spam("html"))
    assert [label for (label,) in labels_df.collect()] == list(cases.values())
