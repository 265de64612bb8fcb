"""Tests for host reputation scoring. All hosts and labels are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelmill.llm import host_reputation, queries, queries_sql
from modelmill.llm.addresses import extract_domain_parts
from modelmill.llm.host_reputation import UrlRule, classify_urls
from modelmill.sources.frames import literal_frame
from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, collect_sorted


def evaluate_urls(spark, urls, host_stats=(), rules=()):
    """Classify ``urls`` and return sorted rows. ``host_stats`` holds (host, labelled page count, bad page count)."""
    labels = [
        (f"http://{host}/", page < num_bad)
        for host, num_pages, num_bad in host_stats
        for page in range(num_pages)
    ]
    labels = literal_frame(
        spark,
        [*labels, (None, True), ("http://a.com/", None)],
        "url string, bad boolean",
    )
    pages_df = literal_frame(spark, enumerate(urls), "page_id long, url string")
    return sorted(
        classify_urls(
            add_conflicting_columns(pages_df), add_conflicting_columns(labels), rules
        ).collect()
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.com/en/A?x=/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "x://a.example.com/en/://b": (
            "a.example.com",
            "/en/://b",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://É.net/es/\n#": ("É.net", "/es/\n", "net/es/", "block"),
        "http://a.com?/en/": ("a.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://net/fr/"
        + "a/" * 100_000: ("net", "/fr/" + "a/" * 100_000, "net/fr/", "block"),
    }
    assert [
        row[1:5] for row in evaluate_urls(spark, cases, rules=queries.URL_RULES)
    ] == list(cases.values())


def test_block_rule_wins_ties_and_duplicate_urls_are_preserved(spark):
    rows = evaluate_urls(
        spark,
        ["http://a.com/"] * 2,
        rules=[UrlRule("allow", "a.com"), UrlRule("block", "a.com")],
    )
    assert [row.verdict for row in rows] == ["block"] * 2
    assert evaluate_urls(spark, []) == []
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("deny", "a.com")


def test_rule_host_is_case_insensitive_and_path_is_case_sensitive(spark):
    rows = evaluate_urls(
        spark,
        ["http://www.a.com/Ads", "http://a.com/ads"],
        rules=[UrlRule("block", "A.Com", "/Ads")],
    )
    assert [row.verdict for row in rows] == ["block", "allow"]


def test_host_estimates_shrink_towards_domain_and_suffix_priors(at_scale):
    host_stats = [(f"h{n}.good{n % 8}.com", 30, n % 4) for n in range(40)] + [
        ("unlucky.good1.com", 1, 1)
    ]
    host_stats += [(f"h{n}.farm.com", 30, 29) for n in range(8)] + [
        ("huge.good2.com", 3000, 3000)
    ]
    host_stats += [(f"www.site{n}.zz", 10, 10) for n in range(30)]
    hosts = [
        "h0.good0.com",
        "unlucky.good1.com",
        "new.good2.com",
        "new.com",
        "huge.good2.com",
        "h0.farm.com",
    ]
    *rows, bad_domain_row, bad_suffix_row = evaluate_urls(
        at_scale,
        [f"http://{host}/" for host in [*hosts, "new.farm.com", "new.zz"]],
        host_stats,
    )
    assert [row.verdict for row in rows] == ["allow"] * 4 + ["block"] * 2
    assert (
        rows[2].bad_share < 0.3
        and min(bad_domain_row.bad_share, bad_suffix_row.bad_share) > 0.8
    )


def test_shrinkage_reduces_error_and_lower_bound_has_expected_coverage(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 5, 400)
    bad_counts = rng.binomial(8, true_rates)
    host_stats = [
        (f"h{n}.site.com", 8, int(count)) for n, count in enumerate(bad_counts)
    ]
    rows = evaluate_urls(
        spark, [f"http://{host}/" for host, *_ in host_stats], host_stats
    )
    estimates, lower_bounds = np.array(
        [(row.bad_share, row.bad_share_bound) for row in rows]
    ).T
    assert np.mean((estimates - true_rates) ** 2) < 0.65 * np.mean(
        (bad_counts / 8 - true_rates) ** 2
    )
    assert 0.9 < np.mean(lower_bounds < true_rates) < 0.99


def test_wilson_lower_bound_approximates_beta_quantile(spark):
    lower_bound = (
        spark.range(1)
        .select(host_reputation._wilson_lower_bound(F.lit(0.75), F.lit(20.0), 0.95))
        .first()[0]
    )
    assert lower_bound == pytest.approx(
        np.quantile(np.random.default_rng(0).beta(15, 5, 100_000), 0.05), abs=0.015
    )


def test_extracts_registered_domain_and_suffix(spark):
    cases = {
        "a.b.example.com": ("example.com", "com"),
        "me@shop.example.co.uk.:8080": ("example.co.uk", "co.uk"),
        "x.blog.pages.test": ("blog.pages.test", "pages.test"),
        "10.0.0.1:80": ("10.0.0.1", ""),
    }
    domain_cols = extract_domain_parts(F.col("host"), ["pages.test"]).values()
    result_df = literal_frame(spark, [(host,) for host in cases], "host string").select(
        "host", *domain_cols
    )
    assert {host: tuple(parts) for host, *parts in collect_sorted(result_df)} == cases


def test_query_matches_reference_sql(spark, corpus, corpus_sql):
    result_df = queries.url_filter(spark, corpus)
    assert {row.verdict for row in result_df.filter("rule is null").collect()} == {
        "allow"
    }
    rule_verdicts_df = result_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule is null, null, verdict) as verdict"
    )
    assert_same_rows(
        rule_verdicts_df.toArrow(), corpus_sql(queries_sql.MATCHING_URL_RULES)
    )
