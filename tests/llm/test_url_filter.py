"""Tests for URL rules and path templates. All URLs and pages are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from tagcrate.llm import queries
from tagcrate.llm.url_filter import TreeSettings, classify_urls, is_likely_spam
from tests.helpers import collect_multiset, collect_rows, make_df
from tests.llm.corpus import random_text, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, bad boolean"


def test_classifies_every_sample_page(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    pages_df = queries.read_table(spark, sample_dir, "pages")
    assert collect_multiset(result_df.select("page_id")) == collect_multiset(
        pages_df.select("page_id")
    )
    assert set(collect_rows(result_df.select("verdict"))) == {("allow",), ("block",)}


def test_parses_host_and_path_and_applies_longest_matching_rule():
    deep_path = "/a" * 5_000
    expected = {
        "https://Shop.EXAMPLE.com/en/1?q=/x": (
            "shop.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/#top": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://other.com?next=/en/": ("other.com", "", None, "allow"),
        "://net/es/a://b/\n": ("net", "/es/a://b/\n", "net/es/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://É.org" + deep_path: ("É.org", deep_path, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_clashing_columns(
        make_df([(None, url, None) for url in expected] * 2, PAGES_SCHEMA)
    )
    classified_df = classify_urls(
        pages_df, queries.URL_RULES, col("bad"), TreeSettings(levels=2)
    )
    assert collect_multiset(
        classified_df.select("host", "path", "rule", "verdict")
    ) == Counter([*expected.values()] * 2)
    assert ("É.org", "/*/*/**") in collect_multiset(
        classified_df.select("host", "template")
    )


def test_templates_generalise_merge_and_classify_unlabelled_pages():
    def make_pages(prefix: str, suffixes: list, is_bad: bool) -> list[tuple]:
        """Build one page row per suffix, labelling every other row."""
        return [
            (n, f"http://{prefix}/{suffix}", is_bad if n % 2 else None)
            for n, suffix in enumerate(suffixes)
        ]

    slugs = [f"{word}-zz" for word in random_text(0, 60).split()]
    numbers = list(range(60))
    rows = [
        *make_pages("a.org/tag", slugs, True),
        *make_pages("a.org/search", [f"x{slug}" for slug in slugs], True),
        *make_pages("a.org/news", numbers, False),
        *make_pages("b.org/tag", [f"{n:032x}" for n in numbers], False),
        *make_pages("c.org/tag", numbers[:2], True),
    ]
    classified_pages = classify_urls(
        make_df(rows, PAGES_SCHEMA), [], col("bad")
    ).collect()
    assert Counter(
        (page.host + page.template, page.verdict) for page in classified_pages
    ) == {
        ("a.org/{search+1}/*", "block"): 120,
        ("a.org/news/{n}", "allow"): 60,
        ("b.org/tag/{id}", "allow"): 60,
        ("c.org/*/*", "allow"): 2,
    }
    host_purity = (60 + 4 * 0.1) / (90 + 4)
    assert max(page.purity for page in classified_pages) == pytest.approx(
        (60 + 4 * host_purity) / (60 + 4)
    )


def test_derives_weak_spam_labels_from_url_and_html():
    expected = {
        ("http://a.org/roads", "<script>{;;;;;;;}</script><p>Plain words.</p>"): False,
        ("http://a.org/", "<p>buy$$$ now!!!</p>"): True,
        ("http://best-Casino.org/", None): True,
        ("http://a.org/", "<p></p>"): None,
        (None, None): None,
    }
    labels_df = make_df(expected, "url string, html string").select(
        is_likely_spam(col("url"), col("html"))
    )
    assert [label for (label,) in collect_rows(labels_df)] == list(expected.values())


def test_empty_input_returns_no_rows():
    assert (
        classify_urls(
            make_df([], PAGES_SCHEMA), queries.URL_RULES, col("bad")
        ).collect()
        == []
    )
