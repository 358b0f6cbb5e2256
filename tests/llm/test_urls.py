"""Tests for URL filtering. All URLs and pages in this file are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from shelfwise.llm import jobs
from shelfwise.llm.url_templates import TemplateTreeSettings
from shelfwise.llm.urls import UrlRule, filter_urls, is_thin_or_repetitive
from shelfwise.sources.workspace import create_local_dataframe
from tests.llm.corpus import CLASHING_COLUMNS, generate_text, rows_equal

PAGES_SCHEMA = "page_id long, url string, is_bad boolean"


def run_url_filter(spark, labelled_urls: list[tuple], **options) -> dict:
    pages_df = create_local_dataframe(
        spark, [(i, *row) for i, row in enumerate(labelled_urls)], PAGES_SCHEMA
    )
    return {
        labelled_urls[row.page_id][0]: row
        for row in filter_urls(pages_df, col("is_bad"), **options).collect()
    }


def test_url_parsing_and_longest_rule_match_on_edge_cases(spark):
    cases = [
        (
            "https://WWW.Example.com/en/a?x=/1#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/1",
            "awww.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("http://net/es/", "net", "/es/", "net/es/", "block"),
        (
            "x://É.example.net/fr/\n?u=http://b/",
            "É.example.net",
            "/fr/\n",
            "net/fr/",
            "block",
        ),
        ("http://example.net#/es/", "example.net", "", None, "allow"),
        (
            "http://example.org/" + "x" * 100_000,
            "example.org",
            "/" + "x" * 100_000,
            None,
            "allow",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(None if i % 5 == 0 else i, *case) for i, case in enumerate(cases)] * 2
    pages_df = create_local_dataframe(
        spark, [(*row[:2], None) for row in rows], PAGES_SCHEMA
    )
    pages_df = pages_df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})
    result_df = filter_urls(pages_df, col("is_bad"), jobs.URL_RULES).drop(
        "template", "purity"
    )
    assert rows_equal(result_df.collect(), [(row[0], *row[2:]) for row in rows])


@pytest.fixture(scope="module")
def site(spark):
    slugs = generate_text(0, 400).lower().replace(".", "").split()
    slugs = sorted({slug for slug in slugs if len(slug) > 5})
    labelled_urls = [
        (f"http://a.test/tag/{slug}", None if i % 2 else True)
        for i, slug in enumerate(slugs[:80])
    ]
    for section in ("news", "sport"):
        labelled_urls += [
            (f"http://a.test/{section}/{i}.html", i == 0) for i in range(40)
        ]
    labelled_urls += [(f"http://b.test/tag/{slug}", False) for slug in slugs[:30]]
    labelled_urls += [(f"http://a.test/draft/{i}", None) for i in range(30)]
    labelled_urls += [
        (f"http://c.test/{i:08x}-aaaa-bbbb-cccc-0123456789ab", True) for i in range(5)
    ]
    labelled_urls += [
        ("http://a.test/", None),
        ("http://a.test/about", False),
        ("http://d.test/1/2/3/4", True),
    ]
    return (
        run_url_filter(spark, labelled_urls, tree=TemplateTreeSettings(full_depth=2)),
        slugs,
    )


def test_mostly_bad_template_blocks_unlabelled_pages_on_same_host_only(site):
    rows, slugs = site
    blocked_urls = {url for url, row in rows.items() if row.verdict == "block"}
    assert blocked_urls == {f"http://a.test/tag/{slug}" for slug in slugs[:80]}
    assert {row.template for url, row in rows.items() if "/tag/" in url} == {"/tag/*"}


def test_only_similar_branches_are_merged(site):
    rows, _ = site
    expected = {
        "a.test/news/1.html": "/{news..sport}/<n>.html",
        "a.test/sport/0.html": "/{news..sport}/<n>.html",
        "a.test/draft/7": "/draft/<n>",
        "a.test/about": "/*",
        "a.test/": "/",
        "d.test/1/2/3/4": "/*/*/**",
    }
    assert {url: rows[f"http://{url}"].template for url in expected} == expected


def test_small_sample_purity_is_smoothed_towards_global_prior(site):
    row = site[0]["http://c.test/00000001-aaaa-bbbb-cccc-0123456789ab"]
    assert (row.template, row.verdict) == ("/<id>", "allow")
    assert row.purity == pytest.approx((5 + 4 * 48 / 157) / (5 + 4))


def test_bad_branch_is_separated_from_siblings_at_any_depth(spark):
    branches = {"spam": True, "docs": False, "help": False}
    labelled_urls = [
        (f"http://a.test/a/b/c/d/e/f/g/{name}/{i}", is_bad)
        for name, is_bad in branches.items()
        for i in range(20)
    ]
    rows = run_url_filter(
        spark, [*labelled_urls, ("http://a.test/a/b/c/d/e/f/g/spam/77", None)]
    )
    assert all((row.verdict == "block") == ("spam" in url) for url, row in rows.items())
    assert (
        rows["http://a.test/a/b/c/d/e/f/g/spam/77"].template == "/a/b/c/d/e/f/g/spam/**"
    )


def reference_url_templates(pages: list[tuple], prefix: str = "") -> dict[str, str]:
    """Recursively map one host's (url, remaining segments, label) rows to templates, using the default tree settings."""
    templates = {url: prefix or "/" for url, segments, _ in pages if not segments}
    segment_counts = Counter(segments[0] for _, segments, _ in pages if segments)
    branches = defaultdict(list)
    for url, segments, is_bad in (page for page in pages if page[1]):
        branches[segments[0] if segment_counts[segments[0]] >= 5 else "*"].append(
            (url, segments[1:], is_bad)
        )
    labels = {
        name: [is_bad for *_, is_bad in branch_pages if is_bad is not None]
        for name, branch_pages in branches.items()
    }
    bad_rates = {
        name: sum(branch_labels) / len(branch_labels)
        for name, branch_labels in labels.items()
        if len(branch_labels) >= 5
    }
    bands = {
        name: 2 * math.asin(math.sqrt(rate)) // 0.8 for name, rate in bad_rates.items()
    }
    merged = defaultdict(list)
    for name, branch_pages in branches.items():
        same_band = [other for other in bands if bands[other] == bands.get(name)]
        if len(same_band) > 1:
            pooled_rate = sum(sum(labels[other]) for other in same_band) / sum(
                len(labels[other]) for other in same_band
            )
            if abs(bad_rates[name] - pooled_rate) <= 3 * math.sqrt(
                pooled_rate * (1 - pooled_rate) / len(labels[name])
            ):
                name = f"{{{min(same_band)}..{max(same_band)}}}"
        merged[name] += branch_pages
    for name, branch_pages in merged.items():
        templates |= reference_url_templates(branch_pages, f"{prefix}/{name}")
    return templates


def test_random_site_templates_and_verdicts_match_reference(spark):
    rng, pages = random.Random(0), []
    for i in range(900):
        segments = rng.choices("uvwxyz", [9, 9, 9, 3, 1, 1], k=rng.randrange(4))
        is_bad = rng.random() < (0.95 if "v" in segments[:2] else 0.2)
        pages.append(
            (
                f"http://a.test/{'/'.join(segments)}?{i}",
                segments,
                rng.choice([is_bad, is_bad, None]),
            )
        )
    templates = reference_url_templates(pages)
    labelled_urls = [(url, is_bad) for url, _, is_bad in pages if is_bad is not None]
    prior = sum(is_bad for _, is_bad in labelled_urls) / len(labelled_urls)
    rows = run_url_filter(spark, [page[::2] for page in pages])
    for url, template in templates.items():
        template_labels = [
            is_bad
            for other_url, is_bad in labelled_urls
            if templates[other_url] == template
        ]
        should_block = (
            len(template_labels) >= 5
            and (sum(template_labels) + 4 * prior) / (len(template_labels) + 4) >= 0.8
        )
        assert (rows[url].template, rows[url].verdict == "block") == (
            template,
            should_block,
        )
    assert {row.verdict for row in rows.values()} == {"allow", "block"}


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("block", "test", "/ab"), UrlRule("allow", "a.test", "/")]
    assert [
        row.rule
        for row in run_url_filter(
            spark, [("http://a.test/ab", None)], rules=rules
        ).values()
    ] == ["test/ab"]


def test_pages_are_labelled_by_visible_text(spark):
    expected = {
        f"<html><p>{generate_text(0, 40)}</p>": False,
        f"<script>var a = '</p>'; {generate_text(0, 40)}</script><!-- {generate_text(1, 40)} --><p>Hello": True,
        "<p>" + "buy now " * 50: True,
        "<" * 100_000: True,
        "": True,
        None: None,
    }
    pages_df = create_local_dataframe(
        spark, [(html,) for html in expected], "html string"
    )
    assert (
        dict(pages_df.select("html", is_thin_or_repetitive(col("html"))).collect())
        == expected
    )


def test_empty_table(spark):
    assert run_url_filter(spark, []) == {}


def test_every_sample_page_gets_a_verdict(spark, sample_dir):
    rows = jobs.url_verdicts(spark, sample_dir("sf0.01")).collect()
    assert (
        len(rows) == spark.read.parquet(f"{sample_dir('sf0.01')}/pages.parquet").count()
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in jobs.URL_RULES}
    assert all(row.verdict == verdict_by_rule.get(row.rule, "allow") for row in rows)
