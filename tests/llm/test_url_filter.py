"""Tests for URL rules and path templates. All URLs and pages are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitwall.llm.queries import URL_RULES
from pitwall.llm.url_filter import Rule, fit_templates, classify_urls, is_low_quality
from tests.llm.corpora import assert_columns_preserved, with_conflicting_columns
from tests.support import assert_same_rows, make_df, to_sorted_tuples

SCHEMA = "url string, bad boolean"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("http://a.com/x", "a.com", "/x", "com/", "allow"),
        (
            "http://M.Example.COM/en/1?q=/#f",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://net/es/\n1#x", "net", "/es/\n1", "net/es/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("http://a.com?u=http://b.net/fr/", "a.com", "", None, "allow"),
        ("://É.org" + "/a" * 5000, "É.org", "/a" * 5000, None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    urls_df = with_conflicting_columns(
        make_df(spark, SCHEMA, [case[:1] for case in cases])
    )
    classified_rows = classify_urls(
        urls_df, fit_templates(urls_df, F.col("bad")), URL_RULES
    ).collect()
    actual = [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in classified_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(cases)
    assert_columns_preserved(classified_rows, replaced=["host"])


def test_similar_branches_merge_and_low_quality_templates_block_unseen_urls(spark):
    names = [first + second for first in "ghijklmn" for second in "opqrs"]
    train_rows = [(f"http://site.org/user/{name}/ads/7.html", True) for name in names]
    train_rows += [
        (f"http://site.org/user/{name}/posts/{n}", False)
        for name in names
        for n in "12"
    ]
    train_rows += [(f"http://site.org/tag/{name}", True) for name in names]
    train_rows += [
        ("http://once.org/a", True),
        *[("http://unlabelled.org/a", None)] * 30,
    ]
    tree = fit_templates(make_df(spark, SCHEMA, train_rows), F.col("bad"))
    expected = {
        "http://site.org/user/newcomer/ads/123.html": ("/user/{*}/ads/{*}", "block"),
        "http://site.org/user/newcomer/posts/9/more": ("/user/{*}/posts/{*}", "allow"),
        "http://site.org/tag/unseen": ("/tag/{*}", "block"),
        "http://site.org/about": ("", "allow"),
        "http://once.org/a": ("/{*}", "allow"),
        "http://unlabelled.org/a": ("/{*}", "allow"),
        "http://unknown.org/tag/x": (None, "allow"),
    }
    classified_rows = classify_urls(
        make_df(spark, SCHEMA, [(url,) for url in expected]), tree
    ).collect()
    assert {row.url: (row.template, row.verdict) for row in classified_rows} == expected
    purity_by_host = {row.host: row.purity for row in classified_rows}
    assert purity_by_host["once.org"] == pytest.approx((1 + 4 * 81 / 161) / (1 + 4))


def test_distinguishes_branches_at_deep_path_segments(spark):
    base_url = "http://site.org/a/b/c/d/e/f/g"
    train_rows = [(f"{base_url}/ads/{n}", True) for n in range(20)]
    train_rows += [(f"{base_url}/posts/{n}", False) for n in range(20)]
    tree = fit_templates(make_df(spark, SCHEMA, train_rows), F.col("bad"))
    expected = {
        f"{base_url}/ads/99": ("/{*}" * 7 + "/ads/{*}", "block"),
        f"{base_url}/posts/99": ("/{*}" * 7 + "/posts/{*}", "allow"),
    }
    classified_rows = classify_urls(
        make_df(spark, SCHEMA, [(url,) for url in expected]), tree
    ).collect()
    assert {row.url: (row.template, row.verdict) for row in classified_rows} == expected


def test_unsplittable_long_paths_do_not_increase_tree_depth(spark):
    long_path = "/a" * 5000
    train_rows = [(f"http://one-shape.org{long_path}", n % 2 == 0) for n in range(10)]
    train_rows += [
        (f"http://one-label.org{long_path}/{suffix}", True) for suffix in "uvwxyz"
    ]
    train_rows += [
        (f"http://small.org{long_path}/{suffix}", suffix == "x") for suffix in "xy"
    ]
    assert fit_templates(make_df(spark, SCHEMA, train_rows), F.col("bad")).depth == 1


def reference_templates(pages, prior, template="", depth=0, can_split=True):
    """Recursively yield (segments, template, purity) for each of a host's (segments, is_bad) pages."""

    def count_labels(subset):
        return sum(is_bad for _, is_bad in subset), len(subset)

    def smoothed_rate(n_bad, n_labelled):
        return (n_bad + 4 * prior) / (n_labelled + 4)

    deeper_pages = [page for page in pages if can_split and page[0][depth:]]
    branches = defaultdict(list)
    for page in pages:
        if page in deeper_pages:
            branches[page[0][depth]].append(page)
        else:
            yield page[0], template, smoothed_rate(*count_labels(pages))
    total_bad, total = count_labels(deeper_pages)
    wildcard_pages = []
    buckets = defaultdict(list)
    groups = []
    for branch in branches.values():
        (n_bad, n), bad_rate = count_labels(branch), total_bad / total
        variance = n * bad_rate * (1 - bad_rate) * (1 - n / total)
        is_significant = (
            n >= 5 and variance > 0 and (n_bad - n * bad_rate) ** 2 >= 9 * variance
        )
        (
            buckets[n_bad > n * bad_rate, 20 * n_bad // n]
            if is_significant
            else wildcard_pages
        ).extend(branch)
    for prev_key, key in zip([None, *sorted(buckets)], sorted(buckets)):
        if prev_key and prev_key[0] == key[0]:
            (a, n), (b, m) = count_labels(buckets[prev_key]), count_labels(buckets[key])
            if (a / n - b / m) ** 2 < 9 * (a + b) * (n + m - a - b) / (n + m) / n / m:
                groups[-1] += buckets[key]
                continue
        groups.append(list(buckets[key]))
    for child in filter(None, [wildcard_pages, *groups]):
        first, *rest = sorted({segments[depth] for segments, _ in child})
        pattern = (
            "{*}" if child is wildcard_pages else f"{{{first},...}}" if rest else first
        )
        child_prior = smoothed_rate(
            *(
                n_all - n_child
                for n_all, n_child in zip(count_labels(pages), count_labels(child))
            )
        )
        child_can_split = (
            0 < total_bad < total >= 5
            and len({segments for segments, _ in deeper_pages}) > 1
        )
        yield from reference_templates(
            child, child_prior, f"{template}/{pattern}", depth + 1, child_can_split
        )


def test_templates_and_purities_match_reference(spark):
    rng, hosts = random.Random(3), {}
    segment_risks = {
        "ads": 1,
        "promo": 0.95,
        "spon": 1,
        "mixed": 0.7,
        "news": 0,
        "blog": 0.05,
        "x": 0.4,
    }
    for host, size in (("large", 1500), ("middling", 150), ("small", 4)):
        paths = [
            tuple(rng.choices([*segment_risks], k=rng.randrange(4)))
            for _ in range(size)
        ]
        hosts[host] = [
            (path, rng.random() < sum(map(segment_risks.get, path[:2])) / 1.5)
            for path in paths
        ]
    rows = [
        (f"x://{host}/{'/'.join(path)}", is_bad)
        for host in hosts
        for path, is_bad in hosts[host]
    ]
    global_bad_rate = sum(is_bad for _, is_bad in rows) / len(rows)
    expected = [
        (f"x://{host}/{'/'.join(segments)}", template, purity)
        for host, pages in hosts.items()
        for segments, template, purity in reference_templates(pages, global_bad_rate)
    ]
    urls_df = make_df(spark, SCHEMA, rows)
    classified_df = classify_urls(urls_df, fit_templates(urls_df, F.col("bad")))
    assert_same_rows(
        classified_df.select("url", "template", "purity").collect(), expected
    )
    assert any(template.startswith("/{ads,...}/") for _, template, _ in expected)


def test_other_host_paths_do_not_affect_results_and_first_rule_wins_ties(spark):
    target_rows = [
        ("http://t.org/a", False),
        *[(f"http://t.org/a/b/{suffix}", True) for suffix in "xyz"],
    ]
    rules = [Rule("block", "t.org", "/a/b/x"), Rule("allow", "t.org", "/a/b/x")]
    results = []
    for prefix in ("", "/p/q/r/s"):
        other_rows = [
            (f"http://u.org{prefix}/{'vw'[n % 2] if prefix else ''}", n < 5)
            for n in range(10)
        ]
        tree = fit_templates(
            make_df(spark, SCHEMA, target_rows + other_rows), F.col("bad")
        )
        classified_df = classify_urls(make_df(spark, SCHEMA, target_rows), tree, rules)
        results.append(
            to_sorted_tuples(
                classified_df.select("url", "verdict", "template", "purity").collect()
            )
        )
    assert results[0] == results[1]
    assert [verdict for _, verdict, *_ in results[0]] == [
        "allow",
        "block",
        "allow",
        "allow",
    ]


def test_empty_input_returns_no_rows(spark):
    urls_df = make_df(spark, SCHEMA, [])
    assert (
        classify_urls(urls_df, fit_templates(urls_df, F.col("bad")), URL_RULES).count()
        == 0
    )


def test_pages_are_labelled_by_visible_text(spark):
    expected = {
        "<p>A quiet walk along the roads.</p><script>casino('</p>')</script>": False,
        "<p class='ads'>Best CASINO in town</p>": True,
        "<p>buy$$$ now!!!</p>": True,
        "": False,
        None: None,
    }
    html_df = make_df(spark, "html string", [(page,) for page in expected])
    assert dict(html_df.select("html", is_low_quality("html")).collect()) == expected
