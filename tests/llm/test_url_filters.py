"""All URLs in these tests are synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from fleetposture.llm.queries import URL_RULES
from fleetposture.llm.url_rules import with_matching_rule
from fleetposture.llm.url_templates import (
    TemplateSettings,
    classify_urls,
    infer_path_templates,
)
from fleetposture.operators.frames import create_literal_df
from tests.llm.corpora import collect_by_id, table


def test_longest_matching_rule_wins_without_python_udfs(spark, written_plans):
    expected = {
        "http://a.com/x?y=/z": ("a.com", "/x", "com/", "allow"),
        "https://M.Example.COM/en/1#top": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
        "http://É.net/es": ("É.net", "/es", None, "allow"),
        "http://a.com?next=http://b.net/es/": ("a.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://a.org" + "/deep" * 5_000: ("a.org", "/deep" * 5_000, None, "allow"),
        f"http://{'a.' * 200_000}com/{'a-' * 200_000}": (
            f"{'a.' * 200_000}com",
            f"/{'a-' * 200_000}",
            "com/",
            "allow",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = table(
        spark,
        [*enumerate(expected), (None, None), (None, None)],
        page_id="int64",
        url="string",
    )
    rules = create_literal_df(spark, [*URL_RULES, *URL_RULES])
    classified = classify_urls(
        pages.withColumns({"host": lit(0), "rule": lit(0)}), rules
    )
    actual = collect_by_id(classified.where("page_id IS NOT NULL"), "page_id")
    assert [actual[key][1:5] for key in range(len(expected))] == list(expected.values())
    assert classified.count() == len(expected) + 2
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_templates_propagate_labels_to_unlabelled_urls(spark):
    names = [f"name-{letter}" for letter in "abcdefghijkl"]
    labelled = [
        (f"a.org/user/{name}/{page}", page == "ads")
        for name in names
        for page in ("ads", "cv")
    ]
    labelled += [
        (f"a.org/{topic}/{n}", False) for topic in ("news", "sport") for n in range(20)
    ]
    labelled += [
        (f"b.org/{topic}/{n}.html", True)
        for topic in ("red", "green", "blue")
        for n in range(3)
    ]
    labelled += [("c.org/once/1", True)]
    expected = {
        "a.org/user/newcomer/ads": ("/user/*/ads", "block"),
        "a.org/user/newcomer/cv": ("/user/*/cv", "allow"),
        "b.org/red/99.html": ("/*/{n}.html", "block"),
        "b.org/about/1.html": ("/about/{n}.html", "block"),
        "c.org/once/2": ("/once/{n}", "allow"),
        "d.org/user/0b7e31f2-9c4d-4e11/ads": ("/user/{id}/ads", "allow"),
    }
    rows = [
        (key, f"http://{url}", bad)
        for key, (url, bad) in enumerate([*dict.fromkeys(expected).items(), *labelled])
    ]
    pages = table(spark, rows, page_id="int64", url="string", reported="bool")
    empty_rules = table(spark, [], host="string", path="string", verdict="string")
    actual = collect_by_id(
        classify_urls(pages, empty_rules, is_bad=col("reported")), "page_id"
    )
    assert [
        (actual[key].template, actual[key].verdict) for key in range(len(expected))
    ] == list(expected.values())
    ads_purity = (12 + 2 * (2 * (1 / 42) / 14)) / 14
    assert [actual[key].purity for key in (0, 2, 3, 4)] == pytest.approx(
        [ads_purity, 10 / 11, 10 / 11, 2 / 3]
    )


def test_infers_wildcard_at_any_depth_in_one_iteration_per_branch_point(
    spark, written_plans
):
    prefix = "/deep" * 2_000
    labelled = [
        (f"{prefix}/{name}/{page}", page == "ads")
        for name in "abcdefghijkl"
        for page in ("ads", "cv")
    ]
    unlabelled = [
        (f"{prefix}/newcomer/ads", None),
        *(("/deep" * depth, None) for depth in range(1, 300)),
    ]
    urls = table(
        spark, labelled + unlabelled, shape="string", is_bad="bool"
    ).withColumn("host", lit("a.org"))
    actual = collect_by_id(infer_path_templates(urls), "shape")
    newcomer = actual[f"{prefix}/newcomer/ads"]
    assert (newcomer.template, newcomer.n_bad, len(actual)) == (
        f"{prefix}/*/ads",
        12,
        len(labelled + unlabelled),
    )
    assert actual["/deep" * 299].template == "/deep" * 299
    assert len(written_plans) < 10


def test_unfetched_pages_inherit_verdict_from_fetched_pages_with_same_template(spark):
    thin_html = (
        "<nav>"
        + "word " * 99
        + "</nav><p>Nothing here.</p>"
        + '<a href="/">link</a> ' * 99
    )
    bodies = {"tag": thin_html, "story": "<p>" + "word " * 50, "note": "word " * 20}
    rows = [
        (n, f"http://{host}.org/{section}/{n}", body if n else None)
        for host in "ab"
        for section, body in bodies.items()
        for n in range(20)
    ]
    pages = table(spark, rows, page_id="int64", url="string", html="string")
    classified = classify_urls(pages, create_literal_df(spark, URL_RULES))
    assert set(
        classified.where("page_id = 0").select("template", "verdict").collect()
    ) == {("/tag/{n}", "block"), ("/story/{n}", "allow"), ("/note/{n}", "allow")}


def test_many_rules_per_domain_avoid_collect_list_and_ties_resolve_to_block(
    spark, written_plans
):
    rules = spark.range(100_000).selectExpr(
        "'org' AS host", "concat('/', id, '/') AS path", "'block' AS verdict"
    )
    tied_rule = create_literal_df(
        spark, [{"host": "a.org", "path": "/", "verdict": "allow"}]
    )
    urls = spark.range(20_000).selectExpr(
        "concat('h', id, '.a.org') AS host", "concat('/', id * 7, '/x') AS path"
    )
    matched = with_matching_rule(urls, rules.union(tied_rule))
    assert dict(matched.groupBy("rule_verdict").count().collect()) == {
        "block": 14_286,
        "allow": 5_714,
    }
    assert matched.where("path = '/7/x'").first().rule == "org/7/"
    assert "collect_list" not in "".join(
        [*written_plans, matched._jdf.queryExecution().toString()]
    )


def test_inferred_templates_match_recursive_reference_implementation(spark):
    def build_reference_templates(
        urls: list[tuple], template: str = ""
    ) -> dict[str, str]:
        level = template.count("/") + 1
        branches = defaultdict(list)
        for url in urls:
            branches[[*url[0].split("/"), None][level]].append(url)
        templates = {path: template for path, _ in branches.pop(None, [])}
        merged = defaultdict(list)
        labels = [
            is_bad
            for branch in branches.values()
            for _, is_bad in branch
            if is_bad is not None
        ]
        n_rare_branches = sum(len(branch) < 3 for branch in branches.values())
        for segment, branch in branches.items():
            branch_labels = [is_bad for _, is_bad in branch if is_bad is not None]
            is_similar = False
            if 0 < len(branch_labels) < len(labels):
                n_other = len(labels) - len(branch_labels)
                pooled = sum(labels) / len(labels)
                diff = (
                    sum(branch_labels) / len(branch_labels)
                    - (sum(labels) - sum(branch_labels)) / n_other
                )
                is_similar = abs(diff) <= 1.7 * math.sqrt(
                    pooled * (1 - pooled) * (1 / len(branch_labels) + 1 / n_other)
                )
            merged[
                (
                    "*"
                    if is_similar or len(branch) < 3 and n_rare_branches >= 8
                    else segment
                )
            ] += branch
        for name, branch in merged.items():
            templates |= build_reference_templates(branch, f"{template}/{name}")
        return templates

    rng = random.Random(7)
    paths = [
        "".join(
            f"/{rng.choice('aaaabbbbccdefghijklm')}" for _ in range(rng.randint(1, 3))
        )
        for _ in range(400)
    ]
    paths += [
        f"{'/deep' * 9}{path}{'/on' * rng.randint(0, 3)}"
        for path in paths[:200]
        if path.count("/") == 2
    ]
    paths += ["", "/", "//", "/*", "/a/", *("/deep" * depth for depth in range(1, 12))]
    urls = [
        (path, rng.choice([None, rng.random() < (0.9 if "/b" in path else 0.1)]))
        for path in paths
    ]
    urls_df = table(spark, urls, shape="string", is_bad="bool").withColumn(
        "host", lit("a.org")
    )
    actual = infer_path_templates(urls_df, TemplateSettings(max_z=1.7)).select(
        "shape", "template"
    )
    assert dict(actual.collect()) == build_reference_templates(urls)
