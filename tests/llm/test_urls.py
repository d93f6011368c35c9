"""Test URL filtering rules and path templates. All sites are fictional."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, create_map, lit

from shelfcast.llm import jobs
from shelfcast.llm.tables import SCHEMAS
from shelfcast.llm.url_templates import TemplateFilter
from shelfcast.llm.urls import canonical_url
from tests.llm.support import has_no_python_udfs
from tests.support import rows, table

LABELLED_SCHEMA = "url string, bad boolean"


@pytest.fixture(scope="module")
def judged(spark):
    def make_pages(pattern, labels):
        return [
            (f"http://{pattern.format(n=n, word=chr(97 + n) * 3)}", label)
            for n, label in enumerate(labels)
        ]

    input_rows = [
        *make_pages("a.test/tag/{word}/page/{n}", [True] * 9 + [None]),
        *make_pages("a.test/post/{n}.html", [False] * 6 + [None]),
        *make_pages("a.test/new/{n}", [None] * 6),
        *make_pages("b.test/tag/{word}/page/{n}", [False] * 9 + [None]),
        *(
            row
            for shop in ("x", "y", "z")
            for row in make_pages(f"c.test/{shop}/buy/{{n}}", [True] * 20)
        ),
        *(
            (f"http://c.test/{shop}/cart", label)
            for shop, label in zip("xxyz", [True, True, True, None])
        ),
        *make_pages("c.test/mixed/buy/{n}", [True] * 11 + [False] * 9),
        *make_pages("f.test/a/b/c/d/e/f/g/spam/{n}", [True] * 6 + [None]),
        *make_pages("f.test/a/b/c/d/e/f/g/news/{n}", [False] * 6 + [None]),
        *make_pages("d.test/few/{n}", [True, True, None]),
        ("http://d.test/3f2a9c1b-77aa/" + "deep/" * 20_000, None),
        *[("http://e.test/again", True)] * 3,
        (None, None),
        ("no url", False),
    ]
    pages = table(spark, input_rows, LABELLED_SCHEMA).withColumns(
        {"shape": create_map(lit(1), lit(2)), "Purity": lit("")}
    )
    result = TemplateFilter().judge(pages)
    assert result.columns == [
        "url",
        "bad",
        "shape",
        "host",
        "path",
        "template",
        "purity",
        "rejected",
    ]
    actual = rows(result, "url", "template", "purity", "rejected")
    assert len(actual) == len(input_rows)
    return {url and url.removeprefix("http://"): tuple(rest) for url, *rest in actual}


def test_unlabelled_url_is_classified_by_its_per_host_template(judged):
    assert judged["a.test/tag/jjj/page/9"] == (
        "/tag/#any/page/#number",
        pytest.approx(10 / 11),
        True,
    )
    assert judged["b.test/tag/jjj/page/9"] == (
        "/tag/#any/page/#number",
        pytest.approx(1 / 11),
        False,
    )
    assert judged["a.test/post/6.html"] == (
        "/post/#number.html",
        pytest.approx(1 / 8),
        False,
    )


def test_merges_similar_branches_and_keeps_outlier_separate(judged):
    assert judged["c.test/z/cart"] == ("/#bad/cart", pytest.approx(0.8), True)
    assert judged["c.test/mixed/buy/0"] == (
        "/mixed/buy/#number",
        pytest.approx(12 / 22),
        False,
    )


def test_templates_with_too_few_labels_are_not_rejected(judged):
    assert judged["a.test/new/1"] == ("/new/#number", 0.5, False)
    assert judged["d.test/few/2"] == ("/few/#number", 0.75, False)


def test_paths_differing_only_in_deep_segments_are_classified_separately(judged):
    assert [
        judged[f"f.test/a/b/c/d/e/f/g/{segment}/6"][2] for segment in ("spam", "news")
    ] == [True, False]


def reference_templates(
    pages: list[tuple[list[str], bool | None]], depth: int = 0, template: str = ""
) -> dict:
    """Return each path's template and purity by recursively building the path tree one node at a time."""

    def get_labels(page_group) -> list[bool]:
        return [label for _, label in page_group if label is not None]

    terminal_pages = []
    children = defaultdict(list)
    merge_groups = defaultdict(list)
    merged = defaultdict(list)
    for page in pages:
        (children[page[0][depth]] if depth < len(page[0]) else terminal_pages).append(
            page
        )
    for segment, samples in children.items():
        majority_label = (
            "#bad"
            if 2 * sum(get_labels(samples)) > len(get_labels(samples))
            else "#good"
        )
        merge_groups[
            (
                "#any"
                if len(samples) < 3
                else majority_label if len(get_labels(samples)) >= 5 else segment
            )
        ].append(segment)
    for group_key, segments in merge_groups.items():
        group_labels = get_labels(
            page for segment in segments for page in children[segment]
        )
        bad_rate = sum(group_labels) / max(len(group_labels), 1)
        for segment in segments:
            samples = get_labels(children[segment])
            is_similar = abs(sum(samples) - len(samples) * bad_rate) <= 2 * math.sqrt(
                len(samples) * bad_rate * (1 - bad_rate)
            )
            should_merge = (
                len(segments) >= 8
                if group_key == "#any"
                else len(segments) > 1 and is_similar
            )
            merged[group_key if should_merge else segment] += children[segment]
    purity = (sum(get_labels(terminal_pages)) + 1) / (
        len(get_labels(terminal_pages)) + 2
    )
    templates_by_path = {
        "/".join(["", *path]): (template, purity) for path, _ in terminal_pages
    }
    for name, samples in merged.items():
        templates_by_path |= reference_templates(
            samples, depth + 1, f"{template}/{name}"
        )
    return templates_by_path


def test_templates_match_reference_implementation(spark):
    rng = random.Random(0)
    words = [first + second for first in "ghijklmn" for second in "opqrstuv"]
    paths = [
        rng.choices(words, [1 / rank**1.7 for rank in range(1, 65)], k=rng.randrange(5))
        for _ in range(1500)
    ]
    paths += [["trap"] * depth + ["end"] for depth in range(60)]
    pages = [
        (
            path,
            (
                rng.random() < (0.9 if "gp" in path else 0.2)
                if rng.random() < 0.7
                else None
            ),
        )
        for path in paths
    ]
    input_df = table(
        spark,
        [("/".join(["http://a.test", *path]), label) for path, label in pages],
        LABELLED_SCHEMA,
    )
    actual = rows(TemplateFilter().judge(input_df), "path", "template", "purity")
    assert {
        path: (template, purity) for path, template, purity in actual
    } == reference_templates(pages)
    assert max(template.count("#") for _, template, _ in actual) >= 3


def test_edge_case_urls(judged):
    assert judged[None] == judged["no url"] == ("", pytest.approx(1 / 3), False)
    assert (
        judged["d.test/3f2a9c1b-77aa/" + "deep/" * 20_000][0]
        == "/#id" + "/deep" * 20_000
    )
    assert judged["e.test/again"] == ("/again", 0.8, True)


def test_empty_table(spark):
    assert TemplateFilter().judge(table(spark, [], LABELLED_SCHEMA)).collect() == []


def test_job_applies_longest_matching_rule_and_falls_back_to_templates(spark, tmp_path):
    cases = {
        "HTTP://Blog.EXAMPLE.net/en/1?x=/y#z": (
            "blog.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/1": ("badexample.net", "/en/1", "net/", "block"),
        "http://example.net?next=http://a.org/fr/": ("example.net", "", None, "allow"),
        "http://example.com:80/de/1": ("example.com:80", "/de/1", None, "allow"),
        "://Ä.example.com/de/\n1": (
            "Ä.example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        "http://lucky.org/fr/1": ("lucky.org", "/fr/1", "org/fr/", "allow"),
        **{
            f"http://lucky.org/en/{n}": ("lucky.org", f"/en/{n}", None, "block")
            for n in range(9)
        },
        "http://lucky.org/about": ("lucky.org", "/about", None, "block"),
        "http://casino-history.org/en/1": (
            "casino-history.org",
            "/en/1",
            None,
            "allow",
        ),
        **dict.fromkeys(["example.net/de/1", "", None], ("", "", None, "allow")),
    }
    spam_text_by_url = {f"http://lucky.org/en/{n}": "Win at Poker!" for n in range(9)}
    texts = [
        (
            spam_text_by_url.get(url)
            if "lucky" in (url or "")
            else "<a href='/casino'>News</a>"
        )
        for url in cases
    ]
    table(spark, zip(range(len(cases)), cases, texts), SCHEMAS["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result = jobs.url_verdicts(spark, str(tmp_path))
    assert [row[1:5] for row in rows(result)] == list(
        cases.values()
    ) and has_no_python_udfs(result)


def test_canonical_urls(spark):
    cases = {
        "<HTTP://me@A.Test.:80?b=2&utm_source=x&&a=1#top>": "http://a.test/?a=1&b=2",
        "https://a.test:443/Path/?gclid=1": "https://a.test/Path/",
        "https://a.test:80/": "https://a.test:80/",
        **dict.fromkeys(["a.test/x", "", None]),
    }
    urls = table(spark, [(url,) for url in cases], "url string")
    assert dict(urls.select("url", canonical_url(col("url"))).collect()) == cases
