"""Tests for main-text extraction on synthetic pages and the sample dataset."""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import queries
from shelfline.llm.extraction import longest_common_subsequence, extract_main_text
from shelfline.llm.markup import OUTSIDE, extract_text_lines
from tests import brute_force as plain
from tests.llm.corpus import (
    assert_columns_preserved,
    row_multiset,
    generate_text,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def make_templated_page(site: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<div>Welcome to {site}</div><div>Daily news</div>{body}<div>Imprint of {site}</div>"


@settings(max_examples=200, deadline=None)
@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and all(
        left[index] in right_iter for index in indices
    )
    assert len(indices) == lcs_length(0, 0)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<p>a &amp;\n\t b&nbsp;&#233;<p><b>c<br>d</b>e", ["a & b é", "c de"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->x",
            ["x"],
        ),
        ("one<br><br>two<hr>1 < 2 <img alt='>'>&lt;p&gt;", ["one", "two", "1 < 2 <p>"]),
        ("<header><h1>Site</h1></header><nav>n</nav><p>x<footer>f</footer>", ["x"]),
        (
            "<ul><li><a href=a>Home</a><li><a href=b>News</a><li>an item</ul>",
            ["an item"],
        ),
        (
            "<div class='cookie-notice'>c</div><p class=shadow>x</p><div id=sideAd>a</div>",
            ["x"],
        ),
        (
            "<form><p>Subscribe<input></form><p hidden>h</p><p style='display: none'>s</p>x",
            ["x"],
        ),
        (
            "<form><article><header><h1>T</h1>By me</header><p>x</article>y</form>",
            ["T", "x"],
        ),
        (
            "<article><p>x</p><div class=comments><article>c</article></div></article>y",
            ["x"],
        ),
        ("<div class=has-sidebar><main>text<aside>s</aside></main></div>", ["text"]),
        ("<p>the whole story</p><article>ad</article>", ["the whole story", "ad"]),
        ("<article class='post comments-open'><p>x</article>", ["x"]),
        (
            "<div class=sponsored><article><h1>T</h1><p class=ad>a</article></div>y",
            ["T"],
        ),
        (
            "<div class=widget><h1>T</h1><p>x</div><div class=sidebar>s</div>",
            ["T", "x"],
        ),
        (
            "<div class=content-sidebar-wrap><p>x<div class=related-posts>r</div></div>",
            ["x"],
        ),
        (
            "<article><p id=binary-search>a<p id=related-work>b<p id=search>c",
            ["a", "b", "c"],
        ),
        (
            "<article><header><h1>T</h1><p>Lead</header><p>x</article>",
            ["T", "Lead", "x"],
        ),
        (
            "<article><p>x<li><a href=a>cited</a><td><a href=b>cell</a>",
            ["x", "cited", "cell"],
        ),
        (
            "<article><p>x</article>" + "<div><p>A long remark by a reader</div>" * 4,
            ["x"],
        ),
        (
            "<h1>T</h1><p>x<article><h2><a href=a>More</a></h2></article>",
            ["T", "x", "More"],
        ),
        ("<p>in <button>b</button>one<span class=ad>a</span> line", ["in one line"]),
        ("<p>cut off <a href='x", ["cut off"]),
        ("<![if x]>a</div></>b&#" + "9" * 5000 + ";", ["a", "b\ufffd"]),
    ],
    ids=lambda value: "" if isinstance(value, list) else value[:24],
)
def test_extracts_content_lines(page, lines):
    assert [
        line.text for line in extract_text_lines(page) if line.role != OUTSIDE
    ] == lines


def test_removes_host_template_across_range_partitions(spark):
    rows, expected = [], Counter()
    for page_id in range(60):
        site = f"site{page_id % 20}"
        paragraphs = [generate_text(page_id, 20), generate_text(page_id + 100, 20)]
        rows.append(
            (
                page_id,
                f"https://{site}.example/a/{page_id}",
                make_templated_page(site, *paragraphs),
            )
        )
        expected[page_id, "\n\n".join(paragraphs)] += 1
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pages = spark.createDataFrame(rows[:40], PAGES_SCHEMA)
        actual = row_multiset(extract_main_text(pages), "page_id", "text")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual == Counter({key: 1 for key in expected if key[0] < 40})


def test_handles_long_menus_amp_variants_and_duplicate_articles(spark):
    def wrap_in_template(template: str, text: str) -> str:
        return f"<div>{template} top</div><div>{text}</div><div>{template} end</div>"

    menu = [f"Menu {i}" for i in range(30)]
    cases = [
        (f"a.example/{n}", make_templated_page("a", *menu, f"No {n}"), f"No {n}")
        for n in range(2)
    ]
    cases += [
        (f"b.example/1{suffix}", wrap_in_template(suffix, "twin"), "twin")
        for suffix in ("", "/amp")
    ]
    cases += [
        (f"c.example/{n}{suffix}", wrap_in_template(suffix, n), n)
        for n in "123"
        for suffix in ("", "?amp=1")
    ]
    cases += [
        (f"d.example/{n}", wrap_in_template("d", str(n)), str(n)) for n in (1, 2, 4)
    ]
    cases += [
        ("d.example/3", wrap_in_template("guest", "2"), "guest top\n\n2\n\nguest end")
    ]
    pages = spark.createDataFrame(
        [(0, f"//{url}", html) for url, html, _ in cases], PAGES_SCHEMA
    )
    expected = Counter((f"//{url}", text) for url, _, text in cases)
    assert row_multiset(extract_main_text(pages), "url", "text") == expected


def test_neighbor_pairing_and_template_removal_match_brute_force(spark):
    rng, pages = random.Random(1), {}
    for i in range(90):
        # Lines always appear in the same order, so the LCS of two pages is their set intersection.
        template_lines = [f"frame {line}" for line in range(8) if rng.random() < 0.6]
        pages[f"h{min(i % 7, 4)}", f"/{rng.random()}"] = [*template_lines, f"story {i}"]

    expected, sorted_urls = Counter(), sorted(pages)
    for index, url in enumerate(sorted_urls):
        same_host_urls = (other for other in sorted_urls if other[0] == url[0])
        neighbors = sorted(
            same_host_urls, key=lambda other: abs(sorted_urls.index(other) - index)
        )[1:5]
        overlaps = [{*pages[other]} & {*pages[url]} for other in neighbors]
        min_votes = max(len([lines for lines in overlaps if lines]) // 2 + 1, 2)
        content_lines = [
            line
            for line in pages[url]
            if sum(line in lines for lines in overlaps) < min_votes
        ]
        expected["//" + "".join(url), "\n\n".join(content_lines)] += 1

    rows = [
        (0, "//" + "".join(url), "<hr>".join(lines)) for url, lines in pages.items()
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "60")
    assert (
        row_multiset(
            extract_main_text(session.createDataFrame(rows, PAGES_SCHEMA)),
            "url",
            "text",
        )
        == expected
    )


def test_handles_duplicates_article_tags_and_edge_cases(spark):
    body = generate_text(1, 30)
    other_body = generate_text(2, 30)
    long_body = [generate_text(n, 5) for n in range(3, 20_000)]
    article_template = (
        "<article><p>Same lead</p><p>{}</p><div>Tell a friend</div></article>"
    )
    cases = [
        (1, "http://a.example/1", make_templated_page("a", body), body),
        (
            2,
            "http://A.example/1?utm_source=x#top",
            make_templated_page("a", body),
            body,
        ),
        (3, "http://a.example/1-print", make_templated_page("a", body), body),
        (4, "http://a.example/0", make_templated_page("a", other_body), other_body),
        (
            5,
            "http://b.example/1",
            article_template.format(body),
            f"Same lead\n\n{body}",
        ),
        (
            5,
            "http://b.example/1",
            article_template.format(body),
            f"Same lead\n\n{body}",
        ),
        (
            None,
            "http://b.example/2",
            article_template.format(other_body),
            f"Same lead\n\n{other_body}",
        ),
        (
            6,
            "http://c.example/1",
            make_templated_page("c", *long_body),
            "\n\n".join(long_body),
        ),
        (6, "http://c.example/2", make_templated_page("c", other_body), other_body),
        (7, None, "<p>no address</p>", "no address"),
        (8, "junk", None, ""),
        (9, "http://d.example/", "", ""),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    )
    result = extract_main_text(pages.withColumn("text", pages.url)).cache()
    assert row_multiset(result, "page_id", "url", "text") == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert_columns_preserved(result)


def test_empty_input_returns_empty_output(spark):
    result = extract_main_text(spark.createDataFrame([], PAGES_SCHEMA))
    assert result.columns == ["page_id", "url", "text"] and result.count() == 0


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = Counter()
    for page in plain.read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected[page["page_id"], page["url"], text, len(text)] += 1
    report = queries.page_texts(spark, sample_dir)
    assert row_multiset(report, "page_id", "url", "text", "n_chars") == expected
