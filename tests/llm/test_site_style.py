"""Test main text extraction. All pages and hosts are synthetic."""

import html
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, mode, split_part

from stintwise.llm import queries
from stintwise.llm.site_style import extract_main_text, build_style_tree
from tests.llm.corpora import sort_rows, generate_text, collect_sorted_rows, table

PAGE_SCHEMA = "page_id long, url string, html string"


def collect_main_text(spark, rows):
    return collect_sorted_rows(
        extract_main_text(table(spark, rows, PAGE_SCHEMA)), "page_id", "text"
    )


def test_learns_per_host_template_without_markup_hints(spark):
    boilerplate = generate_text(1, 150)
    call_to_action = generate_text(2, 30)

    def make_page(n):
        return (
            f"<div id=all><div class=c1><p>{boilerplate}</p><p>Visitor {n}</p></div>"
            f"<div class=c2><h1>{generate_text(100 + n, 5)}</h1><p>{generate_text(200 + n, 40)}</p>"
            f"<div class=c3>{call_to_action}</div><p>Said twice.<p>Said twice.</div>"
            f"<div><p>{generate_text(3 + n % 2, 60)}</div>"
        )

    rows = [(n, f"https://News.example:80/{n}", make_page(n)) for n in range(12)]
    ending = "Said twice.\nSaid twice."
    expected = [
        (n, f"{generate_text(100 + n, 5)}\n{generate_text(200 + n, 40)}\n{ending}")
        for n in range(12)
    ]
    other_host_row = (
        50,
        "http://other.example/",
        f"<div class=c1><p>{boilerplate}</p></div>",
    )
    assert collect_main_text(spark, [*rows, other_host_row]) == sort_rows(
        [*expected, (50, boilerplate)]
    )


def test_duplicate_articles_and_table_cells_are_not_treated_as_boilerplate(spark):
    def make_lines(n):
        return [
            generate_text(n, 30),
            generate_text(100 + n, 9),
            "1",
            *[generate_text(200, 30)] * (n == 0),
        ]

    def make_page(n, ad_seed):
        intro, name, rank, *extra_lines = make_lines(n)
        prefix = (
            f"<aside>{generate_text(ad_seed, 5)}</aside><article><div>{intro}</div>"
        )
        return "<div>".join(
            [f"{prefix}<table><tr><td>{name}<td>{rank}</table>", *extra_lines]
        )

    articles = list(enumerate([0, 0, *range(20)]))
    rows = [
        (page_id, "http://copies.example/", make_page(n, page_id))
        for page_id, n in articles
    ]
    assert collect_main_text(spark, rows) == sort_rows(
        (page_id, "\n".join(make_lines(n))) for page_id, n in articles
    )


def test_single_page_hosts_are_cleaned_using_markup(spark):
    article_text = generate_text(1, 60)
    comment_text = generate_text(2, 200)
    links = "<ul><li><a href=/a>One story</a><li><a href=/b>Another story</a></ul>"
    cases = {
        f"<header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>T</h1>"
        f"</header><p>{article_text}</p><div class='adSlot'>Buy</div>{links}</article><section "
        f"id=comments><article><p>{comment_text}</article></section></main><footer>Bye": f"T\n{article_text}",
        f"<form><div class='has-sidebar'><h1>T</h1><p>{article_text}<aside>No</aside>": f"T\n{article_text}",
        f"<table><tr><td>{links}<td><p>{article_text}<p>End.<td>Sun</table>": f"{article_text}\nEnd.\nSun",
        "<title>No</title><script>'</p>'</script><p title='>'>Yes": "Yes",
        f"<div><p>{article_text}</div><div><article><p>Short.</article></div>": f"{article_text}\nShort.",
        "<p> a\n b&nbsp;&lt;<b>c</b>&#233;<br>d": "a b <cé\nd",
        "<p>Seen<span hidden>no</span><p style='display: none'>no<p>too<!-- no -->": "Seen\ntoo",
        "<div class=x7ad9>A generated name</div><div class=ad2>Buy</div>": "A generated name",
        "<div class=cookie-notice>Accept</div><form><label>Name</label>Send</form>": "",
    }
    rows = [
        (n, f"http://host{n}.example/", page_html) for n, page_html in enumerate(cases)
    ]
    assert collect_main_text(spark, rows) == list(enumerate(cases.values()))


@pytest.mark.parametrize("pages_of_host", [1, 8])
def test_article_split_across_sibling_elements_is_fully_extracted(spark, pages_of_host):
    # Map each layout to the word counts of its text blocks.
    layouts = {
        "<main><section><h1>{}</h1><p>{}</section><section><p>{}</section><section><p>{}</main>": (
            [4, 40, 40, 40]
        ),
        "<div><h1>{}</h1><p>{}</div><div><p>{}<p>{}</div>": [4, 50, 40, 40],
        "<div><div><h1>{}</h1><p>{}</div><div><p>{}</div></div><div>{}</div>": [
            4,
            300,
            20,
            2,
        ],
        "<div><h1>{}</h1><p>{}</div><main><p>{}</main>": [4, 20, 80],
        "<div><p>{}</p><ul><li>{}<li>{}</ul><p>{}</div>": [8, 90, 90, 8],
        "<p>{}</p><table><tr><td>{}<td>{}</table><p>{}": [8, 90, 90, 8],
        "<div><p>{}</div><div><p>{}</div>": [200, 10],
    }
    rows, expected = [], []
    for host, (layout, word_counts) in enumerate(layouts.items()):
        for n in range(host * pages_of_host, (host + 1) * pages_of_host):
            lines = [
                generate_text(10 * n + i, n_words)
                for i, n_words in enumerate(word_counts)
            ]
            rows.append((n, f"http://host{host}.example/{n}", layout.format(*lines)))
            expected.append((n, "\n".join(lines)))
    assert collect_main_text(spark, rows) == sort_rows(expected)


def test_removes_boilerplate_around_multi_section_article(spark):
    def make_sections(n):
        return f"<section><h1>T{n}</h1><p>{generate_text(n, 40)}</section><section><p>{generate_text(50 + n, 40)}"

    def make_page(n):
        if n % 2:
            return f"<p>{generate_text(100, 30)}</p><div>{make_sections(n)}</div><p>{generate_text(101, 30)}"
        return f"<main><article>{make_sections(n)}</article><div><p>{generate_text(200 + n, 20)}</main>"

    rows = [(n, f"http://host{n % 2}.example/{n}", make_page(n)) for n in range(12)]
    expected = [
        (n, f"T{n}\n{generate_text(n, 40)}\n{generate_text(50 + n, 40)}")
        for n in range(12)
    ]
    assert collect_main_text(spark, rows) == sort_rows(expected)


def test_edge_case_pages(spark):
    long_text = generate_text(5, 50_000)
    url = "http://odd.example/"
    cases = [
        (1, url, None, ""),
        (2, None, "", ""),
        (None, None, "bare text", "bare text"),
        (3, "not a url", "</div><![x]><p>broken <b", "broken"),
        (7, None, f"&#{'9' * 5000};", "\ufffd"),
        (4, "http://deep.example/", "<div>" * 5000 + long_text, long_text),
        *[(5, "http://copies.example/", "<div><p>Same.</div><aside>1</aside>", "Same.")]
        * 2,
        (
            6,
            "http://copies.example/",
            "<div><p>Same.</div><aside>other</aside>",
            "Same.",
        ),
    ]
    expected = sort_rows((page_id, text) for page_id, _, _, text in cases)
    assert collect_main_text(spark, [case[:3] for case in cases]) == expected


def test_empty_table(spark):
    assert collect_main_text(spark, []) == []


@pytest.mark.parametrize("pages_of_host", [1, 12])
def test_keeps_article_text_despite_boilerplate_like_attributes_or_short_blocks(
    spark, pages_of_host
):
    layouts = {
        "<article><h1>{0}</h1><p>{1}<section id='binary-search'><p>{2}": "{0}\n{1}\n{2}",
        "<article class='post tag-cookies'><h2>{0}</h2><p>{1}": "{0}\n{1}",
        "<h1>{0}</h1><article class='post category-social'><p>{1}": "{0}\n{1}",
        "<p>{1} <a class='search-term'>{0}</a> here": "{1} {0} here",
        "<pre>{1} <span class='hljs-comment'># {0}</span></pre>": "{1} # {0}",
        "<main><article><h1>{0}</h1><p>{1}</article><article><p>{2}</main>": "{0}\n{1}\n{2}",
        "<p>{1}</p><table><tr><td>{2}<td>7</table>": "{1}\n{2}\n7",
    }
    rows, expected = [], []
    for host, (layout, expected_text) in enumerate(layouts.items()):
        for n in range(host * pages_of_host, (host + 1) * pages_of_host):
            parts = (
                generate_text(n, 3),
                generate_text(1000 + n, 90),
                generate_text(2000 + n, 5),
            )
            rows.append((n, f"http://host{host}.example/{n}", layout.format(*parts)))
            expected.append((n, expected_text.format(*parts)))
    assert collect_main_text(spark, rows) == sort_rows(expected)


def test_importance_scores_match_entropy_formulas(spark):
    # Each page has a root and one child node, given as (style, {wording ID: text length}).
    pages = [(1, {7: 10, 8: 30}), (1, {7: 10, 9: 5}), (2, {7: 10}), (3, {8: 30})]
    rows = [
        (
            [(0, 0), (1, style)],
            [(1, wording_id, length) for wording_id, length in features.items()],
        )
        for style, features in pages
    ]
    node_fields = "key long, style long"
    feature_fields = "key long, wording long, length int"
    schema = (
        f"nodes array<struct<{node_fields}>>, features array<struct<{feature_fields}>>"
    )

    def entropy(counts):
        return -sum(
            n / sum(counts) * math.log(n / sum(counts), len(pages)) for n in counts
        )

    lengths_by_wording = defaultdict(list)
    for wording_id, length in (
        item for _, features in pages for item in features.items()
    ):
        lengths_by_wording[wording_id].append(length)
    mean_feature_entropy = (
        sum(sum(lengths) * entropy(lengths) for lengths in lengths_by_wording.values())
        / 95
    )
    style_entropy = entropy(Counter(style for style, _ in pages).values())
    root, child = collect_sorted_rows(
        build_style_tree(spark.createDataFrame(rows + rows[:1], schema)), "*"
    )
    assert root == (0, 1, pytest.approx(0), None)
    assert child == pytest.approx((1, 3, style_entropy, 1 - mean_feature_entropy))


def extract_article_text(page_html):
    parts = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    )
    return "\n".join(
        " ".join(html.unescape(part).split()) for part in parts if part.strip()
    )


def test_extracts_exact_article_text_from_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    pages = queries.read_table(spark, sample_dir, "pages").collect()
    expected = [
        (*page[:2], text := extract_article_text(page.html), len(text))
        for page in pages
    ]
    assert collect_sorted_rows(queries.main_texts(spark, sample_dir), "*") == sort_rows(
        expected
    )


def test_style_tree_alone_removes_boilerplate_from_largest_sample_host(spark, data_dir):
    pages_df = queries.read_table(spark, str(data_dir / "sf0.1"), "pages")
    host = split_part("url", lit("/"), lit(3))
    pages_df = pages_df.where(host == pages_df.agg(mode(host)).first()[0])
    expected = {
        (page_id, extract_article_text(page_html))
        for page_id, _, page_html in pages_df.collect()
    }

    def compute_accuracy(df):
        actual = collect_sorted_rows(
            extract_main_text(df, 0.85, use_markup=False), "page_id", "text"
        )
        return len(expected.intersection(actual)) / len(expected)

    assert compute_accuracy(pages_df) > 0.95
    assert compute_accuracy(pages_df.withColumn("url", lit(""))) < 0.05
