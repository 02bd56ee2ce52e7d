"""Tests for main text extraction on synthetic page layouts and the sample pages."""

import html
import math
import re
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statlens.llm import html_extraction, jobs
from statlens.llm.html_extraction import (
    find_content_regions,
    extract_main_text,
    extract_page_text,
    smoothed,
    two_means_threshold,
)
from statlens.llm.html_lines import PageParser
from tests.llm.corpus import prose, table, with_conflicting_columns
from tests.support import assert_rows, records

BLOCKS = [
    "A headline",
    *[" ".join(prose(n, length)) for n, length in enumerate([80, 1, 120, 60, 2])],
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
ARTICLE = HEADLINE + "".join(PARAGRAPHS)
NAV_LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
TAG_SOUP_TOKENS = "<p> </p> <div> </div> <a> </a> <li> <td> <tr> <nav> <article> <h1> <svg> </svg> <![x <!-- < &#x; word".split()
BOILERPLATE_TEXT = " ".join(["unwanted"] * 25)
# Has more text than the article and no links, but a low text-to-tag ratio.
TICKER = (
    "<div><span><b>unwanted</b> <i>12.5</i></span> <span><b>up</b></span></div>" * 150
)
OPENING = HEADLINE + "".join(PARAGRAPHS[:3])
CLOSING = "".join(PARAGRAPHS[3:])

# Layouts where only the text-to-tag ratios distinguish content from boilerplate.
RATIO_LAYOUTS = {
    "ticker beside": f"<div>{TICKER.replace('div', 'p')}</div><div>{ARTICLE.replace('h1', 'h2')}</div>",
    "advert inside": f"""<article>{OPENING}<div class="werbung"><a href="/"><img src="a"></a>
        <span><b>unwanted</b></span> <span><i>now</i></span></div>{CLOSING}</article>""",
    "comments inside": f'<article>{ARTICLE}<div class="kommentare"><h3>unwanted</h3>{TICKER}</div></article>',
    "menu inside": f"<article>{NAV_LINKS}{OPENING}<a href='/'>unwanted</a>{CLOSING}</article>",
}
LAYOUTS = RATIO_LAYOUTS | {
    "comment list inside": f'<article>{ARTICLE}<ol class="commentlist">{f"<li><p>{BOILERPLATE_TEXT}</p></li>" * 3}</ol></article>',
    "nested comments": f"<article>{ARTICLE}<section>{f'<article><p>{BOILERPLATE_TEXT * 9}</p></article>' * 3}</section></article>",
    "named advert inside": f'<article>{OPENING}<div class="ad-slot">{BOILERPLATE_TEXT}</div>{CLOSING}</article>',
    "chapters": f"""{NAV_LINKS}<main>{HEADLINE}<section class="intro">{PARAGRAPHS[0]}</section>
        <section class="detail">{"".join(PARAGRAPHS[1:])}</section></main><div><p>{BOILERPLATE_TEXT}</p></div>""",
    "lead above a body": f"""<header><h1>Site</h1></header>{NAV_LINKS}<div>{HEADLINE}<div class="lead">{PARAGRAPHS[0]}</div>
        <div class="rest"><div>{"".join(PARAGRAPHS[1:])}</div></div></div><p>{BOILERPLATE_TEXT[:80]}</p>""",
    "blog": f"""<div id="page"><header><h1>Site</h1><p>{BOILERPLATE_TEXT}</p>{NAV_LINKS}</header><div><main><article class="post">
        <header>{HEADLINE}</header><div class="entry-content">{"".join(PARAGRAPHS)}<div class="share">Share</div></div>
        <footer>{BOILERPLATE_TEXT}</footer></article><div id="comments"><h2>unwanted</h2><ol><li><article><p>{BOILERPLATE_TEXT * 40}</p>
        </article></ol><form><p>{BOILERPLATE_TEXT}</p></form></div></main><div>{NAV_LINKS}<p>{BOILERPLATE_TEXT}</p></div></div></div>""",
    "header of a post": f'{NAV_LINKS}<div class="post"><header>{HEADLINE}</header>{"".join(PARAGRAPHS)}</div>',
    "header above a body": f"""{NAV_LINKS}<div class="post"><div class="entry-header">{HEADLINE}</div>
        <div>{"".join(PARAGRAPHS)}</div></div>""",
    "semantic": f"""<head><title>Site</title><style>p {{}}</style><script>a = "</p>"</script></head>
        <header><h1>Site</h1>{BOILERPLATE_TEXT}</header><nav>{NAV_LINKS}</nav><main><article>{ARTICLE}<aside>{BOILERPLATE_TEXT}</aside>
        <form>{BOILERPLATE_TEXT}</form></article><section id="comments"><article>{BOILERPLATE_TEXT * 20}</article></section></main>
        <footer>{BOILERPLATE_TEXT}</footer>""",
    "named": f"""<div class="siteHeader">{BOILERPLATE_TEXT}</div><div id="cookie-notice"><p>{BOILERPLATE_TEXT}</p></div>
        <div class="layout has-sidebar"><div class="story">{ARTICLE}<span class="ad">{BOILERPLATE_TEXT}</span></div>
        <div class="sidebar">{BOILERPLATE_TEXT}</div></div><div class="comment-list"><p>{BOILERPLATE_TEXT}</p></div>""",
    "unnamed": f"""<div>{NAV_LINKS}</div><div>{BOILERPLATE_TEXT}</div><div><div>{ARTICLE}</div><div>{NAV_LINKS}<p>{BOILERPLATE_TEXT}</p></div></div>
        <div><div><a href="/u">Reader</a><p>{BOILERPLATE_TEXT}</p></div></div><div>{NAV_LINKS}Imprint</div>""",
    "many unnamed comments": f"""<div>{NAV_LINKS}</div><div><div>{ARTICLE}</div>
        <div>{f'<div><a href="/u">Reader</a><p>{BOILERPLATE_TEXT}</p></div>' * 30}</div></div>""",
    "in two parts": f"""<div>{NAV_LINKS}</div><div><div>{HEADLINE}</div><div>{"".join(PARAGRAPHS[:3])}</div>
        <div><a href="/buy">unwanted</a></div><div>{"".join(PARAGRAPHS[3:])}</div></div><div>{BOILERPLATE_TEXT}</div>""",
    "misleading names": f"""<div class="main-header">{BOILERPLATE_TEXT}</div>{HEADLINE}
        <div class="content with-sidebar">{"".join(PARAGRAPHS)}</div><div class="post-comments">{BOILERPLATE_TEXT}</div>""",
    "flat": f"{NAV_LINKS}{ARTICLE}{NAV_LINKS}<div><b><i>Imprint</i></b></div>",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE}<td>{NAV_LINKS}<tr><td>{BOILERPLATE_TEXT}</table>",
    "page in a form": f"<form><div>{NAV_LINKS}</div><div>{ARTICLE}</div><button>{BOILERPLATE_TEXT}</button></form>",
    "teaser beside": f"<div>{ARTICLE}<p hidden>{BOILERPLATE_TEXT}</p></div><div><article><p>{BOILERPLATE_TEXT}</p></article></div>",
    "sections": NAV_LINKS
    + "<div>"
    + "".join(f"<section><p>{block}</p></section>" for block in BLOCKS)
    + "</div>",
    "divisions": f"<div>{NAV_LINKS}</div><div>"
    + "".join(f"<div>{block}</div>" for block in BLOCKS)
    + f"</div>{NAV_LINKS}",
    "line breaks": f"<div>{NAV_LINKS}</div><div>{'<br>'.join(BLOCKS)}</div><div>{NAV_LINKS}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == " ".join(BLOCKS)


@pytest.mark.parametrize("layout", RATIO_LAYOUTS)
def test_boilerplate_remains_when_tag_ratios_are_disabled(layout, monkeypatch):
    monkeypatch.setattr(
        html_extraction, "smoothed", lambda ratios, _: np.ones(len(ratios))
    )
    monkeypatch.setattr(html_extraction, "two_means_threshold", lambda _: 0)
    assert "unwanted" in extract_page_text(LAYOUTS[layout])


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    "part",
    [
        '<h2 id="binary-search">Binary search</h2><h2 id="search">Search</h2>',
        f'<section id="social-history"><h2>History</h2>{PARAGRAPHS[0]}</section>',
        f'<div class="related">{PARAGRAPHS[0]}</div>',
        '<p>It has a <span class="side-effect">side effect</span> and an <span class="ad">ad</span> in it.</p>',
        '<ul><li>one</li><li><a href="/two">two is a link</a></li><li><b>three</b></li></ul>',
        '<div class="wide"><table><tr><th><b>a</b><td><a href="/">1</a><tr><th><b>b</b><td>2</table></div>',
        '<div class="highlight"><pre><span class="comment">#</span> <span>x</span></pre></div>',
        '<div class="note"><p>Mind <b>this</b> point, which is worth a box and a sentence of its own.</p></div>',
    ],
)
def test_preserves_article_text_with_boilerplate_like_markup(wrapper, part):
    article = OPENING + part + CLOSING
    expected = " ".join(re.sub(r"<[^>]*>", " ", article).split())
    assert (
        extract_page_text(
            f"{NAV_LINKS}<{wrapper}>{article}</{wrapper}><div>{NAV_LINKS}</div>"
        )
        == expected
    )


def test_handles_minimal_and_empty_articles():
    template = f'<nav>{NAV_LINKS}</nav><div class="ad">{BOILERPLATE_TEXT}</div><article>{{}}</article><footer>{BOILERPLATE_TEXT * 99}</footer>'
    assert extract_page_text(template.format("<p><b><i>A</i></b></p>" * 9)) == " ".join(
        "A" * 9
    )
    assert extract_page_text(template.format("<h1></h1>")) == ""


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<article><p> caf&eacute;\n\t&amp;lt; un<b>broken</b>&#33;<!-- no --><p><b>open<br><p>a <a>link</a> here"
    assert extract_page_text(page) == "café &lt; unbroken! open a link here"


def test_smoothing_and_clustering():
    assert smoothed(np.full(3, 2.0), 1.5) == pytest.approx([2, 2, 2])
    assert smoothed(np.eye(15)[7], 1)[6:9] == pytest.approx(
        [0.2420, 0.3991, 0.2420], abs=1e-4
    )
    assert two_means_threshold(np.array([5.0, 0.5, 6.0, 1.0, 4.0])) == 2.5
    assert two_means_threshold(np.array([5.0, 5.0])) == 2.5


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(TAG_SOUP_TOKENS)))
def test_malformed_html_yields_normalized_whitespace(tokens):
    text = extract_page_text(" ".join(tokens))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    large_page = "<div>" * 5000 + "<p>many words in a row</p>" * 30_000
    rows = [
        (1, None),
        (None, ""),
        (2, "<nav>menu</nav>"),
        (3, "plain"),
        (3, "plain"),
        (4, large_page),
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id bigint, html string")
    ).selectExpr("*", "0 AS text")
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.columns
    expected_texts = [
        "",
        "",
        "",
        "plain",
        "plain",
        " ".join(["many words in a row"] * 30_000),
    ]
    assert_rows(
        extracted_df.select("page_id", "text"),
        [(row[0], text) for row, text in zip(rows, expected_texts)],
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def extract_article_text(page):
    return " ".join(
        html.unescape(
            re.sub(r"<[^>]*>", " ", re.search(r"(?s)<article>(.*)</article>", page)[1])
        ).split()
    )


def reference_dense_lines(page):
    """Return the text-dense lines of a sample page, using only regular expressions and loops."""
    lines, text, tag_count = [], "", 0
    for token in re.split(
        r"(<[^>]*>)",
        re.sub(r"(?s)<!--.*?-->|<(title|style|script)>.*?</\1>", tags_only, page),
    ):
        ends_line = re.match(r"</?(nav|ul|li|div|article|h1|p|br|footer)\b", token)
        tag_count += bool(ends_line) and token[1] == "/"
        if ends_line and (words := html.unescape(text).split()):
            lines.append(
                (
                    " ".join(words),
                    0 if token == "</li>" else len(" ".join(words)) / tag_count,
                )
            )
            text, tag_count = "", 0
        tag_count += token.startswith("<") and not (ends_line and token[1] == "/")
        text += "" if token.startswith("<") else token
    densities = []
    for centre in range(len(lines)):
        weights = {
            n: math.exp(-((n - centre) ** 2) / 2)
            for n in range(len(lines))
            if abs(n - centre) <= 3
        }
        densities.append(
            sum(weight * math.log1p(lines[n][1]) for n, weight in weights.items())
            / sum(weights.values())
        )

    sorted_densities = sorted([0, *densities])
    splits = [
        (sorted_densities[:n], sorted_densities[n:])
        for n in range(1, len(sorted_densities))
    ]
    _, upper_cluster = min(
        splits,
        key=lambda split: sum(len(cluster) * np.var(cluster) for cluster in split),
    )
    return [
        text
        for (text, _), density in zip(lines, densities)
        if density >= np.mean(upper_cluster) / 2
    ]


def tags_only(match):
    return "<x></x>" if match[1] else ""


def test_content_regions_match_reference_implementation(larger_sample_dir):
    for source in (page["html"] for page in records(larger_sample_dir, "pages")):
        page = PageParser(source)
        assert [
            line.text for line in compress(page.lines, find_content_regions(page).dense)
        ] == reference_dense_lines(source)


def test_extracts_sample_pages_without_semantic_tags_or_classes(larger_sample_dir):
    for page in records(larger_sample_dir, "pages"):
        stripped_html = re.sub(
            r"<(/?)(?:nav|article|footer|div)\b[^>]*>", r"<\1div>", page["html"]
        )
        assert extract_page_text(stripped_html) == extract_article_text(page["html"])


def test_job_on_sample_pages(spark, larger_sample_dir):
    expected = []
    for page in records(larger_sample_dir, "pages"):
        text = extract_article_text(page["html"])
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(jobs.page_texts(spark, larger_sample_dir), expected)
