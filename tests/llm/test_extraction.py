"""Test main text extraction on synthetic HTML pages, with and without semantic markup."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_preserves_other_columns,
    collect_column,
    create_documents_df,
    load_generated_rows,
    collect_sorted_rows,
    generate_text,
)
from tests.support import get_physical_plan, get_scale_dir
from tillflow.llm.extraction import extract_main_text
from tillflow.llm.extraction.line_blocks import main_text, split_into_segments
from tillflow.llm.extraction.lines import Line
from tillflow.llm.queries import run_html_extraction

FIRST, SECOND, OTHER = (generate_text(random.Random(seed), 50) for seed in range(3))
MENU = '<ul><li><a href="/">Home</a> |<li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><ul><li>one<li>two</ul><p>{SECOND}"
ARTICLE = "\n".join(["Title", FIRST, "Yes.", "one", "two", SECOND])


def extract(page):
    return main_text(page, window=3, surge=120, min_share=0.2)


def create_pages_df(spark, texts):
    return create_documents_df(spark, texts).toDF("page_id", "html")


def test_splits_segments_where_window_sum_drops():
    lines = [
        Line("x" * length) for length in (30, 0, 0, 0, 5, 400, 0, 0, 8, 0, 0, 0, 0, 150)
    ]
    assert [
        (segment.size, segment.peak) for segment in split_into_segments(lines, 3)
    ] == [(30, 30), (413, 405), (150, 150)]


def test_only_dense_segments_with_matching_layout_extend_article():
    parts = [("a", FIRST), ("a", "Share this"), ("b", OTHER), ("a", SECOND)]
    page = MENU.join(
        f'<div class="{css_class}"><p>{text}</p></div>' for css_class, text in parts
    )
    assert (
        extract(page.replace("<p>", "<h1>Title</h1><p>", 1))
        == f"Title\n{FIRST}\n{SECOND}"
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>Daily News</div><div>{MENU}</div><div>Buy now!</div><div>{BODY}</div><div>(c) Someone</div>",
        f"<div><p>We use cookies.</p></div><table><tr><td>{MENU}<td>{BODY}</table><div>Imprint</div>",
        f'<div class="k1">{BODY}</div><div class="k2"><h3>Readers</h3>{f"<div><p>{OTHER}</div>" * 4}</div>',
        "<div><h1>Title</h1>"
        + "".join(
            f"<div><p>{line}</p></div><div><img></div>"
            for line in ARTICLE.split("\n")[1:]
        ),
        f"<header><h1>Site</h1></header><main>{BODY}</main><aside><p>{OTHER}</aside><footer>{OTHER}</footer>",
        f'<div>{OTHER}</div><article>{BODY}<section id="comments"><article><p>{OTHER}</article></section></article>',
        "<article>"
        + BODY.replace("<p>Yes", f"<div class=adSlot>{OTHER}</div>{MENU}<p>Yes"),
        f"<article><header>{BODY.replace('</h1>', '</h1></header>')}</article><article>More</article>",
        f'<body class="sidebar"><form><div class="has-sidebar">{BODY}</div><div id="side_menu">{OTHER}</div></form>',
        f'{BODY}<form><p>{OTHER}</p></form><p hidden>{OTHER}<p style="display: none">{OTHER}',
        f"<title>{OTHER}</title><SCRIPT>a='</p>'<1</SCRIPT><style>p{{}}</style><!-- <p>{OTHER} -->{BODY}<script>x",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract(page) == ARTICLE


@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize(
    "layout",
    [
        "<div>{story}</div>{teaser}",
        "{teaser}<div>{story}</div>",
        "<main>{story}</main>{teaser}",
        "<main>{story}{teaser}</main>",
        "<div>{teaser}{story}</div>",
        "<div>{story}</div><main>{teaser}</main>",
        "<article>{story}{teaser}</article>",
    ],
)
def test_prefers_long_story_over_short_teaser_with_semantic_markup(layout, heading):
    teaser = f"<article><{heading}>Next</{heading}><p>{OTHER[:130]}</p></article>"
    assert extract(layout.format(story=BODY, teaser=teaser)) == ARTICLE
    assert (
        extract(layout.format(story=f"<p>{FIRST}</p><p>{SECOND}</p>", teaser=teaser))
        == f"{FIRST}\n{SECOND}"
    )


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize("gap", [MENU, "</div><section>"], ids=["menu", "frame"])
def test_density_segmentation_applies_inside_semantic_tags(tag, gap):
    page = f"<{tag}><div><p>{FIRST}</p>{gap}<p>More</p></{tag}>"
    assert extract(page) == FIRST
    assert main_text(page, window=9, surge=120, min_share=0.2) == f"{FIRST}\nMore"


def test_prefers_semantic_markup_only_when_lengths_are_similar():
    assert (
        extract(f"<div><p>{FIRST} more</p></div><article><p>{FIRST}</p></article>")
        == FIRST
    )
    assert (
        extract(f"<div><p>{FIRST * 3}</p></div><article><p>{FIRST}</p></article>")
        == FIRST * 3
    )


def test_multi_container_article_keeps_headline_and_all_dense_segments():
    blocks = [("h1", "Title"), ("p", FIRST * 10), ("p", SECOND)]
    page = "<article>" + "".join(
        f'<div class="k{i}"><{tag}>{text}</{tag}></div>'
        for i, (tag, text) in enumerate(blocks)
    )
    assert extract(page) == f"Title\n{FIRST * 10}\n{SECOND}"
    assert (
        main_text(page, window=3, surge=1000, min_share=0.2) == f"Title\n{FIRST * 10}"
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#xE9;&nbsp;&amp;amp;</p>", "a&b <i> éé &amp;"),
        (
            "<p> in<b>line</b>\n\t <a href='x>y'>link</a> </p><p></p><p>1 < 2<br>3",
            "inline link\n1 < 2\n3",
        ),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("plain text", "plain text"),
        (f"<nav>{MENU}</nav>", ""),
        ("<p>cut off <a href=", "cut off"),
    ],
    ids=range(6),
)
def test_blocks_are_decoded_and_trimmed(page, expected):
    assert extract(page) == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <a href=x> <form> <h1> </div> <li> <!-- ' = & x <br/>".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line and line == line.strip()
        for line in extract(" ".join(fragments)).splitlines()
    )


def test_handles_null_empty_duplicate_and_very_long_pages(spark):
    long_page = f"<p>{FIRST}</p>" * 10_000
    nested_page = "<div>" * 50_000 + "deep"
    unclosed_page = "<" * 200_000 + "<a " * 50_000
    texts = [None, "", BODY, BODY, long_page, nested_page, unclosed_page]
    expected = ["", "", ARTICLE, ARTICLE, "\n".join([FIRST] * 10_000), "deep", ""]
    assert (
        collect_column(extract_main_text(create_pages_df(spark, texts)), "text")
        == expected
    )


def test_handles_empty_input_and_preserves_other_columns(spark):
    assert extract_main_text(create_pages_df(spark, [])).collect() == []
    assert_preserves_other_columns(
        extract_main_text, create_pages_df(spark, [BODY]), ["text"]
    )


def test_extracts_generated_pages_without_shuffle(spark):
    result = run_html_extraction(spark, get_scale_dir("sf0.01"))
    for row, page in zip(
        collect_sorted_rows(result), load_generated_rows("pages"), strict=True
    ):
        article = (
            page["html"]
            .partition("<article>")[2]
            .partition("</article>")[0]
            .replace("<b>", "")
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert list(row.values()) == [page["page_id"], page["url"], text, len(text)]
    assert "Exchange" not in get_physical_plan(result)
