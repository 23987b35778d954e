"""Tests for article extraction from synthetic page layouts and malformed HTML."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import tables
from skyledger.llm.extraction import (
    cluster_threshold,
    extract_main_text,
    extract_article,
    gaussian_smooth,
)
from skyledger.llm.queries import page_texts
from skyledger.operators.frames import create_literal_df
from tests.llm.samples import (
    assert_columns_preserved,
    generate_text,
    with_clashing_columns,
)


def sentences(seed, words):
    return generate_text(seed, words).replace("\n", " ")


BLOCKS = [
    "The title",
    sentences(1, 60),
    "Yes.",
    "A subheading",
    sentences(2, 45),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "<p>{}</p><p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(*BLOCKS[1:])
MENU = "<ul>" + "<li><a href='/x'>Some section</a></li>" * 6 + "</ul>"
COMMENT = (
    f"<div><span>reader</span><p>{sentences(3, 70)}</p><a href='#'>Reply</a></div>"
)
BLURB = sentences(4, 14)
FRAGMENT_PATTERN = r"</?(p|li|td|tr|b|br|h1|nav|svg|article)/?>|[a <&!]"

DESIGNS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header>{TITLE}
        </header>{BODY}<footer>{BLURB}</footer></article>{COMMENT * 5}</main>
        <aside>{BLURB}</aside>""",
    "named": f"""<div class="cookieNotice">{BLURB}</div><div class="sidebar-layout"><div>{TITLE}
        <div class="ad-slot">{BLURB}</div>{BODY}</div><div id="comments">{COMMENT}</div></div>""",
    "anonymous": f"""<div class="a1">{MENU}</div><div class="b2"><div class="c3">{TITLE}{BODY}</div>
        <div class="d4">{COMMENT * 3}</div><div class="e5"><p>{BLURB}</p>{MENU}</div></div>""",
    "separate title": f"<div>{MENU}</div><div>{TITLE}<div class='x'>{BODY}</div></div>{MENU}",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}{BODY}<tr><td>{MENU}<i>Imprint</i></table>",
    "one big form": f"<form>{MENU}<div>{TITLE}{BODY}<form>{BLURB}<input></form></div></form>",
    "nested comments": f"<article>{TITLE}{BODY}<article>{COMMENT * 4}</article></article>",
    "long comments": f"<div class='a'>{TITLE}{BODY}</div><div class='b'>{f'<p>{BLURB}' * 40}</div>",
    "described": f"<p>Home</p>{MENU}{TITLE}<div class='post has-comments tag-social'>{BODY}</div>",
    "sections": f"{MENU}{TITLE}<section>{BODY.replace('<h2>', '</section><section><h2>')}",
    "bare": TITLE + BODY,
}


@pytest.mark.parametrize("design", DESIGNS)
def test_extracts_only_article_text(design):
    head = "<!DOCTYPE html><html><head><title>Tab</title><script>let p = '</p>';</script><body>"
    assert extract_article(head + DESIGNS[design]) == "\n\n".join(BLOCKS)


# Layout templates with non-semantic class names. Their placeholders accept an article of any length.
NOTICE = f"<div class='x1'><p>{sentences(6, 35)}</p><button>OK</button></div>"
SIDEBAR = f"<div class='x2'><h3>More</h3><p>{sentences(7, 30)}</p>{MENU}</div>"
THREAD = f"<div class='x3'><h3>Five remarks</h3>{COMMENT * 5}</div>"
LISTED_THREAD = f"<div class='x4'><ol>{COMMENT.replace('div>', 'li>') * 5}</ol></div>"
SITE_HEADER = f"<header><h1>Site</h1>{MENU}</header>"
LAYOUTS = {
    "thread": NOTICE
    + MENU
    + "<div class='k'><h1>{title}</h1>{body}</div>"
    + THREAD
    + SIDEBAR,
    "listed thread": MENU
    + "<div class='k'><h1>{title}</h1>{body}</div>"
    + LISTED_THREAD,
    "thread inside": MENU + "<article><h1>{title}</h1>{body}" + THREAD + "</article>",
    "wrapped body": "<div><h1>{title}</h1><div class='k'>{body}</div></div>"
    + THREAD
    + MENU,
    "no classes": f"<div>{BLURB}</div>{MENU}<div><h1>{{title}}</h1>{{body}}</div><div>{BLURB}",
    "lesser title": NOTICE
    + SITE_HEADER
    + "<main><h2>{title}</h2>{body}</main>"
    + THREAD
    + SIDEBAR,
    "title in header": NOTICE
    + SITE_HEADER
    + "<main><header><h1>{title}</h1></header>{body}</main>",
    "post header": SITE_HEADER
    + "<div><div class='post-header'><h1>{title}</h1></div>{body}</div>"
    + SIDEBAR,
    "sections": MENU + "<div class='k'><h1>{title}</h1>{sections}</div>" + MENU,
    "cells": f"<table><tr><td>{MENU}<td><h1>{{title}}</h1>{{body}}<td>{sentences(7, 30)}{MENU}",
}


@pytest.mark.parametrize(("paragraphs", "words"), [(1, 15), (2, 30), (5, 60)])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_even_if_shorter_than_boilerplate(layout, paragraphs, words):
    texts = [sentences(f"p{i}", words) for i in range(paragraphs)]
    page = LAYOUTS[layout].format(
        title=BLOCKS[0],
        body="".join(f"<p>{text}</p>" for text in texts),
        sections="".join(
            f"<section class='s{len(text)}'><p>{text}</section>" for text in texts
        ),
    )
    assert extract_article(page) == "\n\n".join([BLOCKS[0], *texts])


def test_keeps_lead_and_body_and_drops_teasers():
    teaser = f"<article><h2><a href='/x'>Another story</a></h2><p>{BLURB}</p></article>"
    with_lead = f"<div class='a'>{TITLE}<p>{BLURB}</p></div><div class='b'>{BODY}</div>"
    assert extract_article(with_lead + teaser) == "\n\n".join(
        [BLOCKS[0], BLURB, *BLOCKS[1:]]
    )
    assert extract_article(
        f"<div class='b'>{BODY}</div>{MENU}{teaser * 3}"
    ) == "\n\n".join(BLOCKS[1:])


def test_keeps_comments_on_thread_only_page():
    assert extract_article(MENU + TITLE + COMMENT * 3).count(sentences(3, 70)) == 3


def test_falls_back_to_tag_ratios_without_semantic_markup():
    tag_cloud = "".join(
        f"<span><i>{word}</i></span> " for word in sentences(5, 200).split()
    )
    page = f"<div class='a'>{tag_cloud}</div>{MENU}<div class='b'><p>{BLOCKS[1]}<p>{BLOCKS[4]}</div>"
    assert extract_article(page) == f"{BLOCKS[1]}\n\n{BLOCKS[4]}"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p> a &amp; b&#33;\n\t&lt;c&gt; &eacute;&amp;lt; </p>", "a & b! <c> é&lt;"),
        ("<p>un<b>bro</b>ken<br>line<br> <br>block", "unbroken line\n\nblock"),
        ("<p><b>open<p>next</b></i></div> one<!-- <p>no -->", "open\n\nnext one"),
        ("<p>a<span hidden>b</span><style>c</style><button>d</button> e", "a e"),
        ("<p>see <a href='/x'>this link</a>.<![if odd]><![ >", "see this link."),
        ("just text", "just text"),
        ("<p>cut short" + "<a " * 50_000, "cut short"),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\N{REPLACEMENT CHARACTER}"),
        (f"<div><p>{BLURB}<table><tr><td>1<td>2</table></div>", f"{BLURB}\n\n1\n\n2"),
        (f"<nav>{MENU}</nav><footer>{BLURB}</footer>", ""),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=range(11),
)
def test_handles_markup_edge_cases(page, expected):
    assert extract_article(page) == expected


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.from_regex(FRAGMENT_PATTERN, fullmatch=True)))
def test_normalizes_whitespace_in_arbitrary_markup(parts):
    text = extract_article("".join(parts))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.eye(7)[3], 1.0)[2:5] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert cluster_threshold(np.array([0.1, 5.0, 0.4, 4.0, 0.2])) == 4.0
    assert cluster_threshold(np.array([4.0, 5.0, 4.5])) == 4.0


def test_handles_edge_case_pages(spark):
    rows = [(1, None, None), (None, "u", ""), (2, "u", "<p>😀"), (2, "u", "<p>😀")]
    rows.append((3, "", f"<p>{BLURB}" * 20_000))
    pages = create_literal_df(
        spark, rows, "page_id long, text string, html string"
    ).coalesce(1)
    assert_columns_preserved(
        result_rows := extract_main_text(with_clashing_columns(pages)).collect()
    )
    assert [row.text for row in result_rows] == [
        "",
        "",
        "😀",
        "😀",
        "\n\n".join([BLURB] * 20_000),
    ]
    assert all(row.n_chars == len(row.text) for row in result_rows)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, medium_dir):
    def parse_article_element(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("<p>|<br>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = {
        row.page_id: parse_article_element(row.html)
        for row in tables.pages(spark, medium_dir).collect()
    }
    assert (
        dict(page_texts(spark, medium_dir).select("page_id", "text").collect())
        == expected
    )
