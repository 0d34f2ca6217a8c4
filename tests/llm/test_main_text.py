"""Main text of made-up pages: names of elements, white space, and pages built to be slow to parse."""

import time

import pytest

from ticketlens.llm import pages

LINE = "A harbour pilot boards each ship before it enters the river and leaves it at the lock. "
MODEL = pages.fit(pages.prior())


@pytest.mark.parametrize("name", ["login-guide", "cookie-recipes", "share-price", "has-menu-photos"])
def test_a_section_about_a_topic_stays(name):
    page = f"<article><p>{LINE}</p><section class='{name}'><h2>How to</h2><p>Step one.</p></section><p>{LINE}</p></article>"
    assert pages.main_text(page, MODEL) == f"{LINE}How to Step one. {LINE}".strip()


@pytest.mark.parametrize("name", ["login", "login-box", "cookieNotice", "share-buttons", "comment-list", "ad-leaderboard", "reader-comments", "x" + " y" * 30 + " comments"])
def test_a_part_around_the_article_goes(name):
    page = f"<article><p>{LINE}</p><section class='{name}'><h2>How to</h2><p>Step one.</p></section><p>{LINE}</p></article>"
    assert pages.main_text(page, MODEL) == f"{LINE}{LINE}".strip()


def test_only_white_space_becomes_a_space():
    assert pages.main_text("<article><p>foo​bar﻿ \n\t baz&nbsp;&#8203;</p></article>", MODEL) == "foo​bar﻿ baz ​"


def test_unclosed_comments_and_tags_at_the_end():
    assert pages.main_text(f"<article><p>{LINE}<!-- a > b <p>no", MODEL) == LINE.strip()
    assert pages.main_text(f"<article><p>{LINE}</p>more <!-- no", MODEL) == f"{LINE}more"
    assert pages.main_text("", MODEL) == pages.main_text(None, MODEL) == ""


def test_elements_that_close_others():
    tags = [(e.tag, e.parent) for e in pages.parse("<ul><li>a<ul><li>b<li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><td>g</table><p>h<b>i<p>j<div>k")]
    assert tags == [("", -1), ("ul", 0), ("li", 1), ("ul", 2), ("li", 3), ("li", 3), ("li", 1), ("table", 0), ("tr", 7), ("td", 8), ("td", 8),
                    ("tr", 7), ("td", 11), ("p", 0), ("p", 0), ("div", 0)]


@pytest.mark.parametrize("part", ["<div>{0}</span></section>", "<head>", "<div><li>", "<a ", "<div class=\"x", "<b>x</b>", "<!--", "</div>", "<p '>"])
def test_parsing_takes_linear_time(part):
    def seconds(n: int) -> float:
        start = time.process_time()
        pages.main_text(f"<article><p>{LINE}</p>" + part * n, MODEL)
        return time.process_time() - start

    assert seconds(100_000) < 20  # what grows with the square of the page takes many minutes
