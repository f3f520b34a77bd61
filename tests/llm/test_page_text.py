"""Article text of pages made up for the tests."""

from __future__ import annotations

import time

import pytest

from tillstar.llm.page_text import Page, main_text

PAGES = "page_id long, url string, html string, text string, host string, template string"
STORY = "<p>A long story that goes on for a while.</p>"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<article class="post has-sidebar"><p>Text</p></article>', "Text"),
        ('<div id="content" class="no-comments"><p>Text</p></div>', "Text"),
        ('<article><p class="related-work">Earlier work</p><p>Text</p></article>', "Earlier work\nText"),
        (f'<div>{STORY}{STORY}</div><article class="card"><p>Read on</p></article>', "\n".join([STORY[3:-4]] * 2)),
        ("<p>super<wbr>cali<img>fragil one<br>two</p>", "supercalifragil one two"),
        ('<div class="sidebar-layout"><article>Text</article><div class="site-sidebar">Links</div></div>', "Text"),
        ('<p>Text</p><div class="comments"><article class="comment">Mine</article></div>', "Text"),
        ('<nav>Home</nav><p>Text</p><div class="cookie-notice">OK?</div><footer>End</footer>', "Text"),
        ("", ""),
    ],
)
def test_article_without_its_surroundings(html, text):
    assert Page(html).text() == text


def test_time_grows_with_the_page():
    for html in ("<div>" * 40_000 + "deep", "<div>x" * 40_000, "<div>x</span>" * 40_000, "<p>x</p>" * 100_000):
        began = time.process_time()
        page = Page(html)
        page.containers()
        assert page.text(frozenset([1]))
        assert time.process_time() - began < 15


def test_template_of_a_host(spark):
    def html(i):
        quoted = "<table><tr><td>Shared table of figures</td></tr></table>" if i < 4 else ""
        return f"<div>About this site</div><article><p>Story number {i} of this site.</p>{quoted}</article><div>About this site</div>"

    # No element marks the article of the second host.
    plain = [f"<div>Buy now, best prices</div><div><p>Plain story {i}, told at some length.</p></div>" for i in range(8)]
    rows = [(i, f"https://a.example/{i}", html(i)) for i in range(12)] + [(100 + i, f"https://b.example/{i}", text) for i, text in enumerate(plain)]
    rows += [(200, None, None), (201, "no url", "<p>alone</p>"), rows[0]]
    found = main_text(spark.createDataFrame([(*row, "x", "y", "z") for row in rows], PAGES)).collect()
    expected = {i: f"Story number {i} of this site." + ("\nShared table of figures" if i < 4 else "") for i in range(12)}
    expected |= {100 + i: f"Plain story {i}, told at some length." for i in range(8)} | {200: "", 201: "alone"}
    assert len(found) == len(rows)
    assert {row["page_id"]: row["text"] for row in found} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in found)
    assert main_text(spark.createDataFrame([], PAGES)).count() == 0
