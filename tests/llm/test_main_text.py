"""Main texts of small made-up pages: well-formed, broken and odd ones."""

from __future__ import annotations

import time

import pytest

from learnlytics.llm.main_text import main_text, page_texts

LONG = "The cat is on the mat and it was there for a long time with the dog."
MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News of the day</a></li></ul>"
PAGES = {
    "article": (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav>{MENU}</nav><div class='ad'>Buy the best of it now</div>"
                f"<article><h1>A &amp; B</h1><p>{LONG}</p><script>var t='</p>';</script><p>Short.</p></article><footer>&copy; x</footer>", f"A & B\n{LONG}\nShort."),
    "no article element": (f"<div>{MENU}</div><h2>Title</h2><p>One.</p><p>{LONG}</p><p>Two.</p><div id='sidebar-left'><p>{LONG}</p></div>", f"Title\nOne.\n{LONG}\nTwo."),
    "reader comments": (f"<article><header><h1>Title</h1></header><p>Text.</p><section id='comments'><article class='comment'><p>{LONG}</p></article></section></article>", "Title\nText."),
    "notices and forms": (f"<div class='cookie-banner'>{LONG}</div><div role='alert'>{LONG}</div><main><p>{LONG}</p><form><p>{LONG}</p><label>Name</label><input></form></main>", LONG),
    "a form around the page": (f"<form><div>{MENU}</div><div><p>{LONG}</p><p>Short.</p></div></form>", f"{LONG}\nShort."),
    "unclosed elements": (f"<div class='ad'>x<p>y</div><p><b>{LONG}<br><p>More<p class=ad>z<p>End", f"{LONG}\nMore\nEnd"),
    "white space": ("<p> a\n\t<b>b</b>&nbsp;c<br>d </p>", "a b c d"),
    "line breaks between paragraphs": (f"{LONG}<br><br>Then", f"{LONG}\nThen"),
    "plain text": ("a < b &amp;lt; c", "a < b &lt; c"),
    "another script": (f"<div class='top-menu'>首页</div><h1>标题</h1><p>{'这是一个关于猫的长故事，' * 9}</p>", f"标题\n{'这是一个关于猫的长故事，' * 9}"),
    "nothing but a menu": (f"<nav>{MENU}</nav>", ""),
    "comment without an end": ("<p>a</p><!-- b <p>c</p>", "a"),
    "missing": (None, ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, want = PAGES[name]
    assert main_text(page) == want


def test_every_page_has_a_row(spark):
    rows = [(i, "u", page, 1) for i, (page, _) in enumerate(PAGES.values())] + [(None, None, None, None), (0, "u", PAGES["article"][0], 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int").repartition(3)
    got = sorted((r.page_id or 0, r.text) for r in page_texts(pages).collect())
    assert got == sorted([*enumerate(text for _, text in PAGES.values()), (0, ""), (0, PAGES["article"][1])])
    assert page_texts(pages.limit(0)).count() == 0


def test_broken_pages_take_no_longer():
    start = time.perf_counter()
    for part in ("<a ", "<!--", "<a '\"", "<div>", "<", "<p class=\"", "&", "<li>x", "</div>"):
        main_text(part * 100_000)
    assert main_text("word " * 1_000_000) and time.perf_counter() - start < 30
