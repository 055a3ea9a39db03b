"""Main text of small pages. All pages are made up."""

from __future__ import annotations

import pytest

from tiffin.llm.main_text import extract_main_text, main_text

P = "Prose of some length that says one thing after the other, as articles do. "
PAGES = {
    "marked": (f"<body><nav><a href=x>Menu</a></nav><div class=ad>{P}</div><article><h1>Title &amp; more</h1><p><b>{P}<br><p>Sh is.</p><form>Name {P}</form></article><footer>&copy; {P}</footer>", f"Title & more {P}Sh is."),
    "plain": (f"<body><div><a href=1>Home</a> <a href=2>News</a> <a href=3>Sport</a></div><div id=text><h2>Head</h2><p>{P}</p><p>{P * 3}</p><p>Short.</p><p>{P}</p></div><div class='user-comments'><p>{P * 2}</p></div>", f"Head {P}{P * 3}Short. {P}".strip()),
    "inline": (f"<article><p>{P}so<b>me</b>&nbsp;x\n\t y<script>var t='</p>'</script></article><div class=sidebar>{P}</div>", f"{P}some x y"),
    "comments inside": (f"<main><article><header><h1>T</h1></header><p>{P * 4}</p><section id=comments><article class=comment>{P}</article></section></article></main>", f"T {P * 4}".strip()),
    "long section": (f"<body><div><p>{P}</p><section><p>{P * 6}</p><p>{P * 6}</p></section><p>{P}</p></div>", (P * 14).strip()),
    "article in main": (f"<main><p>{P * 3}</p><article><p>{P * 3}</p><p>{P * 3}</p></article><p>{P * 3}</p></main>", (P * 12).strip()),
    "layout without a sidebar": (f"<body><div class='site no-sidebar'><div class='sidebar'>{P}</div><p>{P * 3}</p></div>", (P * 3).strip()),
    "layout with a sidebar": (f"<body><div class='content has-sidebar'><p>{P * 3}</p><aside>{P}</aside></div>", (P * 3).strip()),
    "open for comments": (f"<article class='post comments-open'><p>{P * 3}</p><div class=comment-list><p>{P}</p></div></article>", (P * 3).strip()),
    "form around the page": (f"<form id=aspnet><nav>{P}</nav><div><p>{P * 3}</p></div></form>", (P * 3).strip()),
    "title as id": (f"<article><p>{P}</p><section id=the-promotion-of-trade><p>{P}</p></section><p>{P}</p></article>", (P * 3).strip()),
    "widget around the article": (f"<div class=widget><main><p>{P}</p></main></div><div class=comments><p>{P * 9}</p></div>", P.strip()),
    "teaser": (f"<aside><article>{P}</article></aside><article><p>{P * 2}</p></article>", (P * 2).strip()),
    "no tags": (P, P.strip()),
    "empty": ("", ""),
    "null": (None, ""),
    "only a menu": ("<nav><ul><li><a href=x>a</a></ul></nav>", ""),
    "broken": ("<div <p>> &#0; &bogus; </div></b></article><!-- open", "> � &bogus;"),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_every_row_comes_back(spark):
    rows = [(i, "u", html, 1) for i, (html, _) in enumerate(PAGES.values())] + [(None, None, P * 20_000, 1)]
    out = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, id int")).collect()
    assert {r.page_id: r.text for r in out} == {i: t for i, (_, t) in enumerate(PAGES.values())} | {None: (P * 20_000).strip()}
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
