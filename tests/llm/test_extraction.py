"""Text extraction on small pages made up for the tests, and cuts against all labellings."""

import random
from itertools import product

import pytest

from tundra.llm import extraction

LONG = "The council met on Tuesday to discuss the new bridge, which will cost far more than was planned, and put off its decision."
SECOND = "Several members asked for a second opinion from engineers outside the town before any money is spent on the work."

PAGES = {
    "semantic": (f"""<html><head><title>Bridge | News</title><meta charset=utf-8></head><body>
        <header><a href=/>News</a> <form><input name=q><label>Find a story</label></form></header>
        <nav><ul><li><a href=/a>Home</a><li><a href=/b>Sport</a></ul></nav>
        <main><article><h1>Bridge  delayed</h1><p>{LONG}<p>No.</p><aside>Did you know? Bridges are old and we have many of them.</aside>
        <p>A&nbsp;&amp; B &lt;c&gt; <b>bo</b>ld<br>next</p><ul><li>one</li><li>two</li></ul></article>
        <section id="comments"><h2>3 comments</h2><article class="comment"><p>I think that {LONG}</p></article></section></main>
        <footer>&copy; 2024 The News. All rights reserved.</footer><script>var x = "<p>no</p>";</script></body></html>""",
                 f"Bridge delayed {LONG} No. A & B <c> bold next one two"),
    "classes": (f"""<body class="has-sidebar"><div id="wrapper"><div class="site-header"><a href=/>Logo</a></div>
        <div class="cookie-notice">We use cookies to make this site better for everyone who reads it. <button>OK</button></div>
        <div class="post-content"><div class="post-header"><h1>Title here</h1></div><p>{LONG}</p><div class="ad-box">Buy a new car today, cheap!</div>
        <p>{SECOND}</p></div><div class="sidebar"><h3>Popular</h3><p>{SECOND} Read on.</p></div>
        <div class="siteFooter"><a href=/i>Imprint</a></div></div>""", f"Title here {LONG} {SECOND}"),
    "plain": (f"""<table><tr><td><a href=1>Start</a><td><a href=2>Archive</a><td><a href=3>Links</a></table>
        <div><h1>Old page</h1>{LONG}<p>{SECOND}<p>Short line.<p>{LONG}</div><div><a href=4>Back</a> <a href=5>Top</a></div>""",
              f"Old page {LONG} {SECOND} Short line. {LONG}"),
    "one form": (f"<form id=aspnet><div class=menu><a href=1>Home</a></div><article><h1>In a form</h1><p>{LONG}</p></article></form>",
                 f"In a form {LONG}"),
    "comments by heading": (f"<div class=article><h1>Head</h1><p>{LONG}</p><h2>Comments (2)</h2><div><p>{SECOND}</p></div></div>", f"Head {LONG}"),
    "only a menu": ("<nav><a href=1>Home</a></nav>", ""),
    "broken": (f"<article><p><b>{LONG}<br><p>a < b & c <i>x</b></i> <!-- gone <p>no</p> --></article><footer>Foot", f"{LONG} a < b & c x"),
    "blank": (" \n ", ""), "empty": ("", ""), "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_articles_are_extracted(name):
    html, text = PAGES[name]
    assert extraction.main_text(extraction.Page(), html) == text


def test_all_rows_give_a_result(spark):
    rows = [(i, "u", html, "x") for i, (html, _) in enumerate(PAGES.values())] + [(0, None, PAGES["semantic"][0], "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extraction.extract_text(table)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    texts = [text for _, text in PAGES.values()] + [PAGES["semantic"][1]]
    assert sorted((r.page_id, r.text, r.n_chars) for r in found.collect()) == sorted((r[0], t, len(t)) for r, t in zip(rows, texts))
    assert extraction.extract_text(table.limit(0)).count() == 0


def test_cuts_have_the_least_cost():
    pick = random.Random(8)
    for _ in range(300):
        n = pick.randint(1, 8)
        scores = [pick.randint(-20, 20) for _ in range(n)]
        edges = [(a, b, pick.randint(0, 15)) for a in range(n) for b in range(a + 1, n) if pick.random() < 0.5]
        cost = lambda labels: (sum(abs(s) for s, x in zip(scores, labels) if (s > 0) != x and s)
                               + sum(c for a, b, c in edges if labels[a] != labels[b]))
        assert cost(extraction.minimum_cut(scores, edges)) == min(map(cost, product([False, True], repeat=n)))


def test_a_very_long_page():
    parts = "".join(f"<div><p>{LONG}</p><p><a href={k}>link {k}</a></p><p>word word word</p></div>" for k in range(20_000))
    text = extraction.main_text(extraction.Page(), f"<nav><a href=1>Home</a></nav><article>{parts}</article>")
    assert text.count(LONG) == 20_000 and text.startswith(LONG)
