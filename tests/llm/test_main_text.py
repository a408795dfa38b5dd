"""Main text of made-up pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from timeclock.llm.main_text import extract_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style></head><body>
<nav><a href="/">Home</a></nav><div class="x1"><p>Read our daily letter</p></div>
<article><h1>Title {n}</h1><p>One &amp; <b>two</b>
  &lt;three&gt; {n}</p><div class="x2"><p>Share this story</p></div><script>var p = "<p>no</p>";</script><p>Last {n}</p></article>
<div class="comments"><p>First comment!</p></div><footer>© all</footer></body></html>"""


def test_article_without_recurring_parts(spark):
    pages = [(n, f"https://News.example/{n}", PAGE.format(n=n)) for n in range(12)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(table, many_pages=10).collect()}
    assert got == {n: f"Title {n}\nOne & two <three> {n}\nLast {n}" for n in range(12)}


def test_copies_do_not_make_a_template(spark):
    pages = [(n, "https://news.example/", PAGE.format(n=1)) for n in range(30)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    texts = {r.text for r in extract_text(table, many_pages=10).collect()}
    assert texts == {"Title 1\nOne & two <three> 1\nShare this story\nLast 1"}


def test_a_quote_on_few_of_many_pages_stays(spark):
    pages = [(n, "http://big.example/", f"<div><p>Page {n}</p></div><p>{'A quote' if n < 12 else f'Text {n}'}</p><p>All rights reserved</p>") for n in range(200)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[3] == "Page 3\nA quote" and got[150] == "Page 150\nText 150"


def test_a_teaser_does_not_replace_the_text_beside_it(spark):
    page = "<article><p>Teaser {n}</p><p>Subscribe today</p></article><div><p>Body {n} is longer than what the article says</p></div>"
    pages = [(n, f"http://{'large' if n < 20 else 'small'}.example/", page.format(n=n)) for n in range(22)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    rest = "is longer than what the article says"
    assert got[3] == f"Teaser 3\nBody 3 {rest}" and got[21] == f"Teaser 21\nSubscribe today\nBody 21 {rest}"


def test_menus_and_adverts_that_differ_on_every_page_are_dropped(spark):
    page = (
        '<nav><a href="/">Menu {n}</a></nav><div class="ad">Buy {n} now</div><article><h1>Title {n}</h1><p>Text {n}</p>'
        '<aside>Also read {n}</aside></article><div id="comments"><p>Comment {n}</p></div><footer>Page {n}</footer>'
    )
    # The same page gives the same text on a host of twenty pages and on one of two.
    pages = [(n, f"http://{'large' if n < 20 else 'small'}.example/", page.format(n=n)) for n in range(22)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {n: f"Title {n}\nText {n}" for n in range(22)}


def test_odd_pages(spark):
    long = "<article>" + "<p>a b</p>" * 50000 + "</article>"
    pages = [
        (1, None, None), (2, "", ""), (None, "no host", "<p>plain"), (3, "http://[", "<article><p>a &nbsp; b<br>c</article>"),
        (4, "http://x.example", "<" * 3000), (5, "http://x.example", "<div>" * 5000 + "deep"), (6, None, long), (6, None, long),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumns({c: F.lit(1) for c in ("key", "host", "content", "blocks", "text")})
    rows = extract_text(table).collect()
    texts = {r.page_id: r.text for r in rows}
    assert len(rows) == 8 and texts[1] == texts[2] == "" and texts[None] == "plain" and texts[5] == "deep"
    assert texts[6] == "\n".join(["a b"] * 50000)
    assert extract_text(table.limit(0)).count() == 0
