"""Extraction from small made-up pages."""

import time

import pytest

from wxlake.llm import html_text as H

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header class="top"><a href="/">Home</a></header><nav><ul><li>One</li></ul></nav><div class="box-ad">Buy</div>
<div class="x1"><span>Site motto</span></div><!-- <p>no</p> -->
<article><h1>Title &amp; more</h1><p><b>First
  line<br>goes&nbsp;on</b><p>Second &lt;b&gt;<form>Name <input></form><p>{own}</p><div class="comments"><p>Nice!</p></div></article>
<aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_markup_rules():
    text = H.main_blocks(PAGE.format(own="A > B"))[0]
    assert text == ["Title & more", "First line goes on", "Second <b>", "A > B"]
    assert H.main_blocks("plain <i>text</i> &eacute; <p>and a < b")[0] == ["plain text é", "and a < b"]
    assert H.main_blocks("")[0] == [] and H.main_blocks("<script>never closed")[0] == []


def test_an_article_keeps_sections_named_like_boilerplate():
    html = '<article><section id="social-science">A</section><div class="share-price">B</div><div class="box share">C</div></article>'
    assert H.main_blocks(html)[0] == ["A", "B"]


@pytest.mark.parametrize("part", ["<a ", "<div>", "<div>x", "<!", "<a '", '<a "\'', "<p>x</b>", "<i></p>", "<!--", "<script>", "<div></div>x"])
def test_long_broken_pages_take_little_time(part):
    """A megabyte of made-up markup that is never closed."""
    started = time.process_time()
    H.main_blocks(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 5


def test_recurring_subtrees_of_a_host_go(spark):
    page = '<div class="x{i}"><em>Our motto</em></div><div><p>Text number {i}</p></div><p>Shared words</p>'
    same = page.replace('x{i}', 'x')
    rows = [(i, f"https://a.example/{i}", same.format(i=i), "t") for i in range(6)]
    rows += [(10, "https://b.example/", same.format(i=10), "t"), (11, None, same.format(i=11), "t"), (12, "https://a.example/x", None, "t"),
             (13, "bad", "", "t"), (0, "https://a.example/0", same.format(i=0), "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [(r.page_id, r.text, r.n_chars) for r in H.extract_main_text(pages).collect()]
    assert len(got) == len(rows)
    texts = {i: t for i, t, _ in got}
    assert texts[1] == "Text number 1" and texts[10] == "Our motto\nText number 10\nShared words"
    assert texts[11].startswith("Our motto") and texts[12] == texts[13] == ""
    assert all(n == len(t) for _, t, n in got)
    assert H.extract_main_text(pages.limit(0)).collect() == []


def test_a_box_on_few_pages_of_a_large_host_goes(spark):
    rows = [(i, f"https://a.example/{i}", f"<div>Text number {i}</div>" + "<div>Our offer</div>" * (i < 5)) for i in range(100)]
    rows += [(i, f"https://a.example/{i}", "<div>One text under many addresses</div>") for i in range(100, 106)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in H.extract_main_text(pages).collect()}
    assert texts == {i: f"Text number {i}" if i < 100 else "One text under many addresses" for i in range(106)}


def test_headings_above_own_text_may_recur(spark):
    page = "<h2>Methods</h2><p>Text {i}</p><h2>Related</h2><div>Our offer</div>"
    rows = [(i, f"https://a.example/{i}", page.format(i=i)) for i in range(5)]
    texts = {r.page_id: r.text for r in H.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"Methods\nText {i}" for i in range(5)}


def test_article_paragraphs_may_recur(spark):
    rows = [(i, f"https://a.example/{i}", "<article><h1>Same</h1><p>Same text</p></article><div>Below</div>") for i in range(9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.text for r in H.extract_main_text(pages).collect()} == {"Same\nSame text"}
