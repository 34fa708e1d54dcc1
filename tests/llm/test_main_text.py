"""Main text of pages: block by block on odd markup, and on layouts that the network has not seen."""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pytest

from tablemill.llm.main_text import LayoutWriter, PageBlocks, extract, fit_labeller, page_texts
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def pages(spark):
    return spark.read.parquet(data_dir("sf0.01") + "/pages.parquet")


@pytest.fixture(scope="module")
def labeller(pages):
    return fit_labeller([row.html for row in pages.orderBy("page_id").limit(150).collect()])


@pytest.mark.parametrize("html,texts", [
    ("", []),
    ("plain  text\n here", ["plain text here"]),
    ("a &lt;b&gt; &amp;amp; &eacute;&#33;<br>c&nbsp;d", ["a <b> &amp; é! c d"]),
    ("<p>one<p>two <b>bold</b>er<div>three</div>four", ["one", "two bolder", "three", "four"]),
    ("<title>t</title><script>'</p>' < 1</script>x<style>p > a {}</style> y<!-- <p>no</p> -->z", ["x", "yz"]),
    ("<p title='a > b' class=\"c\">x</p><P>1 < 2</P></nothing>", ["x", "1 < 2"]),
    ("<ul><li>a<li><a href=/>b</a></ul><table><tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
    ("<button>open for ever<p>x", ["open for ever", "x"]), ("<script>open for ever<p>x", []),
    ("<p>cut<!-- off", ["cut"]), ("<p>cut<a href='x", ["cut"]), ("<p>cut &am", ["cut &am"]), ("x<", ["x<"]),
])
def test_blocks(html, texts):
    assert PageBlocks(html).texts == texts


def test_very_deep_and_long_pages_take_little_time():
    assert len(PageBlocks("<div><b>x" * 50_000).texts) == 50_000
    assert PageBlocks("<button><p 'a=\"" * 50_000).texts == []


def test_unseen_layouts(labeller, pages):
    sentences = {text for row in pages.orderBy("page_id", ascending=False).limit(50).collect()
                 for text in PageBlocks(row.html).texts}
    writer, right = LayoutWriter(sorted(sentences), seed=77), []
    for _ in range(400):
        html, labels = writer.page()
        article = "\n".join(text for text, label in zip(PageBlocks(html).texts, labels) if label)
        right.append(extract(labeller, [html]) == [article])
    assert np.mean(right) > 0.9


def test_a_page_of_another_make(labeller):
    # Made up for the test.
    html = """<body><div id="cookie-notice"><p>We use cookies to improve our site.</p></div><header><h2>Daily Post</h2></header>
      <ul class="main-menu"><li><a href=/>Home</a><li><a href=/n>News</a></ul>
      <main><h1>River rises</h1><p>The river rose by two metres on Monday.</p><div class="ad-slot">Buy new boots today.</div>
      <p>Nobody was hurt.</p></main><div class="sidebar"><h3>Related</h3><ul><li><a href=/a>Older floods</a></ul></div>
      <section id="comments"><div class="comment"><p>I saw it myself, it was terrible.</p></div></section>
      <form class="search"><p>Search this site</p></form><footer><p>© Daily Post</p></footer></body>"""
    assert extract(labeller, [html]) == ["River rises\nThe river rose by two metres on Monday.\nNobody was hurt."]


def test_table(spark, pages):
    extra = spark.createDataFrame([(-1, None, None), (-2, "u", ""), (-3, "u", "<nav><a href=/>only a menu</a></nav>")],
                                  "page_id long, url string, html string")
    got = page_texts(pages.unionByName(extra).selectExpr("*", "1 AS text", "2 AS n_chars")).collect()
    assert len(got) == pages.count() + 3
    htmls = {row.page_id: row.html for row in pages.collect()}
    for row in got:
        article = re.search("<article>(.*)</article>", htmls.get(row.page_id, ""), re.S)
        blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks]
        assert row.text == "\n".join(block for block in blocks if block)
        assert row.n_chars == len(row.text)
    assert page_texts(extra.limit(0)).count() == 0
