"""Main text of made-up pages."""

import random
import time

import pytest

from tidewater.llm import pages

ARTICLE = ("<article class=post><header><h1>A &amp; B</h1></header>\n<p><b>One\n  two<br>three<p>fo<i>u</i>r &lt;5&gt;</p><ul><li>five<li>six</ul>"
           "<aside>see also</aside><div class='ad box'>buy</div></article>")
FRAME = ("<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var x='</p><p>no</p>';</script></head><body>"
         "<nav><ul><li><a href='/x>y'>menu</a></ul></nav><!-- <p>note</p> --><div id=cookie-notice>accept</div>{}"
         "<section id='comments'><p>first!</p></section><form><label>mail</label><input></form><footer>&copy; us</footer></body></html>")
MAIN = "A & B One two three four <5> five six"


def table(spark, rows):
    return spark.createDataFrame([(i, u, h, "x") for i, u, h in rows], "page_id long, url string, html string, text string")


def alone(page):
    """The main text of a page without a template."""
    return pages.main_text(pages.blocks(page)[0], pages.Template({}))


def test_article_only():
    assert alone(FRAME.format(ARTICLE)) == MAIN
    assert alone("just text & more") == "just text & more"
    assert alone("<p>open <b>bold</p") == "open bold</p"
    assert alone("") == "" and alone("<script>x") == ""


def test_template_finds_what_all_pages_say(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdef", k=5))
    texts = [" ".join(word() for _ in range(30)) for _ in range(12)]
    page = "<html><body><div class=top>Welcome to this site</div><div class=x1>{}<p>{}</p></div><div class=end>Made with care</div></body></html>"
    rows = [(i, f"http://u@Site.example:80/{i}", page.format(t, "again")) for i, t in enumerate(texts)]
    rows += [(20, "https://other.example", FRAME.format(ARTICLE)), (21, None, None), (21, None, None), (22, "", ""), (None, "site.example", "<p>x")]
    got = pages.extract(table(spark, rows)).collect()
    want = [(i, f"http://u@Site.example:80/{i}", f"{t} again") for i, t in enumerate(texts)]
    want += [(20, "https://other.example", MAIN), (21, None, ""), (21, None, ""), (22, "", ""), (None, "site.example", "x")]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert pages.extract(table(spark, [])).collect() == []


def test_repeated_articles_stay(spark):
    rows = [(i, "http://a.example/", FRAME.format(ARTICLE)) for i in range(9)]
    assert {r.text for r in pages.extract(table(spark, rows)).collect()} == {MAIN}


def test_template_decides_beside_and_inside_articles(spark):
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices("abcdef", k=5)) for _ in range(40)) for _ in range(12)]
    beside = "<html><body><div class=text><p>{}</div><article><p>Teaser {}</p></article><div class=end>Made with care</div></body></html>"
    inside = "<html><body><main><div class=top>Welcome to this site</div><div class=text>{}</div><div class=by>{}</div></main><div class=x>{}</div></body></html>"
    rows = [(i, "http://a.example/", beside.format(t, i)) for i, t in enumerate(texts)]
    rows += [(100 + i, "http://b.example/", inside.format(t, f"By {i}", f"{i} readers")) for i, t in enumerate(texts)]
    got = {r.page_id: r.text for r in pages.extract(table(spark, rows)).collect()}
    assert got == {i: t for i, t in enumerate(texts)} | {100 + i: f"{t} By {i}" for i, t in enumerate(texts)}


def test_names_around_the_article_do_not_drop_it():
    for name in ("no-sidebar", "has-header", "content-with-sidebar", "sidebar", "widget login"):
        assert alone(f"<html class='{name}'><body class='{name}'><p>Text</body></html>") == "Text"
        assert alone(f"<body><div class='{name}'><article>Text<div class=share>tell</div></article><div class=comments><article>first!</article></div></div></body>") == "Text"
    assert alone("<body><div class=content-with-sidebar>Text</div><div class='box site-footer'>us</div></body>") == "Text"


@pytest.mark.parametrize("copies", [2, 4])
def test_article_text_that_all_pages_share_stays(spark, copies):
    page = "<body><div class=top>Welcome</div><article><p>Text {}</p><figcaption>Photo: our staff</figcaption><ul><li>Yes</li></ul></article><div class=end>Made with care</div></body>"
    rows = [(i, "http://a.example/", page.format(i)) for i in range(copies)]
    assert {r.page_id: r.text for r in pages.extract(table(spark, rows)).collect()} == {i: f"Text {i} Photo: our staff Yes" for i in range(copies)}


@pytest.mark.parametrize("part", ["<a ", "<a href=\"", "<a x='>' ", "<!-- ", "<div>", "<p", "</", "<script>", "<li>x", "\"<b'"])
@pytest.mark.parametrize("last", ["", ">", "'>\""])
def test_malformed_pages_take_no_time(part, last):
    start = time.process_time()
    pages.blocks("<p>Text</p>" + part * (1_000_000 // len(part)) + last)
    assert time.process_time() - start < 20


def test_comments_and_tags_without_an_end():
    assert alone("a <!-- b <p>c") == "a" and alone("<p>a</p> b <!-- c") == "a b"
    assert alone('<p title="x>a</p>b') == "a b"
    assert alone("<div>" * 1000 + "a" + "</div>" * 1000 + "<p>b") == "a b"
