"""Main text of made-up pages whose article is known."""

from __future__ import annotations

import html
import random

from sanatorio.llm.main_text import article_text, extract_main_text
from tests.llm.samples import odd_texts

LONG = "This sentence is long enough to stand out from the menus and notices around it, whatever they say."


def test_marked_article_of_any_length():
    page = ("<!DOCTYPE html><html><head><title>T</title><script>if (a<b) x='</p>';</script></head><body>"
            "<header><h1>Site</h1></header><nav><ul><li><a href='/a'>One<li><a href='/b'>Two</a></ul></nav>"
            "<article class='post'><header><h1>A  &amp;\n B</h1></header><p><b>sh</b>ort<br>line &eacute;&#33;"
            "<p>more<div class='ad-box'>Buy this now</div><aside>Next to it</aside><p>end</p>"
            "<section id='comments'><article><p>A reader says something</p></article></section></article>"
            "<form><p>Your mail</p></form><!-- x > y --><footer>&copy; us</footer>")
    assert article_text(page) == "A & B short line é! more end"
    assert article_text("<body><article><p>Yes.</p></article><p>" + LONG) == "Yes."


def test_surge_and_dive_find_an_unmarked_article():
    menu = "".join(f"<li><a href='/{i}'>Link number {i}</a></li>" for i in range(9))
    page = (f"<body><div>Welcome</div><ul>{menu}</ul><h2>Title</h2><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>"
            f"<ul>{menu}</ul><div>All rights reserved</div></body>")
    assert article_text(page) == f"Title {LONG} Short. {LONG}"


def test_links_after_the_text_are_no_part_of_it():
    links = "".join(f"<p><a href='/{i}'>Read this too</a></p>" for i in range(5))
    assert article_text(f"<main><h1><a href='/'>Head</a></h1><p>Text with <a href='/'>a link</a>.</p>{links}</main>") == "Head Text with a link."


def test_made_up_pages_give_their_article_back():
    rng = random.Random(13)
    for _ in range(200):
        blocks = [" ".join(rng.choice(["a", "&", "<b>", "né", "word", "\"q\""]) for _ in range(rng.randrange(1, 30)))
                  for _ in range(rng.randrange(1, 12))]
        inner = "".join(f"<{tag}>{html.escape(b)}" + rng.choice(["", f"</{tag}>"] if tag == "p" else [f"</{tag}>"])
                        for b in blocks for tag in [rng.choice(["p", "p", "div", "h2"])])
        page = f"<html><body><div class='menu'>{LONG}</div><article>{inner}</article><div id='side-sidebar'>{LONG}</div>"
        assert article_text(page) == " ".join(blocks)


def test_odd_rows_and_clashing_columns(spark):
    pages = [*odd_texts(), "<", "<p", "a < b", "<article>", "<article><p>" + "word " * 300_000]
    df = spark.createDataFrame([(i, p, "x", 1) for i, p in enumerate(pages)], "page_id bigint, html string, text string, doc_id int")
    rows = {r.row.page_id: r for r in extract_main_text(df).collect()}
    assert len(rows) == len(pages) and rows[0].main == rows[1].main == rows[2].main == ""
    assert rows[len(pages) - 1].main == ("word " * 300_000).strip() and rows[5].row.text == "x"
    assert extract_main_text(df.limit(0)).count() == 0
