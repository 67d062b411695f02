"""Pages whose layout wraps the article in forms, headers or very many elements; all made up."""

from __future__ import annotations

import time

from tidemark.llm.html_text import main_text

PROSE = ["The river rose in the night, and by morning the lower road was gone.",
         "People came with boats, ropes and bread, and stayed until the water fell."]
ARTICLE = "<article>" + "".join(f"<p>{text}</p>" for text in PROSE) + "</article>"


def test_form_around_the_whole_page():
    search = "<form><label>Find a page</label><input><p>Type a word, then press the key.</p></form>"
    page = f"<body><form id=aspnet><div>{search}{ARTICLE}</div></form></body>"
    assert main_text(page) == main_text(page.replace("<article>", "<div>").replace("</article>", "</div>")) == "\n".join(PROSE)


def test_comment_form_under_the_article_goes():
    form = "<form><p>Leave a reply, your address will not be shown.</p><textarea>text</textarea></form>"
    assert main_text(ARTICLE + form) == main_text(ARTICLE.replace("</article>", form + "</article>")) == "\n".join(PROSE)


def test_header_of_an_article_keeps_its_title():
    inner = ARTICLE.replace("<article>", "<article><header class='entry-header'><h1>The flood</h1></header>")
    assert main_text(f"<header><h1>Site name</h1></header>{inner}") == "\n".join(["The flood", *PROSE])


def test_deeply_nested_pages_take_seconds():
    began = time.process_time()
    depth = 50_000
    assert main_text("<div>" * depth + ARTICLE + "</div>" * depth) == "\n".join(PROSE)
    assert "b" in main_text("<div class=menu>a</div><section><div>b, c</div>" * depth)
    main_text("<span>" * depth + "</i>" * depth)
    assert time.process_time() - began < 20
