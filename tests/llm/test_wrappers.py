"""Main text of pages on hosts with several layouts, and of broken pages."""

from __future__ import annotations

import time

from clima.llm import wrappers


def test_a_host_may_mix_pages_with_and_without_an_article(spark):
    pages = {
        1: ("<body><nav>Home</nav><article><h2 id='notice'>Notice period</h2><p>One</p></article><div>Else</div></body>",
            "Notice period\n\nOne"),
        2: ("<body><nav>Home</nav><div><p>Two</p></div><div id='comments'>Nice!</div></body>", "Two"),
        3: ("<div class='ad'>Buy</div>", ""), 4: (None, ""), 5: ("a <b title='>'>bold</b> &lt;word", "a bold <word"),
    }
    rows = [(n, "http://a.example/x", html, "clash") for n, (html, _) in pages.items()]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string, slots string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in wrappers.extract_main_text(docs).collect()}
    assert found == {n: (text, len(text)) for n, (_, text) in pages.items()}
    assert wrappers.extract_main_text(docs.limit(0)).count() == 0


def test_a_million_characters_of_broken_tags_take_seconds():
    begun = time.process_time()
    for part in ("<a", "<a ", "<!", "< ", "<a b='", '<p "x" '):
        list(wrappers.blocks(part * (1_000_000 // len(part))))
    list(wrappers.blocks("<" + "a" * 1_000_000))
    assert time.process_time() - begun < 30
