"""Which part of a page counts as its article, on made-up pages."""

from __future__ import annotations

from repopulse.llm import html

STORY = "Words of story {0} that no other page has, number {0} of many."


def texts(spark, pages):
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in html.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_teaser_cards_lose_against_the_story(spark):
    card = "<article class='teaser'><h3>Read {0}</h3></article>"
    page = "<body><h2>Site</h2><div class='story'><h1>Title {0}</h1><p>" + STORY + "</p><p>More of {0} and its end.</p></div>" + card * 3 + "</body>"
    found = texts(spark, [page.format(i) for i in range(12)])
    assert found == [f"Title {i}\n\n{STORY.format(i)}\n\nMore of {i} and its end." for i in range(12)]


def test_labelled_sections_of_the_article_stay(spark):
    page = ("<body><nav>Home</nav><article><h1 id='social-history'>Title {0}</h1><p>" + STORY + "</p><section id='related-work'><p>Others {0}</p></section>"
            "<div id='comments'>Nice!</div><div class='share-bar'>Post it</div></article><article class='teaser'>Next</article></body>")
    found = texts(spark, [page.format(i) for i in range(12)])
    assert found == [f"Title {i}\n\n{STORY.format(i)}\n\nOthers {i}" for i in range(12)]


def test_deep_and_odd_pages_keep_their_text(spark):
    deep = ["<b>" * 3000 + "bold", "<div>" * 3000 + "below" + "</div>" * 3000, "<ul>" + "<li><ul>" * 2000 + "item"]
    assert texts(spark, [*deep, None, "", "<p", "a < b &amp; c"]) == ["bold", "below", "item", "", "", "", "a < b & c"]
