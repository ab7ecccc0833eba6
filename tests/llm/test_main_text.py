"""Main text of web pages; all pages are made up for the test."""

from __future__ import annotations

import pytest

from lakeferry.llm.main_text import extract_main_text

SURROUNDED = """<!DOCTYPE html><html><head><title>Top &amp; co</title><script>if (a<b) "</p>"</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="x>y">Home</a></nav><div class="cookie-notice">We use cookies</div>
<article class="post"><header><h1>The  title</h1><span>by me</span></header><p>One &amp; two&nbsp;<b>bold<br>next</p><!-- <p>no</p> -->
<p>Caf&eacute; &lt;tag&gt; 3 < 4<ul><li>item</ul><aside>More</aside><form><p>Mail</p></form>
<section id="comments"><article class="comment"><p>First!</p></article></section></article><footer>&copy; us</footer></body></html>"""

OWN = [
    "Rivers carry sand from the hills down to the sea over many long years",
    "A clock with two bells needs more care than one that only has a single bell",
    "Bread that rests for a night tastes better and stays fresh for several days longer",
]


def unmarked(own: str, place: str) -> str:
    return (
        f"<div class='x1'>Start Offers Contact Help Search</div><div class='x2'><p>{own}</p><p>Written in {place}.</p></div>"
        "<div class='x3'>All our texts may be used freely by schools</div>"
    )


@pytest.fixture(scope="module")
def texts(spark):
    pages = [
        (1, "https://a.example/1", SURROUNDED),
        (2, "https://a.example/2", "<main><p>Only</p>text</main><p>outside</p>"),
        (3, "https://a.example/3", "<article><p>An article that was cut in the middle of a <b>wor"),
        (4, None, None), (5, "", ""), (6, "no address", "plain text &am"), (7, "https://a.example/7", "<nav>menu only</nav>"),
        (7, "https://a.example/7", "<nav>menu only</nav>"), (None, "https://a.example/8", "<article>" + "long word " * 50_000 + "</article>"),
        (9, "https://a.example/9", "<script>never closed <p>text</p>"),
    ]
    pages += [(20 + i, f"https://b.example/{i}", unmarked(own, "Rome")) for i, own in enumerate(OWN)]
    pages += [(30, "https://b.example/1?ref=feed", unmarked(OWN[1], "Rome")), (40, "https://c.example/", unmarked(OWN[0], "Bonn"))]
    frame = spark.createDataFrame([(*p, 3, "x") for p in pages], "page_id long, url string, html string, N_CHARS int, text string")
    rows = extract_main_text(frame).collect()
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) for r in rows)
    assert extract_main_text(frame.limit(0)).collect() == []
    return {r.page_id: r.text for r in rows}


def test_markup_shows_the_article(texts):
    assert texts[1] == "The title\n\nOne & two bold next\n\nCafé <tag> 3 < 4\n\nitem"
    assert texts[2] == "Only\n\ntext"
    assert texts[3] == "An article that was cut in the middle of a wor"
    assert texts[None] == " ".join(["long word"] * 50_000)


def test_pages_without_text_are_empty(texts):
    assert [texts[i] for i in (4, 5, 7, 9)] == ["", "", "", ""]
    assert texts[6] == "plain text &am"


def test_text_that_the_host_repeats_is_removed(texts):
    for i, own in enumerate(OWN):
        assert texts[20 + i].startswith(own) and "Offers" not in texts[20 + i] and "schools" not in texts[20 + i]
    assert texts[30] == texts[21]
    assert "Offers" in texts[40], "another host's pages say nothing about this one"
