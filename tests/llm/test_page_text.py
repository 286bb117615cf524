"""Main text of web pages. All pages are made up for these tests."""

from __future__ import annotations

import random
import time

import pytest

from starloom.llm import page_text
from starloom.llm.markup import blocks

PAGE = "page_id bigint, url string, html string, text int, host string, removed string"


def _texts(spark, pages: list[tuple]) -> list[str]:
    rows = [(k, url, html, 1, "kept", "kept") for k, (url, html) in enumerate(pages)]
    return [row["text"] for row in page_text.main_texts(spark.createDataFrame(rows, PAGE).repartition(3)).orderBy("page_id").collect()]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("just &lt;text&gt; &amp;amp; more", "just <text> &amp; more"),
        ("<head><title>No</title><style>p{}</style></head><h1>One</h1><p>two\n <b>three<br>four<p>five</b>", "One\ntwo three four\nfive"),
        ("<header>Site</header><nav>a</nav><main><header><h1>Title</h1></header><p>x<script>var t='</p>'</script>y</main><footer>f", "Title\nxy"),
        ("<article><p>a<!-- <p>no</p> -->b</p><aside>no</aside><div id=comments><article><p>no</article></div><form>no</form></article><p>no", "ab"),
        ('<article>1 < 2 <span class="ad">no</span>and<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></article>', "1 < 2 and\na\nb\nc d\ne"),
        ('<body class="with-sidebar"><div class="cookie-notice">no</div><div class="text">yes</div>', "yes"),
        ("<p>kept</p><!-- never closed <p>no</p>", "kept"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_pages_are_judged_by_their_markup(html, text):
    assert page_text._text(html or "", set()) == text


def test_branches_that_a_site_repeats_are_removed(spark):
    rng = random.Random(2)
    notices = ["Read our terms", "Try the app"]

    def page(k: int) -> str:
        return f"<div class='top-{k}'><p>{notices[k % 2]}</div><div><section><p>Story {rng.random()}</p></section><p>End {k}</p></div>"

    site = [("http://Site.example/%d" % k, page(k)) for k in range(40)]
    # Without a host, or with few pages, nothing tells that a branch is repeated.
    others = [(None, page(0)), ("http://small.example/", page(0)), ("http://SITE.example/last", "<div class='top-9'><p>Read our terms</div>"), site[3], (None, None)]
    found = _texts(spark, site + others)
    assert all(text.startswith("Story") and text.endswith(f"End {k}") for k, text in enumerate(found[:40]))
    assert [text.split("\n")[0] for text in found[40:43]] == ["Read our terms"] * 3
    assert found[43:] == [found[3], ""]


def test_an_article_that_a_site_repeats_stays(spark):
    pages = [("http://copies.example/%d" % k, f"<nav>{k}</nav><article><p>The same story.</article>") for k in range(12)]
    assert _texts(spark, pages) == ["The same story."] * 12


def test_time_grows_with_the_length_of_hostile_pages():
    started = time.monotonic()
    for part in ('<a "', "<!--", "<", "<a href=\"", "<div>", "</b>", "<p><b class='ad'>", "<blockquote>", "&"):
        list(blocks(part * 40_000))
    assert time.monotonic() - started < 30


def test_no_pages_give_no_texts(spark):
    assert page_text.main_texts(spark.createDataFrame([], PAGE)).count() == 0
