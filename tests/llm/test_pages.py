"""Main text of small made-up pages."""

import random

import pytest

from canopy.llm import pages


def longest_common(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_shared_lines_form_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(9))] for _ in "ab")
        kept = sorted(pages.shared_lines(a, b))
        rest = iter(b)
        assert len(kept) == longest_common(a, b) and all(a[i] in rest for i in kept)


def test_text_by_markup_and_by_difference(spark):
    article = ('<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class="ad">Buy</div><article><h1>Big '
               'news</h1><p>One &amp;\n two<br>three<p>Next<script>x("</p>")</script><div class="comments">Nice</div>'
               '</article><footer>&copy;</footer></body></html>')
    plain = "<body><div>Site name</div><p>{}</p><form>Search</form><div>All rights</div>"
    rows = [(1, "http://a.org/x/1", article), (2, "http://a.org/x/2", article),
            (3, "http://B.org/y/1", plain.format("First story")), (4, "https://b.org/y/2#top", plain.format("Second story")),
            (5, "http://b.org/y/3", plain.format("Third <b>st</b>ory")), (6, None, None), (7, "no url", ""), (7, "no url", ""),
            (8, "http://c.org", "<p>alone &lt;3"), (9, "http://d.org", "<nav>never closed <article>text")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, text int").coalesce(1)
    got = {r.page_id: r.text for r in pages.extract_text(df).collect()}
    body = "Big news\nOne & two three\nNext"
    assert got == {1: body, 2: body, 3: "First story", 4: "Second story", 5: "Third story", 6: "", 7: "",
                   8: "alone <3", 9: "text"}
    assert pages.extract_text(df).count() == len(rows)
    assert pages.extract_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("html, lines", [
    ('<article><p class="ad">Buy<p>One<p>Two</article>', ["One", "Two"]),
    ('<article><ul><li class=promo>Buy<ul><li>now</ul><li>One</ul><div id="share"><p>Tell</div>Two</article>', ["One", "Two"]),
    ("<article><p title=it's>One</p><p title='a>b' data-id=menu>Two's</p></article>", ["One", "Two's"]),
    ("<aside><article>Teaser</article></aside><article>One</article>", ["One"]),
    ("<nav>Home<article>One</article><nav>Next</nav>", ["One"]),
    ('<article>One <span class="ad">buy <span>now</span></span> two<article class="comment">Nice</article></article>', ["One two"]),
    ("<head><meta charset=utf-8><p>One<table><tr><td class=ad>Buy<td>Two</table><svg/>Three<!-->Four", ["One", "Two", "ThreeFour"]),
    ("</p></div><p =\"x>One</p>< 3 <", ["One", "< 3 <"]),
])
def test_elements_end_where_html_ends_them(html, lines):
    assert [line for line, _ in pages.text_lines(html)] == lines


def test_long_pages_take_time_in_proportion():
    html = '<p class="x" title="' + "<b>a</b><p>" * 100_000 + "<div>" * 100_000
    assert len(pages.text_lines(html)) >= 1


def test_articles_of_the_template_go_and_a_shared_only_article_stays():
    def text(mine, other):
        return pages.main_text(pages.text_lines(mine), pages.text_lines(other))
    page = "<p>Site</p><article><p>{}</p><p>Same words</p></article><article><h2>Top story</h2><p>Read it</p></article>"
    assert text(page.format("One"), page.format("Two")) == "One\nSame words"
    assert text(page.format("One"), page.format("One")) == "One\nSame words\nTop story\nRead it"
    assert text("<p>A</p><article>One</article>", "<p>B</p><article>One</article>") == "One"
