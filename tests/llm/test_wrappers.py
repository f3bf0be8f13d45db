"""Main text of web pages. All pages are made up for the test."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from isotherm.llm.markup import read_page
from isotherm.llm.wrappers import align, article_texts, extract_main_text, main_text


def _text(page):
    return main_text(page, None, None, None)


@pytest.mark.parametrize("page,expected", [
    ("", ""),
    ("just text", "just text"),
    ("<p>One<p>Two <b>bold</b>ly<br>on &amp; on &amp;amp; &copy;", "One\nTwo boldly on & on &amp; ©"),
    ("<html><head><title>T</title></head><body><header>Site</header><article><header><h1>Head</h1></header>"
     "<p>Body\n\t text</p><form>Mail<input></form><section class='comments'><p>First!</p></section></article>"
     "<p>Elsewhere</p></body></html>", "Head\nBody text"),
    ("<div class='ad'>Buy</div><div class=added>Kept</div><div id=\"cookie-notice\">Accept</div>", "Kept"),
    ("<nav><a href='/'>Home</a></nav><main><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></main><footer>f</footer>", "a\nb\nc\nd"),
    ("<p>a < b and 1<2</p><script>if (a < b) { '</p>' }</script><style>p{}</style>c", "a < b and 1<2\nc"),
    ("<p>kept<!-- lost --> too</p><!-- never closed <p>lost</p>", "kept too"),
    ("<p>kept</p><a href='x>lost</a><p>after</p>", "kept\nlost\nafter"),
    ("<p>kept</p><script>lost", "kept"),
    ("<p>kept</p><a href=\"/cut", "kept"),
    ("</div></p><p>a</b></p></section>b", "a\nb"),
    ("<aside><div><p>lost</p></div></aside><p hidden>lost</p><p>kept</p>", "kept"),
])
def test_single_pages(page, expected):
    assert _text(page) == expected


def test_deep_and_large_pages_lose_nothing():
    deep = "<div>" * 5000 + "<p>deep</p>" + "</div>" * 5000 + "<p>after</p>"
    assert _text(deep) == "deep\nafter"
    many = "".join(f"<div class='{'x' * (i % 7)}'><section>{i}</section></div>" for i in range(3000))
    assert _text(f"<div>{many}</div><nav>lost</nav><article>kept</article>") == "kept"
    assert _text(many) == "\n".join(map(str, range(3000)))
    assert len(read_page(many).outline.split("\n")) < 400


def test_alignment_keeps_names_parents_and_order():
    a = read_page("<div>x</div><section><h1>t</h1><p>u</p></section><div>v</div>").outline
    b = read_page("<section><div>n</div><p>u</p></section><div>v</div><table></table>").outline
    left, right = a.split("\n"), b.split("\n")
    pairs = align(a, b)
    assert all(left[x].split()[1] == right[y].split()[1] for x, y in pairs.items())
    assert all(x == 0 or pairs[int(left[x].split()[0])] == int(right[y].split()[0]) for x, y in pairs.items())
    assert [left[x].split()[1] for x in sorted(pairs)] == ["html", "section", "p", "div"]
    assert sorted(pairs.values()) == [pairs[x] for x in sorted(pairs)]


def _site(i, extra=""):
    links = "".join(f"<li><a href='/{i}{j}'>Topic {i}{j}</a></li>" for j in range(4))
    return (f"<body><div class='top'>Daily Paper</div>{extra}<div class='list'><ul>{links}</ul></div><div class='text'>"
            f"<h2>Story {i}</h2><p>What happened on day {i}.</p><p>The end of {i}.</p></div><div class='low'>All rights reserved</div></body>")


def test_constant_text_and_menus_are_learnt_from_a_host(spark):
    """Nothing marks the article here; alignment finds it also where a page has
    one element more. Copies on another host aren't taken for a template."""
    rows = [(i, f"https://a.example.org/{i}", _site(i, "<div class='x'>Late news</div>" if i == 3 else "")) for i in range(20)]
    rows += [(100 + i, f"https://b.example.org/{i}", "<div><p>The same story.</p></div>") for i in range(20)]
    rows += [(200, None, "<p>no url</p>"), (201, "not a url", "<p>x</p>"), (202, "https://a.example.org/e", None), (203, None, "")]
    rows += [rows[0]]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'z' AS text", "1 AS host")
    got = Counter((r.page_id, r.text) for r in extract_main_text(df).collect())
    expected = Counter((i, f"Story {i}\nWhat happened on day {i}.\nThe end of {i}.") for i in range(20))
    expected[3, "Story 3\nWhat happened on day 3.\nThe end of 3."] = 0
    expected[3, "Late news\nStory 3\nWhat happened on day 3.\nThe end of 3."] = 1
    expected[0, "Story 0\nWhat happened on day 0.\nThe end of 0."] = 2
    expected.update((100 + i, "The same story.") for i in range(20))
    expected.update([(200, "no url"), (201, "x"), (202, ""), (203, "")])
    assert got == +expected
    assert extract_main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_all_pages_give_their_articles(spark, request, folder):
    """The articles of these pages are marked, which a plain cut can use."""
    data_dir = request.getfixturevalue(folder)
    expected = Counter()
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = re.search(r"<article>(.*?)(</article>|$)", page["html"] or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?(?:b|br)>", " ", article[1])) if article else []
        text = "\n".join(b for b in (" ".join(html.unescape(b).split()) for b in blocks) if b)
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert Counter(tuple(r) for r in article_texts(spark, data_dir).collect()) == expected
