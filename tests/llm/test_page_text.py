import html
import re

import pytest

from vitrina.llm.page_text import extract, page_texts, with_main_text

# Pages made up for the tests.
PAGES = {
    "surroundings": ("""<body><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav>
        <div class="cookie-notice"><p>We use cookies, as everyone, everywhere, does.</p></div>
        <main><article><header><h1>Title</h1></header><p>One, two,<br>three &amp; <b>four</b>.<p>Five <script>no("</p>")</script>six.
        <form><p>Search, find, search again</p></form><aside>More, more, more</aside></article>
        <section id="comments"><article><p>First, I say, first!</p></article></section></main><footer>&copy; Site</footer>""",
                     "Title\nOne, two, three & four.\nFive\nsix."),
    "no article element": ("""<div class=sidebar><p>Latest news, old news, all news</p></div>
        <div id=content><h2>Head</h2><div><p>Hello, world</p><p>again, and again</p></div><ul><li>a<li>b</ul></div>
        <div><a href=1>one</a> <a href=2>two</a></div>""", "Head\nHello, world\nagain, and again\na\nb"),
    "lists and tables": ("<article><ul><li>a<li>b <ol><li>c</ol></ul><table><tr><td>1<td>2<tr><td>3</table></article>", "a\nb\nc\n1\n2\n3"),
    "misleading name": ("<div class=menu><p>Soup, bread, cheese</p></div>", "Soup, bread, cheese"),
    "no markup": (" just\n text ", "just text"),
    "broken": ("<article><p>open <b>bold <i>both</b> rest</div></p><p", "open bold both rest"),
    "empty": ("", ""), "null": (None, ""), "only surroundings": ("<nav>Home</nav><!-- x --><script>1", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_of_a_page(name):
    page, text = PAGES[name]
    assert extract(page) == text


def test_long_and_deep_pages():
    assert extract("<div>" * 20_000 + "deep") == "deep"
    assert extract("<article>" + "<p>word, word</p>" * 100_000).count("\n") == 99_999


def test_stored_pages_keep_their_whole_article(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = {r.page_id: r for r in page_texts(spark, folder).collect()}
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    assert len(found) == len(pages)
    for page in pages:
        article = re.search("<article>(.*?)</article>", page.html, re.S).group(1).replace("<br>", " ")
        blocks = [" ".join(html.unescape(re.sub("</?b>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert found[page.page_id].text == "\n".join(b for b in blocks if b)
        assert found[page.page_id].n_chars == len(found[page.page_id].text)


def test_odd_tables(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x"), (1, "<p>a", "x"), (None, None, None)], "page_id long, html string, text string")
    assert sorted((r.page_id or 0, r.text) for r in with_main_text(pages).collect()) == [(0, ""), (1, "a"), (1, "a")]
    assert with_main_text(pages.limit(0)).collect() == []
