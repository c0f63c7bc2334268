import math
from collections import Counter

import pytest

from ledgerly.llm.page_text import branch_place, page_texts, place_importance, read_page

# Made-up pages for the tests.
SCHEMA = "page_id long, url string, html string, text string, low int"


def text_of(html):
    return "\n".join(read_page(html)[0])


@pytest.mark.parametrize(("html", "text"), [
    ("", ""),
    ("just  text &amp; more", "just text & more"),
    ("<article><h1>A&nbsp;title</h1><p><b>Bold <i>text</i>.<br><p>Next\n one</article>", "A title\nBold text.\nNext one"),
    ("<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body class='with-sidebar'><nav><ul><li><a href='/x'>Menu</a></ul></nav><p>Text</body>", "Text"),
    ("<header>Site</header><article><header><h1>Head</h1></header><p>1 &lt; 2 < 3</p><div class='comments'><p>Reader</div></article><footer>F</footer>", "Head\n1 < 2 < 3"),
    ("<div id=sidebar>S</div><div class='cookie-notice'>C</div><form>F<input></form><main>Text<aside>A</aside>more</main>", "Text\nmore"),
    ("<div class='page menu-left'><article>Kept</article></div><!-- <p>no</p> --><p title='a > b'>Yes</p>", "Kept\nYes"),
    ("<nav>Unclosed menu<div><p>x</div>", ""),
    ("<article><p title=it's>hello world</p><p>we don't stop</p><p>end</p></article>", "hello world\nwe don't stop\nend"),
    ("<p title='class=ad' data-class='ad'>Kept</p><p class = \"ad\">Left out</p><p \">\"Quoted\"</p>", 'Kept\n"Quoted"'),
], ids=range(10))
def test_blocks(html, text):
    assert text_of(html) == text


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "t", 1) for i, u, h in rows], SCHEMA)


def test_template_text_is_found_by_its_entropy(spark):
    rows = [(i, f"https://Site.example/{i}", f"<body><div class='x1'>Welcome to our site</div><div class='b{i}'>Story {i} of the day</div></body>") for i in range(40)]
    rows += [(100 + i, "http://other.example/", "<body><div>The same page</div></body>") for i in range(40)]
    rows += [(200 + i, f"http://few.example/{i}", f"<body><div class='x1'>Welcome</div><div>{i}</div></body>") for i in range(3)]
    found = {r.page_id: r.text for r in page_texts(pages(spark, rows)).collect()}
    assert found == {**{i: f"Story {i} of the day" for i in range(40)}, **{100 + i: "The same page" for i in range(40)}, **{200 + i: f"Welcome\n{i}" for i in range(3)}}


def test_sentences_and_headings_stay_whole_whatever_repeats(spark):
    rows = [(i, "http://a.example/", f"<p>Story {i}: the <b>Ministry</b> said 21 people came.</p><h2>Background</h2>") for i in range(30)]
    found = {r.page_id: r.text for r in page_texts(pages(spark, rows)).collect()}
    assert found == {i: f"Story {i}: the Ministry said 21 people came.\nBackground" for i in range(30)}


def test_the_site_is_judged_inside_articles_too(spark):
    box = "<section class='box'><h3>Our offer</h3><ul><li>One<li>Two</ul></section>"
    rows = [(i, "http://a.example/", f"<article><div>Text {i}</div><div class='s{i}'>{box}</div><p>End</p></article>") for i in range(30)]
    assert {r.text for r in page_texts(pages(spark, rows)).collect()} == {f"Text {i}\nEnd" for i in range(30)}
    assert text_of(rows[0][2]) == "Text 0\nOur offer\nOne\nTwo\nEnd"


def test_importance_is_the_larger_entropy(spark):
    texts = [f"t{i % 4}" for i in range(32)]
    rows = [(i, "http://a.example/", f"<div><ul><li>{t}</ul></div><section>{i}</section><dl>{'<h3></h3>' * (i % 2)}x</dl>") for i, t in enumerate(texts)]
    found = {r.place: r.importance for r in place_importance(pages(spark, rows)).collect()}

    def entropy(values):
        return -sum(n / 32 * math.log(n / 32) for n in Counter(values).values()) / math.log(32)
    div = branch_place(0, "div")
    assert found == pytest.approx({div: entropy(texts), branch_place(div, "ul"): entropy(texts), branch_place(0, "section"): 1.0,
                                   branch_place(0, "dl"): entropy(i % 2 for i in range(32))})


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", ""), (None, "no url", "<p>a</p>"), (3, "http://h/", "<p>" + "x " * 100_000), (3, "http://h/", "<p>é</p>"), (4, "http://h/", "<<<p <a"), (5, None, "<p>😀</p>")]
    found = {(r.page_id, r.url, r.text[:3], r.n_chars) for r in page_texts(pages(spark, rows)).collect()}
    assert found == {(1, None, "", 0), (2, "", "", 0), (None, "no url", "a", 1), (3, "http://h/", "x x", 199_999), (3, "http://h/", "é", 1), (4, "http://h/", "<<<", 7), (5, None, "😀", 1)}
    assert page_texts(pages(spark, rows).limit(0)).collect() == []
