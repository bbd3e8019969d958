"""Main text of made-up pages with known articles, and tree matching against all alignments."""

import html
import random
import re

from tillstar.llm.wrappers import extract_text, match_trees, read_page, tree

SCHEMA = "page_id long, url string, html string"


def texts(spark, rows):
    return {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def body(markup):
    return "\n".join(text for *_, text in read_page(markup)[1])


def test_elements_without_main_text():
    page = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
      <header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div id="cookieNotice">We use cookies</div>
      <article><header><h1>Cats &amp; dogs</h1><p>by A. Writer</p></header><p>One <b>bold<br>word</b><p>Two&nbsp;&#8212; <span class="ad">Buy<div>now</div></span> three
      <table><tr><td>cell<td>other</table>tail<form>Name</form><ul><li>a<li>b</ul><div hidden>x</div><section class="comments"><p>First!</p></section></article>
      <aside>More</aside><footer>&copy; us</footer></body></html>"""
    assert body(page) == "Cats & dogs\nOne bold word\nTwo — three\ncell\nother\ntail\na\nb"


def test_broken_markup():
    assert body("<article><p>one<p>two &am") == "one\ntwo &am"
    assert body("<p>one</div></p>two<foo") == "one\ntwo"
    assert body("a < b <!-- c --> d") == "a < b d"
    assert body("<div>" * 5000 + "x" + "</div>" * 5000 + "y") == "x\ny"
    assert body("<main>m</main><p>other") == "m" and body(None) == body("") == ""


def page(i, text, extra=""):
    return f"<div class=top><a href=/{i}>Link {i}</a> <a href=/>more</a></div>{extra}<div class=text><h2>Title {i % 7}</h2><p>{text}</p></div><div class=end>Fixed words</div>"


def test_template_of_a_host(spark):
    rows = [(i, f"https://One.example/{i}", page(i, f"text {i}", "<ul><li>extra" if i % 3 == 0 else "")) for i in range(30)]
    rows += [(100 + i, f"http://few.example:80/{i}", page(i, f"text {i}")) for i in range(3)]  # too few pages to learn from
    rows += [(200 + i, "http://copies.example/", page(0, "copied")) for i in range(20)]
    rows += [(300, None, page(1, "text")), (301, "no host", None), (302, "http://one.example", ""), (303, "http://new.example", "<p>" + "w " * 100_000)]
    got = texts(spark, rows)
    assert len(got) == len(rows)
    for i in range(30):
        assert got[i] == f"Title {i % 7}\ntext {i}" or i % 3 == 0
    assert got[100] == "Title 0\ntext 0\nFixed words"  # a place that mostly holds links is a menu on few pages too
    assert "copied" in got[200] and "text" in got[300] and got[301] == got[302] == "" and len(got[303]) == 199_999


def test_copies_of_an_article_stay_whole(spark):
    article = "<article><h1>Same</h1><p>{}</p></article>"
    rows = [(i, "http://a.example/", article.format("copy")) for i in range(40)] + [(i, "http://a.example/", article.format(f"own {i}")) for i in range(40, 60)]
    got = texts(spark, rows)
    assert got[0].endswith("copy") and got[50].endswith("own 50")


def test_no_rows_and_clashing_columns(spark):
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([(1, "http://a", "<p>x", "mine", 3, "h")], SCHEMA + ", text string, blocks int, host string")
    assert extract_text(one).first().asDict() == {"page_id": 1, "url": "http://a", "blocks": 3, "host": "h", "text": "x"}


def test_pages_table(spark, data_dir):
    """The table's pages keep their text in headings and paragraphs of one article."""
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    for r in pages.collect():
        inside = re.search(r"<article>(.*?)(</article>|\Z)", r.html or "", re.S)
        parts = [re.sub(r"\s+", " ", html.unescape(re.sub("<[^>]+>", " " if "<br" in x else "", x))).strip() for x in re.split("</?(?:p|h1)>", inside[1])] if inside else []
        assert got[r.page_id] == "\n".join(x for x in parts if x)


def test_tree_matching():
    rng = random.Random(2)

    def grow(depth):
        inner = [grow(depth - 1) for _ in range(rng.randint(0, 3))] if depth else []
        return rng.choice("ab") + (f"({','.join(dict.fromkeys(inner))})" if inner else "")

    def best(one, other, a=0, b=0):
        if one[a][0] != other[b][0]:
            return 0

        def aligned(x, y):
            return max(aligned(x[1:], y), aligned(x, y[1:]), best(one, other, x[0], y[0]) + aligned(x[1:], y[1:])) if x and y else 0

        return 1 + aligned(one[a][1], other[b][1])

    for _ in range(200):
        one, other = tree(grow(3)), tree(grow(3))
        partners = match_trees(one, other)
        matched = [(a, b) for a, b in enumerate(partners) if b >= 0]
        assert len(matched) == best(one, other) == len({b for _, b in matched})
        assert all(one[a][0] == other[b][0] for a, b in matched) and matched == sorted(matched) and [b for _, b in matched] == sorted(b for _, b in matched)
