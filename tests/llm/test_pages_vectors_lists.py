"""Main text, vector search and URL lists on small rows made up for the tests."""

import random
import time
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from huckline.llm import html_text, url_lists, vector_search
from tests.llm.rows import prose

PAGE = """<html><body class="with-sidebar"><header><a href=/>Site</a></header><div id="cookie-notice">We use cookies.</div>
<main><article><header><h1>Title &amp; more</h1></header><p>One <em>two</em>&nbsp;three.<p>Four<br>five &#8212; six
<div class="ad">Buy!</div><ul><li>a<li>b</ul><script>var x="</p>";</script><form><input>Sign up</form>
<section class="comments"><p>First!</section></article></main><aside>side</aside><footer>&copy;</footer>"""
PLAIN = """<div class=menu><ul><li><a href=1>Home</a><li><a>About</a></ul></div><div class="text"><h1>Head</h1>
<p>A long paragraph of text, with commas, and so on. It goes on for a while.</p><p>Short.</p></div><div class="footer">x</div>"""


@pytest.mark.parametrize("page, text", [
    (PAGE, "Title & more\nOne two three.\nFour five — six\na\nb"), (PLAIN, "Head\nA long paragraph of text, with commas, and so on. It goes on for a while.\nShort."),
    (None, ""), ("", ""), ("just &lt;text&gt;", "just <text>"), ('<p>open <a href="x>y">link</a> "<', 'open link "<'), ("<nav>only</nav>", ""),
    ("<article>" + "<p>same line</p>" * 3000 + "</article>", "\n".join(["same line"] * 3000))])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><div class="sidebar"><p>Aside.</p></div><article><p>{}</p></article></div>',
    '<article class="post comments-open"><p>{}</p></article><div class="comments"><article class="comment"><p>First!</p></article></div>',
    '<div id="page-with-menu"><div class="menu">Home</div><div><p>{}</p></div></div>'])
def test_a_name_alone_does_not_remove_the_text(page):
    text = "A long paragraph of text, with commas, and so on. It goes on for a while."
    assert html_text.main_text(page.format(text)) == text


PARAGRAPH = "A paragraph of the text, with commas, marks, and more; it goes on. " * 7


def test_text_beside_small_articles_is_found():
    teasers = "<article><h3>Other</h3><p>A short teaser.</p></article>" * 5
    page = f"<body><div><h1>Head</h1><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div><div>{teasers}</div></body>"
    assert html_text.main_text(page) == "\n".join(["Head", PARAGRAPH.strip(), PARAGRAPH.strip()])


def test_lists_tables_and_quotes_in_the_text_are_kept():
    inner = "<ul><li>One item.<li>Another.</ul><blockquote><p>Said.</p></blockquote><table><tr><td>1<td>2</table>"
    expected = [PARAGRAPH.strip(), "One item.", "Another.", "Said.", "1", "2", PARAGRAPH.strip()]
    assert html_text.main_text(f"<div><p>{PARAGRAPH}</p>{inner}<p>{PARAGRAPH}</p></div>") == "\n".join(expected)


def test_a_long_advert_does_not_replace_a_short_article():
    assert html_text.main_text(f'<div class="ad">{PARAGRAPH}</div><article><h1>Head</h1><p>Short.</p></article>') == "Head\nShort."


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, None)], "page_id long, url string, html string, text string")
    found = html_text.extract_main_text(pages).collect()
    n = len("Title & more\nOne two three.\nFour five — six\na\nb")
    assert sorted(x["n_chars"] for x in found) == [0, n, n] and html_text.extract_main_text(pages.limit(0)).count() == 0


def test_products_equal_brute_force_with_ties_and_odd_vectors(spark):
    random = np.random.default_rng(2)
    vectors = {k: [round(float(x), 1) for x in random.normal(size=6)] for k in range(400)}
    vectors |= {k: [0.5] * 6 for k in range(400, 3000)}  # a crowd of equal rows
    odd = [(None, [1.0] * 6), (5000, None), (5001, [1.0, None] * 3), (5002, [float("nan")] * 6), (5003, [float("inf")] * 6), (5050, [1.0, 2.0]), (5051, [1.0, 1.0]), (5100, [])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    found = vector_search.top_products(frame, F.col("vec_id") % 50 == 0, shard_rows=1500, block_queries=20).collect()
    ids, matrix = np.array([*vectors]), np.floor(256 * np.array([*vectors.values()]))
    expected = {(5050, 1, 5051, 256 * 256 * 3)}
    for query in ids[ids % 50 == 0]:
        scores = matrix @ matrix[query]
        best = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:5]
        expected |= {(int(query), n + 1, int(ids[k]), int(scores[k])) for n, k in enumerate(best)}
    assert {tuple(x) for x in found} == expected and len(found) == len(expected)
    assert vector_search.top_products(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_captures_are_judged_by_the_entries_active_when_fetched(spark):
    day = lambda n: datetime(2024, n, 1)
    entries = [("a", "Bad.example", "block", day(2)), ("a", "bad.example", "remove", day(4)), ("a", "bad.example", "remove", day(4)), ("b", "ok.bad.example", "allow", day(1)),
               ("b", "site.example/forum/", "block", day(3)), ("c", "twice.example", "allow", day(2)), ("c", "twice.example", "block", day(2)), ("c", None, "block", day(1)), ("c", "x.example", "block", None)]
    captures = [(1, "http://www.bad.example/x", day(1)), (2, "http://www.bad.example/x", day(2)), (3, "HTTPS://u:p@BAD.example:80/", day(3)), (4, "http://bad.example", day(4)),
                (5, "http://ok.bad.example/", day(3)), (6, "http://site.example/forum/1?q=/", day(5)), (7, "http://site.example/forum", day(5)), (8, "http://twice.example./", day(2)),
                (9, None, day(2)), (10, "no url", day(2)), (11, "http://bad.example", None), (2, "http://www.bad.example/x", day(2)), (12, "http://x.example", day(9))]
    frame = spark.createDataFrame([(*x, "extra") for x in captures], "capture_id long, url string, fetched_at timestamp, action string")
    listed = spark.createDataFrame(entries, "list_name string, pattern string, action string, dated timestamp")
    found = url_lists.filter_captures(frame, listed)
    assert sorted(x["capture_id"] for x in found.where("blocked").collect()) == [2, 2, 3, 6, 8]
    assert found.count() == len(captures) and found.where("capture_id = 5").first()["pattern"] == "ok.bad.example"
    assert url_lists.filter_captures(frame, listed.limit(0)).where("blocked").count() == 0
    assert url_lists.filter_captures(frame.limit(0), listed).count() == 0


def test_patterns_of_many_captures_are_spread_or_left_out(spark):
    keys = spark.range(3000).selectExpr("concat('u', id) AS url", "timestamp'2024-01-02' AS fetched_at", "date'2024-01-01' AS month",
                                        "CASE WHEN id % 3 = 0 THEN 'com' WHEN id % 3 = 1 THEN 'big.com' ELSE concat(id, '.com') END AS pattern")
    intervals = spark.createDataFrame([("big.com", "a"), ("big.com", "b"), ("2.com", "a"), ("none.com", "a")], "pattern string, list_name string").selectExpr("*", "date'2024-01-01' AS month")
    left, right = url_lists.spread(keys, intervals, share=100)
    assert left.where("pattern = 'com'").count() == 0 and left.count() == 2000
    assert left.where("pattern = 'big.com'").groupBy("part").count().agg(F.max("count")).first()[0] < 70
    met = left.join(right, ["pattern", "month", "part"]).groupBy("pattern", "list_name").count().collect()
    assert {tuple(x) for x in met} == {("big.com", "a", 1000), ("big.com", "b", 1000), ("2.com", "a", 1)}


@pytest.mark.parametrize("inner, text", [
    ('<h2 id="related-work">Related work</h2>', "Related work"), ('<section id="search-methods"><p>We searched.</p></section>', "We searched."),
    ('<p class="share-of-market">A third of all sales.</p>', "A third of all sales."), ('<h2 id="promotion">Promotion</h2>', "Promotion"),
    ('<ul><li><a href="1">One source</a><li><a href="2">Another</a></ul>', "One source\nAnother"),
    ('<div class="ad">Buy!</div>', None), ('<div class="share-buttons"><a>Post</a></div>', None), ('<section id="comments"><p>First, I disagree.</p></section>', None),
    ('<div class="wide related-posts"><p>More to read.</p></div>', None), ("<form><input>Sign up</form>", None)])
def test_names_inside_the_article(inner, text):
    page = f"<body><nav>Menu</nav><article><p>{PARAGRAPH}</p>{inner}<p>{PARAGRAPH}</p></article></body>"
    assert html_text.main_text(page) == "\n".join(filter(None, [PARAGRAPH.strip(), text, PARAGRAPH.strip()]))


def test_lists_of_links_count_only_between_parts_of_the_text():
    menu = "<ul><li><a>Home</a><li><a>About</a></ul>"
    assert html_text.main_text(f"<div>{menu}<p>{PARAGRAPH}</p>{menu}<p>{PARAGRAPH}</p>{menu}</div>") == "\n".join([PARAGRAPH.strip(), "Home", "About", PARAGRAPH.strip()])


def test_pages_made_of_known_parts():
    """Whatever surrounds them, exactly the blocks put into the article come back."""
    pick = random.Random(8)
    around = ["<nav><a>Menu</a></nav>", '<div class="ad">Buy this, now!</div>', "<aside><p>Beside it.</p></aside>", "<footer>&copy; us</footer>", '<div id="cookie-notice">We use cookies.</div>']
    for _ in range(200):
        texts = [prose(pick.random(), pick.randint(1, 60)) + pick.choice([".", "", " & so on", " é"]) for _ in range(pick.randint(1, 12))]
        marked = ["<{0}>{1}</{0}>".format(pick.choice(["p", "h2", "div", "blockquote"]), x.replace("&", "&amp;").replace(" ", pick.choice([" ", "\n ", " <b></b>"]))) for x in texts]
        parts = pick.sample(around, pick.randint(0, 5))
        page = "".join(parts[::2]) + f"<article>{''.join(marked)}</article>" + "".join(parts[1::2])
        assert html_text.main_text(page) == "\n".join(texts)


@pytest.mark.parametrize("tag", ["b", "div", "i></u", "p><b"])
def test_deep_nesting_costs_no_more_than_length(tag):
    seconds = []
    for n in (20_000, 80_000):
        start = time.process_time()
        assert len(html_text.main_text(f"<{tag}>t " * n)) == 2 * n - 1
        seconds.append(time.process_time() - start)
    assert seconds[1] < 10 * seconds[0] + 0.5
