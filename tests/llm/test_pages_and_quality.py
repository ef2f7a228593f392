"""Main text of made-up pages, and quality on made-up prose and junk."""

import random
import time

from postlake.llm.html_text import extract_text, main_text
from postlake.llm.importance import judge_quality, keep_quality, least_of_largest

from .rows import SCHEMA, odd_documents
from pyspark.sql import functions as F

PAGES = "page_id long, url string, html string"


def test_main_text_of_odd_markup():
    assert main_text('<nav>Menu</nav><article><h1>A &amp; B</h1><p><b>one\n two<br><p>three&nbsp;4<div class="comments"><p>no</div></article><footer>f') == "A & B\none two\nthree 4"
    assert main_text('<main><form>x</form><p>a<script>var t="</p>";</script>b</p></main>') == "ab"
    assert main_text("<body><p>open <i>text") == "open text"
    assert main_text('<div title="a > b">x</div><!-- <p>no</p> -->< 5') == "x\n< 5"
    assert main_text("") == "" and main_text("<") == "<"


def test_main_text_whatever_its_wrappers_are_called():
    text = "<h1>Title</h1><p>Long story of the day, told in full.</p>"
    for before, after in (
        ('<div class="page has-sidebar"><article>', "</article></div>"),
        ('<article class="post menu-item">', "</article>"),
        ('<div class="sidebar"><article>', "</article></div>"),
        ('<div class="layout sidebar-right"><div id="main">', "</div></div>"),
        ('<article><div class="social">', "</div></article>"),
        ('<div class="widget">', "</div>"),
    ):
        page = f'<body class="menu"><div class="site-footer">x</div>{before}{text}{after}<ol class="comment-list"><article>Nice story! {"So true. " * 50}</article></ol></body>'
        assert main_text(page) == "Title\nLong story of the day, told in full.", before


def test_broken_pages_take_linear_time():
    n = 1_000_000
    pages = ["<a " * (n // 3), "<a<" * (n // 3), "<a \"'>" * (n // 6), "<div>" * (n // 10) + "</x>" * (n // 8), "<b><p></p>" * (n // 10), "<div>x" * (n // 6), "<!--" * (n // 4), "<!" * (n // 2)]
    for page in pages:
        start = time.process_time()
        main_text(page)
        assert time.process_time() - start < 5, page[:20]


def test_recurring_sentences_and_headings_stay(spark):
    def page(i):
        said = "<p>This work is licensed under made-up terms.</p>" if i % 2 else ""
        copy = "".join(f"<p>Part {k}{f' of {i}' if k == i % 7 else ''}</p>" for k in range(7)) if i % 3 else f"<p>Only {i}</p>"
        return f"<article><h1>Story {i}</h1>{copy}<h2>Conclusion</h2><p>{i} it is</p>{said}</article>"

    rows = [(i, f"http://a.com/{i}", page(i)) for i in range(60)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: main_text(page(i)) for i in range(60)} and "Conclusion" in got[0]


def test_recurring_subtrees_go(spark):
    page = lambda i: f"<body><div><ul><li>Home<li>About us</ul></div><div><p>Story {i} of the day</p></div><div><p>All rights kept</p></div></body>"
    rows = [(i, f"http://a.com/{i}", page(i)) for i in range(9)] + [(20, "http://b.com/", page(20)), (21, None, None), (22, "x", "")]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Story {i} of the day" for i in range(9)} | {20: "Home\nAbout us\nStory 20 of the day\nAll rights kept", 21: "", 22: ""}
    assert extract_text(spark.createDataFrame([], PAGES)).collect() == []


def test_notices_in_marked_articles_go_and_copies_stay(spark):
    notice = "<p>Read more on our site</p><ul><li>Shop<li>Jobs</ul>"
    page = lambda i, k: f"<body><nav>{k}</nav><article><h1>Story {i}</h1>{notice}<p>Told on day {i}</p></article></body>"
    rows = [(i, f"http://a.com/{i}", page(i, i)) for i in range(6)] + [(i, f"http://a.com/{i}", page(9, i)) for i in range(10, 20)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Story {n}\nTold on day {n}" for i, n in [(i, i) for i in range(6)] + [(i, 9) for i in range(10, 20)]}


def test_templates_of_a_section_go_from_a_large_host(spark):
    page = lambda i: f"<body><div>Story {i}</div>{'<div>Sports section</div>' if i < 6 else ''}</body>"
    rows = [(i, f"http://a.com/{i}", page(i)) for i in range(1000)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Story {i}" for i in range(1000)}


def test_quality_on_held_out_documents(spark):
    r = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    prose = lambda n: " ".join(r.choice(words) for _ in range(n))
    junk = lambda n: " ".join(r.choice(words) + r.choice(["###", "!!", " |"]) for _ in range(n))
    rows = [(i, (junk if i % 6 == 0 else prose)(r.choice([20, 80, 300])), "en", "s", 1) for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 6 > 0)) for i in range(0, 900, 2)] + [(None, 1)], "doc_id long, quality int")
    kept = {x["doc_id"] for x in judge_quality(docs, labels, F.col("quality") == 1).filter("kept").collect()}
    held_out = range(1, 900, 2)
    assert sum((i in kept) == (i % 6 > 0) for i in held_out) > 0.98 * len(held_out)
    assert {x["doc_id"] for x in keep_quality(docs, labels, F.col("quality") == 1).collect()} == kept
    odd = spark.createDataFrame(odd_documents(), SCHEMA)
    assert judge_quality(odd, labels.limit(0), F.col("quality") == 1).filter("not kept").count() == 0
    assert judge_quality(odd.limit(0), labels, F.col("quality") == 1).collect() == []


def test_least_of_largest(spark):
    values = [random.Random(1).gauss(0, 5) for _ in range(3000)] + [1.5] * 500
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 700, 1300, 3499):
        assert least_of_largest(df, "v", k, few=50) == sorted(values, reverse=True)[k - 1]
