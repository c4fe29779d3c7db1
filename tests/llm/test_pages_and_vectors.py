"""Web pages, web archives and vector search on small made-up input."""

import io
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import vector_search, warc
from shoplens.llm.main_text import main_text


def test_only_the_article_is_kept():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body>
    <nav><a href=/>Home</a></nav><div class="sidebar">Links, links, links</div>
    <article><h1>Head &amp; tail</h1><p>First,  <b>bold
    text.<br><p>Second.<div class="comments"><p>Nice, nice, nice article</p></div></article>
    <form>Name</form><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "Head & tail\nFirst, bold text.\nSecond."
    assert main_text("<div><p>One, two.</p></div><div class=ad>Buy</div>") == "One, two."
    assert [main_text(x) for x in (None, "", "<p", "<nav>x</nav>")][:2] == ["", ""]
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_text_around_the_best_container_is_kept():
    long = "A long paragraph, with commas, that tells a made-up story at some length. " * 4
    story = f"<div class=entry><p>{long}<p>{long}<p>{long}</div>"
    body = "\n".join([long.strip()] * 3)
    assert main_text(f"<div class=post><h1>Title</h1><p>Lead</p>{story}</div>") == f"Title\nLead\n{body}"
    page = f"""<div id=page><div class=nav><a href=/>Home</a></div><div id=logo>Site</div>
    <div class=post><div class=post-header><h2>Title</h2></div>Bare <b>lead</b> text.
    <div class=columns>{story}<div class=more><h3>Method</h3><p>Short.</div></div>
    <div class=tags><a href=/a>One</a>, <a href=/b>two</a></div></div>
    <div class=bottom><p>All rights reserved.</div><div class=footer>Us</div></div>"""
    assert main_text(page) == f"Title\nBare lead text.\n{body}\nMethod\nShort."


def test_wrappers_lose_only_their_controls_and_comments():
    form = "<form id=page><div><label>Search</label><input></div><div class=menu>Home</div>{}<select><option>x</select></form>"
    for article in ("<article><h1>Head</h1><p>One, two.</article>", "<div><h1>Head</h1><p>One, two.</div>"):
        assert main_text(form.format(article)) == "Head\nOne, two."
    assert main_text("<main>" + form.format("<p>One, two.") + "</main>") == "One, two."
    reply = "<div id=comments><article class=comment-body><p>Nice, nice, nice, made-up reply</p></article></div>"
    for name in ("post comments-open", "post comments", "post comment-status-closed"):
        assert main_text(f"<article class='{name}'><p>One, two.</p>{reply}</article>{reply}") == "One, two."
    assert main_text(f"<div class=with-comments><article><p>One, two.</p></article>{reply}</div>") == "One, two."
    assert main_text(f"<div class='post comments-open'><p>One, two.</p>{reply}</div>") == "One, two."
    assert main_text("<article><p>One, two.</article><form><p>" + "Write to us, please. " * 9 + "</form>") == "One, two."


def test_names_of_wrappers_do_not_cost_the_text():
    body = "<h1>Title</h1><p>One, two, three.</p><p>Four, five, six.</p>"
    text = "Title\nOne, two, three.\nFour, five, six."
    for name in ("content with-sidebar", "no-sidebar", "site has-header", "category-social", "elementor-widget"):
        page = f"<div class=nav><a href=/>Home</a></div><div class='{name}'>{body}</div><div class=sidebar>Links</div>"
        assert main_text(page) == text
        assert main_text(f"<article><div class='{name}'>{body}</div><div class=related>More</div></article>") == text
    each = "".join(f"<div class=elementor-widget>{part}</div>" for part in ("<h1>Title</h1>", "<p>One, two, three.</p>", "<p>Four, five, six.</p>"))
    assert main_text(f"<article>{each}<div class=share>Share</div></article>") == text


def test_titles_and_leads_before_an_article_are_kept():
    page = "<main><nav>Menu</nav><h1>Title</h1><p>Lead</p><p><a href=/>All news</a></p><div><article><p>One, two, three.<p>Four, five.</article></div></main>"
    assert main_text(page) == "Title\nLead\nOne, two, three.\nFour, five."


def test_no_markup_raises_an_error():
    assert main_text("<p>One, two.<![foo[ bar ]]></p><![if !IE]><p>Three, four.</p><![endif]>") == "One, two.\nThree, four."
    pieces = ["<!", "<![", "[", "]]>", ">", "--", "<!--", "<!doctype", "<?", "</", "<p", "<div class=ad>", "</div>", "x, y", " ", "&#", "&#x110000;", "'", '"', "=", "<script>", "CDATA[", "<article>", "<td>", "<a href=", "-", "<main>"]
    rng = random.Random(9)
    for _ in range(4000):
        main_text("".join(rng.choices(pieces, k=rng.randint(1, 12))))


def test_archives_round_trip(spark):
    long = "<p>ü</p>" * 50
    pages = [(3, "http://a/ b", long), (1, None, long), (2, "u", None), (4, "u", "short"), (5, "u", "short")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(frame)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None)
    }
    assert bytes(found[1].payload).decode() == long and found[3].payload_digest == found[1].payload_digest
    assert found[3].payload_bytes == len(long.encode()) and found[2].payload_bytes == 0


def test_every_row_has_one_record(spark):
    """Repeated rows, ids with two contents, pages without id, and no pages."""
    one, two = "<p>one</p>" * 20, "<p>two</p>" * 20
    pages = [(1, one), (1, one), (2, one), (2, one), (2, two), (3, two), (None, one), (None, None)]
    frame = spark.createDataFrame([(i, "u", h, "other") for i, h in pages], "page_id long, url string, html string, digest string")
    found = warc.read_archives(warc.write_archives(frame)).collect()
    kinds = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to or 0) for r in found)
    assert kinds == sorted([
        (1, 200, "response", 0), (1, 200, "response", 0), (2, 200, "revisit", 1), (2, 200, "revisit", 1),
        (2, 200, "response", 0), (3, 200, "revisit", 2), (0, 200, "response", 0), (0, 0, "response", 0)])
    assert warc.read_archives(warc.write_archives(frame.limit(0))).isEmpty()


def test_damaged_archives_are_refused():
    good = warc._record(1, "u", b"content" * 99, None, "2024-01-01T00:00:00Z")
    assert [r["page_id"] for r in warc.read_records(io.BytesIO(good * 3))] == [1, 1, 1]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(good[:-20])))


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 6)).round(1)
    vectors[100:200] = vectors[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_k(frame, F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * vectors).astype(int)
    expected = set()
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in found} == expected


def test_repeated_vectors_count_once_and_empty_tables_give_nothing(spark):
    frame = spark.createDataFrame([(i, [1.0, float(i % 2)], "x") for i in (0, 1, 2, 50) for _ in range(3)], "vec_id long, embedding array<float>, score string")
    found = vector_search.top_k(frame, F.col("vec_id") % 50 == 0, k=2).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [(0, 1, 1), (0, 2, 2), (50, 1, 0), (50, 2, 1)]
    assert vector_search.top_k(frame.limit(0), F.lit(True)).isEmpty()


def test_equal_vectors_are_met_by_their_smallest_ids():
    """All queries against a ball of equal vectors stay within a small memory."""
    ids = np.random.default_rng(3).permutation(50_000)
    tree = vector_search.BallTree(ids, np.full((50_000, 8), 3.0))
    asking = np.arange(4096)
    tracemalloc.start()
    query, found, _ = tree.search(asking, np.full((4096, 8), 2.0), 5, np.full(4096, -np.inf))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6
    assert found[query == 2].tolist() == [0, 1, 3, 4, 5] and found[query == 900].tolist() == [0, 1, 2, 3, 4]
