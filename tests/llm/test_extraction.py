"""Main text of pages: whole articles from raw tables, and hand-written pages with all kinds of surroundings."""

import html
import os
import re
import time

from kestrel.llm.extraction import extract_text, learn_weights, main_text, page_texts, token_counts

PAGE = """<!DOCTYPE html><html><head><title>Head line</title><style>p > b {}</style><script>var a = "<p>no</p>";</script></head>
<body class="menu-open"><header><h1>Site name</h1></header><nav class=top><a href="/">Home</a> <a href="/b">All news</a></nav>
<div class="cookie-notice"><p>We use cookies, please agree to all of them now.</p></div>
<div id="story"><h2>Head&nbsp;line &amp; more</h2><!-- <p>hidden</p> --><p>First  <b>par</b>agraph
with a <a href="x">link</a>.<p>Second,<br>with a break.<div class="advert">Buy this thing today!</div><ul><li>One<li>Two</ul>
<p>Fin.</p></div><section id="comments"><h3>Comments</h3><p>I liked this very much, thanks for writing it all down.</p></section>
<aside><p>Related: another story that you may like to read as well.</p></aside><form>Your mail <input name=a></form>
<footer>&copy; 2020 Somebody, all rights reserved in every country.</footer></body></html>"""


def test_surroundings_are_left_out():
    assert main_text(PAGE, {}) == "Head line & more First paragraph with a link. Second, with a break. One Two Fin."


def test_wrappers_named_after_a_sidebar():
    story = "<h2>Head line</h2>" + "<p>A sentence of the story.</p>" * 20
    text = "Head line" + " A sentence of the story." * 20
    side = '<div class="sidebar"><p>Other stories that you may like.</p></div>'
    comments = '<div id="comments"><article class="comment"><p>I liked this very much.</p></article></div>'
    for wrapper in ("content-sidebar-wrap", "has-sidebar"):
        for element in ("article", "main", "div"):
            page = f'<header>My site</header><div class="{wrapper}">{side}<{element}>{story}</{element}>{side}</div>'
            assert main_text(page, {}) == text
    assert main_text(f"<article>{story}</article>{comments}", {}) == text
    assert main_text(f'<div class="has-sidebar"><article>{story}</article>{comments}</div>', {}) == text


def test_forms_around_a_whole_page():
    story = "<h2>Head line</h2>" + "<p>A sentence of the story.</p>" * 20
    text = "Head line" + " A sentence of the story." * 20
    side = '<div class="sidebar"><p>Other stories that you may like.</p></div>'
    for element in ("article", "div"):
        page = f'<body><form id="aspnetForm"><nav>Home</nav>{side}<{element}>{story}</{element}>{side}</form></body>'
        assert main_text(page, {}) == text
    assert main_text(f"<article>{story}<form>Your mail <input> to get more of this</form></article>", {}) == text


def test_unclosed_elements_take_linear_time():
    def seconds(number):
        page = "<p>Some words.</p>" + '<div class="ad"><b>buy </i>' * number
        start = time.process_time()
        token_counts(page)
        main_text(page, {})
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 40 * max(seconds(4000), 0.01)


def test_long_class_names_are_learned(spark):
    name = "page-layout-with-a-very-long-name-and-a-sidebar-on-the-left"
    page = f'<div class="{name}"><article>{"<p>A sentence of the story.</p>" * 20}</article></div>'
    assert learn_weights(spark.createDataFrame([(1, page)], "page_id long, html string"))[f"class {name}"] > 0.5


def test_wrappers_are_learned_from_marked_pages(spark):
    long, short = "<p>" + "A sentence of the story. " * 20 + "</p>", "<p>A short story of one line.</p>"
    pages = spark.createDataFrame([(i, f'<div class="has-sidebar"><article>{long}</article></div>') for i in range(5)],
                                  "page_id long, html string")
    page = f'<p>My site has a name</p><hr><div class="has-sidebar">{short}</div><div class="sidebar">{short}</div>'
    assert "A short story" not in main_text(page, {})
    assert main_text(page, learn_weights(pages)).count("A short story of one line.") == 1


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "just words & more"), (4, "<p>cut off <b>in the mid"), (5, "<nav>only a menu</nav>"),
             (6, "<p>a < b</p>"), (7, "<p>" + "long " * 50_000), (8, "<script>never closed"), (2, "<p>twin</p>")]
    rows = extract_text(spark.createDataFrame([(i, page, 0) for i, page in pages], "page_id long, html string, text int"), {})
    assert sorted((r.page_id, r.text) for r in rows.collect()) == sorted([
        (1, ""), (2, ""), (3, "just words & more"), (4, "cut off in the mid"), (5, ""), (6, "a < b"),
        (7, ("long " * 50_000).strip()), (8, ""), (2, "twin")])
    assert extract_text(rows.limit(0), {}).count() == 0


def test_marked_articles_are_found_whole(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    found = page_texts(spark, tables).collect()
    assert len(found) == len(pages)
    for row in found:
        article = re.search(r"<article>(.*?)(</article>|$)", pages[row.page_id], re.S)[1]
        text = html.unescape(re.sub(r"</?b>", "", article).replace("<br>", " ").replace("</p>", " ").replace("<p>", " ")
                             .replace("<h1>", " ").replace("</h1>", " "))
        assert row.text == " ".join(text.split()) and row.n_chars == len(row.text)
