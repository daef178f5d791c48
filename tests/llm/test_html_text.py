from __future__ import annotations

import html
import re

from streamkit.llm import html_text

# Made-up pages of two templates, one of them without an article element.
PAGE = """<html><body><header>Site</header><div class="menu"><a href=/>Home</a></div><div id=post><h2>T{i}</h2><p>First  &amp; {i}
<b>bold</b> x<p>Second {i}</div><div class="comments"><p>Nice {i}!</p></div><p>All rights reserved</p><script>"</p>{i}"</script></body>"""


def test_article_blocks_of_every_page(spark, folder):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = html_text.page_texts(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"(?s)<article>(.*)</article>", pages[r["page_id"]])[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", b.replace("<br>", " "))).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r["text"] == "\n".join(b for b in blocks if b) and r["n_chars"] == len(r["text"])


def test_wrapper_of_a_host_without_articles_and_odd_rows(spark):
    rows = [(i, "http://a.example/x", PAGE.replace("{i}", str(i)), "h") for i in range(5)]
    rows += [(7, None, None, None), (8, "http://b.example", "", "h"), (9, "no url", "<p>a < b &lt;c&gt;<br>d" + " e" * 60_000, "h")]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, host string")
    got = [(r["id"], r["text"]) for r in html_text.main_texts(pages).collect()]
    assert sorted(got)[:2] == [(0, "T0\nFirst & 0 bold x\nSecond 0")] * 2
    assert dict(got)[3] == "T3\nFirst & 3 bold x\nSecond 3"
    assert dict(got)[7] == dict(got)[8] == "" and dict(got)[9].startswith("a < b <c> d e e") and len(got) == 9
    assert html_text.main_texts(pages.limit(0)).collect() == []


def test_missing_slots_become_optional():
    wrapper = html_text.align(html_text.align([], ["a", "b", "c"]), ["a", "c", "d"])
    assert wrapper == [("a", False), ("b", True), ("c", False), ("d", True)]
    assert html_text.folded([(p, "") for p in "a b b b c d c d e".split()]) == ["a", "b", "c", "d", "e"]
    assert html_text.numbered(list("xabcdabcdabcdy")) == (list("xabcdy"), [0, *[1, 2, 3, 4] * 3, 5])


def test_each_page_decides_whether_it_has_an_article(spark):
    # Made-up pages: posts without an article element beside a listing with article teasers.
    rows = [(i, "http://a.example/x", PAGE.replace("{i}", str(i))) for i in range(5)]
    rows += [(5, "http://a.example/", "<p>Latest</p><article><h2>T1</h2></article>"), (6, "http://a.example/m", "<p>x</p><div id=main><p>In main</div>")]
    got = {r["id"]: r["text"] for r in html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"T{i}\nFirst & {i} bold x\nSecond {i}" for i in range(5)} | {5: "T1", 6: "In main"}


def test_names_around_the_article_do_not_exclude_it():
    def kept(page):
        blocks = html_text.slots(page)
        paths = html_text.main_slots(p for p, _ in blocks)
        return [t for p, t in blocks if p in paths]

    comments = "<div class=comments><article><p>Nice!</p></article></div>"
    assert kept(f"<div class='content-sidebar-wrap'><article><p>Text</p></article>{comments}</div>") == ["Text"]
    assert kept(f"<article class='post category-social'><p>Text</p><div class=ad>Buy</div></article>{comments}") == ["Text"]
    assert kept(f"<main class=search><div class=banner-off><article class=tag-search><p>Text</p>{comments}</article></div></main>") == ["Text"]
    assert kept(f"<main><h1>T</h1><div class='content-sidebar-wrap'><article><p>Text</p></article></div>{comments}</main>") == ["T", "Text"]


def test_only_text_that_differing_pages_share_is_left_out(spark):
    # Made-up posts with one long opening in common; one is captured three times, one uses a rare template with little text.
    opening = "All our readers know that " * 5
    post = "<div class=top><p>Our motto</p></div><div class=post><h1>T{i}</h1><p>" + opening + "{i}</p><ul><li>short {i}</ul></div>"
    rows = [(i, f"http://a.example/{i}", post.replace("{i}", str(i))) for i in range(4)]
    rows += [(i, f"http://b.example/{i}", "<div><h1>Headline</h1></div>") for i in (4, 5, 6)] + [(7, "http://a.example/7", "<table><td>Rare</table>")]
    rows += [(i, "http://c.example/", f"<div><h1>Again</h1></div><p>{i} visits</p>") for i in (8, 9, 10)]
    got = {r["id"]: r["text"] for r in html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"T{i}\n{opening}{i}\nshort {i}" for i in range(4)} | dict.fromkeys((4, 5, 6), "Headline") | {7: "Rare"} | {i: f"Again\n{i} visits" for i in (8, 9, 10)}


def test_place_in_the_wrapper_tells_template_text_from_text(spark):
    # Made-up pages of two templates; only the first opens with a line of its own, in the same kind of element as the story.
    rows = [(i, f"http://a.example/{i}", f"<p>News</p><h1>T{i}</h1><p>story {i}") for i in range(3)]
    rows += [(i, f"http://a.example/{i}", f"<h1>T{i}</h1><p>{'News' if i == 5 else i}") for i in (3, 4, 5)]
    got = {r["id"]: r["text"] for r in html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"T{i}\nstory {i}" for i in range(3)} | {3: "T3\n3", 4: "T4\n4", 5: "T5\nNews"}


def test_wrappers_tell_notices_in_an_article_from_its_text(spark):
    # Made-up posts whose article element also holds lines that the template gives.
    post = ("<article><p>Free edition</p><h1>Guide</h1><p>About {i}</p><h2>Returns</h2><p>Value {i}</p>"
            "<div><p>Thanks for reading</p></div></article>")
    rows = [(i, f"http://a.example/{i}", post.replace("{i}", str(i))) for i in range(4)]
    rows += [(i, f"http://b.example/{i}", post.replace("{i}", str(i))) for i in (4, 5)]  # too few pages to learn from
    rows += [(i, "http://c.example/", "<main><p>Same</p></main>") for i in (6, 7, 8)]
    got = {r["id"]: r["text"] for r in html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Guide\nAbout {i}\nReturns\nValue {i}" for i in range(4)} | {
        i: f"Free edition\nGuide\nAbout {i}\nReturns\nValue {i}\nThanks for reading" for i in (4, 5)} | dict.fromkeys((6, 7, 8), "Same")


def test_headings_keep_their_text_whatever_their_ids():
    page = "<article><h1>Guide</h1><h2 id='search-syntax'>Search syntax</h2><p>Body</p><section id=form-fields data-id=ad><p>Fields</p></section>{}</article>"
    blocks = html_text.slots(page.format("<section id=comments><p>Nice!</p></section><div id=ad-1>Buy</div>"))
    paths = html_text.main_slots(p for p, _ in blocks)
    assert [t for p, t in blocks if p in paths] == ["Guide", "Search syntax", "Body", "Fields"]


def test_elements_without_end_tags_do_not_nest():
    rows = html_text.slots("<table>" + "<tr><td>x<td><ul><li>y<li>z</ul>" * 20_000)
    assert len(rows) == 60_000 and {p for p, _ in rows} == {"table/tr/td", "table/tr/td/ul/li"}
    nested = html_text.slots("<ul><li>a<ul><li>b<li>c</ul><li>d</ul><dl><dt>e<dd>f<dt>g</dl>")
    assert nested == [("ul/li", "a"), ("ul/li/ul/li", "b"), ("ul/li/ul/li", "c"), ("ul/li", "d"), ("dl/dt", "e"), ("dl/dd", "f"), ("dl/dt", "g")]


def test_wrappers_find_the_same_text_without_article_elements(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    renamed = pages.selectExpr("page_id", "url", "regexp_replace(html, '(</?)article', '$1div') AS html")
    text = lambda rows: {r["id"]: r["text"] for r in html_text.main_texts(rows).collect()}
    assert text(renamed) == text(pages)
