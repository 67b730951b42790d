"""Web pages: main text, archives and URL verdicts."""

import base64
import hashlib
import time

from marketfold.llm.main_text import extract_main_text, main_text
from marketfold.llm.urls import judge_urls
from marketfold.llm.warc import read_captures, write_archive

PAGES = "page_id bigint, url string, html string, host string, template string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, None, "x") for r in rows], PAGES)


def test_main_text_of_one_page():
    page = "<body><header>x</header><div id=main-menu>m</div><p>A &amp; b<br>c<p>d <i>e</i>f<div class='comments'><p>no</div><ul><li>1<li>2</ul><script>'</p>'</script>end"
    assert main_text(page) == "A & b c\nd ef\n1\n2\nend"
    assert main_text("<nav>n</nav><article><h1>T</h1><p>x&nbsp; y</p><form>f</form></article><div>rest</div>") == "T\nx y"
    assert main_text("no markup < at all") == "no markup < at all" and main_text("<p><!-- open") == ""


def test_the_article_stays_whatever_is_around_it():
    text = "<h1>Title</h1><p>Some words.</p>"
    for page in (
        f'<div class="layout has-sidebar"><article>{text}</article><div class="sidebar">s</div></div>',
        f'<article class="post comments-open">{text}<div id="comments" class="comments-area"><article class="comment">c</article></div></article>',
        f'<main class="no-sidebar">{text}</main>',
        f'<div id="page" class="banner-enabled"><article>{text}</article></div><div class="cookie-banner">b</div>',
        f'<form id="aspnetForm"><input name="x"><article>{text}</article><footer>f</footer></form>',
        f'<div class="sidebar"><nav>n</nav><article>{text}</article></div>',
    ):
        assert main_text(page) == "Title\nSome words.", page


def test_long_broken_pages_take_little_time():
    start = time.process_time()
    for piece in ("<a ", "<b>", "</i>", "<div></p>", "<!", '<p class="', "<a href='x", "<li><b>"):
        main_text("<div>" * 2000 + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 60


def test_menus_of_one_section_of_a_large_site_go(spark):
    menu = lambda k: f"<div><a href=/{k}>section {k}</a><a href=/>home</a></div>"
    rows = [(i, f"http://a.example.com/{i}", f"{menu(i // 12)}<div>text {i}</div>") for i in range(120)]
    assert {r.page_id: r.text for r in extract_main_text(pages(spark, rows)).collect()} == {i: f"text {i}" for i in range(120)}


def test_what_recurs_on_a_site_goes_but_articles_stay(spark):
    rows = [(i, f"http://a.example.com/{i}", f"<div>Our <a href=/>site</a></div><div>text {i}</div><p>shared {i % 9}</p>") for i in range(9)]
    rows += [(i, "http://b.example.com/", "<article><p>the same passage</p></article>") for i in range(20, 30)]
    rows += [(40, None, None), (41, "no host", ""), (42, "http://c.example.com", "<div>alone</div>")]
    got = {r.page_id: r.text for r in extract_main_text(pages(spark, rows)).collect()}
    assert got == {i: f"text {i}\nshared {i}" for i in range(9)} | {i: "the same passage" for i in range(20, 30)} | {40: "", 41: "", 42: "alone"}
    assert extract_main_text(pages(spark, rows).limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    rows = [(i, f"http://h{i % 7}.example.com/p q?x={i}", f"<p>é {i % 50}</p>\r\n\r\nWARC/1.1") for i in range(300)]
    rows += [(300, None, None), (301, "", ""), (-5, "odd\nurl", "only once")]
    df = pages(spark, rows)
    write_archive(df, str(tmp_path / "warc"))
    want = []
    for i, _, html in rows:
        same = max(j for j, _, h in rows if (h or "") == (html or ""))
        body = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        want.append((i, len(body), digest, "response" if same == i else "revisit", None if same == i else same))
    assert sorted(map(tuple, read_captures(spark, str(tmp_path / "warc"), df).collect()), key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])


def test_rules_and_trees(spark):
    labelled = [(f"http://site{i}.example.com/a/b", False) for i in range(60)] + [(f"http://x-{i}-y-z.example.com/?a={i}&b=1&c=2", True) for i in range(60)]
    rows = [
        (0, "http://a.NET/x"), (1, "http://a.example.net/en/1"), (2, "http://example.com/de/?q"), (3, "http://notexample.com/de/"),
        (4, "http://x-9-q-z.example.com/?a=7&b=1&c=2"), (5, None), (6, "http://w.org/fr/#f"), (7, "http://net"),
    ]
    df = pages(spark, [(*r, None) for r in rows])
    got = {r.page_id: r for r in judge_urls(df, spark.createDataFrame(labelled, "url string, blocked boolean")).collect()}
    rules = {i: (r.rule, r.verdict) for i, r in got.items() if r.rule}
    assert rules == {0: ("net/", "block"), 1: ("example.net/en/", "allow"), 2: ("example.com/de/", "block"), 6: ("org/fr/", "allow")}
    assert got[3].verdict == "allow" and got[4].verdict == "block"
    assert (got[5].host, got[5].path) == ("", "") and (got[7].host, got[7].path) == ("net", "")
    assert judge_urls(df.where("page_id = 5")).first().verdict == "allow"
