"""Main text of invented pages whose article is known."""

from __future__ import annotations

import html
import math
import re
import time
import xml.etree.ElementTree as ET

import pytest

from tidewater.llm.html_text import extract_text, main_text, page_text_report, parse, weigh

STORY = "The ferry left the harbour at dawn, and by noon the island's only street was full of visitors and bicycles."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script><style>p{{}}</style></head><body class=home>
<header><h1>Site name</h1><form><input name=q>Search</form></header><nav><ul><li><a href=/>Home<li><a href=/news>News</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><div id="content"><article><h2>Ferry &amp; street</h2><p>{STORY}<br>{STORY}
<p>Short&nbsp;one.<p>See <a href="/x">the map</a> &lt;here&gt;.<div class="ad">Buy!</div><ul><li>First<li>Second</ul></article></div>
<aside>More stories</aside><section class="comments"><p>{STORY} {STORY} {STORY}</p></section><footer>&copy; 2024</footer></body></html>"""


def test_article_without_the_rest():
    assert main_text(PAGE) == "\n".join(
        ["Ferry & street", f"{STORY} {STORY}", "Short one.", "See the map <here>.", "First", "Second"])
    plain = f"<body><div><a href=a>One</a> <a href=b>Two</a></div><div><p>{STORY}</p><p>{STORY}</p><p>End.</p></div></body>"
    assert main_text(plain) == f"{STORY}\n{STORY}\nEnd."


ARTICLE = f"<article><h1>Ferries</h1><p>{STORY}</p><p>End.</p></article>"
WHOLE = f"Ferries\n{STORY}\nEnd."


@pytest.mark.parametrize("page, text", [
    (f"<div id=post><div><p>{STORY}</p><p>{STORY}</p></div><div><p>Short.</p><p>End.</p></div></div>", f"{STORY}\n{STORY}\nShort.\nEnd."),
    (f"<article><p title=it's>{STORY}</p><p>It's over.</p></article>", f"{STORY}\nIt's over."),
    (f"<form action=/><nav><a href=/>Home</a></nav>{ARTICLE}<label>Name</label><input></form>", WHOLE),
    (f"<div class='search-results'>{ARTICLE}</div><footer>Imprint</footer>", WHOLE),
    (f"<div class='content no-sidebar'>{ARTICLE}</div>", WHOLE),
    (f"<div class=search>Find a ferry</div><div><p>{STORY}</p></div>", STORY),
])
def test_no_part_of_an_article_is_lost(page, text):
    assert main_text(f"<html><body>{page}</body></html>") == text


def test_density_tells_unlabelled_menus_from_text():
    menu = "".join(f"<li><a href=/{i}>Section {i}</a></li>" for i in range(9))
    page = f"<body><div><ul>{menu}</ul></div><div><p>{STORY}</p><p>See <a href=/m>the map</a>.</p></div><div>&copy; us</div></body>"
    assert main_text(page) == f"{STORY}\nSee the map."


def test_densities_equal_a_plain_recomputation():
    page = (f"<html><body><div><a href='/'>Home page</a> <a href='/n'>News</a></div><div><h1>Ferries</h1><p>{STORY} <a href='/m'>Map</a> "
            f"<b>now</b></p><p/></div><p><a href='/o'><i>Older</i> stories</a></p></body></html>")
    tree = ET.fromstring(page)

    def sizes(node):
        links = [node] if node.tag == "a" else node.findall(".//a")
        count = lambda n: len("".join("".join(n.itertext()).split()))
        return count(node), len(list(node.iter())) - 1, sum(map(count, links)), len(links)

    total, _, linked, _ = sizes(tree)
    expected = []
    for node in tree.iter():
        c, t, lc, lt = sizes(node)
        ratio = c / (lc or 1) * (t or 1) / (lt or 1)
        base = math.log(c / ((c - lc) or 1) * lc + linked / total * c + math.e)
        expected.append((node.tag, c / (t or 1) * math.log(max(1, ratio)) / math.log(1 + base)))
    _, nodes = parse(page)
    weigh(nodes)
    assert [n.tag for n in nodes[1:]] == [tag for tag, _ in expected]
    assert [n.density for n in nodes[1:]] == pytest.approx([density for _, density in expected])


@pytest.mark.parametrize("piece", ['<a href="', "<!", '<a ">"', "<b>", "</i>", "<p><b>", "<script"])
def test_time_grows_with_the_length_of_broken_pages(piece):
    started = time.process_time()
    assert main_text(ARTICLE + piece * (180_000 // len(piece))) == WHOLE
    assert time.process_time() - started < 20


def test_odd_pages_do_not_fail(spark):
    pages = [None, "", "no markup at all", "<p>", "</p></div>", "<" * 500, "<div>" * 3000 + "deep", "<!-- open", "<script>open", "<a href=x>only a link</a>"]
    frame = spark.createDataFrame([(i, p, "clash") for i, p in enumerate(pages)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extract_text(frame).collect()}
    assert found == {0: "", 1: "", 2: "no markup at all", 3: "", 4: "", 5: "<" * 500, 6: "deep", 7: "", 8: "", 9: "only a link"}
    assert extract_text(frame.limit(0)).count() == 0


def test_every_page_gives_its_whole_article(spark, tables_dir):
    folder = f"{tables_dir}/sf0.01"
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = page_text_report(spark, folder).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.S)[1]
        blocks = (" ".join(html.unescape(re.sub("<[^>]+>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert row.text == "\n".join(b for b in blocks if b)
        assert row.n_chars == len(row.text)
