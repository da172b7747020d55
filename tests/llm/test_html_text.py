"""Main text of invented web pages."""

from __future__ import annotations

import random

import pytest

from lakeshore.llm import html_text
from lakeshore.llm.html_text import common_lines, extract_main_text, page_lines

SCHEMA = "page_id long, url string, html string, text string, `host.name` int, row string"
NOTICE = "This site keeps your settings. Read how."


def _texts(spark, pages):
    rows = [(i, url, page, "old", 1, "r") for i, (url, page) in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, SCHEMA))
    assert set(found.columns) == {"page_id", "url", "text", "host.name", "row"}
    return {r.page_id: r.text for r in found.collect()}


def _longest(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


@pytest.mark.parametrize("bits", [1 << 28, 40])
def test_common_lines_are_a_longest_common_subsequence(monkeypatch, bits):
    monkeypatch.setattr(html_text, "TABLE_BITS", bits)
    rng = random.Random(bits)
    for _ in range(500):
        a, b = rng.sample(range(14), rng.randrange(12)), rng.sample(range(14), rng.randrange(12))
        found = common_lines(a, b)
        assert len(found) == _longest(a, b) and [x for x in a if x in found] == [x for x in b if x in found]


@pytest.mark.parametrize(
    "page, lines",
    [
        ("<p>One&nbsp;&amp; two<p>three <b>bo</b>ld\n\n x<br>y", ["One & two", "three bold x y"]),
        ("<script>var t='</p><p>no'</script><style>p{}</style><div>a<div>b</div>c</div>", ["a", "b", "c"]),
        ("<nav><ul><li>menu</ul></nav><header>top</header><main><header><h1>Title</h1></header>text<aside>x</aside></main>rest", ["Title", "text"]),
        ("<div class='cookie-notice'>no</div><div class='has-sidebar'>yes</div><form>no<p>no</form><!-- no -->", ["yes"]),
        ("<article>yes<section id=comments><article>no</article></section></article><div hidden>no</div>", ["yes"]),
        ("<p title='a>b'>kept < 5 &copy; &am", ["kept < 5 © &am"]),
        ("<div class=\"cut", ["<div class=\"cut"]),
        ("", []),
        ("plain text", ["plain text"]),
        ("<p class=ad>no<p>yes</p></footer></b>", ["yes"]),
    ],
)
def test_lines_of_odd_markup(page, lines):
    assert page_lines(page)[0] == lines


def _site(host, n, notice, marked, rng, copies=0):
    """Pages of one invented site; the notice stands in no element that names it."""
    pages, texts = [], []
    for i in range(n):
        text = [" ".join(str(rng.randrange(10**6)) for _ in range(12)) for _ in range(4)]
        if i % 9 == 0:
            text.insert(2, "A sentence that many articles quote.")
        if i and i <= copies:
            text = texts[0]
        texts.append(text)
        body = "".join(f"<p>{line}</p>" for line in [text[0], notice, *text[1:]])
        pages.append((f"https://{host}/{rng.randrange(10**6)}", f"<div>{host} news</div>" * (not marked) + (f"<article>{body}</article>" if marked else body)))
    return pages, ["\n".join(text) for text in texts]


def test_lines_that_neighbours_share_are_deleted(spark):
    rng = random.Random(5)
    sites = [
        _site("a.example", 40, NOTICE, False, rng),
        _site("b.example", 40, NOTICE, True, rng),
        _site("c.example", 2, NOTICE, False, rng),
        _site("d.example", 30, NOTICE, False, rng, copies=8),
    ]
    pages = [page for site, _ in sites for page in site]
    wanted = [text for _, texts in sites for text in texts]
    # A lone page and pages without a host or a text.
    pages += [("https://lone.example/1", f"<p>{NOTICE}"), (None, f"<p>{NOTICE}"), ("no host", None), ("https://a.example/x", "")]
    wanted += [NOTICE, NOTICE, "", ""]
    assert _texts(spark, pages) == dict(enumerate(wanted))


def test_no_pages(spark):
    assert _texts(spark, []) == {}
