"""Extract the main text of web pages, without the furniture that a site repeats.

A page's markup is read into lines, one for each block of text.  Elements that say
what they are (menus, footers, forms, comments ...) are left out, and where a page
marks its article, the rest is as well.

What is left can still hold notices that no markup names.  They are found by
comparing pages: on every host, pages are paired with their neighbours in the order
of URL paths, and the lines of each pair are aligned by their longest common
subsequence.  Lines that a pair shares are deleted, if the pairs of the host agree on
them: whenever one page of a pair has the line, the other mostly has it too.  A
sentence that only a few articles quote, or a copied article, fails that test.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeshore.llm.common import BROADCAST_KEYS, discard, limit_batches, saved, saved_at
from lakeshore.sources import read_table

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/<>]*)([^<>]*)>""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup, up to their end tag.
RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: An open element that the start of another of these ends, unless one of the outer ones lies between.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
#: Elements that are never main text, and roles that say the same of any element.
FURNITURE = frozenset("nav aside footer form button select menu dialog template svg math object canvas audio video head".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
#: Words in the class or id of an element that holds no main text.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notices popup modal overlay newsletter subscribe subscription signup login sidebar widget widgets menu nav navbar navigation breadcrumb "
    "breadcrumbs footer masthead comment comments disqus respond reply replies social share sharing related recommended recommendations "
    "toolbar pagination pager search hidden".split()
)
#: Words that turn such a name into a remark about the element's surroundings.
ABOUT = frozenset("has with no without is".split())
ARTICLE = frozenset(["article", "main"])

#: Of the pairs with a line, this share must have it on both pages; in a marked article
#: more, and in so many pairs.
AGREED, AGREED_IN_ARTICLE, LEAST_PAIRS = 0.5, 0.8, 10
#: Pages that share more of the shorter one's text are copies and say nothing about their site.
COPIED = 0.9
#: Lines aligned by one table of bits have at most so many pairs.
TABLE_BITS = 1 << 28

HOST = r"(?i)^\s*[a-z][a-z0-9+.-]*://([^/?#]*)([^?#]*)"
SIGNATURE = "host string, path string, tie long, marked boolean, lines array<long>, sizes array<int>"
VOTES = f"host string, line long, shared boolean, edge struct<last: boolean, page: struct<{SIGNATURE}>>"
VOTE_TYPES = {"host": pa.string(), "line": pa.int64(), "shared": pa.bool_()}


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body"):
        return False
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if "hidden" in found or found.get("aria-hidden") == "true" or found.get("role", "").lower() in ROLES:
        return True
    if re.search(r"display\s*:\s*none", found.get("style", "")):
        return True
    for names in (found.get("class", "") + " " + found.get("id", "")).split():
        words = {w.lower() for w in WORD.findall(names)}
        if words & NAMES and not words & ABOUT:
            return True
    return False


def _is_article(name: str, attributes: str) -> bool:
    return name in ARTICLE or bool(re.search(r"""role\s*=\s*["']?main\b|itemprop\s*=\s*["']?articleBody\b""", attributes))


def page_lines(page: str) -> tuple[list[str], bool]:
    """The lines of text of a page that are not named as furniture, and whether they
    come from an article that the page marks.

    A line is the text of a block with character references decoded and white space
    turned into single spaces.  Markup that is cut off or wrongly nested is read as
    far as it goes.
    """
    lines: list[str] = []
    marked: list[bool] = []
    block: list[str] = []
    stack: list[tuple[str, bool, bool]] = [("", False, False)]
    at = 0

    def end_block() -> None:
        text = " ".join("".join(block).split())
        if text:
            lines.append(text)
            marked.append(stack[-1][2])
        block.clear()

    def close(depth: int) -> None:
        if any(name not in INLINE for name, _, _ in stack[depth:]):
            end_block()
        del stack[depth:]

    while True:
        token = TOKEN.search(page, at)
        text = page[at : token.start() if token else len(page)]
        if text and not stack[-1][1]:
            block.append(html.unescape(text))
        if not token:
            break
        at = token.end()
        name = (token[2] or token[5] or "").lower()
        if not name:
            continue
        attributes = token[3] or token[6] or ""
        if token[1] or token[4]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == name), 0)
            if depth:
                close(depth)
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "br":
            block.append(" ")
        if name in VOID:
            if name == "hr":
                end_block()
            continue
        if name not in INLINE:
            ended, outer = SIBLINGS.get(name, (set(), set()))
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in outer:
                    break
                # The start of a block ends an open paragraph; the body ends the head.
                if stack[depth][0] in ended or stack[depth][0] == ("head" if name == "body" else "p"):
                    close(depth)
                    break
            end_block()
        _, skipped, in_article = stack[-1]
        skipped = skipped or _is_furniture(name, attributes, in_article)
        stack.append((name, skipped, in_article or (not skipped and _is_article(name, attributes))))
    end_block()
    if any(marked):
        return [line for line, own in zip(lines, marked) if own], True
    return lines, False


def _hashes(lines: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) for line in lines], np.uint64).astype(np.int64)


def _rows(a: list[int], b: list[int], keep: bool) -> list[int]:
    """Common subsequences of ``b`` with the starts of ``a``, as bits: a zero at a
    place of ``b`` says that the longest one grows there."""
    places: dict[int, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    every = (1 << len(b)) - 1
    row, rows = every, []
    for x in a:
        both = row & places.get(x, 0)
        row = ((row + both) | (row - both)) & every
        if keep:
            rows.append(row)
    return rows if keep else [row]


def _lengths(row: int, n: int) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(row.to_bytes(n // 8 + 1, "little"), np.uint8), bitorder="little")[:n]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def common_lines(a: list[int], b: list[int]) -> set[int]:
    """The lines of a longest common subsequence of two lists of lines."""
    both = set(a) & set(b)
    a, b = [x for x in a if x in both], [x for x in b if x in both]
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    found, a, b = set(a[:start]), a[start:], b[start:]
    if not a or not b:
        return found
    if len(a) > 1 and len(a) * len(b) > TABLE_BITS:
        # Too many for one table: cut the first list in half and the second where both halves share most.
        half = len(a) // 2
        before = _lengths(_rows(a[:half], b, False)[0], len(b))
        after = _lengths(_rows(a[half:][::-1], b[::-1], False)[0], len(b))[::-1]
        cut = int((before + after).argmax())
        return found | common_lines(a[:half], b[:cut]) | common_lines(a[half:], b[cut:])
    rows, i, j = _rows(a, b, True), len(a), len(b)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> (j - 1) & 1:
            j -= 1
            found.add(b[j])
    return found


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each page as hashes and sizes."""
    for batch in batches:
        columns: list[list] = [[], [], [], []]
        for page in batch.column("html"):
            lines, marked = page_lines(page.as_py() or "")
            hashes = _hashes(lines)
            for column, value in zip(columns, (xxhash.xxh3_64_intdigest(hashes.tobytes()) >> 1, marked, hashes, [len(x) for x in lines])):
                column.append(value)
        types = [pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        arrays = [batch.column("host"), batch.column("path"), *(pa.array(c, t) for c, t in zip(columns, types))]
        yield pa.RecordBatch.from_arrays(arrays, ["host", "path", "tie", "marked", "lines", "sizes"])


def _votes(a: dict, b: dict) -> list[tuple[int, bool]]:
    """Each line of two neighbours, and whether they share it; none if one copies the other."""
    sizes = [dict(zip(page["lines"], page["sizes"])) for page in (a, b)]
    if not sizes[0] or not sizes[1]:
        return []
    shared = common_lines(a["lines"], b["lines"])
    if sum(sizes[0][x] for x in shared) > COPIED * min(sum(s.values()) for s in sizes):
        return []
    return [(line, line in shared) for line in sizes[0].keys() | sizes[1].keys()]


def _compare_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Votes of neighbouring pages; the first and last page come out too, for the
    tasks beside this one."""
    before = edge_type = None

    def edge(page: dict, last: bool) -> pa.RecordBatch:
        rows = pa.array([{"last": last, "page": page}], edge_type)
        return pa.RecordBatch.from_arrays([*(pa.nulls(1, t) for t in VOTE_TYPES.values()), rows], [*VOTE_TYPES, "edge"])

    for batch in batches:
        edge_type = pa.struct([("last", pa.bool_()), ("page", pa.struct(list(batch.schema)))])
        hosts, lines, shared = [], [], []
        for at in range(batch.num_rows):
            page = batch.slice(at, 1).to_pylist()[0]
            if before is None:
                yield edge(page, False)
            elif before["host"] == page["host"]:
                for line, both in _votes(before, page):
                    hosts.append(page["host"])
                    lines.append(line)
                    shared.append(both)
            before = page
        columns = [pa.array(c, t) for c, t in zip((hosts, lines, shared), VOTE_TYPES.values())]
        yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(hosts), edge_type)], [*VOTE_TYPES, "edge"])
    if before is not None:
        yield edge(before, True)


def _compare_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Votes of the last page of a task and the first of the next."""
    before = None
    for batch in batches:
        for edge in batch.column("edge").to_pylist():
            page = edge["page"]
            if before and not edge["last"] and before["host"] == page["host"]:
                votes = _votes(before, page)
                columns = [[page["host"]] * len(votes), [x for x, _ in votes], [x for _, x in votes]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, VOTE_TYPES.values())], list(VOTE_TYPES))
            before = page if edge["last"] else None


def site_lines(pages: DataFrame) -> tuple[DataFrame, list[str]]:
    """Lines that the pages of a host share with their neighbours: ``host``, ``line``
    (a hash) and ``strong`` (also deleted from marked articles).

    ``pages`` has ``host``, ``path`` and ``html``.  Also returns the folders that the
    result reads from.
    """
    order = ["host", "path", "tie"]
    signed = pages.where("host <> ''").mapInArrow(_signatures, SIGNATURE)
    signed, first = saved_at(signed, "page-lines")
    sorted_pages = signed.repartitionByRange(*order).sortWithinPartitions(*order)
    votes, second = saved_at(sorted_pages.mapInArrow(_compare_neighbours, VOTES), "page-pairs")
    # Two pages of each task.
    edges = votes.where("edge is not null").select("edge")
    at = [F.col(f"edge.page.{c}") for c in order]
    between = edges.coalesce(1).sortWithinPartitions(*at, "edge.last").mapInArrow(_compare_edges, "host string, line long, shared boolean")
    all_votes = votes.where("edge is null").select("host", "line", "shared").unionByName(between)
    counted = all_votes.groupBy("host", "line").agg(F.count_if("shared").alias("both"), F.count("*").alias("pairs"))
    strong = (F.col("both") >= AGREED_IN_ARTICLE * F.col("pairs")) & (F.col("both") >= LEAST_PAIRS)
    agreed = counted.where(F.col("both") >= AGREED * F.col("pairs"))
    return agreed.select("host", "line", strong.alias("strong")), [first, second]


def extract_main_text(pages: DataFrame, html_column: str = "html", url_column: str = "url") -> DataFrame:
    """Add ``text``, the main text of each page: its lines joined by line breaks.

    NULL and empty pages, and pages without main text, have an empty text.  Pages whose
    URL is NULL or names no host are read by their markup alone.  Repeated rows are
    copies and get the same text.  All other columns are kept; an existing column
    ``text`` is replaced, and the page itself is dropped.
    """
    spark = pages.sparkSession
    limit_batches(spark)
    url = F.coalesce(F.col(f"`{url_column}`"), F.lit(""))
    host, path = F.lower(F.regexp_extract(url, HOST, 1)), F.regexp_extract(url, HOST, 2)
    markup = F.col(f"`{html_column}`")
    furniture, folders = site_lines(pages.select(host.alias("host"), path.alias("path"), markup.alias("html")))
    # A host has at most twice as many such lines as its pages have on average.
    by_host = saved(
        furniture.groupBy("host").agg(F.collect_list(F.struct("line", "strong")).alias("site")), "site-lines"
    )
    for folder in folders:
        discard(spark, folder)
    few = (by_host.agg(F.sum(F.size("site"))).first()[0] or 0) <= BROADCAST_KEYS
    others = [c for c in pages.columns if c not in (html_column, "text")]
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), host.alias("host"), markup.alias("html"))
    rows = rows.join(F.broadcast(by_host) if few else by_host, "host", "left").select("row", "html", "site")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, site in zip(batch.column("html"), batch.column("site")):
                lines, marked = page_lines(page.as_py() or "")
                shared = {s["line"] for s in site.as_py() or () if s["strong"] or not marked}
                if shared:
                    lines = [line for line, key in zip(lines, _hashes(lines).tolist()) if key not in shared]
                texts.append("\n".join(lines))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    schema = StructType([rows.schema["row"], StructField("text", StringType())])
    return rows.mapInArrow(run, schema).select(*(F.col(f"row.`{c}`") for c in others), "text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    found = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
