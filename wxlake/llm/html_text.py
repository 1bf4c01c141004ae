"""Main text of web pages, with each site's templates removed.

Markup tells most boilerplate: menus, footers, adverts, comments.  What it doesn't tell, a site's
own repetition does: element subtrees are hashed and counted per host, and those that recur on
many of the host's pages are deleted.  Paragraphs and headings inside the article are exempt, as
articles may share them, and so are headings above text that stays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.text import read_table
from wxlake.session import checkpoint_root

#: A tag ends before the next ``<`` outside quotes, so the search never reads text of unclosed tags twice.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is code, not markup.
RAW = frozenset("script style textarea title noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold main text.
BOILERPLATE = frozenset("nav footer aside form button select head iframe svg dialog menu".split()) | RAW
#: Words in a class, id or role that mark boilerplate.
MARKS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies
    consent gdpr notice notices alert newsletter subscribe subscription signup popup modal overlay nav navbar navigation menu
    breadcrumb breadcrumbs pagination sidebar aside footer header masthead contentinfo complementary search login comment
    comments disqus replies respond related recommended share sharing social widget toolbar skip""".split())
MAIN = frozenset(("article", "main"))
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Running text, exempt from template removal inside the article.
RUNNING = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt b i em strong a span".split())


def is_boilerplate(tag: str, attributes: str, inside_main: bool) -> bool:
    if tag in BOILERPLATE or (tag == "header" and not inside_main):
        return True
    if tag in ("html", "body") or not attributes:
        return False
    # Inside the article only whole names count: "share-price" may be its subject.
    between = r"\s+" if inside_main else r"[^a-z]+"
    marks = {w for found in NAMED.findall(attributes) for w in re.split(between, "".join(found).lower())}
    return bool(marks & (MARKS - {"header"} if tag in MAIN or inside_main else MARKS))


def page_blocks(html: str) -> tuple[list[tuple[str, bool]], list[tuple[int, int, int, bool]]]:
    """The blocks of text that markup doesn't rule out, and the elements around them that a template may consist of.

    A block is its text and whether it is main text.  An element is the hash of its subtree, its first block and
    that after its last, and whether it is a heading.  Subtrees are hashed from the hashes of their parts.
    """
    stack: list[list] = []  # tag, hash, removed, in_main, first block
    opened: Counter = Counter()
    blocks: list[tuple[str, bool]] = []
    elements: list[tuple[int, int, int, bool]] = []
    pieces: list[str] = []
    at = 0

    def close_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((text, bool(stack and stack[-1][3])))

    def close_element() -> None:
        tag, own, removed, in_main, first = stack.pop()
        opened[tag] -= 1
        if removed:
            return
        if stack:
            stack[-1][1].update(own.digest())
        if first < len(blocks) and tag not in MAIN and tag not in ("html", "body") and not (in_main and tag in RUNNING):
            elements.append((own.intdigest() - (1 << 63), first, len(blocks), tag in HEADINGS))

    def take(end: int) -> None:
        if end > at and not (stack and stack[-1][2]):
            pieces.append(html[at:end])
            if stack:
                stack[-1][1].update(html[at:end])

    position = 0
    while tag := TAG.search(html, position):
        take(tag.start())
        at = position = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            close_block()
        elif name == "br":
            pieces.append(" ")
        if tag[1]:
            while opened[name]:
                last = stack[-1][0] == name
                close_element()
                if last:
                    break
        elif name not in VOID and not tag[3].endswith("/"):
            if name in ("p", "li") and stack and stack[-1][0] == name:
                close_element()
            removed, in_main = (stack[-1][2], stack[-1][3]) if stack else (False, False)
            removed = removed or is_boilerplate(name, tag[3], in_main)
            stack.append([name, None if removed else xxhash.xxh3_64(tag[0]), removed, in_main or name in MAIN, len(blocks)])
            opened[name] += 1
            if name in RAW:
                ending = re.compile(f"</{re.escape(name)}", re.I).search(html, position)
                at = position = ending.start() if ending else len(html)
    take(len(html))
    close_block()
    while stack:
        close_element()
    return blocks, elements


def main_blocks(html: str, gone: set[int] | frozenset[int] = frozenset()) -> tuple[list[str], set[int]]:
    """The blocks of main text outside the subtrees ``gone``, and the hashes of all subtrees with main text.

    A heading that recurs stays if the block below it does.
    """
    blocks, elements = page_blocks(html)
    marked = any(in_main for _, in_main in blocks)
    before = [0, *accumulate(in_main or not marked for _, in_main in blocks)]
    edges, headings = [0] * (len(blocks) + 1), set()
    for mark, first, last, heading in elements:
        if mark in gone:
            if heading:
                headings.update(range(first, last))
            else:
                edges[first] += 1
                edges[last] -= 1
    covered = list(accumulate(edges))
    texts, below = [], False
    for i in reversed(range(len(blocks))):
        below = before[i + 1] > before[i] and not covered[i] and (i not in headings or below)
        if below:
            texts.append(blocks[i][0])
    return texts[::-1], {mark for mark, first, last, _ in elements if before[last] > before[first]}


def recurring_subtrees(pages: DataFrame, least_pages: int) -> DataFrame:
    """Per page ``id``, the subtrees on ``least_pages`` different pages of its host, which are to be deleted."""
    kind = pages.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, marks, whole = [], [], []
            for row, html in enumerate(batch.column(2).to_pylist()):
                texts, own = main_blocks(html or "")
                rows += [row] * len(own)
                marks += own
                whole += [xxhash.xxh3_64_intdigest("\n".join(texts)) - (1 << 63)] * len(own)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(marks, pa.int64()),
                                              pa.array(whole, pa.int64())], names=["id", "host", "mark", "whole"])

    found = pages.select("id", "host", "html").mapInArrow(run, f"id {kind}, host string, mark long, whole long").checkpoint()
    # Copies of one page, under other addresses, are no template.
    often = (found.select("host", "mark", "whole").distinct().groupBy("host", "mark").agg(F.count("*").alias("n"))
             .filter(F.col("n") >= least_pages).select("host", "mark"))
    return found.join(often, ["host", "mark"]).groupBy("id").agg(F.collect_set("mark").alias("gone"))


def extract_main_text(pages: DataFrame, page: str = "page_id", url: str = "url", html: str = "html",
                      least_pages: int = 4) -> DataFrame:
    """``page_id, url, text, n_chars`` for each page.

    White space inside a block becomes one space, and blocks are joined by line feeds.  A subtree
    is template if it is on ``least_pages`` pages of the host with different texts, however large the host.
    NULL and empty pages give an empty text; repeated rows stay repeated; pages without a URL
    have no host, so only markup cleans them.
    """
    checkpoint_root(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.col(f"`{url}`"), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    own = pages.select(F.col(f"`{page}`").alias("id"), F.col(f"`{url}`").alias("url"), F.col(f"`{html}`").alias("html"))
    marked = own.withColumn("host", F.when(host != "", host))
    joined = own.join(recurring_subtrees(marked.filter("host IS NOT NULL"), least_pages), "id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, gone in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                texts.append("\n".join(main_blocks(source or "", set(gone or ()))[0]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema[page].dataType.simpleString()
    return joined.select("id", "url", "html", "gone").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def html_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, root, "pages"))
