"""Extract the main text of web pages with a style tree per site.

The pages of one host share a template.  Their element trees are merged by
position and style, and each node of the merged tree gets an importance: high
if its content and the make-up of its parent differ from page to page, low if
most pages share them.  So does each text at a node.  What has low importance
is removed from every page, unless it stands within important text, as a
heading that many articles have.  Markup shifts the balance: an article has to
repeat more before it is removed, and navigation, footers or adverts are removed
even if they change, unless the element so named holds the article itself.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.llm.text import bound_batches, map_texts, slices
from obsflow.session import stored

#: Elements without readable text.  Scripts and styles are single tokens.
SILENT = set("noscript template svg math iframe object canvas head select textarea button".split())
#: Those whose content is not markup.
RAW = {"textarea", "iframe"}
#: Those that cannot hold blocks: a block that starts inside ends them.
PHRASING = {"svg", "math", "select", "button"}
#: What a head can hold; any other element ends it, since its end tag may be left out.
HEAD = set("base basefont bgsound link meta noscript script style template title".split())
#: Elements that frame the article, and those that hold it.
FRAME = set("nav header footer aside menu dialog".split())
ARTICLE = {"article", "main"}
#: Names in class, id or role attributes that mark a frame element.
FRAME_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notices popup promo "
    "related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Blocks that cannot stand in a line of text.
BREAKS = set(
    "address article aside blockquote body dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header li main "
    "nav ol p pre section table ul".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when a sibling of these kinds starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b(?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>|<[!?][^>]*>", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

SIGHTS = "array<struct<node:long,parent:long,value:long,n:int>>"

#: Pages without a text that a site is taken to have besides those seen, so
#: that a text on both of two pages is no template yet.
UNSEEN = 3
#: Bits of surprise at which a text or layout counts as fully important: at most a quarter of the pages have it.
FULL_BITS = 2.0
#: Importance that a place in an article adds.
ARTICLE_BONUS = 0.3


def _ends_silence(silent: list[str], tag: str, token: re.Match, stack: list[tuple]) -> bool:
    """Follow a tag inside an element without readable text; true if the tag is outside it."""
    first = silent[0]
    if token[2]:
        if first in RAW and tag != first:
            return False
        if tag in silent:
            del silent[len(silent) - 1 - silent[::-1].index(tag) :]
            return False
        outside = any(tag == entry[0] for entry in stack)  # the element around it ends
    elif first in RAW:
        return False
    else:
        outside = (tag == "body" or first == "head" and len(silent) == 1 and tag not in HEAD
                   or first in PHRASING and tag in BREAKS and "foreignobject" not in silent)
        if not outside and tag not in VOID and not token[4].endswith("/"):
            silent.append(tag)
    if outside:
        silent.clear()
    return outside


def blocks(page: str) -> list[dict]:
    """Text blocks of a page in order, each with its place in the style tree.

    ``known`` is 1 in an article, -1 in a frame element and 0 where markup
    does not tell.  A class name, or a form, makes no frame of an element that
    holds most of the articles' text, or of all text if the page has no article.
    """
    found: list[dict] = []
    places: list[tuple[bool, bool, tuple[int, ...]]] = []
    # tag, node, parent, in a frame element, in an article, elements around it with a frame's name
    stack: list[tuple[str, int, int, bool, bool, tuple[int, ...]]] = [("", 0, 0, False, False, ())]
    n_named, has_article = 0, False
    text: list[str] = []

    def flush() -> None:
        value = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if value:
            _, node, parent, *place = next(x for x in reversed(stack) if x[0] not in INLINE)
            places.append(tuple(place))
            found.append({"node": node, "parent": parent, "known": 0,
                          "content": xxhash.xxh3_64_intdigest(f"{node} {value}") >> 1, "text": value})

    def close(tags: set[str], stop: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                del stack[i:]
                return
            if stack[i][0] in stop:
                return

    lower = page.lower()
    last_end = {tag: lower.rfind(f"</{tag}") for tag in SILENT}
    silent: list[str] = []  # the open element without readable text, and those open in it
    done = 0
    for token in TOKEN.finditer(page):
        if not silent:
            text.append(page[done : token.start()])
        done = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if silent and not _ends_silence(silent, tag, token, stack):
            continue
        if tag in SILENT:
            # Others without an end tag further on count as empty.
            closed = token[2] or tag in ("svg", "math") and token[4].endswith("/")
            if not closed and (tag in ("head", "select", "button") or last_end[tag] >= done):
                silent.append(tag)
            continue
        if tag in ("br", "img", "wbr"):
            text.append(" ")
            continue
        if tag not in INLINE:
            flush()
        if token[2]:
            close({tag}, set())
            continue
        if tag not in INLINE:
            close({"p"}, {"article", "main", "div", "section", "td", "li", "body"})
        if tag in ENDS:
            close(ENDS[tag], {"ul", "ol", "dl", "table"})
        if tag in VOID or token[4].endswith("/") and tag in INLINE:
            continue
        names = " ".join("".join(filter(None, m)) for m in NAMES.findall(token[4])).lower() if token[4] else ""
        _, parent, _, frame, article, named = stack[-1]
        if tag in FRAME and not (tag == "header" and article):
            frame = True
        elif tag == "form" or tag not in ("html", "body") and FRAME_NAMES & set(re.split(r"[\s_-]+", names)):
            named = (*named, n_named)
            n_named += 1
        if tag in ARTICLE and not frame:
            article = has_article = True
        node = parent if tag in INLINE else xxhash.xxh3_64_intdigest(f"{parent} {tag} {names}") >> 1
        stack.append((tag, node, parent, frame, article, named))
    if not silent:
        text.append(page[done:])
    flush()
    held, total = [0] * n_named, 0
    for block, (frame, article, named) in zip(found, places):
        if not frame and (article or not has_article):
            total += len(block["text"])
            for i in named:
                held[i] += len(block["text"])
    for block, (frame, article, named) in zip(found, places):
        block["known"] = -1 if frame or any(2 * held[i] <= total for i in named) else int(article)
    return found


def sights(page: str) -> tuple[int, list[dict]]:
    """A digest of a page's texts, and what it adds to its site's style tree.

    Each text at a node is one value of that node.  A value without a parent
    is the sequence of blocks below the node.
    """
    found = blocks(page)
    styles: dict[int, list[int]] = {}
    for b in found:
        styles.setdefault(b["parent"], []).append(b["node"])
    seen = Counter((b["node"], b["parent"], b["content"]) for b in found)
    seen.update((parent, None, xxhash.xxh3_64_intdigest(str(nodes)) >> 1) for parent, nodes in styles.items())
    return (xxhash.xxh3_64_intdigest(str([b["content"] for b in found])) >> 1,
            [{"node": node, "parent": parent, "value": value, "n": n} for (node, parent, value), n in seen.items()])


def surprise(pages: Column, total: Column) -> Column:
    """Importance of what ``pages`` of a site's ``total`` pages have in common.

    Its information in bits, on a scale from 0 for all pages to 1.  It depends
    on the share of the pages, not on the size of the site.
    """
    return F.least(F.log2((total + UNSEEN) / pages) / FULL_BITS, F.lit(1.0))


def importances(rows: DataFrame, depth: float = 0.9) -> DataFrame:
    """(host, item, importance) of the nodes of each site, and of texts that repeat at a node.

    ``rows`` has the host and html of every page.  The content part of a node
    is the mean surprise, or entropy, of the texts at that node; the
    presentation part is that of the sequences of blocks below its parent.  A
    text's importance is its own surprise.  All lie between 0 and 1.  Copies of
    a page count once.
    """

    def prepare():
        def compute(texts: list[str]) -> list:
            found = [sights(text) for text in texts]
            return [[digest for digest, _ in found], [seen for _, seen in found]]

        return compute

    pages = map_texts(rows.select("host", "html"), "html", f"digest long, sights {SIGHTS}", prepare, keep_text=False)
    values = stored(pages.dropDuplicates(["host", "digest"]).select("host", F.inline("sights"))
                    .groupBy("host", "node", "parent", "value")
                    .agg(F.count("*").alias("pages"), F.sum("n").alias("n")), "values")
    # Pages that have the parent, and how surprising its layouts are.
    layouts = values.filter("parent is null").select("host", F.col("node").alias("parent"), "pages")
    having = layouts.groupBy("host", "parent").agg(F.sum("pages").alias("m"))
    styles = layouts.join(having, ["host", "parent"]).groupBy("host", "parent", "m").agg(
        (F.sum(F.col("pages") * surprise(F.col("pages"), F.col("m"))) / F.first("m")).alias("presentation"))
    texts = values.filter("parent is not null").join(styles, ["host", "parent"]).withColumn(
        "own", surprise(F.col("pages"), F.col("m")))
    nodes = texts.groupBy("host", "node").agg(
        (F.sum(F.col("n") * F.col("own")) / F.sum("n")).alias("content"), F.first("presentation").alias("presentation"))
    return (nodes.select("host", F.col("node").alias("item"),
                         (depth * F.col("content") + (1 - depth) * F.col("presentation")).alias("importance"))
            .union(texts.filter("pages > 1").select("host", "value", "own")))


def main_texts(found: list[dict], low: Container[int], lowest: Container[int]) -> list[str]:
    """The blocks of a page that belong to its main text.

    ``low`` holds the site's nodes and texts of low importance, ``lowest``
    those that are removed even from an article.  A block of low importance is
    kept if more of the article follows, or if it lies between important
    blocks of its own parent.
    """
    def important(b: dict) -> bool:
        repeated = lowest if b["known"] > 0 else low
        return b["known"] >= 0 and b["node"] not in repeated and b["content"] not in repeated

    first: dict[int | None, int] = {}
    last: dict[int | None, int] = {}
    for i, b in enumerate(found):
        if important(b):
            branch = None if b["known"] > 0 else b["parent"]
            first.setdefault(branch, i)
            last[branch] = i
    return [b["text"] for i, b in enumerate(found) if b["known"] > 0 and i <= last.get(None, -1)
            or b["known"] == 0 and first.get(b["parent"], i + 1) <= i <= last[b["parent"]]]


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html",
            least: float = 0.5) -> DataFrame:
    """(key, url, text): the main text of every page.

    Blocks are joined by an empty line; character references are decoded and
    white space inside a block becomes one space.  A null or empty page gives
    an empty text.  Pages without a host form one site.  Nodes and texts with an
    importance below ``least`` are left out, where they don't stand within
    important text.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), host.alias("host"), F.col(page).alias("html"))
    # Only what most pages share has low importance, so a site's list is no
    # longer than a few pages have blocks.  It is stored, so that its size is
    # known before the pages would be shuffled.
    item, importance = F.col("item"), F.col("importance")
    low = stored(importances(rows).filter(importance < least).groupBy("host").agg(
        F.collect_list(item).alias("low"),
        F.collect_list(F.when(importance < least - ARTICLE_BONUS, item)).alias("lowest")), "low")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                repeated = (map(frozenset, pc.fill_null(part.column(c), []).to_pylist()) for c in ("low", "lowest"))
                found = ["\n\n".join(main_texts(blocks(text or ""), *lists))
                         for text, *lists in zip(part.column("html").to_pylist(), *repeated)]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(found, pa.string())],
                                                 names=["page", "url", "text"])

    bound_batches(pages.sparkSession)
    fields = [rows.schema["page"], rows.schema["url"], T.StructField("text", T.StringType())]
    made = rows.join(low, "host", "left").select("page", "url", "html", "low", "lowest").mapInArrow(
        texts, T.StructType(fields))
    return made.select(F.col("page").alias(key), F.col("url").alias(url), "text")
