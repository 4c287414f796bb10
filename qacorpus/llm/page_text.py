"""Extract the main text of web pages with a style tree of each site.

The pages of a host are merged into one tree whose nodes are the block elements at the
same place with the same tag, class and id. What a node shows on the pages of its host
tells how important it is: a branch that says or looks the same everywhere is part of
the site, one that differs from page to page is content.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.llm.words import few_rows
from qacorpus.session import scratch_path
from qacorpus.sources.tables import read_table

MIN_IMPORTANCE = 0.3
MIN_PAGES = 4
CONTENT_WEIGHT = 0.9

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|button|object|title|annotation|annotation-xml|canvas|audio|video)\b"
    r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

# Elements that hold blocks and so form the tree.
BRANCHES = frozenset("html body main article section div nav header footer aside form ul ol dl table tbody thead tfoot tr "
                     "blockquote figure fieldset details dialog menu center".split())
# Elements that begin and end a block of text but may lack an end tag.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre hr caption figcaption summary address legend option".split())
SITE_TAGS = frozenset("nav footer aside form menu dialog fieldset".split())
MAIN_TAGS = frozenset(["article", "main"])
SITE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored sponsors promo promoted promotion banner "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toc "
    "header masthead footer sidebar side widget widgets aside rail related recommended recommendations "
    "comment comments commentlist disqus reply replies respond discussion "
    "cookie cookies consent gdpr notice notices notification popup modal overlay alert "
    "share sharing social follow newsletter subscribe subscription signup login search searchbox "
    "contentinfo complementary".split())
# Names that, inside an article, may say what a part is about, such as the discussion in a report.
TOPIC_NAMES = frozenset("discussion promotion search login alert follow side reply replies respond".split())
# Parts of compound names such as page-has-sidebar, which describe something else.
OTHER_NAMES = frozenset("has no with without".split())


NODES = "host string, page long, node long, style long, blocks array<long>"


@dataclass(frozen=True)
class Place:
    """An open element: its path in the style tree, and whether it is site furniture or in the main part."""

    tag: str
    path: str
    is_site: bool
    is_main: bool


@dataclass(frozen=True)
class Block:
    """A run of text between block boundaries, with the kind of element that began it."""

    place: Place
    kind: str
    text: str


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in page order, with character references decoded and single spaces."""
    blocks: list[Block] = []
    stack = [Place("", "", False, False)]
    text: list[str] = []
    kind, at = "", 0

    def flush() -> None:
        if block := " ".join(unescape("".join(text)).split()):
            blocks.append(Block(stack[-1], kind, block))
        text.clear()

    for token in TOKEN.finditer(html):
        text.append(html[at: token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        elif tag in BLOCKS or tag in BRANCHES:
            flush()
            kind = "" if token["close"] else tag
            # Blocks may lack an end tag, so one that is on the stack ends at the next boundary.
            if stack[-1].tag in BLOCKS:
                stack.pop()
            if token["close"]:
                if tag in BRANCHES and any(p.tag == tag for p in stack):
                    while stack.pop().tag != tag:
                        pass
                continue
            names = _names(token["attributes"])
            above = stack[-1]
            is_site = above.is_site or _is_site(tag, names, above.is_main) or bool(HIDDEN.search(token["attributes"]))
            if tag in BRANCHES or is_site:
                stack.append(Place(tag, f"{above.path}/{tag}.{'.'.join(names)}", is_site,
                                   above.is_main or tag in MAIN_TAGS or "main" in names))
    text.append(html[at:])
    flush()
    return blocks


def _names(attributes: str) -> list[str]:
    """Classes, ids and roles in lower case, without digits."""
    if "=" not in attributes:
        return []
    return sorted({n for found in NAMES.findall(attributes) for n in re.split(r"[\s\d]+", "".join(found).lower()) if n})


def _is_site(tag: str, names: list[str], in_main: bool) -> bool:
    """Whether tag and names mark an element as part of the site; an article's own header is content."""
    if tag == "header":
        return not in_main
    if tag in ("html", "body", "main"):
        return False
    site_names = SITE_NAMES - TOPIC_NAMES if in_main else SITE_NAMES
    parts = [set(re.split(r"[^a-z]+", n)) for n in names]
    return tag in SITE_TAGS or any(p & site_names and not p & OTHER_NAMES for p in parts)


def _key(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def style_nodes(pages: DataFrame) -> DataFrame:
    """One row per page and node of its tree that holds text: host, page, node, style and blocks, as hashes.

    Takes host, page and html.
    """
    def nodes(rows):
        for b in few_rows(rows):
            out = []
            for host, page, html in zip(*(b[c].to_pylist() for c in ("host", "page", "html")), strict=True):
                own: dict[str, list[Block]] = {}
                for block in page_blocks(html or ""):
                    own.setdefault(block.place.path, []).append(block)
                out += [(host, page, _key(path), _key(" ".join(x.kind for x in found)), sorted({_key(x.text) for x in found}))
                        for path, found in own.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[k] for o in out], kind)
                 for k, kind in enumerate((pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                names=["host", "page", "node", "style", "blocks"])

    return pages.where("host <> ''").select("host", "page", "html").mapInArrow(nodes, NODES)


def node_importance(nodes: DataFrame) -> DataFrame:
    """Importance from 0 to 1 of every node of every host's tree, and the pages that have it.

    Presentation counts by the entropy of the styles a node takes, content by one minus
    the mean entropy of its blocks over the pages: a block on every page says nothing.
    """
    styles = nodes.groupBy("host", "node", "style").agg(F.count(F.lit(1)).alias("n"))
    share = F.sum(F.col("n") * F.log("n"))
    presentation = styles.groupBy("host", "node").agg(F.sum("n").alias("pages"), share.alias("s")).select(
        "host", "node", "pages", (1 - F.col("s") / (F.col("pages") * F.log("pages"))).alias("presentation"))
    blocks = nodes.select("host", "node", F.explode("blocks").alias("block")).groupBy("host", "node", "block").agg(
        F.count(F.lit(1)).alias("n"))
    content = blocks.groupBy("host", "node").agg(F.sum(F.log("n")).alias("s"), F.count(F.lit(1)).alias("blocks"))
    importance = (1 - CONTENT_WEIGHT) * F.col("presentation") + CONTENT_WEIGHT * (
        1 - F.col("s") / (F.col("blocks") * F.log("pages")))
    return presentation.where("pages > 1").join(content, ["host", "node"]).select(
        "host", "node", "pages", importance.alias("importance"))


def main_text(html: str | None, unimportant: frozenset[int]) -> str:
    """Join the content blocks of a page by blank lines.

    Unimportant branches of the style tree go first, inside the main part too, but for text
    directly in it: pages may be copies. Tags and names then settle what the tree leaves
    open, as menus and adverts that differ from page to page. If the page marks a main
    part, only that is read.
    """
    blocks = page_blocks(html or "")
    if unimportant:
        blocks = [b for b in blocks if b.place.tag in MAIN_TAGS or _key(b.place.path) not in unimportant]
    blocks = [b for b in blocks if not b.place.is_site]
    if any(b.place.is_main for b in blocks):
        blocks = [b for b in blocks if b.place.is_main]
    return "\n\n".join(b.text for b in blocks)


def extract_main_text(pages: DataFrame, min_importance: float = MIN_IMPORTANCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars, one row per input row.

    Takes page_id, url and html; other columns are ignored. A node of the style tree is
    removed when at least ``min_pages`` pages of the host have it and its importance is
    below ``min_importance``. A page without html has an empty text; one without a host
    in its url is read by its own marks alone; repeated rows are pages of their own. An
    empty table gives an empty one, and long pages are read whole.

    The trees are written once to the work folder. A page gets back only its own
    unimportant nodes, by a hash of its html, so no row or task holds those of a whole host.
    """
    host = F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]+)", 1)
    pages = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("html").alias("page"))
    path = scratch_path(pages.sparkSession, "style-nodes")
    style_nodes(pages).write.parquet(path)
    nodes = pages.sparkSession.read.schema(NODES).parquet(path)
    low = node_importance(nodes).where((F.col("pages") >= min_pages) & (F.col("importance") < min_importance))
    own = nodes.select("host", "page", "node").join(low, ["host", "node"], "left_semi").groupBy("host", "page").agg(
        F.collect_set("node").alias("unimportant"))

    def extract(rows):
        for b in few_rows(rows):
            texts = [main_text(h, frozenset(u or ())) for h, u in
                     zip(b["html"].to_pylist(), b["unimportant"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [b["page_id"], b["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.join(own, ["host", "page"], "left").select("page_id", "url", "html", "unimportant").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, root, "pages"))
