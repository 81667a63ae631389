"""Main text of web pages, with site templates removed.

Menus, notices and adverts that a site puts on its pages have the same markup on
each of them.  Every element subtree gets a hash; Spark counts the hashes per
host over different pages, and subtrees that recur on many pages of a host are left
out, however large the host is.  Parts that differ from page to page are told by their element or by a class
or id name.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.storage import stored

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>)""", re.S
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
#: Elements that never hold article text.
_DROPPED = _RAW | frozenset("head nav aside footer form button select option noscript template svg canvas object audio video dialog menu".split())
#: Words in class and id names of page parts around an article.
_PART_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner sidebar widget menu nav navbar navigation breadcrumb breadcrumbs "
    "header masthead footer cookie cookies consent gdpr notice popup modal overlay newsletter subscribe subscription signup login share sharing "
    "social related recommended recommendations comment comments disqus reply replies respond pagination pager".split()
)
_PART_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form".split())
#: One attribute after another, values included, so that a value is never read as a name.
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
#: Elements that hold a piece of running text.
_TEXT_BLOCKS = frozenset("p h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption caption td th".split())
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_BODY = frozenset(("html", "body", "article", "main"))


def _is_page_part(attributes: str) -> bool:
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "role" and value in _PART_ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name in ("class", "id"):
            for label in value.split():
                words = re.split(r"[-_]+", label)
                if not {"with", "has", "no"}.intersection(words) and _PART_NAMES.intersection((words[0], words[-1])):
                    return True
    return False


class _Element:
    __slots__ = ("tag", "dropped", "first", "digest", "holds_body", "plain")

    def __init__(self, tag: str, source: str, dropped: bool, first: int, plain: bool = False) -> None:
        self.plain = plain
        self.tag, self.dropped, self.first, self.holds_body = tag, dropped, first, tag in _BODY or tag == "h1"
        self.digest = hashlib.blake2b(source.encode("utf-8", "replace"), digest_size=8)


def read_page(html: str | None, templates: frozenset[int] = frozenset()) -> tuple[list[str], set[int]]:
    """Text blocks of a page in page order, and the hashes of the subtrees that hold them.

    Subtrees in ``templates`` are left out.  A paragraph or other text block without a
    class or id is no template by itself, since articles may share a sentence.  Text outside an article or main
    element counts only on pages that have neither.
    """
    html = html or ""
    stack = [_Element("", "", False, 0)]
    blocks: list[tuple[bool, str]] = []
    text: list[str] = []
    hashes: set[int] = set()
    inside = 0

    def end_block() -> None:
        if text:
            joined = " ".join(unescape("".join(text)).split())
            if joined:
                blocks.append((inside > 0, joined))
            text.clear()

    def close() -> None:
        nonlocal inside
        done = stack.pop()
        if done.tag not in _INLINE:
            end_block()
        inside -= done.tag in ("article", "main")
        raw = done.digest.digest()
        stack[-1].digest.update(raw)
        stack[-1].holds_body |= done.holds_body
        if not done.dropped and not done.holds_body and not done.plain and len(blocks) > done.first:
            key = int.from_bytes(raw, "little", signed=True)
            hashes.add(key)
            if key in templates:
                del blocks[done.first :]

    at = 0
    while True:
        found = _TAG.search(html, at)
        piece = html[at : found.start() if found else len(html)]
        if piece:
            stack[-1].digest.update(piece.encode("utf-8", "replace"))
            if not stack[-1].dropped:
                text.append(piece)
        if not found:
            break
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if found[1]:
            if any(e.tag == tag for e in stack[1:]):
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if tag == "br":
            text.append(" ")
        if tag in _VOID:
            continue
        if tag not in _INLINE:
            end_block()
            closed = _CLOSED_BY.get(tag, {"p"})
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in closed:
                    while len(stack) > depth:
                        close()
                    break
                if stack[depth].tag not in _INLINE:
                    break
        page_header = tag == "header" and not inside
        dropped = stack[-1].dropped or tag in _DROPPED or page_header or (tag not in _BODY and _is_page_part(found[3]))
        plain = tag in _TEXT_BLOCKS and not any(name.lower() in ("class", "id") for name, *_ in _ATTRIBUTE.findall(found[3]))
        stack.append(_Element(tag, found[0], dropped, len(blocks), plain))
        inside += tag in ("article", "main")
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            close()
    while len(stack) > 1:
        close()
    end_block()
    only_articles = any(article for article, _ in blocks)
    return [block for article, block in blocks if article or not only_articles], hashes


def site_templates(pages: DataFrame, host_col: str, html_col: str, min_pages: int) -> DataFrame:
    """``host, html_key, templates``: for each page, hashes of its subtrees that ``min_pages`` pages of its host have.

    ``html_key`` is the ``xxhash64`` of the markup; pages without such subtrees have no
    row.  Pages of a host with the same text count once, so copies of one article are
    no template.
    """

    def subtrees(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            read = [read_page(html) for html in frame["html"]]
            page = [int.from_bytes(hashlib.blake2b("\n".join(b).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) for b, _ in read]
            yield pd.DataFrame({"host": frame["host"], "html_key": frame["html_key"], "page": page, "subtrees": [list(h) for _, h in read]})

    rows = pages.select(F.col(host_col).alias("host"), F.xxhash64(html_col).alias("html_key"), F.col(html_col).alias("html")).where("host is not null")
    found = rows.mapInPandas(subtrees, "host string, html_key long, page long, subtrees array<long>").dropDuplicates(["host", "html_key"])
    found = stored(found, "page-subtrees").withColumn("subtree", F.explode("subtrees")).drop("subtrees")
    common = found.groupBy("host", "subtree").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= min_pages).drop("n")
    common = stored(common, "common-subtrees")
    return found.join(common, ["host", "subtree"]).groupBy("host", "html_key").agg(F.collect_list("subtree").alias("templates"))


def main_text(
    pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text", min_pages: int = 10
) -> DataFrame:
    """``pages`` with the article text of each page in ``text_col``.

    Blocks are joined by an empty line, white space inside a block becomes one
    space, and character references are decoded.  A null or empty page has an
    empty text.  A page without a host in its URL is read without templates.  All
    rows and other columns stay; a column already named ``text_col`` is replaced.
    """
    keyed = pages.withColumn("_host", F.lower(F.nullif(F.regexp_extract(F.col(url_col), r"^\w+://([^/?#]+)", 1), F.lit(""))))
    templates = stored(site_templates(keyed, "_host", html_col, min_pages), "site-templates")

    @F.pandas_udf("string")
    def extract(html: pd.Series, known: pd.Series) -> pd.Series:
        out = ["\n\n".join(read_page(page, frozenset(() if hashes is None else hashes.tolist()))[0]) for page, hashes in zip(html, known, strict=True)]
        return pd.Series(out, dtype=object)

    templates = templates.select(F.col("host").alias("_host"), F.col("html_key").alias("_key"), F.col("templates").alias("_templates"))
    joined = keyed.withColumn("_key", F.xxhash64(html_col)).join(templates, ["_host", "_key"], "left")
    return joined.withColumn(text_col, extract(html_col, "_templates")).drop("_host", "_key", "_templates")
