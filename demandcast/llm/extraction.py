"""Main text of web pages by deducing the template that pages of a host share.

Pages of one host are compared in blocks of bounded size, so a host with a third of all
pages is dealt to many tasks.  In a block:

* A token is a tag with the elements around it, or a text with the elements around it.
* Tokens that occur equally often on every page form a class.  A class with several tokens,
  on several pages and in one order everywhere is part of the template.
* Classes nest: what stands between two neighbouring tokens of a class is a slot, and a slot
  may hold another class.  Texts that belong to a class are template; the rest is content.

The main text is the content of the slots inside the article.  Texts inside an article are
never taken for template, since a host may hold copies of an article.  Without an article
element every slot counts that no menu, header, footer, form or the like encloses.

A null or empty html has no text.  A null url counts as a host of its own.  Repeated pages
get the same text, an empty table stays empty.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.stored import stored
from demandcast.tables import read_table

BLOCK_PAGES = 64
MIN_SUPPORT = 3

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<![^>]*>|<\?[^>]*>|<(script|style|noscript|template|svg|textarea)\b[^>]*>.*?(?:</\1\s*>|$)"
                   r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|[^<]+|<", re.S | re.I)
MARKS = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements that do not break a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose missing end tags are common; they do not shape the template's nesting.
LOOSE = INLINE | VOID | frozenset("p li dd dt tr td th thead tbody tfoot option".split())
#: Elements that never hold main text.
ASIDE = frozenset("head nav footer aside form button select dialog menu iframe object".split())
#: Words in a class or id that mark menus, notices, adverts and reader comments.
ASIDE_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                        "disqus footer menu nav navbar navigation newsletter notice popup promo related respond share sharing "
                        "sidebar social sponsor sponsored subscribe widget".split())


@dataclass
class Page:
    """Tokens of a page in order, and its texts: token, words, in an article, beside the main text, opens a block."""

    tokens: list[str] = field(default_factory=list)
    texts: list[tuple[str, str, bool, bool, bool]] = field(default_factory=list)


def is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds no main text; an article may have a header of its own."""
    if name in ASIDE or name == "header" and not in_article:
        return True
    marks = " ".join(m.strip("\"'") for m in MARKS.findall(attributes)) if "=" in attributes else ""
    return name not in ("html", "body", "article", "main") and not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", marks.lower()))


def parse(source: str) -> Page:
    """Tokens and texts of a page; missing and stray end tags are tolerated."""
    page, opened = Page(), [("", "", False, False)]
    breaks, hidden = True, None
    for found in TOKEN.finditer(source):
        closing, name, attributes = found.group(2), found.group(3), found.group(4)
        _, path, in_article, beside = opened[-1]
        if name is None:
            text = found.group(0)
            if found.group(1) or text[0] == "<" and len(text) > 1:
                continue
            page.texts.append((f"{path}:{text.strip()}", html.unescape(text), in_article, beside or hidden is not None, breaks))
            breaks = False
            continue
        name = name.lower()
        breaks |= name not in INLINE
        if name in LOOSE:
            # Such an element may itself be an advert or a comment; it ends at its own end tag, at
            # the next paragraph or item, or with its parent.
            if hidden == (name, len(opened)) and (closing or name not in INLINE):
                hidden = None
            if not hidden and not closing and name not in VOID and is_aside(name, attributes, in_article):
                hidden = (name, len(opened))
            continue
        if closing:
            depth = next((i for i in range(len(opened) - 1, 0, -1) if opened[i][0] == name), 0)
            if depth:
                page.tokens.append(f"{opened[depth][1]}/")
                del opened[depth:]
                if hidden and hidden[1] > len(opened):
                    hidden = None
        else:
            marks = MARKS.search(attributes) if "=" in attributes else None
            inner = f"{path}/{name}{'.' + marks.group(1) if marks else ''}"
            page.tokens.append(inner)
            if not attributes.endswith("/") or name in ("article", "main", "div", "section"):
                opened.append((name, inner, in_article or name in ("article", "main"), beside or is_aside(name, attributes, in_article)))
    return page


def template(pages: list[Page]) -> set[str]:
    """Tokens of the valid classes of a block of pages."""
    occurs: dict[str, dict[int, int]] = defaultdict(lambda: defaultdict(int))
    place: dict[str, dict[int, int]] = defaultdict(dict)
    for n, page in enumerate(pages):
        for at, token in enumerate([*page.tokens, *(t[0] for t in page.texts if not t[2])]):
            occurs[token][n] += 1
            place[token].setdefault(n, at)
    classes = defaultdict(list)
    for token, counts in occurs.items():
        if len(counts) >= MIN_SUPPORT:
            classes[tuple(sorted(counts.items()))].append(token)
    valid: set[str] = set()
    for vector, held in classes.items():
        orders = {tuple(sorted(range(len(held)), key=lambda i, n=n: place[held[i]][n])) for n, _ in vector}
        if len(held) > 1 and len(orders) == 1:
            valid.update(held)
    return valid


def main_text(page: Page, shared: set[str], has_article: bool) -> str:
    """The content of the page's slots, blocks parted by one space."""
    out = []
    for token, text, in_article, beside, breaks in page.texts:
        if breaks:
            out.append(" ")
        if not beside and (in_article if has_article else token not in shared):
            out.append(text)
    return " ".join("".join(out).split())


def extract(sources: list[str | None]) -> list[str]:
    """Main texts of a block of pages of one host."""
    pages = [parse(s or "") for s in sources]
    shared = template(pages) if len(pages) >= MIN_SUPPORT else set()
    return [main_text(p, shared, any(t[2] for t in p.texts)) for p in pages]


def with_main_text(pages: DataFrame, block_pages: int = BLOCK_PAGES) -> DataFrame:
    """page_id, url and main ``text`` of ``pages`` (page_id, url, html)."""
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1)
    sizes = pages.groupBy(host.alias("host")).agg(F.ceil(F.count("*") / block_pages).cast("int").alias("blocks"))
    # Each page draws a block of its host; hosts with one block, most of them, draw block 0.
    large = stored(sizes.where("blocks > 1"), "large-hosts")
    keyed = pages.select("page_id", "url", "html", host.alias("host")).join(large, "host", "left") \
        .withColumn("block", F.pmod(F.xxhash64("page_id"), F.coalesce("blocks", F.lit(1))))

    def texts(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": extract(rows["html"].tolist())})

    return keyed.select("page_id", "url", "html", "host", "block").groupBy("host", "block") \
        .applyInPandas(texts, "page_id long, url string, text string")


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    found = with_main_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
