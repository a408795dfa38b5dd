"""Main text of web pages, without the template of their site.

Blocks that their markup names as menu, header, footer, advert and the like are never
part of the text.  If the page has an article that holds most of what is left, that
article is the text; a short one, such as a teaser, is taken with the rest.

What recurs across a site without such a name is found by counting: every element of a
page is hashed with all it contains, Spark counts on how many different pages of a host
each hash occurs, and elements on many pages, and on a fair share of all pages of the
host, are deleted.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.llm.common import salted_join, text_blocks, write_and_read
from timeclock.sources.storage import new_run_dir

#: Different pages of a host on which an element must occur to count as template, and their least share of all its pages.
MANY_PAGES, SHARE = 10, 0.1

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[^<]++|<""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without text of the page, read up to their end tag.
RAW = {x: re.compile(rf"</{x}\s*>", re.I) for x in ("script", "style", "title", "textarea", "noscript", "template", "iframe", "svg")}
MAIN = {"article", "main"}
ASIDE = set("nav header footer aside form button select dialog menu".split())
#: Parts of class names, ids and roles that mark what is not the article.
ASIDE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer form header menu modal nav navbar navigation newsletter notice notices popup promo related search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: An end that a start tag implies: it closes the first kind unless one of the second is met before.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}

Block = tuple[str, list[int]]


class Element:
    """An open element: its parts for the hash, and whether it is, or lies in, the article or beside it."""

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        self.tag, self.parts, self.hash = tag, [tag], 0
        self.main = tag in MAIN or parent is not None and parent.main
        names = {w for m in ATTRIBUTE.finditer(attributes) for x in (m[2] or m[3] or m[4] or "").lower().split() if not {"has", "no", "with"} & {*(p := re.split("[-_]+", x))} for w in p}
        marks = ({tag} & ASIDE) | (names & ASIDE_NAMES if tag not in {"html", "body", "main"} else set())
        if self.main:
            marks.discard("header")  # an article's own header holds its title
        self.aside = bool(marks) or parent is not None and parent.aside
        self.counted = tag not in {"html", "body", *MAIN, *INLINE}


def parse(page: str) -> list[Block]:
    """The page's blocks of main text in order, each with the hashes of the elements around it."""
    stack, found = [Element("html", "", None)], []
    words: list[str] = []

    def flush() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            around = [e for e in stack if e.counted]
            found.append((text, around, stack[-1]))

    def close(depth: int) -> None:
        while len(stack) > depth:
            if stack[-1].tag not in INLINE:
                flush()
            element = stack.pop()
            element.hash = xxhash.xxh64_intdigest("\x1f".join(element.parts)) - (1 << 63)
            stack[-1].parts.append(str(element.hash))

    def open_at(tags: set[str], stop: set[str]) -> int | None:
        """Place of the innermost open element of these tags, if no other stops the search."""
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                return i
            if stack[i].tag in stop:
                return None
        return None

    at = 0
    while token := TOKEN.match(page, at):
        at = token.end()
        end, tag = token[1], (token[2] or "").lower()
        if not tag:
            if token[0][0] != "<" or len(token[0]) == 1:
                text = html.unescape(token[0])
                words.append(text)
                stack[-1].parts.append(text.strip())
        elif end:
            if (place := open_at({tag}, set() if tag not in INLINE else {"td", "th", "table", *MAIN})) is not None:
                close(place)
        elif tag in RAW:
            finish = RAW[tag].search(page, at)
            at = finish.end() if finish else len(page)
        elif tag in VOID:
            if tag not in INLINE:
                flush()
            words.append(" " if tag == "br" else "")
        else:
            closes = CLOSES.get(tag) or (None if tag in INLINE else ({"p"}, {"table", "td", "button"}))
            if closes and (place := open_at(*closes)) is not None:
                close(place)
            if tag not in INLINE:
                flush()
            stack.append(Element(tag, token[3], stack[-1]))
    close(1)
    flush()
    text = [(text, around, e.main) for text, around, e in found if not e.aside]
    inside, everything = (sum(len(t) for t, _, main in text if main or every) for every in (False, True))
    return [(t, [e.hash for e in around]) for t, around, main in text if main or 2 * inside <= everything]


def host(url: str | None) -> str:
    """Host name of an address in lower case; empty if there is none."""
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


BLOCKS = "array<struct<text:string,around:array<long>>>"
BLOCKS_TYPE = pa.list_(pa.struct([("text", pa.string()), ("around", pa.list_(pa.int64()))]))


def parse_pages(pages: DataFrame) -> DataFrame:
    """``key, page_id, url, host, content, blocks``; ``content`` is a hash of the text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "html"):
            blocks = [parse(x or "") for x in batch.column("html").to_pylist()]
            own = ["\n".join(t for t, _ in b) for b in blocks]
            rows = [[{"text": t, "around": a} for t, a in b] for b in blocks]
            new = [pa.array([host(u) for u in batch.column("url").to_pylist()], pa.string()), pa.array([xxhash.xxh64_intdigest(x) - (1 << 63) for x in own], pa.int64()), pa.array(rows, BLOCKS_TYPE)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "page_id", "url")), *new], ["key", "page_id", "url", "host", "content", "blocks"])

    html_text, url = F.col("html").cast("string"), F.col("url").cast("string")
    rows = pages.select(F.xxhash64("page_id", url, url.isNull(), html_text).alias("key"), F.col("page_id").cast("long").alias("page_id"), url.alias("url"), html_text.alias("html"))
    return rows.mapInArrow(run, f"key long, page_id long, url string, host string, content long, blocks {BLOCKS}")


def extract_text(pages: DataFrame, many_pages: int = MANY_PAGES) -> DataFrame:
    """``page_id, url, text`` of every page: its main text without the site's template, one block per line.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    A null or empty html gives an empty text; pages without a host share one; copies
    of an article count as one page, so that they don't make a template of it.
    Repeated rows come back as often as they occur.
    """
    parsed = parse_pages(pages)
    # Element 0 stands for the page itself: it occurs on all different pages of a host.
    around = F.array_distinct(F.concat(F.array(F.lit(0).cast("long")), F.flatten("blocks.around")))
    elements = parsed.select("key", "host", "content", F.explode(around).alias("element"))
    different = elements.select("host", "element", "content").distinct()
    often = different.groupBy("host", "element").count().filter(F.col("count") >= many_pages)
    often = write_and_read(often, f"{new_run_dir(pages.sparkSession, 'page_text')}/often")
    sizes = often.filter("element = 0").select("host", F.col("count").alias("pages"))
    template = salted_join(often, sizes, "host", F.col("element")).filter(F.col("count") >= SHARE * F.col("pages")).select("host", "element")
    deleted = elements.join(template, ["host", "element"], "left_semi").groupBy("key").agg(F.collect_set("element").alias("deleted"))
    kept = F.filter("blocks", lambda b: F.col("deleted").isNull() | ~F.arrays_overlap(b["around"], "deleted"))
    return parsed.select("key", "page_id", "url", "blocks").join(deleted, "key", "left").select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
