"""Main text of web pages: the article, without the templates of its site.

A page is read once. What it marks up as its article is kept, or else all of it, without elements that name themselves
as navigation, adverts, comments and the like. Of what is left, every element subtree is hashed, and the hashes are
counted over the pages of each host; copies of one article count once.

- An element around several blocks that recurs on many pages of a host is a template of the site, and goes.
- A block in running text may recur because authors write the same sentence, or because articles are slightly changed
  copies. It counts as a notice of the site only if nearly all articles of the host have it, at one and the same place.
  So does everything inside a marked article. Headings stay.

Only the hashes are shuffled, and the texts of pages that have templates if those are many.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.tables import stored

OPENING = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*))")
QUOTED = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>")
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content isn't text of the page.
RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in "script style noscript template svg iframe object textarea title".split()}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Parts of lists and tables, and headings: many articles have an equal one without its being a template.
PARTS = frozenset("li dt dd td th tr tbody thead tfoot caption h1 h2 h3 h4 h5 h6 html body main article".split())
RUNNING_TEXT = frozenset("p blockquote pre figure figcaption address".split())
#: An opening tag of these ends open elements of the second kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
OUTSIDE = frozenset("head nav aside footer form select button dialog menu".split())
#: Words of which an element's class, id or role consists if it isn't part of the article.
READERS = frozenset("comment comments commentlist respond disqus discussion replies reply related recommended".split())
OUTSIDE_NAMES = READERS | frozenset(
    """ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion banner cookie cookies consent gdpr
    notice notices notification popup modal overlay newsletter subscribe subscription signup login sidebar widget widgets menu nav navbar
    navigation breadcrumb breadcrumbs pagination pager footer masthead topbar toolbar share sharing social skip complementary contentinfo
    search""".split()
)
#: Words that may stand beside them, as in site-footer.
NEUTRAL = frozenset("a area bar block bottom box container form global inner left links list main outer page post posts primary right secondary section site the top wrap wrapper".split())

POWER = 0x9E3779B97F4A7C15
INVERSE = pow(POWER, -1, 1 << 64)
MASK = (1 << 64) - 1
MOST = 0.8  # of a host's articles have a notice


class Page(NamedTuple):
    """A page's elements in order, and its text as (element, text); None ends a block."""

    tags: list[str]
    names: list[frozenset[str]]
    parents: list[int]
    texts: list[tuple[int, str | None]]


def parse(page: str) -> Page:
    """Reads a page from front to back; tags may be left unclosed."""
    tags, names, parents, texts = [""], [frozenset()], [-1], []
    stack, opened, at, quotes = [0], Counter(), 0, True

    def close(to: int) -> None:
        while len(stack) > to:
            opened[tags[stack.pop()]] -= 1

    while m := OPENING.search(page, at):
        end = page.find("-->", m.end()) + 3 if m[1] else page.find(">", m.end()) + 1
        if not end and not m[1]:
            break  # no tag ends any more
        if m.start() > at:
            texts.append((stack[-1], page[at : m.start()]))
        if not m[4]:
            at = max(end, m.end()) if end > 2 or not m[1] else len(page)
            continue
        tag = m[4].lower()
        if quotes and not m[3]:
            whole = QUOTED.match(page, m.end())
            quotes, end = bool(whole), whole.end() if whole else end  # one open quote spoils those after it
        at = end
        if m[3]:
            if opened[tag]:
                i = len(stack) - 1
                while tags[stack[i]] != tag:
                    i -= 1
                close(i)
            if tag not in INLINE:
                texts.append((stack[-1], None))
            continue
        if tag in RAW:
            over = RAW[tag].search(page, at)
            at = over.end() if over else len(page)
            continue
        ended = CLOSES.get(tag, () if tag in INLINE else ("p",))
        if any(opened[t] for t in ended):
            for i in range(len(stack) - 1, 0, -1):
                name = tags[stack[i]]
                if name in ended:
                    close(i)
                    break
                if name not in INLINE and name != "p":
                    break
        tags.append(tag)
        parents.append(stack[-1])
        names.append(frozenset(x for v in NAMES.findall(page, m.end(), end) for x in "".join(v).lower().split()) if end > m.end() + 1 else frozenset())
        if tag not in VOID:
            stack.append(len(tags) - 1)
            opened[tag] += 1
        if tag == "br":
            texts.append((len(tags) - 1, " "))
        elif tag not in INLINE:
            texts.append((len(tags) - 1, None))
    if at < len(page):
        texts.append((stack[-1], page[at:]))
    return Page(tags, names, parents, texts)


def _told(names: frozenset[str], words: frozenset[str]) -> bool:
    """Whether a whole name consists of such words, with neutral ones or none beside them."""
    for name in names:
        parts = [p for p in re.split(r"[_-]+", name) if p]
        if any(p in words for p in parts) and all(p in OUTSIDE_NAMES or p in NEUTRAL for p in parts):
            return True
    return False


def regions(page: Page) -> tuple[list[bool], bool]:
    """Which elements may hold the article's text, and whether the page marks an article."""
    tags, names, parents, texts = page
    readers = [tags[i] in OUTSIDE or bool(n) and _told(n, READERS) for i, n in enumerate(names)]
    named = [r or (bool(n) and tags[i] not in ("html", "body", "main") and _told(n, OUTSIDE_NAMES)) for i, (r, n) in enumerate(zip(readers, names))]
    size = [0] * len(tags)
    for i, text in texts:
        size[i] += len(text or "")
    for i in range(len(tags) - 1, 0, -1):
        size[parents[i]] += 0 if readers[i] else size[i]

    def inside(roots: set[int]) -> list[bool]:
        """Of the roots, what doesn't tell that it is something else; what has most of the text is only a wrapper."""
        whole = max(size[i] for i in roots)
        out = [i in roots for i in range(len(tags))]
        for i in range(1, len(tags)):
            out[i] = out[i] or (out[parents[i]] and not (named[i] and (readers[i] or 2 * size[i] <= whole)))
        return out

    for is_root in (lambda i: tags[i] == "article", lambda i: tags[i] == "main" or "main" in names[i]):
        for bars in (named, readers):  # the article may stand in an element with a telling name
            barred, roots = [False] * len(tags), set()
            for i in range(1, len(tags)):
                barred[i] = barred[parents[i]] or bars[i]
                if not barred[i] and is_root(i):
                    roots.add(i)
            if any(size[i] for i in roots):
                return inside(roots), True
    for i in (i for i, tag in enumerate(tags) if tag == "header"):  # one in an article may have its title
        named[i] = readers[i] = True
    return inside({0}), False


class Unit(NamedTuple):
    """A subtree that may be a template: its hash and the lines that it covers."""

    hash: int
    first: int
    last: int
    strict: bool


def read_page(page: str) -> tuple[list[str], list[Unit]]:
    """The lines of a page's article, and the subtrees that may be templates."""
    parsed = parse(page)
    keep, marked = regions(parsed)
    lines, owners, block, owner = [], [], [], 0
    for i, text in [*parsed.texts, (0, None)]:
        if text is None:
            line = " ".join(html.unescape("".join(block)).split()) if block else ""
            if line:
                lines.append(line)
                owners.append(owner)
            block = []
        elif keep[i]:
            if not block or not block[0].strip():
                owner = i
            block.append(text)
    first, last = [len(lines)] * len(keep), [0] * len(keep)
    for n, i in enumerate(owners):
        first[i], last[i] = min(first[i], n), n + 1
    for i in range(len(keep) - 1, 0, -1):
        p = parsed.parents[i]
        first[p], last[p] = min(first[p], first[i]), max(last[p], last[i])
    sums, powers, inverses = [0], [1], [1]
    for line in lines:
        sums.append((sums[-1] + (xxhash.xxh3_64_intdigest(line) | 1) * powers[-1]) & MASK)
        powers.append(powers[-1] * POWER & MASK)
        inverses.append(inverses[-1] * INVERSE & MASK)
    units = {}
    for i, tag in enumerate(parsed.tags):
        if first[i] < last[i] and i and tag not in INLINE and tag not in PARTS:
            h = (sums[last[i]] - sums[first[i]]) * inverses[first[i]] & MASK
            units.setdefault((first[i], last[i]), Unit(h - (1 << 63), first[i], last[i], marked or tag in RUNNING_TEXT))
    return lines, list(units.values())


_READ = "page_id long, url string, host string, text string, article long, units array<struct<hash:long,first:int,last:int,strict:boolean>>"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("strict", pa.bool_())]))
    for batch in batches:
        found = [read_page(p or "") for p in batch["html"].to_pylist()]
        texts = ["\n".join(lines) for lines, _ in found]
        articles = [xxhash.xxh3_64_intdigest(t) - (1 << 63) for t in texts]
        units = [[u._asdict() for u in us] for _, us in found]
        columns = [pa.array(texts, pa.string()), pa.array(articles, pa.int64()), pa.array(units, kind)]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], batch["host"], *columns], ["page_id", "url", "host", "text", "article", "units"])


def extract_text(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """page_id, url and ``text``, the main text of ``html``: its blocks, one a line.

    The text is empty for null and for pages without text. A template has to stand in at least ``min_pages`` different
    articles of its host; if a page has nothing else, its templates stay. URLs without host share one.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))
    read = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html").mapInArrow(_read, _READ)
    read = stored(read.withColumn("row", F.monotonically_increasing_id()), "articles")
    units = read.select("row", "host", "article", F.size(F.split("text", "\n")).alias("n_lines"), F.explode("units").alias("u")).select("*", "u.*")
    place = {"first": F.col("first"), "back": F.col("n_lines") - F.col("first")}
    ends = lambda kind: [f(c).alias(f"{k}_{n}") for n, c in kind.items() for k, f in (("min", F.min), ("max", F.max))]
    articles = units.groupBy("host", "hash", "strict", "article").agg(*ends(place))
    merged = [f(f"{k}_{n}").alias(f"{k}_{n}") for n in place for k, f in (("min", F.min), ("max", F.max))]
    often = articles.groupBy("host", "hash", "strict").agg(F.count(F.lit(1)).alias("n"), *merged).filter(F.col("n") >= min_pages)
    hosts = read.filter("text <> ''").select("host", "article").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("n_articles"))
    in_place = (F.col("min_first") == F.col("max_first")) | (F.col("min_back") == F.col("max_back"))
    templates = often.join(hosts, "host").filter(~F.col("strict") | (in_place & (F.col("n") >= MOST * F.col("n_articles"))))
    held = units.join(stored(templates.select("host", "hash", "strict"), "templates"), ["host", "hash", "strict"])
    held = stored(held.groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("cut")), "page-templates")  # a page's own
    lines = F.filter(F.split("text", "\n"), lambda _, i: ~F.exists("cut", lambda c: (i >= c["first"]) & (i < c["last"])))
    rest = F.array_join(lines, "\n")
    text = F.when(F.col("cut").isNull() | (rest == ""), F.col("text")).otherwise(rest)
    return read.select("row", "page_id", "url", "text").join(held, "row", "left").select("page_id", "url", text.alias("text"))


def main_text(page: str) -> str:
    """The article's blocks of a page by itself, one a line."""
    return "\n".join(read_page(page)[0])
