"""The main text of web pages, found by consensus over each host's pages.

Pages of one host are built alike. Each page first names the container that
seems to hold its article, as a path of tags and classes without their digits.
A host's pages vote on these paths, and every page is then read again at its
host's winning path. A page without such a container keeps its own choice, so
an unusual page neither loses its text nor changes the others'.

An article is taken whole: headings, paragraphs and loose text beside the
chosen container belong to it, and an article or main element is not divided.
Only containers without paragraphs, such as lists of links, are left beside. If
they hold more text outside links than the chosen container's paragraphs, they are
kept too; on a page without any paragraphs the host's choice stands.

Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts
and styles are left out wherever they stand, known by tag, role, id or class.
A wrapper around the page's article is never left out for its name.
Broken pages are read as far as they go: unclosed tags end with their parent,
and a tag, comment or script cut off at the end is dropped. A null or empty
page has an empty text. Repeated rows are read, and vote, each.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm import urls
from tradelens.llm.columns import free_name
from tradelens.plans.lineage import cut_lineage

# Elements that never belong to an article's text.
LEFT_OUT = frozenset(
    "aside button dialog fieldset footer form head iframe input label menu nav noscript object "
    "option script select style svg template textarea title".split()
)
# Names in an element's id, class or role that mark it as something else. A
# name may join several of them, or add where it stands: "site-footer".
MARKS = frozenset(
    "ad ads adsense advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disqus footer form gdpr menu modal "
    "nav navbar navigation newsletter notice popup promo promoted promotion related replies "
    "responses search share sharing sidebar skip social sponsor sponsored subscribe widget".split()
)
# Marks that texts are also about. As an id inside an article they name a topic.
TOPICS = frozenset(
    "alert banner copyright form menu modal navigation notice popup promotion related replies "
    "responses search share sharing skip social sponsor widget".split()
)
# Marks of a page's head, which an article may use for its own title.
HEAD_MARKS = frozenset(["header", "masthead"])
PLACES = frozenset("area bar block bottom box left links list posts right section site top".split())
ARTICLES = frozenset(["article", "main"])
PROSE = frozenset("blockquote figcaption h1 h2 h3 h4 h5 h6 p pre".split())
# The tags html and body may be left out of a page, so they aren't part of paths.
CONTAINERS = frozenset("article div main section table tbody td th tr".split())
BLOCKS = CONTAINERS | LEFT_OUT | frozenset(
    "address blockquote body caption center dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 header "
    "hgroup hr html li ol p pre summary tfoot thead ul".split()
)
RAW = frozenset(["iframe", "noscript", "script", "style", "textarea", "title"])
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# A container gives way to one inside it that holds this share of its text.
INNER_SHARE = 0.9

# Quotes enclose a value only right after an equals sign. "<!-->" is a whole comment.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*|["'])?)*+)(?:>|\Z)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""")
_NAME_BREAK = re.compile(r"[\W\d_]+")


class Container:
    """An element that may hold an article."""

    __slots__ = (
        "path", "tag", "parent", "own", "paragraphs", "prose", "articles", "length", "plain",
        "inner", "start", "end",
    )

    def __init__(self, path, tag, parent, start):
        self.path, self.tag, self.parent, self.start = path, tag, parent, start
        self.end = None  # where its parts end
        self.length = 0  # characters of text, inner containers included
        self.plain = 0  # those outside links
        self.own = False  # has text outside its inner containers
        self.paragraphs = False  # has headings or paragraphs there
        self.prose = 0  # inner containers with text in headings or paragraphs
        self.articles = tag in ARTICLES  # is or holds an article or main element
        self.inner = []

    def has_prose(self) -> bool:
        return self.prose > 0 or (self.own and self.paragraphs)


@lru_cache(maxsize=10_000)
def _marked(name: str, topic: bool) -> tuple[bool, bool]:
    """Whether a whole name marks something else, and whether it marks a head."""
    words = set(_NAME_BREAK.split(name)) - PLACES - {""}
    if not words or (topic and words <= TOPICS):
        return False, False
    return words <= MARKS, words <= MARKS | HEAD_MARKS


def _naming(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool, str]:
    """Whether an element's names mark something else or a head, and its class without digits."""
    other = head = False
    kind = ""
    for name, *values in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        # The id of a heading or paragraph is a place to link to.
        if name not in ("class", "id", "role") or (name == "id" and tag in PROSE):
            continue
        names = "".join(values).lower().split()
        for one in names:
            marks = _marked(one, name == "id" and (in_article or tag == "section"))
            other, head = other or marks[0], head or marks[1]
        if name == "class":
            kind = "." + ".".join(re.sub(r"\d+", "", " ".join(names)).split())
    return other, head, kind


def read_page(
    page: str | None, wrappers: frozenset[int] = frozenset()
) -> tuple[Container, list[str]]:
    """The page as a tree of containers over a list of text parts.

    A part is text as it stands between tags, or a line feed between blocks.
    Parts of elements to leave out are missing. ``wrappers`` are the places of
    tags whose names are ignored. A page whose article turns out to lie inside
    elements left out for their names is read again with these as wrappers.
    """
    page = page or ""
    parts: list[str] = []
    root = Container("", "", None, 0)
    current = root
    # Open elements: (tag, container or None, whether it is left out, its
    # place if that is for its name).
    opened: list[tuple] = []
    skipped = 0  # open elements that are left out
    articles = 0  # open article and main elements
    linked = False  # inside a link
    at = 0
    shown = False  # an article or main element is not left out
    around_main, around_articles = set(), set()  # places of left-out elements

    def close(count):
        nonlocal current, skipped, articles
        while len(opened) > count:
            tag, container, out, _ = opened.pop()
            skipped -= out
            articles -= tag in ARTICLES
            if container:
                container.end = len(parts)
                container.parent.length += container.length
                container.parent.plain += container.plain
                container.parent.prose += container.has_prose()
                container.parent.articles |= container.articles
                current = container.parent

    while True:
        found = _MARKUP.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text and not skipped:
            parts.append(html.unescape(text) if "&" in text else text)
            current.length += len(text)
            if not text.isspace():
                current.own = True
                current.plain += 0 if linked else len(text)
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a" or tag in CONTAINERS:
            linked = tag == "a" and not closing
        if tag == "br" or tag in BLOCKS:
            parts.append("\n")
        if closing:
            for depth in range(len(opened) - 1, -1, -1):
                if opened[depth][0] == tag:
                    close(depth)
                    break
            continue
        if tag in RAW:
            ending = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = ending.end() if ending else len(page)
            continue
        if tag in EMPTY:
            continue
        # A block ends an open paragraph, also one that is left out.
        if tag in BLOCKS and opened and opened[-1][0] == "p":
            close(len(opened) - 1)
        other, head, kind = _naming(tag, attributes, articles > 0) if attributes.strip() else (False, False, "")
        place = None
        # Some sites put the whole page into one form.
        out = tag in LEFT_OUT and tag != "form"
        if not out and tag not in ("article", "body", "html", "main") and found.start() not in wrappers:
            out = other or tag == "form" or (not articles and (head or tag == "header"))
            place = found.start() if out else None
        if tag in ARTICLES:
            if not skipped:
                shown = True
            elif all(element[3] is not None for element in opened if element[2]):
                around = around_main if tag == "main" else around_articles
                around.update(element[3] for element in opened if element[2])
        elif tag in PROSE and not out and not skipped:
            current.paragraphs = True
        if tag in CONTAINERS and not out and not skipped:
            container = Container(f"{current.path}>{tag}{kind}", tag, current, len(parts))
            current.inner.append(container)
            current = container
            opened.append((tag, container, False, None))
        elif out or tag in CONTAINERS:
            opened.append((tag, None, out, place))
        else:
            continue
        skipped += out
        articles += tag in ARTICLES
    close(0)
    root.end = len(parts)
    # Beside an article in plain sight, those inside marked elements are
    # comments or teasers.
    around = around_main if shown else around_main | around_articles
    if around and not wrappers:
        return read_page(page, frozenset(around))
    return root, parts


def _gives_way(outer: Container, inner: Container) -> bool:
    """Whether what stands in ``outer`` beside ``inner`` is no part of the article."""
    if outer.tag in ARTICLES:
        return False
    if inner.articles and 2 * inner.length >= outer.length:
        return True
    if outer.own or outer.prose != inner.has_prose():
        return False
    return not outer.prose or 2 * inner.plain >= outer.plain


def article(root: Container) -> Container:
    """The outermost container that holds the whole article and little else."""
    chosen = root
    while True:
        inner = max(chosen.inner, key=lambda c: c.length, default=None)
        if inner is None or not inner.length or inner.length < INNER_SHARE * chosen.length:
            return chosen
        if not _gives_way(chosen, inner):
            return chosen
        chosen = inner


def with_rest(containers: list[Container]) -> list[Container]:
    """The containers, each widened to the article that it is a part of."""
    widened = []
    for container in containers:
        whole = inner = container
        while inner.parent:
            if not _gives_way(inner.parent, inner):
                whole = inner.parent
            inner = inner.parent
        widened.append(whole)
    found = []
    for container in sorted(widened, key=lambda c: (c.start, -c.end)):
        if not found or container.start >= found[-1].end:
            found.append(container)
    return found


def containers_at(root: Container, path: str) -> list[Container]:
    """The outermost containers with a path, in page order."""
    found, waiting = [], [root]
    while waiting:
        container = waiting.pop()
        if container.path == path:
            found.append(container)
        elif path.startswith(container.path):
            waiting.extend(reversed(container.inner))
    return found


def page_text(page: str | None, path: str | None) -> str:
    """A page's text at ``path``, or in the container of its own choice."""
    root, parts = read_page(page)
    chosen = containers_at(root, path) if path is not None else []
    if not any(container.length for container in chosen):
        chosen = [article(root)]
    text = "\n".join("".join(parts[c.start : c.end]) for c in with_rest(chosen))
    return " ".join(text.split())


def host_paths(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """The winning path of each host: (host, path).

    Each page has one vote. Among paths with equally many votes, the one with
    more text wins, then the first in order.
    """

    def voted(column: pa.Array) -> pa.Array:
        chosen = [article(read_page(value)[0]) for value in column.to_pylist()]
        return pa.StructArray.from_arrays(
            [
                pa.array([c.path for c in chosen], pa.string()),
                pa.array([c.length for c in chosen], pa.int64()),
            ],
            ["path", "length"],
        )

    # Not deterministic in name only: Spark then never computes it twice.
    kind = "struct<path: string, length: bigint>"
    vote = F.arrow_udf(voted, kind).asNondeterministic()(pages[page])
    votes = (
        pages.select(urls.host(pages[url]).alias("host"), vote.alias("vote"))
        .where("vote.length > 0")
        .groupBy("host", "vote.path")
        .agg(F.count("*").alias("votes"), F.sum("vote.length").alias("length"))
    )
    order = F.struct(-F.col("votes"), -F.col("length"), F.col("path").alias("path"))
    return votes.groupBy("host").agg(F.min(order)["path"].alias("path"))


def extract_main_text(
    pages: DataFrame, url: str = "url", page: str = "html", text: str = "text"
) -> DataFrame:
    """``pages`` with the main text as last column, renamed if the name is taken.

    White space inside a block becomes one space, and so do the borders of
    blocks.
    """
    host, path = free_name(pages, "host"), free_name(pages, "path")
    winners = cut_lineage(host_paths(pages, url, page)).toDF(host, path)
    placed = pages.withColumn(host, urls.host(pages[url])).join(winners, host, "left")

    def read(pages: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(map(page_text, pages.to_pylist(), paths.to_pylist()), pa.string())

    name = free_name(pages, text)
    # Not deterministic in name only: Spark then never computes it twice.
    extracted = F.arrow_udf(read, "string").asNondeterministic()(F.col(page), F.col(path))
    return placed.withColumn(name, extracted).select(*pages.columns, name)
