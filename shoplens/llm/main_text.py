"""The main text of web pages, found by scoring their element trees.

Menus, adverts, forms and the like go first. Each remaining paragraph then
earns points for its length and commas and passes them to its ancestors, the
full amount to the nearest and less to those further up. Points are discounted
by the share of text that stands in links. The best container is the article.
On pages that mark no article, the text around that container belongs to it as
well, up to the element that also holds the menus and footers of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
PARAGRAPHS = frozenset("p pre blockquote td li dd div section article main body".split())
ARTICLES = frozenset(("article", "main"))
NEVER = frozenset(
    "aside audio button canvas dialog footer form head iframe input menu nav noscript object script select style svg"
    " template textarea title video".split()
)
#: Words in class, id or role that mark an element as no part of the article.
ASIDE = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs consent contentinfo cookie cookies footer gdpr masthead"
    " menu modal nav navbar navigation newsletter notice notices pagination popup promo related share sharing sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)
ASIDE_OR_HEADER = ASIDE | {"header"}
#: Tags and words of what surrounds the content of a page, and words of what belongs to an article instead.
FURNITURE = frozenset("banner contentinfo footer header masthead menu nav navbar navigation sidebar".split())
ARTICLE_PARTS = frozenset("article entry post story".split())
#: Elements that hold text of an article wherever they stand.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote".split())
#: Text with a larger share in links is a list of links.
MOST_LINKED = 1 / 3
COMMENTS = frozenset("comment comments commentlist disqus replies respond".split())
#: Names that tell whether an article may be commented, not that an element is a comment.
COMMENT_STATE = re.compile(r"\bcomments?[-_]+(?:status[-_]+)?(?:open|opened|closed|enabled|disabled|allowed|off|on)\b")
#: An opening tag ends an open element of these kinds, as their end tags may be left out.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tbody": {"thead", "tbody"}, "option": {"option"},
}
#: An open element inside one of these is not ended from further in.
FENCES = {"ul", "ol", "table", "dl", "select"}


class Element:
    """``parts`` holds text and elements in page order; ``is_frame`` tells
    whether menus, footers and the like stood directly in the element, and
    ``leads`` whether it is or holds the page's first article. ``size`` is the
    length of its text outside controls, scripts and the like. ``named`` tells,
    for each word of ``ASIDE``, how much of it lies in elements with that word."""

    __slots__ = (
        "tag", "words", "names", "hidden", "parent", "parts", "score", "size", "named", "has_article", "leads", "is_frame"
    )

    def __init__(self, tag: str, attributes: dict[str, str | None], parent: Element | None):
        self.tag, self.parent, self.parts, self.score, self.size = tag, parent, [], 0.0, 0
        self.has_article = self.leads = self.is_frame = False
        self.named: dict[str, int] = {}
        names = " ".join(attributes.get(k) or "" for k in ("class", "id", "role"))
        self.names = set(names.lower().split())
        self.words = set(re.findall(r"[a-z0-9]+", COMMENT_STATE.sub("", names.lower())))
        style = (attributes.get("style") or "").replace(" ", "").lower()
        self.hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in style

    def ancestors(self) -> Iterator[Element]:
        node = self.parent
        while node:
            yield node
            node = node.parent


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, however incomplete its tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", {}, None)
        self.led: set[str] = set()

    def parse_marked_section(self, i, report=1):
        """``<![`` opens no section in HTML; what follows is a comment up to the next ``>``."""
        return self.rawdata.find(">", i) + 1 or -1

    def _end(self, tags: set[str] | frozenset[str], fences: set[str]) -> None:
        node = self.at
        while node.parent:
            if node.tag in tags:
                self.at = node.parent
                return
            if node.tag in fences:
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._end({"p"}, FENCES | {"td", "th", "button"})
        if tag in ENDS:
            self._end(ENDS[tag], FENCES - {tag})
        node = Element(tag, dict(attrs), self.at)
        self.at.parts.append(node)
        if tag in ARTICLES:
            # The comments of a page, which may be articles too, follow what they are about.
            leads = tag not in self.led and "comment" not in node.words
            if leads:
                self.led.add(tag)
                node.leads = True
            for above in node.ancestors():
                above.has_article = True
                above.leads |= leads
        if tag not in EMPTY:
            self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in ("html", "body"):
            self._end({tag}, set())

    def handle_data(self, data):
        self.at.parts.append(data)


def _scope(node: Element) -> Element:
    """The article, or else the page, that an element stands in."""
    while node.parent and node.tag not in ARTICLES:
        node = node.parent
    return node


def _wraps_content(form: Element) -> bool:
    """Whether a form holds the article, or most text of the article or page
    that it stands in, rather than fields to fill in."""
    if form.has_article:
        return True
    scope = _scope(form)
    return (scope.tag in ARTICLES or not scope.has_article) and 2 * form.size > scope.size


def _aside_words(node: Element) -> set[str]:
    """Words that mark an element as an aside.

    A word says nothing if most text of the article stands in the element, or
    if it is part of a longer name, like ``with-sidebar`` or ``text-widget``, and
    most text stands in elements with that word.
    """
    words = node.words & ASIDE_OR_HEADER
    if words:
        scope = _scope(node.parent)
        if scope.tag in ARTICLES or not scope.has_article:
            size = {word: node.size if word in node.names else scope.named.get(word, 0) for word in words}
            return {word for word in words if 2 * size[word] <= scope.size}
    return words


def is_aside(node: Element) -> bool:
    """Whether an element is no part of any article."""
    if node.hidden or node.words & COMMENTS and not node.leads:
        return True
    if node.tag == "form":
        return not _wraps_content(node)
    if node.tag in NEVER or node.tag == "label" and any(above.tag == "form" for above in node.ancestors()):
        return True
    if node.tag in ARTICLES or node.has_article:
        return False
    words = _aside_words(node)
    if node.tag == "header" or "header" in words:
        return not node.words & ARTICLE_PARTS and not any(above.tag in ARTICLES for above in node.ancestors())
    return bool(words)


def _walk(node: Element) -> Iterator[tuple[str, Element | str, Element]]:
    """Everything below ``node`` in page order, without recursion."""
    stack = [(node, iter(node.parts))]
    while stack:
        parent, rest = stack[-1]
        part = next(rest, None)
        if part is None:
            stack.pop()
            yield "end", parent, parent
        elif isinstance(part, str):
            yield "text", part, parent
        else:
            yield "start", part, parent
            stack.append((part, iter(part.parts)))


def _measure(root: Element) -> None:
    """Set ``size`` and ``named`` of all elements."""
    for kind, part, parent in _walk(root):
        if kind == "text":
            parent.size += len(part.strip())
        elif kind == "end" and part.parent and (part.tag == "form" or part.tag not in NEVER):
            part.parent.size += part.size
            named = part.named | dict.fromkeys(part.words & ASIDE_OR_HEADER, part.size)
            for word, size in named.items():
                part.parent.named[word] = part.parent.named.get(word, 0) + size


def _prune(root: Element) -> None:
    stack = [root]
    while stack:
        node = stack.pop()
        kept = []
        for part in node.parts:
            if isinstance(part, str) or not is_aside(part):
                kept.append(part)
            elif (part.tag in FURNITURE or part.words & FURNITURE) and not part.words & ARTICLE_PARTS:
                node.is_frame = True
        node.parts = kept
        stack.extend(p for p in node.parts if not isinstance(p, str))


def _score(root: Element) -> None:
    """Give each container the points of its paragraphs, less its links."""
    own: dict[Element, list[str]] = {}
    length: dict[Element, int] = {}
    linked: dict[Element, int] = {}
    in_link = 0
    for kind, part, parent in _walk(root):
        if kind == "text":
            size = len(part.strip())
            length[parent] = length.get(parent, 0) + size
            linked[parent] = linked.get(parent, 0) + (size if in_link else 0)
            block = parent
            while block.tag not in BLOCKS and block.parent:
                block = block.parent
            own.setdefault(block, []).append(part)
        elif part.tag == "a":
            in_link += 1 if kind == "start" else -1
        if kind == "end" and part.parent:
            for sums in (length, linked):
                sums[part.parent] = sums.get(part.parent, 0) + sums.get(part, 0)
    for block, texts in own.items():
        text = "".join(texts).strip()
        if text and block.tag in PARAGRAPHS:
            points = 1 + text.count(",") + len(text) / 100
            if block.tag not in ("p", "pre"):
                block.score += points
            for depth, above in enumerate(block.ancestors()):
                above.score += points / (1, 2)[depth] if depth < 2 else points / (3 * depth)
    for node in {a for b in own for a in (b, *b.ancestors())}:
        node.score *= 1 - linked.get(node, 0) / max(length.get(node, 0), 1)


def _few_links(run: list[Element | str]) -> bool:
    """Whether there is text, and most of it outside links."""
    size = linked = in_link = 0
    for node in run:
        if isinstance(node, str):
            size += len(node.strip())
            continue
        in_link = int(node.tag == "a")
        for kind, part, _ in _walk(node):
            if kind == "text":
                size += len(part.strip())
                linked += len(part.strip()) if in_link else 0
            elif part.tag == "a" and part is not node:
                in_link += 1 if kind == "start" else -1
    return size > 0 and linked <= MOST_LINKED * size


def _belongs(run: list[Element | str], best: Element, node: Element) -> bool:
    """Whether ``run`` is part of the article that ``node``, beside it, holds."""
    first = run[0]
    if isinstance(first, Element) and first.tag == "h1":  # titles often link to their own page
        return True
    if not (node.is_frame or node.parent.is_frame):
        return _few_links(run)
    if isinstance(first, str) or first.tag not in BLOCKS:
        return False
    if first.score >= max(10, best.score / 5):
        return True
    alike = first.tag == node.tag and (first.words & node.words or first.words == node.words)
    return bool(first.tag in PROSE or alike) and _few_links(run)


def _whole_article(best: Element) -> Element:
    """The outermost element of the article around ``best``, left with only
    what belongs to it."""
    node, done = best, False
    while node.parent and not done:
        around = node.parent
        # Blocks stand alone; text and inline elements between them form one paragraph.
        runs = [
            list(run) for _, run in groupby(around.parts, lambda p: id(p) if isinstance(p, Element) and p.tag in BLOCKS else 0)
        ]
        around.parts = [part for run in runs if node in run or _belongs(run, best, node) for part in run]
        done = node.is_frame or around.is_frame
        node = around
    return node


def _before_article(best: Element) -> list[Element]:
    """Titles and leads that stand before an article inside the same ``main``."""
    path = [best, *best.ancestors()]
    main = next((k for k, node in enumerate(path) if node.tag == "main"), 0)
    before = []
    for node, around in zip(path[:main], path[1 : main + 1]):
        parts = around.parts[: around.parts.index(node)]
        if any(isinstance(part, Element) and (part.tag == "article" or part.has_article) for part in parts):
            break
        prose = [part for part in parts if isinstance(part, Element) and part.tag in PROSE]
        before = [part for part in prose if part.tag == "h1" or _few_links([part])] + before
    return before


def _blocks(nodes: list[Element | str]) -> list[str]:
    out: list[str] = []
    now: list[str] = []

    def close():
        text = " ".join("".join(now).split())
        now.clear()
        if text:
            out.append(text)

    for node in nodes:
        for kind, part, _ in _walk(node):
            if kind == "text":
                now.append(part)
            elif part.tag == "br":
                now.append(" ")
            elif part.tag in BLOCKS:
                close()
        if node.tag in BLOCKS:
            close()
    close()
    return out


def main_text(html: str | None) -> str:
    """The article of a page as blocks of text, one on each line.

    White space inside a block becomes one space. Null, empty and textless
    pages give an empty text.
    """
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    root = builder.root
    _measure(root)
    _prune(root)
    _score(root)
    nodes = [part for kind, part, _ in _walk(root) if kind == "start"]
    best = max([root, *nodes], key=lambda node: node.score)
    articles = [node for node in (best, *best.ancestors()) if node.tag in ARTICLES]
    if articles:
        best = next((node for node in articles if node.tag == "article"), articles[0])
    elif best.score == 0:
        best = next((node for node in nodes if node.tag in ARTICLES), root)
    if not best.parent or not articles and best.tag not in ARTICLES:
        return "\n".join(_blocks([_whole_article(best)]))
    least = max(10, best.score / 5)
    beside = [p for p in best.parent.parts if p is best or (isinstance(p, Element) and p.score >= least)]
    return "\n".join(_blocks(_before_article(best) + beside))


def extract_main_text(pages: DataFrame, *, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Return the columns ``keep``, ``text`` and its length ``n_chars``."""

    @F.arrow_udf("string")
    def extract(parts: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py()) for html in parts], pa.string())

    found = pages.select(*keep, extract(html_col).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
