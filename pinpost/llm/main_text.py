"""The main text of web pages, found by scoring the element tree.

Every paragraph earns points for its length and its commas, less for the share
of its text that is links.  Its parent gets all points, the grandparent half,
and each further ancestor less.  The element with most points holds the
article.  If it lies in an ``article`` or ``main`` element, all such elements are taken
whole.  Otherwise the article is what the lowest element around it and all other
long paragraphs holds, and what reads like prose beside that.  Menus, footers, sidebars,
notices, adverts, forms, comments by readers and code never count as text.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from pinpost.llm.batches import append_columns, read_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)\b[^>]*+(?<=/)>"  # no other element can close itself
    r"|<(script|style|noscript|template|iframe|svg|title|textarea|select|object|math)\b[^>]*+(?:>.*?(?:</\1\b[^>]*+(?:>|\Z)|\Z)|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)"
    r"|<[/!?a-z][^>]*+(?:>|\Z)", re.I | re.S)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
# A start tag that ends an open paragraph.
_ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                            "header hr main menu nav ol p pre section table ul".split())
_ENDS_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
_NOT_CONTENT = frozenset("nav footer aside form button dialog menu head fieldset audio video canvas".split())
_CONTENT = frozenset("html body main article".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Words in class, id and role that mark what is not the article.
_NOISE_WORDS = (
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|"
    r"sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|footer|comments?|commentlist|disqus|respond|replies|"
    r"share|sharing|social|related|recommend\w*|newsletter|subscribe|signup|login|popup|modal|overlay|widgets?|"
    r"contentinfo|complementary|search|pagination|pager|toolbar|skip-link|dialog")
_NOISE = re.compile(rf"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:{_NOISE_WORDS})(?![a-z])")
# Within an article a name marks noise only if it has no other words than these beside: "related-posts"
# is a list of links, but "social-history" a section.
_NOISE_NAME = re.compile(rf"(?:(?:{_NOISE_WORDS}|area|articles?|bar|block|box|buttons?|container|content|form|group|icons?|inner|items?|links?|list|"
                         r"media|panel|posts?|section|slot|stories|text|title|top|bottom|wrap|wrapper|\d+)(?:-+|$))+")
_READERS = re.compile(r"(?<![a-z])(?:comments?|commentlist|disqus|respond|replies)(?![a-z])")
# Elements that lose their mark if the page's text lies in them.
_AROUND = frozenset("form fieldset header div section table tbody tr td ul li span center p".split())
_PAGE_HEADER = re.compile(r"(?<![a-z])(?:header|masthead|topbar)(?![a-z])")
_SENTENCE_END = re.compile(r"[.!?…。！？؟।][\"'»”’)\]]*(?:\s|\Z)")
_MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


class _Node:
    __slots__ = ("tag", "parent", "noise", "readers", "plain", "holds_main", "length", "linked", "commas", "score", "all_length", "all_linked", "prose")

    def __init__(self, tag: str, parent: _Node | None, noise: bool):
        self.tag, self.parent, self.noise = tag, parent, noise
        self.readers, self.plain, self.holds_main = False, 0, tag == "main"
        self.length = self.linked = self.commas = self.all_length = self.all_linked = self.prose = 0
        self.score = 0.0


def _read(page: str, by_name: bool) -> tuple[list[_Node], list[tuple[_Node, str]]]:
    """The block elements of a page and its texts in page order, each with the
    block that holds it.  ``by_name``: class names can mark noise."""
    root = _Node("html", None, False)
    nodes, texts, stack, links, at = [root], [], [root], 0, 0
    content = 0  # open article and main elements

    def text(piece: str) -> None:
        if piece:
            node = stack[-1]
            piece = html.unescape(piece) if "&" in piece else piece
            texts.append((node, piece))
            size = len(piece.strip())
            node.length += size
            node.commas += piece.count(",")
            if links:
                node.linked += size

    def close(depth: int) -> None:
        nonlocal content
        content -= sum(n.tag in ("article", "main") for n in stack[depth:])
        del stack[depth:]

    for m in _MARKUP.finditer(page):
        text(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if m[2] else 1
            continue
        if tag in _EMPTY:
            texts.append((stack[-1], " "))
            continue
        texts.append((stack[-1], " "))
        links = 0
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                close(depth)
            continue
        if tag in ("html", "body"):
            continue
        if tag in _ENDS_PARAGRAPH and stack[-1].tag == "p":
            close(len(stack) - 1)
        elif tag in _ENDS_LIKE:
            while len(stack) > 1 and stack[-1].tag in _ENDS_LIKE[tag] | {"p"}:
                close(len(stack) - 1)
        noise, readers = tag in _NOT_CONTENT or tag == "header" and not content, False
        if by_name and tag not in _CONTENT and m[4]:
            marks = " ".join(v.strip("\"'") for v in _MARKS.findall(m[4])).lower().replace("_", "-")
            if marks and content:
                noise = noise or any(_NOISE.search(name) and _NOISE_NAME.fullmatch(name) for name in marks.split())
            elif marks:
                noise = noise or bool(_NOISE.search(marks) or _PAGE_HEADER.search(marks))
            readers = noise and bool(_READERS.search(marks))
        node = _Node(tag, stack[-1], noise)
        node.readers = readers
        nodes.append(node)
        stack.append(node)
        content += tag in ("article", "main")
    text(page[at:])
    _settle_noise(nodes)
    return nodes, texts


def _settle_noise(nodes: list[_Node]) -> None:
    """Pass noise marks on to what an element holds, but clear the marks of elements around the
    page's content: those with a ``main`` element or three quarters of all text that isn't links."""
    for node in reversed(nodes):  # children come after their parents
        node.plain += node.length - node.linked
        if node.parent:
            node.parent.plain += node.plain
            node.parent.holds_main |= node.holds_main
    for node in nodes:
        if node.holds_main or node.tag in _AROUND and not node.readers and 4 * node.plain > 3 * nodes[0].plain:
            node.noise = False
        node.noise = node.noise or bool(node.parent and node.parent.noise)


def _is_prose(node: _Node) -> bool:
    """Whether the element's own text is a long paragraph."""
    return node.length >= 80 and node.linked < 0.25 * node.length


def _best(nodes: list[_Node]) -> _Node | None:
    """The container with most points, or None if nothing has any."""
    for node in reversed(nodes):  # children come after their parents
        node.all_length += node.length
        node.all_linked += node.linked
        node.prose += not node.noise and _is_prose(node)
        if node.parent and not node.noise:
            node.parent.prose += node.prose
            node.parent.all_length += node.all_length
            node.parent.all_linked += node.all_linked
    for node in nodes:
        if node.noise or not node.length:
            continue
        points = (1 + node.commas + min(node.length / 100, 3)) * (1 - node.linked / node.length)
        above, part = (node.parent or node) if node.tag not in ("div", "section", *_CONTENT) else node, 1
        while above:
            above.score += points / part
            above, part = above.parent, part + 1 if part > 1 else 2
    found = max(nodes, key=lambda n: 0 if n.noise else n.score * (1 - n.all_linked / max(1, n.all_length)))
    return found if found.score > 0 and not found.noise else None


def _kept(best: _Node, nodes: list[_Node], texts: list[tuple[_Node, str]]) -> set[int]:
    """Ids of the elements whose text belongs to the article."""
    around, node = set(), best
    while node:
        around.add(id(node))
        node = node.parent
    kept: set[int] = set()
    for node in nodes:  # parents first
        if not node.noise and (id(node.parent) in kept or node.tag in ("article", "main") and (
                id(node) in around or 2 * node.all_linked < node.all_length)):
            kept.add(id(node))
    if id(best) in kept:
        return kept

    top = best
    while top.prose < nodes[0].prose:
        top = top.parent
    above, node = set(), top.parent
    while node:
        above.add(id(node))
        node = node.parent
    sentences = {id(node) for node, text in texts if _SENTENCE_END.search(text) and "©" not in text}
    bare = above & sentences  # text that stands directly in an element around the article
    for node in reversed(nodes):
        if id(node) in sentences and not node.noise:
            sentences.add(id(node.parent))
    # Elements that hold paragraphs of the article themselves are taken whole, links and all.
    whole = {id(n if n.tag in ("div", "section", *_CONTENT) else n.parent) for n in nodes if not n.noise and _is_prose(n)} - around
    whole.add(id(best))
    kept = {id(top)}
    # Next to the page's first and last paragraph stand its name and its small print.
    paragraphs = [i for i, n in enumerate(nodes) if not n.noise and _is_prose(n)]
    edge = set() if top is not nodes[0] or not paragraphs else {
        id(n) for i, n in enumerate(nodes) if n.parent is top and not n.prose and not paragraphs[0] < i < paragraphs[-1]}
    for node in nodes:
        if node.noise or node is top or id(node) in above:
            continue
        links = node.all_linked / max(1, node.all_length)
        if id(node.parent) in whole:
            take = True
        elif id(node.parent) in kept and id(node) not in edge:  # between the paragraphs, only menus are left out
            take = node.prose or node.tag in _HEADINGS or links < 0.5
        else:
            take = (id(node.parent) in above or id(node) in edge) and node.all_length and (node.tag in _HEADINGS or links < 0.25 and (
                id(node) in sentences or node.score >= 0.2 * best.score or node.all_length >= 80 or node.tag == "p" and not links))
        if take:
            kept.add(id(node))
            if id(node.parent) in whole or not node.prose:
                whole.add(id(node))
    return kept | bare


def main_text(page: str) -> str:
    """The article of an HTML page as one line: character references decoded,
    white space in a block turned into single spaces, blocks joined by one space.
    A page without an article gives an empty text."""
    for by_name in (True, False):
        nodes, texts = _read(page, by_name)
        best = _best(nodes)
        if best:
            kept = _kept(best, nodes, texts)
            return " ".join("".join(t for node, t in texts if id(node) in kept).split())
    return ""


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with a column ``text``, the main text of the whole page in
    ``column``.  A null or empty page has an empty text; a column ``text`` that
    was there before is replaced; rows stay as they are."""
    return append_columns(pages, column, [StructField("text", StringType())], lambda texts: [map(main_text, texts)])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
