"""Main text of web pages by tree scoring.

Every block of text gives points for its length and commas to the elements around it, less with
distance. An element's points shrink by the share of its text that lies in links. The element with
the most points is the article. What stands beside it or beside an element around it, such as a title
or a short section, belongs to it unless it is mostly links.

Class names such as "comments" make the points inside an element count for less. Whatever has such a
name is left out if the article was found elsewhere, and kept if the article lies in it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.llm.arrays import fields, map_batches

# Elements whose content is not text.
RAW = frozenset("script style noscript template textarea title svg math iframe object select".split())
# Elements that stand beside an article, or are parts of a page that no article has.
BESIDE = frozenset("nav footer aside form button dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var br img wbr".split()
)
# Opening one of these closes an open one of the same group, as their end tags may be left out.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
# Words in class names, ids and roles of menus, notices, adverts and reader comments.
MARKED = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|"
    r"masthead|menu|modal|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|replies|respond|share|"
    r"sharing|sidebar|social|sponsor\w*|subscribe|toolbar)(?=$|[_-])",
    re.I,
)
# These words mark the same, but also parts of an article: its header, and the boxes of page builders.
HEADER, WIDGET = (re.compile(rf"(?:^|[_-]){word}(?=$|[_-])", re.I) for word in ("header", "widget"))
OWN_HEADER = re.compile(r"(?:^|[_-])(?:article|content|entry|post|section|story|title)(?=$|[_-])", re.I)
# Names such as "has-sidebar" tell what stands around an element.
LAYOUT = re.compile(r"(?:has|is|no|with|without)[_-]", re.I)
# What points count for in an element with such a name. An article in one needs this many points.
MARKED_WEIGHT, MARKED_LEAST = 0.1, 1.0
# Comments, declarations and tags; a quoted value may hold ">" but no "<".
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+|[^<>]*+)>""", re.S
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
SPACES = re.compile(r"\s+")
# What stands beside the article is left out if more of its text than this lies in links, unless it is
# a sibling with this share of the article's points.
LINKED_SHARE, SIBLING_SHARE = 0.5, 0.2
# Elements above a block that get points from it; each gets half of what the one below it gets.
LEVELS = 12


class Node:
    __slots__ = ("tag", "parent", "part", "left_out", "weight", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Node | None, part: str = ""):
        self.tag, self.parent, self.part = tag, parent, part
        self.left_out = part == "none" or parent is not None and parent.left_out
        self.weight = (parent.weight if parent else 1.0) * (MARKED_WEIGHT if part else 1.0)
        self.points = self.chars = self.linked = 0.0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


@lru_cache(maxsize=4096)
def part_of_page(tag: str, attributes: str) -> str:
    """What an element is by its tag and attributes: "none" of the text, "marked", "header", "widget", or "" for any other."""
    if tag in BESIDE:
        return "none"
    found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
    if "hidden" in found or found.get("aria-hidden", "").lower() == "true" or NOT_SHOWN.search(found.get("style", "")):
        return "none"
    if tag in ("html", "body", "article", "main"):
        return ""
    names = [n for key in ("class", "id", "role") for n in found.get(key, "").split() if not LAYOUT.match(n)]
    if any(map(MARKED.search, names)):
        return "marked"
    headers = [n for n in names if HEADER.search(n)]
    if headers or tag == "header":
        return "" if any(map(OWN_HEADER.search, headers)) else "header"
    return "widget" if any(map(WIDGET.search, names)) else ""


def blocks_of(html: str) -> tuple[list[Node], list[tuple[Node, str, int]]]:
    """All elements, and the blocks of text that may count: the block's element, its text and its characters in links."""
    node, links, out = Node("", None), 0, []
    nodes = [node]
    parts: list[tuple[str, bool]] = []

    def end_block() -> None:
        if parts:
            text = SPACES.sub(" ", unescape("".join([p for p, _ in parts]))).strip()
            if text and not node.left_out:
                out.append((node, text, min(len(text), sum(len(p) for p, linked in parts if linked))))
            parts.clear()

    at, end = 0, len(html)
    while at < end:
        found = TOKEN.search(html, at)
        if found is None:
            parts.append((html[at:], links > 0))
            break
        if found.start() > at:
            parts.append((html[at : found.start()], links > 0))
        at = found.end()
        if found[2] is None:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag in RAW and not closing:
            close = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(html, at)
            at = close.end() if close else end
        elif tag in INLINE:
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
            if tag == "br":
                parts.append((" ", False))
        elif closing:
            end_block()
            links = 0
            above = node
            while above.parent is not None and above.tag != tag:
                above = above.parent
            node = above.parent or node
        else:
            end_block()
            links = 0
            while node.tag == "p" or node.tag in CLOSES.get(tag, ()):
                node = node.parent
            if tag not in VOID:
                part = part_of_page(tag, found[3])
                node = Node(tag, node, "" if part == "header" and inside_article(node) else part)
                nodes.append(node)
    end_block()
    return nodes, out


def inside_article(node: Node | None) -> bool:
    while node is not None:
        if node.tag == "article":
            return True
        node = node.parent
    return False


def without_marked(nodes: list[Node], blocks: list, best: Node, around: set[int]) -> list:
    """The blocks that don't lie in a marked element inside or beside the article.

    A header inside the article is the article's own, unless the article is the whole page. Widgets
    that hold most of the article are its paragraphs.
    """
    inside, marked, boxed = {id(best)}, set(), set()
    whole = best.tag in ("", "html", "body")
    for node in nodes:
        key, above = id(node), id(node.parent)
        if above in inside:
            inside.add(key)
        if key in around or node is best:
            continue
        if above in marked or node.part == "marked" or node.part == "header" and (whole or key not in inside):
            marked.add(key)
        elif above in boxed or node.part == "widget":
            boxed.add(key)
    blocks = [b for b in blocks if id(b[0]) not in marked]
    chars = Counter()
    for node, text, _ in blocks:
        if id(node) in inside:
            chars[id(node) in boxed] += len(text)
    return blocks if chars[True] > chars[False] else [b for b in blocks if id(b[0]) not in boxed]


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by line ends; empty if the page has no text."""
    nodes, blocks = blocks_of(html)
    scored: dict[int, Node] = {}
    for node, text, linked in blocks:
        points = node.weight * (1 + text.count(",") + min(len(text) / 100, 30))
        above, share = (node.parent or node) if node.tag in ("p", "pre", "li", "blockquote") or node.tag[:1] == "h" else node, 1.0
        for _ in range(LEVELS):
            if above is None:
                break
            above.chars += len(text)
            above.linked += linked
            above.points += points * share
            scored[id(above)] = above
            above, share = above.parent, share * 0.5
    if not scored:
        return ""
    best = max(scored.values(), key=Node.score)
    if best.weight < 1 and best.score() < MARKED_LEAST:
        return ""
    # An article has several widgets, if any.
    while best.part == "widget" or best.tag not in ("article", "main") and inside_article(best.parent):
        best = best.parent
    around, node = set(), best.parent
    while node is not None:
        around.add(id(node))
        node = node.parent

    blocks = without_marked(nodes, blocks, best, around)
    known: dict[int, Node] = {}

    def branch(node: Node) -> Node:
        """The element that holds a block and stands beside the article or beside an element around it."""
        path = []
        while id(node) not in known and id(node) not in around and node is not best and id(node.parent) not in around:
            path.append(id(node))
            node = node.parent
        found = known.get(id(node), node)
        known.update(dict.fromkeys(path, found))
        return found

    branches = [branch(node) for node, _, _ in blocks]
    chars: Counter = Counter()
    in_links: Counter = Counter()
    for top, (_, text, linked) in zip(branches, blocks):
        chars[id(top)] += len(text)
        in_links[id(top)] += linked

    def belongs(top: Node) -> bool:
        few_links = in_links[id(top)] <= LINKED_SHARE * chars[id(top)]
        return top is best or few_links or top.parent is best.parent and top.score() >= SIBLING_SHARE * best.score()

    return "\n".join([text for top, (_, text, _) in zip(branches, blocks) if belongs(top)])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row: ``id_col``, ``url_col``, ``text`` and ``n_chars`` (its code points).

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by a line end. Pages that are null, empty or without text give an empty text. Rows stay as
    they are, repeated ones too; other columns are left out.
    """

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = [main_text(html.decode("utf-8", "replace")) for html in batch[2].to_pylist()]
        yield {"id": batch[0], "url": batch[1], "text": texts, "n_chars": [len(t) for t in texts]}

    html = F.coalesce(html_col, F.lit("")).cast("binary")
    narrow = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html)
    schema = fields(id=pages.schema[id_col].dataType, url=pages.schema[url_col].dataType, text="string", n_chars="long")
    return map_batches(narrow, rows, schema).withColumnsRenamed({"id": id_col, "url": url_col})
