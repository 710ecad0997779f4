"""Parse an HTML page into a tree of container elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML tag names, grouped by their role in a page.
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|noframes|noembed|iframe"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "svg template select button object canvas video audio datalist".split()
)
_BOILERPLATE_TAGS = set("nav aside footer dialog menu".split())
_SECTION_TAGS = (
    set("div section article main header form center".split()) | _BOILERPLATE_TAGS
)
_TABLE_AND_LIST_TAGS = set("table td ul ol dl".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = set(
    "p pre blockquote li dt dd tr th thead tbody tfoot caption figure figcaption address details "
    "summary fieldset legend hgroup hr".split()
)
_BLOCK_TAGS = _SECTION_TAGS | _TABLE_AND_LIST_TAGS | _HEADING_TAGS | _PARAGRAPH_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords for classifying an element by its class, id or role attribute.
_ADVERT_WORDS = set(
    "ad ads advert adverts advertisement adsbygoogle sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar footer contentinfo "
    "copyright sidebar aside complementary widget related recommended promo banner notice cookie "
    "cookies consent alert modal popup dialog newsletter subscribe signup login search share "
    "sharing social comment comments reply replies respond discussion".split()
)
_HEADER_WORDS = set("header masthead topbar".split())
_ARTICLE_WORDS = set("article post entry story".split())

_MARKUP_PATTERN = re.compile(
    rf"<(?:({_RAW_TEXT_TAG_PATTERN})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*+>|\Z))"
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
_MAX_LINK_DENSITY = 0.6


@dataclass(slots=True)
class Node:
    """An element, or a leaf holding an element's direct text. Parents precede their children.

    `key` hashes the host and the labels on the path from the root, so the same position in a site's
    template has the same key on every page. `style` lists the labels of the child elements.
    `ruled_out` marks nodes excluded from the main content based on the page's markup alone.
    """

    key: int
    parent: int
    tag: str
    in_article: bool = False
    ruled_out: bool = False
    may_wrap_page: bool = False
    style: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False
    has_main: bool = False


class PageOutline:
    """A parsed page: its `nodes`, and its `blocks` as (leaf index, text) pairs in document order.

    Accepts any string and handles malformed HTML roughly as a browser would: unclosed elements are
    closed with their parent, and unmatched end tags are ignored.
    """

    def __init__(self, host: str, html: str):
        self.nodes = [Node(_key(host, 0), -1, "body")]
        self.blocks: list[tuple[int, str]] = []
        # Stack of open elements, each with the node that receives its text (None if never shown).
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._leaves: dict[int, int] = {}
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

        parts = _MARKUP_PATTERN.split(
            _OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff"))
        )
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            *(parts[offset::5] for offset in range(2, 6))
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        _mark_excluded_nodes(self.nodes)

    def _add_text(self, text: str) -> None:
        if self._open[-1][1] is not None:
            self._pieces.append(unescape(text))
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and self._open[-1][1] is not None:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        if tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        parent = self._open[-1][1]
        words, is_hidden = _describe(attributes)
        is_ignored = tag in _IGNORED_TAGS or (
            not is_block and not _ADVERT_WORDS.isdisjoint(words)
        )
        if parent is None or (
            (is_hidden or is_ignored) and tag not in ("html", "body")
        ):
            self._push(tag, None)
        elif is_block:
            self._push(tag, self._element(parent, tag, words))
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def _element(self, parent: int, tag: str, words: list[str]) -> int:
        """Register a block element and return its node index. Plain paragraphs reuse the parent."""
        label = " ".join([tag, *words])
        parent_node = self.nodes[parent]
        parent_node.style.append(label)
        has_boilerplate_word = not _BOILERPLATE_WORDS.isdisjoint(words)
        is_container = tag in _SECTION_TAGS or (
            tag in _TABLE_AND_LIST_TAGS and not parent_node.in_article
        )
        if not (
            is_container or has_boilerplate_word or (words and tag not in _HEADING_TAGS)
        ):
            return parent
        is_header = tag == "header" or not _HEADER_WORDS.isdisjoint(words)
        is_page_header = (
            is_header
            and not parent_node.in_article
            and _ARTICLE_WORDS.isdisjoint(words)
        )
        is_definite_boilerplate = tag in _BOILERPLATE_TAGS or is_page_header
        node = self._child(parent, "main" if "role=main" in words else tag, label)
        node.in_article |= tag == "article"
        node.ruled_out = (
            is_definite_boilerplate or has_boilerplate_word or tag == "form"
        )
        node.may_wrap_page = not is_definite_boilerplate
        return len(self.nodes) - 1

    def _child(self, parent: int, tag: str, label: str) -> Node:
        parent_node = self.nodes[parent]
        self._siblings[parent, label] += 1
        key = _key(f"{label} {self._siblings[parent, label]}", parent_node.key)
        self.nodes.append(Node(key, parent, tag, parent_node.in_article))
        return self.nodes[-1]

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if not self._open_tags[tag]:
            return
        while True:
            if self._open[-1][1] is not None:
                self._end_block()
            if self._pop() == tag:
                return

    def _push(self, tag: str, node: int | None) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = next(node for _, node in reversed(self._open) if node is not None)
            if parent not in self._leaves:
                self._leaves[parent] = len(self.nodes)
                self._child(parent, "#text", "#text")
            leaf = self.nodes[self._leaves[parent]]
            leaf.chars += len(text)
            leaf.link_chars += self._link_chars
            leaf.has_headline |= self._open_tags["h1"] > 0
            self.blocks.append((self._leaves[parent], text))
            self._in_link = False
        self._pieces, self._link_chars = [], 0


def _key(label: str, parent_key: int) -> int:
    return xxh3_64_intdigest(label.encode(), parent_key) >> 1


def _describe(attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's class, id and role, and whether the element is hidden."""
    if not attributes:
        return [], False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = sorted({word.lower() for word in _NAME_WORD_PATTERN.findall(names)})
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return words + ["role=main"] * (values.get("role") == "main"), is_hidden


def _mark_excluded_nodes(nodes: list[Node]) -> None:
    """Finalize `ruled_out` for every node once the whole tree has been parsed."""
    for node in reversed(nodes[1:]):
        node.has_main |= node.tag == "main" or (
            node.tag == "article" and node.has_headline
        )
        parent_node = nodes[node.parent]
        parent_node.chars += node.chars
        parent_node.has_headline |= node.has_headline
        parent_node.has_main |= node.has_main

    for node in nodes[1:]:
        # A page wrapper is not boilerplate, even if it is a form or has a class like "has-sidebar".
        contains_article = node.has_main or (
            node.has_headline and 2 * node.chars > nodes[0].chars
        )
        is_link_dense = node.link_chars > _MAX_LINK_DENSITY * node.chars
        node.ruled_out &= not (node.may_wrap_page and contains_article)
        node.ruled_out |= (
            is_link_dense and not node.in_article and not node.has_headline
        )
        node.ruled_out |= nodes[node.parent].ruled_out

    candidates = {index: node for index, node in enumerate(nodes) if not node.ruled_out}
    article_indices = {
        index for index, node in candidates.items() if node.tag == "article"
    }
    headline_article_indices = {
        index for index in article_indices if nodes[index].has_headline
    }
    main_indices = {index for index, node in candidates.items() if node.tag == "main"}
    if content_indices := headline_article_indices or (
        article_indices if len(article_indices) == 1 else main_indices
    ):
        for index, node in enumerate(nodes):
            if node.parent in content_indices:
                content_indices.add(index)
            node.ruled_out |= node.tag == "#text" and index not in content_indices
