"""Parse possibly malformed HTML into flat arrays of DOM nodes in linear time."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from enum import IntFlag, auto
from html import unescape
from itertools import product
from typing import NamedTuple
from zlib import crc32

import numpy as np

from liftline.llm.batches import BoundedCache


class NodeFlag(IntFlag):
    """Bit flags derived from a node's tag and the keywords in its attributes."""

    TEXT = auto()
    PARAGRAPH = auto()
    HEADLINE = auto()
    HEADING = auto()
    LIST = auto()
    TABLE = auto()
    SECTION = auto()
    ARTICLE = auto()
    MAIN = auto()
    CONTENT = auto()
    MENU = auto()
    HEADER = auto()
    FOOTER = auto()
    SIDEBAR = auto()
    NOTICE = auto()
    ADVERT = auto()
    FORM = auto()
    COMMENT = auto()
    INLINE = auto()
    HAS_ID = auto()
    # The element contains an input or a button.
    HAS_CONTROL = auto()
    # The name that produced the other flags looks like the name of a layout component.
    PLAIN = auto()


def _index_flags_by_word(words_by_flag: dict[NodeFlag, str]) -> dict[str, int]:
    return {
        word: int(flag)
        for flag, words in words_by_flag.items()
        for word in words.split()
    }


_TAG_FLAGS = _index_flags_by_word(
    {
        NodeFlag.PARAGRAPH: "p pre blockquote figcaption",
        NodeFlag.HEADLINE: "h1",
        NodeFlag.HEADING: "h2 h3 h4 h5 h6",
        NodeFlag.LIST: "ul ol li dl dt dd",
        NodeFlag.TABLE: "table caption thead tbody tfoot tr td th",
        NodeFlag.SECTION: "section",
        NodeFlag.ARTICLE: "article",
        NodeFlag.MAIN: "main",
        NodeFlag.MENU: "nav menu",
        NodeFlag.HEADER: "header",
        NodeFlag.FOOTER: "footer",
        NodeFlag.SIDEBAR: "aside",
        NodeFlag.NOTICE: "dialog",
        NodeFlag.FORM: "form fieldset legend search",
    }
)

# Keywords in class, id and role attributes that are specific to page layout.
STRONG_KEYWORDS = {
    NodeFlag.CONTENT: "content article post entry main prose",
    NodeFlag.MENU: (
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar toc"
    ),
    NodeFlag.HEADER: "header masthead topbar logo",
    NodeFlag.FOOTER: "footer contentinfo copyright colophon",
    NodeFlag.SIDEBAR: "sidebar aside complementary widget",
    NodeFlag.NOTICE: "cookie gdpr modal popup",
    NodeFlag.ADVERT: "ad ads advert adverts advertisement adsbygoogle sponsored promo",
    NodeFlag.FORM: "newsletter subscribe signup login",
    NodeFlag.COMMENT: "comment comments disqus",
}

# Ambiguous keywords that may describe either the layout or the topic of a passage.
WEAK_KEYWORDS = {
    NodeFlag.CONTENT: "story body text",
    NodeFlag.HEADER: "brand",
    NodeFlag.FOOTER: "foot legal",
    NodeFlag.SIDEBAR: "side related recommended popular trending share sharing social tags",
    NodeFlag.NOTICE: "notice cookies consent alert overlay dialog disclaimer",
    NodeFlag.ADVERT: "advertising sponsor promotion banner",
    NodeFlag.FORM: "form search",
    NodeFlag.COMMENT: "reply replies respond responses discussion feedback",
}

# Keywords that accompany strong or weak keywords but set no flags themselves.
NEUTRAL_KEYWORDS = (
    "area articles bar block bottom box col column container inner item left links list outer page"
    " panel posts primary reader right secondary section site slot thread top user wrap wrapper"
).split()

_STRONG_KEYWORD_FLAGS = _index_flags_by_word(STRONG_KEYWORDS)
_KEYWORD_FLAGS = {
    **_STRONG_KEYWORD_FLAGS,
    **_index_flags_by_word(WEAK_KEYWORDS),
    **dict.fromkeys(NEUTRAL_KEYWORDS, 0),
}

# A strong keyword concatenated with another known keyword, as in "commentlist".
_COMPOUND_KEYWORDS = {
    "".join(pair): pair
    for pair in product(_KEYWORD_FLAGS, repeat=2)
    if _STRONG_KEYWORD_FLAGS.keys() & pair and "".join(pair) not in _KEYWORD_FLAGS
}

# HTML tags grouped by how they are rendered. All other tags are inline.
_BLOCK_TAGS = {
    *_TAG_FLAGS,
    *"div section address center details summary figure hgroup hr".split(),
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_CONTROL_TAGS = {"button", "input", "select"}
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_DOCUMENT_TAGS = {"html", "head", "body"}

# Handles commonly omitted end tags: start tag -> (open tags it closes, tags that limit the scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    "main": (("aside", "footer", "header", "nav"), ("main",)),
}

# A symbol-only link: a heading permalink or a footnote backlink.
_PERMALINK_PATTERN = r"a\s[^<>]*>(?:[¶#🔗↩]\uFE0E?|&para;|&#8617;)</a>"

_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|{_PERMALINK_PATTERN}|({_RAW_TEXT_TAGS})(?=[\s/>])"
    r"(?:[^<>]*/>(?=\s*<[^!])|.*?(?:</\1(?=[\s/>])[^>]*>?|\Z))"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|[!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CLASS_LIKE_ATTRIBUTES = {
    "class",
    "role",
    "itemprop",
    "data-component",
    "data-role",
    "data-testid",
}
_ID_LIKE_ATTRIBUTES = {"id", "aria-label"}
# Attributes that ad scripts use to locate ad slots.
_AD_ATTRIBUTES = {"data-ad-client", "data-ad-slot", "data-ad-unit"}
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Qualifiers like "has-sidebar" and "comments-open" do not describe the element's own role.
_QUALIFIER_PATTERN = re.compile(
    r"\b(?:has|with|without|no|tag|category)[-_]\S+"
    r"|(?<![\w-])[a-z]+[-_](?:open|closed|enabled|disabled)\b"
)
# Matches the attributes of a named anchor, which is a link target rather than a link.
_NAMED_ANCHOR_PATTERN = re.compile(
    r"(?!.*href).*\b(?:name|id)\s*=", re.DOTALL | re.IGNORECASE
)

# Attribute values that hide an element. Content with hidden="until-found" is only collapsed.
_HIDDEN_ATTRIBUTE_PATTERNS = {
    "hidden": re.compile(r"\A(?!.?until-found)", re.IGNORECASE),
    "style": re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE),
    "class": re.compile(
        r"(?<![\w:-])(?:sr-only|screen-reader-text|visually-?hidden|skip-link)\b"
    ),
}


class DomNodes(NamedTuple):
    """The nodes of a batch of pages in document order: page roots, elements and text runs.

    A node's subtree spans from its own index up to ``end``. Inline elements become nodes only if
    their attributes set flags. Text runs with the same ``block`` number form one block.

    An element's tag determines its flags (``marks``) and heading ``level``. Its attributes supply
    additional flags in ``by_class`` and ``by_id``. Elements with the same tag and class share a
    ``shape`` hash, and an element's ``anchor`` is the ``slug_hash`` of its id.
    """

    parent: np.ndarray
    end: np.ndarray
    marks: np.ndarray
    block: np.ndarray
    link_chars: np.ndarray
    by_class: np.ndarray
    by_id: np.ndarray
    shape: np.ndarray
    level: np.ndarray
    anchor: np.ndarray
    texts: list[str]


def parse_pages(pages: Iterable[str]) -> DomNodes:
    """Parse HTML pages, skipping text in scripts, styles, controls, comments and hidden elements."""
    builder = _DomBuilder()
    for html in pages:
        builder.add_page(html)
    return DomNodes(*np.array(builder.rows, np.int64).reshape(-1, 10).T, builder.texts)


def slug_hash(text: str) -> int:
    """Hash the lowercased letters of a text, so that a heading matches an id generated from it."""
    return crc32("".join(filter(str.isalpha, text.lower())).encode())


class _NodeAttributes(NamedTuple):
    by_class: int = 0
    by_id: int = 0
    shape: int = 0
    level: int = 0
    anchor: int = 0


class _OpenElement(NamedTuple):
    tag: str
    node: int
    is_node: bool
    block_depth: int
    in_link: bool
    is_hidden: bool


class _DomBuilder:
    def __init__(self) -> None:
        self.rows: list[list[int]] = []
        self.texts: list[str] = []
        self._stack: list[_OpenElement] = []
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._run: list[str] = []
        self._link_chars = self._block = 0
        self._elements = BoundedCache(_classify_element, 10_000)

    def add_page(self, html: str) -> None:
        self._stack.append(
            _OpenElement("", self._add_node(len(self.rows), 0), True, 0, False, False)
        )
        self._depths[""].append(0)
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            _, is_end_tag, tag, attributes = markup.groups()
            if tag and (tag := tag.lower()) not in _DOCUMENT_TAGS:
                if is_end_tag:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
        self._add_text(html[position:])
        self._close_from(0)

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            self._close_implied(tag)
        elif tag == "br":
            self._add_text(" ")
        elif tag == "a":
            self._end(tag)
        elif tag in _CONTROL_TAGS:
            self.rows[self._stack[-1].node][2] |= NodeFlag.HAS_CONTROL.value
        if tag in _VOID_TAGS or (
            not is_block and attributes.endswith("/") and tag != "a"
        ):
            return
        flags, node_attrs, is_hidden = self._elements[tag, attributes]
        parent, depth = self._stack[-1], len(self._stack)
        is_hidden = is_hidden or parent.is_hidden or tag in _NON_TEXT_TAGS
        if (node_attrs.by_class or node_attrs.by_id) and self._is_in("pre", "code"):
            # Classes and ids inside code come from syntax highlighting, not the page layout.
            node_attrs = node_attrs._replace(by_class=0, by_id=0)
        elif tag in ("header", "footer") and self._is_in("blockquote", "figure"):
            flags = NodeFlag.PARAGRAPH.value
            node_attrs = _NodeAttributes()
        has_attribute_flags = node_attrs.by_class or node_attrs.by_id
        node = parent.node
        is_node = bool(is_block or has_attribute_flags) and not is_hidden
        if is_node:
            self._end_run()
            node = self._add_node(parent.node, flags, traits=node_attrs)
        block_depth = depth if is_block else parent.block_depth
        in_link = parent.in_link or (
            tag == "a" and not _NAMED_ANCHOR_PATTERN.match(attributes)
        )
        self._depths[tag].append(depth)
        self._stack.append(
            _OpenElement(tag, node, is_node, block_depth, in_link, is_hidden)
        )

    def _is_in(self, *tags: str) -> bool:
        return any(self._depths[tag][-1] for tag in tags)

    def _close_implied(self, tag: str) -> None:
        if self._stack[block_depth := self._stack[-1].block_depth].tag == "p":
            self._close_from(block_depth)
        if tag in _IMPLIED_END_TAGS:
            sibling_depth, scope_depth = (
                max(self._depths[t][-1] for t in tags)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            if sibling_depth > scope_depth:
                self._close_from(sibling_depth)

    def _end(self, tag: str) -> None:
        """Close an element and its open descendants. Ordinary inline end tags cannot close blocks."""
        depth = self._depths[tag][-1]
        if tag in _BLOCK_TAGS:
            self._end_block()
        may_close_blocks = (
            tag in _BLOCK_TAGS or "-" in tag or self._stack[depth].is_hidden
        )
        if depth > (0 if may_close_blocks else self._stack[-1].block_depth):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            current = self._stack[-1]
            if current.is_node:
                self._end_run()
                self._block += current.block_depth == len(self._stack) - 1
                self.rows[current.node][1] = len(self.rows)
            self._depths[self._stack.pop().tag].pop()

    def _add_text(self, text: str) -> None:
        current = self._stack[-1]
        if not current.is_hidden:
            self._run.append(_decode_entities(text) if "&" in text else text)
            if current.in_link:
                self._link_chars += len(self._run[-1].strip())

    def _end_block(self) -> None:
        self._end_run()
        self._block += 1

    def _end_run(self) -> None:
        if self._run:
            text = "".join(self._run)
            if text.strip() or self.rows[-1][3] == self._block and self.texts[-1]:
                self._add_node(
                    self._stack[-1].node, NodeFlag.TEXT.value, text, self._link_chars
                )
            self._run, self._link_chars = [], 0

    def _add_node(
        self,
        parent: int,
        flags: int,
        text: str = "",
        link_chars: int = 0,
        traits: _NodeAttributes = _NodeAttributes(),
    ) -> int:
        self.rows.append(
            [parent, len(self.rows) + 1, flags, self._block, link_chars, *traits]
        )
        self.texts.append(text)
        return len(self.rows) - 1


def _classify_element(element: tuple[str, str]) -> tuple[int, _NodeAttributes, bool]:
    """Return the flags, node attributes and hidden state for a ``(tag, attributes)`` pair."""
    tag, attributes = element
    flags = _TAG_FLAGS.get(tag, 0) if tag in _BLOCK_TAGS else NodeFlag.INLINE.value
    class_flags = _flags_from_keywords(_words(tag), any) if "-" in tag else 0
    id_flags = 0
    anchor = 0
    shape_tokens = [tag]
    is_hidden = False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in _CLASS_LIKE_ATTRIBUTES:
            shape_tokens += (words := _words(value))
            class_flags |= _flags_from_keywords(words, any)
        elif name in _ID_LIKE_ATTRIBUTES:
            flags |= NodeFlag.HAS_ID.value
            # Ids are often generated from headings, so PLAIN requires both checks to pass.
            id_flags |= _flags_from_keywords(_words(value), all)
            anchor = slug_hash(value) if name == "id" else anchor
        elif name in _AD_ATTRIBUTES:
            class_flags |= int(NodeFlag.ADVERT | NodeFlag.PLAIN)
        is_hidden |= name in _HIDDEN_ATTRIBUTE_PATTERNS and bool(
            _HIDDEN_ATTRIBUTE_PATTERNS[name].search(value)
        )
    shape = crc32(" ".join(shape_tokens).encode())
    return (
        flags,
        _NodeAttributes(
            class_flags, id_flags, shape, _HEADING_LEVELS.get(tag, 0), anchor
        ),
        is_hidden,
    )


def _words(name: str) -> list[str]:
    words = _WORD_PATTERN.findall(_QUALIFIER_PATTERN.sub("", name))
    return [
        part
        for word in map(str.lower, words)
        for part in _COMPOUND_KEYWORDS.get(word, (word,))
    ]


def _flags_from_keywords(
    words: list[str], combine_checks: Callable[[Iterable[bool]], bool]
) -> int:
    """Return the combined keyword flags, adding ``PLAIN`` if any are set and the checks pass.

    The two checks are that a strong keyword is present and that every word is a known keyword.
    """
    flags = 0
    for word in words:
        flags |= _KEYWORD_FLAGS.get(word, 0)
    checks = (
        any(w in _STRONG_KEYWORD_FLAGS for w in words),
        all(w in _KEYWORD_FLAGS for w in words),
    )
    return flags | NodeFlag.PLAIN.value if flags and combine_checks(checks) else flags


def _decode_entities(text: str) -> str:
    """Decode character references, truncating numeric ones since Python rejects very long integers."""
    return unescape(
        re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )
