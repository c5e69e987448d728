"""Fault-tolerant HTML parser that builds the simplified DOM tree used for wrapper induction.

The tree contains only layout elements. Plain paragraphs and headings are stored as text blocks of their
enclosing node rather than as nodes, so the node count does not grow with the length of the article.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# As in browsers, content nested beyond this depth is attached to the deepest node. No text is lost.
MAX_DEPTH = 100

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p li dt dd pre address caption figcaption summary".split()
)
FLOW_TAGS = PARAGRAPH_TAGS | set(
    "ul ol dl blockquote figure hgroup details table thead tbody tfoot tr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form fieldset dialog".split()
)
_BLOCK_TAGS = (
    FLOW_TAGS | _BOILERPLATE_TAGS | set("div section article main center td th".split())
)
_SKIPPED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "template svg canvas object audio video select button".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe".split()
}
# Maps a start tag to the directly enclosing elements that it implicitly closes.
_IMPLIED_END_TAGS = {"li": {"p", "li"}, "tr": {"p", "td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}) | dict.fromkeys(
    ("td", "th"), {"p", "td", "th"}
)

# Keywords in a class, id or role attribute that mark an element as not part of the article.
_COMMENT_KEYWORDS = frozenset(
    "comment comments reply replies discussion disqus".split()
)
_BOILERPLATE_KEYWORDS = _COMMENT_KEYWORDS | set(
    """ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner nav navbar navigation
    menu breadcrumb breadcrumbs pagination toolbar header masthead footer contentinfo copyright sidebar complementary
    widget related recommended share sharing social cookie cookies consent gdpr notice alert popup modal dialog
    newsletter subscribe signup login search""".split()
)

_TOKEN_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# No code point has this many digits, and Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SERIAL_NUMBER_PATTERN = re.compile("[-_][0-9]{3,}")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Node(NamedTuple):
    """A layout element. ``name`` is its first class or its id; ``furniture`` flags boilerplate markup, like a menu."""

    parent: int
    tag: str
    name: str
    furniture: bool

    @property
    def label(self) -> tuple[str, str]:
        """The alignment key: two nodes can be aligned only if their labels are equal."""
        return self.tag, self.name


class Block(NamedTuple):
    """A run of text in a node. ``linked`` is the number of its characters that are inside links."""

    node: int
    tag: str
    text: str
    linked: int


class Page(NamedTuple):
    """The nodes and blocks of a page, in document order. Node 0 is the body, and a parent precedes its children."""

    nodes: list[Node]
    blocks: list[Block]


class _OpenElement(NamedTuple):
    """An unclosed element on the parser stack, with the state that applies to the text inside it."""

    tag: str
    block_level: int
    node: int
    depth: int
    unseen: bool
    in_link: bool


def parse_html(html: str) -> Page:
    """Parse a page in linear time, decoding character references and dropping scripts, styles and hidden elements."""
    builder, position = _PageBuilder(), 0
    while token := _TOKEN_PATTERN.search(html, position):
        if token.start() > position:
            builder.add_text(html[position : token.start()])
        position = token.end()
        is_end_tag, tag, attributes = token.groups()
        if tag is None or (tag := tag.lower()) in _SKIPPED_TAGS:
            continue
        if tag in ("br", "hr"):
            builder.end_block()
        elif is_end_tag:
            builder.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/"):
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.page


class _PageBuilder:
    def __init__(self):
        self.page = Page([Node(-1, "body", "", False)], [])
        self._stack = [_OpenElement("body", 0, 0, 0, False, False)]
        self._open_blocks = Counter()
        self._parts, self._linked = [], 0

    def add_text(self, text: str) -> None:
        current = self._stack[-1]
        if not current.unseen:
            self._parts.append(
                unescape(
                    _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            )
            self._linked += len(self._parts[-1]) if current.in_link else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                current = self._stack[self._stack[-1].block_level]
                self.page.blocks.append(
                    Block(current.node, current.tag, text, min(self._linked, len(text)))
                )
            self._parts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        name, is_hidden, has_boilerplate_hint, is_link = _parse_attributes(
            tag, attributes
        )
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while (
                parent_tag := self._stack[self._stack[-1].block_level].tag
            ) in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self.close(parent_tag)
        _, block_level, node, depth, skip_text, in_link = self._stack[-1]
        if is_block:
            self._open_blocks[tag] += 1
            block_level = len(self._stack)
            if (
                name or has_boilerplate_hint or tag not in PARAGRAPH_TAGS
            ) and depth < MAX_DEPTH:
                self.page.nodes.append(
                    Node(
                        node,
                        tag,
                        name,
                        has_boilerplate_hint or tag in _BOILERPLATE_TAGS,
                    )
                )
                node, depth = len(self.page.nodes) - 1, depth + 1
        elif len(self._stack) - block_level > MAX_DEPTH:
            return
        elif (
            has_boilerplate_hint and self._stack[block_level].tag not in PARAGRAPH_TAGS
        ):
            is_hidden = True
        skip_text = skip_text or is_hidden or tag in _NON_CONTENT_TAGS
        self._stack.append(
            _OpenElement(tag, block_level, node, depth, skip_text, in_link or is_link)
        )

    def close(self, tag: str) -> None:
        """Close the innermost element with this tag and its descendants. An inline end tag never closes a block."""
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._open_blocks[tag]:
                closed_tag = self._stack.pop().tag
                self._open_blocks[closed_tag] -= closed_tag in _BLOCK_TAGS
                if closed_tag == tag:
                    break
            return
        for level in range(len(self._stack) - 1, self._stack[-1].block_level, -1):
            if self._stack[level].tag == tag:
                del self._stack[level:]
                break


def _parse_attributes(tag: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """Return an element's name, and whether it is hidden, has a boilerplate keyword and is a link."""
    if not attributes:
        return "", False, False, False
    values = {
        key.lower(): double or single or bare
        for key, double, single, bare in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore the id of a heading or paragraph: it is an anchor derived from the text and says nothing about layout.
    classes = values.get("class", "")
    element_id = "" if tag in PARAGRAPH_TAGS else values.get("id", "")
    words = _NAME_WORD_PATTERN.findall(
        f"{classes} {element_id} {values.get('role', '')}"
    )
    keywords = (
        _COMMENT_KEYWORDS if tag in ("article", "main") else _BOILERPLATE_KEYWORDS
    )
    is_hidden = (
        "hidden" in values
        or "style" in values
        and bool(_HIDDEN_STYLE_PATTERN.search(values["style"]))
    )
    name = _SERIAL_NUMBER_PATTERN.sub("", (classes.split() or [element_id])[0])
    return (
        name,
        is_hidden,
        not keywords.isdisjoint(map(str.lower, words)),
        tag == "a" and "href" in values,
    )
