"""Lenient HTML parser that builds a tree of element and text nodes."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Keywords in tag names, classes, ids and roles that indicate an element's purpose, grouped by cue.
CUE_WORDS = {
    "article": "article main",
    "content": "content entry post story body text prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip toc",
    "header": "header masthead banner topbar logo",
    "footer": "footer foot contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side complementary widget rail related recommended popular trending",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup disclaimer paywall",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    "form": "form button select label fieldset search login signup subscribe newsletter",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "sharing": "share sharing social byline meta tags",
    "hidden": "hidden svg canvas object video audio",
}
CUE_FLAGS = {name: 1 << bit for bit, name in enumerate(CUE_WORDS)}
_CUE_BY_WORD = {
    word: CUE_FLAGS[name] for name, words in CUE_WORDS.items() for word in words.split()
}
# An inline element gets its own node only if it has one of these cues.
_INLINE_CUES = CUE_FLAGS["advert"] | CUE_FLAGS["sharing"] | CUE_FLAGS["hidden"]

# HTML tags, grouped by how they affect text flow.
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset("br hr".split())
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp small
    span strike strong sub sup svg time tt u var""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "tr td th",
    "option": "option",
}

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    |(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as tag-social describe the content's topic, not the element's purpose.
_TOPIC_CLASS = re.compile(r"\b(?:category|tag)-\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numeric character references far outside the Unicode range. Python raises when converting very long ones.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{32,};?")


@dataclass(slots=True)
class Node:
    """An element, or a text node if ``tag`` is empty. Text nodes with the same ``block`` number form one text block."""

    tag: str
    parent: int
    cues: int = 0
    text: str = ""
    linked_chars: int = 0
    block: int = 0


def parse(page: str) -> list[Node]:
    """Parse HTML into nodes in document order: root first, parents before children. Never raises on malformed HTML."""
    builder, position = _TreeBuilder(), 0
    page = page.removeprefix("\ufeff")
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            builder.add_text(page[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
            if slash or tag in _BREAK_TAGS:
                builder.end(tag)
            else:
                builder.start(tag, attributes)
    builder.add_text(page[position:])
    builder.end_run()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", 0)]
        self._open, self._open_tags = [0], Counter()
        self._text = []
        self._linked_chars = 0
        self._in_link = False
        self._block = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
        self._text.append(text)
        if self._in_link:
            self._linked_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        cues = _CUE_BY_WORD.get(tag, 0) | (
            _parse_attribute_cues(attributes) if attributes else 0
        )
        if tag not in _INLINE_TAGS:
            self._end_block()
            while (
                current_tag := self.nodes[self._open[-1]].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, "").split():
                self._close()
        if tag not in _INLINE_TAGS or cues & _INLINE_CUES or self._open_tags[tag]:
            self.end_run()
            self.nodes.append(Node(tag, self._open[-1], cues))
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1
            if attributes == "/" or attributes.endswith((" /", '"/', "'/")):
                self._close()
        self._in_link |= tag == "a" and "href" in attributes.lower()

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag not in _INLINE_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            self.end_run()
            while self._close() != tag:
                pass

    def end_run(self) -> None:
        if not self._text:
            return
        text = "".join(self._text)
        last_node = self.nodes[-1]
        if text.strip():
            self.nodes.append(
                Node("", self._open[-1], 0, text, self._linked_chars, self._block)
            )
        elif last_node.text:
            last_node.text += text
        self._text, self._linked_chars = [], 0

    def _end_block(self) -> None:
        self.end_run()
        # Elements inside an inline SVG must not split the surrounding text block.
        self._block += not self._open_tags["svg"]

    def _close(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag


def _parse_attribute_cues(attributes: str) -> int:
    cues = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD.findall(_TOPIC_CLASS.sub("", value)):
                cues |= _CUE_BY_WORD.get(word.lower(), 0)
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            cues |= CUE_FLAGS["hidden"]
    return cues
