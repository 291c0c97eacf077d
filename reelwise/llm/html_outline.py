"""Parse an HTML page into text blocks and hash every element subtree that contains text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

from xxhash import xxh3_64_intdigest

# Elements that start a new text block: prose elements and containers.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    """address article aside body center details dialog div dl fieldset figure footer form header
    hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
# Elements without content, and elements whose content is not readable text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# The open elements that each start tag implicitly closes. Any block tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar
    social sponsor sponsored subscribe widget""".split()
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class _Element:
    tag: str
    path: int
    start: int
    block: _Element | None = None
    is_mute: bool = False
    is_furniture: bool = False
    is_main: bool = False
    parts: list[str] = field(default_factory=list)
    stop: int = 0
    digest: int = 0


def outline(html: str) -> dict[str, list]:
    """Parse a page into its ``blocks`` and ``subtrees``.

    A block is None if the markup indicates that it is not main text. Each subtree has a ``hash`` of
    its DOM path, tags and text, and the 1-based indices of its ``first`` and ``last`` block. The
    hash is odd for prose: a paragraph-like element, or one containing most of the page's main text.
    """
    parser = _PageParser()
    # Browsers read marked sections as comments, whereas HTMLParser fails on some of them.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    blocks = [
        text if is_main else None
        for text, is_main in zip(parser.blocks, parser.main_blocks())
    ]
    char_offsets = list(accumulate((len(text or "") for text in blocks), initial=0))
    subtrees = []
    for element in parser.elements:
        n_chars = char_offsets[element.stop] - char_offsets[element.start]
        is_prose = n_chars > 0 and (
            element.tag in _PROSE_TAGS or 2 * n_chars > char_offsets[-1]
        )
        subtrees.append(
            (element.digest // 4 * 2 + is_prose, element.start + 1, element.stop)
        )
    return {"blocks": blocks, "subtrees": subtrees}


class _PageParser(HTMLParser):
    """Parses possibly malformed HTML into text blocks and the elements that span them."""

    def __init__(self):
        super().__init__()
        self.blocks: list[str] = []
        self.elements: list[_Element] = []
        self._tags: list[str] = []
        self._mostly_links: list[bool] = []
        self._stack = [_Element("", 0, 0)]
        self._stack[0].block = self._stack[0]
        self._open: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_characters = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self._stack[-1].tag not in _IGNORED_TAGS:
            while (open_tag := self._stack[-1].block.tag) in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self.handle_endtag(open_tag)
        parent = self._stack[-1]
        if tag in _BLOCK_TAGS and not parent.is_mute:
            self._end_block()
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        attributes = dict(attrs)
        element = _Element(
            tag, xxh3_64_intdigest(tag.encode(), parent.path), len(self.blocks)
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.is_main = "main" in (tag, attributes.get("role"))
        element.is_furniture = tag in _BOILERPLATE_TAGS or _has_boilerplate_name(
            tag, attributes
        )
        is_inline_boilerplate = element.is_furniture and tag not in _BLOCK_TAGS
        element.is_mute = (
            parent.is_mute
            or tag in _IGNORED_TAGS
            or "hidden" in attributes
            or is_inline_boilerplate
        )
        self._stack.append(element)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_mute:
            self._text.append(data)
            if self._open["a"]:
                self._link_characters += len(data.strip())

    def close(self) -> None:
        # The unparsed remainder may be a truncated tag or comment, which must not be read as text.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            super().close()
        while len(self._stack) > 1:
            self._pop()
        self._end_block()

    def main_blocks(self) -> list[bool]:
        """Return a mask of the blocks that may be main text."""
        char_offsets = list(accumulate(map(len, self.blocks), initial=0))
        cum_titles = list(accumulate((tag == "h1" for tag in self._tags), initial=0))
        cum_paragraphs = list(accumulate((tag == "p" for tag in self._tags), initial=0))

        def is_page_wrapper(elem: _Element) -> bool:
            n_chars, *counts = (
                n[elem.stop] - n[elem.start]
                for n in (char_offsets, cum_titles, cum_paragraphs)
            )
            return (
                elem.tag != "header" and all(counts) and 2 * n_chars > char_offsets[-1]
            )

        boilerplate = [
            elem
            for elem in self.elements
            if elem.is_furniture and not is_page_wrapper(elem)
        ]
        in_article = self._covered(
            elem for elem in self.elements if elem.tag == "article"
        )
        in_main = self._covered(elem for elem in self.elements if elem.is_main)
        in_header = self._covered(elem for elem in boilerplate if elem.tag == "header")
        in_other_boilerplate = self._covered(
            elem for elem in boilerplate if elem.tag != "header"
        )
        # Within headers, keep only article headings.
        content_mask = [
            not other and (not header or (article and tag in _HEADING_TAGS))
            for other, header, article, tag in zip(
                in_other_boilerplate, in_header, in_article, self._tags
            )
        ]
        for region in in_article, in_main:
            candidate_mask = [
                is_content and in_region
                for is_content, in_region in zip(content_mask, region)
            ]
            if any(
                is_candidate and not link_heavy
                for is_candidate, link_heavy in zip(candidate_mask, self._mostly_links)
            ):
                return candidate_mask
        return [
            is_content and not link_heavy
            for is_content, link_heavy in zip(content_mask, self._mostly_links)
        ]

    def _covered(self, elements: Iterable[_Element]) -> list[bool]:
        depth_deltas = [0] * (len(self.blocks) + 1)
        for element in elements:
            depth_deltas[element.start] += 1
            depth_deltas[element.stop] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            block = self._stack[-1].block
            block.parts.append(text)
            self.blocks.append(text)
            self._tags.append(block.tag)
            self._mostly_links.append(3 * self._link_characters > 2 * len(text))
        self._text, self._link_characters = [], 0

    def _pop(self) -> _Element:
        element = self._stack[-1]
        if element.tag in _BLOCK_TAGS and not element.is_mute:
            self._end_block()
        self._open[self._stack.pop().tag] -= 1
        if element.parts:
            element.stop = len(self.blocks)
            element.digest = xxh3_64_intdigest(
                "\n".join(element.parts).encode(), element.path
            )
            self._stack[-1].block.parts.append(f"<{element.digest}>")
            self.elements.append(element)
        element.block = None
        return element


def _has_boilerplate_name(tag: str, attributes: dict[str, str | None]) -> bool:
    if not attributes or tag in ("html", "body", "main"):
        return False
    names = " ".join(attributes.get(attr) or "" for attr in ("class", "id", "role"))
    return any(
        word.lower() in _BOILERPLATE_KEYWORDS
        for word in _NAME_WORD_PATTERN.findall(names)
    )
