"""Split an HTML page into blocks of visible text, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property


def _to_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tag categories.
_INLINE_TAGS = _to_name_set(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd "
    "label mark nobr noscript picture q rp rt ruby s samp script small source span strike strong "
    "style sub sup svg time tt u var wbr"
)
_VOID_TAGS = _to_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _to_name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_INVISIBLE_TAGS = _to_name_set(
    "audio button canvas datalist object select svg template video"
)
_BOILERPLATE_TAGS = _to_name_set("aside dialog footer form menu nav")
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": _to_name_set("li"),
    **dict.fromkeys(("dd", "dt"), _to_name_set("dd dt")),
    **dict.fromkeys(("td", "th"), _to_name_set("td th")),
    "tr": _to_name_set("td th tr"),
}

# Keywords in class, id and role attributes that identify page sections.
_ARTICLE_WORDS = _to_name_set("article entry post story")
_MAIN_WORDS = _to_name_set("content main")
_HEADER_WORDS = _to_name_set("head header masthead")
_BOILERPLATE_WORDS = _to_name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright crumbs dialog disclaimer discussion disqus foot footer gdpr legal login menu modal "
    "nav navbar navigation newsletter notice overlay pager pagination popup promo rail recommended "
    "related replies reply respond search share sharing side sidebar signup skip social sponsor "
    "sponsored subscribe tags teaser toolbar topbar topnav widget"
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+)
           | !-- (?: -?(?=>) | .*? (?: --!?(?=>) | \Z ) )
           | [!?/] [^>]*+
        ) (?: > | \Z )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element with flags derived from its tag and attributes."""

    def __init__(self, tag: str, attribute_text: str, parent: "Element | None"):
        self.tag, self.parent = tag, parent
        self.is_hidden = tag in _INVISIBLE_TAGS
        words = frozenset()
        if attribute_text and tag not in ("html", "body"):
            attributes = {
                name.lower(): value
                for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
            }
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            words = frozenset(map(str.lower, _NAME_WORD_PATTERN.findall(names)))
            if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style", "")
            ):
                self.is_hidden = True
        self.is_article = tag == "article" or not words.isdisjoint(_ARTICLE_WORDS)
        self.is_main = tag == "main" or not words.isdisjoint(_MAIN_WORDS)
        self.is_header = tag == "header" or not words.isdisjoint(_HEADER_WORDS)
        self.is_furniture = tag in _BOILERPLATE_TAGS or not words.isdisjoint(
            _BOILERPLATE_WORDS
        )
        self.in_link = tag == "a" and "href" in attribute_text.lower()
        # The nearest block-level element (self or an ancestor) and its block-level nesting depth.
        self.box, self.depth = self, 0
        if parent:
            self.is_hidden |= parent.is_hidden
            self.in_link |= parent.in_link
            self.box = parent.box if tag in _INLINE_TAGS else self
            self.depth = parent.depth + (tag not in _INLINE_TAGS)


@dataclass
class Block:
    text: str
    # The innermost element containing the block's longest text fragment.
    element: Element
    link_share: float
    # DOM distance from the previous block: the number of elements closed and opened in between.
    distance: int

    @cached_property
    def plain_length(self) -> float:
        return len(self.text) * (1 - self.link_share)


class Page:
    """A parsed page, with ``blocks`` in reading order and ``elements`` in pre-order."""

    def __init__(self, source: str):
        self.elements = [Element("", "", None)]
        self.blocks = []
        self._open = self.elements[0]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, Element]] = []
        self._least_depth, self._after_break = 0, False
        position = 0
        while match := _MARKUP_PATTERN.search(source, position):
            if match.start() > position:
                self._add_text(source[position : match.start()])
            position, (is_end_tag, tag, attributes) = match.end(), match.groups()
            if tag is None:
                continue
            if is_end_tag:
                self._end(tag.lower())
            elif tag.lower() in _RAW_TEXT_TAGS:
                end_tag_pattern = re.compile(
                    rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE
                )
                position = end_tag_pattern.search(source, position).end()
            else:
                self._start(tag.lower(), attributes)
        self._add_text(source[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._open.is_hidden:
            text = (
                html.unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            self._pieces.append((text, self._open))
            self._after_break &= text.isspace()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._add_text(" ")
            self._after_break = True
        elif tag == "a":
            self._end("a")
        elif tag not in _INLINE_TAGS and not (
            self._open.is_hidden > self._open.box.is_hidden
        ):
            self._end_block()
            while (
                self._open.box.tag == "p"
                or self._open.box.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end(self._open.box.tag)
        is_self_closing = attributes.endswith("/") and (
            tag in _INVISIBLE_TAGS or self._open.is_hidden
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self._open = Element(tag, attributes, self._open)
            self._open_tags[tag] += 1
            self.elements.append(self._open)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if self._open.box is self._open:
                self._end_block()
            self._open_tags[self._open.tag] -= 1
            self._open = self._open.parent
            self._least_depth = min(self._least_depth, self._open.depth)

    def _end_block(self) -> None:
        if not self._pieces or self._open.is_hidden:
            return
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join([fragment for fragment, _ in fragments]).split()):
            lengths = [len(fragment.strip()) for fragment, _ in fragments]
            element = fragments[lengths.index(max(lengths))][1]
            link_length = sum(
                [
                    length
                    for length, (_, parent) in zip(lengths, fragments)
                    if parent.in_link
                ]
            )
            previous_depth = self.blocks[-1].element.depth if self.blocks else 0
            distance = previous_depth + element.depth - 2 * self._least_depth
            self.blocks.append(
                Block(text, element, link_length / sum(lengths), distance)
            )
            self._least_depth = element.depth
