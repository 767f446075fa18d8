"""A lenient HTML parser that builds an element tree from real-world web pages."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# HTML tags grouped by nesting behaviour and by whether they are block-level.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section".split()
)
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr "
    "legend li menu ol p pre summary table tbody td tfoot th thead tr ul".split()
)
BLOCK_TAGS = CONTAINER_TAGS | TEXT_BLOCK_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_PARAGRAPH_END_RULE = (("p",), ("button", "noscript", "object", "svg", "template"))

# Unterminated markup extends to the end of the page, as in a browser, so no match is ever retried.
# The standard library's parser takes quadratic time on such pages.
_MARKUP_PATTERN = re.compile(
    r"""<!-- (?: -?> | .*? (?: --!?> | \Z ) )
      | < (?P<closing> /? ) (?P<tag> [a-zA-Z][^\s/>]*+ )
        (?P<attributes> (?: [^>=]++ | = \s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+ ) >?
      | <[!?/] [^>]*+ >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)|'([^']*)|(\S*))["']?)?"""
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/\Z""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Truncate numeric character references to eight digits, which already exceeds the Unicode range.
# Thousands of digits would fail integer conversion.
_LONG_CHAR_REF_PATTERN = re.compile(r"(?<=&#)(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its child elements and text nodes in document order."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    children: list[Element | str] = field(default_factory=list)

    @property
    def below(self) -> list[Element]:
        """The direct child elements, excluding text nodes."""
        return [child for child in self.children if isinstance(child, Element)]

    @property
    def loose_chars(self) -> int:
        """The total length of the direct text nodes, each stripped of surrounding whitespace."""
        return sum(
            len(child.strip()) for child in self.children if isinstance(child, str)
        )

    @property
    def kind(self) -> tuple[str, str | None]:
        """The (tag, class) pair, shared by elements rendered from the same template."""
        return self.tag, self.attributes.get("class")

    def subtree(self) -> list[Element]:
        """Return this element and its descendants in breadth-first order."""
        elements = [self]
        for element in elements:
            elements.extend(element.below)
        return elements

    def text(self) -> str:
        """Return all descendant text, concatenated in document order."""
        stack: list[Element | str] = [self]
        fragments = []
        while stack:
            if isinstance(node := stack.pop(), str):
                fragments.append(node)
            else:
                stack += node.children[::-1]
        return "".join(fragments)


def parse_html(html: str) -> list[Element]:
    """Parse HTML into a list of elements in document order: body first, parents before children.

    Character references are decoded. Comments and the contents of script, style, textarea and
    title elements are dropped. Missing end tags are inferred and unmatched ones are ignored.
    Content in the head or after the end of the document is placed in the body.
    """
    builder = _TreeBuilder()
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while match := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["closing"]:
            builder.close(tag)
        elif tag:
            builder.open(tag, _parse_attributes(match["attributes"]))
            if _SELF_CLOSING_PATTERN.search(match["attributes"][-2:]):
                builder.close(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    builder.add_text(html[position:])
    return builder.elements


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(text)
    }


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element("body", {}, None)]
        self._open = self.elements[:]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS and self._depths["p"]:
            self._end(*_PARAGRAPH_END_RULE)
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        element = Element(tag, attributes, self._open[-1])
        self._open[-1].children.append(element)
        self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def close(self, tag: str) -> None:
        self._end(tuple(HEADING_TAGS) if tag in HEADING_TAGS else (tag,), ())

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"\1", text))
        if text:
            self._open[-1].children.append(text)

    def _end(self, tags: tuple[str, ...], boundary_tags: tuple[str, ...]) -> None:
        """Close the innermost open element in `tags`, along with its open descendants.

        Does nothing if one of `boundary_tags` is open inside that element.
        """
        depth = self._innermost(tags)
        if depth > self._innermost(boundary_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )
