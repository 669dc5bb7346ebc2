"""Parse HTML into a tree of visible elements and text in one linear pass, even if it is malformed or deeply nested."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

# Element categories, as defined by the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr output
    picture q rp rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr""".split()
)
_EMPHASIS_TAGS = frozenset("b big code em font i s small strike strong tt u".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()

# Maps a start tag to the open elements that it implicitly closes, and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, ()),
    "li": ({"li"}, ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, ("dl",))),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, ("table",))),
    "tr": ({"tr"}, ("table",)),
    **dict.fromkeys(("p", *HEADING_TAGS), (HEADING_TAGS, ())),
}

# Every alternative can match up to the end of the input, so unterminated markup is never scanned twice.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_LONG_NUMERIC_CHAR_REF = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d{9})")


@dataclass(eq=False)
class Element:
    """An HTML element whose `children` are elements or text nodes with character references decoded."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = field(repr=False)
    children: list["Element | str"] = field(default_factory=list)

    def path_to_body(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent


class _TreeBuilder:
    """Builds the tree incrementally, tracking all parsed elements and the stack of open elements."""

    def __init__(self):
        self.elements = [Element("body", {}, None)]
        self._open = self.elements[:]
        self._depths = defaultdict(list)

    def _innermost(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def text(self, raw: str) -> None:
        if raw:
            # Truncate long numeric references: Python rejects thousands of digits, and eight already exceed Unicode.
            self._open[-1].children.append(
                html.unescape(_LONG_NUMERIC_CHAR_REF.sub(r"&#0\1", raw))
                if "&" in raw
                else raw
            )

    def end(self, tags, boundary_tags=()) -> None:
        """Close the innermost open element in `tags` and its descendants, unless a boundary tag is open inside it."""
        if (depth := self._innermost(tags)) and depth > self._innermost(boundary_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def end_tag(self, tag: str) -> None:
        # An emphasis end tag must not close a block element that was opened inside the emphasis.
        if tag not in _EMPHASIS_TAGS or self._open[-1].tag in INLINE_TAGS:
            self.end(HEADING_TAGS if tag in HEADING_TAGS else {tag})

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            self.end(*_IMPLIED_END_TAGS[tag])
        if tag not in INLINE_TAGS and tag not in _VOID_TAGS:
            self.end({"p"}, ("button", "select", "svg"))
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        element = Element(tag, attributes, self._open[-1])
        element.parent.children.append(element)
        self.elements.append(element)
        if tag not in _VOID_TAGS and not (
            raw_attributes == "/" or raw_attributes.endswith((" /", '"/', "'/"))
        ):
            self._depths[tag].append(len(self._open))
            self._open.append(element)


def parse(page: str) -> list[Element]:
    """Return all elements in document order, body first. Comments, scripts, styles and the title are skipped."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(page, position):
        builder.text(page[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if match["slash"] and tag != "br":
            builder.end_tag(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
        else:
            builder.start(tag, match["attributes"])
    builder.text(page[position:])
    return builder.elements
