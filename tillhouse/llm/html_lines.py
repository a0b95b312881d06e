"""Parse HTML, including malformed markup, into lines of text and their enclosing block elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from typing import NamedTuple

# Void elements have no content, raw text elements hold no page text, and inline elements do not break lines.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noframes|noembed"
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label link mark math meta "
    "nobr picture q rp rt ruby s samp small source span strike strong sub sup svg time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the elements it implicitly closes. Any block element closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Boilerplate indicators: tags, ARIA roles, and words commonly used in class names and ids.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright disqus foot footer gdpr menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_HEADER_WORDS = frozenset(("header", "masthead"))

_MARKUP = re.compile(
    rf"""<(?: ({_RAW_TEXT_TAGS})(?=[\s/>]) [^>]* (?:(?<=/)>|>?(.*?)(?:</\1(?=[\s/>])[^>]*>?|\Z))
            | (/?)([a-z][^\s/>]*+) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
            | !--(?:-?>|.*?(?:--!?>|\Z))
            | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Role(Enum):
    """The role of an element, inferred from its tag and attributes."""

    PLAIN = auto()
    NAMED = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    # Weak boilerplate signal: only a class, id or form tag suggests it, and such elements can wrap a whole page.
    LIKELY_FURNITURE = auto()
    FURNITURE = auto()


@dataclass(slots=True, eq=False)
class Block:
    """A block-level element spanning the page's lines from ``start`` (inclusive) to ``stop`` (exclusive).

    Blocks share a ``slot`` if they and all their ancestors have matching tags, classes and ids.
    """

    tag: str
    role: Role
    slot: int
    parent: "Block | None"
    start: int
    stop: int = 0


class Line(NamedTuple):
    text: str
    block: Block
    mostly_links: bool


class Page(NamedTuple):
    """A parsed page. Blocks are in document order, starting with a root block for the whole page."""

    title: str
    lines: list[Line]
    blocks: list[Block]


def parse_page(markup: str) -> Page:
    """Parse HTML, decoding character references, collapsing whitespace and dropping hidden inline text."""
    parser, title, position = _PageParser(), "", 0
    for match in _MARKUP.finditer(markup):
        if position < match.start():
            parser.add_text(markup[position : match.start()])
        position = match.end()
        raw_tag, raw_text, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        elif raw_text and not title and raw_tag.lower() == "title":
            title = " ".join(_unescape_html(raw_text).split())
    parser.add_text(markup[position:])
    return Page(title, *parser.finish())


def _unescape_html(text: str) -> str:
    # Truncate numeric references, as Python rejects integers with thousands of digits. Eight exceed any code point.
    return (
        html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _parse_role_and_names(tag: str, attribute_text: str) -> tuple[Role, str]:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    return (
        _classify_element(tag, attributes),
        f"{attributes.get('class')}#{attributes.get('id')}",
    )


def _classify_element(tag: str, attributes: dict[str, str]) -> Role:
    aria_role = attributes.get("role", "").lower()
    is_hidden = (
        "hidden" in attributes
        or "style" in attributes
        and _HIDDEN_STYLE.search(attributes["style"])
    )
    if tag in ("html", "body"):
        return Role.PLAIN
    if is_hidden or tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_ROLES:
        return Role.FURNITURE
    if tag == "main" or aria_role == "main":
        return Role.MAIN
    class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '') if tag not in HEADING_TAGS else ''}"
    words = {word.lower() for word in _NAME_WORD.findall(class_and_id)}
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return Role.LIKELY_FURNITURE
    if tag == "article" or aria_role == "article":
        return Role.ARTICLE
    if tag == "header" or aria_role == "banner" or words & _HEADER_WORDS:
        return Role.HEADER
    return Role.NAMED if words else Role.PLAIN


class _PageParser:
    """Tracks the stack of open elements and the current line. Each tag takes amortized constant time at any depth."""

    def __init__(self) -> None:
        self._block = Block("", Role.PLAIN, 0, None, 0)
        self._blocks = [self._block]
        self._lines: list[Line] = []
        self._open: list[tuple[str, Block | None, bool]] = []
        self._n_open: Counter[str] = Counter()
        self._roles: dict[tuple[str, str], tuple[Role, str]] = {}
        self._slots: dict[tuple[int, str, str], int] = {}
        self._muted = False
        self._parts: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        if not self._muted:
            self._parts.append(_unescape_html(text))
            self._linked += len(text.strip()) if self._n_open["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        is_inline = tag in _INLINE_TAGS or self._n_open["svg"] or self._n_open["math"]
        if not is_inline:
            self._end_line()
        if tag in _VOID_TAGS or (is_inline and attributes.endswith("/") and tag != "a"):
            return
        if (tag, attributes) not in self._roles:
            self._roles[tag, attributes] = _parse_role_and_names(tag, attributes)
        role, class_and_id = self._roles[tag, attributes]
        if is_inline:
            self._open.append((tag, None, self._muted))
            self._muted |= (
                role in (Role.FURNITURE, Role.LIKELY_FURNITURE)
                and not self._n_open["pre"]
            )
        else:
            while self._block.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
            path_id = self._slots.setdefault(
                (self._block.slot, tag, class_and_id), len(self._slots) + 1
            )
            self._block = Block(tag, role, path_id, self._block, len(self._lines))
            self._blocks.append(self._block)
            self._open.append((tag, self._block, self._muted))
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if not self._n_open[tag]:
            if tag in ("p", "br"):
                self._end_line()
            return
        while self._pop() != tag:
            pass

    def finish(self) -> tuple[list[Line], list[Block]]:
        while self._open:
            self._pop()
        self._end_line()
        self._block.stop = len(self._lines)
        return self._lines, self._blocks

    def _pop(self) -> str:
        tag, block, self._muted = self._open.pop()
        self._n_open[tag] -= 1
        if block:
            self._end_line()
            block.stop, self._block = len(self._lines), block.parent
        return tag

    def _end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._lines.append(
                    Line(text, self._block, 2 * self._linked > len(text))
                )
            self._parts, self._linked = [], 0
