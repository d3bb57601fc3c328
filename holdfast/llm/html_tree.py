"""Parse arbitrarily malformed HTML into a tree of block elements and their visible text."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose tags mark up body text; container tags only lay out other elements.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p blockquote pre ul ol li dl dt dd figure figcaption table caption thead tbody tfoot tr th td".split()
)
_CONTAINER_TAGS = frozenset(
    "body main article section div center header footer nav aside menu form fieldset dialog details summary address "
    "hgroup".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor treated as visible text.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noscript noembed noframes".split()
)
# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Element roles inferred from markup: main content, header or boilerplate. `NAMED_FURNITURE` is mostly boilerplate
# detected by a keyword in `class`, `id` or `role`, which is a less reliable signal than the tag.
CONTENT = "content"
HEADER = "header"
FURNITURE = "furniture"
NAMED_FURNITURE = "named furniture"
_BOILERPLATE_TAGS = frozenset(
    "nav footer aside menu dialog button select label template svg canvas object audio video".split()
)
_HEADER_NAMES = frozenset("header masthead".split())
_BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search "
    "footer contentinfo copyright "
    "sidebar aside complementary widget related recommended trending share sharing social "
    "notice cookie cookies consent gdpr banner popup modal dialog alert newsletter subscribe signup login "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "comment comments reply replies respond".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes such as `has-sidebar` and `tag-social` describe a page or its topic, not the element.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:tag|category)-\S*|(?<![a-z])(?:has|with|no)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
# Python refuses to parse very long decimal integers, and no valid code point has more than seven digits.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{8})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block element or an inline boilerplate element. Its descendants are numbered in `[number + 1, end)`."""

    number: int
    parent: "Element | None"
    tag: str
    classes: str = ""
    role: str | None = None
    end: int = 0

    def holds(self, other: "Element") -> bool:
        """Return whether `other` is this element or one of its descendants."""
        return self.number <= other.number < self.end


class TextRun(NamedTuple):
    """Text between two tags. Runs in the same text block share a `line`."""

    text: str
    element: Element
    line: int
    is_link: bool


class Page:
    """A parsed page: its `elements` in document order, starting with a synthetic root, and its text `runs`."""

    def __init__(self, html: str):
        self.elements = [Element(0, None, "")]
        self.runs: list[TextRun] = []
        self._open = [("", self.elements[0])]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._line = 0
        self._in_link = False

        pos = int(html.startswith("\ufeff"))
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            if tag := (markup[2] or "").lower():
                if markup[1]:
                    self._end(tag)
                elif tag in _RAW_TEXT_TAGS:
                    pos = (
                        pos
                        if markup[3].endswith("/")
                        else _RAW_TEXT_ENDS[tag].search(html, pos).end()
                    )
                else:
                    self._start(tag, markup[3])
        self._add_text(html[pos:])
        self._close_from(1)
        self.elements[0].end = len(self.elements)

    def subtree_hashes(self, seed: str) -> dict[int, int]:
        """Return a signed 64-bit hash of the tags and text of each subtree that has text, keyed by element number.

        Attributes and whitespace differences are ignored, since templates mark the active menu item and generate ids.
        """
        direct_text = defaultdict(list)
        for run in self.runs:
            direct_text[run.element.number].append(run.text)
        child_digests, hashes = defaultdict(list), {}
        for element in reversed(self.elements):
            text = " ".join("".join(direct_text[element.number]).split())
            if text or child_digests[element.number]:
                digest = xxh3_64(
                    f"{seed}<{element.tag}>{text}".encode()
                    + b"".join(child_digests[element.number])
                ).digest()
                hashes[element.number] = int.from_bytes(digest, signed=True)
                if element.parent:
                    child_digests[element.parent.number].append(digest)
        return hashes

    @property
    def _current(self) -> Element:
        return self._open[-1][1]

    def _add_text(self, text: str) -> None:
        if text:
            decoded = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.runs.append(TextRun(decoded, self._current, self._line, self._in_link))

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in PROSE_TAGS or tag in _CONTAINER_TAGS
        self._line += is_block or tag in ("br", "hr")
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        while is_block and self._is_ended_by(tag):
            self._close_from(self._depths[self._current.tag][-1])
        element = self._current
        classes, role = _classify_element(tag, attributes)
        if is_block or role in (FURNITURE, NAMED_FURNITURE):
            element = Element(len(self.elements), element, tag, classes, role)
            self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element))

    def _is_ended_by(self, tag: str) -> bool:
        current = self._current.tag
        return (
            current == "p"
            or current in _IMPLIED_END_TAGS.get(tag, ())
            or (current in HEADING_TAGS and tag in PROSE_TAGS)
        )

    def _end(self, tag: str) -> None:
        is_block = tag in PROSE_TAGS or tag in _CONTAINER_TAGS
        self._line += is_block or tag == "br"
        if tag == "a":
            self._in_link = False
        if depths := self._depths[tag]:
            element = self._open[depths[-1]][1]
            # A misnested formatting end tag, as in `<b><p></b>`, does not close the blocks inside it.
            if element.tag == tag or element is self._current:
                self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, element = self._open.pop()
            self._depths[tag].pop()
            self._in_link &= tag != "a"
            element.end = len(self.elements)


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, str | None]:
    """Return an element's CSS classes and its inferred role."""
    parsed_attrs = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attributes)
    }
    classes = parsed_attrs.get("class", "")
    if tag in ("html", "body"):
        return classes, None
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in parsed_attrs
        or _HIDDEN_STYLE.search(parsed_attrs.get("style", ""))
    ):
        return classes, FURNITURE
    if tag == "main" or parsed_attrs.get("role") == "main":
        return classes, CONTENT
    # Avoid false positives: heading ids are usually slugs of their text, and classes in code are syntax highlighting.
    names = f"{classes} {parsed_attrs.get('role', '')} {'' if tag in HEADING_TAGS else parsed_attrs.get('id', '')}"
    words = {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
    }
    if tag == "form" or (words & _BOILERPLATE_NAMES and not words & {"hljs", "token"}):
        return classes, NAMED_FURNITURE
    if tag == "header" or (words & _HEADER_NAMES and tag in _CONTAINER_TAGS):
        return classes, HEADER
    return classes, CONTENT if tag == "article" else None
