"""Parse an HTML page into leaf blocks: the runs of visible text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import takewhile

# Inline elements do not split a block, void elements have no content, and non-content elements never render as text.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr picture q rp
    rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the elements it implicitly closes if only inline elements lie between. Any block closes a ``p``.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MAX_PATH_TOKENS = 128

# Names are truncated at these words: "has-sidebar" describes what an element contains, not what it is.
_MODIFIER_WORDS = frozenset("has no with without".split())


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``path`` holds the tags and attribute tokens of the element and its ancestors."""

    tag: str
    names: tuple[str, ...]
    path: frozenset[str]
    depth: int
    parent: Element | None
    container: Element | None


@dataclass(slots=True)
class Block:
    """A block's text, its number of link characters, and the outermost element directly containing any of the text."""

    text: str
    n_linked: int
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return the blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Truncate numeric references: HTMLParser fails on thousands of digits, and no valid code point has more than seven.
    parser.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html.removeprefix("\ufeff")))
    # Skip close() if the page ends in a truncated tag, which would be emitted as text.
    if not re.match("<[a-zA-Z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(maxsize=4096)
def _tokenize_attribute(attribute: str) -> tuple[str, ...]:
    names = (
        map(str.lower, _NAME_WORD_PATTERN.findall(name)) for name in attribute.split()
    )
    return tuple(
        f".{word}"
        for words in names
        for word in takewhile(lambda word: word not in _MODIFIER_WORDS, words)
    )


class _BlockParser(HTMLParser):
    """Tracks the stack of open elements and recovers from missing or unmatched end tags much as browsers do."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._current = Element("body", (), frozenset(), 0, None, None)
        self._open = Counter()
        self._n_silent = 0
        self._pieces = []
        self._n_linked = 0
        self._holder = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "br":
            self._pieces.append(" ")
        elif (
            tag not in INLINE_TAGS
            and tag not in NON_CONTENT_TAGS
            and not self._n_silent
        ):
            self.end_block()
            while self._container().tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close(self._container().tag)
        elif tag == "a" == self._current.tag:
            self._close("a")
        if tag not in VOID_TAGS:
            self._enter(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif self._open[tag] or tag == "p":
            if (
                tag not in INLINE_TAGS
                and tag not in NON_CONTENT_TAGS
                and not self._n_silent
            ):
                self.end_block()
            if self._open[tag]:
                self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._n_silent:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._n_linked += len(data) if self._open["a"] else 0
            if self._holder is None or self._current.depth < self._holder.depth:
                self._holder = self._current

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. HTMLParser fails on most such sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._holder is not None and (
            text := " ".join("".join(self._pieces).split())
        ):
            self.blocks.append(
                Block(text, min(self._n_linked, len(text)), self._holder)
            )
        self._pieces, self._n_linked, self._holder = [], 0, None

    def _container(self) -> Element:
        """Return the innermost open element that is not inline."""
        return (
            self._current.container
            if self._current.tag in INLINE_TAGS
            else self._current
        )

    def _enter(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent, names = self._current, ()
        for key, value in attrs:
            if key in _NAMING_ATTRIBUTES and value:
                names += _tokenize_attribute(value)
            elif (
                key == "hidden"
                or key == "style"
                and "display:none" in (value or "").replace(" ", "")
            ):
                names += (".hidden",)
        inherited = parent.path if len(parent.path) < _MAX_PATH_TOKENS else frozenset()
        self._current = Element(
            tag,
            names,
            inherited.union((tag, *names)),
            parent.depth + 1,
            parent,
            self._container(),
        )
        self._open[tag] += 1
        self._n_silent += tag in NON_CONTENT_TAGS

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1
            self._n_silent -= closed_tag in NON_CONTENT_TAGS
