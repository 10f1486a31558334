"""Parse an HTML page into its block-level elements and their text blocks.

The parser handles any string in one linear pass and, like a browser, tolerates malformed markup:
tags need not be closed, and anything that is not a tag is treated as text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import xxhash

# Elements that hold running text. Siblings with the same label share one node in the site's style tree.
FLOW_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr pre blockquote figcaption caption summary".split()
)
_BLOCK_TAGS = FLOW_TAGS | frozenset(
    """address article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol
    section table tbody td tfoot th thead ul""".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset("audio button canvas label object select svg video".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup related replies share sidebar social
    subscribe toolbar""".split()
)
_STATE_CLASS = re.compile(r"(?:has|with|no|is|tag|category)[-_]", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_TOKEN = re.compile(
    r"""(?P<text>[^<]+|<(?![a-z/!?]))
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>?|\Z)
    | <(?P<end>/)?(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?
    | <[^>]*>?""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))["']?)?""")
_UNDISPLAYED = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_DIGITS = re.compile(r"[0-9]+")
# Python limits the length of integer strings it parses. Eight digits already exceed the maximum code point.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def signed_hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text, seed % 2**64) - 2**63


def normalize_digits(text: str) -> str:
    """Strip digits so that text differing only in counters, dates or ids matches across pages."""
    return _DIGITS.sub("", text)


class Element:
    """A block-level element. ``node`` is a hash of its DOM path, so it is stable across a site's pages."""

    def __init__(self, parent: Element | None, tag: str, attributes: dict[str, str]):
        names = " ".join(filter(None, map(attributes.get, ("id", "class", "role"))))
        self.parent = parent
        self.tag = tag
        self.is_named = bool(names)
        self.label = f"{tag} {normalize_digits(names)}" if names else tag
        self.child_labels: dict[str, int] = {}
        self.is_article = (
            tag == "article" or attributes.get("itemprop") == "articleBody"
        )
        self.is_main = tag == "main" or attributes.get("role") == "main"
        self.node, self.depth, self.in_article, self.in_main = (
            0,
            0,
            self.is_article,
            self.is_main,
        )
        if parent:
            ordinal = parent.child_labels[self.label] = (
                parent.child_labels.get(self.label, 0) + 1
            )
            self.node = signed_hash(
                self.label if tag in FLOW_TAGS else f"{self.label}#{ordinal}",
                parent.node,
            )
            self.depth = parent.depth + 1
            self.in_article |= parent.in_article
            self.in_main |= parent.in_main
        words = _tokenize_names(names)
        is_page_header = (tag == "header" or "header" in words) and not (
            self.in_article or self.in_main
        )
        self.is_furniture = (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or not words.isdisjoint(_BOILERPLATE_WORDS)
        )
        self.is_hidden = _is_hidden(attributes)


class Block(NamedTuple):
    """Text between two block boundaries, with its count of characters outside links."""

    element: Element
    text: str
    unlinked_chars: int


class Page:
    """A parsed page: ``elements`` in document order, root first, and non-empty ``blocks`` in reading order."""

    def __init__(self, html: str | None):
        self.elements = [Element(None, "body", {})]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0
        # An unclosed link or skipped inline element is implicitly closed with its enclosing block element.
        self._link_in: Element | None = None
        self._unread_in: Element | None = None
        self._unread_tag, self._unread_depth = "", 0
        for text, _, closing_slash, tag, attributes in _TOKEN.findall(
            (html or "").removeprefix("\ufeff")
        ):
            if text:
                self._add_text(text)
            elif (tag := tag.lower()) in _BLOCK_TAGS:
                self._end_block()
                (
                    self._close(tag)
                    if closing_slash
                    else self._enter(tag, _parse_attributes(attributes))
                )
            elif tag in ("br", "hr"):
                self._end_block()
            elif tag:
                self._inline(tag, bool(closing_slash), attributes)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._unread_in:
            self._pieces.append(
                text := (
                    unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
            )
            self._linked_chars += len(text.strip()) if self._link_in else 0

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._current, text, max(len(text) - self._linked_chars, 0))
                )
            self._pieces, self._linked_chars = [], 0

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
            self._leave()
        self._current = Element(self._current, tag, attributes)
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            self._leave()

    def _leave(self) -> None:
        if self._link_in is self._current:
            self._link_in = None
        if self._unread_in is self._current:
            self._unread_in = None
        self._open[self._current.tag] -= 1
        self._current = self._current.parent

    def _inline(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (attributes.endswith("/") and tag != "a")
        ):
            return
        if self._unread_in:
            self._unread_depth += (tag == self._unread_tag) * (-1 if is_end_tag else 1)
            self._unread_in = self._unread_in if self._unread_depth else None
        elif not is_end_tag and (
            tag in _IGNORED_TAGS or _is_hidden_or_advert(_parse_attributes(attributes))
        ):
            self._unread_in, self._unread_tag, self._unread_depth = (
                self._current,
                tag,
                1,
            )
        elif tag == "a":
            self._link_in = (
                self._current
                if not is_end_tag and "href" in attributes.lower()
                else None
            )


def _parse_attributes(source: str) -> dict[str, str]:
    return (
        {name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(source)}
        if source
        else {}
    )


def _tokenize_names(names: str) -> set[str]:
    non_state_names = (name for name in names.split() if not _STATE_CLASS.match(name))
    return {
        word.lower() for name in non_state_names for word in _NAME_WORD.findall(name)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(_UNDISPLAYED.search(attributes["style"]))
    )


def _is_hidden_or_advert(attributes: dict[str, str]) -> bool:
    is_advert = "class" in attributes and not _tokenize_names(
        attributes["class"]
    ).isdisjoint(_ADVERT_WORDS)
    return is_advert or _is_hidden(attributes)
