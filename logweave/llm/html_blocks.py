"""Leaf text blocks of an HTML page, each with the path of elements around it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split()
)
# An element that the same or another one of its group closes when its end tag is missing.
SIBLINGS = {tag: group for group in (("li",), ("dd", "dt"), ("td", "th"), ("tr",), ("p",)) for tag in group}
_RAW = "script style title textarea template iframe noscript svg select button".split()  # not part of the text, whatever they hold
_RAW_END = {tag: re.compile(rf"</{tag}\s*>|\Z", re.I) for tag in _RAW}
_OPENING = re.compile(rf"<(?:(!--)|({'|'.join(_RAW)})\b|(/?)([a-z][^\s/<>]*+)|[!?/])", re.I)
_STOP = re.compile(r"""[>"']""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block(NamedTuple):
    """Text with references decoded and white space folded, the elements around it, and its share of link text."""

    text: str
    path: tuple[str, ...]
    link_share: float


class Part(NamedTuple):
    """Markup from ``start`` to ``end``; ``tag`` is empty for comments and elements that are no text."""

    start: int
    end: int
    tag: str = ""
    closes: bool = False
    attributes: str = ""


class _TagEnds:
    """Finds where tags end, outside quotes if these are closed; every character of the page is looked at a few times at most."""

    def __init__(self, html: str):
        self._html = html
        self._found: dict[int, int] = {}  # by the place of a quote or bracket: the bracket that ends a tag going on there, or -1
        self._stop = self._bracket = (0, -1)  # from where a search started, and what it found first

    def _next_stop(self, at: int) -> int:
        if not (self._stop[0] <= at and (at <= self._stop[1] or self._stop[1] == len(self._html))):
            found = _STOP.search(self._html, at)
            self._stop = at, found.start() if found else len(self._html)
        return self._stop[1]

    def _next_bracket(self, at: int) -> int:
        if not (self._bracket[0] <= at and (at <= self._bracket[1] or self._bracket[1] == len(self._html))):
            found = self._html.find(">", at)
            self._bracket = at, found if found >= 0 else len(self._html)
        return self._bracket[1]

    def plain(self, at: int) -> int:
        """The first ``>`` from ``at`` on, or -1."""
        end = self._next_bracket(at)
        return end if end < len(self._html) else -1

    def quoted(self, at: int) -> int:
        """The first ``>`` outside quotes, or any if quotes are left open, or -1."""
        html, passed, place, end = self._html, [], at, None
        while end is None:
            stop = self._next_stop(place)
            passed.append(stop)
            if stop in self._found:
                end = self._found[stop]
            elif stop == len(html):
                end = -1
            elif html[stop] == ">":
                end = stop
            else:
                closing = html.find(html[stop], stop + 1)
                end, place = (-1, place) if closing < 0 else (None, closing + 1)
        self._found.update(dict.fromkeys(passed, end))
        return end if end >= 0 else self.plain(at)


def markup(html: str) -> Iterator[Part]:
    """Tags, comments and elements without text, in order; a ``<`` that begins none of them is text."""
    ends, place = _TagEnds(html), 0
    while found := _OPENING.search(html, place):
        comment, raw, slash, tag = found.groups()
        start, place = found.span()
        if comment:
            end = html.find("-->", place)
            place = end + 3 if end >= 0 else len(html)
            yield Part(start, place)
        elif raw:
            place = _RAW_END[raw.lower()].search(html, place).end()
            yield Part(start, place)
        else:
            end = ends.quoted(place) if tag else ends.plain(place)
            if end < 0:
                place = start + 1
                continue
            attributes = html[place:end] if tag else ""
            place = end + 1
            yield Part(start, place, (tag or "").lower(), bool(slash), attributes)


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order; inline elements and line breaks do not end a block."""
    found: list[Block] = []
    path: list[tuple[str, str]] = []  # element, and element with its class, id and role
    pieces: list[str] = []
    linked = in_link = 0

    def end_block() -> None:
        nonlocal linked, in_link
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                found.append(Block(text, tuple(x[1] for x in path), min(1.0, linked / len(text))))
            pieces.clear()
        linked = in_link = 0

    def close(names: tuple[str, ...], within: int) -> None:
        for k in range(len(path) - 1, max(-1, len(path) - 1 - within), -1):
            if path[k][0] in names:
                del path[k:]
                return

    def text(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            linked += len(piece) * in_link

    start = 0
    for part in markup(html):
        text(html[start:part.start])
        start = part.end
        tag, ends = part.tag, part.closes
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            in_link = int(not ends)
        elif tag in INLINE or tag in VOID and tag != "hr":
            continue
        else:
            end_block()
            if ends:
                close((tag,), len(path))
            elif tag not in VOID:
                close(SIBLINGS.get(tag, ()), 3)
                if tag not in SIBLINGS:
                    close(("p",), 1)
                names = " ".join(x for found_ in _NAMES.findall(part.attributes) for x in found_ if x)
                path.append((tag, f"{tag} {names.lower()}" if names else tag))
    text(html[start:])
    end_block()
    return found
