"""Pages as sequences of boxes (block elements) and the text inside them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|title|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements that a stack keeps; all others that aren't inline only separate blocks.
_BOXES = frozenset("html head body div section article main header footer nav aside form ul ol dl table blockquote figure details dialog".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_SIDE_BOXES = frozenset("head header footer nav aside form dialog".split())
_SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer header menu "
    "nav navbar navigation newsletter notice popup promo promotion related replies share sidebar social sponsored subscribe toolbar widget".split()
)
_RESTARTS = frozenset(("article", "main"))


class Piece(NamedTuple):
    """Text, the names of the boxes around it from the outermost, and whether one of them holds side matter."""

    text: str
    boxes: tuple[str, ...]
    side: bool


def _name(tag: str, attributes: str) -> tuple[str, bool]:
    """A box's name, such as ``div.ad``, and whether tag or names mark it as side matter."""
    names = sorted({w for m in _NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()}) if attributes.strip() else []
    parts = {p for n in names for p in re.split(r"[^a-z]+", n)}
    return ".".join([tag, *names]), tag in _SIDE_BOXES or bool(parts & _SIDE_WORDS)


def pieces(html: str) -> Iterator[Piece]:
    """Runs of text in one box, still with character references; ``\\n`` stands where a block ends.

    Forgotten end tags are tolerated: an end tag closes what is open inside its element, and an
    article closes open side elements before it.
    """
    stack: list[tuple[str, str, bool]] = []
    at, held = 0, []

    def piece() -> Piece:
        return Piece("".join(held), tuple(name for _, name, _ in stack), any(side for *_, side in stack))

    for m in _TOKEN.finditer(html):
        held.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in _INLINE:
            continue
        held.append("\n")
        if tag not in _BOXES:
            continue
        yield piece()
        held.clear()
        if m[2]:
            if any(t == tag for t, *_ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif not m[4].endswith("/"):
            if tag in _RESTARTS:
                while stack and stack[-1][0] in _SIDE_BOXES:
                    stack.pop()
            stack.append((tag, *_name(tag, m[4])))
    rest = html[at:]
    # a tag that the end of the page cuts off isn't text
    held.append(re.sub(r"<[a-zA-Z!/][^>]*\Z", "", rest))
    yield piece()


def plain(parts: list[str]) -> str:
    """Decoded text with single spaces."""
    return " ".join(unescape("\n".join(parts)).split())
