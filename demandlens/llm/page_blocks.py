"""Cut a page's markup into its leaf blocks: runs of text between block-level tags, with their ancestors."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|svg|iframe|title)\b(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile("[a-z]+")
_SPACE = re.compile(r"[\x20\x09-\x0D]+")
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end, and the head, whose end a page may leave out.
_VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
#: Elements that end where the next of the same kind begins.
_REPEATED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: A new one of the elements above ends none beyond these.
_WALLS = frozenset("ul ol dl table article section div body main aside blockquote".split())


@dataclass
class Block:
    path: tuple[str, ...]  # tags and class names from the root to the block, without repeats
    text: str
    linked: int  # characters of the text inside links


def blocks(page: str | None) -> list[Block]:
    """The leaf blocks with text, in page order; tags left open, cut off or closed twice do no harm."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked = links = 0

    def flush() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(pieces))).strip(" ")
        if text:
            found.append(Block(stack[-1][1] if stack else (), text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if links:
            linked += len(text)

    at = 0
    page = page or ""
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            add(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if m[2] else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        flush()
        links = 0
        if m[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        if tag in _VOID:
            continue
        ends = {"p"} | _REPEATED.get(tag, set())
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in ends:
                del stack[i:]
                break
            if stack[i][0] in _WALLS:
                break
        names = {w for groups in _NAMES.findall(m[4]) for g in groups for w in _WORD.findall(g.lower())} if m[4] else ()
        above = stack[-1][1] if stack else ()
        stack.append((tag, tuple(dict.fromkeys((*above, f"<{tag}>", *sorted(names))))))
    add(page[at:])
    flush()
    return found
