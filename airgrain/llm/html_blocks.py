"""Cut an HTML page into its blocks of text, each with the path of tags that it lies in."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Elements whose text is never shown as part of the page, and what else isn't text. A name ends at white space, "/" or
# ">", so <svg-icon> is an element of its own. Of the elements left out, only <svg/> may end in its start tag. Groups: the
# end of the page within a comment; an element left out, and the end of the page within it; "/", name and rest of a tag.
TOKEN = re.compile(
    r"<!--.*?(?:-->|(\Z))"
    r"""|<svg(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*(?<=/)>"""
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)(?=[\s/>])[^>]*>.*?(?:</\2(?=[\s/>])[^>]*>|(\Z))"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>"""
    r"|</?[a-z!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# A start tag of these ends an open element of the same group, up to the list or table that holds it.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
HOLDS = frozenset(("ul", "ol", "dl", "table"))


class Block(NamedTuple):
    """``path``: tags from the outermost, each followed by the words of its class, id and role with a dot."""

    path: tuple[str, ...]
    text: str


def _close(open_tags: list[tuple[str, tuple[str, ...]]], names: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
    """End the innermost open element of ``names`` with all that it holds; look no further than one of ``within``."""
    for i in range(len(open_tags) - 1, -1, -1):
        if open_tags[i][0] in names:
            del open_tags[i:]
            return
        if open_tags[i][0] in within:
            return


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space as single spaces."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()
    at, html = 0, html or ""

    def take(text: str) -> None:
        nonlocal path
        if text and not text.isspace():
            if not any(p.strip() for p in parts):
                path = tuple(name for _, names in open_tags for name in names)
        if text:
            parts.append(text)

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(path, text))
        parts.clear()

    # No tag ends after the last ">". What follows it is looked at once, not from every "<" in it to the end.
    searched = html.rfind(">") + 1
    for token in TOKEN.finditer(html, 0, searched):
        take(html[at : token.start()])
        hidden = token[1] is not None or token[3] is not None
        at = len(html) if hidden else token.end()
        tag = (token[5] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            if tag == "br":
                parts.append(" ")
            else:
                end_block()
        if token[4]:
            _close(open_tags, (tag,))
        elif tag not in EMPTY:
            if tag in ENDS:
                _close(open_tags, ENDS[tag], HOLDS)
            elif tag not in INLINE:
                _close(open_tags, ("p",))
            words = [w for m in NAMES.finditer(token[6]) for w in WORD.findall((m[1] or m[2] or m[3] or "").lower())]
            open_tags.append((tag, (tag, *["." + w for w in words])))
    comment = html.find("<!--", max(at, searched))
    take(html[at:comment] if comment >= 0 else html[at:])
    end_block()
    return blocks
