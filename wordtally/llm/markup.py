"""Web pages as streams of blocks: what opens, what closes, and the text between.

Reads what browsers read: unclosed and badly nested elements, quotes in attributes, comments,
scripts with markup inside. Only elements that structure a page appear in the stream; bold
text, line breaks and the like are part of the text around them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

# Elements that begin and end blocks of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th"
    " thead tr ul".split()
)
# Elements whose text is no part of what a page says.
SILENT = frozenset("audio button canvas datalist dialog head map math noscript object select svg template video".split())
# Elements whose content is not markup.
_RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
_EMPTY = frozenset(["hr"])
# For elements whose end may be left out: what a new one closes, and what holds it inside.
_CELLS, _TABLE = frozenset(["td", "th"]), frozenset(["table"])
_CLOSES = {
    "li": (frozenset(["li"]), frozenset("ul ol menu table".split())),
    "dt": (frozenset("dt dd".split()), frozenset("dl table".split())),
    "dd": (frozenset("dt dd".split()), frozenset("dl table".split())),
    "td": (_CELLS, _TABLE),
    "th": (_CELLS, _TABLE),
    "tr": (frozenset(["tr"]), _TABLE),
}
_PARAGRAPH, _HEAD = frozenset(["p"]), frozenset(["head"])
_SCOPE = frozenset("table td th caption object template".split())
_TABLE_TAGS = frozenset("table caption tbody td tfoot th thead tr".split())

_TAG = re.compile(
    r"""<(?:!--(?:>|->|.*?(?:--!?>|\Z))|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=|["'])*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))""",
    re.S,
)
_NAMES = re.compile(r"""\b(class|id|role|itemprop|hidden|style|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(1 << 14)
def names(attributes: str) -> tuple[str, frozenset[str], bool]:
    """What an element is called, all words of its names, and whether it is hidden."""
    label, words, hidden = "", set(), False
    for name, *values in _NAMES.findall(attributes):
        name, value = name.lower(), html.unescape("".join(values))
        if name == "hidden":
            hidden = value != "until-found"
        elif name == "style":
            hidden |= re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I) is not None
        elif name == "aria-hidden":
            hidden |= value.lower() == "true"
        else:
            if name in ("class", "id"):
                label += ("#" if name == "id" else ".") + re.sub(r"[0-9]+", "0", " ".join(value.split()))
            words.update(w.lower() for w in _WORD.findall(value))
    return label, frozenset(words), hidden


def _depth_of(stack: list[str], held: Counter[str], wanted: frozenset[str], stops: frozenset[str]) -> int | None:
    """The place of the innermost wanted element, unless one of ``stops`` is around it."""
    if not any(held[tag] for tag in wanted):
        return None
    for i in range(len(stack) - 1, -1, -1):
        if stack[i] in wanted:
            return i
        if stack[i] in stops:
            return None
    return None


def stream(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, value): "open" with tag and attributes, "close" with tag, "link" with "1" or
    "" where links begin and end, and "text" with the text, its character references decoded."""
    stack: list[str] = []
    held: Counter[str] = Counter()  # open elements by tag
    at, size, link = 0, len(page), None
    while at < size:
        found = _TAG.search(page, at)
        start = found.start() if found else size
        if start > at:
            yield "text", "", html.unescape(page[at:start])
        if not found:
            break
        at, (slash, tag, attributes) = found.end(), found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        keep = len(stack)
        if tag in _RAW:
            if not slash:
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(page, at)
                at = end.end() if end else size
        elif tag == "a":
            link = None if slash else len(stack)
            yield "link", "", "" if slash else "1"
        elif tag == "br":
            yield "text", "", "\n"
        elif slash:
            stops = (_TABLE if tag in _TABLE_TAGS else _SCOPE) - {tag}
            depth = _depth_of(stack, held, frozenset([tag]), stops) if tag in BLOCKS or tag in SILENT else None
            keep = len(stack) if depth is None else depth
        elif tag in BLOCKS or tag in SILENT:
            closes, stops = _CLOSES.get(tag, (None, None))
            depths = [_depth_of(stack, held, closes, stops)] if closes else []
            if tag in BLOCKS:
                depths += [_depth_of(stack, held, _PARAGRAPH, _SCOPE), _depth_of(stack, held, _HEAD, _SCOPE)]
            keep = min((d for d in depths if d is not None), default=len(stack))
        while len(stack) > keep:
            held[stack[-1]] -= 1
            yield "close", stack.pop(), ""
        if link is not None and link > len(stack):
            link = None
            yield "link", "", ""
        if not slash and (tag in BLOCKS or tag in SILENT):
            yield "open", tag, attributes
            if tag in _EMPTY:
                yield "close", tag, ""
            else:
                stack.append(tag)
                held[tag] += 1
    while stack:
        yield "close", stack.pop(), ""
