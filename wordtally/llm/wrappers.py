"""Main text of web pages, read through a wrapper inferred from all pages of a host.

Pages of a host come from the same templates. Their streams of elements are aligned one after
another into a wrapper, a regular expression without alternatives: an element that some pages
lack becomes optional, elements that recur or change places become a repeated group, and text
that differs becomes a slot. The wrapper then shows what no single page can: which text is part
of the template, which lists are menus, and where the text that changes from page to page sits.

Wrappers are merged like sums: each task folds the pages it reads, and the partial wrappers of
a host meet in groups of bounded size.
"""

from __future__ import annotations

import json
import pickle
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm import markup
from wordtally.llm.tables import release_memory, table
from wordtally.workspace import materialize

#: Elements of a wrapper below this depth belong to the element above them.
DEPTH = 48
#: Different elements side by side beyond which a wrapper tells them apart by tag alone.
SIBLINGS = 400
#: Elements that a task holds before it writes its partial wrappers, and wrappers merged at once.
HELD, MERGED = 200_000, 32
#: Different pages on which text has to be the same to be part of the template, and their share.
ALIKE_PAGES, ALIKE_SHARE = 8, 0.9
#: A menu: links on each page at least, and their share of the text.
MENU_LINKS, MENU_SHARE = 3, 0.7
#: Share of a page's text that its main element has to hold.
MAIN_SHARE = 0.8

# Elements that never hold the article, and words by which sites name other such parts.
_ASIDE_TAGS = markup.SILENT | frozenset("aside footer menu nav search".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies copyright footer gdpr"
    " login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo"
    " promotion search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
_REPLY_NAMES = frozenset("comment comments disqus discussion reactions related replies reply respond responses".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MAIN_TAGS = frozenset(["article", "main"])
_LISTS = frozenset("div dl ol section table ul".split())


@dataclass(slots=True)
class Group:
    """Elements that stand in one place: one of them, or several that recur in any order."""

    parts: dict[str, Part]
    repeated: bool = False
    optional: bool = False


@dataclass(slots=True)
class Part:
    """An element of a wrapper, with sums over the pages that have it."""

    pages: int = 1
    chars: int = 0
    linked: int = 0
    links: int = 0
    #: Checksum of the element's own text if it is the same wherever the element occurs: template text.
    text: int | None = 0
    groups: list[Group] = field(default_factory=list)


def _tag(symbol: str) -> str:
    return symbol.split(".", 1)[0].split("#", 1)[0]


def join(part: Part, other: Part, same_page: bool = False) -> Part:
    """Align ``other`` with ``part``, two occurrences of an element."""
    part.pages = max(part.pages, other.pages) if same_page else part.pages + other.pages
    part.chars += other.chars
    part.linked += other.linked
    part.links += other.links
    if part.text != other.text:
        part.text = None
    part.groups = align(part.groups, other.groups, same_page)
    if sum(len(g.parts) for g in part.groups) > SIBLINGS:
        part.groups = fold((_tag(s), p) for g in part.groups for s, p in g.parts.items())
    return part


def _put(group: Group, symbol: str, part: Part, same_page: bool) -> None:
    held = group.parts.get(symbol)
    group.parts[symbol] = part if held is None else join(held, part, same_page)


def _gather(groups: list[Group], first: int) -> None:
    """Make one repeated group of all groups from ``first`` on."""
    for later in groups[first + 1 :]:
        groups[first].parts.update(later.parts)
        groups[first].repeated = True
    del groups[first + 1 :]


def fold(children: Iterable[tuple[str, Part]]) -> list[Group]:
    """The groups of a page's elements side by side: what recurs repeats, with all in between."""
    groups: list[Group] = []
    place: dict[str, int] = {}
    for symbol, part in children:
        at = place.setdefault(symbol, len(groups))
        if at == len(groups):
            groups.append(Group({symbol: part}))
            continue
        for later in groups[at + 1 :]:
            place.update(dict.fromkeys(later.parts, at))
        _gather(groups, at)
        groups[at].repeated = True
        _put(groups[at], symbol, part, True)
    return groups


def align(ours: list[Group], theirs: list[Group], same_page: bool = False) -> list[Group]:
    """The groups that fit both streams.

    Goes through ``theirs`` and moves along ``ours`` to the group that shares an element.
    Groups passed over on either side become optional; where the two disagree on the order,
    the groups between become one repeated group.
    """
    place = {symbol: i for i, group in enumerate(ours) for symbol in group.parts}
    merged: list[Group] = []
    where: list[int] = []  # for each group of ours that was moved along: its place in merged
    for group in theirs:
        shared = [place[s] for s in group.parts if s in place]
        if not shared:
            group.optional = True
            merged.append(group)
            continue
        while len(where) <= max(shared):
            passed = ours[len(where)]
            passed.optional |= len(where) not in shared
            where.append(len(merged))
            merged.append(passed)
        first = min(where[i] for i in shared)
        _gather(merged, first)
        where = [min(w, first) for w in where]
        merged[first].repeated |= group.repeated
        merged[first].optional |= group.optional
        for symbol, part in group.parts.items():
            _put(merged[first], symbol, part, same_page)
    for left in ours[len(where) :]:
        left.optional = True
        merged.append(left)
    return merged


def expression(wrapper: Part) -> str:
    """A wrapper as text: (...)? is optional, (...)+ repeated, # a slot, and " template text."""
    out = []
    for group in wrapper.groups:
        inner = " ".join(f"<{s}>{expression(p)}</{_tag(s)}>" for s, p in group.parts.items())
        mark = {(False, False): "", (True, False): "+", (False, True): "?", (True, True): "*"}[group.repeated, group.optional]
        out.append(f"({inner}){mark}" if mark else inner)
    return ("#" if wrapper.text is None else '"' if wrapper.text else "") + "".join(out)


def wrapper_of(page: str) -> Part:
    """The wrapper of a single page."""
    root = Part()
    open_parts: list[tuple[str, Part, list, list]] = [("", root, [], [])]
    deeper, linked = 0, False
    for kind, name, value in markup.stream(page):
        if kind == "text":
            text = " ".join(value.split())
            if text:
                part, own = open_parts[-1][1], open_parts[-1][3]
                own.append(text)
                part.chars += len(text)
                part.linked += linked * len(text)
        elif kind == "link":
            linked = bool(value)
            open_parts[-1][1].links += linked
        elif kind == "open":
            if len(open_parts) > DEPTH:
                deeper += 1
            else:
                open_parts.append((name + markup.names(value)[0], Part(), [], []))
        elif deeper:
            deeper -= 1
        else:
            _close(open_parts)
    root.groups = fold(open_parts[0][2])
    return root


def _close(open_parts: list[tuple[str, Part, list, list]]) -> None:
    symbol, part, children, own = open_parts.pop()
    part.groups, part.text = fold(children), zlib.crc32(" ".join(own).encode("utf-8", "replace"))
    _, above, siblings, _ = open_parts[-1]
    siblings.append((symbol, part))
    above.chars, above.linked, above.links = above.chars + part.chars, above.linked + part.linked, above.links + part.links


@dataclass
class Reading:
    """How to read a host's pages, by the paths of elements: what to leave out or to keep
    against its name, and the main element of pages that mark none."""

    dropped: set[str] = field(default_factory=set)
    kept: set[str] = field(default_factory=set)
    main: str = ""

    def to_json(self) -> str:
        return json.dumps([sorted(self.dropped), sorted(self.kept), self.main])

    @classmethod
    def from_json(cls, text: str) -> Reading:
        dropped, kept, main = json.loads(text)
        return cls(set(dropped), set(kept), main)


def _is_aside(tag: str, words: frozenset[str]) -> bool:
    return tag not in ("html", "body", "article", "main", *_HEADINGS) and bool(words & _ASIDE_NAMES) or tag in ("form", "header")


def _is_reply(tag: str, words: frozenset[str]) -> bool:
    return tag not in ("html", "body", "main") and bool(words & _REPLY_NAMES)


def _words_of(symbol: str) -> frozenset[str]:
    return markup.names(f'class="{symbol[len(_tag(symbol)) :]}"')[1]


def reading(wrapper: Part, different: int) -> Reading:
    """What a host's wrapper says about its pages, ``different`` of which differ in their text."""
    found = Reading()

    def visit(part: Part, path: str, symbol: str, repeated: bool, in_main: bool) -> tuple[int, bool, list]:
        """Text outside of links and asides, whether an article or its title is within, and the tree of both."""
        tag, words = _tag(symbol), _words_of(symbol)
        if tag in _ASIDE_TAGS or _is_reply(tag, words):
            return 0, False, []
        inner = in_main or tag in _MAIN_TAGS
        below = [(s, f"{path}>{s}", *visit(p, f"{path}>{s}", s, g.repeated, inner)) for g in part.groups for s, p in g.parts.items()]
        alike = part.text and not part.groups and not repeated and different >= ALIKE_PAGES and part.pages >= ALIKE_SHARE * wrapper.pages
        marks = tag in _MAIN_TAGS or tag == "h1" and (in_main or not alike) or any(b[3] for b in below)
        if _is_aside(tag, words):
            if not marks:
                return 0, False, []
            found.kept.add(path)
        menu = tag in _LISTS and part.links >= MENU_LINKS * part.pages and part.linked >= MENU_SHARE * part.chars
        if not marks and (menu or alike and not (in_main and tag in _HEADINGS)):
            found.dropped.add(path)
            return 0, False, []
        inside = sum(p.chars - p.linked for g in part.groups for p in g.parts.values())
        own = max(part.chars - part.linked - inside, 0)
        return own + sum(b[2] for b in below), marks, below

    weight, _, below = visit(wrapper, "", "", False, False)
    while below:  # down to the smallest element that still holds most of the text
        symbol, path, held, _, inner = max(below, key=lambda b: b[2])
        if held < MAIN_SHARE * weight or _tag(symbol) not in _LISTS | {"html", "body", "center", "td", "tr", "tbody", "form"}:
            break
        found.main, weight, below = path, held, inner
    return found


def main_text(page: str | None, how: Reading) -> str:
    """A page's article, blocks of text joined by empty lines.

    Marked articles come first, then a main element, then the place where the host's pages
    hold their text, then the whole page less what surrounds an article.
    """
    blocks: list[tuple[int, str]] = []
    text: list[str] = []
    # path, rank of the main element around (0: none), whether it is left out
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    best = 0

    def end_block() -> None:
        block = " ".join("".join(text).split())
        if block:
            blocks.append((stack[-1][1], block))
        text.clear()

    for kind, tag, value in markup.stream(page or ""):
        if kind == "text":
            if not stack[-1][2]:
                text.append(value)
        elif kind == "open":
            if tag in markup.BLOCKS:
                end_block()
            label, words, hidden = markup.names(value)
            above, rank, out = stack[-1]
            path = f"{above}>{tag}{label}" if len(stack) <= DEPTH else above
            named = (_is_aside(tag, words) and not (tag == "header" and rank == 3)) and path not in how.kept
            out = out or hidden or tag in _ASIDE_TAGS or named or _is_reply(tag, words) or path in how.dropped or f"{above}>{tag}" in how.dropped
            if not out:
                marked = 3 if tag == "article" or "article" in words and ("role=" in value or "itemprop" in value) else 2 if tag == "main" or 'role="main"' in value else 0
                rank = max(rank, marked, 1 if path == how.main else 0)
                best = max(best, rank)
            stack.append((path, rank, out))
        elif kind == "close":
            if tag in markup.BLOCKS:
                end_block()
            stack.pop()
    end_block()
    return "\n\n".join(block for rank, block in blocks if rank >= best)


def _host(url: str):
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def _size(part: Part) -> int:
    return 1 + sum(_size(p) for g in part.groups for p in g.parts.values())


_PARTIAL = "host string, part long, seen array<long>, wrapper binary"


def _rows(held: dict[str, tuple[set[int], Part]], number: int) -> pa.RecordBatch:
    rows = [(host, number, sorted(seen), pickle.dumps(wrapper)) for host, (seen, wrapper) in held.items()]
    types = [pa.string(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], ["host", "part", "seen", "wrapper"])


def _add(held: dict, host: str, seen: Iterable[int], wrapper: Part) -> None:
    """Merge a wrapper into its host's; ``seen`` keeps a few checksums of different pages."""
    before = held.get(host)
    if before:
        wrapper, seen = join(before[1], wrapper), before[0].union(seen)
    held[host] = set(sorted(seen)[:ALIKE_PAGES]), wrapper


def infer(pages: DataFrame) -> DataFrame:
    """The wrapper of each host over all its pages (host, html): host, part, seen, wrapper."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[set[int], Part]] = {}
        number, size = TaskContext.get().partitionId(), 0
        for batch in batches:
            for host, page in zip(batch.column("host"), batch.column("html"), strict=True):
                page = page.as_py()
                wrapper = wrapper_of(page)
                size += _size(wrapper)
                _add(held, host.as_py(), [zlib.crc32(page.encode("utf-8", "replace"))], wrapper)
            if size > HELD:
                yield _rows(held, number)
                held, size = {}, 0
        yield _rows(held, number)
        release_memory()

    def merge(rows: pa.Table) -> pa.Table:
        held: dict[str, tuple[set[int], Part]] = {}
        for row in rows.sort_by([("part", "ascending"), ("wrapper", "ascending")]).to_pylist():
            _add(held, row["host"], row["seen"], pickle.loads(row["wrapper"]))
        return pa.Table.from_batches([_rows(held, min(rows.column("part").to_pylist()) // MERGED)])

    parts = materialize(pages.mapInArrow(partial, _PARTIAL), "wrappers")
    while not parts.groupBy("host").count().where("count > 1").isEmpty():
        group = F.floor(F.col("part") / MERGED).alias("group")
        parts = materialize(parts.groupBy("host", group).applyInArrow(merge, _PARTIAL), "wrappers")
    return parts


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The main text of every page: key, url, text, n_chars.

    Text is whole: menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out, nothing else. Null and empty pages have the text ''. Pages whose
    URL names no host are read by themselves. Repeated rows are read each; other columns are
    ignored and an empty table gives an empty result.
    """
    read = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(page).alias("html"))
    read = read.withColumn("host", F.nullif(_host("url"), F.lit("")))
    wrappers = infer(read.where("host is not null and html is not null").select("host", "html"))

    def readings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            how = [
                reading(pickle.loads(wrapper.as_py()), len(seen)).to_json()
                for wrapper, seen in zip(batch.column("wrapper"), batch.column("seen"), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(how, pa.string())], ["host", "how"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Reading] = {}
        for batch in batches:
            found = []
            for html, how in zip(batch.column("html"), batch.column("how"), strict=True):
                html, how = html.as_py(), how.as_py()
                if how is None:
                    found.append(main_text(html, reading(wrapper_of(html or ""), 1)))
                    continue
                if how not in known:
                    known = {} if len(known) > 1000 else known
                    known[how] = Reading.from_json(how)
                found.append(main_text(html, known[how]))
            text = pa.array(found, pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), text], ["id", "url", "text"])
        release_memory()

    of_hosts = materialize(wrappers.mapInArrow(readings, "host string, how string"), "readings")
    kinds = {c: read.schema[c].dataType.simpleString() for c in ("id", "url")}
    # Spark sends the readings to all tasks if they are small, and else splits the pages of a large host
    found = read.join(of_hosts, "host", "left").select("id", "url", "html", "how")
    found = found.mapInArrow(texts, f"id {kinds['id']}, url {kinds['url']}, text string")
    return found.select(F.col("id").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of the pages table."""
    return extract(table(spark, tables_dir, "pages"))
