"""Main text of web pages by the distribution of text over their lines.

Markup is stripped to one line per block, and the text lengths of each window of lines are
summed, links and menus counting as empty. The main text starts where the sum first surges and
ends where it last dives. Elements only help: blocks that say what they are (menus, adverts,
forms, comments) are left out beforehand, headings and short paragraphs at either end stay with
the text, and an article element that holds flowing text sets its bounds.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_texts

# Lines in a window, and the text in it that makes a surge: this many characters, or less where
# the page's fullest window holds under four times as many.
WINDOW = 3
SURGE_CHARS = 80

_ATTRIBUTES = r"""(?![\w:-])(?>[^<>"']++|"[^"]*+"|'[^']*+')*+"""
# Elements that cannot stand inside those that are not read: without an end tag, they end there.
_OUTSIDE = (r"</?(?:head|body|article|main|section|div|p|h[1-6]|ul|ol|dl|table|blockquote|pre|header|footer|nav|aside|form|figure"
            r"|center|hr|address|span|b|i|em|strong|img|br)(?![\w:-])")
# What is not read: comments, declarations, code, and elements whose text is no part of the page.
# Self-closed ones are empty. Code without an end tag reaches to the end of the head or page.
_UNREAD = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    rf"|<(?:script|style|noscript|template|svg|iframe|textarea|select|title){_ATTRIBUTES}(?<=/)>"
    r"|<(script|style)(?![\w:-])[^>]*+>(?:.*?</\1\s*>|.*?(?=</head\s*>|<body\b)|.*)"
    r"|<(noscript|template|svg|iframe|textarea|select|title)(?![\w:-])[^>]*+>"
    rf"(?:(?:[^<]++|<(?!/?\2(?![\w:-])))*+</\2\s*>|(?:[^<]++|(?!</\2(?![\w:-])|{_OUTSIDE})<)*+(?:</\2\s*>)?)"
    r"|<![^>]*+>|<\?[^>]*+>", re.DOTALL | re.IGNORECASE)
_TAG = re.compile(r"""<(/?)([A-Za-z][\w:-]*+)((?>[^<>"']++|"[^"]*+"|'[^']*+')*+)/?>|<(/?)([A-Za-z][\w:-]*+)([^>]*+)(?:>|\Z)""")
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
CONTENT = frozenset("article main".split())
# Elements that often have no end tag, and what the start of the next one ends.
LISTED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
ASIDE = frozenset("nav footer aside form button dialog menu object audio video".split())
# Parts of class names, ids and roles that mark a block as not belonging to the article.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disclaimer disqus footer gdpr login menu modal nav navbar navigation "
    "newsletter notice notices notification pagination popup promo promoted promotion recommended related replies search "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets".split())
# Elements whose text belongs to the text next to it, however short it is.
WRITTEN = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
# A short line that is a notice about rights, or a menu: three capitalised names or more between separators.
_NOTICE = re.compile(r"(?=.{0,200}\Z)(?:(?:copyright|\(c\)|©)[^.]*\b\d{4}\b|©|.*\ball rights reserved\b"
                     r"|(?-i:[A-ZÀ-Þ][^|·•»›.,;:!?]{0,30}(?:[|·•»›] ?[A-ZÀ-Þ][^|·•»›.,;:!?]{0,30}){2,})\Z)", re.IGNORECASE)
HEADER_NAMES = frozenset(["header", "masthead"])
# Names that leave no doubt where nothing else is named: comments often outweigh the article.
COMMENT_NAMES = frozenset("comment comments disqus replies cookie cookies consent gdpr".split())


def _names(attributes: str) -> list[set[str]]:
    """The parts of each class name, id and role."""
    return [{p.lower() for p in _NAME_PART.findall(name)} for m in _NAMED.finditer(attributes)
            for name in (m[2] or m[3] or m[4] or "").split()]


class _Aside:
    """An element that says that it is no part of the article, unless it turns out to wrap the article."""

    def __init__(self, outer: _Aside | None, sure: bool, heavy: bool):
        self.outer, self.sure = outer, sure
        self.heavy = heavy  # it may hold most of the text and still be no wrapper
        self.wraps = False
        self.size = 0       # of the text that no element inside sets apart

    def around(self) -> Iterator[_Aside]:
        aside = self
        while aside:
            yield aside
            aside = aside.outer


def _aside(tag: str, attributes: str, in_article: bool, outer: _Aside | None) -> _Aside | None:
    """What an element that says that it is no part of the article opens."""
    if tag in ASIDE or tag == "header" and not in_article:
        return _Aside(outer, tag != "form", False)
    if not attributes or tag in CONTENT or tag in ("html", "head", "body"):
        return None
    names = _names(attributes)
    parts = set().union(*names)
    if _HIDDEN.search(attributes) or not parts.isdisjoint(ASIDE_NAMES) or not in_article and not parts.isdisjoint(HEADER_NAMES):
        return _Aside(outer, False, any(n <= ASIDE_NAMES and n & COMMENT_NAMES for n in names))
    return None


def _find_wrappers(asides: list[_Aside], free: int) -> None:
    """Mark the elements that hold most of the text; ``free`` is the size of what none holds."""
    for aside in reversed(asides):  # inner ones first
        if not aside.sure and not aside.wraps and not aside.heavy:
            aside.wraps = aside.size > free and 2 * aside.size > free + sum(a.size for a in aside.around())
        if aside.wraps and aside.outer:
            aside.outer.size += aside.size
        elif aside.wraps:
            free += aside.size


class Line(NamedTuple):
    """The text of one block."""

    text: str
    size: int      # its length without links; 0 for menus and notices
    within: bool   # it lies in an article element
    written: bool  # it is a heading or paragraph, and no menu or notice


def page_lines(page: str) -> list[Line]:
    """One line for each block that is not set apart."""
    page = _UNREAD.sub(" ", page)
    lines: list[tuple[Line, _Aside | None]] = []
    open_tags: list[tuple[str, _Aside | None]] = []
    asides: list[_Aside] = []
    text: list[str] = []
    current: _Aside | None = None
    linked = inside = end = free = 0

    def close_line() -> None:
        nonlocal linked, free
        line = " ".join("".join(text).split())
        if line:
            block = next((t for t, _ in reversed(open_tags) if t not in INLINE), "")
            plain = not _NOTICE.match(line)
            size = max(0, len(line) - linked)
            lines.append((Line(line, size * plain, inside > 0, block in WRITTEN and plain), current))
            if current:
                current.size += size
            else:
                free += size
        text.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal current, inside
        for tag, aside in reversed(open_tags[depth:]):
            current = aside.outer if aside else current
            inside -= tag in CONTENT
        del open_tags[depth:]

    for m in _TAG.finditer(page):
        piece = html.unescape(page[end:m.start()])
        end = m.end()
        if piece:
            text.append(piece)
            linked += len(" ".join(piece.split())) if any(t == "a" for t, _ in open_tags[-3:]) else 0
        closing, tag, attributes = m.group(1, 2, 3) if m[2] else m.group(4, 5, 6)
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
        elif tag not in INLINE:
            close_line()
        if tag in VOID:
            continue
        depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag), None)
        if closing:
            if depth is not None:
                if tag in INLINE and any(open_tags[k][1] for k in range(depth, len(open_tags))):
                    close_line()
                close(depth)
            continue
        if tag not in INLINE:  # it ends an open paragraph, and an open element of its own kind in a list or table
            outer = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] not in INLINE), None)
            if outer is not None and open_tags[outer][0] == "p":
                close(outer)
                outer -= 1
            if outer is not None and outer >= 0 and tag in LISTED and open_tags[outer][0] in LISTED[tag]:
                close(outer)
        aside = _aside(tag, attributes, inside > 0, current)
        if aside and tag in INLINE:
            close_line()
        open_tags.append((tag, aside))
        if aside:
            asides.append(aside)
            current = aside
        if tag in CONTENT:
            inside += 1
            if tag == "main" or ASIDE_NAMES.isdisjoint(set().union(*_names(attributes))):
                for wrapper in current.around() if current else ():
                    wrapper.wraps = not wrapper.sure
    text.append(html.unescape(page[end:]))
    close_line()
    _find_wrappers(asides, free)
    return [line for line, aside in lines if not aside or all(a.wraps for a in aside.around())]


def surge_and_dive(lines: list[Line]) -> tuple[int, int]:
    """The first line of the main text and the one after its last; equal if no line holds text."""
    sizes = [line.size for line in lines]
    sums = [sum(sizes[i:i + WINDOW]) for i in range(1 - WINDOW, len(sizes))]  # the window that starts at line i + 1 - WINDOW
    surge = min(SURGE_CHARS, max(sums, default=0) / 4)
    # A line flows if a window with it surges and it carries its share of that.
    flowing = [i for i, size in enumerate(sizes) if size and size >= surge / WINDOW and max(sums[i:i + WINDOW]) >= surge]
    if not flowing:
        return 0, 0
    start, end = flowing[0], flowing[-1] + 1
    while start and lines[start - 1].written:
        start -= 1
    while end < len(lines) and lines[end].written:
        end += 1
    return start, end


def main_text(page: str) -> str:
    r"""The article's blocks in page order, joined by ``\n``; empty if there is none."""
    lines = page_lines(page)
    start, end = surge_and_dive(lines)
    # Articles of links alone are teasers if there is other text.
    if any(line.within and line.size for line in lines[start:end]) or start == end:
        return "\n".join(line.text for line in lines if line.within)
    return "\n".join(line.text for line in lines[start:end])


def extract_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Columns ``keep`` and the main ``text`` of every page, from its whole ``html``.

    A null or empty page, or one without an article, gives an empty text. Each row is
    handled on its own, without a shuffle.
    """
    return map_texts(pages, lambda found: ([main_text(p) for p in found],), "text string", keep, "html")


def page_text_report(pages: DataFrame) -> DataFrame:
    """Every page's main text and its length in characters."""
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
