"""The text blocks of an HTML page, and the branches that hold them.

Pages are read in one pass whose time grows with their length, whatever tags,
quotes or comments are left open; what follows an unfinished one is dropped, as
in a browser.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_TAG_START = re.compile(r"</?[a-zA-Z]")
_LABELS = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")

#: Elements whose content is no text of the page.
_UNSEEN = frozenset("script style title textarea xmp iframe noembed noframes noscript template".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold branches of a page, and those that hold running text.
_BRANCHES = frozenset("html head body main article section div header footer nav aside form table ul ol dl figure fieldset details dialog menu center select button svg object".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote address tr caption figcaption summary legend hr".split())
#: Text elements that end an open one of the same group.
_ENDS = {name: tuple(group.split()) for group in ("li", "dt dd", "tr", "p h1 h2 h3 h4 h5 h6") for name in group.split()}
#: Branches inside more others than this belong to the innermost one counted.
_DEPTH = 32

_MAIN = frozenset("article main".split())
_OTHER = frozenset("nav footer aside form dialog menu select button svg object head".split())
#: Names in class, id or role that tell a branch isn't the article's own text.
_OTHER_LABELS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies dialog disclaimer footer form gdpr masthead menu modal nav navbar navigation newsletter notice notices notification popup promo promoted
    promotion related replies reply respond search share sharing sidebar signup social sponsor sponsored sponsors subscribe subscription toolbar""".split()
)


class Block(NamedTuple):
    """Running text, with the branches it is in, outermost first. ``main`` and
    ``other`` tell whether the markup declares it as article or as something
    else."""

    text: str
    path: tuple[str, ...]
    main: bool
    other: bool


class _Open(NamedTuple):
    """An open element. A hidden one stands inside running text and is no part
    of it."""

    name: str
    path: tuple[str, ...]
    main: bool
    other: bool
    hidden: bool


def _opened(name: str, attributes: str, around: _Open) -> _Open:
    labels = " ".join(a or b or c for _, a, b, c in _LABELS.findall(attributes)).lower() if "=" in attributes else ""
    words = frozenset(_WORDS.findall(labels))
    # The outermost elements' labels describe the page, not their own place.
    telling = name not in ("html", "body") and (name not in _MAIN or around.main)
    main = around.main or name in _MAIN or (telling and "main" in words and name in _BRANCHES)
    # A header inside an article holds the article's own headings.
    header = not around.main and (name == "header" or "header" in words)
    other = around.other or name in _OTHER or (telling and (header or not words.isdisjoint(_OTHER_LABELS)))
    path = around.path
    if name in _BRANCHES and len(path) < _DEPTH:
        # Numbers in labels differ from page to page.
        path = (*path, " ".join([name, *sorted(words)]))
    return _Open(name, path, main, other, name not in _BRANCHES and name not in _PROSE)


class _Elements:
    """The open elements, innermost last."""

    def __init__(self) -> None:
        self.stack = [_Open("", (), False, False, False)]
        self.count: Counter[str] = Counter()

    def open(self, element: _Open) -> None:
        self.stack.append(element)
        self.count[element.name] += 1

    def close(self, names: tuple[str, ...], inside_branch: bool) -> None:
        """Close the innermost element of these names, with all inside it; only
        up to the nearest branch, if asked."""
        if not any(self.count[name] for name in names):
            return
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k].name in names:
                self.count.subtract(element.name for element in self.stack[k:])
                del self.stack[k:]
                return
            if inside_branch and self.stack[k].name in _BRANCHES:
                return


def blocks(page: str) -> Iterator[Block]:
    """The non-empty text blocks of a page in order, with character references
    decoded and white space as one space."""
    elements = _Elements()
    parts: list[str] = []
    position, length = 0, len(page)

    def finished() -> Iterator[Block]:
        if text := " ".join("".join(parts).split()):
            around = elements.stack[-1]
            yield Block(text, around.path, around.main, around.other)
        parts.clear()

    while position < length:
        start = page.find("<", position)
        if start != position and not elements.stack[-1].hidden:
            parts.append(html.unescape(page[position : start if start >= 0 else length]))
        if start < 0:
            break
        if _TAG_START.match(page, start):
            tag = _TAG.match(page, start)
            if tag is None:
                break
            position = tag.end()
            ends, name, attributes = tag[1], tag[2].lower(), tag[3]
            stands_alone = name in _BRANCHES or name in _PROSE
            if stands_alone:
                while elements.stack[-1].hidden:
                    elements.close((elements.stack[-1].name,), False)
                yield from finished()
            if ends:
                elements.close((name,), name in _PROSE)
            elif name in _UNSEEN:
                end = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(page, position)
                if end is None:
                    break
                position = page.find(">", end.end()) + 1 or length
            elif name in ("br", "td", "th"):
                parts.append(" ")
            elif stands_alone:
                elements.close(_ENDS.get(name, ("p",)), True)
                if name not in _VOID:
                    elements.open(_opened(name, attributes, elements.stack[-1]))
            elif attributes and name not in _VOID:
                inner = _opened(name, attributes, elements.stack[-1])
                if inner.other and not elements.stack[-1].other:
                    elements.open(inner)
                elif elements.stack[-1].hidden:
                    elements.open(inner)
        elif page.startswith(("<!", "<?", "</"), start):
            comment = page.startswith("<!--", start)
            end = page.find("-->", start + 2) if comment else page.find(">", start)
            if end < 0:
                break
            position = end + (3 if comment else 1)
        else:
            parts.append("<")
            position = start + 1
    yield from finished()
