"""Reads a web page into text blocks and the outline of its elements.

The outline holds one node per block-level element. Siblings that repeat, such
as paragraphs and list items of one class, share a node, so pages of one layout
have the same outline whatever their length. It is written as a short text, a
line per node: the parent's number and the element's name with its first class.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Elements within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr output q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style title textarea iframe noframes noembed xmp".split())
# Elements that repeat side by side with the same role.
ITEMS = frozenset("p li tr td th dt dd h1 h2 h3 h4 h5 h6 blockquote pre option".split())
MAIN = frozenset(["article", "main"])
# Never part of an article.
ASIDE = frozenset(
    "nav footer aside form script style title head textarea iframe noframes noembed noscript template svg canvas object "
    "audio video button select dialog menu".split())
# Class and id names, whole or before a hyphen, of what surrounds an article.
ASIDE_NAMES = re.compile(
    r"(?:(?:site|page|left|right|top|bottom|main|global|user|reader)[-_])?"
    r"(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|consent|cookies?|discussion|disqus|footer|login|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|recommended|related|replies|respond|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:[-_].*)?", re.IGNORECASE)
# What an opening tag closes if it is still open, and where the search for it ends.
CLOSES = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}
# Elements beyond this many nodes share a few, and those nested deeper count as part
# of the element around them. No text is lost.
MAX_NODES, MAX_DEPTH = 300, 60

_TOKEN = re.compile(r"""<!--(?:.*?-->|.*+)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|([^<]++|<)""", re.S)
_TAG = re.compile(r"/?([a-zA-Z][^\s/>]*)")
_NAME = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)", re.I)


class Block(NamedTuple):
    node: int
    text: str
    linked: int  # characters of its text within links


class Page(NamedTuple):
    outline: str
    aside: list[bool]  # by node: lies in a menu, advert, form or the like
    main: list[bool]  # by node: lies in an article or main element
    blocks: list[Block]


def read_page(html: str) -> Page:
    """Blocks in page order, character references decoded, white space reduced to
    single spaces, empty blocks left out. Unclosed and stray tags are read as a
    browser would; a page cut off in the middle keeps what came before."""
    lines, aside, main = ["-1 html"], [False], [False]
    seen: dict[tuple, int] = {}
    ordinals: dict[tuple, int] = {}
    stack = [("html", 0)]
    blocks: list[Block] = []
    parts: list[str] = []
    linked, link_depth, beyond = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(Block(stack[-1][1], text, linked))
            parts.clear()
            linked = 0

    def pop_to(depth: int) -> None:
        nonlocal link_depth
        del stack[depth:]
        if link_depth > depth:
            link_depth = 0

    def close(names: tuple, limits: tuple) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            name = stack[depth][0]
            if name in names:
                return pop_to(depth)
            if name in limits:
                return None

    at, size = 0, len(html)
    while at < size:
        token = _TOKEN.match(html, at)
        at = token.end()
        end, name, attributes, text = token.groups()
        if text == "<" and _TAG.match(html, at):  # a quote in the tag stays open
            close_at = html.find(">", at)
            if close_at < 0:
                break
            end, name, attributes = html[at] == "/", _TAG.match(html, at)[1], ""
            at, text = close_at + 1, None
        if text is not None:
            parts.append(text)
            if link_depth:
                linked += len(text)
            continue
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                link_depth = 0 if end else len(stack)
            continue
        end_block()
        if end:
            if beyond:
                beyond -= 1
            else:
                close((name,), ())
            continue
        if name in RAW:
            closing = re.compile(f"</{name}(?=[\\s/>])", re.I).search(html, at)
            if closing is None:
                break
            at = closing.start()
            rest = html.find(">", at)
            at = size if rest < 0 else rest + 1
            continue
        if name in VOID:
            continue
        close(("p",), ("td", "th", "table", "button"))
        if name in CLOSES:
            close(*CLOSES[name])
        if name in ("html", "body") and len(lines) > 1 and any(n == name for n, _ in stack):
            continue
        if len(stack) >= MAX_DEPTH:
            beyond += 1
            continue
        parent = stack[-1][1]
        names = [] if "=" not in attributes else [
            word for m in _NAME.finditer(attributes) for word in (m[2] or m[3] or m[4] or "").split()]
        label = name + ("." + re.sub(r"[\d\s]+", "", names[0]) if names else "")
        key = (parent, label)
        if name not in ITEMS:
            ordinals[key] = ordinals.get(key, 0) + 1
            key = (parent, label, ordinals[key])
        outside = (name in ASIDE or (name == "header" and not main[parent]) or bool(_HIDDEN.search(attributes))
                   or (name not in MAIN and name != "body" and any(ASIDE_NAMES.fullmatch(n) for n in names)))
        if aside[parent]:
            node = parent
        else:
            within = main[parent] or name in MAIN or "main" in names
            key = (*key, outside)
            if key not in seen and len(lines) >= MAX_NODES:
                # All further elements share one node for each role.
                key, label = (outside, within), "more"
                parent = 0
            node = seen.get(key)
            if node is None:
                node = seen[key] = len(lines)
                lines.append(f"{parent} {label}")
                aside.append(outside)
                main.append(within)
        stack.append((name, node))
    end_block()
    return Page("\n".join(lines), aside, main, blocks)
