"""HTML pages as trees of blocks, with the numbers that tell main text from the rest."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field

_OPENING = re.compile(r"<!--|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)|<[!?/]")
_INSIDE_TAG = re.compile(r"""((?:"[^"]*"|'[^']*'|[^'">])*+)>""")
_ATTRIBUTE = re.compile(r"""(class|id|role|aria-label|data-main|hidden)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

UNSEEN = set("script style noscript template svg math iframe object head title select textarea button audio video canvas".split())
#: Of these, browsers show nothing up to the end of the page if the end tag is missing; of the others, what follows.
RAW = set("script style title textarea iframe".split())
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output q ruby rt s samp small span
strike strong sub sup time tt u var wbr input br""".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = set("ul ol dl table body article section main div aside nav header footer form td th".split())

#: Open elements that the search for one to end has to look at.
_STOPS = HOLDS | {"p"}.union(*ENDS.values())

#: Words in tag names, classes, ids and roles around other parts of a page.
ASIDE = set("""nav navigation menu navbar header masthead footer aside sidebar ad ads advert adverts advertisement sponsor sponsored banner promo
cookie cookies consent notice alert gdpr comment comments reply replies discussion disqus form newsletter subscribe signup login search
related recommended more trending popular share sharing social breadcrumb breadcrumbs pagination pager widget popup modal toolbar copyright legal
complementary contentinfo tags meta skip toc""".split())
#: Words around main text.
MAIN = set("article content main post entry story body text blog page prose paragraph read".split())
KINDS = [set(x.split()) for x in ("div section main article body html center", "p blockquote pre figure figcaption dd address details summary", "h1 h2 h3 h4 h5 h6 dt hgroup",
                                  "li", "ul ol dl", "table thead tbody tfoot tr td th caption", "form fieldset legend dialog", "nav aside footer header menu")]


@dataclass
class Node:
    tag: str
    parent: int
    aside: int = 0
    main: int = 0
    marked: bool = False
    children: list[int] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    marks: int = 0


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements in page order, the root first, and the blocks of text with the element that each is in.

    White space in a block is one blank.  Missing end tags are added as browsers do, and hidden parts are left out.
    The time is linear in the page's length, however broken its tags are.
    """
    nodes, blocks, stack, run = [Node("html", -1)], [], [0], []
    position, links = 0, 0
    # How many elements of each tag are open, the place of the nearest stop at or below each open element, and tags without another end.
    open_tags: Counter[str] = Counter()
    stops, endless = [0], set()

    def flush() -> None:
        if run:
            text = " ".join("".join(run).split())
            run.clear()
            if text:
                blocks.append((stack[-1], text))

    def add(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            run.append(text)
            node = nodes[stack[-1]]
            node.chars += len(text)
            node.linked += len(text) * (links > 0)
            node.marks += text.count(".") + text.count(",")

    def leave(size: int) -> None:
        for k in stack[size:]:
            open_tags[nodes[k].tag] -= 1
        del stack[size:], stops[size:]

    while match := _OPENING.search(page, position):
        add(page[position : match.start()])
        if match[0] == "<!--":
            end = page.find("-->", match.end())
            position = end + 3 if end >= 0 else len(page)
            continue
        # With unbalanced quotes, a tag ends at the next bracket.
        inside = _INSIDE_TAG.match(page, match.end()) if match[2] else None
        position = inside.end() if inside else page.find(">", match.end()) + 1
        if not position:
            position = len(page)
            break
        if not match[2]:
            continue
        attributes = inside[1] if inside else page[match.end() : position - 1]
        tag, closing = match[2].lower(), bool(match[1])
        if tag in UNSEEN and not closing:
            if not attributes.endswith("/") and tag not in endless:
                end = re.compile(f"</{re.escape(tag)}\\s*>" + ("|(?=<body)" if tag == "head" else ""), re.I).search(page, position)
                if end:
                    position = end.end()
                elif tag in RAW:
                    position = len(page)
                else:
                    endless.add(tag)
            continue
        if tag in INLINE:
            if tag == "a":
                links = max(0, links - 1) if closing else 1
            elif tag == "br":
                run.append(" ")
            continue
        flush()
        links = 0
        if closing:
            if open_tags[tag]:
                size = len(stack) - 1
                while nodes[stack[size]].tag != tag:
                    size -= 1
                leave(size)
            continue
        if tag in ("html", "body") and len(stack) == 1 and tag == "html" or tag in EMPTY:
            continue
        ended = ENDS.get(tag, set())
        k = stops[-1]
        while k > 0:
            open_tag = nodes[stack[k]].tag
            if open_tag == "p" or open_tag in ended:
                leave(k)
                break
            if open_tag in HOLDS:
                break
            k = stops[k - 1]
        node = Node(tag, stack[-1])
        words = [tag]
        for name, a, b, c in _ATTRIBUTE.findall(attributes):
            if name == "data-main":
                node.marked = True
            else:
                words += [w.lower() for w in _WORD.findall(a or b or c)]
        node.aside, node.main = sum(w in ASIDE for w in words), sum(w in MAIN for w in words)
        nodes[stack[-1]].children.append(len(nodes))
        stops.append(len(stack) if tag in _STOPS else stops[-1])
        stack.append(len(nodes))
        open_tags[tag] += 1
        nodes.append(node)
    add(page[position:])
    flush()
    return nodes, blocks


def features(nodes: list[Node]) -> list[list[float]]:
    """Numbers of each element: its words and those around it, depth, subtree density, links and siblings."""
    chars, linked, marks, below = ([getattr(n, k) for n in nodes] for k in ("chars", "linked", "marks", "parent"))
    below = [0] * len(nodes)
    for k in range(len(nodes) - 1, 0, -1):
        up = nodes[k].parent
        chars[up] += chars[k]
        linked[up] += linked[k]
        marks[up] += marks[k]
        below[up] += below[k] + 1
    depth, aside, main, place = [0] * len(nodes), [0] * len(nodes), [0] * len(nodes), [(0.0, 1, 1)] * len(nodes)
    rows = []
    for k, node in enumerate(nodes):
        if k:
            up = node.parent
            depth[k], aside[k], main[k] = depth[up] + 1, aside[up] + nodes[up].aside, main[up] + nodes[up].main
        tags = [nodes[c].tag for c in node.children]
        alike = Counter(tags)
        for at, c in enumerate(node.children):
            place[c] = at / len(tags), len(tags), alike[tags[at]]
        size = max(chars[k], 1)
        rows.append([node.aside, node.main, aside[k], main[k], depth[k], math.log1p(chars[k]), linked[k] / size, chars[k] / (1 + below[k]), len(tags), *place[k],
                     chars[k] / max(chars[0], 1), marks[k] / size, next((i for i, kind in enumerate(KINDS) if node.tag in kind), len(KINDS))])
    return rows


def chosen(nodes: list[Node], log_odds: list[float]) -> list[bool]:
    """The likeliest choice of main-text elements in which none stands inside one that is left out."""
    keep, leave = [0.0] * len(nodes), [0.0] * len(nodes)
    for k in range(len(nodes) - 1, -1, -1):
        odds = log_odds[k]
        keep[k] -= math.log1p(math.exp(-max(odds, -500)))
        leave[k] -= math.log1p(math.exp(min(odds, 500)))
        if k:
            keep[nodes[k].parent] += max(keep[k], leave[k])
            leave[nodes[k].parent] += leave[k]
    kept = [True] * len(nodes)
    for k in range(1, len(nodes)):
        kept[k] = kept[nodes[k].parent] and keep[k] > leave[k]
    return kept
