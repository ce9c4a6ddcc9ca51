"""The block structure of HTML pages, with repeated parts folded, and its alignment.

Only elements that start a block of text are nodes; bold, links and the like belong to the
text around them. Siblings of the same shape are folded into one node, so two articles of
different length have the same skeleton.
"""

from __future__ import annotations

import html
import re

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base basefont bgsound col embed frame hr input keygen link meta param source track".split())
#: Elements that a new one of the same kind ends, and those within which it does.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "option": ({"option"}, {"select"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"})}
#: Elements that never hold article text.
APART = frozenset("nav footer aside form menu dialog select button fieldset noscript template svg iframe object audio video canvas".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
#: Words in an element's class or id that say the same.
HINTS = frozenset("ad ads adbox advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner sidebar widget "
                  "comment comments disqus respond reply replies cookie cookies consent gdpr notice notices alert popup modal overlay "
                  "newsletter subscribe subscription signup login nav navbar navigation menu submenu breadcrumb breadcrumbs pagination "
                  "pager footer share sharing social related recommended search toolbar".split())
REMARKS = frozenset("comment comments disqus respond reply replies".split())
HEADERS = frozenset("header masthead topbar".split())
ARTICLE = frozenset(("article", "main"))

#: Deeper elements join the level of their parent, as they do in browsers.
MAX_DEPTH = 200

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|xmp|noembed|noframes)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>[^>\"']*+(?:(?:\"[^\"]*+\"|'[^']*+')[^>\"']*+)*+)>"
    r"|<[!?/][^>]*+>", re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile("[a-z]+")


def _kind(tag: str, rest: str, inside: bool) -> str:
    """An element's label: its tag and first class, with '!' if it is no part of an article."""
    named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMED.finditer(rest)} if "=" in rest else {}
    names = " ".join((named.get("class", ""), named.get("id", ""))).lower().split()
    words = {word for name in names if not name.startswith(("no-", "has-", "with-")) for word in _WORD.findall(name)}
    if tag in ARTICLE or tag in ("body", "html"):
        apart = tag in ARTICLE and bool(words & REMARKS)
    else:
        apart = tag in APART or named.get("role", "").lower() in ROLES or bool(words & HINTS)
        apart |= not inside and (tag == "header" or bool(words & HEADERS and not words & {"entry", "post", "article"}))
    name = re.sub("[^a-z_-]", "", named.get("class", "").lower().split(" ")[0])
    return tag + (f".{name}" if name else "") + ("!" if apart else "")


def read_page(text: str) -> tuple[str, list[int], list[str], list[int]]:
    """(skeleton, node of each block, text of each block, characters of it inside links), in page order.

    The skeleton lists its nodes as depth and label, parents before children.
    """
    labels, parents, depths, stack, tags, inside = ["#"], [0], [0], [0], ["#"], [False]
    blocks: list[tuple[int, str, int]] = []
    parts: list[str] = []
    linked, link_level = 0, 0

    def flush() -> None:
        nonlocal linked
        if parts:
            block = " ".join("".join(parts).split())
            if block:
                blocks.append((stack[-1], block, min(linked, len(block))))
            parts.clear()
            linked = 0

    def leave(count: int) -> None:
        nonlocal link_level
        del stack[-count:], tags[-count:], inside[-count:]
        if link_level > len(stack):
            link_level = 0

    def add(piece: str) -> None:
        nonlocal linked
        piece = html.unescape(piece) if "&" in piece else piece
        parts.append(piece)
        linked += len(piece) if link_level else 0

    at = 0
    for token in _TOKEN.finditer(text):
        if token.start() > at:
            add(text[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in INLINE:
            if tag == "a":
                link_level = 0 if token["end"] else len(stack)
            elif tag == "br":
                parts.append(" ")
            continue
        if not tag or token["end"] and tag in ("body", "html"):  # what follows still belongs to the body
            continue
        flush()
        if token["end"]:
            if tag in tags:
                leave(tags[::-1].index(tag) + 1)
            continue
        if tags[-1] == "p":
            leave(1)
        same, within = ENDS.get(tag, ((), ()))
        for back, open_ in enumerate(reversed(tags), 1) if same else ():
            if open_ in within:
                break
            if open_ in same:
                leave(back)
                break
        if tag in VOID:
            continue
        if len(stack) >= MAX_DEPTH:
            leave(1)
        labels.append(_kind(tag, token["rest"], inside[-1]))
        parents.append(stack[-1])
        depths.append(len(stack))
        inside.append(inside[-1] or tag in ARTICLE)
        stack.append(len(labels) - 1)
        tags.append(tag)
    if at < len(text):
        add(text[at:])
    flush()

    children: list[list[int]] = [[] for _ in labels]
    for node in range(1, len(labels)):
        children[parents[node]].append(node)
    shapes: dict[tuple, int] = {}
    shape = [0] * len(labels)
    for node in range(len(labels) - 1, -1, -1):
        shape[node] = shapes.setdefault((labels[node], *dict.fromkeys(shape[child] for child in children[node])), len(shapes))
    folded, seen, lines = [0] * len(labels), {}, []
    for node, label in enumerate(labels):
        key = (folded[parents[node]], shape[node]) if node else None
        if key not in seen:
            seen[key] = len(lines)
            lines.append(f"{depths[node]}{label}")
        folded[node] = seen[key]
    return " ".join(lines), [folded[b[0]] for b in blocks], [b[1] for b in blocks], [b[2] for b in blocks]


class Node:
    """One element of a skeleton."""

    def __init__(self, label: str, number: int) -> None:
        self.label, self.number, self.children = label, number, []


def candidates(skeleton: str) -> list[tuple[bool, bool]]:
    """Per node, whether its text may belong to the article, and whether it stands in an article element.

    Where a page has such elements, everything else is left out.
    """
    path: list[tuple[bool, bool]] = []
    found = []
    for line in skeleton.split(" "):
        depth, label = re.match(r"(\d+)(.*)", line).groups()
        del path[int(depth):]
        apart, article = path[-1] if path else (False, False)
        path.append((apart or label.endswith("!"), article or re.match("[^.!]*", label)[0] in ARTICLE))
        found.append(path[-1])
    marked = any(article and not apart for apart, article in found)
    return [(not apart and article >= marked, article) for apart, article in found]


def tree(skeleton: str) -> Node:
    path: list[Node] = []
    for number, line in enumerate(skeleton.split(" ")):
        depth, label = re.match(r"(\d+)(.*)", line).groups()
        node = Node(label, number)
        del path[int(depth):]
        if path:
            path[-1].children.append(node)
        path.append(node)
    return path[0]


def written(root: Node) -> str:
    """The skeleton of a tree; its nodes are numbered anew."""
    lines, open_ = [], [(root, 0)]
    while open_:
        node, depth = open_.pop()
        node.number = len(lines)
        lines.append(f"{depth}{node.label}")
        open_ += [(child, depth + 1) for child in reversed(node.children)]
    return " ".join(lines)


class Alignment:
    """Simple tree matching: the most nodes of two trees that can be paired.

    Paired nodes have equal labels and paired parents, and keep the order of siblings.
    """

    def __init__(self) -> None:
        self.tables: dict[tuple[int, int], list[list[int]]] = {}

    def size(self, a: Node, b: Node) -> int:
        if a.label != b.label:
            return 0
        key = (id(a), id(b))
        if key not in self.tables:
            best = [[0] * (len(b.children) + 1)]
            for x in a.children:
                above, row = best[-1], [0]
                for j, y in enumerate(b.children):
                    row.append(max(row[j], above[j + 1], above[j] + self.size(x, y)))
                best.append(row)
            self.tables[key] = best
        return self.tables[key][-1][-1] + 1

    def children(self, a: Node, b: Node) -> list[tuple[Node | None, Node | None]]:
        """The children of two paired nodes in order, paired or alone."""
        best, i, j, out = self.tables[id(a), id(b)], len(a.children), len(b.children), []
        while i or j:
            if i and j and (size := self.size(a.children[i - 1], b.children[j - 1])) and best[i][j] == best[i - 1][j - 1] + size:
                i, j = i - 1, j - 1
                out.append((a.children[i], b.children[j]))
            elif j and best[i][j] == best[i][j - 1]:
                j -= 1
                out.append((None, b.children[j]))
            else:
                i -= 1
                out.append((a.children[i], None))
        return out[::-1]


def merge(template: Node, page: Node) -> None:
    """Add to the template what only the page has."""
    alignment = Alignment()
    open_ = [(template, page)] if alignment.size(template, page) else []
    while open_:
        a, b = open_.pop()
        pairs = alignment.children(a, b)
        open_ += [pair for pair in pairs if None not in pair]
        a.children = [x or y for x, y in pairs]


def slots(template: Node, page: Node) -> dict[int, int]:
    """For each paired node of the page, the template's node."""
    alignment, out = Alignment(), {}
    open_ = [(template, page)] if alignment.size(template, page) else []
    while open_:
        a, b = open_.pop()
        out[b.number] = a.number
        open_ += [pair for pair in alignment.children(a, b) if None not in pair]
    return out
