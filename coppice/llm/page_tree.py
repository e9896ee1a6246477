"""Web pages as trees of blocks, with features that tell an article from what surrounds it.

A lenient scanner builds the tree from markup as browsers accept it: omitted and misplaced end
tags, unclosed comments and pages cut short. Inline elements belong to the text around them.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np

_TAG = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\s(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: Elements whose content is never text of the page.
UNSEEN = {"script", "style", "template", "noscript", "svg", "math", "iframe", "object", "canvas", "audio", "video",
          "textarea", "title", "head"}
#: Of these, the ones whose content is no markup either.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BOXES = {"address", "article", "aside", "blockquote", "body", "button", "caption", "center", "details", "dialog", "dir", "div",
         "dl", "fieldset", "figcaption", "figure", "footer", "form", "header", "hgroup", "html", "legend", "main", "menu",
         "nav", "ol", "option", "optgroup", "pre", "search", "section", "select", "summary", "table", "tbody", "tfoot",
         "thead", "ul"}
#: Elements that end an open one of the same family, and the boxes that such an end never leaves.
FAMILIES = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
            "option": ({"option"}, {"select"})}
BLOCKS = BOXES | HEADINGS | set(FAMILIES) | {"p"}

#: What tag names and the words of class, id and role say about an element.
HINTS = {
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs pagination pager toc tabs tabbar sitemap",
    "header": "header masthead banner topbar logo branding",
    "footer": "footer contentinfo copyright colophon legal imprint",
    "side": "aside sidebar side rail complementary widget widgets related recommended recommendations trending popular more",
    "notice": "cookie cookies consent notice gdpr alert modal popup dialog overlay newsletter subscribe subscription paywall toast",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promotion promoted dfp adsense",
    "comments": "comment comments commentlist respond reply replies disqus discussion reviews responses",
    "form": "form search searchbox login signup select button fieldset option optgroup legend input",
    "share": "share sharing social tags tag meta byline toolbar tools print",
    "article": "article main content post entry story text body prose articlebody",
}
_BIT = {word: 1 << k for k, words in enumerate(HINTS.values()) for word in words.split()}
_HIDDEN_BIT = 1 << len(HINTS)
N_HINTS = len(HINTS) + 1
KINDS = {"text": 0, "p": 1, "heading": 2, "item": 3, "cell": 4, "box": 5}


def _kind(tag: str) -> int:
    if tag == "p" or tag == "blockquote" or tag == "pre":
        return 1
    if tag in HEADINGS:
        return 2
    if tag in ("li", "dt", "dd", "option"):
        return 3
    return 4 if tag in ("td", "th", "tr") else 5


def _hints(tag: str, attributes: str) -> int:
    bits = _BIT.get(tag, 0)
    if attributes:
        for found in _NAMES.finditer(attributes):
            for word in _WORDS.findall(found[2] or found[3] or found[4] or ""):
                bits |= _BIT.get(word.lower(), 0)
        if _HIDDEN.search(attributes):
            bits |= _HIDDEN_BIT
    return bits


class PageTrees:
    """The block trees of some pages, as arrays with one entry per node in page order.

    A run of text between block boundaries is a node of its own, below the element it stands in.
    ``end`` is one past a node's last descendant.
    """

    def __init__(self, pages: list[str]):
        self.parent: list[int] = []
        self.kind: list[int] = []
        self.own: list[int] = []
        self.end: list[int] = []
        self.depth: list[int] = []
        self.linked: list[int] = []
        self.texts: dict[int, str] = {}
        self.first: list[int] = []
        for page in pages:
            self.first.append(len(self.parent))
            self._read(page)
        self.first.append(len(self.parent))

    def _add(self, parent: int, kind: int, hints: int, depth: int) -> int:
        self.parent.append(parent)
        self.kind.append(kind)
        self.own.append(hints)
        self.end.append(len(self.parent))
        self.depth.append(depth)
        self.linked.append(0)
        return len(self.parent) - 1

    def _read(self, page: str) -> None:
        root = self._add(-1, 5, 0, 0)
        stack, names = [root], ["#root"]
        pieces: list[str] = []
        linked, link_at, at = 0, 0, 0  # link_at: the size of the stack where a link began

        def flush() -> None:
            nonlocal linked
            if pieces:
                text = " ".join(unescape("".join(pieces)).split())
                if text:
                    node = self._add(stack[-1], 0, 0, len(stack))
                    self.texts[node] = text
                    self.linked[node] = min(linked, len(text))
                pieces.clear()
            linked = 0

        def close(to: int) -> None:
            nonlocal link_at
            while len(stack) > to:
                self.end[stack.pop()] = len(self.parent)
                names.pop()
            if link_at > len(stack):
                link_at = 0

        unseen = None
        while True:
            found = _TAG.search(page, at)
            if unseen is None:
                piece = page[at:found.start() if found else len(page)]
                if piece:
                    pieces.append(piece)
                    if link_at:
                        linked += len(piece)
            if found is None:
                break
            at = found.end()
            tag = (found[2] or found[5] or "").lower()
            if not tag:
                continue
            ends = found[1] or found[4]
            if unseen == "head" and not ends and tag in BLOCKS:  # the first block begins the body
                unseen = None
            if unseen is not None:
                if ends and tag == unseen:
                    unseen = None
                elif not ends and tag in RAW:
                    at = self._after_raw(page, at, tag)
                continue
            if tag in BLOCKS:
                flush()
                if ends:
                    for k in range(len(names) - 1, 0, -1):
                        if names[k] == tag:
                            close(k)
                            break
                    continue
                if tag in FAMILIES:
                    family, limits = FAMILIES[tag]
                    for k in range(len(names) - 1, 0, -1):
                        if names[k] in limits:
                            break
                        if names[k] in family:
                            close(k)
                            break
                elif names[-1] == "p" or tag in HEADINGS and names[-1] in HEADINGS:
                    close(len(stack) - 1)
                stack.append(self._add(stack[-1], _kind(tag), _hints(tag, found[3] or found[6] or ""), len(stack)))
                names.append(tag)
            elif tag in RAW:
                if not ends:
                    at = self._after_raw(page, at, tag)
            elif tag in UNSEEN:
                if not ends and not (found[3] or found[6] or "").endswith("/"):
                    flush()
                    unseen = tag
            elif tag == "a":
                link_at = 0 if ends else len(stack)
            elif tag == "br" or tag == "hr":
                pieces.append(" ")
        flush()
        close(0)

    @staticmethod
    def _after_raw(page: str, at: int, tag: str) -> int:
        """Where markup goes on after the raw content of an element that begins at ``at``."""
        found = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(page, at)
        return found.end() if found else len(page)

    def features(self) -> np.ndarray:
        """One row of numbers per node: what it is and holds, where it stands and what is around it."""
        n = len(self.parent)
        parent, kind, own, end = (np.array(x, dtype=np.int64) for x in (self.parent, self.kind, self.own, self.end))
        first = np.array(self.first)
        page = np.repeat(np.arange(len(first) - 1), np.diff(first))
        root, at = first[page], np.arange(n)
        above = np.where(parent >= 0, parent, at)
        inherited = own.tolist()
        for k, p in enumerate(self.parent):
            if p >= 0:
                inherited[k] |= inherited[p]
        inherited = np.array(inherited, dtype=np.int64)

        runs = np.array(sorted(self.texts), dtype=np.int64)
        texts = [self.texts[k] for k in runs]
        own_sums = np.zeros((n + 1, 5))
        own_sums[runs + 1, 0] = [len(t) for t in texts]
        own_sums[runs + 1, 1] = np.array(self.linked)[runs]
        own_sums[runs + 1, 2] = [t.count(".") + t.count("!") + t.count("?") + t.count(",") for t in texts]
        own_sums[runs + 1, 3] = 1
        own_sums[1:, 4] = kind > 0
        sums = np.cumsum(own_sums, axis=0)
        inside = sums[end] - sums[:-1]
        chars, linked, stops, count, boxes = inside.T
        before = sums[:-1, 0] - sums[root, 0]
        total = np.maximum(chars[root], 1)

        order = np.lexsort((at, parent))
        same = parent[order][1:] == parent[order][:-1]
        previous, following = np.full(n, -1), np.full(n, -1)
        previous[order[1:][same]], following[order[:-1][same]] = order[:-1][same], order[1:][same]
        siblings = np.bincount(above, minlength=n)[above]
        share = np.divide(linked, chars, out=np.zeros(n), where=chars > 0)
        beside = lambda values, other: np.where(other >= 0, values[other], -1)

        numbers = [np.log1p(chars), share, np.log1p(chars / np.maximum(boxes, 1)), np.array(self.depth), before / total,
                   (before + chars) / total, chars / total, stops / np.maximum(chars, 1), np.log1p(chars / np.maximum(count, 1)),
                   siblings, np.log1p(beside(chars, previous).clip(0)), np.log1p(beside(chars, following).clip(0)),
                   beside(share, previous), beside(share, following), share[above], np.log1p(chars[above]),
                   chars[above] / total, np.log1p(chars[above] / np.maximum(count[above], 1)),
                   stops[above] / np.maximum(chars[above], 1), np.log1p(total)]
        flags = [kind == k for k in KINDS.values()]
        for bits in (own, own[above], inherited):
            flags += [(bits >> k) & 1 for k in range(N_HINTS)]
        return np.column_stack([*numbers, *flags]).astype(np.float32)

    def best_choice(self, score: np.ndarray) -> np.ndarray:
        """Which nodes to keep so that the sum of their scores is largest and none is kept
        without its parent."""
        parent, depth = np.array(self.parent), np.array(self.depth)
        worth = score.astype(float).copy()
        order = np.argsort(-depth, kind="stable")
        levels = np.flatnonzero(np.diff(depth[order])) + 1
        for level in np.split(order, levels)[:-1]:
            np.add.at(worth, parent[level], np.maximum(worth[level], 0))
        keep = worth > 0
        for level in np.split(order, levels)[::-1][1:]:
            keep[level] &= keep[parent[level]]
        return keep
